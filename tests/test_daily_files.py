"""Daily report files: one sorted file per day, replaced day by day, values intact."""

from pathlib import Path

from weblens.operators.reports import sort_by_hour
from weblens.sinks.daily_files import REPORT_SCHEMA, read_daily_files, write_daily_files

# Made-up addresses with every character that a CSV file treats specially.
ODD = ["10.0.0.1", 'a,"b"', '"', "c\\", "\\\"d", "\te\t", " f ", "#g", "é", "Na", "'"]
HOURS = ["01-02-2024 03", "01-02-2024 11", "12-31-2023 23", "Na"]


def test_days_are_delivered_sorted_and_replaced_one_by_one(spark, tmp_path):
    path = str(tmp_path / "reports")
    rows = [(hour, ip, k, 0, 1) for hour in HOURS for k, ip in enumerate(ODD)]
    write_daily_files(spark.createDataFrame(rows[::-1], REPORT_SCHEMA).repartition(5), path)
    expected = set()
    for day in ("01-02-2024", "12-31-2023", "Na"):
        ordered = sorted((r for r in rows if r[0][:10] == day), key=lambda r: (r[0], r[1].encode()))
        expected |= {(day, place, *row) for place, row in enumerate(ordered, 1)}
    assert {tuple(r) for r in read_daily_files(spark, path).collect()} == expected

    write_daily_files(spark.createDataFrame([("12-31-2023 00", "new", 1, 2, 3)], REPORT_SCHEMA), path)
    expected = {r for r in expected if r[0] != "12-31-2023"} | {("12-31-2023", 1, "12-31-2023 00", "new", 1, 2, 3)}
    assert {tuple(r) for r in read_daily_files(spark, path).collect()} == expected
    for day in Path(path).glob("day=*"):
        (file,) = day.glob("*.csv")
        assert file.read_text().startswith("day_hour,ip,")


def test_reports_sort_by_hour_as_text_or_in_time(spark):
    hours = spark.createDataFrame([(h,) for h in HOURS[::-1]], "day_hour string")
    assert [r[0] for r in sort_by_hour(hours).collect()] == HOURS
    assert [r[0] for r in sort_by_hour(hours, chronological=True).collect()] == [HOURS[2], *HOURS[:2], "Na"]
