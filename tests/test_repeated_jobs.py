"""Stage jobs that run again, and values that are easily split or shortened wrongly."""

import datetime as dt

from pyspark.sql import functions as F

from weblens.functions.fields import ip_subnet
from weblens.plans.jobs import TableNames, cleansed_job, curated_job, raw_job
from weblens.sinks.files import append_csv
from weblens.sources.csv import read_csv_strings

LINE = '{ip} - - [20/Dec/2023:10:00:0{n} +0000] "GET /a HTTP/1.1" 200 5 "-" "agent"'


def test_later_runs_hand_on_only_their_own_rows(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS repeated_jobs")
    names = TableNames().qualified("repeated_jobs")
    now = dt.datetime(2023, 12, 20)
    for run, numbers in enumerate([[1, 2], [3]]):
        rows = [(f"f{run}", n, now, LINE.format(ip=f"10.0.0.{n}", n=n)) for n in numbers]
        source = str(tmp_path / f"lines{run}")
        spark.createDataFrame(rows, "log_file string, line_no long, received_at timestamp, line string").write.parquet(source)
        raw_job(spark, source, str(tmp_path / "raw"), table=names.raw)
        cleansed_job(spark, str(tmp_path / "raw"), str(tmp_path / "cleansed"), table=names.cleansed)
        report = curated_job(spark, str(tmp_path / "cleansed"), names)
    assert read_csv_strings(spark, str(tmp_path / "raw")).count() == 3
    assert spark.table(names.cleansed).count() == 3
    assert [r["no_put"] for r in report.collect()] == [3]


def test_repeated_stage_jobs_equal_one_run(spark, tmp_path):
    """A GET and its PUT twin of different runs look alike once cleansed, and both stay."""
    spark.sql("CREATE DATABASE IF NOT EXISTS twin_jobs")
    names = TableNames().qualified("twin_jobs")
    get = LINE.format(ip="10.0.0.1", n=1)
    for run, lines in enumerate([[get], [get, get.replace("GET", "PUT")], [get]]):
        source = str(tmp_path / f"lines{run}")
        rows = [(f"f{run}", n, dt.datetime(2023, 12, 20), text) for n, text in enumerate(lines)]
        spark.createDataFrame(rows, "log_file string, line_no long, received_at timestamp, line string").write.parquet(source)
        raw_job(spark, source, str(tmp_path / "raw"), table=names.raw)
        cleansed_job(spark, str(tmp_path / "raw"), str(tmp_path / "cleansed"), table=names.cleansed)
        report = curated_job(spark, str(tmp_path / "cleansed"), names)
    for table, rows in ((names.raw, 4), (names.cleansed, 2), (names.curated, 2)):
        assert [r[0] for r in spark.table(table).selectExpr("count(*)").collect()] == [rows]
        assert spark.table(table).select("row_id").distinct().count() == rows
    assert [r["no_put"] for r in report.collect()] == [2]


def test_shortened_addresses_keep_their_groups(spark):
    given = ["::1:2:3:4:5:6", "1::3:4:5:6:7:8", "::1", "2001:db8::1"]
    rows = spark.createDataFrame([(a,) for a in given], "ip string").select(ip_subnet(F.col("ip"))).collect()
    assert [r[0] for r in rows] == ["0:0:1::/48", "1:0:3::/48", "0:0:0::/48", "2001:db8:0::/48"]


def test_handoff_keeps_carriage_returns(spark, tmp_path):
    value = 'a\rb, "c"'
    append_csv(spark.createDataFrame([(1, value)], "id int, text string"), str(tmp_path / "csv"))
    assert [r["text"] for r in read_csv_strings(spark, str(tmp_path / "csv")).collect()] == [value]
