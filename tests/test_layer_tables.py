"""The stored tables after repeated batches and erasures equal one batch job over the same lines."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from weblens.plans.jobs import TableNames, run_batch_job
from weblens.plans.layer_tables import LayerTables, client_erasure, received_in_week, recurring_batch_runs
from weblens.schemas import ACROSS_COLUMNS, CURATED_COLUMNS, PER_CLIENT_COLUMNS, RECORD_FIELDS
from weblens.storage import run_suffix

SCHEMA = "log_file string, line_no long, received_at timestamp, line string"
DETAILS = {"raw": RECORD_FIELDS, "cleansed": RECORD_FIELDS, "curated": CURATED_COLUMNS[1:]}


def line(ip, clock, method="GET", path="/a"):
    return f'{ip} - - [{clock} +0000] "{method} {path} HTTP/1.1" 200 5 "-" "agent"'


def contents(spark, names):
    """Rows of all five tables; ids only where they are defined."""
    for table in ("raw", "cleansed"):
        ids = spark.table(getattr(names, table)).agg(F.count("*"), F.count_distinct("row_id")).first()
        assert ids[0] == ids[1]
    columns = DETAILS | {"per_client": PER_CLIENT_COLUMNS, "across": ACROSS_COLUMNS}
    return {t: Counter(map(tuple, spark.table(getattr(names, t)).select(c).collect())) for t, c in columns.items()}


def new_database(spark):
    name = f"layer_tables_{run_suffix()}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


def one_job(spark, lines, folder):
    path = f"{folder}/{run_suffix()}"
    lines.write.parquet(path)
    database = new_database(spark)
    run_batch_job(spark, path, database=database)
    return contents(spark, TableNames().qualified(database))


@pytest.fixture
def batches(spark):
    """Made-up weekly deliveries: repeats within and across weeks, method twins, late and broken lines."""
    day = [dt.datetime(2023, 12, 18) + dt.timedelta(days=7 * i) for i in range(3)]
    texts = [
        [line("10.0.0.1", "18/Dec/2023:10:00:00"), line("10.0.0.1", "18/Dec/2023:10:00:00"), line("10.0.0.2", "18/Dec/2023:10:00:01"), "junk", ""],
        [
            line("10.0.0.1", "18/Dec/2023:10:00:00", "PUT"), line("10.0.0.1", "18/Dec/2023:10:00:00"), line("10.0.0.3", "18/Dec/2023:10:59:59", "HEAD"),
            line("FE80::A", "26/Dec/2023:01:00:00"), line("10.0.0.2", "31/Feb/2024:00:00:00"),
        ],
        [line("10.0.0.2", "31/Feb/2024:00:00:00"), line("10.0.0.4", "02/Jan/2024:00:00:00", "POST"), line("fe80::a", "18/Dec/2023:11:00:00")],
    ]
    return [
        spark.createDataFrame([(f"f{week}", n, day[week], t) for n, t in enumerate(found)], SCHEMA) for week, found in enumerate(texts)
    ]


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 0, 1], [0, 0, 1, 0, 2, 1, 1]])
def test_tables_equal_one_job_whatever_runs_again(spark, batches, tmp_path, order):
    tables = LayerTables(spark, new_database(spark))
    for week in order:
        tables.add_batch(batches[week], f"week-{week}")
    everything = batches[0].union(batches[1]).union(batches[2])
    assert contents(spark, tables.names) == one_job(spark, everything, tmp_path)


def test_method_twins_of_different_weeks_both_stay(spark, batches):
    tables = LayerTables(spark, new_database(spark))
    tables.add_batch(batches[0], "first")
    tables.add_batch(batches[1], "second")
    twins = spark.table(tables.names.cleansed).where("ip = '10.0.0.1'")
    assert [r["method"] for r in twins.collect()] == ["PUT", "PUT"]


@pytest.mark.parametrize("time", ['" 18/Dec/2023:10:00:00"', "[18/Dec/2023:99:00:00"])
def test_records_with_odd_times_stay_single_across_weeks(spark, time):
    """Made-up lines whose time is quoted with a space, or names an impossible hour."""
    text = f'10.0.0.1 - - {time} +0000] "GET /a HTTP/1.1" 200 5 "-" "agent"'
    tables = LayerTables(spark, new_database(spark))
    for week in range(2):
        tables.add_batch(spark.createDataFrame([(f"f{week}", 1, dt.datetime(2023, 12, 18), text)], SCHEMA), f"week-{week}")
    assert spark.table(tables.names.raw).count() == 2
    assert spark.table(tables.names.cleansed).count() == 1


def test_lines_of_a_week_are_dealt_over_tasks(spark):
    """The week lies in one partition of the input, as it does when lines land in order."""
    received = dt.datetime(2023, 12, 20, tzinfo=dt.timezone.utc)
    lines = spark.createDataFrame([("f", n, received + dt.timedelta(days=7 * (n % 2)), "made up") for n in range(400)], SCHEMA).coalesce(1)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        found = received_in_week(lines, dt.date(2023, 12, 18)).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(setting, before)
    assert sum(r["count"] for r in found) == 200
    assert len(found) > 1 and max(r["count"] for r in found) < 100


def test_erased_clients_leave_no_trace(spark, batches, tmp_path):
    tables = LayerTables(spark, new_database(spark))
    for week, lines in enumerate(batches):
        tables.add_batch(lines, f"week-{week}")
    requests = spark.createDataFrame([(" 10.0.0.1 ",), ("Fe80::a",), ("192.0.2.99",), (None,)], "ip string")
    tables.erase_clients(requests)
    everything = batches[0].union(batches[1]).union(batches[2])
    left = everything.where("NOT (line LIKE '10.0.0.1 %' OR lower(line) LIKE 'fe80::a %')")
    expected = one_job(spark, left, tmp_path)
    assert contents(spark, tables.names) == expected
    assert spark.table(tables.records).where("client IN ('10.0.0.1', 'fe80::a')").count() == 0

    files = set(spark.table(tables.names.across).inputFiles())
    tables.erase_clients(requests)
    assert set(spark.table(tables.names.across).inputFiles()) == files
    tables.add_batch(batches[0], "week-0")  # an erased client's lines are new again
    assert spark.table(tables.names.raw).where("ip = '10.0.0.1'").count() == 2


def test_batch_names_are_checked(spark, batches):
    with pytest.raises(ValueError):
        LayerTables(spark, "default").add_batch(batches[0], "a' OR '1")


def test_weekly_runs_over_the_landed_lines(spark, small_dir, tmp_path):
    runs = recurring_batch_runs(spark, small_dir).orderBy("week_start").collect()
    assert all(r["week_start"].weekday() == 0 for r in runs)
    assert all(a <= b for first, second in zip(runs, runs[1:]) for a, b in zip(first[1:], second[1:], strict=True))
    expected = one_job(spark, spark.read.parquet(f"{small_dir}/access_lines.parquet"), tmp_path)
    last = runs[-1]
    assert (last["raw_rows"], last["cleansed_rows"], last["client_hours"]) == tuple(expected[t].total() for t in ("raw", "cleansed", "per_client"))
    assert last["no_put"] == sum(row[3] for row in expected["across"])


def test_erasure_of_labelled_clients(spark, small_dir, tmp_path):
    """Equals the batch job over the lines that no client labelled as human sent."""
    lines, labels = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("access_lines", "ip_labels"))
    latest = {}
    for r in labels.collect():
        ip = r["ip"].strip(" ").lower()
        latest[ip] = max(latest.get(ip, ()), (r["labeled_at"], r["label"] == "bot"))
    human = spark.createDataFrame([(ip,) for ip, (_, bot) in latest.items() if not bot], "client string")
    left = lines.join(human, F.lower(F.substring_index("line", " ", 1)) == human["client"], "left_anti")
    found = Counter(map(tuple, client_erasure(spark, small_dir).collect()))
    assert found == one_job(spark, left, tmp_path)["across"]
