"""Batch-by-batch report maintenance equals the reports over all lines."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import diff
from weblens.operators.incremental import HourlyReportStore, split_by_received_at
from weblens.operators.layers import raw_layer
from weblens.plans import incremental, inputs, pipeline
from weblens.sources.logs import access_log_tokens
from weblens.storage import run_dir


@pytest.fixture(scope="module")
def expected(spark, odd_dir):
    return (
        pipeline.hourly_across_clients(spark, odd_dir).drop("row_id").collect(),
        pipeline.hourly_per_client(spark, odd_dir).drop("row_id").collect(),
    )


@pytest.mark.parametrize("pieces", [1, 3])
def test_merged_batches_equal_full_reports(spark, odd_dir, expected, pieces):
    lines = inputs.access_lines(spark, odd_dir)
    cuts = incremental.default_cuts(lines, pieces)
    store = incremental.merge_batches(spark, odd_dir, cuts)
    assert diff(store.hourly().collect(), expected[0]) == []
    assert diff(store.per_client().collect(), expected[1]) == []


def test_remerging_a_batch_changes_nothing(spark, odd_dir, expected):
    lines = inputs.access_lines(spark, odd_dir)
    batches = split_by_received_at(lines, incremental.default_cuts(lines, 2))
    store = HourlyReportStore(spark, run_dir(spark, "t-remerge"))
    for i, batch in enumerate(batches):
        store.merge(raw_layer(access_log_tokens(batch)), i)
    before = store.hourly().collect()
    store.merge(raw_layer(access_log_tokens(batches[0])), 0)
    store.merge(raw_layer(access_log_tokens(batches[0])), 7)
    assert diff(store.hourly().collect(), before) == []
    assert diff(before, expected[0]) == []


def test_late_lines_update_old_hours(spark):
    # Made-up lines: the second batch brings a late line for an hour already reported.
    early = [("f", 1, dt.datetime(2024, 1, 1, 10), '10.0.0.1 - - [01/Jan/2024:09:10:00 +0000] "GET /a HTTP/1.1" 200 5 "-" "x"')]
    late = [
        ("f", 2, dt.datetime(2024, 1, 3, 10), '10.0.0.2 - - [01/Jan/2024:09:20:00 +0000] "HEAD /a HTTP/1.1" 200 5 "-" "x"'),
        ("f", 1, dt.datetime(2024, 1, 3, 10), '10.0.0.1 - - [01/Jan/2024:09:10:00 +0000] "GET /a HTTP/1.1" 200 5 "-" "x"'),
    ]
    schema = "log_file string, line_no long, received_at timestamp, line string"
    store = HourlyReportStore(spark, run_dir(spark, "t-late"))
    store.merge(raw_layer(access_log_tokens(spark.createDataFrame(early, schema))), 0)
    store.merge(raw_layer(access_log_tokens(spark.createDataFrame(late, schema))), 1)
    assert [tuple(r) for r in store.hourly().collect()] == [("01-01-2024 09", 2, 1, 0, 1)]
    assert sorted(tuple(r) for r in store.per_client().filter(F.col("no_head") == 0).collect()) == [
        ("01-01-2024 09", "10.0.0.1", 1, 0, 0)
    ]


def test_hour_grain_store_gives_the_same_reports(spark, odd_dir, expected):
    lines = inputs.access_lines(spark, odd_dir)
    store = HourlyReportStore(spark, run_dir(spark, "t-hour-grain"), grain="hour")
    for i, batch in enumerate(split_by_received_at(lines, incremental.default_cuts(lines, 2))):
        store.merge(raw_layer(access_log_tokens(batch)), i)
    assert diff(store.hourly().collect(), expected[0]) == []
    assert diff(store.per_client().collect(), expected[1]) == []


def test_store_keeps_no_long_texts(spark, odd_dir):
    store = HourlyReportStore(spark, run_dir(spark, "t-slim-records"))
    store.merge(inputs.raw_rows(spark, odd_dir), 0)
    assert store.records.read().columns == ["first_hash", "second_hash", "day_hour", "ip", "method", "day"]
    assert store.records.touched_buckets(1) == []
