"""Streaming jobs over made-up landing files."""

import datetime as dt

from weblens.storage import run_dir
from weblens.streaming import jobs
from weblens.streaming.sources import line_stream

SCHEMA = "log_file string, line_no long, received_at timestamp, line string"


def land(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(folder)


def line(no, hh, mm):
    """A made-up line for 2 Jan 2024 hh:mm UTC."""
    stamp = dt.datetime(2024, 1, 2, hh, mm).strftime("%d/%b/%Y:%H:%M:%S")
    return ("f", no, dt.datetime(2024, 1, 2, hh, mm), f'10.0.0.1 - - [{stamp} +0000] "GET / HTTP/1.1" 200 1 "-" "a"')


def test_watermark_drops_lines_later_than_two_hours(spark):
    root = run_dir(spark, "t-watermark")
    land(spark, f"{root}/landing/batch=a", [line(1, 10, 5), line(2, 10, 10), line(3, 13, 30)])
    # Within the delay of the latest time seen (13:30): counted.
    land(spark, f"{root}/landing/batch=b", [line(4, 10, 50), line(5, 11, 40), line(6, 16, 0)])
    # By now the watermark is past 10:20, so this line is dropped; a copy of line 4 is ignored.
    land(spark, f"{root}/landing/batch=c", [line(7, 18, 30), line(11, 10, 20), line(4, 10, 50)])
    # Later lines only move the watermark on so that the earlier hours are final.
    land(spark, f"{root}/landing/batch=d", [line(8, 21, 0)])
    land(spark, f"{root}/landing/batch=e", [line(9, 23, 0)])
    q = jobs.start_watermark_hourly(line_stream(spark, f"{root}/landing", 1), f"{root}/out", f"{root}/ckpt", trigger={"availableNow": True})
    q.awaitTermination()
    out = spark.read.schema("hour_start timestamp, requests bigint").parquet(f"{root}/out")
    got = {r.hour_start: r.requests for r in out.collect()}
    assert got[dt.datetime(2024, 1, 2, 10)] == 3
    assert got[dt.datetime(2024, 1, 2, 11)] == 1
    assert got[dt.datetime(2024, 1, 2, 13)] == 1
    assert dt.datetime(2024, 1, 2, 23) not in got


def test_late_copy_after_restart_is_not_passed_twice(spark):
    root = run_dir(spark, "t-copies")
    land(spark, f"{root}/landing/batch=a", [line(1, 10, 0), line(2, 10, 1), line(2, 10, 1)])
    jobs.start_redelivery_dedupe(line_stream(spark, f"{root}/landing", 1), f"{root}/out", f"{root}/ckpt", {"availableNow": True}).awaitTermination()
    land(spark, f"{root}/landing/batch=b", [line(2, 10, 1), line(3, 10, 2), line(1 + (1 << 20), 10, 3)])
    jobs.start_redelivery_dedupe(line_stream(spark, f"{root}/landing", 1), f"{root}/out", f"{root}/ckpt", {"availableNow": True}).awaitTermination()
    out = spark.read.schema(SCHEMA).parquet(f"{root}/out")
    assert sorted(r.line_no for r in out.collect()) == [1, 2, 3, 1 + (1 << 20)]


def test_copies_are_removed_from_streams_of_few_columns(spark):
    root = run_dir(spark, "t-few-columns")
    land(spark, f"{root}/landing/batch=a", [line(1, 10, 0), line(2, 10, 1), line(2, 10, 1)])
    stream = line_stream(spark, f"{root}/landing", 1).select("line_no", "log_file")
    jobs.start_redelivery_dedupe(stream, f"{root}/out", f"{root}/ckpt", {"availableNow": True}).awaitTermination()
    assert sorted(map(tuple, spark.read.schema("line_no long, log_file string").parquet(f"{root}/out").collect())) == [(1, "f"), (2, "f")]


def test_range_helpers():
    import numpy as np

    from weblens.streaming.ranges import _covered, _merge

    ranges = _merge(np.empty((0, 2), dtype=np.int64), np.array([5, 3, 4, 9, 10, 1], dtype=np.int64))
    assert ranges.tolist() == [[1, 1], [3, 5], [9, 10]]
    assert _covered(ranges, np.array([0, 1, 2, 3, 5, 6, 9, 11])).tolist() == [False, True, False, True, True, False, True, False]
    assert _merge(ranges, np.array([2, 6, 7, 8])).tolist() == [[1, 10]]
