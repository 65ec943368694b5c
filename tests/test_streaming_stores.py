"""Window and session stores as the streaming jobs use them, on made-up lines."""

import datetime as dt

from pyspark.sql import functions as F

from weblens.functions.times import event_time
from weblens.sources.logs import tokens_from_lines
from weblens.storage import run_dir
from weblens.streaming.jobs import error_alerts
from weblens.streaming.stores import SessionStore, WindowCountStore

SCHEMA = "log_file string, line_no long, received_at timestamp, line string"


def made_up_lines(spark, start_minute, count, status, first_no=0, ip_of=lambda i: f"10.0.0.{i % 7}"):
    """Invented log lines, one per second from 12:start_minute UTC on 2 Jan 2024."""
    rows = []
    for i in range(count):
        t = dt.datetime(2024, 1, 2, 12, start_minute) + dt.timedelta(seconds=i)
        stamp = t.strftime("%d/%b/%Y:%H:%M:%S")
        rows.append(("f", first_no + i, t, f'{ip_of(i)} - - [{stamp} +0000] "GET /p HTTP/1.1" {status(i)} 10 "-" "a"'))
    return spark.createDataFrame(rows, SCHEMA)


def timed(df):
    tokens = tokens_from_lines(df, keep=["log_file", "line_no", "received_at"])
    return tokens.withColumn("event_time", event_time(F.col("time_token"), F.col("zone_token")))


def test_alert_raised_once_threshold_crossed_across_batches(spark):
    store = WindowCountStore(spark, run_dir(spark, "t-alerts"), 300, 300)
    # 120 requests in 12:00-12:05; 4 server errors in the first batch, 4 more late.
    first = made_up_lines(spark, 0, 80, lambda i: 503 if i < 4 else 200)
    second = made_up_lines(spark, 0, 120, lambda i: 500 if 80 <= i < 84 else (503 if i < 4 else 200))
    store.merge(timed(first), 0)
    assert error_alerts(store.windows()).count() == 0
    store.merge(timed(second), 1)
    store.merge(timed(second), 1)
    alerts = [tuple(r) for r in error_alerts(store.windows()).collect()]
    assert alerts == [(dt.datetime(2024, 1, 2, 12, 0), 120, 8)]


def test_sliding_windows_count_each_line_twice(spark):
    store = WindowCountStore(spark, run_dir(spark, "t-slide"), 600, 300)
    store.merge(timed(made_up_lines(spark, 2, 60, lambda i: 200)), 0)
    got = {r["window_start"]: (r["requests"], r["clients"]) for r in store.windows().collect()}
    assert got == {dt.datetime(2024, 1, 2, 11, 55): (60, 7), dt.datetime(2024, 1, 2, 12, 0): (60, 7)}


def test_late_line_merges_two_sessions(spark):
    store = SessionStore(spark, run_dir(spark, "t-sessions"))
    def one_ip(i):
        return "10.0.0.9"

    a = made_up_lines(spark, 0, 1, lambda i: 200, 0, one_ip)
    b = made_up_lines(spark, 50, 1, lambda i: 200, 1, one_ip)
    store.merge(timed(a.unionByName(b)), 0)
    assert store.sessions().count() == 2
    bridge = made_up_lines(spark, 25, 1, lambda i: 200, 2, one_ip)
    store.merge(timed(bridge), 1)
    store.merge(timed(bridge), 1)
    rows = [tuple(r) for r in store.sessions().collect()]
    assert rows == [("10.0.0.9", dt.datetime(2024, 1, 2, 12, 0), dt.datetime(2024, 1, 2, 12, 50), 3)]
    # The first version was fully superseded and, written by this store, removed.
    import os

    versions = os.listdir(f"{store.root}/versions".removeprefix("file:"))
    assert versions == ["v=1"]


def test_session_store_replay_and_uncommitted_version(spark):
    store = SessionStore(spark, run_dir(spark, "t-sessions-replay"))

    def one_ip(i):
        return "10.0.0.8"

    first = made_up_lines(spark, 0, 3, lambda i: 200, 0, one_ip)
    store.merge(timed(first), 0)
    late = made_up_lines(spark, 20, 2, lambda i: 200, 10, one_ip)
    # A failed attempt: the version folder is written but its manifest is not.
    fresh = timed(late).select("ip", "event_time")
    from weblens.operators.sessions import client_sessions

    client_sessions(fresh).withColumn("end_day", F.to_date("session_end")).write.mode("overwrite").partitionBy("end_day").parquet(
        f"{store.root}/versions/v=1"
    )
    assert [tuple(r) for r in store.sessions().collect()] == [("10.0.0.8", dt.datetime(2024, 1, 2, 12, 0), dt.datetime(2024, 1, 2, 12, 0, 2), 3)]
    store.merge(timed(late), 1)
    store.merge(timed(late), 1)
    assert [tuple(r) for r in store.sessions().collect()] == [("10.0.0.8", dt.datetime(2024, 1, 2, 12, 0), dt.datetime(2024, 1, 2, 12, 20, 1), 5)]


def test_funnel_across_bucket_edges(spark):
    from weblens.operators.sessions import checkout_funnel_daily

    # Made-up visits: one crosses 13:00 with a cart before its first view; another views without carting.
    events = [
        ("10.0.0.1", "12:40", "/api/v2/cart/1"),
        ("10.0.0.1", "12:50", "/product/5"),
        ("10.0.0.1", "13:10", "/api/v2/cart/2"),
        ("10.0.0.1", "13:20", "/checkout?step=1"),
        ("10.0.0.2", "14:00", "/api/v2/cart/3"),
        ("10.0.0.2", "14:10", "/product/1"),
        ("10.0.0.3", "15:00", "/checkout"),
    ]
    rows = [(ip, dt.datetime(2024, 1, 2, int(hm[:2]), int(hm[3:])), path) for ip, hm, path in events]
    timed_df = spark.createDataFrame(rows, "ip string, event_time timestamp, path string")
    got = [tuple(r) for r in checkout_funnel_daily(timed_df).collect()]
    assert got == [(dt.date(2024, 1, 2), 3, 2, 1, 1)]
