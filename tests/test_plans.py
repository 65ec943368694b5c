"""Physical plan properties: no Python evaluation, no single-task shuffles of large tables."""

import re

import pytest

from weblens.operators.incremental import HourlyReportStore
from weblens.plans import analytics, inputs, pipeline
from weblens.storage import run_dir
from weblens.streaming import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


QUERIES = [
    (pipeline, "raw_layer"),
    (pipeline, "cleansed_layer"),
    (pipeline, "curated_layer"),
    (pipeline, "hourly_per_client"),
    (pipeline, "hourly_across_clients"),
    (analytics, "client_sessions"),
    (analytics, "checkout_funnel_daily"),
    (analytics, "hot_client_share_hourly"),
    (analytics, "top_requested_paths"),
    (analytics, "client_profiles"),
    (analytics, "rolling_24h_distinct_clients"),
]


@pytest.mark.parametrize("module,name", QUERIES)
def test_no_python_evaluation(spark, small_dir, module, name):
    text = plan_text(getattr(module, name)(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["raw_layer", "cleansed_layer", "curated_layer"])
def test_detail_layers_never_shuffle_to_one_task(spark, small_dir, name):
    assert "SinglePartition" not in plan_text(getattr(pipeline, name)(spark, small_dir))


def test_per_client_rows_never_shuffle_to_one_task(spark, small_dir):
    # A single-task exchange may only carry per-partition row counts (keyed by the partition id).
    text = plan_text(pipeline.hourly_per_client(spark, small_dir))
    lines = text.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = "\n".join(lines[i + 1 : i + 4])
            assert re.search(r"HashAggregate\(keys=\[_p#\d+\]", below), below


def test_tokens_are_built_once_per_line(spark, small_dir):
    text = plan_text(pipeline.hourly_across_clients(spark, small_dir))
    assert text.count("regexp_extract_all") == 2


@pytest.mark.parametrize("name", ["client_sessions", "checkout_funnel_daily", "peak_concurrent_visits", "exact_size_median_daily", "weekday_hour_profile", "campaign_conversions"])
def test_lines_are_read_once(spark, small_dir, name):
    # Adaptive plans show a repeated shuffle before it is reused, so they are off here.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert plan_text(getattr(analytics, name)(spark, small_dir)).count("FileScan") == 1
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_hourly_clients_shuffle_no_long_texts(spark, small_dir):
    plan = plan_text(analytics.approx_distinct_clients_hourly(spark, small_dir))
    shuffled = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    assert shuffled and not any("user_agent" in keys or "referrer" in keys for keys in shuffled)


def test_stored_reports_shuffle_no_long_texts(spark, small_dir):
    store = HourlyReportStore(spark, run_dir(spark, "t-slim"))
    store.merge(inputs.raw_rows(spark, small_dir), 0)
    days = [r.day for r in store.records.read().select("day").distinct().collect()]
    counted = store.counted(days)
    assert counted.count() == store.per_client().count() > 0
    shuffled = re.findall(r"Exchange hashpartitioning\((.*)", plan_text(counted))
    assert shuffled and not any("user_agent" in keys or "referrer" in keys for keys in shuffled)


def test_streamed_times_are_parsed_once(spark, small_dir):
    lines = jobs._timed(inputs.access_lines(spark, small_dir)).select("event_time")
    assert lines._jdf.queryExecution().executedPlan().toString().count("gettimestamp") == 1
