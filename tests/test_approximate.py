"""Approximate and sampling queries within their stated error bounds of exact answers."""

import math

from pyspark.sql import functions as F

from weblens.functions.times import day_hour
from weblens.plans import analytics, inputs


def test_distinct_clients_estimate_within_five_percent(spark, odd_dir):
    got = {r.day_hour: (r.requests, r.clients_estimate) for r in analytics.approx_distinct_clients_hourly(spark, odd_dir).collect()}
    cleansed = inputs.cleansed_rows(spark, odd_dir).filter(F.col("datetime").isNotNull())
    exact = cleansed.groupBy(day_hour(F.col("datetime")).alias("h")).agg(F.count("*").alias("n"), F.count_distinct("ip").alias("c"))
    for r in exact.collect():
        requests, estimate = got[r.h]
        assert requests == r.n
        assert abs(estimate - r.c) <= max(0.05 * r.c, 0.5 if r.c <= 100 else 0)


def test_distinct_paths_estimate_within_five_percent(spark, odd_dir):
    got = {r.day: r.paths_estimate for r in analytics.approx_distinct_paths_daily(spark, odd_dir).collect()}
    from weblens.functions.clock import utc_date

    exact = inputs.timed_lines(spark, odd_dir, require_ip=False).groupBy(utc_date(F.col("event_time")).alias("d")).agg(
        F.count_distinct("path").alias("c")
    )
    for r in exact.collect():
        assert abs(got[r.d] - r.c) <= 0.05 * r.c


def test_size_percentiles_within_one_percent_rank(spark, odd_dir):
    got = {r.day_hour: r for r in analytics.approx_size_percentiles_hourly(spark, odd_dir).collect()}
    cleansed = inputs.cleansed_rows(spark, odd_dir).filter(F.col("datetime").isNotNull())
    sizes = cleansed.groupBy(day_hour(F.col("datetime")).alias("h")).agg(F.sort_array(F.collect_list("size")).alias("s"))
    for r in sizes.collect():
        row = got[r.h]
        values = r.s
        n = len(values)
        assert row.sized == n
        for q, v in [(0.5, row.p50), (0.95, row.p95), (0.99, row.p99)]:
            if n == 0:
                assert v is None
                continue
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r.h, q, v)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_frequent_clients_are_exactly_the_heavy_hitters(spark, odd_dir):
    got = {r.ip: r.requests_estimate for r in analytics.approx_frequent_clients(spark, odd_dir).collect()}
    known = inputs.cleansed_rows(spark, odd_dir).filter(F.col("ip").isNotNull())
    total = known.count()
    counts = {r.ip: r["count"] for r in known.groupBy("ip").count().collect()}
    for ip, c in counts.items():
        if c >= 0.01 * total:
            assert ip in got
        if c < 0.009 * total:
            assert ip not in got
    for ip, est in got.items():
        assert abs(est - counts[ip]) <= 0.001 * total


def test_line_sample_is_reproducible_and_sized_by_law(spark, odd_dir):
    a = analytics.line_sample(spark, odd_dir, fraction=0.05, seed=3)
    b = analytics.line_sample(spark, odd_dir, fraction=0.05, seed=3)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert rows_a == sorted(tuple(r) for r in b.collect())
    population = inputs.access_lines(spark, odd_dir).dropDuplicates(["log_file", "line_no"])
    n = population.count()
    p = 0.05
    assert abs(len(rows_a) - n * p) <= 5 * math.sqrt(n * p * (1 - p))
    keys = {(r[0], r[1]) for r in rows_a}
    assert len(keys) == len(rows_a)
    assert population.join(a.select("log_file", "line_no"), ["log_file", "line_no"], "left_semi").count() == len(rows_a)
    per_file = {r.log_file: r["count"] for r in population.groupBy("log_file").count().collect()}
    sampled = {r.log_file: r["count"] for r in a.groupBy("log_file").count().collect()}
    for f, m in per_file.items():
        assert abs(sampled.get(f, 0) - m * p) <= 5 * math.sqrt(m * p * (1 - p)) + 1


def test_distinct_estimate_exact_small_and_close_large(spark):
    from weblens.operators.approx import distinct_estimate

    df = spark.range(60000).select(
        (F.col("id") % 3).alias("g"),
        F.when(F.col("id") % 11 == 0, None).otherwise((F.col("id") % (F.col("id") % 3 * 20000 + 5)).cast("string")).alias("v"),
    )
    got = {r.g: (r.requests, r.n) for r in distinct_estimate(df, ["g"], "v", "n").collect()}
    exact = {r.g: r.c for r in df.groupBy("g").agg(F.count_distinct("v").alias("c")).collect()}
    assert got[0] == (20000, exact[0])
    for g in (1, 2):
        assert abs(got[g][1] - exact[g]) <= 0.05 * exact[g]


def test_frequent_clients_stay_within_bounds_when_the_sketch_is_full(spark):
    from weblens.operators.traffic import frequent_clients

    # Made-up addresses: ten busy clients of different size among 100,000 rare ones.
    lines = spark.range(200_000).select(F.when(F.col("id") % 2 == 0, F.concat(F.lit("rare-"), "id")).otherwise(F.concat(F.lit("busy-"), F.floor(F.sqrt(F.col("id") % 100)))).alias("ip"))
    counts = {r.ip: r["count"] for r in lines.groupBy("ip").count().where("count > 1000").collect()}
    got = {r.ip: r.requests_estimate for r in frequent_clients(lines.repartition(8), 0.01).collect()}
    assert {ip for ip, n in counts.items() if n >= 2000} <= set(got) <= {ip for ip, n in counts.items() if n >= 1800}
    assert all(0 <= estimate - counts[ip] <= 200 for ip, estimate in got.items())


def test_daily_median_of_many_sizes(spark):
    from statistics import median

    from weblens.operators.traffic import exact_size_median_daily

    # Made-up days: widely spread sizes, an even and an odd number of rows, one size, and none at all.
    days = {"01-02-2024": [k * k * 7.31 % 90_000 for k in range(1001)], "01-03-2024": [0.0, 0.01, 1_000_000.5, 2_147_483.65], "01-04-2024": [5.5, None], "01-05-2024": [None]}
    days = {day: [None if s is None else round(s, 2) for s in sizes] for day, sizes in days.items()}
    rows = spark.createDataFrame([(f"{day}:00:00:00", s) for day, sizes in days.items() for s in sizes], "datetime string, size double")
    found = {r.day.strftime("%m-%d-%Y"): r for r in exact_size_median_daily(rows).collect()}
    assert found.keys() == days.keys()
    for day, sizes in days.items():
        known = [s for s in sizes if s is not None]
        assert found[day].sized == len(known)
        if known:
            assert math.isclose(found[day].median_kb, median(known))
            assert math.isclose(found[day].mean_kb, sum(known) / len(known))
        else:
            assert found[day].median_kb is None and found[day].mean_kb is None
