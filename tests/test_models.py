"""Models against brute-force versions, their defining properties, or held-out accuracy."""

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from weblens.operators import behaviour, forecast, graph
from weblens.operators import lines as line_ops
from weblens.plans import inputs, models


def test_page_rank_matches_dense_power_iteration(spark, odd_dir):
    edges = models.navigation_edges(spark, odd_dir)
    got = {r.path: r.rank for r in graph.page_rank(edges).collect()}
    e = edges.collect()
    nodes = sorted({r.src for r in e} | {r.dst for r in e})
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for r in e:
        m[idx[r.dst], idx[r.src]] += r.weight
    out = m.sum(axis=0)
    dangling = out == 0
    m[:, ~dangling] /= out[~dangling]
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = 0.15 / n + 0.85 * (m @ rank + rank[dangling].sum() / n)
        if np.abs(new - rank).sum() < 1e-13:
            break
        rank = new
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[p] - rank[idx[p]]) for p in nodes) < 1e-9


def test_page_rank_counts_self_loops_and_dangling_nodes(spark):
    edges = spark.createDataFrame([("/a", "/a", 1.0), ("/a", "/b", 3.0), ("/b", "/c", 1.0)], "src string, dst string, weight double")
    got = {r.path: r.rank for r in graph.page_rank(edges).collect()}
    assert set(got) == {"/a", "/b", "/c"}
    assert abs(sum(got.values()) - 1) < 1e-9
    assert got["/c"] > got["/b"] > got["/a"]


def test_kmeans_reaches_a_fixed_point(spark, odd_dir):
    clusters = models.client_clustering(spark, odd_dir)
    features = behaviour.standardize(behaviour.behaviour_features(inputs.timed_lines(spark, odd_dir)), behaviour.PROFILE_FEATURES)
    pdf = features.join(clusters, "ip").toPandas()
    x = pdf[behaviour.PROFILE_FEATURES].to_numpy()
    labels = pdf["cluster"].to_numpy()
    ks = sorted(set(labels))
    assert len(ks) == 8
    means = np.array([x[labels == k].mean(axis=0) for k in ks])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), [ks.index(k) for k in labels]]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-6) + 1e-12)


def test_bot_classifier_heldout_quality_and_repeatability(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    scores, metrics = models.train_and_score(spark, d)
    assert metrics["heldout_auc"] >= 0.9
    assert metrics["heldout_bot_recall"] >= 0.7
    again, _ = models.train_and_score(spark, d)
    a = {r.ip: r.bot_probability for r in scores.collect()}
    b = {r.ip: r.bot_probability for r in again.collect()}
    assert a.keys() == b.keys()
    assert max(abs(a[k] - b[k]) for k in a) < 1e-9
    assert all(0.0 <= p <= 1.0 for p in a.values())


def test_anomaly_score_ranks_planted_outlier_first(spark):
    # Made-up client profiles: many similar clients and one extreme one.
    rng = np.random.default_rng(0)
    rows = [(f"10.0.0.{i}", *map(float, rng.normal(0.5, 0.05, 3))) for i in range(200)]
    rows.append(("10.9.9.9", 5.0, 0.5, 0.5))
    df = spark.createDataFrame(rows, "ip string, a double, b double, c double")
    top = behaviour.anomaly_scores(df, ["a", "b", "c"]).orderBy(F.desc("anomaly_score")).first()
    assert top.ip == "10.9.9.9" and top.top_feature == "a"


def test_forecast_beats_flat_mean_on_held_out_day(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    series = line_ops.hourly_series(inputs.timed_lines(spark, d, require_ip=False)).cache()
    days = sorted({r.hour_start.date() for r in series.collect()})
    errors, flat_errors = [], []
    for held in days[-6:-1]:
        pred = {r.hour_start: r.forecast_requests for r in forecast.forecast_next_day(series, until=held - dt.timedelta(days=1)).collect()}
        actual = {r.hour_start: r.requests for r in series.filter(F.to_date("hour_start") == F.lit(held)).collect()}
        past = [r.requests for r in series.filter(F.to_date("hour_start") < F.lit(held)).collect()]
        assert set(pred) == set(actual)
        errors += [abs(pred[h] - actual[h]) for h in actual]
        flat_errors += [abs(np.mean(past) - actual[h]) for h in actual]
    assert np.mean(errors) < np.mean(flat_errors)


def test_block_behaviour_is_summed_up_from_its_clients(spark):
    # Made-up lines: two clients of one block, one declared crawler, and a client elsewhere.
    lines = [("10.0.0.1", "curl/8", "404"), ("10.0.0.1", "curl/8", "200"), ("10.0.0.1", "a", "200"), ("10.0.0.2", "a", "500"), ("10.0.1.1", "a", "200")]
    timed = spark.createDataFrame([(ip, agent, status, "/", "GET", "-", dt.datetime(2024, 1, 2)) for ip, agent, status in lines], "ip string, user_agent string, status_code string, path string, method_word string, referrer string, event_time timestamp")
    features = behaviour.with_subnet_features(behaviour.behaviour_features(timed))
    found = {r.ip: (r.subnet_declared_share, r.subnet_error_share, round(float(np.expm1(r.log_subnet_clients)))) for r in features.collect()}
    assert found == {"10.0.0.1": (0.5, 0.5, 2), "10.0.0.2": (0.5, 0.5, 2), "10.0.1.1": (0.0, 0.0, 1)}
