"""Client behaviour models: bot classifier, k-means clustering, anomaly scores.

Features are one row per client from a single grouped aggregate over timed
lines; training and scoring run as Spark jobs (Spark ML for the classifier,
DataFrame aggregates for k-means), so nothing per client passes through the
driver.  Only model parameters (a few numbers per cluster or feature) do.
"""

import json
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions.clock import utc_hour_of_day
from weblens.functions.fields import ip_subnet, is_error_status_token
from weblens.operators.lines import declares_automation

PROFILE_FEATURES = ["log_requests", "log_paths", "log_agents", "head_share", "error_share", "referred_share"]
CLASSIFIER_FEATURES = PROFILE_FEATURES + [
    "declared_share",
    "log_span_hours",
    "paths_per_request",
    "log_requests_per_hour",
    "static_share",
    "night_share",
    "write_share",
    "subnet_declared_share",
    "subnet_error_share",
    "log_subnet_clients",
]


def _share(cond: Column) -> Column:
    return F.avg(F.coalesce(cond, F.lit(False)).cast("double"))


def behaviour_features(timed: DataFrame) -> DataFrame:
    """Per-client behaviour features from lines with an event time and an ip."""
    hour = utc_hour_of_day(F.col("event_time"))
    agg = timed.groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("path").alias("distinct_paths"),
        F.count_distinct("user_agent").alias("distinct_agents"),
        _share(F.col("method_word") == "HEAD").alias("head_share"),
        _share(is_error_status_token(F.col("status_code"))).alias("error_share"),
        _share(F.col("referrer").isNotNull() & (F.col("referrer") != "-")).alias("referred_share"),
        _share(declares_automation(F.col("user_agent"))).alias("declared_share"),
        _share(F.col("path").rlike(r"\.(js|css|png|jpg|gif|ico|svg)$") | F.col("path").startswith("/static/")).alias("static_share"),
        _share((hour >= 0) & (hour < 6)).alias("night_share"),
        _share(F.col("method_word").isin("POST", "PUT")).alias("write_share"),
        ((F.unix_seconds(F.max("event_time")) - F.unix_seconds(F.min("event_time"))) / 3600.0).alias("span_hours"),
    )
    return agg.select(
        "ip",
        "requests",
        F.log1p("requests").alias("log_requests"),
        F.log1p("distinct_paths").alias("log_paths"),
        F.log1p("distinct_agents").alias("log_agents"),
        "head_share",
        "error_share",
        "referred_share",
        "declared_share",
        F.log1p("span_hours").alias("log_span_hours"),
        (F.col("distinct_paths") / F.col("requests")).alias("paths_per_request"),
        F.log1p(F.col("requests") / (F.col("span_hours") + 1.0)).alias("log_requests_per_hour"),
        "static_share",
        "night_share",
        "write_share",
    )


def with_subnet_features(features: DataFrame) -> DataFrame:
    """Add behaviour of each client's network block (/24 or /48): declared automation, errors, clients.

    Crawler fleets spread over many addresses of one block; the block's
    aggregate behaviour exposes members whose own lines look ordinary.  A
    client's lines of each kind are its share times its requests, so the block
    is summed up from its clients and no line is read again.
    """
    block = Window.partitionBy("subnet")

    def block_share(share: str) -> Column:
        return F.sum(F.round(F.col(share) * F.col("requests"))).over(block) / F.sum("requests").over(block)

    return (
        features.withColumn("subnet", F.coalesce(ip_subnet(F.col("ip")), F.col("ip")))
        .select(
            "*",
            block_share("declared_share").alias("subnet_declared_share"),
            block_share("error_share").alias("subnet_error_share"),
            F.log1p(F.count("ip").over(block)).alias("log_subnet_clients"),
        )
        .drop("subnet")
    )


def holdout_flag(ip: Column, seed: int, fraction: float = 0.2) -> Column:
    """True for a fixed pseudo-random ``fraction`` of clients, chosen by a hash of ip and seed."""
    u = F.xxhash64(F.lit(seed), ip).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return u < F.lit(fraction)


def train_bot_classifier(features: DataFrame, labels: DataFrame, seed: int = 7) -> tuple[PipelineModel, dict]:
    """Train on 80% of labeled clients; report AUC and bot recall on the other 20%.

    ``labels`` has (ip, label) with label 'bot' or 'human'.  The model is a
    logistic regression on standardized features; classes are weighted to
    equal total weight, so the rarer bots are not drowned out.
    """
    labeled = features.join(labels.select("ip", (F.col("label") == "bot").cast("double").alias("y")), "ip")
    labeled = labeled.withColumn("_holdout", holdout_flag(F.col("ip"), seed))
    train = labeled.filter(~F.col("_holdout"))
    test = labeled.filter(F.col("_holdout"))
    bot_rate = train.agg(F.avg("y")).first()[0]
    if bot_rate is None:
        raise ValueError("no labelled client was seen, so there is nothing to learn from")
    if bot_rate in (0.0, 1.0):  # one class only: nothing to balance
        bot_rate = 0.5
    train = train.withColumn("w", F.when(F.col("y") == 1, 0.5 / bot_rate).otherwise(0.5 / (1 - bot_rate)))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=CLASSIFIER_FEATURES, outputCol="x"),
            StandardScaler(inputCol="x", outputCol="z", withMean=True),
            LogisticRegression(featuresCol="z", labelCol="y", weightCol="w", regParam=0.05),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test).withColumn("p", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(labelCol="y", rawPredictionCol="p", metricName="areaUnderROC").evaluate(scored)
    stats = scored.agg(
        F.count_if((F.col("y") == 1) & (F.col("p") >= 0.5)).alias("tp"),
        F.count_if(F.col("y") == 1).alias("pos"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    metrics = {
        "heldout_clients": stats["n"],
        "heldout_auc": auc,
        "heldout_bot_recall": (stats["tp"] / stats["pos"]) if stats["pos"] else None,
    }
    return model, metrics


def score_clients(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Bot probability and label for every client."""
    p = vector_to_array("probability")[1]
    return model.transform(features).select(
        "ip", p.alias("bot_probability"), F.when(p >= 0.5, "bot").otherwise("human").alias("label")
    )


def standardize(features: DataFrame, columns: list[str]) -> DataFrame:
    """Each column to mean 0 and population standard deviation 1 (a constant column becomes 0)."""
    stats = features.agg(
        *[F.avg(c).alias(f"m_{c}") for c in columns], *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]
    ).first()
    out = []
    for c in columns:
        mean, sd = stats[f"m_{c}"] or 0.0, stats[f"s_{c}"] or 0.0
        out.append(((F.col(c) - mean) / sd if sd > 0 else F.lit(0.0)).alias(c))
    return features.select("ip", *out)


def _nearest(columns: list[str], centres: list[list[float]]) -> Column:
    """Index of the nearest centre (squared Euclidean; the lowest index on ties)."""
    dists = [
        sum(((F.col(c) - float(v)) * (F.col(c) - float(v)) for c, v in zip(columns, centre)), F.lit(0.0))
        for centre in centres
    ]
    return F.array_min(F.array(*[F.struct(d.alias("d"), F.lit(k).alias("k")) for k, d in enumerate(dists)]))["k"]


def kmeans(points: DataFrame, columns: list[str], k: int = 8, seed: int = 11, max_iter: int = 100) -> tuple[DataFrame, list]:
    """k-means to a fixed point: every point is nearest to its own cluster's mean.

    Spark ML's k-means|| gives the starting centres; Lloyd steps then repeat
    until no point moves.  Each step is one grouped average (k rows reach the
    driver) and one projection of the points, so lineage does not grow.  An
    emptied cluster is reseeded with the point farthest from its centre.  No points give no centres.
    """
    vectors = VectorAssembler(inputCols=columns, outputCol="_v").transform(points)
    n_distinct = points.select(*columns).distinct().limit(k).count()
    k = min(k, n_distinct)
    if k == 0:
        return points.withColumn("cluster", F.lit(0)), []
    model = KMeans(featuresCol="_v", k=k, seed=seed, maxIter=max_iter, tol=0.0).fit(vectors)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    for _ in range(max_iter):
        assigned = points.withColumn("cluster", _nearest(columns, centres))
        stats = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in columns]).collect()
        means = {r["cluster"]: [float(r[c]) for c in columns] for r in stats}
        for empty in [i for i in range(len(centres)) if i not in means]:
            far = _farthest(assigned, columns, means)
            means[empty] = [float(far[c]) for c in columns]
        new = [means[i] for i in range(len(centres))]
        moved = points.filter(_nearest(columns, centres) != _nearest(columns, new)).count()
        centres = new
        if moved == 0 and len(stats) == len(centres):
            break
    else:
        raise RuntimeError(f"points still change clusters after {max_iter} steps; raise max_iter")
    return points.withColumn("cluster", _nearest(columns, centres)), centres


def anomaly_scores(features: DataFrame, columns: list[str] = CLASSIFIER_FEATURES) -> DataFrame:
    """Robust unusualness of each client against the population.

    Each feature is centred on its approximate median and scaled by its
    median absolute deviation (1.4826 x MAD estimates a standard deviation);
    the score is the root mean square of these robust z-scores, and
    ``top_feature`` names the one deviating most.
    """
    med = features.agg(*[F.percentile_approx(c, 0.5, 10000).alias(c) for c in columns]).first()
    med = {c: float(med[c] or 0.0) for c in columns}  # no clients, no median
    dev = features.select(*[F.abs(F.col(c) - F.lit(med[c])).alias(c) for c in columns])
    mad = dev.agg(
        *[F.percentile_approx(c, 0.5, 10000).alias(c) for c in columns],
        *[F.sqrt(F.avg(F.col(c) * F.col(c))).alias(f"rms_{c}") for c in columns],
    ).first()
    zs = []
    for c in columns:
        scale = 1.4826 * float(mad[c]) if mad[c] else 0.0
        if scale == 0.0:
            # Over half the clients share the median; scale by the spread around it instead.
            scale = float(mad[f"rms_{c}"] or 0.0)
        zs.append(((F.col(c) - med[c]) / scale if scale > 0 else F.lit(0.0)).alias(c))
    z = features.select("ip", *zs)
    score = F.sqrt(sum((F.col(c) * F.col(c) for c in columns), F.lit(0.0)) / len(columns))
    # Largest |z|; on ties the feature listed first wins.
    top = F.array_max(
        F.array(*[F.struct(F.abs(F.col(c)).alias("a"), F.lit(-i).alias("o"), F.lit(c).alias("f")) for i, c in enumerate(columns)])
    )
    return z.select("ip", score.alias("anomaly_score"), top["f"].alias("top_feature"))


def metrics_json(metrics: dict) -> str:
    return json.dumps({k: (None if isinstance(v, float) and math.isnan(v) else v) for k, v in metrics.items()})
