"""Bot scoring, clustering, anomaly scores, page ranking and forecasting over the landed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.operators import behaviour, forecast, graph, traffic
from weblens.operators import lines as line_ops
from weblens.operators.lines import DEFAULT_SITE_HOST
from weblens.plans import inputs
from weblens.plans.analytics import PROFILE_COLUMNS
from weblens.sources.tables import read_table
from weblens.storage import run_dir, shared_dir


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)
    timed = inputs.timed_lines(spark, data_dir, PROFILE_COLUMNS)
    return behaviour.with_subnet_features(behaviour.behaviour_features(timed)).checkpoint(eager=True)


def train_and_score(spark: SparkSession, data_dir: str, seed: int = 7, model_dir: str | None = None) -> tuple[DataFrame, dict]:
    """Train the bot classifier on current labels, save it with its held-out metrics, and score all clients."""
    features = _features(spark, data_dir)
    labels = traffic.current_ip_labels(read_table(spark, data_dir, "ip_labels"))
    model, metrics = behaviour.train_bot_classifier(features, labels, seed)
    model_dir = model_dir or run_dir(spark, "bot-classifier")
    model.write().overwrite().save(f"{model_dir}/model")
    spark.createDataFrame([(behaviour.metrics_json(metrics),)], "metrics string").coalesce(1).write.mode("overwrite").text(
        f"{model_dir}/metrics"
    )
    return behaviour.score_clients(model, features), metrics


def bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bot probability and label for every client seen with a valid time; none when no client was."""
    if inputs.timed_lines(spark, data_dir, ["ip"]).isEmpty():
        return spark.createDataFrame([], "ip string, bot_probability double, label string")
    return train_and_score(spark, data_dir)[0]


def client_clustering(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """k-means clusters of standardized client profiles; the centres are saved beside the run."""
    features = _features(spark, data_dir)
    points = behaviour.standardize(features, behaviour.PROFILE_FEATURES).checkpoint(eager=True)
    assigned, centres = behaviour.kmeans(points, behaviour.PROFILE_FEATURES, k)
    rows = [(i, *map(float, c)) for i, c in enumerate(centres)]
    schema = "cluster int, " + ", ".join(f"{c} double" for c in behaviour.PROFILE_FEATURES)
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(run_dir(spark, "cluster-centres"))
    return assigned.select("ip", F.col("cluster").cast("int").alias("cluster"))


def client_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust anomaly score of each client's behaviour, with the most deviant feature."""
    return behaviour.anomaly_scores(_features(spark, data_dir))


def navigation_edges(spark: SparkSession, data_dir: str, site_host: str = DEFAULT_SITE_HOST) -> DataFrame:
    transitions = line_ops.referrer_path_transitions(inputs.lines(spark, data_dir, ["ip", "referrer", "path"]), site_host)
    return transitions.select(F.col("from_path").alias("src"), F.col("to_path").alias("dst"), F.col("transitions").cast("double").alias("weight"))


def page_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of site pages over internal navigation."""
    return graph.page_rank(navigation_edges(spark, data_dir))


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of the next day's hourly requests (UTC) from the observed hourly series."""
    series = line_ops.hourly_series(inputs.timed_lines(spark, data_dir, [], require_ip=False))
    return forecast.forecast_next_day(series)
