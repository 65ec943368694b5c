"""Incremental maintenance of the hourly reports over delivery batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.operators.incremental import HourlyReportStore, split_by_received_at
from weblens.operators.layers import raw_layer
from weblens.plans import inputs
from weblens.sources.logs import access_log_tokens
from weblens.storage import run_dir


def default_cuts(lines: DataFrame, pieces: int = 4) -> list:
    """Cut times splitting the received_at range into ``pieces`` equal spans (one small aggregate)."""
    lo, hi = lines.agg(F.min("received_at"), F.max("received_at")).first()
    if lo is None:
        return []
    step = (hi - lo) / pieces
    return [lo + step * i for i in range(1, pieces)]


def merge_batches(spark: SparkSession, data_dir: str, cuts: list | None = None, root: str | None = None) -> HourlyReportStore:
    """Merge the delivery batches of ``access_lines`` one after another into a report store."""
    lines = inputs.access_lines(spark, data_dir)
    cuts = default_cuts(lines) if cuts is None else cuts
    store = HourlyReportStore(spark, root or run_dir(spark, "hourly-store"))
    for batch_id, batch in enumerate(split_by_received_at(lines, cuts)):
        store.merge(raw_layer(access_log_tokens(batch)), batch_id)
    return store


def incremental_hourly_merge(spark: SparkSession, data_dir: str, cuts: list | None = None) -> DataFrame:
    """The hourly report table after merging every delivery batch."""
    return merge_batches(spark, data_dir, cuts).hourly()


def incremental_per_client_merge(spark: SparkSession, data_dir: str, cuts: list | None = None) -> DataFrame:
    """The per-client hourly table after merging every delivery batch."""
    return merge_batches(spark, data_dir, cuts).per_client()
