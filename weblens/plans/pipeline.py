"""The layer jobs and hourly reports as queries over the landed tables.

Layers built from delivered lines read ``access_lines``; the cleansed and
curated queries over hand-off data read the raw records a second collector
delivers in ``raw_log_details``.
"""

from pyspark.sql import DataFrame, SparkSession

from weblens.operators import layers, reports
from weblens.plans import inputs
from weblens.sources.logs import access_log_tokens as tokenize_lines


def access_log_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines as log_file, line_no and the ten positional tokens."""
    return tokenize_lines(inputs.access_lines(spark, data_dir))


def raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw job over the delivered lines."""
    return inputs.raw_rows(spark, data_dir)


def whole_value_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw job that marks only a lone '-' referrer as 'Null'."""
    return inputs.raw_rows(spark, data_dir, whole_value_referrer=True)


def cleansed_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed job over the raw hand-off records."""
    return layers.cleansed_layer(inputs.handoff_raw(spark, data_dir))


def referrer_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed rows of the raw hand-off with the referrer_present flag."""
    return layers.cleansed_layer(inputs.handoff_raw(spark, data_dir), with_referrer_flag=True)


def curated_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows of the raw hand-off records."""
    return layers.curated_from_raw(inputs.handoff_raw(spark, data_dir))


def hourly_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-client hourly report over the delivered lines."""
    return reports.hourly_per_client(inputs.curated_rows(spark, data_dir))


def hourly_across_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly report across clients over the delivered lines."""
    return reports.hourly_across_clients(inputs.curated_rows(spark, data_dir))


def handoff_hourly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly report across clients over the raw hand-off records."""
    return reports.hourly_across_clients(layers.curated_from_raw(inputs.handoff_raw(spark, data_dir)))


def chronological_hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly report across clients numbered in true time order."""
    return reports.chronological_hourly_report(inputs.curated_rows(spark, data_dir))


def hourly_all_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly requests and clients for every method as written."""
    return reports.hourly_all_methods(inputs.curated_rows(spark, data_dir, rewrite_method=False))


def hourly_bytes_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kilobytes served per client and written hour over the delivered lines."""
    return reports.hourly_bytes_per_client(inputs.curated_rows(spark, data_dir))


def hourly_bytes_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kilobytes served per written hour and status class over the delivered lines."""
    return reports.hourly_bytes_by_status(inputs.cleansed_rows(spark, data_dir))
