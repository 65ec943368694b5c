"""The per-client hourly report as one CSV file per day, for readers who load single days."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weblens.schemas import COUNTED_METHODS, MISSING_TEXT

REPORT_SCHEMA = ", ".join(["day_hour string", "ip string", *[f"{name} long" for name in COUNTED_METHODS]])
# Quotes inside values are doubled, so that backslashes stand for themselves; spaces and tabs stay.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_daily_files(report: DataFrame, path: str) -> None:
    """Write rows of the per-client report to ``day=MM-dd-yyyy`` folders of one file each, sorted by hour and ip.

    Rows without a valid hour go to ``day=Na``.  Files of the days in ``report`` are
    replaced; those of other days stay.  Days are written side by side, each by one
    task, since a file in order has one writer.
    """
    hour = F.col("day_hour")
    day = F.when(hour == MISSING_TEXT, hour).otherwise(F.substring(hour, 1, 10))
    dated = report.select("day_hour", "ip", *COUNTED_METHODS, day.alias("day"))
    files = dated.repartition("day").sortWithinPartitions("day", "day_hour", "ip").write.partitionBy("day")
    files.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**CSV_OPTIONS).csv(path)


def read_daily_files(spark: SparkSession, path: str) -> DataFrame:
    """All delivered rows with their day and their position in its file, from 1."""
    stored = spark.read.schema(f"{REPORT_SCHEMA}, day string").options(**CSV_OPTIONS).csv(path)
    placed = stored.select("*", F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"))
    position = F.row_number().over(Window.partitionBy("day").orderBy("block", "line")).cast("long")
    return placed.select("day", position.alias("position"), "day_hour", "ip", *COUNTED_METHODS)
