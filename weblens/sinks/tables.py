"""Managed catalog tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def save_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
    """Create a managed table; fails when a table of that name already exists."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def overwrite_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> None:
    """Replace a managed table and its rows in one write, creating it when missing.

    ``df`` must not read from the table it replaces.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def count_table_rows(spark: SparkSession, name: str) -> DataFrame:
    """One row: the table's name and its row count."""
    return spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count"
    )
