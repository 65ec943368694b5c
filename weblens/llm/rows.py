"""Storing and numbering rows of large tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from weblens.storage import run_dir

#: Rows that one task numbers.
ROWS_PER_CELL = 50_000
#: Makes Spark delete a query's shuffle files when it ends, not when the driver happens to collect its garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside delete their shuffle files at their end."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """The rows, written once to the session's shared folder and read back.

    Cuts the lineage: losing an executor never repeats the work above, and the
    shuffle files behind the rows can go at once.
    """
    path = f"{run_dir(rows.sparkSession, purpose)}/rows"
    with shuffles_deleted(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def number_within(rows: DataFrame, group: str, order: list[str], output: str) -> DataFrame:
    """Rows with a long column ``output``: gapless numbers from 0 within each group.

    Large groups are dealt over hash cells of ``order``, each numbered by
    itself from where the cells before it end, so no task sees a whole group.
    ``order`` should tell rows apart; rows equal in it share a cell.  The input
    is read three times: give a stored or cheap table with few groups.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.count("*") / ROWS_PER_CELL).alias("__cells"))
    cell = F.pmod(F.xxhash64(*order), F.col("__cells")).alias("__cell")
    dealt = rows.join(F.broadcast(sizes), rows[group].eqNullSafe(sizes[group])).drop(sizes[group]).withColumn("__cell", cell)
    counts = dealt.groupBy(group, "__cell").agg(F.count("*").alias("__rows"))
    before = Window.partitionBy(group).orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col(group).alias("__group"), F.col("__cell").alias("__at"), F.coalesce(F.sum("__rows").over(before), F.lit(0)).alias("__start")
    )
    inside = Window.partitionBy(group, "__cell").orderBy(*order)
    numbered = dealt.withColumn("__number", F.row_number().over(inside))
    joined = numbered.join(F.broadcast(starts), numbered[group].eqNullSafe(starts["__group"]) & (numbered["__cell"] == starts["__at"]))
    kept = [F.col(f"`{c}`") for c in rows.columns if c.lower() != output.lower()]
    return joined.select(*kept, (F.col("__start") + F.col("__number") - 1).alias(output))
