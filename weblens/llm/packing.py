"""Packing: batches of similar length with the least padding.

A histogram of all lengths goes through dynamic programming, which finds the
bucket bounds with the least padding overall.  Inside each bucket, batches are
filled up to a token budget, padding included.
"""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weblens.llm.expressions import table
from weblens.llm.rows import number_within, stored

#: Lengths share a histogram bar when they differ by less than one part in so many.
RESOLUTION = 128


def bar_of(length: Column) -> Column:
    """Histogram bar: exact for short lengths, and a fixed number of bars per doubling beyond."""
    power = F.greatest(F.floor(F.log2(F.greatest(length, F.lit(1)).cast("double"))).cast("int"), F.lit(7))
    step = F.expr("cast(1 as bigint)") * F.pow(F.lit(2.0), power - 7).cast("long")
    return (F.ceil(length / step) * step).cast("long")


def bucket_bounds(tops: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Longest length of each of at most ``buckets`` buckets, with the least padding.

    ``tops`` are ascending lengths and ``counts`` their rows.
    """
    if not len(tops):
        return []
    before = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    cost = tops[:, None] * (before[1:, None] - before[None, :-1])
    cost[np.triu_indices(len(tops), 1)] = np.inf
    best, choices = cost[:, 0], []
    for _ in range(min(buckets, len(tops)) - 1):
        total = cost[:, 1:] + best[None, :-1]
        at = total.argmin(1) if total.shape[1] else np.zeros(len(tops), int)
        value = total[np.arange(len(tops)), at]
        choices.append(np.where(value < best, at, -1))
        best = np.minimum(best, value)
    bounds, end = [], len(tops) - 1
    for choice in reversed(choices):
        if choice[end] >= 0:
            bounds.append(int(tops[end]))
            end = int(choice[end])
    return [*bounds, int(tops[end])][::-1]


def pack(rows: DataFrame, length: str, order: list[str], budget: int, buckets: int = 16) -> DataFrame:
    """Rows with ``bucket``, ``padded_length``, ``batch`` (numbered within the bucket) and ``position``.

    A batch holds at most ``budget`` tokens, padding included; a row longer than
    that makes a batch of its own and is never cut.  NULL lengths count as 0.
    ``order`` should tell rows apart.  The rows are read several times: give a
    stored table.  Columns of the same names are replaced.
    """
    size = F.coalesce(F.col(length), F.lit(0))
    bars = rows.select(size.alias("n")).groupBy(bar_of(F.col("n")).alias("bar")).agg(F.max("n").alias("top"), F.count("*").alias("rows")).collect()
    bars = sorted(bars, key=lambda b: b["top"])
    bounds = bucket_bounds(np.array([b["top"] for b in bars], float), np.array([b["rows"] for b in bars]), buckets)
    kept = [F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("bucket", "padded_length", "batch", "position")]
    bucket = reduce(lambda a, b: a + (size > b).cast("int"), bounds[:-1], F.lit(0))
    numbered = number_within(rows.select(*kept, bucket.alias("bucket")), "bucket", order, "position")
    padded = F.get(F.array(*map(F.lit, bounds or [0])), F.col("bucket")).cast("long")
    capacity = F.greatest(F.floor(F.lit(budget) / F.greatest(padded, F.lit(1))), F.lit(1)).cast("long")
    return numbered.select(
        *kept, "bucket", padded.alias("padded_length"), F.floor(F.col("position") / capacity).alias("batch"), (F.col("position") % capacity).alias("position")
    )


def _bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_tokens")


def pack_documents(documents: DataFrame, budget: int = 1 << 20, buckets: int = 16) -> DataFrame:
    """Batches of documents for a byte-level model, whose tokens are the bytes of the text."""
    sized = documents.select("doc_id", _bytes(), F.xxhash64("text").alias("text_hash"))
    return pack(stored(sized, "packing"), "n_tokens", ["text_hash", "doc_id"], budget, buckets).drop("text_hash")


def pack_whole_documents(documents: DataFrame, budget: int = 1 << 20, buckets: int = 16) -> DataFrame:
    """Documents with all their columns, and the batch and place of each beside them.

    Only lengths and hashes go through the packing; the texts join their places at
    its end.  Rows equal in id and text are interchangeable and share out their
    places.  Columns named ``n_tokens`` or like a column of ``pack`` are replaced.
    """
    added = ["n_tokens", "bucket", "padded_length", "batch", "position"]
    kept = [c for c in documents.columns if c.lower() not in added]
    key = ["__id", "__text", "__copy"]
    alike = Window.partitionBy(*key[:2]).orderBy(F.lit(0))
    marked = documents.select(*[F.col(f"`{c}`") for c in kept], _bytes().alias("__bytes"), F.xxhash64(F.col("doc_id"), F.lit("id")).alias("__id"), F.xxhash64("text").alias("__text"))
    numbered = stored(marked.withColumn("__copy", F.row_number().over(alike)), "packing")
    places = pack(numbered.select(*key, F.col("__bytes").alias("n_tokens")), "n_tokens", ["__text", "__id", "__copy"], budget, buckets)
    return numbered.join(places, key).select(*[F.col(f"`{c}`") for c in kept], *added)


def document_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length bucket, batch and place of every document."""
    return pack_documents(table(spark, data_dir, "documents"))
