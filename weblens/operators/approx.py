"""Distinct counts with bounded memory that are exact for small groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_estimate(df: DataFrame, keys: list[str], col: str, out: str, lg_nominal_entries: int = 14) -> DataFrame:
    """Per group of ``keys``: row count ``requests`` and distinct non-NULL ``col`` values as ``out``.

    A theta sketch keeps at most 2^``lg_nominal_entries`` hashes per group:
    below that many distinct values it holds them all and the count is exact;
    above, the relative standard error is about 1/sqrt(2^lg) (0.8% at 14).
    Sketches merge before the shuffle, so one pass over the input suffices
    and no (group, value) pairs are shuffled.
    """
    sketch = F.theta_sketch_agg(col, lg_nominal_entries)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("requests"),
        F.theta_sketch_estimate(sketch).cast("double").alias(out),
    )
