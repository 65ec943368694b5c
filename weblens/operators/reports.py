"""The two hourly method reports and their variants.

per client  one row per (day_hour, ip): PUT, POST and HEAD counts
across      one row per day_hour: number of per-client rows and the sums

Hour buckets are the text 'MM-dd-yyyy HH' of the written clock, so ids follow
text order (month first); a chronological variant orders by the parsed hour.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.functions.times import day_hour, hour_start_of_day_hour
from weblens.operators.numbering import number_by_range, number_small_table
from weblens.schemas import ACROSS_COLUMNS, COUNTED_METHODS, MISSING_TEXT, PER_CLIENT_COLUMNS


def count_methods(df: DataFrame, keys: list, methods: dict[str, str] = COUNTED_METHODS) -> DataFrame:
    """Conditional count per method for each group; 0 when a group has none."""
    return df.groupBy(*keys).agg(*[F.count_if(F.col("method") == F.lit(m)).alias(name) for name, m in methods.items()])


def per_client_counts(curated: DataFrame, methods: dict[str, str] = COUNTED_METHODS) -> DataFrame:
    """Unnumbered per-client report: method counts by (day_hour, ip).

    Clients with only other methods keep an all-zero row.  Partial
    aggregation before the shuffle absorbs very busy clients.
    """
    with_hour = curated.select(day_hour(F.col("datetime")).alias("day_hour"), "ip", "method")
    return count_methods(with_hour, ["day_hour", "ip"], methods)


def across_counts(per_client: DataFrame, methods: dict[str, str] = COUNTED_METHODS) -> DataFrame:
    """Unnumbered hourly report: per-client rows and summed counts per day_hour."""
    return per_client.groupBy("day_hour").agg(
        F.count(F.lit(1)).alias("no_of_clients"),
        *[F.sum(name).cast("long").alias(name) for name in methods],
    )


def sort_by_hour(df: DataFrame, chronological: bool = False) -> DataFrame:
    """Global sort by the hour bucket: as text, or by the parsed hour ('Na' last)."""
    if chronological:
        return df.orderBy(hour_start_of_day_hour(F.col("day_hour")).asc_nulls_last(), F.col("day_hour"))
    return df.orderBy("day_hour")


def hourly_reports(curated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both numbered reports from curated rows: (per client, across clients).

    Per-client ids come from a range-partitioned numbering, so an hour with
    very many clients is spread over many tasks; the hourly report has one
    row per hour and is numbered directly.
    """
    per_client = per_client_counts(curated)
    across = across_counts(per_client)
    numbered_per_client = number_by_range(per_client, ["day_hour", "ip"]).select(*PER_CLIENT_COLUMNS)
    numbered_across = number_small_table(across, [F.col("day_hour")]).select(*ACROSS_COLUMNS)
    return numbered_per_client, numbered_across


def hourly_per_client(curated: DataFrame) -> DataFrame:
    """Per-client hourly report numbered 0..n-1 by day_hour, then ip."""
    return hourly_reports(curated)[0]


def hourly_across_clients(curated: DataFrame) -> DataFrame:
    """Hourly report across clients numbered 0..n-1 by day_hour."""
    across = across_counts(per_client_counts(curated))
    return number_small_table(across, [F.col("day_hour")]).select(*ACROSS_COLUMNS)


def chronological_hourly_report(curated: DataFrame) -> DataFrame:
    """Across-client report with hour_start, numbered in true time order ('Na' last)."""
    across = across_counts(per_client_counts(curated)).withColumn(
        "hour_start", hour_start_of_day_hour(F.col("day_hour"))
    )
    numbered = number_small_table(across, [F.col("hour_start").asc_nulls_last(), F.col("day_hour")])
    return numbered.select(*ACROSS_COLUMNS, "hour_start")


def hourly_all_methods(curated_unrewritten: DataFrame) -> DataFrame:
    """Requests and distinct clients per (day_hour, method as written)."""
    return (
        curated_unrewritten.select(day_hour(F.col("datetime")).alias("day_hour"), "method", "ip")
        .groupBy("day_hour", "method")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("clients"))
    )


def hourly_bytes_per_client(curated: DataFrame) -> DataFrame:
    """Requests, kilobytes served and responses of unknown size per (day_hour, ip).

    Same grain and hour buckets as the per-client method report, so both can
    be joined on (day_hour, ip); 'Na' hours are kept.
    """
    return (
        curated.select(day_hour(F.col("datetime")).alias("day_hour"), "ip", "size")
        .groupBy("day_hour", "ip")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.coalesce(F.sum("size"), F.lit(0.0)).alias("kb_served"),
            F.count_if(F.col("size").isNull()).alias("unknown_size"),
        )
    )


def hourly_bytes_by_status(cleansed: DataFrame) -> DataFrame:
    """Requests, kilobytes served and responses of unknown size per (day_hour, status class).

    Classes are '1xx' to '5xx'; codes outside them and unknown ones are 'other'.
    """
    code = F.col("status_code")
    status_class = F.when(code.between(100, 599), F.concat(F.floor(code / 100).cast("string"), F.lit("xx"))).otherwise(F.lit("other"))
    hour = F.coalesce(day_hour(F.col("datetime")), F.lit(MISSING_TEXT))
    return (
        cleansed.select(hour.alias("day_hour"), status_class.alias("status_class"), "size")
        .groupBy("day_hour", "status_class")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.coalesce(F.sum("size"), F.lit(0.0)).alias("kb_served"),
            F.count_if(F.col("size").isNull()).alias("unknown_size"),
        )
    )
