"""Keeping reports current batch by batch, restart-safe without a table format.

Each batch's facts (distinct records, distinct lines) are stored partitioned
by a time bucket and by batch id, written with dynamic partition overwrite:
a batch that runs again after a failure overwrites its own files.  Reports
are then recomputed for the time buckets the batch touched, from every fact
stored for those buckets.  Every write is a pure function of what is already
stored, so a crash at any point followed by a rerun converges to the same
tables, and merging a batch twice changes nothing.  Work per batch is
proportional to the buckets it touches, not to the whole history.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weblens.functions.fields import remap_method
from weblens.functions.times import day_hour, written_datetime
from weblens.operators.layers import distinct_record_fields, fill_missing
from weblens.operators.reports import across_counts, count_methods
from weblens.sinks.files import write_partitioned
from weblens.storage import path_exists


class PartitionedFacts:
    """Facts stored under ``path`` partitioned by ``bucket`` and ``batch_id``."""

    def __init__(self, spark: SparkSession, path: str, bucket: str, schema: T.StructType):
        self.spark = spark
        self.path = path
        self.bucket = bucket
        self.schema = T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])

    def add(self, facts: DataFrame, batch_id: int) -> None:
        write_partitioned(facts.withColumn("batch_id", F.lit(batch_id).cast("long")), self.path, [self.bucket, "batch_id"])

    def read(self, buckets: list | None = None) -> DataFrame:
        df = self._stored()
        if buckets is not None:
            df = df.filter(F.col(self.bucket).isin(buckets))
        return df.drop("batch_id")

    def touched_buckets(self, batch_id: int) -> list:
        """The distinct bucket values of a stored batch, collected to the driver.

        They come from the partitions alone.  A batch touches at most one value per
        day of the log's time span, so the list is small.
        """
        return [r[0] for r in self._stored().filter(F.col("batch_id") == batch_id).select(self.bucket).distinct().collect()]

    def _stored(self) -> DataFrame:
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)


# Storage grain -> bucket of a record or report row by its day_hour ('Na' stays).
GRAINS = {
    "day": lambda dh: F.substring(dh, 1, 10),
    "hour": lambda dh: dh,
}


_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("first_hash", T.LongType()),
        T.StructField("second_hash", T.LongType()),
        T.StructField("day_hour", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("day", T.StringType()),
    ]
)
_PER_CLIENT_SCHEMA = "day_hour string, ip string, no_put bigint, no_post bigint, no_head bigint, day string"
_HOURLY_SCHEMA = "day_hour string, no_of_clients bigint, no_put bigint, no_post bigint, no_head bigint, day string"


class HourlyReportStore:
    """Per-client and across-client hourly reports kept current batch by batch.

    Folders under ``root``: ``records`` (hour, client and method of the distinct
    raw records per bucket and batch, with the hashes that tell records apart),
    ``per_client`` and ``hourly`` (both partitioned by bucket).  The bucket is the written day by default; ``grain="hour"`` keeps more, smaller
    partitions so that a batch of recent lines recomputes only the hours it
    touches, which suits frequent micro-batches over very large logs.
    """

    def __init__(self, spark: SparkSession, root: str, grain: str = "day"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bucket = GRAINS[grain]
        self.records = PartitionedFacts(spark, f"{self.root}/records", "day", _RECORD_SCHEMA)

    def merge(self, raw: DataFrame, batch_id: int) -> None:
        """Merge raw-layer rows of one batch into the reports.

        The rows are computed once, as they are stored; all else is read from the store.
        """
        records = distinct_record_fields(raw, ["first_hash", "second_hash", "datetime", "ip", "method"])
        hour = day_hour(written_datetime(F.col("datetime")))
        # The hour leaves through a generator, so that each time is parsed once, not for its hour and its day.
        hours = F.inline(F.array(F.struct(hour.alias("day_hour"))))
        typed = fill_missing(records.select("first_hash", "second_hash", hours, "ip", remap_method(F.col("method")).alias("method")))
        self.records.add(typed.withColumn("day", self.bucket(F.col("day_hour"))), batch_id)
        days = self.records.touched_buckets(batch_id)
        if not days:
            return
        write_partitioned(self.counted(days).withColumn("day", self.bucket(F.col("day_hour"))), f"{self.root}/per_client", ["day"])
        hourly = across_counts(self._read("per_client", _PER_CLIENT_SCHEMA, days))
        write_partitioned(hourly.withColumn("day", self.bucket(F.col("day_hour"))), f"{self.root}/hourly", ["day"])

    def counted(self, buckets: list) -> DataFrame:
        """Method counts by hour and client over all records stored for ``buckets``."""
        return count_methods(self.records.read(buckets).drop("day").distinct(), ["day_hour", "ip"])

    def per_client(self) -> DataFrame:
        return self._read("per_client", _PER_CLIENT_SCHEMA)

    def hourly(self) -> DataFrame:
        return self._read("hourly", _HOURLY_SCHEMA)

    def _read(self, name: str, ddl: str, buckets: list | None = None) -> DataFrame:
        path = f"{self.root}/{name}"
        schema = T._parse_datatype_string(ddl)
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.schema(schema).parquet(path)
        if buckets is not None:
            df = df.filter(F.col("day").isin(buckets))
        return df.select(*[c for c in schema.fieldNames() if c != "day"])


def split_by_received_at(lines: DataFrame, cuts: list) -> list[DataFrame]:
    """Delivery batches: rows before the first cut, between cuts, and after the last."""
    bounds = [None, *sorted(cuts), None]
    batches = []
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("received_at") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("received_at") < F.lit(hi))
        batches.append(lines.filter(cond))
    return batches
