"""Restart-safe stores for streamed windows and sessions."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weblens.functions.clock import utc_date, utc_truncate
from weblens.operators.incremental import PartitionedFacts
from weblens.operators.sessions import DEFAULT_GAP_SECONDS, client_sessions
from weblens.sinks.files import write_partitioned
from weblens.storage import path_exists, shared_dir

_LINE_FACTS = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("status_code", T.StringType()),
        T.StructField("day", T.DateType()),
    ]
)


class WindowCountStore:
    """Request counts per event-time window, recomputed for the days a batch touches.

    ``size`` and ``slide`` are in seconds; windows start at multiples of
    ``slide`` since the epoch.  Stored per window: requests, server errors
    (status 500-599) and distinct clients.
    """

    def __init__(self, spark: SparkSession, root: str, size: int, slide: int):
        self.spark = spark
        self.root = root.rstrip("/")
        self.size = size
        self.slide = slide
        self.facts = PartitionedFacts(spark, f"{self.root}/facts", "day", _LINE_FACTS)

    def merge(self, timed: DataFrame, batch_id: int) -> None:
        """Merge distinct timed lines (ip, event_time, status_code, log_file, line_no) of one batch.

        The lines are computed once, as they are stored; all else is read from the store.
        """
        day = utc_date(F.col("event_time")).alias("day")
        self.facts.add(timed.select("log_file", "line_no", "ip", "event_time", "status_code", day), batch_id)
        days = self.facts.touched_buckets(batch_id)
        if not days:
            return
        one = dt.timedelta(days=1)
        starts = sorted(set(days) | {d - one for d in days}) if self.size > self.slide else sorted(days)
        reads = sorted(set(starts) | {d + one for d in starts})
        # Copies of a line are equal in every column.
        counts = self._windows(self.facts.read(reads).distinct()).filter(F.col("day").isin(starts))
        write_partitioned(counts, f"{self.root}/windows", ["day"])

    def _windows(self, facts: DataFrame) -> DataFrame:
        per = self.size // self.slide
        first = utc_truncate(F.col("event_time"), self.slide)
        starts = F.transform(F.sequence(F.lit(0), F.lit(per - 1)), lambda k: F.col("first") - F.make_dt_interval(secs=k * self.slide))
        code = F.when(F.col("status_code").rlike(r"^[0-9]{3}$"), F.col("status_code").cast("int"))
        # A client's lines between two window starts are in the same windows; they are counted before they are repeated.
        per_client = facts.groupBy("ip", first.alias("first")).agg(F.count(F.lit(1)).alias("requests"), F.count_if(code.between(500, 599)).alias("server_errors"))
        exploded = per_client.select("ip", "requests", "server_errors", F.explode(starts).alias("window_start"))
        return exploded.groupBy("window_start").agg(
            F.sum("requests").alias("requests"),
            F.sum("server_errors").alias("server_errors"),
            F.count_distinct("ip").alias("clients"),
        ).withColumn("day", utc_date(F.col("window_start")))

    def windows(self) -> DataFrame:
        schema = T.StructType(
            [
                T.StructField("window_start", T.TimestampType()),
                T.StructField("requests", T.LongType()),
                T.StructField("server_errors", T.LongType()),
                T.StructField("clients", T.LongType()),
                T.StructField("day", T.DateType()),
            ]
        )
        path = f"{self.root}/windows"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path).drop("day")


def merge_session_intervals(intervals: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Merge per-client session intervals whose gap is at most ``gap_seconds``.

    Intervals are stored sessions and sessions of a new batch; since each is a
    maximal run of lines, chaining intervals gives the sessions of all lines.
    A client has few intervals (its sessions), so the window is small.
    """
    w = Window.partitionBy("ip").orderBy("session_start", "session_end")
    prev_end = F.max("session_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.unix_micros(F.col("session_start")) - F.unix_micros(prev_end)
    starts = F.coalesce(gap > gap_seconds * 1_000_000, F.lit(True)).cast("int")
    grouped = intervals.withColumn("_s", starts).withColumn(
        "_g", F.sum("_s").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return grouped.groupBy("ip", "_g").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("requests").cast("long").alias("requests"),
    ).drop("_g")


_SESSION_SCHEMA = T.StructType(
    [
        T.StructField("ip", T.StringType()),
        T.StructField("session_start", T.TimestampType()),
        T.StructField("session_end", T.TimestampType()),
        T.StructField("requests", T.LongType()),
        T.StructField("end_day", T.DateType()),
    ]
)
_MANIFEST_SCHEMA = "end_day date, version long"


class SessionStore:
    """Client sessions revised as lines arrive, late lines included.

    Sessions are stored by the UTC day they end, in one folder per batch
    version (``versions/v=<batch>/end_day=<day>``).  A manifest per committed
    batch (``manifests/batch=<id>``) maps each end day to the version holding
    it.  Merging a batch reads the previous manifest, takes only the stored
    sessions that end after the batch's earliest line minus the gap (no other
    session can be reached by its lines), chains them with the batch's own
    sessions, writes the rewritten days under the batch's version, and commits
    by writing its manifest last.  A replayed batch redoes the same work from
    the same base, and an uncommitted version folder is never read.
    """

    def __init__(self, spark: SparkSession, root: str, gap_seconds: int = DEFAULT_GAP_SECONDS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.gap = gap_seconds
        # Version folders this store object wrote, the only ones it may remove.
        self._written: set[int] = set()

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return jvm, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def committed_batches(self) -> list[int]:
        """Ids of batches whose manifest was written completely."""
        jvm, fs = self._fs()
        folder = jvm.org.apache.hadoop.fs.Path(f"{self.root}/manifests")
        if not fs.exists(folder):
            return []
        ids = []
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if name.startswith("batch=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                ids.append(int(name.split("=", 1)[1]))
        return sorted(ids)

    def _manifest(self, batch_id: int) -> list[tuple]:
        rows = self.spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{self.root}/manifests/batch={batch_id}").collect()
        return [(r.end_day, r.version) for r in rows]

    def _read(self, entries: list[tuple]) -> DataFrame:
        by_version: dict[int, list] = {}
        for day, version in entries:
            by_version.setdefault(version, []).append(day)
        parts = [
            self.spark.read.schema(_SESSION_SCHEMA).parquet(f"{self.root}/versions/v={version}").filter(F.col("end_day").isin(days))
            for version, days in sorted(by_version.items())
        ]
        if not parts:
            return self.spark.createDataFrame([], _SESSION_SCHEMA)
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def current(self) -> list[tuple]:
        done = self.committed_batches()
        return self._manifest(done[-1]) if done else []

    def sessions(self) -> DataFrame:
        return self._read(self.current()).select("ip", "session_start", "session_end", "requests")

    def merge(self, timed: DataFrame, batch_id: int) -> None:
        """Merge distinct timed lines (ip, event_time) of one batch."""
        shared_dir(self.spark)
        done = self.committed_batches()
        if batch_id in done:
            return
        base = [b for b in done if b < batch_id]
        entries = self._manifest(base[-1]) if base else []
        fresh = client_sessions(timed, self.gap).checkpoint(eager=True)
        reach = fresh.select(
            utc_date(F.timestamp_seconds(F.unix_seconds(F.min("session_start")) - self.gap))
        ).first()[0]
        if reach is None:
            return
        kept = [(d, v) for d, v in entries if d < reach]
        reread = [(d, v) for d, v in entries if d >= reach]
        stored = self._read(reread).select("ip", "session_start", "session_end", "requests")
        merged = merge_session_intervals(stored.unionByName(fresh.select("ip", "session_start", "session_end", "requests")), self.gap)
        merged = merged.withColumn("end_day", utc_date(F.col("session_end"))).checkpoint(eager=True)
        merged.write.mode("overwrite").partitionBy("end_day").parquet(f"{self.root}/versions/v={batch_id}")
        days = [r[0] for r in merged.select("end_day").distinct().collect()]
        manifest = kept + [(d, batch_id) for d in days]
        self._written.add(batch_id)
        (
            self.spark.createDataFrame(manifest, _MANIFEST_SCHEMA)
            .coalesce(1)
            .write.mode("overwrite")
            .parquet(f"{self.root}/manifests/batch={batch_id}")
        )
        self._drop_superseded({v for _, v in manifest})

    def _drop_superseded(self, referenced: set[int]) -> None:
        """Remove version folders written by this object that the committed manifest no longer uses."""
        jvm, fs = self._fs()
        for version in sorted(self._written - referenced):
            fs.delete(jvm.org.apache.hadoop.fs.Path(f"{self.root}/versions/v={version}"), True)
            self._written.discard(version)
