"""Client sessions: runs of a client's requests without a gap over thirty minutes.

Sessionizing with one window per client puts a busy client (an uptime monitor
making a tenth of all requests) into a single task.  Instead lines are cut
into fixed time buckets per client.  Sessions are found inside each
(client, bucket) with a window whose partition is bounded by the bucket
length, and sessions touching bucket edges are chained across buckets with a
second window over one summary row per local session.  Final
sessions are then aggregated, partially, per chain anchor.  The result equals
sessionizing each client's whole timeline at once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions.clock import utc_date

DEFAULT_GAP_SECONDS = 30 * 60
DEFAULT_BUCKET_SECONDS = 300


def local_sessions(
    timed: DataFrame,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    keep: list[str] | None = None,
) -> DataFrame:
    """Each line with its bucket and its session number inside (ip, bucket).

    ``timed`` needs ``ip`` and ``event_time``; ``keep`` columns ride along.  No pause
    within a bucket can end a session when the bucket is no longer than the gap: all
    its lines are one local session then, and nothing is sorted.
    """
    keep = keep or []
    t = F.unix_micros(F.col("event_time"))
    base = timed.select("ip", "event_time", *keep, t.alias("_t"), F.floor(t / (bucket_seconds * 1_000_000)).alias("bucket"))
    if bucket_seconds <= gap_seconds:
        return base.withColumn("local", F.lit(1).cast("long"))
    w = Window.partitionBy("ip", "bucket").orderBy("_t")
    gap = gap_seconds * 1_000_000
    starts = F.coalesce((F.col("_t") - F.lag("_t").over(w)) > gap, F.lit(True)).cast("int")
    return base.withColumn("_start", starts).withColumn(
        "local", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).drop("_start")


def local_summary(local: DataFrame) -> DataFrame:
    """One row per local session: first and last time, as microseconds and instants, and its lines."""
    return local.groupBy("ip", "bucket", "local").agg(
        F.min("_t").alias("_first"),
        F.max("_t").alias("_last"),
        F.min("event_time").alias("s"),
        F.max("event_time").alias("e"),
        F.count(F.lit(1)).alias("c"),
    )


def session_anchors(per_local: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Every local session (ip, bucket, local) with the anchor of its global session.

    ``per_local`` has one row per local session with its first and last time, as
    ``local_summary`` gives them.  The anchor is the (bucket, local) where the
    global session starts.  Local sessions are apart in time, so a pause before
    one of them is all that starts a new session; nothing is joined.
    """
    order = Window.partitionBy("ip").orderBy("bucket", "local")
    starts = F.coalesce((F.col("_first") - F.lag("_last").over(order)) > gap_seconds * 1_000_000, F.lit(True))
    latest_start = F.last(F.when(F.col("_starts"), F.struct("bucket", "local")), ignorenulls=True)
    anchored = per_local.withColumn("_starts", starts).withColumn(
        "_anchor", latest_start.over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    return anchored.select(
        *per_local.columns, F.col("_anchor.bucket").alias("anchor_bucket"), F.col("_anchor.local").alias("anchor_local")
    )


def lines_with_sessions(
    timed: DataFrame,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    keep: list[str] | None = None,
) -> DataFrame:
    """Every line with ``session_key``, a struct identifying its global session."""
    local = local_sessions(timed, gap_seconds, bucket_seconds, keep)
    anchors = session_anchors(local_summary(local), gap_seconds).select("ip", "bucket", "local", "anchor_bucket", "anchor_local")
    return local.join(anchors, ["ip", "bucket", "local"]).withColumn(
        "session_key", F.struct("anchor_bucket", "anchor_local")
    )


def client_sessions(
    timed: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS, bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """One row per session: ip, first and last event time, and its lines.

    The lines are read once: the per-local-session summary feeds both the
    chaining across buckets and the final per-session aggregate.
    """
    per_local = local_summary(local_sessions(timed, gap_seconds, bucket_seconds))
    return (
        session_anchors(per_local, gap_seconds)
        .groupBy("ip", "anchor_bucket", "anchor_local")
        .agg(F.min("s").alias("session_start"), F.max("e").alias("session_end"), F.sum("c").cast("long").alias("requests"))
        .select("ip", "session_start", "session_end", "requests")
    )


# Session length bands by requests: (label, smallest length in the band).
LENGTH_BANDS = [("1", 1), ("2-3", 2), ("4-7", 4), ("8-15", 8), ("16-31", 16), ("32+", 32)]


def session_length_histogram(sessions: DataFrame) -> DataFrame:
    """Sessions and their average duration in seconds per length band."""
    band = F.lit(LENGTH_BANDS[0][0])
    for label, low in LENGTH_BANDS[1:]:
        band = F.when(F.col("requests") >= low, F.lit(label)).otherwise(band)
    seconds = (F.unix_micros(F.col("session_end")) - F.unix_micros(F.col("session_start"))) / 1_000_000
    return sessions.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("sessions"), F.avg(seconds).alias("avg_seconds")
    )


def checkout_funnel_daily(timed: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Per UTC day of session start: sessions, and those that viewed, carted and checked out in order.

    Everything comes from one aggregate per local session (bounded by the
    bucket length): its first product view, its first cart action at or after
    that view, its first cart action, and its last checkout.  Local sessions
    of one visit are disjoint in time, so the visit's first cart action at or
    after its first view is the first such action in the local session holding
    that view, or the first cart action of a later local session.  No line is
    joined back to its session.
    """
    path = F.col("path")
    t = F.col("_t")
    view = F.when(path.startswith("/product/"), t)
    cart = F.when(path.startswith("/api/v2/cart"), t)
    checkout = F.when(path.startswith("/checkout"), t)
    local = local_sessions(timed, gap_seconds, keep=["path"])
    local = local.withColumn("_mv", F.min(view).over(Window.partitionBy("ip", "bucket", "local")))
    per_local = local.groupBy("ip", "bucket", "local").agg(
        F.min("_t").alias("_first"),
        F.max("_t").alias("_last"),
        F.min("event_time").alias("s"),
        F.max("event_time").alias("e"),
        F.count(F.lit(1)).alias("c"),
        F.min(view).alias("mv"),
        F.min(F.when(t >= F.col("_mv"), cart)).alias("mc_after"),
        F.min(cart).alias("mc"),
        F.max(checkout).alias("mx"),
    )
    anchored = session_anchors(per_local, gap_seconds)
    visit = Window.partitionBy("ip", "anchor_bucket", "anchor_local")
    v = F.min("mv").over(visit)
    candidate = F.when(F.col("mv") == v, F.col("mc_after")).when(F.col("mc") >= v, F.col("mc"))
    per_visit = (
        anchored.withColumn("_cand", candidate)
        .groupBy("ip", "anchor_bucket", "anchor_local")
        .agg(F.min("s").alias("session_start"), F.min("mv").alias("v"), F.min("_cand").alias("cart"), F.max("mx").alias("last_checkout"))
    )
    return per_visit.groupBy(utc_date(F.col("session_start")).alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count("v").alias("viewed"),
        F.count("cart").alias("carted"),
        F.count_if(F.col("last_checkout") >= F.col("cart")).alias("checked_out"),
    )
