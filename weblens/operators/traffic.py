"""Reports over cleansed rows (de-duplicated records with typed fields).

Days and hours are those written in the record's datetime, the log's own
clock; rows whose datetime is NULL have no day and are left out where a day
or hour is needed.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions.fields import ip_subnet, status_class
from weblens.functions.times import day_hour, log_time_date, written_date, written_hour
from weblens.operators.approx import distinct_estimate
from weblens.operators.layers import handoff_values
from weblens.schemas import MISSING_TEXT, RECORD_FIELDS


def _dated(cleansed: DataFrame) -> DataFrame:
    return cleansed.filter(F.col("datetime").isNotNull()).withColumn("day", written_date(F.col("datetime")))


def _kb_served() -> F.Column:
    return F.coalesce(F.sum("size"), F.lit(0.0)).alias("kb_served")


def daily_traffic_summary(cleansed: DataFrame) -> DataFrame:
    """Requests, distinct clients, kilobytes served and unknown sizes per day."""
    return (
        _dated(cleansed)
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_distinct("ip").alias("clients"),
            _kb_served(),
            F.count_if(F.col("size").isNull()).alias("unknown_size"),
        )
    )


def status_code_daily(cleansed: DataFrame) -> DataFrame:
    """Requests per day and status code; an unreadable status forms its own group."""
    return _dated(cleansed).groupBy("day", "status_code").agg(F.count(F.lit(1)).alias("requests"))


def hourly_error_rate(cleansed: DataFrame) -> DataFrame:
    """Client and server errors and their share of requests per written hour."""
    code = F.col("status_code")
    return (
        cleansed.filter(F.col("datetime").isNotNull())
        .groupBy(day_hour(F.col("datetime")).alias("day_hour"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(code.between(400, 499)).alias("client_errors"),
            F.count_if(code.between(500, 599)).alias("server_errors"),
        )
        .withColumn("error_share", (F.col("client_errors") + F.col("server_errors")) / F.col("requests"))
    )


def _per_client(cleansed: DataFrame) -> DataFrame:
    return cleansed.filter(F.col("ip").isNotNull()).groupBy("ip")


def top_clients(cleansed: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` clients by requests (ties by ip) with kilobytes served."""
    counts = _per_client(cleansed).agg(F.count(F.lit(1)).alias("requests"), _kb_served())
    order = [F.col("requests").desc(), F.col("ip").asc()]
    best = counts.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "ip", "requests", "kb_served")


def bytes_per_client(cleansed: DataFrame) -> DataFrame:
    """Requests, kilobytes served, largest response and unknown sizes per client."""
    return _per_client(cleansed).agg(
        F.count(F.lit(1)).alias("requests"),
        _kb_served(),
        F.max("size").alias("max_kb"),
        F.count_if(F.col("size").isNull()).alias("unknown_size"),
    )


def user_agent_counts(cleansed: DataFrame) -> DataFrame:
    """Requests and distinct clients per user agent; NULL is its own group."""
    return cleansed.groupBy("user_agent").agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("clients"))


def busiest_hour_per_day(cleansed: DataFrame) -> DataFrame:
    """The written hour with most requests each day (earliest on ties) and the day's total.

    The window runs over one row per (day, hour), at most 24 per day.
    """
    hourly = (
        _dated(cleansed)
        .groupBy("day", written_hour(F.col("datetime")).alias("hour"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    by_day = Window.partitionBy("day")
    ranked = hourly.select(
        "day",
        "hour",
        "requests",
        F.sum("requests").over(by_day).cast("long").alias("day_requests"),
        F.row_number().over(by_day.orderBy(F.col("requests").desc(), F.col("hour").asc())).alias("_rank"),
    )
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def weekday_hour_profile(cleansed: DataFrame) -> DataFrame:
    """Average requests per weekday (1 = Monday) and written hour, over that weekday's days.

    Rows are counted once per (day, hour); all else comes from these few rows.
    """
    hours = _dated(cleansed).groupBy("day", written_hour(F.col("datetime")).alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    days = F.size(F.collect_set("day").over(Window.partitionBy("weekday"))).cast("long")
    counted = hours.withColumn("weekday", F.weekday("day") + 1).withColumn("days", days)
    profile = counted.groupBy("weekday", "hour").agg(F.sum("n").alias("requests"), F.max("days").alias("days"))
    return profile.select("weekday", "hour", "requests", "days", (F.col("requests") / F.col("days")).alias("avg_requests"))


# Hundredths of a kilobyte whose sizes share a step of the median search: 2^14.
STEP_BITS = 14


def exact_size_median_daily(cleansed: DataFrame) -> DataFrame:
    """Exact median (mean of the middle pair when even) and mean size per day.

    Sizes are counted per day, then searched in two levels: a coarse histogram
    tells in which of its steps the middle ranks lie, and only these steps are
    looked at size by size.  A task sorts at most some ten thousand rows,
    however many different sizes a day has.
    """
    hundredths = F.round(F.col("size") * 100).cast("long")
    counts = _dated(cleansed).groupBy("day", hundredths.alias("size")).agg(F.count(F.lit(1)).alias("n"))
    # The generator keeps the filters of the join below from reaching the counts, which are so made only once.
    row = F.struct("day", F.shiftright("size", STEP_BITS).alias("step"), "size", "n")
    sizes = counts.select(F.explode(F.array(row)).alias("row")).select("row.*")

    steps = sizes.groupBy("day", "step").agg(
        F.sum(F.when(F.col("size").isNotNull(), F.col("n")).otherwise(0)).alias("n"), F.sum(F.col("size") * F.col("n")).alias("total")
    )
    day = Window.partitionBy("day")
    below = F.coalesce(F.sum("n").over(day.orderBy("step").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = steps.withColumns({"below": below, "sized": F.sum("n").over(day)})

    def step_of(rank: Column) -> Column:
        place = rank - F.col("below")
        return F.max(F.when((place > 0) & (place <= F.col("n")), F.struct("step", place.alias("place"))))

    middle = F.array(step_of(F.floor((F.col("sized") + 1) / 2)), step_of(F.floor(F.col("sized") / 2) + 1))
    days = placed.groupBy("day").agg(F.max("sized").alias("sized"), F.sum("total").alias("total"), middle.alias("middle"))
    ranks = days.select("day", "sized", "total", F.posexplode("middle").alias("which", "at")).select("day", "sized", "total", "which", "at.*")
    near = ranks.join(sizes, ["day", "step"], "left")
    reached = F.sum("n").over(Window.partitionBy("day", "which").orderBy("size").rowsBetween(Window.unboundedPreceding, 0))
    found = near.withColumn("reached", reached)
    holds = (F.col("reached") - F.col("n") < F.col("place")) & (F.col("place") <= F.col("reached"))
    return found.groupBy("day", "sized", "total").agg((F.avg(F.when(holds, F.col("size"))) / 100).alias("median_kb")).select(
        "day", "sized", "median_kb", F.try_divide(F.col("total") / 100, F.col("sized")).alias("mean_kb")
    )


def hot_client_share_hourly(cleansed: DataFrame) -> DataFrame:
    """Per written hour, the busiest client (smallest ip on ties) and its share.

    Counts per (hour, client) are reduced with ``min`` over (-count, ip),
    which aggregates partially instead of ranking all clients of an hour in
    one task.
    """
    per = (
        cleansed.filter(F.col("datetime").isNotNull() & F.col("ip").isNotNull())
        .groupBy(day_hour(F.col("datetime")).alias("day_hour"), "ip")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    top = per.groupBy("day_hour").agg(
        F.sum("n").cast("long").alias("requests"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("ip").alias("ip"))).alias("_top"),
    )
    return top.select(
        "day_hour",
        "requests",
        F.col("_top.ip").alias("top_ip"),
        (-F.col("_top.neg")).alias("top_requests"),
        ((-F.col("_top.neg")) / F.col("requests")).alias("top_share"),
    )


def method_status_rollup(cleansed: DataFrame) -> DataFrame:
    """Requests by (day, method, status class) with subtotals per (day, method), day and overall."""
    base = _dated(cleansed).select(
        "day",
        F.coalesce(F.col("method"), F.lit(MISSING_TEXT)).alias("method"),
        status_class(F.col("status_code")).alias("status_class"),
    )
    rolled = base.rollup("day", "method", "status_class").agg(
        F.count(F.lit(1)).alias("requests"), F.grouping_id().alias("_gid")
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).when(F.col("_gid") == 3, 2).otherwise(3)
    return rolled.select(level.cast("int").alias("level"), "day", "method", "status_class", "requests")


def ip_subnet_rollup(cleansed: DataFrame) -> DataFrame:
    """Requests and clients per /24 (IPv4) or /48 (IPv6) network block."""
    return (
        cleansed.select(ip_subnet(F.col("ip")).alias("subnet"), "ip")
        .groupBy("subnet")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("clients"))
    )


def dedupe_rate_daily(raw: DataFrame) -> DataFrame:
    """Raw rows, distinct records and rows removed by de-duplication per written day.

    Records are counted first (one partial aggregation), then rolled up per
    day, which is a function of the record's own datetime.
    """
    records = handoff_values(raw).groupBy(*RECORD_FIELDS).agg(F.count(F.lit(1)).alias("n"))
    day = log_time_date(F.col("datetime"))
    return (
        records.groupBy(day.alias("day"))
        .agg(F.sum("n").cast("long").alias("raw_rows"), F.count(F.lit(1)).alias("distinct_records"))
        .withColumn("removed", F.col("raw_rows") - F.col("distinct_records"))
    )


def approx_distinct_clients_hourly(cleansed: DataFrame) -> DataFrame:
    """Exact requests and sketched distinct clients per written hour (exact below 16384 clients)."""
    dated = cleansed.filter(F.col("datetime").isNotNull()).select(day_hour(F.col("datetime")).alias("day_hour"), "ip")
    return distinct_estimate(dated, ["day_hour"], "ip", "clients_estimate")


def approx_size_percentiles_hourly(cleansed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 95th and 99th size percentiles per written hour.

    ``percentile_approx`` keeps a bounded summary per group; its rank error
    is at most n / ``accuracy``.
    """
    pct = F.percentile_approx("size", [0.5, 0.95, 0.99], accuracy)
    return (
        cleansed.filter(F.col("datetime").isNotNull())
        .groupBy(day_hour(F.col("datetime")).alias("day_hour"))
        .agg(F.count("size").alias("sized"), pct.alias("_p"))
        .select(
            "day_hour",
            "sized",
            F.col("_p")[0].alias("p50"),
            F.col("_p")[1].alias("p95"),
            F.col("_p")[2].alias("p99"),
        )
    )


def frequent_clients(cleansed: DataFrame, share: float = 0.01) -> DataFrame:
    """Clients making at least ``share`` (0.0001 or more) of all requests with a known ip, with estimated counts.

    Every task keeps a frequent-items sketch of at most ``100 / share`` clients,
    and sketches merge, so memory does not grow with the number of clients.
    Counts are exact while all clients fit; beyond that they are too high by at
    most three hundredths of ``share`` of all requests.  No client above ``share``
    is missed.
    """
    sketch = F.expr(f"approx_top_k(ip, {math.ceil(2 / share)}, {math.ceil(100 / share)})")
    found = cleansed.filter(F.col("ip").isNotNull()).agg(F.count(F.lit(1)).alias("total"), sketch.alias("top"))
    clients = found.select("total", F.inline("top").alias("ip", "requests_estimate"))
    return clients.filter(F.col("requests_estimate") >= F.lit(share) * F.col("total")).select(
        "ip", "requests_estimate", (F.col("requests_estimate") / F.col("total")).alias("share_estimate")
    )


def labeled_bot_share_hourly(cleansed: DataFrame, current_labels: DataFrame) -> DataFrame:
    """Share of each written hour's requests made by clients currently labeled 'bot'.

    Rows are first counted per (hour, client) so the join with the labels
    sees one row per pair, not one per request of a busy client.
    """
    per = (
        cleansed.filter(F.col("datetime").isNotNull())
        .groupBy(day_hour(F.col("datetime")).alias("day_hour"), F.lower(F.col("ip")).alias("ip"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    bots = current_labels.filter(F.col("label") == "bot").select("ip", F.lit(True).alias("_bot"))
    return (
        per.join(bots, "ip", "left")
        .groupBy("day_hour")
        .agg(
            F.sum("n").cast("long").alias("requests"),
            F.coalesce(F.sum(F.when(F.col("_bot"), F.col("n"))), F.lit(0)).cast("long").alias("bot_requests"),
        )
        .withColumn("bot_share", F.col("bot_requests") / F.col("requests"))
    )


def current_ip_labels(ip_labels: DataFrame) -> DataFrame:
    """One current label per normalised address: latest review wins, 'bot' on ties."""
    norm = ip_labels.select(
        F.lower(F.trim(F.col("ip"))).alias("ip"), "label", "labeled_at", "labeler"
    )
    latest = F.max(
        F.struct(
            F.col("labeled_at").alias("labeled_at"),
            (F.col("label") == "bot").alias("is_bot"),
            F.col("label").alias("label"),
            F.col("labeler").alias("labeler"),
        )
    )
    return norm.groupBy("ip").agg(
        latest.alias("_cur"),
        F.count(F.lit(1)).alias("reviews"),
        (F.count_distinct("label") > 1).alias("conflicting"),
    ).select(
        "ip",
        F.col("_cur.label").alias("label"),
        F.col("_cur.labeled_at").alias("labeled_at"),
        "reviews",
        "conflicting",
        F.col("_cur.labeler").alias("labeler"),
    )


__all__ = [
    "approx_distinct_clients_hourly",
    "approx_size_percentiles_hourly",
    "busiest_hour_per_day",
    "bytes_per_client",
    "current_ip_labels",
    "daily_traffic_summary",
    "dedupe_rate_daily",
    "exact_size_median_daily",
    "frequent_clients",
    "hot_client_share_hourly",
    "hourly_error_rate",
    "ip_subnet_rollup",
    "labeled_bot_share_hourly",
    "method_status_rollup",
    "status_code_daily",
    "top_clients",
    "user_agent_counts",
    "weekday_hour_profile",
]
