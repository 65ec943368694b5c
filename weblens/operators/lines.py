"""Analyses over delivered lines, one row per (log_file, line_no).

Inputs are tokenized lines with ``method_word`` and ``path`` columns (see
``weblens.plans.inputs.lines``) and, for time-based analyses, a UTC
``event_time``.  Grouped counts rely on Spark's partial aggregation, so a
client or path holding a large share of all lines is pre-aggregated on every
task before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions.clock import utc_date, utc_hour, utc_minute
from weblens.functions.fields import is_error_status_token, referrer_host, referrer_path_after_host, status_class_of_token
from weblens.functions.times import log_date_of_time_token
from weblens.functions.tokens import request_word
from weblens.operators.approx import distinct_estimate

# Default host name of the shop; referrers from it are internal navigation.
DEFAULT_SITE_HOST = "www.north-pine-outfitters.example"

# Substrings of a user agent that declare automation (matched case-insensitively).
AUTOMATION_MARKERS = ["bot", "crawler", "spider", "curl", "wget", "python-requests", "http-client", "probe"]


def _clients() -> F.Column:
    return F.count_distinct("ip")


def path_prefix_rollup(lines: DataFrame) -> DataFrame:
    """Requests, clients and errors per site section (first path segment)."""
    path = F.col("path")
    section = F.when(path.startswith("/"), F.regexp_extract(path, r"^/([^/]*)", 1))
    return (
        lines.select(section.alias("section"), "ip", is_error_status_token(F.col("status_code")).alias("_err"))
        .groupBy("section")
        .agg(F.count(F.lit(1)).alias("requests"), _clients().alias("clients"), F.count_if("_err").alias("errors"))
    )


def top_requested_paths(lines: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` paths by requests (ties by path), with request and client counts.

    ``orderBy(...).limit`` plans as a per-task top-k followed by a merge of
    at most ``top`` rows per task, never a full sort.
    """
    counts = (
        lines.filter(F.col("path").isNotNull())
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("requests"), _clients().alias("clients"))
    )
    best = counts.orderBy(F.col("requests").desc(), F.col("path").asc()).limit(top)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(F.col("requests").desc(), F.col("path").asc())))
    return ranked.select("rank", "path", "requests", "clients")


def not_found_paths(lines: DataFrame) -> DataFrame:
    """Every path answered with 404: requests and distinct clients."""
    return (
        lines.filter((F.col("status_code") == "404") & F.col("path").isNotNull())
        .groupBy("path")
        .agg(F.count(F.lit(1)).alias("requests"), _clients().alias("clients"))
    )


def referrer_host_counts(lines: DataFrame) -> DataFrame:
    """Requests and clients per referring host; unreferred lines form the NULL group."""
    return (
        lines.select(referrer_host(F.col("referrer")).alias("host"), "ip")
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("requests"), _clients().alias("clients"))
    )


def internal_transitions(lines: DataFrame, site_host: str = DEFAULT_SITE_HOST) -> DataFrame:
    """Lines navigating inside the site: from the referrer's path to the requested path."""
    return lines.filter(
        (referrer_host(F.col("referrer")) == F.lit(site_host.lower())) & F.col("path").isNotNull()
    ).select(referrer_path_after_host(F.col("referrer")).alias("from_path"), F.col("path").alias("to_path"), "ip")


def referrer_path_transitions(lines: DataFrame, site_host: str = DEFAULT_SITE_HOST) -> DataFrame:
    """Page-to-page navigation counts from internal referrers."""
    return (
        internal_transitions(lines, site_host)
        .groupBy("from_path", "to_path")
        .agg(F.count(F.lit(1)).alias("transitions"), _clients().alias("clients"))
    )


def protocol_mix_daily(lines: DataFrame) -> DataFrame:
    """Requests per written day and HTTP protocol (third word of the request line)."""
    return (
        lines.select(
            log_date_of_time_token(F.col("time_token")).alias("day"),
            request_word(F.col("request_line"), 2).alias("protocol"),
        )
        .filter(F.col("day").isNotNull())
        .groupBy("day", "protocol")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def response_size_histogram(lines: DataFrame) -> DataFrame:
    """Responses per status class and number of decimal digits of the size."""
    size = F.col("size")
    digits = F.when(size.rlike(r"^[0-9]+$"), F.length(F.regexp_replace(size, r"^0+", "")))
    return (
        lines.select(status_class_of_token(F.col("status_code")).alias("status_class"), digits.alias("digits"))
        .groupBy("status_class", "digits")
        .agg(F.count(F.lit(1)).alias("responses"))
    )


def oversized_responses(lines: DataFrame) -> DataFrame:
    """Lines whose all-digit size is 2^31 bytes or more (and fits in 64 bits)."""
    size = F.col("size")
    as_long = F.when(size.rlike(r"^[0-9]+$"), size.try_cast("long"))
    return lines.select("log_file", "line_no", "ip", "request_line", as_long.alias("bytes")).filter(
        F.col("bytes") >= F.lit(2**31)
    )


def scanner_detection(lines: DataFrame, min_paths: int = 10) -> DataFrame:
    """Clients probing at least ``min_paths`` distinct paths that answered 404."""
    not_found = F.when(F.col("status_code") == "404", F.col("path"))
    return (
        lines.filter(F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(F.count_distinct(not_found).alias("not_found_paths"), F.count(F.lit(1)).alias("requests"))
        .filter(F.col("not_found_paths") >= min_paths)
    )


def declares_automation(user_agent: F.Column) -> F.Column:
    """True when the user agent contains one of the automation markers."""
    pattern = "|".join(AUTOMATION_MARKERS).replace("-", r"\-")
    return F.coalesce(F.lower(user_agent).rlike(pattern), F.lit(False))


def agent_rule_bot_clients(lines: DataFrame) -> DataFrame:
    """Clients with at least one line whose agent declares automation, and that share."""
    return (
        lines.filter(F.col("ip").isNotNull())
        .groupBy("ip")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_if(declares_automation(F.col("user_agent"))).alias("declared"))
        .filter(F.col("declared") > 0)
        .withColumn("declared_share", F.col("declared") / F.col("requests"))
    )


def _share(cond: F.Column) -> F.Column:
    return F.avg(F.coalesce(cond, F.lit(False)).cast("double"))


def client_profiles(timed: DataFrame) -> DataFrame:
    """One behaviour profile per client from lines with an event time."""
    return timed.groupBy("ip").agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("path").alias("distinct_paths"),
        F.count_distinct("user_agent").alias("distinct_agents"),
        _share(F.col("method_word") == "HEAD").alias("head_share"),
        _share(is_error_status_token(F.col("status_code"))).alias("error_share"),
        _share(F.col("referrer").isNotNull() & (F.col("referrer") != "-")).alias("referred_share"),
    )


def request_rate_spikes(timed: DataFrame, threshold: int = 60) -> DataFrame:
    """(client, UTC minute) pairs with at least ``threshold`` requests."""
    return (
        timed.select("ip", utc_minute(F.col("event_time")).alias("minute"), "path")
        .groupBy("ip", "minute")
        .agg(F.count(F.lit(1)).alias("requests"), F.count_distinct("path").alias("distinct_paths"))
        .filter(F.col("requests") >= threshold)
    )


def new_vs_returning_daily(timed: DataFrame) -> DataFrame:
    """Daily active clients split by whether the day holds their first event.

    The window runs over distinct (client, day) pairs, so a client's partition
    holds at most one row per day of the span.
    """
    pairs = timed.select("ip", utc_date(F.col("event_time")).alias("day")).distinct()
    first_day = F.min("day").over(Window.partitionBy("ip"))
    return (
        pairs.withColumn("_new", F.col("day") == first_day)
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("clients"), F.count_if("_new").alias("new_clients"))
        .withColumn("returning_clients", F.col("clients") - F.col("new_clients"))
    )


def _hour_range(hours: DataFrame) -> DataFrame:
    """Every hour from the earliest to the latest of ``hours.hour``: one row per hour of the span."""
    bounds = hours.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    return bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))


def rolling_24h_distinct_clients(timed: DataFrame) -> DataFrame:
    """Distinct clients in the trailing 24 hours at every hour of the span.

    Each client's active hours are turned into coverage intervals of the 24
    windows they fall in; overlapping intervals of one client are merged with
    a window over that client's distinct hours, and the +1/-1 interval edges
    are summed per hour.  No client is counted twice and no line is repeated
    24 times.
    """
    with_hour = timed.select("ip", utc_hour(F.col("event_time")).alias("hour"))
    requests = with_hour.groupBy("hour").agg(F.count(F.lit(1)).alias("requests"))
    pairs = with_hour.distinct()
    prev = F.lag("hour").over(Window.partitionBy("ip").orderBy("hour"))
    day = F.expr("INTERVAL 24 HOURS")
    start = F.when(prev.isNull(), F.col("hour")).otherwise(F.greatest(F.col("hour"), prev + day))
    end_excl = F.col("hour") + day
    intervals = pairs.select(start.alias("start"), end_excl.alias("end_excl")).filter(F.col("start") < F.col("end_excl"))
    edges = intervals.select(F.col("start").alias("hour"), F.lit(1).alias("delta")).unionByName(
        intervals.select(F.col("end_excl").alias("hour"), F.lit(-1).alias("delta"))
    )
    deltas = edges.groupBy("hour").agg(F.sum("delta").alias("delta"))
    span = _hour_range(requests)
    running = F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(
        Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    )
    # Edges before the span cannot exist; edges after it are simply not output.
    return (
        span.join(requests, "hour", "left")
        .join(deltas, "hour", "left")
        .select(
            F.col("hour").alias("hour_start"),
            F.coalesce(F.col("requests"), F.lit(0)).cast("long").alias("requests"),
            running.cast("long").alias("clients_24h"),
        )
    )


def hourly_series(timed: DataFrame) -> DataFrame:
    """Requests per UTC hour for every hour of the span, 0 when none."""
    counts = timed.select(utc_hour(F.col("event_time")).alias("hour")).groupBy("hour").agg(F.count(F.lit(1)).alias("requests"))
    return _hour_range(counts).join(counts, "hour", "left").select(
        F.col("hour").alias("hour_start"), F.coalesce(F.col("requests"), F.lit(0)).cast("long").alias("requests")
    )


def hourly_volume_anomalies(timed: DataFrame, sigmas: float = 3.0, trailing_hours: int = 24) -> DataFrame:
    """Hours whose volume departs more than ``sigmas`` standard deviations from the previous day."""
    series = hourly_series(timed)
    w = Window.orderBy("hour_start")
    trail = w.rowsBetween(-trailing_hours, -1)
    stats = series.select(
        "hour_start",
        "requests",
        F.row_number().over(w).alias("_pos"),
        F.avg("requests").over(trail).alias("trailing_mean"),
        F.stddev_pop("requests").over(trail).alias("trailing_sd"),
    )
    return stats.filter(
        (F.col("_pos") > trailing_hours)
        & (F.col("trailing_sd") > 0)
        & (F.abs(F.col("requests") - F.col("trailing_mean")) > sigmas * F.col("trailing_sd"))
    ).select("hour_start", "requests", "trailing_mean", "trailing_sd")


def late_arrival_report(timed: DataFrame) -> DataFrame:
    """Per UTC event hour: lines, lines later than one hour and one day, largest delay."""
    delay = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("event_time"))
    return (
        timed.select(utc_hour(F.col("event_time")).alias("event_hour"), delay.alias("_delay"))
        .groupBy("event_hour")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("_delay") > 3600 * 1_000_000).alias("late_1h"),
            F.count_if(F.col("_delay") > 86400 * 1_000_000).alias("late_1d"),
            F.floor(F.max("_delay") / 1_000_000).cast("long").alias("max_delay_seconds"),
        )
    )


def approx_distinct_paths_daily(timed: DataFrame) -> DataFrame:
    """Exact requests and sketched distinct paths per UTC day (exact below 16384 paths)."""
    days = timed.select(utc_date(F.col("event_time")).alias("day"), "path")
    return distinct_estimate(days, ["day"], "path", "paths_estimate")


def sample_lines(access_lines: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each distinct (log_file, line_no) independently with probability ``fraction``.

    The choice is a hash of the seed and the row key, so it does not depend on
    partitioning, and transport copies are kept or dropped together.  The
    sample is taken before the de-duplicating shuffle, which then moves only
    the sampled rows.
    """
    u = F.xxhash64(F.lit(seed), F.col("log_file"), F.col("line_no")).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    return access_lines.filter(u < F.lit(fraction)).dropDuplicates(["log_file", "line_no"])
