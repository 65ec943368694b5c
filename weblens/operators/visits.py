"""What clients do within their visits: products seen together, paths followed, sources, returning clients.

Visits are the sessions of ``weblens.operators.sessions``.  Lines are reduced
to a few rows per local session before anything is gathered by visit, so a client
that never pauses is never held by one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weblens.functions.clock import utc_date
from weblens.functions.fields import referrer_host
from weblens.operators.sessions import DEFAULT_GAP_SECONDS, local_sessions, local_summary, session_anchors

LOCAL = ["ip", "bucket", "local"]
VISIT = ["ip", "anchor_bucket", "anchor_local"]
PRODUCT_PREFIX = "/product/"
CHECKOUT_PREFIX = "/checkout"
# Sections whose answers are no pages that a visitor looks at.
NO_PAGES = ("/static/", "/img/", "/api/")
# How long after a campaign's link was followed a checkout still counts for it.
CREDITED_DAYS = 7
# Products of one visit that are paired within one task.
PAIRED_TOGETHER = 500
# The first Monday in days since 1970-01-01.
FIRST_MONDAY = 4


def viewed_product(path: Column) -> Column:
    """Product of a page below '/product/': the text up to the next '/'; NULL for other pages."""
    return F.when(path.startswith(PRODUCT_PREFIX), F.nullif(F.get(F.split(path, "/"), F.lit(2)), F.lit("")))


def also_viewed_products(timed: DataFrame, top: int = 10, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """For every product the ``top`` others viewed in most of the same visits, ties by name.

    The products of a visit are dealt into blocks, and each two blocks meet in a
    row of their own: a crawler that opens ten thousand products is paired by many
    tasks.  Pairs are counted before they are shuffled.
    """
    local = local_sessions(timed, gap_seconds, keep=["path"])
    anchors = session_anchors(local_summary(local), gap_seconds).select(*LOCAL, *VISIT[1:])
    views = local.select(*LOCAL, viewed_product(F.col("path")).alias("product")).where("product IS NOT NULL").distinct()
    views = views.join(anchors, LOCAL).select(*VISIT, "product").distinct()
    sizes = views.groupBy(*VISIT).agg(F.ceil(F.count("*") / PAIRED_TOGETHER).cast("int").alias("blocks"), F.count("*").alias("products"))
    dealt = views.join(sizes.where("products > 1"), VISIT).withColumn("block", F.pmod(F.xxhash64("product"), "blocks").cast("int"))
    own, other = F.col("block"), F.col("other")
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        *VISIT, F.least(own, other).alias("low"), F.greatest(own, other).alias("high"), "block", "product"
    )
    meetings = met.groupBy(*VISIT, "low", "high").agg(
        F.collect_list(F.when(F.col("block") == F.col("low"), F.col("product"))).alias("these"),
        F.collect_list(F.when(F.col("block") == F.col("high"), F.col("product"))).alias("those"),
    )
    pairs = (
        meetings.select((F.col("low") == F.col("high")).alias("same"), F.explode("these").alias("a"), "those")
        .select("same", "a", F.explode("those").alias("b"))
        .where(~F.col("same") | (F.col("a") < F.col("b")))
        .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .agg(F.count("*").alias("visits_together"))
    )
    both_ways = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair"), "visits_together")
    named = both_ways.select(F.col("pair.a").alias("product"), F.col("pair.b").alias("other_product"), "visits_together")
    best = Window.partitionBy("product").orderBy(F.desc("visits_together"), "other_product")
    return named.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("product", "rank", "other_product", "visits_together")


def client_path_sequences(timed: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Every three pages that follow one another within a visit: visits that hold them, and how often they occur.

    Pages are put in order inside each local session only.  Its last two pages are
    completed with the first ones of the local sessions that continue the visit.
    Sequences are first counted within their visit, so that a task holds its pages
    once, in the order that all steps share.
    """
    local = local_sessions(timed, gap_seconds, keep=["log_file", "line_no", "path"])
    anchors = session_anchors(local_summary(local), gap_seconds).select(*LOCAL, *VISIT[1:])
    order = Window.partitionBy(*LOCAL).orderBy("_t", "log_file", "line_no")
    pages = local.where("path IS NOT NULL").select(
        *LOCAL, F.col("path").alias("first"), F.lead("path", 1).over(order).alias("second"), F.lead("path", 2).over(order).alias("third"), F.row_number().over(order).alias("place")
    )
    openings = pages.where("place = 1").select(*LOCAL, F.array_compact(F.array("first", "second")).alias("opening")).join(anchors, LOCAL)
    visit = Window.partitionBy(*VISIT).orderBy("bucket")
    nothing = F.array().cast("array<string>")
    following = F.concat(*[F.coalesce(F.lead("opening", k).over(visit), nothing) for k in (1, 2)])
    continued = openings.select(*LOCAL, *VISIT[1:], following.alias("following"))
    after = [F.get("following", F.lit(k)) for k in (0, 1)]
    completed = pages.join(continued, LOCAL).select(
        *VISIT,
        F.col("first").alias("first_path"),
        F.coalesce("second", after[0]).alias("second_path"),
        F.coalesce("third", F.when(F.col("second").isNull(), after[1]).otherwise(after[0])).alias("third_path"),
    )
    sequence = ["first_path", "second_path", "third_path"]
    per_visit = completed.where("third_path IS NOT NULL").groupBy(*VISIT, *sequence).agg(F.count("*").alias("times"))
    return per_visit.groupBy(*sequence).agg(F.count("*").alias("sessions"), F.sum("times").alias("occurrences"))


def visit_sources(timed: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Visits, clients and visits that reached the checkout for every referring host and landing page.

    A visit's source is that of its earliest line, ties going to the smallest file
    and line number: a minimum that merges like any other, first within the local
    sessions, then within the visit.
    """
    local = local_sessions(timed, gap_seconds, keep=["log_file", "line_no", "path", "referrer"])
    entry = F.min(F.struct("_t", "log_file", "line_no", "referrer", "path")).alias("entry")
    per_local = local.groupBy(*LOCAL).agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"), entry, F.max(F.coalesce(F.col("path").startswith(CHECKOUT_PREFIX), F.lit(False))).alias("checkout")
    )
    visits = session_anchors(per_local, gap_seconds).groupBy(*VISIT).agg(F.min("entry").alias("entry"), F.max("checkout").alias("checkout"))
    return visits.groupBy(referrer_host(F.col("entry.referrer")).alias("source_host"), F.col("entry.path").alias("landing_path")).agg(
        F.count("*").alias("visits"), F.count_distinct("ip").alias("clients"), F.count_if("checkout").alias("checkouts")
    )


def weekly_client_retention(timed: DataFrame) -> DataFrame:
    """Of the clients first seen in a week, how many have a line in each later one.

    Each client is reduced to the set of its weeks (from Monday, UTC), which merges
    over tasks; late lines can only add to it.
    """
    days = F.floor(F.unix_seconds("event_time") / 86400)
    weeks = timed.select("ip", F.floor((days - FIRST_MONDAY) / 7).cast("int").alias("week")).distinct()
    clients = weeks.groupBy("ip").agg(F.collect_set("week").alias("weeks"))
    active = clients.select(F.array_min("weeks").alias("cohort"), F.explode("weeks").alias("week")).groupBy("cohort", "week").agg(F.count("*").alias("active_clients"))
    cohort_clients = F.max(F.when(F.col("week") == F.col("cohort"), F.col("active_clients"))).over(Window.partitionBy("cohort"))
    return active.select(
        F.date_from_unix_date(F.col("cohort") * 7 + FIRST_MONDAY).alias("cohort_week"),
        (F.col("week") - F.col("cohort")).alias("weeks_later"),
        cohort_clients.alias("cohort_clients"),
        "active_clients",
        (F.col("active_clients") / cohort_clients).alias("retention"),
    )


def human_audience_daily(timed: DataFrame, bots: DataFrame, no_pages: tuple[str, ...] = NO_PAGES, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Visitors, visits, page views and bounces per day (UTC) on which the visits began.

    Clients listed in column ``ip`` of ``bots``, in small letters, are left out.  A
    page view is a GET answered with 2xx or 304 outside the sections ``no_pages``;
    visits without one don't count, though all lines shape the visits.
    """
    page = F.col("path").isNotNull()
    for section in no_pages:
        page = page & ~F.col("path").startswith(section)
    viewed = page & (F.col("method_word") == "GET") & F.col("status_code").rlike(r"\A(304|2[0-9][0-9])\z")
    local = local_sessions(timed, gap_seconds, keep=["path", "method_word", "status_code"])
    per_local = local.groupBy(*LOCAL).agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.min("event_time").alias("s"), F.count_if(viewed).alias("views"))
    visits = session_anchors(per_local, gap_seconds).groupBy(*VISIT).agg(F.min("s").alias("session_start"), F.sum("views").alias("views"))
    human = visits.where("views > 0").withColumn("client", F.lower("ip")).join(bots.select(F.col("ip").alias("client")), "client", "left_anti")
    return (
        human.groupBy(utc_date(F.col("session_start")).alias("day"))
        .agg(F.count_distinct("ip").alias("visitors"), F.count("*").alias("visits"), F.sum("views").alias("page_views"), F.count_if(F.col("views") == 1).alias("bounces"))
        .withColumn("bounce_rate", F.col("bounces") / F.col("visits"))
    )


def campaign_of(request_line: Column) -> Column:
    """Value of the first 'utm_campaign' parameter of the requested address; NULL where there is none or it is empty."""
    address = F.get(F.split(request_line, " "), F.lit(1))
    parameters = F.split(F.substring(address, F.nullif(F.instr(address, "?"), F.lit(0)) + 1, F.length(address)), "&")
    named = F.filter(parameters, lambda p: p.startswith("utm_campaign="))
    return F.nullif(F.substring(F.get(named, F.lit(0)), F.lit(len("utm_campaign=") + 1), F.length(address)), F.lit(""))


def campaign_conversions(timed: DataFrame, days: int = CREDITED_DAYS, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Clicks and clients of every campaign, and the checkouts credited to it.

    A visit's first checkout counts for the campaign link that its client followed
    last, at most ``days`` earlier; within one second the greatest campaign wins.
    Time is cut into stretches of ``days``.  Each click also enters the stretch after
    its own, so a search for the latest click never leaves one stretch of one client.
    Clicks travel with the local sessions they are in: the lines are read once.
    """
    second, campaign = F.unix_seconds("event_time"), campaign_of(F.col("request_line"))
    local = local_sessions(timed.withColumn("campaign", campaign), gap_seconds, keep=["path", "campaign"])
    per_local = local.groupBy(*LOCAL).agg(
        F.min("_t").alias("_first"),
        F.max("_t").alias("_last"),
        F.min(F.when(F.col("path").startswith(CHECKOUT_PREFIX), second)).alias("paid"),
        F.collect_list(F.when(F.col("campaign").isNotNull(), F.struct(second.alias("second"), "campaign"))).alias("followed"),
    )
    # The visit's first checkout leaves with the local session that the visit starts with.
    starts = (F.col("bucket") == F.col("anchor_bucket")) & (F.col("local") == F.col("anchor_local"))
    paid = F.when(starts, F.min("paid").over(Window.partitionBy(*VISIT)))
    checkout = F.struct(paid.alias("second"), F.lit(None).cast("string").alias("campaign"))
    events = session_anchors(per_local, gap_seconds).select("ip", F.concat("followed", F.array(checkout)).alias("events"))
    events = events.select("ip", F.inline("events")).where("second IS NOT NULL")

    reach = days * 86400
    stretch = F.floor(F.col("second") / reach)
    per_second = events.groupBy("ip", "second", "campaign").agg(F.count("*").alias("clicks"))
    entered = F.when(F.col("campaign").isNull(), F.array(stretch)).otherwise(F.array(stretch, stretch + 1))
    both = per_second.select("*", F.explode(entered).alias("stretch")).withColumn("first", F.col("campaign").isNotNull() & (F.col("stretch") == stretch))
    until_now = Window.partitionBy("ip", "stretch").orderBy("second", F.col("campaign").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    latest = F.last(F.when(F.col("campaign").isNotNull(), F.struct("second", "campaign")), ignorenulls=True).over(until_now)
    credited = both.withColumn("latest", latest).select(
        "ip",
        F.when(F.col("first"), F.col("clicks")).alias("clicks"),
        F.coalesce("campaign", F.when(F.col("latest.second") >= F.col("second") - reach, F.col("latest.campaign"))).alias("credited"),
        F.col("campaign").isNull().alias("checkout"),
    )
    return credited.where("credited IS NOT NULL").groupBy(F.col("credited").alias("campaign")).agg(
        F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks"), F.count_distinct(F.when(~F.col("checkout"), F.col("ip"))).alias("clients"), F.count_if("checkout").alias("checkouts")
    )


def peak_concurrent_visits(sessions: DataFrame) -> DataFrame:
    """For every hour the visits open in it, the most open in one second, and the first such second.

    ``sessions`` has one row per visit with ``session_start`` and ``session_end``, both
    seconds included.  Visits become changes of the number open, counted per second.
    Each hour is reduced to one row by itself; only these rows, one per hour of the
    log, are put in order to carry the open visits on.
    """
    began, over = F.unix_seconds("session_start"), F.unix_seconds("session_end") + 1
    changes = F.inline(F.array(F.struct(began, F.lit(1), F.lit(0)), F.struct(over, F.lit(0), F.lit(1)))).alias("second", "begun", "gone")
    seconds = sessions.select(changes).groupBy("second").agg(F.sum("begun").alias("begun"), F.sum("gone").alias("gone"))
    start = (F.floor(F.col("second") / 3600) * 3600).alias("hour")
    hourly = Window.partitionBy("hour").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    running = seconds.select("*", start).withColumn("more", F.sum(F.col("begun") - F.col("gone")).over(hourly))
    at_start = F.col("second") == F.col("hour")
    hours = running.groupBy("hour").agg(
        F.sum("begun").alias("begun"),
        F.sum(F.col("begun") - F.col("gone")).alias("net"),
        F.coalesce(F.sum(F.when(at_start, F.col("gone"))), F.lit(0)).alias("gone_before"),
        F.min(F.struct((-F.col("more")).alias("less"), F.col("second").alias("at"))).alias("peak"),
        F.count_if(at_start).alias("starts"),
        F.max("second").alias("latest"),
    )
    nothing_yet = F.struct(F.lit(0).cast("long").alias("less"), F.col("hour").alias("at"))
    log = Window.orderBy("hour")
    carried = hours.select(
        "hour",
        F.when(F.col("starts") > 0, F.col("peak")).otherwise(F.least("peak", nothing_yet)).alias("peak"),
        (F.col("begun") - F.col("gone_before")).alias("new"),
        F.coalesce(F.sum("net").over(log.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("open"),
        F.sum("net").over(log.rowsBetween(Window.unboundedPreceding, 0)).alias("left"),
        F.coalesce(F.lead("hour").over(log), F.col("hour") + 3600).alias("next"),
        F.max("latest").over(log.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("end"),
    ).where(F.col("hour") < F.col("end"))
    every = carried.withColumn("start", F.explode(F.sequence("hour", F.col("next") - 3600, F.lit(3600).cast("long"))))
    changed = F.col("start") == F.col("hour")
    most = F.when(changed, F.col("open") - F.col("peak.less")).otherwise(F.col("left"))
    return every.select(
        F.timestamp_seconds("start").alias("hour_start"),
        F.when(changed, F.col("open") + F.col("new")).otherwise(F.col("left")).alias("open_sessions"),
        most.alias("peak_sessions"),
        F.when(most > 0, F.timestamp_seconds(F.when(changed, F.col("peak.at")).otherwise(F.col("start")))).alias("peak_at"),
    )
