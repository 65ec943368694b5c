"""Traffic, behaviour, delivery and label analyses as queries over the landed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.functions.times import written_datetime
from weblens.operators import delivery, layers, sessions, traffic, visits
from weblens.operators import lines as line_ops
from weblens.operators.lines import DEFAULT_SITE_HOST
from weblens.plans import inputs
from weblens.sources.tables import read_table


# Columns of a line that a client profile uses.
PROFILE_COLUMNS = ["ip", "path", "user_agent", "method_word", "status_code", "referrer"]


# Over distinct delivered lines -------------------------------------------------


def path_prefix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, clients and errors per site section (first path segment)."""
    return line_ops.path_prefix_rollup(inputs.lines(spark, data_dir, ["ip", "status_code", "path"]))


def top_requested_paths(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """The most requested paths (query strings removed) with request and client counts."""
    return line_ops.top_requested_paths(inputs.lines(spark, data_dir, ["ip", "path"]), top)


def not_found_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every path answered with 404: how often and by how many clients."""
    return line_ops.not_found_paths(inputs.lines(spark, data_dir, ["ip", "status_code", "path"]))


def referrer_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and clients per referring host; unreferred lines form their own group."""
    return line_ops.referrer_host_counts(inputs.lines(spark, data_dir, ["ip", "referrer"]))


def referrer_path_transitions(spark: SparkSession, data_dir: str, site_host: str = DEFAULT_SITE_HOST) -> DataFrame:
    """Page-to-page navigation counts from internal referrers to requested paths."""
    return line_ops.referrer_path_transitions(inputs.lines(spark, data_dir, ["ip", "referrer", "path"]), site_host)


def protocol_mix_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per written day and HTTP protocol version."""
    return line_ops.protocol_mix_daily(inputs.lines(spark, data_dir, ["time_token", "request_line"]))


def response_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses per status class and order of magnitude of the size in bytes."""
    return line_ops.response_size_histogram(inputs.lines(spark, data_dir, ["status_code", "size"]))


def oversized_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose size exceeds the 32-bit range the cleansed layer keeps."""
    return line_ops.oversized_responses(inputs.lines(spark, data_dir, ["ip", "request_line", "size"]))


def scanner_detection(spark: SparkSession, data_dir: str, min_paths: int = 10) -> DataFrame:
    """Clients probing many distinct missing paths."""
    return line_ops.scanner_detection(inputs.lines(spark, data_dir, ["ip", "status_code", "path"]), min_paths)


def agent_rule_bot_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients whose user agents declare automation, with the share of such lines."""
    return line_ops.agent_rule_bot_clients(inputs.lines(spark, data_dir, ["ip", "user_agent"]))


def client_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One behaviour profile per client: span, volume, variety and shares."""
    return line_ops.client_profiles(inputs.timed_lines(spark, data_dir, PROFILE_COLUMNS))


def request_rate_spikes(spark: SparkSession, data_dir: str, threshold: int = 60) -> DataFrame:
    """Clients sending at least ``threshold`` requests within one UTC minute."""
    return line_ops.request_rate_spikes(inputs.timed_lines(spark, data_dir, ["ip", "path"]), threshold)


def new_vs_returning_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active clients split into first-time and returning."""
    return line_ops.new_vs_returning_daily(inputs.timed_lines(spark, data_dir, ["ip"]))


def rolling_24h_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct clients in the trailing 24 hours at every hour of the span."""
    return line_ops.rolling_24h_distinct_clients(inputs.timed_lines(spark, data_dir, ["ip"]))


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC hours whose volume departs over three standard deviations from the previous day."""
    return line_ops.hourly_volume_anomalies(inputs.timed_lines(spark, data_dir, [], require_ip=False))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC event hour: lines arriving over an hour and over a day late, and the largest delay."""
    return line_ops.late_arrival_report(inputs.timed_lines(spark, data_dir, [], require_ip=False, extra=["received_at"]))


def approx_distinct_paths_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and (approximate for very large days) distinct paths per UTC day."""
    return line_ops.approx_distinct_paths_daily(inputs.timed_lines(spark, data_dir, ["path"], require_ip=False))


def line_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible random sample of distinct delivered lines."""
    return line_ops.sample_lines(inputs.access_lines(spark, data_dir), fraction, seed)


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client visits ending after thirty minutes without a request."""
    return sessions.client_sessions(inputs.timed_lines(spark, data_dir, ["ip"]))


def session_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and average duration per band of requests per session."""
    return sessions.session_length_histogram(sessions.client_sessions(inputs.timed_lines(spark, data_dir, ["ip"])))


def checkout_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sessions that viewed a product, then used the cart, then reached checkout."""
    return sessions.checkout_funnel_daily(inputs.timed_lines(spark, data_dir, ["ip", "path"]))


def also_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products most often viewed in the same visits, for every product."""
    return visits.also_viewed_products(inputs.timed_lines(spark, data_dir, ["ip", "path"]))


def client_path_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-page paths within visits: visits that hold them and how often they occur."""
    return visits.client_path_sequences(inputs.timed_lines(spark, data_dir, ["ip", "path"]))


def visit_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, clients and checkouts per referring host and landing page."""
    return visits.visit_sources(inputs.timed_lines(spark, data_dir, ["ip", "path", "referrer"]))


def weekly_client_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the clients first seen in a week that come back in each later one."""
    return visits.weekly_client_retention(inputs.timed_lines(spark, data_dir, ["ip"]))


def campaign_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks, clients and credited checkouts of every advertising campaign."""
    return visits.campaign_conversions(inputs.timed_lines(spark, data_dir, ["ip", "path", "request_line"]))


def peak_concurrent_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits open in every hour, and the most open in one second of it."""
    return visits.peak_concurrent_visits(client_sessions(spark, data_dir))


def human_audience_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily visitors, visits, page views and bounce rate without bots.

    Bots are the clients currently labelled so, and unlabelled ones whose agents declare automation.
    """
    labels = _current_labels(spark, data_dir)
    declared = agent_rule_bot_clients(spark, data_dir).select(F.lower("ip").alias("ip"))
    bots = labels.where("label = 'bot'").select("ip").union(declared.join(labels, "ip", "left_anti"))
    return visits.human_audience_daily(inputs.timed_lines(spark, data_dir, ["ip", "path", "method_word", "status_code"]), bots)


# Over cleansed rows of the delivered lines -----------------------------------------


def daily_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily requests, distinct clients, kilobytes served and unknown sizes."""
    return traffic.daily_traffic_summary(inputs.cleansed_rows(spark, data_dir))


def status_code_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per day and status code."""
    return traffic.status_code_daily(inputs.cleansed_rows(spark, data_dir))


def hourly_error_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client and server errors and their share per written hour."""
    return traffic.hourly_error_rate(inputs.cleansed_rows(spark, data_dir))


def top_clients(spark: SparkSession, data_dir: str, top: int = 50) -> DataFrame:
    """The busiest clients with kilobytes served."""
    return traffic.top_clients(inputs.cleansed_rows(spark, data_dir), top)


def bytes_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and volume served for every client."""
    return traffic.bytes_per_client(inputs.cleansed_rows(spark, data_dir))


def user_agent_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and distinct clients per user agent."""
    return traffic.user_agent_counts(inputs.cleansed_rows(spark, data_dir))


def busiest_hour_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written hour with most requests for each day."""
    return traffic.busiest_hour_per_day(inputs.cleansed_rows(spark, data_dir))


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average requests per weekday and written hour."""
    return traffic.weekday_hour_profile(inputs.cleansed_rows(spark, data_dir))


def exact_size_median_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact daily median and mean response size."""
    return traffic.exact_size_median_daily(inputs.cleansed_rows(spark, data_dir))


def hot_client_share_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest client per written hour and its share of requests."""
    return traffic.hot_client_share_hourly(inputs.cleansed_rows(spark, data_dir))


def method_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests by day, method and status class with subtotals."""
    return traffic.method_status_rollup(inputs.cleansed_rows(spark, data_dir))


def ip_subnet_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and clients per network block."""
    return traffic.ip_subnet_rollup(inputs.cleansed_rows(spark, data_dir))


def dedupe_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows, distinct records and rows removed by de-duplication per written day."""
    return traffic.dedupe_rate_daily(inputs.raw_rows(spark, data_dir))


def approx_distinct_clients_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and (approximate for very busy hours) distinct clients per written hour."""
    records = layers.distinct_record_fields(inputs.raw_rows(spark, data_dir), ["datetime", "ip"])
    return traffic.approx_distinct_clients_hourly(records.withColumn("datetime", written_datetime(F.col("datetime"))))


def approx_size_percentiles_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 95th and 99th size percentiles per written hour."""
    return traffic.approx_size_percentiles_hourly(inputs.cleansed_rows(spark, data_dir))


def approx_frequent_clients(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Clients making at least ``share`` of all requests."""
    return traffic.frequent_clients(inputs.cleansed_rows(spark, data_dir), share)


# Labels ------------------------------------------------------------------------------


def _current_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return traffic.current_ip_labels(read_table(spark, data_dir, "ip_labels"))


def current_ip_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current bot or human label per normalised address."""
    return _current_labels(spark, data_dir).select("ip", "label", "labeled_at", "reviews", "conflicting")


def labeled_bot_share_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each written hour's requests made by clients labelled as bots."""
    return traffic.labeled_bot_share_hourly(inputs.cleansed_rows(spark, data_dir), _current_labels(spark, data_dir))


def label_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current labels of clients never seen, and 'human' labels on clients declaring automation."""
    seen = (
        inputs.lines(spark, data_dir, ["ip", "user_agent"])
        .filter(F.col("ip").isNotNull())
        .groupBy(F.lower(F.col("ip")).alias("ip"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(line_ops.declares_automation(F.col("user_agent"))).alias("declared"),
        )
    )
    labels = _current_labels(spark, data_dir)
    joined = labels.join(seen, "ip", "left")
    requests = F.coalesce(F.col("requests"), F.lit(0)).cast("long")
    issue = F.when(F.col("requests").isNull(), F.lit("unseen")).when(
        (F.col("label") == "human") & (F.col("declared") / F.col("requests") >= 0.5), F.lit("declared_bot_labeled_human")
    )
    return joined.select("ip", issue.alias("issue"), "label", "labeler", requests.alias("requests")).filter(
        F.col("issue").isNotNull()
    )


# Delivery ----------------------------------------------------------------------------


def redelivery_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines with transport copies removed."""
    return delivery.redelivery_dedupe(inputs.access_lines(spark, data_dir))


def per_file_ingest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: rows, copies, blank lines and arrival times."""
    return delivery.per_file_ingest_stats(inputs.access_lines(spark, data_dir))


def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines per file against the shipper's manifest."""
    return delivery.manifest_reconciliation(inputs.access_lines(spark, data_dir), read_table(spark, data_dir, "log_files"))


def malformed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines failing Combined Log Format validation, with the first failed check."""
    return delivery.quarantined(delivery.classify_lines(inputs.access_lines(spark, data_dir)))
