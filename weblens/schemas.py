"""Column names and schemas of every layer, and the log's text formats."""

from pyspark.sql import types as T

# The ten positional tokens of a Combined Log Format line, in order.
TOKEN_FIELDS = [
    "ip",
    "ident",
    "auth_user",
    "time_token",
    "zone_token",
    "request_line",
    "status_code",
    "size",
    "referrer",
    "user_agent",
]

TOKEN_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in TOKEN_FIELDS])

# The eight record fields carried from the raw layer on.
RECORD_FIELDS = ["ip", "datetime", "method", "request", "status_code", "size", "referrer", "user_agent"]
TEXT_RECORD_FIELDS = ["ip", "datetime", "method", "request", "referrer", "user_agent"]

RAW_COLUMNS = ["row_id"] + RECORD_FIELDS
CLEANSED_COLUMNS = RAW_COLUMNS
CURATED_COLUMNS = [c for c in RAW_COLUMNS if c != "referrer"]
CURATED_TEXT_FIELDS = ["ip", "datetime", "method", "request", "user_agent"]
PER_CLIENT_COLUMNS = ["row_id", "day_hour", "ip", "no_put", "no_post", "no_head"]
ACROSS_COLUMNS = ["row_id", "day_hour", "no_of_clients", "no_put", "no_post", "no_head"]

RAW_SCHEMA = T.StructType(
    [T.StructField("row_id", T.LongType(), False)]
    + [T.StructField(name, T.StringType()) for name in RECORD_FIELDS]
)

CLEANSED_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType(), False),
        T.StructField("ip", T.StringType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("request", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("size", T.DoubleType()),
        T.StructField("referrer", T.StringType()),
        T.StructField("user_agent", T.StringType()),
    ]
)

CURATED_SCHEMA = T.StructType([f for f in CLEANSED_SCHEMA.fields if f.name != "referrer"])

PER_CLIENT_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("day_hour", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("no_put", T.LongType()),
        T.StructField("no_post", T.LongType()),
        T.StructField("no_head", T.LongType()),
    ]
)

ACROSS_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("day_hour", T.StringType()),
        T.StructField("no_of_clients", T.LongType()),
        T.StructField("no_put", T.LongType()),
        T.StructField("no_post", T.LongType()),
        T.StructField("no_head", T.LongType()),
    ]
)

ACCESS_LINES_SCHEMA = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# Time written in the log line, brackets and offset removed.
LOG_TIME_PATTERN = "dd/MMM/yyyy:HH:mm:ss"
# The same time followed by its UTC offset, e.g. "18/Dec/2023:00:09:24 -0500".
LOG_TIME_WITH_OFFSET_PATTERN = "dd/MMM/yyyy:HH:mm:ss Z"
# Time as the cleansed and curated layers store it.
WRITTEN_TIME_PATTERN = "MM-dd-yyyy:HH:mm:ss"
# Hour bucket of the hourly reports.
DAY_HOUR_PATTERN = "MM-dd-yyyy HH"

# Text that replaces a missing text value in the curated layer.
MISSING_TEXT = "Na"
# Methods counted by the hourly reports, with their output columns.
COUNTED_METHODS = {"no_put": "PUT", "no_post": "POST", "no_head": "HEAD"}
