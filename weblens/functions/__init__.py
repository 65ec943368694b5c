"""Column expressions for access-log fields.

All of them are native Spark expressions: they stay inside whole-stage code
generation and never leave the JVM.
"""

from weblens.functions.fields import (
    bytes_to_kb,
    clean_time_token,
    ip_subnet,
    mark_missing_referrer,
    parse_int32,
    referrer_host,
    referrer_present,
    remap_method,
    scrub_request,
    status_class,
    trim_to_null,
)
from weblens.functions.times import (
    day_hour,
    format_log_time,
    event_time,
    hour_start_of_day_hour,
    parse_log_time,
    written_date,
    written_datetime,
    written_hour,
)
from weblens.functions.tokens import (
    line_tokens,
    split_request_line,
    request_path,
    request_word,
    strip_trailing_cr,
    token_columns,
)

__all__ = [
    "bytes_to_kb",
    "clean_time_token",
    "day_hour",
    "event_time",
    "format_log_time",
    "hour_start_of_day_hour",
    "ip_subnet",
    "line_tokens",
    "mark_missing_referrer",
    "parse_int32",
    "parse_log_time",
    "referrer_host",
    "referrer_present",
    "remap_method",
    "request_path",
    "request_word",
    "scrub_request",
    "split_request_line",
    "status_class",
    "strip_trailing_cr",
    "token_columns",
    "trim_to_null",
    "written_date",
    "written_datetime",
    "written_hour",
]
