"""Log times: validation, reformatting, hour buckets and UTC event times.

The cleansed layer keeps the clock time written in the log (the offset is
discarded), reformatted from 'dd/MMM/yyyy:HH:mm:ss' to 'MM-dd-yyyy:HH:mm:ss'.
The reformatting is done on the text itself once the value is known to be a
real calendar time, so its result does not depend on the session time zone.
Event times, used by the behaviour and streaming jobs, apply the written
offset and are true UTC instants.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from weblens.schemas import LOG_TIME_PATTERN, LOG_TIME_WITH_OFFSET_PATTERN, WRITTEN_TIME_PATTERN

# English month abbreviations in calendar order; a month's number is its position.
MONTH_ABBREVIATIONS = "JANFEBMARAPRMAYJUNJULAUGSEPOCTNOVDEC"

_LOG_TIME_SHAPE = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$"
_TIME_TOKEN_SHAPE = r"^\[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$"
_ZONE_TOKEN_SHAPE = r"^[+-][0-9]{4}\]$"


def parse_log_time(text: Column) -> Column:
    """Parse 'dd/MMM/yyyy:HH:mm:ss' (two-digit day, month in any case, real dates) or NULL."""
    return F.when(text.rlike(_LOG_TIME_SHAPE), F.try_to_timestamp(text, F.lit(LOG_TIME_PATTERN)))


def _month_number(text: Column) -> Column:
    abbrev = F.upper(F.substring(text, 4, 3))
    return ((F.instr(F.lit(MONTH_ABBREVIATIONS), abbrev) + 2) / 3).cast("int")


def written_datetime(text: Column) -> Column:
    """'dd/MMM/yyyy:HH:mm:ss' rewritten as 'MM-dd-yyyy:HH:mm:ss', NULL when not a real time."""
    return F.when(
        parse_log_time(text).isNotNull(),
        F.concat(
            F.lpad(_month_number(text).cast("string"), 2, "0"),
            F.lit("-"),
            F.substring(text, 1, 2),
            F.lit("-"),
            F.substring(text, 8, 4),
            F.lit(":"),
            F.substring(text, 13, 8),
        ),
    )


def log_time_date(text: Column) -> Column:
    """Calendar date of a 'dd/MMM/yyyy:HH:mm:ss' log time, NULL when it is not a real time."""
    return F.when(
        parse_log_time(text).isNotNull(),
        F.make_date(F.substring(text, 8, 4).cast("int"), _month_number(text), F.substring(text, 1, 2).cast("int")),
    )


def format_log_time(ts: Column) -> Column:
    """Print a parsed log time as 'MM-dd-yyyy:HH:mm:ss' in the session time zone."""
    return F.date_format(ts, WRITTEN_TIME_PATTERN)


def day_hour(datetime: Column) -> Column:
    """Hour bucket 'MM-dd-yyyy HH' of a written datetime; other text (such as 'Na') passes unchanged."""
    return F.replace(F.substring_index(datetime, ":", 2), F.lit(":"), F.lit(" "))


def written_date(datetime: Column) -> Column:
    """Calendar date of a written 'MM-dd-yyyy:...' datetime, NULL for NULL."""
    return F.when(
        datetime.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}:"),
        F.make_date(
            F.substring(datetime, 7, 4).cast("int"),
            F.substring(datetime, 1, 2).cast("int"),
            F.substring(datetime, 4, 2).cast("int"),
        ),
    )


def written_hour(datetime: Column) -> Column:
    """Hour 0-23 of a written 'MM-dd-yyyy:HH:...' datetime."""
    return F.when(datetime.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}:[0-9]{2}"), F.substring(datetime, 12, 2).cast("int"))


def hour_start_of_day_hour(dh: Column) -> Column:
    """'MM-dd-yyyy HH' read as the zone-less start of that hour; NULL for other text."""
    return F.when(
        dh.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}$"),
        F.make_timestamp(
            F.substring(dh, 7, 4).cast("int"),
            F.substring(dh, 1, 2).cast("int"),
            F.substring(dh, 4, 2).cast("int"),
            F.substring(dh, 12, 2).cast("int"),
            F.lit(0),
            F.lit(0),
            F.lit("UTC"),
        ),
    )


def event_time(time_token: Column, zone_token: Column) -> Column:
    """UTC instant of a request from its '[dd/Mon/yyyy:HH:mm:ss' and '+hhmm]' tokens, or NULL."""
    text = F.concat(F.substring(time_token, 2, 20), F.lit(" "), F.substring(zone_token, 1, 5))
    return F.when(
        time_token.rlike(_TIME_TOKEN_SHAPE) & zone_token.rlike(_ZONE_TOKEN_SHAPE),
        F.try_to_timestamp(text, F.lit(LOG_TIME_WITH_OFFSET_PATTERN)),
    )


def log_date_of_time_token(time_token: Column) -> Column:
    """Date written in a '[dd/Mon/yyyy:...' time token (offset ignored), NULL when not a real date."""
    text = F.substring(time_token, 2, 11)
    return F.when(
        time_token.rlike(r"^\[[0-9]{2}/[A-Za-z]{3}/[0-9]{4}"),
        F.try_to_timestamp(text, F.lit("dd/MMM/yyyy")).cast("date"),
    )
