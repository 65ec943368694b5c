"""UTC calendar helpers computed from instants, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_truncate(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned interval of ``seconds`` containing an instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / seconds) * seconds)


def utc_hour(ts: Column) -> Column:
    return utc_truncate(ts, 3600)


def utc_minute(ts: Column) -> Column:
    return utc_truncate(ts, 60)


def utc_hour_of_day(ts: Column) -> Column:
    """UTC hour of an instant, 0 to 23."""
    return F.floor(F.pmod(F.unix_seconds(ts), F.lit(86400)) / 3600).cast("int")
