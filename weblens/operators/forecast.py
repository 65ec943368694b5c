"""Next-day hourly request forecast from the observed hourly series.

For each hour of the day after the last observed day, the forecast blends
two seasonal averages of the series: the same hour over the last seven days,
and the same hour on the same weekday over up to four previous weeks.  Both
are grouped averages over the hourly series (one row per hour of the span).
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weblens.functions.clock import utc_date, utc_hour_of_day


def forecast_next_day(series: DataFrame, weekly_weight: float = 0.5, until: dt.date | None = None) -> DataFrame:
    """Forecast the 24 hours of the day after ``until`` (default: the last day of ``series``).

    ``series`` has (hour_start, requests) with every hour present.  Only
    hours of days up to and including ``until`` are used.
    """
    days = series.withColumn("day", utc_date(F.col("hour_start"))).withColumn("hod", utc_hour_of_day(F.col("hour_start")))
    if until is not None:
        days = days.filter(F.col("day") <= F.lit(until))
    last = days.select(F.max("day")).scalar()
    target = F.date_add(last, 1)
    recent = (
        days.filter(F.col("day") > F.date_sub(last, 7))
        .groupBy("hod")
        .agg(F.avg("requests").alias("recent"))
    )
    same_weekday = (
        days.filter(
            (F.dayofweek("day") == F.dayofweek(target)) & (F.col("day") >= F.date_sub(target, 28))
        )
        .groupBy("hod")
        .agg(F.avg("requests").alias("weekly"))
    )
    hours = recent.join(same_weekday, "hod", "left")
    blended = F.when(
        F.col("weekly").isNull(), F.col("recent")
    ).otherwise(F.lit(1 - weekly_weight) * F.col("recent") + F.lit(weekly_weight) * F.col("weekly"))
    start = F.to_timestamp(F.date_format(target, "yyyy-MM-dd"))
    return hours.select(
        F.timestamp_seconds(F.unix_seconds(start) + F.col("hod") * 3600).alias("hour_start"),
        blended.alias("forecast_requests"),
        F.col("recent").alias("recent_mean"),
        F.col("weekly").alias("same_weekday_mean"),
    )
