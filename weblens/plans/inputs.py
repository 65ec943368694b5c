"""Shared inputs of the query-level jobs, each derived from the landed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.functions.times import event_time
from weblens.functions.tokens import request_path, request_word
from weblens.operators import layers
from weblens.sources.logs import access_log_tokens, tokens_from_lines
from weblens.sources.tables import read_table


def access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines, spread over all cores when the landed files are few."""
    return read_table(spark, data_dir, "access_lines")


def raw_rows(spark: SparkSession, data_dir: str, whole_value_referrer: bool = False) -> DataFrame:
    """Raw layer over every delivered line, redelivered copies included."""
    return layers.raw_layer(access_log_tokens(access_lines(spark, data_dir)), whole_value_referrer=whole_value_referrer)


def cleansed_rows(spark: SparkSession, data_dir: str, rewrite_method: bool = True) -> DataFrame:
    """Cleansed layer over the raw rows of the delivered lines."""
    return layers.cleansed_layer(raw_rows(spark, data_dir), rewrite_method=rewrite_method)


def curated_rows(spark: SparkSession, data_dir: str, rewrite_method: bool = True) -> DataFrame:
    """Curated layer over the delivered lines."""
    return layers.curated_layer(cleansed_rows(spark, data_dir, rewrite_method=rewrite_method))


def handoff_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records handed on by the second collector."""
    return read_table(spark, data_dir, "raw_log_details")


def _line_fields(spark: SparkSession, data_dir: str, extra: list[str]) -> DataFrame:
    tokens = tokens_from_lines(access_lines(spark, data_dir), keep=["log_file", "line_no", *extra])
    return tokens.withColumns(
        {
            "method_word": request_word(F.col("request_line"), 0),
            "path": request_path(F.col("request_line")),
        }
    )


def _distinct_lines(fields: DataFrame, columns: list[str] | None, extra: list[str]) -> DataFrame:
    """One row per (log_file, line_no).

    Transport copies are identical in every column, so with ``columns`` given
    the key and those columns are de-duplicated with a hash aggregate that
    shuffles only what the query uses.
    """
    if columns is None:
        return fields.dropDuplicates(["log_file", "line_no"])
    keep = list(dict.fromkeys(["log_file", "line_no", *extra, *columns]))
    return fields.select(*keep).distinct()


def lines(spark: SparkSession, data_dir: str, columns: list[str] | None = None, extra: list[str] | None = None) -> DataFrame:
    """One tokenized row per (log_file, line_no), with ``method_word`` and ``path``.

    ``path`` is the second word of the request line up to its first '?'.
    ``columns`` names the token or derived columns the caller needs (all when
    omitted); ``extra`` names columns of ``access_lines`` to carry along.
    """
    extra = extra or []
    return _distinct_lines(_line_fields(spark, data_dir, extra), columns, extra)


def timed_lines(
    spark: SparkSession,
    data_dir: str,
    columns: list[str] | None = None,
    require_ip: bool = True,
    extra: list[str] | None = None,
) -> DataFrame:
    """Distinct lines with a UTC ``event_time``; lines whose time fails are left out.

    With ``require_ip`` lines without an ip are left out too.
    """
    extra = extra or []
    fields = _line_fields(spark, data_dir, extra).withColumn(
        "event_time", event_time(F.col("time_token"), F.col("zone_token"))
    )
    cond = F.col("event_time").isNotNull()
    if require_ip:
        cond = cond & F.col("ip").isNotNull()
    cols = None if columns is None else ["event_time", *columns]
    return _distinct_lines(fields.filter(cond), cols, extra)
