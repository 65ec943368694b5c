"""Checks on how log lines were delivered: copies, per-file landing, manifest, malformed lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblens.functions.times import event_time
from weblens.functions.tokens import line_tokens, strip_trailing_cr
from weblens.schemas import TOKEN_FIELDS

LINE_KEY = ["log_file", "line_no"]


def redelivery_dedupe(access_lines: DataFrame) -> DataFrame:
    """One row per (log_file, line_no): copies from at-least-once delivery removed.

    Copies are identical in every column, so any one may stay.  Real repeated
    requests have their own line numbers and all stay.
    """
    return access_lines.dropDuplicates(LINE_KEY).select("log_file", "line_no", "received_at", "line")


def per_file_ingest_stats(access_lines: DataFrame) -> DataFrame:
    """Rows, distinct lines, transport copies, blank lines and arrival times per log file."""
    blank = F.col("line").rlike(r"^[ \t\r\n]*$")
    return (
        access_lines.groupBy("log_file")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("line_no").alias("distinct_lines"),
            F.count_distinct(F.when(blank, F.col("line_no"))).alias("blank_lines"),
            F.max("line_no").alias("max_line_no"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .withColumn("redelivered", F.col("rows") - F.col("distinct_lines"))
        .select(
            "log_file", "rows", "distinct_lines", "redelivered", "blank_lines", "max_line_no", "first_received", "last_received"
        )
    )


def manifest_reconciliation(access_lines: DataFrame, log_files: DataFrame) -> DataFrame:
    """Delivered lines per file against the shipper's manifest, with a state per file."""
    delivered = access_lines.groupBy("log_file").agg(F.count_distinct("line_no").alias("delivered_lines"))
    manifest = log_files.select("log_file", "server", "declared_lines", F.lit(True).alias("_listed"))
    joined = manifest.join(delivered, "log_file", "full_outer")
    got = F.coalesce(F.col("delivered_lines"), F.lit(0)).cast("long")
    state = (
        F.when(F.col("_listed").isNull(), "not_in_manifest")
        .when(got == 0, "not_delivered")
        .when(F.col("declared_lines") > got, "missing_lines")
        .when(F.col("declared_lines") < got, "extra_lines")
        .otherwise("ok")
    )
    return joined.select("log_file", "server", "declared_lines", got.alias("delivered_lines"), state.alias("state"))


# A quoted token that ends with its own closing quote.
_CLOSED_QUOTED = r'^"(?:[^"\\]++|\\"?+)*+"$'
_RAW_TOKEN_PATTERN = r' ("(?:[^"\\]++|\\"?+)*+(?:"|\z)|[^ ]*+)'


def quote_never_closed(text: Column) -> Column:
    """True when one of the first ten tokens opens a quote that the line never closes."""
    raw = F.slice(F.regexp_extract_all(F.concat(F.lit(" "), text), F.lit(_RAW_TOKEN_PATTERN), 1), 1, 10)
    return F.exists(raw, lambda t: t.startswith('"') & ~t.rlike(_CLOSED_QUOTED))


def quarantine_reason(line: Column, tokens: Column, unclosed: Column) -> Column:
    """The first Combined Log Format check a line fails, or NULL when it passes.

    Checks in order: blank, short (fewer than ten tokens or a quote never
    closed), time, request, status, size.  Tokens after the tenth are allowed.
    """

    def tok(i: int) -> Column:
        return F.get(tokens, i)

    return (
        F.when(line.rlike(r"^\s*$"), "blank")
        .when((F.size(tokens) < 10) | unclosed, "short")
        .when(event_time(tok(3), tok(4)).isNull(), "time")
        .when(~F.coalesce(tok(5).rlike(r"^[A-Z]+ [^ ]+ [^ ]+$"), F.lit(False)), "request")
        .when(~F.coalesce(tok(6).rlike(r"^[0-9]{3}$"), F.lit(False)), "status")
        .when(~F.coalesce(tok(7).rlike(r"^(-|[0-9]+)$"), F.lit(False)), "size")
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Lines with their ten tokens and the reason they fail validation (NULL for well-formed lines).

    Tokens and reason leave through a generator (inline of a one-element array), so
    that a filter on the reason can't be pushed below it, where it would repeat the
    tokenizer for every check.
    """
    text = strip_trailing_cr(F.col("line"))
    tokens = F.col("_tokens")
    fields = [F.get(tokens, i).alias(name) for i, name in enumerate(TOKEN_FIELDS)]
    reason = quarantine_reason(F.col("line"), tokens, F.col("_unclosed")).alias("reason")
    staged = lines.select("*", line_tokens(text).alias("_tokens"), quote_never_closed(text).alias("_unclosed"))
    return staged.select(*lines.columns, F.inline(F.array(F.struct(*fields, reason))))


def quarantined(classified: DataFrame) -> DataFrame:
    """Distinct lines failing validation, with the first failed check; only those are shuffled."""
    failed = classified.filter(F.col("reason").isNotNull())
    return failed.select("log_file", "line_no", "line", "reason").dropDuplicates(["log_file", "line_no"])


__all__ = [
    "classify_lines",
    "manifest_reconciliation",
    "per_file_ingest_stats",
    "quarantine_reason",
    "quarantined",
    "quote_never_closed",
    "redelivery_dedupe",
]
