"""Reading access logs as positional tokens.

Lines come either from a landed table with one line per row (``access_lines``:
log_file, line_no, received_at, line) or from raw text files.  Both paths use
the same JVM-side tokenizer with a declared ten-token schema, so the first
line never decides the column count.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.functions.times import event_time
from weblens.functions.tokens import strip_trailing_cr, with_line_tokens
from weblens.schemas import TOKEN_FIELDS


def tokens_from_lines(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per non-empty line with its ten tokens.

    A line counts as empty when nothing is left after removing one trailing
    carriage return.  Columns named in ``keep`` are carried along in front.
    """
    keep = keep or []
    text = strip_trailing_cr(F.col(line_col))
    # The tokens leave through a generator (inline of a one-element array).
    # Filters on fields derived from them then stay above it: Catalyst would
    # otherwise push such a filter below the projection and repeat the regular
    # expression for every reference in the filter.
    tokens = F.col("_tokens")
    fields = F.struct(*[F.get(tokens, i).alias(n) for i, n in enumerate(TOKEN_FIELDS)])
    texts = lines.select(*[F.col(c) for c in keep], text.alias("_text")).filter(F.col("_text") != "")
    return with_line_tokens(texts, "_text", "_tokens").select(*[F.col(c) for c in keep], F.inline(F.array(fields)))


def access_log_tokens(access_lines: DataFrame) -> DataFrame:
    """Every delivered non-empty line as log_file, line_no and its ten raw tokens.

    Redelivered copies each give a row; tokens keep their text exactly as
    written (brackets, case, Unicode and inner spaces of quoted fields).
    """
    return tokens_from_lines(access_lines, keep=["log_file", "line_no"])


def with_event_time(tokens: DataFrame) -> DataFrame:
    """Tokenized lines with their UTC ``event_time``; lines whose time fails are left out.

    The time leaves through a generator too: the filter on it then stays above, and
    each time is parsed once instead of twice.
    """
    time = event_time(F.col("time_token"), F.col("zone_token")).alias("event_time")
    return tokens.select("*", F.inline(F.array(F.struct(time)))).filter(F.col("event_time").isNotNull())


def distinct_line_tokens(access_lines: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Tokens of one row per (log_file, line_no), removing transport copies.

    Tokenizing happens before the de-duplicating shuffle so that only the
    tokens a downstream query uses cross the network.  Copies are identical in
    every column, so which one survives does not matter.
    """
    extra = extra or []
    return tokens_from_lines(access_lines, keep=["log_file", "line_no", *extra]).dropDuplicates(["log_file", "line_no"])


def read_access_log(spark: SparkSession, path: str) -> DataFrame:
    """Read access-log text files (any Hadoop URI) as rows of the ten tokens."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return tokens_from_lines(lines).select(*TOKEN_FIELDS)
