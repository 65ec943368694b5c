"""Tokenizing Combined Log Format lines.

A line is split at single spaces.  A token that starts with a double quote
runs to the next closing quote (or the end of the line) and loses its quotes;
inside it a backslash-quote stands for a quote.  Empty tokens, empty quoted
strings and missing tokens are NULL, and tokens after the tenth are ignored.

The general split is one regular expression evaluated by the JVM.  Each match is a
separating space followed by either a quoted token (group 1, its content) or
a plain token (group 2).  The line is prefixed with a space so that every
token, including an empty first one, is preceded by exactly one separator.
Lines of the usual form, with three quoted fields and no backslash, are split
at their quotes and spaces instead, which takes a fraction of the time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblens.schemas import TOKEN_FIELDS

# Possessive quantifiers keep matching linear on long quoted fields.
TOKEN_PATTERN = r' (?:"((?:[^"\\]++|\\"?+)*+)(?:"|\z)|([^ ]*+))'


def strip_trailing_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def line_tokens(line: Column) -> Column:
    """Array of the line's tokens, quotes resolved, empty tokens as NULL."""
    padded = F.concat(F.lit(" "), line)
    quoted = F.regexp_extract_all(padded, F.lit(TOKEN_PATTERN), 1)
    plain = F.regexp_extract_all(padded, F.lit(TOKEN_PATTERN), 2)
    return F.zip_with(
        quoted,
        plain,
        lambda q, p: F.coalesce(F.nullif(F.replace(q, F.lit('\\"'), F.lit('"')), F.lit("")), F.nullif(p, F.lit(""))),
    )


def with_line_tokens(lines: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name`` with the tokens of column ``text``, the same as ``line_tokens`` gives.

    The usual form is 'ip - - [time zone] "request" status size "referrer" "agent"'.
    """
    quoted, before, between = F.col("_quoted"), F.col("_before"), F.col("_between")
    parts = lines.withColumn("_quoted", F.split(text, '"')).withColumns(
        {"_before": F.split(F.get(quoted, F.lit(0)), " "), "_between": F.split(F.get(quoted, F.lit(2)), " ")}
    )
    usual = (
        ~F.col(text).contains("\\")
        & (F.size(quoted) == 7)
        & (F.size(before) == 6)
        & (F.get(before, F.lit(5)) == "")
        & (F.size(between) == 4)
        & (F.get(between, F.lit(0)) == "")
        & (F.get(between, F.lit(3)) == "")
        & (F.get(quoted, F.lit(4)) == " ")
        & (F.get(quoted, F.lit(6)) == "")
    )
    places = [*[(before, i) for i in range(5)], (quoted, 1), (between, 1), (between, 2), (quoted, 3), (quoted, 5)]
    tokens = F.array(*[F.nullif(F.get(part, F.lit(i)), F.lit("")) for part, i in places])
    return parts.withColumn(name, F.when(usual, tokens).otherwise(line_tokens(F.col(text)))).drop("_quoted", "_before", "_between")


def token_columns(line: Column, prefix: str = "") -> list[Column]:
    """The ten positional tokens of a line as named columns.

    ``line`` should already have its trailing carriage return removed.
    """
    tokens = line_tokens(line)
    return [F.get(tokens, i).alias(prefix + name) for i, name in enumerate(TOKEN_FIELDS)]


def request_word(request_line: Column, index: int) -> Column:
    """The index-th space-separated word of a request line, NULL when absent."""
    return F.get(F.split(request_line, " "), index)


def request_path(request_line: Column) -> Column:
    """Requested path: the second word of the request line up to its first '?'."""
    return F.substring_index(request_word(request_line, 1), "?", 1)


def split_request_line(request_line: Column) -> tuple[Column, Column]:
    """(method, request): the first and second space-separated words, NULL where absent."""
    return request_word(request_line, 0), request_word(request_line, 1)
