"""Column helpers shared by the text operators."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The six ASCII white-space characters that separate words.
WORD_SEPARATORS = "\t\n\x0b\x0c\r "


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often it is used."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """Words between ASCII white space, as an array; none for NULL.

    Single-character replacements and splits are plain byte searches, several
    times faster than a regular expression.
    """
    spaced = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit(" ")), WORD_SEPARATORS[:-1], F.coalesce(text, F.lit("")))
    return F.array_remove(F.split(spaced, " "), "")


def table(spark, data_dir: str, name: str):
    """A landed table of the given folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
