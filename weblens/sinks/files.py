"""File sinks on any Hadoop URI."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weblens.functions.fields import trim_to_null

# Hand-off CSV: header row, quoted values with backslash escapes.  The parser's
# own whitespace trimming is off; text is trimmed of spaces explicitly instead,
# so tabs and other characters survive the round trip.
HANDOFF_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": "\\",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def handoff_text(df: DataFrame) -> DataFrame:
    """Text columns trimmed of spaces with empty text as NULL, as the hand-off carries them."""
    return df.select(
        *[
            trim_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def append_csv(df: DataFrame, path: str) -> None:
    """Append CSV part files with a header; existing part files are never replaced.

    Text is trimmed of spaces and empty text is written as NULL, so a reader
    sees the hand-off values the layer jobs expect.
    """
    handoff_text(df).write.mode("append").options(**HANDOFF_WRITE_OPTIONS).csv(path)


def export_csv(df: DataFrame, path: str, single_file: bool = False, order_by: list[str] | None = None) -> None:
    """One-off CSV export with a header; fails when ``path`` already exists.

    With ``single_file`` the rows are written by one task as one data file,
    which suits small reports only (an hourly report has one row per hour).
    """
    out = df.orderBy(*order_by) if order_by else df
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").options(**HANDOFF_WRITE_OPTIONS).csv(path)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Write partitioned files, replacing only the partitions present in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .format(fmt)
        .save(path)
    )
