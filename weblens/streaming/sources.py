"""Streaming line sources."""

from pyspark.sql import DataFrame, SparkSession

from weblens.schemas import ACCESS_LINES_SCHEMA


def line_stream(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving Parquet files of (log_file, line_no, received_at, line) as a stream."""
    reader = spark.readStream.schema(ACCESS_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_path)


def without_transport_copies(stream: DataFrame, compact_state: bool = True) -> DataFrame:
    """Pass each (log_file, line_no) once, however long after its first copy.

    By default the state is, per file and block of line numbers, the ranges
    of lines already passed on (see ``weblens.streaming.ranges``), which stays
    small however many lines arrive.  ``compact_state=False`` uses Spark's
    native de-duplication, whose state holds every key seen.  Either state is
    checkpointed with the query's progress.
    """
    if compact_state:
        from weblens.streaming.ranges import without_transport_copies_compact

        return without_transport_copies_compact(stream)
    return stream.dropDuplicates(["log_file", "line_no"])
