"""Streaming jobs: each starts a query over a line stream and returns it.

``trigger`` is passed to ``DataStreamWriter.trigger``, e.g.
``{"availableNow": True}`` to process what has arrived and stop, or
``{"processingTime": "1 minute"}`` for a continuous job.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weblens.operators.delivery import classify_lines
from weblens.operators.incremental import HourlyReportStore
from weblens.operators.layers import raw_layer, with_row_id_from
from weblens.schemas import RAW_COLUMNS, RAW_SCHEMA
from weblens.sources.logs import access_log_tokens, tokens_from_lines, with_event_time
from weblens.storage import path_exists
from weblens.streaming.sources import without_transport_copies
from weblens.streaming.stores import SessionStore, WindowCountStore


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, batch_fn=None, sink=None) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if batch_fn is not None:
        return writer.foreachBatch(batch_fn).start()
    fmt, path, mode = sink
    return writer.format(fmt).outputMode(mode).start(path)


def write_raw_batch(lines: DataFrame, table_path: str, batch_id: int) -> None:
    """Store the raw rows of one micro-batch in its own folder, with ids above those of all batches before."""
    spark, first = lines.sparkSession, 0
    for earlier in range(batch_id - 1, -1, -1):
        folder = f"{table_path}/batch_id={earlier}"
        last = spark.read.schema(RAW_SCHEMA).parquet(folder).agg(F.max("row_id")).first()[0] if path_exists(spark, folder) else None
        if last is not None:
            first = last + 1
            break
    rows = with_row_id_from(raw_layer(access_log_tokens(lines)), first)
    rows.select(*RAW_COLUMNS).write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")


def start_raw_ingest(stream: DataFrame, table_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append every arriving line's raw row to the raw table (one folder per batch).

    A batch replayed after a restart overwrites its own folder, so no row is
    written twice and none is lost.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        write_raw_batch(batch, table_path, batch_id)

    return _start(stream, checkpoint, trigger, batch_fn=write)


def start_redelivery_dedupe(stream: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Pass each (log_file, line_no) once to an exactly-once Parquet sink."""
    return _start(without_transport_copies(stream), checkpoint, trigger, sink=("parquet", out_path, "append"))


def start_report_maintenance(
    stream: DataFrame, store_root: str, checkpoint: str, trigger: dict | None = None, grain: str = "day"
) -> StreamingQuery:
    """Keep the per-client and hourly reports current; no line is dropped for lateness.

    ``grain`` ('day' or 'hour') sets how much a micro-batch recomputes: every
    written day, or only every written hour, that its lines touch.
    """
    store = HourlyReportStore(stream.sparkSession, store_root, grain)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(raw_layer(access_log_tokens(batch)), batch_id)

    return _start(stream, checkpoint, trigger, batch_fn=merge)


def _timed(lines: DataFrame) -> DataFrame:
    return with_event_time(tokens_from_lines(lines, keep=["log_file", "line_no", "received_at"]))


def start_window_counts(
    stream: DataFrame, store_root: str, checkpoint: str, size_seconds: int, slide_seconds: int, trigger: dict | None = None
) -> StreamingQuery:
    """Maintain request, server-error and client counts per event-time window.

    Lines are reduced to the fields that are counted before their copies are
    removed, with the time as microseconds, which hold every year.
    """
    store = WindowCountStore(stream.sparkSession, store_root, size_seconds, slide_seconds)
    fields = _timed(stream).select("log_file", "line_no", "ip", "status_code", F.unix_micros("event_time").alias("micros"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch.withColumn("event_time", F.timestamp_micros("micros")), batch_id)

    return _start(without_transport_copies(fields), checkpoint, trigger, batch_fn=merge)


def error_alerts(windows: DataFrame, min_requests: int = 100, min_share: float = 0.05) -> DataFrame:
    """Windows with at least ``min_requests`` requests and server errors at ``min_share`` of them."""
    return windows.filter(
        (F.col("requests") >= min_requests) & (F.col("server_errors") >= F.lit(min_share) * F.col("requests"))
    ).select("window_start", "requests", "server_errors")


def start_session_maintenance(stream: DataFrame, store_root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep client sessions current, extending or merging them when late lines arrive."""
    store = SessionStore(stream.sparkSession, store_root)

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(_timed(batch).filter(F.col("ip").isNotNull()), batch_id)

    return _start(without_transport_copies(stream), checkpoint, trigger, batch_fn=merge)


def start_quarantine(
    stream: DataFrame, quarantine_path: str, raw_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Route malformed lines to the quarantine table and well-formed ones to the raw table."""

    def route(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch).select(*batch.columns, "reason").checkpoint(eager=True)
        bad = classified.filter(F.col("reason").isNotNull()).select("log_file", "line_no", "line", "reason")
        bad.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        good = classified.filter(F.col("reason").isNull()).select("log_file", "line_no", "received_at", "line")
        write_raw_batch(good, raw_path, batch_id)

    return _start(without_transport_copies(stream), checkpoint, trigger, batch_fn=route)


def start_watermark_hourly(
    stream: DataFrame, out_path: str, checkpoint: str, delay: str = "2 hours", trigger: dict | None = None
) -> StreamingQuery:
    """Hourly request counts by event time, final once the watermark passes the hour.

    Lines arriving after the watermark (``delay`` behind the latest event
    time seen) are dropped; each hour is written once, in append mode.
    """
    timed = _timed(stream).withWatermark("event_time", delay).dropDuplicatesWithinWatermark(["log_file", "line_no"])
    hourly = timed.groupBy(F.window("event_time", "1 hour")).agg(F.count(F.lit(1)).alias("requests"))
    out = hourly.select(F.col("window.start").alias("hour_start"), "requests")
    return _start(out, checkpoint, trigger, sink=("parquet", out_path, "append"))
