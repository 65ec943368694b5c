"""The whole batch job, from landed log lines to five layer and report tables.

Each layer is stored and read back before the next one is built, so every
sink sees the same row ids, the lineage stays short (a lost executor re-runs
one stage, not the chain), and the next stage reads a columnar table.
"""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.operators import layers, reports
from weblens.schemas import CLEANSED_SCHEMA
from weblens.sinks.files import append_csv
from weblens.sources.csv import read_csv_strings, read_csv_typed
from weblens.sources.logs import access_log_tokens
from weblens.storage import path_exists, run_dir


@dataclass
class TableNames:
    """Catalog names of the five outputs."""

    raw: str = "raw_log_details"
    cleansed: str = "cleanse_log_details"
    curated: str = "curated_log_details"
    per_client: str = "log_per_device"
    across: str = "log_across_device"

    def qualified(self, database: str | None) -> "TableNames":
        if not database:
            return self
        return TableNames(**{k: f"{database}.{v}" for k, v in self.__dict__.items()})


@dataclass
class SinkOptions:
    """How outputs are written: save mode, table format and optional CSV hand-off folder."""

    mode: str = "overwrite"
    fmt: str = "parquet"
    handoff_dir: str | None = None
    extra: dict = field(default_factory=dict)


def run_pipeline(tokens: DataFrame) -> dict[str, DataFrame]:
    """The five tables as one lazy plan from tokenized lines: raw, cleansed, curated, per_client, across.

    Nothing is stored; row ids of the detail layers may differ between
    actions on these DataFrames (use ``run_batch_job`` to store them once).
    """
    raw = layers.raw_layer(tokens)
    cleansed = layers.cleansed_layer(raw)
    curated = layers.curated_layer(cleansed)
    per_client, across = reports.hourly_reports(curated)
    return {"raw": raw, "cleansed": cleansed, "curated": curated, "per_client": per_client, "across": across}


def _store(spark: SparkSession, df: DataFrame, name: str, sink: SinkOptions) -> DataFrame:
    df.write.mode(sink.mode).format(sink.fmt).options(**sink.extra).saveAsTable(name)
    return spark.table(name)


def run_batch_job(
    spark: SparkSession,
    input_path: str,
    tables: TableNames | None = None,
    sink: SinkOptions | None = None,
    database: str | None = None,
) -> DataFrame:
    """Run raw, cleansed, curated and both hourly reports over the lines at ``input_path``.

    ``input_path`` holds Parquet files of (log_file, line_no, received_at, line).
    With the default overwrite mode a rerun leaves the same table contents.
    Returns the hourly report across clients as stored.
    """
    names = (tables or TableNames()).qualified(database)
    sink = sink or SinkOptions()
    lines = spark.read.parquet(input_path)
    raw = _store(spark, layers.raw_layer(access_log_tokens(lines)), names.raw, sink)
    if sink.handoff_dir:
        append_csv(raw, f"{sink.handoff_dir}/raw_log_details")
    cleansed = _store(spark, layers.cleansed_layer(raw), names.cleansed, sink)
    if sink.handoff_dir:
        append_csv(cleansed, f"{sink.handoff_dir}/cleanse_log_details")
    curated = _store(spark, layers.curated_layer(cleansed), names.curated, sink)
    per_client, across = reports.hourly_reports(curated)
    _store(spark, per_client, names.per_client, sink)
    return _store(spark, across, names.across, sink)


# The three stage jobs, chained through CSV hand-off folders --------------------------------


def _next_row_id(spark: SparkSession, table: str, mode: str) -> int:
    """An id above all those that a run in this mode leaves in the table."""
    if mode != "append" or not spark.catalog.tableExists(table):
        return 0
    largest = spark.table(table).agg(F.max("row_id")).first()[0]
    return 0 if largest is None else largest + 1


def _written_once(spark: SparkSession, rows: DataFrame, purpose: str) -> DataFrame:
    """The rows from the session's shared folder, so that the table and the hand-off carry the same ids."""
    fresh = f"{run_dir(spark, purpose)}/rows"
    rows.write.parquet(fresh)
    return spark.read.parquet(fresh)


def raw_job(
    spark: SparkSession, lines_path: str, handoff_dir: str, table: str = "raw_log_details", mode: str = "append"
) -> DataFrame:
    """Raw stage: tokenize landed lines, store the raw table and append it to the hand-off folder.

    ``lines_path`` holds Parquet files of (log_file, line_no, received_at, line).
    Only this run's rows are handed on, and their ids lie above those of all
    earlier runs.  Returns the table.
    """
    rows = layers.raw_layer(access_log_tokens(spark.read.parquet(lines_path)))
    raw = _written_once(spark, layers.with_row_id_from(rows, _next_row_id(spark, table, mode)), "raw-job")
    append_csv(raw, handoff_dir)
    return _store(spark, raw, table, SinkOptions(mode=mode))


def cleansed_job(
    spark: SparkSession, raw_handoff_dir: str, handoff_dir: str, table: str = "cleanse_log_details", mode: str = "append"
) -> DataFrame:
    """Cleansed stage: read the raw hand-off as text, cleanse, store and append to the next hand-off.

    The raw hand-off holds the rows of all runs.  When appending, only records that
    no earlier run has taken on are stored and handed on, so repeated runs give
    what one run over everything gives.  Records are compared as they were before
    their conversion, by the hashes kept in ``_known_records`` inside the hand-off
    folder, which readers of the folder skip.  Returns the table.
    """
    known_path = f"{handoff_dir}/_known_records"
    records = layers.dedupe_requests(read_csv_strings(spark, raw_handoff_dir)).withColumns(layers.record_hashes())
    hashes = ["first_hash", "second_hash"]
    if mode == "append" and path_exists(spark, known_path):
        records = records.join(spark.read.parquet(known_path), hashes, "left_anti")
    new = _written_once(spark, records, "cleansed-job")
    cleansed = layers.with_row_id_from(layers.convert_records(new), _next_row_id(spark, table, mode))
    cleansed = _written_once(spark, cleansed, "cleansed-job")
    append_csv(cleansed, handoff_dir)
    stored = _store(spark, cleansed, table, SinkOptions(mode=mode))
    new.select(*hashes).write.mode("append").parquet(known_path)
    return stored


def curated_job(
    spark: SparkSession, cleansed_handoff_dir: str, tables: TableNames | None = None, mode: str = "overwrite"
) -> DataFrame:
    """Curated stage: read the cleansed hand-off typed, store the curated table and both reports.

    Returns the hourly report across clients as stored.
    """
    names = tables or TableNames()
    cleansed = read_csv_typed(spark, cleansed_handoff_dir, CLEANSED_SCHEMA)
    sink = SinkOptions(mode=mode)
    curated = _store(spark, layers.curated_layer(cleansed), names.curated, sink)
    per_client, across = reports.hourly_reports(curated)
    _store(spark, per_client, names.per_client, sink)
    return _store(spark, across, names.across, sink)
