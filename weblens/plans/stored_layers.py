"""The layer, report and quarantine jobs as they run in production: each stores its tables.

Every run writes into a new database under the session's shared folder and
returns the stored rows.  Detail layers are also appended to a CSV hand-off
folder beside their tables, taken from the stored rows so that ids agree.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.operators import delivery, layers, reports
from weblens.plans import inputs, pipeline
from weblens.plans.jobs import TableNames
from weblens.sinks.files import append_csv
from weblens.sinks.tables import save_table
from weblens.storage import run_dir, run_suffix


class NewDatabase:
    """A database made for one run, with its hand-off folder."""

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.folder = run_dir(spark, purpose)
        self.name = f"weblens_{run_suffix()}"
        spark.sql(f"CREATE DATABASE {self.name} LOCATION '{self.folder}/warehouse'")

    def store(self, rows: DataFrame, table: str, handoff: bool = False) -> DataFrame:
        """The rows as stored in a new table, with ``handoff`` also appended as CSV."""
        save_table(rows, f"{self.name}.{table}")
        stored = self.spark.table(f"{self.name}.{table}")
        if handoff:
            append_csv(stored, f"{self.folder}/handoff/{table}")
        return stored


def raw_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw job over the delivered lines: table and CSV hand-off."""
    return NewDatabase(spark, "raw-layer").store(pipeline.raw_layer(spark, data_dir), TableNames.raw, handoff=True)


def cleansed_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed job over the raw hand-off records: table and CSV hand-off."""
    return NewDatabase(spark, "cleansed-layer").store(pipeline.cleansed_layer(spark, data_dir), TableNames.cleansed, handoff=True)


def curated_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows of the raw hand-off records, stored as a table."""
    return NewDatabase(spark, "curated-layer").store(pipeline.curated_layer(spark, data_dir), TableNames.curated)


def hourly_per_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-client hourly report over the delivered lines, stored as a table."""
    return NewDatabase(spark, "per-client").store(pipeline.hourly_per_client(spark, data_dir), TableNames.per_client)


def hourly_across_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly report across clients over the delivered lines, stored as a table."""
    return NewDatabase(spark, "across-clients").store(pipeline.hourly_across_clients(spark, data_dir), TableNames.across)


def handoff_hourly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both hourly reports over the raw hand-off records, stored; returns the one across clients."""
    database = NewDatabase(spark, "handoff-reports")
    per_client, across = reports.hourly_reports(pipeline.curated_layer(spark, data_dir))
    database.store(per_client, TableNames.per_client)
    return database.store(across, TableNames.across)


def malformed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed lines go to a quarantine table, well-formed ones to the raw layer; returns the former.

    Lines are tokenized once and stored with their verdict; both tables are made
    from there.  The text of a line is kept only where it failed.
    """
    database = NewDatabase(spark, "quarantine")
    classified = delivery.classify_lines(inputs.access_lines(spark, data_dir).drop("received_at"))
    path = f"{database.folder}/classified"
    classified.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))).write.parquet(path)
    classified = spark.read.parquet(path)
    database.store(layers.raw_layer(classified.where(F.col("reason").isNull())), TableNames.raw)
    return database.store(delivery.quarantined(classified), "quarantined_lines")
