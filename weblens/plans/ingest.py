"""Resumable ingest of landed log files into the raw layer.

Files are processed in commit groups.  A group's raw rows are written into a
folder named after their first row id; only then are ledger entries for the
group's files appended.  The raw table is the stored rows of files that have a
ledger entry, so rows of an interrupted group stay invisible.  The next group
starts at the same row id and replaces that folder.  A restart skips files in
the ledger and redoes the rest from their start: no file is missing and none
appears twice.

A run commits at most ``MOST_COMMITS`` times, in larger groups when files are
many: each commit costs a few jobs, and a stop loses one group's work at most.

Groups are hash ranges of the file name, so the file list never passes
through the driver.  The input is read once and dealt into one folder per
group; each group then reads its own folder only, however many there are.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weblens.operators.layers import raw_layer, with_row_id_from
from weblens.plans import inputs
from weblens.schemas import RAW_COLUMNS, RAW_SCHEMA
from weblens.sources.logs import access_log_tokens
from weblens.storage import path_exists, run_dir

# Commits of one run; with more files the groups grow, not their number.
MOST_COMMITS = 16

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("log_file", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("raw_rows", T.LongType()),
        T.StructField("last_row_id", T.LongType()),
    ]
)


class ResumableFileIngest:
    """Raw-layer ingest with a ledger of finished files under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.raw_path = f"{self.root}/raw"
        self.ledger_path = f"{self.root}/ledger"

    def ledger(self) -> DataFrame:
        if not path_exists(self.spark, self.ledger_path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path)

    def raw_table(self) -> DataFrame:
        """Raw rows of finished files only."""
        schema = T.StructType(RAW_SCHEMA.fields + [T.StructField("log_file", T.StringType())])
        if not path_exists(self.spark, self.raw_path):
            return self.spark.createDataFrame([], RAW_SCHEMA)
        stored = self.spark.read.schema(schema).parquet(self.raw_path)
        return stored.join(self.ledger().select("log_file"), "log_file", "left_semi").select(*RAW_COLUMNS)

    def next_row_id(self) -> int:
        """The first id above those of all committed rows."""
        last = self.ledger().agg(F.max("last_row_id")).first()[0]
        return 0 if last is None else last + 1

    def deal_into_groups(self, lines: DataFrame, groups: int) -> DataFrame:
        """Lines stored in one folder per group of files, with the group as column ``_group``."""
        path = f"{run_dir(self.spark, 'file-groups')}/lines"
        keyed = lines.select("log_file", "line_no", "line", F.pmod(F.xxhash64("log_file"), F.lit(groups)).cast("int").alias("_group"))
        keyed.write.partitionBy("_group").parquet(path)
        return self.spark.read.schema(keyed.schema).parquet(path)

    def write_group(self, lines: DataFrame, first_row_id: int) -> None:
        """Write the raw rows of a group's files, replacing any earlier attempt."""
        raw = with_row_id_from(raw_layer(access_log_tokens(lines), keep=["log_file"]), first_row_id)
        raw.write.mode("overwrite").parquet(self._group_path(first_row_id))

    def _group_path(self, first_row_id: int) -> str:
        return f"{self.raw_path}/first_row_id={first_row_id}"

    def commit_group(self, lines: DataFrame, first_row_id: int) -> None:
        """Append ledger entries for a group's files, counting what was written for them."""
        files = lines.groupBy("log_file").agg(F.count(F.lit(1)).alias("lines"))
        schema = T.StructType(RAW_SCHEMA.fields + [T.StructField("log_file", T.StringType())])
        written = (
            self.spark.read.schema(schema)
            .parquet(self._group_path(first_row_id))
            .groupBy("log_file")
            .agg(F.count(F.lit(1)).alias("raw_rows"), F.max("row_id").alias("last_row_id"))
        )
        entries = files.join(written, "log_file", "left").select(
            "log_file", "lines", F.coalesce("raw_rows", F.lit(0)).cast("long").alias("raw_rows"), "last_row_id"
        )
        entries.coalesce(1).write.mode("append").parquet(self.ledger_path)

    def run(self, access_lines: DataFrame, files_per_group: int = 64, max_groups: int | None = None) -> DataFrame:
        """Ingest every file not yet in the ledger; ``max_groups`` stops early (as an interrupted run would).

        Groups hold about ``files_per_group`` files, or more where that would take over ``MOST_COMMITS`` commits.
        """
        pending = access_lines.join(self.ledger().select("log_file"), "log_file", "left_anti")
        n_files = pending.select(F.count_distinct("log_file")).first()[0]
        if n_files:
            groups = min(MOST_COMMITS, -(-n_files // files_per_group))
            dealt = self.deal_into_groups(pending, groups)
            for g in range(groups if max_groups is None else min(groups, max_groups)):
                part = dealt.filter(F.col("_group") == g).drop("_group")
                first_row_id = self.next_row_id()
                self.write_group(part, first_row_id)
                self.commit_group(part, first_row_id)
        return self.ledger().select("log_file", "lines", "raw_rows")


def resumable_file_ingest(spark: SparkSession, data_dir: str, files_per_group: int = 8) -> DataFrame:
    """Ingest the landed lines file by file into a new raw table; one row per file."""
    job = ResumableFileIngest(spark, run_dir(spark, "file-ingest"))
    return job.run(inputs.access_lines(spark, data_dir), files_per_group)
