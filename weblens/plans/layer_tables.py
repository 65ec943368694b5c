"""The five layer and report tables, kept right while batches of lines arrive and clients are erased.

The detail tables are partitioned by ``batch``, so that a run replaces only what
it brought itself: a run that stopped halfway, or runs twice, leaves the same
tables.  Two more tables carry changes from one table to the next:

``known_records``        a hash of every distinct raw record, by written day and
                         batch; only records that no other batch has brought flow
                         on into the cleansed and curated tables
``client_hour_counts``   method counts of each batch by hour and client; the two
                         reports are summed up from them, never from all details
"""

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.functions.clock import utc_date
from weblens.functions.times import log_time_date
from weblens.operators import layers, reports
from weblens.operators.numbering import number_by_range, number_small_table
from weblens.operators.traffic import current_ip_labels
from weblens.plans import inputs
from weblens.plans.jobs import TableNames
from weblens.schemas import ACROSS_COLUMNS, COUNTED_METHODS, MISSING_TEXT, PER_CLIENT_COLUMNS, RECORD_FIELDS
from weblens.sinks.tables import overwrite_table
from weblens.sources.logs import access_log_tokens
from weblens.sources.tables import read_table
from weblens.storage import run_dir, run_suffix

# Written day of records without a valid time.
NO_DAY = "none"


def client_key(ip: Column) -> Column:
    """What two spellings of a client's address have in common: no outer spaces, small letters."""
    return F.lower(F.coalesce(F.nullif(F.trim(ip), F.lit("")), F.lit(MISSING_TEXT)))


def written_day(datetime: Column) -> Column:
    """Day of a record's time as text, ``NO_DAY`` when it is not a real time."""
    return F.coalesce(log_time_date(datetime).cast("string"), F.lit(NO_DAY))


class LayerTables:
    """The five tables in one database, and the steps that keep them right."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.names = TableNames().qualified(database)
        self.records = f"{database}.known_records"
        self.counts = f"{database}.client_hour_counts"

    def add_batch(self, lines: DataFrame, batch: str) -> None:
        """Take delivered lines through all three jobs into the tables.

        ``batch`` names the delivery, in letters, digits and ``-_.``.  Running a
        batch again replaces what it brought; its records stay single whichever
        batches hold them too.
        """
        if not re.fullmatch(r"[\w.-]+", batch):
            raise ValueError(f"not a batch name: {batch!r}")
        raw = self._replace(self.names.raw, self._with_new_ids(layers.raw_layer(access_log_tokens(lines)), self.names.raw, batch), batch)
        new = self._new_records(raw, batch)
        cleansed = self._with_new_ids(layers.convert_records(new.select(*RECORD_FIELDS)), self.names.cleansed, batch)
        cleansed = self._replace(self.names.cleansed, cleansed, batch)
        curated = self._replace(self.names.curated, layers.curated_layer(cleansed), batch)
        self._replace(self.counts, reports.per_client_counts(curated), batch)
        # The records count as known only once everything made from them is stored.
        self._replace(self.records, new.select("first_hash", "second_hash", "client", "day"), batch, "day")
        self.refresh_reports()

    def erase_clients(self, addresses: DataFrame) -> None:
        """Remove all traces of the clients listed in column ``ip``, as if no line of theirs had arrived.

        Addresses compare without outer spaces and in small letters.  Only the
        batches that hold such a client are written again; where there are none,
        nothing is.
        """
        listed = addresses.where(F.col("ip").isNotNull()).select(client_key(F.col("ip")).alias("erased")).distinct()
        ip = client_key(F.col("ip"))
        if not self._batches_with(self.names.raw, ip, listed):
            return
        for table, key in [(self.records, F.col("client")), (self.names.cleansed, ip), (self.names.curated, ip), (self.counts, ip)]:
            self._erase(table, key, listed)
        self.refresh_reports()
        # The raw table comes last: while it holds a listed client, a repeated run knows that work is left.
        self._erase(self.names.raw, ip, listed)

    def refresh_reports(self) -> None:
        """Sum both hourly reports up from the counts of all batches and number them."""
        sums = [F.sum(name).cast("long").alias(name) for name in COUNTED_METHODS]
        per_client = self.spark.table(self.counts).groupBy("day_hour", "ip").agg(*sums)
        overwrite_table(number_by_range(per_client, ["day_hour", "ip"]).select(*PER_CLIENT_COLUMNS), self.names.per_client)
        across = reports.across_counts(self.spark.table(self.names.per_client))
        overwrite_table(number_small_table(across, [F.col("day_hour")]).select(*ACROSS_COLUMNS), self.names.across)

    def state(self) -> tuple:
        """Rows of the raw, cleansed and per-client tables, and the sums of the hourly report."""
        rows = [self.spark.table(name).count() for name in (self.names.raw, self.names.cleansed, self.names.per_client)]
        sums = self.spark.table(self.names.across).agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in COUNTED_METHODS]).first()
        return (*rows, *sums)

    def _new_records(self, raw: DataFrame, batch: str) -> DataFrame:
        """Distinct raw records that no other batch has brought, with their hashes and written day, stored once.

        Equal records carry the same time, so only the days in this batch are read
        from the known records.
        """
        added = {"client": client_key(F.col("ip")), "day": written_day(F.col("datetime"))}
        hashed = layers.dedupe_requests(raw).withColumns({**layers.record_hashes(), **added})
        if self.spark.catalog.tableExists(self.records):
            # Only the different dates are parsed, not every row's time: a generator keeps the first
            # distinct from being merged into the second. A real date may stand before an
            # impossible clock time, so records without a day are always read.
            dates = layers.handoff_values(raw, ["datetime"]).select(F.substring("datetime", 1, 11).alias("date")).distinct()
            found = dates.select(F.explode(F.array(written_day(F.concat("date", F.lit(":00:00:00")))))).distinct().collect()
            days = sorted({NO_DAY, *(r[0] for r in found)})
            known = self.spark.table(self.records).where(F.col("day").isin(days) & (F.col("batch") != batch))
            hashed = hashed.join(known, ["first_hash", "second_hash"], "left_anti")
        return self._staged(hashed)

    def _with_new_ids(self, rows: DataFrame, table: str, batch: str) -> DataFrame:
        """Rows with ids above all those that other batches have in the table."""
        largest = None
        if self.spark.catalog.tableExists(table):
            largest = self.spark.table(table).where(F.col("batch") != batch).agg(F.max("row_id")).first()[0]
        return layers.with_row_id_from(rows, 0 if largest is None else largest + 1)

    def _staged(self, rows: DataFrame) -> DataFrame:
        path = f"{run_dir(self.spark, 'layer-tables')}/rows"
        rows.write.parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def _replace(self, table: str, rows: DataFrame, batch: str, within: str | None = None) -> DataFrame:
        """Put rows in place of the batch's earlier ones and return them as stored."""
        partitions = ["batch", *([within] if within else [])]
        if not self.spark.catalog.tableExists(table):
            empty = rows.limit(0).withColumn("batch", F.lit(batch))
            empty.select(*[c for c in empty.columns if c not in partitions], *partitions).write.partitionBy(*partitions).saveAsTable(table)
        columns = ", ".join(f"`{c}`" for c in [*[c for c in rows.columns if c != within], *partitions[1:]])
        target = ", ".join([f"batch = '{batch}'", *partitions[1:]])
        self.spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({target}) SELECT {columns} FROM {{rows}}", rows=rows)
        return self.spark.table(table).where(F.col("batch") == batch).drop("batch")

    def _batches_with(self, table: str, key: Column, listed: DataFrame) -> list[str]:
        """Batches whose rows in the table name a listed client."""
        found = self.spark.table(table).select("batch", key.alias("erased")).join(listed, "erased", "left_semi")
        return [r[0] for r in found.select("batch").distinct().collect()]

    def _erase(self, table: str, key: Column, listed: DataFrame) -> None:
        """Write the batches again that hold a listed client, without it."""
        for batch in self._batches_with(table, key, listed):
            rows = self.spark.table(table).where(F.col("batch") == batch).withColumn("erased", key)
            left = rows.join(listed, "erased", "left_anti").drop("erased", "batch")
            self._replace(table, self._staged(left), batch, "day" if table == self.records else None)


def _new_tables(spark: SparkSession, purpose: str) -> LayerTables:
    """Tables in a new database under the session's shared folder."""
    database = f"weblens_{run_suffix()}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{run_dir(spark, purpose)}/warehouse'")
    return LayerTables(spark, database)


def received_in_week(lines: DataFrame, monday: dt.date) -> DataFrame:
    """Lines received in the UTC week from ``monday``, dealt evenly over the tasks.

    Lines land in the order they arrive, so a week lies in few of the files; without
    the shuffle the few tasks that read these would do the whole week's work.
    """
    start = F.lit(dt.datetime(monday.year, monday.month, monday.day, tzinfo=dt.timezone.utc))
    received = F.col("received_at")
    return lines.where((received >= start) & (received < start + F.expr("INTERVAL 7 DAYS"))).repartition("log_file", "line_no")


def recurring_batch_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One batch run per week of received lines; the state of the five tables after each run."""
    lines, tables = inputs.access_lines(spark, data_dir), _new_tables(spark, "weekly-runs")
    day = utc_date(F.col("received_at"))
    monday = F.date_sub(F.next_day(day, "Mon"), 7)
    states = []
    for week in sorted(r[0] for r in lines.select(monday).distinct().collect()):
        tables.add_batch(received_in_week(lines, week), week.isoformat())
        states.append((week, *tables.state()))
    counts = "raw_rows long, cleansed_rows long, client_hours long, no_put long, no_post long, no_head long"
    return spark.createDataFrame(states, f"week_start date, {counts}")


def client_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly report after all clients currently labelled as human are erased from every table."""
    tables = _new_tables(spark, "erasure")
    tables.add_batch(inputs.access_lines(spark, data_dir), "delivered")
    tables.erase_clients(current_ip_labels(read_table(spark, data_dir, "ip_labels")).where("label = 'human'"))
    return spark.table(tables.names.across)
