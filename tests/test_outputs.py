"""Round trips through files, catalog tables and the whole batch job."""

import glob
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from compare import diff
from weblens.operators import layers, reports
from weblens.plans import inputs, pipeline
from weblens.plans.jobs import SinkOptions, TableNames, run_batch_job
from weblens.sinks.files import append_csv, export_csv
from weblens.sinks.tables import overwrite_table, save_table
from weblens.sources.csv import read_csv_strings
from weblens.sources.tables import table_path
from weblens.storage import run_dir


def as_handoff_text(df):
    """Values as a CSV round trip gives them back: text, trimmed, empty as NULL."""
    return df.select(*[F.nullif(F.trim(F.col(c).cast("string")), F.lit("")).alias(c) for c in df.columns])


def test_append_twice_doubles_rows_and_keeps_values(spark, odd_dir):
    raw = inputs.raw_rows(spark, odd_dir).checkpoint(eager=True)
    folder = run_dir(spark, "t-append")
    append_csv(raw, folder)
    append_csv(raw, folder)
    back = read_csv_strings(spark, folder)
    expected = as_handoff_text(raw).collect()
    assert diff(back.collect(), expected + expected) == []


def test_save_table_refuses_existing_table(spark, small_dir):
    curated = layers.curated_from_raw(inputs.handoff_raw(spark, small_dir))
    save_table(curated, "saved_once")
    n = spark.table("saved_once").count()
    with pytest.raises(AnalysisException):
        save_table(curated, "saved_once")
    assert spark.table("saved_once").count() == n == curated.count()


def test_overwrite_table_twice_keeps_one_copy(spark, small_dir):
    cleansed = layers.cleansed_layer(inputs.handoff_raw(spark, small_dir))
    overwrite_table(cleansed, "replaced_twice")
    overwrite_table(cleansed, "replaced_twice")
    assert diff(spark.table("replaced_twice").drop("row_id").collect(), cleansed.drop("row_id").collect()) == []


def test_single_csv_export_writes_one_file_and_refuses_to_replace(spark, small_dir):
    report = pipeline.hourly_across_clients(spark, small_dir)
    path = run_dir(spark, "t-export")
    export_csv(report, path, single_file=True, order_by=["row_id"])
    local = path.removeprefix("file:")
    parts = glob.glob(os.path.join(local, "part-*"))
    assert len(parts) == 1
    with open(parts[0]) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "row_id,day_hour,no_of_clients,no_put,no_post,no_head"
    assert [int(x.split(",")[0]) for x in lines[1:]] == list(range(len(lines) - 1))
    with pytest.raises(AnalysisException):
        export_csv(report, path, single_file=True)
    assert glob.glob(os.path.join(local, "part-*")) == parts


def test_batch_job_rerun_is_idempotent(spark, small_dir):
    folder = run_dir(spark, "t-batch")
    spark.sql(f"CREATE DATABASE batch_db LOCATION '{folder}'")
    source = table_path(small_dir, "access_lines")
    first = run_batch_job(spark, source, database="batch_db").collect()
    second = run_batch_job(spark, source, database="batch_db").collect()
    assert sorted(first) == sorted(second)
    expected = pipeline.hourly_across_clients(spark, small_dir).collect()
    assert sorted(first) == sorted(expected)
    names = TableNames().qualified("batch_db")
    raw_n = spark.table(names.raw).count()
    assert raw_n == inputs.raw_rows(spark, small_dir).count()
    curated = spark.table(names.curated)
    per_client = spark.table(names.per_client)
    assert per_client.count() == spark.table(names.across).agg(F.sum("no_of_clients")).first()[0]
    puts = curated.filter(F.col("method") == "PUT").count()
    assert per_client.agg(F.sum("no_put")).first()[0] == puts


def test_batch_job_with_csv_handoff(spark, small_dir):
    folder = run_dir(spark, "t-batch-csv")
    spark.sql(f"CREATE DATABASE batch_csv LOCATION '{folder}/wh'")
    run_batch_job(spark, table_path(small_dir, "access_lines"), sink=SinkOptions(handoff_dir=f"{folder}/handoff"), database="batch_csv")
    back = read_csv_strings(spark, f"{folder}/handoff/raw_log_details")
    # Cleansing the CSV hand-off gives the same report as the in-memory chain.
    from_files = reports.hourly_across_clients(layers.curated_from_raw(back)).collect()
    assert sorted(from_files) == sorted(spark.table("batch_csv.log_across_device").collect())


def test_stage_jobs_through_csv_match_in_memory_chain(spark, odd_dir):
    from weblens.plans.jobs import cleansed_job, curated_job, raw_job

    folder = run_dir(spark, "t-stages")
    spark.sql(f"CREATE DATABASE stages LOCATION '{folder}/wh'")
    raw_job(spark, table_path(odd_dir, "access_lines"), f"{folder}/raw", table="stages.raw_log_details")
    cleansed = cleansed_job(spark, f"{folder}/raw", f"{folder}/cleansed", table="stages.cleanse_log_details")
    across = curated_job(spark, f"{folder}/cleansed", TableNames().qualified("stages"))
    assert sorted(across.collect()) == sorted(pipeline.hourly_across_clients(spark, odd_dir).collect())
    expected = inputs.cleansed_rows(spark, odd_dir).drop("row_id").collect()
    assert diff(cleansed.drop("row_id").collect(), expected) == []
    per_client = spark.table("stages.log_per_device")
    assert sorted(per_client.collect()) == sorted(pipeline.hourly_per_client(spark, odd_dir).collect())


def test_typed_reader_infers_the_curated_types(spark, odd_dir):
    from weblens.sources.csv import read_csv_typed

    curated = layers.curated_from_raw(inputs.handoff_raw(spark, odd_dir))
    folder = run_dir(spark, "t-typed")
    append_csv(curated, folder)
    inferred = read_csv_typed(spark, folder)
    assert inferred.dtypes == curated.dtypes
    assert diff(inferred.collect(), curated.collect()) == []
