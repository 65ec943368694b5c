"""Resumable file ingest: interrupted runs finish with each file exactly once."""

from pyspark.sql import functions as F

from weblens.plans import inputs
from weblens.plans.ingest import ResumableFileIngest
from weblens.storage import run_dir


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_interrupted_run_restarts_without_loss_or_repeat(spark, odd_dir):
    lines = inputs.access_lines(spark, odd_dir)
    expected_raw = rows(inputs.raw_rows(spark, odd_dir).drop("row_id"))
    job = ResumableFileIngest(spark, run_dir(spark, "t-ingest"))
    job.run(lines, files_per_group=1, max_groups=1)
    first_files = {r.log_file for r in job.ledger().collect()}
    assert 0 < len(first_files)
    # An unfinished group: rows of a pending file are written but not committed.
    pending = lines.join(job.ledger().select("log_file"), "log_file", "left_anti")
    some_file = pending.select(F.min("log_file")).first()[0]
    job.write_group(pending.filter(F.col("log_file") == some_file), job.next_row_id())
    assert rows(job.raw_table().drop("row_id")) != expected_raw
    ledger = job.run(lines, files_per_group=1)
    assert rows(job.raw_table().drop("row_id")) == expected_raw
    counts = lines.groupBy("log_file").agg(F.count(F.lit(1)).alias("lines")).collect()
    assert sorted((r.log_file, r.lines) for r in counts) == sorted((r.log_file, r.lines) for r in ledger.collect())
    non_empty = lines.filter(F.regexp_replace("line", r"\r\z", "") != "").groupBy("log_file").count().collect()
    assert sorted((r[0], r[1]) for r in non_empty) == sorted((r.log_file, r.raw_rows) for r in ledger.collect())
    raw = job.raw_table()
    assert raw.select("row_id").distinct().count() == raw.count()


def test_groups_read_only_their_own_files(spark, odd_dir):
    lines = inputs.access_lines(spark, odd_dir)
    dealt = ResumableFileIngest(spark, run_dir(spark, "t-groups")).deal_into_groups(lines, 3)
    assert rows(dealt.drop("_group")) == rows(lines.select("log_file", "line_no", "line"))
    assert dealt.groupBy("log_file").agg(F.count_distinct("_group").alias("n")).where("n > 1").count() == 0
    plan = dealt.filter("_group = 1")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_group" in plan


def test_many_files_take_few_commits(spark, monkeypatch):
    """With more files the groups grow; made-up lines, one file of blank lines only."""
    monkeypatch.setattr("weblens.plans.ingest.MOST_COMMITS", 2)
    lines = spark.createDataFrame([(f"f{i}", n, "a b" if i else "") for i in range(9) for n in range(3)], "log_file string, line_no long, line string")
    job = ResumableFileIngest(spark, run_dir(spark, "t-commits"))
    starts = []
    monkeypatch.setattr(job, "commit_group", lambda part, first: (starts.append(first), ResumableFileIngest.commit_group(job, part, first)))
    assert rows(job.run(lines, files_per_group=1)) == [(f"f{i}", 3, 3 if i else 0) for i in range(9)]
    assert len(starts) == 2
    assert job.raw_table().count() == 24
