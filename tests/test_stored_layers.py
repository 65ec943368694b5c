"""Jobs that store their layers: what the tables and hand-off folders hold."""

import pytest
from pyspark.sql import functions as F

from compare import diff
from weblens.plans import inputs, pipeline, stored_layers
from weblens.sources.csv import read_csv_strings


@pytest.fixture
def made(monkeypatch):
    """Databases that the test's jobs made."""
    found = []

    class Noted(stored_layers.NewDatabase):
        def __init__(self, *args):
            super().__init__(*args)
            found.append(self)

    monkeypatch.setattr(stored_layers, "NewDatabase", Noted)
    return found


@pytest.mark.parametrize(
    ("job", "table", "handoff"),
    [
        ("raw_layer", "raw_log_details", True),
        ("cleansed_layer", "cleanse_log_details", True),
        ("curated_layer", "curated_log_details", False),
        ("hourly_per_client", "log_per_device", False),
        ("hourly_across_clients", "log_across_device", False),
        ("handoff_hourly_reports", "log_across_device", False),
    ],
)
def test_job_stores_what_it_returns(spark, odd_dir, made, job, table, handoff):
    returned = getattr(stored_layers, job)(spark, odd_dir)
    stored = spark.table(f"{made[0].name}.{table}")
    assert diff(stored.collect(), returned.collect()) == []
    expected = getattr(pipeline, job)(spark, odd_dir)
    assert stored.dtypes == expected.dtypes
    assert diff(stored.drop("row_id").collect(), expected.drop("row_id").collect()) == []
    if handoff:
        back = read_csv_strings(spark, f"{made[0].folder}/handoff/{table}")
        assert {int(r.row_id) for r in back.collect()} == {r.row_id for r in stored.collect()}
    if job == "handoff_hourly_reports":
        clients = spark.table(f"{made[0].name}.log_per_device").count()
        assert clients == stored.agg(F.sum("no_of_clients")).first()[0] > 0


def test_quarantine_splits_the_lines(spark, odd_dir, made):
    bad = stored_layers.malformed_line_quarantine(spark, odd_dir)
    good = spark.table(f"{made[0].name}.raw_log_details")
    copies = inputs.access_lines(spark, odd_dir).join(bad.select("log_file", "line_no"), ["log_file", "line_no"], "left_semi")
    assert bad.count() == bad.select("log_file", "line_no").distinct().count() > 0
    assert good.count() + copies.count() == inputs.access_lines(spark, odd_dir).count()
