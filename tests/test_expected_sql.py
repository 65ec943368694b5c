"""Each deterministic query against its DuckDB statement over the same tables."""

import pytest

import compare
from weblens.plans import expected_sql, pipeline


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return compare.duck(odd_dir)


def test_hourly_report_matches_statement_on_small_tables(spark, small_dir):
    con = compare.duck(small_dir)
    got = pipeline.hourly_across_clients(spark, small_dir).collect()
    assert compare.diff(got, con.sql(expected_sql.HOURLY_ACROSS_CLIENTS_SQL).fetchall()) == []
