"""Reports over made-up rows with expected values, and ids of repeated runs."""

import pytest

from weblens.operators.layers import with_row_id_from
from weblens.operators.reports import hourly_bytes_by_status


def test_bytes_by_status_class(spark):
    hour = "01-22-2019:03:56:14"
    rows = [(hour, 200, 1.5), (hour, 204, None), (hour, 599, 2.0), (hour, 600, 1.0), (hour, None, None), (hour, 99, 0.5), (None, 301, 4.0)]
    found = hourly_bytes_by_status(spark.createDataFrame(rows, "datetime string, status_code int, size double"))
    assert sorted(map(tuple, found.collect())) == [
        ("01-22-2019 03", "2xx", 2, 1.5, 1),
        ("01-22-2019 03", "5xx", 1, 2.0, 0),
        ("01-22-2019 03", "other", 3, 1.5, 1),
        ("Na", "3xx", 1, 4.0, 0),
    ]


def test_row_ids_of_later_runs_are_new(spark):
    """A run may start where one of 20,000 partitions ended; ids that no longer fit fail."""
    rows = spark.range(0, 12, 1, 4)
    first = {r.row_id for r in with_row_id_from(rows, 20_000 << 33).collect()}
    later = {r.row_id for r in with_row_id_from(rows, max(first) + 1).collect()}
    assert len(first | later) == 24
    with pytest.raises(Exception, match="used up"):
        with_row_id_from(rows, 2**63 - 5).collect()
