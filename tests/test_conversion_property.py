"""Cleansed field conversions on random values against the plain-Python rules."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from weblens.functions.fields import bytes_to_kb, parse_int32
from weblens.functions.times import written_datetime

MONTHS = ["Jan", "FEB", "mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec", "Foo"]

# Made-up log times, some impossible (day 31 of short months, hour 24, one-digit days).
TIMES = st.builds(
    lambda d, m, y, h, mi, s: f"{d}/{m}/{y}:{h:02d}:{mi:02d}:{s:02d}",
    st.sampled_from(["01", "09", "28", "29", "30", "31", "1", "00"]),
    st.sampled_from(MONTHS),
    st.sampled_from(["2023", "2024", "1900", "20245"]),
    st.integers(0, 24),
    st.integers(0, 60),
    st.integers(0, 59),
)
NUMBERS = st.one_of(
    st.integers(-(2**40), 2**40).map(str),
    st.integers(0, 10**6).map(lambda n: f"+{n}"),
    st.sampled_from(["-", "12.5", "", "1e3", "007", "2147483647", "2147483648", "-2147483648"]),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(TIMES, NUMBERS), min_size=60, max_size=60))
def test_conversions_match_plain_rules(spark, rows):
    df = spark.createDataFrame(rows, "t string, n string")
    got = [tuple(r) for r in df.select(written_datetime(F.col("t")), parse_int32(F.col("n")), bytes_to_kb(parse_int32(F.col("n")))).collect()]
    expected = []
    for t, n in rows:
        parsed = brute.parse_log_time(t)
        value = brute.int32(n)
        expected.append((None if parsed is None else parsed.strftime("%m-%d-%Y:%H:%M:%S"), value, brute.kb(value)))
    assert got == expected
