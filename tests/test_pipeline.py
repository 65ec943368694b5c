"""Layers and hourly reports against plain-Python versions of their rules."""

import math

import pytest
from pyspark.sql import functions as F

import brute
from weblens.operators import layers, reports
from weblens.schemas import ACROSS_SCHEMA, CLEANSED_SCHEMA, CURATED_SCHEMA, PER_CLIENT_SCHEMA, RAW_SCHEMA
from weblens.sources.logs import tokens_from_lines
from weblens.sources.tables import read_table

# Invented log lines covering duplicates, scrubbed characters, hyphenated
# referrers, missing fields, oversized sizes, escaped quotes and junk.
EDGE_LINES = [
    '192.0.2.1 - - [31/Dec/2023:23:59:59 +0000] "GET /a-b?x=1&y=%20 HTTP/1.1" 200 1005 "-" "Agent One"',
    '192.0.2.1 - - [31/Dec/2023:23:59:59 +0000] "GET /a-b?x=1&y=%20 HTTP/1.1" 200 1005 "-" "Agent One"',
    '192.0.2.1 - u1 [31/Dec/2023:23:59:59 +0530] "GET /abx1&y20 HTTP/2.0" 200 1005 "-" "Agent One"',
    '192.0.2.1 - - [31/Dec/2023:23:59:59 +0000] "PUT /abx1&y20 HTTP/1.1" 200 1005 "-" "Agent One"',
    '192.0.2.1 - - [01/Jan/2024:00:00:00 +0000] "POST /cart HTTP/1.1" 201 145 "https://my-shop.example.org/" "Agent One" "extra"',
    '192.0.2.2 - - [01/Jan/2024:00:30:00 +0000] "HEAD / HTTP/1.1" 304 - "" ""',
    '192.0.2.3 - - [01/Jan/2024:00:59:59 +0000] "DELETE /big HTTP/1.1" 500 3000000000 "-" "say \\"hi\\" now"',
    '192.0.2.3 - - [01/Jan/2024:01:00:00 +0000] "-" 400 0 "-" "-"',
    '192.0.2.3 - - [01/Jan/2024:01:00:01 +0000] "get ?= HTTP/1.1" - 4',
    '192.0.2.4 - - [31/Feb/2024:00:00:00 +0000] "GET /late HTTP/1.1" 200 5 "-" "Agent Two"',
    "junk line",
]

EXPECTED_PER_CLIENT = [
    (0, "01-01-2024 00", "192.0.2.1", 0, 1, 0),
    (1, "01-01-2024 00", "192.0.2.2", 0, 0, 1),
    (2, "01-01-2024 00", "192.0.2.3", 0, 0, 0),
    (3, "01-01-2024 01", "192.0.2.3", 0, 0, 0),
    (4, "12-31-2023 23", "192.0.2.1", 2, 0, 0),
    (5, "Na", "192.0.2.4", 1, 0, 0),
    (6, "Na", "junk", 0, 0, 0),
]
EXPECTED_ACROSS = [
    (0, "01-01-2024 00", 3, 0, 1, 1),
    (1, "01-01-2024 01", 1, 0, 0, 0),
    (2, "12-31-2023 23", 1, 2, 0, 0),
    (3, "Na", 2, 1, 0, 0),
]


def shape(schema):
    return [(f.name, f.dataType) for f in schema.fields]


def rows(df):
    return [tuple(r) for r in df.collect()]


def norm(values):
    return sorted(values, key=lambda r: tuple((v is None, "" if v is None else str(v)) for v in r))


def same(a, b):
    assert len(a) == len(b)
    for x, y in zip(norm(a), norm(b)):
        assert len(x) == len(y)
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-12), (x, y)
            else:
                assert u == v, (x, y)


def edge_lines(spark):
    return spark.createDataFrame([(line,) for line in EDGE_LINES], "line string")


def test_edge_lines_give_expected_reports(spark):
    curated = layers.curated_from_raw(layers.raw_layer(tokens_from_lines(edge_lines(spark))))
    per_client, across = reports.hourly_reports(curated)
    assert shape(per_client.schema) == shape(PER_CLIENT_SCHEMA)
    assert shape(across.schema) == shape(ACROSS_SCHEMA)
    assert sorted(rows(per_client)) == EXPECTED_PER_CLIENT
    assert sorted(rows(across)) == EXPECTED_ACROSS


def test_edge_lines_cleansed_values(spark):
    cleansed = layers.cleansed_layer(layers.raw_layer(tokens_from_lines(edge_lines(spark))))
    assert shape(cleansed.schema) == shape(CLEANSED_SCHEMA)
    got = rows(cleansed.drop("row_id"))
    assert len(got) == 9
    assert ("192.0.2.1", "12-31-2023:23:59:59", "PUT", "/abx1&y20", 200, 1.01, "Null", "Agent One") in got
    assert ("192.0.2.1", "01-01-2024:00:00:00", "POST", "/cart", 201, 0.15, "https://myNullshop.example.org/", "Agent One") in got
    assert ("192.0.2.2", "01-01-2024:00:30:00", "HEAD", "/", 304, None, None, None) in got
    assert ("192.0.2.3", "01-01-2024:00:59:59", "DELETE", "/big", 500, None, "Null", 'say "hi" now') in got
    assert ("192.0.2.3", "01-01-2024:01:00:00", "-", None, 400, 0.0, "Null", "-") in got
    assert ("192.0.2.3", "01-01-2024:01:00:01", "get", None, None, 0.0, None, None) in got
    assert ("192.0.2.4", None, "PUT", "/late", 200, 0.01, "Null", "Agent Two") in got
    assert ("junk", None, None, None, None, None, None, None) in got


def test_tokens_match_plain_tokenizer(spark, odd_dir):
    lines = read_table(spark, odd_dir, "access_lines").select("line")
    extra = spark.createDataFrame([(line,) for line in EDGE_LINES + ["  a", "x\r", '"open quote', 'a "b\\" c', "\r", ""]], "line string")
    both = lines.unionByName(extra)
    got = rows(tokens_from_lines(both, keep=["line"]))
    expected = [(line, *brute.tokenize(line)) for (line,) in rows(both) if line.removesuffix("\r") != ""]
    same(got, expected)


@pytest.mark.parametrize("whole_value", [False, True])
def test_raw_layer_matches_plain_rules(spark, odd_dir, whole_value):
    lines = read_table(spark, odd_dir, "access_lines")
    raw = layers.raw_layer(tokens_from_lines(lines), whole_value_referrer=whole_value)
    assert shape(raw.schema) == shape(RAW_SCHEMA)
    ids = raw.select(F.count("*"), F.count_distinct("row_id")).first()
    assert ids[0] == ids[1]
    expected = [
        brute.raw_record(brute.tokenize(line), whole_value)
        for (line,) in rows(lines.select("line"))
        if line.removesuffix("\r") != ""
    ]
    same(rows(raw.drop("row_id")), expected)


@pytest.mark.parametrize("flag", [False, True])
def test_cleansed_and_curated_match_plain_rules(spark, odd_dir, flag):
    raw = read_table(spark, odd_dir, "raw_log_details")
    raw_values = [tuple(r)[1:] for r in rows(raw)]
    cleansed = layers.cleansed_layer(raw, with_referrer_flag=flag)
    expected = brute.cleansed_records(raw_values, flag=flag)
    same(rows(cleansed.drop("row_id")), expected)
    ids = cleansed.select(F.count("*"), F.count_distinct("row_id")).first()
    assert ids[0] == ids[1]
    if not flag:
        curated = layers.curated_layer(cleansed)
        assert shape(curated.schema) == shape(CURATED_SCHEMA)
        same(rows(curated.drop("row_id")), brute.curated(expected))


def test_reports_match_plain_rules(spark, odd_dir):
    lines = read_table(spark, odd_dir, "access_lines")
    curated = layers.curated_from_raw(layers.raw_layer(tokens_from_lines(lines)))
    per_client, across = reports.hourly_reports(curated)
    raw_values = [brute.raw_record(brute.tokenize(line)) for (line,) in rows(lines.select("line")) if line.removesuffix("\r") != ""]
    exp_per, exp_across = brute.reports(brute.curated(brute.cleansed_records(raw_values)))
    assert sorted(rows(per_client)) == exp_per
    assert sorted(rows(across)) == exp_across


def test_report_ids_do_not_depend_on_partitioning(spark, small_dir):
    lines = read_table(spark, small_dir, "access_lines")
    curated = layers.curated_from_raw(layers.raw_layer(tokens_from_lines(lines)))
    a = sorted(rows(reports.hourly_per_client(curated)))
    b = sorted(rows(reports.hourly_per_client(curated.repartition(7))))
    assert a == b
    assert [r[0] for r in a] == list(range(len(a)))


def test_text_log_reader_and_lazy_pipeline(spark, tmp_path):
    from weblens.plans.jobs import run_pipeline
    from weblens.sources.logs import read_access_log

    path = tmp_path / "access.log"
    path.write_text("\n".join(EDGE_LINES) + "\n\n")
    tokens = read_access_log(spark, str(path))
    assert tokens.count() == len(EDGE_LINES)
    tables = run_pipeline(tokens)
    assert sorted(rows(tables["across"])) == EXPECTED_ACROSS
    assert layers.project_layer(tables["curated"], "curated").columns == list(CURATED_SCHEMA.fieldNames())


def test_field_rules_on_made_up_values(spark):
    from weblens.functions import bytes_to_kb, day_hour, parse_int32, parse_log_time, referrer_present
    from weblens.functions.times import format_log_time

    df = spark.createDataFrame(
        [("Null", "01/JAN/2024:00:00:00", "12.5", 145, "01-02-2024:03:04:05"), ("https://x", "1/Jan/2024:00:00:00", " 7", 2147483647, "Na"), (None, "31/Feb/2024:00:00:00", "2147483648", None, None)],
        "ref string, t string, n string, b int, dt string",
    )
    got = rows(
        df.select(
            referrer_present(F.col("ref")),
            format_log_time(parse_log_time(F.col("t"))),
            parse_int32(F.col("n")),
            bytes_to_kb(F.col("b")),
            day_hour(F.col("dt")),
        )
    )
    assert got == [
        ("N", "01-01-2024:00:00:00", None, 0.15, "01-02-2024 03"),
        ("Y", None, None, 2147483.65, "Na"),
        ("Y", None, None, None, None),
    ]
