"""Field rules on made-up values, including malformed ones."""

import pytest
from pyspark.sql import functions as F

from weblens.functions.fields import ip_subnet, referrer_host, referrer_path_after_host
from weblens.functions.times import event_time, written_datetime

SUBNETS = [
    ("192.0.2.15", "192.0.2.0/24"),
    ("256.1.1.1", None),
    ("01.2.3.4", None),
    ("1.2.3", None),
    ("junk", None),
    ("2001:DB8:0:0::bf", "2001:db8:0::/48"),
    ("::1", "0:0:0::/48"),
    ("::", "0:0:0::/48"),
    ("1:2:3:4:5:6:7:8", "1:2:3::/48"),
    ("::ffff:1.2.3.4", "0:0:0::/48"),
    ("fe80::1%eth0", "fe80:0:0::/48"),
    ("1:2:3:4:5:6:7:8:9", None),
    ("1::2::3", None),
    (None, None),
]


@pytest.mark.parametrize("ip,expected", SUBNETS)
def test_ip_subnet(spark, ip, expected):
    df = spark.createDataFrame([(ip,)], "ip string")
    assert df.select(ip_subnet(F.col("ip"))).first()[0] == expected


def test_referrer_host_and_path(spark):
    rows = [
        ("https://WWW.North-Pine.example/a/b?q=1#x", "www.north-pine.example", "/a/b"),
        ("http://h.example", "h.example", "/"),
        ("http://h.example?x", "h.example", "/"),
        ("-", None, None),
        (None, None, None),
        ("no-scheme/path", None, None),
    ]
    df = spark.createDataFrame([(r[0],) for r in rows], "r string")
    got = [tuple(x) for x in df.select(referrer_host(F.col("r")), referrer_path_after_host(F.col("r"))).collect()]
    assert got == [(h, p) for _, h, p in rows]


def test_times_written_and_utc(spark):
    df = spark.createDataFrame(
        [("[31/Dec/2023:23:59:59", "-0500]"), ("[29/feb/2024:00:00:00", "+0100]"), ("[29/Feb/2023:00:00:00", "+0000]"), ("[1/Jan/2024:00:00:00", "+0000]"), ("[01/Jan/2024:00:00:00", "+0000")],
        "t string, z string",
    )
    got = [tuple(r) for r in df.select(written_datetime(F.substring("t", 2, 100)), F.date_format(event_time(F.col("t"), F.col("z")), "yyyy-MM-dd HH:mm:ss")).collect()]
    assert got == [
        ("12-31-2023:23:59:59", "2024-01-01 04:59:59"),
        ("02-29-2024:00:00:00", "2024-02-28 23:00:00"),
        (None, None),
        (None, None),
        ("01-01-2024:00:00:00", None),
    ]


def test_exact_median_odd_even_and_empty_days(spark):
    import datetime as dt

    from weblens.operators.traffic import exact_size_median_daily

    # Made-up cleansed rows: three days with 3, 4 and 0 known sizes.
    rows = [("01-01-2024:00:00:00", v) for v in (3.0, 1.0, 2.0)]
    rows += [("01-02-2024:10:00:00", v) for v in (4.0, 1.0, 2.0, 2.5, None)]
    rows += [("01-03-2024:10:00:00", None)]
    df = spark.createDataFrame(rows, "datetime string, size double")
    got = sorted(tuple(r) for r in exact_size_median_daily(df).collect())
    assert got == [
        (dt.date(2024, 1, 1), 3, 2.0, 2.0),
        (dt.date(2024, 1, 2), 4, 2.25, 2.375),
        (dt.date(2024, 1, 3), 0, None, None),
    ]
