"""Network blocks of random addresses against Python's ipaddress module."""

import ipaddress

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from weblens.functions.fields import ip_subnet


def expected(text):
    try:
        addr = ipaddress.ip_address(text)
    except ValueError:
        return None
    if addr.version == 4:
        return ".".join(text.split(".")[:3]) + ".0/24"
    groups = addr.exploded.split(":")[:3]
    return ":".join(format(int(g, 16), "x") for g in groups) + "::/48"


def render(value, v6, style):
    addr = ipaddress.IPv6Address(value) if v6 else ipaddress.IPv4Address(value & 0xFFFFFFFF)
    text = {0: addr.compressed, 1: addr.exploded, 2: addr.compressed.upper()}[style]
    return text


# Made-up addresses: valid ones in several spellings, and mangled copies of them.
ADDRESSES = st.lists(
    st.tuples(st.integers(0, 2**128 - 1), st.booleans(), st.integers(0, 2), st.sampled_from(["", ":", "::1", ".1", "x"])),
    min_size=60,
    max_size=60,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(items=ADDRESSES)
def test_ip_subnet_matches_ipaddress(spark, items):
    texts = [render(v, v6, style) + junk for v, v6, style, junk in items]
    df = spark.createDataFrame([(t,) for t in texts], "ip string")
    got = sorted((r[0], r[1] or "") for r in df.select("ip", ip_subnet(F.col("ip"))).collect())
    assert got == sorted((t, expected(t) or "") for t in texts)
