"""The JVM tokenizer against the plain-Python one on random lines with quotes, escapes and spaces."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute
from weblens.sources.logs import tokens_from_lines

# Made-up lines from a small alphabet that stresses the token rules.
LINES = st.lists(
    st.text(alphabet=['a', 'b', ' ', ' ', '"', '\\', '-', '[', ']', '\r', 'é'], min_size=0, max_size=40),
    min_size=50,
    max_size=50,
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_tokens_match_plain_rules(spark, lines):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r[0]: list(r[1:]) for r in tokens_from_lines(df, keep=["i"]).collect()}
    expected = {i: brute.tokenize(line) for i, line in enumerate(lines) if line.removesuffix("\r") != ""}
    assert got == expected


def test_usual_lines_and_near_misses(spark):
    """Lines of the usual form and made-up ones that only resemble it, such as with a quote right after a token."""
    usual = '10.0.0.1 - - [02/Jan/2024:10:00:00 +0000] "GET /a HTTP/1.1" 200 5 "-" "agent x"'
    near = [usual.replace(a, b, 1) for a, b in [('"GET', 'x"GET'), ('" 200', '"200'), ("5 ", "5  "), ("5 ", "5"), ('"-"', '""'), ('x"', 'x" '), ('x"', 'x"y'), ('x"', "x"), ('x"', '\\"x"'), ("- - ", "-  "), ('" "', '"-"'), ("10.0.0.1", "")]]
    lines = [usual, usual + "\r", usual + "\r\r", *near]
    df = spark.createDataFrame(list(enumerate(lines)), "i int, line string")
    assert {r[0]: list(r[1:]) for r in tokens_from_lines(df, keep=["i"]).collect()} == {i: brute.tokenize(line) for i, line in enumerate(lines)}


def test_usual_lines_need_no_regular_expression(spark):
    """The pattern is only reached for lines of another form."""
    df = spark.createDataFrame([("a",)], "line string")
    plan = tokens_from_lines(df)._jdf.queryExecution().optimizedPlan().toString()
    before_pattern = plan[: plan.index("regexp_extract_all")]
    assert "CASE WHEN" in before_pattern and "regexp_replace" not in plan
