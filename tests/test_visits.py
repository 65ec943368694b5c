"""Visit analyses against plain Python over made-up lines."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from weblens.operators import sessions, visits

SCHEMA = "ip string, event_time timestamp, log_file string, line_no long, path string, referrer string"
START = dt.datetime(2023, 12, 18, tzinfo=dt.timezone.utc)
PATHS = ["/", "/a", "/product/1", "/product/2/photos", "/product/10", "/product/é", "/product/", "/Product/3", "/checkout/pay", None]
REFERRERS = ["-", None, "https://Search.example/q?x", "http://www.shop.example/a", "no-address"]


@pytest.fixture(scope="module")
def rows():
    rnd, found = random.Random(12), []
    for client in range(12):
        at = START + dt.timedelta(hours=rnd.randint(0, 500))
        for _ in range(rnd.randint(1, 60)):
            at += dt.timedelta(seconds=rnd.choice([0, 0, 1, 240, 299, 300, 1500, 1800, 1801, 90_000]))
            found.append((f"10.0.0.{client}", at, rnd.choice(["b", "a", "ä"]), len(found), rnd.choice(PATHS), rnd.choice(REFERRERS)))
    rnd.shuffle(found)
    return found


@pytest.fixture(scope="module")
def timed(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


def visits_of(rows):
    """Lines of each visit in order: a pause of over thirty minutes begins a new one."""
    found, last = [], None
    for row in sorted(rows, key=lambda r: (r[0], r[1], r[2].encode(), r[3])):
        if last is None or row[0] != last[0] or row[1] - last[1] > dt.timedelta(minutes=30):
            found.append([])
        found[-1].append(row)
        last = row
    return found


def best_partners(visits_products, top=10):
    together = defaultdict(Counter)
    for products in visits_products:
        for product in products:
            together[product].update(products - {product})
    return {
        (product, rank, other, n)
        for product, others in together.items()
        for rank, (other, n) in enumerate(sorted(others.items(), key=lambda x: (-x[1], x[0].encode()))[:top], 1)
    }


@pytest.mark.parametrize("block", [2, 500])
def test_products_viewed_together(timed, rows, monkeypatch, block):
    monkeypatch.setattr(visits, "PAIRED_TOGETHER", block)
    products = [{r[4].split("/")[2] for r in v if r[4] and r[4].startswith("/product/")} - {""} for v in visits_of(rows)]
    assert {tuple(r) for r in visits.also_viewed_products(timed).collect()} == best_partners(products)


def test_a_crawler_that_opens_very_many_products(spark):
    lines = spark.range(2000).selectExpr(
        "'10.0.0.1' AS ip", "timestamp_seconds(1702857600 + id) AS event_time", "'f' AS log_file", "id AS line_no", "concat('/product/', id) AS path", "'-' AS referrer"
    )
    found = visits.also_viewed_products(lines).collect()
    first = sorted(map(str, range(2000)))[:11]
    assert len(found) == 20_000
    assert {r["visits_together"] for r in found} == {1}
    assert [r["other_product"] for r in sorted(found) if r["product"] == "5"] == first[:10]
    assert [r["other_product"] for r in sorted(found) if r["product"] == "0"] == first[1:]


def test_path_sequences(timed, rows):
    occurrences, holding = Counter(), Counter()
    for visit in visits_of(rows):
        pages = [r[4] for r in visit if r[4] is not None]
        found = Counter(zip(pages, pages[1:], pages[2:]))
        occurrences.update(found)
        holding.update(set(found))
    assert {tuple(r) for r in visits.client_path_sequences(timed).collect()} == {(*s, holding[s], n) for s, n in occurrences.items()}


def test_short_buckets_are_not_sorted(timed):
    # A pause of thirty minutes doesn't fit into five, so such a bucket holds one local session.
    plan = sessions.local_sessions(timed, keep=["path"])._jdf.queryExecution().toString()
    assert "Window" not in plan and "Sort" not in plan


def test_buckets_longer_than_the_gap_give_the_same_sessions(timed):
    short, long = (sessions.client_sessions(timed, bucket_seconds=n).collect() for n in (300, 86_400))
    assert sorted(map(tuple, short)) == sorted(map(tuple, long))


def test_sources_of_visits(timed, rows):
    hosts = {"https://Search.example/q?x": "search.example", "http://www.shop.example/a": "www.shop.example"}
    expected = defaultdict(lambda: [0, set(), 0])
    for visit in visits_of(rows):
        group = expected[hosts.get(visit[0][5]), visit[0][4]]
        group[0] += 1
        group[1].add(visit[0][0])
        group[2] += any((r[4] or "").startswith("/checkout") for r in visit)
    assert {tuple(r) for r in visits.visit_sources(timed).collect()} == {(*k, n, len(clients), paid) for k, (n, clients, paid) in expected.items()}


def test_weekly_retention(timed, rows):
    weeks = defaultdict(set)
    for row in rows:
        day = row[1].date()
        weeks[row[0]].add(day - dt.timedelta(days=day.weekday()))
    cohorts = Counter(min(w) for w in weeks.values())
    active = Counter((min(w), (week - min(w)).days // 7) for w in weeks.values() for week in w)
    found = {tuple(r) for r in visits.weekly_client_retention(timed).collect()}
    assert found == {(cohort, later, cohorts[cohort], n, n / cohorts[cohort]) for (cohort, later), n in active.items()}


def test_daily_audience_without_bots(spark, rows):
    rnd = random.Random(5)
    answered = [(*r, rnd.choice(["GET", "GET", "get", "POST", None]), rnd.choice(["200", "304", "404", "2000", None])) for r in rows]
    timed = spark.createDataFrame(answered, SCHEMA + ", method_word string, status_code string")
    bots = spark.createDataFrame([("10.0.0.3",), ("10.0.0.99",)], "ip string")
    expected = defaultdict(lambda: [set(), 0, 0, 0])
    for visit in visits_of(answered):
        views = sum(r[4] is not None and not r[4].startswith("/a") and r[6] == "GET" and r[7] in ("200", "304") for r in visit)
        if views and visit[0][0] != "10.0.0.3":
            day = expected[visit[0][1].date()]
            day[0].add(visit[0][0])
            day[1:] = day[1] + 1, day[2] + views, day[3] + (views == 1)
    found = {tuple(r) for r in visits.human_audience_daily(timed, bots, no_pages=("/a",)).collect()}
    assert found == {(day, len(ips), n, views, bounces, bounces / n) for day, (ips, n, views, bounces) in expected.items()}


def test_checkouts_count_for_the_latest_campaign(spark, rows):
    rnd = random.Random(6)
    asked = ["GET / HTTP/1.1", "GET /a?utm_campaign=spring&utm_campaign=x HTTP/1.1", "GET /?a=1&utm_campaign=é?b HTTP/1.1", "GET /?utm_campaign= HTTP/1.1", "GET /utm_campaign=no", "-", None]
    campaigns = {asked[1]: "spring", asked[2]: "é?b"}
    lines = [(*r, rnd.choice(asked)) for r in rows]
    clicks = [(r[0], r[1], campaigns[r[6]]) for r in lines if r[6] in campaigns]
    checkouts = Counter()
    for visit in visits_of(lines):
        paid = min((r[1] for r in visit if (r[4] or "").startswith("/checkout")), default=None)
        before = [(at, name) for ip, at, name in clicks if paid and ip == visit[0][0] and paid - dt.timedelta(days=2) <= at <= paid]
        if before:
            checkouts[max(before)[1]] += 1
    found = {tuple(r) for r in visits.campaign_conversions(spark.createDataFrame(lines, SCHEMA + ", request_line string"), days=2).collect()}
    assert sum(checkouts.values()) > 10
    assert found == {(name, sum(c[2] == name for c in clicks), len({c[0] for c in clicks if c[2] == name}), checkouts[name]) for name in campaigns.values()}


def test_visits_open_at_the_same_moment(spark):
    rnd = random.Random(7)
    begun = [rnd.choice([0, 3599, 3600, 7200, rnd.randint(0, 20_000), rnd.randint(60_000, 70_000)]) for _ in range(60)]
    spans = [(b, b + rnd.choice([0, 0, 1, 59, 3599, 3600, 9000])) for b in begun] + [(40_000, 52_000), (71_999, 71_999)]
    at = lambda second: START + dt.timedelta(seconds=second)
    sessions = spark.createDataFrame([(at(b), at(e)) for b, e in spans], "session_start timestamp, session_end timestamp")
    expected = set()
    for hour in range(min(b for b, _ in spans) // 3600, max(e for _, e in spans) // 3600 + 1):
        seconds = range(hour * 3600, hour * 3600 + 3600)
        together = [sum(b <= s <= e for b, e in spans) for s in seconds]
        peak = max(together)
        expected.add((at(seconds[0]), sum(b <= seconds[-1] and e >= seconds[0] for b, e in spans), peak, at(seconds[together.index(peak)]) if peak else None))
    found = visits.peak_concurrent_visits(sessions).selectExpr("unix_seconds(hour_start)", "open_sessions", "peak_sessions", "unix_seconds(peak_at)").collect()
    assert {tuple(r) for r in found} == {(int(h.timestamp()), n, peak, p and int(p.timestamp())) for h, n, peak, p in expected}
    assert visits.peak_concurrent_visits(sessions.limit(0)).count() == 0


def test_no_lines(timed):
    nothing = timed.limit(0)
    for analysis in (visits.also_viewed_products, visits.client_path_sequences, visits.visit_sources, visits.weekly_client_retention):
        assert analysis(nothing).count() == 0
