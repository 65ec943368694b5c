import random
import re
from collections import Counter, defaultdict

from weblens.llm import source_divergence
from weblens.llm.source_divergence import audit_sources

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def brute_force(rows, min_documents=10, top_terms=10):
    """All values straight from their definitions, in Python's unbounded whole numbers."""
    counts, holders = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [t.translate(SMALL) for t in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    found = set()
    for lang in {key[0] for key in counts}:
        kept = [t for t, n in holders[lang].items() if n >= min_documents]
        own = {source: found_terms for (of, source), found_terms in counts.items() if of == lang}

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        of_lang, of_source = shares(sum(own.values(), Counter())), {s: shares(c) for s, c in own.items()}
        for source, p in of_source.items():
            pairs = [(sum(apart(p[t], q[t]) for t in kept), other) for other, q in of_source.items() if other != source]
            terms = [(apart(p[t], of_lang[t]), t) for t in kept if own[source][t] and p[t] > of_lang[t]]
            for part, items, limit in (("pair", pairs, None), ("term", terms, top_terms)):
                ordered = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:limit]
                found |= {(lang, source, part, item, value, k + 1) for k, (value, item) in enumerate(ordered)}
    return found


def made_up_rows(rnd, sources, size):
    words = ["Alpha", "beta", "gamma", "délta", "ÉTA", "theta's", "io-ta", "42", "日本", "z"]
    return [
        (rnd.choice(["en", "de", None]), rnd.choice(sources), rnd.choice([None, "", "!", *[" ".join(rnd.choices(words, k=rnd.randint(1, 30))) for _ in range(9)]]))
        for _ in range(size)
    ]


def test_equals_brute_force_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "BLOCK_TERMS", 3)
    rows = made_up_rows(random.Random(4), [None, "", "a", "B", "é", *map(str, range(40))], 900)
    documents = spark.createDataFrame(rows, "lang string, source string, text string").repartition(4)
    assert {tuple(r) for r in audit_sources(documents).collect()} == brute_force(rows)


def test_sources_without_kept_terms(spark):
    rows = [("en", "a", "one"), ("en", "b", None), ("de", "c", "two"), ("en", "a", "one")]
    documents = spark.createDataFrame([(*r, 5) for r in rows], "lang string, source string, text string, member int")
    found = {tuple(r) for r in audit_sources(documents).collect()}
    assert found == brute_force(rows) == {("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)}
    assert audit_sources(documents.limit(0)).count() == 0


def test_shares_stay_exact_for_very_large_counts(spark):
    count, total, terms = 10**13 + 7, 3 * 10**14 + 11, 10**7
    row = spark.range(1).select(source_divergence.smoothed_share(*[source_divergence.F.lit(n) for n in (count, total, terms)])).first()
    assert row[0] == 1 + 10**9 * (count + 2) // (total + 2 * terms)


def test_very_long_text(spark):
    rows = [("en", s, "same words " * 50_000 + s * n) for s in ("a", "b") for n in range(6)]
    assert {tuple(r) for r in audit_sources(spark.createDataFrame(rows, "lang string, source string, text string")).collect()} == brute_force(rows)
