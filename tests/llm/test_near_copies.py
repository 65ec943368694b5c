import random
import re

import numpy as np
import pandas as pd
import pytest

from weblens.llm import jaccard_join
from weblens.llm.jaccard_join import near_copies

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows, words, percent):
    """Smallest id reachable over all pairs of sets that are similar enough."""
    sets = {}
    for i, text in rows:
        found = WORD.findall((text or "").lower())
        sets[i] = {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    low = {i: i for i in sets}
    changed = True
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in pairs:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    links = {i: sum(i in p for p in pairs) for i in sets}
    return {i: (len(sets[i]), low[i], links[i]) for i in sets}


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_brute_force(spark, words, percent):
    rnd, rows = random.Random(5), []
    for _ in range(40):
        base = [rnd.choice("abcdefghijklmnopqrstuvwxyz") * rnd.randint(1, 3) for _ in range(rnd.choice([4, 12, 25, 90, 300]))]
        for _ in range(rnd.randint(1, 6)):
            copy = list(base)
            for _ in range(rnd.randint(0, 3)):
                copy[rnd.randrange(len(copy))] = "changed"
            rows.append((len(rows), " ".join(copy)))
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), words, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["n_links"]) for r in found} == brute_force(rows, words, percent)


def test_links_count_once_when_a_family_has_empty_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 100)
    texts = [[f"w{family}x{i}" for i in range(150)] for family in range(12)]
    rows = [(2 * family + copy, " ".join(words + ["end"] * copy)) for family, words in enumerate(texts) for copy in (0, 1)]
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["n_links"]) for r in found} == brute_force(rows, 3, 90)


def test_odd_rows(spark, odd_documents):
    found = near_copies(odd_documents, 3, 90).collect()
    groups = {r["doc_id"]: r["component_id"] for r in found}
    assert len(found) == odd_documents.count()
    assert (groups[0], groups[1], groups[2]) == (0, 1, 2)
    assert groups[5] == groups[4] == 4
    assert groups[7] == groups[6] == 6
    assert groups[None] == 3
    assert near_copies(odd_documents.limit(0), 3, 90).count() == 0


def test_frequencies_do_not_depend_on_batches(monkeypatch):
    monkeypatch.setattr(jaccard_join, "COMMON", 5)
    rng = np.random.default_rng(3)
    rows = pd.DataFrame({"key": rng.integers(0, 40, 300) ** 2 // 60, "node": rng.integers(0, 30, 300), "required": 1}).sort_values(["key", "node"])
    nodes = rows.groupby("key")["node"].nunique().clip(upper=5)
    expected = {(k, n, nodes[k]) for k, n in zip(rows["key"], rows["node"], strict=True) if nodes[k] > 1}
    for size in (1, 2, 7, 300):
        batches = (rows.iloc[i : i + size].reset_index(drop=True) for i in range(0, len(rows), size))
        found = pd.concat(jaccard_join.with_frequency(batches))
        assert sorted(zip(found["key"], found["node"], found["frequency"], strict=True)) == sorted(expected)
