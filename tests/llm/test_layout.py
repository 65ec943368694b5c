import hashlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from weblens.llm.fingerprints import LEVELS, REACH, WINDOW, compare_with_next, fingerprint, likeness, rarity_ranks, selected_windows, text_bytes, window_levels
from weblens.llm.html_text import PageTree, extract_text, fit_page_model, main_texts
from weblens.llm.packing import bucket_bounds, pack_documents
from weblens.llm.rows import stored
from weblens.llm.sample_pages import MAIN_TEXT, PageWriter
from weblens.llm.sharding import assign_shards, best_fit_decreasing


def test_bounds_have_the_least_padding():
    tops, counts = np.array([1.0, 2, 5, 9, 10]), np.array([5, 1, 4, 2, 9])

    def padded(bounds):
        return sum(n * min(b for b in bounds if b >= t) for t, n in zip(tops, counts, strict=True))

    for buckets in range(1, 6):
        best = min(padded([*inner, 10]) for inner in combinations(tops[:-1], buckets - 1))
        assert padded(bucket_bounds(tops, counts, buckets)) == best


def test_batches_stay_within_the_budget_and_lose_nothing(odd_documents):
    packed = pack_documents(odd_documents, budget=1000, buckets=3)
    batches = packed.groupBy("bucket", "batch").agg(F.sum("padded_length").alias("tokens"), F.count("*").alias("rows")).collect()
    assert sum(b["rows"] for b in batches) == odd_documents.count()
    assert all(b["tokens"] <= 1000 or b["rows"] == 1 for b in batches)
    assert pack_documents(odd_documents.limit(0)).count() == 0


def test_best_fit_takes_the_tightest_bin():
    assert best_fit_decreasing({"a": 7, "b": 6, "c": 3, "d": 4}, 10) == [["a", "c"], ["b", "d"]]


def test_equal_texts_share_a_shard(odd_documents):
    rows = stored(odd_documents, "test")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    found = assign_shards(rows, size, F.col("text"), shards=3)
    assert found.count() == rows.count()
    assert found.groupBy("text").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0
    assert assign_shards(rows.limit(0), size, F.col("text"), shards=3).count() == 0


def test_fingerprints_follow_the_next_document(odd_documents):
    documents = odd_documents.select("doc_id", "text").where("doc_id is not null").dropDuplicates(["doc_id"])
    texts = [r["text"] or "" for r in documents.orderBy(F.desc("doc_id")).collect()]
    found = {r["doc_id"]: r for r in compare_with_next(documents, rarity_ranks(documents)).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        row, following, cut = found[len(texts) - 1 - k], texts[(k + 1) % len(texts)], len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= row["near_edited"] <= 1
    assert found[4]["fingerprint"] == found[5]["fingerprint"]
    assert found[7]["near_next"] > 0.95


def test_no_documents_have_no_fingerprints(odd_documents):
    nothing = odd_documents.select("doc_id", "text").limit(0)
    assert compare_with_next(nothing, rarity_ranks(nothing)).count() == 0


def test_entropy_of_every_window():
    data = text_bytes("aaaaaaaaaaaaaaaaaaaabcabcabc the quick brown fox, 12:30; ÄÖ " * 3)
    expected = []
    for at in range(len(data) - WINDOW + 1):
        shares = np.unique(data[at : at + WINDOW], return_counts=True)[1] / WINDOW
        expected.append(-(shares * np.log2(shares)).sum() / np.log2(WINDOW) * (LEVELS - 1))
    assert np.abs(window_levels(data) - expected).max() <= 0.51


@pytest.mark.parametrize("length", [1, 5, 63, 64, 65, 127, 128, 1023, 1024, 1500])
def test_windows_are_selected_by_one_rule_at_every_length(length):
    rng = np.random.default_rng(length)
    levels, ranks = rng.integers(0, 40, length), rng.permutation(LEVELS)
    rarest = [min(range(max(0, s), min(length, s + REACH)), key=lambda k: (ranks[levels[k]], k)) for s in range(1 - REACH, length)]
    expected = [k for k in range(length) if rarest.count(k) >= REACH // 4]
    assert selected_windows(levels, ranks).tolist() == expected
    assert not len(selected_windows(levels[:0], ranks))


def test_a_text_is_found_inside_a_longer_one():
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdefghij"), rng.integers(2, 9))) for _ in range(4000)]
    short, ranks = " ".join(words[1000:1150]), np.arange(LEVELS)
    quoted, other = fingerprint(" ".join(words), ranks), fingerprint(" ".join(words[2000:]), ranks)
    assert likeness(fingerprint(short, ranks), quoted) > likeness(fingerprint(short, ranks), other) + 0.3


def test_long_pages_keep_every_paragraph(spark):
    paragraphs = [f"Paragraph {k} tells, in plain words, what happened on day {k}." for k in range(400)]
    menu = "<nav class='menu'><ul>" + "<li><a href='/x'>Section</a></li>" * 80 + "</ul></nav>"
    page = f"<html><body>{menu}<article><h1>All days</h1>{''.join(f'<p>{p}</p>' for p in paragraphs)}</article><footer class='footer'>Imprint</footer></body></html>"
    pages = spark.createDataFrame([(page, "clashing")], "html string, text string")
    assert extract_text(pages).first()["text"] == "\n".join(["All days", *paragraphs])
    assert extract_text(pages.limit(0)).count() == 0


def test_main_text_of_unseen_layouts(spark):
    pages = [PageWriter(seed).page() for seed in range(50_000, 50_200)]
    expected = ["\n".join(t for _, t in PageTree(p).blocks() if MAIN_TEXT in t) for p in pages]
    found = main_texts(pages, fit_page_model())
    assert sum(a == b for a, b in zip(expected, found, strict=True)) >= 190
    odd = spark.createDataFrame([(None,), ("",), ("<",), ("<article><p>A &amp; B\n c<p>D</article><footer>x</footer>",)], "html string")
    assert [r["text"] for r in extract_text(odd).collect()][:2] == ["", ""]
