import random

import pytest

from weblens.llm import repeated_passages
from weblens.llm.repeated_passages import document_repeats, remove_repeats


def words_left(texts, size):
    """Words that stay when each window that started before is taken out, text by text."""
    seen, left = set(), []
    for text in texts:
        words = (text or "").split()
        gone = [False] * len(words)
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            if window in seen:
                gone[i : i + size] = [True] * size
            seen.add(window)
        left.append(" ".join(w for w, g in zip(words, gone, strict=True) if not g))
    return left


@pytest.mark.parametrize("compared", [200, 6_000_000])
def test_words_left_equal_brute_force(spark, monkeypatch, compared):
    monkeypatch.setattr(repeated_passages, "COMPARED_BYTES", compared)
    monkeypatch.setattr(repeated_passages, "CHUNK", 300)
    rnd = random.Random(8)
    passages = [" ".join(rnd.choices("abcdefgh", k=rnd.randint(3, 40))) for _ in range(12)]
    texts = ["  ".join(rnd.choices(passages, k=rnd.randint(0, 6))) + rnd.choice(["", "\n", " é", " x y z"]) for _ in range(150)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    found = remove_repeats(documents, size=6).collect()
    assert {r["doc_id"]: r["repeats"]["kept_text"] for r in found} == dict(enumerate(words_left(texts, 6)))
    for row in found:
        removed = sum(span["end"] - span["first"] for span in row["repeats"]["removed"])
        assert row["repeats"]["n_words"] == len(row["text"].split()) == removed + len(row["repeats"]["kept_text"].split())


def test_a_passage_in_most_documents_stays_once(spark):
    passage = " ".join(f"word{i}" for i in range(25))
    documents = spark.range(400).selectExpr("id AS doc_id", f"concat('begin', id, ' {passage} end', id) AS text").repartition(16)
    found = {r["doc_id"]: r["repeats"] for r in remove_repeats(documents).collect()}
    assert found[0]["removed"] == []
    assert all([tuple(s) for s in found[i]["removed"]] == [(1, 26)] and found[i]["kept_text"] == f"begin{i} end{i}" for i in range(1, 400))


def test_odd_rows(spark, odd_documents):
    documents = odd_documents.withColumnRenamed("quality", "Repeats")
    found = remove_repeats(documents).collect()
    assert len(found) == odd_documents.count()
    assert "Repeats" not in found[0].asDict()
    by_id = {r["doc_id"]: r["repeats"] for r in found if r["doc_id"] != 3}
    assert (by_id[0]["n_words"], by_id[0]["kept_text"]) == (0, "")
    assert by_id[2]["kept_text"] == ""
    assert by_id[5]["kept_text"] == "same text here"  # shorter than a window
    # The long text repeats itself after 997 of its pairs of words, and is repeated by the next one.
    assert by_id[6]["n_words"] == 40_000
    assert by_id[7]["kept_text"] == "end"
    assert by_id[None]["kept_text"] == "one"
    assert remove_repeats(documents.limit(0)).count() == 0


def test_rows_that_share_an_id(spark):
    """Repeated rows keep their words alike; another text of the same id is a text of its own."""
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(1, text), (1, text), (1, f"{text} more"), (None, text)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    kept = sorted((str(r["doc_id"]), len(r["repeats"]["kept_text"].split())) for r in found)
    assert kept in ([("1", 1), ("1", 30), ("1", 30), ("None", 0)], [("1", 0), ("1", 0), ("1", 31), ("None", 0)])


def test_digest_of_documents(spark, tmp_path):
    text = " ".join(f"w{i}" for i in range(25))
    spark.createDataFrame([(1, text), (2, f"{text} end"), (3, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in document_repeats(spark, str(tmp_path)).collect()}
    assert [(found[i]["n_words"], found[i]["n_removed"]) for i in (1, 2, 3)] == [(25, 0), (26, 25), (0, 0)]
    assert found[3]["kept_sha256"] == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
