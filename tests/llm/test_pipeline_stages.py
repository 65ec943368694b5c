"""Each stage of the corpus pipeline on made-up documents with missing, repeated and clashing values."""

import random

import pytest

import corpus_pipeline

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars", "position", "Text_Hash", "toxicity_verdict"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, position int, Text_Hash string, toxicity_verdict string"


def prose(seed, words=120):
    rnd = random.Random(seed)
    return " ".join(rnd.choice(["the", "of", "and", "to", "a", "in", "is", "river", "stone", "cloud", "green", "walks", "seven"]) + rnd.choice(["", "s", "er"]) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def documents(spark):
    texts = [prose(i) for i in range(30)]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(30, texts[3]), (31, texts[4] + " more"), (5, texts[5]), (6, "another text of this id"), (None, prose(99)), (None, None), (32, None), (33, ""), (34, " \n"), (35, prose(7, 30_000))]
    return spark.createDataFrame([(i, t, "en" if (i or 0) % 3 else None, None, 1, 7, "own", "own") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels for the toxicity stage: none of the documents is toxic."""
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, 1, int(i == 29)) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def pairs(rows):
    return sorted((str(r["doc_id"]), str(r["text"])) for r in rows)


@pytest.mark.parametrize("number", range(4))
def test_filters_keep_rows_and_columns_as_they_are(spark, documents, folder, number):
    kept = corpus_pipeline.STAGES[number][1](spark, documents, folder)
    assert kept.columns == COLUMNS
    rows = kept.collect()
    assert {r["Text_Hash"] for r in rows} == {r["toxicity_verdict"] for r in rows} == {"own"}
    if number != 3:  # the fourth stage replaces values inside the texts
        given = pairs(documents.collect())
        assert all(pair in given for pair in pairs(rows))
    assert corpus_pipeline.STAGES[number][1](spark, documents.limit(0), folder).count() == 0


def test_near_copies_leave_one_document_each(spark, documents, folder):
    kept = [r["doc_id"] for r in corpus_pipeline.drop_near_copies(spark, documents, folder).collect()]
    assert {3, 4, 5} <= set(kept) and not {30, 31} & set(kept)
    assert kept.count(5) == 1
    assert kept.count(None) == 2  # without an id they can't be told apart


def test_batches_keep_texts_and_all_columns(spark, documents, folder):
    packed = corpus_pipeline.pack_batches(spark, documents, folder)
    assert packed.columns == [c for c in COLUMNS if c != "position"] + ["n_tokens", "bucket", "padded_length", "batch", "position"]
    rows = packed.collect()
    assert pairs(rows) == pairs(documents.collect())
    assert all(r["n_tokens"] == len((r["text"] or "").encode()) <= r["padded_length"] for r in rows)
    places = {(r["bucket"], r["batch"], r["position"]) for r in rows}
    assert len(places) == len(rows)
    assert corpus_pipeline.pack_batches(spark, documents.limit(0), folder).count() == 0
