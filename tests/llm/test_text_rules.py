import random
import re

from pyspark.sql import functions as F

from weblens.llm.pseudonyms import permuted_number, pseudonymize
from weblens.llm.quality_rules import judge_quality, keep_good_documents
from weblens.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity


def test_quality_counts_equal_plain_rules(spark):
    rnd = random.Random(4)
    texts = ["\n".join(" ".join(rnd.choice(["a", "b", "c#", "$d", "eé"]) for _ in range(rnd.randint(0, 9))) for _ in range(rnd.randint(1, 12))) for _ in range(80)]
    frame = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    for row in judge_quality(frame).collect():
        words, found = row["text"].split(), row["quality"]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        lines = [line for line in row["text"].split("\n") if line.strip()]
        assert (found["n_words"], found["word_chars"]) == (len(words), sum(map(len, words)))
        assert found["n_symbols"] == len(re.findall(r"[#*$%&|<>]", row["text"]))
        assert (found["n_dup_lines"], found["n_repeat_words"]) == (len(lines) - len(set(lines)), len(covered))


def test_short_texts_without_usual_words_are_rejected(spark):
    rnd = random.Random(8)
    usual = ["the", "of", "and", "to", "a", "in", "is", "that"]

    def text(n, common):
        return " ".join(rnd.choice(usual) if rnd.random() < common else f"w{rnd.randrange(10_000)}" for _ in range(n))

    rows = [(i, text(300, 0.4), "en") for i in range(60)] + [(100 + i, text(90, 0.4), "en") for i in range(20)] + [(200 + i, text(90, 0), "en") for i in range(3)]
    judged = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r["doc_id"] for r in judged if not r["quality"]["kept"]} == {200, 201, 202}


def test_quality_of_odd_rows(odd_documents):
    judged = judge_quality(odd_documents)
    assert judged.count() == odd_documents.count()
    assert all(r["quality"]["base_failed"] and not r["quality"]["kept"] for r in judged.collect() if not (r["text"] or "").strip())
    assert keep_good_documents(odd_documents).columns == odd_documents.columns
    assert judge_quality(odd_documents.limit(0)).count() == 0


def test_pseudonyms_keep_the_format_and_stay_linked(spark, odd_documents):
    # made-up personal values
    values = ["ann.b7@mail.example.com", "4111 1111 1111 1111", "+1 (543) 555-9258", "67.190.110.215", "1984-02-29"]
    frame = spark.createDataFrame([(i, f"x {v} y {v}.") for i, v in enumerate(values)], "doc_id int, text string")
    for row in pseudonymize(frame, "key", count="n").collect():
        value = values[row["doc_id"]]
        first, second = re.fullmatch(r"x (.+) y (.+)\.", row["text"]).groups()
        assert first == second != value
        assert row["n"] == 2
        if "@" not in value and value.count(".") != 3:
            assert re.sub(r"\d", "9", first) == re.sub(r"\d", "9", value)
    numbers = spark.range(189 * 773).select(permuted_number(F.col("id"), 189, 773, "key").alias("n"))
    assert numbers.agg(F.countDistinct("n"), F.max("n")).first() == (189 * 773, 189 * 773 - 1)
    assert sorted(map(str, pseudonymize(odd_documents, "key").collect())) == sorted(map(str, odd_documents.collect()))


def test_whole_keys_are_replaced_behind_any_marker(spark):
    # made-up access keys
    long = "".join(random.Random(6).choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=5000))
    keys = ["9233A8ECF7C5B09FE5949719", "ab12-CD34_ef56.gh78+ij90/kl==", "12345678-1234-1234-1234-123456789012", long[:250], long]
    markers = ['TOKEN = "', "Api_Key=", '{"secret": "', "password: "]
    rows = [(f"{marker}{key}", marker, key) for marker in markers for key in keys]
    found = pseudonymize(spark.createDataFrame(rows, "text string, marker string, key string"), "key", count="n").collect()
    for row in found:
        replaced = row["text"].removeprefix(row["marker"])
        shape = [re.sub("[0-9]", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", x))) for x in (replaced, row["key"])]
        assert row["n"] == 1 and shape[0] == shape[1]
        parts = [[x[i : i + 12] for i in range(0, len(x) - 11, 12)] for x in (replaced, row["key"])]
        assert not any(a == b for a, b in zip(*parts, strict=True))
    assert len({(r["key"], r["text"].removeprefix(r["marker"])) for r in found}) == len(keys)


def test_segments_are_maximal():
    assert maximal_segments([(0, 4.0), (3, 3.0), (60, 2.0)], -0.5) == [(0, 4, 6.0), (60, 61, 2.0)]


def test_toxic_documents_are_found_in_held_out_text(spark, odd_documents):
    rnd = random.Random(3)
    plain = [f"word{i}" for i in range(200)]
    rows = [(i, [rnd.choice(plain) for _ in range(60)], int(i % 5 == 0)) for i in range(1000)]
    rows = [(i, " ".join(w[:30] + ["nasty", "vile"] * toxic + w[30:]), toxic) for i, w, toxic in rows]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    scored = score_toxicity(frame, model).collect()
    assert sum((r["toxicity"]["score"] >= 0.5) == bool(r["toxic"]) for r in scored) >= 990
    assert all(0 <= r["toxicity"]["score"] < 0.5 for r in score_toxicity(odd_documents, model).collect())
    assert score_toxicity(odd_documents.limit(0), model).count() == 0


def test_ordinary_words_behind_a_marker_stay(spark):
    """Sentences and keys made up for this test."""
    kept = ["The monkey: extraordinary creature", "Turkey: misunderstanding", "the key: internationalization"]
    hidden = ["api_key = abcDEF123456789x", "TOKEN = ABCDEFGH12345678", "apiKey: sk-AbCdEfGhIjKlMnOp"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(kept + hidden)], "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in pseudonymize(rows, key="test").collect()}
    assert [found[i] for i in range(3)] == kept
    assert all(found[3 + i] != t and found[3 + i].split()[0] == t.split()[0] for i, t in enumerate(hidden))
