"""Repeated passages: removes words that an earlier document or place has said before.

Every window of a fixed number of words gets a rolling (Rabin-Karp) hash.
Spark gathers equal hashes; all but the first place of each are repeats, and
the repeated windows of a text merge into maximal intervals of words to remove.

A passage that very many documents share would send as many rows to one task.
So each task first compares the windows of the documents it reads together: one
place per hash goes on, the others are known to be repeats already.

Hashes have 64 bits.  A wrong match becomes likely only beyond some billions of
different windows; it costs the words of one window.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.llm.expressions import table
from weblens.llm.rows import stored
from weblens.llm.shingles import CHUNK, mixed, powers, word_hashes

#: Words of a window.
WINDOW = 20
#: The hashes are dealt with in so many rounds, which divides the disk that their shuffle takes.
ROUNDS = 2
#: Bytes of text whose windows a task compares before they are shuffled.
COMPARED_BYTES = 6_000_000
#: Place of documents without an id: after all others.
LAST_ID = 2**63 - 1

_BASE = 0xD1342543DE82EF95
_BACK = pow(_BASE, -1, 2**64)
_SPACES = bytes(32 if c == 32 or 9 <= c <= 13 else c for c in range(256))


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, and the number of the text that each is from."""
    joined = b" ".join(texts).translate(_SPACES) + b" "
    starts, hashes, at = [], [], 0
    while at < len(joined):
        end = joined.rfind(b" ", at, at + CHUNK) + 1 or joined.find(b" ", at) + 1
        found = word_hashes(np.frombuffer(joined[at:end], np.uint8))
        starts.append(found[0] + at)
        hashes.append(found[1])
        at = end
    ends = np.cumsum([len(t) + 1 for t in texts])
    return np.concatenate(hashes), np.searchsorted(ends, np.concatenate(starts), side="right")


def windows(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rolling hash, text number and first word of every window of ``size`` words inside one text."""
    hashes, text = hashed_words(texts)
    count = max(0, len(hashes) - size + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(_BASE, len(hashes)), dtype=np.uint64)])
    rolling = mixed((sums[size:] - sums[:count]) * powers(_BACK, count)) if count else hashes[:0]
    first_words = np.searchsorted(text, np.arange(len(texts)))
    whole = text[:count] == text[size - 1 :] if count else np.zeros(0, bool)
    at = np.flatnonzero(whole)
    return rolling[whole], text[at], at - first_words[text[at]]


def _slices(batch: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, list[bytes]]]:
    """Rows of a batch in parts of about ``COMPARED_BYTES``, with their encoded texts."""
    texts = [t.encode() for t in batch.pop("text")]
    sizes = np.cumsum([len(t) for t in texts]) // COMPARED_BYTES
    for _, rows in batch.groupby(sizes, sort=False):
        ordered = rows.drop_duplicates(["doc", "check"]).sort_values(["doc", "check"])
        yield ordered, [texts[i] for i in ordered.index]


def _id(doc_id: str) -> Column:
    return F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST_ID))


def _check(text: str) -> Column:
    """Tells texts apart that share an id."""
    return F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")) % 2**31


def repeated_windows(documents: DataFrame, size: int = WINDOW, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc``, ``check`` and ``starts`` of every text with repeats: the first words of its repeated windows."""
    rows = documents.select(_id(doc_id).alias("doc"), _check(text).alias("check"), F.coalesce(text, F.lit("")).alias("text"))

    def places(number: int):
        def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for docs, texts in _slices(batch.reset_index(drop=True)):
                    keys, owner, start = windows(texts, size)
                    chosen = keys % np.uint64(ROUNDS) == number
                    keys, owner, start = keys[chosen], owner[chosen], start[chosen]
                    order = np.argsort(keys, kind="stable")
                    repeat = np.zeros(len(keys), bool)
                    repeat[order[1:]] = keys[order[1:]] == keys[order[:-1]]
                    doc, check = docs["doc"].to_numpy()[owner], docs["check"].to_numpy()[owner]
                    yield pd.DataFrame({"key": keys.view(np.int64), "doc": doc, "place": (check << 32) + start, "repeat": repeat})

        return of_batches

    def later_places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come in order of key, document and place, so the first document of a key is known when others arrive."""
        last = (0, -1, -1)
        for batch in batches:
            key, doc, place, repeat = (batch[c].to_numpy() for c in ("key", "doc", "place", "repeat"))
            if not len(key):
                continue
            check = place >> 32
            at = np.maximum.accumulate(np.where(np.concatenate([[key[0] != last[0]], key[1:] != key[:-1]]), np.arange(len(key)), -1))
            first_doc, first_check = np.where(at < 0, last[1], doc[at]), np.where(at < 0, last[2], check[at])
            last = (key[-1], first_doc[-1], first_check[-1])
            later = repeat | (doc != first_doc) | (check != first_check)
            yield pd.DataFrame({"doc": doc[later], "check": check[later], "start": (place[later] & 0xFFFFFFFF)})

    found = None
    for number in range(ROUNDS):
        dealt = rows.mapInPandas(places(number), "key long, doc long, place long, repeat boolean").repartition(
            F.when(F.col("repeat"), F.xxhash64("doc", "place")).otherwise(F.col("key"))
        )
        repeats = stored(dealt.sortWithinPartitions("key", "doc", "place").mapInPandas(later_places, "doc long, check long, start int"), "repeats")
        found = repeats if found is None else found.union(repeats)
    return found.groupBy("doc", "check").agg(F.collect_list("start").alias("starts"))


def without_words(text: str, starts: np.ndarray | None, size: int) -> tuple[int, list[dict[str, int]], str]:
    """Number of words of a text, the maximal intervals that windows at ``starts`` cover, and the other words."""
    words = text.encode().split()
    if starts is None or not len(starts):
        return len(words), [], b" ".join(words).decode()
    starts = np.unique(starts)
    new = np.concatenate([[True], starts[1:] > starts[:-1] + size])
    first, end = starts[new].tolist(), (starts[np.append(new[1:], True)] + size).tolist()
    kept = [w for a, b in zip([0, *end], [*first, len(words)], strict=True) for w in words[a:b]]
    return len(words), [{"first": a, "end": b} for a, b in zip(first, end, strict=True)], b" ".join(kept).decode()


def remove_repeats(documents: DataFrame, size: int = WINDOW, doc_id: str = "doc_id", text: str = "text", output: str = "repeats") -> DataFrame:
    """All documents with a struct column ``output``: ``n_words``, ``removed`` and ``kept_text``.

    A word goes when a window of ``size`` words around it also starts earlier: in a
    document of smaller id, or before in the same one.  ``removed`` lists the
    intervals of word numbers that go (``end`` is the word after the last),
    ``kept_text`` the other words joined by one space.  Words lie between ASCII
    white space and compare exactly.

    NULL texts count as empty.  Documents without an id come after all others.
    Rows that share an id are separate texts; rows equal in both get equal results
    and don't remove each other's words.  An input column named like ``output`` is
    replaced.  An empty table gives an empty table.
    """

    @F.pandas_udf("n_words long, removed array<struct<first: int, end: int>>, kept_text string")
    def shortened(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        found = [without_words(t, s, size) for t, s in zip(texts, starts, strict=True)]
        return pd.DataFrame(found, columns=["n_words", "removed", "kept_text"])

    repeats = repeated_windows(documents, size, doc_id, text).select(F.col("doc").alias("__doc"), F.col("check").alias("__check"), F.col("starts").alias("__starts"))
    kept_columns = [F.col(f"`{c}`") for c in documents.columns if c.lower() != output.lower()]
    marked = documents.withColumns({"__doc": _id(doc_id), "__check": _check(text)}).join(repeats, ["__doc", "__check"], "left")
    return marked.select(*kept_columns, shortened(F.coalesce(text, F.lit("")), "__starts").alias(output))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document, those removed as repeats, and a digest of the rest."""
    shortened = remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    lengths = F.transform("repeats.removed", lambda span: (span["end"] - span["first"]).cast("long"))
    return shortened.select(
        "doc_id",
        "repeats.n_words",
        F.aggregate(lengths, F.lit(0).cast("long"), lambda total, n: total + n).alias("n_removed"),
        F.sha2("repeats.kept_text", 256).alias("kept_sha256"),
    )
