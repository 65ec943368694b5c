"""Document fingerprints from improbable features.

Every window of 16 bytes has an entropy; values that few windows of the corpus
share mark rare windows.  A window is selected where it is the rarest of its
surroundings often enough.  Selected windows are hashed into a chain of small
Bloom filters, and two fingerprints are alike as far as their filters share
more bits than chance explains.  Texts that share long passages select the
same windows there, wherever the passages stand.
"""

import base64
import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.llm.expressions import table

WINDOW = 16
#: Entropies are told apart in so many steps between none and the highest.
LEVELS = 512
FILTER_BITS, FILTER_FEATURES, BITS_PER_FEATURE = 2048, 160, 5
#: Neighbouring windows among which the rarest one is selected.
REACH = 64
#: Ranges of doc_id for each shuffle partition, so that partitions come out even.
RANGES_PER_PARTITION = 4

_COUNTS = np.arange(WINDOW + 1)
#: What one more equal byte adds to the sum of c * log2(c), in fixed point so that sums are exact.
_STEPS = np.diff(np.round(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * 2**20).astype(np.int64), prepend=0)
_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, WINDOW, dtype=np.uint64) | np.uint64(1)


def text_bytes(text: str) -> np.ndarray:
    """UTF-8 bytes of a text; a short one is filled up to one window."""
    return np.frombuffer(text.encode().ljust(WINDOW, b"\0"), np.uint8) if text else np.zeros(0, np.uint8)


def window_levels(data: np.ndarray) -> np.ndarray:
    """Entropy level of every window.

    Sliding by one byte changes two byte counts.  Both follow from how often the
    leaving and the entering byte occur within a window's reach, which shifted
    comparisons of the whole text count at once.
    """
    n = len(data)
    if n < WINDOW:
        return np.zeros(0, np.int64)
    ahead, behind = np.ones(n, np.uint8), np.ones(n, np.uint8)
    for shift in range(1, WINDOW):
        same = data[:-shift] == data[shift:]
        ahead[:-shift] += same
        behind[shift:] += same
    first = int(_STEPS[1:].cumsum()[np.unique(data[:WINDOW], return_counts=True)[1] - 1].sum())
    leaving, entering = ahead[: n - WINDOW], behind[WINDOW:]
    change = _STEPS[entering] - _STEPS[leaving]
    sums = first + np.concatenate([[0], np.cumsum(change)])
    entropy = np.log2(WINDOW) - sums / (2**20 * WINDOW)
    return np.clip(np.round(entropy * (LEVELS - 1) / np.log2(WINDOW)), 0, LEVELS - 1).astype(np.int64)


def selected_windows(levels: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Positions of windows that are the rarest (leftmost on ties) of at least a quarter of their surroundings.

    Surroundings are all stretches of ``REACH`` places that meet the text; they may
    begin before it and end after it, so texts of every length follow the same rule.
    """
    if not len(levels):
        return np.zeros(0, np.int64)
    outside = np.full(REACH - 1, np.iinfo(np.int64).max)
    keys = np.concatenate([outside, (ranks[levels].astype(np.int64) << 40) | np.arange(len(levels)), outside])
    span = 1
    while span < REACH:
        step = min(span, REACH - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span += step
    places, counts = np.unique(keys & ((1 << 40) - 1), return_counts=True)
    return places[counts >= REACH // 4]


def fingerprint(text: str, ranks: np.ndarray) -> np.ndarray:
    """Chained Bloom filters as rows of 32 words; none for an empty text."""
    data = text_bytes(text)
    if not len(data):
        return np.zeros((0, FILTER_BITS // 64), np.uint64)
    places = selected_windows(window_levels(data), ranks)
    features = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[places].astype(np.uint64) @ _MULTIPLIERS
    features ^= features >> np.uint64(29)
    features *= np.uint64(0xBF58476D1CE4E5B9)
    features ^= features >> np.uint64(32)
    _, first = np.unique(features, return_index=True)
    features = features[np.sort(first)]
    filters = np.zeros((-(-len(features) // FILTER_FEATURES), FILTER_BITS), np.uint8)
    chain = np.arange(len(features)) // FILTER_FEATURES
    for k in range(BITS_PER_FEATURE):
        filters[chain, (features >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)] = 1
    return np.packbits(filters, axis=1).view(np.uint64)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared bits beyond chance (0 to 1): each filter of the shorter chain with its best match."""
    if a.shape == b.shape and (a == b).all():
        return 1.0
    if not len(a) or not len(b):
        return 0.0
    if len(a) > len(b):
        a, b = b, a
    shared = np.bitwise_count(a[:, None] & b[None]).sum(-1, dtype=np.int64)
    own, other = np.bitwise_count(a).sum(-1, dtype=np.int64)[:, None], np.bitwise_count(b).sum(-1, dtype=np.int64)[None]
    chance, most = own * other / FILTER_BITS, np.minimum(own, other)
    return float(np.clip((shared - chance) / np.maximum(most - chance, 1), 0, 1).max(1).mean())


def as_string(filters: np.ndarray) -> str:
    return base64.b64encode(filters.tobytes()).decode()


def rarity_ranks(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Entropy levels from the rarest to the most common one over all windows of all documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(LEVELS, np.int64)
        for batch in batches:
            for value in batch["text"]:
                total += np.bincount(window_levels(text_bytes(value or "")), minlength=LEVELS)
        yield pd.DataFrame({"level": np.arange(LEVELS), "windows": total})

    counts = documents.select(F.col(text).alias("text")).mapInPandas(count, "level int, windows long").groupBy("level").agg(F.sum("windows").alias("windows"))
    total = np.zeros(LEVELS, np.int64)
    for level, windows in counts.collect():
        total[level] = windows
    ranks = np.empty(LEVELS, np.int64)
    ranks[np.argsort(total, kind="stable")] = np.arange(LEVELS)
    return ranks


def with_next_rows(documents: DataFrame) -> DataFrame:
    """Documents dealt into ranges of doc_id, each followed by the first row of the range after it.

    Adds ``range`` and ``guest`` (true for the copy that only ends a range).  The
    last range is followed by the first one.  Only one shuffle moves the texts.  The
    number of ranges follows from ``spark.sql.shuffle.partitions``, not from the rows.
    """
    key = F.coalesce("doc_id", F.lit(-(2**63)))
    count = RANGES_PER_PARTITION * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    inner = documents.approxQuantile("doc_id", [i / count for i in range(1, count)], 1 / (4 * count))
    bounds = documents.sparkSession.sparkContext.broadcast(np.unique(np.array(inner, np.int64)))

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds.value, ids.to_numpy(np.int64), side="right").astype(np.int32))

    tops = documents.select(key.alias("id")).withColumn("range", range_of("id")).groupBy("range").agg(F.max("id").alias("top")).orderBy("range").collect()
    ranges, top_ids = [r["range"] for r in tops], [r["top"] for r in tops]
    shared = documents.sparkSession.sparkContext.broadcast((ranges, top_ids))

    @F.pandas_udf("array<int>")
    def targets(ids: pd.Series) -> pd.Series:
        ranges, tops = shared.value
        found = []
        for value in ids:
            at = bisect_left(tops, value)
            own = ranges[at]
            found.append([own, ranges[(at + 1) % len(ranges)]] if tops[at] == value else [own, -1])
        return pd.Series(found)

    dealt = documents.withColumn("targets", targets(key)).select("*", F.posexplode("targets").alias("guest", "range")).where("range >= 0")
    return dealt.withColumn("guest", F.col("guest") == 1).drop("targets")


def compare_with_next(documents: DataFrame, ranks: np.ndarray) -> DataFrame:
    """Fingerprints of each text and of an edited copy, and their likeness to each other and to the next text.

    The next document has the next lower doc_id; after the lowest comes the
    highest.  Rows that share a doc_id follow each other in order of their text;
    rows without doc_id come last.  The edited copy has its last third replaced
    by the start of the next text.  NULL texts count as empty.
    """
    order = ["range", "guest", F.col("doc_id").desc_nulls_last(), F.xxhash64("text")]
    dealt = with_next_rows(documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        before = None
        for batch in batches:
            found = []
            for doc_id, text, guest, part in zip(batch["doc_id"], batch["text"], batch["guest"], batch["range"], strict=True):
                if guest and (before is None or before[0] != part):
                    continue
                own = fingerprint(text, ranks)
                if before is not None and before[0] == part:
                    found.append(compared(before, text, own))
                before = None if guest else (part, None if pd.isna(doc_id) else int(doc_id), text, own)
            yield pd.DataFrame(found, columns=[c.split()[0] for c in schema.split(", ")]).astype({"doc_id": "Int64"})

    def compared(before: tuple, following: str, next_filters: np.ndarray) -> tuple:
        _, doc_id, text, own = before
        replaced = len(text) // 3
        edited = text[: len(text) - replaced] + following[:replaced]
        edited_filters = fingerprint(edited, ranks)
        digest = hashlib.sha256(edited.encode()).hexdigest()
        return doc_id, len(text), digest, as_string(own), as_string(edited_filters), likeness(own, edited_filters), likeness(own, next_filters)

    return dealt.repartition("range").sortWithinPartitions(*order).mapInPandas(compare, schema)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, with its likeness to an edited copy and to the next document."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return compare_with_next(documents, rarity_ranks(documents))
