"""Near-copies: documents linked by the Jaccard similarity of their word n-grams.

Documents and n-grams form a sparse matrix; its product with itself holds the
overlap of every pair.  Only blocks that can matter are multiplied:

1. Two sets of given sizes above the threshold differ in few n-grams only.  For
   high thresholds the n-grams are cut by hash into more blocks than that, so a
   linked pair must agree in a whole block.  For lower ones such a block would
   hold a sentence or less, which unrelated texts share; there a linked pair
   must agree in one of its rarest n-grams.  Agreeing sets are gathered into
   families.
2. Each family is multiplied with itself, in blocks of rows and columns that
   add up overlap counts; pairs below the overlap that their sizes demand are
   discarded.  What leaves a block is one row per document: its links and whom
   it hangs together with, never all pairs.

Equal sets count as one row throughout, so exact copies cost nothing.
"""

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from weblens.llm.components import connected_components
from weblens.llm.expressions import table
from weblens.llm.rows import stored
from weblens.llm.shingles import mixed, shingle_sets

#: Rows, and n-grams in all rows, of one block of a family.
BLOCK_ROWS, BLOCK_SHINGLES = 750, 1_000_000
#: Sets below this size are matched with one n-gram left out, which needs fewer, larger blocks.
SHORT = 64
#: Percentage from which on whole column blocks tell families apart; below, rare n-grams do.
BLOCKS_FROM = 90
#: N-grams in this many sets or more all rank as the most common ones.
COMMON = 10_000
#: Times the share of n-grams that linked sets may differ in, the columns that are looked through for n-grams of one set only.
LOOKED_THROUGH = 2


def set_hash(shingles: np.ndarray) -> int | None:
    """One number for a whole set, None for an empty one."""
    if not len(shingles):
        return None
    return int(mixed(np.sum(mixed(shingles), keepdims=True, dtype=np.uint64) + np.uint64(len(shingles))).view(np.int64)[0])


@lru_cache(maxsize=4096)
def size_class(size: int, percent: int) -> tuple[int, int] | None:
    """Number and upper end of the size class; None where only equal sets can link."""
    low, number = -(-percent // (100 - percent)), 0
    if size < low:
        return None
    while True:
        high = max(low + 1, low * max(125, 10_000 // percent) // 100)
        if size < high:
            return number, high
        low, number = high, number + 1


@lru_cache(maxsize=4096)
def block_plan(high: int, percent: int) -> tuple[int, int, int]:
    """Column blocks, how many weak ones may be left out, and the size up to which one is weak."""
    differing = (100 - percent) * (high - 1) // percent
    if high <= SHORT:
        return differing // 2 + 1, 0, -1
    weak_size = 1 if percent >= 90 else 0
    spare = 1
    while True:
        blocks = differing + 1 + spare
        mean = 0.8 * high / blocks
        share = math.exp(-mean) * (1 + mean * weak_size)
        if spare >= 1 + blocks * share + 3 * math.sqrt(blocks * share) or spare > differing:
            return blocks, spare, weak_size
        spare += 1


def block_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which any two linked, unequal sets share at least one."""
    size = len(shingles)
    classes = {size_class(size, percent), size_class(-(-percent * size // 100), percent)} - {None}
    found = []
    for number, high in classes:
        blocks, spare, weak_size = block_plan(high, percent)
        part = ((shingles >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
        counts = np.bincount(part.astype(np.int64), minlength=blocks)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles), dtype=np.uint64)])
        ends = np.cumsum(counts)
        totals = sums[ends] - sums[ends - counts]
        salt = mixed(np.arange(blocks, dtype=np.uint64) + np.uint64(number << 32))
        if high <= SHORT:
            found += [mixed(totals + salt), mixed(np.repeat(totals + salt, counts) - mixed(shingles))]
        else:
            strong = counts > weak_size
            chosen = strong if np.count_nonzero(~strong) <= spare else slice(None)
            found.append(mixed(totals + salt)[chosen])
    return np.concatenate(found).view(np.int64) if found else np.zeros(0, np.int64)


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Common n-grams of every pair of sets: the incidence matrix times itself.

    Rare columns add their few pairs one by one, the others are multiplied in
    dense blocks of columns.
    """
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    total = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    few = counts[columns] <= 6
    r, c = rows[few], columns[few]
    for shift in range(1, 6):
        same = c[:-shift] == c[shift:]
        np.add.at(total, (r[:-shift][same], r[shift:][same]), 1)
    total += total.T
    r, c = rows[~few], columns[~few]
    _, c = np.unique(c, return_inverse=True)
    width = max(1, 4_000_000 // len(sets))
    for start in range(0, int(c[-1]) + 1 if len(c) else 0, width):
        a, b = np.searchsorted(c, (start, start + width))
        block = np.zeros((len(sets), width), np.float32)
        block[r[a:b], c[a:b] - start] = 1
        total += block @ block.T
    return total


def linked_rows(nodes: np.ndarray, blocks: np.ndarray, copies: np.ndarray, sets: list[np.ndarray], percent: int, same_block: bool) -> pd.DataFrame:
    """For each set its smallest partner reachable within these rows, and its links.

    Links inside a block count only where the block meets itself (``same_block``).
    With another one, which may be empty, only those from block to block do.
    """
    sizes = np.array([len(s) for s in sets])
    common = overlaps(sets).astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None] - common)
    np.fill_diagonal(linked, False)
    lowest = nodes.copy()
    while True:
        lower = np.minimum(lowest, np.where(linked, lowest[None], np.iinfo(np.int64).max).min(1))
        if (lower == lowest).all():
            break
        lowest = lower
    counted = linked if same_block else linked & (blocks[:, None] != blocks[None])
    return pd.DataFrame({"a": nodes, "b": lowest, "links": counted @ copies})


def _tied(rows: DataFrame) -> DataFrame:
    """``node`` and ``component`` of sets ``a`` that share a ``key``; rows with another ``b`` tie the two directly."""

    def ties(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come in order of key, so the first set of a key is known when the others arrive."""
        last_key = last_node = None
        for batch in batches:
            key, a, b = (batch[c].to_numpy() for c in ("key", "a", "b"))
            yield pd.DataFrame({"a": a[a != b], "b": b[a != b]})
            key, a = key[a == b], a[a == b]
            if not len(key):
                continue
            first = np.concatenate([[key[0] != last_key], key[1:] != key[:-1]])
            starts = np.where(first, np.arange(len(key)), -1)
            at = np.maximum.accumulate(starts)
            lowest = np.where(at < 0, last_node if last_node is not None else 0, a[at])
            last_key, last_node = key[-1], lowest[-1]
            other = a != lowest
            yield pd.DataFrame({"a": a[other], "b": lowest[other]})

    return connected_components(rows.repartition("key").sortWithinPartitions("key").mapInPandas(ties, "a long, b long"))


def with_frequency(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows whose ``key`` other nodes have too, with the number of those nodes up to ``COMMON``.

    Rows come in order of key and node, repeated ones next to each other.  Only
    the last key's rows wait for the next batch, and only while they are few.
    """
    waiting = pd.DataFrame({"key": [], "node": [], "required": []}, dtype=np.int64)
    common_key = last = None
    for batch in batches:
        key, node = batch["key"].to_numpy(), batch["node"].to_numpy()
        fresh = np.concatenate([[(key[0], node[0]) != last], (key[1:] != key[:-1]) | (node[1:] != node[:-1])]) if len(key) else np.zeros(0, bool)
        last = (key[-1], node[-1]) if len(key) else last
        rows = pd.concat([waiting, batch[fresh]], ignore_index=True)
        key = rows["key"].to_numpy()
        if not len(key):
            continue
        starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
        counts = np.diff(np.append(starts, len(key)))
        if key[0] == common_key:
            counts[0] = COMMON
        complete = len(key) if counts[-1] >= COMMON else starts[-1]
        common_key = key[-1] if counts[-1] >= COMMON else None
        lengths = np.diff(np.append(starts, len(key)))
        rows["frequency"] = np.repeat(np.minimum(counts, COMMON), lengths)
        waiting = rows.iloc[complete:][["key", "node", "required"]]
        done = rows.iloc[:complete]
        yield done[done["frequency"] > 1]
    if len(waiting) > 1:
        yield waiting.assign(frequency=len(waiting))


def _possible_copies(documents: DataFrame, distinct: DataFrame, words: int, percent: int) -> DataFrame:
    """Documents without those that hold too many n-grams of their own to resemble any other.

    A set that links with another has ``percent`` of its n-grams in common with
    it.  Counting the n-grams that no other set has over a part of all columns
    can only miss some, so no document with a link is left out.
    """
    part = np.uint64(min(100, LOOKED_THROUGH * (100 - percent)) * (2**64 // 100))

    def occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                sets = shingle_sets(batch["text"].iloc[start : start + 200].tolist(), words)
                found = {set_hash(s): s[: np.searchsorted(s, part)] for s in sets if len(s)}
                if found:
                    nodes = np.repeat(np.array(list(found), np.int64), [len(s) for s in found.values()])
                    yield pd.DataFrame({"key": np.concatenate(list(found.values())).view(np.int64), "node": nodes})

    holders = documents.select("text").mapInPandas(occurrences, "key long, node long").groupBy("key").agg(
        F.min("node").alias("node"), F.max("node").alias("last")
    )
    own = holders.where("node = last").groupBy("node").agg(F.count("*").alias("own"))
    possible = distinct.join(own, "node", "left").where(F.coalesce("own", F.lit(0)) * 100 <= F.col("size") * (100 - percent))
    return documents.join(stored(possible.select("place").distinct(), "near-copies"), "place", "left_semi")


def _rare_families(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """``node`` and ``component`` of all sets that share one of their rarest n-grams with another.

    Linked sets have ``percent`` of the n-grams of either in common.  So in any
    order of all n-grams, the first common one comes before the last ``percent``
    of each set.  With rare n-grams first, few other sets have it.
    """

    def occurrences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[int] = set()
        for batch in batches:
            for start in range(0, len(batch), 200):
                found = {set_hash(s): s for s in shingle_sets(batch["text"].iloc[start : start + 200].tolist(), words) if len(s)}
                new = {node: s for node, s in found.items() if node not in seen}
                seen.update(new)
                if new:
                    sizes = np.array([len(s) for s in new.values()])
                    yield pd.DataFrame(
                        {
                            "key": np.concatenate(list(new.values())).view(np.int64),
                            "node": np.repeat(np.array(list(new), np.int64), sizes),
                            "required": np.repeat(-(-percent * sizes // 100), sizes),
                        }
                    )

    columns = "key long, node long, required long"
    rows = documents.select("text").mapInPandas(occurrences, columns).repartition("key").sortWithinPartitions("key", "node")
    shared = rows.mapInPandas(with_frequency, f"{columns}, frequency long")
    of_node = Window.partitionBy("node")
    placed = shared.select(
        "key", "node", "required", F.row_number().over(of_node.orderBy("frequency", "key")).alias("place"), F.count("*").over(of_node).alias("shared")
    )
    return _tied(placed.where("place <= shared - required + 1").select("key", F.col("node").alias("a"), F.col("node").alias("b")))


def _block_families(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """``node`` and ``component`` of all sets that agree in a column block with another."""

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, nodes = [], []
        for batch in batches:
            for shingles in shingle_sets(batch["text"].tolist(), words):
                own = block_keys(shingles, percent)
                keys.append(own)
                nodes.append(np.full(len(own), set_hash(shingles) or 0, np.int64))
        if sum(map(len, keys)):
            yield from _stars(np.concatenate(keys), np.concatenate(nodes))

    def _stars(keys: np.ndarray, nodes: np.ndarray) -> Iterator[pd.DataFrame]:
        """One row per key for the shuffle; further sets of the key are tied to it right here."""
        order = np.lexsort((nodes, keys))
        keys, nodes = keys[order], nodes[order]
        first = np.concatenate([[True], keys[1:] != keys[:-1]])
        for start in range(0, len(keys), 200_000):
            chosen = slice(start, start + 200_000)
            own = first[chosen]
            yield pd.DataFrame({"key": keys[chosen][own], "a": nodes[chosen][own], "b": nodes[chosen][own]})
        lowest = nodes[first][np.cumsum(first) - 1]
        ties = np.unique(np.stack([nodes, lowest], 1)[nodes != lowest], axis=0)
        yield pd.DataFrame({"key": ties[:, 0], "a": ties[:, 0], "b": ties[:, 1]})

    rows = documents.select("text").mapInPandas(keys, "key long, a long, b long")
    return _tied(rows)


def near_copies(documents: DataFrame, words: int, percent: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` of every document.

    Two documents link when their sets of word n-grams have a Jaccard similarity
    of ``percent`` / 100 or more.  ``component_id`` is the smallest doc_id that
    links reach, ``n_links`` the number of linked documents.  Texts without words
    link with nothing.  Repeated rows give repeated rows; a row without doc_id
    links like any other but names no component.  The result is exact.
    """
    documents = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    documents = documents.withColumn("place", F.coalesce("doc_id", F.xxhash64("text")))

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = shingle_sets(batch["text"].tolist(), words)
            nodes = pd.array([set_hash(s) for s in sets], "Int64")
            yield batch[["doc_id", "place"]].astype("Int64").assign(n_shingles=[len(s) for s in sets], node=nodes)

    measured = stored(documents.mapInPandas(measure, "doc_id long, place long, n_shingles long, node long"), "near-copies")
    distinct = measured.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.min("place").alias("place"), F.count("*").alias("copies"), F.first("n_shingles").alias("size")
    )
    if percent >= BLOCKS_FROM:
        families = _block_families(documents, words, percent)
    else:
        families = _rare_families(_possible_copies(documents, distinct, words, percent), words, percent)
    members = stored(distinct.join(families, "node"), "near-copies")
    blocks = members.groupBy("component").agg(
        F.greatest(F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    members = members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    members = stored(members.select("component", "node", "copies", "block", "blocks", "place"), "near-copies")

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = shingle_sets(batch.pop("text").tolist(), words)
            same = [set_hash(s) == n for s, n in zip(sets, batch["node"], strict=True)]  # a repeated doc_id has other texts too
            yield batch.assign(shingles=[s.view(np.int64) for s in sets])[same]

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows of a pair of blocks come one after the other; each pair is multiplied once it is complete."""
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            for _, part in batch.groupby(["component", "low", "high"], sort=False):
                if waiting and tuple(waiting[0].iloc[0][["component", "low", "high"]]) != tuple(part.iloc[0][["component", "low", "high"]]):
                    yield product(waiting)
                    waiting = []
                waiting.append(part)
        if waiting:
            yield product(waiting)

    def product(parts: list[pd.DataFrame]) -> pd.DataFrame:
        rows = pd.concat(parts).drop_duplicates("node")
        sets = [np.asarray(s).view(np.uint64) for s in rows["shingles"]]
        same_block = bool(rows["low"].iloc[0] == rows["high"].iloc[0])
        return linked_rows(rows["node"].to_numpy(), rows["block"].to_numpy(), rows["copies"].to_numpy(), sets, percent, same_block)

    columns = "component long, node long, copies long, block int, blocks int"
    incidence = (
        documents.join(members.hint("merge"), "place")  # the same way at every size
        .select("component", "node", "copies", "block", "blocks", "text")
        .mapInPandas(fetch, f"{columns}, shingles array<long>")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "node", "copies", "block", "shingles")
    )
    pairs = ["component", "low", "high"]
    links = stored(incidence.repartition(*pairs).sortWithinPartitions(*pairs).mapInPandas(multiply, "a long, b long, links long"), "near-copies")
    counted = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("others"))
    groups = connected_components(links.where("a != b").select("a", "b"))
    joined = distinct.join(counted, "node", "left").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = joined.join(lowest, "component").select("node", "component_id", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    return measured.join(classes, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word sequences are nine tenths alike."""
    return near_copies(table(spark, data_dir, "documents"), words=3, percent=90)
