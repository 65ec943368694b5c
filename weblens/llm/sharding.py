"""Sharding: equal texts stay together, shards get nearly equal bytes.

Best-fit-decreasing bin packing puts indivisible groups, the largest first,
into the shard with the tightest remaining room.  Only groups that are large
beside a shard are placed one by one; all smaller ones are first gathered in
hash cells of nearly equal size.  Both kinds are bounded by the number of
shards, so the packing itself works on a few thousand sizes however many
documents there are.
"""

from bisect import bisect_left, insort

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.llm.expressions import table
from weblens.llm.rows import number_within, stored

#: Hash cells, and at most as many single groups, for each shard.
UNITS_PER_SHARD = 200
ROW_OVERHEAD = 8


def best_fit_decreasing(sizes: dict, capacity: int) -> list[list]:
    """Bins of keys: each size, largest first, goes where the least room is left after it.

    Open bins are kept in order of their remaining room and found by binary
    search.  A size above the capacity gets a bin of its own.
    """
    bins: list[list] = []
    rooms: list[tuple[int, int]] = []
    for key, size in sorted(sizes.items(), key=lambda item: (-item[1], str(item[0]))):
        at = bisect_left(rooms, (size, -1))
        if at < len(rooms):
            room, index = rooms.pop(at)
        else:
            room, index = capacity, len(bins)
            bins.append([])
        bins[index].append(key)
        if room > size:
            insort(rooms, (room - size, index))
    return bins


def balanced_bins(sizes: dict, count: int) -> list[list]:
    """At most ``count`` bins under the smallest capacity at which best fit needs no more.

    A size beyond the fair share of what is left fills a bin alone.
    """
    alone, rest, total = [], dict(sizes), sum(sizes.values())
    for key, size in sorted(sizes.items(), key=lambda item: (-item[1], str(item[0]))):
        if len(alone) < count - 1 and size * (count - len(alone)) > total:
            alone.append([key])
            total -= rest.pop(key)
        else:
            break
    if not rest:
        return alone
    count -= len(alone)
    low, high = max(-(-total // count), max(rest.values())), max(1, total)
    while low < high:
        middle = (low + high) // 2
        if len(best_fit_decreasing(rest, middle)) <= count:
            high = middle
        else:
            low = middle + 1
    return alone + best_fit_decreasing(rest, high)


def assign_shards(
    rows: DataFrame, size: Column, group: Column, shards: int | None = None, capacity: int | None = None, output: str = "shard"
) -> DataFrame:
    """Rows with a column ``output``: the shard of each row, from 0.

    Rows of one ``group`` share a shard.  With ``shards``, at most that many
    come out, of nearly equal size; with ``capacity``, as few as best fit finds,
    and only a single group above the capacity makes a larger one.  The rows
    are read twice: give a stored table.  A NULL group is a group of its own,
    an empty table stays empty, and an input column named ``output`` is replaced.
    """
    if (shards is None) == (capacity is None):
        raise ValueError("give either shards or capacity")
    group_hash = F.xxhash64(group)
    sized = rows.select(group_hash.alias("hash"), size.cast("long").alias("size"))
    total = sized.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    expected = shards or max(1, -(-total // capacity))
    cells = expected * UNITS_PER_SHARD
    large = -(-total // cells) or 1
    groups = sized.groupBy("hash").agg(F.sum("size").alias("size"))
    single = F.col("size") >= large
    units = (
        groups.select(single.alias("single"), F.when(single, F.col("hash")).otherwise(F.pmod("hash", F.lit(cells))).alias("unit"), "size")
        .groupBy("single", "unit")
        .agg(F.sum("size").alias("size"))
    )
    sizes = {(row["single"], row["unit"]): row["size"] for row in units.toLocalIterator()}
    bins = balanced_bins(sizes, shards) if shards else best_fit_decreasing(sizes, capacity)
    placed = [(*key, number) for number, keys in enumerate(bins) for key in keys]
    places = rows.sparkSession.createDataFrame(placed, "single boolean, unit long, place int")
    singles = places.where("single").select(F.col("unit").alias("__group"), F.col("place").alias("__alone"))
    shared = places.where("not single").select(F.col("unit").alias("__cell"), F.col("place").alias("__shared"))
    kept = [F.col(f"`{c}`") for c in rows.columns if c.lower() != output.lower()]
    marked = rows.select(*kept, group_hash.alias("__group"), F.pmod(group_hash, F.lit(cells)).alias("__cell"))
    return (
        marked.join(F.broadcast(singles), "__group", "left")
        .join(F.broadcast(shared), "__cell", "left")
        .select(*kept, F.coalesce("__alone", "__shared").alias(output))
    )


def write_shards(documents: DataFrame, path: str, shards: int, text: str = "text") -> None:
    """Write documents as Parquet folders ``shard=N`` of nearly equal bytes, equal texts together."""
    size = F.coalesce(F.octet_length(text), F.lit(0)) + ROW_OVERHEAD
    assigned = assign_shards(documents, size, F.coalesce(text, F.lit("")), shards=shards)
    assigned.repartition("shard", F.pmod(F.xxhash64(text), F.lit(16))).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document, by nearly equal bytes."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(
        table(spark, data_dir, "documents").select(
            "doc_id",
            (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
        ),
        "shards",
    )
    assigned = assign_shards(rows, F.col("size"), F.struct("text_hash", "text_crc32", "size"), shards=shards)
    numbered = number_within(assigned, "shard", ["doc_id", "text_hash"], "slot")
    return numbered.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
