"""Source divergence audit: how differently the sources of each language use its terms.

Every source gets a smoothed share of each kept term.  Comparing all sources of
a language over all its terms is a cube of work: source, other source, term.  It
is cut along all three axes.  A task owns one cell (block of sources, block of
sources, block of terms), gets copies of the two slices that meet there, and
adds up partial divergences; sums over the term axis complete them.

All arithmetic is on whole numbers: shares are parts of ``UNIT``.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weblens.llm.expressions import table
from weblens.llm.rows import stored

#: Whole that shares are parts of.
UNIT = 1_000_000_000
#: Documents of a language that a kept term is in at least.
MIN_DOCUMENTS = 10
#: Terms listed for each source.
TOP_TERMS = 10
#: Sources and terms of one block of the cube.
BLOCK_SOURCES, BLOCK_TERMS = 32, 4096
#: Different terms that a task counts before it hands them on.
HELD_TERMS = 300_000

#: Letters in small form and all bytes of other characters stay, everything else separates terms.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def terms_of(text: str) -> list[bytes]:
    """Runs of letters A-Z, in small form, and of characters beyond ASCII."""
    return text.encode().translate(_TERM_BYTES).split()


def count_terms(documents: DataFrame) -> DataFrame:
    """``lang``, ``term``, ``source``, ``count`` and ``documents`` of all terms, several rows per source and term."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = defaultdict(Counter)
        holders: dict = defaultdict(Counter)

        def handed_on() -> Iterator[pd.DataFrame]:
            for (lang, source), found in counts.items():
                if not found:
                    continue
                held = holders[lang, source]
                yield pd.DataFrame(
                    {"lang": lang, "term": [t.decode() for t in found], "source": source, "count": list(found.values()), "documents": [held[t] for t in found]}
                )
            counts.clear()
            holders.clear()

        for batch in batches:
            for k, (lang, source, text) in enumerate(zip(batch["lang"], batch["source"], batch["text"], strict=True)):
                terms = terms_of(text)
                counts[lang, source].update(terms)
                holders[lang, source].update(set(terms))
                if k % 100 == 0 and sum(map(len, counts.values())) > HELD_TERMS:
                    yield from handed_on()
        yield from handed_on()

    return documents.mapInPandas(counted, "lang string, term string, source string, count long, documents long")


def whole_quotient(a: Column, b: Column) -> Column:
    """``a`` / ``b`` of whole numbers without its fraction."""
    return F.call_function("div", a, b)


def smoothed_share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(UNIT * (count + 2) / (total + 2 * terms)), three digits at a time so that products stay in 64 bits."""
    whole = total + 2 * terms
    share, rest = F.lit(0).cast("long"), (count + 2).cast("long")
    for _ in range(3):
        share, rest = share * 1000 + whole_quotient(rest * 1000, whole), (rest * 1000) % whole
    return share + 1


def divergence(p: Column, q: Column) -> Column:
    """floor((p - q)^2 / (p + q))"""
    return whole_quotient((p - q) * (p - q), p + q)


def partial_divergences(cell: pd.DataFrame) -> pd.DataFrame:
    """Divergence of each pair of sources over the terms of one cell.

    Rows with ``at`` = -1 name the sources and their share of a term that they
    lack; the others hold the share of the term at a place of the block.
    """
    lacking = cell[cell["at"] < 0].drop_duplicates("member").sort_values("member")
    members = lacking["member"].to_numpy()
    shares = np.repeat(lacking["share"].to_numpy()[:, None], cell["width"].iloc[0], axis=1)
    own = cell[cell["at"] >= 0]
    shares[np.searchsorted(members, own["member"]), own["at"]] = own["share"]
    found = []
    low, high = cell["low"].iloc[0], cell["high"].iloc[0]
    for i in np.flatnonzero(members // BLOCK_SOURCES == low):
        others = np.flatnonzero((members // BLOCK_SOURCES == high) & (members > members[i]))
        apart = shares[others] - shares[i]
        found.append(pd.DataFrame({"a": members[i], "b": members[others], "value": (apart * apart // (shares[others] + shares[i])).sum(1)}))
    return pd.concat(found).assign(lang=cell["lang"].iloc[0])[["lang", "a", "b", "value"]].astype({"lang": object})


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def audit_sources(
    documents: DataFrame, lang: str = "lang", source: str = "source", text: str = "text", min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS
) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` of every source of every language.

    Part 'pair' ranks all other sources of the language by their divergence from
    this one; part 'term' ranks up to ``top_terms`` terms that this source uses
    more than its language does.  Terms count once at least ``min_documents``
    documents of the language hold them.  Larger values come first, equal ones in
    the byte order of their items.

    NULLs in any of the three columns count as empty text.  A source without terms
    still has its pairs, and so has a language without kept terms, at 0.  Repeated
    rows count each.  Other columns don't matter.  An empty table gives an empty one.
    """
    rows = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    of_term = Window.partitionBy("lang", "term")
    counted = count_terms(rows).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    everywhere = counted.select("*", F.sum("documents").over(of_term).alias("holders"), F.sum("count").over(of_term).alias("lang_count"))
    kept = stored(everywhere.where(F.col("holders") >= min_documents).drop("documents", "holders"), "divergence")

    # One row per term, per source and per language: small tables that the counts are joined with.
    vocabulary = kept.groupBy("lang", "term").agg(F.first("lang_count").alias("lang_count"))
    languages = rows.select("lang").distinct().join(
        vocabulary.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_count").alias("lang_total")), "lang", "left"
    ).select("lang", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_terms", "lang_total")])
    totals = kept.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    numbered = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    members = rows.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang").select(
        "lang", "source", numbered.alias("member"), F.coalesce("total", F.lit(0)).alias("total"), "n_terms", "lang_total",
        (F.floor(F.col("n_terms") / BLOCK_TERMS) + 1).cast("int").alias("term_blocks"),
        F.ceil(F.count("*").over(Window.partitionBy("lang")) / BLOCK_SOURCES).cast("int").alias("source_blocks"),
    )
    members = stored(members, "divergence")

    shares = kept.join(members, ["lang", "source"]).withColumns(
        {
            "share": smoothed_share(F.col("count"), F.col("total"), F.col("n_terms")),
            "lang_share": smoothed_share(F.col("lang_count"), F.col("lang_total"), F.col("n_terms")),
        }
    )
    telling = shares.where("count > 0 and share > lang_share").select(
        "lang", "source", F.col("term").alias("item"), divergence(F.col("share"), F.col("lang_share")).alias("value")
    )

    block = F.pmod(F.xxhash64("term"), F.col("term_blocks")).cast("int").alias("term_block")
    blocks = members.select("lang", "term_blocks").distinct()
    place = F.row_number().over(Window.partitionBy("lang", "term_block").orderBy("term")) - 1
    places = stored(vocabulary.join(blocks, "lang").select("lang", "term", block).withColumn("at", place), "divergence")
    widths = places.groupBy("lang", "term_block").agg(F.count("*").cast("int").alias("width"))
    present = shares.join(places, ["lang", "term"]).select("lang", "source_blocks", "term_block", "member", "at", "share")
    lacking = members.select(
        "lang", "source_blocks", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)).alias("term_block"), "member", F.lit(-1).alias("at"),
        F.when(F.col("n_terms") > 0, smoothed_share(F.lit(0), F.col("total"), F.greatest("n_terms", F.lit(1)))).otherwise(F.lit(1)).alias("share"),
    )
    own, other = F.floor(F.col("member") / BLOCK_SOURCES).cast("int"), F.col("other")
    cells = (
        present.union(lacking)
        .join(widths, ["lang", "term_block"], "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("source_blocks") - 1)))
        .select("lang", F.least(own, other).alias("low"), F.greatest(own, other).alias("high"), "term_block", "member", "at", "share", F.coalesce("width", F.lit(0)).alias("width"))
    )
    partial = cells.groupBy("lang", "low", "high", "term_block").applyInPandas(partial_divergences, "lang string, a int, b int, value long")
    sums = stored(partial.groupBy("lang", "a", "b").agg(F.sum("value").alias("value")), "divergence")
    names = members.select("lang", "member", "source")
    pairs = sums.union(sums.select("lang", "b", "a", "value")).join(names.withColumnRenamed("member", "a"), ["lang", "a"]).join(
        names.select("lang", F.col("member").alias("b"), F.col("source").alias("item")), ["lang", "b"]
    )
    columns = ["lang", "source", "part", "item", "value", "rank"]
    ranked_pairs = _ranked(pairs.select("lang", "source", "item", "value")).withColumn("part", F.lit("pair")).select(columns)
    return ranked_pairs.union(_ranked(telling).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term")).select(columns))


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of the documents differ within each language, and by which terms."""
    return audit_sources(table(spark, data_dir, "documents").select("lang", "source", "text"))
