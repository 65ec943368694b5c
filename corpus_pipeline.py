"""From raw documents to training batches, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps; the
result is written and read again as the next stage's documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.llm.expressions import table
from weblens.llm.jaccard_join import near_copies
from weblens.llm.packing import pack_whole_documents
from weblens.llm.pseudonyms import pseudonymize
from weblens.llm.quality_rules import keep_good_documents
from weblens.llm.rows import stored
from weblens.llm.toxicity import fit_toxicity, score_toxicity


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that fail the quality rules of their language."""
    return keep_good_documents(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that are more likely toxic than not, as learned from the labels."""
    model = fit_toxicity(docs, table(spark, data_dir, "labels"))
    return score_toxicity(docs, model, output="__toxicity").where("__toxicity.score < 0.5").drop("__toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-copies.

    Near-copies share four fifths of their five-word sequences.  Documents
    without an id can't be told apart and stay.
    """
    first = near_copies(docs, words=5, percent=80).where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").withColumn("__text", F.xxhash64("text")).dropDuplicates(["doc_id", "__text"])
    return kept.select(docs.columns).union(docs.where("doc_id is null"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal values by pseudonyms of the same format."""
    return pseudonymize(docs, key="corpus")


def pack_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deals the documents into batches of similar length; texts and all other columns stay."""
    return pack_whole_documents(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", hide_personal_data),
    ("packing", pack_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder; every result is stored before the next stage."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
