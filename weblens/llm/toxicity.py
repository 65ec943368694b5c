"""Toxicity: significant toxic passages found by maximum-scoring segment search.

Words get log-odds weights from labelled documents, shrunk by a Dirichlet
prior that follows the overall word frequencies.  All other words weigh a
little below zero, so a linear scan finds every passage that stands out (all
maximal scoring segments).  The best score that clean text of the same length
would reach by chance follows an extreme-value law; the distance to it and the
sum of all significant passages give the document's probability.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.llm.expressions import table

WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class ToxicityModel:
    """Word weights, the weight of all other words, the extreme-value scale and the final curve."""

    weights: dict[str, float]
    other: float
    scale: float
    curve: tuple[float, ...] = (0.0, 0.0, 0.0)

    def passages(self, text: str | None) -> tuple[list[tuple[int, int, float]], int]:
        """Maximal scoring segments as first word, word after the last, and score; and the word count."""
        words = WORD.findall((text or "").lower())
        weights = [(i, self.weights[w]) for i, w in enumerate(words) if w in self.weights]
        return maximal_segments(weights, self.other), len(words)

    def evidence(self, text: str | None) -> tuple[list[tuple[int, int, float]], list[float]]:
        """Significant passages, and the features of the final curve."""
        segments, length = self.passages(text)
        chance = math.log(length + 1.0)
        best = max((self.scale * s for _, _, s in segments), default=0.0)
        significant = [x for x in segments if self.scale * x[2] > 0.5 * chance]
        return significant, [1.0, best - chance if segments else -chance, min(50.0, self.scale * sum(x[2] for x in significant))]

    def probability(self, features: list[float]) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, float(np.dot(self.curve, features))))))


def maximal_segments(weights: list[tuple[int, float]], other: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a sequence, in one pass over its weighted positions.

    ``weights`` lists position and weight in order; positions between them weigh
    ``other`` (below zero).  A segment is kept with the cumulative score before it
    and at its end; a new one swallows those it can extend.
    """
    found: list[tuple[int, int, float, float]] = []
    total, at = 0.0, 0
    for position, weight in weights:
        before = total + other * (position - at)
        total, at = before + weight, position + 1
        if weight <= 0:
            continue
        start, end, low, high = position, position + 1, before, total
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= low:
                k -= 1
            if k < 0 or found[k][3] >= high:
                break
            start, low = found[k][0], found[k][2]
            del found[k:]
        found.append((start, end, low, high))
    return [(start, end, high - low) for start, end, low, high in found]


def in_training(doc_id: Column) -> Column:
    """Four fifths of all documents, by a checksum of their id; the rest is held out."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 != 0


def word_weights(counts: pd.DataFrame, prior: float, least_certainty: float) -> dict[str, float]:
    """Log-odds of toxic against clean text, for words that certainly differ.

    ``counts`` has toxic and clean documents by word.  The prior gives every word
    half a document, and spreads ``prior`` more like all text.
    """
    toxic, clean = counts["toxic"].to_numpy(float), counts["clean"].to_numpy(float)
    total = toxic + clean
    pseudo = 0.5 + prior * total / max(total.sum(), 1.0)
    a, b = toxic + pseudo, clean + pseudo
    odds = np.log(a / a.sum()) - np.log(b / b.sum())
    certain = np.abs(odds) / np.sqrt(1 / a + 1 / b) >= least_certainty
    return dict(zip(counts["word"][certain], odds[certain].clip(-8, 8).tolist(), strict=True))


def chance_scale(scores: np.ndarray, shares: np.ndarray) -> float:
    """The positive root of E[exp(scale * score)] = 1 over clean text."""
    low, high = 1e-3, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if np.sum(shares * np.exp(np.minimum(middle * scores, 700))) < 1 else (low, middle)
    return min(high, 5.0)


def fit_curve(features: np.ndarray, labels: np.ndarray, ridge: float = 0.01) -> tuple[float, ...]:
    """Logistic regression by Newton steps, with a small ridge that bounds separable data."""
    weights = np.zeros(features.shape[1])
    penalty = ridge * np.eye(len(weights))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        gradient = features.T @ (p - labels) + penalty @ weights
        step = np.linalg.solve(features.T @ (features * (p * (1 - p))[:, None]) + penalty, gradient)
        weights -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return tuple(weights.tolist())


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_documents: int = 20_000, prior: float = 500.0, least_certainty: float = 3.5, other: float = -0.05
) -> ToxicityModel:
    """Learn from labelled documents that ``in_training`` selects.

    ``documents`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; NULLs
    are left out, and one toxic label of several decides).  At most
    ``max_documents`` labelled documents are used, picked by a hash of their id;
    this bounds all that reaches the driver.  Equal texts count once.  Without both kinds of labels every
    document gets the share of toxic labels (0 without any).
    """
    training = labels.where(in_training(F.col("doc_id")) & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    sample = training.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    picked = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "toxic")
    picked = picked.withColumn("hash", F.xxhash64("text")).dropDuplicates(["hash"]).select("text", "toxic")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            both = (Counter(), Counter())
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                both[int(toxic == 1)].update(set(WORD.findall((text or "").lower())))
            words = list(both[0].keys() | both[1].keys())
            yield pd.DataFrame({"word": words, "toxic": [both[1][w] for w in words], "clean": [both[0][w] for w in words]})

    counted = picked.mapInPandas(count, "word string, toxic long, clean long").groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counts = counted.where(F.col("toxic") + F.col("clean") >= 5).toPandas()
    weights = word_weights(counts, prior, least_certainty) if len(counts) else {}
    clean = counts["clean"].to_numpy(float) if len(counts) else np.zeros(0)
    scores = np.array([weights.get(w, 0.0) + other for w in counts["word"]]) if len(counts) else np.zeros(0)
    model = ToxicityModel(weights, other, chance_scale(scores, clean / max(clean.sum(), 1.0)))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [model.evidence(t)[1] for t in batch["text"]]
            yield pd.DataFrame(rows, columns=["one", "best", "total"]).assign(toxic=batch["toxic"].to_numpy(float))

    seen = picked.mapInPandas(features, "one double, best double, total double, toxic double").toPandas()
    if seen["toxic"].nunique() < 2:
        share = float(seen["toxic"].mean()) if len(seen) else 0.0
        return ToxicityModel({}, other, 1.0, (30.0 if share > 0.5 else -30.0, 0.0, 0.0))
    curve = fit_curve(seen[["one", "best", "total"]].to_numpy(), (seen["toxic"] == 1).to_numpy(float))
    return ToxicityModel(weights, other, model.scale, curve)


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", output: str = "toxicity") -> DataFrame:
    """Documents with a struct column ``output``: ``score`` (0 to 1) and significant ``passages``.

    A passage is first word, word after the last, and score.  NULL and empty texts
    score as text without passages.  A column named ``output`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("struct<score: double, passages: array<struct<first: int, last: int, score: double>>>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        found = [shared.value.evidence(t) for t in texts]
        return pd.DataFrame(
            {
                "score": [shared.value.probability(f) for _, f in found],
                "passages": [[{"first": a, "last": b, "score": s} for a, b, s in p] for p, _ in found],
            }
        )

    return documents.withColumn(output, scored(F.col(text)))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(documents, table(spark, data_dir, "labels"))
    scored = score_toxicity(documents, model)
    score = F.col("toxicity.score")
    return scored.select(
        "doc_id", (~in_training(F.col("doc_id"))).alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"),
        F.size("toxicity.passages").alias("n_passages"),
    )
