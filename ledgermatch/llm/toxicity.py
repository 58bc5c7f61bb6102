"""Toxicity from character n-grams scaled by naive Bayes log-count ratios (after Wang and Manning, 2012)."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.ngrams import fit_logistic, folded, hashed_ngrams
from ledgermatch.llm.training import class_sample, collect_features
from ledgermatch.operators.numbering import materialize

NGRAM = 5
BITS = 18
LEAST_COUNT = 5  # an n-gram tells something if its summed values in training texts reach this
LEAST_RATIO = 1.5  # and if its log-count ratio tells the classes apart this well


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of a text and the logarithms of their counts; one occurrence counts 1."""
    found, counts = np.unique(hashed_ngrams(folded(text or ""), NGRAM, BITS), return_counts=True)
    return found, np.log2(1 + counts)


@dataclass
class ToxicityModel:
    """One weight per hashed n-gram, already scaled by its ratio, and an intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        """Chance that a text is toxic."""
        hashes = hashed_ngrams(folded(text or ""), NGRAM, BITS)
        found, counts = np.unique(hashes[self.weights[hashes] != 0], return_counts=True)
        total = float(self.weights[found] @ np.log2(1 + counts)) + self.intercept
        return 1 / (1 + math.exp(-min(max(total, -50), 50)))


def log_count_ratios(sample: DataFrame) -> np.ndarray:
    """How much more often each hashed n-gram stands in toxic texts than in others; 0 where it tells little.

    Counted in the tasks, so Spark's driver gets two numbers for each hash at most.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 1 << BITS))
        for batch in batches:
            for text, label in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                found, values = features(text.as_py())
                seen[label, found] += values
        label, found = np.nonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(label * (1 << BITS) + found), pa.array(seen[label, found])], ["at", "seen"])

    texts = sample.where("octet_length(text) > 0").select("text", "toxic")
    sums = texts.mapInArrow(counted, "at long, seen double").groupBy("at").agg(F.sum("seen").alias("seen")).toArrow()
    seen, drawn = np.zeros(2 << BITS), dict(texts.groupBy("toxic").count().collect())
    seen[sums.column("at").to_numpy()] = sums.column("seen").to_numpy()
    seen = seen.reshape(2, -1)
    clean, bad = np.log((seen + 1) / (np.array([[drawn.get(0, 0)], [drawn.get(1, 0)]]) + 2))
    return np.where((seen.sum(axis=0) >= LEAST_COUNT) & (np.abs(bad - clean) > LEAST_RATIO), bad - clean, 0.0)


def fit(grams: list[tuple[np.ndarray, np.ndarray]], toxic: list[int], ratio: np.ndarray, odds: float) -> ToxicityModel:
    """Learn from labelled texts' features; ``odds`` corrects the sample's share of toxic texts to the corpus's."""
    rows = np.repeat(np.arange(len(grams)), [len(g) for g, _ in grams])
    columns = np.concatenate([g for g, _ in grams] or [np.empty(0, np.int64)])
    values = np.concatenate([v for _, v in grams] or [np.empty(0)]) * ratio[columns]
    fitted = fit_logistic(rows, columns, values, np.array(toxic, float), 1 << BITS, penalty=1e-3, steps=100)
    return ToxicityModel((fitted[:-1] * ratio).astype(np.float32), float(fitted[-1]) + odds)


def train_toxicity(documents: DataFrame, labels: DataFrame, per_class: int = 6000) -> ToxicityModel:
    """Fit on about ``per_class`` labelled texts of each class.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); null labels are ignored and an
    id labelled both ways counts as toxic.  Without both classes, every text scores
    by the classes' share alone.
    """
    known = labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")).where("doc_id IS NOT NULL")
    chosen, counts = class_sample(known, "toxic", per_class)
    # two classes of a bounded number of ids: small enough to send to every task
    sample = materialize(documents.select("doc_id", "text").join(F.broadcast(known.where(chosen)), "doc_id").select("text", "toxic"))
    ratio = log_count_ratios(sample)

    def telling(text: str) -> tuple[np.ndarray, np.ndarray]:
        found, values = features(text)
        return found[ratio[found] != 0], values[ratio[found] != 0]

    grams, toxic = collect_features(sample, "toxic", telling)
    drawn = [toxic.count(k) + 1 for k in (0, 1)]
    odds = math.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1)) - math.log(drawn[1] / drawn[0])
    return fit(grams, toxic, ratio, odds)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Every column of the documents and ``score``, 0 to 1; null texts score like empty ones.

    An existing column ``score`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())

    return documents.withColumn("score", F.arrow_udf(scores, "double")("text"))


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """Documents that score below ``threshold``, with their own columns only."""
    scored = score_toxicity(documents.select(F.struct("*").alias("row"), "text"), model)
    return scored.where(F.col("score") < threshold).select("row.*")
