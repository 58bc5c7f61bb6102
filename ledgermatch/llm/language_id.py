"""Language identification with error-correcting output codes.

Every language has a codeword; one binary n-gram classifier predicts each bit.  A
text goes to the language whose codeword loses least against the predicted bits, so
that single wrong bits don't matter.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.ngrams import fit_logistic, folded, hashed_ngrams
from ledgermatch.llm.training import class_sample, collect_features

NGRAM = 3
BITS = 13
SCALE = 10.0
UNKNOWN = "und"
NEARLY = 0.5  # of the best language's likelihood


def codewords(n: int) -> np.ndarray:
    """A codeword of +1 and -1 per language, far from all others.

    Up to five languages get every split of the languages into two groups; more get
    the best of 200 random codes.
    """
    if n <= 5:
        splits = np.arange(1, 1 << max(n - 1, 0))
        return np.where(splits >> np.arange(n)[:, None] & 1, 1, -1)
    rng, length = np.random.default_rng(n), max(15, int(np.ceil(10 * np.log2(n))))
    codes = (rng.choice([-1, 1], (n, length)) for _ in range(200))
    return max(codes, key=lambda c: -np.max(c @ c.T - 2 * length * np.eye(n)))


def features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of a text and the square roots of their shares."""
    counts = np.bincount(hashed_ngrams(folded(text), NGRAM, BITS), minlength=1 << BITS)
    found = np.flatnonzero(counts)
    return found, SCALE * np.sqrt(counts[found] / max(counts.sum(), 1))


@dataclass
class LanguageModel:
    """Languages, their codewords, each bit's n-gram weights and how far to trust the bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, confidence from 0 to 1, and whether another language is nearly as close."""
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        found, values = features(text)
        bits = values @ self.weights[found] + self.weights[-1]
        loss = np.logaddexp(0, -self.codes * bits) @ self.trust
        share = np.exp(loss.min() - loss)
        best, second = int(np.argmin(loss)), float(np.sort(share)[-2]) if len(share) > 1 else 0.0
        return self.languages[best], float(1 / share.sum()), second > NEARLY


def fit(grams: list[tuple[np.ndarray, np.ndarray]], labels: list[str]) -> LanguageModel:
    """One logistic regression per codeword bit on the texts' features, trusted by its accuracy on them."""
    languages = sorted(set(labels))
    codes = codewords(len(languages))
    rows = np.repeat(np.arange(len(grams)), [len(g) for g, _ in grams])
    columns = np.concatenate([g for g, _ in grams] or [np.empty(0, np.int64)])
    values = np.concatenate([v for _, v in grams] or [np.empty(0)])
    own = codes[np.searchsorted(languages, labels)] if labels else codes
    weights, trust = np.zeros(((1 << BITS) + 1, codes.shape[1])), np.ones(codes.shape[1])
    for bit in range(codes.shape[1]):
        w = fit_logistic(rows, columns, values, (own[:, bit] + 1) / 2, 1 << BITS, penalty=1e-4, steps=60)
        score = np.bincount(rows, values * w[columns], len(grams)) + w[-1]
        weights[:, bit], trust[bit] = w, max(2 * np.mean(score * own[:, bit] > 0) - 1, 0.01)
    return LanguageModel(languages, codes, weights, trust)


def train_languages(documents: DataFrame, per_language: int = 500) -> LanguageModel:
    """Fit on about ``per_language`` texts of each language in ``lang``; rows without one are ignored."""
    chosen, _ = class_sample(documents, "lang", per_language)
    return fit(*collect_features(documents.where(chosen), "lang", features))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predicted language of every text: ``doc_id``, ``lang_pred``, ``score``, ``ambiguous``.

    Null texts and texts without a letter are ``und`` with score 0.  Long texts are read
    whole; of equally close languages the first by name is taken.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        rows = [shared.value.predict(t.as_py()) for t in texts]
        kinds = {"lang_pred": pa.string(), "score": pa.float64(), "ambiguous": pa.bool_()}
        return pa.StructArray.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())], list(kinds))

    found = F.arrow_udf(predict, "lang_pred string, score double, ambiguous boolean")
    return documents.select("doc_id", found("text").alias("found")).select("doc_id", "found.*")
