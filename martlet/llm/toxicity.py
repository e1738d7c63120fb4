"""Toxicity scores from subword embeddings.

A word is the mean of the vectors of its character n-grams, a document the
mean of its words times the root of their number (so that chance adds the same
spread at every length), and a linear softmax gives the probability.  Vectors
and softmax are trained together, so a misspelt or inflected insult that was
never seen still shares most of its n-grams with known ones.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from martlet.llm.storage import table

ROWS_PER_CLASS = 1000  # labelled documents that the model is fitted on, for each label
_BUCKETS = 1 << 18
_DIMENSIONS = 3
_LEAST_DOCUMENTS, _LEAST_SHARE = 4, 0.01  # an n-gram in fewer sample documents says little
_EPOCHS = 20
_MARKS = ".,;:!?\"'()[]{}*_-"
_CACHE_WORDS = 800_000


def subwords(word: str) -> list[int]:
    """Hash buckets of the n-grams (3 to 5 characters) of a word and its borders."""
    framed = f"<{word}>"
    grams = {framed[i:i + n] for n in (3, 4, 5) for i in range(max(1, len(framed) - n + 1))}
    return [zlib.crc32(gram.encode("utf-8", "surrogatepass")) % _BUCKETS for gram in grams]


class ToxicityModel:
    """Scores of texts; as the model is linear, one number per n-gram suffices."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias
        self._cache: dict[str, float] = {}

    def __getstate__(self):
        return self.weights, self.bias

    def __setstate__(self, state):
        self.__init__(*state)

    def _word(self, word: str) -> float:
        known = self._cache.get(word)
        if known is None:
            plain = word.strip(_MARKS)
            known = float(self.weights[subwords(plain)].mean()) if plain else 0.0
            if len(self._cache) < _CACHE_WORDS:
                self._cache[word] = known
        return known

    def score(self, text: str | None) -> float:
        """Probability that the whole text is toxic."""
        words = (text or "").lower().split()
        logit = self.bias + (sum(map(self._word, words)) / len(words) ** 0.5 if words else 0.0)
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def fit(texts: list[str | None], toxic: list[int]) -> ToxicityModel:
    """Train on labelled texts by gradient steps over all of them.

    With only one label present, or no text, every score is the share of
    toxic rows (0 without any row).
    """
    label = np.array(toxic, float)
    if not len(label) or label.min() == label.max():
        share = float(label.mean()) if len(label) else 0.0
        return ToxicityModel(np.zeros(_BUCKETS), 60 * share - 30)

    rows, columns, values = [], [], []
    known: dict[str, np.ndarray] = {}
    for row, text in enumerate(texts):
        words = [word.strip(_MARKS) for word in (text or "").lower().split()]
        share = np.zeros(_BUCKETS, np.float32)
        for word in words:
            if word:
                if word not in known:
                    known[word] = np.array(subwords(word))
                share[known[word]] += 1 / (len(known[word]) * len(words) ** 0.5)
        used = np.flatnonzero(share)
        rows.append(np.full(len(used), row))
        columns.append(used)
        values.append(share[used])
    rows, columns, values = map(np.concatenate, (rows, columns, values))
    common = np.bincount(columns, minlength=_BUCKETS) >= max(_LEAST_DOCUMENTS, _LEAST_SHARE * len(label))
    kept = common[columns]
    rows, columns, values = rows[kept], columns[kept], values[kept]
    grams, columns = np.unique(columns, return_inverse=True)
    # N-grams of everyday words would drown the rest: bring all to one size.
    size = np.sqrt(np.bincount(columns, values.astype(float) ** 2, len(grams)) / len(label))
    values = values / size[columns]
    centre = np.bincount(columns, values, len(grams)) / len(label)

    def means_of(table: np.ndarray) -> np.ndarray:
        """Each document's mean of its rows of ``table``, less the overall mean."""
        return np.stack([np.bincount(rows, values * column[columns], len(label))
                         for column in table.T], axis=1) - centre @ table

    def slopes_of(back: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(columns, values * column[rows], len(grams))
                         for column in back.T], axis=1) - np.outer(centre, back.sum(axis=0))

    random = np.random.default_rng(0)
    answer = np.stack([1 - label, label], axis=1)
    weight = np.where(label > 0, 0.5 / label.mean(), 0.5 / (1 - label.mean()))[:, None] / len(label)
    steepest = random.normal(size=(len(grams), 1))
    for _ in range(8):  # the strongest direction of the data bounds the step
        steepest = slopes_of(weight * means_of(steepest / np.linalg.norm(steepest)))
    rate = 1 / np.linalg.norm(steepest)

    vectors = np.zeros((len(grams), _DIMENSIONS))
    layer = random.normal(0, 1.0, (_DIMENSIONS, 2))
    bias = np.zeros(2)
    pace = [np.zeros_like(x) for x in (vectors, layer, bias)]
    for _ in range(_EPOCHS):
        means = means_of(vectors)
        logits = means @ layer + bias
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        error = (chance - answer) * weight
        slopes = (slopes_of(error @ layer.T), means.T @ error, error.sum(axis=0))
        for value, speed, slope, step in zip((vectors, layer, bias), pace, slopes, (rate, 0.1, 0.5)):
            speed *= 0.8
            speed -= step * slope
            value += speed
    toward = layer[:, 1] - layer[:, 0]
    weights = np.zeros(_BUCKETS)
    weights[grams] = vectors @ toward / size
    return ToxicityModel(weights, float(bias[1] - bias[0] - centre @ vectors @ toward))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept out of training: a fifth of them, by id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def train(docs: DataFrame, labels: DataFrame, rows_per_class: int = ROWS_PER_CLASS) -> ToxicityModel:
    """Fit on at most ``rows_per_class`` labelled documents of either label.

    The sample takes the smallest hashes of doc_id among the documents that are
    not held out.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~held_out()).select("doc_id", "toxic")
    picked = [known.where(F.col("toxic") == label).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class) for label in (0, 1)]
    # The picked ids are at most twice rows_per_class.
    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id").collect()
    sample.sort(key=lambda row: (row.doc_id, row.toxic))
    return fit([row.text for row in sample], [row.toxic for row in sample])


def scored(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with the score of each whole text in a new column ``toxicity``.

    Null and empty texts get the score of no evidence; a column of that name is
    replaced, all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(text) for text in texts], dtype=float)

    return docs.withColumn("toxicity", score(F.col("text")))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score is below 0.5, with their own columns only."""
    row = docs.select(F.struct("*").alias("row"), "text")
    return scored(row, train(docs, labels)).where("toxicity < 0.5").select("row.*")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, by a model trained on the labelled ones."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return scored(docs, train(docs, table(spark, sf_dir, "labels"))).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
