"""Text quality as a probability, by logistic regression on hashed word n-grams.

Features are single tokens and pairs of neighbouring tokens, hashed into a table
of fixed size; a feature's value is its share of the document's features. The
weights are fitted with follow-the-regularised-leader updates, which give every
feature a learning rate of its own and leave useless ones at exactly zero. A
score is the sparse dot product of shares and weights.

A token is a run of letters and digits or a run of other signs, so "word!!" is
two tokens. A token that repeats one of the two before it gives one common pair
feature, whatever the token.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import fit_in_one_task, fold, sample_per_label, table, with_texts
from encore.llm.textarrays import BASE, SPACES, TextSlice, mix, slices, word_hashes

BITS = 18
PER_LABEL = 4000
SHARE_SCALE = 30.0


@lru_cache(maxsize=1)
def _token_classes() -> np.ndarray:
    classes = np.full(256, 2, dtype=np.uint8)
    for low, high in ((48, 58), (65, 91), (97, 123), (128, 256)):
        classes[low:high] = 1
    classes[39] = 1
    classes[list(SPACES)] = 0
    return classes


def features(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashed single-token and token-pair features of every token, and where
    each text's tokens begin."""
    tokens, first = word_hashes(part, classes=_token_classes())
    place = np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first))
    before, earlier = (np.where(place >= k, np.roll(tokens, k), np.uint64(0)) for k in (1, 2))
    pairs = mix(before * np.uint64(BASE) + tokens)
    pairs[(before == tokens) | (earlier == tokens)] = 1
    shift = np.uint64(64 - BITS)
    return (tokens >> shift).astype(np.int32), (mix(pairs) >> shift).astype(np.int32), first


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability of label 1 for each text. A text without tokens gets
        the probability that the bias alone gives."""
        out = np.empty(len(texts))
        for part in slices(texts):
            single, pair, first = features(part)
            sums = np.concatenate(([0.0], np.cumsum(self.weights[single] + self.weights[pair], dtype=np.float64)))
            margin = (sums[first[1:]] - sums[first[:-1]]) * SHARE_SCALE / np.maximum(2 * np.diff(first), 1)
            out[part.first:part.first + len(part)] = 1 / (1 + np.exp(-np.clip(margin + self.bias, -35, 35)))
        return out


def fit(texts: list[pa.Array], labels: np.ndarray, passes: int = 4, alpha: float = 0.3,
        beta: float = 1.0, l1: float = 0.02, l2: float = 0.1) -> QualityModel:
    """Follow-the-regularised-leader logistic regression, one document at a time."""
    rows = []
    for column in texts:
        for part in slices(column):
            single, pair, first = features(part)
            for i in range(len(part)):
                both = np.concatenate((single[first[i]:first[i + 1]], pair[first[i]:first[i + 1]]))
                where, count = np.unique(both, return_counts=True)
                rows.append((np.append(where, 1 << BITS),
                             np.append(count * (SHARE_SCALE / max(len(both), 1)), 1.0)))
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    l1_by = np.full(len(z), l1)
    l1_by[-1] = 0

    def current(at):
        return np.where(np.abs(z[at]) <= l1_by[at], 0.0,
                        -(z[at] - np.sign(z[at]) * l1_by[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, x = rows[i]
            w = current(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - labels[i]) * x
            sigma = (np.sqrt(n[at] + gradient**2) - np.sqrt(n[at])) / alpha
            z[at] += gradient - sigma * w
            n[at] += gradient**2
    weights = current(np.arange(len(z)))
    return QualityModel(weights[:-1].astype(np.float32), float(weights[-1]))


def train(docs: DataFrame, labelled: DataFrame, per_label: int = PER_LABEL) -> QualityModel:
    """Fit on at most ``per_label`` documents of each label.

    ``docs`` has doc_id and text, ``labelled`` doc_id and label (0 or 1). Rows with
    a null or other label are left out. Without any usable row every score is 0.5."""
    usable = labelled.where(F.col("label").isin(0, 1)).select("doc_id", "label")
    rows = with_texts(sample_per_label(usable, "doc_id", "label", per_label),
                      docs.select("doc_id", "text"), "doc_id").select("text", F.col("label").cast("int"))

    def run(batches):
        texts, labels = [], [np.empty(0)]
        for batch in batches:
            texts.append(batch.column(0))
            labels.append(batch.column(1).to_numpy(zero_copy_only=False))
        return fit(texts, np.concatenate(labels))
    return fit_in_one_task(rows, run)


def with_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the quality of each whole text in column ``score`` (replacing
    a column of that name). Null and empty texts get the score of a text without
    tokens."""
    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))
    return docs.withColumn(score, scored(F.col(text)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document of ``folder``. Learns from ``labels.quality``
    of the documents outside the held-out third, so that the held-out rows show
    how well it does."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 3) == 1
    labelled = table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = with_quality(docs, train(docs, labelled))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
