"""Language identification with error-correcting output codes.

Every language has a codeword of bits, and one binary classifier on hashed
character n-grams predicts each bit. A text gets the language whose codeword
loses least against the predicted margins (loss-weighted decoding), so a few
wrong bits are corrected by the others. The probability of the nearest codeword
against all others is the score; below a threshold the text is flagged as
ambiguous.

Characters are taken as UTF-8 bytes, lower-cased (A-Z and the accented letters of
Latin-1), with everything that is not a letter read as a space.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import fit_in_one_task, fold, sample_per_label, table, with_texts
from encore.llm.textarrays import TextSlice, slices

BITS = 12
PER_LANGUAGE = 120
AMBIGUOUS_BELOW = 0.5
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Bytes as letters: a-z, and all bytes of characters outside ASCII; else 0."""
    out = np.zeros(256, dtype=np.uint32)
    out[97:123] = out[65:91] = np.arange(97, 123)
    out[128:] = np.arange(128, 256)
    return out


def histograms(part: TextSlice) -> np.ndarray:
    """For each text, the square roots of the shares of its hashed n-grams of two,
    three and four bytes; a row of zeros for a text without letters."""
    c = _letters()[part.data]
    if len(c) > 1:
        capital = (c[:-1] == 0xC3) & (c[1:] >= 0x80) & (c[1:] <= 0x9E)
        c[1:][capital] += 0x20
    row = np.repeat(np.arange(len(part)), np.diff(part.offsets))
    counts = np.zeros(len(part) << BITS, dtype=np.float32)
    code = c.copy()
    for n in (2, 3, 4):
        if len(c) < n:
            break
        code = (code[:-1] << np.uint32(8)) | c[n - 1:]
        inside = np.flatnonzero((row[n - 1:] == row[:len(code)]) & (code != 0))
        hashed = ((code[inside] ^ np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
        counts += np.bincount((row[inside] << BITS) + hashed, minlength=len(counts))
    counts = counts.reshape(len(part), 1 << BITS)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def codewords(languages: int) -> np.ndarray:
    """A codeword of -1 and 1 for each language. Up to five languages get every
    way to part them in two; more get random codes, the draw with the largest
    least distance of fifty."""
    if languages <= 5:
        columns = [[1] + [1 if (k >> i) & 1 else -1 for i in range(languages - 1)]
                   for k in range(max(1, (1 << (languages - 1)) - 1))]
        return np.array(columns, dtype=np.float32).T
    random = np.random.default_rng(languages)
    best, apart = None, -1
    for _ in range(50):
        code = random.choice(np.array([-1, 1], dtype=np.float32), (languages, 8 + 4 * languages.bit_length()))
        distances = code.shape[1] - code @ code.T
        np.fill_diagonal(distances, np.inf)
        if distances.min() > apart:
            best, apart = code, distances.min()
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest language and its probability for each text."""
        best, score = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts))
        for part in slices(texts, 1 << 20):
            margins = histograms(part) @ self.weights + self.bias
            loss = np.logaddexp(0, -margins[:, None, :] * self.codes[None]).mean(axis=2)
            chance = np.exp((loss.min(axis=1, keepdims=True) - loss) * 4)
            rows = slice(part.first, part.first + len(part))
            best[rows] = loss.argmin(axis=1)
            score[rows] = 1 / chance.sum(axis=1)
        return best, score


def fit(texts: list[pa.Array], labels: list[str], steps: int = 80) -> LanguageModel:
    """Logistic regressions for all bits at once, by gradient steps with momentum.
    Each text trains twice: whole, and as a short piece of about 60 bytes, so that
    short texts are met too."""
    languages = sorted(set(labels))
    number = {x: i for i, x in enumerate(languages)}
    rows, random = [], np.random.default_rng(11)
    for column in texts:
        for part in slices(column, 1 << 20):
            rows.append(histograms(part).astype(np.float16))
            starts = part.offsets[:-1] + (random.random(len(part)) * np.maximum(np.diff(part.offsets) - 60, 0)).astype(int)
            pieces = [part.data[a:min(a + 60, b)] for a, b in zip(starts, part.offsets[1:])]
            at = np.concatenate(([0], np.cumsum([len(x) for x in pieces])))
            rows.append(histograms(TextSlice(0, np.concatenate(pieces), at)).astype(np.float16))
            part_labels = [number[x] for x in labels[:len(part)]]
            labels = labels[len(part):]
            rows[-2:] = [(rows[-2], part_labels), (rows[-1], part_labels)]
    codes = codewords(len(languages))
    weights, bias = np.zeros((1 << BITS, codes.shape[1]), np.float32), np.zeros(codes.shape[1], np.float32)
    total = sum(len(x) for x, _ in rows)
    speed, bias_speed = np.zeros_like(weights), np.zeros_like(bias)
    for _ in range(steps):
        slope, bias_slope = 1e-5 * weights, np.zeros_like(bias)
        for x, y in rows:
            x, target = x.astype(np.float32), codes[y]
            error = -target / (1 + np.exp(np.clip(target * (x @ weights + bias), -30, 30)))
            slope += x.T @ error / total
            bias_slope += error.sum(axis=0) / total
        speed, bias_speed = 0.9 * speed - 8 * slope, 0.9 * bias_speed - bias_slope
        weights, bias = weights + speed, bias + bias_speed
    return LanguageModel(languages, codes, weights, bias)


def train(docs: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel | None:
    """Fit on at most ``per_language`` documents of each value of ``lang``.
    ``docs`` has doc_id, text and lang; rows with a null language or text are left
    out. None if no row remains."""
    rows = sample_per_label(docs.where("text is not null").select("doc_id", F.col("lang").alias("_lang")),
                            "doc_id", "_lang", per_language)

    def run(batches):
        texts, labels = [], []
        for batch in batches:
            texts.append(batch.column(0))
            labels += batch.column(1).to_pylist()
        return fit(texts, labels) if labels else None
    return fit_in_one_task(with_texts(rows, docs.select("doc_id", "text"), "doc_id").select("text", "_lang"), run)


def with_language(docs: DataFrame, model: LanguageModel | None, text: str = "text",
                  ambiguous_below: float = AMBIGUOUS_BELOW) -> DataFrame:
    """``docs`` with columns lang_pred, lang_score and lang_ambiguous for each whole
    text (replacing columns of those names). A null text, one without a letter, and
    every text where there was nothing to learn from, is ``und`` with score 0, and
    not ambiguous."""
    @F.arrow_udf("struct<lang:string,score:double>")
    def predicted(texts: pa.Array) -> pa.Array:
        if model is None:
            return pa.StructArray.from_arrays(
                [pa.array([UNDETERMINED] * len(texts)), pa.array([0.0] * len(texts))], ["lang", "score"])
        best, score = model.predict(texts)
        return pa.StructArray.from_arrays(
            [pa.array(model.languages).take(pa.array(best)), pa.array(score)], ["lang", "score"])
    known = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    found = docs.withColumn("_found", predicted(F.col(text))).withColumn("_known", known)
    return (found.withColumn("lang_pred", F.when(F.col("_known"), F.col("_found.lang")).otherwise(UNDETERMINED))
            .withColumn("lang_score", F.when(F.col("_known"), F.col("_found.score")).otherwise(0.0))
            .withColumn("lang_ambiguous", F.col("_known") & (F.col("_found.score") < ambiguous_below))
            .drop("_found", "_known"))


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of ``folder``. Learns from the stated
    languages outside the held-out third of the documents."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 3) == 1
    found = with_language(docs, train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred",
                        F.col("lang_score").alias("score"), F.col("lang_ambiguous").alias("ambiguous"))
