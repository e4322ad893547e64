"""Toxicity of whole texts by a small recurrent network, written in numpy.

A gated recurrent network reads the words of a window forwards and backwards, and
attention pools its states into one score. A word enters as two vectors: one for
the word itself (by hash), and the mean of those for its runs of three characters,
so that unseen spellings of a known word still look like it.

Windows overlap and cover the whole text; the text's score is that of its worst
window. Labels are for whole texts, so the network learns from the window of each
text that it finds worst so far.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import fit_in_one_task, fold, sample_per_label, table, with_texts
from encore.llm.textarrays import TextSlice, lower_ascii, mix, slices, span_hashes, token_bounds

WORD_BITS, CHARACTER_BITS = 14, 12
INPUT, STATE = 8, 10
WINDOW, STEP = 40, 32
PER_LABEL = 600
TOGETHER = 4096


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    classes = np.zeros(256, dtype=np.uint8)
    for low, high in ((48, 58), (65, 91), (97, 123), (128, 256)):
        classes[low:high] = 1
    return classes


@dataclass
class Windows:
    """The windows of some texts. ``words`` numbers the distinct words from 1, 0
    being the place behind a short text's end; ``owner`` is the text of a window.
    ``hashed`` and the runs of three (``runs``, from ``first`` on for each word)
    are what the distinct words look like."""
    words: np.ndarray
    owner: np.ndarray
    hashed: np.ndarray
    runs: np.ndarray
    first: np.ndarray


def windows(part: TextSlice) -> Windows:
    data = lower_ascii()[part.data]
    starts, ends, first = token_bounds(TextSlice(0, data, part.offsets), _letters())
    hashes, where, number = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
    # Runs of three bytes of every distinct word, with a mark at both its ends.
    lengths = (ends - starts)[where]
    first_run = np.cumsum(lengths) - lengths
    at = np.arange(lengths.sum()) - np.repeat(first_run - starts[where], lengths)
    padded = np.concatenate(([0], data, [0])).astype(np.uint64)
    before, after = padded[at], padded[at + 2]
    before[first_run] = 1
    after[first_run + lengths - 1] = 1
    runs = mix((before << np.uint64(16)) | (padded[at + 1] << np.uint64(8)) | after) >> np.uint64(64 - CHARACTER_BITS)
    # Windows every STEP words; the last one of a text ends with it.
    n = np.diff(first)
    per_text = np.where(n > 0, np.maximum(-(-(n - WINDOW) // STEP), 0) + 1, 0)
    owner = np.repeat(np.arange(len(part)), per_text)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text)
    begin = first[:-1][owner] + np.minimum(step * STEP, np.maximum(n[owner] - WINDOW, 0))
    places = begin[:, None] + np.arange(WINDOW)
    inside = places < first[1:][owner][:, None]
    words = np.where(inside, number[np.minimum(places, max(len(number) - 1, 0))] + 1 if len(number) else 0, 0)
    return Windows(words, owner, (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64), runs.astype(np.int64), first_run)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class ToxicityModel:
    """The network's weights, scoring and one training step."""

    def __init__(self, seed: int = 5):
        draw = np.random.default_rng(seed)
        shape = lambda *s, scale=0.3: (draw.standard_normal(s) * scale).astype(np.float32)
        self.p = {"word": shape(1 << WORD_BITS, INPUT, scale=0.1), "run": shape(1 << CHARACTER_BITS, INPUT, scale=0.1),
                  "in": shape(2 * INPUT, 6 * STATE), "bias": np.zeros(6 * STATE, np.float32),
                  "forward": shape(STATE, 3 * STATE), "backward": shape(STATE, 3 * STATE),
                  "attend": shape(2 * STATE), "out": shape(2 * STATE), "level": np.full(1, -1.0, np.float32)}
        self.slow = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        self.steps = 0

    def inputs(self, w: Windows) -> tuple[np.ndarray, np.ndarray]:
        """The two vectors of every distinct word, and what they put into the gates
        of both directions; row 0 stands for no word."""
        runs = np.diff(np.append(w.first, len(w.runs)))
        shape = np.add.reduceat(self.p["run"][w.runs], w.first, axis=0) / runs[:, None] if len(w.first) else np.zeros((0, INPUT))
        x = np.vstack([np.zeros((1, 2 * INPUT)), np.hstack([self.p["word"][w.hashed], shape])]).astype(np.float32)
        return x, x @ self.p["in"] + self.p["bias"]

    def read(self, gates: np.ndarray, words: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States of both directions for every place of every window."""
        states = np.zeros((len(words), WINDOW, 2 * STATE), np.float32)
        for side, name in enumerate(("forward", "backward")):
            own, hidden = self.p[name], np.zeros((len(words), STATE), np.float32)
            columns = slice(3 * STATE * side, 3 * STATE * (side + 1))
            table_ = np.ascontiguousarray(gates[:, columns])
            for t in range(WINDOW) if not side else range(WINDOW - 1, -1, -1):
                given, back = table_[words[:, t]], hidden @ own
                both = _sigmoid(given[:, :2 * STATE] + back[:, :2 * STATE])
                update, reset = both[:, :STATE], both[:, STATE:]
                new = np.tanh(given[:, 2 * STATE:] + reset * back[:, 2 * STATE:])
                there = (words[:, t] > 0)[:, None]
                after = np.where(there, new + update * (hidden - new), hidden)
                if keep is not None:
                    keep.append((side, t, hidden, update, reset, new, back[:, 2 * STATE:], there))
                states[:, t, side * STATE:(side + 1) * STATE] = hidden = after
        return states

    def pool(self, states: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Attention over the places of each window, the pooled state and its score."""
        looks = np.where(words > 0, states @ self.p["attend"], -1e9)
        looks = np.exp(looks - looks.max(axis=1, keepdims=True))
        looks /= looks.sum(axis=1, keepdims=True)
        pooled = np.einsum("bt,bth->bh", looks, states)
        return looks, pooled, pooled @ self.p["out"] + self.p["level"]

    def window_scores(self, w: Windows) -> np.ndarray:
        gates = self.inputs(w)[1]
        return np.concatenate([self.pool(self.read(gates, w.words[i:i + TOGETHER]), w.words[i:i + TOGETHER])[2]
                               for i in range(0, len(w.words), TOGETHER)] or [np.zeros(0)])

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of toxicity for each text: that of its worst window. A text
        without words has 0."""
        out = np.zeros(len(texts))
        for part in slices(texts, 1 << 20):
            w = windows(part)
            np.maximum.at(out, part.first + w.owner, _sigmoid(self.window_scores(w)))
        return out

    def learn(self, w: Windows, chosen: np.ndarray, target: np.ndarray, weight: np.ndarray, rate: float) -> None:
        """One step of gradient descent (Adam) on the chosen windows."""
        p, words, kept = self.p, w.words[chosen], []
        x, gates = self.inputs(w)
        states = self.read(gates, words, kept)
        looks, pooled, margin = self.pool(states, words)
        error = ((_sigmoid(margin) - target) * weight / len(target)).astype(np.float32)
        g = {"level": error.sum(keepdims=True), "out": pooled.T @ error}
        to_pooled = error[:, None] * p["out"]
        to_looks = np.einsum("bh,bth->bt", to_pooled, states)
        to_looks = looks * (to_looks - (looks * to_looks).sum(axis=1, keepdims=True))
        g["attend"] = np.einsum("bt,bth->h", to_looks, states)
        to_states = looks[..., None] * to_pooled[:, None] + to_looks[..., None] * p["attend"]
        to_gates = np.zeros_like(gates)
        g["forward"], g["backward"] = np.zeros_like(p["forward"]), np.zeros_like(p["backward"])
        later = None
        for side, t, hidden, update, reset, new, back, there in reversed(kept):
            if t == (0 if side else WINDOW - 1):
                later = np.zeros_like(hidden)
            name = "backward" if side else "forward"
            total = to_states[:, t, side * STATE:(side + 1) * STATE] + later
            here = total * there
            to_new = here * (1 - update) * (1 - new * new)
            to_update = here * (hidden - new) * update * (1 - update)
            to_reset = to_new * back * reset * (1 - reset)
            to_back = np.hstack([to_update, to_reset, to_new * reset])
            g[name] += hidden.T @ to_back
            later = here * update + total * ~there + to_back @ p[name].T
            np.add.at(to_gates[:, 3 * STATE * side:3 * STATE * (side + 1)], words[:, t], np.hstack([to_update, to_reset, to_new]))
        to_gates[0] = 0
        g["in"], g["bias"] = x.T @ to_gates, to_gates.sum(axis=0)
        to_x = (to_gates @ p["in"].T)[1:]
        g["word"], g["run"] = np.zeros_like(p["word"]), np.zeros_like(p["run"])
        np.add.at(g["word"], w.hashed, to_x[:, :INPUT])
        runs = np.diff(np.append(w.first, len(w.runs)))
        np.add.at(g["run"], w.runs, np.repeat(to_x[:, INPUT:] / runs[:, None], runs, axis=0))
        self.steps += 1
        for name, slope in g.items():
            mean, square = self.slow[name]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            p[name] -= (rate * (mean / (1 - 0.9 ** self.steps)) / (np.sqrt(square / (1 - 0.99 ** self.steps)) + 1e-8)).astype(np.float32)


def fit(texts: pa.Array, labels: np.ndarray, steps: int = 250, batch: int = 48, rate: float = 0.01) -> ToxicityModel:
    """Train on whole texts for about ``steps`` steps of ``batch`` texts. Each text is
    represented by the window that the network finds worst; in the first fifth of
    the steps, by a window drawn at random. Both labels weigh the same in total.

    At the end the score's level is moved so that 0.5 parts the training texts best."""
    model, draw = ToxicityModel(), np.random.default_rng(3)
    order = draw.permutation(len(texts))
    texts, labels = texts.take(pa.array(order)), labels[order]
    weight = len(labels) / 2 / np.maximum(np.bincount(labels, minlength=2), 1)
    groups = []
    for i in range(0, len(texts), batch):
        for part in slices(texts.slice(i, batch), 1 << 40):
            w = windows(part)
            if len(w.words):
                groups.append((w, labels[i:i + batch]))
    while groups and model.steps < steps:
        for at in draw.permutation(len(groups)):
            w, target = groups[at]
            done = min(model.steps / steps, 1)
            rank = draw.random(len(w.words)) if done < 0.2 else model.window_scores(w)
            by = np.lexsort((rank, w.owner))
            worst = by[np.append(w.owner[by][1:] != w.owner[by][:-1], True)]
            target = target[w.owner[worst]]
            model.learn(w, worst, target, weight[target], rate * (1 - 0.8 * done))
    model.slow = {}
    scores = np.clip(model.score(texts), 1e-9, 1 - 1e-9)
    margins = np.sort(np.log(scores / (1 - scores)))
    if 0 < labels.sum() < len(labels):
        toxic, clean = (np.sort(np.log(scores / (1 - scores))[labels == k]) for k in (1, 0))
        between = (margins[1:] + margins[:-1]) / 2
        missed = np.searchsorted(toxic, between) / len(toxic)
        flagged = 1 - np.searchsorted(clean, between) / len(clean)
        best = np.flatnonzero(missed + flagged <= (missed + flagged).min() + 1e-9)
        model.p["level"] -= np.float32(between[best].mean())
    return model


def train(docs: DataFrame, labelled: DataFrame, per_label: int = PER_LABEL) -> ToxicityModel | None:
    """Fit on at most ``per_label`` documents of each label. ``docs`` has doc_id and
    text, ``labelled`` doc_id and label (0 or 1; rows with another are left out). None if
    no row remains."""
    usable = labelled.where(F.col("label").isin(0, 1)).select("doc_id", "label")
    rows = with_texts(sample_per_label(usable, "doc_id", "label", per_label),
                      docs.select("doc_id", "text"), "doc_id").select("text", F.col("label").cast("int"))

    def run(batches):
        rows = pa.Table.from_batches(list(batches), schema=pa.schema([("text", pa.string()), ("label", pa.int32())]))
        return rows.num_rows and fit(rows["text"].combine_chunks(), rows["label"].to_numpy())
    return fit_in_one_task(rows, run) or None


def with_toxicity(docs: DataFrame, model: ToxicityModel | None, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the toxicity of each whole text in column ``score`` (replacing a
    column of that name). Null texts and those without words have 0, and so have all
    without a model."""
    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts) if model else np.zeros(len(texts)))
    return docs.withColumn(score, scored(F.col(text)))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document of ``folder``. Learns from ``labels.toxic`` of
    the documents outside the held-out fifth."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = fold("doc_id", 5) == 0
    labelled = table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("toxic").alias("label"))
    scored = with_toxicity(docs, train(docs, labelled))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
