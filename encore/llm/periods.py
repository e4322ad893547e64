"""Stretches of text that repeat with a fixed period, such as a line pasted again and
again or a generator stuck in a loop.

A run is a stretch of words with smallest period q (words q apart are equal) that no
neighbouring word extends. Every run holds, for one of two opposite orders of the
words, a Lyndon root: the longest Lyndon word that starts at its place, as long as the
period. There are two such words for each place, so two candidates for each place are
all there is to look at. How far words q apart stay equal in front of a candidate and
behind it are two longest common extensions. They come from suffix trees of the
document and of its reversal: the extension of two places is the string depth of the
lowest common ancestor of their leaves, found in constant time from a tour of the tree.

A run of length L and period q has every window of L - q words twice. Words that lie in
no window of that kind, of the least size a run can have, are in no run. They are left
out of the trees, where a number that occurs once stands for each such gap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.textarrays import BASE, TextSlice, mix, slices, span_hashes, token_bounds, word_classes

MIN_LENGTH, MIN_EXPONENT = 24, 3


class SuffixTree:
    """Ukkonen's suffix tree of a sequence of numbers that ends with one of its own.

    Node v's edge from its parent reads ``sequence[start[v]:end[v]]``; leaves end where
    the sequence does."""

    def __init__(self, sequence: list[int]):
        self.sequence, n = sequence, len(sequence)
        self.start, self.end, self.next = [0], [0], [{}]
        start, end, following, link = self.start, self.end, self.next, [0]
        node, edge, length, open_suffixes = 0, 0, 0, 0
        for i, symbol in enumerate(sequence):
            open_suffixes += 1
            waiting = 0
            while open_suffixes:
                if not length:
                    edge = i
                child = following[node].get(sequence[edge])
                if child is None:
                    following[node][sequence[edge]] = len(start)
                    start.append(i)
                    end.append(n)
                    following.append(None)
                    link.append(0)
                    if waiting:
                        link[waiting] = node
                    waiting = node
                else:
                    size = min(end[child], i + 1) - start[child]
                    if length >= size:
                        node, edge, length = child, edge + size, length - size
                        continue
                    if sequence[start[child] + length] == symbol:
                        length += 1
                        if waiting:
                            link[waiting] = node
                        break
                    middle, leaf = len(start), len(start) + 1
                    start += (start[child], i)
                    end += (start[child] + length, n)
                    following += ({symbol: leaf, sequence[start[child] + length]: child}, None)
                    link += (0, 0)
                    following[node][sequence[edge]] = middle
                    start[child] += length
                    if waiting:
                        link[waiting] = middle
                    waiting = middle
                open_suffixes -= 1
                if not node and length:
                    length -= 1
                    edge = i - open_suffixes + 1
                elif node:
                    node = link[node]

    def tour(self) -> tuple[np.ndarray, np.ndarray]:
        """Walk around the tree, smaller words first. Gives the suffixes in the order
        of their leaves, and for each two leaves in a row the string depth of the
        highest node between them, which is their lowest common ancestor."""
        order, between, n = [], [], len(self.sequence)
        start, end, following = self.start, self.end, self.next
        todo, low = [(0, 0)], 0
        while todo:
            node, depth = todo.pop()
            if node < 0:
                low = min(low, depth)
                continue
            depth += end[node] - start[node]
            below = following[node]
            if below is None:
                order.append(n - depth)
                between.append(low)
                low = n
                continue
            for symbol in sorted(below, reverse=True):
                todo += ((-1, depth), (below[symbol], depth))
        return np.array(order), np.array(between[1:] + [0])


class Extensions:
    """How far the suffixes from any two places of a sequence agree."""

    def __init__(self, sequence: list[int]):
        order, between = SuffixTree(sequence).tour()
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        # Row k holds the least depth of 2**k neighbours from each leaf on.
        self.least = [between.astype(np.int32)]
        while 2 << (len(self.least) - 1) <= len(between):
            last, step = self.least[-1], 1 << (len(self.least) - 1)
            self.least.append(np.minimum(last[:-step], last[step:]))

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For places ``a`` and ``b``, each two of them different."""
        low, high = np.minimum(self.rank[a], self.rank[b]), np.maximum(self.rank[a], self.rank[b])
        out, level = np.empty(len(low), np.int64), np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        return out


def next_smaller(values: list[int]) -> np.ndarray:
    """For each place, the next one with a smaller value (or the length)."""
    out, waiting = np.full(len(values), len(values)), []
    for i, value in enumerate(values):
        while waiting and values[waiting[-1]] > value:
            out[waiting.pop()] = i
        waiting.append(i)
    return out


def runs_of(words: np.ndarray, min_length: int, min_exponent: int) -> np.ndarray:
    """All runs of a sequence of numbers >= 0 that are long enough: rows of start,
    length and period, in that order."""
    n = len(words)
    if n < min_length:
        return np.zeros((0, 3), np.int64)
    ahead = Extensions([*words.tolist(), -1])
    back = Extensions([*words[::-1].tolist(), -1])
    rank = ahead.rank
    place = np.arange(n)
    ends = [next_smaller(x.tolist())[:n] for x in (rank, -rank)]
    start, end = np.concatenate((place, place)), np.concatenate(ends)
    start, end = start[end < n], end[end < n]
    period = end - start
    right = ahead(start, end)
    left = np.zeros(len(start), np.int64)
    inner = start > 0
    left[inner] = back(n - start[inner], n - end[inner])
    found = np.stack((start - left, left + period + right, period), axis=1)
    return np.unique(found[(found[:, 1] >= np.maximum(min_length, min_exponent * period))], axis=0)


def repeated_windows(hashes: np.ndarray, first: np.ndarray, size: int) -> np.ndarray:
    """Marks the words of each stretch (``first`` has their starts and the end) that lie in a
    window of ``size`` words (a power of two) which occurs again in the same stretch."""
    marked = np.zeros(len(hashes) + 1, np.int64)
    windows, length = hashes, 1
    while length < size and len(windows) > length:
        windows = mix(windows[:-length] * np.uint64(BASE) + windows[length:])
        length *= 2
    at = np.flatnonzero(np.repeat(first[1:], np.diff(first))[:len(windows)] - np.arange(len(windows)) >= size)
    owner = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))[at]
    key = mix(windows[at] + owner * np.uint64(BASE))
    order = np.argsort(key)
    same = np.flatnonzero(key[order][1:] == key[order][:-1])
    again = at[order[np.union1d(same, same + 1)]]
    np.add.at(marked, again, 1)
    np.add.at(marked, again + size, -1)
    return np.cumsum(marked)[:-1] > 0


def text_runs(part: TextSlice, min_length: int, min_exponent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each text its runs, and where each of its words starts and ends."""
    starts, ends, first = token_bounds(part, word_classes())
    hashes = span_hashes(part.data, starts, ends)
    # A run of length L and period q repeats every window of L - q words; that is the least it can be.
    least = max(min_length - min_length // min_exponent, 1)
    held, edges = np.arange(len(hashes)), first
    for _ in range(2):  # in the text, then in the stretches that this left
        held = held[repeated_windows(hashes[held], edges, 1 << (least.bit_length() - 1))]
        edges = np.unique(np.concatenate((np.searchsorted(held, first), np.flatnonzero(np.diff(held) > 1) + 1)))
    where_held, none = np.searchsorted(held, first).tolist(), np.zeros((0, 3), np.int64)
    for k, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        at, runs = held[where_held[k]:where_held[k + 1]] - a, none
        if len(at) >= min_length:
            gap = np.concatenate(([0], np.cumsum(np.diff(at) > 1)))
            words = np.unique(hashes[a:b][at], return_inverse=True)[1]
            # One more number for each gap between the marked stretches.
            place, line = np.arange(len(at)) + gap, np.zeros(len(at) + gap[-1], np.int64)
            line[:] = len(at) + np.arange(len(line))
            line[place] = words
            runs = runs_of(line, min_length, min_exponent)
            where = np.zeros(len(line), np.int64)
            where[place] = at
            runs[:, 0] = where[runs[:, 0]]
        yield runs, starts[a:b], ends[a:b]


RUNS = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


def with_runs(docs: DataFrame, text: str = "text", runs: str = "repeats", min_length: int = MIN_LENGTH,
              min_exponent: int = MIN_EXPONENT) -> DataFrame:
    """``docs`` with a struct column ``repeats`` (replacing one of that name): the text's
    ``runs`` of at least ``min_length`` words and ``min_exponent`` periods, by start and
    then period, and ``collapsed``, the words of the text joined by one space without
    those that some run holds after its first period.

    Words are what space, tab, line feed, vertical tab, form feed and carriage return
    part, and are numbered from 0. Null and empty texts have no runs and collapse to
    an empty text."""
    @F.arrow_udf(RUNS)
    def found(texts: pa.Array) -> pa.Array:
        all_runs, counts, collapsed = [np.zeros((0, 3), np.int64)], [0], []
        for part in slices(texts):
            data = part.data.tobytes()
            for rows, starts, ends in text_runs(part, min_length, min_exponent):
                kept = np.zeros(len(starts) + 1, np.int64)
                np.add.at(kept, rows[:, 0] + rows[:, 2], 1)
                np.add.at(kept, rows[:, 0] + rows[:, 1], -1)
                at = np.flatnonzero(np.cumsum(kept)[:-1] == 0)
                collapsed.append(b" ".join([data[i:j] for i, j in zip(starts[at].tolist(), ends[at].tolist())]).decode())
                all_runs.append(rows)
                counts.append(len(rows))
        columns = np.concatenate(all_runs).T.copy()
        listed = pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.StructArray.from_arrays(
            [*map(pa.array, columns)], names=["start", "length", "period"]))
        return pa.StructArray.from_arrays([listed, pa.array(collapsed, pa.string())], names=["runs", "collapsed"])
    return docs.withColumn(runs, found(F.col(text)))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document (doc_id, text): the number of runs, the run with the most
    repetitions for its period (the earliest, then the shortest period, among equals;
    nulls without a run), and digests of all runs and of the collapsed text."""
    runs = with_runs(docs.select("doc_id", "text")).select("doc_id", "repeats.*")
    # Of two runs, that with the greater length / period comes first; as products, which are exact.
    ahead = F.array_sort("runs", lambda a, b: F.when(a["length"] * b["period"] > b["length"] * a["period"], -1)
                         .when(a["length"] * b["period"] < b["length"] * a["period"], 1)
                         .when(a["start"] != b["start"], F.signum(a["start"] - b["start"]).cast("int"))
                         .otherwise(F.signum(a["period"] - b["period"]).cast("int")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    top = F.get("top", F.lit(0))
    return (runs.withColumn("top", ahead)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), *[top[c].alias(c) for c in ("start", "length", "period")],
                    F.floor(top["length"] * 1000 / top["period"]).alias("exponent_milli"),
                    F.sha2(F.concat_ws("", F.transform(lines, lambda x: F.concat(x, F.lit("\n")))), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
