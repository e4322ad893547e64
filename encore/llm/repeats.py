"""Long byte strings that occur more than once in a corpus, found with suffix arrays.

A byte is repeated if some string of ``min_bytes`` bytes that covers it also starts
anywhere else, in the same document or another one.

Equal strings have to meet in one task. Every string of ``min_bytes`` bytes has an anchor:
of its substrings of ``ANCHOR`` bytes the one with the least hash. Neighbouring strings mostly
share theirs and travel together as one piece. Equal pieces are counted and only one of
them goes on; its strings are repeated as they are. Where different pieces have the same
anchor, a suffix array tells which of their strings are equal.

The suffix array is built over phrases, which end where the last bytes have a certain
hash, and are numbered in the order of their bytes. Suffixes are grouped by their Lyndon
prefix, the longest Lyndon word at their start. Groups are taken in descending order; each
extends the prefixes of the previous smaller suffixes of its members. The groups then give
the order of all suffixes in one walk. Nothing is renamed and solved again. Between two
phrase ends, strings with the same bytes up to the next phrase end are as alike as what follows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from encore.llm.common import table
from encore.llm.textarrays import mix, prefix_sums, slices
from encore.session import Stages

MIN_BYTES = 400
ANCHOR = 64
PLACE_BITS = 28
TRIGGER, PHRASE_MASK = 8, np.uint64(63)
BYTES_AT_ONCE = 1 << 20
# Anchors with more different pieces are cut into single strings, which need no comparing.
MOST_PIECES = 2000
SPANS = ArrayType(StructType().add("start", IntegerType()).add("end", IntegerType()))


def suffix_array(symbols: list[int]) -> list[int]:
    """The starts of all suffixes in ascending order. The last symbol must be smaller than
    all others and occur once."""
    n = len(symbols)
    # Groups by first symbol, as a list from the highest down. below[g] is the next lower group.
    kinds = sorted(set(symbols))
    number = {symbol: g for g, symbol in enumerate(kinds)}
    group = [number[symbol] for symbol in symbols]
    below = list(range(-1, len(kinds) - 1))
    above = [*range(1, len(kinds)), -1]
    members: list[list[int]] = [[] for _ in kinds]
    for i, g in enumerate(group):
        members[g].append(i)
    smaller, done, order = [-1] * n, [False] * n, []

    g = len(kinds) - 1
    while g >= 0:
        here = [i for i in members[g] if group[i] == g]
        members[g] = []
        order.append((g, len(here)))
        for i in here:
            done[i] = True
        if len(here) == 1:
            j = here[0] - 1
            while j >= 0 and done[j]:
                j = smaller[j]
            smaller[here[0]] = j
            times = {j: 1} if j >= 0 else {}
        else:
            here.sort()
            for i in here:
                j = i - 1
                while j >= 0 and done[j]:
                    j = smaller[j]
                smaller[i] = j
            times = Counter([smaller[i] for i in here])
            times.pop(-1, None)
        # Suffixes that this prefix extends more often are higher; so they are put above theirs first.
        made: dict[tuple[int, int], int] = {}
        for j in sorted(times, key=times.__getitem__, reverse=True) if len(times) > 1 else times:
            old = group[j]
            new = made.get((old, times[j]))
            if new is None:
                new = made[old, times[j]] = len(members)
                members.append([])
                over = above[old]
                below.append(old)
                above.append(over)
                above[old] = new
                if over >= 0:
                    below[over] = new
            members[new].append(j)
            group[j] = new
        g = below[g]

    free, at = [0] * len(members), 0
    for g, size in reversed(order):
        free[g] = at
        at += size
    out, placed = [n - 1] * n, [False] * n
    placed[n - 1] = True
    free[group[n - 1]] += 1
    for r in range(n):
        j = out[r] - 1
        while j >= 0 and not placed[j]:
            placed[j] = True
            out[free[group[j]]] = j
            free[group[j]] += 1
            j = smaller[j]
    return out


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    step, n = 1, len(values) - width + 1
    while step * 2 <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[:n], values[width - step:width - step + n])


def pieces_of(column: pa.Array, min_bytes: int, anchor: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The pieces of some texts, as arrays: the text's row, start and length in bytes, and
    hashes of the anchor and of the whole piece. Texts may have up to 2**28 bytes."""
    for part in slices(column, BYTES_AT_ONCE // 2):
        n = len(part.data) - min_bytes + 1
        if n <= 0:
            continue
        sums, down = prefix_sums(part.data)
        grams = mix((sums[anchor:] - sums[:-anchor]) * down[:len(sums) - anchor])
        place = np.arange(len(grams), dtype=np.uint64)
        least = sliding_least((grams >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | place, min_bytes - anchor + 1)
        sizes = np.diff(part.offsets)
        row = np.repeat(np.arange(len(part)), sizes)[:n]
        whole = np.arange(n) + min_bytes <= part.offsets[1:][row]
        change = np.flatnonzero((least[1:] != least[:-1]) | (row[1:] != row[:-1]) | (whole[1:] != whole[:-1])) + 1
        start, end = np.concatenate(([0], change)), np.concatenate((change, [n])) - 1 + min_bytes
        start, end = start[whole[start]], end[whole[start]]
        at = (least[start] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        content = mix((sums[end] - sums[start]) * down[start] + (end - start).astype(np.uint64))
        yield row[start] + part.first, start - part.offsets[row[start]], end - start, grams[at], content


PIECES = "anchor long, content long, key long, size int, start int, length int"
NAMES = [c.split()[0] for c in PIECES.split(", ")]


def cut(texts: DataFrame, min_bytes: int, anchor: int) -> DataFrame:
    """The pieces of ``texts`` (key, size, start, text), ``start`` being where the text begins
    in the one that key and size name."""
    def run(batches):
        for batch in batches:
            key, size, first = (batch.column(c).to_numpy() for c in range(3))
            for row, start, length, grams, content in pieces_of(batch.column(3), min_bytes, anchor):
                yield pa.record_batch([*map(pa.array, (grams.view(np.int64), content.view(np.int64), key[row], size[row],
                                                       (first[row] + start).astype(np.int32), length.astype(np.int32)))], names=NAMES)
    return texts.select("key", "size", "start", "text").mapInArrow(run, PIECES)


def repeated_starts(data: bytes, sizes: np.ndarray, min_bytes: int) -> np.ndarray:
    """Marks the bytes of some pieces, one after another in ``data``, at which a string of
    ``min_bytes`` bytes starts that starts elsewhere in them too."""
    raw, ends = np.frombuffer(data, np.uint8), np.cumsum(sizes)
    end_of = np.repeat(ends, sizes)
    sums, down = prefix_sums(raw)

    def spans(start, end):
        return mix((sums[end] - sums[start]) * down[start])
    # Phrases end behind certain bytes; the first phrase end of a piece has all of them in it.
    place = np.arange(TRIGGER, len(raw))
    place = place[(spans(place - TRIGGER, place) & PHRASE_MASK) == 0]
    cuts = place[(place - TRIGGER >= (end_of - np.repeat(sizes, sizes))[place])]
    limit = end_of[cuts]
    following = np.minimum(np.concatenate((cuts[1:], [len(raw)]))[:len(cuts)], limit)
    first, name = np.unique(spans(cuts - TRIGGER, following) + (following - cuts).astype(np.uint64), return_index=True, return_inverse=True)[1:]
    phrases = [data[i:j] for i, j in zip((cuts[first] - TRIGGER).tolist(), following[first].tolist())]
    order = np.empty(len(phrases), np.int64)
    order[sorted(range(len(phrases)), key=phrases.__getitem__)] = np.arange(2, len(phrases) + 2)
    # One symbol for each phrase, a 1 at the end of each piece and a 0 at the end of all.
    piece_ends = np.flatnonzero(np.concatenate((limit[1:] != limit[:-1], np.ones(min(len(cuts), 1), bool))))
    symbols = np.insert(order[name], piece_ends + 1, 1)
    suffix = np.full(len(symbols), -1)
    suffix[symbols > 1] = np.arange(len(cuts))
    sorted_cuts = suffix[np.array(suffix_array([*symbols.tolist(), 0]))[1:]]
    sorted_cuts = sorted_cuts[sorted_cuts >= 0]
    rank = np.empty(len(cuts) + 1, np.int64)
    rank[sorted_cuts] = np.arange(len(cuts))
    rank[-1] = -1
    # How many bytes neighbours in this order share, up to the ends of their pieces, by bisection.
    at = cuts[sorted_cuts]
    a, b = at[:-1], at[1:]
    low, high = np.zeros(len(a), np.int64), np.minimum(np.minimum(end_of[a - 1] - a, end_of[b - 1] - b), min_bytes)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = spans(a, a + middle) == spans(b, b + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    shared = Least(low)

    start = np.flatnonzero(np.arange(len(raw)) + min_bytes <= end_of)
    next_cut = np.searchsorted(cuts, start + TRIGGER)
    stop = np.minimum(np.append(cuts, len(raw) + min_bytes)[next_cut], start + min_bytes)
    next_cut[stop == start + min_bytes] = len(cuts)
    head = spans(start, stop) + (stop - start).astype(np.uint64)
    by = np.lexsort((rank[next_cut], head))
    left, right = by[:-1], by[1:]
    alike = np.flatnonzero(head[left] == head[right])
    left, right = left[alike], right[alike]
    enough = shared(rank[next_cut[left]], rank[next_cut[right]], min_bytes) >= min_bytes - (stop - start)[left]
    out = np.zeros(len(raw), bool)
    out[start[left[enough]]] = out[start[right[enough]]] = True
    return out


class Least:
    """The least of any stretch of values, in constant time."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            last, step = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def __call__(self, start: np.ndarray, end: np.ndarray, if_none: int) -> np.ndarray:
        out, level = np.full(len(start), if_none), np.frexp(end - start)[1] - 1
        for k in np.unique(level[end > start]):
            at = level == k
            out[at] = np.minimum(self.levels[k][start[at]], self.levels[k][end[at] - (1 << k)])
        return out


STARTS = "content long, first int, last int"


def compared(pieces: DataFrame, min_bytes: int) -> DataFrame:
    """For pieces (anchor, content, bytes) that are all different: the stretches of starts,
    from ``first`` to ``last``, of strings that other pieces with the same anchor hold too."""
    def solve(held: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        sizes = np.array([len(x[2]) for x in held])
        marked = repeated_starts(b"".join(x[2] for x in held), sizes, min_bytes)
        # A string never starts at a piece's last byte, so no stretch crosses pieces.
        edges = np.flatnonzero(np.diff(np.concatenate(([0], marked.view(np.int8), [0])))).reshape(-1, 2)
        begins = np.cumsum(sizes) - sizes
        piece = np.searchsorted(begins, edges[:, 0], side="right") - 1
        content = np.array([x[1] for x in held], np.int64)[piece]
        where = (edges - [0, 1] - begins[piece][:, None]).astype(np.int32)
        return pa.record_batch([*map(pa.array, (content, *where.T.copy()))], names=[c.split()[0] for c in STARTS.split(", ")])

    def run(batches):
        held, size = [], 0
        for row in (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns))):
            if size > BYTES_AT_ONCE and row[0] != held[-1][0]:
                yield solve(held)
                held, size = [], 0
            held.append(row)
            size += len(row[2])
        if held:
            yield solve(held)
    return pieces.repartition("anchor").sortWithinPartitions("anchor").select("anchor", "content", "bytes").mapInArrow(run, STARTS)


def likely(keys: DataFrame) -> Column:
    """A condition on the column ``key``, a hash: true for all values of ``keys`` and for few
    others. It keeps texts that a join would drop from being sent to it. The bit map behind it
    has up to two megabytes, however many keys there are."""
    bits = min(max(keys.count() * 16, 1 << 12).bit_length(), 24)
    place = F.shiftrightunsigned("key", 64 - bits)
    words = keys.groupBy(F.shiftright(place, 5).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - bits}) & 31 as int))")).alias("set")).toPandas()
    known = np.zeros(1 << (bits - 5), np.int64)
    known[words["word"]] = words["set"]

    @F.arrow_udf("boolean")
    def maybe(where: pa.Array) -> pa.Array:
        where = where.to_numpy(zero_copy_only=False).astype(np.int64)
        return pa.array((known[where >> 5] >> (where & 31)) & 1 == 1)
    return maybe(place)


def single_strings(pieces: DataFrame, min_bytes: int, stages: Stages) -> DataFrame:
    """The same as ``compared``, for any number of pieces with one anchor: every string of
    theirs is a row of its own, and those that occur more than once are counted."""
    strings = stages.materialize(cut(pieces.select(F.col("content").alias("key"), F.lit(0).alias("size"), F.lit(0).alias("start"),
                                                   F.col("bytes").alias("text")), min_bytes, min_bytes), "strings")
    again = strings.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    return strings.join(again, "anchor").select(F.col("key").alias("content"), F.col("start").alias("first"), F.col("start").alias("last"))


@F.arrow_udf(SPANS)
def united(spans: pa.Array) -> pa.Array:
    """Each row's stretches, sorted by start, without overlaps."""
    sizes = spans.value_lengths().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(spans)), sizes)
    start, end = ((x.to_numpy(zero_copy_only=False).astype(np.int64) + (row << 32)) for x in spans.flatten().flatten())
    reach = np.maximum.accumulate(end)
    new = np.flatnonzero(np.concatenate((np.ones(min(len(start), 1), bool), start[1:] > reach[:-1])))
    last = np.append(new[1:], len(start))[:len(new)] - 1
    counts = np.bincount(row[new], minlength=len(spans))
    values = [pa.array((x - (row[new] << 32)).astype(np.int32)) for x in (start[new], reach[last])]
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()),
                                    pa.StructArray.from_arrays(values, names=["start", "end"]))


def repeated_spans(texts: DataFrame, stages: Stages, min_bytes: int = MIN_BYTES) -> DataFrame:
    """For texts (key, size, text), key being a hash of the text and size its length in bytes:
    ``spans``, the stretches of repeated bytes, in order. Texts without any have no row; equal
    texts have one."""
    pieces = stages.materialize(cut(texts.withColumn("start", F.lit(0)), min_bytes, min(ANCHOR, min_bytes)), "pieces")
    # Written first: Spark splits a frequent anchor only in a join that no grouping feeds directly.
    several = stages.materialize(pieces.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"), "anchors")
    shared = stages.materialize(pieces.join(several, "anchor"), "shared-pieces")
    kinds = stages.materialize(shared.groupBy("anchor", "content").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "size", "start", "length")).alias("at")), "piece-kinds")
    different = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    unclear = kinds.join(different, "anchor").select("anchor", "content", "kinds", "at.*")

    # The bytes of one copy of each piece, from one copy of each text that has any.
    sources = texts.where(likely(unclear.select("key").distinct())).dropDuplicates(["key", "size"])
    read = stages.materialize(unclear.join(sources, ["key", "size"]).select(
        "anchor", "content", "kinds", F.expr("substring(cast(text as binary), start + 1, length)").alias("bytes")), "piece-bytes")
    found = (kinds.where("n > 1").select("content", F.lit(0).alias("first"), (F.col("at.length") - min_bytes).alias("last"))
             .union(compared(read.where(F.col("kinds") <= MOST_PIECES), min_bytes)))
    many = read.where(F.col("kinds") > MOST_PIECES)
    if not many.isEmpty():
        found = found.union(single_strings(many, min_bytes, stages))
    return (shared.join(found, "content")
            .select("key", "size", (F.col("start") + F.col("first")).alias("start"), (F.col("start") + F.col("last") + min_bytes).alias("end"))
            .distinct().groupBy("key", "size").agg(united(F.sort_array(F.collect_list(F.struct("start", "end")))).alias("spans")))


def with_repeats(docs: DataFrame, stages: Stages, text: str = "text", repeats: str = "repeats", min_bytes: int = MIN_BYTES) -> DataFrame:
    """``docs`` with ``repeats`` (replacing a column of that name): the stretches of the
    text's UTF-8 bytes, from ``start`` up to before ``end``, that strings of ``min_bytes``
    bytes cover which also start anywhere else in ``docs``. Rows with equal texts count as
    different documents, whatever their ids. Null, empty and shorter texts have none."""
    content = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.struct(*[c for c in docs.columns if c != repeats]).alias("row"), F.xxhash64(content).alias("key"),
                       F.octet_length(content).alias("size"))
    spans = stages.materialize(repeated_spans(rows.select("key", "size", F.col(f"row.`{text}`").alias("text")), stages, min_bytes), "spans")
    # Only texts that may have repeats are sent to the join.
    maybe = likely(spans.select("key").distinct())
    none = F.array().cast(SPANS)
    found = rows.where(maybe).join(spans, ["key", "size"], "left").select("row", F.coalesce("spans", none).alias("spans"))
    return found.union(rows.where(~maybe).select("row", none)).select("row.*", F.col("spans").alias(repeats))


@F.arrow_udf(BinaryType())
def outside(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The bytes of each text outside its spans; none for a null text."""
    out = []
    for text, cuts in zip(texts, spans):
        edges = [0, *(x for c in cuts.as_py() for x in (c["start"], c["end"])), None] if text.is_valid else []
        data = text.as_buffer() if edges else b""
        out.append(b"".join([data[i:j] for i, j in zip(edges[::2], edges[1::2])]))
    return pa.array(out, pa.binary())


def without_spans(text: str, spans: str) -> Column:
    """The bytes of a text outside its spans. Only texts that have any are sent to Python."""
    some = F.size(spans) > 0
    return F.when(some, outside(F.when(some, F.col(text)), F.col(spans))).otherwise(F.coalesce(F.col(text), F.lit("")).cast("binary"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document of ``folder`` without repeated bytes, as a digest."""
    docs = with_repeats(table(spark, folder, "documents").select("doc_id", "text"), Stages(spark))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), removed.alias("n_removed"),
                       F.size("repeats").cast("long").alias("n_spans"), F.sha2(without_spans("text", "repeats"), 256).alias("kept_sha256"))
