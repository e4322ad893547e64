"""Groups of documents whose sets of word shingles overlap: a size-aware join.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Small and large sets are joined in different ways:

* small sets list all their subsets of the size that a link needs. A shared subset
  is proof of a link, and for small sets there are few of them;
* large sets are found by scanning inverted lists. A link needs a shared shingle
  among the rarest ones of both sets, so only those are listed. Candidates from the
  lists are compared in full.

The boundary between small and large is where the estimated cost of both, from the
number of sets of each size, is least. It decides the cost only: every link of
either kind is found.

Only the groups are asked for, so documents already in one group need not be
compared again. Each list first links its documents with one of them; only pairs
that still lie in different groups are compared after that. Large groups of near
copies thus cost about one comparison for each document, not one for each pair.

How rare a shingle is comes from counts over all documents in a table of fixed
size. Any order of shingles gives the same links.

Before texts are fetched for a comparison, bit maps of both sets rule out most pairs:
a bit that only one map has stands for at least one shingle that only one set has.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import components, table
from encore.llm.textarrays import BASE, chain, mix, slices, word_hashes
from encore.session import Stages

WORDS = 5
PERCENT = 80
CELL_BITS = 20
CELLS_IN_BLOCK = 4096
ROWS_AT_ONCE = 2000
LARGEST_SMALL = 14
# What comparing candidates costs for each listed shingle, beside listing it.
COMPARING = 10
LISTED_IN_PART = 400_000
# A shingle is common, and its list dealt over several tasks, at so many times the usual count.
COMMON = 8
# A set's bit map has about a bit for each shingle, within these bounds.
LEAST_MAP_BITS, MOST_MAP_BITS = 1 << 11, 1 << 16


def shingle_sets(texts: pa.Array, words: int = WORDS) -> Iterator[np.ndarray]:
    """The distinct hashed shingles of each text, sorted. A text with fewer words
    than a shingle has its whole sequence as one; one without words has none."""
    for part in slices(texts):
        hashes, first = word_hashes(part, lower=True)
        grams = chain(hashes, words)
        for a, b in zip(first.tolist(), first[1:].tolist()):
            if b - a >= words:
                yield np.unique(grams[a:b - words + 1])
            elif b > a:
                whole = np.full(1, b - a, np.uint64)
                for word in hashes[a:b]:
                    whole = mix(whole * np.uint64(BASE) + word)
                yield whole
            else:
                yield hashes[:0]


def needed(n: int, m: int, percent: int) -> int:
    """The least overlap with which sets of sizes ``n`` and ``m`` link."""
    return -(-percent * (n + m) // (100 + percent))


def partners(n: int, percent: int) -> range:
    """Sizes of the sets that one of size ``n`` can link with."""
    return range(-(-percent * n // 100), 100 * n // percent + 1)


def boundary(sizes: dict[int, int], percent: int) -> int:
    """The largest size to count as small, by cost."""
    def cost(limit: int) -> int:
        subsets = sum(k * sum(comb(n, needed(n, m, percent)) for m in partners(n, percent) if m <= limit)
                      for n, k in sizes.items() if n <= limit)
        listed = sum(k * (n - -(-percent * n // 100) + 1) for n, k in sizes.items()
                     if partners(n, percent)[-1] > limit)
        return subsets + COMPARING * listed
    return min(range(LARGEST_SMALL + 1), key=cost)


@lru_cache(maxsize=None)
def _left_out(n: int, k: int) -> np.ndarray:
    return np.array(list(combinations(range(n), k)), dtype=np.int64).reshape(comb(n, k), k)


def subset_keys(mixed: np.ndarray, limit: int, percent: int) -> np.ndarray:
    """Keys of all subsets of a small set that prove a link with a small partner,
    for each size that the partner may have."""
    n, out, total = len(mixed), [], mixed.sum(keepdims=True)
    for m in partners(n, percent):
        if m <= limit:
            rest = total - mixed[_left_out(n, n - needed(n, m, percent))].sum(axis=1)
            out.append(mix(rest + np.uint64(min(n, m) * 1000 + max(n, m))))
    return np.concatenate(out) if out else mixed[:0]


def bit_map(shingles: np.ndarray) -> bytes:
    """The bits that a set's shingles fall on. The number of bits is a power of two."""
    size = min(max(1 << len(shingles).bit_length(), LEAST_MAP_BITS), MOST_MAP_BITS)
    bits = np.zeros(size, bool)
    bits[(shingles & np.uint64(size - 1)).astype(np.int64)] = True
    return np.packbits(bits).tobytes()


def differing_bits(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """How many bits only one map of each pair has. The larger map is folded to the
    size of the smaller one first."""
    sizes = np.array([[len(a), len(b)] for a, b in zip(left, right)], np.int64).reshape(-1, 2)
    out = np.zeros(len(sizes), np.int64)
    for pair in np.unique(sizes, axis=0):
        rows = np.flatnonzero((sizes == pair).all(axis=1))
        a, b = (np.bitwise_or.reduce(np.frombuffer(b"".join(maps[i] for i in rows), np.uint64)
                                     .reshape(len(rows), -1, pair.min() // 8), axis=1) for maps in (left, right))
        out[rows] = np.bitwise_count(a ^ b).sum(axis=1)
    return out


def few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of some rows, so that what is made of one stays small."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


COUNTS = "doc_id long, size int, bits binary, block int, cells binary"


def count_shingles(docs: DataFrame, stages: Stages, words: int) -> DataFrame:
    """One pass over all texts: the set size and bit map of each document, and how
    often each cell of the table of shingles occurs (rows with a block number and the
    counts of its cells)."""
    names = [c.split()[0] for c in COUNTS.split(", ")]

    def run(batches):
        cells = np.zeros(1 << CELL_BITS, np.int64)
        for batch in few_rows(batches):
            sizes, maps = [], []
            for shingles in shingle_sets(batch.column(1), words):
                sizes.append(len(shingles))
                maps.append(bit_map(shingles))
                np.add.at(cells, (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64), 1)
            none = pa.nulls(len(sizes), pa.int32()), pa.nulls(len(sizes), pa.binary())
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int32()), pa.array(maps, pa.binary()), *none], names=names)
        blocks = cells.astype(np.uint32).reshape(-1, CELLS_IN_BLOCK)
        yield pa.record_batch([pa.nulls(len(blocks), kind) for kind in (pa.int64(), pa.int32(), pa.binary())]
                              + [pa.array(np.arange(len(blocks), dtype=np.int32)),
                                 pa.array([x.tobytes() for x in blocks], pa.binary())], names=names)
    return stages.materialize(docs.mapInArrow(run, COUNTS), "shingle-counts")


def cell_totals(counts: DataFrame) -> np.ndarray:
    """How often each cell occurs in all documents. Blocks are added up in tasks, one
    row at a time; the table that reaches the driver has a fixed size."""
    def add(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
                total = totals.setdefault(block, np.zeros(CELLS_IN_BLOCK, np.int64))
                total += np.frombuffer(cells.as_buffer(), np.uint32)
        yield pa.record_batch([pa.array(list(totals), pa.int32()), pa.array([x.tobytes() for x in totals.values()], pa.binary())],
                              names=["block", "cells"])
    out = np.zeros(1 << CELL_BITS, np.int64)
    for block, cells in (counts.where("block is not null").select("block", "cells").repartition("block")
                         .mapInArrow(add, "block int, cells binary").collect()):
        out[block * CELLS_IN_BLOCK:(block + 1) * CELLS_IN_BLOCK] = np.frombuffer(cells, np.int64)
    return out


LISTED = "part int, proof boolean, keys binary, ids binary, sizes binary, places binary"


def listed_shingles(docs: DataFrame, commonness: np.ndarray, limit: int, parts: int,
                    words: int, percent: int) -> DataFrame:
    """Subsets and rarest shingles of every document, packed by the part of the key
    range they fall in: tasks exchange a few large rows in place of many small ones."""
    def run(batches):
        seen: set[int] = set()
        for number, batch in enumerate(few_rows(batches)):
            proofs, lists = ([], []), ([], [], [], [])
            for doc_id, shingles in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), words)):
                n = len(shingles)
                if not n or doc_id is None:
                    continue
                mixed = mix(shingles + np.uint64(BASE))
                whole = mix(mixed.sum(keepdims=True) + np.uint64(n))
                keys = whole
                if int(whole[0]) not in seen:
                    seen.add(int(whole[0]))
                    if n <= limit:
                        keys = np.unique(np.concatenate((whole, subset_keys(mixed, limit, percent))))
                    if partners(n, percent)[-1] > limit:
                        level = commonness[(shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)].astype(np.uint64)
                        rare = np.sort((level << np.uint64(56)) | (shingles >> np.uint64(8)))[:n - -(-percent * n // 100) + 1]
                        lists[0].append(rare)
                        lists[1].append(doc_id)
                        lists[2].append(n)
                        lists[3].append(len(rare))
                proofs[0].append(keys)
                proofs[1].append(np.full(len(keys), doc_id))
            for proof, (keys, ids, *more) in ((True, proofs), (False, lists)):
                if not keys:
                    continue
                keys = np.concatenate(keys)
                if proof:
                    ids, sizes, places = np.concatenate(ids), np.zeros(len(keys), np.int32), np.zeros(len(keys), np.int32)
                    part = (keys >> np.uint64(40)) % np.uint64(parts)
                else:
                    lengths = more[1]
                    ids, sizes = np.repeat(ids, lengths), np.repeat(np.array(more[0], np.int32), lengths)
                    places = (np.arange(len(keys)) - np.repeat(np.cumsum(lengths) - lengths, lengths)).astype(np.int32)
                    dealt = np.where(keys >> np.uint64(56) >= COMMON, np.uint64(number), np.uint64(0))
                    part = ((keys >> np.uint64(16)) + dealt) % np.uint64(parts)
                order = np.argsort(part, kind="stable")
                edges = np.searchsorted(part[order], np.arange(parts + 1))
                full = np.flatnonzero(np.diff(edges))
                columns = [[x[order[edges[p]:edges[p + 1]]].tobytes() for p in full] for x in (keys, ids, sizes, places)]
                yield pa.record_batch([pa.array(full, pa.int32()), pa.array([proof] * len(full)),
                                       *[pa.array(c, pa.binary()) for c in columns]],
                                      names=["part", "proof", "keys", "ids", "sizes", "places"])
    return docs.mapInArrow(run, LISTED)


SHARED = "key long, proof boolean, id long, size int, place int, first long, meets boolean"


def shared_only(listed: DataFrame, percent: int) -> DataFrame:
    """Unpack the lists, leaving out keys that one document alone has.

    A list that lies whole in one task gets its ``first`` document, that with the fewest
    rarer shingles, and whether each other one ``meets`` it: can link with it. Of a list of
    two, and of equal sets, only that pair is left, without a key. Lists of common shingles
    lie in several tasks, so all their rows stay and have no ``first`` yet."""
    def unpack(rows: list[dict], proof: bool) -> pa.RecordBatch | None:
        rows = [r for r in rows if r["proof"] == proof]
        if not rows:
            return None
        keys, ids, sizes, places = (np.concatenate([np.frombuffer(r[c], kind) for r in rows]) for c, kind in
                                    (("keys", np.uint64), ("ids", np.int64), ("sizes", np.int32), ("places", np.int32)))
        order = np.lexsort((ids, places, keys))
        keys, ids, sizes, places = keys[order], ids[order], sizes[order].astype(np.int64), places[order]
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        members = np.diff(np.append(starts, len(keys)))
        start, members = np.repeat(starts, members), np.repeat(members, members)
        common = np.full(len(keys), not proof) & (keys >> np.uint64(56) >= COMMON)
        first, least = ids[start], percent * (sizes + sizes[start])
        meets = ((sizes - places) * (100 + percent) >= least) & ((sizes[start] - places[start]) * (100 + percent) >= least) | proof
        as_list = common | (members > 2) & (not proof)
        kept = np.flatnonzero(as_list | (ids != first))
        return pa.record_batch([pa.array(keys[kept].view(np.int64), mask=~as_list[kept]), pa.array([proof] * len(kept), pa.bool_()),
                                pa.array(ids[kept]), pa.array(sizes[kept].astype(np.int32)), pa.array(places[kept]),
                                pa.array(first[kept], mask=common[kept]), pa.array(meets[kept], mask=common[kept])],
                               names=[c.split()[0] for c in SHARED.split(", ")])

    def run(batches):
        held: list[dict] = []
        for row in (r for batch in batches for r in batch.to_pylist()):
            if held and held[0]["part"] != row["part"]:
                yield from filter(None, (unpack(held, True), unpack(held, False)))
                held = []
            held.append(row)
        yield from filter(None, (unpack(held, True), unpack(held, False)))
    return listed.repartition("part").sortWithinPartitions("part").mapInArrow(run, SHARED)


def possible_pairs(pairs: DataFrame, maps: DataFrame, percent: int) -> DataFrame:
    """``pairs`` (a, b) without those whose bit maps prove that they do not link."""
    @F.arrow_udf("boolean")
    def possible(map_a: pa.Array, map_b: pa.Array, size_a: pa.Array, size_b: pa.Array) -> pa.Array:
        both = size_a.to_numpy(zero_copy_only=False).astype(np.int64) + size_b.to_numpy(zero_copy_only=False)
        apart = both - 2 * -(-percent * both // (100 + percent))
        return pa.array(differing_bits(map_a.to_pylist(), map_b.to_pylist()) <= apart)
    for side in "ab":
        pairs = pairs.join(maps.select(F.col("doc_id").alias(side), F.col("bits").alias(f"bits_{side}"),
                                       F.col("size").alias(f"size_{side}")), side)
    return pairs.where(possible("bits_a", "bits_b", "size_a", "size_b")).select("a", "b")


def texts_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is among ``ids`` (id). A filter of fixed size
    drops most of the others before any text is shuffled; the join is exact."""
    bits = 22
    place = F.shiftrightunsigned(F.xxhash64("id"), 64 - bits)
    words = ids.groupBy(F.shiftright(place, 5).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(xxhash64(id), {64 - bits}) & 31 as int))")).alias("set")).toPandas()
    known = np.zeros(1 << (bits - 5), np.int64)
    known[words["word"]] = words["set"]

    @F.arrow_udf("boolean")
    def maybe(where: pa.Array) -> pa.Array:
        where = where.to_numpy(zero_copy_only=False).astype(np.int64)
        return pa.array((known[where >> 5] >> (where & 31)) & 1 == 1)
    hashed = docs.withColumnRenamed("doc_id", "id").where("id is not null")
    return hashed.where(maybe(place)).join(ids, "id", "left_semi")


def linked_pairs(pairs: DataFrame, docs: DataFrame, stages: Stages, maps: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of the candidate ``pairs`` (a, b) whose whole shingle sets link."""
    @F.arrow_udf("boolean")
    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(shingle_sets(left, words), shingle_sets(right, words)):
            both = len(a) + len(b)
            shared = both - len(np.unique(np.concatenate((a, b))))
            out.append(bool(both) and 100 * shared >= percent * (both - shared))
        return pa.array(out, pa.bool_())
    pairs = stages.materialize(possible_pairs(pairs, maps, percent), "possible")
    texts = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), docs)
    for side in "ab":
        pairs = pairs.join(texts.select(F.col("id").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.where(linked("text_a", "text_b")).select("a", "b").distinct()


def near_copies(docs: DataFrame, stages: Stages, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """For every document (doc_id, text): n_shingles, the size of its set, and
    component_id, the smallest doc_id that links lead to, itself included.

    Null and empty texts have no shingles and link with nothing. Rows with one doc_id
    count as one document that has the links of all of them. A row with a null id has
    no component."""
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    counts = count_shingles(docs, stages, words)
    by_cell = cell_totals(counts)
    usual = max(np.median(by_cell), 1.0)
    # Counts near the usual one are chance; above it, steps of a factor of the square root of two.
    commonness = np.clip(np.floor(2 * np.log2(np.maximum(by_cell / (1.25 * usual + 5), 1e-9))) + 1, 0, 60).astype(np.uint8)
    sizes = {r["size"]: r["k"] for r in counts.where("size between 1 and 60").groupBy("size")
             .agg(F.count(F.lit(1)).alias("k")).collect()}
    limit = boundary(sizes, percent)
    parts = max(1, ceil(by_cell.sum() * (100 - percent) / 100 / LISTED_IN_PART))
    shared = stages.materialize(shared_only(listed_shingles(docs, commonness, limit, parts, words, percent), percent), "shared")

    # One document of each list, that with the fewest rarer shingles, meets all others.
    stars = stages.materialize(shared.where("id <> first").groupBy("first", "id")
                               .agg(F.max("meets").alias("meets"), F.max("proof").alias("proof")), "stars")
    common = shared.where("first is null").drop("first", "meets")
    first = common.groupBy("key").agg(F.min(F.struct("place", "id", "size")).alias("f"), F.max("id").alias("most"),
                                      F.min("id").alias("least")).where("most > least")
    enough = ("({0} - {1}) * {p100} >= {p} * ({0} + {2}) and ({2} - {3}) * {p100} >= {p} * ({0} + {2})"
              .format("size", "place", "f.size", "f.place", p=percent, p100=100 + percent))
    met = stages.materialize(
        common.join(first, "key").where("id <> f.id").where(enough).select("id", F.col("f.id").alias("first"), "proof")
        .union(stars.where("meets").select("id", "first", "proof"))
        .select(F.least("id", "first").alias("a"), F.greatest("id", "first").alias("b"), "proof")
        .groupBy("a", "b").agg(F.max("proof").alias("proof")), "met")
    maps = counts.where("size is not null").select("doc_id", "size", "bits")
    links = stages.materialize(
        met.where("proof").select("a", "b").union(
            linked_pairs(met.where("not proof").select("a", "b"), docs, stages, maps, words, percent)), "linked")
    groups = stages.materialize(components(links, stages), "groups")

    # What is left: pairs within a list that are in different groups so far. Few pairs with
    # a first document are, so they are found before the lists that hold them.
    def placed(rows: DataFrame, column: str = "id", out: str = "component") -> DataFrame:
        of = groups.select(F.col("id").alias(column), F.col("component").alias(out))
        return rows.join(of, column, "left").withColumn(out, F.coalesce(out, column))
    apart = stages.materialize(placed(placed(stars.select("first", "id")), "first", "other").where("component <> other")
                               .select("first", "id", "other"), "apart")
    mixed = (placed(common).groupBy("key").agg(F.min(F.struct("place", "id", "component")).alias("f"), F.min("component").alias("c1"),
                                               F.max("component").alias("c2")).where("c1 < c2").select("key", F.col("f.component").alias("other")))
    lists = shared.where("key is not null").select("key", "id", "size", "place", "first")
    mixed = stages.materialize(lists.join(apart, ["first", "id"]).select("key", "other").distinct().union(mixed), "mixed")
    several = stages.materialize(placed(lists.drop("first").join(mixed.withColumnRenamed("other", "first"), "key")), "several")
    others = several.where("component <> first").select("key", *[F.col(c).alias(f"_{c}") for c in ("id", "size", "place", "component")])
    enough = ("(size - place) * {p100} >= {p} * (size + _size) and (_size - _place) * {p100} >= {p} * (size + _size)"
              .format(p=percent, p100=100 + percent))
    open_pairs = (several.join(others, "key").where("component <> _component and (component = first or id < _id)").where(enough)
                  .select(F.least("id", "_id").alias("a"), F.greatest("id", "_id").alias("b")).distinct()
                  .join(met.select("a", "b"), ["a", "b"], "left_anti"))
    more = stages.materialize(linked_pairs(open_pairs, docs, stages, maps, words, percent), "linked")
    if not more.isEmpty():
        groups = components(links.union(more), stages)
    sized = counts.where("size is not null").select("doc_id", F.col("size").cast("long").alias("n_shingles"))
    return (sized.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies among all documents of ``folder``."""
    return near_copies(table(spark, folder, "documents"), Stages(spark))
