"""Document fingerprints from the terms of a document that tell it apart (I-Match).

Very common terms say little about a document and very rare ones are often
typing errors, so only terms within a band of inverse document frequency count.
The distinct terms left are sorted and hashed, not once but for several random
subsets of the lexicon: an edit changes the hashes of the subsets that hold an
edited term, and the others stay. Subsets come in six sizes, each a quarter of the
one before, so that long and short documents alike have subsets that hold only a
few of their terms.

Document frequencies are counted over all documents for each term by 48 bits of its
hash. Small ranges of documents ask which of their terms are within the band, so no task
holds more of the lexicon than its own documents use. Tasks exchange terms as sorted
blocks, one for each part of the lexicon, and answer with one bit for each term.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import table
from encore.llm.textarrays import BASE, mix, slices, word_hashes

# The band of document frequency: the least number and the largest share of documents.
LEAST_DOCUMENTS, LARGEST_SHARE = 2, 0.05
SEEDS, SIZES = 16, 6
ROWS_PER_RANGE, BYTES_PER_RANGE = 2_500, 8 << 20
# A part of the lexicon has the terms of about so many bytes of text.
BYTES_PER_PART = 32 << 20
TERMS_HELD = 500_000
TERM_BITS = 48


def distinct_terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For slices of the column: its first row, its number of rows, and the sorted
    distinct lower-cased words of each row as (row, word hash) arrays."""
    for part in slices(texts):
        words, first = word_hashes(part, lower=True)
        found = [np.unique(words[a:b]) for a, b in zip(first, first[1:])]
        rows = np.repeat(np.arange(len(part)), [len(x) for x in found])
        yield part.first, len(part), rows, np.concatenate(found)


Found = Iterable[tuple[int, int, np.ndarray, np.ndarray]]


def terms_in(*found: Found) -> np.ndarray:
    """The distinct terms of what ``distinct_terms`` found, sorted, as the highest bits of
    their hashes."""
    terms = [np.unique(shortened(terms)) for column in found for _, _, _, terms in column]
    return np.unique(np.concatenate(terms)) if terms else np.empty(0, np.uint64)


def terms_of(*columns: pa.Array) -> np.ndarray:
    """The distinct terms of all texts of the columns, sorted."""
    return terms_in(*map(distinct_terms, columns))


def shortened(terms: np.ndarray) -> np.ndarray:
    return terms >> np.uint64(64 - TERM_BITS)


def packed(terms: np.ndarray) -> bytes:
    """Sorted terms byte by byte, the lowest bytes of all first: higher ones compress well."""
    return terms.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :TERM_BITS // 8].T.tobytes()


def unpacked(block: bytes) -> np.ndarray:
    columns = np.frombuffer(block, np.uint8).reshape(TERM_BITS // 8, -1)
    out = np.zeros((columns.shape[1], 8), np.uint8)
    out[:, :TERM_BITS // 8] = columns.T
    return out.view("<u8").ravel()


def part_edges(terms: np.ndarray, parts: int) -> np.ndarray:
    """Where each of ``parts`` equal parts of the lexicon begins in sorted terms, and the end."""
    return np.searchsorted((terms >> np.uint64(TERM_BITS - 32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1))


def blocks(terms: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """The parts that sorted terms fall in, where each begins and ends, and its terms packed."""
    edges = part_edges(terms, parts)
    full = np.flatnonzero(np.diff(edges))
    spans = np.stack((edges[full], edges[full + 1]), axis=1)
    return full.astype(np.int32), spans, [packed(terms[i:j]) for i, j in spans]


def parts_for(docs: DataFrame, text: str) -> int:
    """In how many parts to deal the lexicon of ``docs``."""
    return max(1, (docs.agg(F.sum(F.octet_length(text))).first()[0] or 0) // BYTES_PER_PART)


def term_band(docs: DataFrame, text: str = "text", least: int = LEAST_DOCUMENTS,
              largest: float = LARGEST_SHARE) -> DataFrame:
    """The terms within the band (term, the highest bits of a hash), from all documents."""
    parts = parts_for(docs, text)

    def added(terms: list[np.ndarray], n: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        every, times = np.concatenate(terms), np.concatenate(n)
        order = np.argsort(every)
        every = every[order]
        first = np.flatnonzero(np.concatenate((np.ones(min(len(every), 1), bool), every[1:] != every[:-1])))
        return every[first], np.add.reduceat(times[order], first) if len(first) else times

    def counted(terms: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        part, spans, packs = blocks(terms, parts)
        return pa.record_batch([pa.array(part), pa.array(packs, pa.binary()),
                                pa.array([n[i:j].astype(np.uint32).tobytes() for i, j in spans], pa.binary())], names=["part", "terms", "n"])

    def count(batches):
        none = np.empty(0, np.uint64), np.empty(0, np.uint32)
        total, held = none, []
        for batch in batches:
            for _, _, _, terms in distinct_terms(batch.column(0)):
                held.append(shortened(terms))
                if sum(map(len, held)) > TERMS_HELD:
                    total = added([total[0], *held], [total[1], np.ones(sum(map(len, held)), np.uint32)])
                    held = []
                if len(total[0]) > 2 * TERMS_HELD:
                    yield counted(*total)
                    total = none
        yield counted(*added([total[0], *held], [total[1], np.ones(sum(map(len, held)), np.uint32)]))
    most = largest * docs.count()

    def within(rows: pa.Table) -> pa.Table:
        terms, n = added([unpacked(x.as_buffer()) for x in rows.column("terms")],
                         [np.frombuffer(x.as_buffer(), np.uint32).astype(np.int64) for x in rows.column("n")])
        return pa.table({"term": terms[(n >= least) & (n <= most)].view(np.int64)})
    return docs.select(text).mapInArrow(count, "part int, terms binary, n binary").groupBy("part").applyInArrow(within, "term long")


def asked(key: int, terms: np.ndarray, parts: int) -> pa.Table:
    """A range's question for each part of the lexicon: which of its terms are within the band."""
    part, _, packs = blocks(terms, parts)
    return pa.table({"range": pa.array(np.full(len(part), key, np.int64)), "part": part, "terms": pa.array(packs, pa.binary())})


ASKED, ANSWERED = "range long, part int, terms binary", "range long, part int, found binary"


def answers(questions: DataFrame, band: DataFrame, parts: int) -> DataFrame:
    """For each question a bit for each of its terms, in order: whether ``band`` has it."""
    def answer(rows: pa.Table, terms: pa.Table) -> pa.Table:
        known = np.sort(terms.column("term").to_numpy().view(np.uint64))
        found = [np.packbits(among(unpacked(x.as_buffer()), known)).tobytes() for x in rows.column("terms")]
        return rows.select(["range", "part"]).append_column("found", pa.array(found, pa.binary()))
    part = F.shiftright(F.shiftright("term", TERM_BITS - 32) * parts, 32).cast("int")
    return (questions.groupBy("part").cogroup(band.select("term", part.alias("part")).groupBy("part"))
            .applyInArrow(answer, ANSWERED))


def confirmed(terms: np.ndarray, rows: pa.Table, parts: int) -> np.ndarray:
    """Those of a range's terms that the answers to it (``rows``) say are within the band."""
    edges, good = part_edges(terms, parts), np.zeros(len(terms), bool)
    for part, found in zip(rows.column("part").to_pylist(), rows.column("found")):
        i, j = edges[part], edges[part + 1]
        good[i:j] = np.unpackbits(np.frombuffer(found.as_buffer(), np.uint8), count=j - i)
    return terms[good]


def among(terms: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which terms are among the sorted ``known`` ones."""
    if not len(known):
        return np.zeros(len(terms), bool)
    return known[np.minimum(np.searchsorted(known, terms), len(known) - 1)] == terms


def fingerprints(texts: pa.Array, band: np.ndarray) -> np.ndarray:
    """A row of 16-bit hashes for each text, one for every subset of the lexicon; 0
    where the text has no term of the subset. ``band`` holds the terms within the band,
    sorted; those that no text has may be missing. A text without a term in the band
    uses all its terms; one without words has zeros only."""
    return prints_of(distinct_terms(texts), band)


def prints_of(found: Found, band: np.ndarray) -> np.ndarray:
    """``fingerprints`` from what ``distinct_terms`` found."""
    prints = [np.zeros((0, SEEDS, SIZES), np.uint16)]
    for _, n, rows, terms in found:
        out = np.zeros((n, SEEDS, SIZES), np.uint16)
        good = among(shortened(terms), band)
        good |= (np.bincount(rows[good], minlength=n) == 0)[rows]
        rows, terms = rows[good], terms[good]
        first = np.searchsorted(rows, np.arange(n + 1))
        for seed in range(SEEDS):
            drawn = mix(terms * np.uint64(BASE) + np.uint64(seed + 1))
            kept, at = np.arange(len(terms)), first
            for size in range(SIZES):
                if size:
                    inside = (drawn[kept] >> np.uint64(64 - 2 * size)) == 0
                    at = np.concatenate(([0], np.cumsum(inside)))[at]
                    kept = kept[inside]
                # Terms are distinct and sorted, so the sum of their mixes is a hash of the list.
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(drawn[kept]), dtype=np.uint64)))
                hashes = (mix(sums[at[1:]] - sums[at[:-1]]) >> np.uint64(48)).astype(np.uint16)
                out[:, seed, size] = np.where(np.diff(at) > 0, np.maximum(hashes, 1), 0)
        prints.append(out)
    return np.concatenate(prints)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How alike the fingerprints in equal rows of ``a`` and ``b`` are, 0 to 1: for
    each seed, the share of equal hashes among its two smallest subsets that hold
    a term of either text. Two texts without words are alike."""
    used = (a != 0) | (b != 0)
    weight = used & (np.cumsum(used[..., ::-1], axis=-1)[..., ::-1] <= 2)
    total = weight.sum(axis=(1, 2))
    same = ((a == b) & weight).sum(axis=(1, 2))
    return np.where(total > 0, same / np.maximum(total, 1), 1.0)


def as_text(prints: np.ndarray) -> pa.Array:
    return pa.array([x.tobytes().hex() for x in prints])


def ranges_for(docs: DataFrame, text: str = "text", rows_per_range: int = ROWS_PER_RANGE) -> int:
    """In how many ranges to part documents, so that a task can hold one."""
    n, size = docs.agg(F.count(F.lit(1)), F.sum(F.octet_length(text))).first()
    return max(1, n // rows_per_range, (size or 0) // BYTES_PER_RANGE)


def with_fingerprint(docs: DataFrame, band: DataFrame, text: str = "text",
                     fingerprint: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole text as hexadecimal digits (in
    place of a column of that name). Null counts as empty; equal texts have equal
    fingerprints."""
    ranged = docs.drop(fingerprint).withColumn("_range", F.pmod(F.xxhash64(*docs.drop(fingerprint).columns),
                                                                F.lit(ranges_for(docs, text))))

    parts = parts_for(docs, text)

    def ask(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return asked(key[0].as_py(), terms_of(rows.column(text)), parts)

    def printed(rows: pa.Table, found: pa.Table) -> pa.Table:
        terms = list(distinct_terms(rows.column(text)))
        prints = as_text(prints_of(terms, confirmed(terms_in(terms), found, parts)))
        return rows.drop_columns("_range").append_column(fingerprint, prints.cast(pa.string()))
    known = answers(ranged.groupBy("_range").applyInArrow(ask, ASKED), band, parts)
    schema = ranged.drop("_range").withColumn(fingerprint, F.lit("")).schema
    return ranged.groupBy("_range").cogroup(known.groupBy("range")).applyInArrow(printed, schema)


def beside_next(docs: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """The rows (doc_id, text) in ranges of ids, so that the next document by falling
    doc_id is in the range of each one: columns range, extra, doc_id, text.

    The first row of every range is also the last one of the range before it
    (``extra`` true), and the very first row closes the last range. Texts are
    shuffled once. Only one id for each range comes to the driver."""
    docs = docs.select("doc_id", "text")
    parts = ranges_for(docs, rows_per_range=rows_per_range)
    cuts = [] if parts == 1 else docs.agg(F.percentile_approx(
        "doc_id", F.array(*[F.lit(i / parts) for i in range(1, parts)]), 5 * parts)).first()[0]
    cuts = np.unique(np.array(cuts or [], dtype=np.int64))

    @F.arrow_udf("long")
    def range_of(ids: pa.Array) -> pa.Array:
        known = ids.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
        return pa.array(len(cuts) - np.searchsorted(cuts, known, side="left"))
    ranged = docs.withColumn("range", range_of(F.col("doc_id").cast("long")))
    heads = {r["range"]: r["head"] for r in
             ranged.groupBy("range").agg(F.max("doc_id").alias("head")).collect()}
    order = sorted(heads)
    before = {heads[r]: order[i - 1] for i, r in enumerate(order) if heads[r] is not None}
    ids = np.array(sorted(before), dtype=np.int64)
    targets = np.array([before[i] for i in ids.tolist()], dtype=np.int64)

    @F.arrow_udf("long")
    def also_in(found: pa.Array) -> pa.Array:
        known = found.fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
        at = np.minimum(np.searchsorted(ids, known), max(len(ids) - 1, 0))
        hit = ids[at] == known if len(ids) else np.zeros(len(known), bool)
        return pa.array(targets[at] if len(ids) else known, mask=~hit)
    both = ranged.withColumn("_also", also_in(F.col("doc_id").cast("long"))).select(
        "doc_id", "text", F.explode(F.when(F.col("_also").isNull(), F.array(F.struct("range", F.lit(False).alias("extra"))))
                                    .otherwise(F.array(F.struct("range", F.lit(False).alias("extra")),
                                                       F.struct(F.col("_also").alias("range"), F.lit(True).alias("extra"))))
                                    ).alias("_to"))
    return (both.select("_to.range", "_to.extra", "doc_id", "text").repartition("range"))


RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
          "edited_fingerprint string, near_edited double, near_next double")


def edited_texts(rows: pa.Table) -> tuple[pa.Table, np.ndarray, pa.Array]:
    """The rows of a range in order, which of them are its own and have a next
    document, and the edited texts of these. Rows with one id are in the order of their
    texts, so that the edited texts are the same whenever they are made."""
    rows = rows.take(pc.sort_indices(rows, [("extra", "ascending"), ("doc_id", "descending"), ("text", "ascending")],
                                     null_placement="at_end"))
    texts = [x or "" for x in rows.column("text").to_pylist()]
    own = np.flatnonzero(~rows.column("extra").to_numpy()[:-1])
    edited = []
    for i in own:
        half = len(texts[i]) // 2
        edited.append(texts[i][:len(texts[i]) - half] + texts[i + 1][:half])
    return rows, own, pa.array(edited, pa.large_string())


def compare_with_edits(docs: DataFrame, band: DataFrame) -> DataFrame:
    """Fingerprints of each document (doc_id, text) and of its edited text, whose
    second half is the beginning of the next document by falling id (after the last
    one comes the first), and how alike they and the next document's are.

    An empty table gives no row; rows with one id follow each other."""
    parts = parts_for(docs, "text")

    def ask(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows, _, edited = edited_texts(rows)
        return asked(key[0].as_py(), terms_of(rows.column("text"), edited), parts)

    def compared(rows: pa.Table, found: pa.Table) -> pa.Table:
        rows, own, edited = edited_texts(rows)
        terms, changed = list(distinct_terms(rows.column("text"))), list(distinct_terms(edited))
        known = confirmed(terms_in(terms, changed), found, parts)
        prints, changed = prints_of(terms, known), prints_of(changed, known)
        some = rows.take(pa.array(own))
        return pa.table([
            some.column("doc_id").cast(pa.int64()), pc.utf8_length(some.column("text").fill_null("")).cast(pa.int64()),
            pa.array([hashlib.sha256(x.as_buffer() or b"").hexdigest() for x in edited], pa.string()),
            as_text(prints[own]).cast(pa.string()), as_text(changed).cast(pa.string()),
            pa.array(likeness(prints[own], changed), pa.float64()),
            pa.array(likeness(prints[own], prints[own + 1]), pa.float64())], names=[c.split()[0] for c in RESULT.split(", ")])
    ranged = beside_next(docs)
    known = answers(ranged.groupBy("range").applyInArrow(ask, ASKED), band, parts)
    return ranged.groupBy("range").cogroup(known.groupBy("range")).applyInArrow(compared, RESULT)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document of ``folder`` and of its edited text."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return compare_with_edits(docs, term_band(docs))
