"""Links between the tokens that two tokenizers make of the same text.

One tokenizer (A, byte-level byte pairs) reads a space and the text; the other (B,
sentence pieces) puts a space in front by itself. Both thus cover the same bytes. A
token and a byte of it meet in a sparse matrix. The product of A's matrix with the
transpose of B's has an entry for every two tokens that share bytes: the overlap
links. Byte offsets at which tokens of both end cut the text into groups, and the
product of the two matrices of groups links every A token with every B token of its
group. The matrices are held in compressed sparse rows and multiplied row by row.

Neither tokenizer joins what a single space parts: a token may begin with a space but
does not go on behind one. Texts are therefore cut before single spaces, each
different cut is aligned when a process first meets it, and a document adds up its
cuts.

How many documents hold a pair of ids linked is counted over the whole corpus.
Documents travel in blocks with one sparse matrix each (documents by pairs), so that a
pair crosses the network once for a block and not once for a document.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from encore.llm.bytepairs import SPLIT_PATTERN
from encore.llm.common import table
from encore.session import Stages

BYTE_PAIR_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
# A single space between two characters that are no white space.
CUT = re.compile(r" (?<=\S )(?=\S)")
BLOCK_CHARACTERS = 1_000_000
PRODUCTS_AT_ONCE = 4_000_000
KEPT_CUTS, KEPT_CHARACTERS = 120_000, 5_000_000
# A pair of ids is one number: A's id times this plus B's.
PAIR = 1 << 16


@dataclass
class Rows:
    """A sparse matrix in compressed rows: row r has its entries in columns
    ``columns[starts[r]:starts[r + 1]]`` with ``values`` at the same places."""
    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n: int) -> Rows:
        """From entries in any order; those of one place are added up."""
        if len(rows) > 1:
            width = int(columns.max()) + 1
            key = rows * width + columns
            if (key[1:] < key[:-1]).any():
                order = np.argsort(key)
                key, values = key[order], values[order]
            first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
            rows, columns = np.divmod(key[first], width)
            values = np.add.reduceat(values, first)
        return cls(np.searchsorted(rows, np.arange(n + 1)), columns, values)

    @property
    def rows(self) -> np.ndarray:
        """The row of every entry."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def times(self, right: Rows) -> Rows:
        """The matrix product, row by row: each entry of a row adds a multiple of the
        row of ``right`` that its column names. Works through some rows at a time, so
        that memory stays bounded by the result."""
        size = np.diff(right.starts)[self.columns]
        done = np.concatenate(([0], np.cumsum(size)))[self.starts]
        out, row, n = [], 0, len(self.starts) - 1
        while row < n:
            end = max(row + 1, int(np.searchsorted(done, done[row] + PRODUCTS_AT_ONCE, side="right")) - 1)
            part = slice(self.starts[row], self.starts[end])
            at = spans(right.starts[self.columns[part]], size[part])
            entry = np.repeat(np.arange(part.start, part.stop), size[part])
            rows = np.repeat(np.repeat(np.arange(end - row), np.diff(self.starts[row:end + 1])), size[part])
            out.append(Rows.of(rows, right.columns[at], self.values[entry] * right.values[at], end - row))
            row = end
        if not out:
            return Rows(np.zeros(1, np.int64), self.columns[:0], self.values[:0])
        lengths = np.concatenate([np.diff(x.starts) for x in out])
        return Rows(np.concatenate(([0], np.cumsum(lengths))), np.concatenate([x.columns for x in out]),
                    np.concatenate([x.values for x in out]))


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start``, ``start`` + 1, ... of every span, one span after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)


def byte_rows(lengths: np.ndarray) -> Rows:
    """Tokens by bytes: every token has a one at each of its bytes."""
    starts = np.concatenate(([0], np.cumsum(lengths)))
    return Rows(starts, np.arange(starts[-1]), np.ones(starts[-1], np.int64))


def byte_columns(lengths: np.ndarray) -> Rows:
    """Bytes by tokens, the transpose of ``byte_rows``."""
    n = int(lengths.sum())
    return Rows(np.arange(n + 1), np.repeat(np.arange(len(lengths)), lengths), np.ones(n, np.int64))


def groups_of(overlaps: Rows) -> tuple[np.ndarray, np.ndarray]:
    """The group of every A token and of every B token. A group ends where the next
    overlap link is one of the next A token with the next B token."""
    a, b = overlaps.rows, overlaps.columns
    group = np.cumsum(np.concatenate(([0], (np.diff(a) > 0) & (np.diff(b) > 0)))) if len(a) else a
    of_a, of_b = np.zeros(len(overlaps.starts) - 1, np.int64), np.zeros(int(b.max()) + 1 if len(b) else 0, np.int64)
    of_a[a], of_b[b] = group, group
    return of_a, of_b


class _Numbers(dict):
    """Numbers strings in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Aligner:
    """Both tokenizers and the cuts aligned so far."""

    def __init__(self, byte_pairs: bytes, pieces: bytes):
        import sentencepiece
        import tiktoken
        model = json.loads(byte_pairs)["model"]
        ranks = {_byte_level(token): rank for token, rank in model["vocab"].items() if not token.startswith("<|")}
        merges = [ranks[_byte_level("".join(x if isinstance(x, list) else x.split(" ")))] for x in model["merges"]]
        if merges != sorted(merges):
            raise ValueError("the order of the merges is not that of the token ids")
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if len(names) > PAIR or any("▁" in x.lstrip("▁") for x in names):
            raise ValueError("more pieces than a pair has room for, or pieces that go on behind a space")
        self.a_bytes = {rank: token for token, rank in ranks.items()}
        self.b_bytes = {i: bytes([int(x[3:5], 16)]) if self.b.is_byte(i) else x.replace("▁", " ").encode()
                        for i, x in enumerate(names)}
        self.a_size, self.b_size = (np.array([len(known.get(i, b"")) for i in range(max(known) + 1)])
                                    for known in (self.a_bytes, self.b_bytes))
        # Every id with what may follow it in the written groups.
        self.signs = [f"{i}{sign}" for sign in ",|;\n" for i in range(PAIR)]
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = _Numbers()
        self.text: list[str] = []
        self.characters = 0
        # For each cut: usable, A tokens, B tokens, groups, links, overlap links.
        self.sums = np.zeros((0, 6), np.int64)
        # Cuts by linked pairs of ids.
        self.links = Rows(np.zeros(1, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))

    def numbers(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The cuts of some texts, as numbers, and where each text's begin."""
        if len(self.number) > KEPT_CUTS or self.characters > KEPT_CHARACTERS:
            self.clear()
        cuts = [CUT.split(x) if x else [] for x in texts]
        at = np.concatenate(([0], np.cumsum([*map(len, cuts)]))).astype(np.int64)
        numbers = np.fromiter(map(self.number.__getitem__, chain.from_iterable(cuts)), np.int64, at[-1])
        if len(self.number) > len(self.text):
            self.learn([*islice(self.number, len(self.text), None)])
        return numbers, at

    def learn(self, cuts: list[str]) -> None:
        """Encode and align cuts that were not met before."""
        a_ids = [self.a.encode_ordinary(" " + x) for x in cuts]
        b_ids = self.b.encode(cuts, num_threads=1)
        a_of, b_of = self.a_bytes.__getitem__, self.b_bytes.__getitem__
        usable = np.array([b"".join(map(a_of, a)) == b"".join(map(b_of, b)) for a, b in zip(a_ids, b_ids)])
        (a, a_cut), (b, b_cut) = ((np.fromiter(chain.from_iterable(ids), np.int64), np.repeat(np.arange(len(cuts)), [*map(len, ids)]))
                                  for ids in (a_ids, b_ids))
        a, a_cut, b, b_cut = a[usable[a_cut]], a_cut[usable[a_cut]], b[usable[b_cut]], b_cut[usable[b_cut]]
        overlaps = byte_rows(self.a_size[a]).times(byte_columns(self.b_size[b]))
        a_group, b_group = groups_of(overlaps)
        n = int(a_group[-1]) + 1 if len(a_group) else 0
        cut_of = np.zeros(n, np.int64)
        cut_of[a_group] = a_cut

        # Groups by ids of each side; with one row for each entry of A's, the product has the linked ids.
        in_a = Rows.of(a_group, a, np.ones(len(a), np.int64), n)
        in_b = Rows.of(b_group, b, np.ones(len(b), np.int64), n)
        group, a_id = in_a.rows, in_a.columns
        linked = Rows(np.arange(len(group) + 1), group, in_a.values).times(in_b)
        owner = linked.rows
        links = Rows.of(cut_of[group[owner]], a_id[owner] * PAIR + linked.columns, linked.values, len(cuts))

        def per_cut(rows, weights=None):
            return np.bincount(rows, weights, len(cuts)).astype(np.int64)
        in_group = np.bincount(a_group, minlength=n) * np.bincount(b_group, minlength=n)
        self.sums = np.concatenate((self.sums, np.stack(
            [usable, per_cut(a_cut), per_cut(b_cut), per_cut(cut_of), per_cut(cut_of, in_group), per_cut(a_cut[overlaps.rows])], axis=1)))
        self.links = Rows(np.concatenate((self.links.starts, links.starts[1:] + self.links.starts[-1])),
                          np.concatenate((self.links.columns, links.columns)), np.concatenate((self.links.values, links.values)))
        written = self._written(a, a_group, b, b_group, cut_of)
        self.text += [next(written) if ok else "" for ok in usable.tolist()]
        self.characters += sum(map(len, cuts))

    def _written(self, a, a_group, b, b_group, cut_of) -> Iterator[str]:
        """The groups of every usable cut as text: ``a1,a2|b1;a3|b2,b3``."""
        a_last, b_last = (np.concatenate((x[1:] != x[:-1], np.ones(min(len(x), 1), bool))) for x in (a_group, b_group))
        cut_ends = np.concatenate((cut_of[1:] != cut_of[:-1], np.ones(min(len(cut_of), 1), bool)))
        ids = np.concatenate((a + a_last * PAIR, b + b_last * (2 + cut_ends[b_group]) * PAIR))
        order = np.argsort(np.concatenate((2 * a_group, 2 * b_group + 1)), kind="stable")
        return iter("".join(map(self.signs.__getitem__, ids[order].tolist())).split("\n"))

    def sums_and_groups(self, cuts: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, list[str]]:
        """For each text its sums (A tokens, B tokens, groups, links, overlap links)
        and its groups as text; zeros and nothing where the tokens do not give back
        the text."""
        sums = np.zeros((len(at) - 1, 6), np.int64)
        full = np.flatnonzero(np.diff(at))
        if len(full):
            sums[full] = np.add.reduceat(self.sums[cuts], at[full])
        whole = sums[:, 0] == np.diff(at)
        cuts = cuts.tolist()
        written = [";".join(map(self.text.__getitem__, cuts[i:j])) if ok else ""
                   for i, j, ok in zip(at[:-1].tolist(), at[1:].tolist(), whole.tolist())]
        return sums[:, 1:] * whole[:, None], written

    def link_rows(self, cuts: np.ndarray, at: np.ndarray) -> Rows:
        """Texts by linked pairs of ids; the values say how often a pair is linked."""
        n = len(at) - 1
        owner = np.repeat(np.arange(n), np.diff(at))
        whole = np.bincount(owner, self.sums[cuts, 0], n) == np.diff(at)
        owner, cuts = owner[whole[owner]], cuts[whole[owner]]
        # As single numbers, which numpy sorts fastest.
        key, times = np.unique(owner * len(self.sums) + cuts, return_counts=True)
        owner, cuts = np.divmod(key, max(len(self.sums), 1))
        return Rows(np.searchsorted(owner, np.arange(n + 1)), cuts, times).times(self.links)


def _byte_level(token: str) -> bytes:
    """The bytes of a byte-level token: printable characters stand for themselves, the
    other 68 bytes for the characters from 256 on."""
    return bytes(map(_byte_characters().__getitem__, token))


@lru_cache(maxsize=1)
def _byte_characters() -> dict[str, int]:
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [x for x in range(256) if x not in plain]
    return {chr(x): x for x in plain} | {chr(256 + i): x for i, x in enumerate(other)}


@lru_cache(maxsize=2)
def aligner(byte_pairs: bytes, pieces: bytes) -> Aligner:
    """One for each worker process, kept from task to task."""
    return Aligner(byte_pairs, pieces)


@dataclass(frozen=True)
class Tokenizers:
    """The content of both vocabulary files, sent along with the work."""
    byte_pairs: bytes
    pieces: bytes

    @classmethod
    def read(cls, folder: str | None = None) -> Tokenizers:
        """From ``folder``, by default the one that TOKENIZER_DIR names."""
        folder = folder or os.environ["TOKENIZER_DIR"]
        contents = []
        for name in (BYTE_PAIR_FILE, PIECE_FILE):
            with open(os.path.join(folder, name), "rb") as f:
                contents.append(f.read())
        return cls(*contents)


def text_runs(texts: list[str], most: int) -> Iterator[tuple[int, int]]:
    """Consecutive texts with up to ``most`` characters; a longer one is alone."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > most:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


ALIGNED = ("n_a", "n_b", "n_groups", "n_links", "n_overlaps", "groups")
ALIGNMENT = f"struct<{', '.join(f'{c}: long' for c in ALIGNED[:-1])}, groups: string>"


def alignments(sums: np.ndarray, groups: list[str]) -> pa.StructArray:
    return pa.StructArray.from_arrays([*map(pa.array, sums.T.copy()), pa.array(groups, pa.string())], names=ALIGNED)


def with_alignment(docs: DataFrame, tokenizers: Tokenizers, text: str = "text", alignment: str = "alignment") -> DataFrame:
    """``docs`` with a struct column ``alignment`` (replacing one of that name): the
    numbers of A tokens, B tokens, groups, links within groups and overlap links, and
    the groups as text, ``a1,a2|b1;a3|b2,b3`` with the ids of both sides in order.

    Null and empty texts, and texts that B's normalising changes, have no tokens:
    zeros and an empty text."""
    @F.arrow_udf(ALIGNMENT)
    def aligned(column: pa.Array) -> pa.Array:
        work, texts = aligner(tokenizers.byte_pairs, tokenizers.pieces), column.fill_null("").to_pylist()
        parts = [alignments(*work.sums_and_groups(*work.numbers(texts[i:j]))) for i, j in text_runs(texts, BLOCK_CHARACTERS)]
        return pa.concat_arrays(parts) if parts else alignments(np.zeros((0, 5), np.int64), [])
    return docs.withColumn(alignment, aligned(F.col(text)))


BLOCKS = "block long, docs binary, starts binary, places binary, times binary, pairs array<int>, held array<int>"


def link_blocks(docs: DataFrame, tokenizers: Tokenizers, text: str, shorten: Callable[[str], str] | None) -> DataFrame:
    """Documents in blocks: their other columns and alignment (an Arrow stream), the
    sparse matrix of documents by linked pairs, the block's pairs and how many of its
    documents hold each."""
    def run(batches):
        work, block = aligner(tokenizers.byte_pairs, tokenizers.pieces), TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch.column(text).fill_null("").to_pylist()
            others = batch.select([c for c in batch.schema.names if c != text])
            for i, j in text_runs(texts, BLOCK_CHARACTERS):
                cuts, at = work.numbers(texts[i:j])
                sums, groups = work.sums_and_groups(cuts, at)
                rows = others.slice(i, j - i).append_column("alignment", alignments(sums, [*map(shorten, groups)] if shorten else groups))
                links = work.link_rows(cuts, at)
                pairs, places, held = np.unique(links.columns, return_inverse=True, return_counts=True)
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, rows.schema) as writer:
                    writer.write_batch(rows)
                packed = [sink.getvalue().to_pybytes(),
                          *(x.tobytes() for x in (links.starts, places.astype(np.int32), links.values.astype(np.int32)))]
                yield pa.record_batch([pa.array([block]), *(pa.array([x], pa.binary()) for x in packed),
                                       *(pa.array([x.astype(np.uint32).view(np.int32)], pa.list_(pa.int32())) for x in (pairs, held))],
                                      names=[c.split()[0] for c in BLOCKS.split(", ")])
                block += 1
    return docs.mapInArrow(run, BLOCKS)


def pair_counts(blocks: DataFrame) -> DataFrame:
    """For every linked pair of ids (A's id times 65,536 plus B's, as an unsigned
    number): the number of ``documents`` that hold it linked, and whether no pair of the
    same A id is in more of them (``best``)."""
    each = blocks.select(F.explode(F.arrays_zip("pairs", "held")).alias("p"))
    counts = each.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.held").alias("documents"))
    counts = counts.withColumn("a", F.shiftrightunsigned("pair", 16))
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return counts.join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def with_links(docs: DataFrame, tokenizers: Tokenizers, stages: Stages, text: str = "text",
               shorten: Callable[[str], str] | None = None) -> DataFrame:
    """The columns of ``docs`` but ``text``, with three more (replacing columns of
    those names): ``alignment`` as in ``with_alignment``; ``n_best``, how many of a
    document's links are of a pair of ids that no other pair of the same A id beats in
    number of documents; ``count_sum``, the number of documents that hold a link's pair
    linked, added up over the document's links.

    ``shorten`` turns the text of a document's groups into what is kept of it, for
    example a digest: the whole is longer than the document. Documents without tokens
    have zeros. Every row of ``docs`` gives one row, whatever its id."""
    docs = docs.select(text, *[c for c in docs.columns if c not in (text, "alignment", "n_best", "count_sum")])
    result = StructType([*docs.drop(text).schema.fields, StructField("alignment", StructType.fromDDL(ALIGNMENT[7:-1])),
                         StructField("n_best", LongType()), StructField("count_sum", LongType())])
    blocks = stages.materialize(link_blocks(docs, tokenizers, text, shorten), "link-blocks")
    counts = stages.materialize(pair_counts(blocks), "link-counts")
    sent = (blocks.select("block", F.posexplode("pairs").alias("place", "pair")).join(counts, "pair")
            .select(F.col("block").alias("in_block"), "place", "documents", "best"))

    def run(block: pa.Table, found: pa.Table) -> pa.Table:
        row = block.to_pylist()[0]
        starts, places, times = (np.frombuffer(row[c], kind) for c, kind in (("starts", np.int64), ("places", np.int32), ("times", np.int32)))
        known = np.zeros((2, found.num_rows), np.int64)
        for line, name in zip(known, ("best", "documents")):
            line[found["place"].to_numpy()] = found[name].to_numpy()
        out = pa.ipc.open_stream(row["docs"]).read_all()
        for name, line in zip(("n_best", "count_sum"), known):
            sums = np.concatenate(([0], np.cumsum(line[places] * times)))
            out = out.append_column(name, pa.array(sums[starts[1:]] - sums[starts[:-1]]))
        return out
    return (blocks.select("block", "docs", "starts", "places", "times").groupBy("block")
            .cogroup(sent.groupBy("in_block")).applyInArrow(run, result))


def digest(groups: str) -> str:
    """The SHA-256 of a document's groups; nothing for one without tokens."""
    return hashlib.sha256(groups.encode()).hexdigest() if groups else ""


def document_token_links(spark: SparkSession, folder: str) -> DataFrame:
    """Token links of every document of ``folder``, with a digest of its groups."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    linked = with_links(docs, Tokenizers.read(), Stages(spark), shorten=digest)
    return linked.select("doc_id", *[f"alignment.{c}" for c in ("n_a", "n_b", "n_groups", "n_links")],
                         "n_best", "count_sum", F.col("alignment.groups").alias("groups_sha256"))
