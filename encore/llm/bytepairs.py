"""Byte-level byte-pair encoding and decoding with prefix tables.

Every prefix of a piece of text has exactly one encoding, so it has exactly one
last token: of the tokens that end the prefix, the one that byte-pair merging
leaves beside the last token of what comes before it. A ``PrefixTable`` stores
that token for every prefix. Walking it backwards gives the tokens; more bytes
extend the table without touching what it holds; after an edit only the entries
behind the edit's start are worked out again. For a batch of texts the tables of
all pieces not met before are filled side by side, one prefix length at a time.

A vocabulary is a rank file: one line for each token, its bytes in Base64 and its
rank. It is a parameter, read once by the program that starts the job and sent
along with the work. Token ids are stored as little-endian 32-bit integers.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.common import table
from encore.llm.textarrays import mix, prefix_sums, slices, span_hashes

# How the text is split before merging; merges never cross two pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
CACHED_PIECES, CACHED_PAIRS = 200_000, 400_000
SIDE_BY_SIDE_BYTES = 48
BATCH_CHARACTERS = 1_000_000


class PrefixTable:
    """The last token of every prefix of one piece of text."""

    def __init__(self, vocabulary: Vocabulary, piece: bytes = b""):
        self.vocabulary, self.piece, self.last = vocabulary, b"", []
        self.append(piece)

    def append(self, more: bytes) -> PrefixTable:
        """Add bytes at the end; the tokens of all earlier prefixes stay."""
        ranks, longest, last = self.vocabulary.ranks, self.vocabulary.longest, self.last
        self.piece = piece = self.piece + more
        for end in range(len(last) + 1, len(piece) + 1):
            for start in range(max(0, end - longest), end):
                token = ranks.get(piece[start:end])
                if token is not None and (not start or self.vocabulary.stay_apart(last[start - 1], token)):
                    last.append(token)
                    break
        return self

    def replace(self, start: int, end: int, new: bytes) -> PrefixTable:
        """Put ``new`` in place of the bytes from ``start`` to ``end``."""
        rest = new + self.piece[end:]
        self.piece = self.piece[:start]
        del self.last[start:]
        return self.append(rest)

    def tokens(self) -> list[int]:
        out, at = [], len(self.piece)
        while at:
            out.append(self.last[at - 1])
            at -= len(self.vocabulary.token_bytes[out[-1]])
        return out[::-1]


class Vocabulary:
    """Token ranks with what encoding and decoding derive from them."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.token_bytes = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self.split = regex.compile(SPLIT_PATTERN).findall
        self._apart: dict[int, bool] = {}
        self._encoded: dict[str, bytes] = _Pieces(self)
        self._tokens = _TokenTable(self)

    def merge(self, piece: bytes) -> list[int]:
        """Tokens of a short piece by merging: join the neighbours whose union has
        the lowest rank until no union is a token."""
        parts = [piece[i:i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(a + b, 1 << 62), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == 1 << 62:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging leaves these two tokens side by side."""
        known = self._apart.get(left << 32 | right)
        if known is None:
            if len(self._apart) > CACHED_PAIRS:
                self._apart.clear()
            both = self.token_bytes[left] + self.token_bytes[right]
            known = self._apart[left << 32 | right] = self.merge(both) == [left, right]
        return known

    def encode(self, text: str) -> bytes:
        """The token ids of a whole text."""
        return b"".join(map(self._encoded.__getitem__, self.split(text)))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The token ids of many texts."""
        out, start = [], 0
        while start < len(texts):
            end, size = start, 0
            while end < len(texts) and (end == start or size < BATCH_CHARACTERS):
                size += len(texts[end])
                end += 1
            pieces = [self.split(x) for x in texts[start:end]]
            used = set().union(*pieces)
            if len(self._encoded) > CACHED_PIECES:
                # Frequent pieces are among those just used.
                again = {x: self._encoded[x] for x in used.intersection(self._encoded)}
                self._encoded.clear()
                self._encoded.update(again)
            new = [x for x in used.difference(self._encoded) if len(x) * 4 <= SIDE_BY_SIDE_BYTES
                   or len(x.encode()) <= SIDE_BY_SIDE_BYTES]
            if new:
                self._encoded.update(zip(new, self._tokens.encode([x.encode() for x in new])))
            out += [b"".join(map(self._encoded.__getitem__, x)) for x in pieces]
            start = end
        return out

    def append(self, text: str, ids: bytes, more: str) -> bytes:
        """The ids of ``text + more``, given those of ``text``: only what follows the last
        space behind another character is split and encoded again. No piece spans such a
        place, whatever comes later; other last pieces may change, as ``'`` and ``l`` before
        another ``l``."""
        pieces = self.split(text)
        at = max(len(pieces) - 1, 0)
        while at and not (pieces[at].startswith(" ") and not pieces[at - 1][-1].isspace()):
            at -= 1
        kept = len(ids) - sum(len(self._encoded[x]) for x in pieces[at:])
        return ids[:kept] + self.encode("".join(pieces[at:]) + more)

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class _Pieces(dict):
    """Encoded pieces, worked out when first met."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.vocabulary.ranks.get(data)
        tokens = [whole] if whole is not None else PrefixTable(self.vocabulary, data).tokens()
        self[piece] = out = np.array(tokens, "<u4").tobytes()
        return out


class _TokenTable:
    """The vocabulary as arrays, for filling many prefix tables side by side."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        tokens = list(vocabulary.ranks)
        ends = np.cumsum([len(t) for t in tokens])
        lengths = np.diff(ends, prepend=0)
        self.ids = np.fromiter(vocabulary.ranks.values(), np.int64)
        self.lengths = np.zeros(self.ids.max() + 1, np.int64)
        self.lengths[self.ids] = lengths
        self.hashes = span_hashes(np.frombuffer(b"".join(tokens), np.uint8), ends - lengths, ends)
        # Each table holds the tokens that found their place in the one before taken.
        self.levels, left = [], np.arange(len(tokens))
        while len(left):
            where = self._slot(self.hashes[left], len(self.levels))
            level = np.full(1 << 20, -1, np.int32)
            level[where] = left
            self.levels.append(level)
            left = left[level[where] != left]
        self.pairs = np.full(1 << 20, -1, np.int64)
        self.apart = np.zeros(1 << 20, bool)

    @staticmethod
    def _slot(hashes: np.ndarray, level: int) -> np.ndarray:
        return ((hashes << np.uint64(7 * level)) >> np.uint64(44)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Token ids by hash of their bytes; -1 for what is no token."""
        out, open_ = np.full(len(hashes), -1, np.int64), np.arange(len(hashes))
        for k, level in enumerate(self.levels):
            at = level[self._slot(hashes[open_], k)]
            taken = at >= 0
            open_, at = open_[taken], at[taken]
            hit = self.hashes[at] == hashes[open_]
            out[open_[hit]] = self.ids[at[hit]]
            open_ = open_[~hit]
        return out

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``Vocabulary.stay_apart`` for many pairs, through a table of recent ones."""
        key = (left << 32) | right
        slot = (mix(key.astype(np.uint64)) >> np.uint64(44)).astype(np.int64)
        out, unknown = self.apart[slot], np.flatnonzero(self.pairs[slot] != key)
        if len(unknown):
            keys, back = np.unique(key[unknown], return_inverse=True)
            found = np.array([self.vocabulary.stay_apart(k >> 32, k & 0xFFFFFFFF) for k in keys.tolist()])
            out[unknown] = found[back]
            for k, flag, at in zip(key[unknown], out[unknown], slot[unknown]):
                self.pairs[at], self.apart[at] = k, flag
        return out

    def encode(self, pieces: list[bytes]) -> list[bytes]:
        """The token ids of each piece."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        order = np.argsort(-lengths, kind="stable")
        data = np.frombuffer(b"".join(pieces), np.uint8)
        starts = (np.cumsum(lengths) - lengths)[order]
        sizes = lengths[order]
        last = np.full(len(data), -1, np.int64)
        sums, down = prefix_sums(data)
        for end in range(1, int(sizes[0]) + 1):
            open_ = starts[:np.searchsorted(-sizes, -end, side="right")] + end
            for length in range(min(end, self.vocabulary.longest), 0, -1):
                token = self.find(mix((sums[open_] - sums[open_ - length]) * down[open_ - length]))
                fits = token >= 0
                if length < end:
                    at = np.flatnonzero(fits)
                    fits[at] = self.stay_apart(last[open_[at] - length - 1], token[at])
                last[open_[fits] - 1] = token[fits]
                open_ = open_[~fits]
                if not len(open_):
                    break
        ends = starts + sizes
        found, owner = [], []
        at, who = ends.copy(), order
        while len(at):
            token = last[at - 1]
            found.append(token)
            owner.append(who)
            at = at - self.lengths[token]
            more = at > starts
            at, who, starts = at[more], who[more], starts[more]
        found, owner = np.concatenate(found)[::-1], np.concatenate(owner)[::-1]
        ids = found[np.argsort(owner, kind="stable")].astype("<u4").tobytes()
        ends = np.cumsum(np.bincount(owner, minlength=len(pieces))) * 4
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes) -> Vocabulary:
    """One vocabulary for each worker process, kept from task to task."""
    return Vocabulary(rank_file)


def read_rank_file(path: str | None = None) -> bytes:
    """A rank file's content; by default that of the folder in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as f:
        return f.read()


def encoded_column(known: Vocabulary, texts: pa.Array) -> pa.Array:
    """The token ids of each text. Only some texts at a time are Python strings."""
    parts = [pa.array(known.encode_all(texts.slice(part.first, len(part)).fill_null("").to_pylist()), pa.binary())
             for part in slices(texts, BATCH_CHARACTERS)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.binary())


def with_tokens(docs: DataFrame, rank_file: bytes, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """``docs`` with the token ids of each whole text in the binary column
    ``tokens`` (replacing a column of that name). A null text counts as empty and
    has no tokens."""
    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        return encoded_column(vocabulary(rank_file), texts)
    return docs.withColumn(tokens, encoded(F.col(text)))


def with_decoded(docs: DataFrame, rank_file: bytes, tokens: str = "tokens", decoded: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that ``tokens`` stand for in column ``decoded``. Null
    tokens decode to no bytes."""
    @F.arrow_udf("binary")
    def bytes_of(ids: pa.Array) -> pa.Array:
        decode = vocabulary(rank_file).decode
        return pa.array([decode(x.as_py() or b"") for x in ids], pa.binary())
    return docs.withColumn(decoded, bytes_of(F.col(tokens)))


def token_digests(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Encode each document, decode it again, and return the number of tokens and
    the digests of the ids and of the decoded bytes."""
    coded = with_decoded(with_tokens(docs.select("doc_id", "text"), rank_file), rank_file)
    return coded.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                        F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document of ``folder``."""
    return token_digests(table(spark, folder, "documents"), read_rank_file())
