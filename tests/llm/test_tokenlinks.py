"""Token links compared with whole-text encodings, grouped and counted in plain Python."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from encore.llm import tokenlinks
from encore.session import Stages

TEXTS = [None, "", " ", "a", "  two  spaces ", "The cat's toy, the cat's toy.", "x▁y", "<s> <|endoftext|> <0x41> </s>", "tab\t line\n end\n",
         "日本語 テキスト です", "é ́ ﬁ ½ 👩‍👩‍👧", "\x00 a \x1c b", "a" * 900, "=-" * 300 + " x", "The cat's toy, the cat's toy.", "We'll they're we'l l", "x " * 3000]


@pytest.fixture(scope="module")
def vocabularies():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenlinks.Tokenizers.read()


def plain_groups(texts: list[str]) -> list[list[tuple[list[int], list[int]]]]:
    """Groups of each text, from encodings of whole texts and their byte offsets."""
    import sentencepiece
    import tokenizers
    folder = os.environ["TOKENIZER_DIR"]
    a = tokenizers.Tokenizer.from_file(f"{folder}/{tokenlinks.BYTE_PAIR_FILE}")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{tokenlinks.PIECE_FILE}")
    out = []
    for text in texts:
        sides = []
        for ids, token in ((a.encode(" " + text, add_special_tokens=False).ids, lambda i: tokenlinks._byte_level(a.id_to_token(i))),
                           (b.encode(text), lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                            else b.id_to_piece(i).replace("▁", " ").encode())):
            sides.append((ids, [token(i) for i in ids]))
        groups = []
        if text and all(b"".join(x) == (" " + text).encode() for _, x in sides):
            ends = [np.cumsum([len(x) for x in tokens]).tolist() for _, tokens in sides]
            last = [0, 0]
            for end in sorted(set(ends[0]) & set(ends[1])):
                here = [e.index(end) + 1 for e in ends]
                groups.append(tuple(ids[i:j] for (ids, _), i, j in zip(sides, last, here)))
                last = here
        out.append(groups)
    return out


def test_links_and_counts_equal_plain_ones(spark, vocabularies):
    docs = spark.createDataFrame([(None if i == 3 else i // 2, t, "kept") for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, best string").repartition(5)
    got = tokenlinks.with_links(docs, vocabularies, Stages(spark)).collect()
    groups = plain_groups([t or "" for t in TEXTS])
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    count = Counter(pair for x in links for pair in x)
    most = {a: max(n for (x, _), n in count.items() if x == a) for a, _ in count}
    expected = [(None if i == 3 else i // 2, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(x.values()),
                 sum(n for pair, n in x.items() if count[pair] == most[pair[0]]), sum(n * count[pair] for pair, n in x.items()),
                 ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g))
                for i, (g, x) in enumerate(zip(groups, links))]
    rows = [(r.doc_id, r.alignment.n_a, r.alignment.n_b, r.alignment.n_groups, r.alignment.n_links, r.n_best, r.count_sum,
             r.alignment.groups) for r in got]
    assert sorted(rows, key=str) == sorted(expected, key=str)
    assert {r.best for r in got} == {"kept"}


def test_alignment_alone_gives_the_same_groups(spark, vocabularies):
    docs = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    one = sorted(r.alignment for r in tokenlinks.with_alignment(docs, vocabularies).collect())
    assert one == sorted(r.alignment for r in tokenlinks.with_links(docs.withColumn("id", docs.text), vocabularies, Stages(spark)).collect())


def test_no_documents_no_links(spark, vocabularies):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert tokenlinks.with_links(docs, vocabularies, Stages(spark)).count() == 0


def test_sparse_products_equal_dense_ones(monkeypatch):
    monkeypatch.setattr(tokenlinks, "PRODUCTS_AT_ONCE", 7)
    draw = np.random.default_rng(3)
    for shape in ((5, 4, 6), (9, 1, 3), (1, 8, 2)):
        left, right = (draw.integers(0, 3, size) * draw.integers(0, 2, size) for size in (shape[:2], shape[1:]))
        sparse = [tokenlinks.Rows.of(*np.nonzero(x), x[np.nonzero(x)], len(x)) for x in (left, right)]
        product = sparse[0].times(sparse[1])
        dense = np.zeros((shape[0], shape[2]), int)
        dense[product.rows, product.columns] = product.values
        assert (dense == left @ right).all()
