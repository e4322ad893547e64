"""Repeated bytes compared with a count of all strings."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from encore.llm import repeats
from encore.session import Stages


def test_suffix_array_equals_sorting():
    draw = random.Random(3)
    for _ in range(1000):
        kinds = draw.choice((1, 2, 3, 10))
        s = [1 + draw.randrange(kinds) for _ in range(draw.randrange(40))] + [0]
        assert repeats.suffix_array(s) == sorted(range(len(s)), key=lambda i: s[i:])


def plain_spans(texts: list[str | None], n: int) -> list[list[tuple[int, int]]]:
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + n] for d in data for i in range(len(d) - n + 1))
    out = []
    for d in data:
        covered = [False] * (len(d) + 1)
        for i in range(len(d) - n + 1):
            if count[d[i:i + n]] > 1:
                covered[i:i + n] = [True] * n
        edges = [i for i in range(len(d) + 1) if covered[i] != (i > 0 and covered[i - 1])]
        out.append([*zip(edges[::2], edges[1::2])])
    return out


def texts() -> list[str | None]:
    draw = random.Random(8)
    base = "".join(draw.choice("abcdefgh é") for _ in range(1500))
    out: list[str | None] = [None, "", "short", base, base, "x" * 700, "ab " * 300, base[100:499], base[100:500], "y" + base[700:1100] + "é"]
    for _ in range(30):
        copy = [*base]
        for _ in range(draw.randrange(6)):
            copy[draw.randrange(len(copy))] = draw.choice("XYZ")
        start = draw.randrange(900)
        out.append("".join(copy[start:start + draw.randrange(300, 900)]) + "".join(draw.choice("abc") for _ in range(200)))
    return out


@pytest.mark.parametrize("most_pieces", [repeats.MOST_PIECES, 2])
def test_spans_equal_a_count_of_all_strings(spark, monkeypatch, most_pieces):
    monkeypatch.setattr(repeats, "MOST_PIECES", most_pieces)
    rows = texts()
    docs = spark.createDataFrame([(i // 2 or None, t, i, "clash") for i, t in enumerate(rows)],
                                 "doc_id long, text string, key int, spans string").repartition(4)
    got = {r.key: r for r in repeats.with_repeats(docs, Stages(spark)).collect()}
    assert [[*map(tuple, got[i].repeats)] for i in range(len(rows))] == plain_spans(rows, repeats.MIN_BYTES)
    assert {r.spans for r in got.values()} == {"clash"}


def test_digests_and_empty_tables(spark, tmp_path):
    import hashlib
    rows = texts()
    for name, held in (("some", rows), ("none", [])):
        spark.createDataFrame([*enumerate(held)], "doc_id long, text string").write.parquet(str(tmp_path / name / "documents.parquet"))
        got = {r.doc_id: tuple(r)[1:] for r in repeats.document_repeats(spark, str(tmp_path / name)).collect()}
        expected = {}
        for i, (text, spans) in enumerate(zip(held, plain_spans(held, repeats.MIN_BYTES))):
            data = (text or "").encode()
            kept = bytes(x for k, x in enumerate(data) if not any(a <= k < b for a, b in spans))
            expected[i] = len(data), len(data) - len(kept), len(spans), hashlib.sha256(kept).hexdigest()
        assert got == expected
