"""Periodic runs compared with a search through all periods."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from encore.llm import periods


def plain_runs(w: list, min_length: int = 24, min_exponent: int = 3) -> list[tuple[int, int, int]]:
    out = []
    for q in range(1, len(w) // min_exponent + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            length = j + q - i
            run = w[i:i + length]
            if length >= max(min_length, min_exponent * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                out.append((i, length, q))
            i = j + 1
    return sorted(out)


def sequence(draw: random.Random) -> list[int]:
    w = [draw.randrange(draw.choice((1, 2, 3, 30))) for _ in range(draw.randrange(90))]
    if w and draw.random() < 0.6:
        a = draw.randrange(len(w))
        p = 1 + draw.randrange(max(1, (len(w) - a) // 3))
        w = [x if i < a else w[a + (i - a) % p] for i, x in enumerate(w)] + [7] + w[-20:] * draw.randrange(4)
    return w


def test_runs_equal_a_search_through_all_periods():
    draw = random.Random(5)
    for _ in range(400):
        w, limits = sequence(draw), draw.choice(((24, 3), (6, 2), (10, 3), (4, 4)))
        assert [*map(tuple, periods.runs_of(np.array(w, int), *limits).tolist())] == plain_runs(w, *limits)


def test_extensions_equal_plain_comparison():
    draw = random.Random(2)
    for _ in range(50):
        w = [draw.randrange(2) for _ in range(draw.randrange(2, 60))] + [-1]
        pairs = np.array([(a, b) for a in range(len(w)) for b in range(len(w)) if a != b]).T
        plain = [next(k for k in range(len(w)) if w[a + k] != w[b + k]) for a, b in pairs.T.tolist()]
        assert periods.Extensions(w)(*pairs).tolist() == plain


def test_documents_with_runs(spark):
    draw = random.Random(9)
    texts = [" ".join(map(str, sequence(draw))) for _ in range(60)]
    texts += [None, "", " \n ", "a b " * 40, "one\ttwo\x0bthree " * 2000, "é " * 24, "x " * 23]
    docs = spark.createDataFrame([(i // 2 or None, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = periods.with_runs(docs).collect()
    digests = periods.run_digests(docs).collect()
    assert len(got) == len(digests) == len(texts) and {r.runs for r in got} == {"clash"}
    by_text = {}
    for text in texts:
        words = [w for w in (text or "").replace("\t", " ").replace("\x0b", " ").replace("\n", " ").split(" ") if w]
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words), 3)]
        kept = [w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs)]
        by_text[text] = runs, " ".join(kept)
    for row in got:
        assert ([tuple(r) for r in row.repeats.runs], row.repeats.collapsed) == by_text[row.text]
    expected = []
    for i, text in enumerate(texts):
        runs, kept = by_text[text]
        top = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2])) if runs else (None, None, None)
        written = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        expected.append((i // 2 or None, len(runs), *top, top[1] and 1000 * top[1] // top[2],
                         *(hashlib.sha256(x.encode()).hexdigest() for x in (written, kept))))
    assert sorted(map(tuple, digests), key=str) == sorted(expected, key=str)


def test_no_documents_no_runs(spark):
    assert periods.run_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
