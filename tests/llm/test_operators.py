"""The training-text operators on small tables made up for the tests, compared with
brute force, exact round trips and hand-written results."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from encore.llm import bytepairs, fingerprints, language, licenses, mixing, overlap, pages, quality, toxicity, vectors
from encore.session import Stages

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "po") for b in ("r", "st", "n", "l", "ck", "d")]
DOCS = "doc_id long, text string, source string, lang string, extra string"


def prose(n: int, seed: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(n))


def brute_groups(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {}
    for i, text in texts.items():
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_shingle_groups_equal_brute_force(spark):
    texts = {0: None, 1: "", 2: "  \n", 3: "one two", 4: "One  two", 5: "one two three"}
    base, draw = prose(60, 1).split(), random.Random(2)
    for i in range(6, 26):
        copy = list(base)
        for _ in range(i % 5):
            copy[draw.randrange(60)] = f"x{i}"
        texts[i] = " ".join(copy)
    short = prose(12, 3).split()
    texts |= {26: " ".join(short), 27: " ".join([*short, "more"]), 28: " ".join(short[1:]), 29: prose(3000, 4)}
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], "doc_id long, text string, component_id string")
    got = {r["doc_id"]: r["component_id"] for r in overlap.near_copies(docs, Stages(spark)).collect()}
    assert got == brute_groups(texts)


def test_one_of_each_group_stays_whatever_the_ids(spark):
    a, b, c, d = (prose(50, i) for i in range(4))
    rows = [(5, a), (5, a), (3, a + " end"), (7, b), (7, c), (None, d), (None, d), (None, b), (8, ""), (8, ""), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, a + " end"), (7, b), (7, c), (None, d), (8, ""), (9, None)], key=str)
    once = spark.createDataFrame([(5, a), (3, a + " end"), (7, b)], docs.schema)
    assert {r["doc_id"] for r in corpus_pipeline.keep_one_of_each_group(spark, once, "").collect()} == {3, 7}


def test_bit_maps_never_differ_in_more_places_than_the_sets():
    draw = np.random.default_rng(1)
    pool = draw.integers(0, 1 << 63, 90000, dtype=np.uint64)
    sets = [pool[:n] for n in (1, 1500, 2100, 4000, 5000, 80000)] + [pool[40000:45000]]
    pairs = [(a, b) for a in sets for b in sets]
    found = overlap.differing_bits(*([overlap.bit_map(p[k]) for p in pairs] for k in (0, 1)))
    for (a, b), bits in zip(pairs, found):
        assert bits <= len(np.setxor1d(a, b))
    assert found[-3] > 0.25 * 10000  # two sets of 5,000 without a common shingle are told apart


def test_shingle_groups_of_an_empty_table(spark):
    assert overlap.near_copies(spark.createDataFrame([], "doc_id long, text string"), Stages(spark)).count() == 0


def test_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(0)
    centres = draw.standard_normal((8, 16))
    rows = [(i, (centres[i % 8] + draw.standard_normal(16) * 0.25).tolist()) for i in range(200)]
    rows += [(200 + i, rows[0][1]) for i in range(5)]
    good = np.array([v for _, v in rows])
    rows += [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, [None] * 16)]
    unit = good / np.linalg.norm(good, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    group = np.arange(len(good))
    for _ in group:
        group = np.minimum(group, np.where(linked, group[None], 10**6).min(axis=1))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in vectors.near_vectors(table, Stages(spark), interval=16).collect()}
    assert [got[i]["n_links"] for i in range(205)] == linked.sum(axis=1).tolist()
    assert [got[i]["component_id"] for i in range(205)] == group.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in (300, 301, 302, 303))


def test_single_precision_vectors_meet_without_a_shuffle(spark, capsys):
    draw = np.random.default_rng(1)
    x = np.repeat(draw.standard_normal((40, 32)), 3, axis=0) + draw.standard_normal((120, 32)) * 0.2
    x = x.astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    got = {r["vec_id"]: r["n_links"] for r in vectors.near_vectors(table, Stages(spark), interval=16).collect()}
    assert [got[i] for i in range(120)] == ((unit @ unit.T >= 0.9).sum(axis=1) - 1).tolist()
    vectors.close_intervals(spark.createDataFrame([], vectors.INTERVALS), 0.4).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_tokens_round_trip_and_appending():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    tiktoken = pytest.importorskip("tiktoken")
    v = bytepairs.vocabulary(bytepairs.read_rank_file())
    other = tiktoken.Encoding("own", pat_str=bytepairs.SPLIT_PATTERN, mergeable_ranks=v.ranks, special_tokens={})
    draw = random.Random(1)
    texts = ["", "a" * 300, *("".join(draw.choice(["the", " ", "  ", "\n", "é", "日本", "😀", "'s", "12", "!!", "zz"])
                                     for _ in range(20)) for _ in range(200))]
    for text, ids in zip(texts, v.encode_all(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == other.encode_ordinary(text)
        assert v.decode(ids).decode() == text
        cut = len(text) // 2
        assert v.append(text[:cut], v.encode(text[:cut]), text[cut:]) == ids
    table = bytepairs.PrefixTable(v, b"unbelievable").replace(2, 4, b"xyz").append(b"ness")
    assert table.tokens() == bytepairs.PrefixTable(v, b"unxyzlievableness").tokens()


def test_mix_meets_its_targets(spark):
    rows = [(i, prose(5 + i % 40, i), None if i % 7 == 0 else f"s{i % 4}", "xx", "") for i in range(400)]
    rows += [(900, None, "s0", None, None), (901, "", "empty", None, None)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, DOCS), Stages(spark)).collect()
    size, taken, target = {}, {}, {}
    for r in mixed:
        m = r["mix"]
        assert 0 <= m["taken"] <= 3 * m["size"]
        size[r["source"]] = size.get(r["source"], 0) + m["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + m["taken"]
        target[r["source"]] = m["target"]
    assert len(mixed) == 402 and sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 3 * size[s] for s in size)


def test_page_text():
    html = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a href=x>Menu</a></nav>"
            "<div class='ad'>Buy</div><article><h1>Head &amp; tail</h1><p>One\n two<br>three.<p><b>Four.</article>"
            "<div id='comments'><p>A reader writes at length about this.</p></div><footer>End</footer>")
    assert pages.main_text(html) == "Head & tail\nOne two three.\nFour."
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<nav>x</nav>") == ""


def test_page_text_without_an_article_element_is_whole():
    long, short = prose(60, 1), prose(40, 2)
    for page in (f"<h1>Title</h1><p>{long}</p><p>{short}</p>", f"<h1>Title</h1><div><p>{long}</div><div><p>{short}</div>",
                 f"<table><tr><td><h1>Title</h1><p>{long}<p>{short}</td></tr></table>"):
        assert pages.main_text(f"<html><body>{page}</body></html>") == pages.main_text(page) == f"Title\n{long}\n{short}"


def test_page_text_within_a_marked_layout():
    text, other = prose(60, 1), prose(90, 2)
    menu = "<div class='sidebar'><p>Aside</div>"
    for page in (f"<div class='layout has-sidebar'>{menu}<main><p>{text}</main></div>",
                 f"<div class='content with-comments'><article><p>{text}</article><div class=comments><p>Nice</div></div>",
                 f"<div class='content with-comments'><p>{text}</p>{menu}</div>",
                 f"<div class='layout sidebar-left'><article class='post has-comments'><p>{text}</article></div><p><a>{other}</a>",
                 f"<main><div class='with-sidebar'>{menu}<p>{text}</div></main>",
                 f"<main><article><p>{text}</article><div id=comments><article class=comment>{other}</article></div></main>",
                 f"<article><p>{text}</article><div id=comments><article class=comment>{other}</article></div>"):
        assert pages.main_text(f"<body>{page}</body>") == text


def test_licenses_are_found_wherever_they_stand():
    known = licenses.usual_licenses()
    texts = {path.stem: path.read_text() for path in licenses.TEXTS.glob("*.txt")}
    assert len(texts) > 15
    for k, (name, text) in enumerate(texts.items()):
        commented = "\n".join("# " + line.upper() for line in text.splitlines())
        words = text.split()
        words[7::40] = ["changed"] * len(words[7::40])
        around = [prose(300 + k, k) + "\n" + x + "\n" + prose(500, k + 100) for x in (commented, " ".join(words))]
        whole, changed = known.find(pa.array(around))
        assert {"license": name, "kind": "text", "share": 1.0} in whole
        assert any(x["license"] == name and 0.8 <= x["share"] < 1 for x in changed)
        assert not any(x["license"] == name and x["kind"] == "text" for x in known.find(pa.array([text[:len(text) // 2]]))[0])


def test_license_notices(spark):
    notices = {"Released under the MIT License.": ["MIT"], "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
               "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
               "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
               "SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1"], "licensed under GPLv2": ["GPL-2.0"],
               "The license of the pub is under review, version 3 of the license too.": []}
    rows = [(i, prose(40 * i, i) + "\n" + text + "\n" + prose(9, i)) for i, text in enumerate(notices)]
    docs = spark.createDataFrame([*rows, (90, None), (91, "")], "doc_id long, text string")
    got = {r["doc_id"]: [x["license"] for x in r["licenses"]]
           for r in licenses.with_licenses(docs, licenses.usual_licenses()).collect()}
    assert got == dict(enumerate(notices.values())) | {90: [], 91: []}


def test_fingerprints():
    text = " ".join(f"w{i}" for i in range(200))
    texts = pa.array([text, text, text + " more", "other words here", None, ""])
    prints = fingerprints.fingerprints(texts, fingerprints.terms_of(texts))
    alike = fingerprints.likeness(prints[:1].repeat(6, axis=0), prints)
    assert alike[0] == alike[1] == 1 and alike[2] > 0.8 and alike[3] < 0.1 and alike[4] == 0
    assert fingerprints.likeness(prints[4:5], prints[5:6])[0] == 1


def test_words_of_one_document_do_not_change_fingerprints(spark):
    texts = [f"common w{i // 2} v{i // 2} u{i // 2}" for i in range(80)]
    texts[0] += " mistyped"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    band = fingerprints.term_band(docs)
    assert band.count() == 120
    got = {r["doc_id"]: r["fingerprint"] for r in fingerprints.with_fingerprint(docs, band).collect()}
    assert len(got) == 80 and got[0] == got[1] != got[2] == got[3]
    both = {r["doc_id"]: r["fingerprint"] for r in fingerprints.compare_with_edits(docs, band).collect()}
    assert both == got


def test_edits_take_the_next_document(spark):
    docs = spark.createDataFrame([(1, "abcd"), (5, "EFGHIJ"), (9, "xy"), (7, None)], "doc_id long, text string")
    band = fingerprints.term_band(docs)
    import hashlib
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for size in (1, 2, 100):
        ranged = fingerprints.beside_next(docs, size)
        assert ranged.where("not extra").count() == 4
    got = {r["doc_id"]: r["edited_sha256"] for r in fingerprints.compare_with_edits(docs, band).collect()}
    assert got == {9: digest("x"), 7: digest(""), 5: digest("EFGabc"), 1: digest("abxy")}


def test_finding_terms_takes_little_memory():
    texts = pa.array([prose(2000, i) for i in range(400)])
    list(fingerprints.distinct_terms(texts.slice(0, 1)))
    tracemalloc.start()
    for _ in fingerprints.distinct_terms(texts):
        pass
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 5 * texts.nbytes, most


def test_terms_are_answered_for_in_order():
    draw = np.random.default_rng(4)
    terms = np.unique(fingerprints.shortened(draw.integers(0, 1 << 64, 5000, np.uint64)))
    known = terms[draw.random(len(terms)) < 0.4]
    for parts in (1, 7):
        part, _, packs = fingerprints.blocks(terms, parts)
        assert (np.concatenate([fingerprints.unpacked(x) for x in packs]) == terms).all()
        found = [np.packbits(fingerprints.among(fingerprints.unpacked(x), known)).tobytes() for x in packs]
        answer = pa.table({"part": part, "found": pa.array(found, pa.binary())}).take(pa.array(np.arange(len(part))[::-1]))
        assert (fingerprints.confirmed(terms, answer, parts) == known).all()


def test_classifiers_on_held_out_rows():
    good = [prose(40, i) for i in range(120)]
    bad = [" ".join(w + "!!" for w in prose(40, 500 + i).upper().split()) for i in range(120)]
    labels = np.repeat([1, 0], 100)
    model = quality.fit([pa.array(good[:100] + bad[:100])], labels)
    assert (model.score(pa.array(good[100:])) > 0.5).all() and (model.score(pa.array(bad[100:])) < 0.5).all()
    assert ((0 <= (s := model.score(pa.array([None, ""])))) & (s <= 1)).all()
    other = [" ".join(w[::-1] for w in x.split()) for x in good]
    found = language.fit([pa.array(good[:100] + other[:100])], ["aa"] * 100 + ["bb"] * 100)
    best, _ = found.predict(pa.array(good[100:] + other[100:]))
    assert [found.languages[i] for i in best] == ["aa"] * 20 + ["bb"] * 20


def test_toxicity_slopes_are_those_of_the_loss():
    from encore.llm.textarrays import slices
    model = toxicity.ToxicityModel()
    w = toxicity.windows(next(slices(pa.array([prose(50, 1), "one"]))))
    assert sorted(set(w.owner)) == [0, 1] and len(w.words) == 3
    target, chosen = np.array([1, 0, 0]), np.arange(3)
    before = model.window_scores(w)
    for _ in range(60):
        model.learn(w, chosen, target, np.ones(3), 0.02)
    after = model.window_scores(w)
    assert after[0] > before[0] and after[1] < after[0] and after[2] < after[0]
    assert model.score(pa.array([None, "", " . "])).tolist() == [0, 0, 0]
