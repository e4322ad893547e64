"""The training-text jobs over whole small tables made up for the tests: none, unlabelled and
odd rows, and the pipeline from end to end."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from encore.llm import bytepairs, language, mixing, quality, toxicity
from encore.session import Stages, materialize

DOCS = "doc_id long, text string, lang string, source string, n_chars long, target string, kind int, groups int, mix string"
LABELS = "doc_id long, quality int, toxic int"


def save(spark, folder, docs, labels) -> str:
    spark.createDataFrame(docs, DOCS).repartition(4).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.mark.parametrize("texts", [[], [None, "", "some words here"]])
def test_scores_without_labels(spark, tmp_path, texts):
    folder = save(spark, tmp_path, [(i, t, None, "a", 0, "x", 1, 1, "y") for i, t in enumerate(texts)], [])
    assert [r.score for r in quality.document_quality(spark, folder).collect()] == [0.5] * len(texts)
    assert [r.score for r in toxicity.document_toxicity(spark, folder).collect()] == [0.0] * len(texts)
    assert [r.lang_pred for r in language.document_language(spark, folder).collect()] == ["und"] * len(texts)


def test_mix_keeps_columns_with_its_own_names(spark):
    docs = spark.createDataFrame([(1, "a b c", "en", "s", 5, "x", 7, 9, "old"), (1, "d", None, None, 1, "x", 7, 9, "old")], DOCS)
    mixed = mixing.mix_sources(docs, Stages(spark)).collect()
    assert {(r.target, r.kind, r.groups) for r in mixed} == {("x", 7, 9)} and sorted(r.mix["size"] for r in mixed) == [1, 3]


def test_appended_text_is_encoded_as_a_whole():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    v = bytepairs.vocabulary(bytepairs.read_rank_file())
    cases = [("we'l", "l"), ("they'r", "e"), ("I'v", "e go"), ("a ", " b"), ("", "x"), ("x", ""), ("a\n", "\n b")]
    draw = random.Random(2)
    cases += [tuple("".join(draw.choice("l'rev \n1é") for _ in range(draw.randrange(9))) for _ in range(2)) for _ in range(2000)]
    for text, more in cases:
        assert v.append(text, v.encode(text), more) == v.encode(text + more), (text, more)


def test_pipeline_from_end_to_end(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    draw = random.Random(6)
    vocabulary = {"en": "the house stands near a river and people walk there with their dogs every morning".split(),
                  "de": "das Haus steht nahe am Fluss und die Leute gehen dort jeden Morgen mit ihren Hunden".split()}
    docs, labels = [], []
    for i in range(300):
        lang = ("en", "de")[i % 2]
        words = [draw.choice(vocabulary[lang]) for _ in range(60)]
        good = i % 3 > 0
        text = " ".join(words) if good else " ".join(f"%%{w}%%" for w in words)
        docs.append((i, text, lang, "ab"[i % 5 == 0], len(text), "x", 1, 1, "y"))
        labels.append((i, int(good), 0))
    docs += [docs[1], docs[1], (None, docs[2][1], *docs[2][2:]), (900, None, None, "a", 0, "x", 1, 1, "y")]
    tokens = corpus_pipeline.run(spark, save(spark, tmp_path / "full", docs, labels))
    rows = tokens.orderBy("position").collect()
    texts = {d[0]: d[1] for d in docs}
    v = bytepairs.vocabulary(bytepairs.read_rank_file())
    assert len({r.position for r in rows}) == len(rows)
    assert all(bytes(r.tokens) == v.encode(texts[r.doc_id]) and r.n_tokens * 4 == len(r.tokens) for r in rows)
    kept = {r.doc_id for r in rows}
    assert all(i % 3 for i in kept) and len(kept) > 100 and 900 not in kept
    # The order is that in which the mix stage sorts the documents.
    before = corpus_pipeline.table(spark, str(tmp_path / "full"), "documents")
    for name, stage in corpus_pipeline.STAGES[:3]:
        before = materialize(stage(spark, before, str(tmp_path / "full")), name)
    assert [r.doc_id for r in rows] == [r.doc_id for r in corpus_pipeline.mix(spark, before, "").collect()]


def test_texts_are_encoded_after_sorting(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    folder = save(spark, tmp_path, [(1, "some words", "en", "a", 0, "x", 1, 1, "y")], [])
    coded = corpus_pipeline.encode(spark, corpus_pipeline.table(spark, folder, "documents"), folder)
    plan = coded._jdf.queryExecution().optimizedPlan().toString()
    # What comes first in a plan is done last.
    assert 0 <= plan.index("ArrowEvalPython") < plan.index("Sort [")


def test_pipeline_over_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, save(spark, tmp_path, [], [])).count() == 0
