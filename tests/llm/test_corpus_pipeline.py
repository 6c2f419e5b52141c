"""All stages over small documents whose fate is known. All texts here are made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, n_chars long, score string, evidence string, n_words string, kept_text string, `a.b` string"


def written(spark, folder, docs, labels):
    rows = [(i, t, len(t or ""), "s", "e", "w", "k", f"own {i}") for i, t in docs]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    draw = random.Random(5)
    text = lambda n, *more: " ".join(draw.sample([*more, *(f"w{draw.randrange(9_000)}" for _ in range(n - len(more)))], n))
    docs = {i: text(90) for i in range(300)}
    junk, toxic = range(300, 360), range(360, 420)
    docs |= {i: " ".join(w + " ###" for w in text(60).split()) for i in junk}
    docs |= {i: text(90, "vileword", "foulword", "nastyword") for i in toxic}
    labels = [(i, int(i not in junk), int(i in toxic)) for i in docs if i % 4]
    passage = text(60)
    docs |= {500: docs[0], 501: docs[1] + " more", 502: f"{text(40)} {passage}", 503: f"{passage} {text(40)}"}
    rows = [*docs.items(), (2, docs[2]), (3, text(90)), (600, None), (601, ""), (602, "too short"), (None, text(90))]
    return written(spark, tmp_path_factory.mktemp("corpus"), rows, [*labels, (7, None, None), (None, 1, 0)]), passage


def test_each_stage_keeps_clean_documents_whole(spark, corpus):
    folder, passage = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = [*range(300), 2, 3, 502, 503]
    gone = {"quality rules": {*range(300, 360), 600, 601, 602}, "toxicity": set(range(360, 420)), "near duplicates": {500, 501}, "repeated passages": set()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r.doc_id for r in docs.collect()}
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
        docs = after.checkpoint()
        assert before - {r.doc_id for r in docs.collect()} == gone[name], name
    found = docs.collect()
    # the repeated row went, the other text under the same id stayed
    assert sorted(r.doc_id for r in found if r.doc_id is not None) == sorted(clean)[:2] + sorted(clean)[3:]
    assert all((r.score, r.evidence, r.n_words, r.kept_text, r["a.b"]) == ("s", "e", "w", "k", f"own {r.doc_id}") for r in found)
    assert all(r.n_chars == len(r.text) for r in found)
    assert [r.doc_id for r in found if passage in r.text] == [502]


def test_whole_run(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus[0])
    filled = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end")).collect()
    assert all(r.n == r.end <= 2048 for r in filled)
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == {*range(300), 502, 503, None}


def test_no_documents(spark, tmp_path):
    assert corpus_pipeline.run(spark, written(spark, tmp_path, [], [])).count() == 0
