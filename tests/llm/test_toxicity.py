"""Toxicity: exact neighbours against a dense search, and held-out accuracy."""

from __future__ import annotations

import random

import numpy as np

from verdictflow.llm.toxicity import COMMON, NEAREST, THRESHOLD, ExampleIndex, fit_examples, rising_curve, with_toxicity


def test_index_finds_the_nearest_examples():
    draw = np.random.default_rng(3)
    rarity = draw.uniform(1, 5, 40)
    examples = []
    for i in range(300):
        places = np.flatnonzero(draw.random(40) < 0.1)
        examples.append((i, i % 3 == 0, places, draw.integers(1, 5, len(places))))
    index = ExampleIndex.build(np.arange(40, dtype=np.uint64), rarity, examples)

    def dense(places, counts):
        row = np.zeros(41)
        row[places], row[40] = (1 + np.log(counts)) * rarity[places], COMMON
        return row / np.linalg.norm(row)

    table = np.array([dense(p, c) for _, _, p, c in examples])
    for _, _, places, counts in examples[:50]:
        near, cosines = index.nearest(places, counts)
        every = (table @ dense(places, counts)).round(12)
        wanted = np.lexsort((np.arange(300), -every))[:NEAREST]
        assert near.tolist() == wanted.tolist()
        assert np.allclose(cosines, every[wanted])


def test_held_out_accuracy(spark):
    """Made-up words stand for abuse; half of the labelled texts are not shown to the index."""
    draw = random.Random(1)
    rows = []
    for i in range(600):
        words = [draw.choice("abcdefgh") * 2 + str(draw.randrange(300)) for _ in range(draw.randrange(20, 120))]
        if i % 4 == 0:
            for _ in range(4):
                words.insert(draw.randrange(len(words)), draw.choice(["zorgle", "ZORGLED", "quibnak", "quibnaks"]))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = fit_examples(docs, docs.where("doc_id < 300"))
    found = with_toxicity(docs, index).where("doc_id >= 300").collect()
    assert sum((r.score >= THRESHOLD) == bool(r.toxic) for r in found) >= 0.98 * len(found)

    odd = spark.createDataFrame([(1, None, 5), (1, "", 5), (None, "x" * 80_000, None), (2, "zorgle zorgle quibnak", 1)], "doc_id long, text string, score int")
    scores = with_toxicity(odd, index).collect()
    assert [r.score >= THRESHOLD for r in scores] == [False, False, False, True]
    assert with_toxicity(odd.limit(0), index).collect() == []


def test_no_toxic_examples(spark):
    docs = spark.createDataFrame([(1, "a b", 0), (2, "c", None)], "doc_id long, text string, toxic int")
    for labels in (docs, docs.limit(0)):
        assert [r.score for r in with_toxicity(docs, fit_examples(docs, labels)).collect()] == [0.0, 0.0]


def test_curve_is_the_best_rising_fit():
    shares, toxic = np.array([0.5, 0.1, 0.2, 0.3, 0.9, 0.2]), np.array([1, 0, 1, 0, 1, 0])
    ends, scores = rising_curve(shares, toxic, np.array([1.0, 1, 1, 1, 1, 1]))
    assert np.interp([0.0, 0.1, 0.2, 0.25, 0.3, 0.5, 1.0], ends, scores).round(6).tolist() == [0, 0, 0.333333, 0.333333, 0.333333, 1, 1]
    _, weighted = rising_curve(shares, toxic, np.array([1.0, 1, 2, 1, 1, 1]))
    assert weighted.max() == 1 and 0.5 in weighted
