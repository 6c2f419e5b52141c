"""Gradients against differences, and word counts against plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from verdictflow.llm.language_model import END, HIDDEN, WORDS, RecurrentModel, _packed_words, frequent_words, score_documents, train_model
from verdictflow.llm.words import words_of


def test_gradients():
    model = RecurrentModel(np.arange(5, dtype=np.uint64))
    model.w = {k: v.astype(np.float64) for k, v in model.w.items()}
    draw = np.random.default_rng(2)
    tokens = draw.integers(0, WORDS, (6, 3))
    tokens[3, 1] = END
    following = np.roll(tokens, -1, axis=0)
    h = draw.standard_normal((HIDDEN, 3)) * 0.1
    slope, _, _ = model.slopes(tokens, following, h)
    for name, weights in model.w.items():
        at = np.unravel_index(np.argmax(np.abs(slope[name])), weights.shape)
        losses = []
        for step in (1e-5, -2e-5):
            weights[at] += step
            losses.append(model.slopes(tokens, following, h)[2])
        weights[at] += 1e-5
        assert math.isclose((losses[0] - losses[1]) / 2e-5, slope[name][at], rel_tol=1e-3, abs_tol=1e-7)


def test_gradients_of_repeated_tokens():
    model = RecurrentModel(np.arange(5, dtype=np.uint64))
    model.w = {k: v.astype(np.float64) for k, v in model.w.items()}
    # two words of the first class, the last of it, and one of another, each several times
    tokens = np.array([2, 3, 31, 40])[np.random.default_rng(3).integers(0, 4, (8, 5))]
    h = np.zeros((HIDDEN, 5))
    slope = model.slopes(tokens, np.roll(tokens, -1, axis=0), h)[0]["x"]
    inputs = model.w["x"]
    assert set(np.unique(np.nonzero(slope)[1])) == {2, 3, 31, 40}
    for token in (2, 3, 31, 40):
        losses = []
        for step in (1e-5, -2e-5):
            inputs[:, token] += step
            losses.append(model.slopes(tokens, np.roll(tokens, -1, axis=0), h)[2])
        inputs[:, token] += 1e-5
        assert math.isclose((losses[0] - losses[1]) / 2e-5, slope[:, token].sum(), rel_tol=1e-3, abs_tol=1e-7)


def test_scores_do_not_depend_on_neighbours():
    model = RecurrentModel(np.arange(50, dtype=np.uint64))
    texts = [np.random.default_rng(i).integers(1, 60, i * 7 % 40) for i in range(20)]
    first = np.cumsum([0, *map(len, texts)])
    together = model.text_scores(np.concatenate(texts), first)
    alone = [model.text_scores(t, np.array([0, len(t)]))[0] for t in texts]
    assert np.allclose(together, alone, atol=1e-3)


def base_scores(rows):
    """id, n_tokens, n_known, train_tokens and base_score of each row; ids that 3 divides are held out."""
    split = lambda t: [*(t or "").lower().split(), None]
    counts = Counter(w for i, t in rows if i % 3 for w in split(t))
    total = sum(counts.values())
    base = lambda words: sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
    return sorted((i, len(split(t)), sum(counts[w] > 0 for w in split(t)), total, round(base(split(t)), 6)) for i, t in rows)


def test_frequent_words_go_to_no_bucket(spark):
    draw = random.Random(3)
    rows = [(i, "the " * 5 + " ".join(f"w{int(draw.paretovariate(0.4)) % 5_000}" for _ in range(60))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = score_documents(docs, F.col("doc_id") % 3 == 0, most_frequent=1).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == base_scores(rows)
    texts = docs.select(F.col("doc_id").alias("key"), F.lit(False).alias("held_out"), F.lit("the of the").alias("text"))
    frequent, counts = frequent_words(texts, 2_200)
    assert counts.tolist() in ([200, 400], [400, 200])
    assert texts.mapInArrow(_packed_words(frequent, 4), "bucket long, packed binary").count() == 0


def test_training_covers_all_documents(spark):
    # after "a" comes "b", but for one very long text
    rows = [(0, "c d " * 1_300_000)] + [(i, "a b " * 200) for i in range(1, 400)]
    texts = spark.createDataFrame(rows, "key long, text string").select("key", F.lit(False).alias("held_out"), "text").repartition(4, "key")
    words = words_of(["a b c d"]).hashes
    model = train_model(texts, words)
    for text in ("a b " * 20, "c d " * 20):
        tokens = model.tokens(words_of([text]).hashes)
        assert model.text_scores(tokens, np.array([0, len(tokens)]))[0] > -15


def test_counts_and_base_scores(spark):
    draw = random.Random(7)
    rows = [(i, " ".join(draw.choice("aAbBcde") + draw.choice(["", "x"]) for _ in range(draw.randrange(30)))) for i in range(60)]
    rows += [(100, None), (101, ""), (1, rows[1][1]), (102, "new words only")]
    found = score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") % 3 == 0).collect()
    split = lambda t: [*(t or "").lower().split(), None]
    counts = Counter(w for i, t in rows if i % 3 for w in split(t))
    total = sum(counts.values())
    base = lambda words: sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
    wanted = sorted((i, len(split(t)), sum(counts[w] > 0 for w in split(t)), total, round(base(split(t)), 6)) for i, t in rows)
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == wanted
    assert all(r.score < 0 for r in found)
