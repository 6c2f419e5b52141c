"""Components of near-equal documents against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from verdictflow.llm import ngram_join
from verdictflow.llm.components import connected_components
from verdictflow.llm.ngram_join import similar_components


def expected(rows, size, percent):
    sets = []
    for i, t in rows:
        words = (t or "").encode().lower().split()
        sets.append((i, {tuple(words[n : n + size]) for n in range(max(1, len(words) - size + 1))} if words else set()))
    reach = {i: i for i, _ in rows}

    def find(i):
        while reach[i] != i:
            i = reach[i]
        return i

    for i, a in sets:
        for j, b in sets:
            if i < j and a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = find(i), find(j)
                reach[max(x, y)] = min(x, y)
    return {i: find(i) for i in reach}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_against_all_pairs(spark, size, percent):
    draw = random.Random(size)
    rows, n = [], 0
    for _ in range(60):
        words = [draw.choice("abcdefghij") + str(draw.randrange(30)) for _ in range(draw.choice([1, 2, 4, 8, 30, 90, 300]))]
        for _ in range(draw.choice([1, 1, 2, 6])):
            copy = list(words)
            for _ in range(draw.randrange(1 + len(words) // 18)):
                copy[draw.randrange(len(copy))] = "edit"
            rows.append((n := n + 1, draw.choice([" ", "\n"]).join(copy)))
    rows += [(900, None), (901, ""), (902, " "), (903, rows[0][1].upper()), (904, "a b"), (905, "A B"), (5, rows[4][1])]
    draw.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = {r.node: r.component for r in similar_components(docs, size=size, percent=percent).collect()}
    wanted = expected(rows, size, percent)
    assert {i: found.get(i, i) for i in wanted} == wanted


def test_large_group_searches_few_times(monkeypatch):
    """Near copies of one text: only those far from its middle are searched for, each link is found."""
    draw, searches = random.Random(1), []
    base, rows = [f"w{i}" for i in range(200)], []
    for n in range(600):
        words = list(base)
        for i in draw.sample(range(200), draw.choice([0, 1, 1, 2, 3, 9])):
            words[i] = f"edit{draw.randrange(10**6)}"
        rows.append((n, " ".join(words)))
    reaching = ngram_join.CountTree.reaching
    monkeypatch.setattr(ngram_join.CountTree, "reaching", lambda *a: searches.append(1) or reaching(*a))
    value, first = ngram_join.shingle_sets([t for _, t in rows], 5)
    reach = list(range(600))
    for a, b in ngram_join._trees(value, first, 80):
        reach = [min(reach[a], reach[b]) if x in (reach[a], reach[b]) else x for x in reach]
    assert dict(enumerate(reach)) == expected(rows, 5, 80)
    assert len(searches) < 100


def test_blocks_of_a_neighbourhood_meet(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_BYTES", 4000)
    base = [f"w{i}" for i in range(100)]
    rows = [(n, " ".join([*base[:n], f"edit{n}", *base[n + 1 :]])) for n in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.node: r.component for r in similar_components(docs).collect()} == dict.fromkeys(range(1, 40), 0)


def test_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(7, 7), (200, 201), (201, 200)], "a long, b long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(1, 101)} | {201: 200}


def test_empty_table(spark):
    assert similar_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []
