"""The prefix trie against one built with plain dictionaries."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from verdictflow.llm.prefix_trie import prefix_nodes, turns_of, with_shared_openings

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def expected(rows, rebuilt=True):
    own = defaultdict(list)
    for c, turn, role, text, _ in rows:
        own[c].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    convs = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 6 if rebuilt else 0
        convs[c] = own.get(c - c % 100, [])[:h] + turns[h:]
    members = defaultdict(list)
    for c, turns in convs.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, ids in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(ids) - 1) * len(node[-1][1]) if node else 0
    return sorted(
        (min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), children[node], leaves[node], saved[node],
         hashlib.sha256(",".join(str(c) for c in sorted(ids) if len(convs[c]) == len(node)).encode()).hexdigest())
        for node, ids in members.items()
    )


def found(nodes):
    return sorted((tuple(r) for r in nodes.collect()), key=lambda r: (r[0], r[1], r[2] is not None, r[2] or 0, *r[3:]))


def made_up(seed, count):
    # turns are invented letters, so that many conversations begin alike
    draw, rows = random.Random(seed), []
    for c in range(count):
        c = draw.choice([c, c * 100, -c])
        if any(r[0] == c for r in rows[-40:]):
            continue
        for turn in draw.choice([range(draw.randrange(1, 9)), range(2), [None, 3, 7]]):
            rows.append((c, turn, draw.choice(["user", "user", None]), draw.choice(["a", "a", "é𝄞", "", None]), "clash"))
    return list({r[:2]: r for r in rows}.values())


@pytest.mark.parametrize("block", [1, 7, 10_000])
def test_matches_dictionaries(spark, block):
    rows = made_up(1, 500) + [(10_000 + i, 0, "user", "hello", None) for i in range(300)]
    rows += [(20_000, i, "user", "long", None) for i in range(60)]
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, block)
    try:
        assert found(prefix_nodes(with_shared_openings(turns_of(table)))) == expected(rows)
    finally:
        spark.conf.set(setting, before)


def test_repeated_rows_are_turns(spark):
    rows = [(1, 0, "user", "a", None)] * 3 + [(2, 0, "user", "a", None)] * 2
    nodes = prefix_nodes(turns_of(spark.createDataFrame(rows, SCHEMA)))
    assert found(nodes) == expected(rows, rebuilt=False)


def test_conversations_without_turns(spark):
    # these five lose all turns: they take more opening turns than they have, from a conversation that is absent
    rows = [(c, 0, "user", "a", None) for c in range(101, 140) if zlib.crc32(str(c).encode()) % 6][:5]
    nodes = prefix_nodes(with_shared_openings(turns_of(spark.createDataFrame(rows, SCHEMA))))
    assert found(nodes) == expected(rows)
    assert nodes.first().n_leaves == 1


def test_no_conversations(spark):
    assert prefix_nodes(with_shared_openings(turns_of(spark.createDataFrame([], SCHEMA)))).collect() == []


def test_given_tables(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/conversations.parquet")
    rows = [(*r, None) for r in table.select("conv_id", "turn", "role", "text").collect()]
    assert found(prefix_nodes(with_shared_openings(turns_of(table)))) == expected(rows)
