"""Share of equal samples against the generalised Jaccard similarity of word counts."""

from __future__ import annotations

import random
from collections import Counter

from verdictflow.llm.fingerprints import fingerprints, likeness


def test_likeness_estimates_similarity(spark):
    draw = random.Random(3)
    rows, wanted = [], []
    for i in range(150):
        one = [f"w{min(draw.randrange(60), draw.randrange(60))}" for _ in range(100)]
        two = one[: draw.randrange(101)] + [f"v{draw.randrange(60)}" for _ in range(40)]
        a, b = Counter(one), Counter(two)
        wanted.append(sum((a & b).values()) / sum((a | b).values()))
        rows += [(i, 0, " ".join(one)), (i, 1, "\n".join(two))]
    found = fingerprints(spark.createDataFrame(rows, "id int, side int, text string"), ["id", "side"])
    pairs = found.where("side = 0").withColumnRenamed("fingerprint", "a").join(found.where("side = 1").withColumnRenamed("fingerprint", "b"), "id")
    off = [r.near - wanted[r.id] for r in pairs.select("id", likeness("a", "b").alias("near")).collect()]
    assert abs(sum(off) / len(off)) < 0.02
    assert sum(x * x for x in off) / len(off) < 0.01


def test_odd_texts(spark):
    texts = [(1, None), (2, ""), (3, " \n"), (4, "a b a"), (5, "b a\ta"), (6, "a b")]
    found = {r.id: r.fingerprint for r in fingerprints(spark.createDataFrame(texts, "id int, text string"), ["id"]).collect()}
    assert found[1] == found[2] == found[3] == "0" * len(found[4])
    assert found[4] == found[5] != found[6]
