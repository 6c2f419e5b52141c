"""Text counts against plain Python, and rules that separate labelled texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from verdictflow.llm.quality_rules import DecisionList, judged, rules_for, text_counts


def counted(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_counts(spark):
    draw = random.Random(2)
    texts = [None, "", " ", "\n\n", "a", "a b", " a b c a b c a b", "x\nx\n x\n", "é ü\x0bß # $", "w " * 5_000, "\\n \\t"]
    texts += [draw.choice(["", "\n"]).join(draw.choice(["a ", "b ", "c\n", "#d ", "\t"]) for _ in range(draw.randrange(60))) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    found = {r.doc_id: tuple(r)[1:6] for r in text_counts(docs, "text", F.col("doc_id")).collect()}
    assert found == {i: counted(t) for i, t in enumerate(texts)}


def test_rules_separate_labels(spark):
    draw = random.Random(4)
    rows = []
    for i in range(400):
        words = ["".join(draw.choice("abcdefghij") for _ in range(5)) for _ in range(draw.randrange(60, 200))]
        if i % 5 == 0:
            words = [w + "###" for w in words]
        if i % 5 == 1:
            words = [w.upper() for w in words]
        rows.append((i, " ".join(words), int(i % 5 > 1)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    counts = text_counts(docs, "text", F.col("doc_id"))
    rules = rules_for(counts, docs.where("doc_id % 2 = 0"))
    verdicts = judged(counts, rules).join(docs.select("doc_id", "quality"), "doc_id").collect()
    assert all(r.kept == bool(r.quality) for r in verdicts)


def test_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "a b c", 1), (2, None, None)], "doc_id long, text string, quality int")
    counts = text_counts(docs, "text", F.col("doc_id"))
    assert rules_for(counts, docs) == rules_for(counts, docs.limit(0)) == DecisionList(())
    assert judged(counts.limit(0), DecisionList(())).collect() == []
