"""Repeated passages against a plain search over all windows."""

from __future__ import annotations

import random

from verdictflow.llm.substring_dedup import remove_repeated_passages


def expected(rows, window):
    """Counts and kept words by comparing every window with all earlier ones."""
    texts = [(i, (t or "").encode().split()) for i, t in rows]
    last = 1 << 63
    first = {}
    for i, words in texts:
        for at in range(len(words) - window + 1):
            key, place = tuple(words[at : at + window]), (last if i is None else i, at)
            first[key] = min(first.get(key, place), place)
    out = []
    for i, words in texts:
        gone = set()
        for at in range(len(words) - window + 1):
            if first[tuple(words[at : at + window])] < (last if i is None else i, at):
                gone.update(range(at, at + window))
        kept = b" ".join(w for n, w in enumerate(words) if n not in gone).decode()
        out.append((i, len(words), len(gone), kept))
    return sorted(out, key=str)


def test_against_plain_search(spark):
    draw = random.Random(5)
    passage = " ".join(f"p{n}" for n in range(40))
    rows = []
    for i in range(120):
        words = [draw.choice("abcdefgh") + str(draw.randrange(9)) for _ in range(draw.randrange(90))]
        if i % 3 == 0:
            words.insert(draw.randrange(len(words) + 1), passage)
        rows.append((i, draw.choice([" ", "\n", " \t "]).join(words)))
    rows += [(200, rows[9][1]), (201, rows[9][1]), (202, "same " * 500), (203, None), (204, ""), (205, "x" * 90_000)]
    rows += [(300, passage + " one"), (300, "two words before " + passage), (None, rows[12][1]), (7, rows[7][1])]
    docs = spark.createDataFrame([(i, t, "extra", 1) for i, t in rows], "doc_id long, text string, doc string, n_words int")
    for window in (5, 20):
        found = remove_repeated_passages(docs.repartition(5), window=window)
        assert found.columns == ["doc_id", "text", "doc", "n_words", "n_removed", "kept_text"]
        got = [(r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in found.collect()]
        assert sorted(got, key=str) == expected(rows, window)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).collect() == []
