"""Piece encoding against a plain Viterbi search, and exact round trips."""

from __future__ import annotations

import random

import numpy as np

from verdictflow.llm import pieces
from verdictflow.llm.pieces import PieceEncoder, default_model, encode_texts


def test_best_scores_and_round_trips(spark):
    coder = PieceEncoder(default_model())
    score = {coder.text_of[i].decode(): s for i, s in zip(coder.ids.tolist(), coder.scores.tolist(), strict=True)}
    by_id = dict(zip(coder.ids.tolist(), coder.scores.tolist(), strict=True))

    def plain(text):
        best = [0.0]
        for end in range(1, len(text) + 1):
            spans = [best[a] + score.get(text[a:end], -np.inf) for a in range(max(0, end - coder.longest), end)]
            best.append(max(*spans, best[-1] + coder.byte_score * len(text[end - 1].encode())))
        return best[-1]

    draw = random.Random(6)
    texts = ["hello world", " two  spaces ", "\n\t", "   ", "ünï 漢字🙂", "a▁b", "x" * 3_000, "The quick brown fox's 12345", "漢字文化圏の語言學研究" * 30]
    texts += ["".join(draw.choice(["the", " ", "é", "\n", "in", "q", "漢"]) for _ in range(draw.randrange(1, 80))) for _ in range(100)]
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        assert coder.decode(ids) == text
        if "▁" not in text:
            assert np.isclose(sum(by_id.get(i, coder.byte_score) for i in ids.tolist()), plain(" " + text))

    rows = encode_texts(spark.createDataFrame([(1, None), (2, ""), (3, "a b")], "doc_id long, text string")).collect()
    assert [len(r.piece_ids) for r in rows][:2] == [0, 0]
    assert coder.decode(np.array(rows[2].piece_ids)) == "a b"


def test_remembered_words_change_nothing(monkeypatch):
    coder, fresh = PieceEncoder(default_model()), PieceEncoder(default_model())
    texts = [f"word{n % 7} other{n} ü{n}🙂" for n in range(60)]
    monkeypatch.setattr(pieces, "KNOWN", 20)
    several = [ids.tolist() for n in range(0, 60, 7) for ids in coder.encode(texts[n : n + 7])]
    assert several == [ids.tolist() for ids in fresh.encode(texts)]
    assert coder.encode([]) == [] and [len(x) for x in coder.encode([None, ""])] == [0, 0]
