"""Packing: token ids against another tokenizer library, and gapless sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from verdictflow.llm.packing import best_fit, default_ranks, encoder, pack, token_pieces


def test_pieces_hold_the_ids_of_the_text(spark):
    draw = random.Random(8)
    texts = [None, "", " ", "a", "\n\n  x y \t", "don't they're 12345 £€ ünï 漢字 🙂 \x0b\r", "x" * 9_000, "the same " * 3_000]
    texts += ["".join(draw.choice(["ab", " ", "é", "\n", "7", "!", "Th", "'s"]) for _ in range(draw.randrange(4_000))) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    found = defaultdict(list)
    for r in token_pieces(docs, capacity=512).collect():
        found[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        ids = np.array([*encode.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        at = 0
        for n, (piece, start, length, crc) in enumerate(sorted(found[i])):
            assert (piece, start, crc) == (n, at, zlib.crc32(ids[at : at + length].tobytes()))
            assert length == 512 or (n == 0 and length < 512)
            at += length
        assert at == len(ids)


def test_long_white_space_and_names_of_special_tokens():
    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # names of special tokens in a text are text
    other.encode_special_tokens = True
    encode = encoder(default_ranks())
    long = 1_000_001
    texts = ["a<|endoftext|> b", "a" + " " * long + "word", "\n" * long + "!", "a \u3000" + "\t " * (long // 2), " " * 100_000 + "x" + "\n" * 100_000 + " y"]
    for text in texts:
        assert encode(text).tolist() == other.encode(text, add_special_tokens=False).ids


def test_sequences_are_full_and_gapless(spark):
    draw = random.Random(9)
    rows = [(i // 2, draw.choice([draw.randrange(1, 60), draw.randrange(1, 101), 100])) for i in range(20_000)]
    pieces = spark.createDataFrame(rows, "doc_id long, length long").repartition(11)
    sequences = defaultdict(list)
    packed = pack(pieces, capacity=100).collect()
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    assert sorted((r.doc_id, r.length) for r in packed) == sorted(rows)
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 100
    assert len(sequences) <= 1.01 * sum(length for _, length in rows) / 100


def test_items_that_cannot_share(spark):
    pieces = spark.createDataFrame([(i, 60) for i in range(500)], "doc_id long, length long").repartition(7)
    assert pack(pieces, capacity=100).select("sequence_id").distinct().count() == 500
    assert pack(pieces.limit(0), capacity=100).collect() == []


def test_best_fit_takes_the_fullest_bin():
    assert best_fit([6, 5, 4, 3, 2], 10) == [[0, 2], [1, 3, 4]]
