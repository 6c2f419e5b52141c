"""Pack tokenised documents into training sequences of a fixed capacity.

Documents become token pieces, and pieces fill sequences, best fit first.
Packing is hierarchical: each task packs the pieces of its own partition and
emits the sequences that are nearly full. The others become items themselves;
they go on to fewer tasks, which pack them again, until one task is left or a
round joins nothing. An item holds its pieces with their offsets, at most one
for each token, so only short rows move.

Defined cases: null and empty texts are packed as their end token alone. Names of
special tokens, such as <|endoftext|>, are ordinary text in a document. Rows
that share an id are packed each on their own. Pieces of full capacity fill a
sequence by themselves.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdictflow.llm.words import slices

CAPACITY = 2048
#: Id that ends each document.
END = 0
#: Tokens that a sequence may lack and still be emitted before the last round.
SLACK = 8
#: Items that one task packs, and tasks whose leftovers meet in one of the next round.
TASK_ITEMS, FAN_IN = 100_000, 8
#: How byte-level vocabularies of this kind split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space as the pattern knows it, in runs too long for its look-ahead.
LONG_RUN = 100_000
_LONG_RUNS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG_RUN)


def tokenizer(rank_file: str) -> tiktoken.Encoding:
    """Byte-level BPE from a file of base64 tokens and their ranks."""
    return _encoding(rank_file, PATTERN)


def _encoding(rank_file: str, pattern: str) -> tiktoken.Encoding:
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def encoder(rank_file: str) -> Callable[[str], np.ndarray]:
    """Ids of a text of any kind and length."""
    usual = tokenizer(rank_file)
    whole: list[tiktoken.Encoding] = []

    def encode(text: str) -> np.ndarray:
        ids, at = [], 0
        for run in _LONG_RUNS.finditer(text) if len(text) >= LONG_RUN else ():
            # the pattern leaves the last white space to the word after it
            end = run.end() - (run.end() < len(text))
            if not whole:
                whole.append(_encoding(rank_file, r"[\s\S]+"))
            ids += [usual.encode_to_numpy(text[at : run.start()], disallowed_special=()), whole[0].encode_to_numpy(text[run.start() : end], disallowed_special=())]
            at = end
        ids.append(usual.encode_to_numpy(text[at:], disallowed_special=()))
        return np.concatenate(ids) if len(ids) > 1 else ids[0]

    return encode


def default_ranks() -> str:
    """The 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _token_pieces(rank_file: str | None, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(rank_file or default_ranks())
        for batch in batches:
            for part in slices(batch, "text"):
                row, piece, start, length, crc = [], [], [], [], []
                for n, text in enumerate(part["text"].to_pylist()):
                    ids = np.append(encode(text or ""), END).astype("<u4")
                    # the first piece takes what the full ones leave
                    cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                    for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                        row.append(n), piece.append(k), start.append(a), length.append(b - a)
                        crc.append(zlib.crc32(ids[a:b].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [part["id"].take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), *(pa.array(x, pa.int64()) for x in (start, length, crc))],
                    ["id", "piece", "start", "length", "ids_crc32"],
                )

    return run


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rank_file: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Token pieces of each document: number, tokens before it, length and CRC-32 of its little-endian 32-bit ids.

    rank_file must be readable on every executor; by default it is the one
    that TOKENIZER_DIR holds there.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    pieces = texts.mapInArrow(_token_pieces(rank_file, capacity), f"id {kind}, piece int, start long, length long, ids_crc32 long")
    return pieces.withColumnRenamed("id", id_col)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: longest items first, each into the fullest bin that takes it."""
    bins: list[list[int]] = []
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    free = 0  # bit r is set while some bin has room for r more
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[item]
        fits = free >> length
        if fits:
            left = length + (fits & -fits).bit_length() - 1
            at = room[left].pop()
            if not room[left]:
                free &= ~(1 << left)
            bins[at].append(item)
        else:
            left, at = capacity, len(bins)
            bins.append([item])
        room[left - length].append(at)
        if left > length:
            free |= 1 << (left - length)
    return bins


def _packs(capacity: int, slack: int):
    """Mapper: items of a partition to items that hold several."""

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        lengths, members = frame["filled"].tolist(), frame["members"].tolist()
        filled, joined = [], []
        for own in best_fit(lengths, capacity):
            at, parts = 0, []
            for item in own:
                parts += [{"piece": m["piece"], "offset": m["offset"] + at} for m in members[item]]
                at += lengths[item]
            filled.append(at)
            joined.append(parts)
        return pd.DataFrame({"done": [x >= capacity - slack for x in filled], "filled": filled, "members": joined})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, count = [], 0
        for frame in frames:
            held.append(frame)
            count += len(frame)
            if count >= TASK_ITEMS:
                yield pack(pd.concat(held))
                held, count = [], 0
        if held:
            yield pack(pd.concat(held))

    return run


def pack(pieces: DataFrame, length_col: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to every row of pieces, none longer than capacity.

    Offsets of a sequence run from 0 without gaps. Columns of pieces by these
    two names are replaced.
    """
    kept = F.struct(*[c for c in pieces.columns if c not in ("sequence_id", "offset")])
    member = F.struct(kept.alias("piece"), F.lit(0).cast("long").alias("offset"))
    items = pieces.select(F.col(length_col).cast("long").alias("filled"), F.array(member).alias("members"))
    schema = T.StructType([T.StructField("done", T.BooleanType()), *items.schema.fields])
    done, before = [], None
    tasks = None
    while True:
        packed = items.mapInPandas(_packs(capacity, SLACK), schema).checkpoint()
        done.append(packed.where("done"))
        rest = packed.where("NOT done").drop("done")
        left = rest.count()
        if left == 0 or tasks == 1 or left == before:
            done.append(packed.where("NOT done"))
            break
        tasks = max(1, (tasks or packed.rdd.getNumPartitions()) // FAN_IN, -(-left // TASK_ITEMS))
        items, before = rest.repartition(tasks), left
    sequences = done[0]
    for more in done[1:]:
        sequences = sequences.union(more)
    numbered = sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "members")
    rows = numbered.select("sequence_id", F.explode("members").alias("m"))
    return rows.select("m.piece.*", "sequence_id", "m.offset")


def packed_documents(spark, folder: str) -> DataFrame:
    """The token pieces of all documents and their places in sequences of 2048 tokens."""
    return pack(token_pieces(spark.read.parquet(f"{folder}/documents.parquet")))
