"""Encode texts with a SentencePiece vocabulary, many words at a time, and decode them.

Text is cut where no piece can reach across: before each run of spaces, and in
long words, as text without spaces has them, between characters that no piece
joins. Distinct words are encoded once and remembered, up to KNOWN of them. Those
of equal length advance together through the Viterbi recursion: at each position,
hashes of all substrings that end there are looked up in the sorted hashes of the
pieces, and the best sum of scores and its last piece are kept. Characters that
no piece covers become bytes.

Vocabularies made by merging pairs rank their pieces instead of scoring them;
Zipf's law turns rank r into the log-probability -ln(r + 1).

Defined cases: null texts have no pieces, nor do empty ones. White space is
kept as it is, and decoding gives back exactly the encoded text, also where it
holds the character that vocabularies use to stand for a space.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictflow.llm.words import mix, power_of, slices

_SPACE = "▁"
#: Stands for a literal _SPACE while encoding; no piece holds it.
_LITERAL = 0x110000
_UNIT = re.compile(" *[^ ]+| +\\Z")
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Matrix cells of words that advance together.
CELLS = 2_000_000
#: Words to remember, and characters from which a word is looked through for more cuts.
KNOWN, LONG = 100_000, 40


def default_model() -> str:
    """The 32k model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceEncoder:
    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        every = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in every]
        self.byte_ids = np.zeros(256, dtype=np.int64)
        for i in every:
            if model.is_byte(i):
                self.byte_ids[int(self.pieces[i][3:5], 16)] = i
        plain = [i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = np.array([model.get_score(i) for i in plain])
        if (scores == np.round(scores)).all():
            scores = -np.log(1 - scores + scores.max() + 1)
        points = [self._points(self.pieces[i].replace(_SPACE, " ")) for i in plain]
        self.longest = max(map(len, points))
        lengths, hashes = np.array([len(p) for p in points]), np.zeros(len(points), dtype=np.uint64)
        for length in np.unique(lengths):
            own = np.flatnonzero(lengths == length)
            hashes[own] = self._prefixes(np.stack([points[i] for i in own]))[:, -1]
        hashes = mix(hashes + lengths.astype(np.uint64))
        order = np.argsort(hashes)
        self.hashes, self.scores, self.ids = hashes[order], scores[order], np.array(plain)[order]
        #: Whether any piece's hash begins with these 20 bits; most substrings are ruled out by it.
        self.begins = np.zeros(1 << 20, dtype=bool)
        self.begins[self.hashes >> np.uint64(44)] = True
        own = [self.pieces[i].replace(_SPACE, " ") for i in plain]
        self.joined = {text[k : k + 2] for text in own for k in range(len(text) - 1)}
        self._forget()
        #: A byte costs more than any piece.
        self.byte_score = 2 * float(scores.min())
        self.text_of = {i: self.pieces[i].replace(_SPACE, " ").encode() for i in plain} | {int(b): bytes([n]) for n, b in enumerate(self.byte_ids)}

    @staticmethod
    def _points(text: str) -> np.ndarray:
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        return np.where(points == ord(_SPACE), np.uint32(_LITERAL), points)

    @staticmethod
    def _prefixes(points: np.ndarray) -> np.ndarray:
        """Polynomial hashes of all beginnings of each row."""
        out = np.zeros((points.shape[0], points.shape[1] + 1), dtype=np.uint64)
        values = mix(points.astype(np.uint64) + np.uint64(1))
        for at in range(points.shape[1]):
            out[:, at + 1] = out[:, at] * _BASE + values[:, at]
        return out

    def _encode_equal(self, points: np.ndarray) -> list[np.ndarray]:
        """Ids of words of one length, a row of code points each."""
        n, length = points.shape
        prefix = self._prefixes(points)
        powers = np.array([power_of(_BASE, k) for k in range(self.longest + 1)])
        sizes = np.where(points < 0x80, 1, np.where(points < 0x800, 2, np.where(points < 0x10000, 3, 4)))
        sizes = np.where(points == _LITERAL, 3, sizes)
        best = np.full((n, length + 1), -np.inf)
        best[:, 0] = 0
        back, piece = np.zeros((n, length + 1), dtype=np.int64), np.full((n, length + 1), -1)
        row = np.arange(n)
        for end in range(1, length + 1):
            spans = np.arange(1, min(end, self.longest) + 1)
            value = mix(prefix[:, [end]] - prefix[:, end - spans] * powers[spans] + spans.astype(np.uint64))
            score, found = np.full(value.shape, -np.inf), np.zeros(value.shape, dtype=np.int64)
            maybe = np.nonzero(self.begins[value >> np.uint64(44)])
            some = value[maybe]
            at = np.minimum(np.searchsorted(self.hashes, some), len(self.hashes) - 1)
            score[maybe] = np.where(self.hashes[at] == some, self.scores[at] + best[:, end - spans][maybe], -np.inf)
            found[maybe] = self.ids[at]
            by_bytes = best[:, end - 1] + self.byte_score * sizes[:, end - 1]
            most = score.argmax(axis=1)
            use = score[row, most] >= by_bytes
            best[:, end] = np.where(use, score[row, most], by_bytes)
            back[:, end] = np.where(use, end - spans[most], end - 1)
            piece[:, end] = np.where(use, found[row, most], -1)
        # follow all back-pointers at once, marking where pieces end
        ends, last = np.zeros((n, length + 1), dtype=bool), np.full(n, length)
        while (on := np.flatnonzero(last)).size:
            ends[on, last[on]] = True
            last[on] = back[on, last[on]]
        out = np.split(piece[ends], np.cumsum(ends.sum(axis=1))[:-1])
        for i in np.flatnonzero((ends & (piece < 0)).any(axis=1)).tolist():
            out[i] = np.array([x for end in np.flatnonzero(ends[i]) for x in self._or_bytes(piece[i, end], points[i, end - 1])])
        return out

    def _or_bytes(self, piece: int, point: int) -> list[int]:
        """The piece, or without one the ids of the character's bytes."""
        if piece >= 0:
            return [int(piece)]
        return self.byte_ids[list((_SPACE if point == _LITERAL else chr(point)).encode("utf-8", "surrogatepass"))].tolist()

    def _forget(self) -> None:
        """Start with no remembered words: their places, and the ids of all of them in a row."""
        self.places: dict[str, int] = {}
        self.ends, self.all_ids = np.zeros(1, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def _learn(self, words: list[str]) -> None:
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        order = np.argsort(lengths, kind="stable")
        found, start = [], 0
        while start < len(order):
            length = int(lengths[order[start]])
            stop = min(int(np.searchsorted(lengths[order], length, side="right")), start + max(1, CELLS // (length * self.longest)))
            own = [words[i] for i in order[start:stop]]
            found += self._encode_equal(self._points("".join(own)).reshape(-1, length))
            start = stop
        self.places.update(zip([words[i] for i in order], range(len(self.places), len(self.places) + len(order))))
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum([len(f) for f in found])))
        self.all_ids = np.concatenate((self.all_ids, *found))

    def _units(self, text: str | None) -> list[str]:
        """Parts of a text that pieces never reach across; a space goes before it, as the vocabulary expects."""
        units = _UNIT.findall(f" {text}") if text else []
        if max(map(len, units), default=0) <= LONG:
            return units
        parts = []
        for unit in units:
            if len(unit) > LONG:
                cuts = [0, *[k for k in range(1, len(unit)) if unit[k - 1 : k + 1] not in self.joined], len(unit)]
                parts += [unit[a:b] for a, b in zip(cuts, cuts[1:])]
            else:
                parts.append(unit)
        return parts

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text."""
        units = [self._units(t) for t in texts]
        every = [u for own in units for u in own]
        if len(self.places) > KNOWN:
            self._forget()
        new = [u for u in dict.fromkeys(every) if u not in self.places]
        if new:
            self._learn(new)
        place = np.fromiter(map(self.places.__getitem__, every), dtype=np.int64, count=len(every))
        start, sizes = self.ends[place], self.ends[place + 1] - self.ends[place]
        upto = np.append(0, np.cumsum(sizes))
        ids = self.all_ids[np.arange(upto[-1]) + np.repeat(start - upto[:-1], sizes)]
        return np.split(ids, upto[np.cumsum([len(own) for own in units])[:-1]]) if texts else []

    def decode(self, ids: np.ndarray) -> str:
        return b"".join([self.text_of[i] for i in ids.tolist()])[1:].decode("utf-8", "surrogatepass")


@functools.cache
def piece_encoder(model_file: str) -> PieceEncoder:
    """The encoder of a model, loaded once in each worker process."""
    return PieceEncoder(model_file)


def _encodes(model_file: str | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_encoder(model_file or default_model())
        for batch in batches:
            # small slices, since remembered words keep the memory around them from being given back
            for part in slices(batch, "text", 2_000_000):
                ids = coder.encode(part["text"].to_pylist())
                yield pa.RecordBatch.from_arrays([part["id"], part["text"], pa.array(ids, pa.list_(pa.int32()))], ["id", "text", "piece_ids"])

    return run


def _decodes(model_file: str | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_encoder(model_file or default_model())
        for batch in batches:
            ids = batch["piece_ids"]
            cuts, flat = np.array(ids.offsets), np.array(ids.values)
            texts = [coder.decode(flat[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            crc = [zlib.crc32(flat[a:b].astype("<u4").tobytes()) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            same = [(t or "") == d for t, d in zip(batch["text"].to_pylist(), texts, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(np.diff(cuts).astype(np.int64)), pa.array(crc, pa.int64()), pa.array([len(t) for t in texts], pa.int64()), pa.array(same)],
                ["id", "n_pieces", "ids_crc32", "decoded_chars", "round_trip"],
            )

    return run


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", model_file: str | None = None) -> DataFrame:
    """id, text and piece_ids of each row."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(_encodes(model_file), "id long, text string, piece_ids array<int>")


def encoded_documents(spark, folder: str) -> DataFrame:
    """Pieces of each document, a CRC-32 of their ids, and whether decoding gives back the text."""
    encoded = encode_texts(spark.read.parquet(f"{folder}/documents.parquet"))
    out = encoded.mapInArrow(_decodes(None), "id long, n_pieces long, ids_crc32 long, decoded_chars long, round_trip boolean")
    return out.withColumnRenamed("id", "doc_id")
