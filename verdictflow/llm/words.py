"""Words of many texts at once, as numpy arrays inside Spark tasks.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Other white space (no-break spaces and the like)
belongs to words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX2 = np.uint64(0xD6E8FEB86659FD93)
#: Keeps the first k bytes of an 8-byte little-endian value.
_MASK = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)
#: Values hashed at a time, which bounds what is held beside the result.
_AT_ONCE = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values; distinct values stay distinct."""
    x = x ^ (x >> np.uint64(32))
    x *= _MIX2
    x ^= x >> np.uint64(29)
    x *= _MIX
    x ^= x >> np.uint64(32)
    return x


@dataclass
class Words:
    """Words of a batch of texts, in order.

    data holds every word followed by one space; word i is
    data[begin[i]:begin[i + 1] - 1]. Words of text t have numbers
    first[t] to first[t + 1] - 1. hashes are 64-bit hashes of the words.
    """

    data: np.ndarray
    begin: np.ndarray
    first: np.ndarray
    hashes: np.ndarray

    def text_of(self) -> np.ndarray:
        """The text number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def word(self, i: int) -> bytes:
        return self.data[self.begin[i] : self.begin[i + 1] - 1].tobytes()


def words_of(texts: Iterable[str | None], lower: bool = False) -> Words:
    """Split texts into words; a null text has none. lower: fold A-Z."""
    encoded = [b"" if t is None else t.encode("utf-8", "surrogatepass") for t in texts]
    raw = np.frombuffer(b"\n".join(encoded) + b"\n", dtype=np.uint8)
    lengths = np.fromiter((len(t) + 1 for t in encoded), dtype=np.int64, count=len(encoded))
    del encoded
    if lower:
        raw = _LOWER[raw]
    space = _SPACE[raw]
    ends = np.flatnonzero(space[1:] & ~space[:-1])
    ends += 1
    first = np.concatenate(([0], np.searchsorted(ends, np.cumsum(lengths)))).astype(np.int64)
    keep = ~space
    keep[ends] = True
    data = np.where(space, np.uint8(32), raw)[keep]
    del raw, space, keep
    begin = np.zeros(len(ends) + 1, dtype=np.int64)
    begin[1:] = np.flatnonzero(data == 32)
    begin[1:] += 1
    del ends
    return Words(data, begin, first, hash_words(data, begin))


def hash_words(data: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """64-bit hashes of the words that begin marks in data (see Words)."""
    padded = np.concatenate((data, np.zeros(8, dtype=np.uint8)))
    eight = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded.data, strides=(1,))
    out = np.empty(len(begin) - 1, dtype=np.uint64)
    for a in range(0, len(out), _AT_ONCE):
        out[a : a + _AT_ONCE] = _hash_some(eight, begin[a : a + _AT_ONCE + 1])
    return out


def _hash_some(eight: np.ndarray, begin: np.ndarray) -> np.ndarray:
    lengths = np.diff(begin) - 1
    out = mix((eight[begin[:-1]] & _MASK[np.minimum(lengths, 8)]) + lengths.astype(np.uint64) * _MIX)
    at, done = np.flatnonzero(lengths > 8), 8
    while len(at):
        rest = lengths[at] - done
        piece = eight[begin[at] + done] & _MASK[np.minimum(rest, 8)]
        out[at] = mix((out[at] ^ piece) * _MIX + np.uint64(done))
        at, done = at[rest > 8], done + 8
    return out


def runs_hash(hashes: np.ndarray, length: int, seed: int = 0x2545F4914F6CDD1D) -> np.ndarray:
    """Hash every run of `length` consecutive values; the last runs that do not fit are absent."""
    out = np.empty(max(len(hashes) - length + 1, 0), dtype=np.uint64)
    for a in range(0, len(out), _AT_ONCE):
        out[a : a + _AT_ONCE] = _hash_some_runs(hashes[a : a + _AT_ONCE + length - 1], length, seed)
    return out


def _hash_some_runs(hashes: np.ndarray, length: int, seed: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        base, power = mix(hashes + np.uint64(seed)), np.uint64(seed | 1)
        out, have = base[len(base) :], 0
        part, size = base, 1
        while True:
            if length & size:
                if have:
                    n = min(len(out) - size, len(part))
                    # out covers `have` values from i + size on, part the first `size`
                    out = part[:n] * power_of(power, have) + out[size : size + n]
                else:
                    out = part
                have += size
            if have == length:
                return mix(out[: len(hashes) - length + 1])
            part = part[:-size] * power_of(power, size) + part[size:]
            size *= 2


def power_of(base: np.uint64, n: int) -> np.uint64:
    return np.uint64(pow(int(base), n, 1 << 64))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` consecutive values."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out, have = np.minimum(out[:-step], out[step:]), have + step
    return out


def slices(batch: pa.RecordBatch, text: str, most_bytes: int = 6_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that its texts take most_bytes at most, or are one text."""
    column = batch.column(batch.schema.get_field_index(text))
    sizes = np.cumsum(np.array(pc.fill_null(pc.binary_length(column), 0), dtype=np.int64))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, before + most_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
