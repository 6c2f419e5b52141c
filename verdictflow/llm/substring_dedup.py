"""Remove passages that already stand earlier in the corpus.

A window is a run of consecutive words of one document. A word goes when a
window that covers it also starts earlier: in a document with a smaller id, or
earlier in the same document. Windows are judged on the input texts.

Windows are compared by super-k-mers. The minimiser of a window is the
smallest hash among its short word runs; neighbouring windows mostly share it,
so they travel together, as one packed string, to the bucket that the
minimiser names. Equal windows have equal minimisers and meet in one bucket,
where sorting their 128-bit hashes finds the first of each.

Two things keep buckets even. Each slice of input sends a window once,
however often it repeats there, so a passage that most documents share arrives
once a slice. And word runs that are frequent in the corpus rank after all
others, so that windows which overlap such a passage in part go by their own
words instead of crowding its bucket.

Defined cases: a null or empty text has no words and loses none. A text
shorter than a window loses nothing. Of equal windows with the same id
and start, in rows that share an id, none is earlier. A null id sorts after
all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdictflow.llm.words import Words, hash_words, mix, runs_hash, slices, sliding_min, words_of

#: Words in the runs whose hashes compete to be a window's minimiser.
RUN = 2
#: A run is frequent if it is the minimiser of more than 1 in so many super-k-mers.
FREQUENT = 2_000
#: Text bytes that one bucket stands for.
BUCKET_BYTES = 3_000_000
#: Text bytes whose windows a task works out at once; they take several times as much.
SLICE_BYTES = 2_000_000
_LAST_ID = (1 << 63) - 1
_TOP = np.uint64(1 << 63)
_SPANS = "doc long, tag long, start long, stop long"
#: A place is a word number below a tag of its text, which tells apart texts that share an id.
_PLACE_BITS = 40
_PLACE = (1 << _PLACE_BITS) - 1
_PACKED = "bucket long, packed binary"
_COUNTS = [T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())]


def _places(words: Words, tags: np.ndarray, at: np.ndarray, text: np.ndarray) -> np.ndarray:
    return at - words.first[text[at]] + (tags[text[at]] << _PLACE_BITS)


def _super_kmers(words: Words, ids: np.ndarray, window: int, frequent: np.ndarray):
    """Windows of a slice, cut into super-k-mers.

    Returns the first window and the number of windows of each super-k-mer,
    their minimisers, and the windows that stand earlier in the same slice.
    """
    none = np.zeros(0, dtype=np.int64)
    text = words.text_of()
    n = len(text) - window + 1
    if n <= 0:
        return none, none, none.astype(np.uint64), none
    whole = text[:n] == text[window - 1 :]
    at = np.flatnonzero(whole)
    hashes = runs_hash(words.hashes, window)[at]
    some = _repeated(hashes)
    at, hashes = at[some], hashes[some]
    later = at[_not_first(hashes, None, ids[text[at]], at - words.first[text[at]])]
    runs = runs_hash(words.hashes, RUN) >> np.uint64(1)
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, runs), len(frequent) - 1)
        runs = np.where(frequent[at] == runs, runs | _TOP, runs)
    least = sliding_min(runs, window - RUN + 1)
    travels = whole
    travels[later] = False
    opens = travels.copy()
    opens[1:] &= ~travels[:-1] | (least[1:] != least[:-1]) | (text[1:n] != text[: n - 1])
    starts = np.flatnonzero(opens)
    counts = np.add.reduceat(travels, starts, dtype=np.int64) if len(starts) else none
    return starts, counts, least[starts], later


def _repeated(values: np.ndarray) -> np.ndarray:
    """Places of the values that occur more than once, in order."""
    ordered = np.sort(values)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return np.zeros(0, dtype=np.int64)
    return np.flatnonzero(again[np.minimum(np.searchsorted(again, values), len(again) - 1)] == values)


def _not_first(one: np.ndarray, two: np.ndarray | None, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which windows have an equal one at a smaller (doc, start)."""
    out = np.zeros(len(one), dtype=bool)
    start = start & _PLACE
    order = np.lexsort((start, doc, one) if two is None else (start, doc, two, one))
    opens = np.ones(len(order), dtype=bool)
    opens[1:] = one[order[1:]] != one[order[:-1]]
    if two is not None:
        opens[1:] |= two[order[1:]] != two[order[:-1]]
    first = order[np.maximum.accumulate(np.where(opens, np.arange(len(order)), 0))]
    out[order] = (doc[order] != doc[first]) | (start[order] != start[first])
    return out


def _spans(doc: np.ndarray, start: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words that the windows cover, as disjoint spans of (doc, start, stop); windows are in order."""
    if not len(doc):
        return doc, start, start
    opens = np.ones(len(doc), dtype=bool)
    opens[1:] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + window) | (start[1:] < start[:-1])
    at = np.flatnonzero(opens)
    return doc[at], start[at], start[np.concatenate((at[1:] - 1, [len(doc) - 1]))] + window


def _pack(texts: bytes, *arrays: np.ndarray) -> bytes:
    """Strings and their numbers as one compressed value."""
    body = b"".join(np.ascontiguousarray(a, dtype="<i8").tobytes() for a in arrays)
    return zstandard.ZstdCompressor(level=6).compress(len(arrays[0]).to_bytes(8, "little") + body + texts)


def _unpack(packed: bytes, arrays: int) -> tuple[np.ndarray, list[np.ndarray]]:
    raw = zstandard.ZstdDecompressor().decompress(packed)
    n = int.from_bytes(raw[:8], "little")
    numbers = np.frombuffer(raw, dtype="<i8", count=n * arrays, offset=8).reshape(arrays, n)
    return np.frombuffer(raw, dtype=np.uint8, offset=8 + 8 * n * arrays), list(numbers)


def _minimiser_counts(window: int):
    """Mapper: minimisers that open more than 1 in FREQUENT super-k-mers of a slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                words = words_of(part["text"].to_pylist())
                _, _, least, _ = _super_kmers(words, np.array(part["doc"]), window, np.zeros(0, dtype=np.uint64))
                values, counts = np.unique(least, return_counts=True)
                top = counts > max(3, len(least) // FREQUENT)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values[top].astype(np.int64)), pa.array(counts[top]), pa.array(np.full(top.sum(), 0))],
                    ["run", "n", "total"],
                )
                yield pa.RecordBatch.from_arrays(
                    [pa.array([-1]), pa.array([0]), pa.array([len(least)])], ["run", "n", "total"]
                )

    return run


def _packed_super_kmers(window: int, buckets: int, frequent: np.ndarray):
    """Mapper: one packed value for each slice and bucket.

    Bucket numbers below 0 hold spans that the slice has decided by itself.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                keys, values, texts, found, size = [], [], [], [], 0
                for few in slices(part, "text", SLICE_BYTES):
                    words = words_of(few["text"].to_pylist())
                    ids, tags = np.array(few["doc"]), np.array(few["tag"])
                    starts, counts, least, later = _super_kmers(words, ids, window, frequent)
                    text = words.text_of()
                    if len(later):
                        spans = _spans(ids[text[later]], _places(words, tags, later, text), window)
                        keys.append(-1 - int(ids[0]) % buckets)
                        values.append(_pack(b"", *spans))
                    bucket = (mix(least) % np.uint64(buckets)).astype(np.int64)
                    begin, end = words.begin[starts] + size, words.begin[starts + counts + window - 1] + size
                    found.append((bucket, begin, end, ids[text[starts]], _places(words, tags, starts, text), counts))
                    texts.append(words.data.tobytes())
                    size += len(texts[-1])
                    del words, text
                data = b"".join(texts)
                del texts
                bucket, begin, end, doc, place, counts = (np.concatenate(x) for x in zip(*found, strict=True))
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=-1))
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    own = order[a:b]
                    packed = b"".join([data[x:y] for x, y in zip(begin[own].tolist(), end[own].tolist(), strict=True)])
                    keys.append(int(bucket[own[0]]))
                    values.append(_pack(packed, doc[own], place[own], counts[own]))
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(values, pa.binary())], ["bucket", "packed"])

    return run


def _later_windows(window: int):
    """Reducer of a bucket: the spans of windows that are not the first of their kind."""

    def run(group: pa.Table) -> pa.Table:
        found = []
        if group["bucket"][0].as_py() < 0:
            found = [_unpack(x, 3)[1] for x in group["packed"].to_pylist()]
        else:
            parts, places = [], []
            for packed in group["packed"].to_pylist():
                data, (doc, start, count) = _unpack(packed, 3)
                hashes = hash_words(data, np.concatenate(([0], np.flatnonzero(data == 32) + 1)))
                # windows that run from one super-k-mer into the next are none
                opens = np.cumsum(count + window - 1) - (count + window - 1)
                at = np.arange(count.sum()) + np.repeat(opens - (np.cumsum(count) - count), count)
                parts.append((runs_hash(hashes, window)[at], runs_hash(hashes, window, seed=0x5851F42D4C957F2D)[at]))
                places.append(np.stack((doc, start, count)))
            one, two = (np.concatenate(x) for x in zip(*parts, strict=True))
            del parts
            some = _repeated(one)
            one, two = one[some], two[some]
            doc, start, count = np.concatenate(places, axis=1)
            ends = np.cumsum(count)
            own = np.searchsorted(ends, some, side="right")
            doc, start = doc[own], start[own] + some - (ends - count)[own]
            again = _not_first(one, two, doc, start)
            found = [_spans(doc[again], start[again], window)]
        doc, start, stop = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.table({"doc": doc, "tag": start >> _PLACE_BITS, "start": start & _PLACE, "stop": stop & _PLACE})

    return run


def repeated_spans(texts: DataFrame, window: int = 20) -> DataFrame:
    """Spans of words (doc, tag, start, stop) that repeated windows cover; spans may overlap.

    texts: doc long, tag long from 0 to 2**23 - 1, text string.
    """
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(8, -(-total // BUCKET_BYTES))
    counts = texts.mapInArrow(_minimiser_counts(window), "run long, n long, total long").groupBy("run").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    # at most FREQUENT runs can have that share of all super-k-mers
    rows = counts.orderBy(F.desc("total"), F.desc("n")).limit(FREQUENT + 1).collect()
    super_kmers = sum(r.total for r in rows)
    frequent = np.array(sorted(r.run for r in rows if r.run >= 0 and r.n * FREQUENT > super_kmers), dtype=np.uint64)
    packed = texts.mapInArrow(_packed_super_kmers(window, buckets, frequent), _PACKED)
    return packed.groupBy("bucket").applyInArrow(_later_windows(window), _SPANS)


def _kept_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (part for batch in batches for part in slices(batch, "text", SLICE_BYTES)):
        kept, n_words, n_removed = [], [], []
        for text, starts, stops in zip(*(part[c].to_pylist() for c in ("text", "starts", "stops")), strict=True):
            words = (text or "").encode("utf-8", "surrogatepass").split()
            n_words.append(len(words))
            if starts:
                left, at = [], 0
                for start, stop in sorted(zip(starts, stops, strict=True)):
                    left += words[at:start]
                    at = max(at, min(stop, len(words)))
                words = left + words[at:]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words).decode("utf-8", "surrogatepass"))
        yield pa.RecordBatch.from_arrays(
            [part["row"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())],
            ["row", "n_words", "n_removed", "kept_text"],
        )


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20) -> DataFrame:
    """Every row of docs with n_words, n_removed and kept_text, its other words joined by one space.

    Columns of docs by these three names are replaced; all others stay.
    """
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST_ID)).alias("doc"),
        F.pmod(F.xxhash64(text_col), F.lit(1 << 23)).alias("tag"),
        F.col(text_col).alias("text"),
        F.struct(*[c for c in docs.columns if c not in ("n_words", "n_removed", "kept_text")]).alias("row"),
    )
    spans = repeated_spans(texts.select("doc", "tag", "text"), window)
    by_text = spans.groupBy("doc", "tag").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
    rows = texts.join(by_text, ["doc", "tag"], "left").select("row", "text", "starts", "stops")
    schema = T.StructType([rows.schema["row"], *_COUNTS])
    return rows.mapInArrow(_kept_words, schema).select("row.*", "n_words", "n_removed", "kept_text")


def deduplicated_passages(spark, folder: str) -> DataFrame:
    """Each document's word count, removed words and the SHA-256 of the words that stay."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    out = remove_repeated_passages(docs)
    return out.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
