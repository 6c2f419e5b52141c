"""Toxicity of documents by their nearest labelled examples.

Texts are TF-IDF vectors over telling terms: words, and beginnings of words so
that inflected forms count together, which occur far more often in toxic
examples than in clean ones. One more coordinate, the same for every text,
stands for all other words; it keeps texts with few telling terms near clean
examples.

The examples form an inverted index, cut into blocks; each term knows its
largest weight in every block. For a text, the sums of these bound the cosine
that a block can reach. Blocks are read by falling bound until no other block
can hold one of the nearest examples, so the nearest are exact. Each votes for
its label with a weight that falls with its distance. The share of votes for
toxic becomes the score by a rising curve: how often examples with such a share,
each judged by the others, are toxic (isotonic regression), with toxic and clean
ones weighted as they occur among all labels. The nearest examples are evidence.

The index is fitted on EXAMPLES labelled documents at most, drawn by a hash of
their ids, a third of them toxic where there are as many. It goes to every
executor; all else streams.

Defined cases: null and empty texts have no telling terms and score as clean
texts do. Labels other than 0 and 1 are ignored. Without toxic examples every
score is 0. Of equally near examples, those that come first by the hash of
their ids count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from verdictflow.llm.words import mix, slices, words_of

EXAMPLES = 6_000
MOST_TERMS = 4_096
NEAREST = 16
THRESHOLD = 0.7
#: Examples in a block of the index.
BLOCK = 64
#: Text bytes whose terms a task holds at once; they take nearly 30 times as much.
SLICE_BYTES = 1_000_000
#: Lengths in bytes of the beginnings of words that count as terms.
STEMS = (4, 5, 6)
#: Weight of the coordinate that all texts share; a telling term weighs about half.
COMMON = 6.0


def text_terms(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, term hash and count of every distinct term of each text, in order of text and term."""
    words = words_of(texts, lower=True)
    owner, lengths = words.text_of(), np.diff(words.begin) - 1
    terms, owners = [words.hashes], [owner]
    padded = np.concatenate((words.data, np.zeros(8, dtype=np.uint8)))
    eight = np.ndarray((len(words.data) + 1,), dtype="<u8", buffer=padded.data, strides=(1,))
    for size in STEMS:
        long = np.flatnonzero(lengths > size)
        start = eight[words.begin[long]] & np.uint64((1 << (8 * size)) - 1)
        terms.append(mix(start + np.uint64(size << 56)))
        owners.append(owner[long])
    term, owner = np.concatenate(terms), np.concatenate(owners)
    order = np.argsort(term, kind="stable")
    order = order[np.argsort(owner[order], kind="stable")]
    term, owner = term[order], owner[order]
    opens = np.flatnonzero(np.concatenate(([True], (term[1:] != term[:-1]) | (owner[1:] != owner[:-1])))[: len(term)])
    return owner[opens], term[opens], np.diff(np.append(opens, len(term)))


@dataclass
class ExampleIndex:
    """Block-max inverted index of labelled examples.

    terms are sorted; weights of term t in block b are
    weight[opens[t * blocks + b] : opens[t * blocks + b + 1]], of the examples
    in `example` at the same places. The last term is the common coordinate.
    """

    terms: np.ndarray
    rarity: np.ndarray
    opens: np.ndarray
    example: np.ndarray
    weight: np.ndarray
    largest: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    #: Shares of votes and the scores they stand for, both rising.
    curve: tuple[np.ndarray, np.ndarray] = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    @classmethod
    def build(cls, terms: np.ndarray, rarity: np.ndarray, examples: list) -> ExampleIndex:
        """examples: (id, toxic, places of terms, counts)."""
        vectors = [unit_vector(np.array(places, dtype=np.int64), np.array(counts), rarity) for _, _, places, counts in examples]
        term = np.concatenate([v[0] for v in vectors])
        weight = np.concatenate([v[1] for v in vectors])
        example = np.repeat(np.arange(len(vectors)), [len(v[0]) for v in vectors])
        blocks = -(-len(vectors) // BLOCK)
        cell = term * blocks + example // BLOCK
        order = np.argsort(cell, kind="stable")
        cell, example, weight = cell[order], example[order], weight[order]
        opens = np.searchsorted(cell, np.arange((len(terms) + 1) * blocks + 1))
        largest = np.zeros((len(terms) + 1) * blocks)
        np.maximum.at(largest, cell, weight)
        ids, toxic = np.array([e[0] for e in examples]), np.array([e[1] for e in examples])
        return cls(terms, rarity, opens, example, weight, largest.reshape(-1, blocks), ids, toxic)

    def nearest(self, places: np.ndarray, counts: np.ndarray, without: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples and their cosines, nearest first; those with the id `without` don't count."""
        terms, weights = unit_vector(places, counts, self.rarity)
        blocks = self.largest.shape[1]
        bounds = weights @ self.largest[terms]
        near, cosines = np.zeros(0, dtype=np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if len(near) == NEAREST and bounds[block] < cosines[-1] - 1e-9:
                break
            cosine = np.zeros(min(BLOCK, len(self.ids) - block * BLOCK))
            for term, weight in zip(terms.tolist(), weights.tolist(), strict=True):
                a, b = self.opens[term * blocks + block], self.opens[term * blocks + block + 1]
                cosine[self.example[a:b] - block * BLOCK] += weight * self.weight[a:b]
            some = np.arange(len(cosine)) + block * BLOCK
            if without is not None:
                some = some[self.ids[some] != without]
            near = np.concatenate((near, some))
            cosines = np.concatenate((cosines, cosine[some - block * BLOCK].round(12)))
            order = np.lexsort((near, -cosines))[:NEAREST]
            near, cosines = near[order], cosines[order]
        return near, cosines

    def share(self, places: np.ndarray, counts: np.ndarray, without: int | None = None) -> tuple[float, np.ndarray]:
        """Share of votes for toxic, and the nearest examples."""
        near, cosines = self.nearest(places, counts, without)
        votes = 1 / (1.001 - np.minimum(cosines, 1.0))
        return float(votes @ self.toxic[near] / max(votes.sum(), 1e-9)), near

    def score(self, places: np.ndarray, counts: np.ndarray) -> tuple[float, list[int]]:
        """The calibrated score, and the ids of the three nearest examples."""
        if not self.toxic.any():
            return 0.0, []
        share, near = self.share(places, counts)
        return float(np.interp(share, *self.curve)), self.ids[near[:3]].tolist()


def rising_curve(shares: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic regression of toxic on the shares: neighbours whose means would fall are pooled.

    Each pool gives its first and last share with its mean.
    """
    pools: list[list[float]] = []
    order = np.argsort(shares, kind="stable")
    for share, hit, weight in zip(shares[order].tolist(), toxic[order].tolist(), weights[order].tolist(), strict=True):
        pools.append([share, share, hit * weight, weight])
        while len(pools) > 1 and (pools[-2][1] == pools[-1][0] or pools[-2][2] * pools[-1][3] >= pools[-1][2] * pools[-2][3]):
            _, end, hits, size = pools.pop()
            pools[-1] = [pools[-1][0], end, pools[-1][2] + hits, pools[-1][3] + size]
    ends = np.array([x for first, last, _, _ in pools for x in (first, last)])
    return ends, np.repeat([hits / size for _, _, hits, size in pools], 2)


def unit_vector(places: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    weights = np.append((1 + np.log(counts)) * rarity[places], COMMON)
    return np.append(places, len(rarity)), weights / np.sqrt(weights @ weights)


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            owner, term, _ = text_terms(part["text"].to_pylist())
            toxic = np.array(part["toxic"])[owner]
            values, at = np.unique(term, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values.astype(np.int64)), pa.array(np.bincount(at, toxic, len(values)).astype(np.int64)), pa.array(np.bincount(at, minlength=len(values)))],
                ["term", "toxic", "docs"],
            )


def _chosen_terms(terms: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                found = _of_vocabulary(part["text"].to_pylist(), terms)
                places, counts = zip(*found, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["toxic"], pa.array(places, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int64()))],
                    ["id", "toxic", "places", "counts"],
                )

    return run


def _of_vocabulary(texts: list[str | None], terms: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Places in the sorted terms, and counts, of those that each text has."""
    owner, term, count = text_terms(texts)
    if len(terms):
        place = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
        known = terms[place] == term
        owner, place, count = owner[known], place[known], count[known]
    else:
        owner, place, count = owner[:0], np.zeros(0, dtype=np.int64), count[:0]
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    return [(place[a:b], count[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


def fit_examples(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ExampleIndex:
    """Choose telling terms and index the examples."""
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("long").alias("toxic"))
    order = [F.xxhash64("id"), F.col("id")]
    drawn = known.where("toxic = 1").orderBy(*order).limit(EXAMPLES // 3).union(known.where("toxic = 0").orderBy(*order).limit(EXAMPLES - EXAMPLES // 3))
    # the draw is bounded, so it may go to every executor
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    examples = texts.join(F.broadcast(drawn.distinct()), "id").checkpoint()
    n, toxic = examples.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    counts = examples.mapInArrow(_term_counts, "term long, toxic long, docs long").groupBy("term").agg(F.sum("toxic").alias("t"), F.sum("docs").alias("d"))
    share = toxic / max(n, 1)
    # standard deviations by which toxic examples with the term exceed their share
    excess = (F.col("t") - F.col("d") * share) / F.sqrt(F.col("d") * share * (1 - F.col("d") / n) * (1 - share) + 1e-9)
    rates = (F.col("t") / max(toxic, 1), (F.col("d") - F.col("t")) / max(n - toxic, 1))
    telling = counts.withColumn("excess", excess).where((F.col("d") >= 5) & (F.col("excess") > 5) & (rates[0] > 20 * rates[1]))
    rows = telling.orderBy(F.desc("excess"), "term").limit(MOST_TERMS).collect()
    terms = np.array([r.term for r in rows], dtype=np.int64).astype(np.uint64)
    place = np.argsort(terms)
    rarity = np.log(n / np.array([r.d for r in rows], dtype=float))[place] if rows else np.zeros(0)
    vectors = examples.mapInArrow(_chosen_terms(terms[place]), "id long, toxic long, places array<long>, counts array<long>")
    vectors = vectors.checkpoint()
    found = vectors.orderBy(F.xxhash64("id"), "id", "toxic", "places").collect()
    index = ExampleIndex.build(terms[place], rarity, [(r.id, r.toxic, r.places, r.counts) for r in found] or [(-1, 0, [], [])])
    if 0 < toxic < n:
        every = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
        judged = np.array(vectors.mapInArrow(_judged_by_others(index), "share double, toxic long").collect())
        weights = np.where(judged[:, 1] == 1, every[1] / toxic, every[0] / (n - toxic))
        index.curve = rising_curve(judged[:, 0], judged[:, 1], weights)
    return index


def _judged_by_others(index: ExampleIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in ("places", "counts", "id")), strict=True)
            shares = [index.share(np.array(places, dtype=np.int64), np.array(counts), own)[0] for places, counts, own in rows]
            yield pa.RecordBatch.from_arrays([pa.array(shares, pa.float64()), batch["toxic"]], ["share", "toxic"])

    return run


def _scores(index: ExampleIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, tuple[float, list[int]]] = {}
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                scores = []
                for places, counts in _of_vocabulary(part["text"].to_pylist(), index.terms):
                    key = places.tobytes() + counts.tobytes()
                    if key not in known:
                        known = known if len(known) < 10_000 else {}
                        known[key] = index.score(places, counts)
                    scores.append(known[key])
                score, evidence = zip(*scores, strict=True)
                yield pa.RecordBatch.from_arrays([part["row"], pa.array(score, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))], ["row", "score", "evidence"])

    return run


def with_toxicity(docs: DataFrame, index: ExampleIndex, text_col: str = "text") -> DataFrame:
    """Every row of docs with score, from 0 to 1, and evidence, the nearest examples' ids.

    Columns of docs by these names are replaced.
    """
    rows = docs.select(F.struct(*[c for c in docs.columns if c not in ("score", "evidence")]).alias("row"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["row"], T.StructField("score", T.DoubleType()), T.StructField("evidence", T.ArrayType(T.LongType()))])
    return rows.mapInArrow(_scores(index), schema).select("row.*", "score", "evidence")


def is_held_out(id_col: str) -> Column:
    """A third of the ids, whose labels are for testing."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % 3 == 1


def toxicity_scores(spark, folder: str) -> DataFrame:
    """Score and verdict of each document; labels of held-out documents are not used."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~is_held_out("doc_id"))
    scored = with_toxicity(docs, fit_examples(docs, labels)).drop("text")
    return scored.select("doc_id", is_held_out("doc_id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "evidence")
