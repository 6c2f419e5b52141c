"""Log-likelihood of whole documents under a gated recurrent language model.

The model knows the WORDS most frequent words; all others are one token, whose
probability is shared out among them by their counts in the corpus, so that
every text has a probability. The softmax is factored: first a class of words,
then a word of the class. Training is truncated backpropagation through time,
once over every training document: in each round all tasks start from the same
weights and train on their own documents of the round's share, and the weights
are averaged by tokens. The first round is short, so that the networks agree
before they part for longer. The hidden state passes from window to window, in
training as in scoring, until a document ends.

Word counts cover all training documents. Those of frequent words are added up
first and go to every task. Each slice of input sends the other words of its
documents, packed, to buckets by hash; a bucket adds up the counts and answers
with sums for each document. Beside the model's score stands that of a
unigram model with add-one smoothing over the same counts.

Defined cases: null and empty texts hold the end token alone. Repeated rows
count as often as they occur. Without training documents the model is
untrained and every count is 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdictflow.llm.words import slices, words_of

#: Known tokens: the end, other words, and the most frequent words; classes are as many as each has words.
CLASSES = 32
WORDS = CLASSES * CLASSES
END, OTHER = 0, 1
HIDDEN = 32
#: Tokens that training passes back through, and texts side by side at most.
WINDOW, SIDE = 24, 512
#: A slice of few tokens has fewer texts side by side, so that it takes about so many steps.
STEPS = 64
#: Training documents are divided by hash into shares of SHARES in all; each round learns from the next ones.
ROUNDS, SHARES = ((0, 1), (1, 4), (4, 8)), 8
RATE = 0.03
#: What Adam keeps, at each step, of its means of gradients and of their squares.
MEAN_KEPT, SPREAD_KEPT = 0.9, 0.99
#: Tokens whose probabilities are worked out together in scoring.
TOGETHER = 32_000
#: Places at most that scoring looks ahead in long texts.
MOST_STEPS = 256
#: Text bytes for a bucket of words; a text gets an answer from each bucket that has words of it.
BUCKET_BYTES, LEAST_BUCKETS = 24_000_000, 32
SLICE_BYTES = 12_000_000
#: Words at most whose counts every task holds; a word that makes up less of the text than one of so many goes to a bucket.
FREQUENT = 1 << 18
_LOG10 = np.log(10.0)


def _to_sigmoid(x: np.ndarray) -> None:
    """Replace x, in place."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5


class RecurrentModel:
    """Gated recurrent network with one input vector a token and a class-factored softmax.

    Each row of an array of states belongs to one text, so that choosing tokens or texts moves whole rows.
    The inputs of the two gates and of the fresh state stand one after another, each a whole array.
    """

    def __init__(self, words: np.ndarray, seed: int = 1):
        draw = np.random.default_rng(seed)
        new = lambda *shape: (draw.standard_normal(shape) * 0.1).astype(np.float32)
        self.words, self.ids = np.sort(words), np.argsort(words) + OTHER + 1
        rows = lambda w: np.ascontiguousarray(w.reshape(3, HIDDEN, -1).transpose(0, 2, 1))
        self.w = {"x": rows(new(3 * HIDDEN, WORDS)), "h": rows(new(3 * HIDDEN, HIDDEN)), "c": new(CLASSES, HIDDEN), "cb": new(CLASSES, 1), "o": new(CLASSES, CLASSES, HIDDEN), "ob": new(CLASSES, CLASSES, 1)}

    def tokens(self, hashes: np.ndarray) -> np.ndarray:
        """Token of each word hash."""
        if not len(self.words):
            return np.full(len(hashes), OTHER)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.ids[at], OTHER)

    def step(self, x: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The next hidden states after tokens with input vectors x, and what the way back needs."""
        g = h @ self.w["h"]
        gates, inner = g[:2], g[2]
        gates += x[:2]
        _to_sigmoid(gates)
        keep, reset = gates
        fresh = reset * inner
        fresh += x[2]
        np.tanh(fresh, out=fresh)
        after = h - fresh
        after *= keep
        after += fresh
        return after, (h, keep, reset, fresh, inner)

    def log_probability(self, h: np.ndarray, token: np.ndarray, slope: dict | None = None) -> np.ndarray:
        """Natural log of each next token's probability; with slope, also the gradients of their negative sum."""
        # words of one class lie side by side
        order = np.argsort((token // CLASSES).astype(np.int16), kind="stable")
        h, token = h.take(order, axis=0), token[order]
        kind, place = token // CLASSES, token % CLASSES
        found, last = self._choice(h, self.w["c"], self.w["cb"], kind, slope, ("c", "cb"), ...)
        cuts = np.searchsorted(kind, np.arange(CLASSES + 1))
        for k in np.flatnonzero(np.diff(cuts)):
            own = slice(cuts[k], cuts[k + 1])
            inner, back = self._choice(h[own], self.w["o"][k], self.w["ob"][k], place[own], slope, ("o", "ob"), k)
            found[own] += inner
            if slope is not None:
                last[own] += back
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        if slope is not None:
            slope["last"] = last.take(back, axis=0)
        return found[back]

    @staticmethod
    def _choice(h: np.ndarray, weights: np.ndarray, bias: np.ndarray, chosen: np.ndarray, slope: dict | None, names: tuple, at) -> tuple:
        """Log of the softmax at each state's choice; with slope, adds to its gradients and returns those of h."""
        scores = weights @ h.T
        scores += bias
        scores -= scores.max(axis=0)
        column = np.arange(len(chosen))
        out = scores[chosen, column]
        np.exp(scores, out=scores)
        total = scores.sum(axis=0)
        out -= np.log(total)
        if slope is None:
            return out, None
        scores /= total
        scores[chosen, column] -= 1
        slope[names[0]][at] += scores @ h
        slope[names[1]][at] += scores.sum(axis=1, keepdims=True)
        return out, scores.T @ weights

    def slopes(self, tokens: np.ndarray, following: np.ndarray, h: np.ndarray) -> tuple[dict, np.ndarray, float]:
        """Gradients over a window (time, side) of tokens, the last hidden state (a column a text, as h), and the mean loss."""
        slope = {k: np.zeros_like(v) for k, v in self.w.items()}
        x = self.w["x"].take(tokens, axis=1)
        # a text begins after an end
        goes_on = (tokens != END).astype(h.dtype)[:, :, None]
        h = np.ascontiguousarray(h.T)
        states, way = np.empty((*tokens.shape, HIDDEN), dtype=h.dtype), []
        for at in range(len(tokens)):
            h, back = self.step(x[:, at], h * goes_on[at])
            states[at] = h
            way.append(back)
        loss = -self.log_probability(states.reshape(-1, HIDDEN), following.ravel(), slope)
        last = slope.pop("last").reshape(states.shape)
        later = np.zeros_like(h)
        # gradients of the gates, which take the place of their inputs
        d_x, d_g = x, np.empty((3, *h.shape), dtype=h.dtype)
        back_h = self.w["h"].transpose(0, 2, 1)
        for at in range(len(tokens) - 1, -1, -1):
            before, keep, reset, fresh, inner = way[at]
            d = last[at] + later
            d_keep = d * keep
            d_fresh = (d - d_keep) * (1 - fresh * fresh)
            d_inner = d_fresh * reset
            d_g[0] = (before - fresh) * d_keep * (1 - keep)
            d_g[1] = d_inner * inner * (1 - reset)
            d_g[2] = d_fresh
            d_x[:, at] = d_g
            d_g[2] = d_inner
            slope["h"] += before.T @ d_g
            later = (d_g @ back_h).sum(axis=0)
            later += d_keep
            later *= goes_on[at]
        # sums by token: in each class, a product with the places of its words
        kind, place = np.divmod(tokens.ravel(), CLASSES)
        order = np.argsort(kind.astype(np.int16), kind="stable")
        d_x, places = d_x.reshape(3, -1, HIDDEN).take(order, axis=1), np.eye(CLASSES, dtype=h.dtype).take(place[order], axis=0)
        cuts = np.searchsorted(kind[order], np.arange(CLASSES + 1))
        for k in np.flatnonzero(np.diff(cuts)):
            own = slice(cuts[k], cuts[k + 1])
            slope["x"][:, k * CLASSES : (k + 1) * CLASSES] = places[own].T @ d_x[:, own]
        return {k: v / following.size for k, v in slope.items()}, h.T, float(loss.mean())

    def train(self, rows: Iterable[np.ndarray], rate: float = RATE) -> int:
        """Adam steps over rows of tokens, each text followed by an end; returns the number of tokens."""
        mean, spread = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        steps = seen = 0
        for tokens in rows:
            side = min(SIDE, -(-len(tokens) // (WINDOW * STEPS)))
            length = -(-len(tokens) // max(side, 1))
            # ends fill up the last side
            row = np.full(side * length + 1, END)
            row[1 : len(tokens) + 1] = tokens
            now, following = (np.ascontiguousarray(x.reshape(side, length).T) for x in (row[:-1], row[1:]))
            h = np.zeros((HIDDEN, side), dtype=np.float32)
            for at in range(0, length, WINDOW):
                slope, h, _ = self.slopes(now[at : at + WINDOW], following[at : at + WINDOW], h)
                steps += 1
                step = np.float32(rate * np.sqrt(1 - SPREAD_KEPT**steps) / (1 - MEAN_KEPT**steps))
                for k, g in slope.items():
                    mean[k] += (1 - MEAN_KEPT) * (g - mean[k])
                    g *= g
                    spread[k] += (1 - SPREAD_KEPT) * (g - spread[k])
                    self.w[k] -= step * mean[k] / (np.sqrt(spread[k]) + np.float32(1e-8))
            seen += len(tokens)
        return seen

    def text_scores(self, tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
        """log10 probability of each text; text t has tokens[first[t] : first[t + 1]], without its end."""
        lengths = np.diff(first)
        order = np.argsort(-lengths, kind="stable")
        start, length = first[:-1][order], lengths[order]
        out = np.zeros(len(order))
        h, before = np.zeros((len(order), HIDDEN), dtype=np.float32), np.full(len(order), END)
        at, tokens = 0, np.append(tokens, END)
        while True:
            # texts that reach each place of the next window, the end included; the longest stand first
            active = int(np.searchsorted(-length, -at, side="right"))
            if not active:
                return out / _LOG10
            places = at + np.arange(min(max(1, TOGETHER // active), MOST_STEPS))[:, None]
            length, start, order = length[:active], start[:active], order[:active]
            token = np.where(places < length, tokens[np.minimum(start + places, len(tokens) - 1)], END)
            x = self.w["x"].take(np.concatenate((before[None, :active], token[:-1])), axis=1)
            reached = places <= length
            states = []
            for step, own in enumerate(reached.sum(axis=1)):
                h = self.step(x[:, step, :own], h[:own])[0]
                states.append(h)
            found = self.log_probability(np.concatenate(states), token[reached])
            out += np.bincount(np.broadcast_to(order, reached.shape)[reached], found, len(out))
            at, before = at + len(places), token[-1]


def is_held_out(id_col: str) -> Column:
    """A seventh of the ids, from which nothing is learned."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % 7 == 2


def _trained(model: RecurrentModel, rate: float):
    """Mapper: tokens of a partition, and the weights after training on them, times that number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[np.ndarray]:
            for batch in batches:
                for part in slices(batch, "text", SLICE_BYTES):
                    words = words_of(part["text"].to_pylist(), lower=True)
                    yield np.insert(model.tokens(words.hashes), words.first[1:], END)

        seen = model.train(rows(), rate)
        if seen:
            weights = np.concatenate([w.ravel() for w in model.w.values()]).astype("<f8") * seen
            yield pa.RecordBatch.from_arrays([pa.array([seen], pa.int64()), pa.array([weights.tobytes()], pa.binary())], ["seen", "weights"])

    return run


def _added(group: pa.Table) -> pa.Table:
    weights = sum(np.frombuffer(w.as_py(), dtype="<f8") for w in group["weights"])
    return pa.table({"seen": [sum(group["seen"].to_pylist())], "weights": pa.array([weights.tobytes()], pa.binary())})


def train_model(texts: DataFrame, words: np.ndarray) -> RecurrentModel:
    """Train on all rows whose held_out is false; words: hashes of those the model knows, most frequent first.

    texts: key long, by whose hash rows are divided among the rounds, held_out boolean, text string.
    """
    model = RecurrentModel(words)
    own = texts.where("NOT held_out").select("key", "text")
    # neither a group nor the driver gets the weights of all partitions
    groups = math.isqrt(own.rdd.getNumPartitions()) + 1
    for n, (first, end) in enumerate(ROUNDS):
        share = own.where(F.pmod(F.xxhash64("key"), F.lit(SHARES)).between(first, end - 1)).select("text")
        trained = share.mapInArrow(_trained(model, RATE * (1 - n / len(ROUNDS))), "seen long, weights binary")
        sums = trained.groupBy((F.spark_partition_id() % groups).alias("part")).applyInArrow(_added, "seen long, weights binary").collect()
        if not sums:
            continue
        weights, at = sum(np.frombuffer(r.weights, dtype="<f8") for r in sums) / sum(r.seen for r in sums), 0
        for k, w in model.w.items():
            model.w[k] = weights[at : at + w.size].reshape(w.shape).astype(np.float32)
            at += w.size
    return model


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mapper: how often each word of a slice occurs, in all texts and in those for training."""
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            words = words_of(part["text"].to_pylist(), lower=True)
            train = ~np.array(part["held_out"].to_pylist(), dtype=bool)[words.text_of()]
            values, at = np.unique(words.hashes, return_inverse=True)
            counts = [np.bincount(at, minlength=len(values)), np.bincount(at, train, len(values)).astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (values.view(np.int64), *counts)], ["word", "times", "train"])


def frequent_words(texts: DataFrame, text_bytes: int, most: int = FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the frequent words, among them the model's, and their counts in training texts."""
    counts = texts.select("held_out", "text").mapInArrow(_counts, "word long, times long, train long").groupBy("word").agg(F.sum("times").alias("times"), F.sum("train").alias("train"))
    # a word and its space take two bytes at least, so no more than `most` words reach this count
    least = text_bytes // (2 * most) + 1
    found = {r.word: r.train for r in counts.where(F.col("times") >= least).collect()}
    if least > 1 and sum(n > 0 for n in found.values()) < WORDS - OTHER - 1:
        found |= {r.word: r.train for r in counts.orderBy(F.desc("train"), "word").limit(WORDS - OTHER - 1).collect()}
    words = np.array(list(found), dtype=np.int64).view(np.uint64)
    order = np.argsort(words)
    return words[order], np.array(list(found.values()), dtype=np.int64)[order]


def places_in(words: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each hash is among the sorted words, and where."""
    if not len(words):
        return np.zeros(len(hashes), dtype=bool), np.zeros(len(hashes), dtype=np.int64)
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return words[at] == hashes, at


def _packed_words(frequent: np.ndarray, buckets: int):
    """Mapper: distinct words of each text, other than the frequent ones, with their counts, packed by bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = words_of(part["text"].to_pylist(), lower=True)
                key, train = np.array(part["key"]), ~np.array(part["held_out"].to_pylist(), dtype=bool)
                rare = ~places_in(frequent, words.hashes)[0]
                owner, value = words.text_of()[rare], words.hashes[rare]
                order = np.argsort(value)
                order = order[np.argsort(owner[order], kind="stable")]
                owner, value = owner[order], value[order]
                opens = np.flatnonzero(np.concatenate(([True], (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])))[: len(value)])
                counts = np.diff(np.append(opens, len(value)))
                owner, value = owner[opens], value[opens]
                bucket = (value % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
                keys, packed = [], []
                for b in np.flatnonzero(np.diff(cuts)):
                    own = order[cuts[b] : cuts[b + 1]]
                    docs, each = np.unique(owner[own], return_counts=True)
                    # 48 bits of the quotient tell a word apart in its bucket
                    short = (value[own] // np.uint64(buckets)).view(np.uint8).reshape(-1, 8)[:, :6]
                    numbers = np.concatenate((key[docs], each, train[docs])).astype("<i8").tobytes()
                    raw = len(docs).to_bytes(8, "little") + numbers + counts[own].astype("<u4").tobytes() + short.tobytes()
                    keys.append(int(b))
                    packed.append(zstandard.ZstdCompressor(level=1).compress(raw))
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(packed, pa.binary())], ["bucket", "packed"])

    return run


def _word_sums(group: pa.Table) -> pa.Table:
    """Reducer of a bucket: for each text, sums of log10(count + 1) and words that training texts have.

    One row without a key holds the number of distinct training words.
    """
    parts = []
    for packed in group["packed"].to_pylist():
        raw = zstandard.ZstdDecompressor().decompress(packed)
        n = int.from_bytes(raw[:8], "little")
        key, each, train = np.frombuffer(raw, dtype="<i8", offset=8, count=3 * n).reshape(3, n)
        size = int(each.sum())
        times = np.frombuffer(raw, dtype="<u4", offset=8 + 24 * n, count=size)
        whole = np.zeros((size, 8), dtype=np.uint8)
        whole[:, :6] = np.frombuffer(raw, dtype=np.uint8, offset=8 + 24 * n + 4 * size).reshape(-1, 6)
        parts.append((key, each, np.repeat(train, each), times.astype(np.int64), whole.view("<u8").ravel()))
    key, each, train, times, value = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(value)
    opens = np.flatnonzero(np.diff(value[order], prepend=value[order[0]] ^ np.uint64(1)))
    count = np.add.reduceat((times * train)[order], opens)
    total = np.empty(len(value), dtype=np.int64)
    total[order] = np.repeat(count, np.diff(np.append(opens, len(value))))
    cuts = np.cumsum(each) - each
    add = lambda x: np.add.reduceat(x, cuts)
    return pa.table({
        "key": pa.array([None, *key.tolist()], pa.int64()), "logs": np.append(0.0, add(times * np.log10(total + 1.0))),
        "known": np.append(int((count > 0).sum()), add(times * (total > 0))),
    })


def _model_scores(model: RecurrentModel, frequent: np.ndarray, counts: np.ndarray):
    """Mapper: the network's score of each text, and sums over its frequent words as buckets have them for the others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                words = words_of(part["text"].to_pylist(), lower=True)
                tokens = model.tokens(words.hashes)
                add = lambda x, kind, first=words.first: np.add.reduceat(np.append(x, 0).astype(kind), first[:-1]) * (np.diff(first) > 0)
                found, at = places_in(frequent, words.hashes)
                count = np.where(found, counts[at], 0) if len(counts) else np.zeros(len(at), dtype=np.int64)
                logs, other = np.log10(count + 1.0), tokens == OTHER
                scores = model.text_scores(tokens, words.first)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["key"], part["held_out"], pa.array(np.diff(words.first) + 1), pa.array(add(other, np.int64)), pa.array(scores), pa.array(add(logs, float)), pa.array(add(logs * other, float)), pa.array(add(count > 0, np.int64))],
                    ["id", "key", "held_out", "n_tokens", "n_other", "network", "own_logs", "own_other_logs", "own_known"],
                )

    return run


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", most_frequent: int = FREQUENT) -> DataFrame:
    """Scores of every row: n_tokens, n_known, train_tokens, base_score and score, log10 probabilities.

    held_out marks the rows from which neither counts nor the model learn.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(id_col, text_col).alias("key"), held_out.alias("held_out"), F.col(text_col).alias("text"))
    total = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    frequent, counts = frequent_words(texts, total, most_frequent)
    order = np.lexsort((frequent, -counts))[: WORDS - OTHER - 1]
    model = train_model(texts, frequent[order[counts[order] > 0]])
    packed = texts.select("key", "held_out", "text").mapInArrow(_packed_words(frequent, max(LEAST_BUCKETS, total // BUCKET_BYTES)), "bucket long, packed binary")
    sums = packed.groupBy("bucket").applyInArrow(_word_sums, "key long, logs double, known long")
    sums = sums.groupBy("key").agg(F.sum("logs").alias("logs"), F.sum("known").alias("known")).checkpoint()
    schema = "id long, key long, held_out boolean, n_tokens long, n_other long, network double, own_logs double, own_other_logs double, own_known long"
    scored = texts.mapInArrow(_model_scores(model, frequent, counts), schema).checkpoint()
    rare = (sums.where("key IS NULL").first() or {"known": 0})["known"]
    kinds = rare + int((counts > 0).sum())
    trained = scored.where("NOT held_out").agg(F.count("*"), F.sum("n_tokens"), F.sum("n_other")).first()
    ends, tokens, others = (x or 0 for x in trained)
    distinct = kinds + (ends > 0)
    # equal rows share a key, under which their sums came together
    copies = scored.groupBy("key").agg(F.count("*").alias("copies"))
    each = sums.join(copies, "key").select("key", *[(F.col(c) / F.col("copies")).alias(c) for c in ("logs", "known")])
    value = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    return scored.join(each, "key", "left").select(
        F.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        (F.round(value("known")).cast("long") + F.col("own_known") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (value("logs") + F.col("own_logs") + float(np.log10(ends + 1)) - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        (F.col("network") + value("logs") + F.col("own_other_logs") - F.col("n_other") * float(np.log10(others + kinds - len(model.words) + 1))).alias("score"),
    )


def document_scores(spark, folder: str) -> DataFrame:
    """Log-likelihood of each document; a seventh of them is held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return score_documents(docs, is_held_out("doc_id"))
