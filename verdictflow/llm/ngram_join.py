"""Documents whose sets of word shingles are nearly equal.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. The join returns the connected components of these links, without
listing the pairs, and loses none.

1. Sets that link differ in a bounded number of shingles. Hashing shingles
   into a few more segments than that leaves some segments wholly equal, so
   documents that share no equal segment need not be compared. All that share
   one meet in the neighbourhood of the least id among them.
2. In each neighbourhood, a set becomes a point: its shingles are hashed into
   groups, and the counts of the groups are the coordinates. An R-tree over
   these points bounds the overlap of two sets by the sum of the smaller
   counts, and skips boxes and points that cannot reach the threshold.
3. What survives is compared exactly, unless both documents are already in the
   same component.

Of a group of near copies, most link with the set in its middle and need no
search of their own. Where many lie far from the middle, the work still grows
faster than the group.

Neighbourhoods beyond BLOCK_BYTES of text are cut into blocks, and every two
blocks meet in a task of their own.

Defined cases: a text with fewer words than a shingle has one shingle, all its
words. Null texts and texts without words have none, and link with nothing.
Rows that share an id are one node of the graph; rows without an id take no
part. without_copies tells such rows apart by their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdictflow.llm.components import connected_components
from verdictflow.llm.words import mix, runs_hash, slices, words_of

#: Text bytes for one bucket of segment keys.
BUCKET_BYTES = 6_000_000
#: About as many buckets as a document has keys: similar documents meet once a bucket, so fewer would only hide how often.
LEAST_BUCKETS = 128
#: Text bytes whose shingles a task works out at once.
SLICE_BYTES = 1_500_000
#: Text bytes of a neighbourhood that one task compares.
BLOCK_BYTES = 24_000_000
#: Rows of two numbers that every executor may hold.
BROADCAST_ROWS = 1_000_000
#: Coordinates of a point, points of a leaf.
GROUPS, LEAF = 64, 32
#: Shingles of a neighbourhood that are compared as bits.
BITS = 1024
#: Each size class ends a quarter above its start.
_BOUNDS = [1]
while _BOUNDS[-1] < 1 << 40:
    _BOUNDS.append(max(_BOUNDS[-1] + 1, _BOUNDS[-1] * 5 // 4))
_BOUNDS = np.array(_BOUNDS)


def shingle_sets(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, in order, and where each text's begin.

    A-Z count as lower case.
    """
    words = words_of(texts, lower=True)
    text, counts = words.text_of(), np.diff(words.first)
    n = max(len(text) - size + 1, 0)
    at = np.flatnonzero(text[:n] == text[len(text) - n :])
    hashes, owner = [runs_hash(words.hashes, size)[at]], [text[at]]
    for few in range(1, size):
        short = np.flatnonzero(counts == few)
        hashes.append(runs_hash(words.hashes, few, seed=few * 2 + 1)[words.first[short]])
        owner.append(short)
    value, owner = np.concatenate(hashes), np.concatenate(owner)
    order = np.argsort(value)
    order = order[np.argsort(owner[order], kind="stable")]
    value, owner = value[order], owner[order]
    new = np.ones(len(value), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    value, owner = value[new], owner[new]
    return value, np.searchsorted(owner, np.arange(len(counts) + 1))


def _segment_keys(value: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, key) for the segments of each set; linked sets share a key.

    A pair belongs to the size class of its larger set; smaller sets also take
    part in the classes above that may hold a partner.
    """
    sizes = np.diff(first)
    own = np.searchsorted(_BOUNDS, sizes, side="right") - 1
    texts, keys, up = np.flatnonzero(sizes), [], 0
    owners = []
    while len(texts):
        level = own[texts] + up
        differ = 2 * (_BOUNDS[level + 1] - 1) * (100 - percent) // (100 + percent)
        segments = differ + 1 + differ // 8
        opens = np.cumsum(segments) - segments
        count = sizes[texts]
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        mixed = mix(value[np.repeat(first[texts], count) + place])
        slot = np.repeat(opens, count) + (mixed % np.repeat(segments, count).astype(np.uint64)).astype(np.int64)
        sums, filled = np.zeros(segments.sum(), dtype=np.uint64), np.zeros(segments.sum(), dtype=bool)
        np.add.at(sums, slot, mix(mixed + np.uint64(1)))
        filled[slot] = True
        owner = np.repeat(np.arange(len(texts)), segments)
        # equal segments can all be empty only if that many are
        empty = segments - np.add.reduceat(filled, opens, dtype=np.int64)
        used = filled | (empty >= segments - differ)[owner]
        number = np.arange(len(owner)) - opens[owner]
        keys.append(mix(sums + mix((number * 4096 + level[owner]).astype(np.uint64)))[used])
        owners.append(texts[owner[used]])
        up += 1
        texts = texts[percent * _BOUNDS[own[texts] + up] <= 100 * sizes[texts]]
    if not keys:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
    return np.concatenate(owners), np.concatenate(keys)


def _packed_keys(size: int, percent: int, buckets: int):
    """Mapper: the segment keys of a slice, packed by bucket; 40 bits of a key tell it apart there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                ids = np.array(part["doc"])
                found, opens = [], 0
                for few in slices(part, "text", SLICE_BYTES):
                    owner, keys = _segment_keys(*shingle_sets(few["text"].to_pylist(), size), percent)
                    found.append((owner + opens, keys))
                    opens += few.num_rows
                owner, keys = (np.concatenate(x) for x in zip(*found, strict=True))
                bucket = (keys % np.uint64(buckets)).astype(np.int64)
                order = np.lexsort((owner, bucket))
                owner, keys, bucket = owner[order], keys[order], bucket[order]
                cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
                rows = []
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    docs, counts = np.unique(owner[a:b], return_counts=True)
                    short = mix(keys[a:b]).view(np.uint8).reshape(-1, 8)[:, :5]
                    raw = len(docs).to_bytes(8, "little") + ids[docs].tobytes() + counts.astype("<i8").tobytes() + short.tobytes()
                    rows.append((int(bucket[a]), zstandard.ZstdCompressor(level=1).compress(raw)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.binary())], ["bucket", "packed"]
                )

    return run


def _neighbours(group: pa.Table) -> pa.Table:
    """Reducer of a bucket: each document that shares a key with others, and the least id among them."""
    ids, keys = [], []
    for packed in group["packed"].to_pylist():
        raw = zstandard.ZstdDecompressor().decompress(packed)
        n = int.from_bytes(raw[:8], "little")
        docs, counts = np.frombuffer(raw, dtype="<i8", offset=8, count=2 * n).reshape(2, n)
        short = np.frombuffer(raw, dtype=np.uint8, offset=8 + 16 * n).reshape(-1, 5)
        whole = np.zeros((len(short), 8), dtype=np.uint8)
        whole[:, :5] = short
        ids.append(np.repeat(docs, counts))
        keys.append(whole.view("<u8").ravel())
    ids, keys = np.concatenate(ids), np.concatenate(keys)
    order = np.argsort(keys, kind="stable")
    ids, keys = ids[order], keys[order]
    opens = np.flatnonzero(np.diff(keys, prepend=keys[0] ^ np.uint64(1)))
    least = np.repeat(np.minimum.reduceat(ids, opens), np.diff(np.append(opens, len(ids))))
    apart = least != ids
    pairs = np.unique(np.stack((least[apart], ids[apart]), axis=1), axis=0)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


class CountTree:
    """R-tree over the group counts of sets; sizes also count what isn't in any group."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        leaves, todo = [], [np.arange(len(points))]
        while todo:
            part = todo.pop()
            if len(part) <= LEAF:
                leaves.append(part)
                continue
            # the first cuts are by size, which the threshold limits most
            spread = np.append(np.ptp(points[part], axis=0), np.ptp(sizes[part]))
            axis = int(np.argmax(spread))
            values = sizes[part] if axis == points.shape[1] else points[part, axis]
            order = part[np.argsort(values, kind="stable")]
            todo += [order[len(order) // 2 :], order[: len(order) // 2]]
        self.order, self.lengths = np.concatenate(leaves), [len(x) for x in leaves]
        self.levels = [(np.array([points[x].max(axis=0) for x in leaves]), np.array([sizes[x].min() for x in leaves]))]
        while len(self.levels[-1][0]) > 1:
            most, least = self.levels[-1]
            cuts = np.arange(0, len(most), 8)
            self.levels.append((np.maximum.reduceat(most, cuts), np.minimum.reduceat(least, cuts)))

    def reaching(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Points in the leaves that may hold sets within the threshold of the set of the given point and size."""
        at = np.zeros(1, dtype=np.int64)
        for most, least in reversed(self.levels):
            at = at[at < len(most)]
            leaves = at[_enough(np.minimum(most[at], point).sum(axis=1), least[at] + size, percent)]
            at = (leaves[:, None] * 8 + np.arange(8)).ravel()
        found = np.zeros(len(self.lengths), dtype=bool)
        found[leaves] = True
        return self.order[np.repeat(found, self.lengths)]


def _enough(shared, sizes, percent: int):
    """Whether sets that share so many shingles, with so many in both together, link."""
    return shared * (100 + percent) >= percent * sizes


def _trees(value: np.ndarray, first: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between the given sets, as few as join those that reach each other.

    Equal sets are linked at once and compared as one. Shingles of one set alone
    can't be shared, so only the others count in points and comparisons; a set
    with too few of those links with none. Everything within reach of the set
    that holds the most common shingles needs no search of its own, as whatever
    else might link with it searches for itself.
    """
    known, links, kept = {}, [], []
    for one in range(len(first) - 1):
        if first[one] < first[one + 1]:
            same = known.setdefault(value[first[one] : first[one + 1]].tobytes(), one)
            links += [(same, one)] if same != one else []
            kept += [one] if same == one else []
    del known
    kept = np.array(kept, dtype=np.int64)
    if len(kept) < 2:
        return links
    full = np.diff(first)[kept]
    used = np.zeros(len(first) - 1, dtype=bool)
    used[kept] = True
    shingles, code, holders = np.unique(value[np.repeat(used, np.diff(first))], return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(kept)), full)
    shared = holders[code] > 1
    may = 100 * np.bincount(owner[shared], minlength=len(kept)) >= percent * full
    shared &= may[owner]
    kept, full, owner, code = kept[may], full[may], (np.cumsum(may) - 1)[owner[shared]], code[shared]
    if len(kept) < 2:
        return links
    points = np.zeros((len(kept), GROUPS), dtype=np.int32)
    np.add.at(points, (owner, (shingles[code] % np.uint64(GROUPS)).astype(np.int64)), 1)
    # bits for the most common shingles count nearly all that two sets of a group of near copies share
    rank = np.empty(len(shingles), dtype=np.int64)
    rank[np.argsort(-holders, kind="stable")] = np.arange(len(shingles))
    common = rank[code] < BITS
    place, rest = rank[code[common]], np.bincount(owner[~common], minlength=len(kept))
    bits = np.zeros((len(kept), BITS // 64), dtype=np.uint64)
    np.bitwise_or.at(bits, (owner[common], place // 64), np.uint64(1) << (place % 64).astype(np.uint64))
    cuts = np.searchsorted(owner, np.arange(len(kept) + 1))
    tree, component, held = CountTree(points, full), np.arange(len(kept)), np.zeros(len(shingles), dtype=bool)
    middle = int(np.argmax(np.bincount(owner, weights=holders[code]) / full))
    for one in (middle, *np.delete(np.arange(len(kept)), middle).tolist()):
        if one != middle and component[one] == component[middle]:
            continue
        near = tree.reaching(points[one], full[one], percent)
        near = near[component[near] != component[one]]
        same = np.bitwise_count(bits[near] & bits[one]).sum(axis=1, dtype=np.int64)
        near = near[_enough(same + np.minimum(rest[near], rest[one]), full[near] + full[one], percent)]
        near = near[_enough(np.minimum(points[near], points[one]).sum(axis=1), full[near] + full[one], percent)]
        held[code[cuts[one] : cuts[one + 1]]] = True
        for two in near.tolist():
            if component[two] != component[one]:
                same = np.count_nonzero(held[code[cuts[two] : cuts[two + 1]]])
                if _enough(same, full[one] + full[two], percent):
                    component[component == component[two]] = component[one]
                    links.append((int(kept[one]), int(kept[two])))
        held[code[cuts[one] : cuts[one + 1]]] = False
    return links


def _links(size: int, percent: int):
    """Reducer of a neighbourhood, or of two of its blocks: a tree of links for each component."""

    def run(group: pa.Table) -> pa.Table:
        value, first, ids = [], [0], []
        for batch in group.select(["doc", "text"]).to_batches():
            for part in slices(batch, "text", SLICE_BYTES):
                v, f = shingle_sets(part["text"].to_pylist(), size)
                value.append(v)
                first += (f[1:] + first[-1]).tolist()
                ids += part["doc"].to_pylist()
        links = _trees(np.concatenate(value), np.array(first), percent)
        return pa.table({"a": pa.array([ids[x] for x, _ in links], pa.int64()), "b": pa.array([ids[x] for _, x in links], pa.int64())})

    return run


def similar_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """(node, component) for each id that links with another one; component is the least id it reaches.

    size: words of a shingle; percent: least Jaccard similarity of a link, in hundredths.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).where("doc IS NOT NULL")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    packed = texts.mapInArrow(_packed_keys(size, percent, max(LEAST_BUCKETS, total // BUCKET_BYTES)), "bucket long, packed binary")
    near = packed.groupBy("bucket").applyInArrow(_neighbours, "a long, b long").distinct().checkpoint()
    near = near.union(near.select("a", "a").distinct()).toDF("hood", "doc")
    members = texts.join(_held_if_small(near), "doc")
    weights = members.groupBy("hood").agg(F.sum(F.octet_length("text")).alias("bytes"))
    blocks = weights.select("hood", F.ceil(F.col("bytes") / BLOCK_BYTES).cast("int").alias("blocks")).where("blocks > 1")
    members = members.join(blocks, "hood", "left").withColumn("block", F.expr("CAST(pmod(xxhash64(doc), blocks) AS int)"))
    meets = F.expr("CASE WHEN blocks IS NULL THEN array('') ELSE transform(filter(sequence(0, blocks - 1), x -> x != block), x -> concat_ws('-', least(x, block), greatest(x, block))) END")
    tasks = members.select("hood", F.explode(meets).alias("meets"), "doc", "text")
    return connected_components(tasks.groupBy("hood", "meets").applyInArrow(_links(size, percent), "a long, b long"))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One row of docs for each component, that with the least id; all rows that link with nothing.

    Rows whose id is null or occurs again are told apart by their texts, and
    stand behind all others; of wholly equal rows among them, one stays.
    """
    text = F.col("row").getField(text_col)
    rows = docs.select(F.struct("*").alias("row")).withColumn("node", F.col("row").getField(id_col).cast("long"))
    unclear = rows.groupBy(F.col("node").alias("id")).count().where("count > 1 OR id IS NULL").select("id").checkpoint()
    if not unclear.isEmpty():
        same = F.col("node").eqNullSafe(F.col("id"))
        told = rows.join(unclear, same, "left_semi").withColumn("text", text).dropDuplicates(["node", "text"])
        behind = F.xxhash64("node", "text").bitwiseAND((1 << 62) - 1) + (1 << 62)
        rows = rows.join(unclear, same, "left_anti").union(told.select("row", behind.alias("node")))
    groups = similar_components(rows.select("node", text.alias("text")), "node", "text", size, percent)
    copies = groups.where("node != component").select("node")
    return rows.join(_held_if_small(copies), "node", "left_anti").select("row.*")


def _held_if_small(rows: DataFrame) -> DataFrame:
    """Broadcast rows of one or two numbers up to a fixed count; beyond, the join shuffles."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def _set_sizes(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                counts = np.diff(shingle_sets(part["text"].to_pylist(), size)[1])
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(counts, pa.int64())], ["doc_id", "n_shingles"])

    return run


def near_equal_documents(spark, folder: str) -> DataFrame:
    """Each document's number of three-word shingles and its component at a similarity of 0.9."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    groups = similar_components(docs, size=3, percent=90)
    sizes = docs.mapInArrow(_set_sizes(3), "doc_id long, n_shingles long")
    out = sizes.join(_held_if_small(groups), sizes["doc_id"] == groups["node"], "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
