"""Prefix trie of conversations: how many share each opening, and what sharing it saves.

A node is a distinct sequence of first turns. Each conversation becomes a path of
16-byte keys, one for each of its prefixes, so that two conversations share a
prefix exactly when their paths agree up to there. Paths are sorted across the
cluster, where the members of a node stand next to each other. Every task then
takes its sorted rows in blocks: the numbers of keys that neighbours share (LCPs)
go into a sparse table of range minima, with which each prefix finds the first
and the last of its members by binary search, on its own.

All figures of a node are sums over its members. Those that reach over the end of
a block come out in parts, which are added up in a second step; there are at most
as many of them as keys in the first path of each block. However many
conversations share an opening, no task has to hold them.

Defined cases: turns are ordered by their number, null first; turns with equal
numbers keep the same order among each other in every run. Repeated rows are turns
of their own. Null roles and texts count as empty.
A conversation may be left without turns; it ends at the root. No conversations
give no nodes. A task holds one whole path, 24 bytes for each turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = 16
ROOT = b"\0" * KEY
#: Columns of a node, or of a part of one, that are sums over its members.
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
PARTS = (
    "key binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends string, whole boolean, block long"
)


def turns_of(conversations: DataFrame) -> DataFrame:
    """The turns of each conversation in order, each as its 16-byte fingerprint and its number of characters."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    print_ = F.unhex(F.substring(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256), 1, 2 * KEY))
    turn = F.struct("turn", print_.alias("print"), F.length(text).alias("chars"))
    turns = F.transform(F.array_sort(F.collect_list(turn)), lambda t: F.struct(t["print"], t["chars"]))
    return conversations.groupBy("conv_id").agg(turns.alias("turns"))


def with_shared_openings(turns: DataFrame, every: int = 100, kinds: int = 6) -> DataFrame:
    """Give each conversation c the first h turns of conversation c - c % every instead of its own; h is crc32(c) % kinds."""
    first = turns.where(F.col("conv_id") % every == 0).select(
        F.col("conv_id").alias("_from"), F.slice("turns", 1, kinds - 1).alias("_opening")
    )
    h = (F.crc32(F.col("conv_id").cast("string")) % kinds).cast("int")
    joined = turns.join(first, F.col("conv_id") - F.pmod("conv_id", F.lit(every)) == F.col("_from"), "left")
    opening = F.slice(F.coalesce("_opening", F.slice("turns", 1, 0)), 1, h)
    own = F.slice("turns", h + 1, F.greatest(F.size("turns") - h, F.lit(0)))
    return joined.select("conv_id", F.concat(opening, own).alias("turns"))


def paths_of(turns: DataFrame) -> DataFrame:
    """(conv_id, path, chars): the keys of all prefixes of a conversation, joined, and the characters of each turn."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = batch.column(1)
            prints, chars = turns.flatten().flatten()
            prints, paths, at = prints.to_pylist(), [], 0
            for n in turns.value_lengths().to_pylist():
                key, path = ROOT, []
                for turn in prints[at : at + n]:
                    key = hashlib.blake2b(key + turn, digest_size=KEY).digest()
                    path.append(key)
                paths.append(b"".join(path))
                at += n
            sizes = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(turns.value_lengths())), pa.int32()), chars)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.binary()), sizes], ["conv_id", "path", "chars"])

    return turns.select("conv_id", "turns").mapInArrow(run, "conv_id long, path binary, chars array<int>")


def shared_keys(a: bytes, b: bytes) -> int:
    """How many first keys two paths share."""
    size = min(len(a), len(b))
    x, y = (np.frombuffer(p, dtype=f"V{KEY}", count=size // KEY) for p in (a, b))
    return int((x == y).sum())


def sparse_table(values: np.ndarray) -> list[np.ndarray]:
    """Minima of all ranges whose length is a power of two: row k, place i covers 2^k values from i."""
    table = [values]
    while 2 ** len(table) <= len(values):
        half = 2 ** (len(table) - 1)
        table.append(np.minimum(table[-1][:-half], table[-1][half:]))
    return table


def extents(table: list[np.ndarray], rows: np.ndarray, depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First member, and the row after the last, of the prefixes that have these depths in these rows.

    table: range minima of the LCPs, value i of which is that of rows i - 1 and i.
    Each step halves the distance that may be left; no search depends on another.
    """
    count = len(table[0])
    low, high = rows.copy(), rows + 1
    for k in range(len(table) - 1, -1, -1):
        step, minima = 1 << k, table[k]
        can = high + step <= count
        can[can] = minima[high[can]] >= depths[can]
        high = high + step * can
        can = low - step >= 0
        can[can] = minima[low[can] - step + 1] >= depths[can]
        low = low - step * can
    return low, high


def block_nodes(ids: np.ndarray, paths: list[bytes], chars: np.ndarray, before: tuple[int, int]) -> dict[str, list]:
    """The nodes, or parts of nodes, in a block of sorted paths.

    chars: characters of all turns, path by path; before: how many keys the first
    path shares with the row before the block, and how long that row is; (-1, -1)
    if there is none. A node counts once, in the block of its first member.
    """
    count = len(paths)
    lengths = np.array([len(p) // KEY for p in paths])
    begin = np.append(0, np.cumsum(lengths))
    keys = np.frombuffer(b"".join(paths), dtype=f"V{KEY}")
    # keys of neighbours agree up to where their prefixes part, so equal ones need only be counted
    common = np.minimum(lengths[1:], lengths[:-1])
    pair = np.repeat(np.arange(count - 1), common)
    place = np.arange(len(pair)) - np.repeat(np.append(0, np.cumsum(common))[:-1], common)
    same = keys[begin[pair] + place] == keys[begin[pair + 1] + place]
    lcp = np.append(before[0], np.bincount(pair[same], minlength=count - 1)[: count - 1])
    last = np.append(before[1], lengths[:-1])

    # prefixes that the row before lacks, and in the first row also those that it has
    from_depth = np.where(np.arange(count) == 0, 0, lcp + 1)
    per_row = lengths + 1 - from_depth
    row = np.repeat(np.arange(count), per_row)
    depth = np.arange(len(row)) - np.repeat(np.append(0, np.cumsum(per_row))[:-1], per_row) + from_depth[row]
    # range minima inside the block only: what lies before it is unknown here
    low, high = extents(sparse_table(np.append(-1, lcp[1:])), row, depth)
    new = depth > lcp[low]

    upto = np.append(0, np.cumsum(chars, dtype=np.int64))
    total = upto[begin[1:]] - upto[begin[:-1]]
    above = upto[begin[low] + np.maximum(depth - 1, 0)] - upto[begin[low]]
    added = upto[begin[1:]] - upto[begin[:-1] + np.maximum(lcp, 0)]
    all_chars, new_chars = np.append(0, np.cumsum(total)), np.append(0, np.cumsum(added))
    members = high - low
    inside = np.where(new, low + 1, low)
    distinct = new_chars[high] - new_chars[inside] + np.where(new, total[low] - above, 0)
    saved = all_chars[high] - all_chars[low] - members * above - distinct
    # a row that doesn't continue the one before it begins another leaf
    turned = np.append(0, np.cumsum(lcp < last))
    leaves = turned[high] - turned[inside] + new

    # a row's first new key hangs on the node it shares with the row before, further ones on each other
    order = np.argsort(depth * count + low, kind="stable")
    branch = np.flatnonzero((lengths > lcp) & (lcp >= 0))
    owner = order[np.searchsorted((depth * count + low)[order], lcp[branch] * count + branch, side="right") - 1]
    children = np.bincount(owner, minlength=len(row)) + (new & (lengths[low] > depth))

    smallest, k = sparse_table(ids), np.frexp(members)[1] - 1
    least = np.empty(len(row), dtype=np.int64)
    for level in np.unique(k):
        at = k == level
        least[at] = np.minimum(smallest[level][low[at]], smallest[level][high[at] - (1 << int(level))])

    # members without further turns come first, by rising id
    stop = np.append(np.flatnonzero(lcp[1:] < lengths[1:]) + 1, count)
    ends = [None] * len(row)
    names = ids.astype(str).tolist()
    for node in np.flatnonzero(lengths[low] == depth):
        end = stop[np.searchsorted(stop, low[node], side="right")]
        ends[node] = ",".join(names[low[node] : end])

    def key(d: int, r: int) -> bytes | None:
        return ROOT if d == 0 else paths[r][(d - 1) * KEY : d * KEY] if d > 0 else None

    at = list(zip(depth.tolist(), low.tolist()))
    return {
        "key": [key(d, r) for d, r in at],
        "parent": [key(d - 1, r) for d, r in at],
        "depth": depth,
        "conv_id": least,
        "n_convs": members,
        "n_children": children,
        "n_leaves": leaves,
        "saved_tokens": saved,
        "ends": ends,
        "whole": new & (high < count),
    }


def _boundaries(paths: DataFrame) -> dict[int, tuple[int, int]]:
    """For each partition of sorted paths: keys shared with the last row before it, and that row's length."""
    ends = paths.groupBy(F.spark_partition_id().cast("long").alias("part")).agg(F.min("path").alias("first"), F.max("path").alias("last"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            for row in batch.to_pylist():
                shared = (-1, -1) if last is None else (shared_keys(last, row["first"]), len(last) // KEY)
                last = row["last"]
                yield pa.RecordBatch.from_pylist([{"part": row["part"], "shared": shared[0], "length": shared[1]}])

    # one row of each partition, streamed in their order
    ordered = ends.coalesce(1).sortWithinPartitions("part")
    return {r.part: (r.shared, r.length) for r in ordered.mapInArrow(run, "part long, shared long, length long").collect()}


def _node_parts(paths: DataFrame) -> DataFrame:
    bounds = _boundaries(paths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        before, last = bounds.get(part), None
        for number, batch in enumerate(b for b in batches if b.num_rows):
            rows = batch.column(1).to_pylist()
            if last is not None:
                before = (shared_keys(last, rows[0]), len(last) // KEY)
            last = rows[-1]
            nodes = block_nodes(np.array(batch.column(0)), rows, np.array(batch.column(2).flatten()), before)
            nodes["block"] = np.full(len(nodes["key"]), (part << 32) + number)
            types = {"key": pa.binary(), "parent": pa.binary(), "ends": pa.string()}
            yield pa.RecordBatch.from_arrays([pa.array(v, types.get(n)) for n, v in nodes.items()], list(nodes))

    return paths.mapInArrow(run, PARTS)


def _joined(parts: DataFrame) -> DataFrame:
    """Add up the parts of each node; the ids of members that end there are hashed as they stream by, in order."""
    names = ["key", "parent", "depth", "conv_id", *SUMS]
    types = pa.schema([("key", pa.binary()), ("parent", pa.binary()), *[(n, pa.int64()) for n in names[2:]], ("ends_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest, some = None, None, False
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if node is None or row["key"] != node["key"]:
                    if node:
                        done.append(node | {"ends_sha256": digest.hexdigest()})
                    node, digest, some = {n: row[n] for n in names}, hashlib.sha256(), False
                else:
                    node["conv_id"] = min(node["conv_id"], row["conv_id"])
                    for name in SUMS:
                        node[name] += row[name]
                if row["ends"] is not None:
                    digest.update((b"," if some else b"") + row["ends"].encode())
                    some = True
            if done:
                yield pa.RecordBatch.from_pylist(done, types)
        if node:
            yield pa.RecordBatch.from_pylist([node | {"ends_sha256": digest.hexdigest()}], types)

    ordered = parts.repartition("key").sortWithinPartitions("key", "block")
    schema = f"key binary, parent binary, depth long, conv_id long, {', '.join(f'{s} long' for s in SUMS)}, ends_sha256 string"
    return ordered.mapInArrow(run, schema)


def prefix_nodes(turns: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    conv_id: the smallest member; depth: turns; parent_conv_id: the smallest member
    of the sequence without its last turn; n_convs: members; n_children: sequences
    one turn longer; n_leaves: sequences in the subtree that nothing continues;
    saved_tokens: characters that need not be processed again when each sequence of
    the subtree is processed once; ends_sha256: hash of the ids that end here.
    """
    sorted_paths = paths_of(turns).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").checkpoint()
    parts = _node_parts(sorted_paths).checkpoint()
    columns = ["key", "parent", "depth", "conv_id", *SUMS]
    whole = parts.where("whole").select(*columns, F.sha2(F.coalesce("ends", F.lit("")), 256).alias("ends_sha256"))
    split = _joined(parts.where("NOT whole")).checkpoint()
    nodes = whole.unionByName(split)
    parents = nodes.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").select("conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256")


def shared_openings(spark, folder: str) -> DataFrame:
    """The prefix trie of all conversations, after many got the opening turns of another."""
    conversations = spark.read.parquet(f"{folder}/conversations.parquet")
    return prefix_nodes(with_shared_openings(turns_of(conversations)))
