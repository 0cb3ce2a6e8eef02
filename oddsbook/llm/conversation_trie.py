"""What conversations share: the trie of their turns, with the bytes that storing each shared turn once saves.

Conversations are sorted by their turns and cut into shards of neighbours, so a
beginning that very many of them share spreads over shards like any other. Each
shard writes its part of the trie as balanced parentheses: a node opens, its
children follow, it closes. The matching parenthesis delimits a subtree, the
number of ``()`` pairs between the two counts its leaves, and differences of
running totals give what it saves. Nodes on the path at which two shards meet
occur in both. They know it from the conversations on either side of the cut,
so each part counts only what is new, and adding the parts up merges them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddsbook.session import stage

STEP = 16  # bytes of a turn's digest
SHARD_TURNS = 200_000
BLOCK = 64  # parentheses per block of the excess index

PART_SCHEMA = ("node binary, parent binary, shared boolean, part int, shard int, depth long, conv_id long, "
               "parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, ends string")
MERGED_SCHEMA = ("node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, "
                 "saved_bytes long, ends string")
TOTALS = ("n_convs", "n_children", "n_leaves", "saved_bytes")


class BalancedParentheses:
    """A tree in preorder as one bit per parenthesis (1 opens), with the least excess of every block and block range."""

    def __init__(self, bits: np.ndarray):
        self.excess = np.cumsum(np.where(bits, 1, -1), dtype=np.int64)
        size = 1 << max(0, -(-len(bits) // BLOCK) - 1).bit_length()
        self._padded = np.full(size * BLOCK, np.iinfo(np.int64).max)
        self._padded[:len(bits)] = self.excess
        self._least = [self._padded.reshape(size, BLOCK).min(axis=1)]  # per block, then per 2, 4, 8 ... blocks
        while len(self._least[-1]) > 1:
            self._least.append(self._least[-1].reshape(-1, 2).min(axis=1))
        self._pairs = np.concatenate([[0], np.cumsum(bits[:-1] & ~bits[1:])])

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """The place of the parenthesis that closes each of ``opens``: the first later one with a lower excess."""
        target = self.excess[opens] - 1
        found = self._scan(opens + 1, (opens // BLOCK + 1) * BLOCK, target)
        far = np.flatnonzero(found < 0)
        block, level, target = opens[far] // BLOCK + 1, np.zeros(len(far), dtype=np.int64), target[far]
        climbing = np.arange(len(far))
        for k, least in enumerate(self._least):  # up to the first range that reaches down to the target
            b = block[climbing]
            reached = ((b & 1 == 1) | (len(least) == 1)) & (least[np.minimum(b, len(least) - 1)] <= target[climbing])
            level[climbing[reached]] = k
            climbing = climbing[~reached]
            block[climbing] = (block[climbing] + 1) >> 1
        for k in range(len(self._least) - 1, 0, -1):  # down to the first block in it that does
            at = np.flatnonzero(level == k)
            first = block[at] << 1
            block[at] = first + (self._least[k - 1][first] > target[at])
            level[at] = k - 1
        found[far] = self._scan(block * BLOCK, (block + 1) * BLOCK, target)
        return found

    def _scan(self, start: np.ndarray, end: np.ndarray, target: np.ndarray) -> np.ndarray:
        """The first place in ``start .. end - 1`` whose excess is the target, or -1."""
        found, at = np.full(len(start), -1), start.copy()
        active = np.flatnonzero(at < end)
        while len(active):
            hit = self._padded[at[active]] == target[active]
            found[active[hit]] = at[active[hit]]
            active = active[~hit]
            at[active] += 1
            active = active[at[active] < end[active]]
        return found

    def leaves(self, opens: np.ndarray, closes: np.ndarray) -> np.ndarray:
        """How many ``()`` pairs lie between each opening and its closing parenthesis, both included."""
        return self._pairs[closes] - self._pairs[opens]


def _shared_steps(a: bytes, b: bytes) -> int:
    """How many turns two conversations have in common from the start."""
    most = min(len(a), len(b)) // STEP
    if a[:most * STEP] == b[:most * STEP]:
        return most
    low = 0
    while most - low > 1:
        middle = (low + most) // 2
        low, most = (middle, most) if a[low * STEP:middle * STEP] == b[low * STEP:middle * STEP] else (low, middle)
    return low


def _shard_rows(part: int, shard: int, ids: list[int], paths: list[bytes], sizes: list[np.ndarray],
                before: bytes | None, after: bytes | None) -> pa.RecordBatch:
    """The nodes of one shard of sorted conversations; ``before`` and ``after`` are the conversations around it."""
    depths = np.array([len(p) // STEP for p in paths])
    kept = np.array([-1] + [_shared_steps(a, b) for a, b in zip(paths, paths[1:])])
    opened = depths - kept
    closed = np.append(0, depths[:-1] - kept[1:])
    runs = np.column_stack([closed, opened]).ravel()
    bits = np.append(np.repeat(np.arange(len(runs)) & 1 == 1, runs), np.zeros(depths[-1] + 1, dtype=bool))

    # Identity, parent, depth and bytes of every node, in the order in which they open.
    nodes, parents, depth, size = [], [], [], []
    states, route = [], []
    for path, known, turns in zip(paths, kept.tolist(), sizes):
        del states[known + 1:], route[known + 1:]
        if known < 0:
            states.append(hashlib.md5(usedforsecurity=False))
            route.append(0)
            nodes.append(states[0].digest())
            parents.append(-1), depth.append(0), size.append(0)
            known = 0
        for at in range(known, len(path) // STEP):
            state = states[-1].copy()
            state.update(path[at * STEP:(at + 1) * STEP])
            parents.append(route[-1]), depth.append(at + 1), size.append(turns[at])
            states.append(state)
            route.append(len(nodes))
            nodes.append(state.digest())
    n = len(nodes)
    parents, depth, size = np.array(parents), np.array(depth), np.array(size, dtype=np.int64)

    tree = BalancedParentheses(bits)
    opens = np.flatnonzero(bits)
    closes = tree.find_close(opens)
    order = np.arange(n)
    end = order + (closes - opens + 1) // 2  # a subtree's nodes are those from order to end
    last = np.cumsum(opened) - 1  # the node at which each conversation ends
    first_member, end_member = np.searchsorted(last, order), np.searchsorted(last, end)
    n_convs = end_member - first_member
    smallest = np.minimum.reduceat(np.append(ids, np.iinfo(np.int64).max),
                                   np.column_stack([first_member, end_member]).ravel())[::2]

    seen = np.zeros(n, dtype=bool)
    if before is not None:
        seen[:_shared_steps(before, paths[0]) + 1] = True
    on_last = closes >= len(bits) - depths[-1] - 1
    goes_on = on_last & (depth <= _shared_steps(paths[-1], after)) if after is not None else np.zeros(n, dtype=bool)
    shared = seen | goes_on
    totals = np.append(0, np.cumsum(n_convs * size - np.where(seen, 0, size)))
    children = np.bincount(parents[1:][~seen[1:]], minlength=n)
    # A conversation that the next shard goes on from, or repeats, is no leaf here.
    leaves = tree.leaves(opens, closes) - (on_last & goes_on[last[-1]])

    ends = [_NO_ENDS] * n
    firsts = np.flatnonzero(opened > 0)
    for i, j in zip(firsts.tolist(), np.append(firsts[1:], len(ids)).tolist()):
        text = ",".join(map(str, ids[i:j]))
        ends[last[i]] = text if shared[last[i]] else hashlib.sha256(text.encode()).hexdigest()
    for i in np.flatnonzero(shared).tolist():
        ends[i] = "" if ends[i] == _NO_ENDS else ends[i]
    up = np.maximum(parents, 0)
    return pa.RecordBatch.from_pydict({
        "node": pa.array(nodes, pa.binary()), "parent": pa.array([nodes[p] if p >= 0 else None for p in parents], pa.binary()),
        "shared": shared, "part": pa.array(np.full(n, part), pa.int32()), "shard": pa.array(np.full(n, shard), pa.int32()),
        "depth": depth, "conv_id": smallest, "parent_conv_id": pa.array(smallest[up], mask=shared[up] | (parents < 0)),
        "n_convs": n_convs, "n_children": children, "n_leaves": leaves, "saved_bytes": totals[end] - totals[order],
        "ends": ends})


_NO_ENDS = hashlib.sha256(b"").hexdigest()


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut each part's sorted conversations into shards. A row without ``conv_id`` is only a neighbour of the part."""
    part, shard, before, turns = None, 0, None, 0
    ids, paths, sizes = [], [], []
    for batch in batches:
        flat = batch.column("sizes")
        offsets, values = flat.offsets.to_numpy(), flat.values.to_numpy(zero_copy_only=False)
        for k, (row_part, conv_id, path) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("part", "conv_id", "path")))):
            if row_part != part or conv_id is None or turns >= SHARD_TURNS:
                if ids:
                    yield _shard_rows(part, shard, ids, paths, sizes, before, path if row_part == part else None)
                    before, shard = paths[-1], shard + 1
                    ids, paths, sizes, turns = [], [], [], 0
                if row_part != part:
                    part, shard, before = row_part, 0, None
            if conv_id is None:
                before = path
                continue
            ids.append(conv_id), paths.append(path), sizes.append(values[offsets[k]:offsets[k + 1]])
            turns += 1 + len(path) // STEP
    if ids:
        yield _shard_rows(part, shard, ids, paths, sizes, before, None)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the parts of each shared node, which arrive one after another in the order of their shards."""
    def finished(row: dict, digest) -> dict:
        return row | {"ends": digest.hexdigest()}

    row, digest, some = None, None, False
    for batch in batches:
        done = []
        for part in batch.to_pylist():
            if row is None or part["node"] != row["node"]:
                if row:
                    done.append(finished(row, digest))
                row, digest, some = {c: part[c] for c in ("node", "parent", "depth", "conv_id", *TOTALS)}, hashlib.sha256(), False
            else:
                row["conv_id"] = min(row["conv_id"], part["conv_id"])
                for c in TOTALS:
                    row[c] += part[c]
            if part["ends"]:
                digest.update(("," * some + part["ends"]).encode())
                some = True
        if done:
            yield pa.RecordBatch.from_pylist(done, schema=_MERGED)
    if row:
        yield pa.RecordBatch.from_pylist([finished(row, digest)], schema=_MERGED)


_MERGED = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()),
                     *((c, pa.int64()) for c in TOTALS), ("ends", pa.string())])


def _sorted_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Every conversation as its turns' digests and byte counts, in sorted parts that together are in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    step = F.struct("turn", F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
                    F.octet_length(text).cast("long").alias("size"))
    steps = turns.select(F.col("conv_id").cast("long").alias("conv_id"), step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"),
                                                       F.lit(None).cast(steps.schema["step"].dataType).alias("step")))
    whole = (steps.where("conv_id is not null").groupBy("conv_id")
             .agg(F.sort_array(F.collect_list("step")).alias("steps"))
             .select("conv_id", F.unhex(F.array_join("steps.digest", "")).alias("path"), F.col("steps.size").alias("sizes")))
    return stage(turns.sparkSession, whole.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")), "conversation-paths")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    A node is a sequence of first turns, equal in role and text; the root has
    none. Returns ``conv_id`` (the smallest conversation that begins so), ``depth``
    (turns), ``parent_conv_id`` (the parent's ``conv_id``; null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children, itself
    included), ``saved_bytes`` (over its subtree, the text bytes of each node's
    last turn times its conversations but one) and ``ends`` (SHA-256 of the ids,
    ascending and joined by commas, of the conversations that end there).

    Turns are taken in order of ``turn``, null first; those with equal ``turn``
    in a fixed order of their contents, and repeated rows are turns of their own.
    A null role or text is empty. Rows without ``conv_id`` belong to no
    conversation. ``conversations`` names ids that count even without a turn. No
    conversation gives no row. Other columns are not used.
    """
    spark = turns.sparkSession
    paths = _sorted_paths(turns, conversations)
    # One row per sorted part: the conversations on either side of it.
    edges = paths.groupBy("part").agg(F.min_by("path", "place").alias("first"), F.max_by("path", "place").alias("last"))
    by_part = Window.orderBy("part")
    around = edges.select("part", F.lag("last").over(by_part).alias("before"), F.lead("first").over(by_part).alias("after"))
    around = around.select("part", F.inline(F.array(
        F.struct(F.col("before").alias("path"), F.lit(-1).cast("long").alias("place")),
        F.struct(F.col("after").alias("path"), F.lit(2 ** 63 - 1).alias("place"))))).where("path is not null")
    rows = paths.unionByName(around, allowMissingColumns=True).select(
        "part", "place", "conv_id", "path", F.coalesce("sizes", F.array().cast("array<bigint>")).alias("sizes"))
    nodes = stage(spark, rows.repartitionByRange("part").sortWithinPartitions("part", "place").mapInArrow(_encode, PART_SCHEMA),
                  "conversation-nodes")
    merged = stage(spark, nodes.where("shared").repartition("node").sortWithinPartitions("node", "part", "shard")
                   .mapInArrow(_merge, MERGED_SCHEMA), "shared-nodes")
    columns = ["conv_id", "depth", "parent_conv_id", *TOTALS, "ends"]
    inside = nodes.where("not shared and parent_conv_id is not null")
    below = nodes.where("not shared and parent_conv_id is null").select(*merged.columns).unionByName(merged)
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return inside.select(*columns).unionByName(below.join(parents, "parent", "left").select(*columns))
