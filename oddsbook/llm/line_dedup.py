"""Removal of lines that repeat across documents, also with a few characters changed.

Near-equal lines are found by a segment-partition join. A line cut into one
segment more than the allowed edits keeps at least one segment whole, shifted by
no more than the edits. So every line is indexed by its segments, and probed
with the substrings that a segment of a line of its own or a shorter length
could have become. Lines that meet under a key are compared by the parity of
their character counts, which two edits can change in few places, and the rest
by a banded bit-parallel edit distance.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsbook.llm.components import connected_components
from oddsbook.session import stage

MAX_EDITS = 2
MIN_CHARS = 40  # for near-equal lines; shorter ones only repeat exactly
# Three words, or six characters of a script that writes no spaces: less is a coincidence.
_FEW_WORDS = r"\S\s+\S+\s+\S|[\x{3040}-\x{30ff}\x{3400}-\x{9fff}]{6}"
MAX_BROADCAST_LINES = 1_000_000  # hashes of 8 bytes; more lines are looked up by a shuffle
_PAIR_BLOCK = 1 << 20


def _segments(length: int, parts: int) -> list[tuple[int, int]]:
    """Start and size of each segment of a line of this length."""
    cuts = [i * length // parts for i in range(parts + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _probes(length: int, edits: int) -> list[tuple[int, int, int]]:
    """(start, size, seed) of the substrings to look up for a line of ``length``; its own segments come first.

    The i-th segment of a line that is ``shorter`` characters shorter can have
    moved by i edits made before it and by the rest of the edits after it.
    """
    own, others = [], []
    for shorter in range(min(edits, length - edits - 1) + 1):
        for i, (start, size) in enumerate(_segments(length - shorter, edits + 1)):
            lowest = max(start - i, start + shorter - (edits - i), 0)
            highest = min(start + i, start + shorter + edits - i, length - size)
            for at in range(lowest, highest + 1):
                place = (at, size, (length - shorter) * (edits + 1) + i)
                (own if not shorter and at == start else others).append(place)
    return own + others


def within_edits(a: str, b: str, edits: int) -> bool:
    """Whether ``edits`` insertions, deletions and substitutions turn ``a`` into ``b``.

    One machine word per number of errors holds the prefixes of ``a`` that match
    what was read of ``b``, only in the band of lengths that can still succeed.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i + edits
    band = (1 << 2 * edits + 1) - 1  # bit k stands for the prefix of len(read) - edits + k characters
    states = [band & ((1 << edits + e + 1) - (1 << edits)) for e in range(edits + 1)]
    for j, c in enumerate(b):
        match = places.get(c, 0) >> j & band
        before = 0
        for e, state in enumerate(states):
            # Reading a character moves the band by one, so an advance in ``a`` stays at its bit.
            new = state & match
            if e:
                new |= before >> 1 | before | states[e - 1] << 1
            before, states[e] = state, new & band
        if not states[-1]:
            return False
    return bool(states[-1] >> (len(a) - len(b) + edits) & 1)


def _parity(line: str) -> int:
    """64 bits: whether each class of characters occurs an odd number of times. An edit changes two at most."""
    codes = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32) & 63
    return int(np.packbits(np.bincount(codes, minlength=64) & 1).view(np.uint64)[0])


def _keys(docs: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """A row per key of a line: (key, line_id, parity, indexed)."""
    places: dict[int, list] = {}

    def run(batches):
        seen: set[int] = set()
        for batch in batches:
            keys, lines, parities, counts = [], [], [], []
            for text in batch.column(0):
                for line in (text.as_py() or "").split("\n"):
                    if len(line) < min_chars or (line_id := xxhash.xxh64_intdigest(line, 42)) in seen:
                        continue
                    seen.add(line_id)
                    where = places.get(len(line)) or places.setdefault(len(line), _probes(len(line), edits))
                    keys += [xxhash.xxh64_intdigest(line[at:at + size], seed) for at, size, seed in where]
                    lines.append(line_id)
                    parities.append(_parity(line))
                    counts.append(len(where))
            if len(seen) > 1_000_000:
                seen.clear()
            each = np.array(counts, np.int64)
            nth = np.arange(len(keys)) - np.repeat(np.cumsum(each) - each, each)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(keys, np.uint64).view(np.int64)),
                 pa.array(np.repeat(np.array(lines, np.uint64), each).view(np.int64)),
                 pa.array(np.repeat(np.array(parities, np.uint64), each).view(np.int64)),
                 pa.array(nth <= edits)], names=["key", "line_id", "parity", "indexed"])

    return docs.select("text").mapInArrow(run, "key long, line_id long, parity long, indexed boolean")


def _meet(lines: np.ndarray, parity: np.ndarray, indexed: np.ndarray, edits: int):
    """Pairs of one key, an indexed line and any other, whose parities are close; in blocks of bounded size."""
    at = np.unique(lines, return_index=True)[1]
    own = np.unique(lines[indexed], return_index=True)[1]
    own = np.flatnonzero(indexed)[own]
    for i in range(0, len(own), step := max(1, _PAIR_BLOCK // max(1, len(at)))):
        rows = own[i:i + step]
        near = np.bitwise_count(parity[rows][:, None] ^ parity[at][None, :]) <= 2 * edits
        a, b = np.nonzero(near & (lines[rows][:, None] != lines[at][None, :]))
        if len(a):
            yield lines[rows][a], lines[at][b]


def _candidates(keys: DataFrame, edits: int) -> DataFrame:
    """Distinct pairs (a, b) of lines that meet under a key, read from partitions sorted by key."""
    def run(batches):
        rest = None
        for batch in chain(batches, [None]):
            columns = [] if batch is None else [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            if rest is not None:
                columns = [np.concatenate([r, c]) for r, c in zip(rest, columns)] if columns else rest
            if not columns:
                return
            key = columns[0]
            starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            ends = np.append(starts[1:], len(key))
            if batch is not None:  # the last key may go on in the next batch
                rest = [c[starts[-1]:] for c in columns]
                starts, ends = starts[:-1], ends[:-1]
            found = []
            for s, e in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
                _, lines, parity, indexed = (c[s:e] for c in columns)
                if e - s == 2 and lines[0] == lines[1] or not indexed.any():
                    continue
                for a, b in _meet(lines, parity.view(np.uint64), indexed, edits):
                    found.append((np.maximum(a, b), np.minimum(a, b)))
                    if sum(len(f[0]) for f in found[-64:]) > _PAIR_BLOCK:
                        yield _pairs(found)
                        found = []
            if found:
                yield _pairs(found)

    return (keys.repartition("key").sortWithinPartitions("key").mapInArrow(run, "a long, b long").distinct())


def _pairs(found: list[tuple]) -> pa.RecordBatch:
    both = np.unique(np.stack([np.concatenate(side) for side in zip(*found)]), axis=1)
    return pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], names=["a", "b"])


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, doc_hash, place, line) of every line."""
    return (docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("doc_hash"),
                        F.posexplode(F.split("text", "\n")).alias("place", "line")))


def near_equal_lines(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Pairs (a, b) of different lines, as 64-bit hashes, that at most ``edits`` character edits turn into each other."""
    spark = docs.sparkSession
    pairs = stage(spark, _candidates(_keys(docs, edits, min_chars), edits), "line-pairs")
    wanted = stage(spark, pairs.select("a").union(pairs.select("b")).distinct(), "paired-lines")
    if wanted.count() <= MAX_BROADCAST_LINES:
        wanted = F.broadcast(wanted)
    texts = (_lines(docs).where(F.length("line") >= min_chars).select(F.xxhash64("line").alias("a"), "line")
             .join(wanted, "a", "left_semi").dropDuplicates(["a"]))
    texts = stage(spark, texts, "line-texts")
    both = (pairs.join(texts.withColumnRenamed("line", "line_a"), "a")
            .join(texts.select(F.col("a").alias("b"), F.col("line").alias("line_b")), "b"))

    def verify(batches):
        for batch in batches:
            ends = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
            near = pa.array([within_edits(a, b, edits) for a, b in ends], pa.bool_())
            yield batch.select([0, 1]).filter(near)

    return both.select("a", "b", "line_a", "line_b").mapInArrow(verify, "a long, b long")


def repeated_lines(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, doc_hash, places): the lines of each document that repeat an earlier one, exactly or nearly.

    Of lines that equal each other, or hang together by near-equal pairs, the one
    first in order of doc_id and place is the original.
    """
    spark = docs.sparkSession
    can_repeat = (F.length("line") >= min_chars) | F.col("line").rlike(_FEW_WORDS)
    found = stage(spark, _lines(docs).where(can_repeat).withColumn("line_id", F.xxhash64("line")).drop("line"), "lines")
    groups = connected_components(near_equal_lines(docs, edits, min_chars)).select(
        F.col("node").alias("line_id"), "component")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "place", "doc_hash"))
    lines = (found.groupBy("line_id").agg(first.alias("first"), F.count("*").alias("n"))
             .join(groups, "line_id", "left"))
    shared = lines.where("n > 1 or component is not null").withColumn(
        "component", F.coalesce("component", "line_id"))
    original = shared.groupBy("component").agg(F.min("first").alias("original"))
    shared = shared.join(original, "component").select("line_id", "original")
    here = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "place", "doc_hash")
    return (found.join(shared, "line_id").where(here != F.col("original"))
            .groupBy("doc_id", "doc_hash").agg(F.collect_set("place").alias("places")))


def drop_repeated_lines(docs: DataFrame, edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) without the lines that repeat an earlier one.

    Lines of under ``min_chars`` characters go only when they repeat one exactly,
    and stay when they have fewer than three words. A document with nothing but repeats left has an empty
    text. Null and empty texts stay as they are, and equal rows keep equal texts.
    """
    repeats = repeated_lines(docs, edits, min_chars).select(
        F.col("doc_id").alias("_repeat_doc"), F.col("doc_hash").alias("_repeat_hash"), F.col("places").alias("_places"))
    joined = docs.join(repeats, docs["doc_id"].cast("long").eqNullSafe(F.col("_repeat_doc"))
                       & (F.xxhash64(docs["text"]) == F.col("_repeat_hash")), "left")
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_places", i)), "\n")
    return joined.select(*[F.when(F.col("_places").isNull(), docs[c]).otherwise(kept).alias(c) if c == "text" else docs[c]
                           for c in docs.columns])
