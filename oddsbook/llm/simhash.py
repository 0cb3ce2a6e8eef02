"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are compared by multi-index hashing. Each is cut into two halves;
two fingerprints within ``max_bits`` of each other must agree in one half up to
half as many bits. So every distinct fingerprint looks up the small Hamming ball
around each of its halves in a table of halves, and matches are kept after their
full distance is checked. Exact copies are one fingerprint from the start.
"""

from __future__ import annotations

from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddsbook.llm.components import connected_components
from oddsbook.session import stage

SHINGLE_WORDS = 3
MAX_BITS = 2
_SEED = 42
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles: a bit is set if it is in over half of their 64-bit hashes.

    A-Z are lower-cased, words are split at ASCII white space and repeated
    shingles count again. Fewer words than a shingle are one shingle; no words give 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    k = min(shingle_words, len(words))
    starts = [0, *accumulate([len(w) + 1 for w in words])]
    hashed = [xxhash.xxh64_intdigest(joined[a:b - 1], _SEED) for a, b in zip(starts, starts[k:])]
    ones = np.array(hashed, np.uint64).view(np.uint8).reshape(-1, 8)
    result = 0
    for byte in range(8):
        counts = np.bincount(ones[:, byte], minlength=256) @ _BITS_OF_BYTE
        result |= int(np.packbits(2 * counts > len(hashed), bitorder="little")[0]) << 8 * byte
    return result


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every row of ``docs`` (doc_id, text); the 64 bits are held in a signed long."""
    def run(batches):
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "fingerprint"])

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInArrow(run, "doc_id long, fingerprint long")


def _ball(width: int, radius: int) -> list[int]:
    """Masks that flip up to ``radius`` of ``width`` bits."""
    return [sum(1 << bit for bit in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b), a > b, of distinct fingerprints that differ in at most ``max_bits`` bits."""
    half, radius = 1 << 32, max_bits // 2
    low, high = F.col("fingerprint").bitwiseAND(half - 1), F.shiftrightunsigned("fingerprint", 32)
    distinct = prints.select("fingerprint").distinct()
    # If one half differs in more than radius bits, the other differs in fewer than max_bits - radius.
    sides = [(0, low, radius), (1, high, max_bits - radius - 1)]
    table = distinct.select("fingerprint", F.explode(F.array(
        *[F.struct(F.lit(side).alias("side"), key.alias("key")) for side, key, _ in sides])).alias("entry"))
    table = table.select(F.col("fingerprint").alias("b"), "entry.side", "entry.key")
    probes = [distinct.select(F.col("fingerprint").alias("a"), F.lit(side).alias("side"), F.explode(F.transform(
        F.array(*[F.lit(m).cast("long") for m in _ball(32, r)]), lambda mask: key.bitwiseXOR(mask))).alias("key"))
        for side, key, r in sides if r >= 0]
    found = probes[0].union(probes[1]) if len(probes) > 1 else probes[0]
    return (found.join(table, ["side", "key"])
            .where((F.col("a") > F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
            .select("a", "b"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) per row of ``docs`` (doc_id, text).

    Rows link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest doc_id reachable by links. Null, empty and
    blank texts have fingerprint 0 and link like any other. Repeated rows each
    give a row; a null doc_id takes part and never is the smallest. Other
    columns are not used, and no rows give no rows.
    """
    spark = docs.sparkSession
    prints = stage(spark, fingerprints(docs, shingle_words), "fingerprints")
    groups = connected_components(close_fingerprints(prints, max_bits)).select(
        F.col("node").alias("fingerprint"), "component")
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    linked = smallest.join(groups, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    first = linked.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    of_print = linked.join(first, "component").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without the near-duplicates of another: of each group the document with the smallest doc_id stays."""
    kept = (near_duplicates(docs, shingle_words, max_bits).where("doc_id = component_id or component_id is null")
            .select(F.col("doc_id").alias("_kept_id")).distinct())
    return docs.join(kept, docs["doc_id"].eqNullSafe(F.col("_kept_id")), "left_semi")
