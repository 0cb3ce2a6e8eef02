"""Token ids of a corpus in compressed shard files that answer questions without being unpacked.

A shard holds the ids of consecutive documents as a wavelet matrix: one
bit-plane per bit of the vocabulary. Each plane splits the ids by that bit and
keeps their order, so counting bits answers three questions in as many steps
as there are planes: which id stands at a place, how often an id occurs before
a place, and where its k-th occurrence is.

A corpus is a folder of Parquet files with one shard each. Spark writes them,
so a lost executor leaves no half-written shard, and any store Spark reaches
will do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddsbook.llm.bpe import text_encoder

SHARD_TOKENS = 1 << 21
END_OF_DOCUMENT = 0
_BLOCK = 512  # bits between two stored counts

SHARDS = "first_doc long, without_id int, n_tokens long, doc_ids binary, doc_tokens binary, bits int, planes binary, counts binary"


class WaveletMatrix:
    """Bit-planes over unsigned ids with access, rank and select."""

    def __init__(self, n: int, planes: list[np.ndarray], counts: list[np.ndarray]):
        self.n, self.planes, self.counts = n, planes, counts
        self.zeros = [n - int(c[-1]) for c in counts]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes, counts = [], []
        for shift in range(bits - 1, -1, -1):
            bit = (ids >> shift) & 1 != 0
            packed = np.packbits(bit, bitorder="little")
            planes.append(packed)
            padded = np.zeros(-(-len(ids) // _BLOCK) * _BLOCK // 8, np.uint8)
            padded[:len(packed)] = packed
            per_block = np.bitwise_count(padded.view(np.uint64)).reshape(-1, _BLOCK // 64).sum(1, dtype=np.int64)
            counts.append(np.concatenate([[0], np.cumsum(per_block)]).astype(np.uint32))
            ids = np.concatenate([ids.take(np.flatnonzero(~bit)), ids.take(np.flatnonzero(bit))])
        return cls(len(ids), planes, counts)

    def to_bytes(self) -> tuple[bytes, bytes]:
        return b"".join(p.tobytes() for p in self.planes), b"".join(c.tobytes() for c in self.counts)

    @classmethod
    def from_bytes(cls, n: int, bits: int, planes: bytes, counts: bytes) -> WaveletMatrix:
        return cls(n, list(np.frombuffer(planes, np.uint8).reshape(bits, -(-n // 8))),
                   list(np.frombuffer(counts, np.uint32).reshape(bits, -(-n // _BLOCK) + 1)))

    def _ones(self, level: int, i: int) -> int:
        """Set bits of a plane before place ``i``."""
        block, plane = i // _BLOCK, self.planes[level]
        ones = int(self.counts[level][block]) + int(np.bitwise_count(plane[block * _BLOCK // 8:i // 8]).sum())
        return ones + (int(plane[i // 8]) & ((1 << i % 8) - 1)).bit_count() if i % 8 else ones

    def access(self, i: int) -> int:
        """The id at place ``i``."""
        value = 0
        for level, zeros in enumerate(self.zeros):
            bit, ones = int(self.planes[level][i // 8]) >> i % 8 & 1, self._ones(level, i)
            value, i = value << 1 | bit, zeros + ones if bit else i - ones
        return value

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the last plane's order has the ids equal to ``token`` that stand before ``end``."""
        if token >> len(self.planes):
            return 0, 0
        start = 0
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones(level, start), self._ones(level, end)
            bit = token >> (len(self.planes) - 1 - level) & 1
            start, end = (zeros + a, zeros + b) if bit else (start - a, end - b)
        return start, end

    def rank(self, token: int, end: int) -> int:
        """How often ``token`` occurs before place ``end``."""
        start, end = self._range(token, end)
        return end - start

    def select(self, token: int, k: int) -> int:
        """The place of the ``k``-th occurrence of ``token``, from 0."""
        start, end = self._range(token, self.n)
        if not 0 <= k < end - start:
            raise IndexError(k)
        i = start + k
        for level in range(len(self.planes) - 1, -1, -1):
            set_bits = token >> (len(self.planes) - 1 - level) & 1
            i = self._place(level, i - self.zeros[level] if set_bits else i, set_bits)
        return i

    def _place(self, level: int, k: int, bit: int) -> int:
        """The place of the ``k``-th bit of this value in a plane."""
        ones = self.counts[level].astype(np.int64)
        before = ones if bit else np.minimum(np.arange(len(ones)) * _BLOCK, self.n) - ones
        block = int(np.searchsorted(before, k, side="right")) - 1
        plane = self.planes[level][block * _BLOCK // 8:(block + 1) * _BLOCK // 8]
        return block * _BLOCK + int(np.flatnonzero(np.unpackbits(plane, bitorder="little") == bit)[k - before[block]])

    def decode(self) -> np.ndarray:
        """All ids in their order, from the last plane back to the first."""
        ids = np.zeros(self.n, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for level in range(len(self.planes) - 1, -1, -1):
            bit = np.unpackbits(self.planes[level], count=self.n, bitorder="little").view(bool)
            above, zeros = np.empty_like(ids), self.zeros[level]
            above[np.flatnonzero(~bit)] = ids[:zeros]
            above[np.flatnonzero(bit)] = ids[zeros:] | ids.dtype.type(1 << (len(self.planes) - 1 - level))
            ids = above
        return ids.astype(np.uint32)


def _shard(doc_ids: list[int | None], ids: list[bytes]) -> tuple:
    """A shard's row. Documents without an id come first, so their number tells which they are."""
    lengths = np.array([len(i) // 4 for i in ids], np.int64)
    tokens = np.frombuffer(b"".join(ids), np.uint32)
    bits = max(1, int(tokens.max()).bit_length())
    small = tokens.astype(np.uint16) if bits <= 16 else tokens
    planes, counts = WaveletMatrix.build(small, bits).to_bytes()
    without_id = doc_ids.count(None)
    return (doc_ids[0], without_id, len(tokens), np.array([0] * without_id + doc_ids[without_id:], np.int64).tobytes(), lengths.tobytes(), bits, planes, counts)


def write_shards(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_OF_DOCUMENT,
                 shard_tokens: int = SHARD_TOKENS) -> None:
    """Tokenise ``docs`` (doc_id, text) in ascending doc_id order into shard files under ``path``.

    Each document ends with ``end_id``; null and empty texts are that id alone.
    Repeated doc_ids stay, in the order of their texts; rows without a doc_id
    come first. A document is never cut, so a
    very long one makes a larger shard. Other columns are not used.
    """
    def run(batches):
        encoder, end = text_encoder(tokenizer_path), end_id.to_bytes(4, "little")
        doc_ids, ids, size = [], [], 0
        for batch in batches:
            texts = (text.as_py() for text in batch.column(1))
            for doc_id, text_ids in zip(batch.column(0).to_pylist(), encoder.encode_all(texts)):
                doc_ids.append(doc_id)
                ids.append(text_ids + end)
                size += len(ids[-1]) // 4
                if size >= shard_tokens:
                    yield _shard_batch(_shard(doc_ids, ids))
                    doc_ids, ids, size = [], [], 0
        if ids:
            yield _shard_batch(_shard(doc_ids, ids))

    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    (ordered.mapInArrow(run, SHARDS).write.option("maxRecordsPerFile", 1).option("compression", "zstd")
     .parquet(path))


def _shard_batch(row: tuple) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.int32(), pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)],
                                      names=[c.split()[0] for c in SHARDS.split(", ")])


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards under ``path`` with ``start``: the tokens of all shards before each."""
    shards = spark.read.schema(SHARDS).parquet(path)
    # One short row per shard of millions of tokens; a repeated doc_id never spans two tasks' shards out of order.
    sizes = shards.select("first_doc", "n_tokens", F.col("_metadata.file_name").alias("file"))
    before = Window.orderBy("first_doc", "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))
    return shards.withColumn("file", F.col("_metadata.file_name")).join(F.broadcast(starts), "file").drop("file")


def _one_by_one(batches) -> Iterator[dict]:
    """The shards of some record batches, unpacked one at a time."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """The documents under ``path``: doc_id, ``start`` in the corpus, n_tokens and ids (unsigned 32-bit, little-endian)."""
    def run(batches):
        for row in _one_by_one(batches):
            ids = WaveletMatrix.from_bytes(row["n_tokens"], row["bits"], row["planes"], row["counts"]).decode()
            lengths = np.frombuffer(row["doc_tokens"], np.int64)
            ends = np.cumsum(lengths)
            raw, doc_ids = memoryview(ids).cast("B"), np.frombuffer(row["doc_ids"], np.int64)
            for at in range(0, len(doc_ids), 1024):
                part = slice(at, at + 1024)
                texts = [raw[4 * (e - n):4 * e] for e, n in zip(ends[part].tolist(), lengths[part].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids[part], mask=np.arange(len(doc_ids))[part] < row["without_id"]), pa.array(ends[part] - lengths[part] + row["start"]),
                     pa.array(lengths[part]), pa.array(texts, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    return read_shards(spark, path).mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def occurrences(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Per shard with ``token``: how often it occurs and its first place in the corpus, without unpacking a shard."""
    def run(batches):
        for row in _one_by_one(batches):
            matrix = WaveletMatrix.from_bytes(row["n_tokens"], row["bits"], row["planes"], row["counts"])
            if n := matrix.rank(token, matrix.n):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([v], pa.int64()) for v in (row["start"], n, row["start"] + matrix.select(token, 0))],
                    names=["shard_start", "n", "first_place"])

    return read_shards(spark, path).mapInArrow(run, "shard_start long, n long, first_place long")
