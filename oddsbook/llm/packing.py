"""Packing of tokenised documents into training sequences with little padding.

Every task packs the documents of its own partition, so nothing is shuffled.
A document's full windows become sequences of their own. What is left over is
placed online by the sum-of-squares rule: an array counts the open windows at
each fill level, and a piece goes where the sum of the squared counts grows
least, which keeps every level stocked with partners for later pieces. At the
end of a task the emptiest open windows are cut up to fill the others, so at
most one window of a task stays open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from oddsbook.llm.bpe import text_encoder

WINDOW = 2048
END_OF_DOCUMENT = 1
_ID_BYTES = 4
_ROWS_OUT = 2048

PIECES = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("ids", T.BinaryType()),
    T.StructField("doc_tokens", T.LongType()),
    T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType()),
])


class SumOfSquares:
    """Open windows by fill level; ``place`` puts one item where the squared level counts grow least."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)  # the last level, full windows, always counts as 0
        self.open: list[list[list]] = [[] for _ in range(capacity)]

    def place(self, item, size: int) -> list | None:
        """Put ``item`` of 1 to capacity-1 units into a window; the window's items once it is full."""
        room = self.capacity - size
        before = self.counts[1:room + 1]
        growth = 2 * (self.counts[size + 1:] - before) + 2
        growth[-1] -= 1
        growth[before == 0] = np.iinfo(np.int64).max
        best = room - 1 - int(growth[::-1].argmin())  # of equal levels the fullest
        if growth[best] <= 2 * self.counts[size] + 1:
            level = best + 1
            window = self.open[level].pop()
            self.counts[level] -= 1
        else:
            level, window = 0, []
        window.append(item)
        level += size
        if level == self.capacity:
            return window
        self.open[level].append(window)
        self.counts[level] += 1
        return None

    def rest(self) -> list[list]:
        """The open windows, fullest first."""
        return [window for level in reversed(self.open) for window in level]


def _cut_up(windows: list[list], capacity: int) -> Iterator[list]:
    """Fill the fullest windows with the items of the emptiest, cut where a window ends.

    An item is (doc_id, start, ids, doc_tokens).
    """
    windows = [(w, capacity - sum(len(i[2]) for i in w) // _ID_BYTES) for w in windows]
    first, last = 0, len(windows) - 1
    while first < last:
        window, room = windows[first]
        donor, donor_room = windows[last]
        doc_id, start, ids, total = donor.pop()
        n = min(room, len(ids) // _ID_BYTES)
        window.append((doc_id, start, ids[:n * _ID_BYTES], total))
        if n * _ID_BYTES < len(ids):
            donor.append((doc_id, start + n, ids[n * _ID_BYTES:], total))
        windows[first], windows[last] = (window, room - n), (donor, donor_room + n)
        if room == n:
            yield window
            first += 1
        if not donor:
            last -= 1
    if first == last and windows[first][0]:
        yield windows[first][0]


def pack_documents(documents, capacity: int) -> Iterator[list]:
    """Windows of (doc_id, start, ids, doc_tokens) items from (doc_id, ids) pairs."""
    levels, full = SumOfSquares(capacity), capacity * _ID_BYTES
    for doc_id, ids in documents:
        total = len(ids) // _ID_BYTES
        whole = len(ids) - len(ids) % full
        for at in range(0, whole, full):
            yield [(doc_id, at // _ID_BYTES, ids[at:at + full], total)]
        if whole < len(ids):
            item = (doc_id, whole // _ID_BYTES, ids[whole:], total)
            if window := levels.place(item, len(item[2]) // _ID_BYTES):
                yield window
    yield from _cut_up(levels.rest(), capacity)


def pack(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text) into sequences of at most ``window`` tokens.

    One row per piece of a document: its first token ``start`` within the
    document, its ``ids`` (little-endian unsigned 32-bit integers), the
    document's tokens, the sequence and the offset there. Each document ends
    with ``end_id``; null and empty texts are that id alone. Repeated rows are
    packed once each, a null doc_id stays null, other columns are not used, and
    no rows give no pieces.
    """
    def run(batches):
        from pyspark import TaskContext

        encoder, end = text_encoder(tokenizer_path), end_id.to_bytes(_ID_BYTES, "little")
        sequence = TaskContext.get().partitionId() << 40

        def documents():
            for batch in batches:
                texts = (text.as_py() for text in batch.column(1))
                for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(texts)):
                    yield doc_id, ids + end

        rows = []
        for pieces in pack_documents(documents(), window):
            offset = 0
            for doc_id, start, ids, total in pieces:
                n = len(ids) // _ID_BYTES
                rows.append((doc_id, start, n, ids, total, sequence, offset))
                offset += n
            sequence += 1
            if len(rows) >= _ROWS_OUT:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInArrow(run, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.binary() if f.name == "ids" else pa.int64() for f in PIECES]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=PIECES.names)
