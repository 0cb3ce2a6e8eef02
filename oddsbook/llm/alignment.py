"""How the tokens of a byte-level BPE and of a sentence-piece model lie over each other in every text.

Both models cover the same bytes. Places where a token of each ends cut a text
into groups, and tokens that share bytes are linked. A stretch of text is a
fragment: tokens before its first shared end, closed groups, and tokens after its
last one. Joining two neighbours closes the group between them and is
associative, so long texts are cut into ranges at any character, aligned in
separate tasks and joined again in a tree.

Neither model merges over a space that follows another character. Words between
such spaces are aligned once per worker and looked up from then on.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from oddsbook.session import stage

RANGE_CHARS = 65_536  # longer texts are aligned in ranges of this length
FRAGMENTS_PER_JOIN = 16
BLOCK_LINKS = 1_000_000  # documents that share one list of linked pairs
MAX_WORDS = 120_000  # aligned words that a worker keeps, up to twice as many

_WORDS = re.compile(r"(?<=[\w!-~])(?= )")  # after white space and unusual characters a space may belong to what precedes it
_CUTTABLE = re.compile(r"[\w!-~]")
_SIDE = 32  # a linked pair is the first model's id, shifted by so many bits, and the second one's

FRAGMENT_SCHEMA = ("row long, place long, exact boolean, n_a long, n_b long, head_a array<int>, head_b array<int>, "
                   "groups string, n_groups long, links binary, tail_a array<int>, tail_b array<int>")
ALIGNED_SCHEMA = ("block string, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pair_places binary, "
                  "pair_counts binary, pairs array<long>, counts array<long>")
RESULT_SCHEMA = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                 "groups_sha256 string")


def _written(a: list[int], b: list[int]) -> str:
    return ",".join(map(str, a)) + "|" + ",".join(map(str, b))


@dataclass
class Fragment:
    """Tokens of a stretch of text: an open start, closed groups and an open end.

    ``groups`` is None while the stretch holds no shared end; all its tokens are then in the head.
    """

    head: tuple[list[int], list[int]]
    groups: str | None = None
    n_groups: int = 0
    links: bytes = b""
    tail: tuple[list[int], list[int]] = ((), ())
    n_a: int = 0
    n_b: int = 0
    exact: bool = True


class Aligner:
    """Tokenizes words with both models and aligns them."""

    def __init__(self, bpe_path: str, piece_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        self._bpe = Tokenizer.from_file(bpe_path)
        self._bpe.encode_special_tokens = True
        self._pieces = SentencePieceProcessor(model_file=piece_path)
        printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        self._bytes_a = {i: bytes(map(byte_of.__getitem__, token)) if set(token) <= byte_of.keys() else token.encode()
                         for token, i in self._bpe.get_vocab().items()}
        pieces = [self._pieces.id_to_piece(i) for i in range(self._pieces.get_piece_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError(f"{piece_path} has pieces that run over a space, so texts can't be cut there")
        self._bytes_b = [self._piece_bytes(i) for i in range(len(pieces))]
        self._size_a = np.array([len(self._bytes_a.get(i, b"")) for i in range(max(self._bytes_a) + 1)])
        self._size_b = np.array(list(map(len, self._bytes_b)))
        self._words: dict[str, tuple] = {}
        self._earlier: dict[str, tuple] = {}

    def _piece_bytes(self, i: int) -> bytes:
        piece = self._pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self._pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def _tokens(self, text: str) -> tuple[list[int], list[int], bool]:
        """Both models' ids of a text, which starts with a space, and whether they spell it."""
        a = self._bpe.encode(text, add_special_tokens=False).ids
        # The second model adds the space itself, but not to an empty text.
        b = self._pieces.encode(text[1:]) if len(text) > 1 else [self._pieces.piece_to_id("▁")]
        return a, b, (b"".join(map(self._bytes_a.__getitem__, a)) == text.encode()
                      == b"".join(map(self._bytes_b.__getitem__, b)))

    def _align(self, words: list[str]) -> list[tuple]:
        """Per word its numbers of tokens and groups, the groups as text, its links, and whether both models spell it.

        Words that end where a text can be cut may be taken together: they are tokenized as one text.
        """
        a, b, exact = self._tokens("".join(words))
        if not exact:
            return [_NOT_SPELLED] if len(words) == 1 else [found for word in words for found in self._align([word])]
        a, b = np.array(a), np.array(b)
        ends_a, ends_b = np.cumsum(self._size_a[a]), np.cumsum(self._size_b[b])
        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
        # Between two neighbouring ends of any kind lies one pair of tokens that share bytes.
        ends = np.union1d(ends_a, ends_b)
        links = (a[np.searchsorted(ends_a, ends)] << _SIDE | b[np.searchsorted(ends_b, ends)]).tobytes()
        side = np.concatenate([2 * np.searchsorted(shared, ends_a), 2 * np.searchsorted(shared, ends_b) + 1])
        order = np.argsort(side, kind="stable")
        side = side[order]
        after = np.where(side[:-1] == side[1:], 0, 1 + (side[:-1] & 1)).tolist()
        ids = np.concatenate([a, b])[order].tolist()
        groups = "".join([f"{i}{',|;'[mark]}" for i, mark in zip(ids, [*after, 2])]).split(";")
        stops = np.cumsum([len(word.encode()) for word in words])
        places = [np.append(0, np.searchsorted(x, stops, side="right")).tolist() for x in (ends_a, ends_b, shared, ends)]
        return [(a1 - a0, b1 - b0, g1 - g0, ";".join(groups[g0:g1]), links[8 * e0:8 * e1], True)
                for a0, a1, b0, b1, g0, g1, e0, e1 in zip(*(x for p in places for x in (p, p[1:])))]

    def _links(self, a: list[int], b: list[int]) -> bytes:
        """The pairs of tokens of one group that share bytes."""
        pairs, i, j = [], 0, 0
        end_a, end_b = len(self._bytes_a[a[0]]), len(self._bytes_b[b[0]])
        while True:
            pairs.append(a[i] << _SIDE | b[j])
            step_a, step_b = end_a <= end_b, end_b <= end_a
            if step_a:
                i += 1
            if step_b:
                j += 1
            if i == len(a) or j == len(b):
                return np.array(pairs, dtype=np.int64).tobytes()
            if step_a:
                end_a += len(self._bytes_a[a[i]])
            if step_b:
                end_b += len(self._bytes_b[b[j]])

    def _cut(self, a: list[int], b: list[int], start: int = 0, end: int | None = None) -> Fragment:
        """The fragment of a word's tokens that end after byte ``start`` and not after ``end``."""
        ends_a, ends_b = (np.cumsum([len(of[i]) for i in ids]).tolist() for of, ids in ((self._bytes_a, a), (self._bytes_b, b)))
        a, ends_a = self._within(a, ends_a, start, end)
        b, ends_b = self._within(b, ends_b, start, end)
        after_a, after_b = ({end: i for i, end in enumerate(ends, 1)} for ends in (ends_a, ends_b))
        cuts = [(i, after_b[end]) for end, i in after_a.items() if end in after_b]
        if not cuts:
            return Fragment((a, b), n_a=len(a), n_b=len(b))
        groups = [(a[i:k], b[j:m]) for (i, j), (k, m) in zip(cuts, cuts[1:])]
        (i, j), (k, m) = cuts[0], cuts[-1]
        return Fragment((a[:i], b[:j]), ";".join([_written(*g) for g in groups]), len(groups),
                        b"".join([self._links(*g) for g in groups]), (a[k:], b[m:]), len(a), len(b))

    @staticmethod
    def _within(ids: list[int], ends: list[int], start: int, end: int | None) -> tuple[list[int], list[int]]:
        kept = [(i, e) for i, e in zip(ids, ends) if e > start and (end is None or e <= end)]
        return [i for i, _ in kept], [e for _, e in kept]

    def join(self, x: Fragment, y: Fragment) -> Fragment:
        """The fragment of two neighbouring stretches."""
        total = {"n_a": x.n_a + y.n_a, "n_b": x.n_b + y.n_b, "exact": x.exact and y.exact}
        if not total["exact"]:
            return Fragment(([], []), "", **total)
        if y.groups is None:
            if x.groups is None:
                return Fragment((x.head[0] + y.head[0], x.head[1] + y.head[1]), **total)
            tail = (list(x.tail[0]) + y.head[0], list(x.tail[1]) + y.head[1])
            return Fragment(x.head, x.groups, x.n_groups, x.links, tail, **total)
        if x.groups is None:
            return Fragment((x.head[0] + y.head[0], x.head[1] + y.head[1]), y.groups, y.n_groups, y.links, y.tail, **total)
        a, b = list(x.tail[0]) + y.head[0], list(x.tail[1]) + y.head[1]
        between = _written(a, b) if a else ""
        return Fragment(x.head, ";".join(filter(None, (x.groups, between, y.groups))), x.n_groups + y.n_groups + bool(a),
                        b"".join((x.links, self._links(a, b) if a else b"", y.links)), y.tail, **total)

    def _remember(self, words: set[str]) -> None:
        """Align the words that are not known yet."""
        if len(self._words) > MAX_WORDS:
            self._earlier, self._words = self._words, {}
        new = []
        for word in words - self._words.keys():
            if word in self._earlier:
                self._words[word] = self._earlier[word]
            elif _CUTTABLE.match(word[-1]):
                new.append(word)
            else:
                self._words[word], = self._align([word])
        for at in range(0, len(new), 2000):
            some = new[at:at + 2000]
            self._words.update(zip(some, self._align(some)))

    def whole(self, texts: list[str]) -> list[Fragment]:
        """The fragments of texts that start and end between words; each text starts with a space."""
        split = [_WORDS.split(text) for text in texts]
        self._remember({word for words in split for word in words})
        found = []
        for words in split:
            n_a, n_b, n_groups, groups, links, exact = zip(*map(self._words.__getitem__, words))
            ok = all(exact)
            found.append(Fragment(([], []), ";".join(groups) if ok else "", sum(n_groups), b"".join(links),
                                  ([], []), sum(n_a), sum(n_b), ok))
        return found

    def range(self, text: str, start: int, end: int) -> Fragment:
        """The fragment of the tokens that end in ``start < byte <= end`` of a text that starts and ends between words."""
        fragment, at, inside = START, 0, []
        for word in _WORDS.split(text):
            begins, at = at, at + len(word.encode())
            if begins >= start and at <= end:
                inside.append(word)
                continue
            if inside:
                fragment = self.join(fragment, self.whole(["".join(inside)])[0])
                inside = []
            a, b, exact = self._tokens(word)
            part = self._cut(a, b, start - begins, end - begins) if exact else Fragment(([], []), "", exact=False)
            fragment = part if begins < start else self.join(fragment, part)
        return self.join(fragment, self.whole(["".join(inside)])[0]) if inside else fragment


START = Fragment(([], []), "", tail=([], []))
_NOT_SPELLED = (0, 0, 0, "", b"", False)


@lru_cache(maxsize=1)
def _aligner(bpe_path: str, piece_path: str) -> Aligner:
    """One aligner per worker process, so its known words outlive a task."""
    return Aligner(bpe_path, piece_path)


def _word_start(text: str, near: int, step: int) -> int:
    """The closest place to ``near`` before (``step`` -1) or after it (1) at which a word starts, or an end of the text."""
    at = near
    while 0 < at < len(text):
        at = text.rfind(" ", 0, at + 1) if step < 0 else text.find(" ", at)
        if at <= 0:
            return 0 if step < 0 else len(text)
        if text[at - 1].isalnum() or "!" <= text[at - 1] <= "~":
            return at
        at += step
    return max(0, min(at, len(text)))


def ranges(text: str, chars: int) -> Iterator[tuple[str, int, int]]:
    """Cut a text every ``chars`` characters: the words around each range, and the range in their bytes.

    A cut inside a word longer than that moves to the word's end.
    """
    start, reached = 0, 0
    while start < len(text):
        end = min(start + chars, len(text))
        first, last = _word_start(text, start, -1), _word_start(text, end, 1)
        if last - _word_start(text, end, -1) > chars:
            end = last
        window = text[first:last]
        lead = len(text[first:start].encode())
        yield window, lead, lead + len(text[start:end].encode())
        start = end


def _fragment_rows(rows: list[tuple[int, int, Fragment]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{
        "row": row, "place": place, "exact": f.exact, "n_a": f.n_a, "n_b": f.n_b, "head_a": f.head[0], "head_b": f.head[1],
        "groups": f.groups, "n_groups": f.n_groups, "links": f.links, "tail_a": list(f.tail[0]), "tail_b": list(f.tail[1])}
        for row, place, f in rows], schema=_FRAGMENTS)


_FRAGMENTS = pa.schema([
    ("row", pa.int64()), ("place", pa.int64()), ("exact", pa.bool_()), ("n_a", pa.int64()), ("n_b", pa.int64()),
    ("head_a", pa.list_(pa.int32())), ("head_b", pa.list_(pa.int32())), ("groups", pa.string()), ("n_groups", pa.int64()),
    ("links", pa.binary()), ("tail_a", pa.list_(pa.int32())), ("tail_b", pa.list_(pa.int32()))])


def _fragment(r: dict) -> Fragment:
    return Fragment((r["head_a"], r["head_b"]), r["groups"], r["n_groups"], r["links"], (r["tail_a"], r["tail_b"]),
                    r["n_a"], r["n_b"], r["exact"])


class _Blocks:
    """Collects aligned documents and writes them in blocks with one list of the pairs that they link."""

    def __init__(self, name: str):
        self._name, self._number = f"{name}-{TaskContext.get().partitionId()}", 0
        self._docs: list[dict] = []
        self._links: list[np.ndarray] = []
        self._size = 0

    def add(self, doc_id: int | None, f: Fragment) -> Iterator[pa.RecordBatch]:
        if not f.exact:
            f = START
        self._docs.append({"doc_id": doc_id, "n_a": f.n_a, "n_b": f.n_b, "n_groups": f.n_groups,
                           "groups_sha256": hashlib.sha256(f.groups.encode()).hexdigest() if f.n_a else ""})
        self._links.append(np.frombuffer(f.links, dtype=np.int64))
        self._size += len(self._links[-1])
        if self._size >= BLOCK_LINKS:
            yield from self.close()

    def close(self) -> Iterator[pa.RecordBatch]:
        if not self._docs:
            return
        pairs, places, counts = np.unique(np.concatenate(self._links), return_inverse=True, return_counts=True)
        block, at = f"{self._name}-{self._number}", 0
        for doc, links in zip(self._docs, self._links):
            own, times = np.unique(places[at:at + len(links)], return_counts=True)
            at += len(links)
            doc |= {"block": block, "pair_places": own.astype(np.int32).tobytes(), "pair_counts": times.astype(np.int32).tobytes()}
        yield pa.RecordBatch.from_pylist(self._docs, schema=_ALIGNED)
        yield pa.RecordBatch.from_pylist([{"block": block, "pairs": pairs, "counts": counts}], schema=_ALIGNED)
        self._docs, self._links, self._size, self._number = [], [], 0, self._number + 1


_ALIGNED = pa.schema([
    ("block", pa.string()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
    ("groups_sha256", pa.string()), ("pair_places", pa.binary()), ("pair_counts", pa.binary()),
    ("pairs", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64()))])


def _aligned_long(long: DataFrame, paths: tuple[str, str], chars: int) -> DataFrame:
    """The documents of ``long`` (row, doc_id, text), aligned in ranges that separate tasks take and join in a tree."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch.column("row").to_pylist(), batch.column("text")):
                for place, (window, start, end) in enumerate(ranges(" " + text.as_py(), chars)):
                    yield pa.RecordBatch.from_pydict({"row": [row], "place": [place], "window": [window],
                                                      "start": [start], "end": [end]})

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*paths)
        for batch in batches:
            for r in batch.to_pylist():
                yield _fragment_rows([(r["row"], r["place"], aligner.range(r["window"], r["start"], r["end"]))])

    def join(fragments: pa.Table) -> pa.Table:
        aligner, parts = _aligner(*paths), sorted(fragments.to_pylist(), key=lambda r: r["place"])
        joined = _fragment(parts[0])
        for part in parts[1:]:
            joined = aligner.join(joined, _fragment(part))
        return pa.Table.from_batches([_fragment_rows([(parts[0]["row"], parts[0]["place"] // FRAGMENTS_PER_JOIN, joined)])])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, blocks = _aligner(*paths), _Blocks("long")
        for batch in batches:
            for r in batch.to_pylist():
                yield from blocks.add(r["doc_id"], aligner.join(START, _fragment(r)))
        yield from blocks.close()

    spark = long.sparkSession
    windows = long.select("row", "text").mapInArrow(cut, "row long, place long, window string, start long, end long")
    # A few MB of text keep a task busy: a fixed number of tasks is not merged into fewer by size.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fragments = stage(spark, windows.repartition(tasks, "row", "place").mapInArrow(align, FRAGMENT_SCHEMA), "fragments")
    most = fragments.agg(F.max("place")).first()[0] or 0
    while most > 0:
        group = F.floor(F.col("place") / FRAGMENTS_PER_JOIN).alias("group")
        fragments = fragments.groupBy("row", group).applyInArrow(join, FRAGMENT_SCHEMA)
        most //= FRAGMENTS_PER_JOIN
    return fragments.join(long.select("row", "doc_id"), "row").mapInArrow(finish, ALIGNED_SCHEMA)


def align(docs: DataFrame, bpe_path: str, piece_path: str, range_chars: int = RANGE_CHARS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): how its tokens under both models lie over each other.

    Returns ``n_a`` and ``n_b`` (tokens of either model), ``n_groups``, ``n_links``
    (pairs of tokens that share bytes), ``count_sum`` (for each link, how often
    its two ids are linked in all documents), ``n_best`` (links whose ids are
    linked at least as often as any others with the same second id) and
    ``groups_sha256``, over the groups' ids. Null and empty texts, and texts that
    a model does not spell byte for byte, have no tokens: zeros and an empty
    hash. Repeated rows and ids each give a row; other columns are not used.
    Every machine must have both tokenizer files.
    """
    spark, paths = docs.sparkSession, (bpe_path, piece_path)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, blocks = _aligner(*paths), _Blocks("short")
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                some = batch.slice(at, 200)
                written = [" " + text if text else "" for text in some.column("text").to_pylist()]
                fragments = iter(aligner.whole([text for text in written if text]))
                for doc_id, text in zip(some.column("doc_id").to_pylist(), written):
                    yield from blocks.add(doc_id, next(fragments) if text else START)
        yield from blocks.close()

    is_long = F.length("text") > range_chars
    long = stage(spark, texts.where(is_long).select(F.monotonically_increasing_id().alias("row"), "*"), "long-texts")
    aligned = stage(spark, texts.where(~is_long).mapInArrow(whole, ALIGNED_SCHEMA)
                    .unionByName(_aligned_long(long, paths, range_chars)), "aligned")
    return _with_counts(aligned)


def _with_counts(aligned: DataFrame) -> DataFrame:
    """Look up how often each block's pairs are linked in all documents, and add that up per document."""
    pairs = aligned.where("pairs is not null").select("block", F.inline(F.arrays_zip("pairs", "counts")))
    second = F.col("pairs").bitwiseAND(2 ** _SIDE - 1).alias("second")
    linked = pairs.groupBy("pairs").agg(F.sum("counts").alias("linked")).select("pairs", second, "linked")
    most = linked.groupBy("second").agg(F.max("linked").alias("most"))
    ranked = linked.join(most, "second").select("pairs", "linked", (F.col("linked") == F.col("most")).alias("best"))
    known = (pairs.select("block", "pairs").join(ranked, "pairs").groupBy("block")
             .agg(F.sort_array(F.collect_list(F.struct("pairs", "linked", "best"))).alias("known"))
             .select(F.col("block").alias("of_block"), "known.linked", "known.best"))

    def add_up(docs: pa.Table, lists: pa.Table) -> pa.Table:
        linked, best = (lists.column(c).combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in ("linked", "best"))
        found = []
        for r in docs.to_pylist():
            places, times = (np.frombuffer(r.pop(c), dtype=np.int32) for c in ("pair_places", "pair_counts"))
            found.append(r | {"n_links": int(times.sum()), "n_best": int(times[best[places]].sum()) if len(places) else 0,
                              "count_sum": int((times * linked[places]).sum()) if len(places) else 0})
        return pa.Table.from_pylist(found, schema=_RESULT)

    docs = aligned.where("pairs is null").drop("pairs", "counts")
    return docs.groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(add_up, RESULT_SCHEMA)


_RESULT = pa.schema([(c, pa.int64()) for c in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
                    + [("groups_sha256", pa.string())])
