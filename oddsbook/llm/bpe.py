"""Token ids of whole texts with a byte-level BPE tokenizer file.

Byte-level BPE never merges across a single white-space character, or between a
letter and the full stop or comma after it. Texts are cut there, about a million
characters at a time, and Arrow finds the distinct pieces among them. Only these
are looked up, and encoded if the worker has not seen them lately.
"""

from __future__ import annotations

from codecs import charmap_decode
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MAX_RECENT_PIECES = 200_000  # the cache holds up to twice as many
CUT_TOGETHER = 1 << 20  # characters

# Classes of bytes: a letter or digit, w white space, p stop or comma, o other ASCII, u part of another character.
_CLASSES = bytes(ord("u" if b >= 128 else "a" if chr(b).isalnum() else "w" if chr(b).isspace()
                     else "p" if chr(b) in ".," else "o") for b in range(256))
_UNSAFE_PAIRS = (b"ww", b"wp", b"pp", b"op")


def _byte_characters() -> str:
    """The printable character that byte-level BPE writes for each byte."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return "".join(chr(b if b in printable else next(others)) for b in range(256))


class _Pieces(dict):
    """Piece of text -> its ids as little-endian unsigned 32-bit integers, filled on first use."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer
        self._model = tokenizer.model
        self._characters = _byte_characters()
        self._id_bytes = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]
        self._earlier: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self._earlier.get(piece) or self._encode(piece)
        return ids

    def forget(self) -> None:
        """Drop the pieces not used since the last call once there are many."""
        if len(self) > MAX_RECENT_PIECES:
            self._earlier = dict(self)
            self.clear()

    def _encode(self, piece: str) -> bytes:
        word = piece[1:] if piece[:1] == " " else piece
        if not word.isalpha():
            return self.whole(piece)
        # One word: the model alone, without the splitting rules before it.
        written, _ = charmap_decode(piece.encode(), "strict", self._characters)
        return b"".join([self._id_bytes[t.id] for t in self._model.tokenize(written)])

    def whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def _can_cut(text: str) -> bool:
    """Whether no white space follows white space and every stop or comma follows a letter or digit."""
    kinds = text.encode().translate(_CLASSES)
    if "\0" in text or kinds[:1] == b"p" or any(pair in kinds for pair in _UNSAFE_PAIRS):
        return False
    return text.isascii() or all(c.isascii() or c.isalnum() for c in set(text))


class TextEncoder:
    """Encodes whole texts; equal to encoding each text in one call."""

    def __init__(self, path: str):
        self._pieces = _Pieces(Tokenizer.from_file(path))

    def encode(self, text: str | None) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers; null and empty texts have none."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The same for each of many texts, in their order."""
        some, size = [], 0
        for text in texts:
            some.append(text or "")
            size += len(some[-1])
            if size >= CUT_TOGETHER:
                yield from self._encode_together(some)
                some, size = [], 0
        yield from self._encode_together(some)

    def _encode_together(self, texts: list[str]) -> Iterator[bytes]:
        can_cut = [bool(text) and _can_cut(text) for text in texts]
        in_pieces = self._encode_pieces([text for text, cut in zip(texts, can_cut) if cut])
        for text, cut in zip(texts, can_cut):
            yield next(in_pieces) if cut else self._pieces.whole(text) if text else b""

    def _encode_pieces(self, texts: list[str]) -> Iterator[bytes]:
        if not texts:
            return
        self._pieces.forget()
        marked = [t.replace(" ", "\0 ").replace(".", "\0.").replace(",", "\0,").replace("\n", "\0\n\0") for t in texts]
        cut = pc.split_pattern(pa.array(marked, pa.large_string()), "\0")
        found = cut.values.dictionary_encode()
        distinct = pa.ListArray.from_arrays([0, len(found.dictionary)], found.dictionary.cast(pa.string()))
        pieces = pc.binary_join(distinct, "\0")[0].as_py().split("\0")
        ids = pa.array([self._pieces[p] for p in pieces], pa.large_binary()).take(found.indices)
        _, ends, written = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[cut.offsets.to_numpy()].tolist()
        for start, end in zip(ends, ends[1:]):
            yield written[start:end].to_pybytes()


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """One encoder per worker process and tokenizer file, so its cache outlives a task."""
    return TextEncoder(path)
