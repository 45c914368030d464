"""Cutting text where a byte-level BPE vocabulary never merges across.

The split pattern of these vocabularies starts a new piece at every space that
stands before a visible character.  Cutting there first gives short chunks that
repeat a lot, so a worker can remember the tokens of a chunk instead of
encoding it again.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

#: How the vocabulary's text is split before merges apply.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Characters that are cut and looked up together.
TEXT_AT_ONCE = 1 << 22
#: Bytes of chunks and of pieces, each, whose ids a worker remembers.
REMEMBERED_BYTES = 96 << 20

_SPACE_BEFORE_SPACE = re.compile(r" (?:\s|\Z)")
_CUT = re.compile(r"(?= \S)")
_MARKS = frozenset(".,;:!?")


def pieces(chunk: str, findall: Callable[[str], list[str]]) -> list[str]:
    """The split pattern's pieces of a chunk; a plain word, or one with a mark behind it, needs no search."""
    if not chunk:
        return []
    if chunk[0] == " " or chunk[0].isalpha():
        if chunk[1:].isalpha():
            return [chunk]
        if chunk[-1] in _MARKS and chunk[1:-1].isalpha():
            return [chunk[:-1], chunk[-1]]
    return findall(chunk)


def without_mark(chunk: str) -> tuple[str, ...]:
    """A chunk as it is, or cut before a mark that stands right behind a letter at its end."""
    return (chunk[:-1], chunk[-1]) if chunk[-1:] in _MARKS and chunk[-2:-1].isalpha() else (chunk,)


class Remembered:
    """The ids of texts that were used lately, bound by bytes.

    At half of ``limit`` the recent entries become the old ones and those before go; what is asked for again comes
    back.  Only the keys of one call can go beyond the bound.
    """

    def __init__(self, limit: int):
        self.limit, self.recent, self.old, self.held = limit, {}, {}, 0

    def keep(self, keys: list[str], ids: list[bytes]) -> None:
        self.recent.update(zip(keys, ids, strict=True))
        # An entry is two objects and their place in the dictionary; a character takes up to four bytes.
        self.held += 200 * len(keys) + 4 * sum(map(len, keys)) + sum(map(len, ids))

    def missing(self, keys: list[str]) -> list[str]:
        """Bring the known ones of ``keys`` into ``recent``; return the others, each once."""
        if self.held >= self.limit // 2:
            self.recent, self.old, self.held = {}, self.recent, 0
        unknown = {*keys}.difference(self.recent)
        back = [k for k in unknown if k in self.old] if self.old else []
        if back:
            self.keep(back, [self.old[k] for k in back])
            unknown.difference_update(back)
        return list(unknown)


class TextEncoder:
    """Encodes whole texts, given ``encode_pieces``, which turns pieces into the bytes of their ids.

    Words repeat, so only pieces that a worker hasn't met lately are encoded.  Without a ``pattern``, only a mark
    behind a word is cut off, and ``encode_pieces`` gets the rest of a chunk as it is.
    """

    def __init__(self, encode_pieces: Callable[[list[str]], list[bytes]], pattern: str | None = SPLIT_PATTERN,
                 limit: int = REMEMBERED_BYTES):
        self._encode_pieces = encode_pieces
        findall = regex.compile(pattern).findall if pattern else None
        self._split = (lambda c: pieces(c, findall)) if pattern else without_mark
        self._chunks, self._pieces = Remembered(limit), Remembered(limit)

    def _ids_of(self, parts: list[str]) -> list[bytes]:
        """The ids of chunks."""
        new = self._chunks.missing(parts)
        if new:
            split = list(map(self._split, new))
            unknown = self._pieces.missing([p for ps in split for p in ps])
            self._pieces.keep(unknown, self._encode_pieces(unknown))
            known = self._pieces.recent
            self._chunks.keep(new, [known[ps[0]] if len(ps) == 1 else b"".join([known[p] for p in ps]) for ps in split])
        recent = self._chunks.recent
        return [recent[c] for c in parts]

    def __call__(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers; None counts as an empty text."""
        some, size = [], 0
        for text in texts:
            some.append(text or "")
            size += len(some[-1])
            if size >= TEXT_AT_ONCE:
                yield from self._encode(some)
                some, size = [], 0
        yield from self._encode(some)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        out: list = [None] * len(texts)
        plain = []
        for i, text in enumerate(texts):
            if _SPACE_BEFORE_SPACE.search(text):
                out[i] = np.frombuffer(b"".join(self._ids_of(_CUT.split(text))), "<u4")
            else:
                plain.append(i)
        if not plain:
            return out
        # Each text is cut at its spaces, and each distinct chunk of all of them looked up once.
        parts = pc.split_pattern(pa.array([texts[i] for i in plain], pa.large_string()), " ")
        bounds = parts.offsets.to_numpy()
        chunks = parts.flatten().dictionary_encode()
        code = chunks.indices.to_numpy().astype("i8")
        after_space = [" " + c for c in chunks.dictionary.to_pylist()]
        # A text's first chunk has no space before it.
        firsts = [chunks.dictionary[int(code[b])].as_py() for b in bounds[:-1]]
        code[bounds[:-1]] = len(after_space) + np.arange(len(firsts))
        ids = self._ids_of(after_space + firsts)
        table = np.frombuffer(b"".join(ids), "<u4")
        sizes = np.fromiter(map(len, ids), "i8", len(ids)) // 4
        starts, n = np.cumsum(sizes) - sizes, sizes[code]
        ends = np.cumsum(n)
        found = table[np.arange(ends[-1]) + np.repeat(starts[code] - (ends - n), n)]
        for i, part in zip(plain, np.split(found, ends[bounds[1:-1] - 1]), strict=True):
            out[i] = part
        return out
