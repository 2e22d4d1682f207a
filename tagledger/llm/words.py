"""Vectorised word hashing over Arrow string columns, shared by the text operators.

A word is a maximal run of bytes other than ASCII white space (0x20, 0x09-0x0D),
with A-Z lower-cased.  Every word gets a 64-bit hash that depends on its bytes
only, so hashes agree across tasks, runs and machines.  Texts are handled whole;
long ones only make a chunk longer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Every ASCII character but letters and digits: between words in the everyday sense.
MARKS = np.zeros(256, bool)
MARKS[[b for b in range(128) if not chr(b).isalnum()]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words:
    """The words of a run of texts.

    ``hashes``, ``starts`` and ``ends`` (byte positions in ``data``) have one
    entry per word; the words of text ``i`` are ``bounds[i]:bounds[i + 1]``, its
    bytes ``offsets[i]:offsets[i + 1]``.
    """

    def __init__(self, first: int, data: np.ndarray, offsets: np.ndarray, hasher: "Hasher", breaks: np.ndarray = _SPACE):
        self.first, self.data, self.offsets = first, data, offsets
        space = breaks[data]
        edge = np.empty(len(data) + 1, bool)
        edge[0] = edge[-1] = True
        np.not_equal(space[1:], space[:-1], out=edge[1:-1])
        edge[offsets] = True  # a word never runs on into the next text
        cuts = np.flatnonzero(edge)
        starts, ends = cuts[:-1], cuts[1:]
        word = ~space[starts] if len(data) else np.zeros(0, bool)
        self.starts, self.ends = starts[word], ends[word]
        self.bounds = np.searchsorted(self.starts, offsets)
        self.hashes = hasher.hash(data, self.starts, self.ends)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_of_word(self) -> np.ndarray:
        """For every word, the index of its text within this chunk."""
        return np.repeat(np.arange(len(self)), self.counts)


class Hasher:
    """Polynomial word hashes from one running sum over a chunk's bytes."""

    def __init__(self) -> None:
        self.powers = self.inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            size = max(n, CHUNK_BYTES + 1)
            for name, base in (("powers", _BASE), ("inverse", pow(_BASE, -1, 1 << 64))):
                table = np.full(size, base, np.uint64)
                table[0] = 1
                setattr(self, name, np.multiply.accumulate(table))

    def hash(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        self._grow(len(data) + 1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LOWER[data].astype(np.uint64) * self.powers[: len(data)], out=total[1:])
        return mix((total[ends] - total[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread differences in any bits of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * _MIX
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def join_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every ``n`` consecutive words (``len(hashes) - n + 1`` of them)."""
    size = max(0, len(hashes) - n + 1)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out = mix(out + hashes[k : k + size])
    return out


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes and the text offsets of a string column; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def chunks(column: pa.Array, hasher: Hasher, breaks: np.ndarray = _SPACE) -> Iterator[Words]:
    """The column's texts in order, in chunks of about ``CHUNK_BYTES`` and at least one text; ``breaks`` says which bytes part words."""
    data, offsets = text_buffers(column)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        last = min(last, n)
        yield Words(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], hasher, breaks)
        first = last
