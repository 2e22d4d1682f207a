"""Monotone integer sequences in a few bits per entry, read at any position."""

from __future__ import annotations

import numpy as np

_EACH, _HIGH = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)
#: Position of the k-th one in a byte.
_BYTE_SELECT = np.zeros((256, 8), np.uint8)
for _byte in range(256):
    _ones = [i for i in range(8) if _byte >> i & 1]
    _BYTE_SELECT[_byte, : len(_ones)] = _ones


def encode(values: np.ndarray) -> dict[str, np.ndarray]:
    """Arrays that hold a non-decreasing sequence: low bits packed, high bits in unary."""
    n, last = len(values), int(values[-1]) if len(values) else 0
    width = max(0, int(np.floor(np.log2(max(last, 1) / max(n, 1)))))
    values = values.astype(np.uint64)
    ones = (values >> np.uint64(width)) + np.arange(n, dtype=np.uint64)
    high = np.zeros(((int(ones[-1]) if n else 0) // 64 + 1) * 64, np.uint8)
    high[ones] = 1
    high = np.packbits(high, bitorder="little").view(np.uint64)
    low = (values[:, None] >> np.arange(width, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
    before = np.cumsum(np.bitwise_count(high), dtype=np.uint64)
    packed = np.concatenate([np.packbits(low.ravel(), bitorder="little"), np.zeros(8, np.uint8)])
    return {"low": packed, "high": high, "before": before.astype(np.uint32), "width": np.array([width], np.uint8)}


def _place_of_one(word: np.ndarray, k: np.ndarray) -> np.ndarray:
    """The place of the ``k``-th one, from 0, in 64-bit words."""
    ones = word - (word >> np.uint64(1) & np.uint64(0x5555555555555555))
    ones = (ones & np.uint64(0x3333333333333333)) + (ones >> np.uint64(2) & np.uint64(0x3333333333333333))
    upto = (ones + (ones >> np.uint64(4)) & np.uint64(0x0F0F0F0F0F0F0F0F)) * _EACH  # of each byte: ones in it and below
    byte = np.bitwise_count((k * _EACH | _HIGH) - upto & _HIGH).astype(np.uint64) << np.uint64(3)
    inner = k - (upto << np.uint64(8) >> byte & np.uint64(255))
    return byte + _BYTE_SELECT[word >> byte & np.uint64(255), inner]


def read_ranges(arrays: dict[str, np.ndarray], at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entries at positions ``at``, none of which is the last one, and those right after them."""
    if not len(at):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    width, high, before = int(arrays["width"][0]), arrays["high"], arrays["before"]
    word = np.searchsorted(before, at.astype(np.uint32), "right")
    bits = high[word]
    rest = at - np.where(word > 0, before[np.maximum(word, 1) - 1], 0)
    place = _place_of_one(bits, rest.astype(np.uint64))
    one = word * 64 + place.astype(np.int64)
    bits = bits >> place >> np.uint64(1)
    after = one + 1 + _zeros_below(bits)
    far = np.flatnonzero(bits == 0)  # the next one is in a later word
    later = np.searchsorted(before, (at[far] + 1).astype(np.uint32), "right")
    after[far] = later * 64 + _zeros_below(high[later])
    first, last = (one - at) << width, (after - at - 1) << width
    if width:
        for value, entry in ((first, at), (last, at + 1)):
            bit = entry * width
            start = bit >> 3
            low = np.zeros(len(at), np.uint64)
            for k in range((width + 14) // 8):
                low |= arrays["low"][start + k].astype(np.uint64) << np.uint64(8 * k)
            value |= (low >> (bit & 7).astype(np.uint64) & np.uint64((1 << width) - 1)).astype(np.int64)
    return first, last


def _zeros_below(word: np.ndarray) -> np.ndarray:
    """How many zeros lie below the lowest one of 64-bit words."""
    return np.bitwise_count(~word & word - np.uint64(1)).astype(np.int64)
