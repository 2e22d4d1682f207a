"""Byte-level BPE encoding and decoding by forced-boundary splitting.

Every merge yields a token of the vocabulary.  So where two neighbouring bytes
stand side by side in no token, no merge can ever join them: that place is a
certain cut, like the borders of pre-tokens.  The fragments between cuts are
encoded independently, thousands at a time, and their ids are concatenated.
Strings between single spaces split alike in every text, so their ids are
remembered.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tagledger.llm.arrow import annotate

#: The byte-level split pattern of this family of vocabularies.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Remembered strings in a task; beyond that the memory starts anew.
REMEMBERED = 1_000_000
#: Code points of texts encoded together.
GROUP_CHARS = 2_000_000
#: Bytes from which on a fragment is merged on its own, with a heap.
LONG_FRAGMENT = 256


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file, and its byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def outer_space(unit: str) -> bool:
    """Whether white space stands at an end of the string, or it is empty."""
    return not unit or unit[0].isspace() or unit[-1].isspace()


class Codec:
    """Encodes and decodes as the tokenizer file's text ``spec`` says, special tokens included."""

    def __init__(self, spec: str):
        model = json.loads(spec)
        letters = byte_letters()
        vocabulary = {bytes(map(letters.__getitem__, t)): i for t, i in model["model"]["vocab"].items() if all(c in letters for c in t)}
        self.special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        self.token = {i: t for t, i in vocabulary.items()} | {i: t.encode() for t, i in self.special.items()}
        self.byte_id = np.array([vocabulary[bytes([b])] for b in range(256)], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["model"]["merges"]]
        sides = [[bytes(map(letters.__getitem__, side)) for side in m] for m in merges]
        pairs = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in sides], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in sides], np.int64)
        self.rank = dict(zip(pairs.tolist(), range(len(pairs)), strict=True))
        self.joined = np.zeros((256, 256), bool)
        for t in vocabulary:
            self.joined[list(t[:-1]), list(t[1:])] = True
        self.split = regex.compile(PRE_TOKENS).findall
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None
        self.known: dict[str, bytes] = {}

    def merge_long(self, ids: list[int]) -> list[int]:
        """Merge one fragment: the pair of lowest rank first, the leftmost of equals; work nearly in proportion to the length."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap: list[tuple[int, int, int]] = []

        def offer(i: int) -> None:
            j = after[i]
            if j < len(ids) and (r := self.rank.get(pair := ids[i] << 32 | ids[j])) is not None:
                heapq.heappush(heap, (r, i, pair))

        for i in range(len(ids) - 1):
            offer(i)
        while heap:
            r, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= len(ids) or ids[i] < 0 or ids[i] << 32 | ids[j] != pair:
                continue
            ids[i], ids[j], after[i] = int(self.merged[r]), -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return ids

    def ranks_at(self, ids: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Ranks of the pairs that ids form with the next ones; the number of merges stands for none."""
        pair = ids[at] << 32 | ids[at + 1]
        place = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[place] == pair, self.ranks[place], len(self.ranks))

    def merge(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a string, and the byte at which each one starts."""
        data = np.frombuffer(text.encode(), np.uint8)
        if not len(data):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        cut = np.append(True, ~self.joined[data[:-1], data[1:]])
        pieces = np.fromiter(map(len, self.split(text)), np.int64)
        cut[np.flatnonzero(data & 0xC0 != 0x80)[np.cumsum(pieces) - pieces]] = True
        starts = np.flatnonzero(cut)
        sizes = np.diff(np.append(starts, len(data)))
        ids = self.byte_id[data]
        for s, n in zip(starts[sizes > LONG_FRAGMENT].tolist(), sizes[sizes > LONG_FRAGMENT].tolist(), strict=True):
            ids[s : s + n] = self.merge_long(ids[s : s + n].tolist())
        live = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= LONG_FRAGMENT), sizes))
        first, own, none = cut[live], ids[live], len(self.ranks)
        rank = np.full(len(own), none)
        inner = np.flatnonzero(~first[1:])
        rank[inner] = self.ranks_at(own, inner)
        while len(live):
            head = np.flatnonzero(first)
            best = np.minimum.reduceat(rank << 32 | np.arange(len(live)), head)
            some = best >> 32 < none
            left = best[some] & 0xFFFFFFFF
            own[left] = self.merged[best[some] >> 32]
            ids[live[left]], ids[live[left + 1]] = own[left], -1
            going = np.repeat(some, np.diff(np.append(head, len(live))))
            going[left + 1] = False
            left = np.cumsum(going)[left] - 1
            live, first, own, rank = live[going], first[going], own[going], rank[going]
            # only pairs with a new id have another rank now
            rank[left] = none
            inner = left[(left + 1 < len(live)) & ~first[np.minimum(left + 1, len(live) - 1)]] if len(live) else left
            again = np.concatenate([inner, left[~first[left]] - 1])
            rank[again] = self.ranks_at(own, again)
        kept = np.flatnonzero(ids >= 0)
        return ids[kept], kept

    def learn(self, units: list[str], first: bool) -> None:
        """Remember the ids of strings that follow a space and hold none, or that come first in a text.

        First strings are parted by line ends instead, which are pre-tokens of their own.
        """
        if not units:
            return
        gap = "\n" if first else " "
        ids, starts = self.merge(gap + gap.join(units))
        sizes = np.fromiter((len(u.encode()) + 1 for u in units), np.int64, len(units))
        ends = (np.searchsorted(starts, np.cumsum(sizes)) * 4).tolist()
        raw, skipped = ids.astype("<u4").tobytes(), 4 * first
        keys = [" " + u for u in units] if first else units  # no string after a space holds one
        self.known.update(zip(keys, (raw[a + skipped : b] for a, b in zip([0, *ends], ends, strict=False)), strict=True))

    def encode_group(self, texts: list[str]) -> list[bytes]:
        split = [t.split(" ") for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        missing = set().union(*(u[1:] for u in split)).difference(self.known)
        self.learn([u for u in missing if not outer_space(u)], False)
        self.learn([u for u in {s[0] for s in split} if " " + u not in self.known and not outer_space(u)], True)
        self.known[" "] = b""  # of a text that starts with a space
        out = []
        for text, (first, *rest) in zip(texts, split, strict=True):
            try:
                out.append(b"".join([self.known[" " + first], *map(self.known.__getitem__, rest)]))
            except KeyError:  # runs of white space, which split by what stands around them
                out.append(self.merge(text)[0].astype("<u4").tobytes())
        return out

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each whole text as little-endian unsigned 32-bit integers."""
        group, size = [], 0
        for text in texts:
            if self.special and any(t in text for t in self.special):
                yield from self.encode_group(group)
                parts = self.split_special(text)
                plain = iter(self.encode_group(parts[::2]))
                yield b"".join(self.special[p].to_bytes(4, "little") if i % 2 else next(plain) for i, p in enumerate(parts))
                group, size = [], 0
                continue
            group.append(text)
            size += len(text)
            if size >= GROUP_CHARS:
                yield from self.encode_group(group)
                group, size = [], 0
        yield from self.encode_group(group)

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are no UTF-8 become the replacement character."""
        return b"".join(map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def encode_texts(df: DataFrame, spec: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",), decode: bool = False) -> DataFrame:
    """The ``keep`` columns and ``token_ids`` (little-endian unsigned 32-bit integers) of every text.

    With ``decode`` a column ``decoded`` holds the text decoded from those ids.
    Null and empty texts have no ids.  The vocabulary file's text ``spec`` is a
    few MB whatever the corpus, and goes along with the tasks.
    """
    shared = df.sparkSession.sparkContext.broadcast(spec)

    def worker() -> Callable[[pa.Array], list[pa.Array]]:
        codec = Codec(shared.value)

        def work(texts: pa.Array) -> list[pa.Array]:
            ids = list(codec.encode([t or "" for t in texts.to_pylist()]))
            made = [pa.array(ids, pa.binary())]
            if decode:
                made.append(pa.array([codec.decode(i) for i in ids], pa.string()))
            return made

        return work

    new = "token_ids binary" + ", decoded string" * decode
    return annotate(df, text, keep, new, worker).select("row.*", "made.*")
