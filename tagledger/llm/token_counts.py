"""Counting the tokens of texts under a unigram vocabulary.

A pre-token is cut into the pieces whose scores add up highest.  The best score
up to some byte depends on the bytes before it only, so pre-tokens that begin
alike share it: distinct pre-tokens go through a trie, in which each node is
scored once, and the number of pieces is stored where a pre-token ends.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tagledger.llm.arrow import annotate
from tagledger.llm.bpe import GROUP_CHARS, PRE_TOKENS, REMEMBERED, Codec, outer_space
from tagledger.llm.words import _BASE, mix

#: Bytes from which on a pre-token has a trie of its own, so that it doesn't widen that of the others.
LONG_WORD = 64


def rank_scores(spec: str) -> dict[bytes, float]:
    """Log-probabilities of a byte-level vocabulary's tokens, falling with their rank by Zipf's law."""
    codec = Codec(spec)
    special = set(codec.special.values())
    scale = math.log(sum(1 / (i + 2.7) for i in range(len(codec.token))))
    return {t: -math.log(i + 2.7) - scale for i, t in codec.token.items() if i not in special}


class Vocabulary:
    """Tokens and their scores, looked up by 64-bit keys of byte strings."""

    def __init__(self, scores: dict[bytes, float]):
        keys = np.array([self.key(t) for t in scores], np.uint64)
        order = np.argsort(keys)
        self.keys, self.scores = keys[order], np.array(list(scores.values()))[order]
        self.longest = max(map(len, scores))
        self.slots = np.zeros(1 << 22, bool)  # rules out most strings at once
        self.slots[mix(keys) >> np.uint64(42)] = True

    @staticmethod
    def key(token: bytes) -> int:
        return sum((b + 1) * pow(_BASE, i, 1 << 64) for i, b in enumerate(reversed(token))) % (1 << 64)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the keys are tokens, and their scores."""
        some = np.flatnonzero(self.slots[mix(keys) >> np.uint64(42)])
        place = np.minimum(np.searchsorted(self.keys, keys[some]), len(self.keys) - 1)
        real = self.keys[place] == keys[some]
        return some[real], self.scores[place[real]]


def piece_counts(words: list[bytes], vocabulary: Vocabulary) -> np.ndarray:
    """The number of pieces in the best split of each of the distinct, sorted ``words``; of equal splits that of the longest last piece.

    In sorted order, words with a common beginning stand together, so they are a
    trie: a word has a node of its own at each depth at which it differs from the
    word before it, and shares that word's node elsewhere.  All nodes of a depth
    are scored together, from those above them.
    """
    if not words:
        return np.zeros(0, np.int32)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    deepest = int(sizes.max())
    letters = np.array(words, f"S{deepest}").view(np.uint8).reshape(len(words), -1)
    same = letters[1:] == letters[:-1]
    shared = np.append(0, np.minimum(np.where(same.all(1), deepest, np.argmin(same, 1)), sizes[:-1]))
    best, pieces = np.zeros((deepest + 1, len(words))), np.zeros((deepest + 1, len(words)), np.int32)
    for depth in range(1, deepest + 1):
        nodes = np.flatnonzero((shared < depth) & (sizes >= depth))
        top, count, key, power = np.full(len(nodes), -np.inf), np.zeros(len(nodes), np.int32), np.zeros(len(nodes), np.uint64), 1
        for size in range(1, min(depth, vocabulary.longest) + 1):
            key += (letters[nodes, depth - size].astype(np.uint64) + np.uint64(1)) * np.uint64(power)
            power = power * _BASE % (1 << 64)
            found, score = vocabulary.look_up(key)
            total = best[depth - size, nodes[found]] + score
            higher = total >= top[found]
            found = found[higher]
            top[found], count[found] = total[higher], pieces[depth - size, nodes[found]] + 1
        # words without a node of their own at this depth take that of the last word before them that has one
        owner = np.zeros(len(words), np.int64)
        owner[nodes] = np.arange(len(nodes))
        owner = np.maximum.accumulate(owner)
        best[depth], pieces[depth] = top[owner], count[owner]
    return pieces[sizes, np.arange(len(words))]


class Counter:
    """Counts tokens of texts; what stands between single spaces splits alike everywhere and is remembered."""

    def __init__(self, scores: dict[bytes, float]):
        self.vocabulary, self.split = Vocabulary(scores), regex.compile(PRE_TOKENS).findall
        self.known: dict[str, int] = {}

    def pieces(self, text: str) -> tuple[list[str], list[int]]:
        """The pre-tokens of a string and their token counts."""
        found = self.split(text)
        words = sorted(p.encode() for p in set(found))
        groups = [[w for w in words if len(w) <= LONG_WORD], *([w] for w in words if len(w) > LONG_WORD)]
        counts = {w: n for g in groups for w, n in zip(g, piece_counts(g, self.vocabulary).tolist(), strict=True)}
        return found, [counts[p.encode()] for p in found]

    def learn(self, units: list[str], first: bool) -> None:
        """Remember the counts of strings that follow a space, or that come first in a text (parted by line ends, one token each)."""
        gap, at, sums = "\n" if first else " ", -1, [0] * len(units)
        sizes, size = [len(u) + 1 for u in units], 0
        for piece, n in zip(*self.pieces(gap + gap.join(units)), strict=True) if units else ():
            if not size:
                at, size = at + 1, sizes[at + 1]
                n -= first
            size -= len(piece)
            sums[at] += n
        self.known.update(zip([" " + u for u in units] if first else units, sums, strict=True))

    def count_group(self, texts: list[str]) -> list[int]:
        split = [t.split(" ") for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        missing = set().union(*(s[1:] for s in split)).difference(self.known)
        self.learn([u for u in missing if not outer_space(u)], False)
        self.learn([u for u in {s[0] for s in split} if " " + u not in self.known and not outer_space(u)], True)
        self.known[" "] = 0  # of a text that starts with a space
        out = []
        for text, (first, *rest) in zip(texts, split, strict=True):
            try:
                out.append(self.known[" " + first] + sum(map(self.known.__getitem__, rest)))
            except KeyError:  # runs of white space, which split by what stands around them
                out.append(sum(self.pieces(text)[1]))
        return out

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each whole text."""
        out, group, size = [], [], 0
        for text in texts:
            group.append(text)
            size += len(text)
            if size >= GROUP_CHARS:
                out += self.count_group(group)
                group, size = [], 0
        return out + self.count_group(group)


def count_tokens(df: DataFrame, scores: dict[bytes, float], text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and ``n_tokens`` of every whole text; null and empty texts have none."""
    shared = df.sparkSession.sparkContext.broadcast(scores)

    def worker() -> Callable[[pa.Array], list[pa.Array]]:
        counter = Counter(shared.value)
        return lambda texts: [pa.array(counter.count([t or "" for t in texts.to_pylist()]), pa.int64())]

    return annotate(df, text, keep, "n_tokens long", worker).select("row.*", "made.*")
