"""A trigram language model in memory-mapped tries.

Each shard holds the n-grams whose first two words hash to it, in three levels:
words, their successors, and the successors of those pairs.  So the successors of
a frequent word are spread over all shards, and its count and what it leaves to
shorter contexts stand apart, in files of words by hash range.  A level stores,
for each node, a 32-bit label of its word (sorted among siblings), a quantised
discounted count or share, the quantised weight that its shorter context gets,
and a monotone pointer to its first child.  A query searches the children of one
context only.

Probabilities are interpolated: a trigram's discounted share plus its context's
left-over weight times the bigram's, and so on down to the words, of which an
unseen one counts half.
"""

from __future__ import annotations

import json
import os
import shutil
import zlib
from functools import lru_cache

import numpy as np
import pandas as pd

from tagledger.llm import elias_fano
from tagledger.llm.words import mix

#: Stands for the end of a text, and as context for its beginning.
END = np.uint64(0xE2D0F7E870000001)
DISCOUNT = 0.75
_STEPS = 2048.0
_LEVELS = ("words", "fans2", "labels2", "counts2", "fans3", "labels3", "counts3")
#: What counts consist of on their way to a shard.
CELLS = ("words", "marks", "fans2", "places2", "counts2", "fans3", "places3", "counts3")


def quantise(share: np.ndarray) -> np.ndarray:
    """Shares in 0 to 1 as 16-bit codes, about 0.03 % apart; the last code is zero."""
    with np.errstate(divide="ignore"):
        return np.minimum(np.rint(-np.log2(share) * _STEPS), 65535).astype(np.uint16)


#: The share that each code stands for.
SHARES = np.append(np.exp2(-np.arange(65535) / _STEPS), 0.0)


_WEIGHT_STEPS = 1024.0
#: The discounted count that each code of ``weights`` stands for, about 0.07 % apart.
WEIGHTS = np.exp2(np.arange(65536) / _WEIGHT_STEPS) * (1 - DISCOUNT)


def weights(counts: np.ndarray) -> np.ndarray:
    """Discounted counts from one mention on as 16-bit codes."""
    return np.rint(np.log2((counts - DISCOUNT) / (1 - DISCOUNT)) * _WEIGHT_STEPS).astype(np.uint16)


def labels(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(32)).astype(np.uint32)


def shard_edges(shards: int) -> np.ndarray:
    """The smallest word hash of every shard but the first."""
    return np.array([(i << 64) // shards for i in range(1, shards)], np.uint64)


def pair_shards(words: np.ndarray, marks: np.ndarray, shards: int) -> np.ndarray:
    """The shard of every pair of a word and its successor's label."""
    return ((mix(words ^ mix(marks.astype(np.uint64))) >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.uint16 if shards <= 65536 else np.uint32)


def codes_of(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token its place among the distinct ones, and those in order."""
    codes, words = pd.factorize(tokens)
    order = np.argsort(words)
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return place[codes], words[order]


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, the place of each given key (under 2**32), and the sums of counts."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    place = np.empty(len(keys), np.uint32)
    place[order] = np.cumsum(new, dtype=np.uint32) - np.uint32(1)
    starts = np.flatnonzero(new)
    return keys[starts], place, np.add.reduceat(counts[order], starts, dtype=np.int64)


def _key(parents: np.ndarray, marks: np.ndarray) -> np.ndarray:
    keys = parents.astype(np.uint64)
    keys <<= np.uint64(32)
    keys |= marks
    return keys


def _fans(keys: np.ndarray, parents: int) -> np.ndarray:
    return np.bincount((keys >> np.uint64(32)).view(np.int64), minlength=parents).astype(np.uint32)


def pack_sorted(values: np.ndarray) -> bytes:
    """The steps between sorted values, all first bytes, then all second ones and so on: the high ones are mostly zero."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return steps.view(np.uint8).reshape(len(values), -1).T.tobytes() if len(values) else b""


def unpack_sorted(raw: bytes, kind: type) -> np.ndarray:
    steps = np.frombuffer(raw, np.uint8).reshape(np.dtype(kind).itemsize, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view(kind).ravel(), dtype=kind)


def narrow(values: np.ndarray) -> np.ndarray:
    """Counts in the fewest bytes that hold the largest."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def to_cells(counts: dict[str, np.ndarray]) -> list[bytes]:
    """The levels of counts as compressed bytes, labels as places in a list of the distinct ones."""
    pairs = len(counts["labels2"])
    marks, places = np.unique(np.concatenate([counts["labels2"], counts["labels3"]]), return_inverse=True)
    places = places.astype(np.min_scalar_type(len(marks)))
    numbers = (narrow(counts["fans2"]), places[:pairs], narrow(counts["counts2"]), narrow(counts["fans3"]), places[pairs:], narrow(counts["counts3"]))
    return [zlib.compress(c, 1) for c in (pack_sorted(counts["words"]), pack_sorted(marks), *(n.tobytes() for n in numbers))]


def from_cells(cells: list[bytes]) -> dict[str, np.ndarray]:
    """The levels of ``to_cells``: how wide numbers are follows from how many there must be."""
    raw = dict(zip(CELLS, map(zlib.decompress, cells), strict=True))
    words, marks = unpack_sorted(raw["words"], np.uint64), unpack_sorted(raw["marks"], np.uint32)

    def read(name: str, size: int) -> np.ndarray:
        return np.frombuffer(raw[name], f"u{len(raw[name]) // size if size else 1}")

    fans2 = read("fans2", len(words))
    pairs = int(fans2.sum())
    fans3 = read("fans3", pairs)
    triples = int(fans3.sum())
    values = (words, fans2, marks[read("places2", pairs)], read("counts2", pairs), fans3, marks[read("places3", triples)], read("counts3", triples))
    return dict(zip(_LEVELS, values, strict=True))


def count_tokens(tokens: np.ndarray) -> dict[str, np.ndarray]:
    """The counts of a run of texts' n-grams as levels of a small trie.

    ``tokens`` starts with an ``END`` that is context only; every text ends with one.
    """
    at, words = codes_of(tokens)
    marks = labels(words)
    keys2, pair, counts2 = np.unique(_key(at[:-1], marks[at[1:]]), return_inverse=True, return_counts=True)
    inside = tokens[1:-1] != END
    keys3, counts3 = np.unique(_key(pair[:-1], marks[at[2:]])[inside], return_counts=True)
    values = (words, _fans(keys2, len(words)), keys2.astype(np.uint32), narrow(counts2), _fans(keys3, len(keys2)), keys3.astype(np.uint32), narrow(counts3))
    return dict(zip(_LEVELS, values, strict=True))


def deal(counts: dict[str, np.ndarray], shards: int) -> list[tuple[int, dict[str, np.ndarray]]]:
    """The counts cut into those of each shard that has any."""
    words, fans3 = counts["words"], counts["fans3"]
    first = np.repeat(np.arange(len(words)), counts["fans2"])
    home = pair_shards(words[first], counts["labels2"], shards)
    order2, order3 = np.argsort(home, kind="stable"), np.argsort(np.repeat(home, fans3), kind="stable")
    first, home, fans3 = first[order2], home[order2], fans3[order2]
    marks2, counts2, marks3, counts3 = counts["labels2"][order2], counts["counts2"][order2], counts["labels3"][order3], counts["counts3"][order3]
    starts = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (home[1:] != home[:-1])))
    own, fans2 = words[first[starts]], np.diff(np.append(starts, len(first)))
    cut2 = np.append(0, np.cumsum(np.bincount(home, minlength=shards)))
    cut1, cut3 = np.searchsorted(starts, cut2), np.append(0, np.cumsum(fans3, dtype=np.int64))[cut2]
    return [
        (s, dict(zip(_LEVELS, (own[a:b], fans2[a:b], marks2[c:d], counts2[c:d], fans3[c:d], marks3[e:f], counts3[e:f]), strict=True)))
        for s, (a, b, c, d, e, f) in enumerate(zip(cut1, cut1[1:], cut2, cut2[1:], cut3, cut3[1:], strict=False))
        if b > a
    ]


def merge_counts(parts: list[dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """One trie of counts from several of the same shard."""
    joined = {k: np.concatenate([p[k] for p in parts]) for k in _LEVELS}
    words, place = np.unique(joined["words"], return_inverse=True)
    keys2, place2, counts2 = summed(_key(np.repeat(place.astype(np.uint32), joined["fans2"]), joined["labels2"]), joined["counts2"])
    keys3, _, counts3 = summed(_key(np.repeat(place2, joined["fans3"]), joined["labels3"]), joined["counts3"])
    values = (words, _fans(keys2, len(words)), keys2.astype(np.uint32), narrow(counts2), _fans(keys3, len(keys2)), keys3.astype(np.uint32), narrow(counts3))
    return dict(zip(_LEVELS, values, strict=True))


def _shares(counts: np.ndarray, fans: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The discounted shares of the kept children, and what each parent leaves to shorter contexts."""
    parent = np.repeat(np.arange(len(fans)), fans)
    total = np.bincount(parent, counts, len(fans))
    share = (counts - DISCOUNT) / total[parent] if len(counts) else np.zeros(0)
    return share[keep], np.clip(1 - np.bincount(parent[keep], share[keep], len(fans)), 0, 1)


def build(counts: dict[str, np.ndarray], least: int = 1) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The arrays of one shard's trie; pairs and triples seen under ``least`` times go to shorter contexts.

    Also, for every word of ``counts``: the mentions of its pairs here, those of
    the kept pairs, and the number of kept pairs.
    """
    keep3 = counts["counts3"] >= least
    parent3 = np.repeat(np.arange(len(counts["fans3"])), counts["fans3"])[keep3]
    keep2 = counts["counts2"] >= least
    keep2[parent3] = True
    share3, rest3 = _shares(counts["counts3"], counts["fans3"], keep3)
    parent2, n = np.repeat(np.arange(len(counts["words"])), counts["fans2"]), len(counts["words"])
    kept = np.bincount(parent2[keep2], minlength=n)
    sums = np.stack([np.bincount(parent2, counts["counts2"], n), np.bincount(parent2[keep2], counts["counts2"][keep2], n), kept]).astype(np.int64)
    first2 = np.append(0, np.cumsum(kept[kept > 0]))
    first3 = np.append(0, np.cumsum(np.bincount(parent3, minlength=len(keep2))[keep2]))
    out = {
        "words": counts["words"][kept > 0],
        "labels2": counts["labels2"][keep2], "weight2": weights(counts["counts2"][keep2]), "rest2": quantise(rest3[keep2]),
        "labels3": counts["labels3"][keep3], "share3": quantise(share3),
    }
    for name, first in (("first2", first2), ("first3", first3)):
        out |= {f"{name}.{k}": v for k, v in elias_fano.encode(first).items()}
    return out, sums


def build_words(words: np.ndarray, sums: np.ndarray) -> dict[str, np.ndarray]:
    """Words with their counts and what they leave to shorter contexts, from the sums of all shards."""
    distinct, place = np.unique(words, return_inverse=True)
    total, seen, kept = (np.bincount(place, row, len(distinct)) for row in sums)
    return {"words": distinct, "counts": narrow(total), "rest": quantise(np.clip(1 - (seen - DISCOUNT * kept) / total, 0, 1))}


def save(path: str, arrays: dict[str, np.ndarray]) -> None:
    """Write arrays to one file that appears only when it is whole."""
    at, head = 0, {}
    for name, values in arrays.items():
        head[name] = [values.dtype.str, at, len(values)]
        at += -(-values.nbytes // 8) * 8
    text = json.dumps(head).encode()
    text += b" " * (-len(text) % 8)
    part = f"{path}.{os.getpid()}.part"
    with open(part, "wb") as out:
        out.write(len(text).to_bytes(8, "little") + text)
        for values in arrays.values():
            out.write(values.tobytes() + bytes(-values.nbytes % 8))
    os.replace(part, path)


def load(data: np.ndarray) -> dict[str, np.ndarray]:
    """The arrays that were saved at the beginning of ``data``, which is mapped and not read."""
    start = 8 + int(data[:8].view(np.uint64)[0])
    return {n: data[start + at : start + at + np.dtype(k).itemsize * size].view(k) for n, (k, at, size) in json.loads(bytes(data[8:start])).items()}


def pack(paths: list[str], out: str) -> list[int]:
    """Move saved files into one, which appears only when it is whole; returns where each begins.

    Where they begin is noted beside it, so a task that is repeated finds its work done.
    """
    if not os.path.exists(out):
        part, places = f"{out}.{os.getpid()}.part", []
        with open(part, "wb") as joined:
            for path in paths:
                places.append(joined.tell())
                with open(path, "rb") as one:
                    shutil.copyfileobj(one, joined, 1 << 20)
        with open(f"{part}.places", "w") as note:
            json.dump(places, note)
        os.replace(f"{part}.places", f"{out}.places")
        os.replace(part, out)
    for path in filter(os.path.exists, paths):
        os.remove(path)
    with open(f"{out}.places") as note:
        return json.load(note)


def successor(marks: np.ndarray, first: np.ndarray, last: np.ndarray, want: np.ndarray) -> np.ndarray:
    """Within each range ``first`` to ``last`` of sorted marks, the place of ``want``, else -1."""
    low, high = first.copy(), last.copy()
    open_ = np.flatnonzero(low < high)
    while len(open_):
        a, b = low[open_], high[open_]
        middle = (a + b) >> 1
        less = marks[middle] < want[open_]
        low[open_] = a = np.where(less, middle + 1, a)
        high[open_] = b = np.where(less, b, middle)
        open_ = open_[a < b]
    found = np.flatnonzero(low < last)
    found = found[marks[low[found]] == want[found]]
    out = np.full(len(want), -1, np.int64)
    out[found] = low[found]
    return out


class Model:
    """All shards of a model, of words and of n-grams; ``total`` and ``types`` are its training tokens and distinct ones.

    A shard is named by its file and its place there, and opened when it is needed.
    """

    def __init__(self, words: list[tuple[str, int] | None], ngrams: list[tuple[str, int] | None], total: int, types: int):
        self.words, self.ngrams, self.edges, self.total, self.types = words, ngrams, shard_edges(len(words)), total, types
        self.files: dict[str, np.ndarray] = {}
        self.open = lru_cache(4096)(self._open)

    def _open(self, place: tuple[str, int]) -> dict[str, np.ndarray]:
        path, at = place
        if path not in self.files:
            self.files[path] = np.asarray(np.memmap(path, np.uint8, "r"))  # plain arrays are quicker to slice
        return load(self.files[path][at:])

    def score(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every token but the first (a text's or run's ``END``): its training count, its share among words, its probability."""
        at, words = codes_of(tokens)
        marks = labels(words)
        n = len(words)
        counts, rest = np.zeros(n, np.int64), np.ones(n)
        cut = [0, *np.searchsorted(words, self.edges), n]
        for place, a, b in zip(self.words, cut, cut[1:], strict=False):
            if place is None or a == b:
                continue
            shard = self.open(place)
            place = np.searchsorted(shard["words"], words[a:b])
            known = np.flatnonzero(place < len(shard["words"]))
            known = known[shard["words"][place[known]] == words[a:b][known]]
            place, known = place[known], known + a
            counts[known], rest[known] = shard["counts"][place], SHARES[shard["rest"][place]]
        word = (counts + 0.5) / (self.total + 0.5 * (self.types + 1))
        context, token = at[:-1], at[1:]
        share2, share3, rest3 = np.zeros(len(token)), np.zeros(len(token)), np.ones(len(token))
        able = np.flatnonzero(counts[context])
        able = able[np.argsort(context[able] * n + token[able])]  # neighbours in a shard are looked up one after the other
        home = pair_shards(words[context[able]], marks[token[able]], len(self.ngrams))
        able = able[np.argsort(home, kind="stable")]
        cut = np.append(0, np.cumsum(np.bincount(home, minlength=len(self.ngrams))))
        for place, a, b in zip(self.ngrams, cut, cut[1:], strict=False):
            if place is None or a == b:
                continue
            shard = self.open(place)
            own = able[a:b]
            place = np.minimum(np.searchsorted(shard["words"], words[context[own]]), len(shard["words"]) - 1)
            known = shard["words"][place] == words[context[own]]
            own, place = own[known], place[known]
            pointers = {k[7:]: v for k, v in shard.items() if k.startswith("first2.")}
            pair = successor(shard["labels2"], *elias_fano.read_ranges(pointers, place), marks[token[own]])
            own, pair = own[pair >= 0], pair[pair >= 0]
            share2[own] = np.minimum(1, WEIGHTS[shard["weight2"][pair]] / counts[context[own]])
            go = (own + 1 < len(token)) & (words[token[own]] != END)
            own, pair = own[go] + 1, pair[go]
            rest3[own] = SHARES[shard["rest2"][pair]]
            go = rest3[own] < 1
            own, pair = own[go], pair[go]
            pointers = {k[7:]: v for k, v in shard.items() if k.startswith("first3.")}
            triple = successor(shard["labels3"], *elias_fano.read_ranges(pointers, pair), marks[token[own]])
            own, triple = own[triple >= 0], triple[triple >= 0]
            share3[own] = SHARES[shard["share3"][triple]]
        return counts[token], word[token], share3 + rest3 * (share2 + rest[context] * word[token])
