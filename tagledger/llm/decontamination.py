"""Finding passages of benchmark items in texts.

Windows as long as an item get SimHash fingerprints over their word shingles; a
text that is a little shorter than an item is one window.
An index over blocks of the items' fingerprints returns every item within the
radius; the shared share of shingles, repeats included, then decides exactly.
A window of which too few shingles occur in any item can't reach that share, so
it needs no fingerprint.  An item with fewer words than a shingle is one shingle as
a whole and matches the same words only.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagledger.llm.arrow import annotate
from tagledger.llm.words import MARKS, Hasher, Words, chunks, join_hashes, text_buffers

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
#: Differing bits up to which fingerprints are compared: at a similarity of 0.8 about 9 of 64 are expected, with a deviation of 3.
RADIUS = 24
#: Bytes of benchmark text that tasks hold at once; a larger benchmark is searched in several passes.
BLOCK_BYTES = 32_000_000

_BLOCKS = 8
_NEAR = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8)) <= RADIUS // _BLOCKS
MATCHES = "array<struct<item_id:long,similarity:double,first_word:long,words:long>>"


def simhash(shingles: np.ndarray) -> np.ndarray:
    """Eight bytes for each row of shingle hashes: every bit set in over half of them."""
    bits = np.unpackbits(np.ascontiguousarray(shingles).view(np.uint8).reshape(*shingles.shape, 8), axis=2)
    return np.packbits(2 * bits.sum(1, dtype=np.int32) > shingles.shape[1], axis=1)


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity: shared shingles over all, repeats counted."""
    shared = (a & b).total()
    return shared / (a.total() + b.total() - shared)


class Items:
    """Benchmark items by their number of shingles; those too short for one are in ``short``, by their number of words."""

    def __init__(self, ids: list[int | None], texts: pa.Array):
        words = Words(0, *text_buffers(texts), Hasher(), MARKS)
        own = [join_hashes(words.hashes[a:b], SHINGLE_WORDS) for a, b in zip(words.bounds, words.bounds[1:], strict=False)]
        self.by_size: dict[int, tuple[list, np.ndarray, list[Counter]]] = {}
        for size in sorted({len(s) for s in own} - {0}):
            same = [i for i, s in enumerate(own) if len(s) == size]
            self.by_size[size] = [ids[i] for i in same], simhash(np.stack([own[i] for i in same])), [Counter(own[i].tolist()) for i in same]
        self.short: dict[int, dict[int, list]] = {}
        for i, size in enumerate(words.counts.tolist()):
            if 0 < size < SHINGLE_WORDS:
                whole = int(join_hashes(words.hashes[words.bounds[i] : words.bounds[i + 1]], size)[0])
                self.short.setdefault(size, {}).setdefault(whole, []).append(ids[i])
        self.shingles = np.unique(np.concatenate([np.zeros(0, np.uint64), *own]))
        self.slots = np.zeros(1 << 22, bool)
        self.slots[self.shingles >> np.uint64(42)] = True

    def known(self, shingles: np.ndarray) -> np.ndarray:
        """Whether each shingle occurs in any item."""
        some = np.flatnonzero(self.slots[shingles >> np.uint64(42)])
        place = np.minimum(np.searchsorted(self.shingles, shingles[some]), max(0, len(self.shingles) - 1))
        out = np.zeros(len(shingles), bool)
        out[some[self.shingles[place] == shingles[some]]] = True
        return out

    def search(self, shingles: np.ndarray, known: np.ndarray) -> list[dict]:
        """The best window of one text for each item it holds, the first of equals."""
        best: dict[int | None, tuple[float, int, int]] = {}
        before = np.append(0, np.cumsum(known))
        for size, (ids, prints, counts) in self.by_size.items():
            if before[-1] < LEAST_SIMILARITY * size:  # too few for this item and all longer ones
                break
            wide = min(size, len(shingles))
            starts = np.flatnonzero(before[wide:] - before[:-wide] >= LEAST_SIMILARITY * size)
            for part in np.array_split(starts, -(-len(starts) // 1024)) if len(starts) else ():
                own = simhash(shingles[part[:, None] + np.arange(wide)])
                near = np.zeros((len(part), len(ids)), bool)
                for block in range(_BLOCKS):  # within the radius, some block differs in at most an eighth of it
                    near |= _NEAR[own[:, block, None], prints[None, :, block]]
                window, item = near.nonzero()
                close = np.bitwise_count(own[window] ^ prints[item]).sum(1) <= RADIUS
                for w, i in zip(window[close].tolist(), item[close].tolist(), strict=True):
                    first = int(part[w])
                    share = similarity(Counter(shingles[first : first + wide].tolist()), counts[i])
                    if share >= LEAST_SIMILARITY and share > best.get(ids[i], (0.0,))[0]:
                        best[ids[i]] = share, first, wide
        return [{"item_id": i, "similarity": s, "first_word": f, "words": n + SHINGLE_WORDS - 1} for i, (s, f, n) in best.items()]


    def search_short(self, words: Words) -> list[tuple[int, dict]]:
        """The first place of each short item in each text of a chunk, as (text, match)."""
        text, found = words.text_of_word(), []
        for size, items in self.short.items():
            hashes = join_hashes(words.hashes, size)
            last = np.arange(len(hashes)) + size - 1
            at = np.flatnonzero(np.isin(hashes, np.fromiter(items, np.uint64, len(items))) & (text[: len(hashes)] == text[last]))
            seen = set()
            for i in at.tolist():
                for item in items[int(hashes[i])]:
                    if (text[i], item) not in seen:
                        seen.add((text[i], item))
                        found.append((int(text[i]), {"item_id": item, "similarity": 1.0, "first_word": i - int(words.bounds[text[i]]), "words": size}))
        return found


def benchmark_blocks(benchmark: DataFrame, item_id: str = "item_id", text: str = "text") -> list[Items]:
    """The benchmark's items in blocks of bounded size; null texts are left out."""
    rows = benchmark.where(F.col(text).isNotNull()).select(F.col(item_id).cast("long").alias("item_id"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    own = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    parts = (rows.where(own == b).toArrow() for b in range(blocks))
    return [Items(p["item_id"].to_pylist(), p["text"]) for p in parts]


def find_items(df: DataFrame, items: Items, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``row`` (the ``keep`` columns) and ``made``: the ``matches`` of a block's items in every whole text.

    Null and empty texts match nothing.
    """
    shared = df.sparkSession.sparkContext.broadcast(items)
    least = LEAST_SIMILARITY * min(items.by_size, default=0)

    def worker() -> Callable[[pa.Array], list[pa.Array]]:
        hasher, block = Hasher(), shared.value

        def work(texts: pa.Array) -> list[pa.Array]:
            found: list[list[dict]] = [[] for _ in range(len(texts))]
            for words in chunks(texts, hasher, MARKS) if block.by_size or block.short else ():
                for i, match in block.search_short(words):
                    found[words.first + i].append(match)
                shingles = join_hashes(words.hashes, SHINGLE_WORDS)
                known = block.known(shingles)
                total = np.append(0, np.cumsum(known))
                first = np.minimum(words.bounds[:-1], len(shingles))
                last = np.clip(words.bounds[1:] - SHINGLE_WORDS + 1, first, len(shingles))
                for i in np.flatnonzero(total[last] - total[first] >= max(1, least)).tolist():
                    own = slice(first[i], last[i])
                    found[words.first + i] += block.search(shingles[own], known[own])
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64()), ("words", pa.int64())]))
            return [pa.array(found, kind)]

        return work

    return annotate(df, text, keep, f"matches {MATCHES}", worker)
