"""Near-duplicate texts by SimHash fingerprints and pigeonhole blocks.

A fingerprint is cut into more blocks than bits may differ.  Two close
fingerprints then agree in all but ``max_bits`` blocks, so they meet under at
least one choice of agreeing blocks, and their distance is verified there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagledger.llm.arrow import annotate
from tagledger.llm.components import components
from tagledger.llm.words import text_buffers

SEED = 42


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's word shingles."""
    words = text.lower().split()  # bytes: lower-cases A-Z and splits at ASCII white space only
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)), strict=False)) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.dtype("<u8"), n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 14):
        ones += np.unpackbits(hashes[at : at + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def fingerprints(df: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), shingle_words: int = 3) -> DataFrame:
    """The ``keep`` columns and the ``fingerprint`` (long) of every whole text; null and empty texts have 0."""

    def worker() -> Callable[[pa.Array], list[pa.Array]]:
        def work(texts: pa.Array) -> list[pa.Array]:
            data, offsets = text_buffers(texts)
            raw, ends = data.tobytes(), offsets.tolist()
            prints = [fingerprint(raw[a:b], shingle_words) for a, b in zip(ends, ends[1:], strict=False)]
            return [pa.array(np.array(prints, np.uint64).view(np.int64))]

        return work

    return annotate(df, text, keep, "fingerprint long", worker).select("row.*", "made.*")


def nearest_root(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint of a bucket, the index of the first one it is linked to, directly or by others."""
    root = np.arange(len(prints))
    left = root.copy()
    while len(left):
        first, left = left[0], left[1:]
        reached = prints[first : first + 1]
        while len(reached) and len(left):
            near = np.zeros(len(left), bool)
            for one in reached:
                near |= np.bitwise_count(prints[left] ^ one) <= max_bits
            root[left[near]] = first
            reached, left = prints[left[near]], left[~near]
    return root


def close_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints within ``max_bits`` bits.

    ``prints`` has one row per distinct ``fingerprint``.  A bucket holds distinct
    64-bit values only, and yields fewer links than members, however many pairs
    are close.
    """
    blocks = max_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [reduce(int.__or__, (((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in kept)) for kept in combinations(range(blocks), blocks - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.struct(F.lit(i).alias("choice"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)))
    buckets = (
        prints.select("fingerprint", F.explode(keys).alias("key"))
        .groupBy("key").agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
        .where(F.size("members") > 1).select("members")
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            members = batch.column(0)
            ends, values = members.offsets.to_numpy().tolist(), members.values.to_numpy()
            for start, end in zip(ends, ends[1:], strict=False):
                own = values[start:end]
                root = nearest_root(own, max_bits)
                hangs = root != np.arange(len(own))
                a.append(own[hangs])
                b.append(own[root[hangs]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return buckets.mapInArrow(link, "a long, b long").distinct()


def near_duplicates(df: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Texts whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest id that links lead to, the row's own
    included.  Null and empty texts share fingerprint 0.  Repeated rows stay.  A
    null id gets its component's smallest id, null if there is none.
    """
    rows = fingerprints(df, text, (doc_id,), shingle_words).toDF("doc_id", "fingerprint").checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = components(close_links(prints.select("fingerprint"), max_bits))
    joined = prints.join(roots, prints.fingerprint == roots.node, "left").select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    ids = joined.groupBy("root").agg(F.min("least").alias("component_id"))
    named = joined.join(ids, "root").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
