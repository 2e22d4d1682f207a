"""Nearest neighbours by inner product, exact, as a block matrix join.

Both sides are packed into tiles of vectors with 8-bit codes.  The product of two
tiles' codes gives every pair's inner product within a known error.  Pairs whose
upper bound falls short of a query's k-th best lower bound can't be among its
nearest; the others are computed from the original vectors in double precision.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TILE_ROWS = 4096
#: Queries whose nearest so far a task holds, before it passes them on.
MOST_HEAPS = 100_000
TILE = "size int, ids binary, vectors binary"


def pack(ids: np.ndarray, vectors: np.ndarray) -> tuple[int, bytes, bytes]:
    return vectors.shape[1], ids.astype("<i8").tobytes(), vectors.astype("<f4").tobytes()


def usable(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of a batch by vector size, without those that are null or zero, or hold null or non-finite components."""
    ids, vectors = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1)
    sizes = np.diff(vectors.offsets.to_numpy())
    sizes[~np.asarray(vectors.is_valid())] = 0
    flat, starts = vectors.values.to_numpy(zero_copy_only=False), vectors.offsets.to_numpy()[:-1]  # null components become NaN
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        own = flat[starts[rows][:, None] + np.arange(size)].astype(np.float32)
        good = np.isfinite(own).all(1) & own.any(1)
        yield ids[rows][good], own[good]


def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        made = [pack(ids[a : a + TILE_ROWS], v[a : a + TILE_ROWS]) for ids, v in usable(batch) for a in range(0, len(ids), TILE_ROWS)]
        yield pa.RecordBatch.from_arrays([pa.array([m[i] for m in made], t) for i, t in enumerate((pa.int32(), pa.binary(), pa.binary()))], ["size", "ids", "vectors"])


class Tile:
    """A tile with its vectors' codes, scales, lengths and coding errors."""

    def __init__(self, size: int, ids: bytes, vectors: bytes):
        self.ids, self.vectors = np.frombuffer(ids, "<i8"), np.frombuffer(vectors, "<f4").reshape(-1, size)
        exact = self.vectors.astype(np.float64)
        scale = np.abs(exact).max(1, keepdims=True) / 127
        self.codes = np.rint(exact / scale).astype(np.int8)
        coded = self.codes * scale
        self.scale, self.coded = scale[:, 0], np.linalg.norm(coded, axis=1)
        self.length, self.error = np.linalg.norm(exact, axis=1), np.linalg.norm(exact - coded, axis=1)

    def least_copies(self, k: int) -> "Tile":
        """Without vectors of which ``k`` copies with smaller ids are there: ties go to smaller ids."""
        order = np.argsort(self.ids, kind="stable")
        rows = np.ascontiguousarray(self.vectors[order]).view(np.dtype((np.void, self.vectors.strides[0])))[:, 0]
        _, first, copy = np.unique(rows, return_index=True, return_inverse=True)
        if len(first) == len(rows):
            return self
        by_copy = np.argsort(copy, kind="stable")
        nth = np.empty(len(rows), np.int64)
        sizes = np.bincount(copy)
        nth[by_copy] = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        keep = np.sort(order[nth < k])
        return Tile(*pack(self.ids[keep], self.vectors[keep]))


def nearest(queries: Tile, others: Tile, k: int) -> Iterator[tuple[int, int, float]]:
    """(query id, other id, inner product) of each query's ``k`` nearest in the other tile, its own id left out."""
    others = others.least_copies(k + 1)
    codes = others.codes.T.astype(np.float32)  # sums of products of codes stay exact in single precision up to 1,000 components
    for a in range(0, len(queries.ids), 256):
        rows = slice(a, a + 256)
        about = (queries.codes[rows].astype(np.float32) @ codes) * queries.scale[rows, None] * others.scale
        error = (queries.length[rows, None] * others.error + queries.error[rows, None] * others.coded) * (1 + 1e-6) + 1e-6 * queries.length[rows, None] * others.length
        about[queries.ids[rows, None] == others.ids] = -np.inf
        low = about - error
        limit = np.partition(low, -k, axis=1)[:, -k, None] if low.shape[1] > k else np.full((len(low), 1), -np.inf)
        query, other = np.nonzero((about + error >= limit) & (about > -np.inf))
        exact = (queries.vectors[rows][query].astype(np.float64) * others.vectors[other]).sum(1)
        cut = np.searchsorted(query, np.arange(len(low) + 1))
        for i, (b, e) in enumerate(zip(cut, cut[1:], strict=False)):
            best = heapq.nsmallest(k, zip((-exact[b:e]).tolist(), others.ids[other[b:e]].tolist(), strict=True))
            yield from ((int(queries.ids[a + i]), v, -s) for s, v in best)


def nearest_neighbours(df: DataFrame, is_query: str, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` nearest rows of every row that ``is_query`` selects.

    ``is_query`` is a SQL condition on the id.  Nearest is the largest inner
    product; ties go to the smaller id.  Rows without an id or a usable vector take
    no part; a repeated id stands for the smallest of its vectors.  Vectors of
    different sizes aren't compared.
    """
    spark = df.sparkSession
    rows = df.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<float>").alias("vector")).where("vec_id is not null")
    rows = rows.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    asked = rows.where(F.expr(is_query.replace(vec_id, "vec_id")))
    # each query tile meets each candidate tile in one of the deals
    deals = int(spark.conf.get("spark.sql.shuffle.partitions"))
    left = asked.repartition(asked.count() // TILE_ROWS + 1).mapInArrow(tiles, TILE)
    left = left.select(F.struct("size", "ids", "vectors").alias("q"), F.explode(F.sequence(F.lit(0), F.lit(deals - 1))).alias("deal"))
    right = rows.mapInArrow(tiles, TILE).select(F.struct("size", "ids", "vectors").alias("c"), F.pmod(F.xxhash64("ids"), F.lit(deals)).cast("int").alias("deal"))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = {}

        def merged() -> pa.RecordBatch:
            found = [(q, -v, s) for q, heap in heaps.items() for s, v in heap]
            heaps.clear()
            return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.float64()))], ["query_id", "vec_id", "score"])

        for batch in batches:
            for row in batch.to_pylist():
                for query, other, score in nearest(Tile(**row["q"]), Tile(**row["c"]), k):
                    heap = heaps.setdefault(query, [])
                    (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -other))
                if len(heaps) > MOST_HEAPS:
                    yield merged()
        yield merged()

    pairs = left.join(right, (left.deal == right.deal) & (left.q.size == right.c.size)).select("q", "c")
    found = pairs.mapInArrow(multiply, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
