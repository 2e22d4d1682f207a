"""Dealing rows to shards by jump consistent hashing.

A row's key and the number of shards decide its shard, so no table of ranges is
kept anywhere.  When a shard is appended, a row either stays or moves into the
new shard, and only the new shard's fair share moves.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagledger.llm.arrow import annotate
from tagledger.session import kept


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0, of each 64-bit key.

    Every key draws a growing sequence of shard counts at which it moves, always
    into the shard that is new at that count; the last move below ``shards`` holds.
    """
    if shards < 1:
        raise ValueError("there must be a shard at least")
    state, shard, move = keys.astype(np.uint64), np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = move[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        share = 2.0**31 / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1)
        move[moving] = ((shard[moving] + 1) * share).astype(np.int64)
        moving = moving[move[moving] < shards]
    return shard.astype(np.int32)


def shard_of(key: Sequence[str], shards: int) -> Column:
    """The shard of each row by its ``key`` columns; only their hash leaves the JVM."""

    def deal(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump(hashes.to_numpy().view(np.uint64), shards))

    return F.pandas_udf(deal, "int")(F.xxhash64(*(F.col(f"`{c}`") for c in key)))


def write_shards(df: DataFrame, path: str, key: Sequence[str] = ("doc_id",), shards: int = 16) -> None:
    """Write whole rows as Parquet folders ``shard=<n>`` under ``path``.

    A shard is cut into files of even size, however many rows one key has.
    """
    dealt = df.withColumn("shard", shard_of(key, shards))
    dealt.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def place_rows(df: DataFrame, key: Sequence[str] = ("doc_id",), shards: int = 16) -> DataFrame:
    """Each row of ``df`` as struct ``row``, with its ``shard``, its ``slot`` there and ``grown_shard``.

    ``slot`` counts a shard's rows from 0 without gaps; ``grown_shard`` is the
    row's shard once there is one more.  Rows with equal keys share a shard and
    have slots of their own; null is a key like any other.  Leave long columns out.

    Tasks count their own rows of each shard, and the rows of earlier tasks are
    added to that, so no shard is ever gathered in one task.
    """
    hashes = "".join(df.columns) + "_hash"  # longer than any name in use
    keyed = df.withColumn(hashes, F.xxhash64(*(F.col(f"`{c}`") for c in key)))

    def worker() -> Callable[[pa.Array], list[pa.Array]]:
        task, counts = TaskContext.get().partitionId(), np.zeros(shards, np.int64)

        def work(hashed: pa.Array) -> list[pa.Array]:
            keys = hashed.to_numpy(zero_copy_only=False).view(np.uint64)
            shard = jump(keys, shards)
            order, own = np.argsort(shard, kind="stable"), np.bincount(shard, minlength=shards)
            place = np.empty(len(shard), np.int64)
            place[order] = np.arange(len(shard)) + np.repeat(counts - np.cumsum(own) + own, own)
            counts[:] += own
            return [pa.array(np.full(len(shard), task, np.int32)), pa.array(shard), pa.array(jump(keys, shards + 1)), pa.array(place)]

        return work

    made = annotate(keyed, hashes, df.columns, "task int, shard int, grown_shard int, place long", worker)
    rows = kept(made, "placed")  # tasks run once, so their counts hold
    ends = rows.groupBy("made.task", "made.shard").agg((F.max("made.place") + 1).alias("n"))
    earlier = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)  # one row per task
    before = ends.select("task", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    joined = rows.join(before, (F.col("made.task") == F.col("task")) & (F.col("made.shard") == before["shard"]))
    return joined.select("row", "made.shard", (F.col("made.place") + F.col("before")).alias("slot"), "made.grown_shard")
