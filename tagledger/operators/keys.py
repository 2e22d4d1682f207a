"""Key operations that the stored tables' constraints performed: insert if
absent, foreign keys checked at insert time, cascading deletes.

Parquet tables carry no constraints, so each is expressed with joins and
aggregates over explicit positions.  A position is a struct that compares field
by field, so ``min`` over it picks the first occurrence in load order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagledger.operators.joins import sized_join


def first_by_position(candidates: DataFrame, keys: list[str], pos: str, values: list[str]) -> DataFrame:
    """Per key, the values of the candidate at the smallest position.

    An aggregate of ``min(struct(pos, values...))``: partial aggregation keeps
    one row per key per task before the shuffle, so a hot key never piles up.
    """
    first = candidates.groupBy(*keys).agg(F.min(F.struct(F.col(pos).alias("_pos"), *values)).alias("_first"))
    return first.select(*keys, F.col("_first._pos").alias(pos), *(F.col(f"_first.{v}").alias(v) for v in values))


def insert_if_absent(
    existing: DataFrame, candidates: DataFrame, keys: list[str], pos: str, values: list[str], existing_keys: list[str] | None = None
) -> DataFrame:
    """New rows: the first candidate per key whose key is not stored yet (first write wins)."""
    first = first_by_position(candidates, keys, pos, values)
    stored = existing.select(*(F.col(e).alias(k) for e, k in zip(existing_keys or keys, keys))).dropna()
    return first.join(stored, keys, "left_anti")


def parent_exists(
    children: DataFrame,
    stored_keys: DataFrame,
    inserted: DataFrame,
    key: str,
    child_key: str,
    pos: str,
    strictly_before: bool,
    flag: str,
    skewed: bool = False,
    salt_by: Column | None = None,
) -> DataFrame:
    """Flag whether each child's parent exists when the child is written.

    A parent exists if it was stored before the load, or was inserted by this
    load at a position before the child's (``strictly_before``) or not after it.
    ``stored_keys`` has column ``key``; ``inserted`` has ``key`` and ``pos``.
    A skewed child key (a popular tag) joins through ``sized_join``.
    """
    stored = stored_keys.select(F.col(key).alias("_pk")).dropna()  # a primary key: unique
    parents = (
        stored.select("_pk", F.lit(True).alias("_hit"), F.lit(None).cast(inserted.schema[pos].dataType).alias("_ppos"))
        .unionByName(inserted.select(F.col(key).alias("_pk"), F.lit(True).alias("_hit"), F.col(pos).alias("_ppos")))
    )
    keyed = children.withColumn("_pk", F.col(child_key))
    if skewed:
        joined = sized_join(keyed, parents, ["_pk"], "left", salt_by=salt_by)
    else:
        joined = keyed.join(parents, ["_pk"], "left")
    before = F.col("_ppos") < F.col(pos) if strictly_before else F.col("_ppos") <= F.col(pos)
    found = F.coalesce(F.col("_hit"), F.lit(False)) & (F.col("_ppos").isNull() | before)
    return joined.withColumn(flag, found).drop("_pk", "_hit", "_ppos")


def cascade_delete(children: DataFrame, removed: DataFrame, child_key: str, key: str = "id") -> DataFrame:
    """Children left after deleting the ``removed`` parents; a null child key stays."""
    gone = removed.select(F.col(key).alias("_gone")).dropna().distinct()
    kept = children.join(gone, F.col(child_key) == F.col("_gone"), "left_anti")
    return kept
