"""Joins against a side whose size is checked before it is broadcast.

A dimension such as the tag table is small today but is not guaranteed to
stay small, and the link rows that join to it are heavily skewed (one tag id can
hold a large share of all links).  ``sized_join`` broadcasts the small side only
when the optimizer's size estimate or a bounded row count proves it small;
beyond the bound it salts the skewed key so that no single task receives a hot
key's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 2_000_000
# Most bytes of text and numbers, written out, that a counted side may have.
COUNTED_BYTES = 256 * 1024 * 1024
# Plan-time size under which a side is broadcast without counting it.
BROADCAST_BYTES = 8 * 1024 * 1024
SALT_BUCKETS = 64


def estimated_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of ``df`` (from file sizes and operators), if available."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return None


def fits(df: DataFrame, max_rows: int, max_bytes: int = BROADCAST_BYTES) -> bool:
    """True when ``df`` is known to be small.

    First the optimizer's size estimate, which costs no job; only when that
    is over ``max_bytes`` are the rows counted and measured (at most max_rows + 1).
    """
    est = estimated_bytes(df)
    if est is not None and est <= max_bytes:
        return True
    width = F.octet_length(F.to_json(F.struct(*df.columns)))
    rows, size = df.select(width.alias("width")).limit(max_rows + 1).agg(F.count("*"), F.sum("width")).first()
    return rows <= max_rows and (size or 0) <= COUNTED_BYTES


def sized_join(
    big: DataFrame,
    small: DataFrame,
    keys: list[str],
    how: str = "left",
    max_rows: int = BROADCAST_ROWS,
    salt_by: Column | None = None,
    buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Join ``big`` to ``small`` on equal ``keys``.

    ``small`` must be unique on ``keys``.  If it has at most ``max_rows`` rows it
    is broadcast (no shuffle of ``big``); otherwise both sides are salted: each
    ``big`` row gets a salt from ``salt_by`` (a well-spread column, hashed; by default
    the whole row) and
    ``small`` is replicated once per salt value.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    if fits(small, max_rows):
        return big.join(F.broadcast(small), keys, how)
    spread = salt_by if salt_by is not None else F.struct(*big.columns)  # a repeated task salts its rows alike
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(buckets)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_big.join(salted_small, keys + ["_salt"], how).drop("_salt")
