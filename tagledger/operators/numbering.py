"""Numbering and looking back over whole tables, without gathering them in one task.

Rows are cut into ranges of their order and written down.  A small table with
one row per range then carries what comes before each range over its boundary.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagledger.session import kept


def in_ranges(rows: DataFrame, order: list[str], root: str | None = None) -> DataFrame:
    """``rows`` kept with ``_range``, the number of their range; a greater range holds later rows."""
    placed = rows.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    return kept(placed, "ranges-" + "-".join(order), root)


def number_rows(
    rows: DataFrame, order: list[str], name: str, root: str | None = None, counted: Column | None = None
) -> DataFrame:
    """Add ``name``: 1, 2, ... in ``order``, whose columns together are unique; nulls come first.

    With ``counted``, only rows for which it holds are counted: ``name`` tells how
    many of them there are up to each row.
    """
    one = F.lit(1) if counted is None else F.when(counted, 1)
    placed = in_ranges(rows, order, root)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    counts = placed.groupBy("_range").agg(F.count(one).alias("_n"))
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = placed.join(F.broadcast(offsets), "_range")
    return numbered.withColumn(name, F.count(one).over(within) + F.col("_offset")).drop("_range", "_offset")


def with_previous(rows: DataFrame, order: list[str], columns: dict[str, str], name: str = "_n", root: str | None = None) -> DataFrame:
    """Number ``rows`` as ``name`` and add columns of the row before: {column: its new name}."""
    root = f"{root}/previous" if root else None
    numbered = kept(number_rows(rows, order, name, root), "numbered", root)
    before = numbered.select((F.col(name) + 1).alias(name), *(F.col(c).alias(new) for c, new in columns.items()))
    return numbered.join(before, name, "left")
