"""The checkpoint log and the change gate.

The load compares each snapshot's ``total - 1`` with a checkpoint read from
``records``.  By default the checkpoint is the *oldest* row (``"oldest"``),
which keeps the stored catalogs' established behaviour: the gate passes nearly
every snapshot.  ``"latest"`` is the opt-in correction that skips a snapshot
whose total did not change since the last loaded one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagledger.operators.joins import sized_join
from tagledger.operators.numbering import with_previous

OLDEST = "oldest"
LATEST = "latest"


def checkpoint_read(records: DataFrame, checkpoint: str = OLDEST) -> DataFrame:
    """One row, ``checkpoint`` INT: the total of the oldest (or newest) row, 0 if none.

    Oldest: earliest created_at (nulls last), ties by smallest id.  Newest:
    latest created_at (nulls last), ties by largest id.  A min/max of a struct is
    an aggregate, so it combines map-side instead of sorting the log.
    """
    if checkpoint == OLDEST:
        key = F.struct(F.col("created_at").isNull().alias("n"), "created_at", "id", "total")
        pick = F.min(key)
    elif checkpoint == LATEST:
        key = F.struct(F.col("created_at").isNotNull().alias("n"), "created_at", "id", "total")
        pick = F.max(key)
    else:
        raise ValueError(f"checkpoint must be {OLDEST!r} or {LATEST!r}")
    return records.agg(F.coalesce(pick.getField("total"), F.lit(0)).cast("int").alias("checkpoint"))


def checkpoint_history(records: DataFrame) -> DataFrame:
    """The log in the order the gate reads it, with the change from the previous row.

    Rows without created_at come last.
    """
    log = records.select("id", "total", "created_at", F.col("created_at").isNull().alias("_undated"))
    ordered = with_previous(log, ["_undated", "created_at", "id"], {"total": "_before"}, name="seq")
    return ordered.select("id", "total", "created_at", "seq", (F.col("total") - F.col("_before")).cast("int").alias("change"))


def change_gate(good: DataFrame, records: DataFrame, checkpoint: str = OLDEST, order: list[str] | None = None, root: str | None = None) -> DataFrame:
    """Decide for each good snapshot whether the load runs.

    ``good`` has one row per good snapshot with ``snapshot_id`` and ``total``.
    Oldest: pass when total - 1 differs from the oldest checkpoint, which the
    run's own appends never change.  Latest: walk the snapshots in ``order``;
    the checkpoint after any snapshot equals its total - 1 (a passing snapshot
    sets it, a skipped one already equals it), so a snapshot passes when its
    total differs from the previous snapshot's, and the first compares with the
    newest stored row.
    """
    value = F.lit(checkpoint_read(records, checkpoint).first()[0]).cast("long")
    if checkpoint == LATEST:
        walked = with_previous(good, order or ["snapshot_id"], {"total": "_before"}, root=root)
        passes = (F.col("total") - 1) != F.coalesce(F.col("_before") - 1, value)
        return walked.withColumn("passes", passes).select(*good.columns, "passes")
    return good.withColumn("passes", (F.col("total") - 1) != value)


def category_gate(good: DataFrame, stored: DataFrame, root: str | None = None) -> DataFrame:
    """``change_gate`` with a checkpoint for each category, whatever the totals of others.

    ``good`` has a struct ``snapshot_id`` with the fetch's snapshot_id and category;
    ``stored`` has each ``category`` loaded before with its last ``total``.  As with
    the latest checkpoint, the one after any fetch equals its total - 1.
    """
    walked = with_previous(
        good.withColumn("_category", F.col("snapshot_id.category")), ["_category", "snapshot_id"],
        {"total": "_before", "_category": "_other"}, root=root)
    last = stored.select(F.col("category").alias("_category"), F.col("total").alias("_stored"))
    joined = sized_join(walked, last, ["_category"], "left", salt_by=F.col("snapshot_id"))
    checkpoint = F.when(F.col("_other") == F.col("_category"), F.col("_before") - 1).otherwise(F.coalesce("_stored", F.lit(0)))
    return joined.withColumn("passes", (F.col("total") - 1) != checkpoint).select(*good.columns, "passes")
