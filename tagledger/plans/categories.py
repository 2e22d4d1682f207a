"""Loading an API that is fetched category by category into one catalog.

A snapshot is one fetch of one category, named by ``snapshot_id`` and ``category``
together.  Its total counts the category only, so each category has a checkpoint
of its own, which the store carries from load to load.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagledger.functions import clock
from tagledger.operators import checkpoint as cp
from tagledger.plans.sync import LoadPlan
from tagledger.session import Catalog
from tagledger.sinks.parquet_store import ParquetCatalogStore
from tagledger.sources.landed import tell_copies_apart


class CategoryLoadPlan(LoadPlan):
    """A load of landed rows that have a ``category``, in order of snapshot_id, then category.

    ``checkpoints`` has the stored ``total`` of each ``category`` loaded before.
    """

    by_category = True

    def __init__(self, catalog: Catalog, raw: DataFrame, checkpoints: DataFrame, now: datetime, **options):
        fetch = F.struct(F.col("snapshot_id").cast("long").alias("snapshot_id"), "category")
        super().__init__(catalog, tell_copies_apart(raw).withColumn("snapshot_id", fetch).drop("category"), now, **options)
        self.checkpoints = checkpoints

    def with_category(self, df: DataFrame) -> DataFrame:
        return df.withColumns({"category": F.col("snapshot_id.category"), "snapshot_id": F.col("snapshot_id.snapshot_id")})

    @cached_property
    def gate(self) -> DataFrame:
        good = self.health.filter("good").select("snapshot_id", "total")
        return cp.category_gate(good, self.checkpoints, self.work)


def sync_categories(store: ParquetCatalogStore, raw: DataFrame, now: datetime, **options) -> DataFrame:
    """Apply the fetches of ``raw`` that no other run of the store took; returns one row for each of them."""
    run = clock.run_tag(now)
    taken = store.runs(exclude_run=run).where(F.col("category").isNotNull()).select("category", "snapshot_id").distinct()
    new = tell_copies_apart(raw).join(taken, ["category", "snapshot_id"], "left_anti")
    plan = CategoryLoadPlan(store.base_for(now), new, store.checkpoints(exclude_run=run), now, **options)
    try:
        return store.write_load(plan, now)
    finally:
        plan.release()
