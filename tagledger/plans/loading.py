"""Running loads against a Parquet catalog store: batch, backfill and retry."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagledger import schemas
from tagledger.functions import clock
from tagledger.operators import checkpoint as cp
from tagledger.operators.joins import sized_join
from tagledger.plans.report_upkeep import StoredReport
from tagledger.plans.sync import APPEND, BY_SNAPSHOT, LoadPlan
from tagledger.session import Catalog, new_work_dir
from tagledger.sinks.parquet_store import ParquetCatalogStore
from tagledger.sources.landed import tell_copies_apart
from tagledger.sources.paged import FetchPage, fetch_snapshot


def sync_store(
    store: ParquetCatalogStore,
    raw: DataFrame,
    now: datetime,
    checkpoint: str = cp.OLDEST,
    links: str = APPEND,
    order: str = BY_SNAPSHOT,
    on_written: Callable[[str], None] | None = None,
) -> DataFrame:
    """Apply the landed rows ``raw`` to ``store``; returns the per-snapshot summary.

    Running it again with the same ``now`` after a failure takes the place of the
    failed attempt, so the store ends as after one clean run.
    """
    plan = LoadPlan(store.base_for(now), raw, now, checkpoint=checkpoint, links=links, order=order)
    try:
        return store.write_load(plan, now, on_written)
    finally:
        plan.release()


def sync_with_report(store: ParquetCatalogStore, report: StoredReport, raw: DataFrame, now: datetime, **options) -> DataFrame:
    """``sync_store``, and bring the stored report up to date; returns the report rows that changed."""
    plan = LoadPlan(store.base_for(now), raw, now, **options)
    try:
        store.write_load(plan, now)
        return report.update(plan, store.last_load())
    finally:
        plan.release()


def sync_new(
    store: ParquetCatalogStore, raw: DataFrame, now: datetime, before: datetime | None = None, **options
) -> DataFrame:
    """Apply the snapshots of ``raw`` that no other run of the store took; returns their summary.

    With ``before``, only snapshots whose last page had landed by then are taken,
    and the rest is left for a later run.
    """
    taken = store.runs(exclude_run=clock.run_tag(now)).select("snapshot_id").distinct()
    new = raw.groupBy("snapshot_id").agg(F.unix_micros(F.max("landed_at")).alias("last"))
    if before is not None:
        new = new.where(F.col("last") < round(clock.as_utc(before).timestamp() * 1_000_000))
    new = new.join(taken, "snapshot_id", "left_anti").select("snapshot_id")
    return sync_store(store, sized_join(tell_copies_apart(raw), new, ["snapshot_id"], "left_semi"), now, **options)


def fetch_and_sync(
    store: ParquetCatalogStore, fetch_page: FetchPage, snapshot_id: int, now: datetime, **options
) -> DataFrame:
    """Fetch the whole catalog from the paged API, then gate it and load it into ``store``.

    ``options`` are those of ``sources.paged.read_pages``.  If a page can't be
    fetched, an error is raised and nothing is stored.
    """
    return sync_store(store, fetch_snapshot(store.spark, fetch_page, snapshot_id, **options), now)


def open_store(spark: SparkSession, root: str, catalog: Catalog) -> ParquetCatalogStore:
    """The store at ``root`` as earlier runs left it; a new one starts from ``catalog``."""
    store = ParquetCatalogStore(spark, root)
    if store.is_new():
        store.attach(catalog)
    return store


def new_store(
    spark: SparkSession, catalog: Catalog, name: str = "catalog", root: str | None = None, copy: bool = True
) -> ParquetCatalogStore:
    """A store in a fresh shared folder that starts from ``catalog`` as load 0.

    ``copy=False`` attaches the stored tables where they are, so only the
    additions of later loads are written.
    """
    store = ParquetCatalogStore(spark, root or new_work_dir(spark, name))
    if copy:
        store.initialize(catalog)
    else:
        store.attach(catalog)
    return store


def empty_catalog(spark: SparkSession, now: datetime) -> Catalog:
    """Freshly created tables: no rows, and records seeded with one row of total 0."""
    empty = {n: spark.createDataFrame([], schemas.TABLES[n]) for n in ("questions", "tags", "questions_tags")}
    seed = spark.range(1).select(
        F.lit(1).cast("long").alias("id"), F.lit(0).alias("total"), clock.stamp(now).alias("created_at")
    )
    return Catalog(records=seed, **empty)
