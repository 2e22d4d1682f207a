"""Jobs of the daily load: the load itself and each of its steps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagledger.functions.clock import CATALOG_OFFSET_HOURS
from tagledger.jobs import DEFAULT_NOW
from tagledger.operators import checkpoint as cp
from tagledger.operators import report
from tagledger.plans import loading, removals
from tagledger.plans.report_upkeep import StoredReport
from tagledger.plans.sync import APPEND, DISTINCT, LoadPlan
from tagledger.session import new_work_dir, read_catalog, read_landed, read_table

CATALOG_ZONE = timezone(timedelta(hours=CATALOG_OFFSET_HOURS))
RUN_TIMES = tuple(datetime(2026, month, day, tzinfo=CATALOG_ZONE) for month, day in ((6, 21), (7, 11), (8, 10)))

def _plan(spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW, **options):
    return LoadPlan(read_catalog(spark, folder), read_landed(spark, folder), now, **options)


def daily_sync(spark: SparkSession, folder: str, store_root: str, now: datetime) -> DataFrame:
    """One scheduled load into the lasting store at ``store_root``: what landed since its last run.

    The first run makes the store and attaches the folder's stored tables.
    Returns one row per snapshot taken by this run.
    """
    store = loading.open_store(spark, store_root, read_catalog(spark, folder))
    return loading.sync_new(store, read_landed(spark, folder), now)


def catalog_sync_next_runs(spark: SparkSession, folder: str, run_times: Sequence[datetime] = RUN_TIMES) -> DataFrame:
    """Repeat the scheduled load on one store, as on several days.

    Each run opens the store anew and takes the snapshots that had landed by its
    time and that no earlier run took; the last run takes all the rest.  Returns
    one row per snapshot: the number of its run, its status and what it added.
    """
    root, raw = new_work_dir(spark, "next-runs"), read_landed(spark, folder)
    summaries = []
    for n, now in enumerate(run_times, start=1):
        store = loading.open_store(spark, root, read_catalog(spark, folder))
        summary = loading.sync_new(store, raw, now, before=now if n < len(run_times) else None)
        summaries.append(summary.select("snapshot_id", F.lit(n).alias("run"), *summary.columns[1:]))
    return reduce(DataFrame.unionByName, summaries)


def catalog_sync(spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Apply every landed snapshot to the stored catalog and write the additions.

    The stored tables are attached in place as load 0 of a new Parquet store in
    the shared folder; each loaded snapshot's additions and rejects are written
    after it.  Returns one row per snapshot: status and counts of what it added.
    """
    store = loading.new_store(spark, read_catalog(spark, folder), copy=False)
    return loading.sync_store(store, read_landed(spark, folder), now)


def catalog_backfill(spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Rebuild a catalog from nothing: create and seed empty tables, then replay every snapshot."""
    store = loading.new_store(spark, loading.empty_catalog(spark, now), name="backfill")
    return loading.sync_store(store, read_landed(spark, folder), now)


def sync_then_report(spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Load all landed snapshots with the defaults, write them, then report from the written catalog."""
    store = loading.new_store(spark, read_catalog(spark, folder), copy=False)
    loading.sync_store(store, read_landed(spark, folder), now)
    cat = store.read()
    return report.question_tag_report(cat.questions, cat.tags, cat.questions_tags)


def report_change_between_loads(spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Which questions' one-name-per-pair report rows a load adds, removes or changes."""
    before_cat = read_catalog(spark, folder)
    store = loading.new_store(spark, before_cat, copy=False)
    loading.sync_store(store, read_landed(spark, folder), now)
    after_cat = store.read()
    before = report.report_distinct_tags(before_cat.questions, before_cat.tags, before_cat.questions_tags)
    after = report.report_distinct_tags(after_cat.questions, after_cat.tags, after_cat.questions_tags)
    return report_diff(before, after)


def report_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    b = before.select("question_id", *(F.col(c).alias(f"b_{c}") for c in ("title", "slug", "difficulty", "tags")), F.lit(True).alias("in_b"))
    a = after.select("question_id", *(F.col(c).alias(f"a_{c}") for c in ("title", "slug", "difficulty", "tags")), F.lit(True).alias("in_a"))
    both = b.join(a, b["question_id"].eqNullSafe(a["question_id"]), "full")
    qid = F.coalesce(b["question_id"], a["question_id"])
    same = F.lit(True)
    for c in ("title", "slug", "difficulty", "tags"):
        same = same & F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))
    change = (
        F.when(F.col("in_a").isNull(), F.lit("removed"))
        .when(F.col("in_b").isNull(), F.lit("added"))
        .when(~same, F.lit("changed"))
    )
    return both.select(qid.alias("question_id"), change.alias("change"), F.col("b_tags").alias("tags_before"),
                       F.col("a_tags").alias("tags_after")).filter(F.col("change").isNotNull())


def parquet_catalog_write(spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Write each loaded snapshot's additions as its own load folder; rows per (table, load_id)."""
    store = loading.new_store(spark, read_catalog(spark, folder), name="parquet-catalog")
    loading.sync_store(store, read_landed(spark, folder), now)
    return store.load_counts()


def store_compaction(spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Load every snapshot into a store, then merge all its loads into one; loads merged and rows per table."""
    store = loading.new_store(spark, read_catalog(spark, folder), name="compaction")
    loading.sync_store(store, read_landed(spark, folder), now)
    return store.compact()


def sync_with_removals(spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Apply snapshots and removal requests to one store in time order; what became of each request."""
    store = loading.new_store(spark, read_catalog(spark, folder), name="removals-catalog", copy=False)
    return removals.sync_with_requests(store, read_landed(spark, folder), read_table(spark, folder, "removal_requests"), now)


def report_upkeep(spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """The rows of the stored one-name-per-pair report that each loaded snapshot adds or changes."""
    catalog = read_catalog(spark, folder)
    store, report_ = loading.new_store(spark, catalog, copy=False), StoredReport(spark, new_work_dir(spark, "report"))
    report_.start(catalog)
    return loading.sync_with_report(store, report_, read_landed(spark, folder), now)


class InjectedFailure(RuntimeError):
    """Raised on purpose to stop a load between two table writes."""


def catalog_load_retry(spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW, fail_after: str = "questions_tags") -> DataFrame:
    """Stop a load right after one of its table writes, then run it again with the same ``now``.

    The retry ignores the failed run's uncommitted folders and rewrites them,
    so the store and summary equal those of one clean run.
    """
    store = loading.new_store(spark, read_catalog(spark, folder), name="retry", copy=False)
    raw = read_landed(spark, folder)

    def fail(table: str) -> None:
        if table == fail_after:
            raise InjectedFailure(f"stopped after writing {table}")

    try:
        loading.sync_store(store, raw, now, on_written=fail)
    except InjectedFailure:
        pass
    return loading.sync_store(store, raw, now)


def _gate(spark: SparkSession, folder: str, checkpoint: str) -> DataFrame:
    return _plan(spark, folder, checkpoint=checkpoint).gate.select("snapshot_id", "total", "passes")


def change_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Per good snapshot: whether total - 1 differs from the oldest checkpoint."""
    return _gate(spark, folder, cp.OLDEST)


def change_gate_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Per good snapshot in snapshot_id order: whether it changes the running checkpoint."""
    return _gate(spark, folder, cp.LATEST)


def checkpoint_append(spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """The checkpoint log after a default load: stored rows plus one row per applied snapshot."""
    plan = _plan(spark, folder, now)
    stored = read_catalog(spark, folder).records
    return stored.unionByName(plan.records.select("id", "total", "created_at"))


def insert_questions(spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Questions a default load inserts: new ids, first valid occurrence wins."""
    return _plan(spark, folder, now).questions.select("id", "title", "slug", "difficulty", "created_at", "updated_at")


def insert_tags(spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Tags a default load inserts: new ids, first valid name wins."""
    return _plan(spark, folder, now).tags.select("id", "name", "created_at", "updated_at")


def _links(plan) -> DataFrame:
    return plan.links.select("snapshot_id", "q_pos", "t_pos", "question_id", "tag_id", "created_at")


def insert_links_append(spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Links a default load appends: every accepted mention, repeats included."""
    return _links(_plan(spark, folder, now, links=APPEND))


def insert_links_distinct(spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Links the opt-in distinct load appends: each new pair once."""
    return _links(_plan(spark, folder, now, links=DISTINCT))


def link_surrogate_ids(spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Serial ids of the appended links, rising with position after the stored maximum."""
    return _plan(spark, folder, now).links.select("snapshot_id", "q_pos", "t_pos", "id")


def foreign_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each link candidate with missing_question / missing_tag at the moment it is written."""
    fk = _plan(spark, folder).link_checks
    return fk.select("snapshot_id", "q_pos", "t_pos", F.col("link_question_id").alias("question_id"),
                     F.col("link_tag_id").alias("tag_id"), F.col("fk_reason").alias("reason"))


def reject_rows(spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Every row a default load could not store, written to the rejects table."""
    store = loading.new_store(spark, read_catalog(spark, folder), name="rejects", copy=False)
    loading.sync_store(store, read_landed(spark, folder), now)
    return store.rejects().drop("run", "category")


def reject_summary(spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Rejects of a default load per (target, reason), with an example key."""
    rejects = _plan(spark, folder, now).rejects
    return summarize_rejects(rejects)


def summarize_rejects(rejects: DataFrame) -> DataFrame:
    first = F.min(F.struct(
        F.col("snapshot_id").isNotNull().alias("a"), "snapshot_id",
        F.col("q_pos").isNotNull().alias("b"), "q_pos",
        F.col("t_pos").isNotNull().alias("c"), "t_pos", "key"))
    return rejects.groupBy("target", "reason").agg(
        F.count(F.lit(1)).alias("rejects"),
        F.countDistinct("snapshot_id").alias("snapshots"),
        first.getField("key").alias("example_key"),
    )


def audit_timestamps(spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Each row a default load adds, with the created_at / updated_at it is stamped with."""
    plan = _plan(spark, folder, now)
    parts = [
        plan.questions.select(F.lit("questions").alias("table"), F.col("id").cast("string").alias("row_key"), "created_at", "updated_at"),
        plan.tags.select(F.lit("tags").alias("table"), F.col("id").alias("row_key"), "created_at", "updated_at"),
        plan.links.select(F.lit("questions_tags").alias("table"),
                          F.concat_ws("/", "snapshot_id", "q_pos", "t_pos").alias("row_key"), "created_at", "updated_at"),
        plan.records.select(F.lit("records").alias("table"), F.col("snapshot_id").cast("string").alias("row_key"),
                            "created_at", F.lit(None).cast("timestamp_ntz").alias("updated_at")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


