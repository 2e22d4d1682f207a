"""Keeping one stored catalog under loads and removal requests, in the order in which they came.

All snapshots and requests are one load.  A request comes after some of the load's
snapshots and before the others, so the requests for a question or tag cut its time
into lives, each named by the ``seq`` of the first snapshot in it; what was stored
before the load belongs to life 0.  Then:

* a life begins empty, so its first valid listing inserts the target anew;
* a link needs both its parents in the lives that they have at its snapshot;
* a request finds its target if the life that it ends held it, and a link goes
  with the first removal of one of its parents after it.
"""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagledger.operators import keys, removal
from tagledger.operators.joins import sized_join
from tagledger.operators.numbering import number_rows
from tagledger.plans.sync import BY_LANDING, LoadPlan
from tagledger.session import Catalog, kept
from tagledger.sinks.parquet_store import ParquetCatalogStore

KINDS = {"question": "questions", "tag": "tags"}


def _text(column: str) -> Column:
    return F.col(column).cast("string")


class RemovalLoadPlan(LoadPlan):
    """A load of landed rows in landing order, with ``requests`` applied between its snapshots.

    A snapshot counts from its latest landing, a request from ``requested_at``; at
    the same instant the snapshot comes first.
    """

    def __init__(self, catalog: Catalog, raw: DataFrame, requests: DataFrame, now: datetime, **options):
        super().__init__(catalog, raw, now, order=BY_LANDING, **options)
        self.requests = requests

    @cached_property
    def asked(self) -> DataFrame:
        """Each request with its target as text, null if it can match nothing, and the ``life`` that begins after it."""
        requests = removal.targets(self.requests).select(
            F.unix_micros("requested_at").alias("at"), F.lit(True).alias("asks"), F.col("request_id").alias("event"), "kind",
            F.coalesce(_text("question_target"), "tag_target").alias("target"))
        snapshots = self.gate.where("passes").select(
            F.unix_micros("last_landed").alias("at"), F.lit(False).alias("asks"), F.col("snapshot_id").alias("event"))
        events = number_rows(
            requests.unionByName(snapshots, allowMissingColumns=True), ["at", "asks", "event"], "seq", f"{self.work}/events", counted=~F.col("asks"))
        return self._keep(events.where("asks").select("kind", "target", (F.col("seq") + 1).alias("life"), "at", F.col("event").alias("request_id")), "asked")

    @cached_property
    def removals(self) -> DataFrame:
        """One row per request that found its target: kind, target, life, at, request_id and restored_by.

        Of several requests that end the same life, the first one finds the target.
        ``restored_by`` is the snapshot that next inserted it, null if none did.
        """
        ends = self.asked.where("target IS NOT NULL").groupBy("kind", "target", "life").agg(F.min(F.struct("at", "request_id")).alias("turn"))
        # A target has no more lives than the load has snapshots.
        lives = Window.partitionBy("kind", "target").orderBy("life")
        ends = ends.withColumn("ended", F.coalesce(F.lag("life").over(lives), F.lit(0)))
        held = None
        for kind, name in KINDS.items():
            stored = self.catalog.table(name).select(_text("id").alias("target"), F.lit(0).cast("long").alias("life"), F.lit(None).cast("long").alias("snapshot_id"))
            rows = stored.unionByName(getattr(self, name).select(_text("id").alias("target"), "life", "snapshot_id")).withColumn("kind", F.lit(kind))
            held = rows if held is None else held.unionByName(rows)
        found = ends.join(held.select("kind", "target", F.col("life").alias("ended"), F.lit(True).alias("found")), ["kind", "target", "ended"], "left")
        found = found.join(held, ["kind", "target", "life"], "left")
        restored_by = F.first("snapshot_id", ignorenulls=True).over(lives.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        judged = found.select("kind", "target", "life", "turn.*", "found", restored_by.alias("restored_by"))
        return self._keep(judged.where("found").drop("found"), "removals")

    def _with_ends(self, rows: DataFrame, kind: str, column: str, ends: DataFrame, salt_by: str) -> DataFrame:
        """``rows`` with ``ends``: when the lives of the target named by ``column`` ended, in order; null if never."""
        ends = ends.where(F.col("kind") == kind).groupBy(F.col("target").alias("_target")).agg(
            F.sort_array(F.collect_set(F.struct("life", "at", "request_id"))).alias("ends"))
        return sized_join(rows.withColumn("_target", _text(column)), ends, ["_target"], "left", salt_by=F.col(salt_by)).drop("_target")

    def _with_life(self, rows: DataFrame, name: str, column: str = "id") -> DataFrame:
        """``rows`` with ``life``, that of their question or tag, or of their pair of both, at their snapshot."""
        now = F.coalesce(F.array_max(F.filter("ends.life", lambda life: life <= F.col("seq"))), F.lit(0))
        if name != "questions_tags":
            kind = next(k for k, n in KINDS.items() if n == name)
            first = self.asked.where("target IS NOT NULL").groupBy("kind", "target", "life").agg(
                F.lit(0).alias("at"), F.lit(0).alias("request_id"))  # one end a life, however often it is asked for
            return self._with_ends(rows, kind, column, first, "pos").withColumn("life", now).drop("ends")
        # A stored link may outlast requests for a parent that is missing, so only those that found theirs end a pair.
        for kind in KINDS:
            rows = self._with_ends(rows, kind, f"{kind}_id", self.removals, "pos").withColumn(f"{kind}_life", now).drop("ends")
        return rows.withColumn("life", F.greatest("question_life", "tag_life")).drop("question_life", "tag_life")

    def _absent(self, name: str, stored: DataFrame, candidates: DataFrame, ids: list[str], values: list[str]) -> DataFrame:
        first_life = stored.withColumn("life", F.lit(0).cast("long"))
        return keys.insert_if_absent(first_life, self._with_life(candidates, name), [*ids, "life"], "pos", values)

    def _parent_exists(self, children: DataFrame, name: str, child_key: str, **options) -> DataFrame:
        def key(column: str, life: Column) -> Column:
            return F.struct(F.col(column).alias("id"), life.alias("life"))

        stored = self.catalog.table(name).select("id").dropna().select(key("id", F.lit(0).cast("long")).alias("id"))
        inserted = getattr(self, name).select(key("id", F.col("life")).alias("id"), "pos")
        children = self._with_life(children, name, child_key).withColumn("_parent", key(child_key, F.col("life")))
        return keys.parent_exists(children, stored, inserted, "id", "_parent", "pos", **options).drop("_parent", "life")

    @cached_property
    def outcome(self) -> DataFrame:
        """One row per request: request_id, status, links_removed and restored_by."""
        stored = self.catalog.questions_tags.select("id", "question_id", "tag_id", F.lit(0).cast("long").alias("seq"))
        links = stored.unionByName(self.links.select("id", "question_id", "tag_id", "seq"))
        for kind in KINDS:
            after = F.filter("ends", lambda end: end.life > F.col("seq"))
            links = self._with_ends(links, kind, f"{kind}_id", self.removals, "id").withColumn(f"{kind}_end", F.get(after, F.lit(0))).drop("ends")
        end = F.least("question_end", "tag_end")  # skips nulls
        counts = links.select(end.alias("end")).where("end IS NOT NULL").groupBy("end.request_id").agg(F.count(F.lit(1)).alias("links_removed"))
        applied = self.removals.select("request_id", F.lit("applied").alias("status"), "restored_by")
        found = self.asked.select("request_id").join(applied, "request_id", "left").join(counts, "request_id", "left")
        return found.select(
            "request_id", F.coalesce("status", F.lit("not_found")).alias("status"),
            F.coalesce("links_removed", F.lit(0)).cast("long").alias("links_removed"), "restored_by")


def sync_with_requests(store: ParquetCatalogStore, raw: DataFrame, requests: DataFrame, now: datetime, **options) -> DataFrame:
    """Apply landed snapshots and removal requests to the store in time order, as one run.

    Readers see all of it or nothing, and a run repeated with the same ``now`` takes
    the place of the one before.  Returns one row per request: request_id, status
    (applied or not_found), links_removed and restored_by, the snapshot whose load
    next inserted the deleted target.
    """
    plan = RemovalLoadPlan(store.base_for(now), raw, requests, now, **options)
    try:
        store.write_load(plan, now)
        return kept(plan.outcome, "sync-with-removals")
    finally:
        plan.release()
