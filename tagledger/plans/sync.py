"""The daily load as one set-based plan over any number of landed snapshots.

Loading snapshots one at a time and rows one at a time gives results that
depend only on which occurrence of a key comes first.  Every element
therefore carries a position ``pos = (seq, q_pos, t_pos)`` where ``seq`` is the
snapshot's rank in apply order.  Then:

* first write wins  -> per key, the valid candidate with the smallest position,
  anti-joined against the stored keys;
* foreign keys      -> a link's question must be stored or inserted at a
  smaller position, its tag stored or inserted at a position not greater;
* serial ids        -> numbered in position order after the stored maximum.

Applying many snapshots in one plan gives the same rows as one run per
snapshot (apart from timestamps), while Spark partitions every step.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagledger.functions import clock
from tagledger.operators import checkpoint as cp
from tagledger.operators import elements as el
from tagledger.operators import keys
from tagledger.operators.numbering import number_rows
from tagledger.session import Catalog, delete_work_dir, kept, new_work_dir
from tagledger.sources import landed

APPEND = "append"
DISTINCT = "distinct"
BY_SNAPSHOT = "snapshot_id"
BY_LANDING = "landed"
ORDERS = {BY_SNAPSHOT: ["snapshot_id"], BY_LANDING: ["last_landed", "snapshot_id"]}


def _pos(t_pos=None):
    return F.struct(
        F.col("seq"),
        F.col("q_pos"),
        (F.col("t_pos") if t_pos is None else F.lit(t_pos)).cast("int").alias("t_pos"),
    )


class LoadPlan:
    """One load of the landed rows ``raw`` onto ``catalog``, step by step.

    Each step runs when it is first asked for, and only after the steps that it
    needs.  A step that others use again is kept as Parquet in the shared folder.
    """

    def __init__(
        self,
        catalog: Catalog,
        raw: DataFrame,
        now: datetime,
        checkpoint: str = cp.OLDEST,
        links: str = APPEND,
        order: str = BY_SNAPSHOT,
    ):
        if links not in (APPEND, DISTINCT):
            raise ValueError(f"links must be {APPEND!r} or {DISTINCT!r}")
        if order not in ORDERS:
            raise ValueError(f"order must be one of {list(ORDERS)}")
        self.catalog, self.raw, self.stamp = catalog, raw, clock.stamp(now)
        self.checkpoint, self.link_mode, self.order = checkpoint, links, ORDERS[order]
        self.work = new_work_dir(raw.sparkSession, "load")

    #: What is deleted between the load's snapshots, if anything: kind, target and ``life``, the ``seq`` of the next snapshot.
    removals: DataFrame | None = None

    #: Whether snapshots are those of a category, named by a struct of snapshot_id and category.
    by_category = False

    def with_category(self, df: DataFrame) -> DataFrame:
        """A step's rows with ``category`` beside ``snapshot_id``; null for the whole catalog."""
        return df.withColumn("category", F.lit(None).cast("string"))

    def _largest_id(self, name: str) -> int:
        if self.catalog.largest is not None:
            return self.catalog.largest[name]
        return self.catalog.table(name).agg(F.coalesce(F.max("id"), F.lit(0)).cast("long")).first()[0]

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return kept(df, name, self.work)

    def _absent(self, name: str, stored: DataFrame, candidates: DataFrame, ids: list[str], values: list[str]) -> DataFrame:
        """The first of ``candidates`` for each key that is not among the ``stored`` rows of a table."""
        return keys.insert_if_absent(stored, candidates, ids, "pos", values)

    def _parent_exists(self, children: DataFrame, name: str, child_key: str, **options) -> DataFrame:
        """``keys.parent_exists`` for parents in the table ``name``."""
        stored, inserted = self.catalog.table(name).select("id"), getattr(self, name).select("id", "pos")
        return keys.parent_exists(children, stored, inserted, "id", child_key, "pos", **options)

    def release(self) -> None:
        """Delete the kept steps; the plan's DataFrames can't be read any more."""
        delete_work_dir(self.raw.sparkSession, self.work)

    @cached_property
    def landed(self) -> DataFrame:
        """The landed rows, with the copies of a page told apart."""
        return landed.tell_copies_apart(self.raw, self.work)

    @cached_property
    def judged(self) -> DataFrame:
        """One row per landed page: what is wrong with it and how often it landed."""
        return landed.judge_pages(self.landed, self.work)

    @cached_property
    def health(self) -> DataFrame:
        """One row per snapshot_id: its verdict and total."""
        return landed.snapshot_health(self.judged, self.work)

    @cached_property
    def gate(self) -> DataFrame:
        """One row per good snapshot: total, last_landed and whether it passes."""
        good = self.health.filter("good").select("snapshot_id", "total", "last_landed")
        return cp.change_gate(good, self.catalog.records, self.checkpoint, self.order, self.work)

    @cached_property
    def passing(self) -> DataFrame:
        """One row per applied snapshot: snapshot_id, total and ``seq``, its rank in apply order."""
        passing = self.gate.filter("passes").drop("passes")
        return self._keep(number_rows(passing, self.order, "seq", self.work).drop("last_landed"), "passing")

    @cached_property
    def items(self) -> DataFrame:
        """The checked question elements of applied snapshots."""
        pages = landed.good_pages(self.landed, self.judged, self.passing, keep=("seq",))
        checked = el.question_checks(el.explode_questions(pages, keep=("seq",))).withColumn("pos", _pos(-1))
        return self._keep(checked.select(
            "snapshot_id", "seq", "q_pos", "pos", "question_id_text", "title", "title_slug", "difficulty", "topic_tags",
            "id", "checked_title", "checked_slug", "checked_difficulty", "reason",
        ), "items")

    @cached_property
    def questions(self) -> DataFrame:
        """Added questions: the first valid element per converted id, if the id is not stored."""
        candidates = self.items.filter(F.col("reason").isNull()).select(
            F.col("id").cast("long").alias("id"), "pos", "snapshot_id", "seq",
            F.col("checked_title").alias("title"), F.col("checked_slug").alias("slug"),
            F.col("checked_difficulty").alias("difficulty"),
        )
        new = self._absent("questions", self.catalog.questions, candidates, ["id"], ["snapshot_id", "seq", "title", "slug", "difficulty"])
        return self._keep(new.withColumns({"created_at": self.stamp, "updated_at": self.stamp}), "questions")

    @cached_property
    def mentions(self) -> DataFrame:
        """The checked tag mentions of elements whose id is a strict 64-bit integer."""
        strict = el.numeric_id_filter(self.items.drop("id", "reason", "pos"))
        mentions = el.explode_tags(strict, keep=("seq", "question_id"))
        return el.link_checks(el.tag_checks(mentions)).withColumn("pos", _pos())

    @cached_property
    def tags(self) -> DataFrame:
        """Added tags: the first valid mention per tag id, if the id is not stored."""
        candidates = self.mentions.filter(F.col("reason").isNull()).select(
            F.col("checked_id").alias("id"), "pos", "snapshot_id", "seq", F.col("checked_name").alias("name"))
        new = self._absent("tags", self.catalog.tags, candidates, ["id"], ["snapshot_id", "seq", "name"])
        return self._keep(new.withColumns({"created_at": self.stamp, "updated_at": self.stamp}), "tags")

    @cached_property
    def link_checks(self) -> DataFrame:
        """Every link candidate, with the parent it misses at the moment it is written."""
        candidates = self.mentions.filter(F.col("link_reason").isNull()).select(
            "snapshot_id", "q_pos", "t_pos", "seq", "pos", "question_id", "tag_id",
            F.col("link_question_id").cast("long").alias("link_question_id"),
            F.col("checked_tag_id").alias("link_tag_id"),
        )
        with ThreadPoolExecutor(2) as pool:  # two independent Spark jobs
            list(pool.map(lambda step: getattr(self, step), ("questions", "tags")))
        with_q = self._parent_exists(candidates, "questions", "link_question_id", strictly_before=True, flag="question_ok")
        with_t = self._parent_exists(
            with_q, "tags", "link_tag_id", strictly_before=False, flag="tag_ok", skewed=True, salt_by=F.col("q_pos"))
        missing = F.when(~F.col("question_ok"), F.lit("missing_question")).when(~F.col("tag_ok"), F.lit("missing_tag"))
        return self._keep(with_t.withColumn("fk_reason", missing).drop("pos", "question_ok", "tag_ok"), "link-checks")

    @cached_property
    def links(self) -> DataFrame:
        """Added links with their positions and serial ids, which rise after the stored ones."""
        accepted = self.link_checks.filter(F.col("fk_reason").isNull()).select(
            "snapshot_id", "q_pos", "t_pos", "seq",
            F.col("link_question_id").alias("question_id"), F.col("link_tag_id").alias("tag_id"),
        )
        if self.link_mode == DISTINCT:
            stored = self.catalog.questions_tags.select("question_id", "tag_id").dropna().distinct()
            accepted = self._absent(
                "questions_tags", stored, accepted.withColumn("pos", _pos()), ["question_id", "tag_id"],
                ["snapshot_id", "q_pos", "t_pos", "seq"]).drop("pos")
        numbered = number_rows(accepted, ["seq", "q_pos", "t_pos"], "id", self.work)
        largest = self._largest_id("questions_tags")
        return numbered.withColumns({"id": F.col("id") + largest, "created_at": self.stamp, "updated_at": self.stamp})

    @cached_property
    def records(self) -> DataFrame:
        """Added checkpoint rows: total - 1 of each applied snapshot."""
        return self.passing.select(
            (F.col("seq") + self._largest_id("records")).alias("id"),
            (F.col("total") - 1).cast("int").alias("total"),
            self.stamp.alias("created_at"), "snapshot_id", "seq",
        )

    @cached_property
    def rejects(self) -> DataFrame:
        return _rejects(self.health, self.items, self.mentions, self.link_checks)

    @cached_property
    def summary(self) -> DataFrame:
        return _summary(self.health, self.gate, self.questions, self.tags, self.links, self.rejects)


def _rejects(health: DataFrame, items: DataFrame, mentions: DataFrame, fk: DataFrame) -> DataFrame:
    """Every row the load could not store, with target table, key, detail and reason."""
    null_long = F.lit(None).cast("long")
    null_int = F.lit(None).cast("int")
    documents = health.filter(~F.col("good")).select(
        "snapshot_id", null_long.alias("q_pos"), null_int.alias("t_pos"), F.lit("document").alias("target"),
        F.col("snapshot_id").cast("string").alias("key"),
        F.format_string("bad_pages=%d totals_disagree=%s two_bodies=%s", "bad_pages", "totals_disagree", "two_bodies").alias("detail"),
        F.lit("bad_document").alias("reason"),
    )
    questions = items.filter(F.col("reason").isNotNull()).select(
        "snapshot_id", "q_pos", F.lit(-1).alias("t_pos"), F.lit("questions").alias("target"),
        F.col("question_id_text").alias("key"),
        F.format_string("title %d chars, slug %d chars, difficulty %d chars",
                        F.length("title"), F.length("title_slug"), F.length("difficulty")).alias("detail"),
        "reason",
    )
    tags = mentions.filter(F.col("reason").isNotNull()).select(
        "snapshot_id", "q_pos", "t_pos", F.lit("tags").alias("target"), F.col("tag_id").alias("key"),
        F.format_string("id %d chars, name %d chars", F.length("tag_id"), F.length("name")).alias("detail"),
        "reason",
    )
    link_key = F.concat_ws("/", F.col("question_id").cast("string"), F.col("tag_id"))
    link_cols = mentions.filter(F.col("link_reason").isNotNull()).select(
        "snapshot_id", "q_pos", "t_pos", F.lit("questions_tags").alias("target"), link_key.alias("key"),
        F.lit("link column check").alias("detail"), F.col("link_reason").alias("reason"),
    )
    link_fk = fk.filter(F.col("fk_reason").isNotNull()).select(
        "snapshot_id", "q_pos", "t_pos", F.lit("questions_tags").alias("target"), link_key.alias("key"),
        F.lit("parent missing when the link is written").alias("detail"), F.col("fk_reason").alias("reason"),
    )
    return documents.unionByName(questions).unionByName(tags).unionByName(link_cols).unionByName(link_fk)


def _count_by_snapshot(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias(name))


def _summary(health, gate, questions, tags, links, rejects) -> DataFrame:
    """One row per snapshot_id: status and what its load added."""
    status = health.select("snapshot_id", "good").join(gate.select("snapshot_id", "passes"), "snapshot_id", "left")
    row_rejects = rejects.filter(F.col("target") != "document")
    out = status
    for df, name in (
        (questions, "questions_added"),
        (tags, "tags_added"),
        (links, "links_added"),
        (row_rejects, "rejected"),
    ):
        out = out.join(_count_by_snapshot(df, name), "snapshot_id", "left")
    st = F.when(~F.col("good"), F.lit("bad")).when(F.col("passes"), F.lit("loaded")).otherwise(F.lit("skipped"))
    loaded = st == F.lit("loaded")
    return out.select(
        "snapshot_id",
        st.alias("status"),
        *(
            F.when(loaded, F.coalesce(F.col(c), F.lit(0))).otherwise(F.lit(0)).cast("long").alias(c)
            for c in ("questions_added", "tags_added", "links_added", "rejected")
        ),
    )
