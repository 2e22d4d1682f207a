"""A stored report of questions and their tags that each load brings up to date.

The report is kept as versions of its rows, beside the distinct pairs of question
and tag that it counts.  A load touches a question if it links it to a tag for the
first time, or inserts a question or tag that older links were missing.  Only
touched questions are worked out again, and the stored links are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagledger.operators.joins import sized_join
from tagledger.operators.report import report_distinct_tags
from tagledger.plans.sync import LoadPlan
from tagledger.session import Catalog

FIELDS = ["title", "slug", "difficulty"]


class StoredReport:
    """The report in the folder ``root``, one folder per load; ``start`` writes its first version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _write(self, df: DataFrame, name: str, load: int) -> None:
        df.write.parquet(f"{self.root}/{name}/load={load}")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}")

    def start(self, catalog: Catalog) -> None:
        self._write(catalog.questions_tags.select("question_id", "tag_id").distinct(), "pairs", 0)
        rows = report_distinct_tags(catalog.questions, catalog.tags, catalog.questions_tags)
        self._write(rows.withColumns({"seq": F.lit(0).cast("long"), "snapshot_id": F.lit(None).cast("long")}), "rows", 0)

    def update(self, plan: LoadPlan, load: int) -> DataFrame:
        """Bring the report up to date with a planned load, the ``load``-th one; returns the rows that changed.

        One row per loaded snapshot and question whose report row is new or differs
        from the version before: snapshot_id, question_id, the question's fields and ``tags``.
        """
        changed, pairs = changed_rows(plan, self._read("pairs").drop("load"))
        self._write(changed, "rows", load)
        self._write(pairs, "pairs", load)
        return self.spark.read.parquet(f"{self.root}/rows/load={load}").select("snapshot_id", "question_id", *FIELDS, "tags")

    def read(self) -> DataFrame:
        """The report as it stands: of each question the newest row."""
        newest = F.max_by(F.struct(*FIELDS, "tags"), F.struct("load", "seq")).alias("row")
        return self._read("rows").groupBy("question_id").agg(newest).select("question_id", "row.*")


def changed_rows(plan: LoadPlan, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The report rows that a load changes, snapshot by snapshot, and the pairs that it adds to ``pairs``.

    Everything gets the number of the snapshot since which it holds, 0 if it was
    stored before.  A question's row changes whenever another of its parts begins
    to hold, so all versions come from one pass, without replaying the loads.
    """
    old = lambda df, *columns: df.select(*columns, F.lit(0).cast("long").alias("since"))
    new = lambda df, *columns: df.select(*columns, F.col("seq").cast("long").alias("since"))
    same = lambda a, b, name: a[name].eqNullSafe(b[name])

    linked = plan.links.groupBy("question_id", "tag_id").agg(F.min("seq").alias("seq"))
    added = new(linked.join(pairs, ["question_id", "tag_id"], "left_anti"), "question_id", "tag_id")
    inserted = plan.questions.select(F.col("id").alias("question_id"))
    found_tags = sized_join(pairs, plan.tags.select(F.col("id").alias("tag_id")), ["tag_id"], "left_semi", salt_by=F.col("question_id"))
    touched = added.select("question_id").unionByName(found_tags.select("question_id")).unionByName(
        pairs.join(inserted, "question_id", "left_semi").select("question_id")).distinct()

    theirs = old(pairs.join(touched, same(pairs, touched, "question_id"), "left_semi"), "question_id", "tag_id").unionByName(added)
    names = old(plan.catalog.tags, F.col("id").alias("tag_id"), "name").unionByName(new(plan.tags, F.col("id").alias("tag_id"), "name"))
    named = sized_join(theirs, names.withColumnRenamed("since", "named_since"), ["tag_id"], "left", salt_by=F.col("question_id"))
    part = F.when(F.col("name").isNotNull(), F.struct("name", F.greatest("since", "named_since").alias("since")))
    rows = named.groupBy("question_id").agg(F.collect_list(part).alias("parts"), F.min("since").alias("first"))

    about = [F.col("id").alias("question_id"), *FIELDS]
    questions = old(plan.catalog.questions, *about).unionByName(new(plan.questions, *about)).withColumnRenamed("since", "stored_since")
    rows = rows.join(questions, "question_id", "left")
    times = F.array_union(F.transform("parts", lambda p: p["since"]), F.array("first", F.greatest("first", F.coalesce("stored_since", F.lit(0)))))
    versions = rows.withColumn("seq", F.explode(times)).where("seq > 0")
    holds = F.array_sort(F.transform(F.filter("parts", lambda p: p["since"] <= F.col("seq")), lambda p: p["name"]))
    known = F.col("stored_since") <= F.col("seq")
    changed = versions.select(
        "question_id", *(F.when(known, F.col(c)).alias(c) for c in FIELDS),
        F.when(F.size(holds) > 0, F.array_join(holds, ", ")).alias("tags"), "seq",
    )
    snapshots = plan.passing.select("seq", "snapshot_id")
    return sized_join(changed, snapshots, ["seq"], "inner", salt_by=F.col("question_id")), added.select("question_id", "tag_id")
