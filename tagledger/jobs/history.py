"""Jobs over the history of listings across landed snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagledger.functions import clock, ids
from tagledger.jobs import DEFAULT_NOW
from tagledger.operators import elements as el
from tagledger.operators import history as h
from tagledger.session import new_work_dir, read_catalog, read_landed
from tagledger.sources import landed


def _decoded(spark: SparkSession, folder: str):
    return landed.good_snapshots(read_landed(spark, folder))


def listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listings of good snapshots: one element per (snapshot, trimmed 32-bit id)."""
    pages, _ = _decoded(spark, folder)
    return el.listings(el.explode_questions(pages))


def _latest(spark: SparkSession, folder: str) -> DataFrame:
    return h.latest_listing(listings(spark, folder), ["q_pos", "title", "difficulty", "ac_rate", "paid_only",
                                                     "has_solution", "has_video_solution", "topic_tags"])


def question_first_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    return h.first_last_seen(listings(spark, folder))


def question_title_changes(spark: SparkSession, folder: str) -> DataFrame:
    return h.title_changes(listings(spark, folder))


def tag_name_changes(spark: SparkSession, folder: str) -> DataFrame:
    pages, _ = _decoded(spark, folder)
    return h.name_changes(el.explode_tags(el.explode_questions(pages)))


def question_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    return h.history_scd2(listings(spark, folder))


def question_upsert_latest(spark: SparkSession, folder: str, now=DEFAULT_NOW) -> DataFrame:
    """Stored questions merged with each id's latest valid listing; written as a new table."""
    pages, _ = _decoded(spark, folder)
    checked = el.question_checks(el.explode_questions(pages)).filter(F.col("reason").isNull()).select(
        F.col("id").cast("long").alias("id"), "snapshot_id", "q_pos",
        F.col("checked_title").alias("title"), F.col("checked_slug").alias("slug"),
        F.col("checked_difficulty").alias("difficulty"),
    )
    merged = h.upsert_latest(checked, read_catalog(spark, folder).questions, clock.stamp(now))
    path = new_work_dir(spark, "questions-upserted")
    merged.write.parquet(path)
    return spark.read.parquet(path)


def new_questions_per_day(spark: SparkSession, folder: str) -> DataFrame:
    pages, health = _decoded(spark, folder)
    lst = el.listings(el.explode_questions(pages), fields=[])
    return h.new_per_day(lst, h.snapshot_days(health.filter("good")), read_catalog(spark, folder).questions)


def removed_questions(spark: SparkSession, folder: str) -> DataFrame:
    pages, _ = _decoded(spark, folder)
    return h.removed(el.listings(el.explode_questions(pages), fields=[]))


def paid_share_by_difficulty(spark: SparkSession, folder: str) -> DataFrame:
    return h.paid_share(_latest(spark, folder))


def acceptance_by_tag(spark: SparkSession, folder: str) -> DataFrame:
    return h.acceptance_by_tag(_latest(spark, folder))


def acceptance_trend(spark: SparkSession, folder: str) -> DataFrame:
    return h.acceptance_trend(listings(spark, folder))


def hardest_per_tag(spark: SparkSession, folder: str) -> DataFrame:
    return h.hardest_per_tag(_latest(spark, folder))


def tag_trend(spark: SparkSession, folder: str) -> DataFrame:
    pages, health = _decoded(spark, folder)
    lst = el.listings(el.explode_questions(pages), fields=["topic_tags"])
    return h.tag_trend(lst, h.snapshot_days(health.filter("good")))


def distinct_questions_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct question ids over all listings, by a HyperLogLog++ sketch (1% error)."""
    pages, _ = _decoded(spark, folder)
    items = el.explode_questions(pages).select(
        ids.loose_int32(F.col("question_id_text")).alias("question_id")
    )
    return items.agg(F.approx_count_distinct("question_id", rsd=0.01).cast("double").alias("estimate"))


def acceptance_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of the latest acceptance rate per difficulty."""
    latest = _latest(spark, folder)
    q = F.percentile_approx("ac_rate", [0.25, 0.5, 0.75], 10000)
    return latest.groupBy("difficulty").agg(q.alias("q")).select(
        "difficulty", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75")
    )


def difficulty_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Learn difficulty from acceptance, flags and tags; score the held-out questions (id divisible by 5)."""
    from tagledger.plans import classifier

    data = classifier.examples(_latest(spark, folder))
    return classifier.train_and_score(data, F.col("question_id") % 5 == 0)
