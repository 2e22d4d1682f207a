"""Jobs over pages that were fetched category by category (``category_responses``)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagledger.jobs import DEFAULT_NOW
from tagledger.operators import elements as el
from tagledger.operators import history
from tagledger.plans import loading
from tagledger.plans.categories import sync_categories
from tagledger.session import read_catalog, read_table
from tagledger.sources import landed


def category_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per category and good fetch: questions listed, gained, lost, and never seen before in any category.

    A fetch is compared with the category's good fetch before it, the first one
    with an empty listing.
    """
    return changes_between_fetches(read_table(spark, folder, "category_responses"))


def changes_between_fetches(raw: DataFrame) -> DataFrame:
    """``category_changes`` of landed rows (category, snapshot_id, skip, body, landed_at)."""
    return history.category_changes(*_fetches(raw))


def category_membership(spark: SparkSession, folder: str) -> DataFrame:
    """Which categories held each question and when: its stays, and where it came from."""
    return membership(read_table(spark, folder, "category_responses"))


def membership(raw: DataFrame) -> DataFrame:
    """``category_membership`` of landed rows."""
    return history.category_stays(*_fetches(raw))


def _fetches(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The good fetches (category, snapshot_id) of landed rows, and the questions that each lists."""
    # The pair of category and id stands for the snapshot while pages are judged.
    fetch = F.struct("category", F.col("snapshot_id").cast("long").alias("snapshot_id"))
    pages, health = landed.good_snapshots(raw.withColumn("snapshot_id", fetch).drop("category"))
    listed = el.listings(el.explode_questions(pages), fields=[])
    return health.where("good").select("snapshot_id.*"), listed.select("snapshot_id.*", "question_id")


def category_sync(spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Load every fetch of every category into one stored catalog, each category behind its own change gate.

    Returns one row per category and fetch: status and counts of what it added.
    """
    store = loading.new_store(spark, read_catalog(spark, folder), name="categories", copy=False)
    found = sync_categories(store, read_table(spark, folder, "category_responses"), now)
    return found.select("category", "snapshot_id", "status", "questions_added", "tags_added", "links_added", "rejected")
