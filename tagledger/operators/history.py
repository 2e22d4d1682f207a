"""Listing history: how questions and tags evolve across snapshots.

A listing is a question element of a good snapshot whose id reads as a stored
question id (trimmed, 32-bit); a snapshot listing an id twice counts its first
element.  Per-question windows are partitioned by question id, so each window
holds one question's listings (at most one per snapshot).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagledger.functions import clock
from tagledger.operators.joins import sized_join


def latest_listing(listings: DataFrame, fields: list[str]) -> DataFrame:
    """Per question, its listing in the greatest snapshot_id (an aggregate, combined map-side)."""
    last = listings.groupBy("question_id").agg(F.max(F.struct("snapshot_id", *fields)).alias("l"))
    return last.select("question_id", "l.*")


def first_last_seen(listings: DataFrame) -> DataFrame:
    g = listings.groupBy("question_id").agg(
        F.min(F.struct("snapshot_id", "title")).alias("f"),
        F.max(F.struct("snapshot_id", "title")).alias("l"),
        F.count(F.lit(1)).alias("snapshots"),
    )
    return g.select(
        "question_id",
        F.col("f.snapshot_id").alias("first_snapshot_id"),
        F.col("l.snapshot_id").alias("last_snapshot_id"),
        "snapshots",
        F.col("f.title").alias("first_title"),
        F.col("l.title").alias("last_title"),
    )


def value_changes(df: DataFrame, key: str, value: str, old: str, new: str) -> DataFrame:
    """Rows whose ``value`` differs (exactly) from the key's previous row by snapshot_id."""
    w = Window.partitionBy(key).orderBy("snapshot_id")
    prev = F.lag(value).over(w)
    has_prev = F.lag("snapshot_id").over(w).isNotNull()
    out = df.select(key, "snapshot_id", prev.alias(old), F.col(value).alias(new), has_prev.alias("_has_prev"))
    return out.filter(F.col("_has_prev") & ~F.col(old).eqNullSafe(F.col(new))).drop("_has_prev")


def title_changes(listings: DataFrame) -> DataFrame:
    return value_changes(listings.select("question_id", "snapshot_id", "title"), "question_id", "title", "old_title", "new_title")


def tag_names(mentions: DataFrame) -> DataFrame:
    """A tag's name in each snapshot: the name of its mention at the smallest (q_pos, t_pos)."""
    g = mentions.groupBy("tag_id", "snapshot_id").agg(F.min(F.struct("q_pos", "t_pos", "name")).alias("m"))
    return g.select("tag_id", "snapshot_id", F.col("m.name").alias("name"))


def name_changes(mentions: DataFrame) -> DataFrame:
    return value_changes(tag_names(mentions), "tag_id", "name", "old_name", "new_name")


def history_scd2(listings: DataFrame) -> DataFrame:
    """Maximal runs of equal (title, slug, difficulty) per question, as validity intervals."""
    w = Window.partitionBy("question_id").orderBy("snapshot_id")
    v = F.struct("title", "title_slug", "difficulty")
    starts = listings.select("question_id", "snapshot_id", "title", "title_slug", "difficulty",
                             (~F.lag(v).over(w).eqNullSafe(v) | F.lag(v).over(w).isNull()).cast("int").alias("_start"))
    runs = starts.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    g = runs.groupBy("question_id", "_run").agg(
        F.min(F.struct("snapshot_id", "title", "title_slug", "difficulty")).alias("f"),
        F.max("snapshot_id").alias("valid_to"),
    )
    last = Window.partitionBy("question_id")
    return g.select(
        "question_id",
        F.col("f.title").alias("title"),
        F.col("f.title_slug").alias("slug"),
        F.col("f.difficulty").alias("difficulty"),
        F.col("f.snapshot_id").alias("valid_from"),
        "valid_to",
        (F.col("valid_to") == F.max("valid_to").over(last)).alias("is_current"),
    )


def snapshot_days(health: DataFrame) -> DataFrame:
    """A snapshot's day: the catalog-zone (UTC+8) date of its earliest landing."""
    hours = F.floor(F.unix_micros("first_landed") / 3_600_000_000) + clock.CATALOG_OFFSET_HOURS
    return health.select("snapshot_id", F.date_from_unix_date(F.floor(hours / 24).cast("int")).alias("day"))


def new_per_day(listings: DataFrame, days: DataFrame, stored_questions: DataFrame) -> DataFrame:
    first = listings.groupBy("question_id").agg(F.min("snapshot_id").alias("snapshot_id"))
    new = first.join(stored_questions.select(F.col("id").alias("question_id")), "question_id", "left_anti")
    dated = sized_join(new, days, ["snapshot_id"], "inner")
    return dated.groupBy("day").agg(F.count(F.lit(1)).alias("new_questions"))


def removed(listings: DataFrame) -> DataFrame:
    """(question, S) where S's successor does not list the question.

    The successor of S is the smallest greater good snapshot sharing a question
    with S, i.e. the minimum over S's questions of the next snapshot listing
    each; a question drops out when its own next listing comes later than that.
    """
    w = Window.partitionBy("question_id").orderBy("snapshot_id")
    nxt = listings.select("question_id", "snapshot_id", F.lead("snapshot_id").over(w).alias("next_q"))
    succ = nxt.groupBy("snapshot_id").agg(F.min("next_q").alias("successor"))
    joined = sized_join(nxt, succ, ["snapshot_id"], "inner")
    gone = joined.filter(F.col("successor").isNotNull() & (F.col("next_q").isNull() | (F.col("next_q") != F.col("successor"))))
    return gone.select(
        "question_id",
        F.col("snapshot_id").alias("last_snapshot_id"),
        F.col("successor").alias("next_snapshot_id"),
        F.col("next_q").isNotNull().alias("returns"),
    )


def latest_tags(latest: DataFrame) -> DataFrame:
    """(question_id, tag_id) of each question's latest listing: distinct non-empty tag ids."""
    tags = latest.select("question_id", F.explode(F.col("topic_tags.id")).alias("tag_id"))
    return tags.filter(F.col("tag_id").isNotNull() & (F.col("tag_id") != "")).distinct()


def paid_share(latest: DataFrame) -> DataFrame:
    g = latest.groupBy("difficulty").agg(
        F.count(F.lit(1)).alias("questions"),
        F.count(F.when(F.col("paid_only"), 1)).alias("paid_only"),
    )
    return g.withColumn("share", F.col("paid_only") / F.col("questions"))


def acceptance_by_tag(latest: DataFrame) -> DataFrame:
    qt = latest_tags(latest).join(latest.select("question_id", "ac_rate"), "question_id")
    return qt.groupBy("tag_id").agg(F.count(F.lit(1)).alias("questions"), F.avg("ac_rate").alias("mean_ac_rate"))


def acceptance_trend(listings: DataFrame) -> DataFrame:
    g = listings.groupBy("question_id").agg(
        F.min(F.struct("snapshot_id", "ac_rate")).alias("f"),
        F.max(F.struct("snapshot_id", "ac_rate")).alias("l"),
        F.count(F.lit(1)).alias("listings"),
    )
    return g.select(
        "question_id",
        F.col("f.ac_rate").alias("first_ac_rate"),
        F.col("l.ac_rate").alias("last_ac_rate"),
        (F.col("l.ac_rate") - F.col("f.ac_rate")).alias("change"),
        "listings",
    )


def hardest_per_tag(latest: DataFrame, k: int = 3) -> DataFrame:
    """Per tag, the k questions with the lowest latest acRate (ties: smaller id).

    ``row_number() <= k`` is planned with a partial group limit before the
    shuffle, so a tag carried by a large share of questions sends only k rows
    per task.
    """
    qt = latest_tags(latest).join(latest.select("question_id", "ac_rate"), "question_id")
    w = Window.partitionBy("tag_id").orderBy("ac_rate", "question_id")
    ranked = qt.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return ranked.select("tag_id", F.col("rank").cast("int"), "question_id", "ac_rate")


def tag_trend(listings: DataFrame, days: DataFrame) -> DataFrame:
    """Distinct questions per (tag, day), with the change from the previous calendar day; null tag ids read as empty."""
    tagged = listings.select("question_id", "snapshot_id", F.explode(F.col("topic_tags.id")).alias("tag_id"))
    tagged = sized_join(tagged.fillna("", ["tag_id"]), days, ["snapshot_id"], "inner")
    per = tagged.select("tag_id", "day", "question_id").distinct().groupBy("tag_id", "day").agg(
        F.count(F.lit(1)).alias("questions")
    )
    first_day = days.agg(F.min("day").alias("_first"))
    prev = per.select("tag_id", F.date_add("day", 1).alias("day"), F.col("questions").alias("_prev"))
    out = per.join(prev, ["tag_id", "day"], "left")
    change = F.when(F.col("day") == first_day.scalar(), F.lit(None)).otherwise(F.col("questions") - F.coalesce("_prev", F.lit(0)))
    return out.select("tag_id", "day", "questions", change.cast("long").alias("change"))


def upsert_latest(candidates: DataFrame, stored: DataFrame, stamp: Column) -> DataFrame:
    """Stored questions merged with the latest valid candidate per id (update or insert)."""
    win = candidates.groupBy("id").agg(F.max(F.struct("snapshot_id", "q_pos", "title", "slug", "difficulty")).alias("w"))
    win = win.select("id", F.col("w.title").alias("n_title"), F.col("w.slug").alias("n_slug"), F.col("w.difficulty").alias("n_difficulty"))
    both = stored.withColumn("_stored", F.lit(True)).join(win.withColumn("_cand", F.lit(True)), "id", "full")
    has_new = F.coalesce(F.col("_cand"), F.lit(False))
    is_new = F.col("_stored").isNull()
    same = (F.col("title").eqNullSafe(F.col("n_title")) & F.col("slug").eqNullSafe(F.col("n_slug"))
            & F.col("difficulty").eqNullSafe(F.col("n_difficulty")))

    def pick(c: str) -> Column:
        return F.when(has_new, F.col(f"n_{c}")).otherwise(F.col(c))

    return both.select(
        "id", pick("title").alias("title"), pick("slug").alias("slug"), pick("difficulty").alias("difficulty"),
        F.when(is_new, stamp).otherwise(F.col("created_at")).alias("created_at"),
        F.when(is_new | (has_new & ~same), stamp).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def category_changes(fetches: DataFrame, listed: DataFrame) -> DataFrame:
    """Questions listed, added, removed and first listed by each fetch of a category.

    ``fetches`` has one row per (category, snapshot_id), ``listed`` one per
    question_id in it.  Fetches are numbered within their category, so a
    question was there before if its row before carries the number before.
    """
    by_category = Window.partitionBy("category").orderBy("snapshot_id")
    numbered = fetches.withColumn("n", F.row_number().over(by_category))
    in_category = Window.partitionBy("category", "question_id").orderBy("n")
    first = listed.groupBy("question_id").agg(F.min("snapshot_id").alias("first_id"))
    seen = sized_join(listed, numbered, ["category", "snapshot_id"], "inner", salt_by=F.col("question_id")).join(first, "question_id")
    seen = seen.select(
        "category", "n",
        (~F.lag("n").over(in_category).eqNullSafe(F.col("n") - 1)).alias("is_added"),
        (~F.lead("n").over(in_category).eqNullSafe(F.col("n") + 1)).alias("is_last"),
        (F.col("snapshot_id") == F.col("first_id")).alias("is_first"),
    )
    counts = seen.groupBy("category", "n").agg(
        F.count(F.lit(1)).alias("listed"), F.count_if("is_added").alias("added"),
        F.count_if("is_last").alias("lost_next"), F.count_if("is_first").alias("first_listed"),
    )
    per_fetch = numbered.join(counts, ["category", "n"], "left").fillna(0)
    removed = F.coalesce(F.lag("lost_next").over(by_category), F.lit(0)).alias("removed")
    return per_fetch.select("category", "snapshot_id", "listed", "added", removed, "first_listed")


def category_stays(fetches: DataFrame, listed: DataFrame) -> DataFrame:
    """The stays of questions in categories: runs of consecutive fetches of a category that all list the question.

    Takes what ``category_changes`` takes.  ``came_from`` is the category whose stay
    of the question ended last before this one began, of several the smallest.
    """
    by_category = Window.partitionBy("category")  # one row per fetch
    numbered = fetches.select(
        "category", "snapshot_id", F.row_number().over(by_category.orderBy("snapshot_id")).alias("n"),
        F.max("snapshot_id").over(by_category).alias("newest"))
    seen = sized_join(listed, numbered, ["category", "snapshot_id"], "inner", salt_by=F.col("question_id"))
    # Within a run, the fetch's number and the listing's number rise together.
    run = F.col("n") - F.row_number().over(Window.partitionBy("question_id", "category").orderBy("n"))
    stays = seen.withColumn("run", run).groupBy("question_id", "category", "run").agg(
        F.min("snapshot_id").alias("first_snapshot_id"), F.max("snapshot_id").alias("last_snapshot_id"),
        F.count(F.lit(1)).alias("snapshots"), (F.max("snapshot_id") == F.max("newest")).alias("is_current"))
    # Beginnings and ends of a question's stays in one order; at the same snapshot beginnings come first.
    stay = F.struct("category", "first_snapshot_id", "last_snapshot_id", "snapshots", "is_current")
    events = stays.select("question_id", F.explode(F.array(
        F.struct(F.col("first_snapshot_id").alias("at"), F.lit(False).alias("ends"), stay.alias("stay")),
        F.struct(F.col("last_snapshot_id").alias("at"), F.lit(True).alias("ends"), stay.alias("stay")),
    )).alias("e")).select("question_id", "e.*")
    before = Window.partitionBy("question_id").orderBy("at", "ends", F.desc("stay.category")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.last(F.when(F.col("ends"), F.col("stay.category")), ignorenulls=True).over(before)
    return events.withColumn("came_from", left).where(~F.col("ends")).select("question_id", "stay.*", "came_from")
