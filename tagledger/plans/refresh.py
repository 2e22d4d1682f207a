"""Bringing the stored catalog in line with what the API lists now.

The daily load never changes what it stored first.  A refresh takes each
question's latest valid listing instead: edited texts, renamed tags, and links
that were added or dropped since.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagledger.functions import clock
from tagledger.operators import audit, history, report
from tagledger.operators import elements as el
from tagledger.operators.joins import sized_join
from tagledger.operators.numbering import number_rows
from tagledger.session import Catalog, kept, new_work_dir


def refreshed_catalog(catalog: Catalog, items: DataFrame, now: datetime) -> Catalog:
    """The catalog after a refresh from question elements ``items``, written to a new folder.

    A question listed with valid values gets exactly the known tags of its
    latest such listing; any other keeps its stored links to known tags.  A link
    that stays keeps its oldest row.
    """
    root, stamp = new_work_dir(items.sparkSession, "refreshed"), clock.stamp(now)
    checked = kept(el.question_checks(items).filter(F.col("reason").isNull()).select(
        F.col("id").cast("long").alias("id"), "snapshot_id", "q_pos", F.col("checked_title").alias("title"),
        F.col("checked_slug").alias("slug"), F.col("checked_difficulty").alias("difficulty"), F.col("topic_tags.id").alias("tag_ids"),
    ), "listed", root)
    questions = kept(history.upsert_latest(checked, catalog.questions, stamp), "questions", root)

    mentions = el.tag_checks(el.explode_tags(el.numeric_id_filter(items))).filter(F.col("reason").isNull())
    names = mentions.groupBy(F.col("checked_id").alias("id")).agg(
        F.max(F.struct("snapshot_id", "q_pos", "t_pos", "checked_name")).alias("last"))
    both = catalog.tags.join(names, "id", "full")
    name = F.when(F.col("last").isNotNull(), F.col("last.checked_name")).otherwise(F.col("name"))
    tags = kept(both.select(
        "id", name.alias("name"), F.coalesce("created_at", stamp).alias("created_at"),
        F.when(name.eqNullSafe(F.col("name")) & F.col("updated_at").isNotNull(), F.col("updated_at")).otherwise(stamp).alias("updated_at"),
    ), "tags", root)

    latest = checked.groupBy("id").agg(F.max(F.struct("snapshot_id", "q_pos", "tag_ids")).getField("tag_ids").alias("tag_ids"))
    listed = latest.select(F.col("id").alias("question_id"), F.explode("tag_ids").alias("tag_id")).filter("tag_id <> ''").distinct()
    stored = audit.link_compaction(catalog.questions_tags.dropna(subset=["question_id", "tag_id"]))
    unlisted = questions.join(latest, "id", "left_anti").select(F.col("id").alias("question_id"))
    pairs = listed.unionByName(stored.join(unlisted, "question_id", "left_semi").select("question_id", "tag_id"))
    pairs = sized_join(pairs, tags.select(F.col("id").alias("tag_id")), ["tag_id"], "left_semi", salt_by=F.col("question_id"))
    pairs = kept(pairs, "pairs", root)
    added = number_rows(pairs.join(stored, ["question_id", "tag_id"], "left_anti"), ["question_id", "tag_id"], "id", root)
    largest = catalog.questions_tags.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    added = added.withColumns({"id": F.col("id") + largest, "created_at": stamp, "updated_at": stamp})
    links = stored.join(pairs, ["question_id", "tag_id"], "left_semi").unionByName(added)
    return Catalog(questions, tags, kept(links, "questions_tags", root), catalog.records)


def question_tags(catalog: Catalog) -> DataFrame:
    """Every stored question with its tag names, each link counted once; null without tags."""
    named = report.report_distinct_tags(catalog.questions, catalog.tags, catalog.questions_tags)
    questions = catalog.questions.select(F.col("id").alias("question_id"), "title", "slug", "difficulty")
    return questions.join(named.select("question_id", "tags"), "question_id", "left")
