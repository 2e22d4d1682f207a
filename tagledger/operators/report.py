"""The question-tag report and lookups over the stored tables.

The link table is the largest table and repeats each (question, tag) pair once
per load.  Reports therefore first count link rows per pair (combined map-side
before any shuffle), attach tag names to the far smaller pair table through a
size-checked join, and only then group per question and attach its fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagledger.operators.joins import sized_join


def link_lookup(questions: DataFrame, tags: DataFrame, links: DataFrame) -> DataFrame:
    """Each link with its question's fields and its tag's name; parents may be missing."""
    q = questions.select(F.col("id").alias("question_id"), "title", "slug", "difficulty")
    t = tags.select(F.col("id").alias("tag_id"), "name")
    out = links.select(F.col("id").alias("link_id"), "question_id", "tag_id")
    out = out.join(q, "question_id", "left")
    out = sized_join(out, t, ["tag_id"], "left", salt_by=F.col("link_id"))
    return out.select("link_id", "question_id", "tag_id", "title", "slug", "difficulty", "name")


def _joined_names(entries: Column) -> Column:
    """Join (name, copies) entries: names in binary order, each repeated copies times; null if none."""
    ordered = F.array_sort(entries)
    names = F.flatten(F.transform(ordered, lambda e: F.array_repeat(e.getField("name"), e.getField("copies").cast("int"))))
    return F.when(F.size(names) > 0, F.array_join(names, ", "))


def tag_report(questions: DataFrame, tags: DataFrame, links: DataFrame, distinct_pairs: bool = False) -> DataFrame:
    """One row per distinct question_id of ``links`` (null is one group).

    ``tags`` joins the names of the group's link rows in ascending binary
    order, one per link row (``distinct_pairs``: one per distinct pair).  A
    missing tag or a null name adds nothing; ``tags`` is null if nothing remains.
    """
    pairs = links.groupBy("question_id", "tag_id").agg(F.count(F.lit(1)).alias("copies"))
    if distinct_pairs:
        pairs = pairs.withColumn("copies", F.lit(1).cast("long"))
    names = tags.select(F.col("id").alias("tag_id"), "name").filter(F.col("tag_id").isNotNull())
    named = sized_join(pairs, names, ["tag_id"], "left", salt_by=F.col("question_id"))
    entry = F.when(F.col("name").isNotNull(), F.struct("name", "copies"))
    per_question = named.groupBy("question_id").agg(F.collect_list(entry).alias("entries"))
    q = questions.select(F.col("id").alias("question_id"), "title", "slug", "difficulty")
    return per_question.join(q, "question_id", "left").select(
        F.col("question_id").cast("long").alias("question_id"),
        "title",
        "slug",
        "difficulty",
        _joined_names(F.col("entries")).alias("tags"),
    )


def question_tag_report(questions: DataFrame, tags: DataFrame, links: DataFrame) -> DataFrame:
    """The project's report: every linked question with its tag names, repeats kept."""
    return tag_report(questions, tags, links, distinct_pairs=False)


def report_distinct_tags(questions: DataFrame, tags: DataFrame, links: DataFrame) -> DataFrame:
    """The report over distinct (question_id, tag_id) pairs: each link counted once."""
    return tag_report(questions, tags, links, distinct_pairs=True)


def catalog_as_of(questions: DataFrame, tags: DataFrame, links: DataFrame, as_of: str) -> DataFrame:
    """The report as the catalog stood at wall-clock time ``as_of`` (by created_at)."""
    cut = F.lit(as_of).cast("timestamp_ntz")

    def keep(df: DataFrame) -> DataFrame:
        return df.filter(F.col("created_at") <= cut)

    return question_tag_report(keep(questions), keep(tags), keep(links))
