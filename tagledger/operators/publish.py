"""The stored catalog in the list API's own form: pages of questions with nested tags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagledger import schemas
from tagledger.operators.joins import sized_join
from tagledger.operators.numbering import number_rows

PAGE_SIZE = 50


def response_pages(questions: DataFrame, tags: DataFrame, links: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """One response body per page: ``skip`` and ``body``.

    All questions fill the pages in ascending id order.  A question carries each
    linked tag that exists once, in ascending binary order of tag ids.  Texts stay
    as stored, null as null, so loading the pages gives the same catalog again.
    """
    total = questions.count()
    pairs = links.select("question_id", "tag_id").distinct()
    named = sized_join(pairs, tags.select(F.col("id").alias("tag_id"), "name"), ["tag_id"], "inner", salt_by=F.col("question_id"))
    tagged = named.groupBy(F.col("question_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("tag_id").alias("id"), "name"))).alias("topicTags"))
    placed = number_rows(questions.select("id", "title", "slug", "difficulty"), ["id"], "_n").join(tagged, "id", "left")
    element = F.struct(
        F.col("id").cast("string").alias("frontendQuestionId"), "title", F.col("slug").alias("titleSlug"), "difficulty",
        F.coalesce("topicTags", F.array()).alias("topicTags"))
    at = F.col("_n") - 1
    pages = placed.groupBy((at - at % page_size).cast("long").alias("skip")).agg(
        F.sort_array(F.collect_list(F.struct("_n", element.alias("q"))))["q"].alias("questions"))
    listing = F.struct(F.lit(total).cast("long").alias("total"), "questions")
    response = F.struct(F.struct(listing.alias("problemsetQuestionList")).alias("data"))
    return pages.select("skip", F.to_json(response, {"ignoreNullFields": "false"}).alias("body"))


def published_questions(pages: DataFrame) -> DataFrame:
    """The questions that ``response_pages`` hold, with their place: ``skip`` of the page and ``index`` in it."""
    doc = F.from_json("body", schemas.RESPONSE)
    listed = pages.select("skip", F.posexplode(doc["data"]["problemsetQuestionList"]["questions"]).alias("index", "q"))
    return listed.select(
        "skip", "index", F.col("q.frontendQuestionId").cast("long").alias("question_id"), "q.title",
        F.col("q.titleSlug").alias("slug"), "q.difficulty", F.array_join("q.topicTags.id", ",").alias("tag_ids"))
