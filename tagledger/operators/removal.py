"""Removal requests: deleting questions or tags, with the cascade to their links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagledger.functions import ids
from tagledger.operators import keys
from tagledger.operators.joins import sized_join

_TRIM = r"\A\s+|\s+\z"


def targets(requests: DataFrame) -> DataFrame:
    """Requests with their target: a question id compared as a number, a tag id exactly.

    The target is target_id trimmed of white space; a question target that is
    not an optional sign and digits matches nothing.
    """
    return requests.select(
        "*",
        F.when(F.col("kind") == "question", ids.loose_int64(F.col("target_id"))).alias("question_target"),
        F.when(F.col("kind") == "tag", F.regexp_replace(F.col("target_id"), _TRIM, "")).alias("tag_target"),
    )


def requested_question_ids(requests: DataFrame) -> DataFrame:
    return targets(requests).select(F.col("question_target").alias("id")).dropna().distinct()


def requested_tag_ids(requests: DataFrame) -> DataFrame:
    return targets(requests).select(F.col("tag_target").alias("id")).dropna().distinct()


def delete_questions(questions: DataFrame, links: DataFrame, ids_: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(questions, links) after deleting question ``ids_``; links to them go too."""
    kept_q = questions.join(ids_, "id", "left_anti")
    gone = questions.join(ids_, "id", "left_semi").select("id")
    return kept_q, keys.cascade_delete(links, gone, "question_id")


def delete_tags(tags: DataFrame, links: DataFrame, ids_: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(tags, links) after deleting tag ``ids_`` present in tags; links to them go too."""
    kept_t = tags.join(ids_, "id", "left_anti")
    gone = tags.join(ids_, "id", "left_semi").select("id")
    return kept_t, keys.cascade_delete(links, gone, "tag_id")


def apply_requests(questions: DataFrame, tags: DataFrame, links: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per request: duplicate, applied or not_found, and the links it removes.

    Requests are taken by requested_at, then request_id; a request repeating an
    earlier one's kind and target is a duplicate.  Links removed by an applied
    request are the stored links referencing its target.
    """
    t = targets(requests).withColumn(
        "_target", F.coalesce(F.col("question_target").cast("string"), F.col("tag_target"))
    )
    # The first request per (kind, target) is an aggregate, combined map-side,
    # so a target requested very often does not gather its requests in one task.
    first = t.filter(F.col("_target").isNotNull()).groupBy("kind", "_target").agg(
        F.min(F.struct("requested_at", "request_id")).getField("request_id").alias("_first_id")
    )
    t = sized_join(t, first, ["kind", "_target"], "left", salt_by=F.col("request_id"))
    t = t.withColumn("_rank", F.when(F.col("_first_id").isNull(), F.lit(None)).when(
        F.col("_first_id") == F.col("request_id"), F.lit(1)).otherwise(F.lit(2)))
    q_exists = questions.select(F.col("id").cast("string").alias("_target"), F.lit("question").alias("kind"), F.lit(True).alias("_exists"))
    t_exists = tags.select(F.col("id").alias("_target"), F.lit("tag").alias("kind"), F.lit(True).alias("_exists"))
    found = t.join(q_exists.unionByName(t_exists), ["kind", "_target"], "left")
    status = (
        F.when(F.col("_rank") > 1, F.lit("duplicate"))
        .when(F.col("_exists"), F.lit("applied"))
        .otherwise(F.lit("not_found"))
    )
    judged = found.select("request_id", "kind", "_target", status.alias("status"))
    # Only links of applied requests are counted, and each target has at most one such request.
    ends = links.select("id", F.explode(F.array(
        F.struct(F.lit("question").alias("kind"), F.col("question_id").cast("string").alias("_target")),
        F.struct(F.lit("tag").alias("kind"), F.col("tag_id").alias("_target")),
    )).alias("end")).select("id", "end.*")
    applied = judged.filter("status = 'applied'").drop("status")
    removed = sized_join(ends, applied, ["kind", "_target"], "inner", salt_by=F.col("id")).groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_n"))
    return judged.join(removed, "request_id", "left").select(
        "request_id", "status", F.coalesce("_n", F.lit(0)).cast("long").alias("links_removed"))
