"""Normalizing the pages of good snapshots into question and tag elements.

Every element carries its position: ``q_pos`` is the page's ``skip`` plus the
element's index in the page, ``t_pos`` the tag's index in ``topicTags``.
Positions, not file or partition order, decide which occurrence comes first.
Null or missing fields read as '', 0 or false, and a null element as all of
these, as a typed decoder fills zero values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagledger import schemas
from tagledger.functions import ids, text
from tagledger.sources.landed import array_length

QUESTION_FIELDS = [
    "question_id_text",
    "title",
    "title_slug",
    "difficulty",
    "ac_rate",
    "paid_only",
    "is_favor",
    "has_solution",
    "has_video_solution",
    "n_tags",
]


def _zero_bool(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def explode_questions(pages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per question element of the given pages, in array order.

    Columns: snapshot_id, q_pos, the twelve question fields flattened
    (``QUESTION_FIELDS``), ``topic_tags`` (the raw tag array) and ``keep``.
    """
    # A plain posexplode would first test the size of each array, and parse each page twice for that.
    exploded = pages.select(
        "snapshot_id",
        "skip",
        *keep,
        F.posexplode_outer("questions").alias("idx", "q"),
    ).where(F.col("idx").isNotNull())
    q = F.col("q")
    return exploded.select(
        "snapshot_id",
        (F.col("skip") + F.col("idx")).alias("q_pos"),
        *keep,
        text.zero_text(q.getField("frontendQuestionId")).alias("question_id_text"),
        text.zero_text(q.getField("title")).alias("title"),
        text.zero_text(q.getField("titleSlug")).alias("title_slug"),
        text.zero_text(q.getField("difficulty")).alias("difficulty"),
        F.coalesce(q.getField("acRate"), F.lit(0.0)).alias("ac_rate"),
        _zero_bool(q.getField("paidOnly")).alias("paid_only"),
        _zero_bool(q.getField("isFavor")).alias("is_favor"),
        _zero_bool(q.getField("hasSolution")).alias("has_solution"),
        _zero_bool(q.getField("hasVideoSolution")).alias("has_video_solution"),
        array_length(q.getField("topicTags")).alias("n_tags"),
        q.getField("topicTags").alias("topic_tags"),
    )


def project_questions(items: DataFrame) -> DataFrame:
    """The four stored fields as sent: id (text), title, slug, difficulty."""
    return items.select(
        "snapshot_id",
        "q_pos",
        F.col("question_id_text").alias("id"),
        "title",
        F.col("title_slug").alias("slug"),
        "difficulty",
    )


def explode_tags(items: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per tag element of each question element; none for an empty or null array.

    Columns: snapshot_id, q_pos, t_pos, question_id_text, tag_id, name, slug, ``keep``.
    """
    exploded = items.select(
        "snapshot_id",
        "q_pos",
        "question_id_text",
        *keep,
        F.posexplode("topic_tags").alias("t_pos", "t"),
    )
    t = F.col("t")
    return exploded.select(
        "snapshot_id",
        "q_pos",
        F.col("t_pos").cast("int").alias("t_pos"),
        "question_id_text",
        text.zero_text(t.getField("id")).alias("tag_id"),
        text.zero_text(t.getField("name")).alias("name"),
        text.zero_text(t.getField("slug")).alias("slug"),
        *keep,
    )


def numeric_id_filter(items: DataFrame) -> DataFrame:
    """Question elements whose id is a strict 64-bit integer, with ``question_id``."""
    return items.withColumn("question_id", ids.strict_int64(F.col("question_id_text"))).filter(
        F.col("question_id").isNotNull()
    )


def question_checks(items: DataFrame) -> DataFrame:
    """Convert a question element to the stored column types and flag it.

    ``id`` is the trimmed 32-bit reading; ``reason`` is the first of
    bad_integer, nul_character and too_long, or null.  Accepted text is cut to
    its limit, which removes only spaces.
    """
    lim = schemas.QUESTION_LIMITS
    qid = ids.loose_int32(F.col("question_id_text"))
    cols = {"title": "title", "slug": "title_slug", "difficulty": "difficulty"}
    nul = F.lit(False)
    long_ = F.lit(False)
    for stored, src in cols.items():
        nul = nul | text.has_nul(F.col(src))
        long_ = long_ | text.too_long(F.col(src), lim[stored])
    reason = (
        F.when(qid.isNull(), F.lit("bad_integer"))
        .when(nul, F.lit("nul_character"))
        .when(long_, F.lit("too_long"))
    )
    return items.select(
        "*",
        qid.alias("id"),
        *(text.fit(F.col(src), lim[stored]).alias(f"checked_{stored}") for stored, src in cols.items()),
        reason.alias("reason"),
    )


def tag_checks(mentions: DataFrame) -> DataFrame:
    """Check a tag mention against the stored tag columns: checked_id, checked_name, reason."""
    lim = schemas.TAG_LIMITS
    tid, name = F.col("tag_id"), F.col("name")
    reason = F.when(text.has_nul(tid) | text.has_nul(name), F.lit("nul_character")).when(
        text.too_long(tid, lim["id"]) | text.too_long(name, lim["name"]), F.lit("too_long")
    )
    return mentions.select(
        "*",
        text.fit(tid, lim["id"]).alias("checked_id"),
        text.fit(name, lim["name"]).alias("checked_name"),
        reason.alias("reason"),
    )


def link_checks(mentions: DataFrame) -> DataFrame:
    """Check a link candidate: link_question_id (INT), checked_tag_id and reason.

    Needs ``question_id`` (the strict 64-bit id) on the mentions.
    """
    qid = F.col("question_id").try_cast("int")
    tid = F.col("tag_id")
    reason = (
        F.when(qid.isNull(), F.lit("bad_integer"))
        .when(text.has_nul(tid), F.lit("nul_character"))
        .when(text.too_long(tid, schemas.LINK_TAG_ID_LIMIT), F.lit("too_long"))
    )
    return mentions.select(
        "*",
        qid.alias("link_question_id"),
        text.fit(tid, schemas.LINK_TAG_ID_LIMIT).alias("checked_tag_id"),
        reason.alias("link_reason"),
    )


def listings(items: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Question listings: elements with a trimmed 32-bit id, one per (snapshot, id).

    If a snapshot lists an id twice the element at the smaller q_pos counts.
    The choice is an aggregate (min of a struct led by q_pos), so it combines
    map-side.  Columns: snapshot_id, question_id, q_pos and ``fields``.
    """
    fields = fields if fields is not None else [f for f in QUESTION_FIELDS if f != "n_tags"] + ["topic_tags"]
    keyed = items.withColumn("question_id", ids.loose_int32(F.col("question_id_text"))).filter(
        F.col("question_id").isNotNull()
    )
    first = keyed.groupBy("snapshot_id", "question_id").agg(
        F.min(F.struct("q_pos", *fields)).alias("first")
    )
    return first.select("snapshot_id", "question_id", "first.*")
