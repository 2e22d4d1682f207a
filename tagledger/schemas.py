"""Fixed schemas of the landed input and of the stored catalog."""

from __future__ import annotations

from pyspark.sql import types as T

CORRUPT = "_corrupt_record"

TOPIC_TAG = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("slug", T.StringType()),
    ]
)

# freqBar and status may hold any JSON value; a string field keeps the raw JSON
# text of a number or an object, so they never make a page mistyped.
QUESTION = T.StructType(
    [
        T.StructField("acRate", T.DoubleType()),
        T.StructField("difficulty", T.StringType()),
        T.StructField("freqBar", T.StringType()),
        T.StructField("frontendQuestionId", T.StringType()),
        T.StructField("isFavor", T.BooleanType()),
        T.StructField("paidOnly", T.BooleanType()),
        T.StructField("status", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("titleSlug", T.StringType()),
        T.StructField("topicTags", T.ArrayType(TOPIC_TAG)),
        T.StructField("hasSolution", T.BooleanType()),
        T.StructField("hasVideoSolution", T.BooleanType()),
    ]
)

QUESTION_LIST = T.StructType(
    [
        T.StructField("total", T.LongType()),
        T.StructField("questions", T.ArrayType(QUESTION)),
    ]
)

# The list API's response: the GraphQL envelope around the question list.
RESPONSE = T.StructType(
    [
        T.StructField(
            "data",
            T.StructType([T.StructField("problemsetQuestionList", QUESTION_LIST)]),
        ),
        T.StructField("errors", T.ArrayType(T.StructType([T.StructField("message", T.StringType())]))),
        T.StructField(CORRUPT, T.StringType()),
    ]
)

# The response as it is judged: fields that must hold text keep the type that each value was sent in.
JUDGED_RESPONSE = f"""data STRUCT<problemsetQuestionList: STRUCT<total: BIGINT, questions: ARRAY<STRUCT<
    acRate: DOUBLE, difficulty: VARIANT, frontendQuestionId: VARIANT, isFavor: BOOLEAN, paidOnly: BOOLEAN,
    title: VARIANT, titleSlug: VARIANT, topicTags: ARRAY<STRUCT<name: VARIANT, id: VARIANT, slug: VARIANT>>,
    hasSolution: BOOLEAN, hasVideoSolution: BOOLEAN>>>>,
    errors ARRAY<STRUCT<message: STRING>>, {CORRUPT} STRING"""

# One landed page: a raw response body with the snapshot it belongs to.
LANDED = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("skip", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

QUESTIONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("slug", T.StringType()),
        T.StructField("difficulty", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

TAGS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

LINKS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("question_id", T.LongType()),
        T.StructField("tag_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

RECORDS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("total", T.IntegerType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

REJECTS = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("q_pos", T.LongType()),
        T.StructField("t_pos", T.IntegerType()),
        T.StructField("target", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

TABLES = {
    "questions": QUESTIONS,
    "tags": TAGS,
    "questions_tags": LINKS,
    "records": RECORDS,
}

# Column limits of the stored tables, in characters.
QUESTION_LIMITS = {"title": 255, "slug": 255, "difficulty": 20}
TAG_LIMITS = {"id": 255, "name": 50}
LINK_TAG_ID_LIMIT = 255

SUMMARY = "snapshot_id BIGINT, status STRING, questions_added BIGINT, tags_added BIGINT, links_added BIGINT, rejected BIGINT"
