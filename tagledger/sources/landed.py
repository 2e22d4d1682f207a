"""Decoding landed API pages and judging whole snapshots.

A snapshot is every distinct landed row of one ``snapshot_id``.  It is *good*
when every body parses against the fixed response schema, carries no non-empty
``errors`` array and no mistyped field, no ``skip`` carries two different
bodies, and all pages agree on ``total`` (a page whose data is null lists no
questions and has total 0).  Only good snapshots are loaded; a bad one is
rejected whole.

Scale: each landed row is judged where it is read and leaves only a few small
columns for the verdicts, which combine map-side.  Bodies are read a second time
for the pages of good snapshots, so no decoded copy of the table is ever written.
The verdicts also say which pages landed more than once and which copy to take,
so bodies are neither shuffled nor sorted to drop the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagledger import schemas
from tagledger.operators.joins import sized_join
from tagledger.session import kept

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": schemas.CORRUPT, "allowNonNumericNumbers": "false"}

UNPARSABLE = "unparsable"
ERRORS = "errors"
MISTYPED = "mistyped"

COPY = "landed_copy"


def array_length(arr) -> "F.Column":
    """Number of elements, 0 for a null array."""
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("int")


def _mistyped_texts(questions) -> "F.Column":
    """Whether a text field of a question holds another JSON type.

    A string field of ``from_json`` takes any value as text, so these fields are
    read as variants, which keep their type.  A question id may also be a number.
    """
    def is_other(value, allowed):
        return F.coalesce(~F.schema_of_variant(value).rlike(f"^({allowed}|VOID)"), F.lit(False))

    def tag_is_bad(tag):
        return is_other(tag["name"], "STRING") | is_other(tag["id"], "STRING") | is_other(tag["slug"], "STRING")

    def question_is_bad(q):
        texts = is_other(q["title"], "STRING") | is_other(q["titleSlug"], "STRING") | is_other(q["difficulty"], "STRING")
        ids = is_other(q["frontendQuestionId"], "STRING|BIGINT|DECIMAL|DOUBLE")
        return texts | ids | F.coalesce(F.exists(q["topicTags"], tag_is_bad), F.lit(False))

    return F.coalesce(F.exists(questions, question_is_bad), F.lit(False))


def decode_bodies(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``doc`` (the decoded response, its texts as variants) and ``problem`` to rows holding a body.

    ``problem`` is the first of ``unparsable`` (not one JSON document), ``errors`` (a
    non-empty errors array) and ``mistyped`` (a field of the wrong type), or null.
    """
    doc = F.from_json(F.col(body), schemas.JUDGED_RESPONSE, _JSON_OPTIONS)
    out = df.withColumn("doc", doc)
    corrupt = F.col("doc").isNull() | F.col(f"doc.{schemas.CORRUPT}").isNotNull()
    raw_errors = F.json_array_length(F.get_json_object(F.col(body), "$.errors"))
    # from_json stops after the first document; as an array, the body must hold exactly one.
    one_document = F.coalesce(F.json_array_length(F.concat(F.lit("["), F.col(body), F.lit("]"))) == 1, F.lit(False))
    problem = (
        F.when(~one_document, F.lit(UNPARSABLE))
        .when(~corrupt & (F.coalesce(F.size("doc.errors"), F.lit(0)) > 0), F.lit(ERRORS))
        .when(~corrupt, F.when(_mistyped_texts(F.col("doc.data.problemsetQuestionList.questions")), F.lit(MISTYPED)))
        .when(F.try_parse_json(F.col(body)).isNull(), F.lit(UNPARSABLE))
        .when(F.coalesce(raw_errors, F.lit(0)) > 0, F.lit(ERRORS))
        .otherwise(F.lit(MISTYPED))
    )
    return out.withColumn("problem", problem)


def tell_copies_apart(raw: DataFrame, root: str | None = None) -> DataFrame:
    """The landed rows with ``landed_copy``, a number that differs between the copies of a page.

    It comes from where a row is stored, so it is the same in every scan.  Rows that
    aren't read from Parquet files are written down first.
    """
    if COPY in raw.columns:
        return raw
    hidden = raw._jdf.queryExecution().analyzed().metadataOutput()
    if not any("row_index" in hidden.apply(i).dataType().simpleString() for i in range(hidden.size())):
        raw = kept(raw, "landed", root)
    return raw.withColumn(COPY, F.xxhash64("_metadata.file_path", "_metadata.row_index"))


def distinct_rows(raw: DataFrame) -> DataFrame:
    """The landed rows without exact repeats; only hashes of the bodies are shuffled."""
    raw = tell_copies_apart(raw).withColumn("body_hash", F.coalesce(F.sha2("body", 256), F.lit("")))
    key = ["snapshot_id", "skip", "landed_at", "body_hash"]
    repeated = raw.groupBy(*key).agg(F.min(COPY).alias("first_copy"), F.count(F.lit(1)).alias("landings")).where("landings > 1")
    rows = sized_join(raw, repeated.drop("landings"), key, "left", salt_by=F.col(COPY))
    return rows.where(F.col("first_copy").isNull() | (F.col("first_copy") == F.col(COPY))).drop("body_hash", "first_copy", COPY)


def judge_pages(raw: DataFrame, root: str | None = None) -> DataFrame:
    """One narrow row per snapshot_id and skip of the rows of ``tell_copies_apart``, kept in the shared folder.

    Columns: two_bodies, bad_rows (distinct landed rows with a problem),
    min_total, max_total, first_landed, last_landed, landings, and first_copy,
    the copy that stands for the page.
    """
    decoded = decode_bodies(raw)
    # The total a page claims, for every page that is JSON: a mistyped page is
    # read field by field so that its total still counts in the agreement check.
    raw_total = F.get_json_object(F.col("body"), "$.data.problemsetQuestionList.total").try_cast("bigint")
    claimed = (
        F.when(F.col("problem") == F.lit(UNPARSABLE), F.lit(None).cast("long"))
        .when(F.col("problem") == F.lit(MISTYPED), F.coalesce(raw_total, F.lit(0).cast("long")))
        .otherwise(F.coalesce(F.col("doc.data.problemsetQuestionList.total"), F.lit(0).cast("long")))
    )
    rows = decoded.select(
        "snapshot_id", "skip", "landed_at", F.coalesce(F.sha2("body", 256), F.lit("")).alias("body_hash"),
        F.col("problem").isNotNull().alias("bad"), claimed.alias("total"), COPY,
    )
    distinct = rows.groupBy("snapshot_id", "skip", "landed_at", "body_hash", "bad", "total").agg(
        F.min(COPY).alias("first_copy"), F.count(F.lit(1)).alias("landings"))
    pages = distinct.groupBy("snapshot_id", "skip").agg(
        (F.min("body_hash") != F.max("body_hash")).alias("two_bodies"),
        F.count_if("bad").alias("bad_rows"),
        F.min("total").alias("min_total"),
        F.max("total").alias("max_total"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        F.sum("landings").alias("landings"),
        F.min("first_copy").alias("first_copy"),
    )
    return kept(pages, "pages", root)


def snapshot_health(judged: DataFrame, root: str | None = None) -> DataFrame:
    """One row per snapshot_id of ``judge_pages`` with its verdict, kept in the shared folder.

    Columns: snapshot_id, bad_pages (distinct landed rows with a problem),
    totals_disagree, two_bodies, good, total (the agreed total of a good
    snapshot), pages, first_landed, last_landed.
    """
    snap = judged.groupBy("snapshot_id").agg(
        F.sum("bad_rows").cast("long").alias("bad_pages"),
        F.coalesce(F.min("min_total") != F.max("max_total"), F.lit(False)).alias("totals_disagree"),
        F.max("two_bodies").alias("two_bodies"),
        F.min("min_total").alias("total"),
        F.count(F.lit(1)).alias("pages"),
        F.min("first_landed").alias("first_landed"),
        F.max("last_landed").alias("last_landed"),
    )
    good = (F.col("bad_pages") == 0) & ~F.col("totals_disagree") & ~F.col("two_bodies")
    return kept(snap.withColumn("good", good).withColumn("total", F.when(good, F.col("total"))), "snapshots", root)


def bad_snapshots(health: DataFrame) -> DataFrame:
    """The snapshots rejected whole, with what made them bad."""
    return health.filter(~F.col("good")).select("snapshot_id", "bad_pages", "totals_disagree", "two_bodies")


def good_pages(raw: DataFrame, judged: DataFrame, snapshots: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The distinct pages of the given good ``snapshots``: snapshot_id, skip, total, questions and ``keep``.

    ``keep`` names further columns of ``snapshots``.  All copies of a page of a
    good snapshot have the same body, so the first one serves.  Only the list of
    pages that landed repeatedly is joined to the bodies: up to a checked size it
    is broadcast, and no body is moved.
    """
    wanted = snapshots.select("snapshot_id", "total", *keep)
    repeated = judged.where("landings > 1").select("snapshot_id", "skip", "first_copy")
    copies = sized_join(raw.select("snapshot_id", "skip", "body", COPY), wanted, ["snapshot_id"], "inner", salt_by=F.col("skip"))
    copies = sized_join(copies, repeated, ["snapshot_id", "skip"], "left", salt_by=F.col(COPY))
    pages = copies.where(F.col("first_copy").isNull() | (F.col("first_copy") == F.col(COPY)))
    doc = F.from_json("body", schemas.RESPONSE, _JSON_OPTIONS)
    return pages.select("snapshot_id", "skip", "total", *keep, doc["data"]["problemsetQuestionList"]["questions"].alias("questions"))


def good_snapshots(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pages, health) of landed rows: the pages of good snapshots, and all verdicts."""
    raw = tell_copies_apart(raw)
    judged = judge_pages(raw)
    health = snapshot_health(judged)
    return good_pages(raw, judged, health.filter("good")), health


def snapshot_pages(raw: DataFrame) -> DataFrame:
    """Per page of a good snapshot: snapshot_id, skip, total and n_questions."""
    pages, _ = good_snapshots(raw)
    return pages.select("snapshot_id", "skip", "total", array_length(F.col("questions")).alias("n_questions"))
