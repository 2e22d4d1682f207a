"""Jobs over the landed pages: decoding, elements and their checks, landing audits."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagledger import schemas
from tagledger.functions import ids, text
from tagledger.jobs import DEFAULT_NOW
from tagledger.operators import elements as el
from tagledger.operators import graph
from tagledger.operators.joins import fits
from tagledger.operators.numbering import in_ranges
from tagledger.plans import refresh
from tagledger.session import kept, new_work_dir, read_catalog, read_landed
from tagledger.sources import drift, landed


def _good_pages(spark: SparkSession, folder: str) -> DataFrame:
    return landed.good_snapshots(read_landed(spark, folder))[0]


def good_items(spark: SparkSession, folder: str) -> DataFrame:
    """Question elements of good snapshots (distinct pages), zero-filled."""
    return el.explode_questions(_good_pages(spark, folder))


def snapshot_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Pages of good snapshots: snapshot_id, skip, total and the number of questions."""
    return landed.snapshot_pages(read_landed(spark, folder))


def bad_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots rejected whole, and why; each is also written as a bad_document reject."""
    bad = landed.bad_snapshots(landed.good_snapshots(read_landed(spark, folder))[1])
    path = new_work_dir(spark, "bad-documents")
    bad.select(
        "snapshot_id", F.lit(None).cast("long").alias("q_pos"), F.lit(None).cast("int").alias("t_pos"),
        F.lit("document").alias("target"), F.col("snapshot_id").cast("string").alias("key"),
        F.format_string("bad_pages=%d totals_disagree=%s two_bodies=%s", "bad_pages", "totals_disagree", "two_bodies").alias("detail"),
        F.lit("bad_document").alias("reason"),
    ).write.parquet(path)
    return spark.read.parquet(path).select("snapshot_id").join(bad, "snapshot_id")


def explode_questions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per question element of good snapshots, with all twelve fields flattened."""
    return good_items(spark, folder).select("snapshot_id", "q_pos", *el.QUESTION_FIELDS)


def project_questions(spark: SparkSession, folder: str) -> DataFrame:
    """The four stored fields of each question element, as sent."""
    return el.project_questions(good_items(spark, folder))


def explode_tags(spark: SparkSession, folder: str) -> DataFrame:
    """One row per tag element of each question element of good snapshots."""
    return el.explode_tags(good_items(spark, folder)).select(
        "snapshot_id", "q_pos", "t_pos", "question_id_text", "tag_id", "name", "slug"
    )


def numeric_id_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Question elements whose id is a strict 64-bit integer, with its value."""
    return el.numeric_id_filter(good_items(spark, folder)).select("snapshot_id", "q_pos", "question_id")


def question_column_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Each question element converted to the stored columns, with its reject reason."""
    checked = el.question_checks(good_items(spark, folder))
    return checked.select(
        "snapshot_id", "q_pos", "id",
        F.col("checked_title").alias("title"), F.col("checked_slug").alias("slug"),
        F.col("checked_difficulty").alias("difficulty"), "reason",
    )


def _strict_mentions(spark: SparkSession, folder: str) -> DataFrame:
    strict = el.numeric_id_filter(good_items(spark, folder))
    return el.explode_tags(strict, keep=("question_id",))


def tag_column_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Each tag mention of a strict-id question checked against the stored tag columns."""
    checked = el.tag_checks(_strict_mentions(spark, folder))
    return checked.select("snapshot_id", "q_pos", "t_pos", F.col("checked_id").alias("id"),
                          F.col("checked_name").alias("name"), "reason")


def link_column_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Each link candidate checked against the stored link columns."""
    checked = el.link_checks(_strict_mentions(spark, folder))
    return checked.select("snapshot_id", "q_pos", "t_pos", F.col("link_question_id").alias("question_id"),
                          "tag_id", F.col("link_reason").alias("reason"))


def id_parse_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Id texts that the question insert and the link guard read differently."""
    items = good_items(spark, folder)
    per_text = items.groupBy("question_id_text").agg(F.count(F.lit(1)).alias("elements"))
    q = ids.loose_int32(F.col("question_id_text"))
    link = ids.strict_int64(F.col("question_id_text"))
    out = per_text.select(F.col("question_id_text").alias("id_text"), q.alias("question_id"), link.alias("link_id"), "elements")
    return out.filter(~F.col("question_id").cast("long").eqNullSafe(F.col("link_id")))


def long_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Text values of good snapshots over their stored column limits."""
    items = good_items(spark, folder)
    qfields = [("title", "title", 255), ("slug", "title_slug", 255), ("difficulty", "difficulty", 20)]
    q = items.select("snapshot_id", "q_pos", F.explode(F.array(*(
        F.struct(F.lit(name).alias("field"), text.stored_length(F.col(src)).alias("length"), F.lit(lim).alias("lim"))
        for name, src, lim in qfields))).alias("v")).select("snapshot_id", "q_pos", F.lit(-1).alias("t_pos"), "v.*")
    mentions = el.explode_tags(items)
    tfields = [("tag_id", "tag_id", schemas.TAG_LIMITS["id"]), ("tag_name", "name", schemas.TAG_LIMITS["name"])]
    t = mentions.select("snapshot_id", "q_pos", "t_pos", F.explode(F.array(*(
        F.struct(F.lit(name).alias("field"), text.stored_length(F.col(src)).alias("length"), F.lit(lim).alias("lim"))
        for name, src, lim in tfields))).alias("v")).select("snapshot_id", "q_pos", "t_pos", "v.*")
    both = q.unionByName(t)
    return both.filter(F.col("length") > F.col("lim")).select(
        "snapshot_id", "q_pos", F.col("t_pos").cast("int").alias("t_pos"), "field", F.col("length").cast("int").alias("length")
    )


def snapshot_total_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per good snapshot: claimed total against the elements it lists."""
    pages = _good_pages(spark, folder).select("snapshot_id", "skip", "total", F.posexplode_outer("questions").alias("i", "q"))
    id_text = F.when(F.col("i").isNotNull(), text.zero_text(F.col("q.frontendQuestionId")))
    # Per id text first, so that a snapshot's distinct ids are counted without gathering them.
    per_id = pages.groupBy("snapshot_id", "total", id_text.alias("id_text")).agg(
        F.count("i").alias("elements"), F.count_if(F.coalesce(F.col("i"), F.lit(0)) == 0).alias("pages"))
    counts = per_id.groupBy("snapshot_id", "total").agg(
        F.sum("pages").alias("pages"), F.sum("elements").alias("elements"), F.count_if(F.col("id_text") != "").alias("distinct_ids"))
    return counts.select(
        "snapshot_id", "total", "pages", "elements", "distinct_ids", (F.col("total") - F.col("elements")).alias("drift"))


def duplicate_page_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows that arrived two or more times, identical in every column."""
    raw = read_landed(spark, folder)
    counted = raw.groupBy("snapshot_id", "skip", "landed_at", "body").agg(F.count(F.lit(1)).alias("copies"))
    return counted.filter(F.col("copies") >= 2).select("snapshot_id", "skip", "landed_at", "copies")


def late_landed_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots that finished landing after a greater snapshot started landing.

    Per snapshot (one small row each) a suffix minimum of first landings over
    greater ids finds the late ones; only those are range-joined back to count
    how many greater snapshots overtook them.
    """
    raw = read_landed(spark, folder)
    per = raw.groupBy("snapshot_id").agg(F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"))
    per = in_ranges(per, ["snapshot_id"])
    after = Window.orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    later = per.groupBy("_range").agg(F.min("first_landed").alias("_first")).select("_range", F.min("_first").over(after).alias("_later"))
    within = Window.partitionBy("_range").orderBy(F.col("snapshot_id").desc()).rowsBetween(Window.unboundedPreceding, -1)
    late = per.join(F.broadcast(later), "_range").withColumn(
        "_next_first", F.least("_later", F.min("first_landed").over(within))
    ).filter(F.col("last_landed") > F.col("_next_first")).select("snapshot_id", "first_landed", "last_landed")
    others = per.select(F.col("snapshot_id").alias("b_id"), F.col("first_landed").alias("b_first"))
    cond = (F.col("b_id") > F.col("snapshot_id")) & (F.col("b_first") < F.col("last_landed"))
    joined = others.join(F.broadcast(late), cond, "inner") if fits(late, 100_000) else late.join(others, cond, "inner")
    return joined.groupBy("snapshot_id", "first_landed", "last_landed").agg(F.count(F.lit(1)).alias("overtaken_by"))


def snapshot_page_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Pages of good snapshots whose next page does not start where they end.

    A page covers positions [skip, skip + n_questions).  For every page but the
    snapshot's last, the next page should start at skip + n_questions; a page
    whose successor starts later leaves a gap, one whose range overlaps the next
    page's start lists questions twice.  Equi- and range-joins over one small
    row per page replace a window per snapshot, so a snapshot with a huge number
    of pages is spread over many tasks.

    Columns: snapshot_id, skip, n_questions, next_skip (null if none follows), issue
    ('gap' or 'overlap').
    """
    pages = kept(landed.snapshot_pages(read_landed(spark, folder)).select("snapshot_id", "skip", "n_questions"), "page-sizes")
    pages = pages.withColumn("end", F.col("skip") + F.col("n_questions"))
    last = pages.groupBy("snapshot_id").agg(F.max("skip").alias("_last"))
    starts = pages.select("snapshot_id", F.col("skip").alias("next_skip"))
    inner = pages.join(last, "snapshot_id").filter(F.col("skip") < F.col("_last"))
    exact = inner.join(starts, (inner["snapshot_id"] == starts["snapshot_id"]) & (starts["next_skip"] == inner["end"]), "left_semi")
    broken = inner.join(exact.select("snapshot_id", "skip"), ["snapshot_id", "skip"], "left_anti")
    # The next page after each broken one: the smallest greater skip.
    cand = broken.alias("p").join(starts.alias("s"), (F.col("p.snapshot_id") == F.col("s.snapshot_id")) & (F.col("s.next_skip") > F.col("p.skip")))
    nxt = cand.groupBy(F.col("p.snapshot_id").alias("snapshot_id"), F.col("p.skip").alias("skip"),
                       F.col("p.n_questions").alias("n_questions"), F.col("p.end").alias("end")).agg(F.min("s.next_skip").alias("next_skip"))
    issue = F.when(F.col("next_skip") > F.col("end"), F.lit("gap")).otherwise(F.lit("overlap"))
    return nxt.select("snapshot_id", "skip", "n_questions", "next_skip", issue.alias("issue"))


def catalog_refresh(spark: SparkSession, folder: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Refresh the stored questions, tags and links from the landed pages; each question with its tag names."""
    return refresh.question_tags(refresh.refreshed_catalog(read_catalog(spark, folder), good_items(spark, folder), now))


def listing_id_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Per good snapshot: its listing, and the range and number of its question ids."""
    return id_ranges(good_items(spark, folder))


def id_ranges(items: DataFrame) -> DataFrame:
    """``listing_id_ranges`` of question elements.

    Snapshots that share a question belong to one listing, named after its
    smallest snapshot_id.  Linking each snapshot to the first one that lists the
    same question connects them all without pairing them up.
    """
    listed = kept(el.listings(items, fields=[]).select("snapshot_id", "question_id"), "listed")
    first = listed.groupBy("question_id").agg(F.min("snapshot_id").alias("tag_a"))
    edges = listed.join(first, "question_id").select("tag_a", F.col("snapshot_id").alias("tag_b")).filter("tag_a < tag_b").distinct()
    ranges = listed.groupBy("snapshot_id").agg(
        F.min("question_id").alias("min_question_id"), F.max("question_id").alias("max_question_id"),
        F.count(F.lit(1)).alias("questions"))
    groups = graph.components(ranges.select(F.col("snapshot_id").alias("tag_id")), edges)
    groups = groups.select(F.col("tag_id").alias("snapshot_id"), F.col("component").alias("listing"))
    return groups.join(ranges, "snapshot_id")


def field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """The fields that listed questions carry, with their JSON types, first and last sighting, and whether the schema expects them."""
    return drift.field_drift(read_landed(spark, folder))
