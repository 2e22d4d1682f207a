"""Jobs over the stored catalog: the report, lookups, audits, deletes, the tag graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagledger.operators import audit, coverage, graph, publish, removal, report
from tagledger.operators import checkpoint as cp
from tagledger.session import kept, new_work_dir, read_catalog, read_table


def _cat(spark: SparkSession, folder: str):
    return read_catalog(spark, folder)


def question_tag_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each linked question with its title, slug, difficulty and comma-joined tag names."""
    c = _cat(spark, folder)
    return report.question_tag_report(c.questions, c.tags, c.questions_tags)


def report_distinct_tags(spark: SparkSession, folder: str) -> DataFrame:
    """The report with each (question, tag) link counted once."""
    c = _cat(spark, folder)
    return report.report_distinct_tags(c.questions, c.tags, c.questions_tags)


def link_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored link with its question's fields and its tag's name."""
    c = _cat(spark, folder)
    return report.link_lookup(c.questions, c.tags, c.questions_tags)


# The latest load time in the stored sample catalogs is in mid 2026; this
# wall-clock moment falls inside their history.
DEFAULT_AS_OF = "2025-06-01 00:00:00"


def catalog_as_of(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The report as the catalog stood at a past wall-clock moment."""
    c = _cat(spark, folder)
    return report.catalog_as_of(c.questions, c.tags, c.questions_tags, as_of)


def untagged_questions(spark: SparkSession, folder: str) -> DataFrame:
    c = _cat(spark, folder)
    return audit.untagged_questions(c.questions, c.questions_tags)


def tag_question_counts(spark: SparkSession, folder: str) -> DataFrame:
    c = _cat(spark, folder)
    return audit.tag_question_counts(c.questions, c.tags, c.questions_tags)


def difficulty_tag_matrix(spark: SparkSession, folder: str) -> DataFrame:
    c = _cat(spark, folder)
    return audit.difficulty_tag_matrix(c.questions, c.tags, c.questions_tags)


def duplicate_link_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return audit.duplicate_link_pairs(_cat(spark, folder).questions_tags)


def link_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the oldest row of each (question, tag) pair; written to a new location."""
    compacted = audit.link_compaction(_cat(spark, folder).questions_tags)
    path = new_work_dir(spark, "links-compacted")
    compacted.write.parquet(path)
    return spark.read.parquet(path)


def orphan_links(spark: SparkSession, folder: str) -> DataFrame:
    c = _cat(spark, folder)
    return audit.orphan_links(c.questions, c.tags, c.questions_tags)


def catalog_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    c = _cat(spark, folder)
    return audit.catalog_integrity_audit(c.questions, c.tags, c.questions_tags, c.records)


def slug_title_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return audit.slug_title_mismatch(_cat(spark, folder).questions)


def checkpoint_read(spark: SparkSession, folder: str) -> DataFrame:
    """The checkpoint the daily load compares with: the oldest records row's total."""
    return cp.checkpoint_read(_cat(spark, folder).records, cp.OLDEST)


def checkpoint_read_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Opt-in: the newest records row's total."""
    return cp.checkpoint_read(_cat(spark, folder).records, cp.LATEST)


def checkpoint_history(spark: SparkSession, folder: str) -> DataFrame:
    return cp.checkpoint_history(_cat(spark, folder).records)


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "removal_requests")


def _write_tables(spark: SparkSession, name: str, **tables: DataFrame) -> dict[str, DataFrame]:
    root = new_work_dir(spark, name)
    out = {}
    for table, df in tables.items():
        df.write.parquet(f"{root}/{table}")
        out[table] = spark.read.parquet(f"{root}/{table}")
    return out


def cascade_delete_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Delete requested questions and their links; the results go to a new location."""
    c = _cat(spark, folder)
    ids_ = removal.requested_question_ids(_requests(spark, folder).filter(F.col("kind") == "question"))
    q, links = removal.delete_questions(c.questions, c.questions_tags, ids_)
    out = _write_tables(spark, "delete-questions", questions=q, questions_tags=links)
    return out["questions_tags"].select("id", "question_id", "tag_id")


def cascade_delete_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Delete requested tags and their links; the results go to a new location."""
    c = _cat(spark, folder)
    ids_ = removal.requested_tag_ids(_requests(spark, folder).filter(F.col("kind") == "tag"))
    t, links = removal.delete_tags(c.tags, c.questions_tags, ids_)
    out = _write_tables(spark, "delete-tags", tags=t, questions_tags=links)
    return out["questions_tags"].select("id", "question_id", "tag_id")


def removal_request_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all removal requests with cascading deletes; what each request did."""
    c = _cat(spark, folder)
    reqs = _requests(spark, folder)
    outcome = removal.apply_requests(c.questions, c.tags, c.questions_tags, reqs)
    q, links = removal.delete_questions(c.questions, c.questions_tags, removal.requested_question_ids(reqs.filter(F.col("kind") == "question")))
    t, links = removal.delete_tags(c.tags, links, removal.requested_tag_ids(reqs.filter(F.col("kind") == "tag")))
    _write_tables(spark, "removals", questions=q, tags=t, questions_tags=links)
    return outcome


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    c = _cat(spark, folder)
    return audit.existing_pairs(c.questions, c.tags, c.questions_tags)


def tag_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return graph.cooccurrence(_pairs(spark, folder))


def _graph(spark: SparkSession, folder: str):
    c = _cat(spark, folder)
    edges = graph.cooccurrence(audit.existing_pairs(c.questions, c.tags, c.questions_tags))
    return graph.nodes(c.tags, c.questions_tags), edges


def tag_graph_components(spark: SparkSession, folder: str) -> DataFrame:
    n, e = _graph(spark, folder)
    return graph.components(n, e)


def tag_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    n, e = _graph(spark, folder)
    return graph.pagerank(n, e)


def similar_questions_by_tags(spark: SparkSession, folder: str) -> DataFrame:
    return graph.similar_sets(_pairs(spark, folder))


def tag_heavy_hitters_approx(spark: SparkSession, folder: str, share: float = 0.05) -> DataFrame:
    """Tags holding at least ``share`` of the links with a tag, with their row counts.

    Counting per tag is a single aggregate that combines map-side, so the
    counts are exact at the cost of one small shuffle of one row per tag per task.
    """
    links = _cat(spark, folder).questions_tags.filter(F.col("tag_id").isNotNull())
    counts = links.groupBy("tag_id").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_total"))
    return counts.filter(F.col("n") >= F.lit(share) * total.scalar()).select(
        "tag_id", F.col("n").cast("double").alias("estimated_rows")
    )


def catalog_publish(spark: SparkSession, folder: str, page_size: int = publish.PAGE_SIZE) -> DataFrame:
    """Write the stored catalog as the list API's pages; each question as read back from them, with its place."""
    c = _cat(spark, folder)
    return publish.published_questions(kept(publish.response_pages(c.questions, c.tags, c.questions_tags, page_size), "published"))


def study_plan(spark: SparkSession, folder: str) -> DataFrame:
    """A short list of questions that together cover every tag, the most useful first."""
    c = _cat(spark, folder)
    return coverage.study_plan(c.questions, c.tags, c.questions_tags)
