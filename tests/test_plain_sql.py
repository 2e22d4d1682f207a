"""Stored-table queries against the same queries in plain SQL, run in DuckDB over the same files."""

import math
import os

import duckdb
import pytest

from tagledger.jobs import landed, stored
from tagledger.operators import plain_sql as sql

CASES = [
    ("question_tag_report", stored.question_tag_report, sql.QUESTION_TAG_REPORT_SQL),
    ("report_distinct_tags", stored.report_distinct_tags, sql.REPORT_DISTINCT_TAGS_SQL),
    ("link_lookup", stored.link_lookup, sql.LINK_LOOKUP_SQL),
    ("untagged_questions", stored.untagged_questions, sql.UNTAGGED_QUESTIONS_SQL),
    ("tag_question_counts", stored.tag_question_counts, sql.TAG_QUESTION_COUNTS_SQL),
    ("difficulty_tag_matrix", stored.difficulty_tag_matrix, sql.DIFFICULTY_TAG_MATRIX_SQL),
    ("duplicate_link_pairs", stored.duplicate_link_pairs, sql.DUPLICATE_LINK_PAIRS_SQL),
    ("link_compaction", stored.link_compaction, sql.LINK_COMPACTION_SQL),
    ("orphan_links", stored.orphan_links, sql.ORPHAN_LINKS_SQL),
    ("checkpoint_read", stored.checkpoint_read, sql.CHECKPOINT_READ_SQL),
    ("checkpoint_read_latest", stored.checkpoint_read_latest, sql.CHECKPOINT_READ_LATEST_SQL),
    ("checkpoint_history", stored.checkpoint_history, sql.CHECKPOINT_HISTORY_SQL),
    ("tag_cooccurrence", stored.tag_cooccurrence, sql.TAG_COOCCURRENCE_SQL),
    ("duplicate_page_deliveries", landed.duplicate_page_deliveries, sql.DUPLICATE_PAGE_DELIVERIES_SQL),
    ("late_landed_snapshots", landed.late_landed_snapshots, sql.LATE_LANDED_SNAPSHOTS_SQL),
    ("slug_title_mismatch", stored.slug_title_mismatch, sql.SLUG_TITLE_MISMATCH_SQL),
    ("catalog_integrity_audit", stored.catalog_integrity_audit, sql.CATALOG_INTEGRITY_AUDIT_SQL),
    ("tag_heavy_hitters_approx", stored.tag_heavy_hitters_approx, sql.TAG_HEAVY_HITTERS_SQL),
    ("catalog_as_of", stored.catalog_as_of, sql.CATALOG_AS_OF_SQL),
    ("catalog_publish", stored.catalog_publish, sql.CATALOG_PUBLISH_SQL),
    ("cascade_delete_questions", stored.cascade_delete_questions, sql.CASCADE_DELETE_QUESTIONS_SQL),
    ("cascade_delete_tags", stored.cascade_delete_tags, sql.CASCADE_DELETE_TAGS_SQL),
    ("removal_request_apply", stored.removal_request_apply, sql.REMOVAL_REQUEST_APPLY_SQL),
]

TABLES = ["api_responses", "questions", "tags", "questions_tags", "records", "removal_requests"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_matches_plain_sql(spark, data_root, folder, name, job, statement):
    path = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    expected = _rows(con.execute(statement).fetchall())
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = _rows(tuple(r) for r in job(spark, path).collect())
    assert got == expected
