"""Small hand-made landed snapshots and stored tables for tests.

All questions, titles and tags here are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from tagledger import schemas
from tagledger.session import Catalog

T0 = datetime(2026, 6, 1, 16, 0, 0)


def question(qid, title, difficulty="Easy", tags=(), slug=None, **extra):
    q = {
        "acRate": 50.0, "difficulty": difficulty, "freqBar": None, "frontendQuestionId": qid,
        "isFavor": False, "paidOnly": False, "status": None, "title": title,
        "titleSlug": slug if slug is not None else (title.lower() if isinstance(title, str) else ""),
        "topicTags": [t if t is None else {"name": t[1], "id": t[0], "slug": t[0]} for t in tags],
        "hasSolution": False, "hasVideoSolution": False,
    }
    q.update(extra)
    return q


def body(total, questions):
    return json.dumps({"data": {"problemsetQuestionList": {"total": total, "questions": questions}}})


def landed_rows(spark: SparkSession, pages):
    """``pages``: (snapshot_id, skip, body[, landed_at]) tuples."""
    rows = []
    for i, p in enumerate(pages):
        at = p[3] if len(p) > 3 else T0 + timedelta(hours=i)
        rows.append((p[0], p[1], p[2], at))
    return spark.createDataFrame(rows, schemas.LANDED)


def empty_seeded(spark: SparkSession, seed_at=datetime(2026, 1, 1)) -> Catalog:
    empty = {n: spark.createDataFrame([], schemas.TABLES[n]) for n in ("questions", "tags", "questions_tags")}
    records = spark.createDataFrame([(1, 0, seed_at)], schemas.RECORDS)
    return Catalog(records=records, **empty)


def catalog(spark, questions=(), tags=(), links=(), records=((1, 0, datetime(2026, 1, 1)),)) -> Catalog:
    at = datetime(2026, 1, 1)
    return Catalog(
        questions=spark.createDataFrame([(i, t, s, d, at, at) for i, t, s, d in questions], schemas.QUESTIONS),
        tags=spark.createDataFrame([(i, n, at, at) for i, n in tags], schemas.TAGS),
        questions_tags=spark.createDataFrame([(i, q, t, at, at) for i, q, t in links], schemas.LINKS),
        records=spark.createDataFrame(list(records), schemas.RECORDS),
    )
