"""Reports and deletes over hand-made stored tables (content made up for the tests)."""

from tagledger.operators import removal, report
from tests.builders import catalog


def stored(spark):
    return catalog(
        spark,
        questions=[(1, "One", "one", "Easy"), (2, "Two", "two", "Hard"), (3, "Three", "three", "Easy")],
        tags=[("t1", "Array"), ("t2", None)],
        links=[(1, 1, "t1"), (2, 1, "t1"), (3, 1, "t2"), (4, 2, "t2"), (5, None, "t1")],
    )


def rep(cat, links=None):
    out = report.question_tag_report(cat.questions, cat.tags, links if links is not None else cat.questions_tags)
    return {r.question_id: r.tags for r in out.collect()}


def test_report_keeps_repeats_and_null_groups(spark):
    assert rep(stored(spark)) == {1: "Array, Array", 2: None, None: "Array"}


def test_delete_question_cascades(spark):
    cat = stored(spark)
    ids_ = spark.createDataFrame([(1,)], "id long")
    _, links = removal.delete_questions(cat.questions, cat.questions_tags, ids_)
    assert links.count() == 2
    assert rep(cat, links) == {2: None, None: "Array"}


def test_delete_tag_cascades(spark):
    cat = stored(spark)
    ids_ = spark.createDataFrame([("t1",)], "id string")
    _, links = removal.delete_tags(cat.tags, cat.questions_tags, ids_)
    assert links.count() == 2
    assert rep(cat, links) == {1: None, 2: None}


def test_removal_requests(spark):
    cat = stored(spark)
    from datetime import datetime

    reqs = spark.createDataFrame(
        [(1, "question", " 1", datetime(2026, 1, 2)), (2, "question", "+1", datetime(2026, 1, 3)),
         (3, "tag", "t9", datetime(2026, 1, 1)), (4, "question", "x1", datetime(2026, 1, 1)),
         (5, "tag", "t1", datetime(2026, 1, 5))],
        "request_id long, kind string, target_id string, requested_at timestamp",
    )
    out = {r.request_id: (r.status, r.links_removed) for r in removal.apply_requests(
        cat.questions, cat.tags, cat.questions_tags, reqs).collect()}
    assert out == {1: ("applied", 3), 2: ("duplicate", 0), 3: ("not_found", 0), 4: ("not_found", 0), 5: ("applied", 3)}
