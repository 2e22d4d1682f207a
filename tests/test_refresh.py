"""Refreshing the catalog and telling listings apart, on snapshots made up for the tests."""

from datetime import datetime, timezone

from tagledger.jobs.landed import id_ranges
from tagledger.operators import elements as el
from tagledger.plans.refresh import question_tags, refreshed_catalog
from tagledger.sources import landed
from tests.builders import body, catalog, landed_rows, question

NOW = datetime(2026, 8, 1, tzinfo=timezone.utc)


def items(spark, snapshots):
    pages = [(s, 0, body(len(questions), questions)) for s, questions in snapshots.items()]
    return el.explode_questions(landed.good_snapshots(landed_rows(spark, pages))[0])


def test_refresh(spark):
    stored = catalog(
        spark,
        questions=[(1, "One", "one", "Easy"), (2, "Two", "two", "Hard"), (3, "Three", "three", "Easy")],
        tags=[("t1", "Array"), ("t2", "Hash"), ("t3", None)],
        links=[(1, 1, "t1"), (2, 1, "t1"), (3, 1, "t2"), (4, 2, "t2"), (5, 2, "t2"), (6, 2, "gone"), (7, None, "t1"), (8, 3, "t3")],
    )
    listed = items(spark, {
        1: [question("1", "Uno", tags=[("t2", "Hash")])],
        2: [question(" 1", "First", "Hard", [("t1", "Array"), ("t4", "Graph"), ("", "None"), None]),
            question("4", "Four", tags=[("t1", "List"), ("t1", "List")]),
            question("5", "x" * 300, tags=[("t4", "Tree")])],
    })
    refreshed = refreshed_catalog(stored, listed, NOW)
    want = {
        (1, "First", "first", "Hard", "List, Tree"), (2, "Two", "two", "Hard", "Hash"),
        (3, "Three", "three", "Easy", None), (4, "Four", "four", "Easy", "List"),
    }
    assert {tuple(r) for r in question_tags(refreshed).collect()} == want
    links = {(r.question_id, r.tag_id): r.id for r in refreshed.questions_tags.collect()}
    assert links == {(1, "t1"): 1, (2, "t2"): 4, (3, "t3"): 8, (1, "t4"): 9, (4, "t1"): 10}
    assert {tuple(r) for r in question_tags(refreshed_catalog(refreshed, listed, NOW)).collect()} == want


def test_listings_are_told_apart_through_chains(spark):
    snapshots = {5: [1, 2], 2: [2, 3], 9: [3, 4, 4], 3: [10, 11], 4: [11], 7: [50]}
    listed = items(spark, {s: [question(str(i), "Q") for i in ids] + [question("x1", "Q")] for s, ids in snapshots.items()})
    assert {tuple(r) for r in id_ranges(listed).select(
        "snapshot_id", "listing", "min_question_id", "max_question_id", "questions").collect()} == {
        (5, 2, 1, 2, 2), (2, 2, 2, 3, 2), (9, 2, 3, 4, 2), (3, 3, 10, 11, 2), (4, 3, 11, 11, 1), (7, 7, 50, 50, 1)}
