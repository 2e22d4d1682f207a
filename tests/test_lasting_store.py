"""A stored catalog over many loads: merging them, removals between them, and the report kept beside it.

All questions, tags and requests are made up for the tests.
"""

from datetime import datetime, timedelta

import pytest

from tagledger import schemas
from tagledger.operators.report import report_distinct_tags
from tagledger.plans import loading
from tagledger.plans.removals import sync_with_requests
from tagledger.plans.report_upkeep import StoredReport
from tests.builders import body, catalog, landed_rows, question

DAY = timedelta(days=1)
T0 = datetime(2026, 6, 1)


def day(n, total, *questions):
    return (n, 0, body(total, list(questions)), T0 + n * DAY)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def tables(store):
    return {n: rows(store.read().table(n)) for n in schemas.TABLES}


def test_a_merged_store_reads_as_before_and_goes_on(spark, monkeypatch):
    start = catalog(spark, questions=[(1, "One", "one", "Easy")], tags=[("a", "A")], links=[(7, 1, "a")])
    first = landed_rows(spark, [day(1, 3, question("1", "Uno", tags=[("a", "A"), ("b", "B")])), day(2, 4, question("2", "Two", tags=[("b", "B")]))])
    later = landed_rows(spark, [day(3, 5, question("2", "Two", tags=[("a", "A")]), question("3", "Three"))])
    merged, plain = loading.new_store(spark, start), loading.new_store(spark, start)
    for store in (merged, plain):
        loading.sync_store(store, first, T0)
    before = tables(merged)

    write = type(merged)._write
    monkeypatch.setattr(type(merged), "_write", lambda self, df, name, *rest: 1 / 0 if name == "runs" else write(self, df, name, *rest))
    with pytest.raises(ZeroDivisionError):
        merged.compact()
    monkeypatch.undo()
    assert tables(loading.open_store(spark, merged.root, start)) == before

    counts = {r.table: (r.loads, r.row_count) for r in merged.compact().collect()}
    assert counts == {"questions": (2, 2), "tags": (2, 2), "questions_tags": (3, 4), "records": (3, 3)}
    merged = loading.open_store(spark, merged.root, start)
    assert tables(merged) == before and {r.row_count for r in merged.load_counts().collect()} == {2, 3, 4}
    for store in (merged, plain):
        assert [r.snapshot_id for r in loading.sync_new(store, first.unionByName(later), T0 + DAY).collect()] == [3]
    assert [r[:-2] for r in tables(merged)["questions_tags"]] == [r[:-2] for r in tables(plain)["questions_tags"]]
    assert tables(merged) == tables(plain)
    merged.compact()
    assert tables(merged) == tables(plain)


def test_removals_between_loads(spark):
    start = catalog(spark, questions=[(1, "One", "one", "Easy"), (2, "Two", "two", "Easy")], tags=[("a", "A"), ("b", "B")],
                    links=[(1, 1, "a"), (2, 1, "b"), (3, 2, "a"), (4, None, "b"), (5, 1, "a")])
    one, two = question("1", "Uno", tags=[("a", "A")]), question("2", "Dos", tags=[("b", "B")])
    landed = landed_rows(spark, [day(1, 3, two), day(3, 4, one, two), day(5, 5, two)])
    asked = [
        (10, "question", " +1", T0 + 2 * DAY),  # both links to a, and one to b
        (11, "tag", "a", T0 + 2 * DAY),  # what is left of a
        (12, "question", "1", T0 + 2.5 * DAY),
        (13, "question", "one", T0 + 2.5 * DAY),
        (14, "tag", "A", T0 + 2.5 * DAY),
        (15, "question", "1", T0 + 3 * DAY),  # in the same instant as day 3, so after it
        (16, "tag", "b", T0 + 6 * DAY),  # a null question's link, and those of days 1, 3 and 5
    ]
    requests = spark.createDataFrame(asked, "request_id long, kind string, target_id string, requested_at timestamp")
    store = loading.new_store(spark, start)
    found = {r.request_id: tuple(r)[1:] for r in sync_with_requests(store, landed, requests, T0 + 9 * DAY).collect()}
    assert found == {
        10: ("applied", 3, 3), 11: ("applied", 1, 3), 12: ("not_found", 0, None), 13: ("not_found", 0, None), 14: ("not_found", 0, None),
        15: ("applied", 1, None), 16: ("applied", 4, None),
    }
    left = loading.open_store(spark, store.root, start).read()
    assert rows(left.questions.select("id", "title")) == [(2, "Two")]
    assert rows(left.tags.select("id")) == [("a",)] and left.questions_tags.count() == 0 and left.records.count() == 4
    loading.sync_new(store, landed.unionByName(landed_rows(spark, [day(8, 6, one)])), T0 + 10 * DAY)
    assert rows(store.read().questions_tags.select("id", "question_id", "tag_id")) == [(10, 1, "a")]


def test_requests_between_snapshots_are_part_of_one_run(spark):
    start = catalog(spark, tags=[("a", "A")], links=[(1, 9, "a")])  # question 9 is missing
    nine = question("9", "Nine", tags=[("a", "A")])
    landed = landed_rows(spark, [day(1, 3, nine), day(3, 4, nine), day(5, 5, question("2", "Two"))])
    asked = [(n, "question", "9", T0 + after * DAY) for n, after in enumerate((0.5, 1.5, 3.5, 5.5), start=1)]
    requests = spark.createDataFrame(asked, "request_id long, kind string, target_id string, requested_at timestamp")
    store = loading.new_store(spark, start)
    found = rows(sync_with_requests(store, landed, requests, T0 + 9 * DAY, links="distinct"))
    # The stored link outlasts the first request and goes with the second; day 1 does not repeat it.
    assert found == [(1, "not_found", 0, None), (2, "applied", 1, 3), (3, "applied", 1, None), (4, "not_found", 0, None)]
    assert len({r.run for r in store.runs().collect()}) == 1
    left = store.read()
    assert rows(left.questions.select("id")) == [(2,)] and left.questions_tags.count() == 0


def test_the_stored_report_equals_a_fresh_one_after_each_load(spark):
    start = catalog(spark, questions=[(1, "One", "one", "Easy")], tags=[("a", "A"), ("n", None)],
                    links=[(1, 1, "a"), (2, 9, "a"), (3, None, "late"), (4, 1, "late"), (5, 1, "n")])  # question 9 and tag late are missing
    late = ("late", "Late")
    days = [
        day(1, 3, question("1", "Uno", tags=[("a", "A")])),  # repeats a stored link
        day(2, 4, question("9", "Nine", tags=[("a", "A")]), question("2", "Two", tags=[("a", "A"), ("b", "A")])),
        day(3, 5, question("2", "Two", tags=[("n", "N"), late]), question("3", "Three")),
        day(4, 6, question("3", "Three", tags=[late]), question("2", "Two", tags=[("a", "A")])),
    ]

    def fresh(store):
        c = store.read()
        return rows(report_distinct_tags(c.questions, c.tags, c.questions_tags))

    def new():
        store, report = loading.new_store(spark, start), StoredReport(spark, loading.new_work_dir(spark, "report"))
        report.start(start)
        return store, report

    one_by_one, changes = new(), []
    for n, page in enumerate(days):
        before = fresh(one_by_one[0])
        found = rows(loading.sync_with_report(*one_by_one, landed_rows(spark, [page]), T0 + n * DAY))
        after = fresh(one_by_one[0])
        assert rows(one_by_one[1].read()) == after
        assert [r[1:] for r in found] == [r for r in after if r not in before] and {r[0] for r in found} <= {n + 1}
        changes += found
    assert {r[0] for r in changes} == {2, 3, 4}
    together = new()
    assert rows(loading.sync_with_report(*together, landed_rows(spark, days), T0)) == sorted(changes, key=repr)
    assert rows(together[1].read()) == fresh(together[0]) == fresh(one_by_one[0])
