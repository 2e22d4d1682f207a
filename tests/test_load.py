"""The load's semantics on small hand-made snapshots (all content made up)."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tagledger.jobs.load import daily_sync
from tagledger.operators import report
from tagledger.plans import loading
from tagledger.plans.sync import LoadPlan
from tests.builders import body, empty_seeded, landed_rows, question

NOW = datetime(2026, 8, 1, tzinfo=timezone.utc)


def three_snapshots(spark):
    s1 = [
        question("1", "Alpha", "Easy", [("t1", "Array"), ("t2", "Hash")]),
        question("2", "Beta", "Medium", [("t1", "Array v2")]),
        question("3", "Gamma", "Hard", []),
    ]

    def later(gamma_tags):
        return [
            question("1", "Alpha v2", "Hard", [("t1", "Array"), ("t3", "Graph")]),
            question("2", "Beta", "Medium", [("t1", "Array")]),
            question("3", "Gamma", "Hard", gamma_tags),
            question("4", "Delta", "Easy", [("t3", "Graph")]),
        ]

    return landed_rows(spark, [
        (1, 0, body(3, s1)),
        (2, 0, body(4, later([]))),
        (3, 0, body(4, later([("t2", "Hash")]))),
    ])


def load(spark, raw, **options):
    store = loading.new_store(spark, empty_seeded(spark))
    summary = loading.sync_store(store, raw, NOW, **options)
    return store, {r.snapshot_id: r for r in summary.collect()}


def tags_by_question(cat):
    rep = report.question_tag_report(cat.questions, cat.tags, cat.questions_tags)
    return {r.question_id: r.tags for r in rep.collect()}


@pytest.mark.parametrize(
    "checkpoint,links,totals,n_links,expected",
    [
        ("oldest", "append", [0, 2, 3, 3], 12,
         {1: "Array, Array, Array, Graph, Graph, Hash", 2: "Array, Array, Array", 3: "Hash", 4: "Graph, Graph"}),
        ("oldest", "distinct", [0, 2, 3, 3], 6, {1: "Array, Graph, Hash", 2: "Array", 3: "Hash", 4: "Graph"}),
        ("latest", "append", [0, 2, 3], 7, {1: "Array, Array, Graph, Hash", 2: "Array, Array", 4: "Graph"}),
        ("latest", "distinct", [0, 2, 3], 5, {1: "Array, Graph, Hash", 2: "Array", 4: "Graph"}),
    ],
)
def test_three_snapshots_under_each_option(spark, checkpoint, links, totals, n_links, expected):
    store, summary = load(spark, three_snapshots(spark), checkpoint=checkpoint, links=links)
    cat = store.read()
    assert sorted(r.total for r in cat.records.collect()) == totals
    assert cat.questions_tags.count() == n_links
    assert tags_by_question(cat) == expected
    q1 = cat.questions.filter("id = 1").first()
    assert (q1.title, q1.difficulty) == ("Alpha", "Easy")
    assert cat.tags.filter("id = 't1'").first().name == "Array"
    link_ids = [r.id for r in cat.questions_tags.collect()]
    assert len(set(link_ids)) == len(link_ids)


def dirty_snapshot(spark):
    x = "x"
    rows = [
        question("10", "Ten", tags=[("a", "A")]),
        question(" 11", "Eleven", tags=[("b", "B")]),
        question("LCP 01", "Text", tags=[("c", "C")]),
        question("2147483648", "Big", tags=[("d", "D")]),
        question("+010", "Ten again", tags=[("e", "E")]),
        question("12", x * 256, tags=[("f", "F")]),
        question("12", "Twelve", tags=[("a", "A")]),
        question("13", "Thirteen", tags=[("g", x * 51), ("a", x * 51)]),
        question("14", None, tags=[None]),
        question("15", "Fifteen", tags=[("h", x * 50 + "   ")]),
        question("16.0", "Dec", tags=[]),
        None,
    ]
    return landed_rows(spark, [(1, 0, body(12, rows))])


def test_dirty_rows(spark):
    store, summary = load(spark, dirty_snapshot(spark))
    cat = store.read()
    assert sorted(r.id for r in cat.questions.collect()) == [10, 11, 12, 13, 14, 15]
    assert cat.questions.filter("id = 14").first().title == ""
    assert sorted(r.id for r in cat.tags.collect()) == ["", "a", "d", "e", "f", "h"]
    assert cat.tags.filter("id = 'h'").first().name == "x" * 50
    assert sorted((r.question_id, r.tag_id) for r in cat.questions_tags.collect()) == [
        (10, "a"), (10, "e"), (12, "a"), (13, "a"), (14, ""), (15, "h")]
    rejects = store.rejects().collect()
    by = sorted((r.target, r.q_pos, r.t_pos, r.reason) for r in rejects)
    assert by == sorted([
        ("questions", 2, -1, "bad_integer"), ("questions", 3, -1, "bad_integer"), ("questions", 5, -1, "too_long"),
        ("questions", 10, -1, "bad_integer"), ("questions", 11, -1, "bad_integer"),
        ("tags", 7, 0, "too_long"), ("tags", 7, 1, "too_long"),
        ("questions_tags", 3, 0, "bad_integer"), ("questions_tags", 5, 0, "missing_question"),
        ("questions_tags", 7, 0, "missing_tag"),
    ])
    assert {r.key for r in rejects if r.target == "questions_tags"} == {"2147483648/d", "12/f", "13/g"}
    assert sorted(r.total for r in cat.records.collect()) == [0, 11]
    assert summary[1].status == "loaded" and summary[1].rejected == 10
    assert tags_by_question(cat) == {10: "A, E", 12: "A", 13: "A", 14: "", 15: "x" * 50}


def test_documents(spark):
    good = [question("1", "One", tags=[("t1", "T")])]
    pages = [
        (1, 0, body(1, good)[:-5]),  # truncated
        (2, 0, '{"errors": [{"message": "boom"}], "data": null}'),
        (3, 0, body(2, [question("1", "One", acRate="x")])),
        (4, 0, body(60, good)), (4, 50, body(61, good)),
        (5, 0, '{"data": null}'),
        (6, 0, body(1, good)),
        (7, 0, body(5, [question(7, "Seven", freqBar=1.5, status={"a": 1}, likes=3)])),
        (8, 0, body(5, [{k: v for k, v in question("8", "Eight").items() if k != "title"} | {"TITLE": "x"}])),
    ]
    store, summary = load(spark, landed_rows(spark, pages))
    status = {k: v.status for k, v in summary.items()}
    assert status == {1: "bad", 2: "bad", 3: "bad", 4: "bad", 5: "loaded", 6: "skipped", 7: "loaded", 8: "loaded"}
    cat = store.read()
    assert sorted(r.total for r in cat.records.collect()) == [-1, 0, 4, 4]
    assert {r.id: r.title for r in cat.questions.collect()} == {7: "Seven", 8: ""}
    docs = {r.key for r in store.rejects().collect() if r.reason == "bad_document"}
    assert docs == {"1", "2", "3", "4"}


def test_many_snapshots_in_one_run_equal_one_run_each(spark):
    raw = three_snapshots(spark)
    together, _ = load(spark, raw)
    store = loading.new_store(spark, empty_seeded(spark))
    for i, sid in enumerate([1, 2, 3]):
        loading.sync_store(store, raw.filter(F.col("snapshot_id") == sid), datetime(2026, 8, 1, i, tzinfo=timezone.utc))
    a, b = together.read(), store.read()
    assert tags_by_question(a) == tags_by_question(b)
    assert sorted(r.total for r in a.records.collect()) == sorted(r.total for r in b.records.collect())


def test_link_ids_follow_positions(spark):
    plan = LoadPlan(empty_seeded(spark), three_snapshots(spark), NOW)
    rows = plan.links.select("id", "snapshot_id", "q_pos", "t_pos").collect()
    by_id = [(r.snapshot_id, r.q_pos, r.t_pos) for r in sorted(rows, key=lambda r: r.id)]
    assert by_id == sorted(by_id)
    assert min(r.id for r in rows) >= 1


def test_retry_after_any_write_equals_clean_run(spark):
    raw = three_snapshots(spark)
    clean, clean_summary = load(spark, raw)
    expected = tags_by_question(clean.read())
    for table in ("questions", "tags", "questions_tags", "rejects", "records"):
        store = loading.new_store(spark, empty_seeded(spark))

        def fail(name, table=table):
            if name == table:
                raise RuntimeError("stop")

        with pytest.raises(RuntimeError):
            loading.sync_store(store, raw, NOW, on_written=fail)
        summary = {r.snapshot_id: r for r in loading.sync_store(store, raw, NOW).collect()}
        cat = store.read()
        assert tags_by_question(cat) == expected
        assert cat.records.count() == 4
        assert summary == clean_summary
        assert store.rejects().count() == clean.rejects().count()


def test_rows_of_a_failed_load_stay_hidden_from_the_next_days_load(spark):
    raw = three_snapshots(spark)
    clean, _ = load(spark, raw)
    store = loading.new_store(spark, empty_seeded(spark))

    def fail(name):
        if name == "rejects":
            raise RuntimeError("stop")

    with pytest.raises(RuntimeError):
        loading.sync_store(store, raw, NOW, on_written=fail)
    seeded = store.read()
    assert seeded.questions.count() == seeded.questions_tags.count() == 0
    loading.sync_store(store, raw, NOW + timedelta(days=1))
    assert tags_by_question(store.read()) == tags_by_question(clean.read())
    assert store.read().questions_tags.count() == clean.read().questions_tags.count()


def test_only_some_tables_written_then_retried(spark):
    raw = three_snapshots(spark)
    clean, clean_summary = load(spark, raw)
    store = loading.new_store(spark, empty_seeded(spark))
    whole = store._write

    def stop_at_links(df, name, run, attempt):
        if name == "questions_tags":
            raise RuntimeError("stop")
        whole(df, name, run, attempt)

    store._write = stop_at_links
    with pytest.raises(RuntimeError):
        loading.sync_store(store, raw, NOW)
    store._write = whole
    assert store.read().questions.count() == store.runs().count() == 0
    # More has landed by the time of the retry: nothing of the first attempt may show.
    summary = loading.sync_store(store, raw.filter("snapshot_id > 1"), NOW)
    assert {r.snapshot_id for r in summary.collect()} == {2, 3}
    assert store.read().records.count() == 3
    loading.sync_new(store, raw, NOW + timedelta(days=1))
    assert {r.snapshot_id for r in store.runs().collect()} == set(clean_summary)
    assert store.read().questions_tags.count() == clean.read().questions_tags.count()


def test_daily_runs_add_up_in_a_store_that_is_opened_again(spark, tmp_path):
    folder, root = str(tmp_path / "tables"), str(tmp_path / "store")
    seeded = empty_seeded(spark)
    for name in ("questions", "tags", "questions_tags", "records"):
        seeded.table(name).write.parquet(f"{folder}/{name}")
    raw = three_snapshots(spark)
    clean, clean_summary = load(spark, raw)
    taken = []
    for day, landed in enumerate(("snapshot_id = 1", "snapshot_id > 1", "snapshot_id = 9")):
        raw.filter(landed).write.mode("append").parquet(f"{folder}/api_responses")
        taken.append({r.snapshot_id: r for r in daily_sync(spark, folder, root, NOW + timedelta(days=day)).collect()})
    assert [set(t) for t in taken] == [{1}, {2, 3}, set()]
    assert taken[0] | taken[1] == clean_summary
    cat = loading.open_store(spark, root, seeded).read()
    assert tags_by_question(cat) == tags_by_question(clean.read())
    assert cat.questions_tags.count() == clean.read().questions_tags.count()
    assert sorted(r.total for r in cat.records.collect()) == [0, 2, 3, 3]
