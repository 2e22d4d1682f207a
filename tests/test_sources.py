"""The paged API source and landing folders (pages and questions made up for the tests)."""

import json
import os
import tempfile
import uuid
from datetime import datetime, timezone

import pytest

from tagledger.plans import loading
from tagledger.sources import landed, landing
from tagledger.sources.paged import fetch_snapshot, read_pages
from tests.builders import body, empty_seeded, landed_rows, question

PAGES = {
    0: body(5, [question(str(i), f"Q{i}") for i in range(1, 3)]),
    2: body(5, [question(str(i), f"Q{i}") for i in range(3, 5)]),
    4: body(5, [question("5", "Q5")]),
}


def fetch(category, skip, limit, filters):
    assert (category, filters) == ("algorithms", '{"tags": []}')
    return PAGES[skip]


def test_paged_source_reads_every_page_in_parallel(spark):
    df = read_pages(spark, fetch, snapshot_id=9, page_size=2, category="algorithms", filters='{"tags": []}')
    assert df.rdd.getNumPartitions() == 3
    pages = {(r.skip, r.total, r.n_questions) for r in landed.snapshot_pages(df).collect()}
    assert pages == {(0, 5, 2), (2, 5, 2), (4, 5, 1)}


def test_paged_source_honours_skip_and_limit(spark):
    df = fetch_snapshot(spark, fetch, snapshot_id=9, page_size=2, category="algorithms", skip=2, limit=2,
                        filters='{"tags": []}')
    assert [r.skip for r in df.collect()] == [2]


class MovingApi:
    """A listing whose acceptance rates change with every request; notes each request as a file."""

    def __init__(self, questions, total, log, broken_at=None):
        self.questions, self.total, self.log, self.broken_at = questions, total, log, broken_at

    def __call__(self, category, skip, limit, filters):
        name = uuid.uuid4().hex
        open(os.path.join(self.log, f"{skip}-{name}"), "w").close()
        if skip == self.broken_at:
            return '{"errors": [{"message": "busy"}], "data": null}'
        page = [question(str(i), f"Q{i}", acRate=int(name[:4], 16) / 1000) for i in range(self.questions)[skip:skip + limit]]
        return body(self.total, page)


@pytest.mark.parametrize("total", [3, 5, 9])
def test_every_question_arrives_once_whatever_total_claims(spark, tmp_path, total):
    df = fetch_snapshot(spark, MovingApi(5, total, str(tmp_path)), snapshot_id=9, page_size=2)
    assert sum(r.n_questions for r in landed.snapshot_pages(df).collect()) == 5
    ids = [q["frontendQuestionId"] for r in df.collect() for q in json.loads(r.body)["data"]["problemsetQuestionList"]["questions"]]
    assert sorted(ids) == ["0", "1", "2", "3", "4"]
    requests = sorted(int(name.split("-")[0]) for name in os.listdir(tmp_path))
    assert requests == [0] + list(range(0, max(total, 5), 2))  # one to plan, one for each page


def test_fetch_and_load_in_one_step_stores_nothing_if_a_page_is_missing(spark, tmp_path):
    store, now = loading.new_store(spark, empty_seeded(spark)), datetime(2026, 8, 1, tzinfo=timezone.utc)
    with pytest.raises(Exception, match="no page at skip 2"):
        loading.fetch_and_sync(store, MovingApi(5, 5, str(tmp_path), broken_at=2), 9, now, page_size=2)
    assert store.read().questions.count() == 0
    summary = loading.fetch_and_sync(store, MovingApi(5, 5, str(tmp_path)), 9, now, page_size=2)
    assert [(r.status, r.questions_added) for r in summary.collect()] == [("loaded", 5)]
    assert store.read().questions.count() == 5


def test_landing_round_trip(spark):
    raw = landed_rows(spark, [(1, 0, PAGES[0]), (1, 2, PAGES[2]), (2, 0, PAGES[4])])
    path = tempfile.mkdtemp(prefix="landing-test-") + "/landing"
    landing.land(raw, path)
    back = landing.read_landing(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, raw.collect()))


def test_bare_response_files(spark):
    folder = tempfile.mkdtemp(prefix="responses-")
    for skip, text in PAGES.items():
        with open(os.path.join(folder, f"9-{skip}.json"), "w") as f:
            f.write(text)
    df = landing.read_response_files(spark, folder)
    assert sorted((r.snapshot_id, r.skip, r.body) for r in df.collect()) == [(9, s, PAGES[s]) for s in sorted(PAGES)]
    assert {(r.skip, r.total) for r in landed.snapshot_pages(df).collect()} == {(0, 5), (2, 5), (4, 5)}
