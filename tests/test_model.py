"""The set-based load plan equals the row-at-a-time model on the dirty sample tables."""

import os

import pytest

from tagledger.jobs import DEFAULT_NOW
from tagledger.plans.sync import LoadPlan
from tagledger.session import read_catalog, read_landed
from tests import model


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_plan_equals_row_at_a_time_model(spark, data_root, name):
    folder = os.path.join(data_root, name)
    want = model.run(folder)
    plan = LoadPlan(read_catalog(spark, folder), read_landed(spark, folder), DEFAULT_NOW)
    try:
        summary = {r.snapshot_id: tuple(r)[1:] for r in plan.summary.collect()}
        assert summary == want["summary"]
        assert sorted(tuple(r) for r in plan.questions.select("id", "title", "slug", "difficulty").collect()) == sorted(want["questions"])
        assert sorted(tuple(r) for r in plan.tags.select("id", "name").collect()) == sorted(want["tags"])
        got_links = plan.links.select("snapshot_id", "q_pos", "t_pos", "question_id", "tag_id").collect()
        assert sorted(tuple(r) for r in got_links) == sorted(want["links"])
        got_rejects = plan.rejects.select("snapshot_id", "q_pos", "t_pos", "target", "key", "reason").collect()
        assert sorted(map(tuple, got_rejects), key=repr) == sorted(want["rejects"], key=repr)
        got_records = plan.records.select("snapshot_id", "total").collect()
        assert sorted(map(tuple, got_records)) == sorted(want["records"])
    finally:
        plan.release()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("checkpoint,links", [("latest", "append"), ("oldest", "distinct"), ("latest", "distinct")])
def test_options_equal_model(spark, data_root, name, checkpoint, links):
    folder = os.path.join(data_root, name)
    want = model.run(folder, checkpoint=checkpoint, links_mode=links)
    plan = LoadPlan(read_catalog(spark, folder), read_landed(spark, folder), DEFAULT_NOW, checkpoint=checkpoint, links=links)
    assert {r.snapshot_id: tuple(r)[1:] for r in plan.summary.collect()} == want["summary"]
    got_links = plan.links.select("snapshot_id", "q_pos", "t_pos", "question_id", "tag_id").collect()
    assert sorted(tuple(r) for r in got_links) == sorted(want["links"])
    assert sorted(map(tuple, plan.records.select("snapshot_id", "total").collect())) == sorted(want["records"])
