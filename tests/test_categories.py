"""Changes between the fetches of a category, on small listings made up for the tests and on the sample tables."""

import os
from collections import defaultdict
from datetime import datetime

import pytest

from tagledger.jobs.categories import category_changes, category_sync, changes_between_fetches
from tagledger.operators import elements as el
from tagledger.plans import loading
from tagledger.plans.categories import sync_categories
from tagledger.session import read_table
from tagledger.sources import landed
from tests import model
from tests.builders import body, catalog, question

COLUMNS = "category string, snapshot_id long, skip long, body string, landed_at timestamp"


def expected(fetches):
    """``fetches``: {(category, snapshot_id): set of ids}, compared one after the other."""
    rows, before = {}, defaultdict(set)
    for key in sorted(fetches, key=lambda k: (k[1], k[0])):
        ids, old = fetches[key], before[key[0]]
        earlier = set().union(*(v for k, v in fetches.items() if k[1] < key[1]))
        rows[key] = (len(ids), len(ids - old), len(old - ids), len(ids - earlier))
        before[key[0]] = ids
    return rows


def found(df):
    return {(r.category, r.snapshot_id): (r.listed, r.added, r.removed, r.first_listed) for r in df.collect()}


def test_small_listings(spark):
    fetches = {
        ("a", 1): {1, 2, 3}, ("A", 1): {3}, ("a", 2): {2, 3, 4}, ("b", 3): {4, 5}, ("a", 4): set(), ("a", 6): {1, 2}, ("b", 7): {5},
    }
    rows = [(c, s, 0, body(len(ids), [question(f" {i}", "Q") for i in ids] + [question("x1", "Q"), None]), datetime(2026, 6, 1))
            for (c, s), ids in fetches.items()]
    rows += [rows[0], ("a", 5, 0, "{", datetime(2026, 6, 1))]  # landed twice; a bad fetch
    assert found(changes_between_fetches(spark.createDataFrame(rows, COLUMNS))) == expected(fetches)
    assert found(changes_between_fetches(spark.createDataFrame([], COLUMNS))) == {}


def test_sample_tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    fetches = {}
    raw = read_table(spark, folder, "category_responses")
    for category in [r.category for r in raw.select("category").distinct().collect()]:
        pages, health = landed.good_snapshots(raw.where(raw.category == category))
        fetches |= {(category, r.snapshot_id): set() for r in health.where("good").collect()}
        for r in el.listings(el.explode_questions(pages), fields=[]).collect():
            fetches[category, r.snapshot_id].add(r.question_id)
    assert found(category_changes(spark, folder)) == expected(fetches)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_category_load_equals_row_at_a_time_model(spark, data_root, name):
    folder = os.path.join(data_root, name)
    found = {(r.snapshot_id, r.category): tuple(r)[2:] for r in category_sync(spark, folder).collect()}
    assert found == model.run(folder, by_category=True)["summary"]


def test_checkpoints_of_categories_last_from_load_to_load(spark):
    def fetch(category, snapshot_id, total):
        return category, snapshot_id, 0, body(total, [question(str(snapshot_id), "Q", tags=[("t", "T")])]), datetime(2026, 6, 1)

    def status(rows):
        return {(r.category, r.snapshot_id): r.status for r in rows.collect()}

    store = loading.new_store(spark, catalog(spark))
    first = [fetch("a", 1, 5), fetch("b", 1, 1), fetch("a", 2, 5), fetch("b", 2, 5)]
    second = [fetch("a", 3, 5), fetch("b", 3, 4), fetch("c", 3, 5), fetch("a", 4, 3)]
    assert status(sync_categories(store, spark.createDataFrame(first, COLUMNS), datetime(2026, 6, 2))) == {
        ("a", 1): "loaded", ("b", 1): "skipped", ("a", 2): "skipped", ("b", 2): "loaded"}
    store = loading.open_store(spark, store.root, catalog(spark))
    assert status(sync_categories(store, spark.createDataFrame(first + second, COLUMNS), datetime(2026, 6, 3))) == {
        ("a", 3): "skipped", ("b", 3): "loaded", ("c", 3): "loaded", ("a", 4): "loaded"}
    assert {(r.category, r.total) for r in store.checkpoints().collect()} == {("a", 2), ("b", 3), ("c", 4)}
    ids = [r.id for r in store.read().questions_tags.collect()]
    assert sorted(ids) == [1, 2, 3, 4, 5]
