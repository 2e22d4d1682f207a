"""Field drift, published pages, study plans and stays in categories, against plain versions.

All bodies, questions and tags written here are made up for the tests.
"""

import json
import os
from collections import defaultdict
from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tagledger.jobs import stored
from tagledger.jobs.categories import category_membership, membership
from tagledger.jobs.landed import field_drift as sample_drift
from tagledger.operators import coverage, publish
from tagledger.operators import elements as el
from tagledger.session import kept, read_catalog, read_landed, read_table
from tagledger.sources import landed
from tagledger.sources.drift import field_drift
from tests.builders import T0, body, catalog, landed_rows, question

CATEGORY_ROWS = "category string, snapshot_id long, skip long, body string, landed_at timestamp"


def drift(df):
    return {(r.path, r.type): tuple(r)[2:] for r in df.collect()}


def test_every_value_has_a_path_and_a_type(spark):
    odd = '{"data": {"problemsetQuestionList": {"questions": [{"TITLE": 1, "title": "a", "title": null, "freqBar": {"x": [true]}, "new": [[1e999]], "\\ud800": 0}, null, 7]}}}'
    found = drift(field_drift(landed_rows(spark, [
        (3, 0, body(1, [question(5, "Q", tags=[("t", "T"), None])]), T0), (3, 0, body(1, [question(5, "Q", tags=[("t", "T"), None])]), T0),  # landed twice
        (2, 0, odd), (1, 0, "{"), (1, 1, odd + "]"), (1, 2, odd.replace("7", "NaN")), (1, 3, ""), (4, 0, "[1]"), (5, 0, '{"data": null}'),
    ])))
    assert found[("", "object")] == (2, 2, 3, True)
    assert found[("", "null")] == (1, 2, 2, True) and found[("", "number")] == (1, 2, 2, False)
    assert found[("TITLE", "number")] == (1, 2, 2, False)
    assert found[("title", "null")] == (1, 2, 2, True) and found[("title", "string")] == (1, 3, 3, True)
    assert found[("freqBar.x[]", "boolean")] == (1, 2, 2, True)
    assert found[("new[][]", "number")] == (1, 2, 2, False)
    assert found[("frontendQuestionId", "number")] == (1, 3, 3, True)
    assert found[("topicTags[]", "object")] == found[("topicTags[]", "null")] == found[("topicTags[].slug", "string")] == (1, 3, 3, True)
    assert found[("?", "number")] == (1, 2, 2, False)
    assert drift(field_drift(landed_rows(spark, []))) == {}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_drift_of_sample_tables(spark, data_root, name):
    folder, counts = os.path.join(data_root, name), defaultdict(list)

    def walk(path, value, snapshot):
        kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
        counts[".".join(path).replace(".[]", "[]"), kind].append(snapshot)
        for key, inner in value.items() if kind == "object" else (("[]", v) for v in value) if kind == "array" else ():
            walk([*path, key], inner, snapshot)

    for row in {tuple(r) for r in read_landed(spark, folder).collect()}:
        try:
            listing = (json.loads(row[2]).get("data") or {}).get("problemsetQuestionList") or {}
        except ValueError:
            continue
        for q in listing.get("questions") or []:
            walk([], q, row[0])
    assert {k: v[:3] for k, v in drift(sample_drift(spark, folder)).items()} == {k: (len(v), min(v), max(v)) for k, v in counts.items()}


def test_published_pages_load_as_the_same_catalog(spark):
    cat = catalog(
        spark,
        questions=[(7, "Seven", None, "Easy"), (-2, 'A "quoted"\n\x00 title', "two", None), (30, None, "", "Hard")],
        tags=[("b", "B"), ("a", None), ("B", "Big")],
        links=[(1, 7, "b"), (2, 7, "a"), (3, 7, "b"), (4, 7, "B"), (5, 30, "missing"), (6, None, "a"), (7, 99, "a"), (8, 30, None)],
    )
    pages = publish.response_pages(cat.questions, cat.tags, cat.questions_tags, page_size=2)
    assert [tuple(r) for r in publish.published_questions(pages).orderBy("question_id").collect()] == [
        (0, 0, -2, 'A "quoted"\n\x00 title', "two", None, ""), (0, 1, 7, "Seven", None, "Easy", "B,a,b"), (2, 0, 30, None, "", "Hard", "")]
    rows = landed_rows(spark, [(1, r.skip, r.body) for r in pages.collect()])
    good, health = landed.good_snapshots(rows)
    assert [(r.good, r.total) for r in health.collect()] == [(True, 3)]
    items = el.explode_questions(good)
    assert {(r.question_id_text, r.title) for r in items.collect()} == {("-2", 'A "quoted"\n\x00 title'), ("7", "Seven"), ("30", "")}
    assert {(r.question_id_text, r.tag_id, r.name) for r in el.explode_tags(items).collect()} == {("7", "B", "Big"), ("7", "a", ""), ("7", "b", "B")}
    none = catalog(spark)
    assert publish.response_pages(none.questions, none.tags, none.questions_tags).collect() == []


def greedy(links):
    """``links``: {question: set of tags}; the plan, one choice after another."""
    covered, plan = set(), []
    while any(t - covered for t in links.values()):
        best = min(links, key=lambda q: (-len(links[q] - covered), q))
        new = links[best] - covered
        covered |= new
        plan.append((len(plan) + 1, best, len(new), len(covered)))
    return plan


def planned(cat, **options):
    return sorted(tuple(r) for r in coverage.study_plan(cat.questions, cat.tags, cat.questions_tags, **options).collect())


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.integers(-5, 40), st.sets(st.sampled_from("abcdefghijkl"), max_size=5), max_size=25))
def test_study_plan_equals_one_choice_after_another(spark, links):
    rows = [(q, t) for q, tags in links.items() for t in tags] * 2 + [(99, "a"), (1, "missing"), (None, "a"), (1, None)]
    cat = catalog(spark, [(q, "Q", "q", "Easy") for q in links], [(t, t) for t in "abcdefghijkl"], [(i, *r) for i, r in enumerate(rows)])
    assert planned(cat, candidates=2) == planned(cat) == greedy(links)


def test_study_plan_of_sample_tables(spark, sf001):
    cat, links = read_catalog(spark, sf001), defaultdict(set)
    questions, tags = ({r.id for r in t.select("id").collect()} for t in (cat.questions, cat.tags))
    for r in cat.questions_tags.select("question_id", "tag_id").distinct().collect():
        if r.question_id in questions and r.tag_id in tags:
            links[r.question_id].add(r.tag_id)
    assert sorted(tuple(r) for r in stored.study_plan(spark, sf001).collect()) == greedy(links)


def stays(fetches):
    """``fetches``: {(category, snapshot_id): set of ids}, read one after the other."""
    found = []
    for category in {c for c, _ in fetches}:
        order = sorted(s for c, s in fetches if c == category)
        for q in set().union(*(fetches[category, s] for s in order)):
            run = []
            for s in [*order, None]:
                if s is not None and q in fetches[category, s]:
                    run.append(s)
                elif run:
                    found.append((q, category, run[0], run[-1], len(run), run[-1] == order[-1]))
                    run = []
    out = set()
    for stay in found:
        before = [(-s[3], s[1].encode()) for s in found if s[0] == stay[0] and s[3] < stay[2]]
        out.add((*stay, min(before)[1].decode() if before else None))
    return out


def test_stays_in_small_categories(spark):
    fetches = {
        ("a", 1): {1, 2, 3}, ("B", 1): {3, 1}, ("a", 2): {2, 3}, ("B", 2): set(), ("a", 4): {1, 2}, ("B", 5): {2, 3}, ("c", 5): {1}, ("a", 6): {1, 3},
    }
    rows = [(c, s, 0, body(len(ids), [question(f" {i}", "Q") for i in ids] + [question("x", "Q")]), datetime(2026, 6, 1)) for (c, s), ids in fetches.items()]
    rows += [rows[0], ("a", 3, 0, "{", datetime(2026, 6, 1))]  # landed twice; a bad fetch
    found = [tuple(r) for r in membership(spark.createDataFrame(rows, CATEGORY_ROWS)).collect()]
    assert len(found) == len(set(found)) and set(found) == stays(fetches)
    assert membership(spark.createDataFrame([], CATEGORY_ROWS)).collect() == []


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stays_in_sample_tables(spark, data_root, name):
    folder, fetches = os.path.join(data_root, name), {}
    raw = kept(read_table(spark, folder, "category_responses"), "rows")
    for category in [r.category for r in raw.select("category").distinct().collect()]:
        pages, health = landed.good_snapshots(raw.where(raw.category == category))
        fetches |= {(category, r.snapshot_id): set() for r in health.where("good").collect()}
        for r in el.listings(el.explode_questions(pages), fields=[]).collect():
            fetches[category, r.snapshot_id].add(r.question_id)
    found = [tuple(r) for r in category_membership(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == stays(fetches)
