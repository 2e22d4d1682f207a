"""Which response bodies are refused, and why (all bodies made up for the tests)."""

import pytest

from tagledger.sources.landed import decode_bodies
from tests.builders import body, question

GOOD = body(1, [question("1", "One", tags=[("t1", "T"), None]), None])


def one(**fields):
    return body(1, [question("1", "One") | fields])


@pytest.fixture(scope="module")
def problems(spark):
    cases = {
        "good": GOOD,
        "number as id": one(frontendQuestionId=7),
        "any status": one(status={"title": 5}, freqBar=[1]),
        "null texts": one(title=None, titleSlug=None, difficulty=None, topicTags=None),
        "null data": '{"data": null}',
        "text after": GOOD + " xyz",
        "two documents": GOOD + GOOD,
        "two in a list": GOOD + "," + GOOD,
        "truncated": GOOD[:-4],
        "empty": "",
        "number as title": one(title=5),
        "object as title": one(title={"a": 1}),
        "boolean as slug": one(titleSlug=True),
        "number as difficulty": one(difficulty=1),
        "object as id": one(frontendQuestionId={"a": 1}),
        "boolean as id": one(frontendQuestionId=True),
        "number as tag id": one(topicTags=[{"id": 1, "name": "A", "slug": "a"}]),
        "NaN as rate": one(acRate="NaN"),
        "text as rate": one(acRate="5"),
    }
    rows = decode_bodies(spark.createDataFrame(list(cases.items()), "name string, body string"))
    return {r.name: r.problem for r in rows.select("name", "problem").collect()}


@pytest.mark.parametrize("name", ["good", "number as id", "any status", "null texts", "null data"])
def test_accepted(problems, name):
    assert problems[name] is None


@pytest.mark.parametrize("name", ["text after", "two documents", "two in a list", "truncated", "empty"])
def test_not_one_document(problems, name):
    assert problems[name] == "unparsable"


@pytest.mark.parametrize("name", [
    "number as title", "object as title", "boolean as slug", "number as difficulty", "object as id",
    "boolean as id", "number as tag id", "NaN as rate", "text as rate"])
def test_mistyped(problems, name):
    assert problems[name] == "mistyped"
