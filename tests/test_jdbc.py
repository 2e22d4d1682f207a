"""The JDBC sink against Derby embedded in the Spark JVM (in memory, no server)."""

import uuid
from datetime import datetime, timezone

from tagledger.operators import report
from tagledger.plans.sync import LoadPlan
from tagledger.sinks import jdbc
from tests.builders import body, empty_seeded, landed_rows, question

DRIVER = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_load_round_trip(spark):
    url = f"jdbc:derby:memory:tl{uuid.uuid4().hex[:8]};create=true"
    base = empty_seeded(spark)
    jdbc.write_catalog(base, url, DRIVER, mode="overwrite")
    raw = landed_rows(spark, [(1, 0, body(2, [question("1", "One", tags=[("t1", "Array")]),
                                               question("2", "Two", tags=[("t1", "Array"), ("t2", "Hash")])]))])
    plan = LoadPlan(jdbc.read_catalog(spark, url, DRIVER), raw, datetime(2026, 8, 1, tzinfo=timezone.utc))
    jdbc.append_load(plan, url, DRIVER)
    cat = jdbc.read_catalog(spark, url, DRIVER)
    assert cat.questions.count() == 2 and cat.tags.count() == 2 and cat.questions_tags.count() == 3
    assert sorted(r.total for r in cat.records.collect()) == [0, 1]
    rep = {r.question_id: r.tags for r in report.question_tag_report(cat.questions, cat.tags, cat.questions_tags).collect()}
    assert rep == {1: "Array", 2: "Array, Hash"}
