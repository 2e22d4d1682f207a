"""Random dirty snapshots: the set-based plan equals the row-at-a-time model.

The generated ids, titles and tags are made up; they mix valid and invalid
ids, repeated ids across snapshots, over-long values and renamed tags.
"""

import os
import tempfile
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tagledger import schemas
from tagledger.plans.sync import LoadPlan
from tagledger.session import read_catalog, read_landed
from tests import model
from tests.builders import body, question

IDS = st.sampled_from(["1", "2", "3", " 3", "+2", "04", "x7", "2147483648", "", "9"])
TAG = st.tuples(st.sampled_from(["a", "b", "c", "d"]), st.sampled_from(["A", "B", "long" * 13, "Aa"]))
ELEMENT = st.one_of(
    st.none(),
    st.builds(lambda i, t, tags: question(i, t, tags=tags), IDS, st.sampled_from(["T", "U", "v" * 256, None]),
              st.lists(st.one_of(st.none(), TAG), max_size=3)),
)
SNAPSHOT = st.lists(ELEMENT, min_size=0, max_size=5)


def _write(folder, snapshots, totals):
    rows = []
    t0 = datetime(2026, 6, 1, tzinfo=timezone.utc)
    for sid, (elems, total) in enumerate(zip(snapshots, totals), start=1):
        for p in range(0, max(len(elems), 1), 2):
            rows.append({"snapshot_id": sid, "skip": p, "body": body(total, elems[p:p + 2]), "landed_at": t0 + timedelta(hours=sid)})
    pq.write_table(pa.Table.from_pylist(rows, schema=pa.schema([
        ("snapshot_id", pa.int64()), ("skip", pa.int64()), ("body", pa.string()), ("landed_at", pa.timestamp("us", tz="UTC"))])),
        f"{folder}/api_responses.parquet")
    for name, schema in schemas.TABLES.items():
        fields = [(f.name, {"LongType()": pa.int64(), "IntegerType()": pa.int32(), "StringType()": pa.string()}.get(
            repr(f.dataType), pa.timestamp("us"))) for f in schema.fields]
        data = [{"id": 1, "total": 1, "created_at": datetime(2026, 1, 1)}] if name == "records" else []
        pq.write_table(pa.Table.from_pylist(data, schema=pa.schema(fields)), f"{folder}/{name}.parquet")


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(SNAPSHOT, min_size=1, max_size=3), st.lists(st.integers(1, 4), min_size=3, max_size=3))
def test_plan_equals_model_on_random_snapshots(spark, snapshots, totals):
    folder = tempfile.mkdtemp(prefix="prop-")
    _write(folder, snapshots, totals)
    want = model.run(folder)
    plan = LoadPlan(read_catalog(spark, folder), read_landed(spark, folder), datetime(2026, 8, 1, tzinfo=timezone.utc))
    assert {r.snapshot_id: tuple(r)[1:] for r in plan.summary.collect()} == want["summary"]
    assert sorted(tuple(r) for r in plan.links.select("snapshot_id", "q_pos", "t_pos", "question_id", "tag_id").collect()) == sorted(want["links"])
    assert sorted(tuple(r) for r in plan.tags.select("id", "name").collect()) == sorted(want["tags"])
    assert sorted(tuple(r) for r in plan.questions.select("id", "title", "slug", "difficulty").collect()) == sorted(want["questions"])
    got_rejects = plan.rejects.select("snapshot_id", "q_pos", "t_pos", "target", "key", "reason").collect()
    assert sorted(map(tuple, got_rejects), key=repr) == sorted(want["rejects"], key=repr)
    assert os.path.isdir(folder)
