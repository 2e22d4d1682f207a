"""Store-level jobs against the row-at-a-time model."""

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from tagledger.jobs import DEFAULT_NOW, load
from tests import model


def test_parquet_catalog_write_counts(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    want_summary = model.run(folder)["summary"]
    loaded = [sid for sid in sorted(want_summary) if want_summary[sid][0] == "loaded"]
    want = {}
    for name in ("questions", "tags", "questions_tags", "records"):
        want[(name, 0)] = pq.read_metadata(f"{folder}/{name}.parquet").num_rows
    for n, sid in enumerate(loaded, start=1):
        _, q, t, links, _ = want_summary[sid]
        for name, count in (("questions", q), ("tags", t), ("questions_tags", links), ("records", 1)):
            if count:
                want[(name, n)] = count
    got = {(r.table, r.load_id): r.row_count for r in load.parquet_catalog_write(spark, folder).collect()}
    assert got == want


def test_backfill_equals_model_on_an_empty_catalog(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    folder = tempfile.mkdtemp(prefix="backfill-")
    shutil.copy(f"{source}/api_responses.parquet", folder)
    seed_at = DEFAULT_NOW.replace(tzinfo=None)
    for name in ("questions", "tags", "questions_tags"):
        pq.write_table(pq.read_table(f"{source}/{name}.parquet").slice(0, 0), f"{folder}/{name}.parquet")
    records = pa.Table.from_pylist([{"id": 1, "total": 0, "created_at": seed_at}],
                                   schema=pq.read_schema(f"{source}/records.parquet"))
    pq.write_table(records, f"{folder}/records.parquet")
    want = model.run(folder)["summary"]
    got = {r.snapshot_id: tuple(r)[1:] for r in load.catalog_backfill(spark, source).collect()}
    assert got == want
