"""The size-checked join gives the same rows on its broadcast and salted paths."""

import pytest

from tagledger.operators import joins


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_path_equals_broadcast_path(spark, monkeypatch, how):
    # A hot key holding most rows, as a popular tag does.
    big = spark.createDataFrame([(i, "hot" if i % 4 else f"k{i % 7}") for i in range(400)], "n long, k string")
    small = spark.createDataFrame([("hot", 1), ("k1", 2), ("k3", 3)], "k string, v long")
    broadcast = sorted(tuple(r) for r in joins.sized_join(big, small, ["k"], how).collect())
    monkeypatch.setattr(joins, "estimated_bytes", lambda df: None)
    salted = sorted(tuple(r) for r in joins.sized_join(big, small, ["k"], how, max_rows=0, salt_by=big["n"]).collect())
    assert salted == broadcast
