"""Landed-page and listing-history jobs against plain-Python versions."""

import os
from collections import defaultdict

import pytest

from tagledger.jobs import history, landed
from tagledger.operators import history as history_ops
from tests import listing_model as lm


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    folder = os.path.join(data_root, request.param)
    good, verdicts = lm.good_snapshots(folder)
    return folder, good, verdicts, lm.listings(good)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_bad_documents(spark, case):
    folder, good, verdicts, _ = case
    want = {(s, *v) for s, v in verdicts.items() if s not in good}
    assert rows(landed.bad_documents(spark, folder)) == want


def test_explode_questions_positions(spark, case):
    folder, good, _, _ = case
    want = {(s, p, e["id"], e["title"]) for s, p, e in lm.elements(good)}
    got = rows(landed.explode_questions(spark, folder).select("snapshot_id", "q_pos", "question_id_text", "title"))
    assert got == want


def test_first_last_seen(spark, case):
    folder, _, _, lst = case
    want = {(q, *v) for q, v in lm.first_last_seen(lst).items()}
    assert rows(history.question_first_last_seen(spark, folder)) == want


def test_title_changes(spark, case):
    folder, _, _, lst = case
    assert rows(history.question_title_changes(spark, folder)) == lm.title_changes(lst)


def test_history_scd2(spark, case):
    folder, _, _, lst = case
    assert rows(history.question_history_scd2(spark, folder)) == lm.scd2(lst)


def test_removed_questions(spark, case):
    folder, _, _, lst = case
    assert rows(history.removed_questions(spark, folder)) == lm.removed(lst)


def test_hardest_per_tag(spark, case):
    folder, _, _, lst = case
    assert rows(history.hardest_per_tag(spark, folder)) == lm.hardest(lst)


def test_tag_trend(spark, case):
    folder, good, _, lst = case
    assert rows(history.tag_trend(spark, folder)) == lm.tag_trend(good, lst)


def _utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_snapshot_page_gaps(spark, case):
    folder, good, _, _ = case
    want = set()
    for sid, g in good.items():
        skips = sorted(g["pages"])
        for a, b in zip(skips, skips[1:]):
            end = a + len(g["pages"][a] or [])
            if end != b:
                want.add((sid, a, len(g["pages"][a] or []), b, "gap" if b > end else "overlap"))
    assert rows(landed.snapshot_page_gaps(spark, folder)) == want


def _close(a, b):
    return abs(a - b) < 1e-9


def test_paid_share_and_acceptance(spark, case):
    folder, _, _, lst = case
    got = rows(history.paid_share_by_difficulty(spark, folder))
    want = lm.paid_share(lst)
    assert {r[:3] for r in got} == {r[:3] for r in want}
    assert all(_close(a[3], b[3]) for a in sorted(got) for b in sorted(want) if a[:3] == b[:3])
    by_tag = {r.tag_id: (r.questions, r.mean_ac_rate) for r in history.acceptance_by_tag(spark, folder).collect()}
    want_tag = lm.acceptance_by_tag(lst)
    assert by_tag.keys() == want_tag.keys()
    assert all(by_tag[t][0] == want_tag[t][0] and _close(by_tag[t][1], want_tag[t][1]) for t in want_tag)
    trend = {r.question_id: tuple(r)[1:] for r in history.acceptance_trend(spark, folder).collect()}
    want_trend = lm.acceptance_trend(lst)
    assert trend.keys() == want_trend.keys()
    assert all(_close(trend[q][i], want_trend[q][i]) for q in want_trend for i in range(4))


def test_new_questions_and_name_changes(spark, case):
    import pyarrow.parquet as pq

    folder, good, _, lst = case
    stored = {r["id"] for r in pq.read_table(f"{folder}/questions.parquet", columns=["id"]).to_pylist()}
    assert rows(history.new_questions_per_day(spark, folder)) == lm.new_per_day(good, lst, stored)
    assert rows(history.tag_name_changes(spark, folder)) == lm.name_changes(good)


def test_landed_audits(spark, case):
    folder, good, _, _ = case
    assert rows(landed.snapshot_total_drift(spark, folder)) == lm.total_drift(good)
    assert rows(landed.long_value_audit(spark, folder)) == lm.long_values(good)
    assert rows(landed.id_parse_mismatch(spark, folder)) == lm.id_mismatch(good)


def test_approximate_jobs_within_their_bounds(spark, case):
    folder, _, _, lst = case
    exact = len({q for (_, q) in lst})
    est = history.distinct_questions_approx(spark, folder).first().estimate
    assert abs(est - exact) <= 0.03 * exact
    values = defaultdict(list)
    for e in lm.latest(lst).values():
        values[e["difficulty"]].append(e["ac_rate"])
    for r in history.acceptance_quantiles_approx(spark, folder).collect():
        v = sorted(values[r.difficulty])
        n = len(v)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            ranks = [i + 1 for i, x in enumerate(v) if x == q]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_classifier_beats_the_majority_label(spark, data_root):
    from collections import Counter

    rows_ = history.difficulty_classifier(spark, os.path.join(data_root, "sf0.1")).collect()
    n = len(rows_)
    accuracy = sum(r.actual == r.predicted for r in rows_) / n
    majority = Counter(r.actual for r in rows_).most_common(1)[0][1] / n
    assert all(r.question_id % 5 == 0 for r in rows_)
    assert accuracy >= majority + 0.05


def test_question_upsert_latest(spark, case):
    import pyarrow.parquet as pq

    from tagledger.functions import clock
    from tagledger.jobs import DEFAULT_NOW
    from tests import model

    folder, good, _, _ = case
    winners = {}
    for sid, q_pos, e in lm.elements(good):
        qid = model.loose32(e["id"])
        fields = (e["title"], e["slug"], e["difficulty"])
        if qid is None or any("\x00" in f for f in fields):
            continue
        if model._len(fields[0]) > 255 or model._len(fields[1]) > 255 or model._len(fields[2]) > 20:
            continue
        if qid not in winners or (sid, q_pos) > winners[qid][0]:
            winners[qid] = ((sid, q_pos), (model._fit(fields[0], 255), model._fit(fields[1], 255), model._fit(fields[2], 20)))
    now = clock.wall_clock(DEFAULT_NOW)
    want = {}
    for r in pq.read_table(f"{folder}/questions.parquet").to_pylist():
        stored = (r["title"], r["slug"], r["difficulty"])
        new = winners.get(r["id"], (None, stored))[1]
        want[r["id"]] = (*new, r["created_at"], r["updated_at"] if new == stored else now)
    for qid, (_, new) in winners.items():
        if qid not in want:
            want[qid] = (*new, now, now)
    got = {r.id: tuple(r)[1:] for r in history.question_upsert_latest(spark, folder).collect()}
    assert got == want


def test_days_do_not_depend_on_the_session_zone(spark):
    health = spark.sql("select 1L as snapshot_id, timestamp_micros(1767283200000000) as first_landed")  # 2026-01-01 16:00 UTC
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("America/New_York", "UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert str(history_ops.snapshot_days(health).first().day) == "2026-01-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
