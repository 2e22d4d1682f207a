"""Plain-Python versions of the landed-page and listing-history queries."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pyarrow.parquet as pq

from tests import model


def good_snapshots(folder):
    """{snapshot_id: {"pages": {skip: questions}, "total": t, "first": ts, "last": ts}}, and verdicts."""
    rows = {tuple(r.values()) for r in pq.read_table(f"{folder}/api_responses.parquet").to_pylist()}
    by = defaultdict(list)
    for sid, skip, body, landed in rows:
        by[sid].append((skip, body, landed))
    good, verdicts = {}, {}
    for sid, items in by.items():
        bad, totals, bodies, pages = 0, set(), defaultdict(set), {}
        for skip, body, _ in items:
            problem, total, qs = model.decode(body)
            bad += problem is not None
            claimed = model._claimed_total(body, problem, total)
            if claimed is not None:
                totals.add(claimed)
            bodies[skip].add(body)
            pages[skip] = qs
        two = any(len(b) > 1 for b in bodies.values())
        verdicts[sid] = (bad, len(totals) > 1, two)
        if not bad and not two and len(totals) <= 1:
            good[sid] = {"pages": pages, "total": totals.pop(),
                         "first": min(i[2] for i in items), "last": max(i[2] for i in items)}
    return good, verdicts


def elements(good):
    """(snapshot_id, q_pos, question dict with zero values) of good snapshots."""
    for sid, g in good.items():
        for skip, qs in g["pages"].items():
            for i, q in enumerate(qs or []):
                q = q or {}
                yield sid, skip + i, {
                    "id": q.get("frontendQuestionId") or "", "title": q.get("title") or "",
                    "slug": q.get("titleSlug") or "", "difficulty": q.get("difficulty") or "",
                    "ac_rate": q.get("acRate") or 0.0, "paid_only": bool(q.get("paidOnly")),
                    "tags": [t or {"id": None, "name": None, "slug": None} for t in (q.get("topicTags") or [])],
                }


def listings(good):
    """{(snapshot_id, question_id): (q_pos, element)} keeping the smallest q_pos."""
    out = {}
    for sid, q_pos, e in elements(good):
        qid = model.loose32(e["id"])
        if qid is None:
            continue
        key = (sid, qid)
        if key not in out or q_pos < out[key][0]:
            out[key] = (q_pos, e)
    return out


def by_question(lst):
    per = defaultdict(list)
    for (sid, qid), (_, e) in lst.items():
        per[qid].append((sid, e))
    for v in per.values():
        v.sort(key=lambda x: x[0])
    return per


def first_last_seen(lst):
    return {q: (v[0][0], v[-1][0], len(v), v[0][1]["title"], v[-1][1]["title"]) for q, v in by_question(lst).items()}


def title_changes(lst):
    out = set()
    for q, v in by_question(lst).items():
        for (_, a), (sid, b) in zip(v, v[1:]):
            if a["title"] != b["title"]:
                out.add((q, sid, a["title"], b["title"]))
    return out


def scd2(lst):
    out = set()
    for q, v in by_question(lst).items():
        runs = []
        for sid, e in v:
            key = (e["title"], e["slug"], e["difficulty"])
            if runs and runs[-1][0] == key:
                runs[-1][2] = sid
            else:
                runs.append([key, sid, sid])
        for i, (key, a, b) in enumerate(runs):
            out.add((q, *key, a, b, i == len(runs) - 1))
    return out


def removed(lst):
    snaps = defaultdict(set)
    for sid, qid in lst:
        snaps[sid].add(qid)
    order = sorted(snaps)
    out = set()
    for i, s in enumerate(order):
        succ = next((t for t in order[i + 1:] if snaps[t] & snaps[s]), None)
        if succ is None:
            continue
        for q in snaps[s] - snaps[succ]:
            returns = any(q in snaps[t] for t in order if t > s)
            out.add((q, s, succ, returns))
    return out


def latest(lst):
    return {q: v[-1][1] for q, v in by_question(lst).items()}


def hardest(lst, k=3):
    per_tag = defaultdict(list)
    for q, e in latest(lst).items():
        for t in {t["id"] for t in e["tags"] if t["id"]}:
            per_tag[t].append((e["ac_rate"], q))
    return {(t, r + 1, q, a) for t, v in per_tag.items() for r, (a, q) in enumerate(sorted(v)[:k])}


def day_of(ts):
    return (ts.replace(tzinfo=None) + timedelta(hours=8)).date()


def tag_trend(good, lst):
    per = defaultdict(set)
    for (sid, qid), (_, e) in lst.items():
        day = day_of(good[sid]["first"])
        for t in e["tags"]:
            per[(t["id"] or "", day)].add(qid)
    first_day = min(day_of(g["first"]) for g in good.values())
    out = set()
    for (t, d), qs in per.items():
        prev = len(per.get((t, d - timedelta(days=1)), ()))
        out.add((t, d, len(qs), None if d == first_day else len(qs) - prev))
    return out


def distinct_rows(folder):
    return {tuple(r.values()) for r in pq.read_table(f"{folder}/api_responses.parquet").to_pylist()}


def quarantine(folder):
    out = set()
    for sid, skip, body, landed in distinct_rows(folder):
        problem, _, _ = model.decode(body)
        if problem:
            out.add((sid, skip, landed, body, problem))
    return out


def landing_windows(folder):
    all_rows = [tuple(r.values()) for r in pq.read_table(f"{folder}/api_responses.parquet").to_pylist()]
    per = defaultdict(lambda: [0, set(), set(), set()])
    for sid, skip, body, landed in all_rows:
        w = landed.replace(hour=0, minute=0, second=0, microsecond=0)
        acc = per[w]
        acc[0] += 1
        acc[1].add((sid, skip, body, landed))
        acc[2].add(sid)
        if model.decode(body)[0] in ("unparsable", "errors"):
            acc[3].add((sid, skip, body, landed))
    return {(w, n, len(p), len(s), len(b)) for w, (n, p, s, b) in per.items()}


def stream_order(good):
    return sorted(good, key=lambda s: (good[s]["last"], s))


def alerts(good, lst, stored_ids):
    out = {}
    for sid in stream_order(good):
        for (s, qid), (_, e) in sorted(lst.items(), key=lambda kv: kv[1][0]):
            if s == sid and qid not in stored_ids and qid not in out:
                out[qid] = (qid, sid, e["title"], e["difficulty"])
    return set(out.values())


def stream_tag_counts(good, lst):
    qs, last = defaultdict(set), {}
    for sid in stream_order(good):
        for (s, qid), (_, e) in lst.items():
            if s != sid:
                continue
            for t in e["tags"]:
                if t["id"]:
                    qs[t["id"]].add(qid)
                    last[t["id"]] = sid
    return {(t, len(v), last[t]) for t, v in qs.items()}


def paid_share(lst):
    per = defaultdict(lambda: [0, 0])
    for e in latest(lst).values():
        per[e["difficulty"]][0] += 1
        per[e["difficulty"]][1] += e["paid_only"]
    return {(d, n, p, p / n) for d, (n, p) in per.items()}


def acceptance_by_tag(lst):
    per = defaultdict(list)
    for e in latest(lst).values():
        for t in {t["id"] for t in e["tags"] if t["id"]}:
            per[t].append(e["ac_rate"])
    return {t: (len(v), sum(v) / len(v)) for t, v in per.items()}


def acceptance_trend(lst):
    return {q: (v[0][1]["ac_rate"], v[-1][1]["ac_rate"], v[-1][1]["ac_rate"] - v[0][1]["ac_rate"], len(v))
            for q, v in by_question(lst).items()}


def new_per_day(good, lst, stored_ids):
    first = {}
    for (sid, q) in lst:
        if q not in first or sid < first[q]:
            first[q] = sid
    per = defaultdict(int)
    for q, sid in first.items():
        if q not in stored_ids:
            per[day_of(good[sid]["first"])] += 1
    return set(per.items())


def name_changes(good):
    names = {}
    for sid, q_pos, e in elements(good):
        for t_pos, t in enumerate(e["tags"]):
            key = (t["id"] or "", sid)
            if key not in names or (q_pos, t_pos) < names[key][0]:
                names[key] = ((q_pos, t_pos), t["name"] or "")
    per = defaultdict(list)
    for (tid, sid), (_, name) in names.items():
        per[tid].append((sid, name))
    out = set()
    for tid, v in per.items():
        v.sort()
        for (_, a), (sid, b) in zip(v, v[1:]):
            if a != b:
                out.add((tid, sid, a, b))
    return out


def total_drift(good):
    out = set()
    for sid, g in good.items():
        elems = [q for qs in g["pages"].values() for q in (qs or [])]
        ids = {(q or {}).get("frontendQuestionId") or "" for q in elems} - {""}
        out.add((sid, g["total"], len(g["pages"]), len(elems), len(ids), g["total"] - len(elems)))
    return out


def long_values(good):
    out = set()
    for sid, q_pos, e in elements(good):
        for field, value, lim in (("title", e["title"], 255), ("slug", e["slug"], 255), ("difficulty", e["difficulty"], 20)):
            if model._len(value) > lim:
                out.add((sid, q_pos, -1, field, model._len(value)))
        for t_pos, t in enumerate(e["tags"]):
            for field, value, lim in (("tag_id", t["id"] or "", 255), ("tag_name", t["name"] or "", 50)):
                if model._len(value) > lim:
                    out.add((sid, q_pos, t_pos, field, model._len(value)))
    return out


def id_mismatch(good):
    counts = defaultdict(int)
    for _, _, e in elements(good):
        counts[e["id"]] += 1
    out = set()
    for text, n in counts.items():
        q, link = model.loose32(text), model.strict64(text)
        if q != link:
            out.add((text, q, link, n))
    return out
