"""A row-at-a-time model of the daily load, for comparison with the Spark plan.

It follows the load's rules literally: decode each page in Python, judge each
snapshot, then walk good snapshots in order and elements in order, inserting
questions, tags and links one at a time against sets of stored keys.
"""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq

LIMITS_Q = {"title": 255, "titleSlug": 255, "difficulty": 20}
LOOSE = re.compile(r"\A[ \t\n\x0b\x0c\r]*([+-]?[0-9]+)[ \t\n\x0b\x0c\r]*\Z")
STRICT = re.compile(r"\A[+-]?[0-9]+\Z")


class Num(str):
    """A JSON number kept as its text."""


class Mistyped(Exception):
    pass


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, str):
        return str(v)
    return json.dumps(v, separators=(",", ":"))


def _bool(v):
    if v is None or isinstance(v, bool):
        return v
    raise Mistyped


def _double(v):
    if v is None:
        return None
    if isinstance(v, Num):
        return float(v)
    raise Mistyped


def _long(v):
    if v is None:
        return None
    if isinstance(v, Num) and re.fullmatch(r"-?[0-9]+", v):
        return int(v)
    raise Mistyped


def _obj(v):
    if v is None or isinstance(v, dict):
        return v
    raise Mistyped


def _arr(v):
    if v is None or isinstance(v, list):
        return v
    raise Mistyped


def decode(body):
    """(problem, total, questions) of one body."""
    try:
        doc = json.loads(body, parse_int=Num, parse_float=Num)
    except ValueError:
        return "unparsable", None, None
    try:
        if not isinstance(doc, dict):
            raise Mistyped
        errors = _arr(doc.get("errors"))
        for e in errors or []:
            _obj(e)
        data = _obj(doc.get("data"))
        qlist = _obj((data or {}).get("problemsetQuestionList"))
        total = _long((qlist or {}).get("total"))
        questions = []
        for q in _arr((qlist or {}).get("questions")) or []:
            q = _obj(q)
            if q is None:
                questions.append(None)
                continue
            tags = []
            for t in _arr(q.get("topicTags")) or []:
                t = _obj(t)
                tags.append(None if t is None else {k: _text(t.get(k)) for k in ("name", "id", "slug")})
            questions.append({
                "acRate": _double(q.get("acRate")), "difficulty": _text(q.get("difficulty")),
                "frontendQuestionId": _text(q.get("frontendQuestionId")), "isFavor": _bool(q.get("isFavor")),
                "paidOnly": _bool(q.get("paidOnly")), "title": _text(q.get("title")),
                "titleSlug": _text(q.get("titleSlug")), "hasSolution": _bool(q.get("hasSolution")),
                "hasVideoSolution": _bool(q.get("hasVideoSolution")),
                "topicTags": None if q.get("topicTags") is None else tags,
            })
    except Mistyped:
        if isinstance(doc, dict) and isinstance(doc.get("errors"), list) and doc["errors"]:
            return "errors", None, None
        return "mistyped", None, None
    if errors:
        return "errors", None, None
    return None, total or 0, questions


def _claimed_total(body, problem, total):
    if problem == "unparsable":
        return None
    if problem == "mistyped":
        try:
            v = (((json.loads(body).get("data") or {}).get("problemsetQuestionList") or {}).get("total"))
            return int(v) if isinstance(v, int) and not isinstance(v, bool) else 0
        except (ValueError, AttributeError, TypeError):
            return 0
    if problem == "errors":
        try:
            v = (((json.loads(body).get("data") or {}).get("problemsetQuestionList") or {}).get("total"))
            return int(v) if v is not None else 0
        except (ValueError, AttributeError, TypeError):
            return 0
    return total


def loose32(text):
    m = LOOSE.match(text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def strict64(text):
    if not STRICT.match(text):
        return None
    v = int(text)
    return v if -(2**63) <= v < 2**63 else None


def _len(s):
    return len(s.rstrip(" "))


def _fit(s, n):
    return s[:n] if len(s) > n else s


def run(folder, order="snapshot_id", checkpoint="oldest", links_mode="append", by_category=False):
    """Model one default load of the folder's landed pages onto its stored tables.

    ``by_category``: load the pages fetched by category, each with its own
    checkpoint; snapshots are then named by (snapshot_id, category).

    ``order``: apply snapshots by snapshot_id, or ("landed") by their last
    landing time, then snapshot_id, as a stream applies them.
    """
    if by_category:
        pages = pq.read_table(f"{folder}/category_responses.parquet").to_pylist()
        rows = {((r["snapshot_id"], r["category"]), r["skip"], r["body"], r["landed_at"]) for r in pages}
    else:
        rows = {tuple(r.values()) for r in pq.read_table(f"{folder}/api_responses.parquet").to_pylist()}
    by_snap = {}
    for sid, skip, body, landed in rows:
        by_snap.setdefault(sid, []).append((skip, body, landed))
    q_ids = {r["id"] for r in pq.read_table(f"{folder}/questions.parquet", columns=["id"]).to_pylist()}
    t_ids = {r["id"] for r in pq.read_table(f"{folder}/tags.parquet", columns=["id"]).to_pylist()}
    recs = pq.read_table(f"{folder}/records.parquet").to_pylist()
    if checkpoint == "oldest":
        ordered = sorted(recs, key=lambda r: (r["created_at"] is None, r["created_at"], r["id"]))
    else:
        dated = [r for r in recs if r["created_at"] is not None]
        ordered = sorted(dated, key=lambda r: (r["created_at"], r["id"]), reverse=True) + [
            r for r in sorted(recs, key=lambda r: -r["id"]) if r["created_at"] is None]
    gate_value = ordered[0]["total"] if ordered else 0
    category_values = {}
    pairs = {(r["question_id"], r["tag_id"]) for r in pq.read_table(
        f"{folder}/questions_tags.parquet", columns=["question_id", "tag_id"]).to_pylist()}

    summary, questions, tags, links, rejects, records = {}, [], [], [], [], []
    if order == "landed":
        sequence = sorted(by_snap, key=lambda s: (max(r[2] for r in by_snap[s]), s))
    else:
        sequence = sorted(by_snap)
    for sid in sequence:
        decoded = {}
        bad_rows = 0
        totals = set()
        bodies = {}
        for skip, body, landed in by_snap[sid]:
            problem, total, qs = decode(body)
            if problem:
                bad_rows += 1
            claimed = _claimed_total(body, problem, total)
            if claimed is not None:
                totals.add(claimed)
            bodies.setdefault(skip, set()).add(body)
            decoded[skip] = (total, qs)
        two = any(len(b) > 1 for b in bodies.values())
        if bad_rows or two or len(totals) > 1:
            summary[sid] = ("bad", 0, 0, 0, 0)
            rejects.append((sid, None, None, "document", str(sid), "bad_document"))
            continue
        total = totals.pop()
        if by_category:
            gate_value = category_values.get(sid[1], 0)
            category_values[sid[1]] = total - 1
        if total - 1 == gate_value:
            summary[sid] = ("skipped", 0, 0, 0, 0)
            continue
        if checkpoint == "latest":
            gate_value = total - 1
        counts = [0, 0, 0, 0]
        for skip in sorted(decoded):
            for i, q in enumerate(decoded[skip][1] or []):
                q_pos = skip + i
                q = q or {}
                text = q.get("frontendQuestionId") or ""
                title, slug, diff = (q.get(k) or "" for k in ("title", "titleSlug", "difficulty"))
                qid = loose32(text)
                reason = None
                if qid is None:
                    reason = "bad_integer"
                elif any("\x00" in s for s in (title, slug, diff)):
                    reason = "nul_character"
                elif _len(title) > 255 or _len(slug) > 255 or _len(diff) > 20:
                    reason = "too_long"
                if reason:
                    rejects.append((sid, q_pos, -1, "questions", text, reason))
                    counts[3] += 1
                elif qid not in q_ids:
                    q_ids.add(qid)
                    questions.append((qid, _fit(title, 255), _fit(slug, 255), _fit(diff, 20)))
                    counts[0] += 1
                sid64 = strict64(text)
                if sid64 is None:
                    continue
                for t_pos, t in enumerate(q.get("topicTags") or []):
                    t = t or {}
                    tid, name = t.get("id") or "", t.get("name") or ""
                    treason = None
                    if "\x00" in tid or "\x00" in name:
                        treason = "nul_character"
                    elif _len(tid) > 255 or _len(name) > 50:
                        treason = "too_long"
                    if treason:
                        rejects.append((sid, q_pos, t_pos, "tags", tid, treason))
                        counts[3] += 1
                    elif _fit(tid, 255) not in t_ids:
                        t_ids.add(_fit(tid, 255))
                        tags.append((_fit(tid, 255), _fit(name, 50)))
                        counts[1] += 1
                    lreason = None
                    if not (-(2**31) <= sid64 < 2**31):
                        lreason = "bad_integer"
                    elif "\x00" in tid:
                        lreason = "nul_character"
                    elif _len(tid) > 255:
                        lreason = "too_long"
                    elif sid64 not in q_ids:
                        lreason = "missing_question"
                    elif _fit(tid, 255) not in t_ids:
                        lreason = "missing_tag"
                    if lreason:
                        rejects.append((sid, q_pos, t_pos, "questions_tags", f"{sid64}/{tid}", lreason))
                        counts[3] += 1
                    elif links_mode == "append" or (sid64, _fit(tid, 255)) not in pairs:
                        pairs.add((sid64, _fit(tid, 255)))
                        links.append((sid, q_pos, t_pos, sid64, _fit(tid, 255)))
                        counts[2] += 1
        records.append((sid, total - 1))
        summary[sid] = ("loaded", *counts)
    return {"summary": summary, "questions": questions, "tags": tags, "links": links,
            "rejects": rejects, "records": records}
