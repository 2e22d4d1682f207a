"""Finding secrets in texts: fixed patterns, and literals that reach sensitive names.

Besides the patterns, source and configuration syntax is read as pairs of a name
and a value.  Literals are followed through constants that hold them
(``k = "..."; db.password = k``) and through concatenation, and are judged by the
name they end up in and by how much they look like a generated value.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tagledger.llm.arrow import annotate

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "literal")

#: Parts of names, and how strongly each marks the named value as a secret.
SENSITIVE = {
    "password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "token": 3, "apikey": 3,
    "api_key": 3, "private_key": 3, "access_key": 3, "signing_key": 3, "encryption_key": 3,
    "credential": 2, "auth": 2, "authorization": 2, "bearer": 2,
}
#: A name holds these as whole parts, also in the plural; the strong ones of one part may end a longer word (``dbpassword``).
_NAMED = {v: re.compile(rf"(?:^|_)(?:{'|'.join(rf'{"[a-z]*" if v == 3 and "_" not in k else ""}{k}' for k, n in SENSITIVE.items() if n == v)})s?(?=_|\d|$)") for v in (3, 2)}
_STAND_INS = "change replace your example dummy sample test todo none null true false".split()
_FILLERS = "access api app auth client enter here insert it key me my password passwd private put secret string the this token user value with".split()
#: Values that as a whole stand in for a secret: such words alone, crossed-out characters and template fields.
PLACEHOLDER = re.compile(
    rf"(?is)(?=.*(?:{'|'.join(_STAND_INS)}|x{{4}}|\*{{3}}|\$\{{|\{{\{{|<))"
    rf"(?:(?:{'|'.join(sorted(_STAND_INS + _FILLERS, key=len, reverse=True))}|x++|\*++|\$?\{{++[^{{}}]*+\}}++|<[^<>]*+>)[\s_.,:;/-]*+)++"
)
#: Last parts of names whose values are texts about a secret; a value with spaces is none there.
_ABOUT = re.compile(r"(?i)(?:label|hint|message|msg|text|title|description|desc|placeholder|help|error|prompt|name)s?$")
_SCHEME = re.compile(r"(?i)\s*(?:bearer|basic|token)\s+")
#: Least sum of name and value scores for a literal to be reported.
LEAST_SCORE = 5.0

_PEM = r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY-----(?:[^-]|-(?!----))*+-----END [A-Z0-9 ]*PRIVATE KEY-----"


def _term(group: str) -> str:
    """A key block, also over several lines, a literal in one of three kinds of quotes, or a bare word, each within a group."""
    quoted = "|".join(rf"(?:[bBfFrRuU]{{1,2}})?{q}{group}(?:[^{q}\\\n]|\\.)*+){q}" for q in "\"'`")
    return rf"""(?:\"{{3}}|'{{3}}|["'`]|[|>][-+]?)?\s*+{group}{_PEM})|{quoted}|{group}[A-Za-z0-9_$][A-Za-z0-9_$+/.=-]*)"""


_TERM = _term("(?:")


def _declared_type() -> str:
    """What stands between a declared name and its ``=``: ``: str | None``, ``: &'static str``, ``: Map<String, String>?``, Go's `` string``, C's ``[]``."""
    inside = r"[^<>\[\]=:;\n]|::"
    group = rf"[<\[](?:{inside})*+[>\]]"
    for _ in range(3):  # type arguments within type arguments
        group = rf"[<\[](?:{inside}|{group})*+[>\]]"
    one = rf"(?:[&*][ \t]*+)*+(?:'\w++[ \t]++)?(?:(?:mut|const|dyn|readonly)[ \t]++)?(?:[A-Za-z_][\w.]*+(?:::[\w.]++)*+(?:{group})*+|{group})[?!*]*+(?:\[\])*+"
    return rf"(?:[?!]?[ \t]*+:(?!:)[ \t]*+{one}(?:[ \t]*+[|&][ \t]*+{one})*+|[ \t]++(?:string|\[\]byte)|[ \t]*+\[\w*+\])[ \t]*+(?==(?![=>]))"


_TYPE = _declared_type()
_DECLARED = re.compile(rf"""{_TYPE}(=)[ \t]*+["']""", re.A)
_PAIR = re.compile(
    rf"""(?<![A-Za-z0-9_$.-])["']?([A-Za-z_$][A-Za-z0-9_$.-]*+)["']?(?:{_TYPE})?[ \t]*(?::=|=>|=(?!=)|:(?![:/]))[ \t]*+(?:\(\s*+)?"""
    rf"""((?:{_TERM})(?:[ \t]*\+[ \t]*(?:{_TERM}))*+)""", re.A
)
_TERMS = re.compile(_term("("), re.A)
_NAME = r"[A-Za-z_$][A-Za-z0-9_$.]*+"
#: Several names that get a value each.
_TUPLE = re.compile(rf"(?<![A-Za-z0-9_$.,-])({_NAME}(?:[ \t]*+,[ \t]*+{_NAME})++)[ \t]*+=(?!=)[ \t]*+((?:{_TERM})(?:[ \t]*+,[ \t]*+(?:{_TERM}))++)", re.A)
#: What may follow the beginning of a value: up to the closing quote, or as far as an unquoted value goes.
_REST = {q: re.compile(rf"(?:[^{q}\\\n]|\\.)*+(?={q})") for q in "\"'`"}
_BARE_REST = re.compile(r"[A-Za-z0-9\u00C0-\u024F_!@#$%^*~?:+/=.-]*+")
_CAMEL = re.compile(r"(?<=[a-z0-9])(?=[A-Z])")


class Span(NamedTuple):
    """A finding at code points ``start`` to ``end`` (exclusive) and the secret value within it, which is empty if only a type stands there."""

    kind: str
    start: int
    end: int
    value_start: int
    value_end: int


def name_score(name: str) -> int:
    plain = _CAMEL.sub("_", name.replace("-", "_").replace(".", "_")).lower()
    return next((v for v, pattern in _NAMED.items() if pattern.search(plain)), 0)


def value_score(value: str, phrase: bool = False) -> float:
    """0 for short values, placeholders and, unless a ``phrase`` may stand there, values with spaces; else grows with length, variety and mixed characters."""
    if "PRIVATE KEY-----" in value:
        return LEAST_SCORE
    scheme = _SCHEME.match(value)
    value = value[scheme.end() :] if scheme else value
    if len(value) < 8 or PLACEHOLDER.fullmatch(value) or " " in value and not phrase:
        return 0.0
    entropy = -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values())
    classes = sum(bool(re.search(c, value)) for c in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(len(value), 32) / 16 + entropy / 2 + classes / 2


class Value(NamedTuple):
    """An assigned value: its text, the spans of its own literals, and the constants it is joined from."""

    text: str
    spans: tuple[tuple[int, int], ...]
    constants: tuple["Value", ...]


#: Characters by which a constant joined from several terms is judged; all of its literals count as found.
JUDGED = 4096


def read_values(text: str, constants: dict[str, Value]) -> tuple[list[tuple[str, Value]], bool]:
    """The name and value of every assignment, also of those within quoted literals.

    Bare words are looked up in ``constants``, which takes up every value read.
    Also returns whether a word was used before a value was read for it.
    """
    found, unknown, ranges = [], set(), [(0, len(text))]

    def read(name: str, start: int, end: int) -> None:
        texts, spans, joined = [], [], []
        for term in _TERMS.finditer(text, start, end):
            kind = term.lastindex  # key block, three kinds of quotes, bare word
            if kind == 5 and term[5] in constants:
                joined.append(constants[term[5]])
                texts.append(joined[-1].text)
                continue
            if kind == 5:
                unknown.add(term[5])
            texts.append(term[kind])
            spans.append(term.span(kind))
            if 2 <= kind <= 4 and ("=" in term[kind] or ":" in term[kind]):
                ranges.append(term.span(kind))
        value = Value("".join(texts), tuple(spans), tuple(joined))
        found.append((name, value))
        constants[name] = value if len(texts) == 1 else value._replace(text=value.text[:JUDGED])

    for several in _TUPLE.finditer(text):
        names, terms = re.findall(_NAME, several[1]), list(_TERMS.finditer(text, *several.span(2)))
        for name, term in zip(names, terms, strict=False):
            read(name, *term.span())
    while ranges:
        for pair in _PAIR.finditer(text, *ranges.pop()):
            read(pair[1], *pair.span(2))
    return found, not unknown.isdisjoint(constants)


def assigned_values(text: str) -> list[tuple[str, Value]]:
    """The name and value of every assignment; a constant may stand before or after its use."""
    constants: dict[str, Value] = {}
    found, again = read_values(text, constants)
    return read_values(text, constants)[0] if again else found


def literals_of(values: list[Value]) -> set[tuple[int, int]]:
    """The spans of all literals that reach the values, each constant followed once."""
    places, seen, ahead = set(), set(), list(values)
    while ahead:
        value = ahead.pop()
        if id(value) not in seen:
            seen.add(id(value))
            places.update(value.spans)
            ahead += value.constants
    return places


def is_secret(name: str, value: str) -> bool:
    s = name_score(name)
    return s > 0 and (v := value_score(value, s >= 3 and not _ABOUT.search(name))) > 0 and s + v >= LEAST_SCORE


def whole_value(text: str, start: int, end: int) -> tuple[int, int]:
    """The value that begins at ``start`` and goes on to its closing quote, if ``end`` is only as far as a pattern reads."""
    rest = _REST[text[start - 1]].match(text, end) if text[start - 1] in _REST else None
    return start, (rest or _BARE_REST.match(text, end)).end()


def not_covered(places: set[tuple[int, int]], covers: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The places that no single cover holds whole."""
    covers = sorted(covers)
    starts, ends = [a for a, _ in covers], list(accumulate((b for _, b in covers), max))
    return [(a, b) for a, b in places if not (n := bisect_right(starts, a)) or ends[n - 1] < b]


def find_secrets(text: str) -> list[Span]:
    """All findings in a text, by start, then by the order of ``KINDS``."""
    lowered = text.lower()
    found = [Span("access", *m.span(), *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [Span("hex", *m.span(), *m.span()) for m in HEX.finditer(text)]
    if any(w in lowered for w in ("password", "passwd", "secret", "token", "apikey", "api_key")):
        for m in ASSIGN.finditer(text):
            if m.end(2) - m.start(2) >= 6:
                declared = _DECLARED.match(text, m.end(1))
                only_type = declared and declared.end(1) > m.end()  # else the "=" is the end of a value
                found.append(Span("assign", *m.span(), m.end() if only_type else m.start(2), m.end()))
    places = {whole_value(text, s.value_start, s.value_end) for s in found if s.kind == "assign" and s.value_end > s.value_start}
    if ("=" in text or ":" in text) and any(w in lowered for w in ("pass", "pwd", "secret", "token", "key", "credential", "auth", "bearer")):
        places |= literals_of([value for name, value in assigned_values(text) if is_secret(name, value.text)])
    found += [Span("literal", a, b, a, b) for a, b in not_covered(places, [(s.value_start, s.value_end) for s in found]) if b > a]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def redact(text: str, spans: list[Span], mark: str = "[secret]") -> str:
    """The text with the value of every finding replaced; overlapping values count as one."""
    out, at = [], 0
    for start, end in sorted((s.value_start, s.value_end) for s in spans if s.value_end > s.value_start):
        if end <= at:
            continue
        if start >= at:
            out += [text[at:start], mark]
        at = end
    return "".join([*out, text[at:]])


SPANS = "array<struct<kind:string,start:int,end:int,value_start:int,value_end:int>>"


def scan_texts(df: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",), redacted: bool = False) -> DataFrame:
    """Columns ``row`` (the ``keep`` columns) and ``made``: the ``spans`` found in every whole text.

    Null and empty texts have no findings.  With ``redacted``, ``made`` also has
    the text with its secrets replaced; null stays null.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), *((n, pa.int32()) for n in Span._fields[1:])]))

    def worker() -> Callable[[pa.Array], list[pa.Array]]:
        def work(texts: pa.Array) -> list[pa.Array]:
            values = texts.to_pylist()
            found = [find_secrets(t) if t else [] for t in values]
            made = [pa.array([[s._asdict() for s in x] for x in found], kind)]
            if redacted:
                made.append(pa.array([redact(t, x) if x else t for t, x in zip(values, found, strict=True)], pa.string()))
            return made

        return work

    return annotate(df, text, keep, f"spans {SPANS}" + ", redacted string" * redacted, worker)
