"""Which fields the API's questions carry, with which JSON types, and whether the schema expects them."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tagledger import schemas
from tagledger.functions.shipping import by_value
from tagledger.sources.landed import distinct_rows

by_value(__name__)

_JSON_TYPES = {dict: "object", list: "array", str: "string", float: "number", bool: "boolean", type(None): "null"}
_SCHEMA_TYPES = {T.StructType: "object", T.ArrayType: "array", T.StringType: "string", T.DoubleType: "number", T.BooleanType: "boolean"}
#: Fields that may hold any JSON value.
ANYTHING = ("freqBar", "status")


def _no_number(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


def read_questions(body: str | None) -> list:
    """The question elements of a response body; none if it isn't JSON or lists no questions.

    Of a repeated key the last value counts.
    """
    try:
        found = json.loads(body or "", parse_int=float, parse_constant=_no_number)
    except (ValueError, RecursionError):
        return []
    for key in ("data", "problemsetQuestionList", "questions"):
        found = found.get(key) if isinstance(found, dict) else None
    return found if isinstance(found, list) else []


def typed_paths(questions: list) -> Iterator[tuple[str, str]]:
    """Path and JSON type of every value in question elements, at any depth."""
    open_ = [("", "", q) for q in questions]
    while open_:
        path, prefix, value = open_.pop()
        yield path, _JSON_TYPES[type(value)]
        if isinstance(value, dict):
            open_.extend((prefix + k, f"{prefix}{k}.", v) for k, v in value.items())
        elif isinstance(value, list):
            open_.extend((f"{path}[]", f"{path}[].", v) for v in value)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: dict[tuple[str, str], list[int]] = {}
        for snapshot, body in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            for key, n in Counter(typed_paths(read_questions(body.as_py()))).items():
                seen = found.setdefault(key, [0, snapshot, snapshot])
                seen[:] = seen[0] + n, min(seen[1], snapshot), max(seen[2], snapshot)
        # A key may hold half of a surrogate pair, which no UTF-8 text can.
        rows = [(path.encode("utf-8", "replace").decode(), kind, *seen) for (path, kind), seen in found.items()]
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        kinds = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["path", "type", "n", "first", "last"])


def _schema_paths(kind: T.DataType, path: str = "") -> Iterator[tuple[str, list[str]]]:
    """Every path of the question schema with the JSON types that it takes."""
    yield path, [_SCHEMA_TYPES[type(kind)], "null"] + (["number"] if path == "frontendQuestionId" else [])
    if isinstance(kind, T.ArrayType):
        yield from _schema_paths(kind.elementType, f"{path}[]")
    elif isinstance(kind, T.StructType):
        for field in kind.fields:
            yield from _schema_paths(field.dataType, f"{path}.{field.name}" if path else field.name)


def is_expected(path: Column, kind: Column) -> Column:
    """Whether the fixed schema takes a value of a JSON type at a path."""
    known = [(path == p) & kind.isin(kinds) for p, kinds in _schema_paths(schemas.QUESTION)]
    free = [(path == p) | path.startswith(f"{p}.") | path.startswith(f"{p}[]") for p in ANYTHING]
    return reduce(Column.__or__, known + free)


def field_drift(raw: DataFrame) -> DataFrame:
    """One row per path and JSON type in the questions of all distinct landed rows that are JSON.

    Columns: path, type, occurrences, first_snapshot_id, last_snapshot_id, expected.
    Keys are joined by dots, ``[]`` stands for an array's elements, and a question
    itself has the empty path.  Tasks send only counts, so a hot snapshot adds a few
    rows to the shuffle.
    """
    counted = distinct_rows(raw).select("snapshot_id", "body").mapInArrow(_count, "path string, type string, n long, first long, last long")
    return counted.groupBy("path", "type").agg(
        F.sum("n").alias("occurrences"), F.min("first").alias("first_snapshot_id"), F.max("last").alias("last_snapshot_id"),
    ).withColumn("expected", is_expected(F.col("path"), F.col("type")))
