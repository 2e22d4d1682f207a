"""Appending a load to a relational database and reading the catalog back over JDBC.

Spark's JDBC writer has no ON CONFLICT, so the load's anti-joins decide what is
new before anything is appended; each table is appended in batches by the
executors.  Records go last, as in the Parquet store.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tagledger import schemas
from tagledger.session import Catalog, conform

TABLE_ORDER = ("questions", "tags", "questions_tags", "records")


def _props(properties: dict[str, str] | None, batch_size: int) -> dict[str, str]:
    out = {"batchsize": str(batch_size)}
    out.update(properties or {})
    return out


def write_catalog(catalog: Catalog, url: str, properties: dict[str, str] | None = None, mode: str = "append",
                  prefix: str = "", batch_size: int = 10_000) -> None:
    """Write (or append) all four tables of ``catalog``, records last."""
    for name in TABLE_ORDER:
        conform(catalog.table(name), name).write.jdbc(url, prefix + name, mode=mode, properties=_props(properties, batch_size))


def append_load(plan, url: str, properties: dict[str, str] | None = None, prefix: str = "", batch_size: int = 10_000) -> None:
    """Append a planned load's new rows; records last so a reader sees complete loads."""
    added = {"questions": plan.questions, "tags": plan.tags, "questions_tags": plan.links, "records": plan.records}
    for name in TABLE_ORDER:
        cols = schemas.TABLES[name].fieldNames()
        added[name].select(*cols).write.jdbc(url, prefix + name, mode="append", properties=_props(properties, batch_size))


def read_catalog(spark: SparkSession, url: str, properties: dict[str, str] | None = None, prefix: str = "",
                 partitions: int = 8) -> Catalog:
    """The four tables read back; the link table is read in ``partitions`` id ranges."""
    props = dict(properties or {})
    tables = {}
    for name in TABLE_ORDER:
        reader = spark.read.option("fetchsize", "10000")
        if name == "questions_tags":
            bounds = spark.read.jdbc(url, f"(SELECT MIN(\"id\") AS lo, MAX(\"id\") AS hi FROM {prefix}{name}) b", properties=props).first()
            if bounds and bounds[0] is not None:
                df = reader.jdbc(url, prefix + name, column="id", lowerBound=int(bounds[0]), upperBound=int(bounds[1]) + 1,
                                 numPartitions=partitions, properties=props)
                tables[name] = conform(df, name)
                continue
        tables[name] = conform(reader.jdbc(url, prefix + name, properties=props), name)
    return Catalog(**tables)
