"""A catalog stored as Parquet, one folder per load.

Layout under ``root``::

    {questions,tags,questions_tags,records}/run=<tag>/attempt=<id>/load_id=<n>/
    {rejects,runs,extents}/run=<tag>/attempt=<id>/
    removals/                                 what was deleted, and up to which load
    merges/                                   attempts that hold all loads before them
    base/                                     where attached tables lie, if any

Load 0 holds the tables a store starts from; load n holds what the n-th loaded
snapshot added.  Nothing is ever overwritten: each attempt at writing a run has
its own folders.  Parquet has no transactions, so the ``records`` rows of an
attempt are its commit: they are written after everything else, and readers
take of each run only the newest attempt that has them (an attempt that loaded
no snapshot has none and counts once its summary in ``runs`` is written).  A
run reads only loads of *other* runs and numbers its own after them, so a retry
with the same ``now`` takes the place of the attempt before it.

Deleted rows stay in their files.  A removal names a question or tag and the last
load before it, and readers hide that row and its links up to this load; a later
load may insert the target anew.  Removals between the snapshots of one run belong
to its attempt, and count only if that does.  ``compact`` writes all that readers see as one
load and commits it with a row in ``merges``, which hides everything older.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, as_completed
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagledger import schemas
from tagledger.functions import clock
from tagledger.operators.joins import sized_join
from tagledger.session import Catalog, conform, read_catalog

TABLE_ORDER = ("questions", "tags", "questions_tags")
INITIAL_RUN, MERGED_RUN = "initial", "merged"

#: The store's tables beside the catalog's own, and what it adds to these.
OTHER_TABLES = {
    "rejects": schemas.REJECTS.simpleString()[7:-1].replace(":", " ").replace(",", ", ") + ", category STRING",
    "runs": schemas.SUMMARY + ", category STRING",
    "extents": "table STRING, largest_id BIGINT",
}
ADDED = {"questions": ", snapshot_id BIGINT", "tags": ", snapshot_id BIGINT", "questions_tags": "", "records": ", category STRING"}
REMOVALS = "kind STRING, target STRING, last_load BIGINT, with_load BOOLEAN, attempt STRING"


def _new_attempt() -> str:
    """A name that sorts after those of earlier attempts."""
    return f"t{time.time_ns():020d}"


def _columns(name: str) -> str:
    """Names and types of a stored table's columns, but for those that name its folders."""
    if name in OTHER_TABLES:
        return OTHER_TABLES[name]
    return schemas.TABLES[name].simpleString()[7:-1].replace(":", " ").replace(",", ", ") + ADDED[name]


class ParquetCatalogStore:
    """The store at ``root``, new or written by earlier sessions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = self.merged = None
        self.base_largest: dict[str, int] = {}
        if self._exists("merges"):
            self.merged = spark.read.parquet(self.path("merges")).agg(F.max("attempt")).first()[0]
        if self.merged is None and self._exists("base"):
            place = spark.read.parquet(self.path("base")).first()
            self.base, self.base_largest = read_catalog(spark, place.folder), {n: place[n] for n in ("questions_tags", "records")}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _exists(self, name: str) -> bool:
        """Whether a table folder exists (a metadata call on the driver, no job)."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return bool(path.getFileSystem(conf).exists(path))

    def is_new(self) -> bool:
        return self.base is None and self.merged is None and not self._exists("records")

    def _write(self, df: DataFrame, name: str, run: str, attempt: str) -> None:
        parts = ["run", "attempt"] + (["load_id"] if name in schemas.TABLES else [])
        tagged = df.withColumns({"run": F.lit(run), "attempt": F.lit(attempt)})
        tagged.write.mode("append").partitionBy(*parts).parquet(self.path(name))

    def _read(self, name: str) -> DataFrame:
        """Every attempt's rows, read with the table's schema, so that an empty table reads as no rows."""
        ddl = _columns(name) + ", run STRING, attempt STRING" + (", load_id BIGINT" if name in schemas.TABLES else "")
        if not self._exists(name):
            return self.spark.createDataFrame([], ddl)
        return self.spark.read.schema(ddl).parquet(self.path(name))

    def _note_extents(self, links: DataFrame, records: DataFrame, run: str, attempt: str) -> None:
        """Write down the largest ids of an attempt, so that later loads number on without reading its rows."""
        parts = [t.agg(F.lit(n).alias("table"), F.coalesce(F.max("id"), F.lit(0)).alias("largest_id")) for n, t in (("questions_tags", links), ("records", records))]
        self._write(parts[0].unionByName(parts[1]).coalesce(1), "extents", run, attempt)

    def _largest(self, attempts: list[str]) -> dict[str, int]:
        """The largest id in use of each numbered table; hidden rows count."""
        rows = self._read("extents").where(F.col("attempt").isin(attempts)).groupBy("table").agg(F.max("largest_id").alias("n")).collect()
        found = {r.table: r.n for r in rows}
        return {n: max(found.get(n, 0), self.base_largest.get(n, 0)) for n in ("questions_tags", "records")}

    def initialize(self, catalog: Catalog) -> None:
        """Write ``catalog`` as load 0, records last."""
        attempt = _new_attempt()
        for name in (*TABLE_ORDER, "records"):
            rows = conform(catalog.table(name), name).withColumn("load_id", F.lit(0).cast("long"))
            if name == "records":
                self._note_extents(self._written("questions_tags", attempt), rows, INITIAL_RUN, attempt)
            self._write(rows, name, INITIAL_RUN, attempt)

    def attach(self, catalog: Catalog) -> None:
        """Use stored tables as load 0 where they are, and remember their folder.

        A daily load then writes only its additions; the stored history is never
        copied.  Tables without a folder of their own are copied after all.
        """
        if catalog.folder is None:
            self.initialize(catalog)
            return
        self.base_largest = {n: catalog.table(n).agg(F.coalesce(F.max("id"), F.lit(0))).first()[0] for n in ("questions_tags", "records")}
        place = self.spark.range(1).select(F.lit(catalog.folder).alias("folder"), *(F.lit(v).cast("long").alias(n) for n, v in self.base_largest.items()))
        place.write.parquet(self.path("base"))
        self.base = catalog

    def committed(self, exclude_run: str | None = None) -> list[str]:
        """The attempt that counts of each run since the last merge (optionally of all runs but one), and the merge.

        One short name per run: as a list it prunes folders before a scan starts.
        ``compact`` keeps the list short.
        """
        with_records = self._read("records").select("run", "attempt").distinct()
        loaded = F.bool_or(F.col("status") == "loaded").alias("loaded")
        without = self._read("runs").groupBy("run", "attempt").agg(loaded).where("NOT loaded").drop("loaded")
        done = with_records.unionByName(without)
        done = done.where((F.col("run") != MERGED_RUN) & (F.col("attempt") > (self.merged or "")))
        if exclude_run is not None:
            done = done.where(F.col("run") != exclude_run)
        return [self.merged] * (self.merged is not None) + [r.attempt for r in done.groupBy("run").agg(F.max("attempt").alias("attempt")).collect()]

    def _of(self, name: str, attempts: list[str]) -> DataFrame:
        return self._read(name).where(F.col("attempt").isin(attempts)).drop("attempt")

    def _written(self, name: str, attempt: str) -> DataFrame:
        return self._read(name).where(F.col("attempt") == attempt)

    def _table(self, name: str, attempts: list[str]) -> DataFrame:
        """A stored table with its ``load_id``, without deleted rows."""
        rows = self._of(name, attempts).drop("run")
        if self.base is not None:
            base = conform(self.base.table(name), name).withColumn("load_id", F.lit(0).cast("long"))
            rows = base.unionByName(rows, allowMissingColumns=True)
        if not self._exists("removals"):
            return rows
        keys = {"questions": {"question": "id"}, "tags": {"tag": "id"}, "questions_tags": {"question": "question_id", "tag": "tag_id"}}
        for kind, column in keys.get(name, {}).items():
            gone = self._removals(attempts).where(F.col("kind") == kind).groupBy(F.col("target").alias("_target")).agg(F.max("last_load").alias("_last"))
            keyed = rows.withColumn("_target", F.col(column).cast("string"))
            joined = sized_join(keyed, gone, ["_target"], "left", salt_by=F.struct("load_id", "created_at", column))
            rows = joined.where("_last IS NULL OR load_id > _last").drop("_target", "_last")
        return rows

    def _removals(self, attempts: list[str]) -> DataFrame:
        """Deleted targets with the last load before each deletion, as far as no merge has dropped their rows."""
        rows = self.spark.read.schema(REMOVALS).parquet(self.path("removals"))
        rows = rows.where(~F.coalesce("with_load", F.lit(False)) | F.col("attempt").isin(attempts))
        return rows if self.merged is None else rows.where(F.col("attempt") > self.merged)

    def last_load(self, attempts: list[str] | None = None) -> int:
        """The number of the newest load, 0 if only the starting tables are there."""
        loads = self._of("records", self.committed() if attempts is None else attempts).agg(F.max("load_id")).first()[0]
        return int(loads or 0)

    def _remove(self, removals: DataFrame, last_load: int, attempt: str, with_load: bool) -> None:
        """Delete questions and tags, and all links to them, between the snapshots that come after ``last_load``."""
        before = (F.lit(last_load) + F.col("life") - 1).cast("long").alias("last_load")
        rows = removals.select("kind", "target", before, F.lit(with_load).alias("with_load"), F.lit(attempt).alias("attempt"))
        rows.write.mode("append").parquet(self.path("removals"))

    def checkpoints(self, exclude_run: str | None = None) -> DataFrame:
        """For each category that was loaded by itself, the total of its last checkpoint."""
        rows = self._of("records", self.committed(exclude_run)).where(F.col("category").isNotNull())
        return rows.groupBy("category").agg(F.max_by("total", F.struct("load_id", "id")).alias("total"))

    def compact(self) -> DataFrame:
        """Write all completed loads as one; readers then see only that one and what comes after it.

        Returns one row per table: how many loads held rows of it, and its rows.
        If it fails midway, readers go on with the old loads.
        """
        attempts, attempt = self.committed(), _new_attempt()
        last = F.lit(self.last_load(attempts)).cast("long").alias("load_id")
        counts = self.load_counts().groupBy("table").agg(F.count(F.lit(1)).alias("loads"), F.sum("row_count").alias("row_count"))
        tables = self.spark.createDataFrame([(n,) for n in schemas.TABLES], "table STRING")
        result = tables.join(counts, "table", "left").select("table", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("loads", "row_count")))
        for name in schemas.TABLES:
            self._write(self._table(name, attempts).withColumn("load_id", last), name, MERGED_RUN, attempt)
        for name in ("rejects", "runs"):
            self._write(self._of(name, attempts).drop("run"), name, MERGED_RUN, attempt)
        largest = self._largest(attempts)  # of hidden rows too, whose ids stay taken
        self._write(self.spark.createDataFrame(list(largest.items()), OTHER_TABLES["extents"]), "extents", MERGED_RUN, attempt)
        self.spark.range(1).select(F.lit(attempt).alias("attempt")).write.mode("append").parquet(self.path("merges"))
        self.base, self.merged, self.base_largest = None, attempt, {}
        return result

    def read(self, exclude_run: str | None = None) -> Catalog:
        """The catalog of committed loads (with the attached base as load 0)."""
        attempts = self.committed(exclude_run)
        return Catalog(**{n: conform(self._table(n, attempts), n) for n in schemas.TABLES}, largest=self._largest(attempts))

    def load_counts(self) -> DataFrame:
        """Rows per (table, load_id) of committed loads."""
        out, attempts = None, self.committed()
        for name in schemas.TABLES:
            counts = self._table(name, attempts).groupBy("load_id").agg(F.count(F.lit(1)).alias("row_count"))
            part = counts.select(F.lit(name).alias("table"), "load_id", "row_count")
            out = part if out is None else out.unionByName(part)
        return out

    def rejects(self) -> DataFrame:
        return self._of("rejects", self.committed())

    def runs(self, exclude_run: str | None = None) -> DataFrame:
        """The per-snapshot summaries of committed runs, with their ``run``."""
        return self._of("runs", self.committed(exclude_run))

    def write_load(self, plan, now: datetime, on_written: Callable[[str], None] | None = None) -> DataFrame:
        """Write a planned load: tables, rejects and the run summary, then records (the commit).

        Returns the run's per-snapshot summary as written.
        """
        run, attempt = clock.run_tag(now), _new_attempt()
        last_load = self.last_load(self.committed(exclude_run=run))
        load_id = (F.lit(last_load) + F.col("seq")).cast("long").alias("load_id")
        tables = {"questions": plan.questions, "tags": plan.tags, "questions_tags": plan.links, "records": plan.records}
        frames = {}
        for name, df in {**tables, "rejects": plan.rejects, "runs": plan.summary}.items():
            columns = [c.split()[0] for c in _columns(name).split(", ")]
            frames[name] = plan.with_category(df).select(*columns, *([load_id] if name in tables else []))

        def write_table(name: str) -> str:
            self._write(frames[name], name, run, attempt)
            return name

        if plan.removals is not None:  # a run without snapshots leaves no trace of its own that could commit them
            self._remove(plan.removals, last_load, attempt, with_load=not plan.health.isEmpty())

        # Independent Spark jobs: submit them together so they share the
        # cluster, then commit with records once all succeeded.
        with ThreadPoolExecutor(max_workers=5) as pool:
            for done in as_completed([pool.submit(write_table, n) for n in (*TABLE_ORDER, "rejects", "runs")]):
                name = done.result()
                if on_written:
                    on_written(name)
        self._note_extents(self._written("questions_tags", attempt), frames["records"], run, attempt)
        write_table("records")
        if on_written:
            on_written("records")
        return self._written("runs", attempt).drop("run", "attempt", *([] if plan.by_category else ["category"]))

    def base_for(self, now: datetime) -> Catalog:
        """The catalog a run at ``now`` starts from: committed loads of other runs."""
        return self.read(exclude_run=clock.run_tag(now))
