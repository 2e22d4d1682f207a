"""Session helpers: the shared work folder and reading the catalog tables."""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tagledger import schemas


def build_session(app_name: str = "tagledger", master: str | None = None, partitions: int = 8) -> SparkSession:
    """A session with adaptive execution on and the UI off, for scripts and tests."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    if not value:
        value = spark.sparkContext.getConf().get(key, None)
    return value or None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables and job outputs.

    On a cluster this is ``spark.checkpoint.dir``, which every executor can
    reach.  Only in a local run in which it is unset is a fresh local folder made and
    registered as the checkpoint folder.
    """
    root = _conf(spark, "spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()
    if not root and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="tagledger-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run."""
    return f"{shared_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def delete_work_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``new_work_dir`` named in this run, if anything was written to it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def kept(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """``df`` written once as Parquet under the shared root (or ``root``) and read back.

    Steps used more than once read the columns they need from there, and an
    executor's loss repeats nothing that came before.
    """
    path = f"{root}/{name}" if root else new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Path of a table ``<folder>/<name>.parquet`` or else ``<folder>/<name>``, on any file system that Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, f"{name}.parquet"))
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
    return os.path.join(folder, f"{name}.parquet" if found else name)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system that Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(spark, folder, name))


@dataclass(frozen=True)
class Catalog:
    """The four stored tables, the folder they were read from, if any, and their largest ids, if known."""

    questions: DataFrame
    tags: DataFrame
    questions_tags: DataFrame
    records: DataFrame
    folder: str | None = None
    largest: dict[str, int] | None = None

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast a stored table to its catalog schema, in column order."""
    schema = schemas.TABLES[name]
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_catalog(spark: SparkSession, folder: str) -> Catalog:
    """The stored catalog of a folder holding questions, tags, questions_tags and records."""
    return Catalog(*(conform(read_table(spark, folder, n), n) for n in schemas.TABLES), folder=folder)


def read_landed(spark: SparkSession, folder: str) -> DataFrame:
    """The landed API pages (``api_responses``) of a folder."""
    df = read_table(spark, folder, "api_responses")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schemas.LANDED.fields])
