"""Landing folders: raw responses arrive as JSON Lines files, one file per snapshot,
one landed page per line (``snapshot_id``, ``skip``, ``body``, ``landed_at``).
A whole snapshot lands atomically, so a stream never sees half of one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagledger import schemas


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Every landed page in the folder (any depth), as the landed-pages table."""
    return spark.read.schema(schemas.LANDED).option("recursiveFileLookup", "true").json(path)


def landing_stream(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """Landed pages as a stream of newly arriving JSON Lines files."""
    reader = spark.readStream.schema(schemas.LANDED)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.json(path)


def land(pages: DataFrame, path: str) -> None:
    """Write landed pages into the folder as one JSON Lines file per snapshot."""
    (
        pages.withColumn("_snapshot", pages["snapshot_id"])
        .repartition("_snapshot")
        .sortWithinPartitions("skip")
        .write.mode("append")
        .partitionBy("_snapshot")
        .json(path)
    )


def read_response_files(spark: SparkSession, path: str, name_pattern: str = r"(\d+)-(\d+)\.json$") -> DataFrame:
    """Bare response files, one whole JSON response per file, as landed pages.

    The snapshot id and skip come from the file name (by default
    ``<snapshot_id>-<skip>.json``) and the landing time from the file's
    modification time.  Each file is one row read whole, so files are spread
    over tasks like any other input.
    """
    df = spark.read.option("wholetext", "true").text(path).select(
        F.col("value").alias("body"), F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_modification_time").alias("_mtime"),
    )
    return df.select(
        F.regexp_extract("_path", name_pattern, 1).cast("long").alias("snapshot_id"),
        F.regexp_extract("_path", name_pattern, 2).cast("long").alias("skip"),
        "body",
        F.col("_mtime").alias("landed_at"),
    )
