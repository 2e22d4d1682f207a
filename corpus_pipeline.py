"""Cleaning a corpus in stages: judge, deduplicate, decontaminate, redact, encode.

Every stage takes ``(spark, docs, folder)``; ``folder`` holds the tables that
stages learn from or compare with.  Results are written and read again between
stages, so that no stage repeats the work before it.

``docs`` needs ``doc_id`` and ``text``; other columns are passed on, whatever their
names.  Null texts count as empty ones and stay null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagledger.llm import bpe, decontamination, quality, queries, secrets, simhash
from tagledger.session import new_work_dir, read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject; empty texts are judged like any other."""
    machine = quality.train(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), ~queries.held_out(0))
    scored = quality.score_texts(docs, machine, keep=tuple(docs.columns))
    return scored.where(F.col("made.score") >= queries.QUALITY_THRESHOLD).select("row.*")


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id; rows that repeat its id and text stay once.

    Empty texts are copies of each other.
    """
    found = simhash.near_duplicates(docs, shingle_words=3, max_bits=2)
    kept = found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs.doc_id.eqNullSafe(kept.kept_id), "left_semi").dropDuplicates(["doc_id", "text"])


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark; empty ones hold none."""
    for block in decontamination.benchmark_blocks(read_table(spark, folder, "benchmark")):
        found = decontamination.find_items(docs, block, keep=tuple(docs.columns))
        docs = found.where(F.size("made.matches") == 0).select("row.*")
    return docs


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the secrets in their texts replaced, and ``n_chars`` counted anew if there is such a column."""
    row, text = F.col("row"), F.col("made.redacted")
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    found = secrets.scan_texts(docs, keep=tuple(docs.columns), redacted=True)
    return found.select(*(changed.get(c, row.getField(c)).alias(c) for c in docs.columns))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with ``token_ids`` and ``n_tokens`` in place of texts; earlier columns of these names are replaced. Empty texts have no ids."""
    kept = tuple(c for c in docs.columns if c.lower() not in ("text", "token_ids", "n_tokens"))
    coded = bpe.encode_texts(docs, queries.tokenizer_spec(), keep=kept)
    return coded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_copies),
    ("decontamination", keep_uncontaminated),
    ("secret scan", redact_secrets),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in turn, over the table ``documents`` of the folder."""
    docs, work = read_table(spark, folder, "documents"), new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs
