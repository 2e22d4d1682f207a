"""A bounded sample of labelled documents for fitting a classifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLOTS = 1 << 30


def sample_labels(labels: DataFrame, label: str, learn: Column, most: int, even: bool = False) -> DataFrame:
    """About ``most`` distinct ``doc_id`` at the most, with their ``label`` (0 or 1).

    ``learn`` says which ids may be learnt from.  Null ids and labels are left
    out; of several labels of a document the commonest counts, 1 in a tie.  Which
    documents are taken depends on a hash of their ids only.  With ``even``, each
    label gives half of the sample or all it has.
    """
    rows = labels.where(learn & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    rows = rows.groupBy("doc_id").agg(F.when(F.avg(label) >= 0.5, 1).otherwise(0).alias("label"))
    ones, total = rows.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    slots = [int(_SLOTS * min(1.0, (most / 2 if even else most) / max(1, n))) for n in ((total - ones, ones) if even else (total, total))]
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(_SLOTS)) < F.when(F.col("label") == 1, slots[1]).otherwise(slots[0]))


def sampled_documents(docs: DataFrame, sample: DataFrame, text: str) -> DataFrame:
    """The text of each sampled document once, with its label; the sample is small, so it goes to all tasks."""
    rows = docs.select("doc_id", F.col(text).alias("text")).join(F.broadcast(sample), "doc_id")
    return rows.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
