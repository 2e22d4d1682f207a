"""Judging the quality of texts with a factorisation machine learnt from labels."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tagledger.llm.arrow import annotate
from tagledger.llm.factorisation import Machine, features, statistics
from tagledger.llm.labelled import sample_labels, sampled_documents
from tagledger.llm.words import Hasher, chunks

#: Labelled documents that the model is fitted on, at the most (by a hash of their ids).
MOST_LABELLED = 8_000


def train(docs: DataFrame, labels: DataFrame, learn: Column, label: str = "quality", text: str = "text", most: int = MOST_LABELLED) -> Machine:
    """A machine fitted on labelled documents whose id ``learn`` allows; only features of the sample reach the driver."""
    sample = sampled_documents(docs, sample_labels(labels, label, learn, most), text)

    def worker() -> Callable[[pa.Array], list[pa.Array]]:
        hasher = Hasher()

        def work(texts: pa.Array) -> list[pa.Array]:
            slots, values, stats = [], [], []
            for words in chunks(texts, hasher):
                owner, slot, value = features(words)
                cut = np.searchsorted(owner, np.arange(1, len(words)))
                slots += np.split(slot.astype(np.int32), cut)
                values += np.split(value.astype(np.float32), cut)
                stats += list(statistics(words))
            return [pa.array(slots, pa.list_(pa.int32())), pa.array(values, pa.list_(pa.float32())), pa.array(stats, pa.list_(pa.float64()))]

        return work

    found = annotate(sample, "text", ("doc_id", "label"), "slots array<int>, values array<float>, stats array<double>", worker)
    rows = found.select("row.*", "made.*").toArrow().sort_by("doc_id").combine_chunks()
    if not rows.num_rows:
        return Machine()
    slots = rows["slots"].combine_chunks()
    owner = np.repeat(np.arange(len(slots)), np.diff(slots.offsets.to_numpy()))
    flat = [rows[c].combine_chunks().flatten().to_numpy() for c in ("slots", "values", "stats")]
    return Machine().fit((owner, flat[0].astype(np.int64), flat[1]), flat[2].reshape(len(slots), -1), rows["label"].to_numpy())


def score_texts(df: DataFrame, machine: Machine, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``row`` (the ``keep`` columns) and ``made``: every whole text's ``score``, higher for better texts.

    Null and empty texts are scored as texts without words.
    """
    shared = df.sparkSession.sparkContext.broadcast(machine)  # a few MB, whatever the corpus

    def worker() -> Callable[[pa.Array], list[pa.Array]]:
        hasher = Hasher()
        return lambda texts: [pa.array(np.concatenate([shared.value.score(words) for words in chunks(texts, hasher)]))]

    return annotate(df, text, keep, "score double", worker)
