"""Finding toxic texts with a recurrent network learnt from labels."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagledger.llm.arrow import annotate
from tagledger.llm.labelled import sample_labels, sampled_documents
from tagledger.llm.recurrent import Network
from tagledger.llm.words import MARKS, Hasher, Words, chunks, text_buffers

#: Labelled documents that the network is fitted on, at the most, half of each label where there are enough.
MOST_LABELLED = 4_000
#: Bytes of the longest text that is learnt from; all texts are scored.
LONGEST_LEARNT = 20_000


def train(docs: DataFrame, labels: DataFrame, learn: Column, label: str = "toxic", text: str = "text", most: int = MOST_LABELLED) -> Network:
    """A network fitted on labelled documents whose id ``learn`` allows; at most ``most * LONGEST_LEARNT`` bytes reach the driver."""
    sample = sample_labels(labels, label, learn, most, even=True)
    short = docs.where(F.octet_length(text) <= LONGEST_LEARNT)
    rows = sampled_documents(short, sample, text).select("doc_id", "label", "text").toArrow().sort_by("doc_id")
    words = Words(0, *text_buffers(rows["text"]), Hasher(), MARKS)
    return Network().fit(words, rows["label"].to_numpy())


def score_texts(df: DataFrame, network: Network, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``row`` (the ``keep`` columns) and ``made``: every whole text's ``score``, that of its most toxic window.

    Null and empty texts are scored as one window without words.
    """
    shared = df.sparkSession.sparkContext.broadcast(network)  # a few MB, whatever the corpus

    def worker() -> Callable[[pa.Array], list[pa.Array]]:
        hasher = Hasher()
        return lambda texts: [pa.array(np.concatenate([shared.value.score(words) for words in chunks(texts, hasher, MARKS)]).astype(np.float64))]

    return annotate(df, text, keep, "score double", worker)
