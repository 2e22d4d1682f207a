"""Training the n-gram model on a corpus and scoring texts with it."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagledger.llm import ngram_trie as trie
from tagledger.llm.arrow import annotate
from tagledger.llm.words import Hasher, Words, chunks
from tagledger.session import new_work_dir

#: Tokens counted at once in a task, and those whose counts are summed before they are sent.
RUN_TOKENS = 1_000_000
SENT_TOKENS = 8_000_000
#: Bytes of training text for each shard at most, so that its n-grams fit a task.
SHARD_BYTES = 32_000_000
#: Bytes of counts that a task gathers before it sums them.
GATHERED_BYTES = 32_000_000
#: Files of each kind that a finished model consists of, however many shards it has.
FILES = 32


def mounted(path: str) -> str:
    """The path under which every machine sees a folder of the shared file system."""
    url = urlparse(path)
    if url.scheme not in ("", "file"):
        raise ValueError(f"models are memory-mapped, so the shared folder must be mounted on every machine: {path}")
    return unquote(url.path)


def with_ends(words: Words) -> np.ndarray:
    """The word hashes of a chunk, with the end of every text."""
    return np.insert(words.hashes, words.bounds[1:], trie.END)


def train(df: DataFrame, text: str = "text", least: int = 1) -> Callable[[], trie.Model]:
    """Count all texts of ``df`` and return a function that opens the model in a task.

    Null and empty texts count as one end.  Tasks count their own n-grams first;
    what they found is dealt out by a hash of the first two words, so the pairs of a
    frequent word spread over all shards, of which a larger corpus has more.  Sums
    over each word's pairs then go to the word's hash range.  Every shard and range
    becomes one file in the shared folder, written again as it was if a task is
    repeated.  At last they are joined to a few large files, so that scoring never
    keeps many open.  Pairs and triples seen under ``least`` times are left out.
    """
    spark = df.sparkSession
    size = df.agg(F.sum(F.octet_length(F.col(text).cast("string")))).first()[0] or 0
    shards = max(1, -(-size // SHARD_BYTES))
    folder = mounted(new_work_dir(spark, "ngrams"))
    os.makedirs(folder)
    names = list(trie.CELLS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, runs, size, sent = Hasher(), [], 0, 0
        parts: dict[int, list[dict[str, np.ndarray]]] = {}

        def gather() -> None:
            for shard, found in trie.deal(trie.count_tokens(np.concatenate([[trie.END], *runs])), shards):
                parts.setdefault(shard, []).append(found)

        def send() -> Iterator[pa.RecordBatch]:
            for shard in sorted(parts):
                cells = [pa.array([c], pa.binary()) for c in trie.to_cells(trie.merge_counts(parts.pop(shard)))]
                yield pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), *cells], ["shard", *names])

        for batch in batches:
            for words in chunks(batch.column(0), hasher):
                runs.append(with_ends(words))
                size += len(runs[-1])
                if size >= RUN_TOKENS:
                    gather()
                    runs, size, sent = [], 0, sent + size
                if sent >= SENT_TOKENS:
                    yield from send()
                    sent = 0
        if runs:
            gather()
        yield from send()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, limit = [], 0, GATHERED_BYTES
        for batch in batches:
            shard = batch["shard"][0].as_py()
            for row in zip(*(batch[k] for k in names), strict=True):
                parts.append(trie.from_cells([v.as_py() for v in row]))
                size += sum(v.nbytes for v in parts[-1].values())
                if size > limit:
                    parts = [trie.merge_counts(parts)]
                    size = sum(v.nbytes for v in parts[0].values())
                    limit = max(GATHERED_BYTES, 2 * size)
        counts = trie.merge_counts(parts)
        arrays, sums = trie.build(counts, least)
        if len(arrays["words"]):
            trie.save(f"{folder}/ngrams-{shard}", arrays)
        cut = [0, *np.searchsorted(counts["words"], trie.shard_edges(shards)), len(counts["words"])]
        rows = [(i, trie.pack_sorted(counts["words"][a:b]), sums[:, a:b].tobytes()) for i, (a, b) in enumerate(zip(cut, cut[1:], strict=False)) if b > a]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (pa.int32(), pa.binary(), pa.binary()), strict=True)], ["part", "words", "sums"])

    def build_words(table: pa.Table) -> pa.Table:
        part = table["part"][0].as_py()
        words = np.concatenate([trie.unpack_sorted(v, np.uint64) for v in table["words"].to_pylist()])
        sums = np.concatenate([np.frombuffer(v, np.int64).reshape(3, -1) for v in table["sums"].to_pylist()], axis=1)
        found = trie.build_words(words, sums)
        trie.save(f"{folder}/words-{part}", found)
        return pa.table({"tokens": [int(found["counts"].sum())], "types": [len(found["words"])]})

    counted = df.select(F.col(text).cast("string")).mapInArrow(count, "shard int, " + ", ".join(f"{k} binary" for k in names))
    summed = counted.groupBy("shard").applyInArrow(build, "part int, words binary, sums binary")
    built = summed.groupBy("part").applyInArrow(build_words, "tokens long, types long").collect()  # a row for each range of words
    shards_of = {kind: sorted(int(f[len(kind) + 1 :]) for f in os.listdir(folder) if re.fullmatch(rf"{kind}-\d+", f)) for kind in ("words", "ngrams")}
    missing = len(built) - len(shards_of["words"])
    if missing:
        raise ValueError(f"{missing} files that tasks wrote are not in {folder}: spark.checkpoint.dir must be the same folder on every machine")

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0).to_pylist():
                for kind, found in shards_of.items():
                    own = found[file::FILES]
                    places = trie.pack([f"{folder}/{kind}-{s}" for s in own], f"{folder}/{kind}-{file}.joined") if own else []
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([kind] * len(own), pa.string()), pa.array(own, pa.int32()), pa.array([file] * len(own), pa.int32()), pa.array(places, pa.int64())],
                        ["kind", "shard", "file", "at"])

    places = spark.range(0, FILES, 1, FILES).mapInArrow(join, "kind string, shard int, file int, at long").collect()
    words, ngrams = ([None] * shards for _ in range(2))
    for r in places:
        (words if r.kind == "words" else ngrams)[r.shard] = f"{folder}/{r.kind}-{r.file}.joined", r.at
    total, types = sum(r.tokens for r in built), sum(r.types for r in built)
    return lambda: trie.Model(words, ngrams, total, types)


def score_texts(df: DataFrame, model: Callable[[], trie.Model], text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and, for every whole text, its log10 probability ``score``.

    ``n_tokens`` counts words and the end, ``n_known`` those seen in training, and
    ``base_score`` is the log10 probability by word counts alone.  Null and empty
    texts consist of their end.
    """

    def worker() -> Callable[[pa.Array], list[pa.Array]]:
        opened, hasher = model(), Hasher()

        def work(texts: pa.Array) -> list[pa.Array]:
            made: list[list[np.ndarray]] = [[], [], [], [], []]
            for words in chunks(texts, hasher):
                counts, base, share = opened.score(np.append(trie.END, with_ends(words)))
                first = words.bounds[:-1] + np.arange(len(words))
                total = np.full(len(words), opened.total)
                sums = (words.counts + 1, np.add.reduceat((counts > 0).astype(np.int64), first), total, *(np.add.reduceat(np.log10(x), first) for x in (base, share)))
                for column, values in zip(made, sums, strict=True):
                    column.append(values)
            return [pa.array(np.concatenate(c)) for c in made]

        return work

    new = "n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return annotate(df, text, keep, new, worker).select("row.*", "made.*")
