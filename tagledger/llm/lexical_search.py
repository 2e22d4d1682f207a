"""Ranking all texts for a set of queries by their shared terms.

A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z
lower-cased.  A document's score for a query adds up, over the query's terms, a
weight that falls with the number of documents holding the term, times a part
that grows with its occurrences and levels off sooner in short documents.  All of
it is integer arithmetic, so equal inputs tie exactly.

Each task keeps its documents' occurrences of query terms as lists by term.  A
query first adds up its short lists into sums per document.  These sums then
count as one more list beside the long ones, and all are walked together in
document order, leaping over blocks whose highest possible score is too low.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagledger.llm.arrow import annotate
from tagledger.llm.words import MARKS, Hasher, Words, chunks, text_buffers
from tagledger.session import kept

#: Bytes of query text that tasks hold at once; a larger set of queries is searched in several passes.
BLOCK_BYTES = 16_000_000
#: Occurrences that a task holds as lists at once.
PORTION = 2_000_000
#: Documents in a block, and blocks that are scored before the least useful score is raised again.
BLOCK, STRIDE = 64, 128
#: A list is short if it holds at most one in so many documents.
SHORT = 32

_NO_ID = np.iinfo(np.int64).min


class Queries:
    """Queries' ids, their distinct terms, and the number of each term among all of them."""

    def __init__(self, ids: list[int | None], texts: pa.Array):
        words = Words(0, *text_buffers(texts), Hasher(), MARKS)
        self.hashes = np.unique(words.hashes)
        numbers = np.searchsorted(self.hashes, words.hashes)
        own: dict[int | None, list[np.ndarray]] = {}
        for i, a, b in zip(ids, words.bounds, words.bounds[1:], strict=False):
            own.setdefault(i, []).append(numbers[a:b])
        self.ids, self.terms = list(own), [np.unique(np.concatenate(t)) for t in own.values()]
        self.slots = np.zeros(1 << 22, bool)  # rules out most words at once
        self.slots[self.hashes >> np.uint64(42)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the words are query terms, and the numbers of these."""
        some = np.flatnonzero(self.slots[hashes >> np.uint64(42)])
        place = np.minimum(np.searchsorted(self.hashes, hashes[some]), max(0, len(self.hashes) - 1))
        real = self.hashes[place] == hashes[some]
        return some[real], place[real]


def query_blocks(queries: DataFrame, query_id: str = "item_id", text: str = "text") -> list[Queries]:
    """The queries in blocks of bounded size.  Rows with the same id are one query; null texts have no terms."""
    rows = queries.where(F.col(text).isNotNull()).select(F.col(query_id).cast("long").alias("id"), F.col(text).alias("text"))
    blocks = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    parts = (rows.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == b).toArrow() for b in range(blocks))
    return [Queries(p["id"].to_pylist(), p["text"]) for p in parts]


def occurrences(df: DataFrame, queries: Queries, text: str, doc_id: str) -> DataFrame:
    """Per document: ``id``, ``length`` in terms, and the query ``terms`` in it with their ``times``."""
    shared = df.sparkSession.sparkContext.broadcast(queries)

    def worker() -> Callable[[pa.Array], list[pa.Array]]:
        hasher, known = Hasher(), shared.value

        def work(texts: pa.Array) -> list[pa.Array]:
            lengths, sizes, terms, times = [], [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for words in chunks(texts, hasher, MARKS):
                place, number = known.find(words.hashes)
                pairs, n = np.unique(words.text_of_word()[place] * len(known.hashes) + number, return_counts=True)
                own, number = np.divmod(pairs, max(1, len(known.hashes)))
                lengths.append(words.counts)
                sizes.append(np.bincount(own, minlength=len(words)))
                terms.append(number)
                times.append(n)
            ends = np.append(0, np.cumsum(np.concatenate([np.zeros(0, np.int64), *sizes]))).astype(np.int32)
            lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(v))) for v in (terms, times)]
            return [pa.array(np.concatenate([np.zeros(0, np.int64), *lengths]).astype(np.int64)), *lists]

        return work

    found = annotate(df.withColumn(doc_id, F.col(f"`{doc_id}`").cast("long")), text, (doc_id,), "length long, terms array<long>, times array<long>", worker)
    return found.select(F.col("row")[doc_id].alias("id"), "made.*")


def document_counts(found: DataFrame, n_terms: int) -> np.ndarray:
    """For each query term, the number of documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_terms, np.int64)
        for batch in batches:
            counts += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_terms)
        term = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(counts[term])], ["term", "n"])

    rows = found.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_terms, np.int64)
    counts[rows["term"].to_numpy()] = rows["n"].to_numpy()
    return counts


def _spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The places of all ranges ``starts[i]:ends[i]``, one after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class Lists:
    """The occurrences of query terms in some documents, as one list of documents and gains for each term."""

    def __init__(self, n_docs: int, n_terms: int, docs: np.ndarray, terms: np.ndarray, gains: np.ndarray):
        order = np.argsort(terms, kind="stable")  # documents stay in order
        self.docs, self.gains = docs[order], gains[order]
        self.edges = np.searchsorted(terms[order], np.arange(n_terms + 1))
        self.n_docs, self.starts = n_docs, np.arange(0, n_docs + BLOCK, BLOCK)
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def tops(self, docs: np.ndarray, gains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each block starts in a list, and the highest gain in it."""
        edges = np.searchsorted(docs, self.starts)
        top, some = np.zeros(len(self.starts) - 1, np.int64), np.flatnonzero(edges[1:] > edges[:-1])
        if len(some):
            top[some] = np.maximum.reduceat(gains, edges[:-1][some])
        return edges, top

    def long_list(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        own = slice(self.edges[term], self.edges[term + 1])
        if term not in self.blocks:
            self.blocks[term] = self.tops(self.docs[own], self.gains[own])
        return self.docs[own], self.gains[own], *self.blocks[term]

    def search(self, terms: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of at least ``least`` (1 or more), the ``k`` best and their equals among them."""
        sizes = self.edges[terms + 1] - self.edges[terms]
        short = terms[sizes <= self.n_docs // SHORT]
        at = _spans(self.edges[short], self.edges[short + 1])
        docs, place = np.unique(self.docs[at], return_inverse=True)
        sums = np.bincount(place, self.gains[at], len(docs)).astype(np.int64)  # exact: below 2 ** 53
        if len(sums) >= k:
            least = max(least, int(np.partition(sums, -k)[-k]))
        lists = [(docs, sums, *self.tops(docs, sums)), *(self.long_list(t) for t in terms[sizes > self.n_docs // SHORT].tolist())]
        bound = np.sum([top for *_, top in lists], axis=0)
        found, scores, at = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        while True:
            ahead = at + np.flatnonzero(bound[at:] >= least)[:STRIDE]
            if not len(ahead):
                break
            total, slot = np.zeros(len(ahead) * BLOCK), np.zeros(len(bound), np.int64)
            slot[ahead] = np.arange(len(ahead)) * BLOCK
            for own, gains, edges, _ in lists:
                place = _spans(edges[ahead], edges[ahead + 1])
                total[slot[own[place] // BLOCK] + own[place] % BLOCK] += gains[place]  # a list has a document once
            good = np.flatnonzero(total >= least)
            found.append(ahead[good // BLOCK] * BLOCK + good % BLOCK)
            scores.append(total[good].astype(np.int64))
            at = int(ahead[-1]) + 1
            best = np.concatenate(scores)
            if len(best) >= k:
                least = max(least, int(np.partition(best, -k)[-k]))
        return np.concatenate(found), np.concatenate(scores)


def search_block(df: DataFrame, queries: Queries, k: int, text: str, doc_id: str) -> DataFrame:
    """The ``k`` best documents of each task for each query, as ``item_id``, ``doc_id`` and ``score``."""
    found = kept(occurrences(df, queries, text, doc_id), "occurrences")
    n, total = found.agg(F.count_if(F.col("length") > 0), F.sum("length")).first()
    counts = document_counts(found, len(queries.hashes)).tolist()
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * c + 1))) for c in counts], np.int64)
    shared = df.sparkSession.sparkContext.broadcast((queries.ids, queries.terms, weights))

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, terms, weight = shared.value
        tops = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ids)

        def search(portion: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(portion).combine_chunks()
            doc, length = table["id"].fill_null(_NO_ID).to_numpy(), table["length"].to_numpy()
            sizes = table["terms"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
            term, times = (table[c].combine_chunks().flatten().to_numpy() for c in ("terms", "times"))
            own, levels = np.repeat(np.arange(len(doc)), sizes), 100 - 90 + 90 * length * n // max(1, total or 0)
            gains = weight[term] * (1_000_000_000 * times // (1000 * times + 8 * levels[own]))
            lists = Lists(len(doc), len(weight), own, term, gains)
            for i, wanted in enumerate(terms):
                old, scores = tops[i]
                new, more = lists.search(wanted, k, int(scores[-1]) if len(scores) == k else 1)
                old, scores = np.append(old, doc[new]), np.append(scores, more)
                order = np.lexsort((old, -scores))[:k]
                tops[i] = old[order], scores[order]

        portion, size = [], 0
        for batch in batches:
            portion.append(batch)
            size += len(batch.column(2).flatten())
            if size >= PORTION:
                search(portion)
                portion, size = [], 0
        if portion:
            search(portion)
        item = pa.array([i for i, (d, _) in zip(ids, tops, strict=True) for _ in d], pa.int64())
        doc, score = (np.concatenate([np.zeros(0, np.int64), *(t[c] for t in tops)]) for c in (0, 1))
        yield pa.RecordBatch.from_arrays([item, pa.array(doc, mask=doc == _NO_ID), pa.array(score)], ["item_id", "doc_id", "score"])

    return found.mapInArrow(best, "item_id long, doc_id long, score long")


def rank_documents(df: DataFrame, queries: list[Queries], k: int = 10, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Each query's ``k`` best documents: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Only scores above 0 count; equal scores are ranked by ascending id, a null id
    first.  Null and empty texts have no terms.  Rows that repeat are documents of
    their own.
    """
    found = reduce(DataFrame.unionByName, (search_block(df, block, k, text, doc_id) for block in queries))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
