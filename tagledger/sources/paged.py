"""Reading a snapshot from a paged list API in parallel.

The API takes a category, ``skip``, ``limit`` and filters, and answers with the
response envelope holding ``total`` and a page of questions.  The caller
supplies ``fetch_page(category, skip, limit, filters) -> body``; it runs on the
executors, one input partition per page, so pages are fetched in parallel.
Category and filters are passed through uninterpreted.  The driver asks once
for the first page to learn ``total`` and plan the partitions; as ``total`` is
only the server's claim, the last partition goes on until the listing ends.
The answers are landed as a table first, so that every page is asked for once
however often the snapshot is read.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from tagledger.functions import shipping
from tagledger.session import new_work_dir

FetchPage = Callable[[str, int, int, str], str]


ATTEMPTS = 3


class PageRequest(InputPartition):
    def __init__(self, skip: int, is_last: bool):
        self.skip = skip
        self.is_last = is_last


class FetchFailed(RuntimeError):
    """The API gave no usable answer, although asked several times."""


def _ask(fetch_page: FetchPage, category: str, skip: int, limit: int, filters: str) -> tuple[str, int, int]:
    """A page's body, the total that it claims and its number of questions."""
    reason = None
    for _ in range(ATTEMPTS):
        try:
            body = fetch_page(category, skip, limit, filters)
            answer = json.loads(body)
            if not answer.get("errors"):
                listing = (answer.get("data") or {}).get("problemsetQuestionList") or {}
                return body, int(listing.get("total") or 0), len(listing.get("questions") or [])
            reason = answer["errors"]
        except Exception as exc:  # whatever the caller's client raises
            reason = exc
    raise FetchFailed(f"no page at skip {skip} after {ATTEMPTS} requests: {reason}")


def paged_source(fetch_page: FetchPage) -> type[DataSource]:
    """A data source class bound to ``fetch_page``; register it, then read with its name."""

    class PagedReader(DataSourceReader):
        def __init__(self, options: dict):
            self.options = options

        def _args(self):
            o = self.options
            return o.get("category", ""), int(o.get("skip", "0")), int(o.get("limit", "-1")), o.get("filters", "{}")

        def partitions(self):
            category, skip, limit, filters = self._args()
            size = int(self.options.get("page_size", "50"))
            end = _ask(fetch_page, category, skip, size, filters)[1] if limit < 0 else skip + limit
            starts = range(skip, max(end, skip + 1), size)
            return [PageRequest(s, s == starts[-1]) for s in starts]

        def read(self, partition) -> Iterator[tuple]:
            category, skip, limit, filters = self._args()
            size = int(self.options.get("page_size", "50"))
            if limit >= 0:
                size = min(size, skip + limit - partition.skip)
            landed_at = datetime.fromisoformat(self.options["landed_at"])
            at, snapshot_id = partition.skip, int(self.options["snapshot_id"])
            body, _, questions = _ask(fetch_page, category, at, size, filters)
            yield (snapshot_id, at, body, landed_at)
            while partition.is_last and limit < 0 and questions == size:
                at += size
                body, _, questions = _ask(fetch_page, category, at, size, filters)
                if questions:
                    yield (snapshot_id, at, body, landed_at)

    class PagedSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return "tagledger_paged"

        def schema(self) -> str:
            return "snapshot_id bigint, skip bigint, body string, landed_at timestamp"

        def reader(self, schema):
            return PagedReader(self.options)

    return PagedSource


def read_pages(
    spark: SparkSession,
    fetch_page: FetchPage,
    snapshot_id: int,
    page_size: int = 50,
    category: str = "",
    skip: int = 0,
    limit: int = -1,
    filters: str = "{}",
) -> DataFrame:
    """The pages of one snapshot, fetched anew whenever the DataFrame is evaluated (``limit`` -1: the whole listing)."""
    # Ship this module and the fetcher's by value: executors need not have
    # the package installed to run the reader.
    shipping.by_value(__name__, getattr(fetch_page, "__module__", None))
    source = paged_source(fetch_page)
    spark.dataSource.register(source)
    return (
        spark.read.format(source.name())
        .option("snapshot_id", str(snapshot_id))
        .option("page_size", str(page_size))
        .option("category", category)
        .option("skip", str(skip))
        .option("limit", str(limit))
        .option("filters", filters)
        .option("landed_at", datetime.now(timezone.utc).isoformat())
        .load()
    )


def fetch_snapshot(spark: SparkSession, fetch_page: FetchPage, snapshot_id: int, **options) -> DataFrame:
    """Landed rows of one snapshot, each page fetched once and kept in the shared folder.

    ``options`` are those of ``read_pages``.  Raises an error if a page can't be had.
    """
    path = new_work_dir(spark, "fetched")
    read_pages(spark, fetch_page, snapshot_id, **options).write.parquet(path)
    return spark.read.parquet(path)
