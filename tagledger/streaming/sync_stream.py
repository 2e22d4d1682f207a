"""The daily load run continuously: each landed snapshot is applied once."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tagledger.functions import clock
from tagledger.operators import checkpoint as cp
from tagledger.plans.loading import sync_new
from tagledger.plans.sync import APPEND, BY_LANDING
from tagledger.sinks.parquet_store import ParquetCatalogStore
from tagledger.streaming.whole_snapshots import DELAY, run_whole_snapshots


def step_time(now: datetime, step: int) -> datetime:
    """The load time of a step: fixed per step, so that a repeated step stamps the same rows."""
    return clock.as_utc(now) + timedelta(seconds=step)


def sync_stream(
    stream: DataFrame,
    store: ParquetCatalogStore,
    state: str,
    now: datetime,
    checkpoint: str = cp.OLDEST,
    links: str = APPEND,
    on_written: Callable[[str], None] | None = None,
    delay: timedelta = DELAY,
    finished: bool = True,
) -> DataFrame:
    """Apply landed snapshots to ``store`` once their last page has landed.

    See ``run_whole_snapshots`` for ``state``, ``delay`` and ``finished``.  If
    the job dies while it loads, the restarted stream loads the same snapshots
    with the same load time, which takes the place of the attempt cut short.
    ``on_written`` is called after each table write.  Returns the per-snapshot
    summary of all runs.
    """

    def apply(pages: DataFrame, step: int) -> None:
        sync_new(store, pages, step_time(now, step), checkpoint=checkpoint, links=links, order=BY_LANDING, on_written=on_written)

    run_whole_snapshots(stream, state, apply, delay, finished)
    return store.runs().drop("run", "category")
