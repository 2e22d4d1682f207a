"""Load timestamps: one wall-clock instant in the catalog's zone per load."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# The stored catalog keeps wall-clock time in UTC+8.
CATALOG_OFFSET_HOURS = 8


def as_utc(now: datetime) -> datetime:
    """An instant; a naive value is taken to be UTC."""
    return now.replace(tzinfo=timezone.utc) if now.tzinfo is None else now.astimezone(timezone.utc)


def wall_clock(now: datetime, offset_hours: int = CATALOG_OFFSET_HOURS) -> datetime:
    """The naive wall-clock time of instant ``now`` in the catalog's zone."""
    return (as_utc(now) + timedelta(hours=offset_hours)).replace(tzinfo=None)


def stamp(now: datetime, offset_hours: int = CATALOG_OFFSET_HOURS) -> Column:
    """A TIMESTAMP_NTZ literal of ``now`` as catalog wall-clock time, whatever the session zone."""
    return F.lit(wall_clock(now, offset_hours).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def run_tag(now: datetime) -> str:
    """A folder-safe name for the load run at ``now``."""
    return as_utc(now).strftime("%Y%m%dT%H%M%S%fZ")
