"""Text checks against the stored column limits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUL = "\u0000"


def stored_length(text: Column) -> Column:
    """Length in characters after dropping trailing spaces (only U+0020)."""
    return F.length(F.rtrim(text))


def too_long(text: Column, limit: int) -> Column:
    """A value over its limit even after its trailing spaces are cut."""
    return stored_length(text) > F.lit(limit)


def has_nul(text: Column) -> Column:
    return F.instr(text, NUL) > 0


def fit(text: Column, limit: int) -> Column:
    """Cut an accepted value to its limit; this removes only trailing spaces."""
    return F.when(F.length(text) > F.lit(limit), F.substring(text, 1, limit)).otherwise(text)


def zero_text(text: Column) -> Column:
    """A null or missing text field reads as the empty string."""
    return F.coalesce(text, F.lit(""))


def slugify(text: Column) -> Column:
    """Lower case; each run of characters other than ASCII letters and digits becomes one '-'."""
    dashed = F.regexp_replace(F.lower(text), "[^a-z0-9]+", "-")
    return F.regexp_replace(dashed, r"\A-+|-+\z", "")
