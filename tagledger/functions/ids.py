"""Parsing question ids from text.

Two readings of an id exist side by side in the load:

* the stored question id, read like the database's integer input: white space
  around it is allowed, then an optional sign and ASCII digits, within signed
  32 bits;
* the strict id that guards tags and links: an optional sign and ASCII digits
  only, no white space, within signed 64 bits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s is exactly space, \t, \n, \x0B, \f and \r: C's isspace.
_LOOSE = r"\A\s*([+-]?[0-9]+)\s*\z"
_STRICT = r"\A[+-]?[0-9]+\z"


def loose_int32(text: Column) -> Column:
    """The stored question id: trimmed sign-and-digits within 32 bits, else null."""
    digits = F.regexp_extract(text, _LOOSE, 1)
    return F.when(text.rlike(_LOOSE), digits.try_cast("int"))


def strict_int64(text: Column) -> Column:
    """The strict link id: sign and digits only, within 64 bits, else null."""
    return F.when(text.rlike(_STRICT), text.try_cast("bigint"))


def is_sign_digits(text: Column) -> Column:
    """True when the text, trimmed of white space, is an optional sign and digits."""
    return text.rlike(_LOOSE)


def loose_int64(text: Column) -> Column:
    """A trimmed sign-and-digits value compared as a number (64 bits), else null."""
    return F.when(text.rlike(_LOOSE), F.regexp_extract(text, _LOOSE, 1).try_cast("bigint"))
