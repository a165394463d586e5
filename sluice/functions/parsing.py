"""Lenient conversions and whole-string pattern matching.

Loading never fails on a bad field: a field that does not convert becomes
null. Patterns match the whole string, not a part of it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.columns import as_column

# An optional minus sign followed by ASCII digits, nothing else.
DECIMAL_INTEGER = r"\A-?[0-9]+\z"


def full_match(pattern: str) -> str:
    """Anchor a Java regular expression so that it must match the whole string."""
    return rf"\A(?:{pattern})\z"


def matches_fully(value: Column | str, pattern: str) -> Column:
    """True when the whole of ``value`` matches ``pattern``."""
    return as_column(value).rlike(full_match(pattern))


def lenient_long(value: Column | str) -> Column:
    """A 64-bit integer from decimal text, or null.

    Surrounding spaces are ignored. Anything other than an optional minus
    sign and ASCII digits within the signed 64-bit range gives null: ``12.0``,
    ``+5``, ``"9"``, ``null`` and 20-digit numbers all become null.
    """
    trimmed = F.trim(as_column(value))
    return F.when(trimmed.rlike(DECIMAL_INTEGER), trimmed.try_cast("bigint"))


def lenient_cast(value: Column | str, data_type: str) -> Column:
    """Cast text to ``data_type``; empty text or a failed cast gives null."""
    c = as_column(value)
    if data_type in ("bigint", "long"):
        return F.when(c != "", lenient_long(c))
    if data_type in ("string",):
        return F.when(c != "", c)
    return F.when(c != "", c.try_cast(data_type))


def field(text: Column | str, index: int, sep: str = "\t") -> Column:
    """The ``index``-th (0-based) field of ``text`` split on a literal separator, or null."""
    return F.get(F.split(as_column(text), _literal_regex(sep), -1), index)


def _literal_regex(sep: str) -> str:
    return "".join("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch for ch in sep)
