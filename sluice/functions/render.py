"""Text renderings of rows, pairs and count maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.columns import as_column


def plain_text(value: Column | str) -> Column:
    """A value's plain string form, with null as an empty string."""
    return F.coalesce(as_column(value).cast("string"), F.lit(""))


def delimited(*values: Column | str, sep: str = "\t") -> Column:
    """One text line of fields joined by ``sep``, unquoted, null as an empty field."""
    return F.concat_ws(sep, *[plain_text(v) for v in values])


def pair_text(w1: Column | str, w2: Column | str) -> Column:
    """A word pair as ``w1 w2``."""
    return delimited(w1, w2, sep=" ")


def sorted_entries(counts: Column | str) -> Column:
    """Entries of a map sorted by key (code-point order)."""
    return F.array_sort(F.map_entries(as_column(counts)))


def map_text(counts: Column | str) -> Column:
    """A count map rendered as ``{k=v, k=v}`` with keys in code-point order."""
    parts = F.transform(
        sorted_entries(counts),
        lambda e: F.concat(e["key"], F.lit("="), e["value"].cast("string")),
    )
    return F.concat(F.lit("{"), F.array_join(parts, ", "), F.lit("}"))


def parse_map_text(text: Column | str) -> Column:
    """Inverse of :func:`map_text` for keys without ``", "``: splits each entry at its last ``=``."""
    t = as_column(text)
    inner = F.substring(t, F.lit(2), F.length(t) - F.lit(2))
    entries = F.split(inner, ", ", -1)
    return F.map_from_entries(
        F.transform(
            F.filter(entries, lambda e: e != ""),
            lambda e: F.struct(
                F.regexp_extract(e, r"(?s)\A(.*)=(-?[0-9]+)\z", 1).alias("key"),
                F.regexp_extract(e, r"(?s)\A(.*)=(-?[0-9]+)\z", 2).cast("bigint").alias("value"),
            ),
        )
    )
