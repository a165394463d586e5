"""Bounded, repeatable samples for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """The rows of the ``most`` keys with the smallest hash: the same ones whatever the partitioning.

    Only keys are sorted, and the chosen ones are few enough to broadcast.
    """
    chosen = rows.select(key).where(F.col(key).isNotNull()).distinct().orderBy(F.xxhash64(key), key).limit(most)
    return rows.join(F.broadcast(chosen), key, "left_semi")
