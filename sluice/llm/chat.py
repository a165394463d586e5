"""Collapse logged conversation snapshots and render the rest as chat text.

Chat logs often store a conversation again after every turn, so most entries
are beginnings of longer ones. Each turn gets a rolling hash of all turns up
to it; a conversation whose last hash occurs inside another one is a
beginning of that and is left out. Everything is a window, an aggregation or
a join on narrow columns; the texts move once, for rendering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def _prefixes(turns: DataFrame) -> DataFrame:
    """``(conv_id, n, prefix, more)``: the hash of each conversation's first ``n`` turns and whether others follow.

    The rolling hash is the exclusive or of the turns' hashes with their
    positions, so it runs along a sorted window without keeping it in memory.
    """
    content = [F.coalesce(F.col(c), F.lit("")) for c in ("role", "text")]
    narrow = turns.select("conv_id", "turn", F.xxhash64(*content).alias("a"), F.xxhash64(F.lit("second"), *content).alias("b"))
    order = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    here, before = F.struct("turn", "a", "b"), F.lag(F.struct("turn", "a", "b")).over(order)
    once = narrow.withColumn("repeated", here.eqNullSafe(before)).where(~F.col("repeated"))
    numbered = once.withColumn("n", F.row_number().over(order))
    rolling = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return numbered.select(
        "conv_id",
        "n",
        F.struct(F.bit_xor(F.xxhash64("n", "a")).over(rolling).alias("a"), F.bit_xor(F.xxhash64("n", "b")).over(rolling).alias("b")).alias("prefix"),
        F.lead(F.lit(True)).over(order).isNotNull().alias("more"),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, n_copies)`` of the conversations that no other one continues.

    Of equal conversations the one with the smallest ``conv_id`` stays, and
    ``n_copies`` counts them. Turns repeated exactly count once; turns
    compare by position, role and text, not by their number. Null roles and
    texts equal empty ones. Rows with a null ``conv_id`` form one conversation.
    """
    prefixes = _prefixes(turns)
    whole = prefixes.where(~F.col("more")).groupBy("n", "prefix").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies"))
    begun = prefixes.where("more").select("n", "prefix").distinct()
    return whole.join(begun, ["n", "prefix"], "left_anti").select("conv_id", F.col("n").alias("n_turns"), "n_copies")


def _escaped(value: Column) -> Column:
    """Markers written inside a turn must not start or end one; all other text stays as it is."""
    value = F.coalesce(value, F.lit(""))
    for marker in (START, END):
        value = F.replace(value, F.lit(marker), F.lit(f"< {marker[1:]}"))
    return value


def render(turns: DataFrame, *about: str) -> DataFrame:
    """``(conv_id, *about, chat)``: the turns in order, each as ``<|im_start|>role``, its text and ``<|im_end|>``.

    The columns ``about`` hold the same in all turns of a conversation. A
    conversation is one row by nature, so its text has to fit one.
    """
    gathered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_set(F.struct("turn", "role", "text"))).alias("turns"), *(F.max(c).alias(c) for c in about))
    written = F.transform("turns", lambda t: F.concat(F.lit(START), _escaped(t["role"]), F.lit("\n"), _escaped(t["text"]), F.lit(f"{END}\n")))
    return gathered.select("conv_id", *about, F.array_join(written, "").alias("chat"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Chat text of the maximal conversations: ``conv_id``, ``n_turns``, ``n_copies``, ``chat``."""
    turns = turns.select("conv_id", "turn", "role", "text")
    kept = maximal_conversations(turns).withColumnRenamed("conv_id", "_kept")
    return render(turns.join(kept, F.col("conv_id").eqNullSafe(F.col("_kept"))), "n_turns", "n_copies")
