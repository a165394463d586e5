"""How tightly accounts of the follower graph hang together.

All functions take good follower records ``(id, fr)`` and look at who is
linked to whom: two different accounts are neighbours if a record joins them
in either direction, so repeats, mutual follows and self-follows add nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.operators.components import smallest_reachable
from sluice.operators.graph import mutual_follows
from sluice.operators.relational import hot_keys, join_prepared, prepare_salted, release, salted_join
from sluice.session import ensure_checkpoint_dir


def _checkpoint(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def neighbour_pairs(good: DataFrame) -> DataFrame:
    """``(a, b)`` with ``a < b`` for each two accounts that are neighbours."""
    return good.where(F.col("id") != F.col("fr")).select(F.least("id", "fr").alias("a"), F.greatest("id", "fr").alias("b")).distinct()


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.inline(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")), F.struct(F.col("b").alias("u"), F.col("a").alias("v")))))


def _degrees(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("user_id")).groupBy("user_id").agg(F.count(F.lit(1)).alias("degree"))


# ---------------------------------------------------------------- triangles


def triangles(good: DataFrame) -> DataFrame:
    """``(user_id, degree, triangles, clustering)`` of each account with a neighbour.

    Every pair of neighbours points from the one with fewer neighbours to the
    other. A triangle then has exactly one corner that points to both others,
    and no account points to more than about the square root of twice the
    number of pairs, however many neighbours it has: the two-step paths to
    test stay few where a hub would otherwise square them.
    """
    pairs = _checkpoint(neighbour_pairs(good))
    degrees = _checkpoint(_degrees(pairs))
    placed = pairs
    for end in ("a", "b"):
        known = degrees.select(F.col("user_id").alias(end), F.struct("degree", "user_id").alias(f"{end}_at"))
        placed = placed.join(known, end)
    pointed = _checkpoint(placed.select(F.least("a_at", "b_at").alias("low"), F.greatest("a_at", "b_at").alias("high")))
    first = pointed.select(F.col("low.user_id").alias("corner"), F.col("high").alias("near"))
    second = pointed.select(F.col("low.user_id").alias("corner2"), F.col("high").alias("far"))
    paths = salted_join(first, second, "corner", "corner2", salt_by=["near"], right_salt_by=["far"]).where(F.col("near") < F.col("far"))
    closing = pointed.select(F.col("low.user_id").alias("near_id"), F.col("high.user_id").alias("far_id"))
    found = paths.select("corner", F.col("near.user_id").alias("near_id"), F.col("far.user_id").alias("far_id")).join(closing, ["near_id", "far_id"])
    per_account = found.select(F.explode(F.array("corner", "near_id", "far_id")).alias("user_id")).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    possible = F.col("degree") * (F.col("degree") - 1) / 2
    return degrees.join(per_account, "user_id", "left").select(
        "user_id", "degree", n.alias("triangles"), F.when(F.col("degree") > 1, n / possible).alias("clustering")
    )


# ---------------------------------------------------------------- cores


def _without_trees(pairs: DataFrame) -> DataFrame:
    """The pairs left when accounts with a single neighbour are removed until none has one.

    Removing one layer at a time takes as many rounds as the longest chain is
    long. Accounts with at most two neighbours form chains, and a chain with a
    loose end goes as a whole, so each round at least halves the loose ends.
    """
    while True:
        degrees = _checkpoint(_degrees(pairs))
        if degrees.where("degree = 1").isEmpty():
            return pairs
        low = degrees.where("degree <= 2")
        a, b = low.select(F.col("user_id").alias("a")), low.select(F.col("user_id").alias("b"))
        links = pairs.join(a, "a", "left_semi").join(b, "b", "left_semi").select("a", "b")
        chains = smallest_reachable(links.union(low.select("user_id", "user_id")), "a", "b")
        loose = chains.join(low.where("degree = 1"), chains["node"] == low["user_id"], "left_semi").select("component").distinct()
        gone = _checkpoint(chains.join(loose, "component", "left_semi").select("node"))
        left = pairs.join(gone, pairs["a"] == gone["node"], "left_anti")
        pairs = _checkpoint(left.join(gone, left["b"] == gone["node"], "left_anti"))


def core_numbers(good: DataFrame) -> DataFrame:
    """``(user_id, degree, core)``: the largest k for which an account is in a group where all have k neighbours inside.

    Accounts outside all cycles have core 1 and are removed first. The others
    start from their number of neighbours and repeatedly take the largest h
    for which h neighbours still stand at h or more, until nothing changes.
    Only one row per account and value met among its neighbours is ever
    sorted, not its list of neighbours.
    """
    pairs = _checkpoint(neighbour_pairs(good))
    rest = _without_trees(pairs)
    state = _checkpoint(_degrees(rest).select("user_id", F.col("degree").alias("core")))
    links = _checkpoint(_both_ways(rest))
    hot = hot_keys(links, "u")
    prepared = prepare_salted(links, "u", hot, ["v"])
    most_first = Window.partitionBy("v").orderBy(F.desc("core")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    try:
        before, now = None, state.agg(F.sum("core")).first()[0]
        while now != before:  # values only ever fall
            told = join_prepared(prepared, state.withColumnRenamed("user_id", "sender"), "u", "sender", hot)
            counts = told.groupBy("v", "core").agg(F.count(F.lit(1)).alias("n"))
            ranked = counts.select("v", F.least("core", F.sum("n").over(most_first)).alias("h"))
            state = _checkpoint(ranked.groupBy(F.col("v").alias("user_id")).agg(F.max("h").alias("core")))
            before, now = now, state.agg(F.sum("core")).first()[0]
    finally:
        release(prepared)
    return _degrees(pairs).join(state, "user_id", "left").select("user_id", "degree", F.coalesce("core", F.lit(1)).cast("bigint").alias("core"))


# ---------------------------------------------------------------- communities


def _fingerprint(*columns: str) -> Column:
    return F.bit_xor(F.xxhash64(*columns))


def communities(good: DataFrame, rounds: int = 20) -> DataFrame:
    """``(user_id, community, members)`` of the accounts that some other account follows back.

    Group labels spread between friends (accounts that follow each other).
    In each round all accounts at once take the label most frequent among
    their friends' and their own, the smallest of equally frequent ones. The
    loop ends early when no label changes, since none can change after that.
    """
    friends = _checkpoint(mutual_follows(good).select(F.col("user_a").alias("a"), F.col("user_b").alias("b")))
    members = friends.select(F.explode(F.array("a", "b")).alias("user_id")).distinct()
    state = _checkpoint(members.select("user_id", F.col("user_id").alias("community")))
    links = _checkpoint(_both_ways(friends).union(state.select("user_id", "user_id")))
    hot = hot_keys(links, "u")
    prepared = prepare_salted(links, "u", hot, ["v"])
    try:
        before = None
        for _ in range(rounds):
            told = join_prepared(prepared, state.withColumnRenamed("user_id", "sender"), "u", "sender", hot)
            votes = told.groupBy("v", "community").agg(F.count(F.lit(1)).alias("n"))
            best = F.min(F.struct((-F.col("n")).alias("n"), "community"))["community"]
            state = _checkpoint(votes.groupBy(F.col("v").alias("user_id")).agg(best.alias("community")))
            now = state.agg(_fingerprint("user_id", "community")).first()[0]
            if now == before:
                break
            before = now
    finally:
        release(prepared)
    sizes = state.groupBy("community").agg(F.count(F.lit(1)).alias("members"))
    return state.join(sizes, "community").select("user_id", "community", "members")
