"""Follower-graph analytics.

A follower record ``(id, fr)`` says that account ``fr`` follows account
``id``. Records are parsed leniently; good edges have both ids. Degrees
count rows, so repeated records count each time.

Hub accounts can hold a large share of all edges. Counts aggregate on the
map side; the self-join splits hot middle accounts over several tasks
(:func:`sluice.operators.relational.salted_join`); iterative algorithms cut
their lineage with reliable checkpoints in the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.parsing import lenient_long
from sluice.functions.tokens import WHITESPACE, tokenize
from sluice.operators.components import smallest_reachable
from sluice.operators.relational import Bucketed, bucketed, group_to_bags, hot_keys, join_prepared, prepare_salted, release, salted_join, split_by, stored, top_k
from sluice.session import ensure_checkpoint_dir

# PageRank keeps the ranks of about so many accounts in one array, and so many links per account with them.
ACCOUNTS_PER_BLOCK = 1 << 17
LINKS_PER_ACCOUNT = 16


# ---------------------------------------------------------------- edges


def parse_follow_lines(lines: DataFrame, column: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """``(id, fr)`` from ``USER_ID<TAB>FOLLOWER_ID`` text; bad or missing fields become null."""
    parts = F.split(F.col(column), "\t", -1)
    return lines.select(*keep, lenient_long(F.get(parts, 0)).alias("id"), lenient_long(F.get(parts, 1)).alias("fr"))


def is_good(id_col: Column | str = "id", fr_col: Column | str = "fr") -> Column:
    """True when both ids of a record are present."""
    i = F.col(id_col) if isinstance(id_col, str) else id_col
    f = F.col(fr_col) if isinstance(fr_col, str) else fr_col
    return i.isNotNull() & f.isNotNull()


def edge_validation(edges: DataFrame) -> DataFrame:
    """Every parsed record with ``good`` telling whether both ids are present."""
    return edges.select("id", "fr", is_good().alias("good"))


def split_edges(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(good, bad)`` record sets."""
    return split_by(edges, is_good())


def good_edges(edges: DataFrame) -> DataFrame:
    """Records with both ids present."""
    return edges.where(is_good()).select("id", "fr")


def distinct_edges(good: DataFrame) -> DataFrame:
    """Distinct ``(id, fr)`` records."""
    return good.select("id", "fr").distinct()


def edges_without_self_loops(good: DataFrame) -> DataFrame:
    """Records whose follower is not the account itself, repeats kept."""
    return good.where(F.col("id") != F.col("fr")).select("id", "fr")


# ---------------------------------------------------------------- degrees


def follower_counts(good: DataFrame) -> DataFrame:
    """``(id, followers)``: good records per account, repeats and self-follows included."""
    return good.groupBy("id").agg(F.count(F.lit(1)).alias("followers"))


def following_counts(good: DataFrame) -> DataFrame:
    """``(fr, followings)``: good records per follower."""
    return good.groupBy("fr").agg(F.count(F.lit(1)).alias("followings"))


def low_follower_outliers(counts: DataFrame, below: int = 3) -> DataFrame:
    """Accounts whose follower count is below ``below``."""
    return counts.where(F.col("followers") < below)


def follower_degree_histogram(counts: DataFrame) -> DataFrame:
    """``(followers, accounts)``: how many accounts have each follower count."""
    return counts.groupBy("followers").agg(F.count(F.lit(1)).alias("accounts"))


def top_followed_users(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the most followers, ties broken by id."""
    return top_k(counts, [F.desc("followers"), F.asc("id")], k).select("rank", "id", "followers")


def neighbour_lists(good: DataFrame) -> DataFrame:
    """``(id, followers_list)``: each account's followers, repeats kept, ascending."""
    return group_to_bags(good, ["id"], "followers_list", ["fr"])


def follower_statistics(edges: DataFrame, below: int = 3) -> DataFrame:
    """``(report, user_id, fr, n)`` rows of all follower reports from one pass and one aggregation of parsed records.

    ``followers`` and ``followings`` count good records per account,
    ``outliers`` repeats the accounts with fewer than ``below`` followers, and
    ``quarantine`` holds each different bad record with its repeats counted.
    """

    def row(report: str, user: str, fr: Column) -> Column:
        return F.struct(F.lit(report).alias("report"), F.col(user).alias("user_id"), fr.alias("fr"))

    none = F.lit(None).cast("bigint")
    sides = F.when(is_good(), F.array(row("followers", "id", none), row("followings", "fr", none))).otherwise(F.array(row("quarantine", "id", F.col("fr"))))
    counts = edges.select(F.inline(sides)).groupBy("report", "user_id", "fr").agg(F.count(F.lit(1)).alias("n"))
    few = (F.col("report") == "followers") & (F.col("n") < below)
    reports = F.when(few, F.array(F.lit("followers"), F.lit("outliers"))).otherwise(F.array("report"))
    return counts.select(F.explode(reports).alias("report"), "user_id", "fr", "n")


# ---------------------------------------------------------------- paths


def two_hop_paths(good: DataFrame, tasks: int | None = None) -> DataFrame:
    """``(src, dst)`` for every path ``a -> b -> c`` over good records with ``a != c``.

    Record ``(a, b)`` joins record ``(b, c)``; repeated records multiply the
    paths. The result has ``tasks`` partitions, or as many as the number of
    paths calls for. A middle account with more paths than its share of a
    task is split, so a hub's in- and out-edges never meet in one task.
    """
    first = good.select(F.col("id").alias("src"), F.col("fr").alias("mid"))
    second = good.select(F.col("id").alias("mid2"), F.col("fr").alias("dst"))
    joined = salted_join(first, second, "mid", "mid2", salt_by=["src"], right_salt_by=["dst"], tasks=tasks)
    return joined.where(F.col("src") != F.col("dst")).select("src", "dst")


def two_hop_paths_by_middle(good: DataFrame) -> DataFrame:
    """``(middle, pairs, paths)``: the pairs that the self-join makes for each middle account, and those with two different ends.

    Records are counted per unordered pair of accounts first. Both ends read
    their records in and out from that, and so the paths that come back to
    where they started; nothing is joined.
    """
    low, high = F.least("id", "fr").alias("low"), F.greatest("id", "fr").alias("high")
    counts = good.groupBy(low, high).agg(F.count_if(F.col("id") <= F.col("fr")).alias("up"), F.count_if(F.col("id") > F.col("fr")).alias("down"))
    up, down, alone = F.col("up"), F.col("down"), F.col("low") == F.col("high")
    ends = F.when(alone, F.array(F.struct(F.col("low").alias("middle"), up.alias("n_out"), up.alias("n_in"), (up * up).alias("back")))).otherwise(
        F.array(
            F.struct(F.col("low").alias("middle"), up.alias("n_out"), down.alias("n_in"), (up * down).alias("back")),
            F.struct(F.col("high").alias("middle"), down.alias("n_out"), up.alias("n_in"), (up * down).alias("back")),
        )
    )
    sums = counts.select(F.inline(ends)).groupBy("middle").agg(F.sum("n_out").alias("n_out"), F.sum("n_in").alias("n_in"), F.sum("back").alias("back"))
    made = sums.select("middle", (F.col("n_out") * F.col("n_in")).alias("pairs"), "back").where("pairs > 0")
    return made.select("middle", "pairs", (F.col("pairs") - F.col("back")).alias("paths"))


def edge_tokens(lines: DataFrame, column: str = "line") -> DataFrame:
    """``(id, fr)`` as text: the first two whitespace tokens of each line, null where it has fewer."""
    parts = tokenize(column, WHITESPACE)
    return lines.select(column, F.get(parts, 0).alias("id"), F.get(parts, 1).alias("fr"))


def two_hop_distinct(good: DataFrame, tasks: int | None = None) -> DataFrame:
    """Distinct ``(src, dst)`` two-hop pairs without loops; repeats are removed before the join.

    With ``tasks``, the join and the result have that many partitions.
    """
    paths = two_hop_paths(distinct_edges(good), tasks)
    return (paths.repartition(tasks, "src", "dst") if tasks else paths).distinct()


def follow_recommendations(good: DataFrame) -> DataFrame:
    """Two-hop pairs that are not direct records, with ``via`` distinct middle accounts."""
    edges = distinct_edges(good)
    paths = two_hop_paths(edges)
    counted = paths.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("via"))
    direct = edges.select(F.col("id").alias("src"), F.col("fr").alias("dst"))
    return counted.join(direct, ["src", "dst"], "left_anti")


def mutual_follows(good: DataFrame) -> DataFrame:
    """``(user_a, user_b)`` with ``a < b`` where both directions are good records.

    One aggregation on the unordered pair replaces a self-join: a pair is
    mutual when both orientations occur under it.
    """
    oriented = good.where(F.col("id") != F.col("fr")).select(
        F.least("id", "fr").alias("user_a"),
        F.greatest("id", "fr").alias("user_b"),
        (F.col("id") < F.col("fr")).alias("forward"),
    )
    grouped = oriented.groupBy("user_a", "user_b").agg(F.max("forward").alias("f"), F.min("forward").alias("b"))
    return grouped.where(F.col("f") & ~F.col("b")).select("user_a", "user_b")


def follow_back_ratio(good: DataFrame) -> DataFrame:
    """Per followed account: distinct followers, how many it follows back, and the ratio.

    Self-follows and repeats are ignored. Follow-backs come from the same
    unordered-pair aggregation as :func:`mutual_follows`, spread to both
    accounts of each mutual pair; no self-join is needed.
    """
    edges = distinct_edges(good).where(F.col("id") != F.col("fr"))
    followers = edges.groupBy("id").agg(F.count(F.lit(1)).alias("followers"))
    pairs = mutual_follows(good)
    back = pairs.select(F.explode(F.array("user_a", "user_b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("followed_back"))
    joined = followers.join(back, "id", "left")
    fb = F.coalesce("followed_back", F.lit(0)).cast("bigint")
    return joined.select("id", "followers", fb.alias("followed_back"), (fb / F.col("followers")).alias("ratio"))


# ---------------------------------------------------------------- iterative


def _checkpoint(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def pagerank(good: DataFrame, damping: float = 0.85, tol: float = 1e-5) -> DataFrame:
    """``(user_id, rank)`` by power iteration; rank flows from follower to followed.

    Nodes are the accounts of distinct good records without self-follows and
    each such record is a link ``fr -> id``. Mass of accounts without
    outgoing links is spread evenly. Iteration stops when no rank changes by
    more than ``tol`` relative to its value; with a contraction factor of at
    most ``damping`` the remaining error per rank is then below
    ``tol * damping / (1 - damping)`` of it.

    Accounts are dealt into blocks and numbered within them, so that the ranks
    of a block are one array. The links are stored once, as arrays too, by the
    block of their senders. A step sends, from each block to each other one,
    the summed shares of the accounts that its links lead to; neither links nor
    ids are shuffled again, and the ranks are stored.
    """
    links = stored(distinct_edges(good).where(F.col("id") != F.col("fr")).select(F.col("fr").alias("src"), F.col("id").alias("dst")))
    ends = F.inline(F.array(F.struct(F.col("src").alias("node"), F.lit(1).alias("sent")), F.struct(F.col("dst").alias("node"), F.lit(0).alias("sent"))))
    nodes = stored(links.select(ends).groupBy("node").agg(F.sum("sent").alias("out")))
    n, n_links = nodes.agg(F.count(F.lit(1)), F.coalesce(F.sum("out"), F.lit(0))).first()
    if n == 0:
        return nodes.select(F.col("node").alias("user_id"), F.lit(0.0).alias("rank"))
    block = F.pmod(F.xxhash64("node"), F.lit(n // ACCOUNTS_PER_BLOCK + 1))
    numbered = F.row_number().over(Window.partitionBy("block").orderBy("node")) - 1
    nodes = stored(nodes.withColumn("block", block).withColumn("at", numbered))
    senders = nodes.select(F.col("node").alias("sender"), F.col("block").alias("from"), F.col("at").alias("from_at"))
    receivers = nodes.select(F.col("node").alias("receiver"), F.col("block").alias("to"), F.col("at").alias("to_at"))
    placed = salted_join(links, senders, "src", "sender", ["dst"], ["from_at"]).select("dst", "from", "from_at")
    placed = salted_join(placed, receivers, "dst", "receiver", ["from", "from_at"], ["to_at"])
    # The more links an account has on average, the more parts a block's links are stored in.
    part = F.pmod(F.xxhash64("to", "to_at"), F.lit(n_links // (LINKS_PER_ACCOUNT * n) + 1))
    grouped = placed.groupBy("from", part.alias("part")).agg(F.array_sort(F.collect_list(F.struct("to", "to_at", "from_at"))).alias("links"))
    stripes = bucketed(grouped.select("from", "links.to", "links.to_at", "links.from_at"), ["from"])
    members = F.array_sort(F.collect_list(F.struct("at", "out")))
    start = nodes.groupBy("block").agg(members.alias("members")).select("block", "members.out", F.transform("members", lambda _: F.lit(1.0 / n)).alias("rank"))
    try:
        ranks = _pagerank_rounds(stripes.df, start, n, damping, tol)
    finally:
        release(stripes)
    return nodes.join(ranks.select("block", F.posexplode("rank").alias("at", "rank")), ["block", "at"]).select(F.col("node").alias("user_id"), "rank")


def _pagerank_rounds(stripes: DataFrame, start: DataFrame, n: int, damping: float, tol: float) -> DataFrame:
    """``(block, rank)`` after as many steps as ``tol`` asks for."""

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The summed shares that the links of each row bring, one row per receiving block."""
        for batch in batches:
            for row in batch.itertuples(index=False):
                shares = (row.rank / np.maximum(row.out, 1))[row.from_at]
                # Links are sorted by receiver.
                firsts = np.flatnonzero(np.r_[True, (np.diff(row.to) != 0) | (np.diff(row.to_at) != 0)])
                sums, to, at = np.add.reduceat(shares, firsts), row.to[firsts], row.to_at[firsts]
                cuts = np.flatnonzero(np.diff(to)) + 1
                yield pd.DataFrame({"to": to[np.r_[0, cuts]], "at": np.split(at, cuts), "inflow": np.split(sums, cuts)})

    def receive(inflows: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        """The new ranks of a block, their largest relative change, and the mass of its accounts without links."""
        block, out, rank = blocks.loc[0, ["block", "out", "rank"]]
        inflow = np.zeros(len(rank))
        for at, sums in zip(inflows["at"], inflows["inflow"]):
            inflow[at] += sums
        new = (1.0 - damping) / n + damping * (inflow + blocks.loc[0, "spread"])
        change = np.max(np.abs(new - rank) / new)
        return pd.DataFrame({"block": [block], "out": [out], "rank": [new], "change": [change], "dangling": [new[out == 0].sum()]})

    state = stored(start.withColumn("dangling", F.aggregate("out", F.lit(0.0), lambda s, o: s + F.when(o == 0, 1.0 / n).otherwise(0.0))))
    dangling = state.agg(F.sum("dangling")).first()[0]
    while True:  # each round shrinks the error by the damping factor
        sent = stripes.join(state.select("block", "out", "rank"), F.col("from") == F.col("block")).select("to", "to_at", "from_at", "out", "rank")
        inflows = sent.mapInPandas(send, "to long, at array<int>, inflow array<double>")
        blocks = state.select("block", "out", "rank", F.lit(dangling / n).alias("spread"))
        updated = inflows.groupBy("to").cogroup(blocks.groupBy("block")).applyInPandas(
            receive, "block long, out array<long>, rank array<double>, change double, dangling double"
        )
        state = stored(updated)
        change, dangling = state.agg(F.max("change"), F.sum("dangling")).first()
        if change < tol:
            return state.select("block", "rank")


def connected_components(good: DataFrame) -> DataFrame:
    """``(user_id, component)``: weakly connected components labelled by their smallest id."""
    return smallest_reachable(good, "id", "fr").withColumnRenamed("node", "user_id")


def hops_from(good: DataFrame, hub: int) -> DataFrame:
    """``(user_id, hops)``: fewest steps from ``hub`` along records ``id -> fr``.

    Level-synchronous breadth-first search: each level joins the frontier to
    the edges (salted, since the hub's own edges can be a large share) and
    keeps accounts not reached before.
    """
    steps = _checkpoint(distinct_edges(good).select(F.col("id").alias("a"), F.col("fr").alias("b")))
    hot = hot_keys(steps, "a")
    prepared = prepare_salted(steps, "a", hot, ["b"])
    try:
        return _bfs_rounds(good, prepared, hot, hub)
    finally:
        release(prepared)


def _bfs_rounds(good: DataFrame, prepared: Bucketed, hot: DataFrame, hub: int) -> DataFrame:
    spark = good.sparkSession
    visited = _checkpoint(spark.createDataFrame([(int(hub), 0)], "user_id bigint, hops int"))
    frontier = visited.select(F.col("user_id").alias("f"))
    level = 0
    while True:
        level += 1
        reached = join_prepared(prepared, frontier, "a", "f", hot).select(F.col("b").alias("user_id")).distinct()
        new = reached.join(visited, "user_id", "left_anti").select("user_id", F.lit(level).cast("int").alias("hops"))
        new = _checkpoint(new)
        if new.limit(1).count() == 0:
            break
        visited = _checkpoint(visited.unionByName(new))
        frontier = new.select(F.col("user_id").alias("f"))
    return visited
