"""Follower-graph operators on small hand-built graphs, checked against plain-Python versions."""

from collections import defaultdict, deque

import numpy as np
import pytest

from sluice.operators import graph as ops
from sluice.plans import graph_jobs
from sluice.sources.text import EDGE_SCHEMA, parse_typed_tsv

# Made-up follower records, including malformed ones.
EDGES = [(1, 2), (1, 3), (1, 5), (2, 1), (2, 4), (3, 4), (6, 6), (7, None), (None, 8)]


@pytest.fixture(scope="module")
def edges(spark):
    return spark.createDataFrame(EDGES, "id bigint, fr bigint")


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_split_and_degrees(edges):
    good, bad = ops.split_edges(edges)
    assert good.count() == 7 and bad.count() == 2
    g = ops.good_edges(edges)
    assert rows(ops.follower_counts(g), "id", "followers") == [(1, 3), (2, 2), (3, 1), (6, 1)]
    assert rows(ops.following_counts(g), "fr", "followings") == [(1, 1), (2, 1), (3, 1), (4, 2), (5, 1), (6, 1)]
    assert rows(ops.low_follower_outliers(ops.follower_counts(g)), "id", "followers") == [(2, 2), (3, 1), (6, 1)]


def test_two_hop(edges):
    g = ops.good_edges(edges)
    assert rows(ops.two_hop_paths(g), "src", "dst") == [(1, 4), (1, 4), (2, 3), (2, 5)]
    assert rows(ops.two_hop_distinct(g), "src", "dst") == [(1, 4), (2, 3), (2, 5)]


def test_unrelated_edges_make_no_path(spark):
    g = spark.createDataFrame([(1, 2), (3, 4)], "id bigint, fr bigint")
    assert ops.two_hop_paths(g).count() == 0


def test_hot_middle_account_is_split_without_changing_paths(spark):
    # A hub with many followers that itself follows a few accounts, plus a
    # second hub that follows many accounts.
    edges = [(100, i) for i in range(1000, 1400)] + [(i, 100) for i in (7, 8)] + [(200, 5), (5, 200)]
    edges += [(i, 300) for i in range(2000, 2300)] + [(300, 9), (300, 9)]
    g = spark.createDataFrame(edges, "id bigint, fr bigint")
    got = rows(ops.two_hop_paths(g), "src", "dst")
    by_mid = defaultdict(list)
    for a, b in edges:
        by_mid[a].append(b)
    expected = sorted((a, c) for a, b in edges for c in by_mid.get(b, []) if a != c)
    assert got == expected


def test_lenient_loading(spark):
    text = "1\t2\n3\n\t4\nx\t5\n6\t7\t8\n\n\"9\"\t1\n-3\t 12 \n12.0\t1\n"
    lines = spark.createDataFrame([(x,) for x in text.split("\n")[:-1]], "line string")
    got = [tuple(r) for r in parse_typed_tsv(lines, EDGE_SCHEMA).collect()]
    assert got == [(1, 2), (3, None), (None, 4), (None, 5), (6, 7), (None, None), (None, 1), (-3, 12), (None, 1)]
    parsed = [tuple(r) for r in ops.parse_follow_lines(lines).collect()]
    assert parsed == got


def test_mutual_and_recommendations(spark):
    edges = [(1, 2), (2, 1), (2, 1), (3, 3), (1, 3), (3, 1), (4, 5)]
    g = spark.createDataFrame(edges, "id bigint, fr bigint")
    assert rows(ops.mutual_follows(g), "user_a", "user_b") == [(1, 2), (1, 3)]
    rec = rows(ops.follow_recommendations(g), "src", "dst", "via")
    distinct = set(edges)
    expected = defaultdict(set)
    for a, b in distinct:
        for b2, c in distinct:
            if b == b2 and a != c and (a, c) not in distinct:
                expected[(a, c)].add(b)
    assert rec == sorted((a, c, len(v)) for (a, c), v in expected.items())


def test_neighbour_lists_and_histogram(edges):
    g = ops.good_edges(edges)
    assert {r.id: r.followers_list for r in ops.neighbour_lists(g).collect()} == {1: [2, 3, 5], 2: [1, 4], 3: [4], 6: [6]}
    assert rows(ops.follower_degree_histogram(ops.follower_counts(g)), "followers", "accounts") == [(1, 2), (2, 1), (3, 1)]


def _good_pairs(spark, base):
    return [(r.id, r.fr) for r in graph_jobs.distinct_edges(spark, base).collect()], graph_jobs._good(spark, base)


def test_pagerank_matches_power_iteration(spark, small):
    pairs, good = _good_pairs(spark, small)
    got = {r.user_id: r.rank for r in ops.pagerank(good).collect()}
    links = sorted({(fr, i) for i, fr in pairs if i != fr})
    nodes = sorted({x for link in links for x in link})
    ix = {v: k for k, v in enumerate(nodes)}
    n = len(nodes)
    src = np.array([ix[s] for s, _ in links])
    dst = np.array([ix[d] for _, d in links])
    out = np.bincount(src, minlength=n).astype(float)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        contrib = np.bincount(dst, weights=r[src] / out[src], minlength=n)
        r = 0.15 / n + 0.85 * (contrib + r[out == 0].sum() / n)
    assert set(got) == set(nodes)
    assert max(abs(got[v] - r[ix[v]]) / r[ix[v]] for v in nodes) < 1e-3
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-6)


def test_components_match_union_find(spark, small):
    pairs, good = _good_pairs(spark, small)
    extra = spark.createDataFrame([(10**12 + 5, 10**12 + 5), (10**12 + 9, 10**12 + 7), (10**12 + 7, 10**12 + 8)], "id bigint, fr bigint")
    pairs += [(10**12 + 5, 10**12 + 5), (10**12 + 9, 10**12 + 7), (10**12 + 7, 10**12 + 8)]
    got = {r.user_id: r.component for r in ops.connected_components(good.unionByName(extra)).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in list(parent):
        members[find(v)].append(v)
    expected = {v: min(vs) for vs in members.values() for v in vs}
    assert got == expected
    assert got[10**12 + 5] == 10**12 + 5 and got[10**12 + 9] == 10**12 + 7


def test_hops_match_breadth_first_search(spark, small):
    pairs, good = _good_pairs(spark, small)
    got = {r.user_id: r.hops for r in ops.hops_from(good, graph_jobs.HUB_ACCOUNT).collect()}
    adj = defaultdict(set)
    for a, b in pairs:
        adj[a].add(b)
    dist = {graph_jobs.HUB_ACCOUNT: 0}
    queue = deque([graph_jobs.HUB_ACCOUNT])
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    assert got == dist


def test_follower_report_outputs(spark, odd):
    report = graph_jobs.follower_report(spark, odd)
    by = defaultdict(dict)
    for r in report.collect():
        assert r.user_id not in by[r.report]
        by[r.report][r.user_id] = r.n
    assert by["outliers"] == {k: v for k, v in by["followers"].items() if v < 3}
    assert sum(by["followers"].values()) == sum(by["followings"].values())


def test_iterations_fall_back_when_the_catalog_refuses_tables(spark, small, monkeypatch):
    from pyspark.errors import AnalysisException
    from pyspark.sql import DataFrameWriter

    def refuse(self, *args, **kwargs):
        raise AnalysisException(message="table creation refused for this test")

    pairs, good = _good_pairs(spark, small)
    expected = {r.user_id: r.hops for r in ops.hops_from(good, graph_jobs.HUB_ACCOUNT).collect()}
    monkeypatch.setattr(DataFrameWriter, "saveAsTable", refuse)
    got = {r.user_id: r.hops for r in ops.hops_from(good, graph_jobs.HUB_ACCOUNT).collect()}
    assert got == expected and len(got) > 1


def test_paths_do_not_depend_on_partitioning(spark, odd):
    good = graph_jobs._good(spark, odd)
    one = ops.two_hop_paths(good.coalesce(1))
    many = ops.two_hop_paths(good.repartition(11))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
