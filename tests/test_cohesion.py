"""Triangles, core numbers and communities against plain Python versions on small made-up graphs."""

import random
from collections import Counter
from itertools import combinations

from sluice.operators import cohesion


def graph(spark, edges):
    return spark.createDataFrame(edges, "id bigint, fr bigint")


def neighbours(edges):
    near = {}
    for a, b in edges:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    return near


def skewed(seed, nodes=60, edges=260):
    """Made-up records in which account 1 takes part in a third of all."""
    rng = random.Random(seed)
    made = [(rng.randint(1, nodes), rng.randint(1, nodes)) for _ in range(edges)]
    return [(1, b) if i % 3 == 0 else (a, b) for i, (a, b) in enumerate(made)] + made[:20]


def plain_cores(near):
    near = {u: set(vs) for u, vs in near.items()}
    core, k = {}, 1
    while near:
        low = [u for u, vs in near.items() if len(vs) <= k]
        if not low:
            k += 1
        for u in low:
            core[u] = k
            for v in near.pop(u):
                if v in near:
                    near[v].discard(u)
    return core


def plain_communities(friends, rounds):
    label = {u: u for u in friends}
    for _ in range(rounds):
        votes = {u: Counter([label[u], *(label[v] for v in vs)]) for u, vs in friends.items()}
        label = {u: min(c, key=lambda x: (-c[x], x)) for u, c in votes.items()}
    return label


def test_triangles_of_a_skewed_graph(spark):
    edges = skewed(1)
    near = neighbours(edges)
    rows = {r.user_id: r for r in cohesion.triangles(graph(spark, edges)).collect()}
    assert set(rows) == set(near)
    for u, vs in near.items():
        closed = sum(y in near[x] for x, y in combinations(vs, 2))
        assert (rows[u].degree, rows[u].triangles) == (len(vs), closed)
        assert rows[u].clustering == (closed / (len(vs) * (len(vs) - 1) / 2) if len(vs) > 1 else None)


def test_triangles_example_and_no_records(spark):
    found = cohesion.triangles(graph(spark, [(1, 2), (2, 1), (2, 3), (3, 1), (3, 4), (5, 5)])).collect()
    assert sorted(tuple(r)[:3] for r in found) == [(1, 2, 1), (2, 2, 1), (3, 3, 1), (4, 1, 0)]
    assert cohesion.triangles(graph(spark, [])).count() == 0


def test_core_numbers_with_a_long_chain(spark):
    chain = [(1000 + i, 1001 + i) for i in range(300)]
    ring = [(2000 + i, 2000 + (i + 1) % 40) for i in range(40)]
    edges = skewed(2) + chain + ring + [(1, 1000), (2005, 3000), (3000, 3001), (6000, 6000)]
    near = neighbours(edges)
    found = {r.user_id: (r.degree, r.core) for r in cohesion.core_numbers(graph(spark, edges)).collect()}
    assert found == {u: (len(near[u]), c) for u, c in plain_cores(near).items()}


def test_core_numbers_without_cycles_or_records(spark):
    found = cohesion.core_numbers(graph(spark, [(1, 2), (1, 3), (1, 4), (4, 5)])).collect()
    assert {r.core for r in found} == {1} and len(found) == 5
    assert cohesion.core_numbers(graph(spark, [(6, 6)])).count() == 0


def test_communities_whatever_the_partitioning(spark):
    rng = random.Random(3)
    pairs = {tuple(sorted(rng.sample(range(1, 50), 2))) for _ in range(110)} | set(combinations(range(100, 106), 2))
    edges = [e for a, b in pairs for e in ((a, b), (b, a))] + [(7, 200), (1, 1)]
    label = plain_communities(neighbours([p for p in pairs]), 20)
    sizes = Counter(label.values())
    want = {(u, c, sizes[c]) for u, c in label.items()}
    for parts in (1, 7):
        found = cohesion.communities(graph(spark, edges).repartition(parts)).collect()
        assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert {(u, 100, 6) for u in range(100, 106)} <= want


def test_communities_example(spark):
    pairs = [(1, 2), (1, 3), (2, 3), (3, 4), (4, 5), (4, 6), (5, 6)]
    found = cohesion.communities(graph(spark, [e for a, b in pairs for e in ((a, b), (b, a))]))
    assert {r.user_id: r.community for r in found.collect()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 4}
