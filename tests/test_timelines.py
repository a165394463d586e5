"""Sessions, busiest moments and last known flows against plain Python versions on small made-up captures."""

import random

import pytest

from sluice.operators import timelines as ops

S = ops.MICROS


def packets(spark, rows):
    return spark.createDataFrame(rows, "line_id bigint, src string, dst string, at bigint, bytes bigint")


def busy(seed):
    """Made-up packets, a third of them between one pair."""
    rng = random.Random(seed)
    hosts = ["10.0.0.1", "10.0.0.2", "10.0.0.10", "9.9.9.9"]
    return [
        (i, *(("10.0.0.2", "10.0.0.1") if i % 3 == 0 else (rng.choice(hosts), rng.choice(hosts))), rng.randint(0, 90_000) * S + rng.choice([0, 1, 999_999]), rng.choice([None, 0, 5, 70]))
        for i in range(400)
    ]


def plain_sessions(rows, idle=1800 * S):
    pairs = {}
    for _, src, dst, at, size in rows:
        pairs.setdefault((min(src, dst), max(src, dst)), []).append((at, src, size or 0))
    found = []
    for (a, b), sent in pairs.items():
        sent.sort()
        groups = [[sent[0]]]
        for before, p in zip(sent, sent[1:]):
            if p[0] - before[0] > idle:
                groups.append([])
            groups[-1].append(p)
        for g in groups:
            ab = sum(size for _, src, size in g if src == a)
            found.append((a, b, g[0][0], g[-1][0], len(g), ab, sum(size for *_, size in g) - ab))
    return sorted(found)


@pytest.mark.parametrize("seed", [1, 2])
def test_sessions_in_any_line_order(spark, seed):
    rows = busy(seed)
    want = plain_sessions(rows)
    random.Random(0).shuffle(rows)
    assert sorted(tuple(r) for r in ops.sessions(packets(spark, rows)).collect()) == want


def test_exactly_the_idle_time_continues_a_session(spark):
    rows = [(1, "a", "b", 7, 1), (2, "b", "a", 1800 * S + 7, 2), (3, "a", "b", 3600 * S + 8, 4), (4, "a", "a", -5, 3)]
    found = sorted(tuple(r) for r in ops.sessions(packets(spark, rows)).collect())
    assert found == [("a", "a", -5, -5, 1, 3, 0), ("a", "b", 7, 1800 * S + 7, 2, 1, 2), ("a", "b", 3600 * S + 8, 3600 * S + 8, 1, 4, 0)]


def test_times_that_lines_start_with(spark):
    lines = ["2025-02-03 00:00:01.000002 x", "2025-02-30 00:00:01.000002 x", "2025-02-03 24:00:01.000002", "2025-02-03 00:00:01.00", "", None, "1969-12-31 23:59:59.999999"]
    found = spark.createDataFrame([(x,) for x in lines], "line string").select(ops.line_time()).collect()
    assert [r[0] for r in found] == [1738540801 * S + 2, None, None, None, None, None, -1]


def test_most_sessions_open_at_once(spark):
    rows = busy(3)
    found = plain_sessions(rows)
    want = {}
    for address in {h for s in found for h in s[:2]}:
        own = [s for s in found if address in s[:2]]
        levels = [(-sum(o[2] <= s[2] <= o[3] for o in own), s[2]) for s in own]
        lower, at = min(levels)
        want[address] = (len(own), -lower, at)
    got = ops.peak_open_sessions(ops.sessions(packets(spark, rows))).collect()
    assert {r.address: tuple(r)[1:] for r in got} == want


def test_touching_sessions_overlap(spark):
    rows = [("x", "y", 1, 5), ("x", "z", 5, 9), ("w", "x", 9, 9), ("x", "x", 20, 30)]
    found = ops.peak_open_sessions(spark.createDataFrame(rows, "host_a string, host_b string, started bigint, ended bigint"))
    assert {tuple(r) for r in found.collect()} == {("x", 4, 2, 5), ("y", 1, 1, 1), ("z", 1, 1, 5), ("w", 1, 1, 9)}


def test_fan_out_within_a_minute(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 8000) if i % 3 else 3590 + i % 40, "hub" if i % 3 else "b", f"d{rng.randint(0, 6)}", str(i % 4)) for i in range(500)]
    rows += [(0, "e", "x", "1"), (59, "e", "y", "1"), (60, "e", "z", "1"), (None, "e", "q", "1"), (1, "e", None, "1")]
    want = {}
    for sip in {r[1] for r in rows}:
        own = [r for r in rows if r[1] == sip and None not in r]
        lower, at = min((-len({r[2:] for r in own if t <= r[0] <= t + 59}), t) for t in {r[0] for r in own})
        want[sip] = (-lower, at)
    found = ops.peak_fan_out(spark.createDataFrame(rows, "ts bigint, sip string, dip string, dport string")).collect()
    assert {r.sip: tuple(r)[1:] for r in found} == want and want["e"] == (2, 0)


def test_last_flow_before_each_packet(spark):
    rng = random.Random(6)
    rows = [r for r in busy(4)]
    flows = [(i, rng.choice([None, rng.randint(0, 90_000)]), rng.choice(["10.0.0.1", "10.0.0.2", None])) for i in range(120)] + [(500, 5, "10.0.0.2"), (499, 5, "10.0.0.2")]
    rows.append((900, "10.0.0.2", "9.9.9.9", 5 * S + 3, 1))
    want = {}
    for line_id, src, _, at, _ in rows:
        known = [(ts, -seq) for seq, ts, sip in flows if sip == src and ts is not None and ts <= at // S]
        want[line_id] = (src, -max(known)[1], at // S - max(known)[0]) if known else (src, None, None)
    found = ops.last_flow_before(packets(spark, rows), spark.createDataFrame(flows, "seq bigint, ts bigint, sip string")).collect()
    assert {r.line_id: tuple(r)[1:] for r in found} == want and len(found) == len(want)
