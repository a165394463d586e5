"""Results that must not depend on graph shape, counts or file borders."""

import math
import os

import pytest
from pyspark.sql import functions as F

from sluice.operators import graph, text, traffic
from sluice.operators.components import smallest_reachable
from sluice.plans import graph_jobs
from sluice.sources import sinks
from sluice.sources.sinks import write_text


def test_components_of_a_long_chain_with_falling_ids(spark):
    chain = [(i, i - 1) for i in range(300, 0, -1)] + [(500, 500), (None, 7), (7, None)]
    found = {r.node: r.component for r in smallest_reachable(spark.createDataFrame(chain, "a long, b long"), "a", "b").collect()}
    assert found == {i: 0 for i in range(301)} | {500: 500}


def test_components_of_a_star_and_a_ring(spark):
    edges = [(1000, i) for i in range(10, 60)] + [(100 + i, 100 + (i + 1) % 20) for i in range(20)]
    found = {r.user_id: r.component for r in graph.connected_components(spark.createDataFrame(edges, "id long, fr long")).collect()}
    assert found == {i: 10 for i in [1000, *range(10, 60)]} | {100 + i: 100 for i in range(20)}


def test_pmi_of_very_frequent_pairs(spark):
    n = 4_000_000_000
    counts = spark.createDataFrame([("a", "b", n), ("c", "d", n)], "w1 string, w2 string, n long")
    assert all(math.isclose(r.pmi, math.log(2)) for r in text.bigram_pmi(counts).collect())


def test_byte_order_marks_survive_files(spark, tmp_path):
    lines = ["\ufeffabc", "\ufeffabc", "x"]
    write_text(spark.createDataFrame([(line,) for line in lines], "line string").coalesce(1), str(tmp_path / "out"))
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "out")).collect()) == sorted(lines)


def skewed_edges(spark):
    """Account 0 follows and is followed by 300 accounts, the others form a ring."""
    hub = [(0, i) for i in range(1, 301)] + [(i, 0) for i in range(1, 301)]
    return spark.createDataFrame(hub + [(i, i % 300 + 1) for i in range(1, 301)], "id long, fr long")


def test_a_hub_is_spread_over_the_tasks_of_the_join(spark):
    paths = graph.two_hop_paths(skewed_edges(spark), 12)
    sizes = [r["count"] for r in paths.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    assert len(sizes) == 12 and max(sizes) < 4 * sum(sizes) / 12


@pytest.mark.parametrize("files", [1, 3, 12])
def test_two_hop_jobs_write_the_number_of_files_asked_for(spark, tmp_path, files):
    lines = skewed_edges(spark).selectExpr("concat_ws('\t', id, fr) AS line")
    write_text(lines, str(tmp_path / "in"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    graph_jobs.run_two_hop_paths(spark, files, str(tmp_path / "in"), str(tmp_path / "paths"))
    graph_jobs.run_two_hop_distinct(spark, str(tmp_path / "in"), str(tmp_path / "distinct"), files)
    assert len(list((tmp_path / "paths").glob("part-*"))) == files
    assert len(list((tmp_path / "distinct").glob("part-*"))) == files
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_peer_estimates_of_hosts_without_known_peers(spark):
    flows = spark.createDataFrame([("a", None), ("b", "x"), ("b", "y"), ("b", "x"), (None, "x")], "sip string, dip string")
    assert {r.sip: round(r.est_peers) for r in traffic.approx_distinct_peers(flows).collect()} == {"a": 0, "b": 2}


def test_stored_paths_take_less_room_than_their_lines(spark, small):
    paths = graph_jobs.two_hop_paths(spark, small)
    lines = paths.select(F.sum(F.length(F.concat_ws("\t", "src", "dst")) + 1)).first()[0]
    assert 3 * sum(os.path.getsize(f.removeprefix("file://")) for f in paths.inputFiles()) < lines


def test_pagerank_is_the_same_in_many_blocks(spark, monkeypatch):
    edges = skewed_edges(spark).unionByName(spark.createDataFrame([(0, 900), (901, 5), (902, 901)], "id long, fr long"))
    whole = {r.user_id: r.rank for r in graph.pagerank(edges).collect()}
    monkeypatch.setattr(graph, "ACCOUNTS_PER_BLOCK", 40)
    monkeypatch.setattr(graph, "LINKS_PER_ACCOUNT", 1)
    blocks = {r.user_id: r.rank for r in graph.pagerank(edges).collect()}
    assert blocks == pytest.approx(whole, rel=1e-9) and sum(blocks.values()) == pytest.approx(1.0)


def test_only_doubtful_guesses_are_compared_with_all_successors(spark, monkeypatch):
    seen, plain = [], text._guesses
    monkeypatch.setattr(text, "_guesses", lambda own, totals: seen.extend(own.select("file.file", "w1").distinct().collect()) or plain(own, totals))
    rows = [(f"f{i}", "a b") for i in range(5)] + [("f0", "a c"), ("f1", "x y"), ("f2", "x z")]
    found = {tuple(r)[:4] for r in text.next_word_accuracy(spark.createDataFrame(rows, "file string, line string")).collect()}
    assert {tuple(r) for r in seen} == {("f1", "x")}
    assert found == {("f0", 2, 2, 1), ("f1", 2, 2, 1), ("f2", 2, 2, 1), ("f3", 1, 1, 1), ("f4", 1, 1, 1)}


def test_sorted_files_without_a_task_that_sorts_a_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "ROWS_PER_RUN", 8)
    words = [(f"w{i % 7}", f"{i:03}") for i in range(300)]
    out = str(tmp_path / "out")
    sinks.write_partitioned_sorted(spark.createDataFrame(words, "a string, b string").repartition(5), out, 3, ["a"], ["a", "b"])
    placed = sinks.with_file_positions(spark.read.text(out))
    # Positions come from the splits' sizes, not from numbering the sorted lines of each file.
    assert "row_number" not in placed._jdf.queryExecution().optimizedPlan().toString()
    files = {}
    for r in sorted(placed.collect()):
        files.setdefault(r.file_index, []).append((r.row_in_file, *r.value.split("\t")))
    assert len(files) <= 3 and sorted(r[1:] for rows in files.values() for r in rows) == sorted(words)
    for rows in files.values():
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1)) and [r[1:] for r in rows] == sorted(r[1:] for r in rows)
    assert sum(len({r[1] for r in rows}) for rows in files.values()) == 7
