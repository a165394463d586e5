"""Jobs that write tables or files: repeated loads, file counts and what is set aside. All rows are made up."""

import glob
import math
import re
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from sluice.operators import text as text_ops
from sluice.plans import graph_jobs, traffic_jobs


def stored(spark, paths):
    traffic = spark.read.schema(traffic_jobs.TRAFFIC_TABLE_SCHEMA).parquet(paths["traffic"])
    return sorted(map(tuple, traffic.collect())), sorted(str(r) for r in spark.read.parquet(paths["quarantine"]).collect())


def test_repeated_and_weekly_loads_count_nothing_twice(spark, small, tmp_path):
    flows = spark.read.parquet(f"{small}/flow_records.parquet")
    root = str(tmp_path / "tables")
    first = stored(spark, traffic_jobs.run_clean_traffic_load(spark, f"{small}/flow_records.parquet", root))
    again = stored(spark, traffic_jobs.run_clean_traffic_load(spark, f"{small}/flow_records.parquet", root))
    assert first == again and first[0] and first[1]
    # One week with its re-exports doubled replaces only that week, by the same rows.
    week = flows.where(F.floor(F.col("ts") / 604800) == 2876)
    week.union(week.withColumn("seq", F.col("seq") + 10**9)).where("sip IS NOT NULL AND dip IS NOT NULL AND netbyte IS NOT NULL").write.parquet(str(tmp_path / "week"))
    assert stored(spark, traffic_jobs.run_clean_traffic_load(spark, str(tmp_path / "week"), root))[0] == first[0]


def test_two_hop_files_of_text_ids(spark, tmp_path):
    lines = [" 1 2", "2\t3 x", "2 1", "4", "", "07 2"]
    lines += [f"a{i % 150} m{i % 7}" for i in range(1000)] + [f"m{i % 7} b{i % 130}" for i in range(1000)]
    (tmp_path / "edges.txt").write_text("\n".join(lines))
    out = str(tmp_path / "paths")
    graph_jobs.run_two_hop_edge_files(spark, 20, str(tmp_path / "edges.txt"), out)
    edges = {tuple(t[:2]) for t in map(str.split, lines) if len(t) > 1}
    want = {f"{a}\t{c}" for a, b in edges for b2, c in edges if b == b2 and a != c}
    files = [open(f).read().splitlines() for f in glob.glob(f"{out}/part-*")]
    assert Counter(line for f in files for line in f) == Counter(want) and {"1\t3", "07\t3", "07\t1"} <= want
    assert len(want) >= 10_000 and len(files) == 20 and max(map(len, files)) <= 2 * len(want) / 20
    assert Counter(r.value for r in spark.read.text(f"{out}_set_aside").collect()) == Counter(["4", ""])
    with pytest.raises(AnalysisException):
        graph_jobs.run_two_hop_edge_files(spark, 20, str(tmp_path / "edges.txt"), out)


def test_two_hop_query_numbers_its_files(spark, small):
    import oracle

    rows = graph_jobs.two_hop_edge_files(spark, small)
    assert rows.columns == ["file_index", "src", "dst"]
    expected = oracle.duck_rows(oracle.duck(small), graph_jobs.TWO_HOP_EDGE_PATHS_SQL)
    assert oracle.spark_rows(rows.select("src", "dst")) == expected
    assert {r[0] for r in rows.select("file_index").distinct().collect()} == set(range(20))


def test_keywords_of_files(spark):
    corpus = {"x": ["Ta, TA ta; only-here 7x", "ΣΑΣ éa shared"], "y": ["shared other other", "σας éa"], "z": ["shared", "  "], "w": ["--", ""]}
    rows = [(f, line) for f, lines in corpus.items() for line in lines]
    counts = {f: Counter(w.lower() for line in lines for w in re.findall(r"[^\W_](?:[^\W_]|́)*", line)) for f, lines in corpus.items()}
    held = Counter(w for c in counts.values() for w in c)
    want = set()
    for f, c in counts.items():
        scored = sorted((-round(n * math.log(4 / held[w]), 6), w) for w, n in c.items())[:3]
        want |= {(f, i, w, c[w], held[w], -s) for i, (s, w) in enumerate(scored, 1)}
    lines = spark.createDataFrame(rows, "file string, line string")
    assert {tuple(r) for r in text_ops.file_keywords(lines, 3).collect()} == want
    assert text_ops.file_keywords(lines.where("file = 'x'")).count() == 0


def test_relative_frequency_spreads_a_frequent_word(spark):
    counts = spark.createDataFrame([("the", f"w{i}", 1) for i in range(50)] + [("a", "b", 3)], "w1 string, w2 string, n bigint")
    rel = text_ops.bigram_relative_frequency(counts)
    assert "Window" not in rel._jdf.queryExecution().optimizedPlan().toString()
    assert {r.w2: r.value for r in rel.where("w1 = 'a'").collect()} == {"b": 1.0, None: 3.0}


def test_follower_report_reads_its_input_once(spark, small):
    from sluice.operators import graph

    plan = graph.follower_statistics(graph_jobs.load_edges(spark, f"{small}/follow_lines.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "InMemoryRelation" not in plan
