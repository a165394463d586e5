"""Streaming jobs and batch merges: results equal plain counts over all rows, across restarts, late files and repeated batches."""

import datetime
import glob
import os
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sluice.streaming import jobs


def write_parts(df, folder, parts, order):
    """Write ``df`` as ``parts`` Parquet files in ``order``, so that a file source can take them one by one."""
    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    os.makedirs(folder, exist_ok=True)
    for p in range(1, parts + 1):
        staging = f"{folder}-staging-{p}"
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(staging)
        (written,) = glob.glob(f"{staging}/part-*.parquet")
        os.rename(written, f"{folder}/part{p:03d}.parquet")


def in_two_runs(start, spark, df, tmp_path, order, late=(2,)):
    """Run a stream over four files, stopped half-way; the files numbered in ``late`` come only after the restart."""
    src, staged, root = tmp_path / "src", tmp_path / "staged", str(tmp_path / "root")
    write_parts(df, str(src), 4, order)
    staged.mkdir()
    for wave in ([p for p in (1, 2, 3) if p not in late], [*late, 4]):
        for p in wave:
            (src / f"part{p:03d}.parquet").rename(staged / f"part{p:03d}.parquet")
        start(spark, str(staged), root, max_files_per_trigger=1).awaitTermination()
    start(spark, str(staged), root).awaitTermination()  # nothing new
    return root


def test_word_count(spark, small, tmp_path):
    lines = spark.read.parquet(f"{small}/corpus_lines.parquet")
    root = in_two_runs(jobs.start_word_count, spark, lines, tmp_path, "line_id")
    expected = Counter(w for r in lines.collect() for w in r.line.replace("\t", " ").replace("\f", " ").split(" ") if w)
    assert {r.word: r.n for r in jobs.word_count_table(spark, root).collect()} == expected


def plain_edge(line):
    parts = [p.strip(" ") for p in line.split("\t")][:2]
    ids = [int(p) if p.lstrip("-").isdecimal() and p.isascii() and p.count("-") <= 1 and abs(int(p)) < 2**63 else None for p in parts]
    return (*ids, None)[:2]


def test_follower_counts_set_bad_records_aside(spark, odd, tmp_path):
    lines = spark.read.parquet(f"{odd}/follow_lines.parquet").withColumn("k", F.monotonically_increasing_id())
    root = in_two_runs(jobs.start_follower_counts, spark, lines, tmp_path, "k")
    edges = [plain_edge(r.line) for r in lines.collect()]
    good = [e for e in edges if None not in e]
    assert {r.id: r.followers for r in jobs.follower_counts_table(spark, root).collect()} == Counter(i for i, _ in good)
    assert spark.read.parquet(f"{root}/quarantine").count() == len(edges) - len(good)


def test_capture_bytes_set_unmatched_lines_aside(spark, odd, tmp_path):
    import re

    lines = spark.read.parquet(f"{odd}/packet_lines.parquet")
    root = in_two_runs(jobs.start_bytes_by_source, spark, lines, tmp_path, "line_id")
    end = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,5}"
    matches = {r.line_id: re.fullmatch(rf"(\d+-\d+-\d+).+\s({end}).+\s({end}).+length\s+(\d+)", r.line, re.ASCII | re.DOTALL) for r in lines.collect()}
    expected = Counter()
    for m in matches.values():
        if m:
            expected[m[2]] += int(m[4])
    assert {r.src: r.bytes for r in jobs.bytes_by_source_table(spark, root).collect()} == expected
    assert {r.line_id for r in spark.read.parquet(f"{root}/quarantine").collect()} == {i for i, m in matches.items() if not m}


def plain_hours(rows, kept):
    sums = {}
    for r in rows:
        if kept(r):
            for ip, side in ((r.sip, 0), (r.dip, 1)):
                if ip is not None:
                    sums.setdefault((ip, r.ts // 3600), [0, 0])[side] += r.netbyte or 0
    return {(ip, hour, up, down, up + down) for (ip, hour), (up, down) in sums.items()}


def exported(r):
    return (r.exported_at.replace(tzinfo=datetime.UTC) - datetime.datetime(1970, 1, 1, tzinfo=datetime.UTC)) / datetime.timedelta(seconds=1)


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_hourly_traffic(spark, request, scale, tmp_path):
    flows = spark.read.parquet(f"{request.getfixturevalue(scale)}/flow_records.parquet")
    root = in_two_runs(jobs.start_hourly_traffic, spark, flows, tmp_path, "exported_at", late=())
    rows = flows.collect()
    in_time = [r for r in rows if r.ts is not None and exported(r) <= (r.ts // 3600 + 1) * 3600 + 7200]
    found = {tuple(r) for r in jobs.hourly_traffic_table(spark, root).collect()}
    assert found == plain_hours(in_time, lambda r: True)
    assert spark.read.parquet(f"{root}/late").count() == len(rows) - len(in_time)
    closed = {tuple(r) for r in jobs.hourly_traffic_table(spark, root, final=True).collect()}
    last = max(map(exported, in_time))
    assert closed == {r for r in found if (r[1] + 1) * 3600 + 7200 < last}


def test_records_from_the_future_close_no_hours(spark, tmp_path):
    # Made-up flows; the second one claims to be from a year ahead.
    at = datetime.datetime(2025, 2, 3, 0, 30)
    t0 = 1738540800
    rows = [(i, at + datetime.timedelta(hours=h), t0 + 3600 * h + d, "a", "b", 1) for i, (h, d) in enumerate([(0, 5), (1, 31_536_000), (2, 9), (50, 0), (100, 1), (101, -3600)])]
    flows = spark.createDataFrame(rows, "seq bigint, exported_at timestamp, ts bigint, sip string, dip string, netbyte bigint")
    root = in_two_runs(jobs.start_hourly_traffic, spark, flows, tmp_path, "seq", late=())
    assert jobs.hourly_traffic_table(spark, root).agg(F.sum("total")).first()[0] == 12


def test_export_dates_merge_in_any_order_and_repeatedly(spark, small, tmp_path):
    flows = spark.read.parquet(f"{small}/flow_records.parquet")
    root, late = str(tmp_path / "hours"), F.col("exported_at") >= "2025-02-15"
    for batch in (flows.where(late), flows.where(~late), flows.where(late)):
        jobs.merge_hourly_traffic(batch, root)
    found = {tuple(r) for r in jobs.merged_hourly_traffic(spark, root).collect()}
    assert found == plain_hours(flows.collect(), lambda r: r.ts is not None)


def test_follower_batches_merge_in_any_order_and_repeatedly(spark, tmp_path):
    # Made-up follower records, one of them malformed.
    batches = {1: ["1\t2", "x\t4"], 3: ["1\t3"], 2: ["1\t5", "2\t1"]}
    root = str(tmp_path / "counts")
    assert jobs.merged_follower_counts(spark, root).count() == 0
    for batch_id in (1, 3, 2, 3, 1):
        jobs.merge_follower_batch(root, spark.createDataFrame([(x,) for x in batches[batch_id]], "line string"), batch_id)
    assert {tuple(r) for r in jobs.merged_follower_counts(spark, root).collect()} == {(1, 3), (2, 1)}
    assert spark.read.parquet(f"{root}/quarantine").count() == 1
