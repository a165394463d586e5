"""Traffic operators on small hand-built captures and flows."""

import pytest
from pyspark.sql import functions as F

from sluice.operators import traffic as ops
from sluice.plans import traffic_jobs

# Made-up capture lines and flow records, shaped like real ones.
PACKETS = [
    "2024-01-01 00:00:01.000001 IP 10.0.0.1.5000 > 10.0.0.2.80: Flags [P.], length 100",
    "2024-01-01 00:00:02.000001 IP 10.0.0.1.5000 > 10.0.0.3.80: Flags [P.], length 50",
    "2024-01-01 00:00:03.000001 IP 10.0.0.1.5001 > 10.0.0.2.80: Flags [.], length 0",
    "2024-01-01 00:00:04.000001 IP 10.0.0.1.5000 > 10.0.0.2.80: Flags [P.], length 7: HTTP",
    "2024-01-01 00:00:05.000001 ARP, Request who-has 10.0.0.9 tell 10.0.0.1, length 28",
    "",
    "2024-01-02 00:00:05.000001 IP 10.0.0.1.5000 > 10.0.0.2.80: UDP, length 99999999999999999999",
]

FLOWS = [(0, "A", "B", 100), (3599, "B", "A", 40), (3600, "A", "C", 10), (86400, "A", "A", 5), (604799, "C", "B", None), (604800, "B", "A", 7)]


@pytest.fixture(scope="module")
def packets(spark):
    return ops.parse_packet_log(spark.createDataFrame(list(enumerate(PACKETS)), "line_id bigint, line string"))


@pytest.fixture(scope="module")
def flows(spark):
    return spark.createDataFrame(FLOWS, "ts bigint, sip string, dip string, netbyte bigint")


def test_packet_parsing(packets):
    got = [tuple(r) for r in packets.orderBy("line_id").collect()]
    assert got[0] == (0, "2024-01-01", "10.0.0.1.5000", "10.0.0.2.80", 100)
    assert got[2] == (2, "2024-01-01", "10.0.0.1.5001", "10.0.0.2.80", 0)
    assert got[3][1:] == (None, None, None, None) and got[4][1:] == (None, None, None, None) and got[5][1:] == (None,) * 4
    assert got[6][1:4] == ("2024-01-02", "10.0.0.1.5000", "10.0.0.2.80") and got[6][4] is None


def test_bytes_by_source(packets):
    got = {r.src: r.bytes for r in ops.bytes_by_source(packets).collect()}
    assert got == {"10.0.0.1.5000": 150, "10.0.0.1.5001": 0, None: None}
    addr = {r.address: (r.bytes, r.packets) for r in ops.bytes_by_source_address(packets).collect()}
    assert addr == {"10.0.0.1": (150, 4)}


def summary(df, period):
    return sorted(tuple(r[c] for c in ("ip", period, "upload", "download", "total")) for r in df.collect())


def test_hourly_daily_weekly(flows):
    hourly = ops.traffic_hourly(flows)
    assert summary(hourly, "hour") == sorted([
        ("A", 0, 100, 40, 140), ("A", 1, 10, 0, 10), ("A", 24, 5, 5, 10), ("A", 168, 0, 7, 7), ("B", 0, 40, 100, 140),
        ("B", 167, 0, 0, 0), ("B", 168, 7, 0, 7), ("C", 1, 0, 10, 10), ("C", 167, 0, 0, 0),
    ])
    daily = ops.traffic_daily(hourly)
    assert summary(daily, "day") == sorted([
        ("A", 0, 110, 40, 150), ("A", 1, 5, 5, 10), ("A", 7, 0, 7, 7), ("B", 0, 40, 100, 140), ("B", 6, 0, 0, 0),
        ("B", 7, 7, 0, 7), ("C", 0, 0, 10, 10), ("C", 6, 0, 0, 0),
    ])
    weekly = ops.traffic_weekly(daily)
    assert summary(weekly, "week") == sorted([("A", 0, 115, 45, 160), ("A", 1, 0, 7, 7), ("B", 0, 40, 100, 140), ("B", 1, 7, 0, 7), ("C", 0, 0, 10, 10)])
    top = ops.top_traffic(hourly, "hour", "total", k=1).collect()
    assert [tuple(r) for r in top] == [(1, "A", 0, 100, 40, 140)]


def test_hourly_join_and_single_pass_agree_with_null_keys(spark):
    rows = FLOWS + [(None, "A", "B", 3), (10, None, "B", 4), (10, "B", None, 6), (None, None, None, None), (20, "A", "B", None)]
    flows = spark.createDataFrame(rows, "ts bigint, sip string, dip string, netbyte bigint")
    single = ops.traffic_hourly(flows)
    joined = ops.join_hourly(ops.hourly_upload(flows), ops.hourly_download(flows))
    assert single.exceptAll(joined).count() == 0 and joined.exceptAll(single).count() == 0
    totals = single.agg(F.sum("upload"), F.sum("download")).first()
    assert totals[0] == totals[1] == sum(r[3] for r in rows if r[3] is not None)


def test_address_validation_reasons(spark):
    rows = [
        (1, 1, "10.0.0.1", "10.0.0.2", 5), (2, None, "10.0.0.1", "x", 5), (3, 1, None, None, 5), (4, 1, "1.2.3.4", None, 5),
        (5, 1, "1.2.3.4", "5.6.7.8", None), (6, 1, "256.1.1.1", "1.1.1.1", 1), (7, 1, "1.1.1.1", "1.1.1.1 ", 1),
        (8, 1, "FE80::1", "2001:db8:0:0:0:0:0:1", -1), (9, 1, "1::2::3", "::", 1), (10, 1, "::1", "1:2:3:4:5:6:7:8:9", 1),
        (11, 1, "1:2:3:4:5:6:7::", "1:2:3:4:5:6:7::8", 1), (12, 1, "1:2:3", "::", 1),
    ]
    flows = spark.createDataFrame(rows, "seq bigint, ts bigint, sip string, dip string, netbyte bigint")
    got = {r.seq: r.reason for r in ops.flow_validation(flows).collect()}
    assert got == {
        1: None, 2: "no_ts", 3: "no_sip", 4: "no_dip", 5: "no_netbyte", 6: "bad_sip", 7: "bad_dip", 8: "negative_netbyte",
        9: "bad_sip", 10: "bad_dip", 11: "bad_dip", 12: "bad_sip",
    }


def test_global_positions_follow_the_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("v"))
    got = ops.with_global_position(df.repartition(9), [F.desc("v")], "pos").orderBy("pos").collect()
    assert [r.pos for r in got] == list(range(1, 5001))
    assert [r.v for r in got] == sorted(range(5000), reverse=True)


def test_quantiles_within_rank_error(spark, small):
    flows = spark.read.parquet(f"{small}/flow_records.parquet")
    got = ops.flow_bytes_quantiles(flows).collect()
    for r in got:
        vals = sorted(x.netbyte for x in flows.where(F.col("netbyte").isNotNull()).where(F.col("l4proto").eqNullSafe(r.l4proto)).collect())
        n = len(vals)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            import math

            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(p - target) <= 0.01 * n for p in positions)


def test_traffic_report_has_twelve_outputs(spark, small):
    report = traffic_jobs.traffic_report(spark, small)
    names = {r.report for r in report.select("report").distinct().collect()}
    assert len(names) == 12
    hourly = report.where("report = 'hourly'").count()
    assert hourly == ops.traffic_hourly(spark.read.parquet(f"{small}/flow_records.parquet")).count()
    tops = report.where(F.col("report").startswith("top_")).groupBy("report").count().collect()
    assert all(r["count"] <= 10 for r in tops)


def test_clusters_cover_every_address(spark, small):
    flows = spark.read.parquet(f"{small}/flow_records.parquet")
    hourly = ops.traffic_hourly(flows)
    clusters = ops.host_traffic_clusters(hourly)
    ips = {r.ip for r in hourly.where("ip IS NOT NULL AND hour IS NOT NULL").select("ip").distinct().collect()}
    got = clusters.collect()
    assert {r.ip for r in got} == ips
    assert all(0 <= r.cluster < 4 and 0 <= r.peak_hour < 24 for r in got)


def test_approximate_peers_within_five_percent(spark, odd):
    flows = spark.read.parquet(f"{odd}/flow_records.parquet")
    exact = {r.sip: r.peers for r in ops.distinct_peers_per_host(flows).collect()}
    approx = {r.sip: r.est_peers for r in ops.approx_distinct_peers(flows).collect()}
    assert set(exact) == set(approx)
    for sip, n in exact.items():
        assert abs(approx[sip] - n) <= 0.05 * n


def test_upload_equals_download_at_every_grain(spark, odd):
    flows = spark.read.parquet(f"{odd}/flow_records.parquet")
    expected = flows.agg(F.sum("netbyte")).first()[0]
    hourly = ops.traffic_hourly(flows)
    daily = ops.traffic_daily(hourly)
    weekly = ops.traffic_weekly(daily)
    for summary in (hourly, daily, weekly):
        up, down, total = summary.agg(F.sum("upload"), F.sum("download"), F.sum("total")).first()
        assert up == down == expected and total == 2 * expected


def test_ordered_hourly_files_read_in_name_order(spark, odd, tmp_path):
    import glob

    out = str(tmp_path / "ordered")
    traffic_jobs.run_hourly_by_download_ordered(spark, f"{odd}/flow_records.parquet", out)
    rows = []
    for path in sorted(glob.glob(f"{out}/part-*")):
        with open(path, encoding="utf-8") as fh:
            rows.extend(line.split("\t") for line in fh.read().splitlines())
    assert [int(r[0]) for r in rows] == list(range(1, len(rows) + 1))
    downloads = [int(r[4]) for r in rows]
    assert downloads == sorted(downloads, reverse=True)
    assert len(rows) == ops.traffic_hourly(spark.read.parquet(f"{odd}/flow_records.parquet")).count()


def test_summaries_do_not_depend_on_partitioning(spark, odd):
    flows = spark.read.parquet(f"{odd}/flow_records.parquet").select("ts", "sip", "dip", "netbyte")
    one = ops.traffic_weekly(ops.traffic_daily(ops.traffic_hourly(flows.coalesce(1))))
    many = ops.traffic_weekly(ops.traffic_daily(ops.traffic_hourly(flows.repartition(13))))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
