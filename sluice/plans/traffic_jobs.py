"""Network-traffic jobs over the ``packet_lines`` and ``flow_records`` tables.

Each public function of ``(spark, base)`` returns one job's result. The
capture job and the traffic report store tab-separated text outputs in fresh
folders under the shared checkpoint location and return the rows read back.
``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.parsing import lenient_cast
from sluice.functions.time import epoch_day_of_hour, epoch_week_of_day, utc_date
from sluice.operators import traffic as ops
from sluice.session import scratch_path
from sluice.sources.sinks import to_lines, write_text, write_tsv
from sluice.sources.tables import flow_records, packet_lines, spread, table_path
from sluice.sources.text import FLOW_SCHEMA, read_lines, read_typed_tsv

TRAFFIC_TABLE_SCHEMA = "grain string, week bigint, ip string, period bigint, upload bigint, download bigint, total bigint"


def load_flows(spark: SparkSession, path: str) -> DataFrame:
    """Flow records under the declared 13-field schema, from a Parquet table or TSV text files."""
    if path.rstrip("/").endswith(".parquet"):
        return spread(spark.read.parquet(path).select(*[F.col(n).cast(t).alias(n) for n, t in FLOW_SCHEMA]))
    return read_typed_tsv(spark, path, FLOW_SCHEMA)


# ---------------------------------------------------------------- file jobs


def run_bytes_by_source(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Capture job: read capture text lines, write ``src<TAB>bytes`` per source endpoint."""
    lines = read_lines(spark, input_path).withColumn("line_id", F.lit(None).cast("bigint"))
    write_tsv(ops.bytes_by_source(ops.parse_packet_log(lines)), output_path, ["src", "bytes"])


def traffic_summaries(flows: DataFrame) -> dict[str, DataFrame]:
    """Hourly, daily and weekly summaries, each computed from the finer one."""
    hourly = ops.traffic_hourly(flows)
    daily = ops.traffic_daily(hourly)
    weekly = ops.traffic_weekly(daily)
    return {"hour": hourly, "day": daily, "week": weekly}


REPORT_GRAINS = {"hour": "hourly", "day": "daily", "week": "weekly"}


def run_traffic_report(spark: SparkSession, input_path: str, output_root: str, k: int = 10) -> dict[str, str]:
    """The traffic job: three summaries and nine top-k reports stored as twelve outputs from one load.

    All twelve outputs are rendered into one DataFrame labelled by report and
    written with one partitioned write, so each lands in its own folder
    ``report=<name>`` under ``output_root``. Being one plan, the flow records
    are scanned once and each grain's shuffle is computed once and reused by
    the next grain and by that grain's three top-k reports. Summary outputs
    hold ``ip period upload download total``; top-k outputs hold the rank
    first.
    """
    flows = load_flows(spark, input_path).select("ts", "sip", "dip", "netbyte")
    summaries = traffic_summaries(flows)
    outputs = []
    for period, grain in REPORT_GRAINS.items():
        summary = summaries[period]
        outputs.append((grain, to_lines(summary, ["ip", period, "upload", "download", "total"])))
        for metric in ops.METRICS:
            top = ops.top_traffic(summary, period, metric, k)
            outputs.append((f"top_{grain}_{metric}", to_lines(top, ["rank", "ip", period, "upload", "download", "total"])))
    labelled = [lines.withColumn("report", F.lit(name)) for name, lines in outputs]
    combined = labelled[0]
    for part in labelled[1:]:
        combined = combined.unionByName(part)
    combined.write.mode("errorifexists").partitionBy("report").text(output_root)
    return {name: f"{output_root}/report={name}" for name, _ in outputs}


def run_hourly_by_download_ordered(spark: SparkSession, input_path: str, output_path: str) -> None:
    """The whole hourly summary in descending download order; files read in name order give that order.

    The positioned rows are already range-partitioned and sorted (partition
    ``i`` holds positions before those of ``i + 1``), so each partition is
    written as its file without another sort.
    """
    hourly = ops.traffic_hourly(load_flows(spark, input_path).select("ts", "sip", "dip", "netbyte"))
    ordered = ops.hourly_by_download_ordered(hourly)
    write_text(to_lines(ordered, ["pos", "ip", "hour", "upload", "download", "total"]), output_path)


def run_flow_validation(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Store every record with its ``reason`` in one table partitioned by ``outcome``: ``clean`` or ``quarantine``.

    One partitioned write reads the input once and keeps nothing in memory.
    """
    checked = ops.flow_validation(spark.read.parquet(input_path))
    stored = checked.withColumn("outcome", F.when(F.col("valid"), "clean").otherwise("quarantine")).drop("valid")
    stored.write.mode("errorifexists").partitionBy("outcome").parquet(output_path)
    return spark.read.schema(stored.schema).parquet(output_path)


def run_flow_dedup(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write one record per re-export group (first export kept, with its number of copies)."""
    ops.flow_dedup(spark.read.parquet(input_path)).write.mode("errorifexists").parquet(output_path)


def run_clean_traffic_load(spark: SparkSession, input_path: str, output_root: str) -> dict[str, str]:
    """Load raw flow exports into trusted tables; a repeated load changes nothing.

    Rejected records go with their reason to ``quarantine``, partitioned by
    export date. The others, each re-export once, are summarised per address
    in ``traffic``, partitioned by grain (``hourly``, ``daily``, ``weekly``)
    and epoch week. A load replaces exactly the partitions that its input has
    records for. The input therefore has to hold all records of the weeks
    (and all rejects of the dates) it touches, as re-exports can only be
    recognised beside their first export.
    """
    checked = ops.flow_validation(spread(spark.read.parquet(input_path)))
    paths = {name: f"{output_root.rstrip('/')}/{name}" for name in ("quarantine", "traffic")}
    rejected = checked.where(~F.col("valid")).drop("valid").withColumn("export_date", utc_date("exported_at"))
    hourly = ops.traffic_hourly(ops.trusted_flows(checked))
    daily = ops.traffic_daily(hourly)
    weekly = ops.traffic_weekly(daily)
    grains = [("hourly", hourly, "hour", epoch_week_of_day(epoch_day_of_hour("hour"))), ("daily", daily, "day", epoch_week_of_day("day")), ("weekly", weekly, "week", F.col("week"))]
    parts = [df.select(F.lit(grain).alias("grain"), "ip", F.col(period).alias("period"), "upload", "download", "total", week.alias("week")) for grain, df, period, week in grains]
    traffic = parts[0].unionByName(parts[1]).unionByName(parts[2])
    for rows, path, keys in ((rejected, paths["quarantine"], ["export_date"]), (traffic, paths["traffic"], ["grain", "week"])):
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)
    return paths


def run_flow_tsv(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Store flow records as 13-field tab-separated text."""
    write_tsv(load_flows(spark, input_path), output_path, [n for n, _ in FLOW_SCHEMA])


# ---------------------------------------------------------------- queries: packets


def _packets(spark: SparkSession, base: str) -> DataFrame:
    return ops.parse_packet_log(packet_lines(spark, base))


def parse_packet_log(spark: SparkSession, base: str) -> DataFrame:
    """Capture lines with date, source and destination endpoints and length imposed by the whole-line pattern."""
    return _packets(spark, base)


def bytes_by_source(spark: SparkSession, base: str) -> DataFrame:
    """Bytes sent per source endpoint, written as ``src<TAB>bytes`` and read back; unmatched lines form the null group."""
    out = scratch_path(spark, "bytes_by_source")
    run_bytes_by_source(spark, table_path(base, "packet_lines"), out)
    return read_typed_tsv(spark, out, [("src", "string"), ("bytes", "bigint")])


def bytes_by_source_address(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and packets sent per source address, ports merged."""
    return ops.bytes_by_source_address(_packets(spark, base))


def bytes_by_destination(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and packets received per destination endpoint."""
    return ops.bytes_by_destination(_packets(spark, base))


def daily_bytes_by_source(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and packets per source address per capture date."""
    return ops.daily_bytes_by_source(_packets(spark, base))


def hourly_packet_bytes(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and packets per source address per capture date and hour."""
    return ops.hourly_packet_bytes(packet_lines(spark, base))


def top_packet_talkers(spark: SparkSession, base: str) -> DataFrame:
    """The ten source addresses that sent the most bytes, ranked."""
    return ops.top_packet_talkers(ops.bytes_by_source_address(_packets(spark, base)))


# ---------------------------------------------------------------- queries: flows


def _flows(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return flow_records(spark, base, columns)


def _hourly(spark: SparkSession, base: str) -> DataFrame:
    return ops.traffic_hourly(_flows(spark, base, ["ts", "sip", "dip", "netbyte"]))


def flow_tsv_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Flow records stored as 13-field tab-separated text and loaded back under the declared schema."""
    out = scratch_path(spark, "flow_tsv_round_trip")
    run_flow_tsv(spark, table_path(base, "flow_records"), out)
    return load_flows(spark, out)


def flow_projection(spark: SparkSession, base: str) -> DataFrame:
    """The four fields the traffic reports use, with the epoch hour."""
    return ops.flow_projection(_flows(spark, base, ["seq", "ts", "sip", "dip", "netbyte"]))


def flow_time_buckets(spark: SparkSession, base: str) -> DataFrame:
    """Epoch hour, day and week of each flow."""
    return ops.flow_time_buckets(_flows(spark, base, ["seq", "ts"]))


def hourly_upload(spark: SparkSession, base: str) -> DataFrame:
    """Bytes sent per source address per epoch hour."""
    return ops.hourly_upload(_flows(spark, base, ["ts", "sip", "netbyte"]))


def hourly_download(spark: SparkSession, base: str) -> DataFrame:
    """Bytes received per destination address per epoch hour."""
    return ops.hourly_download(_flows(spark, base, ["ts", "dip", "netbyte"]))


def traffic_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Hourly upload, download and total per address."""
    return _hourly(spark, base)


def traffic_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily upload, download and total per address, rolled up from the hourly summary."""
    return ops.traffic_daily(_hourly(spark, base))


def traffic_weekly(spark: SparkSession, base: str) -> DataFrame:
    """Weekly upload, download and total per address, rolled up from the daily summary."""
    return ops.traffic_weekly(ops.traffic_daily(_hourly(spark, base)))


def _top(spark: SparkSession, base: str, period: str, metric: str) -> DataFrame:
    summary = traffic_summaries(_flows(spark, base, ["ts", "sip", "dip", "netbyte"]))[period]
    return ops.top_traffic(summary, period, metric)


def top_hourly_download(spark: SparkSession, base: str) -> DataFrame:
    """The ten (ip, hour) rows with the largest download, ranked."""
    return _top(spark, base, "hour", "download")


def top_hourly_upload(spark: SparkSession, base: str) -> DataFrame:
    """The ten (ip, hour) rows with the largest upload, ranked."""
    return _top(spark, base, "hour", "upload")


def top_hourly_total(spark: SparkSession, base: str) -> DataFrame:
    """The ten (ip, hour) rows with the largest total, ranked."""
    return _top(spark, base, "hour", "total")


def top_daily_download(spark: SparkSession, base: str) -> DataFrame:
    """The ten (ip, day) rows with the largest download, ranked."""
    return _top(spark, base, "day", "download")


def top_daily_upload(spark: SparkSession, base: str) -> DataFrame:
    """The ten (ip, day) rows with the largest upload, ranked."""
    return _top(spark, base, "day", "upload")


def top_daily_total(spark: SparkSession, base: str) -> DataFrame:
    """The ten (ip, day) rows with the largest total, ranked."""
    return _top(spark, base, "day", "total")


def top_weekly_download(spark: SparkSession, base: str) -> DataFrame:
    """The ten (ip, week) rows with the largest download, ranked."""
    return _top(spark, base, "week", "download")


def top_weekly_upload(spark: SparkSession, base: str) -> DataFrame:
    """The ten (ip, week) rows with the largest upload, ranked."""
    return _top(spark, base, "week", "upload")


def top_weekly_total(spark: SparkSession, base: str) -> DataFrame:
    """The ten (ip, week) rows with the largest total, ranked."""
    return _top(spark, base, "week", "total")


def hourly_by_download_ordered(spark: SparkSession, base: str) -> DataFrame:
    """The ordered hourly summary, written in order and read back with its positions."""
    out = scratch_path(spark, "hourly_by_download_ordered")
    run_hourly_by_download_ordered(spark, table_path(base, "flow_records"), out)
    schema = [("pos", "bigint"), ("ip", "string"), ("hour", "bigint"), ("upload", "bigint"), ("download", "bigint"), ("total", "bigint")]
    return read_typed_tsv(spark, out, schema)


def traffic_report(spark: SparkSession, base: str) -> DataFrame:
    """The twelve stored outputs read back, labelled by report."""
    root = scratch_path(spark, "traffic_report")
    run_traffic_report(spark, table_path(base, "flow_records"), root)
    rows = spark.read.text(root).select("report", F.split("value", "\t", -1).alias("f"))
    is_top = F.col("report").startswith("top_")
    first = F.when(is_top, 1).otherwise(0)

    def field(i: int) -> Column:
        return F.nullif(F.element_at("f", first + F.lit(i + 1)), F.lit(""))

    return rows.select(
        "report",
        F.when(is_top, lenient_cast(F.col("f")[0], "int")).cast("int").alias("rank"),
        field(0).alias("ip"),
        lenient_cast(field(1), "bigint").alias("period"),
        lenient_cast(field(2), "bigint").alias("upload"),
        lenient_cast(field(3), "bigint").alias("download"),
        lenient_cast(field(4), "bigint").alias("total"),
    )


def flow_validation(spark: SparkSession, base: str) -> DataFrame:
    """Validation outcome per record, read back from the clean and quarantine partitions."""
    stored = run_flow_validation(spark, table_path(base, "flow_records"), scratch_path(spark, "flow_validation"))
    return stored.select("seq", (F.col("outcome") == "clean").alias("valid"), "reason")


def flow_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One row per group of re-exported copies: the first export's ``seq`` and the number of copies, read back from the stored table."""
    out = scratch_path(spark, "flow_dedup")
    run_flow_dedup(spark, table_path(base, "flow_records"), out)
    return spark.read.parquet(out).select("seq", "copies")


def clean_traffic_load(spark: SparkSession, base: str) -> DataFrame:
    """Trusted hourly, daily and weekly traffic per address, read back from the loaded tables."""
    paths = run_clean_traffic_load(spark, table_path(base, "flow_records"), scratch_path(spark, "clean_traffic_load"))
    stored = spark.read.schema(TRAFFIC_TABLE_SCHEMA).parquet(paths["traffic"])
    return stored.select("grain", "ip", "period", "upload", "download", "total")


def sustained_bandwidth(spark: SparkSession, base: str) -> DataFrame:
    """The 95th-percentile bandwidth of each address per week over trusted records."""
    return ops.sustained_bandwidth(ops.trusted_flows(ops.flow_validation(_flows(spark, base))))


def capture_flow_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Bytes each address sent per day by the capture and by the flow exports, to find what one of them missed."""
    return ops.capture_flow_reconciliation(_packets(spark, base), _flows(spark, base))


def flow_bytes_by_port_pair(spark: SparkSession, base: str) -> DataFrame:
    """Flows and bytes per source and destination port per epoch day."""
    return ops.flow_bytes_by_port_pair(_flows(spark, base, ["ts", "sport", "dport", "netbyte"]))


def late_flow_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per export date: records, late records, records without a time and the largest delay."""
    return ops.late_flow_summary(_flows(spark, base, ["exported_at", "ts"]))


def traffic_by_protocol_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Flows and bytes per transport protocol per epoch hour."""
    return ops.traffic_by_protocol_hourly(_flows(spark, base, ["ts", "l4proto", "netbyte"]))


def port_traffic_daily(spark: SparkSession, base: str) -> DataFrame:
    """Flows and bytes per destination port per epoch day."""
    return ops.port_traffic_daily(_flows(spark, base, ["ts", "dport", "netbyte"]))


def host_pair_bytes(spark: SparkSession, base: str) -> DataFrame:
    """Traffic matrix: flows and bytes per (source, destination) address pair."""
    return ops.host_pair_bytes(_flows(spark, base, ["sip", "dip", "netbyte"]))


def distinct_peers_per_host(spark: SparkSession, base: str) -> DataFrame:
    """Number of distinct destinations and of flows per source address."""
    return ops.distinct_peers_per_host(_flows(spark, base, ["sip", "dip"]))


def traffic_anomaly_hours(spark: SparkSession, base: str) -> DataFrame:
    """Hours in which an address moved far more than its usual hourly total."""
    return ops.traffic_anomaly_hours(_hourly(spark, base))


def approx_distinct_peers(spark: SparkSession, base: str) -> DataFrame:
    """Estimated number of distinct destinations per source address."""
    return ops.approx_distinct_peers(_flows(spark, base, ["sip", "dip"]))


def flow_bytes_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of payload bytes per transport protocol."""
    return ops.flow_bytes_quantiles(_flows(spark, base, ["l4proto", "netbyte"]))


def host_traffic_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Addresses grouped by the shape of their daily traffic cycle."""
    return ops.host_traffic_clusters(_hourly(spark, base))


# ---------------------------------------------------------------- SQL statements of the same results

_PACKETS_CTE = r"""
packets AS (
  SELECT line_id,
         regexp_extract(line, '^(\d+-\d+-\d+)(?s:.)+\s(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,5})(?s:.)+\s(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,5})(?s:.)+length\s+(\d+)$',
                        ['date', 'src', 'dst', 'bytes']) AS g,
         regexp_full_match(line, '(\d+-\d+-\d+)(?s:.)+\s(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,5})(?s:.)+\s(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,5})(?s:.)+length\s+(\d+)') AS m
  FROM packet_lines),
parsed AS (
  SELECT line_id,
         CASE WHEN m THEN g.date END AS date,
         CASE WHEN m THEN g.src END AS src,
         CASE WHEN m THEN g.dst END AS dst,
         CASE WHEN m THEN TRY_CAST(g.bytes AS BIGINT) END AS bytes
  FROM packets)
"""

PARSE_PACKET_LOG_SQL = f"WITH {_PACKETS_CTE} SELECT line_id, date, src, dst, bytes FROM parsed"

BYTES_BY_SOURCE_SQL = f"WITH {_PACKETS_CTE} SELECT src, sum(bytes)::BIGINT AS bytes FROM parsed GROUP BY src"

BYTES_BY_SOURCE_ADDRESS_SQL = f"""
WITH {_PACKETS_CTE}
SELECT regexp_extract(src, '^(.*)\\.[0-9]+$', 1) AS address, sum(bytes)::BIGINT AS bytes, count(*)::BIGINT AS packets
FROM parsed WHERE src IS NOT NULL GROUP BY 1
"""

BYTES_BY_DESTINATION_SQL = f"""
WITH {_PACKETS_CTE}
SELECT dst, sum(bytes)::BIGINT AS bytes, count(*)::BIGINT AS packets FROM parsed WHERE src IS NOT NULL GROUP BY dst
"""

DAILY_BYTES_BY_SOURCE_SQL = f"""
WITH {_PACKETS_CTE}
SELECT date, regexp_extract(src, '^(.*)\\.[0-9]+$', 1) AS address, sum(bytes)::BIGINT AS bytes, count(*)::BIGINT AS packets
FROM parsed WHERE src IS NOT NULL GROUP BY 1, 2
"""

TOP_PACKET_TALKERS_SQL = f"""
WITH a AS ({BYTES_BY_SOURCE_ADDRESS_SQL})
SELECT (row_number() OVER (ORDER BY bytes DESC, address))::INTEGER AS rank, address, bytes, packets FROM a
ORDER BY bytes DESC, address LIMIT 10
"""

_HOUR = "floor(ts / 3600)::BIGINT"

FLOW_TSV_ROUND_TRIP_SQL = """
SELECT ts, sport, dport, sip, dip, l3proto, l4proto, flags, phypkt, netpkt, overhead, phybyte, netbyte FROM flow_records
"""

FLOW_PROJECTION_SQL = f"SELECT seq, {_HOUR} AS hour, sip, dip, netbyte FROM flow_records"

FLOW_TIME_BUCKETS_SQL = f"""
SELECT seq, ts, {_HOUR} AS hour, floor({_HOUR} / 24)::BIGINT AS day, floor(floor({_HOUR} / 24) / 7)::BIGINT AS week FROM flow_records
"""

HOURLY_UPLOAD_SQL = f"SELECT sip AS ip, {_HOUR} AS hour, sum(netbyte)::BIGINT AS upload FROM flow_records GROUP BY 1, 2"

HOURLY_DOWNLOAD_SQL = f"SELECT dip AS ip, {_HOUR} AS hour, sum(netbyte)::BIGINT AS download FROM flow_records GROUP BY 1, 2"

_HOURLY_CTE = f"""
up AS ({HOURLY_UPLOAD_SQL}),
down AS ({HOURLY_DOWNLOAD_SQL}),
hourly AS (
  SELECT coalesce(up.ip, down.ip) AS ip, coalesce(up.hour, down.hour) AS hour,
         coalesce(up.upload, 0)::BIGINT AS upload, coalesce(down.download, 0)::BIGINT AS download,
         (coalesce(up.upload, 0) + coalesce(down.download, 0))::BIGINT AS total
  FROM up FULL OUTER JOIN down ON up.ip = down.ip AND up.hour = down.hour),
daily AS (
  SELECT ip, floor(hour / 24)::BIGINT AS day, sum(upload)::BIGINT AS upload, sum(download)::BIGINT AS download, sum(total)::BIGINT AS total
  FROM hourly GROUP BY 1, 2),
weekly AS (
  SELECT ip, floor(day / 7)::BIGINT AS week, sum(upload)::BIGINT AS upload, sum(download)::BIGINT AS download, sum(total)::BIGINT AS total
  FROM daily GROUP BY 1, 2)
"""

TRAFFIC_HOURLY_SQL = f"WITH {_HOURLY_CTE} SELECT * FROM hourly"

TRAFFIC_DAILY_SQL = f"WITH {_HOURLY_CTE} SELECT * FROM daily"

TRAFFIC_WEEKLY_SQL = f"WITH {_HOURLY_CTE} SELECT * FROM weekly"


def _top_sql(table: str, period: str, metric: str) -> str:
    tie = ""
    if period == "hour":
        tie = ", download" if metric == "upload" else ", upload"
    order = f"{metric} DESC, ip ASC NULLS LAST, {period} ASC NULLS LAST{tie}"
    return f"""
WITH {_HOURLY_CTE}
SELECT (row_number() OVER (ORDER BY {order}))::INTEGER AS rank, ip, {period}, upload, download, total
FROM {table} ORDER BY {order} LIMIT 10
"""


TOP_HOURLY_DOWNLOAD_SQL = _top_sql("hourly", "hour", "download")
TOP_HOURLY_UPLOAD_SQL = _top_sql("hourly", "hour", "upload")
TOP_HOURLY_TOTAL_SQL = _top_sql("hourly", "hour", "total")
TOP_DAILY_DOWNLOAD_SQL = _top_sql("daily", "day", "download")
TOP_DAILY_UPLOAD_SQL = _top_sql("daily", "day", "upload")
TOP_DAILY_TOTAL_SQL = _top_sql("daily", "day", "total")
TOP_WEEKLY_DOWNLOAD_SQL = _top_sql("weekly", "week", "download")
TOP_WEEKLY_UPLOAD_SQL = _top_sql("weekly", "week", "upload")
TOP_WEEKLY_TOTAL_SQL = _top_sql("weekly", "week", "total")

HOURLY_BY_DOWNLOAD_ORDERED_SQL = f"""
WITH {_HOURLY_CTE}
SELECT row_number() OVER (ORDER BY download DESC, ip ASC NULLS LAST, hour ASC NULLS LAST, upload ASC)::BIGINT AS pos,
       ip, hour, upload, download, total
FROM hourly
"""


def _report_sql() -> str:
    parts = [
        "SELECT 'hourly' AS report, NULL::INTEGER AS rank, ip, hour AS period, upload, download, total FROM hourly",
        "SELECT 'daily', NULL::INTEGER, ip, day, upload, download, total FROM daily",
        "SELECT 'weekly', NULL::INTEGER, ip, week, upload, download, total FROM weekly",
    ]
    for table, period, grain in (("hourly", "hour", "hourly"), ("daily", "day", "daily"), ("weekly", "week", "weekly")):
        for metric in ("download", "upload", "total"):
            tie = ""
            if period == "hour":
                tie = ", download" if metric == "upload" else ", upload"
            order = f"{metric} DESC, ip ASC NULLS LAST, {period} ASC NULLS LAST{tie}"
            parts.append(
                f"SELECT * FROM (SELECT 'top_{grain}_{metric}', (row_number() OVER (ORDER BY {order}))::INTEGER, ip, {period}, upload, download, total "
                f"FROM {table} ORDER BY {order} LIMIT 10)"
            )
    return f"WITH {_HOURLY_CTE} " + "\nUNION ALL ".join(parts)


TRAFFIC_REPORT_SQL = _report_sql()

_IPV4_RE = r"((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|0[0-9]{1,2})\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|0[0-9]{1,2})"
_IPV6_FULL_RE = r"[0-9A-Fa-f]{1,4}(:[0-9A-Fa-f]{1,4}){7}"
_IPV6_COMPRESSED_RE = r"([0-9A-Fa-f]{1,4}(:[0-9A-Fa-f]{1,4}){0,6})?::([0-9A-Fa-f]{1,4}(:[0-9A-Fa-f]{1,4}){0,6})?"

FLOW_VALIDATION_SQL = f"""
WITH r AS (
  SELECT seq,
         CASE WHEN ts IS NULL THEN 'no_ts'
              WHEN sip IS NULL THEN 'no_sip'
              WHEN dip IS NULL THEN 'no_dip'
              WHEN netbyte IS NULL THEN 'no_netbyte'
              WHEN NOT (regexp_full_match(sip, '{_IPV4_RE}') OR regexp_full_match(sip, '{_IPV6_FULL_RE}') OR (regexp_full_match(sip, '{_IPV6_COMPRESSED_RE}') AND len(regexp_extract_all(sip, '[0-9A-Fa-f]{{1,4}}')) <= 7)) THEN 'bad_sip'
              WHEN NOT (regexp_full_match(dip, '{_IPV4_RE}') OR regexp_full_match(dip, '{_IPV6_FULL_RE}') OR (regexp_full_match(dip, '{_IPV6_COMPRESSED_RE}') AND len(regexp_extract_all(dip, '[0-9A-Fa-f]{{1,4}}')) <= 7)) THEN 'bad_dip'
              WHEN netbyte < 0 THEN 'negative_netbyte'
         END AS reason
  FROM flow_records)
SELECT seq, reason IS NULL AS valid, reason FROM r
"""

FLOW_DEDUP_SQL = """
SELECT min(seq) AS seq, count(*)::BIGINT AS copies FROM flow_records
GROUP BY ts, sport, dport, sip, dip, l3proto, l4proto, flags, phypkt, netpkt, overhead, phybyte, netbyte
"""

LATE_FLOW_SUMMARY_SQL = """
WITH d AS (SELECT CAST(exported_at AT TIME ZONE 'UTC' AS DATE) AS export_date,
                  epoch_us(exported_at) / 1e6 - ts AS delay, ts FROM flow_records)
SELECT export_date, count(*)::BIGINT AS records, count(*) FILTER (WHERE delay > 3600)::BIGINT AS late,
       count(*) FILTER (WHERE ts IS NULL)::BIGINT AS no_ts, max(delay) AS max_delay_s
FROM d GROUP BY export_date
"""

TRAFFIC_BY_PROTOCOL_HOURLY_SQL = f"""
SELECT {_HOUR} AS hour, l4proto, count(*)::BIGINT AS flows, sum(netbyte)::BIGINT AS bytes FROM flow_records GROUP BY 1, 2
"""

PORT_TRAFFIC_DAILY_SQL = f"""
SELECT floor({_HOUR} / 24)::BIGINT AS day, dport, count(*)::BIGINT AS flows, sum(netbyte)::BIGINT AS bytes FROM flow_records GROUP BY 1, 2
"""

HOST_PAIR_BYTES_SQL = "SELECT sip, dip, count(*)::BIGINT AS flows, sum(netbyte)::BIGINT AS bytes FROM flow_records GROUP BY sip, dip"

DISTINCT_PEERS_PER_HOST_SQL = """
SELECT sip, count(DISTINCT dip)::BIGINT AS peers, count(*)::BIGINT AS flows FROM flow_records WHERE sip IS NOT NULL GROUP BY sip
"""

TRAFFIC_ANOMALY_HOURS_SQL = f"""
WITH {_HOURLY_CTE},
s AS (SELECT ip, hour, total, count(*) OVER w AS hours, avg(total) OVER w AS mean, stddev_pop(total) OVER w AS stddev
      FROM hourly WHERE ip IS NOT NULL AND hour IS NOT NULL WINDOW w AS (PARTITION BY ip))
SELECT ip, hour, total, mean, stddev, (total - mean) / stddev AS z FROM s
WHERE hours >= 24 AND stddev > 0 AND total > mean + 3 * stddev
"""

HOURLY_PACKET_BYTES_SQL = f"""
WITH {_PACKETS_CTE}
SELECT p.date, TRY_CAST(regexp_extract(l.line, '^\\d+-\\d+-\\d+ (\\d{{2}}):', 1) AS INTEGER) AS hour,
       regexp_extract(p.src, '^(.*)\\.[0-9]+$', 1) AS address, sum(p.bytes)::BIGINT AS bytes, count(*)::BIGINT AS packets
FROM parsed p JOIN packet_lines l USING (line_id)
WHERE p.src IS NOT NULL GROUP BY 1, 2, 3
"""

FLOW_BYTES_BY_PORT_PAIR_SQL = """
SELECT floor(floor(ts / 3600) / 24)::BIGINT AS day, sport, dport, count(*)::BIGINT AS flows, sum(netbyte)::BIGINT AS bytes
FROM flow_records GROUP BY ALL
"""

_TRUSTED_CTE = f"""
checked AS ({FLOW_VALIDATION_SQL}),
kept AS (
  SELECT DISTINCT ts, sport, dport, sip, dip, l3proto, l4proto, flags, phypkt, netpkt, overhead, phybyte, netbyte
  FROM flow_records WHERE seq IN (SELECT seq FROM checked WHERE valid)),
sides AS (SELECT sip AS ip, ts, netbyte AS up, 0 AS down FROM kept UNION ALL SELECT dip, ts, 0, netbyte FROM kept)
"""

CLEAN_TRAFFIC_LOAD_SQL = f"""
WITH {_TRUSTED_CTE},
grains AS (SELECT * FROM (VALUES ('hourly', 3600), ('daily', 86400), ('weekly', 604800)) AS g(grain, seconds))
SELECT grain, ip, floor(ts / seconds)::BIGINT AS period, sum(up)::BIGINT AS upload, sum(down)::BIGINT AS download, (sum(up) + sum(down))::BIGINT AS total
FROM sides, grains GROUP BY ALL
"""

SUSTAINED_BANDWIDTH_SQL = f"""
WITH {_TRUSTED_CTE},
samples AS (SELECT ip, floor(ts / 300)::BIGINT AS sample, sum(up) AS up, sum(down) AS down FROM sides GROUP BY ALL),
weeks AS (
  SELECT ip, floor(sample / 2016)::BIGINT AS week, coalesce(list(up ORDER BY up DESC)[101], 0)::BIGINT AS upload_p95,
         coalesce(list(down ORDER BY down DESC)[101], 0)::BIGINT AS download_p95
  FROM samples GROUP BY ALL)
SELECT *, greatest(upload_p95, download_p95) * 8 / 300 AS bits_per_second FROM weeks
"""

CAPTURE_FLOW_RECONCILIATION_SQL = f"""
WITH {_PACKETS_CTE},
c AS (SELECT date AS day, regexp_extract(src, '^(.*)\\.[0-9]+$', 1) AS ip, sum(coalesce(bytes, 0))::BIGINT AS capture_bytes FROM parsed WHERE src IS NOT NULL GROUP BY ALL),
d AS (SELECT DISTINCT ts, sport, dport, sip, dip, l3proto, l4proto, flags, phypkt, netpkt, overhead, phybyte, netbyte FROM flow_records),
f AS (SELECT strftime(make_timestamp(ts * 1000000), '%Y-%m-%d') AS day, sip AS ip, sum(coalesce(netbyte, 0))::BIGINT AS flow_bytes FROM d WHERE ts IS NOT NULL AND sip IS NOT NULL GROUP BY ALL)
SELECT day, ip, capture_bytes, flow_bytes, coalesce(flow_bytes, 0) - coalesce(capture_bytes, 0) AS diff FROM c FULL JOIN f USING (day, ip)
"""
