"""Jobs over the ``packet_lines`` and ``flow_records`` tables that follow addresses through time.

Each function of ``(spark, base)`` returns one job's result; the ``*_SQL``
constants state the same results in DuckDB SQL over views named after the
tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import timelines as ops
from sluice.sources.tables import flow_records, packet_lines


def capture_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Who talked to whom in the capture, from when to when, and how many bytes went each way."""
    return ops.sessions(ops.timed_packets(packet_lines(spark, base)))


def peak_open_sessions(spark: SparkSession, base: str) -> DataFrame:
    """The most sessions each address had open at once, to plan connection limits."""
    return ops.peak_open_sessions(capture_sessions(spark, base))


def last_flow_before_packet(spark: SparkSession, base: str) -> DataFrame:
    """For each captured packet the latest flow known from its address, to find where the exports fell silent."""
    return ops.last_flow_before(ops.timed_packets(packet_lines(spark, base)), flow_records(spark, base, ["seq", "ts", "sip"]))


def peak_fan_out(spark: SparkSession, base: str) -> DataFrame:
    """The most endpoints each source contacted within one minute, to find port and network scans."""
    return ops.peak_fan_out(flow_records(spark, base, ["ts", "sip", "dip", "dport"]))


_PACKETS_SQL = r"""
matched AS (
  SELECT line_id, line, regexp_extract(line, '^(\d+-\d+-\d+)(?s:.)+\s(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,5})(?s:.)+\s(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,5})(?s:.)+length\s+(\d+)$',
                                       ['date', 'src', 'dst', 'bytes']) AS g
  FROM packet_lines),
packets AS (
  SELECT line_id, regexp_replace(g.src, '\.[0-9]+$', '') AS src, regexp_replace(g.dst, '\.[0-9]+$', '') AS dst,
         coalesce(TRY_CAST(g.bytes AS BIGINT), 0) AS bytes, epoch_us(TRY_CAST(line[1:26] AS TIMESTAMP)) AS t
  FROM matched
  WHERE g.src <> '' AND regexp_matches(line, '^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{6}') AND TRY_CAST(line[1:26] AS TIMESTAMP) IS NOT NULL)
"""

_SESSIONS_SQL = f"""
{_PACKETS_SQL},
gaps AS (
  SELECT least(src, dst) AS host_a, greatest(src, dst) AS host_b, t, bytes, src <= dst AS forward,
         t - lag(t) OVER (PARTITION BY least(src, dst), greatest(src, dst) ORDER BY t) AS gap
  FROM packets),
numbered AS (
  SELECT *, sum(CASE WHEN gap > 1800000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY host_a, host_b ORDER BY t RANGE UNBOUNDED PRECEDING) AS number
  FROM gaps),
sessions AS (
  SELECT host_a, host_b, min(t) AS started, max(t) AS ended, count(*) AS packets,
         sum(CASE WHEN forward THEN bytes ELSE 0 END)::BIGINT AS bytes_ab,
         sum(CASE WHEN forward THEN 0 ELSE bytes END)::BIGINT AS bytes_ba
  FROM numbered GROUP BY host_a, host_b, number)
"""

CAPTURE_SESSIONS_SQL = f"WITH {_SESSIONS_SQL} SELECT * FROM sessions"

PEAK_OPEN_SESSIONS_SQL = f"""
WITH {_SESSIONS_SQL},
each AS (
  SELECT host_a AS address, started, ended FROM sessions
  UNION ALL
  SELECT host_b, started, ended FROM sessions WHERE host_a <> host_b),
levels AS (
  SELECT x.address, x.started AS t, count(*) AS level
  FROM (SELECT DISTINCT address, started FROM each) x
  JOIN each y ON x.address = y.address AND y.started <= x.started AND x.started <= y.ended
  GROUP BY x.address, x.started),
totals AS (SELECT address, count(*) AS sessions FROM each GROUP BY address)
SELECT address, any_value(sessions)::BIGINT AS sessions, max(level)::BIGINT AS peak, arg_min(t, (-level, t))::BIGINT AS peak_at
FROM levels JOIN totals USING (address) GROUP BY address
"""

LAST_FLOW_BEFORE_PACKET_SQL = f"""
WITH {_PACKETS_SQL},
flows AS (SELECT sip, ts, min(seq) AS seq FROM flow_records WHERE sip IS NOT NULL AND ts IS NOT NULL GROUP BY sip, ts)
SELECT line_id, src AS address, seq, t // 1000000 - ts AS silent_s
FROM packets ASOF LEFT JOIN flows ON src = sip AND t // 1000000 >= ts
"""

PEAK_FAN_OUT_SQL = """
WITH contacts AS (
  SELECT DISTINCT sip, dip, dport, ts FROM flow_records
  WHERE sip IS NOT NULL AND dip IS NOT NULL AND dport IS NOT NULL AND ts IS NOT NULL),
spans AS (
  SELECT x.sip, x.ts, count(DISTINCT (y.dip, y.dport)) AS endpoints
  FROM (SELECT DISTINCT sip, ts FROM contacts) x JOIN contacts y ON x.sip = y.sip AND y.ts BETWEEN x.ts AND x.ts + 59
  GROUP BY x.sip, x.ts)
SELECT sip, max(endpoints)::BIGINT AS endpoints, arg_min(ts, (-endpoints, ts))::BIGINT AS started FROM spans GROUP BY sip
"""
