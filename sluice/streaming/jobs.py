"""Continuously maintained results over tables that arrive as streams of files.

Running totals live in Structured Streaming's own state, which its checkpoint
restores after a stop. Each micro-batch writes the totals it changed to its
own partition ``totals/batch=<id>``. A batch that is run again after a failure
has the same id and the same files, so it replaces that partition by the same
rows: nothing is lost or counted twice. The current value of a key is the one
of the latest batch that changed it, so a batch costs what it changes, not
what the table holds. Records that are set aside go to a second query's file
sink over the same source.

Layout under a job's ``root`` folder: ``checkpoint/`` (progress and state),
``totals/`` and, where a job sets records aside, ``quarantine/`` or ``late/``
with ``checkpoint-aside/``. For state larger than memory set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider.

Batch merges store each batch's own sums in the partition of that batch and
add them up when read, so they too can be repeated and come in any order.

The ``(spark, base)`` query functions at the end run a job over a whole
table with an available-now trigger and return the stored result.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.functions.time import epoch_hour, epoch_seconds, utc_date
from sluice.operators import graph as graph_ops
from sluice.operators import text as text_ops
from sluice.operators import traffic as traffic_ops
from sluice.session import scratch_path
from sluice.sources.tables import table_path

WORD_TOTALS = "word string, n bigint"
FOLLOWER_TOTALS = "id bigint, followers bigint"
SOURCE_TOTALS = "src string, bytes bigint"
HOURLY_TOTALS = "ip string, hour bigint, closes timestamp, upload bigint, download bigint, exported double"

# A record is kept by the streaming hourly summary only if it was exported
# no later than this many seconds after the end of its hour.
HOUR_GRACE_S = 7200
# How far behind the latest export a file may be and still be counted.
LATE_FILES_S = 86_400

# Schemas of the inputs, for landing folders that are still empty when a stream starts.
SOURCE_SCHEMAS = {
    "corpus_lines": "line_id bigint, file string, line_no int, line string",
    "follow_lines": "line string",
    "packet_lines": "line_id bigint, line string",
    "flow_records": (
        "seq bigint, exported_at timestamp, ts bigint, sport string, dport string, sip string, dip string, "
        "l3proto string, l4proto string, flags string, phypkt string, netpkt string, overhead string, "
        "phybyte string, netbyte bigint"
    ),
}


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None, schema: str | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files at ``path`` (a folder or a single file).

    Without ``schema`` the schema is read from the files already there.
    """
    schema = schema or spark.read.parquet(path).schema
    source = path if _is_dir(spark, path) else f"{os.path.dirname(path.rstrip('/'))}/{{{os.path.basename(path.rstrip('/'))}}}"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


class Job:
    """The streaming queries of one job: its totals and, where it sets records aside, those."""

    def __init__(self, *queries: StreamingQuery) -> None:
        self.queries = queries

    def awaitTermination(self) -> None:
        """Wait until every query has ended; the first failure is raised."""
        for query in self.queries:
            query.awaitTermination()


def _write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    rows.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    schema = f"{schema}, batch bigint"
    return spark.read.schema(schema).parquet(path) if _is_dir(spark, path) else spark.createDataFrame([], schema)


def _trigger(available_now: bool) -> dict:
    return {"availableNow": True} if available_now else {"processingTime": "30 seconds"}


def _keep_totals(totals: DataFrame, root: str, available_now: bool) -> StreamingQuery:
    """Run an aggregation of a stream and store what each batch changes."""
    writer = totals.writeStream.outputMode("update").foreachBatch(lambda rows, batch_id: _write_batch(rows, f"{root}/totals", batch_id))
    return writer.option("checkpointLocation", f"{root}/checkpoint").trigger(**_trigger(available_now)).start()


def _set_aside(rows: DataFrame, root: str, name: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", f"{root}/{name}")
    return writer.option("checkpointLocation", f"{root}/checkpoint-aside").trigger(**_trigger(available_now)).start()


def current_totals(spark: SparkSession, root: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """The latest totals of each key that a stream has stored under ``root``."""
    rows = _read_batches(spark, f"{root}/totals", schema)
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("v")).select(*keys, "v.*")


# ---------------------------------------------------------------- word count


def start_word_count(spark: SparkSession, source: str, root: str, available_now: bool = True, max_files_per_trigger: int | None = None, schema: str | None = None) -> Job:
    """Keep ``word, n`` over whitespace tokens of the lines arriving under ``source``."""
    lines = read_stream(spark, source, max_files_per_trigger, schema)
    return Job(_keep_totals(text_ops.word_count(lines), root, available_now))


def word_count_table(spark: SparkSession, root: str) -> DataFrame:
    """The current word counts of a word-count stream."""
    return current_totals(spark, root, WORD_TOTALS, ["word"])


# ---------------------------------------------------------------- follower counts


def start_follower_counts(spark: SparkSession, source: str, root: str, available_now: bool = True, max_files_per_trigger: int | None = None, schema: str | None = None) -> Job:
    """Keep follower counts over follower records arriving under ``source``; bad ones go to ``quarantine/``."""
    parsed = graph_ops.parse_follow_lines(read_stream(spark, source, max_files_per_trigger, schema), keep=("line",))
    good, bad = graph_ops.split_edges(parsed)
    return Job(_keep_totals(graph_ops.follower_counts(good), root, available_now), _set_aside(bad, root, "quarantine", available_now))


def follower_counts_table(spark: SparkSession, root: str) -> DataFrame:
    """The current follower counts of a follower-count stream."""
    return current_totals(spark, root, FOLLOWER_TOTALS, ["id"])


def merge_follower_batch(root: str, lines: DataFrame, batch_id: int) -> None:
    """Merge one batch of raw follower records into the follower counts stored under ``root``.

    Good records are counted per account into the batch's own partition of
    ``counts/``, bad ones go to that of ``quarantine/``. Applying a batch
    again replaces both, so it never counts twice, whatever came in between.
    """
    good, bad = graph_ops.split_edges(graph_ops.parse_follow_lines(lines, keep=("line",)))
    _write_batch(bad, f"{root}/quarantine", batch_id)
    _write_batch(graph_ops.follower_counts(good), f"{root}/counts", batch_id)


def merged_follower_counts(spark: SparkSession, root: str) -> DataFrame:
    """Follower counts over all merged batches."""
    return _read_batches(spark, f"{root}/counts", FOLLOWER_TOTALS).groupBy("id").agg(F.sum("followers").alias("followers"))


# ---------------------------------------------------------------- bytes by source


def start_bytes_by_source(spark: SparkSession, source: str, root: str, available_now: bool = True, max_files_per_trigger: int | None = None, schema: str | None = None) -> Job:
    """Keep bytes per source endpoint over capture lines arriving under ``source``; unmatched lines go to ``quarantine/``."""
    parsed = traffic_ops.parse_packet_log(read_stream(spark, source, max_files_per_trigger, schema), keep=("line",))
    totals = traffic_ops.bytes_by_source(traffic_ops.matched(parsed))
    unmatched = parsed.where(F.col("src").isNull()).select("line_id", "line")
    return Job(_keep_totals(totals, root, available_now), _set_aside(unmatched, root, "quarantine", available_now))


def bytes_by_source_table(spark: SparkSession, root: str) -> DataFrame:
    """The current bytes per source endpoint of a capture stream."""
    return current_totals(spark, root, SOURCE_TOTALS, ["src"])


# ---------------------------------------------------------------- hourly traffic


def _directed(flows: DataFrame, *keep: Column | str) -> DataFrame:
    """Each flow as upload of its source and as download of its destination; null netbyte counts as 0, null ip is skipped."""
    nb, none = F.coalesce(F.col("netbyte"), F.lit(0)), F.lit(0).cast("bigint")
    sides = F.array(
        F.struct(F.col("sip").alias("ip"), nb.alias("up"), none.alias("down")),
        F.struct(F.col("dip").alias("ip"), none.alias("up"), nb.alias("down")),
    )
    return flows.select(*keep, epoch_hour("ts").alias("hour"), F.inline(sides)).where(F.col("ip").isNotNull())


def _closes(hour: Column) -> Column:
    """Epoch seconds after whose export an hour can no longer change."""
    return (hour + 1) * 3600 + HOUR_GRACE_S


def start_hourly_traffic(spark: SparkSession, source: str, root: str, available_now: bool = True, max_files_per_trigger: int | None = None, schema: str | None = None) -> Job:
    """Hourly upload and download per address over flow records arriving in export order.

    A record is dropped to ``late/`` when its ``ts`` is null or it was
    exported more than two hours after the end of its hour. An hour leaves
    the state when it can no longer change, even if files are up to a day out
    of order. That follows from a watermark on the hours' closing times; the
    few records from the future must not move it, so their hours never close.
    """
    flows = read_stream(spark, source, max_files_per_trigger, schema)
    exported, closes = epoch_seconds("exported_at"), _closes(epoch_hour("ts"))
    dropped = F.coalesce(exported > closes, F.lit(True))
    late = flows.where(dropped).select("seq", "ts", "exported_at")
    timed = flows.where(~dropped).withColumn("closes", F.when(F.col("ts") <= exported, F.timestamp_seconds(closes)))
    # An hour closes at most three hours after the export of a record in it.
    timed = timed.withWatermark("closes", f"{3600 + HOUR_GRACE_S + LATE_FILES_S} seconds")
    totals = _directed(timed, "closes", exported.alias("exported")).groupBy("ip", "hour", "closes").agg(
        F.sum("up").alias("upload"), F.sum("down").alias("download"), F.max("exported").alias("exported")
    )
    return Job(_keep_totals(totals, root, available_now), _set_aside(late, root, "late", available_now))


def _summed_hours(rows: DataFrame) -> DataFrame:
    summed = rows.groupBy("ip", "hour").agg(F.sum("upload").alias("upload"), F.sum("download").alias("download"))
    return summed.withColumn("total", F.col("upload") + F.col("download"))


def hourly_traffic_table(spark: SparkSession, root: str, final: bool = False) -> DataFrame:
    """Current totals per address and hour; with ``final`` only of hours that can no longer change."""
    rows = current_totals(spark, root, HOURLY_TOTALS, ["ip", "hour", "closes"])
    if final:
        latest = rows.agg(F.max("exported").alias("latest"))
        rows = rows.join(F.broadcast(latest), _closes(F.col("hour")) < F.col("latest"))
    return _summed_hours(rows)


def merge_hourly_traffic(flows: DataFrame, root: str) -> None:
    """Merge flow records into the hourly traffic stored under ``root``, by UTC export date.

    ``flows`` holds all records of one or more export dates. Their sums per
    address and hour replace the partitions of these dates, so a date can be
    loaded again after a failure, and in any order. Records without ``ts``
    are left out.
    """
    rows = _directed(flows.where(F.col("ts").isNotNull()), utc_date("exported_at").alias("export_date"))
    sums = rows.groupBy("export_date", "ip", "hour").agg(F.sum("up").alias("upload"), F.sum("down").alias("download"))
    sums.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("export_date").parquet(root)


def merged_hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Hourly traffic per address over all merged export dates."""
    return _summed_hours(spark.read.schema("ip string, hour bigint, upload bigint, download bigint, export_date date").parquet(root))


# ---------------------------------------------------------------- queries


def streaming_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Word counts maintained by a stream over the corpus table."""
    root = scratch_path(spark, "streaming_word_count")
    start_word_count(spark, table_path(base, "corpus_lines"), root).awaitTermination()
    return word_count_table(spark, root)


def streaming_follower_counts(spark: SparkSession, base: str) -> DataFrame:
    """Follower counts maintained by a stream over the follower records."""
    root = scratch_path(spark, "streaming_follower_counts")
    start_follower_counts(spark, table_path(base, "follow_lines"), root).awaitTermination()
    return follower_counts_table(spark, root)


def streaming_bytes_by_source(spark: SparkSession, base: str) -> DataFrame:
    """Bytes per source endpoint maintained by a stream over the capture lines."""
    root = scratch_path(spark, "streaming_bytes_by_source")
    start_bytes_by_source(spark, table_path(base, "packet_lines"), root).awaitTermination()
    return bytes_by_source_table(spark, root)


def streaming_hourly_traffic(spark: SparkSession, base: str) -> DataFrame:
    """Hourly traffic per address maintained by a stream over the flow records, late records dropped."""
    root = scratch_path(spark, "streaming_hourly_traffic")
    start_hourly_traffic(spark, table_path(base, "flow_records"), root).awaitTermination()
    return hourly_traffic_table(spark, root)


def traffic_hourly_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Hourly traffic per address built by merging each export date's records into a stored table."""
    root = scratch_path(spark, "traffic_hourly_upsert")
    merge_hourly_traffic(spark.read.parquet(table_path(base, "flow_records")).select("exported_at", "ts", "sip", "dip", "netbyte"), root)
    return merged_hourly_traffic(spark, root)


# ---------------------------------------------------------------- SQL statements of the same results

STREAMING_WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM corpus_lines)
GROUP BY word
"""

STREAMING_BYTES_BY_SOURCE_SQL = r"""
WITH g AS (
  SELECT regexp_extract(line, '^(\d+-\d+-\d+)(?s:.)+\s(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,5})(?s:.)+\s(\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,5})(?s:.)+length\s+(\d+)$',
                        ['date', 'src', 'dst', 'bytes']) AS g
  FROM packet_lines)
SELECT g.src AS src, sum(TRY_CAST(g.bytes AS BIGINT))::BIGINT AS bytes FROM g WHERE g.src <> '' GROUP BY g.src
"""

_DIRECTED_SQL = """
rows AS (
  SELECT floor(ts / 3600)::BIGINT AS hour, sip AS ip, coalesce(netbyte, 0) AS up, 0 AS down FROM kept
  UNION ALL
  SELECT floor(ts / 3600)::BIGINT, dip, 0, coalesce(netbyte, 0) FROM kept)
SELECT ip, hour, sum(up)::BIGINT AS upload, sum(down)::BIGINT AS download, (sum(up) + sum(down))::BIGINT AS total
FROM rows WHERE ip IS NOT NULL GROUP BY ip, hour
"""

STREAMING_HOURLY_TRAFFIC_SQL = f"""
WITH kept AS (
  SELECT * FROM flow_records
  WHERE ts IS NOT NULL AND epoch_us(exported_at) / 1e6 <= (floor(ts / 3600) + 1) * 3600 + {HOUR_GRACE_S}),
{_DIRECTED_SQL}
"""

TRAFFIC_HOURLY_UPSERT_SQL = f"""
WITH kept AS (SELECT * FROM flow_records WHERE ts IS NOT NULL),
{_DIRECTED_SQL}
"""
