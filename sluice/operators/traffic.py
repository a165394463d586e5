"""Network-traffic analytics over packet-capture lines and flow records.

Packet lines are given a schema by one whole-line pattern. Flow records are
summarised per address and epoch hour, then rolled up to days and weeks from
the finer grain, with global top-k reports on each grain. All aggregates
pre-aggregate on the map side; a single address with a large share of the
records costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.parsing import full_match
from sluice.functions.time import epoch_day_of_hour, epoch_hour, epoch_seconds, epoch_week_of_day, floor_div, utc_date
from sluice.operators.relational import top_k, with_global_position

# Capture-line pattern (the whole line must match). An endpoint is a dotted
# IPv4 address followed by a dotted port. Groups: date, source endpoint,
# destination endpoint, length.
ENDPOINT = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,5}"
PACKET_LINE = rf"(\d+-\d+-\d+).+\s({ENDPOINT}).+\s({ENDPOINT}).+length\s+(\d+)"

# Well-formed address text: dotted IPv4 with four numbers 0-255, or IPv6 hex
# groups (1 to 4 hex digits, any case) with at most one "::".
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|0[0-9]{1,2})"
IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_HEX = r"[0-9A-Fa-f]{1,4}"
IPV6_FULL = rf"{_HEX}(?::{_HEX}){{7}}"
IPV6_COMPRESSED = rf"(?:{_HEX}(?::{_HEX}){{0,6}})?::(?:{_HEX}(?::{_HEX}){{0,6}})?"

METRICS = ("download", "upload", "total")


# ---------------------------------------------------------------- packets


def parse_packet_log(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(line_id, date, src, dst, bytes)``; a line that does not match gives nulls.

    One match test and one rewrite of the line into tab-separated groups
    replace four separate extractions. Columns named in ``keep`` are carried
    through after the parsed ones.
    """
    pattern = "(?s)" + full_match(PACKET_LINE)
    matched = F.col("line").rlike(pattern)
    groups = F.split(F.regexp_replace("line", pattern, "$1\t$2\t$3\t$4"), "\t")
    parsed = lines.select("line_id", F.when(matched, groups).alias("g"), *keep)
    return parsed.select(
        "line_id",
        F.col("g")[0].alias("date"),
        F.col("g")[1].alias("src"),
        F.col("g")[2].alias("dst"),
        F.col("g")[3].try_cast("bigint").alias("bytes"),
        *keep,
    )


def endpoint_address(endpoint: Column | str) -> Column:
    """The address of an ``a.b.c.d.port`` endpoint: its first four dotted numbers."""
    return F.substring_index(F.col(endpoint) if isinstance(endpoint, str) else endpoint, ".", 4)


def bytes_by_source(packets: DataFrame) -> DataFrame:
    """``(src, bytes)`` per source endpoint; unmatched lines form the null group."""
    return packets.groupBy("src").agg(F.sum("bytes").alias("bytes"))


def matched(packets: DataFrame) -> DataFrame:
    """Capture lines that matched the pattern."""
    return packets.where(F.col("src").isNotNull())


def bytes_by_source_address(packets: DataFrame) -> DataFrame:
    """``(address, bytes, packets)`` over matched lines, ports merged."""
    return (
        matched(packets)
        .groupBy(endpoint_address("src").alias("address"))
        .agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("packets"))
    )


def bytes_by_destination(packets: DataFrame) -> DataFrame:
    """``(dst, bytes, packets)`` over matched lines."""
    return matched(packets).groupBy("dst").agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("packets"))


def daily_bytes_by_source(packets: DataFrame) -> DataFrame:
    """``(date, address, bytes, packets)`` over matched lines."""
    return (
        matched(packets)
        .groupBy("date", endpoint_address("src").alias("address"))
        .agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("packets"))
    )


def hourly_packet_bytes(lines: DataFrame) -> DataFrame:
    """Bytes and packets per source address per capture hour (date and hour of the line's time).

    Only lines that match the capture pattern count; the hour is the two
    digits after the date.
    """
    parsed = parse_packet_log(lines, keep=("line",))
    hour = F.regexp_extract("line", r"\A\d+-\d+-\d+ (\d{2}):", 1)
    rows = matched(parsed).select("date", F.nullif(hour, F.lit("")).cast("int").alias("hour"), endpoint_address("src").alias("address"), "bytes")
    return rows.groupBy("date", "hour", "address").agg(F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("packets"))


def top_packet_talkers(by_address: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` source addresses with the most bytes, ties broken by address."""
    return top_k(by_address, [F.desc("bytes"), F.asc("address")], k).select("rank", "address", "bytes", "packets")


# ---------------------------------------------------------------- flows


def flow_time_buckets(flows: DataFrame) -> DataFrame:
    """``(seq, ts, hour, day, week)`` epoch buckets of each flow."""
    hour = epoch_hour("ts")
    day = epoch_day_of_hour(hour)
    return flows.select("seq", "ts", hour.alias("hour"), day.alias("day"), epoch_week_of_day(day).alias("week"))


def flow_projection(flows: DataFrame) -> DataFrame:
    """The four fields the traffic reports use, with the epoch hour."""
    return flows.select("seq", epoch_hour("ts").alias("hour"), "sip", "dip", "netbyte")


def hourly_upload(flows: DataFrame) -> DataFrame:
    """``(ip, hour, upload)``: bytes per source address per hour; null keys are groups of their own."""
    return flows.groupBy(F.col("sip").alias("ip"), epoch_hour("ts").alias("hour")).agg(F.sum("netbyte").alias("upload"))


def hourly_download(flows: DataFrame) -> DataFrame:
    """``(ip, hour, download)``: bytes per destination address per hour; null keys are groups of their own."""
    return flows.groupBy(F.col("dip").alias("ip"), epoch_hour("ts").alias("hour")).agg(F.sum("netbyte").alias("download"))


def _directed(flows: DataFrame) -> DataFrame:
    """Each flow twice: as upload of its source and as download of its destination."""
    hour = epoch_hour("ts")
    sides = F.array(
        F.struct(F.col("sip").alias("ip"), F.col("netbyte").alias("up"), F.lit(None).cast("bigint").alias("down"), F.lit("u").alias("side")),
        F.struct(F.col("dip").alias("ip"), F.lit(None).cast("bigint").alias("up"), F.col("netbyte").alias("down"), F.lit("d").alias("side")),
    )
    return flows.select(hour.alias("hour"), F.inline(sides))


def traffic_hourly(flows: DataFrame) -> DataFrame:
    """``(ip, hour, upload, download, total)``: the full outer join of the two hourly summaries.

    Computed in one aggregation instead of two aggregations and a join: each
    flow contributes an upload row for its source and a download row for its
    destination, and both are summed per ``(ip, hour)`` in the same shuffle.
    A key with a null part never matches the other side, so such groups keep
    their side in the grouping key and stay separate rows, exactly as the
    join would leave them. Measures default to 0.
    """
    d = _directed(flows)
    unmatched_side = F.when(F.col("ip").isNull() | F.col("hour").isNull(), F.col("side"))
    grouped = d.groupBy("ip", "hour", unmatched_side.alias("side")).agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    up = F.coalesce("up", F.lit(0)).cast("bigint")
    down = F.coalesce("down", F.lit(0)).cast("bigint")
    return grouped.select("ip", "hour", up.alias("upload"), down.alias("download"), (up + down).alias("total"))


def join_hourly(upload: DataFrame, download: DataFrame) -> DataFrame:
    """Full outer join of stored hourly upload and download summaries on ``(ip, hour)``."""
    j = upload.join(download, (upload["ip"] == download["ip"]) & (upload["hour"] == download["hour"]), "full")
    up = F.coalesce(upload["upload"], F.lit(0))
    down = F.coalesce(download["download"], F.lit(0))
    return j.select(
        F.coalesce(upload["ip"], download["ip"]).alias("ip"),
        F.coalesce(upload["hour"], download["hour"]).alias("hour"),
        up.alias("upload"),
        down.alias("download"),
        (up + down).alias("total"),
    )


def _roll_up(summary: DataFrame, period: Column, name: str) -> DataFrame:
    return summary.groupBy("ip", period.alias(name)).agg(
        F.sum("upload").alias("upload"), F.sum("download").alias("download"), F.sum("total").alias("total")
    )


def traffic_daily(hourly: DataFrame) -> DataFrame:
    """Roll the hourly summary up to epoch days."""
    return _roll_up(hourly, epoch_day_of_hour("hour"), "day")


def traffic_weekly(daily: DataFrame) -> DataFrame:
    """Roll the daily summary up to epoch weeks (weeks start on Thursday)."""
    return _roll_up(daily, epoch_week_of_day("day"), "week")


def traffic_order(metric: str, period: str) -> list[Column]:
    """Descending ``metric``, then ip and period ascending with nulls last, then upload."""
    tie = "download" if metric == "upload" else "upload"
    order = [F.desc(metric), F.asc_nulls_last("ip"), F.asc_nulls_last(period)]
    if period == "hour":
        order.append(F.asc(tie))
    return order


def top_traffic(summary: DataFrame, period: str, metric: str, k: int = 10) -> DataFrame:
    """The ``k`` rows of a summary with the largest ``metric``, ranked globally."""
    return top_k(summary, traffic_order(metric, period), k).select("rank", "ip", period, "upload", "download", "total")


def hourly_by_download_ordered(hourly: DataFrame) -> DataFrame:
    """Every hourly row with its 1-based position in descending download order."""
    order = [F.desc("download"), F.asc_nulls_last("ip"), F.asc_nulls_last("hour"), F.asc("upload")]
    return with_global_position(hourly, order, "pos").select("pos", "ip", "hour", "upload", "download", "total")


# ---------------------------------------------------------------- quality


def well_formed_address(addr: Column | str) -> Column:
    """True for dotted IPv4 text with numbers 0-255 or IPv6 hex-group text with at most one ``::``.

    Without ``::`` an IPv6 address has exactly eight groups; with it, at most
    seven, since ``::`` stands for at least one group.
    """
    a = F.col(addr) if isinstance(addr, str) else addr
    groups = F.size(F.regexp_extract_all(a, F.lit("[0-9A-Fa-f]{1,4}"), 0))
    compressed = a.rlike(full_match(IPV6_COMPRESSED)) & (groups <= 7)
    return a.rlike(full_match(IPV4)) | a.rlike(full_match(IPV6_FULL)) | compressed


def flow_validation(flows: DataFrame) -> DataFrame:
    """``(seq, valid, reason)`` with the first failed check as the reason."""
    reason = (
        F.when(F.col("ts").isNull(), "no_ts")
        .when(F.col("sip").isNull(), "no_sip")
        .when(F.col("dip").isNull(), "no_dip")
        .when(F.col("netbyte").isNull(), "no_netbyte")
        .when(~well_formed_address("sip"), "bad_sip")
        .when(~well_formed_address("dip"), "bad_dip")
        .when(F.col("netbyte") < 0, "negative_netbyte")
    )
    return flows.select("*", reason.alias("reason")).withColumn("valid", F.col("reason").isNull())


FLOW_FIELDS = ["ts", "sport", "dport", "sip", "dip", "l3proto", "l4proto", "flags", "phypkt", "netpkt", "overhead", "phybyte", "netbyte"]


def flow_dedup(flows: DataFrame) -> DataFrame:
    """One record per group of re-exports (equal in all 13 fields, null equal to null).

    Keeps the first export (smallest ``seq``) and the number of copies. The
    group key is all 13 fields, so copies of one record are combined on the
    map side before the shuffle.
    """
    return flows.groupBy(*FLOW_FIELDS).agg(
        F.min("seq").alias("seq"),
        F.min_by("exported_at", "seq").alias("exported_at"),
        F.count(F.lit(1)).alias("copies"),
    )


def trusted_flows(checked: DataFrame) -> DataFrame:
    """The 13 fields of valid records from :func:`flow_validation`, each group of re-exports once."""
    return checked.where("valid").select(*FLOW_FIELDS).distinct()


def sustained_bandwidth(flows: DataFrame, sample_s: int = 300, left_out: float = 0.05) -> DataFrame:
    """``(ip, week, upload_p95, download_p95, bits_per_second)`` by which links are sized and billed.

    A week is cut into samples of ``sample_s`` seconds; those without records
    count as 0. Each direction leaves out its busiest share of all samples
    and takes the largest one left. An address has at most 2,016 samples a
    week, which is all that is ever sorted together.
    """
    week_s = 7 * 24 * 3600
    skipped = int(week_s // sample_s * left_out)
    sides = F.array(
        F.struct(F.col("sip").alias("ip"), F.col("netbyte").alias("up"), F.lit(0).cast("bigint").alias("down")),
        F.struct(F.col("dip").alias("ip"), F.lit(0).cast("bigint").alias("up"), F.col("netbyte").alias("down")),
    )
    samples = flows.select(floor_div("ts", sample_s).alias("sample"), F.inline(sides)).groupBy("ip", "sample").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    by_week = samples.groupBy("ip", floor_div(F.col("sample") * sample_s, week_s).alias("week"))

    def largest_left(name: str) -> Column:
        return F.coalesce(F.get(F.sort_array(F.collect_list(name), asc=False), skipped), F.lit(0))

    kept = by_week.agg(largest_left("up").alias("upload_p95"), largest_left("down").alias("download_p95"))
    return kept.withColumn("bits_per_second", F.greatest("upload_p95", "download_p95") * 8 / F.lit(sample_s))


def capture_flow_reconciliation(packets: DataFrame, flows: DataFrame) -> DataFrame:
    """``(day, ip, capture_bytes, flow_bytes, diff)``: bytes sent per address and day by either source.

    A side without a record for that day and address is null, unlike one that
    sent 0 bytes. Re-exported flows count once. Both sides are summed in one
    aggregation, so neither has to be joined to the other.
    """
    sent = matched(packets).select(F.col("date").alias("day"), endpoint_address("src").alias("ip"), F.coalesce("bytes", F.lit(0)).alias("capture_bytes"), F.lit(None).cast("bigint").alias("flow_bytes"))
    day = F.date_from_unix_date(epoch_day_of_hour(epoch_hour("ts")).cast("int")).cast("string")
    exported = flows.where("ts IS NOT NULL AND sip IS NOT NULL").select(*FLOW_FIELDS).distinct()
    exported = exported.select(day.alias("day"), F.col("sip").alias("ip"), F.lit(None).cast("bigint").alias("capture_bytes"), F.coalesce("netbyte", F.lit(0)).alias("flow_bytes"))
    sums = sent.unionByName(exported).groupBy("day", "ip").agg(F.sum("capture_bytes").alias("capture_bytes"), F.sum("flow_bytes").alias("flow_bytes"))
    return sums.withColumn("diff", F.coalesce("flow_bytes", F.lit(0)) - F.coalesce("capture_bytes", F.lit(0)))


def late_flow_summary(flows: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per UTC export date: records, late records, records without ts, and the largest delay."""
    delay = epoch_seconds("exported_at") - F.col("ts")
    return flows.groupBy(utc_date("exported_at").alias("export_date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(delay > late_after_s, 1)).alias("late"),
        F.count(F.when(F.col("ts").isNull(), 1)).alias("no_ts"),
        F.max(delay).alias("max_delay_s"),
    )


# ---------------------------------------------------------------- breakdowns


def traffic_by_protocol_hourly(flows: DataFrame) -> DataFrame:
    """``(hour, l4proto, flows, bytes)``."""
    return flows.groupBy(epoch_hour("ts").alias("hour"), "l4proto").agg(F.count(F.lit(1)).alias("flows"), F.sum("netbyte").alias("bytes"))


def port_traffic_daily(flows: DataFrame) -> DataFrame:
    """``(day, dport, flows, bytes)``."""
    day = epoch_day_of_hour(epoch_hour("ts"))
    return flows.groupBy(day.alias("day"), "dport").agg(F.count(F.lit(1)).alias("flows"), F.sum("netbyte").alias("bytes"))


def flow_bytes_by_port_pair(flows: DataFrame) -> DataFrame:
    """``(day, sport, dport, flows, bytes)``."""
    day = epoch_day_of_hour(epoch_hour("ts"))
    return flows.groupBy(day.alias("day"), "sport", "dport").agg(F.count(F.lit(1)).alias("flows"), F.sum("netbyte").alias("bytes"))


def host_pair_bytes(flows: DataFrame) -> DataFrame:
    """``(sip, dip, flows, bytes)``."""
    return flows.groupBy("sip", "dip").agg(F.count(F.lit(1)).alias("flows"), F.sum("netbyte").alias("bytes"))


def distinct_peers_per_host(flows: DataFrame) -> DataFrame:
    """Distinct destinations per source, counted after a partial ``(sip, dip)`` aggregation."""
    pairs = flows.where(F.col("sip").isNotNull()).groupBy("sip", "dip").agg(F.count(F.lit(1)).alias("flows"))
    return pairs.groupBy("sip").agg(F.count("dip").alias("peers"), F.sum("flows").alias("flows"))


def approx_distinct_peers(flows: DataFrame, precision: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct destinations per source address.

    Sketches hold ``2 ** precision`` registers at most (an error below 1%)
    but stay as small as their contents, and most addresses have few peers.
    """
    peers = F.hll_sketch_estimate(F.hll_sketch_agg("dip", precision)).cast("double")
    return flows.where(F.col("sip").isNotNull()).groupBy("sip").agg(peers.alias("est_peers"))


def flow_bytes_quantiles(flows: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per protocol: exact row count and approximate 50th, 90th and 99th percentiles of ``netbyte``."""
    q = F.percentile_approx("netbyte", [0.5, 0.9, 0.99], accuracy)
    agg = flows.where(F.col("netbyte").isNotNull()).groupBy("l4proto").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("l4proto", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def traffic_anomaly_hours(hourly: DataFrame, min_hours: int = 24, z_min: float = 3.0) -> DataFrame:
    """Hours in which an address's total exceeds its mean by more than ``z_min`` population deviations."""
    rows = hourly.where(F.col("ip").isNotNull() & F.col("hour").isNotNull())
    w = Window.partitionBy("ip")
    framed = rows.select(
        "ip",
        "hour",
        "total",
        F.count(F.lit(1)).over(w).alias("hours"),
        F.avg("total").over(w).alias("mean"),
        F.stddev_pop("total").over(w).alias("stddev"),
    )
    z = (F.col("total") - F.col("mean")) / F.col("stddev")
    return framed.where(
        (F.col("hours") >= min_hours) & (F.col("stddev") > 0) & (F.col("total") > F.col("mean") + z_min * F.col("stddev"))
    ).select("ip", "hour", "total", "mean", "stddev", z.alias("z"))


def hourly_profiles(hourly: DataFrame) -> DataFrame:
    """Per address: the share of its traffic in each UTC hour of the day (24 features) and its total."""
    rows = hourly.where(F.col("ip").isNotNull() & F.col("hour").isNotNull())
    by_hod = rows.groupBy("ip", F.pmod("hour", F.lit(24)).alias("hod")).agg(F.sum("total").alias("t"))
    wide = by_hod.groupBy("ip").pivot("hod", list(range(24))).agg(F.first("t")).fillna(0)
    hod_cols = [str(h) for h in range(24)]
    total = sum((F.col(c) for c in hod_cols), F.lit(0))
    return wide.select(
        "ip",
        total.alias("total"),
        *[F.when(total > 0, F.col(c) / total).otherwise(F.lit(0.0)).alias(f"h{int(c):02d}") for c in hod_cols],
    )


def host_traffic_clusters(hourly: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster addresses by the shape of their daily traffic cycle (k-means on hour-of-day shares).

    Output: ``ip``, ``cluster``, ``total`` bytes, ``peak_hour`` (UTC hour of
    day with the largest share) and ``distance`` to the cluster centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    profiles = hourly_profiles(hourly)
    feats = [f"h{h:02d}" for h in range(24)]
    assembled = VectorAssembler(inputCols=feats, outputCol="features").transform(profiles)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(assembled)
    centres = model.clusterCenters()
    clustered = model.transform(assembled)
    peak = F.array_position(F.array(*[F.col(c) for c in feats]), F.array_max(F.array(*[F.col(c) for c in feats]))) - 1
    centre_arr = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    dist = F.sqrt(
        F.aggregate(
            F.zip_with(vector_to_array("features"), F.element_at(centre_arr, F.col("cluster") + 1), lambda a, b: (a - b) * (a - b)),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )
    )
    return clustered.select("ip", F.col("cluster").cast("int").alias("cluster"), F.col("total").cast("bigint").alias("total"), peak.cast("int").alias("peak_hour"), dist.alias("distance"))
