"""What happened between addresses over time: sessions, busiest moments and the last known flow.

One address or pair can take part in a large share of all records. Nothing
here sorts such a group in one piece: records are first summed per short
stretch of time, or ordered within a stretch, and only what one stretch hands
on to the next, a single row, is put in order over the whole period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.time import floor_div
from sluice.operators.traffic import endpoint_address, parse_packet_log

MICROS = 1_000_000
IDLE_S = 1800
# Moments are put in order within stretches of this length.
STRETCH_S = 3600

# A valid time at the start of a line; the date is checked by a cast.
LINE_TIME = r"\A\d{4}-\d{2}-\d{2} (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{6}"


def line_time(line: str = "line") -> Column:
    """Epoch microseconds of the UTC time ``YYYY-MM-DD HH:MM:SS.ffffff`` that a line starts with, or null."""

    def part(start: int, length: int) -> Column:
        return F.substring(line, start, length).try_cast("bigint")

    days = F.unix_date(F.substring(line, 1, 10).try_cast("date")).cast("bigint")
    seconds = ((days * 24 + part(12, 2)) * 60 + part(15, 2)) * 60 + part(18, 2)
    return F.when(F.col(line).rlike(LINE_TIME), seconds * MICROS + part(21, 6))


def timed_packets(lines: DataFrame) -> DataFrame:
    """``(line_id, src, dst, at, bytes)`` of the capture lines that match the pattern and start with a valid time.

    ``src`` and ``dst`` are addresses without ports, ``at`` is in epoch microseconds.
    """
    parsed = parse_packet_log(lines, keep=("line",)).where(F.col("src").isNotNull())
    timed = parsed.select("line_id", endpoint_address("src").alias("src"), endpoint_address("dst").alias("dst"), line_time().alias("at"), "bytes")
    return timed.where(F.col("at").isNotNull())


# ---------------------------------------------------------------- sessions


def sessions(packets: DataFrame, idle_s: int = IDLE_S) -> DataFrame:
    """Sessions ``(host_a, host_b, started, ended, packets, bytes_ab, bytes_ba)`` of each two addresses.

    A session ends when the next packet between the two comes more than
    ``idle_s`` seconds later. Packets in one stretch of ``idle_s`` seconds
    therefore always share a session: they are summed before the shuffle, and
    a pair costs at most one row per stretch, however busy it is.
    """
    idle = idle_s * MICROS
    forward = F.col("src") <= F.col("dst")
    sent = F.coalesce("bytes", F.lit(0))
    directed = packets.select(
        F.least("src", "dst").alias("host_a"),
        F.greatest("src", "dst").alias("host_b"),
        "at",
        F.when(forward, sent).otherwise(0).alias("ab"),
        F.when(forward, 0).otherwise(sent).alias("ba"),
    )

    def summed(rows: DataFrame, started: str, ended: str, n: Column, *keys: Column | str) -> DataFrame:
        return rows.groupBy("host_a", "host_b", *keys).agg(
            F.min(started).alias("started"), F.max(ended).alias("ended"), n.alias("packets"), F.sum("ab").alias("ab"), F.sum("ba").alias("ba")
        )

    stretches = summed(directed, "at", "at", F.count(F.lit(1)), floor_div("at", idle).alias("stretch"))
    in_time = Window.partitionBy("host_a", "host_b").orderBy("stretch")
    begins = F.coalesce(F.col("started") - F.lag("ended").over(in_time) > idle, F.lit(True))
    numbered = stretches.withColumn("_begins", begins.cast("int")).withColumn("number", F.sum("_begins").over(in_time))
    return summed(numbered, "started", "ended", F.sum("packets"), "number").select(
        "host_a", "host_b", "started", "ended", "packets", F.col("ab").alias("bytes_ab"), F.col("ba").alias("bytes_ba")
    )


# ---------------------------------------------------------------- busiest moments


def busiest_moment(changes: DataFrame, key: str, stretch: int) -> DataFrame:
    """``(key, level, at)``: the highest running sum of each key's changes and the first moment with it.

    ``changes`` holds ``key``, ``at`` (an integer time), ``change`` and
    ``counts``; only moments with a row that ``counts`` are looked at. Each
    stretch of time begins with the sum of all earlier changes, so the rows
    of one key are put in order stretch by stretch.
    """
    moments = changes.groupBy(key, "at").agg(F.sum("change").alias("change"), F.max("counts").alias("counts"))
    moments = moments.withColumn("stretch", floor_div("at", stretch))
    earlier = Window.partitionBy(key).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = moments.groupBy(key, "stretch").agg(F.sum("change").alias("change"))
    carried = sums.select(key, F.lit(None).cast("bigint").alias("at"), F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("change"), F.lit(False).alias("counts"), "stretch")
    so_far = Window.partitionBy(key, "stretch").orderBy(F.asc_nulls_first("at")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = moments.unionByName(carried).select(key, "at", "counts", F.sum("change").over(so_far).alias("level"))
    best = levels.where("counts").groupBy(key).agg(F.min(F.struct((-F.col("level")).alias("lower"), "at")).alias("best"))
    return best.select(key, (-F.col("best.lower")).alias("level"), F.col("best.at").alias("at"))


def _change(at: Column, change: int, counts: bool) -> Column:
    return F.struct(at.cast("bigint").alias("at"), F.lit(change).cast("bigint").alias("change"), F.lit(counts).alias("counts"))


def peak_open_sessions(found: DataFrame) -> DataFrame:
    """``(address, sessions, peak, peak_at)``: the most sessions each address had open at once, and since when.

    A session is open from its first to its last packet, both included, and
    belongs once to each of its addresses.
    """
    each = found.select(F.explode(F.array_distinct(F.array("host_a", "host_b"))).alias("address"), "started", "ended")
    changes = each.select("address", F.inline(F.array(_change(F.col("started"), 1, True), _change(F.col("ended") + 1, -1, False))))
    peaks = busiest_moment(changes, "address", STRETCH_S * MICROS)
    totals = each.groupBy("address").agg(F.count(F.lit(1)).alias("sessions"))
    return totals.join(peaks, "address").select("address", "sessions", F.col("level").alias("peak"), F.col("at").alias("peak_at"))


def peak_fan_out(flows: DataFrame, seconds: int = 60) -> DataFrame:
    """``(sip, endpoints, started)``: the most endpoints each source contacted within ``seconds``, and the first such time.

    An endpoint is a destination address with its port. A contact at second
    ``s`` belongs to the spans that start in the ``seconds`` up to ``s``; where
    those of two contacts with one endpoint overlap, they count once.
    """
    contacts = flows.where("ts IS NOT NULL AND sip IS NOT NULL AND dip IS NOT NULL AND dport IS NOT NULL").select("sip", "dip", "dport", "ts").distinct()
    before = F.lag("ts").over(Window.partitionBy("sip", "dip", "dport").orderBy("ts"))
    spans = contacts.select("sip", "ts", F.greatest(F.col("ts") - (seconds - 1), before + 1).alias("since"))
    changes = spans.select("sip", F.inline(F.array(_change(F.col("since"), 1, False), _change(F.col("ts") + 1, -1, False), _change(F.col("ts"), 0, True))))
    return busiest_moment(changes, "sip", STRETCH_S).select("sip", F.col("level").alias("endpoints"), F.col("at").alias("started"))


# ---------------------------------------------------------------- last known flow


def last_flow_before(packets: DataFrame, flows: DataFrame) -> DataFrame:
    """``(line_id, address, seq, silent_s)``: for each packet the latest flow from its source address up to then.

    Of several flows in that second the one with the smallest ``seq`` is
    taken; without any, ``seq`` and ``silent_s`` are null. Packets and flows
    of an address are merged in time order within stretches, each of which
    begins with the last flow of the stretches before it.
    """
    flow = F.struct(F.col("ts").alias("ts"), (-F.col("seq")).alias("seq"))  # the largest one is the latest, then the smallest seq
    no_flow = F.lit(None).cast("struct<ts: bigint, seq: bigint>")
    known = flows.where("ts IS NOT NULL AND sip IS NOT NULL").groupBy(F.col("sip").alias("address"), "ts").agg(F.min("seq").alias("seq"))
    known = known.select("address", F.col("ts").alias("second"), flow.alias("flow"), F.lit(None).cast("bigint").alias("line_id"), F.lit(False).alias("asks"))
    asked = packets.select(F.col("src").alias("address"), floor_div("at", MICROS).alias("second"), no_flow.alias("flow"), "line_id", F.lit(True).alias("asks"))
    rows = known.unionByName(asked).withColumn("stretch", floor_div("second", STRETCH_S))
    earlier = Window.partitionBy("address").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    lasts = rows.groupBy("address", "stretch").agg(F.max("flow").alias("flow"))
    carried = lasts.select(
        "address", F.lit(None).cast("bigint").alias("second"), F.max("flow").over(earlier).alias("flow"), F.lit(None).cast("bigint").alias("line_id"), F.lit(False).alias("asks"), "stretch"
    )
    # The default frame ends with the last row of the same second.
    up_to_now = Window.partitionBy("address", "stretch").orderBy(F.asc_nulls_first("second"))
    merged = rows.unionByName(carried).withColumn("latest", F.max("flow").over(up_to_now)).where("asks")
    return merged.select("line_id", "address", (-F.col("latest.seq")).alias("seq"), (F.col("second") - F.col("latest.ts")).alias("silent_s"))
