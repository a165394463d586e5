"""SimHash near-duplicates by a grid join over segment bit counts.

A 64-bit fingerprint is cut into 32 segments of two bits, and each segment's
number of set bits is one coordinate. Two fingerprints differ in at least as
many bits as their coordinates differ in total (the Manhattan distance), so
points within that distance are a superset of the links. Coordinates are
written in unary (0, 1, 2 as 00, 01, 11): the Manhattan distance of two
points is then the number of differing bits of their codes, and everything
after fingerprinting runs as plain column expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sluice.llm.rows import map_texts
from sluice.operators.components import smallest_reachable
from sluice.session import ensure_checkpoint_dir

SHINGLE_SEED = 42
# Shingle hashes counted at a time.
HASH_BLOCK = 100_000
# Cells with more different fingerprints than this are split by a finer grid, or else linked without pairs.
CELL_PAIRS = 32


def simhash(text: str, shingle: int = 3) -> int:
    """Fingerprint of whole ``text``: a bit is set where over half of the shingle hashes have it."""
    words = text.encode().lower().split()  # on bytes: ASCII letters and ASCII white space only
    if not words:
        return 0
    if len(words) < shingle:
        hashes = [xxh64_intdigest(b" ".join(words), SHINGLE_SEED)]
    else:
        hashes = [xxh64_intdigest(b" ".join(s), SHINGLE_SEED) for s in zip(*(words[i:] for i in range(shingle)))]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASH_BLOCK):
        block = np.array(hashes[at : at + HASH_BLOCK], ">u8")
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big", signed=True)


def _simhash_worker(shingle: int) -> Callable:
    def worker() -> Callable:
        return lambda texts: (None, [[simhash(t, shingle) for t in texts]])

    return worker


def fingerprints(docs: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the signed 64-bit ``fingerprint`` of each row; null and wordless texts have fingerprint 0."""
    return map_texts(docs, [key], text, [("fingerprint", "long")], _simhash_worker(shingle))


def _bit_counts(fingerprint: Column) -> Column:
    """Set bits of each two-bit segment, in unary."""
    low, high = F.lit(0x5555555555555555), F.lit(-0x5555555555555556)
    either = fingerprint.bitwiseOR(F.shiftrightunsigned(fingerprint, 1)).bitwiseAND(low)
    both = fingerprint.bitwiseAND(F.shiftleft(fingerprint, 1)).bitwiseAND(high)
    return either.bitwiseOR(both)


def _grid_masks(max_bits: int, bands: int) -> list[int]:
    """Masks of the coordinates that name a grid cell.

    The segments form ``bands`` bands. Points within a distance of
    ``max_bits`` agree in all but ``max_bits`` whole bands at least, so they
    share the cell of one such choice of bands. More bands make finer cells,
    and more of them per point.
    """
    edges = [2 * round(32 * b / bands) for b in range(bands + 1)]
    masks = [(1 << edges[b + 1]) - (1 << edges[b]) for b in range(bands)]
    unsigned = [sum(chosen) for chosen in combinations(masks, bands - max_bits)]
    return [m - (1 << 64) if m >> 63 else m for m in unsigned]


def _join_in_cells(points: DataFrame, max_bits: int, bands: int) -> tuple[DataFrame, DataFrame]:
    """Links ``(a, b)`` within the cells of a grid, and the points of its crowded cells, whose links are left out."""
    cells = [F.struct(F.lit(i).alias("grid"), F.col("point").bitwiseAND(F.lit(m)).alias("place")) for i, m in enumerate(_grid_masks(max_bits, bands))]
    placed = points.select("fingerprint", "point", F.explode(F.array(*cells)).alias("cell")).select("fingerprint", "point", "cell.grid", "cell.place")
    sizes = placed.groupBy("grid", "place").agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    shared = placed.join(sizes, ["grid", "place"])
    few = shared.where(F.col("n") <= CELL_PAIRS).groupBy("grid", "place").agg(F.collect_list(F.struct("fingerprint", "point")).alias("members"))
    ones = few.select("members", F.explode("members").alias("one"))
    near = F.filter(
        "members",
        lambda b: (b["fingerprint"] > F.col("one.fingerprint"))
        & (F.bit_count(b["point"].bitwiseXOR(F.col("one.point"))) <= max_bits)  # the lower bound
        & (F.bit_count(b["fingerprint"].bitwiseXOR(F.col("one.fingerprint"))) <= max_bits),
    )
    pairs = ones.select(F.col("one.fingerprint").alias("a"), F.explode(near).alias("other")).select("a", F.col("other.fingerprint").alias("b"))
    # Only the crowded cells, usually few, are looked up again.
    crowded = placed.join(sizes.where(F.col("n") > CELL_PAIRS), ["grid", "place"], "left_semi").select("fingerprint", "point").distinct()
    return pairs, crowded.checkpoint()


def _variants(fingerprint: Column, flips: int) -> Column:
    """All values within ``flips`` differing bits."""
    found = F.array(fingerprint)
    for _ in range(flips):
        near = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda bit: F.call_function("shiftleft", F.lit(1).cast("long"), bit))
        found = F.array_distinct(
            F.concat(found, F.flatten(F.transform(found, lambda f: F.transform(near, lambda b: f.bitwiseXOR(b)))))
        )
    return found


def link_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links ``(a, b)`` between different values of ``fingerprint`` that differ in at most ``max_bits`` bits.

    Cells of few fingerprints give every link. The fingerprints of crowded
    cells go on to a finer grid, whose cells fill up only at a far larger
    corpus. What is crowded there too is a cluster of fingerprints that are
    all alike, which would give a square number of links. Its members are
    tied by the values halfway between them instead: two fingerprints differ
    in at most ``max_bits`` bits exactly when some value is within half of
    that from both. The members around each such value are linked to the
    smallest one, which joins the same documents with a number of links in
    proportion to the members. ``max_bits`` has to be even.
    """
    if max_bits % 2 or max_bits < 0:
        raise ValueError("max_bits must be even")
    ensure_checkpoint_dir(prints.sparkSession)
    points = prints.select("fingerprint").distinct().withColumn("point", _bit_counts(F.col("fingerprint"))).checkpoint()
    pairs, crowded = _join_in_cells(points, max_bits, max_bits + 3)
    finer, crowded = _join_in_cells(crowded, max_bits, max_bits + 5)
    around = crowded.select("fingerprint", F.explode(_variants(F.col("fingerprint"), max_bits // 2)).alias("middle"))
    # The smallest and largest member say whether there is more than one; each member then needs the smallest.
    centres = around.groupBy("middle").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("_last")).where("a < _last").checkpoint()
    ties = around.join(centres, "middle").where(F.col("fingerprint") != F.col("a")).select("a", F.col("fingerprint").alias("b"))
    return pairs.unionByName(finer).unionByName(ties).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the smallest ``key`` reachable
    over links. Rows without words share fingerprint 0. Repeated rows come
    out repeated; rows with a null key are linked but never name a component,
    which is null where no member has a key.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle, key, text).checkpoint()
    groups = smallest_reachable(link_fingerprints(prints, max_bits), "a", "b").withColumnRenamed("node", "fingerprint")
    firsts = prints.groupBy("fingerprint").agg(F.min(key).alias("_first")).join(groups, "fingerprint", "left")
    firsts = firsts.withColumn("component", F.coalesce("component", "fingerprint")).checkpoint()
    names = firsts.groupBy("component").agg(F.min("_first").alias("component_id"))
    # Materialised, so that a fingerprint shared by many documents can be split in the last join.
    named = firsts.join(names, "component").select("fingerprint", "component_id").checkpoint()
    return prints.join(named, "fingerprint").select(key, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
