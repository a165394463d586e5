"""Approximate nearest neighbours with learned partitions.

A sample's neighbour graph is cut into equally large parts that keep
neighbours together, and a small classifier learns which part a vector
belongs to. Every vector is indexed under its most probable part; a query
looks into its several most probable ones and ranks what it finds there by
exact distance.

One sample can teach only so many parts. In larger tables each part is split
again, by a classifier learned from its own vectors, until parts are small.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.sampling import bounded_sample
from sluice.session import ensure_checkpoint_dir, ship_package

SAMPLE_VECTORS = 6_000
GRAPH_NEIGHBOURS = 10
# Parts grow in number with the table. A classifier tells as many apart as its sample has enough vectors of.
PART_VECTORS, PART_SAMPLE = 1_500, 50
# Share of neighbours, in the sample, whose parts a query has to look into.
SAMPLE_RECALL = 0.96
# Vectors and queries that meet in one task, at most about this many of each.
BLOCK = 4_000
# Tables with one short row per part are broadcast up to this many parts.
BROADCAST_PARTS = 1 << 18


def usable(vector: Column) -> Column:
    """Neither null, empty nor zero, and every component a finite number."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    rows = len(column)
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(flat.flatten(), np.float64).reshape(rows, -1)


def neighbour_graph(vectors: np.ndarray, k: int = GRAPH_NEIGHBOURS) -> np.ndarray:
    """For each row the indexes of its ``k`` nearest other rows."""
    k = min(k, len(vectors) - 1)
    squares, out = (vectors**2).sum(axis=1), []
    for at in range(0, len(vectors), 1000):
        far = squares - 2 * vectors[at : at + 1000] @ vectors.T
        far[np.arange(len(far)), np.arange(at, at + len(far))] = np.inf
        out.append(np.argpartition(far, k - 1, axis=1)[:, :k])
    return np.concatenate(out)


def balanced_parts(vectors: np.ndarray, graph: np.ndarray, parts: int, seed: int = 0, sweeps: int = 15) -> np.ndarray:
    """Cut the graph into ``parts`` of nearly equal size with few edges between them.

    Starts from halves along the main direction of each piece, then moves
    rows to the part where most of their neighbours are while there is room.
    """
    part = np.zeros(len(vectors), np.int64)
    for step in range(int(np.log2(parts))):
        for p in range(2**step):
            rows = np.flatnonzero(part == p)
            centred = vectors[rows] - vectors[rows].mean(axis=0)
            direction = np.linalg.svd(centred[:2000], full_matrices=False)[2][0]
            part[rows[np.argsort(centred @ direction, kind="stable")[len(rows) // 2 :]]] = p + 2**step
    most = ceil(1.1 * len(vectors) / parts)
    sizes = np.bincount(part, minlength=parts)
    back = [[] for _ in vectors]
    for i, row in enumerate(graph):
        for j in row:
            back[j].append(i)
    around = [np.concatenate([row, b]).astype(np.int64) for row, b in zip(graph, back)]
    order = np.random.default_rng(seed).permutation(len(vectors))
    for _ in range(sweeps):
        moved = 0
        for i in order:
            votes = np.bincount(part[around[i]], minlength=parts).astype(float)
            votes[(sizes >= most) & (np.arange(parts) != part[i])] = -1
            best = int(votes.argmax())
            if votes[best] > votes[part[i]]:
                sizes[part[i]] -= 1
                sizes[best] += 1
                part[i], moved = best, moved + 1
        if not moved:
            break
    return part


def train_router(vectors: np.ndarray, targets: np.ndarray, steps: int = 400, rate: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Multinomial logistic regression from a vector to the shares of its neighbours' parts, by Adam."""
    x = np.column_stack([vectors, np.ones(len(vectors))])
    w = np.zeros((x.shape[1], targets.shape[1]))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        slope = x.T @ (_softmax(x @ w) - targets) / len(x) + 1e-5 * w
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w[:-1], w[-1]


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _halvings(vectors: int, sample: int) -> tuple[int, int]:
    """How often to halve so many vectors for parts of ``PART_VECTORS``, and how often a sample allows it at once."""
    return max(0, round(log2(max(vectors, 1) / PART_VECTORS))), max(0, int(log2(max(sample, 1) / PART_SAMPLE)))


def parts_of(vectors: int, sample: int) -> int:
    """A power of two: about one part for each ``PART_VECTORS``, at least ``PART_SAMPLE`` sampled vectors in each."""
    return 1 << min(_halvings(vectors, sample))


def levels_of(vectors: int, sample: int) -> int:
    """How many times parts are split in turn until they hold about ``PART_VECTORS``."""
    wanted, at_once = _halvings(vectors, sample)
    return max(1, ceil(wanted / at_once)) if at_once else 1


class Router:
    """Ranks the parts of an index for any vector.

    ``probes`` is the number of parts to look into. It is measured on a third
    of the sample that the ranking is not learned from: few parts suffice
    where vectors lie in clusters, most are needed where they are noise. In
    the whole table neighbours are nearer than in the sample, so its recall
    is higher.
    """

    def __init__(self, sample: np.ndarray, parts: int, recall: float = SAMPLE_RECALL) -> None:
        self.scale = float(np.sqrt((sample**2).sum(axis=1).mean())) if len(sample) else 1.0
        self.weights, self.probes = None, 1
        if parts < 2:
            return
        scaled = sample / self.scale
        graph = neighbour_graph(scaled)
        part = balanced_parts(scaled, graph, parts)
        near = np.column_stack([part, part[graph]])
        shares = np.stack([np.bincount(row, minlength=parts) for row in near]) / near.shape[1]
        measured = np.arange(len(sample)) % 3 == 0
        self.weights, self.bias = train_router(scaled[~measured], shares[~measured])
        order = self.ranked(sample, parts)
        places = order.argsort(axis=1)[measured]  # of each part in a vector's ranking
        homes = order[graph[measured], 0]
        needed = np.sort(np.take_along_axis(places, homes, axis=1), axis=None)
        self.probes = int(needed[ceil(recall * len(needed)) - 1]) + 1

    def ranked(self, vectors: np.ndarray, most: int) -> np.ndarray:
        """The ``most`` most probable parts of each row, best first."""
        if self.weights is None:
            return np.zeros((len(vectors), 1), np.int64)
        return np.argsort(-(vectors / self.scale @ self.weights + self.bias), axis=1, kind="stable")[:, :most]


def _routed(vectors: DataFrame, router: Router, most: int) -> DataFrame:
    """``(id, vector, part)``, one row for each of the ``most`` parts of a vector."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                parts = router.ranked(_matrix(batch.column(1)), most)
                again = pa.array(np.repeat(np.arange(batch.num_rows), parts.shape[1]))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(again), batch.column(1).take(again), pa.array(parts.ravel())], names=["id", "vector", "part"])

    return vectors.mapInArrow(run, "id long, vector array<double>, part long")


def _split_parts(placed: DataFrame, most_parts: int, sample: int, recall: float, few: bool) -> DataFrame:
    """Split each part of ``(id, vector, part, asks)`` by a router learned from at most about ``sample`` of its vectors.

    Rows of a part are routed in blocks, each with a copy of the part's
    router, so a crowded part is spread over many tasks. ``few`` says that
    the parts are few enough to broadcast a row of each.
    """
    rows_of_parts = F.count(F.lit(1))
    sizes = placed.groupBy("part").agg(F.count_if(~F.col("asks")).alias("n"), F.ceil(rows_of_parts / BLOCK).cast("int").alias("blocks")).where("n > 0").checkpoint()
    rows = placed.join(F.broadcast(sizes) if few else sizes, "part")
    drawn = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) * F.col("n") < 1_000_000 * sample
    learned = rows.where(~F.col("asks") & drawn).dropDuplicates(["part", "id"]).select("part", "n", "id", "vector")

    def fit(part: pa.Table) -> pa.Table:
        vectors = _matrix(part.sort_by("id")["vector"])
        router = Router(vectors, min(most_parts, parts_of(part["n"][0].as_py(), len(vectors))), recall)
        return pa.table({"part": pa.array([part["part"][0].as_py()], pa.int64()), "router": pa.array([pickle.dumps(router)], pa.binary())})

    routers = learned.groupBy("part").applyInArrow(fit, "part long, router binary").checkpoint()
    copies = routers.join(sizes, "part").select("part", "router", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    dealt = rows.select("id", "vector", "part", "asks", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int").alias("block"))

    def route(block: pa.Table, router: pa.Table) -> pa.Table:
        names = ["id", "vector", "part", "asks"]
        if not block.num_rows or not router.num_rows:
            return block.select(names).slice(0, 0)
        known: Router = pickle.loads(router["router"][0].as_py())
        ranked = known.ranked(_matrix(block["vector"]), known.probes)
        # A query goes on to several parts, an indexed vector to the first one.
        row, place = np.nonzero(np.asarray(block["asks"])[:, None] | (np.arange(ranked.shape[1]) == 0))
        again = block.select(names).take(pa.array(row))
        return again.set_column(2, "part", pa.array(np.asarray(again["part"]) * most_parts + ranked[row, place]))

    return dealt.groupBy("part", "block").cogroup(copies.groupBy("part", "block")).applyInArrow(route, "id long, vector array<double>, part long, asks boolean").checkpoint()


def place_vectors(rows: DataFrame, count: int, recall: float = SAMPLE_RECALL, sample: int = SAMPLE_VECTORS) -> tuple[DataFrame, DataFrame, bool]:
    """The parts of ``count`` rows of ``(id, vector, asks)``: where each is indexed, and where those that ask look.

    Both tables have ``id``, ``vector`` and ``part``. The last value says
    whether the parts are few enough to broadcast a row of each.
    """
    fitted = bounded_sample(rows, "id", sample).select("id", "vector").toPandas().sort_values("id")
    levels = levels_of(count, len(fitted))
    most_parts = 1 << _halvings(count, len(fitted))[1]
    few = most_parts**levels <= BROADCAST_PARTS
    # What each level finds of the neighbours multiplies.
    recall **= 1 / levels
    router = Router(np.array(fitted["vector"].tolist(), float), parts_of(count, len(fitted)), recall)
    index = _routed(rows.select("id", "vector"), router, 1).checkpoint()
    queries = _routed(rows.where("asks").select("id", "vector"), router, router.probes).checkpoint()
    if levels > 1:
        placed = index.withColumn("asks", F.lit(False)).unionByName(queries.withColumn("asks", F.lit(True)))
        for _ in range(levels - 1):
            placed = _split_parts(placed, most_parts, sample, recall, few)
        # Columns under new aliases, since both tables are joined later.
        columns = [F.col(c).alias(c) for c in ("id", "vector", "part")]
        index, queries = placed.where("NOT asks").select(*columns), placed.where("asks").select(*columns)
    return index, queries, few


def nearest_in_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[list, list, list]:
    """The ``k`` nearest rows of each query, with other ids than its own; ties go to the smaller id."""
    squares, found = (rows**2).sum(axis=1), ([], [], [])
    for query, own in zip(queries, query_ids):
        rough = squares - 2 * rows @ query
        rough[ids == own] = np.inf
        reach = np.partition(rough, min(k, len(rough)) - 1)[min(k, len(rough)) - 1]
        near = np.flatnonzero((rough <= reach + 1e-9 * (1 + squares.max())) & (ids != own))
        exact = np.sqrt(((rows[near] - query) ** 2).sum(axis=1))
        best = np.lexsort((ids[near], exact))[:k]
        found[0].extend([own] * len(best))
        found[1].extend(ids[near][best])
        found[2].extend(exact[best])
    return found


def nearest_neighbours(
    table: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding", recall: float = SAMPLE_RECALL, sample: int = SAMPLE_VECTORS
) -> DataFrame:
    """The ``k`` nearest vectors found for every row of ``table`` where ``is_query``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    Euclidean distance in double precision; ties go to the smaller id. The
    routers are fitted on about ``sample`` vectors each; all vectors are
    indexed. A query looks into as many parts as ``recall`` asks for.
    Rows with a null key or an unusable vector take no part, and rows whose
    vector has another length than most are left out. Repeated rows count once.
    """
    spark = table.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    rows = table.where(F.col(key).isNotNull() & usable(F.col(vector)))
    rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    width = rows.groupBy(F.size("vector").alias("width")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "width").first() or {"width": 0, "n": 0}
    rows = rows.where(F.size("vector") == width["width"])
    index, queries, few = place_vectors(rows, width["n"], recall, sample)
    # One row per part: how many blocks its vectors and its queries need.
    sizes = index.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    asked = queries.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("query_blocks"))
    grid = sizes.join(asked, "part")
    grid = F.broadcast(grid) if few else grid

    def dealt(blocks: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(blocks)).cast("int")

    left = queries.join(grid, "part").select("id", "vector", "part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), dealt("query_blocks").alias("query_block"))
    right = index.join(grid, "part").select("id", "vector", "part", dealt("blocks").alias("block"), F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1)).alias("query_block"))

    def search(asking: pa.Table, held: pa.Table) -> pa.Table:
        if not asking.num_rows or not held.num_rows:
            found = ([], [], [])
        else:
            found = nearest_in_block(_matrix(asking["vector"]), np.asarray(asking["id"]), _matrix(held["vector"]), np.asarray(held["id"]), k)
        return pa.table({"query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()), "score": pa.array(found[2], pa.float64())})

    cell = ["part", "block", "query_block"]
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(search, "query_id long, vec_id long, score double")
    best = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return best.select("query_id", rank.cast("int").alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
