"""Jobs that measure how tightly accounts of the ``follow_lines`` table hang together.

Each function of ``(spark, base)`` returns one job's result. Where SQL can
state it, a ``*_SQL`` constant does so over a ``follow_lines`` view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sluice.operators import cohesion, graph
from sluice.sources.tables import follow_lines


def _good(spark: SparkSession, base: str) -> DataFrame:
    return graph.good_edges(graph.parse_follow_lines(follow_lines(spark, base)))


def follower_triangles(spark: SparkSession, base: str) -> DataFrame:
    """Neighbours, triangles and clustering of each account: how closed its surroundings are."""
    return cohesion.triangles(_good(spark, base))


def follower_core_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Core number of each account, which tells real hubs from accounts with many loose followers."""
    return cohesion.core_numbers(_good(spark, base))


def account_communities(spark: SparkSession, base: str) -> DataFrame:
    """Circles of accounts that follow each other, found by spreading labels for 20 rounds."""
    return cohesion.communities(_good(spark, base))


FOLLOWER_TRIANGLES_SQL = r"""
WITH parts AS (SELECT string_split(line, chr(9)) AS p FROM follow_lines),
fields AS (SELECT trim(p[1], ' ') AS a, CASE WHEN len(p) >= 2 THEN trim(p[2], ' ') END AS b FROM parts),
edges AS (
  SELECT CASE WHEN regexp_full_match(a, '-?[0-9]+') THEN TRY_CAST(a AS BIGINT) END AS id,
         CASE WHEN regexp_full_match(b, '-?[0-9]+') THEN TRY_CAST(b AS BIGINT) END AS fr
  FROM fields),
near AS (
  SELECT id AS u, fr AS v FROM edges WHERE id <> fr
  UNION
  SELECT fr, id FROM edges WHERE id <> fr),
corners AS (
  SELECT x.u AS user_id, count(*) AS n
  FROM near x JOIN near y ON x.u = y.u AND x.v < y.v JOIN near z ON z.u = x.v AND z.v = y.v
  GROUP BY x.u),
degrees AS (SELECT u AS user_id, count(*) AS degree FROM near GROUP BY u)
SELECT user_id, degree::BIGINT AS degree, coalesce(n, 0)::BIGINT AS triangles,
       CASE WHEN degree > 1 THEN coalesce(n, 0) / (degree * (degree - 1) / 2) END::DOUBLE AS clustering
FROM degrees LEFT JOIN corners USING (user_id)
"""
