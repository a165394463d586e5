"""Follower-graph jobs over the ``follow_lines`` table.

Each public function of ``(spark, base)`` returns one job's result. Jobs that
store text outputs write them into fresh folders under the shared checkpoint
location and return the rows read back. ``*_SQL`` constants state the same
results in DuckDB SQL over a ``follow_lines`` view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.parsing import lenient_long
from sluice.functions.render import delimited
from sluice.operators import graph as ops
from sluice.session import scratch_path
from sluice.sources.sinks import with_file_index, write_text, write_tsv
from sluice.sources.tables import follow_lines, table_path
from sluice.sources.text import EDGE_SCHEMA, parse_typed_tsv, read_lines, read_text_lines, read_typed_tsv

HUB_ACCOUNT = 1000042


def load_edges(spark: SparkSession, path: str) -> DataFrame:
    """Follower records under the declared schema ``(id bigint, fr bigint)`` from text or Parquet lines."""
    return ops.parse_follow_lines(read_lines(spark, path))


# ---------------------------------------------------------------- file jobs


def run_edge_validation(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write good records under ``outcome=good/`` and bad ones, with their raw line, under ``outcome=quarantine/``.

    One partitioned write reads the input once and keeps nothing in memory.
    """
    parsed = ops.parse_follow_lines(read_lines(spark, input_path), keep=("line",))
    good = ops.is_good()
    rendered = F.when(good, delimited("id", "fr")).otherwise(delimited("id", "fr", "line"))
    outcome = F.when(good, "good").otherwise("quarantine")
    parsed.select(rendered.alias("value"), outcome.alias("outcome")).write.mode("errorifexists").partitionBy("outcome").text(output_path)


def run_follower_report(spark: SparkSession, input_path: str, output_root: str) -> dict[str, str]:
    """Follower statistics: follower counts, following counts and low-follower outliers from one load.

    All outputs are written at once, each into its folder ``report=<name>``
    under the new folder ``output_root``, as ``user_id<TAB>n`` lines. The
    input is read once and nothing is cached. Different bad records go to
    ``report=quarantine`` as ``id<TAB>fr<TAB>n``.
    """
    rows = ops.follower_statistics(load_edges(spark, input_path))
    rendered = F.when(F.col("report") == "quarantine", delimited("user_id", "fr", "n")).otherwise(delimited("user_id", "n"))
    rows.select(rendered.alias("value"), "report").write.mode("errorifexists").partitionBy("report").text(output_root)
    return {name: f"{output_root}/report={name}" for name in ("followers", "followings", "outliers", "quarantine")}


def run_two_hop_paths(spark: SparkSession, num_files: int | None, input_path: str, output_path: str, compression: str = "none") -> None:
    """Reduce-side self-join job: ``src<TAB>dst`` for every two-step path, duplicates kept.

    The join runs in ``num_files`` partitions, or as many as the number of
    paths calls for, and each writes one file: the paths are never shuffled
    after the join. Paths through hubs grow with the square of the records;
    a ``compression`` such as ``gzip`` keeps their lines small on disk.
    """
    good = ops.good_edges(load_edges(spark, input_path))
    write_tsv(ops.two_hop_paths(good, num_files), output_path, ["src", "dst"], compression=compression)


def run_two_hop_distinct(spark: SparkSession, input_path: str, output_path: str, num_files: int | None = None, compression: str = "none") -> None:
    """Self-join script: distinct two-step paths without loops, bad records dropped, in ``num_files`` files if given."""
    good = ops.good_edges(load_edges(spark, input_path))
    write_tsv(ops.two_hop_distinct(good, num_files), output_path, ["src", "dst"], compression=compression)


def run_two_hop_edge_files(spark: SparkSession, num_files: int, input_path: str, output_path: str, compression: str = "none") -> None:
    """Distinct two-step paths of a whitespace-separated edge list as ``src<TAB>dst`` lines in ``num_files`` files of even size.

    Ids are text: ``7`` and ``07`` differ. The output folder must be new. Lines
    with fewer than two tokens are set aside in ``<output_path>_set_aside``.
    The paths are found in as many tasks as their number calls for; only
    their last shuffle, which also removes repeats, has one task per file.
    """
    edges = ops.edge_tokens(read_lines(spark, input_path))
    paths = ops.two_hop_paths(ops.distinct_edges(ops.good_edges(edges))).distinct()
    write_tsv(paths.repartition(num_files, "src", "dst"), output_path, ["src", "dst"], compression=compression)
    write_text(edges.where(~ops.is_good()).select("line"), f"{output_path.rstrip('/')}_set_aside")


def run_follower_counts_tsv(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Write follower counts as ``id<TAB>followers`` lines into a new folder."""
    good = ops.good_edges(load_edges(spark, input_path))
    write_tsv(ops.follower_counts(good), output_path, ["id", "followers"])


# ---------------------------------------------------------------- queries


def _edges(spark: SparkSession, base: str) -> DataFrame:
    return ops.parse_follow_lines(follow_lines(spark, base))


def _good(spark: SparkSession, base: str) -> DataFrame:
    return ops.good_edges(_edges(spark, base))


def _input(base: str) -> str:
    return table_path(base, "follow_lines")


def parse_follow_lines(spark: SparkSession, base: str) -> DataFrame:
    """Follower records under the declared schema; malformed fields become null."""
    return _edges(spark, base)


def edge_validation(spark: SparkSession, base: str) -> DataFrame:
    """Good and quarantined records, read back from both outputs, with ``good`` telling which."""
    out = scratch_path(spark, "edge_validation")
    run_edge_validation(spark, _input(base), out)
    return ops.edge_validation(read_typed_tsv(spark, out, EDGE_SCHEMA))


def follower_counts(spark: SparkSession, base: str) -> DataFrame:
    """Number of followers of each account over good records."""
    return ops.follower_counts(_good(spark, base))


def following_counts(spark: SparkSession, base: str) -> DataFrame:
    """Number of accounts each account follows over good records."""
    return ops.following_counts(_good(spark, base))


def low_follower_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Accounts with fewer than three followers."""
    return ops.low_follower_outliers(ops.follower_counts(_good(spark, base)))


def follower_report(spark: SparkSession, base: str) -> DataFrame:
    """The three stored reports read back and labelled ``followers``, ``followings`` and ``outliers``."""
    root = scratch_path(spark, "follower_report")
    run_follower_report(spark, _input(base), root)
    rows = spark.read.text(root).where(F.col("report") != "quarantine").select("report", F.split("value", "\t", -1).alias("f"))
    return rows.select("report", lenient_long(F.get("f", 0)).alias("user_id"), lenient_long(F.get("f", 1)).alias("n"))


def two_hop_paths(spark: SparkSession, base: str) -> DataFrame:
    """All two-step follower paths with duplicates, written as ``src<TAB>dst`` and read back."""
    out = scratch_path(spark, "two_hop_paths")
    run_two_hop_paths(spark, None, _input(base), out, "gzip")
    return read_typed_tsv(spark, out, [("src", "bigint"), ("dst", "bigint")])


def two_hop_distinct(spark: SparkSession, base: str) -> DataFrame:
    """Distinct two-step follower paths without loops, written as ``src<TAB>dst`` and read back."""
    out = scratch_path(spark, "two_hop_distinct")
    run_two_hop_distinct(spark, _input(base), out, compression="gzip")
    return read_typed_tsv(spark, out, [("src", "bigint"), ("dst", "bigint")])


def two_hop_edge_files(spark: SparkSession, base: str) -> DataFrame:
    """Distinct two-step paths over text ids, written to 20 files and read back with the file each came from."""
    out = scratch_path(spark, "two_hop_edge_files")
    run_two_hop_edge_files(spark, 20, _input(base), out, "gzip")
    return parse_typed_tsv(with_file_index(read_text_lines(spark, out)), [("src", "string"), ("dst", "string")], keep=("file_index",))


def two_hop_paths_by_middle(spark: SparkSession, base: str) -> DataFrame:
    """Two-step paths through each middle account, to size the self-join before running it."""
    return ops.two_hop_paths_by_middle(_good(spark, base))


def distinct_edges(spark: SparkSession, base: str) -> DataFrame:
    """The set of distinct good follower records."""
    return ops.distinct_edges(_good(spark, base))


def edges_without_self_loops(spark: SparkSession, base: str) -> DataFrame:
    """Good follower records without self-follows, repeats kept."""
    return ops.edges_without_self_loops(_good(spark, base))


def neighbour_lists(spark: SparkSession, base: str) -> DataFrame:
    """Each account's followers as a sorted list, repeats kept."""
    return ops.neighbour_lists(_good(spark, base))


def follower_counts_tsv(spark: SparkSession, base: str) -> DataFrame:
    """Follower counts stored as tab-separated text and the stored lines read back."""
    out = scratch_path(spark, "follower_counts_tsv")
    run_follower_counts_tsv(spark, _input(base), out)
    return read_text_lines(spark, out)


def follower_degree_histogram(spark: SparkSession, base: str) -> DataFrame:
    """How many accounts have each number of followers."""
    return ops.follower_degree_histogram(ops.follower_counts(_good(spark, base)))


def top_followed_users(spark: SparkSession, base: str) -> DataFrame:
    """The ten accounts with the most followers, ranked."""
    return ops.top_followed_users(ops.follower_counts(_good(spark, base)))


def mutual_follows(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of distinct accounts that follow each other."""
    return ops.mutual_follows(_good(spark, base))


def follow_recommendations(spark: SparkSession, base: str) -> DataFrame:
    """Two-step connections that are not direct follows, with the number of connecting accounts."""
    return ops.follow_recommendations(_good(spark, base))


def follow_back_ratio(spark: SparkSession, base: str) -> DataFrame:
    """Per followed account: distinct followers, how many it follows back, and the share followed back."""
    return ops.follow_back_ratio(_good(spark, base))


def follower_pagerank(spark: SparkSession, base: str) -> DataFrame:
    """PageRank of accounts, rank flowing from follower to followed."""
    return ops.pagerank(_good(spark, base))


def follower_components(spark: SparkSession, base: str) -> DataFrame:
    """Weakly connected components, each labelled by its smallest account id."""
    return ops.connected_components(_good(spark, base))


def hops_from_hub(spark: SparkSession, base: str) -> DataFrame:
    """Fewest follower hops from the hub account to every account it reaches."""
    return ops.hops_from(_good(spark, base), HUB_ACCOUNT)


# ---------------------------------------------------------------- SQL statements of the same results

_EDGES_CTE = r"""
parts AS (SELECT string_split(line, chr(9)) AS p FROM follow_lines),
fields AS (SELECT trim(p[1], ' ') AS a, CASE WHEN len(p) >= 2 THEN trim(p[2], ' ') END AS b FROM parts),
edges AS (
  SELECT CASE WHEN regexp_full_match(a, '-?[0-9]+') THEN TRY_CAST(a AS BIGINT) END AS id,
         CASE WHEN regexp_full_match(b, '-?[0-9]+') THEN TRY_CAST(b AS BIGINT) END AS fr
  FROM fields),
good AS (SELECT id, fr FROM edges WHERE id IS NOT NULL AND fr IS NOT NULL),
followers AS (SELECT id, count(*)::BIGINT AS followers FROM good GROUP BY id)
"""

PARSE_FOLLOW_LINES_SQL = f"WITH {_EDGES_CTE} SELECT id, fr FROM edges"

EDGE_VALIDATION_SQL = f"WITH {_EDGES_CTE} SELECT id, fr, (id IS NOT NULL AND fr IS NOT NULL) AS good FROM edges"

FOLLOWER_COUNTS_SQL = f"WITH {_EDGES_CTE} SELECT id, followers FROM followers"

FOLLOWING_COUNTS_SQL = f"WITH {_EDGES_CTE} SELECT fr, count(*)::BIGINT AS followings FROM good GROUP BY fr"

LOW_FOLLOWER_OUTLIERS_SQL = f"WITH {_EDGES_CTE} SELECT id, followers FROM followers WHERE followers < 3"

FOLLOWER_REPORT_SQL = f"""
WITH {_EDGES_CTE}
SELECT 'followers' AS report, id AS user_id, followers AS n FROM followers
UNION ALL SELECT 'followings', fr, count(*)::BIGINT FROM good GROUP BY fr
UNION ALL SELECT 'outliers', id, followers FROM followers WHERE followers < 3
"""

TWO_HOP_PATHS_SQL = f"""
WITH {_EDGES_CTE}
SELECT a.id AS src, b.fr AS dst FROM good a JOIN good b ON a.fr = b.id WHERE a.id <> b.fr
"""

TWO_HOP_DISTINCT_SQL = f"""
WITH {_EDGES_CTE}
SELECT DISTINCT a.id AS src, b.fr AS dst FROM good a JOIN good b ON a.fr = b.id WHERE a.id <> b.fr
"""

DISTINCT_EDGES_SQL = f"WITH {_EDGES_CTE} SELECT DISTINCT id, fr FROM good"

EDGES_WITHOUT_SELF_LOOPS_SQL = f"WITH {_EDGES_CTE} SELECT id, fr FROM good WHERE id <> fr"

NEIGHBOUR_LISTS_SQL = f"WITH {_EDGES_CTE} SELECT id, list(fr ORDER BY fr) AS followers_list FROM good GROUP BY id"

FOLLOWER_COUNTS_TSV_SQL = f"WITH {_EDGES_CTE} SELECT id::VARCHAR || chr(9) || followers::VARCHAR AS line FROM followers"

FOLLOWER_DEGREE_HISTOGRAM_SQL = f"WITH {_EDGES_CTE} SELECT followers, count(*)::BIGINT AS accounts FROM followers GROUP BY followers"

TOP_FOLLOWED_USERS_SQL = f"""
WITH {_EDGES_CTE}
SELECT (row_number() OVER (ORDER BY followers DESC, id))::INTEGER AS rank, id, followers FROM followers
ORDER BY followers DESC, id LIMIT 10
"""

MUTUAL_FOLLOWS_SQL = f"""
WITH {_EDGES_CTE}
SELECT DISTINCT a.id AS user_a, a.fr AS user_b FROM good a JOIN good b ON a.id = b.fr AND a.fr = b.id WHERE a.id < a.fr
"""

FOLLOW_RECOMMENDATIONS_SQL = f"""
WITH {_EDGES_CTE},
d AS (SELECT DISTINCT id, fr FROM good),
p AS (SELECT a.id AS src, b.fr AS dst, a.fr AS mid FROM d a JOIN d b ON a.fr = b.id WHERE a.id <> b.fr)
SELECT src, dst, count(DISTINCT mid)::BIGINT AS via FROM p
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.id = p.src AND d.fr = p.dst)
GROUP BY src, dst
"""

FOLLOW_BACK_RATIO_SQL = f"""
WITH {_EDGES_CTE},
d AS (SELECT DISTINCT id, fr FROM good WHERE id <> fr),
f AS (SELECT id, count(*) AS followers FROM d GROUP BY id),
b AS (SELECT a.id, count(*) AS followed_back FROM d a JOIN d r ON a.id = r.fr AND a.fr = r.id GROUP BY a.id)
SELECT f.id, f.followers::BIGINT AS followers, coalesce(b.followed_back, 0)::BIGINT AS followed_back,
       coalesce(b.followed_back, 0) / f.followers AS ratio
FROM f LEFT JOIN b USING (id)
"""

TWO_HOP_PATHS_BY_MIDDLE_SQL = f"""
WITH {_EDGES_CTE}
SELECT a.fr AS middle, count(*)::BIGINT AS pairs, count(*) FILTER (WHERE a.id <> b.fr)::BIGINT AS paths
FROM good a JOIN good b ON a.fr = b.id GROUP BY a.fr
"""

# The paths alone: which file holds which one is open.
TWO_HOP_EDGE_PATHS_SQL = r"""
WITH t AS (SELECT regexp_extract_all(line, '[^ \t\n\r\f]+') AS t FROM follow_lines),
e AS (SELECT DISTINCT t[1] AS a, t[2] AS b FROM t WHERE len(t) >= 2)
SELECT DISTINCT x.a AS src, y.b AS dst FROM e x JOIN e y ON x.b = y.a WHERE x.a <> y.b
"""
