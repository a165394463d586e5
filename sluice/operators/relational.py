"""Relational building blocks shared by the job families.

* ``top_k``: a global top-k that never sorts the whole input
  (``TakeOrderedAndProject``), numbered 1..k afterwards.
* ``hot_keys`` / ``salted_join``: an equi-join that spreads keys with more
  work than a task's share over several tasks.
* ``with_global_position``: 1-based positions in a total order without
  funnelling rows through one task.
* ``group_to_bags``: nest the rows of each key, the ``GROUP ... BY`` shape.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.session import ensure_checkpoint_dir, scratch_path

# A task's fair share of the work is cut into this many parts. Keys with more
# work than one part are split, so no task gets much more than its share.
PARTS_PER_TASK = 4
# Joins whose output is much larger than their inputs run in tasks of about this many rows.
JOIN_ROWS_PER_TASK = 1_000_000
# More tasks than this cost the scheduler more than they save.
MOST_TASKS = 100_000


def top_k(df: DataFrame, order: Sequence[Column], k: int = 10, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order``, with ``rank`` 1..k.

    ``orderBy(...).limit(k)`` is planned as a per-partition top-k followed by
    a merge of at most ``k`` rows per partition, so the ranking window below
    runs over ``k`` rows only.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col), *df.columns)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there from now on."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and read it from there from now on.

    Like :func:`materialize`, but columns are compressed, so text that
    repeats takes little room. Neither order nor partitioning is kept.
    """
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _shuffle_tasks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys of ``df`` with too many rows for one task, and the number of salts that spread them.

    Returns ``_hot_key``, ``_split_left`` and ``_salts``. Threshold and salts
    follow from the rows a shuffle task gets on average, so fewer than
    ``PARTS_PER_TASK`` keys per task qualify and the table can be broadcast.
    The rows per key are counted in one pass, pre-aggregated on the map side,
    and materialised once.
    """
    counts = materialize(df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_hot_key")).agg(F.count(F.lit(1)).alias("_n")))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    part = max(total / (PARTS_PER_TASK * _shuffle_tasks(df)), 1.0)
    return counts.where(F.col("_n") > part).select("_hot_key", F.lit(True).alias("_split_left"), F.ceil(F.col("_n") / part).cast("int").alias("_salts"))


def hot_keys_of_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, tasks: int | None = None) -> tuple[DataFrame, int]:
    """Keys with too much work for one task of a join, and the number of tasks.

    The work of a key is the rows it takes in and the pairs it gives out.
    ``tasks`` follows from the total unless given. ``_split_left`` tells which
    side has more rows under the key: that side is spread over ``_salts``
    parts and the other one replicated. Fewer than ``PARTS_PER_TASK`` keys
    per task qualify. Both sides are counted in one aggregation.
    """
    sides = left.select(F.col(left_key).alias("_k"), F.lit(1).alias("_l"), F.lit(0).alias("_r")).unionByName(
        right.select(F.col(right_key).alias("_k"), F.lit(0).alias("_l"), F.lit(1).alias("_r"))
    )
    counts = materialize(
        sides.where(F.col("_k").isNotNull()).groupBy("_k").agg(F.sum("_l").cast("double").alias("_nl"), F.sum("_r").cast("double").alias("_nr"))
    )
    work = F.col("_nl") * F.col("_nr") + F.col("_nl") + F.col("_nr")
    total = counts.agg(F.sum(work)).first()[0] or 0.0
    tasks = tasks or min(int(total // JOIN_ROWS_PER_TASK) + 1, MOST_TASKS)
    part = max(total / (PARTS_PER_TASK * tasks), 1.0)
    salts = F.least(F.ceil(work / part), F.greatest("_nl", "_nr")).cast("int")
    hot = counts.where(work > part).select(F.col("_k").alias("_hot_key"), (F.col("_nl") >= F.col("_nr")).alias("_split_left"), salts.alias("_salts"))
    return hot, tasks


def salted(df: DataFrame, key: str, hot: DataFrame, salt_by: Sequence[str], split_when: bool, name: str) -> DataFrame:
    """One side of a salted join: add the salt column ``name``.

    A side is split (one salt per row, from a hash of ``salt_by``, so a
    retried task reproduces its rows) where ``_split_left == split_when`` for
    its key, replicated once per salt where it is the other side, and gets
    salt 0 for cold keys. Both sides of a join must be salted with the same
    hot-key table.
    """
    marked = df.join(F.broadcast(hot), df[key] == hot["_hot_key"], "left")
    salt = (
        F.when(F.col("_split_left") == F.lit(split_when), F.array(F.pmod(F.xxhash64(*salt_by), F.col("_salts")).cast("int")))
        .when(F.col("_split_left") == F.lit(not split_when), F.sequence(F.lit(0), F.col("_salts") - 1))
        .otherwise(F.array(F.lit(0)))
    )
    return marked.withColumn(name, F.explode(salt)).drop("_hot_key", "_split_left", "_salts")


def salted_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, salt_by: Sequence[str], right_salt_by: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Inner equi-join ``left.left_key == right.right_key`` in ``tasks`` partitions of similar work.

    Without ``tasks``, their number follows from the size of the output,
    which adaptive execution does not know when it merges small inputs. Both
    sides are therefore partitioned explicitly; a number below the session's
    shuffle partitions is reached by merging partitions after the join.
    Rows of a key are ordered by the columns they are salted by, so that
    neighbours in the output are alike and compress well. Column names of the
    two sides must not clash.
    """
    hot, tasks = hot_keys_of_join(left, right, left_key, right_key, tasks)
    left_s = salted(left, left_key, hot, salt_by, True, "_salt_l").repartition(tasks, left_key, "_salt_l").sortWithinPartitions(left_key, "_salt_l", *salt_by)
    right_s = salted(right, right_key, hot, right_salt_by, False, "_salt_r").repartition(tasks, right_key, "_salt_r").sortWithinPartitions(right_key, "_salt_r", *right_salt_by)
    joined = left_s.join(right_s, (left_s[left_key] == right_s[right_key]) & (left_s["_salt_l"] == right_s["_salt_r"]), "inner")
    return joined.drop("_salt_l", "_salt_r").coalesce(tasks)


def prepare_salted(big: DataFrame, key: str, hot: DataFrame, salt_by: Sequence[str]) -> Bucketed:
    """Salt the large side of a join that is repeated every round, and store it bucketed on ``(key, salt)``.

    Use with :func:`join_prepared`; the large side is then never shuffled
    again, whatever joins it. :func:`release` the result when done.
    """
    return bucketed(salted(big, key, hot, salt_by, True, "_salt_l"), [key, "_salt_l"])


def join_prepared(
    prepared: Bucketed,
    small: DataFrame,
    key: str,
    small_key: str,
    hot: DataFrame,
    small_salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Inner join of a side from :func:`prepare_salted` with a smaller side, shuffling only the smaller one."""
    big = prepared.df
    small_s = salted(small, small_key, hot, list(small_salt_by or [small_key]), False, "_salt_r")
    cond = (big[key] == small_s[small_key]) & (big["_salt_l"] == small_s["_salt_r"])
    return big.join(small_s, cond).drop("_salt_l", "_salt_r")


def with_global_position(df: DataFrame, order: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """Sort ``df`` by ``order`` and number the rows 1..n in that order.

    The sort range-partitions the rows; each row's position is its index in
    its partition plus the number of rows in all earlier partitions. Only one
    count per partition is combined, so no task ever sees more than its own
    partition. The sorted rows are reused by both passes, and the per-partition
    counts (one row per partition, a bounded table) are broadcast.
    """
    sorted_df = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    sorted_df = materialize(sorted_df)
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.select(
        "_part",
        "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).fillna(0, ["_before"])
    positioned = sorted_df.join(F.broadcast(offsets), "_part")
    return positioned.select(
        (F.col("_before") + F.col("_mid") - F.col("_first") + 1).alias(pos_col),
        *df.columns,
    )


class Bucketed(NamedTuple):
    """A bucketed copy of a DataFrame and the catalog name it is registered under (``None`` if unregistered)."""

    df: DataFrame
    table: str | None


def bucketed(df: DataFrame, keys: Sequence[str], buckets: int | None = None) -> Bucketed:
    """A copy of ``df`` stored bucketed by ``keys`` in the shared checkpoint folder.

    Iterative jobs join the same large table on the same keys every round.
    Read back as a bucketed table, it is already partitioned on those keys,
    so each round shuffles only the other, smaller side. The copy is
    registered in the session catalog under a generated name until
    :func:`release`; its files stay in the checkpoint folder with the job's
    other checkpoints. If the catalog refuses the table, a plain checkpoint
    is used instead: results are the same, but rounds shuffle the copy.
    """
    spark = df.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"sluice_bucketed_{uuid.uuid4().hex}"
    # Hash-partitioning on the bucket keys first puts each bucket in one task,
    # so every bucket is written as one file.
    arranged = df.repartition(buckets, *keys)
    try:
        arranged.write.bucketBy(buckets, *keys).option("path", scratch_path(spark, "bucketed")).saveAsTable(name)
    except AnalysisException:
        return Bucketed(materialize(arranged), None)
    return Bucketed(spark.table(name), name)


def release(copy: Bucketed) -> None:
    """Remove the catalog entry of a bucketed copy (its files are kept)."""
    if copy.table:
        copy.df.sparkSession.sql(f"DROP TABLE IF EXISTS {copy.table}")


def group_to_bags(df: DataFrame, keys: Sequence[str], bag: str, values: Sequence[str], sort: bool = True) -> DataFrame:
    """One row per key holding the array of its rows' ``values`` (sorted if asked).

    A bag is materialised in one row, so use this for output that must be
    nested, never as a step towards a count.
    """
    item = F.col(values[0]) if len(values) == 1 else F.struct(*values)
    collected = F.collect_list(item)
    return df.groupBy(*keys).agg((F.array_sort(collected) if sort else collected).alias(bag))


def split_by(df: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """Rows where ``predicate`` is true, and all other rows (false or null)."""
    p = F.coalesce(predicate, F.lit(False))
    return df.where(p), df.where(~p)
