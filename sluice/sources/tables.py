"""Readers for the Parquet tables the jobs take as input.

A table lives at ``<base>/<name>.parquet``. Readers select only the columns a
job needs so that the scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    """The path of table ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Table ``name`` under ``base``, pruned to ``columns`` and spread over the cluster's cores."""
    df = spark.read.parquet(table_path(base, name))
    return spread(df.select(*columns) if columns else df)


def spread(df: DataFrame) -> DataFrame:
    """Give the scan of a small table as many partitions as the cluster has cores.

    A small table stored as one row group would otherwise be tokenized or
    parsed by a single task; its rows are dealt round-robin instead. Spark
    aims at one split per core and packs at most two splits' worth into a
    partition, unless there are less than ``spark.sql.files.openCostInBytes``
    (4 MB) per core. Only such tables have partitions for half of the cores
    or fewer, so nothing larger is ever shuffled here.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() <= cores:
        return df.repartition(cores)
    return df


def corpus_lines(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """The corpus lines table."""
    return read_table(spark, base, "corpus_lines", columns)


def stop_list(spark: SparkSession, base: str) -> DataFrame:
    """The stop-word file's lines."""
    return read_table(spark, base, "stop_list", ["line"])


def follow_lines(spark: SparkSession, base: str) -> DataFrame:
    """The raw follower records."""
    return read_table(spark, base, "follow_lines", ["line"])


def packet_lines(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """The packet-capture lines."""
    return read_table(spark, base, "packet_lines", columns or ["line_id", "line"])


def flow_records(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    """The flow records."""
    return read_table(spark, base, "flow_records", columns)
