"""Text sinks.

Outputs are plain tab-separated lines: each field in its plain string form,
unquoted, with null as an empty field. A sink never overwrites: writing to
an existing folder fails.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.render import delimited
from sluice.operators.relational import stored

# A power of two, so that no run reaches from one partition's row ids into the next one's.
ROWS_PER_RUN = 8192


def to_lines(df: DataFrame, fields: Sequence[Column | str] | None = None, sep: str = "\t") -> DataFrame:
    """One ``line`` column rendering ``fields`` (default: all columns) joined by ``sep``."""
    fields = list(fields) if fields is not None else df.columns
    return df.select(delimited(*fields, sep=sep).alias("line"))


def write_text(lines: DataFrame, path: str, compression: str = "none") -> None:
    """Write a one-column DataFrame as UTF-8 text files into a new folder.

    ``compression`` is a codec name such as ``gzip``; Spark's text reader
    recognizes such files by their names.

    Readers take a byte-order mark at the start of a file for no text, so a
    first line that begins with that character gets one more in front.
    """
    (name,) = lines.columns
    first = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)) == 0
    marked = F.when(first & F.startswith(F.col(name), F.lit("\ufeff")), F.concat(F.lit("\ufeff"), F.col(name))).otherwise(F.col(name))
    lines.select(marked.alias(name)).write.mode("errorifexists").text(path, compression=compression)


def write_tsv(df: DataFrame, path: str, fields: Sequence[Column | str] | None = None, num_files: int | None = None, compression: str = "none") -> None:
    """Write rows as tab-separated lines into a new folder, in ``num_files`` files if given."""
    lines = to_lines(df, fields)
    if num_files is not None:
        lines = lines.repartition(num_files)
    write_text(lines, path, compression)


def write_partitioned_sorted(
    df: DataFrame, path: str, num_files: int | None, keys: Sequence[str], sort_by: Sequence[Column | str], fields: Sequence[Column | str] | None = None
) -> None:
    """Write at most ``num_files`` files (as many as suit the data if None); all rows of one key share a file and each file is sorted.

    Rows are dealt to the files by a hash of ``keys``. A given number of files
    may be far too few tasks to sort all rows, so these are sorted in as many
    tasks as suit the data. The rows that a file gets of each run of
    ``ROWS_PER_RUN`` sorted rows are joined into one text, and the task that
    writes the file only puts these texts in order.
    """
    if num_files is None:
        write_text(to_lines(df.repartition(*keys).sortWithinPartitions(*sort_by), fields), path)
        return
    fields = list(fields) if fields is not None else df.columns
    # The ids rise in the order of the sort, across its partitions too.
    rows = df.orderBy(*sort_by).select(
        F.pmod(F.hash(*keys), F.lit(num_files)).alias("file"), F.monotonically_increasing_id().alias("place"), delimited(*fields).alias("line")
    )
    runs = rows.groupBy("file", F.floor(F.col("place") / ROWS_PER_RUN).alias("run")).agg(F.array_sort(F.collect_list(F.struct("place", "line"))).alias("rows"))
    texts = runs.select("file", "run", F.array_join("rows.line", "\n").alias("line"))
    write_text(texts.repartitionById(num_files, F.col("file")).sortWithinPartitions("run").select("line"), path)


def with_file_index(lines: DataFrame) -> DataFrame:
    """Add ``file_index``, which numbers the files that lines were read from 0, 1, ... in the order of their names.

    One row per file is ranked, then broadcast: the list is as long as the
    number of files written.
    """
    named = lines.select(*lines.columns, F.col("_metadata.file_path").alias("_file"))
    files = named.select("_file").distinct()
    indexed = files.select("_file", (F.row_number().over(Window.orderBy("_file")) - 1).cast("int").alias("file_index"))
    return named.join(F.broadcast(indexed), "_file").select("file_index", *lines.columns)


def with_file_positions(lines: DataFrame) -> DataFrame:
    """Add ``file_index`` and the 1-based ``row_in_file`` to lines read back from text files.

    ``file_index`` numbers the files 0, 1, ... in the order of their names.
    A line's position is its place in the split it was read from, plus the
    lines of the file's earlier splits. Only the list of splits is ranked and
    broadcast, so no task sorts or holds the lines of a whole file. The lines
    are stored once, for both passes to see the same splits.
    """
    named = stored(
        lines.select(
            *lines.columns,
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_seq"),
        )
    )
    splits = named.groupBy("_file", "_block").agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    placed = splits.select(
        "_file",
        "_block",
        (F.dense_rank().over(Window.orderBy("_file")) - 1).cast("int").alias("file_index"),
        (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"),
    )
    return named.join(F.broadcast(placed), ["_file", "_block"]).select(
        "file_index",
        (F.col("_seq") + F.col("_shift")).alias("row_in_file"),
        *lines.columns,
    )
