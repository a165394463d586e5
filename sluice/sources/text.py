"""Text sources: plain lines, typed tab-separated records and word lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.parsing import lenient_cast
from sluice.functions.tokens import WHITESPACE, tokenize
from sluice.sources.tables import spread

# The declared schema of a flow record: 13 tab-separated fields.
FLOW_SCHEMA = [
    ("ts", "bigint"),
    ("sport", "string"),
    ("dport", "string"),
    ("sip", "string"),
    ("dip", "string"),
    ("l3proto", "string"),
    ("l4proto", "string"),
    ("flags", "string"),
    ("phypkt", "string"),
    ("netpkt", "string"),
    ("overhead", "string"),
    ("phybyte", "string"),
    ("netbyte", "bigint"),
]

# The declared schema of a follower record: account, then the follower.
EDGE_SCHEMA = [("id", "bigint"), ("fr", "bigint")]


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``; LF, CR or CRLF end a line."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_lines(spark: SparkSession, path: str, column: str = "line") -> DataFrame:
    """Lines from a Parquet table (``*.parquet``) or from plain text files."""
    if path.rstrip("/").endswith(".parquet"):
        return spread(spark.read.parquet(path).select(F.col(column).alias("line")))
    return spread(read_text_lines(spark, path))


def split_fields(line: Column | str, count: int, rest_in_first: bool = False) -> list[Column]:
    """The first ``count`` tab-separated fields of ``line``; missing ones are null.

    With ``rest_in_first`` the line is split from the right instead: the last
    ``count - 1`` tab-free fields are taken and everything before them, tabs
    included, is the first field.
    """
    line = F.col(line) if isinstance(line, str) else line
    if rest_in_first and count > 1:
        pattern = r"(?s)\A(.*)" + r"\t([^\t]*)" * (count - 1) + r"\z"
        matched = line.rlike(pattern)
        return [F.when(matched, F.regexp_extract(line, pattern, i + 1)) for i in range(count)]
    parts = F.split(line, "\t", -1)
    return [F.get(parts, i) for i in range(count)]


def parse_typed_tsv(lines: DataFrame, schema: Sequence[tuple[str, str]], column: str = "line", rest_in_first: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Impose a declared schema on tab-separated lines without ever failing.

    Extra fields are ignored; a missing, empty or unconvertible field is null.
    """
    fields = split_fields(column, len(schema), rest_in_first)
    return lines.select(
        *keep,
        *[lenient_cast(f, dtype).alias(name) for f, (name, dtype) in zip(fields, schema)],
    )


def read_typed_tsv(spark: SparkSession, path: str, schema: Sequence[tuple[str, str]], rest_in_first: bool = False) -> DataFrame:
    """Tab-separated text files under ``path`` with a declared schema imposed leniently."""
    return parse_typed_tsv(read_text_lines(spark, path), schema, rest_in_first=rest_in_first)


def word_set(lines: DataFrame, column: str = "line") -> DataFrame:
    """The distinct whitespace tokens of a word-list file, one row per word."""
    return lines.select(F.explode(tokenize(column, WHITESPACE)).alias("word")).distinct()


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """The distinct whitespace tokens of a word-list file or table."""
    return word_set(read_lines(spark, path))
