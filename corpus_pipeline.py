"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. ``sf_dir``
holds the tables with the labels.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import near_duplicates, packing, quality_classifier, quality_rules, secrets
from sluice.session import scratch_path
from sluice.sources.tables import read_table


def drop_rule_failures(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the certified quality rules."""
    labels = read_table(spark, sf_dir, "labels", ["doc_id", "quality"])
    cutoffs = quality_rules.certified_cutoffs(quality_rules.statistics_table(docs), labels)
    # Working out the statistics again beside the texts is cheaper than a join that would shuffle the texts.
    return quality_rules.judged(quality_rules.measured(docs), cutoffs).where("kept").select("row.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier accepts."""
    model = quality_classifier.train(docs, read_table(spark, sf_dir, "labels", ["doc_id", "quality"]))
    # Rows travel as one column, so theirs may be named like those of the classifier.
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), docs["text"])
    return quality_classifier.classify(rows, model, ["row"]).where("predicted = 1").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id, if any has one.

    Rows are told apart by id and text, so different texts that share an id,
    or have none, are judged each on its own.
    """
    hashes = F.xxhash64("text"), F.xxhash64(F.lit("second"), "text")
    rows = docs.withColumn("_row", F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", hashes[0].alias("a"), hashes[1].alias("b")))
    groups = near_duplicates.near_duplicates(rows, key="_row")
    copies = groups.where("_row != component_id").select("_row").distinct()
    kept = rows.join(copies, "_row", "left_anti")
    repeated = groups.groupBy("_row").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_row")
    if not repeated.isEmpty():
        single = kept.join(repeated, "_row", "left_semi").dropDuplicates(["_row"])
        kept = kept.join(repeated, "_row", "left_anti").unionByName(single)
    return kept.select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts; ``n_chars`` follows the new text."""
    cleaned = secrets.redact(docs, secrets.train(secrets.labelled_strings(docs)))
    return cleaned.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars"))) if "n_chars" in docs.columns else cleaned


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the remaining documents, placed in training sequences."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(docs, vocabulary))


STAGES = [
    ("quality rules", drop_rule_failures),
    ("quality classifier", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; stage results are kept in the shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
