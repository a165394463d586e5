"""The operators applied to the tables of a base folder.

Each function takes ``(spark, base)``, reads ``<base>/<table>.parquet`` and
returns one DataFrame. Vocabulary files are found in the folder that the
environment variable ``TOKENIZER_DIR`` names, unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm import byte_bpe, chat, even_packing, html_text, near_duplicates, packing, quality_classifier, quality_rules, secrets, token_alignment, vectors
from sluice.sources.tables import read_table


def _vocabulary(path: str | None, name: str) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Secrets in every document: counts per fixed format, a digest of those spans, and all spans."""
    docs = read_table(spark, base, "documents", ["doc_id", "text"])
    found = secrets.scan(docs, secrets.train(secrets.labelled_strings(docs)))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_random")


def pack_documents(spark: SparkSession, base: str, vocabulary: str | None = None, capacity: int = 4096) -> DataFrame:
    """Every document's token pieces with their places in as few sequences as best fit needs."""
    docs = read_table(spark, base, "documents", ["doc_id", "text"])
    return packing.pack(packing.token_pieces(docs, _vocabulary(vocabulary, "word_bpe_49k.json"), capacity), capacity)


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint of every document and the component of near copies it belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, base, "documents", ["doc_id", "text"]))


def extract_main_text(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page, without menus, adverts, comments and the like."""
    return html_text.main_text(read_table(spark, base, "pages", ["page_id", "url", "html"]), html_text.train(), ["page_id", "url"])


def judge_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality statistics of every document and whether the certified rules keep it."""
    docs = read_table(spark, base, "documents", ["doc_id", "text", "lang"])
    labels = read_table(spark, base, "labels", ["doc_id", "quality"])
    rows = quality_rules.statistics_table(docs)
    judged = quality_rules.judged(rows, quality_rules.certified_cutoffs(rows, labels))
    return judged.select("row.doc_id", *(f"statistics.{c}" for c in quality_rules.BASE), "base_failed", "kept")


def encode_documents(spark: SparkSession, base: str, ranks: str | None = None) -> DataFrame:
    """Byte-level BPE of every document, there and back, as digests."""
    docs = read_table(spark, base, "documents", ["doc_id", "text"])
    return byte_bpe.encode_decode(docs, _vocabulary(ranks, "byte_bpe_multi_50k.tiktoken"))


def score_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, from a discriminant fitted on labelled documents that are not held out."""
    docs = read_table(spark, base, "documents", ["doc_id", "text"])
    model = quality_classifier.train(docs, read_table(spark, base, "labels", ["doc_id", "quality"]))
    scored = quality_classifier.classify(docs, model, ["doc_id"])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten nearest neighbours found for every hundredth vector."""
    table = read_table(spark, base, "embeddings", ["vec_id", "embedding"])
    return vectors.nearest_neighbours(table, F.col("vec_id") % 100 == 0)


def chat_conversations(spark: SparkSession, base: str) -> DataFrame:
    """Chat text of every logged conversation that no other one continues."""
    return chat.format_conversations(read_table(spark, base, "conversations"))


def pack_evenly(spark: SparkSession, base: str, vocabulary: str | None = None, capacity: int = 4096) -> DataFrame:
    """Every document's token pieces in sequences of even size that need no padding."""
    docs = read_table(spark, base, "documents", ["doc_id", "text"])
    return even_packing.pack_evenly(docs, _vocabulary(vocabulary, "word_bpe_49k.json"), capacity)


def align_tokenizers(spark: SparkSession, base: str, ranks: str | None = None, pieces: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary line up in every document."""
    docs = read_table(spark, base, "documents", ["doc_id", "text"])
    return token_alignment.aligned(docs, _vocabulary(ranks, "byte_bpe_50k.tiktoken"), _vocabulary(pieces, "piece_bpe_32k.model"))
