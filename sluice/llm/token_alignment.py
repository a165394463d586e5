"""Align the tokens of two tokenizers and score every link by how many documents hold its id pair.

A token of one tokenizer is linked to those of the other whose bytes it
overlaps. The links are kept as an inverted index: for each id pair a
compressed bitmap of the documents that hold it, and further planes with the
binary digits of how often they do. Population counts of the bitmaps give the
document count of each pair, and the same postings carry the counts back to
the documents.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sluice.llm.rows import bounded_slices
from sluice.session import scratch_path, ship_package

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Different pairs of the documents of one block, counted once per document: 16 bytes each while a block is built.
BLOCK_ENTRIES = 2_000_000
# Characters tokenised at a time.
SLICE_CHARS = 500_000
# A posting names the byte of a bitmap by 16 bits, so a block holds at most eight times as many documents.
BLOCK_DOCUMENTS = 8 << 16
DOCUMENT_BITS = 20
POSTING = np.dtype([("at", "<u2"), ("bits", "u1")])

# Columns of the stored index: rows of postings have a plane, rows of documents have a number within their block.
POSTINGS = {"block": "long", "a": "int", "b": "int", "plane": "int", "n": "int", "bitmap": "binary"}
DOCUMENTS = {"doc": "int", "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long", "groups_sha256": "string"}
ARROW = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}


class Aligner:
    """Tokenise texts both ways and cut them into groups where tokens of both end.

    ``ranks`` belong to a byte-level vocabulary, which gets each text with a
    space in front; ``pieces`` is a sentence-piece model that adds that space.
    """

    def __init__(self, ranks: bytes, pieces: bytes) -> None:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.first = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        size = self.second.get_piece_size()
        self.second_bytes = [self._piece_bytes(i) for i in range(size)]
        self.first_lengths = np.zeros(max(table.values()) + 1, np.int64)
        for token, rank in table.items():
            self.first_lengths[rank] = len(token)
        self.second_lengths = np.array([len(b) for b in self.second_bytes], np.int64)
        first, second = map(str, range(len(self.first_lengths))), [str(i) for i in range(size)]
        # Each id as text with the sign that follows it: inside a group, then at its end.
        firsts = list(first)
        self.written = [*(i + "," for i in firsts), *(i + "|" for i in firsts), *(i + "," for i in second), *(i + ";" for i in second)]

    def _piece_bytes(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()

    def tokens(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray] | None]:
        """Both id lists of each text, or None for an empty one or one that the tokens don't spell out."""
        found = []
        for text, second in zip(texts, self.second.encode(texts, num_threads=1)):
            first = self.first.encode_ordinary(" " + text) if text else []
            whole = b" " + text.encode()
            same = bool(text) and self.first.decode_bytes(first) == whole and b"".join([self.second_bytes[i] for i in second]) == whole
            found.append((np.array(first, np.int64), np.array(second, np.int64)) if same else None)
        return found

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, str]:
        """``(groups, linked ids of a, linked ids of b, groups as text)``, one link per entry.

        Two tokens overlap in exactly one stretch between neighbouring token
        ends of either list, so the stretches are the links.
        """
        a_ends, b_ends = self.first_lengths[a].cumsum(), self.second_lengths[b].cumsum()
        ends = np.union1d(a_ends, b_ends)
        of_a, of_b = a_ends.searchsorted(ends), b_ends.searchsorted(ends)
        shared = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_last, b_last = a_ends.searchsorted(shared), b_ends.searchsorted(shared)
        a_group, b_group = shared.searchsorted(a_ends), shared.searchsorted(b_ends)
        # In order: a group's ids of `a`, then those of `b`.
        written = np.empty(len(a) + len(b), np.int64)
        a_sign, b_sign = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_sign[a_last], b_sign[b_last] = 1, 1
        b_before = np.concatenate([[0], b_last + 1])
        sizes = len(self.first_lengths), len(self.second_lengths)
        written[np.arange(len(a)) + b_before[a_group]] = a + a_sign * sizes[0]
        written[np.arange(len(b)) + a_last[b_group] + 1] = 2 * sizes[0] + b + b_sign * sizes[1]
        text = "".join([self.written[i] for i in written.tolist()])[:-1]
        return len(shared), a[of_a], b[of_b], text


def _bitmaps(codes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """``(codes, documents, bitmap)`` per code, from entries sorted by code and document; bytes without a document are left out."""
    places = docs >> 3
    new = np.flatnonzero(np.concatenate([[True], (codes[1:] != codes[:-1]) | (places[1:] != places[:-1])]))
    postings = np.empty(len(new), POSTING)
    postings["at"] = places[new]
    postings["bits"] = np.bitwise_or.reduceat(1 << (docs & 7), new)
    starts = np.flatnonzero(np.concatenate([[True], codes[new][1:] != codes[new][:-1]]))
    offsets = np.concatenate([starts, [len(new)]])
    sizes = np.diff(np.concatenate([new[starts], [len(codes)]]))
    packed = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer((offsets * POSTING.itemsize).astype(np.int32)), pa.py_buffer(postings)])
    return codes[new[starts]], sizes, packed


def _postings(keys: np.ndarray, links: np.ndarray, pieces: int) -> Iterator[dict]:
    """Index columns of one block: plane 0 holds the documents of each pair, plane ``k`` the bit ``k - 1`` of its further links."""
    order = keys.argsort()
    keys, more = keys[order], links[order] - 1
    planes = [np.ones(len(keys), bool), *(more >> bit & 1 == 1 for bit in range(int(more.max()).bit_length()))]
    for plane, held in enumerate(planes):
        if held.any():
            codes, sizes, bitmap = _bitmaps(keys[held] >> DOCUMENT_BITS, keys[held] & ((1 << DOCUMENT_BITS) - 1))
            yield {"a": codes // pieces, "b": codes % pieces, "plane": np.full(len(codes), plane), "n": sizes, "bitmap": bitmap}


@lru_cache(maxsize=1)
def _aligner(ranks: bytes, pieces: bytes) -> Aligner:
    return Aligner(ranks, pieces)


def _indexer(ranks: bytes, pieces: bytes) -> Callable:
    types = {name: ARROW[t] for name, t in (POSTINGS | DOCUMENTS).items()}

    def batch_of(rows: int, block: int, keys: pa.Array, columns: dict) -> pa.RecordBatch:
        columns = {"block": np.full(rows, block), **columns}
        made = [pa.array(columns[n]).cast(t) if n in columns else pa.nulls(rows, t) for n, t in types.items()]
        return pa.RecordBatch.from_arrays([keys, *made], names=["_key", *types])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(ranks, pieces)
        size = aligner.second.get_piece_size()
        block, docs, held = TaskContext.get().partitionId() << 32, 0, 0
        keys: list[np.ndarray] = []
        links: list[np.ndarray] = []

        def postings(key_type: pa.DataType) -> Iterator[pa.RecordBatch]:
            if keys:
                for columns in _postings(np.concatenate(keys), np.concatenate(links), size):
                    yield batch_of(len(columns["a"]), block, pa.nulls(len(columns["a"]), key_type), columns)

        key_type = pa.null()
        for batch in batches:
            key_type = batch.column(0).type
            for start, texts in bounded_slices(batch.column(1), SLICE_CHARS):
                if held > BLOCK_ENTRIES or docs + len(texts) > BLOCK_DOCUMENTS:
                    yield from postings(key_type)
                    block, docs, held, keys, links = block + 1, 0, 0, [], []
                rows = []
                for doc, pair in enumerate(aligner.tokens(texts), docs):
                    if pair is None:
                        rows.append((doc, 0, 0, 0, 0, ""))
                        continue
                    groups, a, b, text = aligner.align(*pair)
                    found, n = np.unique(((a * size + b) << DOCUMENT_BITS) + doc, return_counts=True)
                    keys.append(found)
                    links.append(n)
                    held += len(found)
                    rows.append((doc, len(pair[0]), len(pair[1]), groups, len(a), sha256(text.encode()).hexdigest()))
                yield batch_of(len(texts), block, batch.column(0).slice(start, len(texts)), {n: list(c) for n, c in zip(DOCUMENTS, zip(*rows))})
                docs += len(texts)
        yield from postings(key_type)

    return run


def _scores(docs: pa.Table, postings: pa.Table) -> pa.Table:
    """``docs`` of one block with the counts of each one's links, added up from the block's postings."""
    order = docs.column("doc").to_numpy()
    best, total = np.zeros((2, int(order.max()) + 1 if len(order) else 0), np.int64)
    for batch in postings.to_batches():
        columns = dict(zip(postings.column_names, batch.columns))
        found = np.frombuffer(b"".join(columns["bitmap"].to_pylist()), POSTING)
        sizes = pc.binary_length(columns["bitmap"]).to_numpy() // POSTING.itemsize
        weight = 1 << np.maximum(columns["plane"].to_numpy().astype(np.int64) - 1, 0)
        places = found["at"].astype(np.int64) << 3
        for into, value in ((total, columns["count"]), (best, columns["best"])):
            added = np.repeat(weight * value.to_numpy(), sizes)
            for bit in range(8):
                held = found["bits"] >> bit & 1 == 1
                np.add.at(into, places[held] + bit, added[held])
    return docs.drop_columns(["block", "doc"]).append_column("n_best", pa.array(best[order])).append_column("count_sum", pa.array(total[order]))


def aligned(docs: DataFrame, ranks_path: str, pieces_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts of tokens, groups and links of each row, with the document counts of its links.

    Returns ``key``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``
    (links whose pair is in as many documents as any with that first id),
    ``count_sum`` (document counts added up over links) and
    ``groups_sha256``, a digest of the groups as ``a1,a2|b1;a3|b2,b3``. Null
    and empty texts, and texts that the tokens do not spell out, have zeros
    and an empty digest. Repeated rows are documents of their own. An empty
    table gives an empty result.

    The index is stored once in the shared checkpoint folder; only postings
    and counts are shuffled, never texts or tokens.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(ranks_path, "rb") as f:
        ranks = f.read()
    with open(pieces_path, "rb") as f:
        pieces = f.read()
    source = docs.select(docs[key].alias("_key"), docs[text].alias("_text"))
    key_column = f"_key {source.schema['_key'].dataType.simpleString()}"
    layout = ", ".join([key_column, *(f"{name} {t}" for name, t in (POSTINGS | DOCUMENTS).items())])
    path = scratch_path(spark, "token-alignment")
    source.mapInArrow(_indexer(ranks, pieces), layout).write.parquet(path)
    postings = spark.read.schema(layout).parquet(path).where("plane IS NOT NULL").select(*POSTINGS)
    # Blocks share no document, so the counts of their bitmaps add up. An id has no more partners than the other vocabulary has ids.
    counts = postings.where("plane = 0").groupBy("a", "b").agg(F.sum("n").alias("count"))
    counts = counts.withColumn("best", (F.col("count") == F.max("count").over(Window.partitionBy("a"))).cast("long"))
    scored = postings.join(counts, ["a", "b"]).select("block", "plane", "bitmap", "count", "best")
    rows = spark.read.schema(layout).parquet(path).where("doc IS NOT NULL").select("block", "_key", *DOCUMENTS)
    result = ", ".join([key_column, *(f"{name} {t}" for name, t in DOCUMENTS.items() if name != "doc"), "n_best long", "count_sum long"])
    found = rows.groupBy("block").cogroup(scored.groupBy("block")).applyInArrow(_scores, result)
    return found.select(F.col("_key").alias(key), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
