"""Pack tokenised documents into training sequences of a fixed length.

The plan is made over the histogram of piece lengths, never over documents:
best fit places all pieces of one length at a time into groups of equally
filled sequences, so planning takes the same memory for a thousand pieces
and for a trillion. Each piece then finds its slot by joining the plan on
its length and its rank among the pieces of that length.
"""

from __future__ import annotations

import re
import unicodedata
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sluice.llm.rows import map_texts
from sluice.session import ensure_checkpoint_dir

# Words remembered per Python worker, about 150 MB; the memory starts afresh beyond.
REMEMBERED_WORDS = 1_000_000

# Python's `split` takes these four for white space, but they are no Unicode white space and have token ids.
SEPARATORS = "\x1c\x1d\x1e\x1f"
WORD = re.compile(r"(?:\S|[\x1c-\x1f])+")

PIECE_FIELDS = [("piece", "int"), ("start", "long"), ("length", "long"), ("ids_crc32", "long")]


class WordTokenizer:
    """Token ids of whole texts, remembering the ids of words seen before.

    For vocabularies that drop white space and lower-case their input: there
    a text's ids are those of its white-space separated words in order.
    """

    def __init__(self, vocabulary: str) -> None:
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}
        # Byte-level vocabularies write each byte as a printable character.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in printable]
        self.letters = {b: 256 + i for i, b in enumerate(rest)}

    def ids(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        folded = self._folded(text)
        words = WORD.findall(folded) if any(c in folded for c in SEPARATORS) else folded.split()
        known = self.known
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            for word in words:
                if word not in known:
                    known[word] = self._word(word)
            return b"".join([known[w] for w in words])

    @staticmethod
    def _folded(text: str) -> str:
        """``text`` in lower case where that cannot change its ids, so that fewer words differ."""
        lower = text.lower()
        stable = "Σ" not in text and unicodedata.is_normalized("NFC", text) and unicodedata.is_normalized("NFC", lower)
        return lower if stable else text

    def _word(self, word: str) -> bytes:
        if word.isalpha() and word == word.lower() and unicodedata.is_normalized("NFC", word):
            spelled = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            return np.array([t.id for t in self.model.tokenize(spelled)], "<u4").tobytes()
        if word[-1] in ",." and word[:-1].isalpha():
            return self._word(word[:-1]) + self._whole(word[-1])
        return self._whole(word)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def _tokenizer(vocabulary: str) -> WordTokenizer:
    return WordTokenizer(vocabulary)


def _piece_worker(vocabulary: str, capacity: int, end_id: int) -> Callable:
    def worker() -> Callable:
        tokenizer = _tokenizer(vocabulary)
        end = np.array([end_id], "<u4").tobytes()

        def pieces(texts: list[str]) -> tuple[list[int], list[list]]:
            source, piece, start, length, crc = [], [], [], [], []
            for i, text in enumerate(texts):
                ids = tokenizer.ids(text) + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    source.append(i)
                    piece.append(k)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            return source, [piece, start, length, crc]

        return pieces

    return worker


def token_pieces(docs: DataFrame, vocabulary_path: str, capacity: int = 4096, end_id: int = 1, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenise whole documents and cut those longer than ``capacity`` tokens.

    Returns ``key``, ``piece`` (from 0), ``start``, ``length`` and the CRC-32
    of each piece's ids. Every document ends with ``end_id``, so null and
    empty texts give one piece of length 1; repeated rows give repeated
    pieces.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = f.read()
    return map_texts(docs, [key], text, PIECE_FIELDS, _piece_worker(vocabulary, capacity, end_id))


def plan_best_fit(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, longest first, over ``{length: count}``.

    Sequences with the same contents form one group, so a step handles all
    pieces of a length at once. Returns slot runs ``(length, first_rank,
    last_rank, first_sequence, per_sequence, offset)``: the pieces of
    ``length`` with ranks in that range fill ``per_sequence`` adjacent slots
    from ``offset`` on, sequence after sequence. Each sequence holds fewer
    than ``sqrt(2 * capacity)`` different lengths and each length splits at
    most two groups, which bounds the runs by a function of ``capacity``.
    """
    rooms: list[int] = []  # room values that occur, ascending
    groups: dict[int, list[tuple[int, int]]] = {}  # room -> (first sequence, sequences)
    runs, sequences = [], 0

    def put(room: int, first: int, count: int) -> None:
        if room and count:
            if room not in groups:
                groups[room] = []
                insort(rooms, room)
            groups[room].append((first, count))

    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, count = groups[room].pop()
                if not groups[room]:
                    del groups[room], rooms[at]
            else:
                room, first, count = capacity, sequences, -(-left // (capacity // length))
                sequences += count
            each = room // length
            full = min(count, left // each)
            if full:
                runs.append((length, rank, rank + full * each - 1, first, each, capacity - room))
                put(room - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if left and full < count:
                runs.append((length, rank, rank + left - 1, first + full, left, capacity - room))
                put(room - left * length, first + full, 1)
                full, left = full + 1, 0
            put(room, first + full, count - full)
    return runs


def _ranked(pieces: DataFrame, lengths: DataFrame, key: str) -> DataFrame:
    """``pieces`` with ``rank`` (from 0) among those of the same length.

    ``lengths`` has one row per length with its number of pieces. A length may
    hold a third of all pieces, so it is ranked in hashed groups, and each
    group starts where the ones before it end. A length of ``n`` pieces has
    ``sqrt(n)`` groups, so neither the groups nor the list of them get large.
    """
    groups = lengths.select("length", F.ceil(F.sqrt("n")).alias("_groups"))
    dealt = pieces.join(F.broadcast(groups), "length").withColumn("_group", F.pmod(F.xxhash64(key, "piece", "ids_crc32"), "_groups")).drop("_groups")
    counts = dealt.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_group").orderBy(key, "piece")
    return (
        dealt.withColumn("_rank", F.row_number().over(within) - 1)
        .join(starts, ["length", "_group"])
        .withColumn("rank", F.col("_before") + F.col("_rank"))
        .drop("_before", "_rank", "_group")
    )


def pack(pieces: DataFrame, capacity: int = 4096, key: str = "doc_id") -> DataFrame:
    """Give every piece its ``sequence_id`` and ``offset``; all columns of ``pieces`` stay.

    ``pieces`` needs ``key``, ``piece``, ``length`` (1 to ``capacity``) and
    ``ids_crc32``. Sequences are filled without gaps from offset 0. An empty
    table gives an empty result.
    """
    spark = pieces.sparkSession
    ensure_checkpoint_dir(spark)
    pieces = pieces.checkpoint()
    # At most `capacity` rows reach the driver.
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    plan = spark.createDataFrame(
        plan_best_fit(histogram, capacity), "_length long, _from long, _to long, _sequence long, _each long, _offset long"
    )
    ranked = _ranked(pieces, spark.createDataFrame(list(histogram.items()), "length long, n long"), key)
    slot = F.col("rank") - F.col("_from")
    return (
        ranked.join(F.broadcast(plan), (F.col("length") == F.col("_length")) & F.col("rank").between(F.col("_from"), F.col("_to")))
        .withColumn("sequence_id", F.col("_sequence") + F.floor(slot / F.col("_each")).cast("long"))
        .withColumn("offset", F.col("_offset") + (slot % F.col("_each")) * F.col("length"))
        .select(*pieces.columns, "sequence_id", "offset")
    )
