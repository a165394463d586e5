"""Pack documents into windows of even size by largest differencing.

Karmarkar and Karp's method for many windows: every document starts as a
partition of its own, and the two partitions with the largest imbalance are
merged again and again, the fullest window of one onto the emptiest of the
other. Imbalances cancel, and the windows end up within a few percent of each
other with all documents whole.

A batch of documents is packed where it is tokenised. Nothing is shuffled or
collected, and memory follows the batch, not the table.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame

from sluice.llm.packing import WordTokenizer
from sluice.llm.rows import map_texts

# Documents that fill this many windows are balanced together; merging takes time in proportion to its square.
WINDOWS_TOGETHER = 64

FIELDS = [("start", "long"), ("length", "long"), ("ids_crc32", "long"), ("doc_tokens", "long"), ("sequence_id", "long"), ("offset", "long")]

Piece = tuple[int, int, int]  # document, first token, tokens


def differenced(lengths: list[int], windows: int) -> list[list[int]]:
    """The indexes of ``lengths`` in each of ``windows`` windows of nearly equal sums, the fullest first."""
    # A partition lists its windows as (sum, members), fullest first, without the empty ones.
    heap = [(-n, i, [(n, [i])]) for i, n in enumerate(lengths)]
    heapq.heapify(heap)
    made = len(heap)
    while len(heap) > 1:
        a, b = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        if len(a) + len(b) > windows:
            b = [*b, *[(0, [])] * (windows - len(b))][::-1]
            a = [*a, *[(0, [])] * (windows - len(a))]
            merged = [(m + n, [*x, *y]) for (m, x), (n, y) in zip(a, b)]
        else:
            merged = a + b
        merged.sort(key=lambda w: -w[0])
        least = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[0][0], made, merged))
        made += 1
    found = [members for _, members in heap[0][2]] if heap else []
    return found + [[] for _ in range(windows - len(found))]


def whole_windows(lengths: list[int], capacity: int) -> list[list[int]]:
    """Windows of whole documents, none longer than ``capacity``: their number rises until all of them fit."""
    if max(lengths, default=0) > capacity:
        raise ValueError("a document is longer than the capacity")
    windows = -(-sum(lengths) // capacity)
    while True:
        found = differenced(lengths, windows)
        if all(sum(lengths[i] for i in w) <= capacity for w in found):
            return found
        windows += 1


def _levelled(pieces: list[Piece], windows: int, capacity: int) -> list[list[Piece]]:
    """``windows`` windows of exactly ``capacity`` tokens each, which is what ``pieces`` add up to.

    What a window has too much is cut off its longest piece and goes to those with room.
    """
    found = [[pieces[i] for i in w] for w in differenced([n for *_, n in pieces], windows)]
    surplus: list[Piece] = []
    for window in found:
        over = sum(n for *_, n in window) - capacity
        window.sort(key=lambda p: p[2])
        while over > 0:
            doc, start, n = window.pop()
            cut = min(n, over)
            surplus.append((doc, start + n - cut, cut))
            if n > cut:
                window.append((doc, start, n - cut))
            over -= cut
    for window in found:
        room = capacity - sum(n for *_, n in window)
        while room > 0:
            doc, start, n = surplus.pop()
            taken = min(n, room)
            window.append((doc, start, taken))
            if n > taken:
                surplus.append((doc, start + taken, n - taken))
            room -= taken
    return found


def _take(queue: list[Piece], tokens: int) -> list[Piece]:
    """Remove pieces of exactly ``tokens`` tokens from the end of ``queue``, cutting the last one if it is too long."""
    taken = []
    while tokens:
        doc, start, n = queue.pop()
        kept = min(n, tokens)
        taken.append((doc, start, kept))
        if n > kept:
            queue.append((doc, start + kept, n - kept))
        tokens -= kept
    return taken


def windows_of(lengths: list[int], capacity: int) -> list[list[Piece]]:
    """Pieces of all documents in windows that need no padding.

    Documents longer than ``capacity`` give full windows first. The rest is
    balanced and levelled. Tokens that exceed the capacity of all full
    windows open further ones, whose lengths are powers of two.
    """
    full = [[(i, at, capacity)] for i, n in enumerate(lengths) for at in range(0, n - n % capacity, capacity)]
    queue = [(i, n - n % capacity, n % capacity) for i, n in enumerate(lengths) if n % capacity][::-1]
    left = sum(n for *_, n in queue)
    while left >= capacity:
        windows = min(WINDOWS_TOGETHER, left // capacity)
        full += _levelled(_take(queue, windows * capacity), windows, capacity)
        left -= windows * capacity
    return full + [_take(queue, 1 << bit) for bit in reversed(range(left.bit_length())) if left >> bit & 1]


@lru_cache(maxsize=1)
def _tokenizer(vocabulary: str) -> WordTokenizer:
    return WordTokenizer(vocabulary)


def _window_worker(vocabulary: str, capacity: int, end_id: int) -> Callable:
    def worker() -> Callable:
        tokenizer = _tokenizer(vocabulary)
        end = np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 40

        def pack(texts: list[str]) -> tuple[list[int], list[list]]:
            nonlocal sequence
            ids = [tokenizer.ids(t) + end for t in texts]
            source, rows = [], []
            for window in windows_of([len(i) // 4 for i in ids], capacity):
                offset = 0
                for doc, start, length in window:
                    crc = zlib.crc32(memoryview(ids[doc])[4 * start : 4 * (start + length)])
                    source.append(doc)
                    rows.append((start, length, crc, len(ids[doc]) // 4, sequence, offset))
                    offset += length
                sequence += 1
            return source, [list(c) for c in zip(*rows)]

        return pack

    return worker


def pack_evenly(docs: DataFrame, vocabulary_path: str, capacity: int = 4096, end_id: int = 2, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Pieces of all documents with their places in sequences of at most ``capacity`` tokens.

    Returns ``key``, ``start``, ``length``, the CRC-32 of the piece's ids,
    the document's ``doc_tokens``, ``sequence_id`` and ``offset``. Every
    document ends with ``end_id``, so null and empty texts give one token;
    repeated rows are packed each time, and null keys stay null. Sequences are
    full, but for a few per batch whose lengths are powers of two. About one
    document per sequence is cut, mostly near its end. An empty table gives
    an empty result.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = f.read()
    return map_texts(docs, [key], text, FIELDS, _window_worker(vocabulary, capacity, end_id))
