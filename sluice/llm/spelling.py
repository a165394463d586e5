"""Group spelling variants: words of a corpus that one inserted, deleted or replaced letter tells apart.

The vocabulary becomes an acceptor: a minimised graph of letters whose paths
from the initial state spell its words. Composed with a transducer that makes
one edit, and with the acceptor again, it accepts exactly the pairs of words
one edit apart. Until the edit both words follow the same path, after it they
have to end alike; so the pairs are found by walking states, not by comparing
words.

Two words one edit apart share their first or their last half. Each such half
is an arc of the initial state, and what lies behind one arc is a partition
of its own: Spark deals the partitions to tasks, none of which needs the
whole vocabulary.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.rows import bounded_slices
from sluice.session import ensure_checkpoint_dir, ship_package

# Runs of Latin letters, with the signs between them in that block.
WORD = re.compile("[a-zÀ-ÿ]+")
LEAST_LETTERS = 5
LEAST_OCCURRENCES = 3
# Different words counted per task before their counts are handed on.
COUNTED_WORDS = 500_000
# States kept to be shared by the partitions of one task; the acceptor starts afresh beyond.
SHARED_STATES = 500_000

Pairs = list[tuple[int, int]]


def lower_ascii(text: str) -> str:
    """``text`` with A to Z in lower case and all else as it is."""
    return text.encode().lower().decode()


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)``: words of at least five letters that occur at least three times in the texts.

    Words are maximal runs of A to Z, in either case, and U+00C0 to U+00FF.
    Null texts have none.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            kept = {w: n for w, n in counts.items() if len(w) >= LEAST_LETTERS}
            return pa.RecordBatch.from_arrays([pa.array(kept.keys(), pa.string()), pa.array(kept.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for _, texts in bounded_slices(batch.column(0)):
                for t in texts:
                    counts.update(WORD.findall(lower_ascii(t)))
                if len(counts) > COUNTED_WORDS:
                    yield counted()
                    counts.clear()
        yield counted()

    return docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_OCCURRENCES)


class Acceptor:
    """Word lists as states of one minimised acceptor: lists with the same endings share them.

    A word is known by its rank in its sorted list, so pairs of long words
    take no more room than those of short ones.
    """

    def __init__(self) -> None:
        self.known: dict[tuple, int] = {}
        self.final: list[bool] = []
        self.size: list[int] = []
        self.arcs: list[tuple[tuple[str, int, int], ...]] = []  # letter, next state, rank of the first word behind it
        self.near: dict[int, Pairs] = {}
        self.common: dict[tuple[int, int], Pairs] = {}

    def state(self, words: list[str], at: int = 0) -> int:
        """The state that accepts the endings, from position ``at`` on, of sorted different ``words``."""
        final = len(words[0]) == at
        rank, arcs = int(final), []
        while rank < len(words):
            letter, end = words[rank][at], rank + 1
            while end < len(words) and words[end][at] == letter:
                end += 1
            arcs.append((letter, self.state(words[rank:end], at + 1), rank))
            rank = end
        signature = (final, tuple(arcs))
        if signature not in self.known:
            self.known[signature] = len(self.final)
            self.final.append(final)
            self.size.append(len(words))
            self.arcs.append(signature[1])
        return self.known[signature]

    def same(self, p: int, q: int) -> Pairs:
        """Ranks in ``p`` and ``q`` of the endings that both accept."""
        if p == q:
            return [(i, i) for i in range(self.size[p])]
        if (p, q) not in self.common:
            found = [(0, 0)] if self.final[p] and self.final[q] else []
            other = {letter: (t, rank) for letter, t, rank in self.arcs[q]}
            for letter, s, i in self.arcs[p]:
                if letter in other:
                    t, j = other[letter]
                    found += [(i + x, j + y) for x, y in self.same(s, t)]
            self.common[p, q] = found
        return self.common[p, q]

    def one_edit(self, p: int) -> Pairs:
        """Ranks of each two endings of ``p`` that are one edit apart, each pair once; a longer one comes second."""
        if p not in self.near:
            arcs = self.arcs[p]
            found = [(i + x, i + y) for _, s, i in arcs for x, y in self.one_edit(s)]
            for (_, s, i), (_, t, j) in combinations(arcs, 2):  # one letter replaced
                found += [(i + x, j + y) for x, y in self.same(s, t)]
            for _, t, j in arcs:  # one letter more; within a run of equal letters only the last place counts
                found += [(x, j + y) for x, y in self.same(p, t) if not j <= x < j + self.size[t]]
            self.near[p] = found
        return self.near[p]


def _halves(word: Column) -> Column:
    """``(shared, rest)`` for each half that ``word`` can share with a near word.

    For the shorter length ``m`` of two near words, an edit after the first
    ``m // 2`` letters leaves these equal, any other one the rest of ``m``.
    """
    letters = F.length(word)

    def half(m: Column, first: bool) -> Column:
        cut = F.floor(m / 2).cast("int")
        kept = cut if first else m - cut
        shared = F.substring(word, F.lit(1), cut) if first else F.substring(word, letters - kept + 1, kept)
        rest = F.substring(word, cut + 1, letters) if first else F.substring(word, F.lit(1), letters - kept)
        return F.struct(F.concat_ws(" ", F.lit("first" if first else "last"), m, shared).alias("shared"), m.alias("letters"), rest.alias("rest"))

    return F.array(*(half(m, first) for m in (letters, letters - 1) for first in (True, False)))


def _near_in_partitions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within each group of rows with the same ``shared`` half; the rows come sorted by it."""
    acceptor = Acceptor()
    names = ["word", "near", "near_n"]
    found: list[tuple[str, str, int]] = []

    def pairs(letters: int, group: list[tuple[str, str, int]]) -> None:
        nonlocal acceptor
        if len(group) < 2:
            return
        if len(acceptor.final) > SHARED_STATES:
            acceptor = Acceptor()
        group.sort()
        # A step along a word is one call.
        sys.setrecursionlimit(max(sys.getrecursionlimit(), 2 * max(len(rest) for rest, *_ in group) + 1000))
        for i, j in acceptor.one_edit(acceptor.state([rest for rest, *_ in group])):
            (_, a, n), (_, b, m) = group[i], group[j]
            if len(a) == letters or len(b) == letters:  # two longer words meet under their own length
                found.extend([(a, b, m), (b, a, n)])

    def made() -> pa.RecordBatch:
        columns = zip(*found) if found else ([], [], [])
        batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))], names=names)
        found.clear()
        return batch

    shared, letters, group = None, 0, []
    for batch in batches:
        for key, m, rest, word, n in zip(*(c.to_pylist() for c in batch.columns)):
            if key != shared:
                pairs(letters, group)
                shared, letters, group = key, m, []
            group.append((rest, word, n))
        yield made()
    pairs(letters, group)
    yield made()


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near, near_n)``: each two of the different ``(word, n)`` rows that are one edit apart, both ways round."""
    ship_package(words.sparkSession)
    halves = words.select("word", "n", F.inline(_halves(F.col("word")))).select("shared", "letters", "rest", "word", "n")
    dealt = halves.repartition("shared").sortWithinPartitions("shared")
    # A pair with an edit in the middle of equal letters can share both halves.
    return dealt.mapInArrow(_near_in_partitions, "word string, near string, near_n long").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where the chain of forms from each word ends. Each round doubles the steps taken.

    A form has at least twice the occurrences of its word, so chains are
    short and never return.
    """
    reached = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("_further"))
        further = reached.join(onward, "root", "left").select("word", F.coalesce("_further", "root").alias("root"), F.col("_further").isNotNull().alias("_moved")).checkpoint()
        reached = further.drop("_moved")
        if further.where("_moved").isEmpty():
            return reached


def group_variants(words: DataFrame) -> DataFrame:
    """The accepted form and the root of each word.

    ``words`` holds different words and their occurrences ``n``; words
    without letters or null ones have no place in it. Returns ``word``,
    ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. ``form`` is the most
    frequent word one edit away (of equals the first in code-point order) if
    it occurs at least twice as often, else null; ``root`` is the end of the
    chain of forms, the word itself if it has none. An empty table gives an
    empty result.
    """
    ensure_checkpoint_dir(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word")))
    nearest = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    is_form = -F.col("best.n") >= 2 * F.col("n")
    found = words.join(nearest, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.word")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.n")).alias("form_n"),
    )
    found = found.checkpoint()
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
