"""Text analytics: word counts, n-grams, stripes and relative frequencies.

All functions take a DataFrame of lines (a ``line`` string column, plus
``line_id`` or ``file`` where a result needs them) and return DataFrames.
Counting always aggregates partially on the map side before the shuffle, so
a word that holds a third of all tokens costs one partial row per task.
Nothing is ever collected into one row except where the result itself is
one row per key (stripes, index lists).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sluice.functions.render import map_text
from sluice.functions.tokens import PUNCT, SPACE, WHITESPACE, before_first_tab, is_clean_word, ngrams, tokenize
from sluice.operators.relational import materialize, stored, top_k, with_global_position

# Stop-word sets up to this many words are shipped to every task (broadcast);
# larger ones are joined after counting, when each side has one row per word.
STOP_WORD_BROADCAST_LIMIT = 1_000_000

# A letter or decimal digit with the letters, combining marks and digits that directly follow it.
LETTERS_AND_DIGITS = r"[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*"


# ---------------------------------------------------------------- tokens


def tokens(lines: DataFrame, mode: str = WHITESPACE, column: str = "line") -> DataFrame:
    """One ``word`` row per token occurrence."""
    return lines.select(F.explode(tokenize(column, mode)).alias("word"))


def line_tokens(lines: DataFrame) -> DataFrame:
    """``(line_id, pos, word)`` for every whitespace token, ``pos`` 1-based."""
    return lines.select("line_id", F.posexplode(tokenize("line", WHITESPACE)).alias("pos", "word")).select(
        "line_id", (F.col("pos") + 1).cast("int").alias("pos"), "word"
    )


def line_token_counts(lines: DataFrame) -> DataFrame:
    """Tokens per line under each of the three tokenizers."""
    return lines.select(
        "line_id",
        F.size(tokenize("line", SPACE)).cast("int").alias("n_space"),
        F.size(tokenize("line", WHITESPACE)).cast("int").alias("n_whitespace"),
        F.size(tokenize("line", PUNCT)).cast("int").alias("n_punct"),
    )


def clean_tokens(lines: DataFrame) -> DataFrame:
    """Punct tokens of the text before the first tab that are clean ASCII words.

    ``pos`` is the position among all punct tokens of that text, counted
    before the unclean ones are dropped.
    """
    exploded = lines.select("line_id", F.posexplode(tokenize(before_first_tab("line"), PUNCT)).alias("pos", "word"))
    return exploded.where(is_clean_word("word")).select("line_id", (F.col("pos") + 1).cast("int").alias("pos"), "word")


def count_words(words: DataFrame, column: str = "word") -> DataFrame:
    """``(word, n)`` occurrences of each value of ``column``."""
    return words.groupBy(column).agg(F.count(F.lit(1)).alias("n"))


def word_count(lines: DataFrame, mode: str = WHITESPACE) -> DataFrame:
    """``(word, n)``: occurrences of each token under one tokenizer, exactly as written."""
    return count_words(tokens(lines, mode))


def word_count_clean(lines: DataFrame) -> DataFrame:
    """Counts of clean words: text before the first tab, punct tokens, ASCII word characters only."""
    words = lines.select(F.explode(tokenize(before_first_tab("line"), PUNCT)).alias("word"))
    return count_words(words.where(is_clean_word("word")))


def case_folded_word_count(lines: DataFrame) -> DataFrame:
    """Word count with each token lower-cased by the full Unicode mapping (final sigma included)."""
    lowered = lines.select(F.explode(F.transform(tokenize("line", WHITESPACE), lambda t: F.lower(t))).alias("word"))
    return count_words(lowered)


def word_count_without_stopwords(lines: DataFrame, stop_words: DataFrame, broadcast_limit: int = STOP_WORD_BROADCAST_LIMIT) -> DataFrame:
    """Word count of whitespace tokens that are not in ``stop_words`` (exact, case-sensitive).

    A stop list within ``broadcast_limit`` words is shipped to every task and
    removes tokens before the shuffle. A larger list is anti-joined after
    counting, when both sides hold one row per distinct word, so no hot word
    can skew the join.
    """
    stop = stop_words.select("word").distinct()
    if stop.count() <= broadcast_limit:
        kept = tokens(lines).join(F.broadcast(stop), "word", "left_anti")
        return count_words(kept)
    return word_count(lines).join(stop, "word", "left_anti")


def stop_word_share(lines: DataFrame, stop_words: DataFrame, broadcast_limit: int = STOP_WORD_BROADCAST_LIMIT) -> DataFrame:
    """Per file: whitespace tokens, how many of them are stop words, and their share.

    Shows how much of each file a stop list would remove. A bounded stop list
    is broadcast; a larger one is joined after counting per ``(file, word)``.
    """
    stop = stop_words.select("word").distinct().withColumn("_stop", F.lit(1))
    per_word = lines.select("file", F.explode(tokenize("line", WHITESPACE)).alias("word")).groupBy("file", "word").agg(
        F.count(F.lit(1)).alias("n")
    )
    side = F.broadcast(stop) if stop.count() <= broadcast_limit else stop
    marked = per_word.join(side, "word", "left")
    files = lines.select("file").distinct()
    totals = marked.groupBy("file").agg(
        F.sum("n").alias("tokens"), F.sum(F.when(F.col("_stop") == 1, F.col("n")).otherwise(F.lit(0))).alias("stop_tokens")
    )
    joined = files.join(totals, "file", "left")
    tokens_col = F.coalesce("tokens", F.lit(0)).cast("bigint")
    stop_col = F.coalesce("stop_tokens", F.lit(0)).cast("bigint")
    share = F.when(tokens_col > 0, stop_col / tokens_col)
    return joined.select("file", tokens_col.alias("tokens"), stop_col.alias("stop_tokens"), share.alias("share"))


# ---------------------------------------------------------------- n-grams


def _token_arrays(lines: DataFrame, *keep: str) -> DataFrame:
    """Lines with their whitespace tokens as an array column ``t``.

    The array is a column of its own so that n-gram expressions, which read
    it once per position, reuse it instead of tokenizing again.
    """
    return lines.select(*keep, tokenize("line", WHITESPACE).alias("t"))


def adjacent_pairs(lines: DataFrame) -> DataFrame:
    """``(line_id, pos, w1, w2)`` for each pair of adjacent whitespace tokens on a line."""
    runs = _token_arrays(lines, "line_id").select("line_id", F.posexplode(ngrams("t", 2)).alias("pos", "p"))
    return runs.select("line_id", (F.col("pos") + 1).cast("int").alias("pos"), "p.w1", "p.w2")


def pairs(lines: DataFrame) -> DataFrame:
    """``(w1, w2)`` for each occurrence of two adjacent whitespace tokens on a line."""
    return _token_arrays(lines).select(F.inline(ngrams("t", 2))).select("w1", "w2")


def bigram_counts(lines: DataFrame) -> DataFrame:
    """``(w1, w2, n)``: the "pairs" count of adjacent token pairs within lines."""
    return pairs(lines).groupBy("w1", "w2").agg(F.count(F.lit(1)).alias("n"))


def bigram_counts_case_folded(lines: DataFrame) -> DataFrame:
    """``(w1, w2, n)``: adjacent token pairs after lower-casing each token by the full Unicode mapping."""
    counts = bigram_counts(lines)
    # Few distinct pairs are lower-cased, not every occurrence.
    return counts.groupBy(F.lower("w1").alias("w1"), F.lower("w2").alias("w2")).agg(F.sum("n").alias("n"))


def trigram_counts(lines: DataFrame) -> DataFrame:
    """``(w1, w2, w3, n)``: runs of three consecutive whitespace tokens within lines."""
    runs = _token_arrays(lines).select(F.inline(ngrams("t", 3))).select("w1", "w2", "w3")
    return runs.groupBy("w1", "w2", "w3").agg(F.count(F.lit(1)).alias("n"))


def stripes_from_counts(counts: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``(*by, w1, stripe, stripe_text)``: each first word's successor counts as one map.

    Pairs are counted before they are nested, so a stripe holds one entry
    per distinct successor however often the word occurs. ``by`` keeps
    separate stripes per value of further key columns.
    """
    entries = F.array_sort(F.collect_list(F.struct(F.col("w2").alias("key"), F.col("n").alias("value"))))
    nested = counts.groupBy(*by, "w1").agg(F.map_from_entries(entries).alias("stripe"))
    return nested.select(*by, "w1", "stripe", map_text("stripe").alias("stripe_text"))


def bigram_stripes(lines: DataFrame) -> DataFrame:
    """The "stripes" view of bigram counts."""
    return stripes_from_counts(bigram_counts(lines))


def explode_stripes(stripes: DataFrame) -> DataFrame:
    """Flatten stripes back into ``(w1, w2, n)`` rows."""
    return stripes.select("w1", F.explode("stripe").alias("w2", "n"))


def partial_stripes(lines: DataFrame, share: Column) -> DataFrame:
    """Stripes computed separately for each share of the lines, in one pass: ``(share, w1, stripe, stripe_text)``."""
    keyed = lines.select(share.alias("share"), tokenize("line", WHITESPACE).alias("t"))
    runs = keyed.select("share", F.inline(ngrams("t", 2)))
    counts = runs.groupBy("share", "w1", "w2").agg(F.count(F.lit(1)).alias("n"))
    return stripes_from_counts(counts, by=("share",))


def merge_stripes(*parts: DataFrame) -> DataFrame:
    """Add stripes key by key; a missing entry counts as 0. Commutative and associative.

    Entries are flattened and summed per ``(w1, w2)`` with map-side partial
    sums before being nested again. Any number of stripe sets can be given,
    and one set may hold several stripes of the same word (for example the
    shares of :func:`partial_stripes`).
    """
    flat = None
    for part in parts:
        e = explode_stripes(part)
        flat = e if flat is None else flat.unionByName(e)
    summed = flat.groupBy("w1", "w2").agg(F.sum("n").alias("n"))
    return stripes_from_counts(summed)


def bigram_marginals(counts: DataFrame) -> DataFrame:
    """``(w1, total)``: pair occurrences that start with each word."""
    return counts.groupBy("w1").agg(F.sum("n").alias("total"))


def bigram_relative_frequency(counts: DataFrame, include_marginals: bool = True) -> DataFrame:
    """``(w1, w2, value)`` with ``value = n(w1, w2) / total(w1)``, plus marginal rows.

    The denominator counts a word only where it has a successor. The marginal
    row of each ``w1`` has ``w2`` null and the raw total as ``value``. Totals
    come from partial sums and are joined back to the pairs, so the
    successors of a very frequent word never have to meet in one task: the
    pairs are materialised, and the join can split or broadcast by real sizes.
    """
    counts = materialize(counts.select("w1", "w2", "n"))
    totals = bigram_marginals(counts)
    pairs_of = counts.join(totals, "w1").select("w1", "w2", (F.col("n") / F.col("total")).alias("value"))
    if not include_marginals:
        return pairs_of
    return pairs_of.unionByName(totals.select("w1", F.lit(None).cast("string").alias("w2"), F.col("total").cast("double").alias("value")))


def bigram_pmi(counts: DataFrame, min_count: int = 5) -> DataFrame:
    """Pointwise mutual information ``ln(n * N / (left(w1) * right(w2)))`` of pairs seen ``min_count`` times.

    The marginals are computed over all pairs with partial sums; only the
    frequent pairs, usually a small share, are joined to them.
    """
    left = counts.groupBy("w1").agg(F.sum("n").alias("left"))
    right = counts.groupBy("w2").agg(F.sum("n").alias("right"))
    total = counts.select(F.sum("n")).scalar()
    frequent = counts.where(F.col("n") >= min_count)
    joined = frequent.join(left, "w1").join(right, "w2")
    pmi = F.log("n") + F.log(total) - F.log("left") - F.log("right")  # products of counts could overflow
    return joined.select("w1", "w2", "n", pmi.alias("pmi"))


def top_successors(counts: DataFrame, k: int = 3) -> DataFrame:
    """Each word's ``k`` most frequent successors with ``rel = n / total(w1)``."""
    ranked = Window.partitionBy("w1").orderBy(F.desc("n"), F.asc("w2"))
    # Spark cuts to k rows per word before the shuffle; the totals come from partial sums.
    best = counts.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
    totals = counts.groupBy("w1").agg(F.sum("n").alias("total"))
    return best.join(totals, "w1").select("w1", F.col("rank").cast("int").alias("rank"), "w2", "n", (F.col("n") / F.col("total")).alias("rel"))


def next_word_accuracy(lines: DataFrame) -> DataFrame:
    """``(file, pairs, guessed, hits, accuracy)``: how well the other files predict the next word in each file.

    The guess for a word is its most frequent successor in all other files
    together, of equals the first in code-point order; a word without a
    successor elsewhere has none. ``hits`` are the pairs that end in the
    guess. Files without pairs have no row.

    Nearly always the guess is the word's most frequent successor overall: a
    file only changes that if it holds as much of it as its lead over the
    second. Only the words of a file for which that is so are looked at again,
    with all their successors.
    """
    # As a struct, a null file joins like any other.
    runs = _token_arrays(lines, "file").select(F.struct("file").alias("file"), F.inline(ngrams("t", 2)))
    own = stored(runs.groupBy("file", "w1", "w2").agg(F.count(F.lit(1)).alias("n")))
    totals = stored(own.groupBy("w1", "w2").agg(F.sum("n").alias("total")))
    # Spark cuts to two rows per word before the shuffle.
    ranked = totals.withColumn("rank", F.row_number().over(Window.partitionBy("w1").orderBy(F.desc("total"), F.asc("w2")))).where("rank <= 2")
    first, second = F.col("rank") == 1, F.col("rank") == 2
    leads = ranked.groupBy("w1").agg(
        F.max(F.when(first, F.col("w2"))).alias("leader"),
        F.max(F.when(first, F.col("total"))).alias("most"),
        F.max(F.when(second, F.col("w2"))).alias("next"),
        F.coalesce(F.max(F.when(second, F.col("total"))), F.lit(0)).alias("less"),
    )
    # Each file's occurrences of the leaders alone: no join brings all pairs of a frequent word together.
    led = stored(own.join(leads.withColumn("w2", F.col("leader")), ["w1", "w2"]))
    elsewhere = F.col("most") - F.col("n")
    stays = (elsewhere > F.col("less")) | ((elsewhere == F.col("less")) & F.coalesce(F.col("leader") < F.col("next"), F.lit(False)))
    doubtful = led.where(~stays).select("file", "w1", "leader")
    again = stored(own.join(doubtful, ["file", "w1"]))
    judged = again.join(_guesses(again, totals.join(doubtful.select("w1").distinct(), "w1", "left_semi")), ["file", "w1"])

    def hit(guess: str) -> Column:
        return F.when(F.col(guess) == F.col("w2"), F.col("n")).otherwise(0)

    none = F.lit(0).cast("bigint")
    pairs_of = own.select("file", F.col("n").alias("pairs"), F.col("n").alias("guessed"), none.alias("hits"))
    hits = led.select("file", none.alias("pairs"), none.alias("guessed"), F.col("n").alias("hits"))
    unguessed = F.when(F.col("guess").isNull(), -F.col("n")).otherwise(0)
    changes = judged.select("file", none.alias("pairs"), unguessed.alias("guessed"), (hit("guess") - hit("leader")).alias("hits"))
    counted = pairs_of.unionByName(hits).unionByName(changes).groupBy("file").agg(*(F.sum(c).alias(c) for c in ("pairs", "guessed", "hits")))
    return counted.select("file.file", "pairs", "guessed", "hits", (F.col("hits") / F.col("pairs")).alias("accuracy"))


def _guesses(own: DataFrame, totals: DataFrame) -> DataFrame:
    """``(file, w1, guess)``: the most frequent successor in all other files, null if there is none.

    ``own`` holds all successors of each of its words in a file, ``totals``
    those of the same words in all files. All successors are put in one order,
    per word from the most frequent down. A file's own successors are compared
    by what the other files add to them. Of the rest, whose counts a file
    doesn't change, only the first in the order can win: it holds the first
    place after the word's start that the file leaves free. So no file is ever
    compared with all successors.
    """
    placed = stored(with_global_position(totals, [F.col("w1"), F.desc("total"), F.col("w2")], "place"))
    starts = placed.groupBy("w1").agg(F.min("place").alias("start"))

    def candidate(n: Column, w2: Column) -> Column:
        return F.struct((-n).alias("less"), w2.alias("w2"))

    held = stored(own.join(placed, ["w1", "w2"]))
    elsewhere = F.col("total") - F.col("n")
    words = held.groupBy("file", "w1").agg(F.min(F.when(elsewhere > 0, candidate(elsewhere, F.col("w2")))).alias("shared"))
    places = held.select("file", "w1", F.inline(F.array(*(F.struct((F.col("place") + i).alias("place"), F.lit(i == 0).alias("taken")) for i in (0, 1)))))
    first = words.join(starts, "w1").select("file", "w1", F.col("start").alias("place"), F.lit(False).alias("taken"))
    free = places.unionByName(first).groupBy("file", "w1", "place").agg(F.max("taken").alias("taken")).where(~F.col("taken"))
    free = free.groupBy("file", "w1").agg(F.min("place").alias("place"))
    # Past a word's last successor the place belongs to another word, or to none.
    others = free.join(placed, ["w1", "place"]).select("file", "w1", candidate(F.col("total"), F.col("w2")).alias("other"))
    return words.join(others, ["file", "w1"], "left").select("file", "w1", F.least("shared", "other")["w2"].alias("guess"))


# ---------------------------------------------------------------- reports


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words, ties broken by the word."""
    return top_k(counts, [F.desc("n"), F.asc("word")], k).select("rank", "word", "n")


def top_bigrams(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent pairs, ties broken by the words."""
    return top_k(counts, [F.desc("n"), F.asc("w1"), F.asc("w2")], k).select("rank", "w1", "w2", "n")


def word_files(lines: DataFrame) -> DataFrame:
    """``(word, file, n)``: occurrences of each token within each file."""
    words = lines.select("file", F.explode(tokenize("line", WHITESPACE)).alias("word"))
    return words.groupBy("word", "file").agg(F.count(F.lit(1)).alias("n"))


def document_frequency(lines: DataFrame) -> DataFrame:
    """``(word, files, n)``: number of files containing each word and its total occurrences."""
    return word_files(lines).groupBy("word").agg(F.count(F.lit(1)).alias("files"), F.sum("n").alias("n"))


def word_file_index(lines: DataFrame) -> DataFrame:
    """Inverted index ``(word, files)`` with the distinct files of each word, sorted."""
    return word_files(lines).groupBy("word").agg(F.array_sort(F.collect_list("file")).alias("files"))


def corpus_summary(lines: DataFrame) -> DataFrame:
    """One row: lines, files, blank lines, tokens, distinct words, pairs, distinct pairs.

    One scan and one tokenization: each line emits a line row (keyed by its
    file, carrying its counts), one row per token and one row per adjacent
    pair. Grouping by ``(kind, key)`` removes repeated files, words and
    pairs with map-side partial aggregation; a final global aggregation of
    the deduplicated rows gives the profile.
    """
    toks = _token_arrays(lines, "file")
    m = F.size("t")
    zero = F.lit(0).cast("bigint")
    line_row = F.array(
        F.struct(
            F.lit(0).alias("kind"), F.col("file").alias("k1"), F.lit(None).cast("string").alias("k2"),
            F.lit(1).cast("bigint").alias("lines"), F.when(m == 0, 1).otherwise(0).cast("bigint").alias("blank"),
            m.cast("bigint").alias("tokens"), F.greatest(m - 1, F.lit(0)).cast("bigint").alias("pairs"),
        )
    )
    word_rows = F.transform("t", lambda w: F.struct(F.lit(1).alias("kind"), w.alias("k1"), F.lit(None).cast("string").alias("k2"), zero.alias("lines"), zero.alias("blank"), zero.alias("tokens"), zero.alias("pairs")))
    pair_rows = F.transform(ngrams("t", 2), lambda p: F.struct(F.lit(2).alias("kind"), p["w1"].alias("k1"), p["w2"].alias("k2"), zero.alias("lines"), zero.alias("blank"), zero.alias("tokens"), zero.alias("pairs")))
    rows = toks.select(F.inline(F.concat(line_row, word_rows, pair_rows)))
    keyed = rows.groupBy("kind", "k1", "k2").agg(*[F.sum(c).alias(c) for c in ("lines", "blank", "tokens", "pairs")])
    kinds = {name: F.col("kind") == v for name, v in (("file", 0), ("word", 1), ("pair", 2))}
    return keyed.agg(
        F.coalesce(F.sum("lines"), zero).alias("lines"),
        F.count(F.when(kinds["file"], 1)).alias("files"),
        F.coalesce(F.sum("blank"), zero).alias("blank_lines"),
        F.coalesce(F.sum("tokens"), zero).alias("tokens"),
        F.count(F.when(kinds["word"], 1)).alias("distinct_words"),
        F.coalesce(F.sum("pairs"), zero).alias("pairs"),
        F.count(F.when(kinds["pair"], 1)).alias("distinct_pairs"),
    )


def file_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """``(file, rank, word, n, files, score)``: the ``k`` words that set each file apart from the others.

    A word counts for more the more often the file holds it and the fewer
    files do: ``score`` is ``n * ln(all files / files with the word)``. Words
    that every file holds are left out, so a corpus of one file gives no rows.
    """
    words = F.transform(F.regexp_extract_all("line", F.lit(LETTERS_AND_DIGITS), 0), lambda t: F.lower(t))
    counts = lines.select("file", F.explode(words).alias("word")).groupBy("file", "word").agg(F.count(F.lit(1)).alias("n"))
    all_files = lines.select(F.count_distinct("file")).scalar()
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files")).where(F.col("files") < all_files)
    scored = counts.join(spread, "word").withColumn("score", F.round(F.col("n") * F.log(all_files / F.col("files")), 6))
    ranked = Window.partitionBy("file").orderBy(F.desc("score"), F.asc("word"))
    # Spark cuts to k rows per file before the shuffle.
    return scored.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("file", "rank", "word", "n", "files", "score")


# ---------------------------------------------------------------- sketches


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the vocabulary per file and, with ``file`` null, overall.

    Blank lines still contribute their file (with no token), so a file with
    no token reports 0.
    """
    words = lines.select("file", F.explode_outer(tokenize("line", WHITESPACE)).alias("word"))
    est = words.rollup("file").agg(F.approx_count_distinct("word", rsd).cast("double").alias("est_distinct"))
    return est


def approx_top_words(lines: DataFrame, min_share: float = 0.0015, support: float = 0.0005) -> DataFrame:
    """Heavy-hitter words and their counts.

    Candidates come from one pass of the frequent-items sketch (every word
    above ``support`` of the tokens is a candidate; the candidate list is
    bounded by the sketch size, so it is broadcast). A second pass counts the
    candidates exactly and, in the same aggregation, all tokens: every
    non-candidate token falls into one null group, which map-side partial
    aggregation keeps to one row per task. Candidates reaching ``min_share``
    of all tokens are kept.
    """
    words = tokens(lines)
    candidates = words.stat.freqItems(["word"], support).select(F.explode("word_freqItems").alias("word")).distinct()
    marked = words.join(F.broadcast(candidates.withColumn("_candidate", F.lit(True))), "word", "left")
    counted = marked.groupBy(F.when(F.col("_candidate"), F.col("word")).alias("word")).agg(F.count(F.lit(1)).alias("n"))
    # At most one row per candidate plus the null group, so the grand total
    # can be taken over one partition.
    counted = counted.withColumn("_total", F.sum("n").over(Window.partitionBy()))
    kept = counted.where(F.col("word").isNotNull() & (F.col("n") >= F.lit(min_share) * F.col("_total")))
    return kept.select("word", F.col("n").cast("double").alias("est_n"))
