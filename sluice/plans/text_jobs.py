"""Text jobs over the ``corpus_lines`` and ``stop_list`` tables.

Each public function of ``(spark, base)`` reads the tables under ``base``
and returns the result of one job as a DataFrame. Jobs whose product is a
set of text files (the word counts, pairs, stripes and relative
frequencies) write those files into a fresh folder under the shared
checkpoint location and return the rows read back from them, so the result
is what a downstream reader of the files sees.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.functions.render import pair_text, parse_map_text
from sluice.functions.tokens import SPACE, WHITESPACE
from sluice.operators import text as ops
from sluice.session import scratch_path
from sluice.sources.sinks import with_file_positions, write_partitioned_sorted, write_text, write_tsv
from sluice.sources.tables import corpus_lines, stop_list, table_path
from sluice.sources.text import parse_typed_tsv, read_lines, read_text_lines, read_typed_tsv, word_set


def _in_files(counts: DataFrame, num_files: int | None, *keys: str) -> DataFrame:
    """``counts`` dealt to ``num_files`` files by key; without a number, as the aggregation left them, each key in one file."""
    return counts if num_files is None else counts.repartition(num_files, *keys)


# ---------------------------------------------------------------- file jobs


def run_word_count(spark: SparkSession, num_files: int | None, input_path: str, output_path: str, mode: str = WHITESPACE) -> None:
    """Word-count job: ``word<TAB>n`` lines in ``num_files`` files, each word in exactly one file."""
    counts = ops.word_count(read_lines(spark, input_path), mode)
    write_tsv(_in_files(counts, num_files, "word"), output_path, ["word", "n"])


def run_word_count_clean(spark: SparkSession, num_files: int | None, input_path: str, output_path: str) -> None:
    """Clean-word count job: ``word<TAB>n`` lines in ``num_files`` files, each word in exactly one file."""
    counts = ops.word_count_clean(read_lines(spark, input_path))
    write_tsv(_in_files(counts, num_files, "word"), output_path, ["word", "n"])


def run_word_count_without_stopwords(spark: SparkSession, num_files: int | None, stop_path: str, input_path: str, output_path: str) -> None:
    """Stop-word job: the stop list (small file first) is shipped to every task."""
    stop = word_set(read_lines(spark, stop_path))
    counts = ops.word_count_without_stopwords(read_lines(spark, input_path), stop)
    write_tsv(_in_files(counts, num_files, "word"), output_path, ["word", "n"])


def run_bigram_counts(spark: SparkSession, num_files: int | None, input_path: str, output_path: str) -> None:
    """Pairs job: ``w1 w2<TAB>n`` lines, each pair in exactly one file."""
    counts = ops.bigram_counts(read_lines(spark, input_path))
    write_tsv(_in_files(counts, num_files, "w1", "w2"), output_path, [pair_text("w1", "w2"), "n"])


def run_bigram_stripes(spark: SparkSession, num_files: int | None, input_path: str, output_path: str) -> None:
    """Stripes job: ``w1<TAB>{k=v, ...}`` lines, one per first word."""
    stripes = ops.bigram_stripes(read_lines(spark, input_path))
    write_tsv(_in_files(stripes, num_files, "w1"), output_path, ["w1", "stripe_text"])


def run_bigram_relative_frequency(spark: SparkSession, num_files: int | None, input_path: str, output_path: str) -> None:
    """Order-inversion job: ``w1 w2<TAB>value`` lines; all rows of one ``w1`` share a file, marginal first.

    Only this layout of the files brings the rows of one word together; the
    frequencies themselves are worked out in tasks of even size.
    """
    rel = ops.bigram_relative_frequency(ops.bigram_counts(read_lines(spark, input_path)))
    write_partitioned_sorted(rel, output_path, num_files, ["w1"], [F.asc("w1"), F.asc_nulls_first("w2")], [pair_text("w1", "w2"), "value"])


def run_bigram_counts_partitioned(spark: SparkSession, num_files: int, input_path: str, output_path: str) -> None:
    """Pair counts in at most ``num_files`` files: each first word in one file, each file sorted by ``(w1, w2)``."""
    counts = ops.bigram_counts(read_lines(spark, input_path))
    write_partitioned_sorted(counts, output_path, num_files, ["w1"], ["w1", "w2"], [pair_text("w1", "w2"), "n"])


# ---------------------------------------------------------------- readers of job output


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """``word<TAB>n`` lines; the word may itself hold tabs, so the count is the last field."""
    return read_typed_tsv(spark, path, [("word", "string"), ("n", "bigint")], rest_in_first=True)


def read_pair_values(spark: SparkSession, path: str, value: str, value_type: str) -> DataFrame:
    """``w1 w2<TAB>value`` lines; an empty second word is null."""
    rows = read_typed_tsv(spark, path, [("pair", "string"), (value, value_type)])
    return rows.select(
        F.substring_index("pair", " ", 1).alias("w1"),
        F.nullif(F.substring("pair", F.length(F.substring_index("pair", " ", 1)) + 2, 1 << 30), F.lit("")).alias("w2"),
        value,
    )


# ---------------------------------------------------------------- queries


def _lines(spark: SparkSession, base: str, columns: list[str] | None = None) -> DataFrame:
    return corpus_lines(spark, base, columns or ["line"])


def _corpus(base: str) -> str:
    return table_path(base, "corpus_lines")


def word_count_space(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each space-delimited token (tabs stay inside tokens)."""
    out = scratch_path(spark, "word_count_space")
    run_word_count(spark, None, _corpus(base), out, mode=SPACE)
    return read_counts(spark, out)


def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each whitespace-delimited token, exactly as written."""
    out = scratch_path(spark, "word_count")
    run_word_count(spark, None, _corpus(base), out)
    return read_counts(spark, out)


def word_count_clean(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of clean ASCII words in the text before each line's first tab."""
    out = scratch_path(spark, "word_count_clean")
    run_word_count_clean(spark, None, _corpus(base), out)
    return read_counts(spark, out)


def word_count_without_stopwords(spark: SparkSession, base: str) -> DataFrame:
    """Word count without the tokens listed in the stop-word file."""
    out = scratch_path(spark, "word_count_without_stopwords")
    run_word_count_without_stopwords(spark, None, table_path(base, "stop_list"), _corpus(base), out)
    return read_counts(spark, out)


def load_stop_words(spark: SparkSession, base: str) -> DataFrame:
    """The stop-word file as a set of words."""
    return word_set(stop_list(spark, base))


def bigram_counts(spark: SparkSession, base: str) -> DataFrame:
    """Counts of ordered adjacent token pairs within lines."""
    out = scratch_path(spark, "bigram_counts")
    run_bigram_counts(spark, None, _corpus(base), out)
    return read_pair_values(spark, out, "n", "bigint")


def bigram_stripes(spark: SparkSession, base: str) -> DataFrame:
    """Each first word's successor counts as a map and as ``{k=v, ...}`` text."""
    out = scratch_path(spark, "bigram_stripes")
    run_bigram_stripes(spark, None, _corpus(base), out)
    rows = read_typed_tsv(spark, out, [("w1", "string"), ("stripe_text", "string")])
    return rows.select("w1", parse_map_text("stripe_text").alias("stripe"), "stripe_text")


def bigram_relative_frequency(spark: SparkSession, base: str) -> DataFrame:
    """``n(w1, w2) / total(w1)`` per pair plus one marginal row (``w2`` null) per first word."""
    out = scratch_path(spark, "bigram_relative_frequency")
    run_bigram_relative_frequency(spark, None, _corpus(base), out)
    return read_pair_values(spark, out, "value", "double")


def bigram_marginals(spark: SparkSession, base: str) -> DataFrame:
    """Pair occurrences that start with each word; a word that only ends lines has no row."""
    return ops.bigram_marginals(ops.bigram_counts(_lines(spark, base)))


def merge_stripes(spark: SparkSession, base: str) -> DataFrame:
    """Partial stripes of the even- and odd-``line_id`` shares of the corpus, merged key by key.

    Both partial stripe sets come from one pass over the whole corpus, keyed
    by the parity of ``line_id``; the merge adds them into complete stripes.
    """
    partial = ops.partial_stripes(_lines(spark, base, ["line_id", "line"]), F.pmod("line_id", F.lit(2)))
    return ops.merge_stripes(partial)


def adjacent_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Every occurrence of two adjacent whitespace tokens on a line, with the line and position, before counting."""
    return ops.adjacent_pairs(_lines(spark, base, ["line_id", "line"]))


def bigram_pmi(spark: SparkSession, base: str) -> DataFrame:
    """Collocation strength of pairs seen at least five times, as pointwise mutual information."""
    return ops.bigram_pmi(ops.bigram_counts(_lines(spark, base)))


def trigram_counts(spark: SparkSession, base: str) -> DataFrame:
    """Counts of runs of three consecutive whitespace tokens within lines."""
    return ops.trigram_counts(_lines(spark, base))


def document_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Per word: how many files contain it and how often it occurs overall."""
    return ops.document_frequency(_lines(spark, base, ["file", "line"]))


def word_file_index(spark: SparkSession, base: str) -> DataFrame:
    """Inverted index: per word, the sorted list of files that contain it."""
    return ops.word_file_index(_lines(spark, base, ["file", "line"]))


def case_folded_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Word count in which upper- and lower-case forms of a token count as one word."""
    return ops.case_folded_word_count(_lines(spark, base))


def approx_distinct_words(spark: SparkSession, base: str) -> DataFrame:
    """Estimated vocabulary size per file and, with ``file`` null, for the whole corpus."""
    return ops.approx_distinct_words(_lines(spark, base, ["file", "line"]))


def approx_top_words(spark: SparkSession, base: str) -> DataFrame:
    """Heavy-hitter words and their counts, from a frequent-items sketch checked by exact counting."""
    return ops.approx_top_words(_lines(spark, base))


def line_tokens(spark: SparkSession, base: str) -> DataFrame:
    """One row per whitespace token occurrence, with its line and 1-based position."""
    return ops.line_tokens(_lines(spark, base, ["line_id", "line"]))


def line_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Number of tokens on each line under each of the three tokenizers."""
    return ops.line_token_counts(_lines(spark, base, ["line_id", "line"]))


def clean_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Clean ASCII words of the text before each line's first tab, with their position among all its tokens."""
    return ops.clean_tokens(_lines(spark, base, ["line_id", "line"]))


def text_lines_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Write every corpus line as plain text into a new folder and read the lines back."""
    out = scratch_path(spark, "text_lines_round_trip")
    write_text(_lines(spark, base), out)
    return read_text_lines(spark, out)


def bigram_counts_partitioned(spark: SparkSession, base: str, num_files: int = 8) -> DataFrame:
    """Pair counts written to at most ``num_files`` sorted files, read back with file and line positions."""
    out = scratch_path(spark, "bigram_counts_partitioned")
    run_bigram_counts_partitioned(spark, num_files, _corpus(base), out)
    positioned = with_file_positions(read_text_lines(spark, out))
    parsed = parse_typed_tsv(positioned, [("pair", "string"), ("n", "bigint")], keep=["file_index", "row_in_file"])
    return parsed.select(
        "file_index",
        "row_in_file",
        F.substring_index("pair", " ", 1).alias("w1"),
        F.substring("pair", F.length(F.substring_index("pair", " ", 1)) + 2, 1 << 30).alias("w2"),
        "n",
    )


def top_words(spark: SparkSession, base: str) -> DataFrame:
    """The ten most frequent whitespace tokens, ranked."""
    return ops.top_words(ops.word_count(_lines(spark, base)))


def top_bigrams(spark: SparkSession, base: str) -> DataFrame:
    """The ten most frequent adjacent pairs, ranked."""
    return ops.top_bigrams(ops.bigram_counts(_lines(spark, base)))


def top_successors(spark: SparkSession, base: str) -> DataFrame:
    """Each word's three most frequent successors with their relative frequencies."""
    return ops.top_successors(ops.bigram_counts(_lines(spark, base)))


def corpus_summary(spark: SparkSession, base: str) -> DataFrame:
    """One-row profile of the corpus: lines, files, blank lines, tokens, vocabulary, pairs and distinct pairs."""
    return ops.corpus_summary(_lines(spark, base, ["file", "line"]))


def stop_word_share(spark: SparkSession, base: str) -> DataFrame:
    """Per file: tokens, stop-word tokens and their share, to size what stop-word removal takes away."""
    return ops.stop_word_share(_lines(spark, base, ["file", "line"]), load_stop_words(spark, base))


def file_keywords(spark: SparkSession, base: str) -> DataFrame:
    """For each file the ten words that set it apart from the rest of the corpus."""
    return ops.file_keywords(_lines(spark, base, ["file", "line"]))


def word_count_by_file(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each whitespace token in each file."""
    return ops.word_files(_lines(spark, base, ["file", "line"])).select("file", "word", "n")


def bigram_counts_case_folded(spark: SparkSession, base: str) -> DataFrame:
    """Adjacent pair counts in which upper- and lower-case forms of a token are the same word."""
    return ops.bigram_counts_case_folded(_lines(spark, base))


def next_word_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Per file: how often the word that most often follows in all other files is the one that follows."""
    return ops.next_word_accuracy(_lines(spark, base, ["file", "line"]))


# ---------------------------------------------------------------- SQL statements of the same results

_WS = r"'[^ \t\n\r\f]+'"
_TOKENS = f"regexp_extract_all(line, {_WS})"

WORD_COUNT_SPACE_SQL = r"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(line, '[^ ]+')) AS word FROM corpus_lines)
GROUP BY word
"""

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest({_TOKENS}) AS word FROM corpus_lines)
GROUP BY word
"""

WORD_COUNT_CLEAN_SQL = r"""
SELECT word, count(*)::BIGINT AS n
FROM (SELECT unnest(regexp_extract_all(split_part(line, chr(9), 1), '[^ ",()*]+')) AS word FROM corpus_lines)
WHERE regexp_full_match(word, '[A-Za-z0-9_]+')
GROUP BY word
"""

LOAD_STOP_WORDS_SQL = f"""
SELECT DISTINCT unnest({_TOKENS}) AS word FROM stop_list
"""

WORD_COUNT_WITHOUT_STOPWORDS_SQL = f"""
WITH stop AS (SELECT DISTINCT unnest({_TOKENS}) AS word FROM stop_list),
     words AS (SELECT unnest({_TOKENS}) AS word FROM corpus_lines)
SELECT word, count(*)::BIGINT AS n
FROM words
WHERE NOT EXISTS (SELECT 1 FROM stop WHERE stop.word = words.word)
GROUP BY word
"""

_PAIRS_CTE = f"""
toks AS (SELECT line_id, {_TOKENS} AS t FROM corpus_lines),
idx AS (SELECT line_id, t, unnest(range(1, len(t))) AS i FROM toks WHERE len(t) > 1),
pairs AS (SELECT line_id, i::INTEGER AS pos, t[i] AS w1, t[i + 1] AS w2 FROM idx),
counts AS (SELECT w1, w2, count(*)::BIGINT AS n FROM pairs GROUP BY w1, w2)
"""

ADJACENT_PAIRS_SQL = f"WITH {_PAIRS_CTE} SELECT line_id, pos, w1, w2 FROM pairs"

BIGRAM_COUNTS_SQL = f"WITH {_PAIRS_CTE} SELECT w1, w2, n FROM counts"

BIGRAM_MARGINALS_SQL = f"WITH {_PAIRS_CTE} SELECT w1, sum(n)::BIGINT AS total FROM counts GROUP BY w1"

BIGRAM_STRIPES_SQL = f"""
WITH {_PAIRS_CTE}
SELECT w1,
       map_from_entries(list(struct_pack(key := w2, value := n) ORDER BY w2)) AS stripe,
       '{{' || string_agg(w2 || '=' || n::VARCHAR, ', ' ORDER BY w2) || '}}' AS stripe_text
FROM counts GROUP BY w1
"""

MERGE_STRIPES_SQL = BIGRAM_STRIPES_SQL

BIGRAM_RELATIVE_FREQUENCY_SQL = f"""
WITH {_PAIRS_CTE},
totals AS (SELECT w1, sum(n) AS total FROM counts GROUP BY w1)
SELECT c.w1, c.w2, c.n / t.total AS value FROM counts c JOIN totals t USING (w1)
UNION ALL
SELECT w1, NULL AS w2, total::DOUBLE AS value FROM totals
"""

BIGRAM_PMI_SQL = f"""
WITH {_PAIRS_CTE},
lt AS (SELECT w1, sum(n) AS l FROM counts GROUP BY w1),
rt AS (SELECT w2, sum(n) AS r FROM counts GROUP BY w2),
tot AS (SELECT sum(n) AS total FROM counts)
SELECT c.w1, c.w2, c.n, ln(c.n * tot.total / (lt.l * rt.r)) AS pmi
FROM counts c JOIN lt USING (w1) JOIN rt USING (w2), tot
WHERE c.n >= 5
"""

TRIGRAM_COUNTS_SQL = f"""
WITH toks AS (SELECT {_TOKENS} AS t FROM corpus_lines),
idx AS (SELECT t, unnest(range(1, len(t) - 1)) AS i FROM toks WHERE len(t) > 2)
SELECT t[i] AS w1, t[i + 1] AS w2, t[i + 2] AS w3, count(*)::BIGINT AS n FROM idx GROUP BY ALL
"""

DOCUMENT_FREQUENCY_SQL = f"""
WITH w AS (SELECT file, unnest({_TOKENS}) AS word FROM corpus_lines)
SELECT word, count(DISTINCT file)::BIGINT AS files, count(*)::BIGINT AS n FROM w GROUP BY word
"""

WORD_FILE_INDEX_SQL = f"""
WITH w AS (SELECT DISTINCT file, unnest({_TOKENS}) AS word FROM corpus_lines)
SELECT word, list(file ORDER BY file) AS files FROM w GROUP BY word
"""

LINE_TOKENS_SQL = f"""
WITH toks AS (SELECT line_id, {_TOKENS} AS t FROM corpus_lines),
idx AS (SELECT line_id, t, unnest(range(1, len(t) + 1)) AS i FROM toks)
SELECT line_id, i::INTEGER AS pos, t[i] AS word FROM idx
"""

LINE_TOKEN_COUNTS_SQL = f"""
SELECT line_id,
       len(regexp_extract_all(line, '[^ ]+'))::INTEGER AS n_space,
       len({_TOKENS})::INTEGER AS n_whitespace,
       len(regexp_extract_all(line, '[^ ",()*]+'))::INTEGER AS n_punct
FROM corpus_lines
"""

CLEAN_TOKENS_SQL = r"""
WITH toks AS (SELECT line_id, regexp_extract_all(split_part(line, chr(9), 1), '[^ ",()*]+') AS t FROM corpus_lines),
idx AS (SELECT line_id, t, unnest(range(1, len(t) + 1)) AS i FROM toks)
SELECT line_id, i::INTEGER AS pos, t[i] AS word FROM idx WHERE regexp_full_match(t[i], '[A-Za-z0-9_]+')
"""

TEXT_LINES_ROUND_TRIP_SQL = "SELECT line FROM corpus_lines"

TOP_WORDS_SQL = f"""
WITH c AS ({WORD_COUNT_SQL})
SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS rank, word, n FROM c
ORDER BY n DESC, word LIMIT 10
"""

TOP_BIGRAMS_SQL = f"""
WITH {_PAIRS_CTE}
SELECT (row_number() OVER (ORDER BY n DESC, w1, w2))::INTEGER AS rank, w1, w2, n FROM counts
ORDER BY n DESC, w1, w2 LIMIT 10
"""

TOP_SUCCESSORS_SQL = f"""
WITH {_PAIRS_CTE},
r AS (SELECT w1, w2, n, sum(n) OVER (PARTITION BY w1) AS total,
             row_number() OVER (PARTITION BY w1 ORDER BY n DESC, w2) AS rank FROM counts)
SELECT w1, rank::INTEGER AS rank, w2, n, n / total AS rel FROM r WHERE rank <= 3
"""

CORPUS_SUMMARY_SQL = f"""
WITH s AS (SELECT file, len({_TOKENS}) AS m FROM corpus_lines),
{_PAIRS_CTE}
SELECT count(*)::BIGINT AS lines,
       count(DISTINCT file)::BIGINT AS files,
       count(*) FILTER (WHERE m = 0)::BIGINT AS blank_lines,
       coalesce(sum(m), 0)::BIGINT AS tokens,
       (SELECT count(DISTINCT w) FROM (SELECT unnest({_TOKENS}) AS w FROM corpus_lines))::BIGINT AS distinct_words,
       coalesce(sum(greatest(m - 1, 0)), 0)::BIGINT AS pairs,
       (SELECT count(*) FROM counts)::BIGINT AS distinct_pairs
FROM s
"""

STOP_WORD_SHARE_SQL = f"""
WITH stop AS (SELECT DISTINCT unnest({_TOKENS}) AS word FROM stop_list),
files AS (SELECT DISTINCT file FROM corpus_lines),
words AS (SELECT file, unnest({_TOKENS}) AS word FROM corpus_lines),
agg AS (SELECT file, count(*) AS tokens, count(*) FILTER (WHERE word IN (SELECT word FROM stop)) AS stop_tokens FROM words GROUP BY file)
SELECT f.file, coalesce(tokens, 0)::BIGINT AS tokens, coalesce(stop_tokens, 0)::BIGINT AS stop_tokens,
       CASE WHEN coalesce(tokens, 0) > 0 THEN stop_tokens / tokens END AS share
FROM files f LEFT JOIN agg USING (file)
"""

WORD_COUNT_BY_FILE_SQL = f"""
WITH w AS (SELECT file, unnest({_TOKENS}) AS word FROM corpus_lines)
SELECT file, word, count(*)::BIGINT AS n FROM w GROUP BY file, word
"""

# DuckDB lower-cases code point by code point, so only the words are compared that this suits.
FILE_KEYWORDS_SQL = r"""
WITH w AS (SELECT file, lower(unnest(regexp_extract_all(line, '[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*'))) AS word FROM corpus_lines),
c AS (SELECT file, word, count(*) AS n FROM w GROUP BY file, word),
d AS (SELECT word, count(*) AS files FROM c GROUP BY word),
s AS (SELECT file, word, n, files, round(n * ln((SELECT count(DISTINCT file) FROM corpus_lines) / files), 6) AS score FROM c JOIN d USING (word)
      WHERE files < (SELECT count(DISTINCT file) FROM corpus_lines)),
r AS (SELECT *, row_number() OVER (PARTITION BY file ORDER BY score DESC, word) AS rank FROM s)
SELECT file, rank::INTEGER AS rank, word, n::BIGINT AS n, files::BIGINT AS files, score FROM r WHERE rank <= 10
"""

NEXT_WORD_ACCURACY_SQL = f"""
WITH p AS (SELECT file, t[i] AS w1, t[i + 1] AS w2
           FROM (SELECT file, t, unnest(range(1, len(t))) AS i FROM (SELECT file, {_TOKENS} AS t FROM corpus_lines))),
own AS (SELECT file, w1, w2, count(*) AS n FROM p GROUP BY ALL),
totals AS (SELECT w1, w2, sum(n) AS total FROM own GROUP BY ALL),
words AS (SELECT DISTINCT file, w1 FROM own),
others AS (SELECT words.file, w1, totals.w2, total - coalesce(own.n, 0) AS n
           FROM words JOIN totals USING (w1) LEFT JOIN own ON own.file = words.file AND own.w1 = totals.w1 AND own.w2 = totals.w2),
guesses AS (SELECT file, w1, w2 AS guess FROM others WHERE n > 0
            QUALIFY row_number() OVER (PARTITION BY file, w1 ORDER BY n DESC, w2) = 1)
SELECT file, sum(n)::BIGINT AS pairs, coalesce(sum(n) FILTER (WHERE guess IS NOT NULL), 0)::BIGINT AS guessed,
       coalesce(sum(n) FILTER (WHERE guess = w2), 0)::BIGINT AS hits, hits / pairs AS accuracy
FROM own LEFT JOIN guesses USING (file, w1) GROUP BY file
"""
