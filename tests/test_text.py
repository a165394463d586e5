"""Text operators on a two-line quote with known counts, plus invariants on the sample corpus."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sluice.operators import text as ops
from sluice.plans import text_jobs
from sluice.sources.text import word_set

# A well-known two-line quotation, a small input with known counts.
QUOTE = [
    "Programmers are in a race with the Universe to create bigger and better idiot proof programs, while the "
    "Universe is trying to create bigger and better idiots.  So far the Universe is winning.",
    " Rich Cook",
]

QUOTE_WORD_COUNTS = {
    "Cook": 1, "Programmers": 1, "Rich": 1, "So": 1, "Universe": 3, "a": 1, "and": 2, "are": 1, "better": 2,
    "bigger": 2, "create": 2, "far": 1, "idiot": 1, "idiots.": 1, "in": 1, "is": 2, "programs,": 1, "proof": 1,
    "race": 1, "the": 3, "to": 2, "trying": 1, "while": 1, "winning.": 1, "with": 1,
}

QUOTE_PAIR_COUNTS = {
    ("Programmers", "are"): 1, ("Rich", "Cook"): 1, ("So", "far"): 1, ("Universe", "is"): 2, ("Universe", "to"): 1,
    ("a", "race"): 1, ("and", "better"): 2, ("are", "in"): 1, ("better", "idiot"): 1, ("better", "idiots."): 1,
    ("bigger", "and"): 2, ("create", "bigger"): 2, ("far", "the"): 1, ("idiot", "proof"): 1, ("idiots.", "So"): 1,
    ("in", "a"): 1, ("is", "trying"): 1, ("is", "winning."): 1, ("programs,", "while"): 1, ("proof", "programs,"): 1,
    ("race", "with"): 1, ("the", "Universe"): 3, ("to", "create"): 2, ("trying", "to"): 1, ("while", "the"): 1,
    ("with", "the"): 1,
}


@pytest.fixture(scope="module")
def quote(spark):
    return spark.createDataFrame([(i + 1, "quote", i + 1, line) for i, line in enumerate(QUOTE)], "line_id bigint, file string, line_no int, line string")


def as_dict(df, key_cols, value_col):
    return {tuple(r[c] for c in key_cols) if len(key_cols) > 1 else r[key_cols[0]]: r[value_col] for r in df.collect()}


def test_word_counts_on_quote(quote):
    assert as_dict(ops.word_count(quote), ["word"], "n") == QUOTE_WORD_COUNTS
    assert as_dict(ops.word_count(quote, "space"), ["word"], "n") == QUOTE_WORD_COUNTS


def test_clean_word_count_on_quote(quote):
    got = as_dict(ops.word_count_clean(quote), ["word"], "n")
    expected = {w: n for w, n in QUOTE_WORD_COUNTS.items() if w not in ("idiots.", "winning.", "programs,")}
    expected["programs"] = 1
    assert got == expected


def test_bigram_counts_and_stripes_on_quote(quote):
    counts = ops.bigram_counts(quote)
    assert as_dict(counts, ["w1", "w2"], "n") == QUOTE_PAIR_COUNTS
    stripes = {r.w1: (r.stripe, r.stripe_text) for r in ops.stripes_from_counts(counts).collect()}
    assert len(stripes) == 23
    assert stripes["Universe"] == ({"is": 2, "to": 1}, "{is=2, to=1}")
    flattened = {(r.w1, r.w2): r.n for r in ops.explode_stripes(ops.stripes_from_counts(counts)).collect()}
    assert flattened == QUOTE_PAIR_COUNTS


def test_relative_frequency_on_quote(quote):
    rows = ops.bigram_relative_frequency(ops.bigram_counts(quote)).collect()
    rel = {(r.w1, r.w2): r.value for r in rows}
    assert len(rows) == 26 + 23
    assert rel[("Universe", "is")] == pytest.approx(2 / 3)
    assert rel[("Universe", "to")] == pytest.approx(1 / 3)
    assert rel[("better", "idiot")] == 0.5 and rel[("is", "trying")] == 0.5
    assert rel[("the", None)] == 3.0 and rel[("Universe", None)] == 3.0
    assert rel[("Rich", "Cook")] == 1.0


def test_stop_words_are_removed_exactly(spark, quote):
    stop_lines = spark.createDataFrame([("the of  and",), (" to\tin",), ("",), ("a is that the",)], "line string")
    stop = word_set(stop_lines)
    assert sorted(r.word for r in stop.collect()) == ["a", "and", "in", "is", "of", "that", "the", "to"]
    got = as_dict(ops.word_count_without_stopwords(quote, stop), ["word"], "n")
    assert len(got) == 19 and sum(got.values()) == 24
    assert "Universe" in got and "the" not in got


def test_stop_word_join_without_broadcast_gives_the_same_counts(spark, quote):
    stop = word_set(spark.createDataFrame([("the The and",)], "line string"))
    broadcast = as_dict(ops.word_count_without_stopwords(quote, stop), ["word"], "n")
    shuffled = as_dict(ops.word_count_without_stopwords(quote, stop, broadcast_limit=0), ["word"], "n")
    assert broadcast == shuffled


def test_tokens_pairs_and_positions_with_odd_lines(spark):
    lines = spark.createDataFrame(
        [(1, "a\tb  a"), (2, ""), (3, "solo"), (4, " \t "), (5, 'f(x), "y" café end.')], "line_id bigint, line string"
    )
    toks = [(r.line_id, r.pos, r.word) for r in ops.line_tokens(lines).orderBy("line_id", "pos").collect()]
    assert toks[:3] == [(1, 1, "a"), (1, 2, "b"), (1, 3, "a")]
    pairs = [(r.line_id, r.pos, r.w1, r.w2) for r in ops.adjacent_pairs(lines).orderBy("line_id", "pos").collect()]
    assert [p[0] for p in pairs] == [1, 1, 5, 5, 5]
    counts = {r.line_id: (r.n_space, r.n_whitespace, r.n_punct) for r in ops.line_token_counts(lines).collect()}
    assert counts[2] == (0, 0, 0) and counts[4] == (1, 0, 1) and counts[1] == (2, 3, 2)
    clean = [(r.line_id, r.pos, r.word) for r in ops.clean_tokens(lines).orderBy("line_id", "pos").collect()]
    assert clean == [(1, 1, "a"), (3, 1, "solo"), (5, 1, "f"), (5, 2, "x"), (5, 3, "y")]


def test_case_folding_matches_python_lower(spark, small):
    lines = spark.read.parquet(f"{small}/corpus_lines.parquet").select("line")
    got = {r.word: r.n for r in ops.case_folded_word_count(lines).collect()}
    expected = {}
    for r in ops.tokens(lines).collect():
        w = r.word.lower()
        expected[w] = expected.get(w, 0) + 1
    assert got == expected


def test_invariants_on_sample_corpus(spark, small):
    lines = spark.read.parquet(f"{small}/corpus_lines.parquet")
    counts = ops.bigram_counts(lines)
    rel = ops.bigram_relative_frequency(counts).where(F.col("w2").isNotNull())
    sums = rel.groupBy("w1").agg(F.sum("value").alias("s")).collect()
    assert all(math.isclose(r.s, 1.0, rel_tol=1e-9) for r in sums)
    total_pairs = counts.agg(F.sum("n")).first()[0]
    assert ops.bigram_marginals(counts).agg(F.sum("total")).first()[0] == total_pairs
    tokens = ops.tokens(lines).count()
    assert ops.word_count(lines).agg(F.sum("n")).first()[0] == tokens
    flat = ops.explode_stripes(ops.stripes_from_counts(counts))
    assert flat.exceptAll(counts.select("w1", "w2", "n")).count() == 0 and flat.count() == counts.count()
    even = ops.bigram_stripes(lines.where(F.col("line_id") % 2 == 0))
    odd = ops.bigram_stripes(lines.where(F.col("line_id") % 2 != 0))
    merged = ops.merge_stripes(odd, even).select("w1", "stripe_text")
    assert merged.exceptAll(ops.stripes_from_counts(counts).select("w1", "stripe_text")).count() == 0


def test_results_do_not_depend_on_partitioning(spark, small):
    lines = spark.read.parquet(f"{small}/corpus_lines.parquet").select("line")
    one = ops.bigram_counts(lines.coalesce(1))
    many = ops.bigram_counts(lines.repartition(7))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_approximate_words_within_bounds(spark, small):
    lines = spark.read.parquet(f"{small}/corpus_lines.parquet")
    exact = {r.word: r.n for r in ops.word_count(lines).collect()}
    total = sum(exact.values())
    approx = {r.word: r.est_n for r in ops.approx_top_words(lines).collect()}
    for w, n in exact.items():
        if n >= 0.002 * total:
            assert w in approx
        if n < 0.001 * total:
            assert w not in approx
    for w, est in approx.items():
        assert abs(est - exact[w]) <= 0.1 * exact[w]
    est = {r.file: r.est_distinct for r in ops.approx_distinct_words(lines).collect()}
    words = ops.tokens(lines.select("file", "line"), column="line")
    assert abs(est[None] - words.distinct().count()) <= 0.05 * words.distinct().count()


def test_written_outputs_round_trip(spark, small, tmp_path):
    lines_path = f"{small}/corpus_lines.parquet"
    out = str(tmp_path / "wc")
    text_jobs.run_word_count(spark, 3, lines_path, out, mode="space")
    back = text_jobs.read_counts(spark, out)
    expected = ops.word_count(spark.read.parquet(lines_path), "space")
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0
    with pytest.raises(Exception):
        text_jobs.run_word_count(spark, 3, lines_path, out)


def test_partitioned_pairs_are_co_located_and_sorted(spark, small):
    rows = text_jobs.bigram_counts_partitioned(spark, small).collect()
    files_of = {}
    for r in rows:
        files_of.setdefault(r.w1, set()).add(r.file_index)
    assert all(len(f) == 1 for f in files_of.values())
    indexes = sorted({r.file_index for r in rows})
    assert indexes == list(range(len(indexes))) and len(indexes) <= 8
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_index, []).append(r)
    for rs in by_file.values():
        rs.sort(key=lambda r: r.row_in_file)
        assert [r.row_in_file for r in rs] == list(range(1, len(rs) + 1))
        keys = [(r.w1.encode(), r.w2.encode()) for r in rs]
        assert keys == sorted(keys)


def test_approximate_vocabulary_per_file_within_five_percent(spark, odd):
    lines = spark.read.parquet(f"{odd}/corpus_lines.parquet")
    words = lines.select("file", F.explode(F.regexp_extract_all("line", F.lit("[^ \t\n\r\f]+"), 0)).alias("w"))
    exact = {r.file: r.n for r in words.groupBy("file").agg(F.count_distinct("w").alias("n")).collect()}
    exact[None] = words.select("w").distinct().count()
    for f in [r.file for r in lines.select("file").distinct().collect()]:
        exact.setdefault(f, 0)
    est = {r.file: r.est_distinct for r in ops.approx_distinct_words(lines).collect()}
    assert set(est) == set(exact)
    for f, n in exact.items():
        assert abs(est[f] - n) <= 0.05 * n


def test_next_word_accuracy_matches_plain_counts(spark):
    rng = random.Random(3)
    corpus = [(f"f{min(rng.randrange(9), 4)}", " ".join(rng.choices("abcdeé", [9, 5, 3, 2, 1, 1], k=rng.randrange(9)))) for _ in range(60)]
    corpus += [("alone", "only here"), ("short", "a"), ("f0", None), (None, "a b a c")]
    own = defaultdict(Counter)
    for file, line in corpus:
        t = (line or "").split()
        own[file].update(zip(t, t[1:]))
    want = set()
    for file, pairs in own.items():
        rest = sum((c for f, c in own.items() if f != file), Counter())
        guess = {w1: min((-n, b) for (a, b), n in rest.items() if a == w1)[1] for w1, _ in rest}
        if pairs:
            guessed = sum(n for (a, _), n in pairs.items() if a in guess)
            hits = sum(n for (a, b), n in pairs.items() if guess.get(a) == b)
            want.add((file, pairs.total(), guessed, hits, hits / pairs.total()))
    lines = spark.createDataFrame(corpus, "file string, line string")
    got = {tuple(r) for r in ops.next_word_accuracy(lines).collect()}
    assert got == want and ("alone", 1, 0, 0, 0.0) in got and 0 < sum(r[3] for r in got)
    assert {tuple(r)[2:4] for r in ops.next_word_accuracy(lines.where("file = 'f0'")).collect()} == {(0, 0)}
    assert ops.next_word_accuracy(lines.where("false")).count() == 0
