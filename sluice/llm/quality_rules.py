"""Quality rules whose cutoffs are certified not to reject good documents.

Each rule compares one statistic with a cutoff. The cutoffs of all rules form
levels, which are tried on labelled documents, per language, from the loosest
to the strictest: a level may be used only if an exact binomial test shows
that its rules together reject at most a given share of the good ones. The
first failure ends the series. Testing in a fixed order needs no division of
the allowed error, so the bound holds for all rules and levels at once. The
strictest certified level is applied; where none is, nothing is rejected.

Everything here is a column expression or an aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.session import ensure_checkpoint_dir

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30

# Rates that grow as a text gets worse, with their cutoffs from level to level. A level rejects all that a looser one does.
LEVELS = {
    "symbols_per_word": [2.0, 1.5, 1.2, 0.8, 0.5, 0.3, 0.2, 0.1, 0.05, 0.02],
    "repeated_lines": [0.9, 0.8, 0.7, 0.6, 0.5, 0.45, 0.4, 0.3, 0.2, 0.1],
    "repeated_words": [0.3, 0.29, 0.28, 0.27, 0.26, 0.25, 0.22, 0.18, 0.12, 0.05],
    "characters_per_word": [40.0, 30.0, 25.0, 20.0, 16.0, 14.0, 12.0, 10.0, 9.0, 8.0],
}
CONFIDENCE = 0.95
# With few labels a level may reject up to 2% of the good documents, which 149 of them can certify. The limit falls
# towards 0.5% as labels become more, without a jump.
MOST_FALSE_REJECTIONS, LEAST_LIMIT, LIMIT_PER_LABEL = 0.02, 0.005, 3.0


# Statistics of one text, in the order of the struct that `measured` returns.
BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measured(docs: DataFrame, text: str = "text", stratum: str = "lang") -> DataFrame:
    """``(row, stratum, statistics)``: each input row as a struct with the statistics of its whole text.

    Words are runs of characters other than ASCII white space. A text without
    words, null included, has all statistics 0. Strata are two-letter
    language codes; anything else falls into one stratum named ``other``,
    which keeps their number small.
    """
    code = F.lower(F.col(stratum).cast("string"))
    body = F.coalesce(F.col(text), F.lit(""))
    df = docs.select(
        F.struct(*(docs[c] for c in docs.columns)).alias("row"),
        F.when(code.rlike("^[a-z]{2}$"), code).otherwise("other").alias("stratum"),
        body.alias("body"),
        F.filter(F.split(body, SPACE), lambda w: w != "").alias("words"),
    )
    plain = F.col("body")
    for symbol in SYMBOLS:
        plain = F.replace(plain, F.lit(symbol), F.lit(""))
    lines = F.filter(F.split("body", "\n"), lambda line: F.trim(line, F.lit(" \t\n\x0b\f\r")) != "")
    starts = F.sequence(F.lit(1), F.size("words") - (WINDOW - 1))
    df = df.select(
        "row",
        "stratum",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("body") - F.length(plain)).cast("long").alias("n_symbols"),
        lines.alias("lines"),
        F.when(F.size("words") >= WINDOW, F.transform(starts, lambda i: F.xxhash64(F.slice("words", i, WINDOW)))).alias("windows"),
    )
    # Only texts with a repeated window pay for the sort that finds where the repeats are.
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("placed", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed))
    next_placed = F.slice("placed", 2, F.size("placed"))
    repeats = F.flatten(F.zip_with("placed", next_placed, lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>"))))
    df = df.withColumn("repeats", F.sort_array(F.array_distinct(repeats)))
    # Overlapping windows count their words once; the last one has no next and counts all of its words.
    covered = F.zip_with("repeats", F.slice("repeats", 2, F.size("repeats")), lambda a, b: F.least(F.lit(WINDOW), b - a))
    return df.select(
        "row",
        "stratum",
        F.struct(
            "n_words",
            "word_chars",
            "n_symbols",
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long").alias("n_repeat_words"),
            F.size("lines").cast("long").alias("n_lines"),
        ).alias("statistics"),
    )


def statistics_table(docs: DataFrame, key: str = "doc_id", text: str = "text", stratum: str = "lang") -> DataFrame:
    """What `measured` returns, with only ``key`` in ``row``, materialised: a few numbers per document."""
    ensure_checkpoint_dir(docs.sparkSession)
    return measured(docs.select(key, text, stratum), text, stratum).select(F.struct(f"row.{key}").alias("row"), "stratum", "statistics").checkpoint()


def base_failed(s: str = "statistics") -> Column:
    """Too few words, or too many of them in repeated windows."""
    words = F.col(f"{s}.n_words")
    return (words < LEAST_WORDS) | (100 * F.col(f"{s}.n_repeat_words") > MOST_REPEATED_PERCENT * words)


def _rates(s: str = "statistics") -> dict[str, Column]:
    words = F.greatest(F.col(f"{s}.n_words"), F.lit(1))
    return {
        "symbols_per_word": F.col(f"{s}.n_symbols") / words,
        "repeated_lines": F.col(f"{s}.n_dup_lines") / F.greatest(F.col(f"{s}.n_lines"), F.lit(1)),
        "repeated_words": F.col(f"{s}.n_repeat_words") / words,
        "characters_per_word": F.col(f"{s}.word_chars") / words,
    }


def _log_gamma(x: Column) -> Column:
    """Logarithm of the gamma function for ``x`` >= 1: Stirling's series, eight steps further up."""
    y = x + 8
    series = (y - 0.5) * F.log(y) - y + 0.9189385332046727 + 1 / (12 * y) - 1 / (360 * F.pow(y, F.lit(3))) + 1 / (1260 * F.pow(y, F.lit(5)))
    steps = F.log(x)
    for i in range(1, 8):
        steps = steps + F.log(x + i)
    return series - steps


def binomial_tail(k: Column, n: Column, p: Column) -> Column:
    """Probability of at most ``k`` hits in ``n`` draws of chance ``p``, where ``k`` is under ``n * p``; 1 elsewhere.

    Terms are added from the largest down. They fall faster than those of a
    normal curve, so the ones left out after ten standard deviations are
    below the precision of a double.
    """
    k, n = k.cast("double"), n.cast("double")
    largest = F.exp(_log_gamma(n + 1) - _log_gamma(k + 1) - _log_gamma(n - k + 1) + k * F.log(p) + (n - k) * F.log(1 - p))
    terms = F.least(k, F.ceil(10 * F.sqrt(n * p)) + 60).cast("int")
    total = F.aggregate(
        F.sequence(F.lit(0), terms),
        F.struct(largest.alias("term"), F.lit(0.0).alias("sum")),
        lambda acc, j: F.struct((acc["term"] * (k - j) * (1 - p) / ((n - k + j + 1) * p)).alias("term"), (acc["sum"] + acc["term"]).alias("sum")),
        lambda acc: acc["sum"],
    )
    return F.when(k < n * p, total).otherwise(1.0)


def certified_cutoffs(rows: DataFrame, labels: DataFrame, key: str = "doc_id", label: str = "quality") -> DataFrame:
    """One row per stratum with a certified level: each rule's cutoff in the strictest such level.

    ``rows`` comes from `statistics_table`, of which only labelled documents
    matter. All labelled good documents that pass the base rules are the
    holdout. Null keys and labels count for nothing.
    """
    rates = _rates()
    good = labels.where(F.col(label) == 1).select(F.col(key).alias("_key"))
    held = rows.where(~base_failed()).select(F.col("row")[key].alias("_key"), "stratum", *(r.alias(name) for name, r in rates.items())).join(good, "_key")
    levels = list(zip(*LEVELS.values()))

    def rejected(cutoffs: tuple[float, ...]) -> Column:
        return F.array_contains(F.array(*(F.col(name) > c for name, c in zip(LEVELS, cutoffs))), True)

    counts = held.groupBy("stratum").agg(F.count(F.lit(1)).alias("n"), F.array(*(F.count_if(rejected(c)) for c in levels)).alias("rejections"))
    tests = counts.select("stratum", "n", F.posexplode("rejections").alias("level", "k"))
    # Chosen by the number of labels alone, never by what the cutoffs reject, so the tests stay exact.
    limit = F.least(F.lit(MOST_FALSE_REJECTIONS), LEAST_LIMIT + LIMIT_PER_LABEL / F.col("n"))
    # A stricter level rejects no fewer documents, so what passes is always the series up to its first failure.
    certified = tests.where(binomial_tail(F.col("k"), F.col("n"), limit) <= 1 - CONFIDENCE).groupBy("stratum").agg(F.max("level").alias("level"))
    return certified.select("stratum", *(F.get(F.array(*map(F.lit, cutoffs)), "level").alias(f"{name}_cutoff") for name, cutoffs in LEVELS.items()))


def judged(rows: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``rows`` with ``base_failed`` and ``kept``.

    The cutoffs are broadcast: there are at most 26 * 26 + 1 strata. The
    verdict is one sum rather than a conjunction, of which a later filter
    would push a part below the join and work out the statistics again.
    """
    rates = _rates()
    rejected = F.lit(False)
    for name in LEVELS:
        rejected = rejected | F.coalesce(rates[name] > F.col(f"{name}_cutoff"), F.lit(False))
    joined = rows.join(F.broadcast(cutoffs), "stratum", "left")
    return joined.select("row", "stratum", "statistics", base_failed().alias("base_failed"), (base_failed().cast("int") + rejected.cast("int") == 0).alias("kept"))
