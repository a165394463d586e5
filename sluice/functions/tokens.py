"""Tokenizers and token-sequence expressions.

Every tokenizer returns the maximal runs of characters outside a fixed
delimiter set, so no tokenizer ever yields an empty token. The three
delimiter sets are the ones the word-count jobs are defined by.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sluice.functions.columns import as_column

SPACE = "space"
WHITESPACE = "whitespace"
PUNCT = "punct"

# Token patterns, one per tokenizer: a token is a maximal run of characters
# outside the delimiter set.
#   space:      U+0020 only (a tab stays inside a token)
#   whitespace: space, tab, LF, CR and form feed
#   punct:      space, double quote, comma, parentheses and asterisk
TOKEN_PATTERNS = {
    SPACE: "[^ ]+",
    WHITESPACE: "[^ \t\n\r\f]+",
    PUNCT: '[^ ",()*]+',
}

# A clean word consists of ASCII letters, digits and underscores only.
CLEAN_WORD_PATTERN = r"\A[A-Za-z0-9_]+\z"


def tokenize(text: Column | str, mode: str = WHITESPACE) -> Column:
    """``array<string>`` of the tokens of ``text`` under one tokenizer."""
    try:
        pattern = TOKEN_PATTERNS[mode]
    except KeyError:
        raise ValueError(f"unknown tokenizer {mode!r}; expected one of {sorted(TOKEN_PATTERNS)}") from None
    return F.regexp_extract_all(as_column(text), F.lit(pattern), 0)


def token_count(text: Column | str, mode: str = WHITESPACE) -> Column:
    """Number of tokens of ``text`` under one tokenizer."""
    return F.size(tokenize(text, mode))


def before_first_tab(text: Column | str) -> Column:
    """The part of ``text`` before its first tab, or all of it."""
    return F.substring_index(as_column(text), "\t", 1)


def is_clean_word(token: Column | str) -> Column:
    """True when every character is an ASCII letter, digit or underscore."""
    return as_column(token).rlike(CLEAN_WORD_PATTERN)


def ngrams(tokens: Column | str, n: int = 2, names: tuple[str, ...] | None = None) -> Column:
    """``array<struct<w1, ..., wn>>`` of the runs of ``n`` consecutive tokens, in order.

    Built by zipping ``n`` shifted slices of the array, which stays inside
    generated code; arrays shorter than ``n`` give an empty array. Use
    ``posexplode`` on the result to get each run's position.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    names = names or tuple(f"w{i}" for i in range(1, n + 1))
    t = as_column(tokens)
    runs = F.greatest(F.size(t) - (n - 1), F.lit(0))
    zipped = F.arrays_zip(*[F.slice(t, k + 1, runs) for k in range(n)])
    fields = ", ".join(f"{name}: string" for name in names)
    return zipped.cast(f"array<struct<{fields}>>")
