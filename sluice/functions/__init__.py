"""Column expressions: tokenizers, lenient parsing, time buckets and renderings."""

from sluice.functions.parsing import field, full_match, lenient_cast, lenient_long, matches_fully
from sluice.functions.render import delimited, map_text, pair_text, parse_map_text, plain_text
from sluice.functions.time import epoch_day_of_hour, epoch_hour, epoch_seconds, epoch_week_of_day, floor_div, utc_date
from sluice.functions.tokens import PUNCT, SPACE, WHITESPACE, before_first_tab, is_clean_word, ngrams, token_count, tokenize

__all__ = [
    "PUNCT",
    "SPACE",
    "WHITESPACE",
    "before_first_tab",
    "delimited",
    "epoch_day_of_hour",
    "epoch_hour",
    "epoch_seconds",
    "epoch_week_of_day",
    "field",
    "floor_div",
    "full_match",
    "is_clean_word",
    "lenient_cast",
    "lenient_long",
    "map_text",
    "matches_fully",
    "ngrams",
    "pair_text",
    "parse_map_text",
    "plain_text",
    "token_count",
    "tokenize",
    "utc_date",
]
