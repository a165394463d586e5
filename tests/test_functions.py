"""Column expressions: tokenizers, lenient parsing, time buckets and renderings."""

import pytest
from pyspark.sql import functions as F

from sluice.functions import epoch_day_of_hour, epoch_hour, epoch_week_of_day, lenient_long, map_text, ngrams, parse_map_text, tokenize

TOKEN_CASES = [
    # line, space tokens, whitespace tokens, punct tokens
    ("a\tb  a", ["a\tb", "a"], ["a", "b", "a"], ["a\tb", "a"]),
    ('f(x), "y" café end.', ["f(x),", '"y"', "café", "end."], ["f(x),", '"y"', "café", "end."], ["f", "x", "y", "café", "end."]),
    ("solo", ["solo"], ["solo"], ["solo"]),
    ("", [], [], []),
    ("\t", ["\t"], [], ["\t"]),
    ("  lead  trail  ", ["lead", "trail"], ["lead", "trail"], ["lead", "trail"]),
    ("nb sp x\x0by\fz", ["nb sp", "x\x0by\fz"], ["nb sp", "x\x0by", "z"], ["nb sp", "x\x0by\fz"]),
    ("🙂 ΟΔΟΣ 日本語", ["🙂", "ΟΔΟΣ", "日本語"], ["🙂", "ΟΔΟΣ", "日本語"], ["🙂", "ΟΔΟΣ", "日本語"]),
]


def test_tokenizers(spark):
    df = spark.createDataFrame([(c[0],) for c in TOKEN_CASES], "line string")
    got = df.select(tokenize("line", "space").alias("s"), tokenize("line", "whitespace").alias("w"), tokenize("line", "punct").alias("p")).collect()
    for row, (_, s, w, p) in zip(got, TOKEN_CASES):
        assert row.s == s
        assert row.w == w
        assert row.p == p


def test_unknown_tokenizer():
    with pytest.raises(ValueError):
        tokenize("line", "commas")


def test_ngrams_in_order_and_short_arrays(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), (["x"],), ([],)], "t array<string>")
    got = [r.p for r in df.select(ngrams("t", 2).alias("p")).collect()]
    assert [tuple(x) for x in got[0]] == [("a", "b"), ("b", "c")]
    assert got[1] == [] and got[2] == []
    tri = df.select(ngrams("t", 3).alias("p")).first().p
    assert [tuple(x) for x in tri] == [("a", "b", "c")]
    assert tri[0].w3 == "c"


@pytest.mark.parametrize(
    "text,expected",
    [
        ("12", 12), (" 12 ", 12), ("-7", -7), ("007", 7), ("12.0", None), ('"9"', None), ("x5", None), ("null", None),
        ("+5", None), ("", None), ("9223372036854775807", 9223372036854775807), ("9223372036854775808", None),
        ("12345678901234567890", None), ("7 8", None), ("1\n", None),
    ],
)
def test_lenient_long(spark, text, expected):
    assert spark.createDataFrame([(text,)], "v string").select(lenient_long("v").alias("x")).first().x == expected


def test_epoch_buckets(spark):
    rows = [(0,), (3599,), (3600,), (86399,), (86400,), (604799,), (604800,), (-1,), (None,)]
    df = spark.createDataFrame(rows, "ts bigint")
    h = epoch_hour("ts")
    got = df.select(h.alias("h"), epoch_day_of_hour(h).alias("d"), epoch_week_of_day(epoch_day_of_hour(h)).alias("w")).collect()
    assert [(r.h, r.d, r.w) for r in got] == [
        (0, 0, 0), (0, 0, 0), (1, 0, 0), (23, 0, 0), (24, 1, 0), (167, 6, 0), (168, 7, 1), (-1, -1, -1), (None, None, None),
    ]


def test_map_text_round_trip(spark):
    df = spark.createDataFrame([({"b": 2, "a=b": 1, "x,": 3, "Z": 4},)], "m map<string,bigint>")
    row = df.select(map_text("m").alias("t")).first()
    assert row.t == "{Z=4, a=b=1, b=2, x,=3}"
    back = df.select(parse_map_text(map_text("m")).alias("m2")).first().m2
    assert back == {"b": 2, "a=b": 1, "x,": 3, "Z": 4}


def test_whole_string_regex_anchor(spark):
    from sluice.functions import matches_fully

    df = spark.createDataFrame([("abc",), ("abc\n",), ("1abc",)], "v string")
    assert [r.m for r in df.select(matches_fully("v", "[a-z]+").alias("m")).collect()] == [True, False, False]
    assert df.select(F.count("*")).first()[0] == 3
