"""Randomised comparisons of column expressions with plain-Python versions of the same rules."""

import random
import re

from sluice.functions import lenient_long, ngrams, tokenize
from sluice.functions.tokens import before_first_tab, is_clean_word
from sluice.operators.traffic import parse_packet_log

# Characters chosen to hit every delimiter set and its edges.
ALPHABET = ["a", "B", "z", "0", "9", "_", " ", " ", "\t", "\n", "\r", "\f", "\x0b", " ", " ", '"', ",", "(", ")", "*", ".", "-", "é", "Σ", "日", "🙂", "=", "'"]

PYTHON_TOKENS = {
    "space": lambda s: [t for t in s.split(" ") if t],
    "whitespace": lambda s: re.findall(r"[^ \t\n\r\f]+", s),
    "punct": lambda s: [t for t in re.split(r'[ ",()*]', s) if t],
}


def random_strings(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 30))) for _ in range(n)]


def test_tokenizers_and_ngrams_match_python(spark):
    texts = random_strings(3000, 7)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = df.select(
        "i",
        tokenize("s", "space").alias("sp"),
        tokenize("s", "whitespace").alias("ws"),
        tokenize("s", "punct").alias("pu"),
        ngrams(tokenize("s", "whitespace"), 2).alias("bi"),
        ngrams(tokenize("s", "whitespace"), 3).alias("tri"),
        before_first_tab("s").alias("head"),
    ).collect()
    for r in got:
        s = texts[r.i]
        assert r.sp == PYTHON_TOKENS["space"](s)
        ws = PYTHON_TOKENS["whitespace"](s)
        assert r.ws == ws
        assert r.pu == PYTHON_TOKENS["punct"](s)
        assert [tuple(p) for p in r.bi] == list(zip(ws, ws[1:]))
        assert [tuple(p) for p in r.tri] == list(zip(ws, ws[1:], ws[2:]))
        assert r.head == s.split("\t", 1)[0]


def test_clean_words_match_python(spark):
    words = random_strings(2000, 11) + ["abc", "A_1", "naïve", "x\n", "", "dogs."]
    df = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "i int, w string")
    got = {r.i: r.c for r in df.select("i", is_clean_word("w").alias("c")).collect()}
    for i, w in enumerate(words):
        assert got[i] == bool(re.fullmatch(r"[A-Za-z0-9_]+", w) and not w.endswith("\n")), w


def python_lenient_long(s):
    t = s.strip(" ")
    if not re.fullmatch(r"-?[0-9]+", t) or t.endswith("\n"):
        return None
    v = int(t)
    return v if -(2**63) <= v < 2**63 else None


def test_lenient_long_matches_python(spark):
    rng = random.Random(3)
    pieces = ["-", "+", " ", "0", "7", "9", "12", ".", "x", "\t", "9223372036854775807", "9223372036854775808", "00"]
    values = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 5))) for _ in range(3000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.x for r in df.select("i", lenient_long("v").alias("x")).collect()}
    for i, v in enumerate(values):
        assert got[i] == python_lenient_long(v), repr(v)


ENDPOINT = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,5}"
PYTHON_PACKET = re.compile(rf"(\d+-\d+-\d+).+\s({ENDPOINT}).+\s({ENDPOINT}).+length\s+(\d+)", re.DOTALL | re.ASCII)


def test_packet_pattern_matches_python(spark):
    rng = random.Random(5)
    parts = [
        "2025-02-03", " ", "00:10:47.130811", " IP ", "10.250.0.1.34827", " > ", "203.0.113.200.123", ": ", "Flags [R.], ",
        "UDP, ", "length ", "39", "1830", ": HTTP", "ARP, ", "10.0.0.9", "\t", "IP6 ", "fe80::1.5", "length", "x",
    ]
    lines = []
    for _ in range(3000):
        lines.append("".join(rng.choice(parts) for _ in range(rng.randint(0, 12))))
    lines += ["2025-02-03 00:10:47.1 IP 10.0.0.1.1 > 10.0.0.2.80: UDP, length 5", "2025-02-03 x 10.0.0.1.1 10.0.0.2.80 length 5"]

    def endpoint():
        octets = [str(rng.choice([0, 7, 10, 172, 203, 255, 256, 1000])) for _ in range(4)]
        return ".".join(octets + [str(rng.choice([1, 80, 8080, 65535, 123456]))])

    for _ in range(1500):
        sep = rng.choice([" > ", " ", ">", "  >  "])
        detail = rng.choice(["Flags [P.], seq 1:2, ", "UDP, ", "", "Flags [.], "])
        tail = rng.choice(["", "", ": HTTP", " ", "\n"])
        length = rng.choice(["length 0", "length  12", "length 99999999999999999999", "length", "len 5"])
        lines.append(f"2025-02-0{rng.randint(1, 9)} 00:00:0{rng.randint(0, 9)}.1 IP {endpoint()}{sep}{endpoint()}: {detail}{length}{tail}")
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "line_id bigint, line string")
    got = {r.line_id: (r.date, r.src, r.dst, r.bytes) for r in parse_packet_log(df).collect()}
    for i, line in enumerate(lines):
        m = PYTHON_PACKET.fullmatch(line)
        if m is None:
            assert got[i] == (None, None, None, None), line
        else:
            n = int(m.group(4))
            expected_bytes = n if n < 2**63 else None
            assert got[i] == (m.group(1), m.group(2), m.group(3), expected_bytes), line
    matched = sum(1 for v in got.values() if v[0] is not None)
    assert 50 < matched < len(lines) - 50
