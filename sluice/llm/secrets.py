"""Find secrets in text: fixed formats, and strings that look random.

Two character Markov models, one of random strings and one of ordinary
identifiers, are trained from labelled samples. A run of key characters is a
secret when the random model explains it better than the other by a clear
log-likelihood ratio.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.rows import map_texts
from sluice.llm.sampling import bounded_sample

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-="
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# A greedy run is as long as it can be, so asking for its least length here drops the same matches as afterwards.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_CANDIDATE = 20
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST_CANDIDATE},}}")
LETTER, DIGIT = re.compile("[A-Za-z]"), re.compile("[0-9]")
LEAST_ASSIGNED = 6
# Dividers and numbers repeat a few characters; random strings do not.
LEAST_DIFFERENT = 10
# The random model must explain a string better by this factor (natural logarithm), in total and per character.
LEAST_RATIO, LEAST_RATIO_PER_CHARACTER = 12.0, 0.5
# Few random strings have no digit but most names do not, so those need clearer evidence; one in 250 of 20 random letters has less.
LEAST_RATIO_WITHOUT_DIGITS = 1.5
SMOOTHING = 0.5
SAMPLE_DOCUMENTS = 300

# Words that identifiers in source code are often made of.
CODE_WORDS = """
get set add remove create delete update find list item index count size length name value key type class object
string number array element node parent child root tree path file folder source target input output result error
message event handler listener button window document page view model controller service client server request
response session user account group role status state config option default test main java python script common
util helper factory builder manager provider context thread task queue buffer cache stream reader writer parser
format date time start stop begin end first last next previous left right width height color style image version
""".split()

Span = tuple[int, int, str]


def _names_with_digits(first: Column, second: Column, i: Column) -> list[Column]:
    """Names as layers, models, standards, releases, dates and sizes have them."""
    short, small, year = F.substring(first, 1, 4), (i % 20).cast("string"), (1980 + i % 50).cast("string")
    month, day = F.lpad((i % 12 + 1).cast("string"), 2, "0"), F.lpad((i % 28 + 1).cast("string"), 2, "0")
    return [
        F.concat(short, small, F.lit("_"), second, small, F.lit("d_"), small, F.lit("x"), (2 * (i % 64)).cast("string")),
        F.concat(F.initcap(first), small, F.initcap(second), F.lit("-"), small, F.lit("-"), (i % 9).cast("string"), F.lit("inch")),
        F.concat(F.upper(short), F.lit("-"), (i * 37 % 20000).cast("string"), F.lit("-"), small, F.lit("/"), F.upper(F.substring(second, 1, 3)), F.lit("-"), small),
        F.concat(second, F.lit("-v"), small, F.lit("-"), year, F.lit("-"), month, F.lit("-"), day),
        F.concat(year, month, day, F.lit("_"), first, F.lit("_"), (i * 7919 % 100000).cast("string"), F.lit("px")),
    ]


def labelled_strings(docs: DataFrame, key: str = "doc_id", text: str = "text", documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Samples ``(value, random)``: identifiers built from the words of a bounded document sample, and random strings.

    The random ones are digests in hexadecimal, base 64 and upper case; the
    identifiers are words alone, joined in snake, kebab, camel and path style,
    and with numbers among them.
    """
    words = F.filter(F.split(F.col(text), r"[^A-Za-z]+"), lambda w: F.length(w).between(2, 30))
    pairs = bounded_sample(docs.select(key, text), key, documents).select(words.alias("w")).where(F.size("w") > 2)
    joined = F.transform(
        F.sequence(F.lit(0), F.size("w") - 3),
        lambda i: F.array(
            *(F.concat_ws(mark, F.get("w", i), F.get("w", i + 1), F.get("w", i + 2)) for mark in "_-/"),
            F.concat(F.get("w", i), F.initcap(F.get("w", i + 1)), F.initcap(F.get("w", i + 2))),
            F.concat(F.upper(F.get("w", i)), F.lit("_"), F.upper(F.get("w", i + 1)), F.lit("_"), (i % 100).cast("string")),
            *_names_with_digits(F.get("w", i), F.get("w", i + 1), i),
        ),
    )
    code = docs.sparkSession.createDataFrame([(CODE_WORDS[i:] + CODE_WORDS[:i],) for i in range(0, len(CODE_WORDS), 7)], "w array<string>")
    shuffled = F.transform("w", lambda w, i: F.get("w", (i * 37) % F.size("w")))
    pairs = pairs.unionByName(code.unionByName(code.select(shuffled.alias("w"))))
    ordinary = pairs.select(F.explode(F.flatten(joined)).alias("value"), F.lit(False).alias("random"))
    digest = F.sha2(F.col("id").cast("string"), 256)
    drawn = docs.sparkSession.range(5_000).select(
        F.explode(F.array(digest, F.base64(F.unhex(digest)), F.translate(F.base64(F.unhex(digest)), "+/=", "-_"), F.upper(F.translate(F.base64(F.unhex(digest)), "+/=", "")))).alias("value"),
        F.lit(True).alias("random"),
    )
    return ordinary.unionByName(drawn)


def train(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratios, random over ordinary, of a character after the one before it.

    ``samples`` has ``value`` and ``random``; nulls count for nothing. The
    result has one entry per two characters of ``ALPHABET``, so what
    reaches the driver is bounded by the alphabet. Without samples all
    ratios are 0 and nothing looks random.
    """
    n = len(ALPHABET)
    place = {c: i for i, c in enumerate(ALPHABET)}
    pairs = F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substring(F.col("value"), i, 2))
    counted = samples.where(F.length("value") > 1).select("random", F.explode(pairs).alias("t")).groupBy("t").agg(
        F.count_if("random").alias("random"), F.count_if(~F.col("random")).alias("ordinary")
    )
    counts = np.full((2, n, n), SMOOTHING)
    for t, random, ordinary in counted.where(F.col("t").rlike("^[A-Za-z0-9+/_=-]{2}$")).collect():
        at = tuple(place[c] for c in t)
        counts[0][at] += random
        counts[1][at] += ordinary
    likely = np.log(counts) - np.log(counts.sum(axis=2, keepdims=True))
    return (likely[0] - likely[1]).astype(np.float32)


def _codes() -> np.ndarray:
    codes = np.zeros(128, np.int64)
    for i, c in enumerate(ALPHABET):
        codes[ord(c)] = i
    return codes


CODES = _codes()


def looks_random(value: str, ratios: np.ndarray) -> bool:
    """Whether the random model explains ``value`` clearly better; numbers, dividers and alphabets never count."""
    if len(set(value)) < LEAST_DIFFERENT or not LETTER.search(value):
        return False
    at = CODES[np.frombuffer(value.encode("ascii"), np.uint8)]
    each = ratios[at[:-1], at[1:]]
    if 2 * np.count_nonzero(np.diff(at) == 1) > len(each):
        return False
    total = float(each.sum())
    return total >= LEAST_RATIO and total >= (LEAST_RATIO_PER_CHARACTER if DIGIT.search(value) else LEAST_RATIO_WITHOUT_DIGITS) * len(each)


def find_secrets(text: str, ratios: np.ndarray) -> tuple[list[Span], list[Span]]:
    """``(formats, random)``: spans ``(start, end, kind)`` in code points, each list by start, then kind.

    Matches of one format never overlap each other. Random strings are the
    parts of a run that lie outside the matches.
    """
    found: list[tuple[int, int, int]] = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found.sort()
    added, at, reached = [], 0, 0
    for m in CANDIDATE.finditer(text):
        # Runs come in order, so each format match is passed once; it may reach into the next run.
        start, parts = max(m.start(), reached), []
        while at < len(found) and found[at][0] < m.end():
            parts.append((start, found[at][0]))
            start = max(start, found[at][2])
            at += 1
        reached = max(reached, start)
        for a, b in [*parts, (start, m.end())]:
            if b - a >= LEAST_CANDIDATE and looks_random(text[a:b], ratios):
                added.append((a, b, "random"))
    return [(a, b, KINDS[k]) for a, k, b in found], added


def _written(spans: list[Span]) -> str:
    return ",".join([f"{kind}:{start}:{end}" for start, end, kind in spans])


def scan(docs: DataFrame, ratios: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Secrets of each row's whole text, one output row per input row.

    Returns ``key``, ``n_assign``, ``n_access``, ``n_hex``, ``n_random``,
    ``base_spans`` (the fixed formats) and ``spans`` (all), each span written
    ``kind:start:end``. Null and empty texts have none.
    """

    def worker() -> Callable:
        def scanned(texts: list[str]) -> tuple[None, list[list]]:
            rows = []
            for t in texts:
                base, added = find_secrets(t, ratios)
                kinds = [k for _, _, k in base]
                every = sorted(base + added, key=lambda s: (s[0], KINDS.index(s[2])))
                rows.append((*(kinds.count(k) for k in KINDS[:3]), len(added), _written(base), _written(every)))
            return None, [list(c) for c in zip(*rows)]

        return scanned

    fields = [("n_assign", "long"), ("n_access", "long"), ("n_hex", "long"), ("n_random", "long"), ("base_spans", "string"), ("spans", "string")]
    return map_texts(docs, [key], text, fields, worker)


def redact_text(text: str, ratios: np.ndarray, mark: str = "[secret]") -> str:
    base, added = find_secrets(text, ratios)
    out, at = [], 0
    for start, end, _ in sorted(base + added):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def redact(docs: DataFrame, ratios: np.ndarray, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; all rows and columns stay.

    Overlapping secrets are replaced by one mark. Null texts stay null.
    """
    columns = docs.columns

    def worker() -> Callable:
        return lambda texts: (None, [[redact_text(t, ratios, mark) for t in texts]])

    others = [c for c in columns if c != text]
    missing = "_no_text"
    while missing in columns:
        missing += "_"
    marked = docs.withColumn(missing, F.col(text).isNull())
    cleaned = map_texts(marked, [*others, missing], text, [(text, "string")], worker)
    return cleaned.withColumn(text, F.when(~F.col(missing), F.col(text))).select(*columns)
