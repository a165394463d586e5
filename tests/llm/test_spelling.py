"""Spelling variants against plain comparisons of all words, on made-up vocabularies."""

import random
from collections import Counter

import pytest

from sluice.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(counts):
    rows = {}
    for w, n in counts.items():
        near = [(-m, v) for v, m in counts.items() if one_edit(w, v)]
        lower, form = min(near, default=(0, None))
        rows[w] = (form, -lower) if near and -lower >= 2 * n else (None, None)
        rows[w] += (len(near),)
    found = set()
    for w, (form, form_n, near) in rows.items():
        root = w
        while rows[root][0]:
            root = rows[root][0]
        found.add((w, form, root, counts[w], near, form_n))
    return found


@pytest.mark.parametrize("letters", ["ab", "aéz"])
def test_variants_equal_comparing_all_words(spark, letters):
    rng = random.Random(len(letters))
    counts = {"".join(rng.choices(letters, k=rng.randint(1, 9))): rng.choice([3, 3, 5, 6, 12, 25, 100]) for _ in range(350)}
    found = spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in found.collect()]
    assert set(rows) == plain(counts) and len(rows) == len(counts)


def test_acceptor_shares_states_and_finds_each_pair_once():
    words = sorted({"".join(w) for w in (random.Random(i).choices("abc", k=i % 7 + 1) for i in range(200))} | {"aab", "ab", "aaab"})
    acceptor = spelling.Acceptor()
    found = Counter(acceptor.one_edit(acceptor.state(words)))
    assert set(found.values()) == {1}
    assert {frozenset(p) for p in found} == {frozenset((i, j)) for i, a in enumerate(words) for j, b in enumerate(words) if i < j and one_edit(a, b)}
    assert len(acceptor.final) < sum(map(len, words)) / 2


def test_very_long_words(spark):
    long = "xyz" * 20_000
    counts = {long: 8, long[:30_000] + long[30_001:]: 3, long + "a": 4, "b" + long: 3, long[:100]: 5}
    found = {r.word: r for r in spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert found[long].n_near == 3 and found[long + "a"].root == long and found[long[:100]].n_near == 0


def test_words_of_texts(spark):
    texts = [None, "", "ÀÉ Straße STRASSE naïve-NAÏVE", "straße, Straße; naïve_naÏve x" + "1naïve", "words words Words WORDS", "tiny tiny tiny", "twice twice"]
    found = spelling.word_counts(spark.createDataFrame([(t, "clash", 0) for t in texts], "text string, word string, n int"))
    want = Counter(w for t in texts for w in spelling.WORD.findall(spelling.lower_ascii(t or "")))
    assert {tuple(r) for r in found.collect()} == {(w, n) for w, n in want.items() if len(w) >= 5 and n >= 3}
    empty = spark.createDataFrame([], "text string")
    assert spelling.group_variants(spelling.word_counts(empty)).count() == 0
