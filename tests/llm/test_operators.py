"""The training-data operators against plain Python versions, on small made-up rows with odd cases."""

import os
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from sluice.llm import byte_bpe, chat, html_text, licenses, near_duplicates, packing, quality_classifier, quality_rules, secrets, vectors
from sluice.operators.components import smallest_reachable

LINE = "the quick brown fox jumps over the lazy dog near the river bank"
# Made up: odd texts, with repeats, nulls, characters outside ASCII and one long text.
TEXTS = [None, "", " \n\t ", "a", LINE, LINE, LINE + "\n" + LINE, "Éa ΣΑΣ ñ́ x,,y 'tis 12.5% <|endoftext|> 日本語 🙂", "# * $ x " * 9, " ".join(f"w{i}" for i in range(9000))]


def table(spark, texts=TEXTS):
    rows = [(i, t, "en", "clash") for i, t in enumerate(texts)] + [(None, "no id", None, None), (4, LINE, "en", "again")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, rank string")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_bpe_equals_the_library_and_round_trips(spark):
    ranks = byte_bpe.read_ranks(vocabulary("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = {r.doc_id: r for r in byte_bpe.encode_decode(table(spark), vocabulary("byte_bpe_multi_50k.tiktoken")).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode_ordinary(text or "")
        assert found[i].n_tokens == len(ids)
        assert found[i].ids_sha256 == sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[i].decoded_sha256 == sha256((text or "").encode()).hexdigest()


def test_streaming_decoder_holds_back_incomplete_characters():
    decoder = byte_bpe.StreamingDecoder({i: bytes([i]) for i in range(256)})
    assert [decoder.feed([b]) for b in "é🙂".encode()] == ["", "é", "", "", "", "🙂"]
    assert decoder.feed([0xE2, 0x82]) == "" and decoder.finish() == "�"
    assert decoder.feed([0xFF, 65]) == "�A"


def test_pieces_carry_the_library_ids_and_fill_sequences(spark):
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    library.encode_special_tokens = True
    packed = packing.pack(packing.token_pieces(table(spark), vocabulary("word_bpe_49k.json"), 64), 64).collect()
    want = Counter()
    for i, text in [*enumerate(TEXTS), (None, "no id"), (4, LINE)]:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.update((i, k // 64, k, len(ids[k : k + 64]), zlib.crc32(ids[k : k + 64].tobytes())) for k in range(0, len(ids), 64))
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in packed) == want
    ends = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64


def test_information_separators_are_no_white_space():
    library = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    with open(vocabulary("word_bpe_49k.json"), encoding="utf-8") as f:
        words = packing.WordTokenizer(f.read())
    for text in ["a\x1fb", "\x1c", "One\x1d two,\x1e\u2028three\x85 \u00a0four\u3000\x1f."]:
        assert np.frombuffer(words.ids(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_plan_needs_as_few_sequences_as_best_fit_over_single_pieces():
    histogram = {37: 5, 20: 11, 13: 7, 9: 30, 2: 4, 1: 3}
    used = {s + k for length, a, b, s, each, _ in packing.plan_best_fit(histogram, 40) for k in range(-(-(b - a + 1) // each))}
    rooms = []
    for length in sorted((n for n, c in histogram.items() for _ in range(c)), reverse=True):
        fitting = [r for r in rooms if r >= length]
        room = min(fitting) if fitting else 40
        if fitting:
            rooms.remove(room)
        rooms.append(room - length)
    assert len(used) == len(rooms)


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_components(spark):
    rows = near_duplicates.near_duplicates(table(spark)).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        if r.doc_id is not None:
            assert r.fingerprint == f"{plain_simhash(TEXTS[r.doc_id]):016x}"
    assert {r.component_id for r in rows if r.doc_id in (0, 1, 2)} == {0}
    assert {r.component_id for r in rows if r.doc_id in (4, 5)} == {4}


@pytest.mark.parametrize("cell_pairs", [0, 4, 8, 32])
def test_links_join_all_fingerprints_within_two_bits(spark, monkeypatch, cell_pairs):
    monkeypatch.setattr(near_duplicates, "CELL_PAIRS", cell_pairs)
    rng = np.random.default_rng(1)
    values = set()
    for base in rng.integers(-(2**63), 2**63 - 1, 6):
        for _ in range(25):
            flipped = int(base) & (2**64 - 1)
            for bit in rng.integers(0, 64, rng.integers(0, 4)):
                flipped ^= 1 << int(bit)
            values.add(flipped - (1 << 64) if flipped >> 63 else flipped)
    label = {v: v for v in values}
    for _ in values:
        for a in values:
            label[a] = min(label[b] for b in values if ((a ^ b) & (2**64 - 1)).bit_count() <= 2)
        if all(label[a] == label[b] for a in values for b in values if ((a ^ b) & (2**64 - 1)).bit_count() <= 2):
            break
    links = near_duplicates.link_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    found = {r.node: r.component for r in smallest_reachable(links, "a", "b").collect()}
    assert {v: found.get(v, v) for v in values} == label


def test_secrets(spark):
    # Made-up credentials.
    texts = ['api_key: "abc123"', "password=short", "token=12345", "AKIA" + "A1B2" * 4, "x " + "0f" * 12, "key gX7pQ2vL9sKd4Rt8WzN3 end", LINE, None, ""]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    ratios = secrets.train(secrets.labelled_strings(docs))
    found = {r.doc_id: r.spans for r in secrets.scan(docs, ratios).collect()}
    assert found == {0: "assign:0:16", 1: "", 2: "", 3: "access:0:20", 4: "hex:2:26", 5: "random:4:24", 6: "", 7: "", 8: ""}
    clean = {r.doc_id: r.text for r in secrets.redact(docs, ratios).collect()}
    assert clean[4] == "x [secret]" and clean[5] == "key [secret] end" and clean[6] == LINE and clean[7] is None and clean[8] == ""


def test_random_strings_beside_formats_and_without_digits(spark):
    # Made-up credentials.
    token, letters = "gX7pQ2vL9sKd4Rt8WzN3bV5mC1xZ6aQe", "gXwpQzvLhsKdkRtyWzNq"
    docs = spark.createDataFrame([(0, LINE)], "doc_id long, text string")
    ratios = secrets.train(secrets.labelled_strings(docs))
    digest = "0f1e2d3c4b" * 4
    assert secrets.find_secrets(f"{digest}/{token}", ratios) == ([(0, 40, "hex")], [(40, 73, "random")])
    assert secrets.find_secrets(f"{token}/{digest}", ratios) == ([(33, 73, "hex")], [(0, 33, "random")])
    assert secrets.redact_text(f"{digest}/{token} {letters} end", ratios) == "[secret][secret] [secret] end"
    for name in ["AbstractSingletonProxyFactoryBean", "abcdefghijklmnopqrstuvwxyz", "xmlHttpRequestJsonpCallback"]:
        assert secrets.find_secrets(name, ratios) == ([], [])


def plain_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, repeated = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered)


def test_quality_statistics(spark):
    for r in quality_rules.measured(table(spark)).select("row.text", "statistics.*").collect():
        assert tuple(r)[1:6] == plain_statistics(r.text)


def test_cutoffs_are_certified_only_with_enough_good_documents(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(" ".join(f"w{i}" for i in range(40))).alias("text"), F.when(F.col("id") < 2900, "en").otherwise("de").alias("lang"))
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    cutoffs = {r.stratum: r for r in quality_rules.certified_cutoffs(quality_rules.statistics_table(docs), labels).collect()}
    assert set(cutoffs) == {"en"} and cutoffs["en"].symbols_per_word_cutoff == 0.02
    bad = spark.createDataFrame([(1, "# w " * 15 + " ".join(f"v{i}" for i in range(60)), "en"), (2, "# w " * 5 + " ".join(f"v{i}" for i in range(60)), "de")], "doc_id long, text string, lang string")
    kept = quality_rules.judged(quality_rules.measured(bad), spark.createDataFrame(list(cutoffs.values()))).where("kept")
    assert [r.doc_id for r in kept.select("row.doc_id").collect()] == [2]


def test_a_few_hundred_good_documents_certify_cutoffs(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.range(700).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"), F.when(F.col("id") < 148, "fr").when(F.col("id") < 433, "de").otherwise("es").alias("lang"))
    # Three of the Spanish documents have symbols: with 267 good ones that is too many for a strict cutoff.
    docs = docs.withColumn("text", F.when(F.col("doc_id") >= 697, F.concat("text", F.lit(" # # # #"))).otherwise(F.col("text")))
    rows = quality_rules.statistics_table(docs)
    cutoffs = {r.stratum: r.symbols_per_word_cutoff for r in quality_rules.certified_cutoffs(rows, docs.select("doc_id", F.lit(1).alias("quality"))).collect()}
    assert cutoffs == {"de": 0.02, "es": 0.1}


def test_classifier_on_held_out_documents(spark):
    rng = np.random.default_rng(0)
    texts = [" ".join(rng.choice(["tree", "house", "river", "and", "the"], 60)) if i % 2 else "zx#| " * int(rng.integers(20, 80)) for i in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(None, 1), (5, None)], "doc_id long, quality int")
    scored = quality_classifier.classify(docs, quality_classifier.train(docs, labels), ["doc_id"]).collect()
    assert len(scored) == 402 and all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.doc_id < 400 and quality_classifier.held_out(r.doc_id)]
    assert np.mean([r.predicted == r.doc_id % 2 for r in held]) > 0.95


def test_main_text_of_an_unseen_layout():
    model = html_text.train(300)
    story = "".join(f"<p>{LINE}, said the fox &amp; left.</p>" for _ in range(4))
    page = f"<body><nav><ul><li><a href=a>Home</a><li><a href=b>News</a></ul></nav><article><h1>A fox</h1>{story}</article><script>x='</p>'</script><footer>&copy; us</footer></body>"
    assert html_text.extract([page, ""], model) == [" ".join(["A fox", *[f"{LINE}, said the fox & left."] * 4]), ""]


def test_licences_are_inherited_from_the_nearest_directory(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License."), ("a/b/COPYING", "Licensed under the Apache License, Version 2.0."), ("a/x.txt", LINE), ("a/b/c/y.txt", None),
        ("a/b/z.txt", LINE + "\nLicensed under CC BY-NC 4.0."), ("other/q.txt", ""), (None, LINE),
    ]
    rows = licenses.file_licenses(spark.createDataFrame(files, "path string, text string"), []).collect()
    assert {r.path: r.license for r in rows} == {
        "a/LICENSE": "MIT", "a/b/COPYING": "Apache-2.0", "a/x.txt": "MIT", "a/b/c/y.txt": "Apache-2.0", "a/b/z.txt": "CC-BY-NC-4.0", "other/q.txt": None, None: None,
    }


def test_formulas_and_text_after_open_elements_stay():
    def texts(html):
        return [t for t in html_text.Page(html).texts if t]

    assert texts("<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p>") == ["So x=2 holds."]
    assert texts("<div><svg><path d='a'><p>One</p><svg><text>no</text></svg><p>Two</p></div>") == ["One", "Two"]
    assert texts("<object data=a><param name=b><p>One</p><object><p>no</p></object> Two") == ["One", "Two"]
    assert texts("<svg><g><svg><text>no</text></svg><text>no</text></g></svg><p>One</p>") == ["One"]


# Source headers as projects write them, around made-up code.
GNU_HEADER = """/*
 * {} is free software: you can redistribute it and/or modify
 * it under the terms of the GNU {} Public License as published by
 * the Free Software Foundation, either version {} of the License, or
 * (at your option) any later version.
 */
int x;"""
APACHE_HEADER = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
import x"""
MPL_HEADER = """// This Source Code Form is subject to the terms of the Mozilla Public
// License, v. 2.0. If a copy of the MPL was not distributed with this
// file, You can obtain one at https://mozilla.org/MPL/2.0/.
let x"""


@pytest.mark.parametrize(
    "text, name",
    [
        (GNU_HEADER.format("This program", "General", "3"), "GPL-3.0"),
        (GNU_HEADER.format("This program", "General", "2"), "GPL-2.0"),
        (GNU_HEADER.format("Sluice", "Lesser General", "3"), "LGPL-3.0"),
        (GNU_HEADER.format("This program", "Lesser General", "2.1"), "LGPL-2.1"),
        (GNU_HEADER.format("Sluice", "Affero General", "3"), "AGPL-3.0"),
        (APACHE_HEADER, "Apache-2.0"),
        (MPL_HEADER, "MPL-2.0"),
        ("// SPDX-License-Identifier: MIT\nint x;", "MIT"),
        ("# SPDX-License-Identifier: Apache-2.0\nx = 1", "Apache-2.0"),
        ("/* SPDX-License-Identifier: GPL-3.0-or-later */", "GPL-3.0"),
        ("# SPDX-License-Identifier: (MIT OR ISC)", "(MIT OR ISC)"),
        ("# SPDX-License-Identifier: NONE", None),
        ("He lost his driving licence.\nThe software was free.", None),
    ],
)
def test_licences_of_source_headers(text, name):
    assert licenses.own_license(text, licenses.Templates(licenses.TEMPLATES))[0] == name


def test_nearest_vectors_reach_the_promised_recall(spark):
    rng = np.random.default_rng(2)
    points = (rng.normal(size=(10, 16))[rng.integers(0, 10, 3000)] * 2 + rng.normal(size=(3000, 16))).astype(float)
    points[5:9] = points[4]  # ties
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(3000, None), (3001, [0.0] * 16), (3002, [float("nan")] * 16), (None, points[0].tolist())]
    found = {}
    for r in vectors.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 4).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    hits = 0
    for q, near in found.items():
        exact = np.sqrt(((points - points[q]) ** 2).sum(axis=1))
        best = [i for i in np.lexsort((np.arange(3000), exact)) if i != q][:10]
        hits += len(set(best) & {v for v, _ in near.values()})
        assert all(abs(exact[v] - s) < 1e-12 for v, s in near.values())
    assert len(found) == 30 and hits >= 0.9 * 300
    assert [found[4][k][0] for k in range(1, 5)] == [5, 6, 7, 8]


def test_conversations_that_others_continue_are_left_out(spark):
    # Made-up chat turns.
    talks = {1: ["hi", "hello"], 2: ["hi", "hello", "bye"], 3: ["hi", "hello", "bye"], 4: ["hi", "what"], 5: [None]}
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", text) for c, texts in talks.items() for t, text in enumerate(texts)]
    found = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(rows + rows[:1], "conv_id long, turn long, role string, text string")).collect()}
    assert {c: (r.n_turns, r.n_copies) for c, r in found.items()} == {2: (3, 2), 4: (2, 1), 5: (1, 1)}
    assert found[4].chat == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nwhat<|im_end|>\n"


def test_empty_tables(spark):
    docs = table(spark).where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert packing.pack(packing.token_pieces(docs, vocabulary("word_bpe_49k.json"))).count() == 0
    assert near_duplicates.near_duplicates(docs).count() == 0
    assert secrets.scan(docs, secrets.train(secrets.labelled_strings(docs))).count() == 0
    assert quality_classifier.classify(docs, quality_classifier.train(docs, labels), ["doc_id"]).count() == 0
    assert quality_rules.judged(quality_rules.measured(docs), quality_rules.certified_cutoffs(quality_rules.statistics_table(docs), labels)).count() == 0
    assert vectors.nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.col("vec_id") > 0).count() == 0
    assert chat.format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
    assert licenses.file_licenses(docs.withColumn("path", F.lit("a")), ["doc_id"]).count() == 0


def test_binomial_bound_equals_exact_sums(spark):
    from fractions import Fraction
    from math import comb

    cases = [(k, n, p) for n in (1, 149, 700, 3000) for k in (0, 1, 5, 12) for p in (0.005, 0.0163, 0.02) if k < n * p]
    rows = spark.createDataFrame(cases, "k long, n long, p double")
    for r in rows.withColumn("tail", quality_rules.binomial_tail(F.col("k"), F.col("n"), F.col("p"))).collect():
        p = Fraction(r.p)
        assert r.tail == pytest.approx(float(sum(comb(r.n, i) * p**i * (1 - p) ** (r.n - i) for i in range(r.k + 1))), rel=1e-9)


def test_more_labels_never_loosen_the_rules_by_a_jump(spark):
    text = " ".join(f"w{i}" for i in range(40))
    sizes = {"aa": 148, "bb": 149, "cc": 874, "dd": 875, "ee": 2000}
    rows = [(lang, i, text + " # # # # #" * (i < 2)) for lang, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame([(j, t, lang) for j, (lang, _, t) in enumerate(rows)], "doc_id long, text string, lang string")
    labels = docs.select("doc_id", F.lit(1).alias("quality"))
    cutoffs = {r.stratum: r.symbols_per_word_cutoff for r in quality_rules.certified_cutoffs(quality_rules.statistics_table(docs), labels).collect()}
    assert cutoffs == {"bb": 0.2, "cc": 0.02, "dd": 0.02, "ee": 0.02}


@pytest.mark.parametrize("line", ["Это строка о погоде и о реке", "天気がよいので川へ行く", "word"])
def test_licence_scan_takes_time_in_proportion_to_the_text(line):
    import time

    templates, took = licenses.Templates(licenses.TEMPLATES), []
    for lines in (2_000, 20_000):
        start = time.perf_counter()
        licenses.own_license(f"{line}\n" * lines + "Released under the MIT license.", templates)
        took.append(time.perf_counter() - start)
    assert took[1] < 30 * max(took[0], 0.05)


def test_only_chat_markers_are_escaped(spark):
    turns = spark.createDataFrame([(1, 0, "user", "a <| b |> <|im_end|> <|im_start|>")], "conv_id long, turn long, role string, text string")
    assert chat.format_conversations(turns).first().chat == "<|im_start|>user\na <| b |> < |im_end|> < |im_start|><|im_end|>\n"


def test_inline_elements_neither_split_words_nor_add_spaces():
    def texts(html):
        return [t for t in html_text.Page(html).texts if t]

    assert texts("<p><b>this</b><img src=x>, then</p>") == ["this, then"]
    assert texts("<p>a<picture><source srcset=x><img src=y></picture>b <ruby>漢<rp>(</rp><rt>kan</rt><rp>)</rp></ruby>字</p>") == ["ab 漢(kan)字"]
    assert texts("<p>in<x-mark kind=1>ter</x-mark>nal<svg><text>no</text></svg>s<script>x</script>!</p>") == ["internals!"]
    assert texts("<div>one<br>two<hr>three<table><tr><td>four<td>five</table></div>") == ["one", "two", "three", "four", "five"]


@pytest.mark.parametrize("tag", ["nav", "div", "li", "td", "x-card", "b"])
def test_deeply_nested_pages_take_seconds(tag):
    import time

    start = time.perf_counter()
    page = html_text.Page(f"<{tag}>" * 50_000 + LINE + "</p></section>" * 50_000)
    page.features()
    assert page.texts[-1] == LINE and time.perf_counter() - start < 20


def test_every_character_is_split_as_the_library_does():
    ranks = byte_bpe.read_ranks(vocabulary("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = byte_bpe.TextCodec(ranks)
    odd = byte_bpe.stand_ins()
    characters = [*sorted(odd)[::40], *range(0x3000), *(c for c in range(0x3000, 0x110000, 101) if not 0xD800 <= c < 0xE000)]
    for c in characters:
        text = f"x{chr(c)}y 1{chr(c)}2 {chr(c)}. {chr(c)}{chr(c)} 's"
        assert codec.encode(text) == library.encode_ordinary(text), hex(c)


def test_words_seen_before_are_not_split_or_merged_again():
    ranks = byte_bpe.read_ranks(vocabulary("byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec = byte_bpe.TextCodec(ranks)
    # Made up: white space of all kinds between words, and control characters that only Python takes for white space.
    words = [" quickish", " (brownlike)", "\n\n  foxen's", "\u3000\u00a0 日本語", " a\x1cb!\x1d", " \t12.5%"]
    assert codec.encode("".join(words)) == library.encode_ordinary("".join(words))
    codec.pattern = codec.transducer = None
    for text in ("".join(words[::-1]), "".join(words * 3)):
        ids = library.encode_ordinary(text)
        assert codec.encode(text) == ids
        assert codec.decode("".join(f"{i}," for i in ids)) == text


def test_names_with_digits_are_no_secrets_and_random_strings_are(spark):
    docs = spark.createDataFrame([(0, LINE)], "doc_id long, text string")
    ratios = secrets.train(secrets.labelled_strings(docs))
    names = [
        "iPhone14ProMaxCase6-7inch", "ISO-8859-1/ISO-10646-UCS-2", "e3_conv2d_bn_relu_1x1_64", "release-2024-11-05-build-3", "Windows10_x64_Enterprise_22H2", "layer4_block2_conv3x3_bias",
    ]
    assert [n for n in names if secrets.looks_random(n, ratios)] == []
    # Made-up keys of 24 and 32 random characters.
    rng = np.random.default_rng(3)
    letters = np.array(list(secrets.ALPHABET[:62]))
    for size, least in ((24, 0.97), (32, 0.99)):
        keys = ["".join(rng.choice(letters, size)) for _ in range(1000)]
        assert np.mean([secrets.looks_random(k, ratios) for k in keys]) >= least


def test_secret_formats_equal_plain_matching(spark):
    rng = np.random.default_rng(4)
    parts = ["password", "Token", "api_key", "apikey", ":", "=", " ", '"', "'", "abc123", "x=y", "AKIA", "ABCD1234", "deadbeef", "0f" * 6, "\n", "é", "/", "-"]
    texts = ["".join(rng.choice(parts, 25)) for _ in range(400)]
    kinds = [
        ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 2, 6),
        ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.base_spans for r in secrets.scan(docs, np.zeros((len(secrets.ALPHABET),) * 2, np.float32)).collect()}
    for i, text in enumerate(texts):
        spans = [(m.start(), k, m.end(), name) for k, (name, p, group, least) in enumerate(kinds) for m in p.finditer(text) if len(m[group]) >= least]
        assert found[i] == ",".join(f"{name}:{a}:{b}" for a, _, b, name in sorted(spans))


def test_a_larger_clustered_table_is_searched_in_a_smaller_share():
    rng = np.random.default_rng(5)
    centres, shares = rng.normal(size=(60, 24)) * 3, []
    for rows in (3_000, 12_000, 96_000):
        sample = centres[rng.integers(0, 60, min(rows, 6000))] + rng.normal(size=(min(rows, 6000), 24)) * 0.5
        parts = vectors.parts_of(rows, len(sample))
        shares.append(vectors.Router(sample, parts).probes / parts)
    assert shares[0] > shares[1] > shares[2] and shares[2] < 0.15
    assert vectors.parts_of(0, 0) == 1 and vectors.parts_of(10**9, 6000) == 64


def test_parts_that_are_split_again_keep_neighbours_and_equal_vectors(spark):
    rng = np.random.default_rng(7)
    points = rng.normal(size=(200, 8))[rng.integers(0, 200, 18_000)] * 3 + rng.normal(size=(18_000, 8)) * 0.5
    points[:6000] = points[0]  # a third of all rows
    assert vectors.levels_of(len(points), 200) == 2 and vectors.levels_of(10**9, 6000) == 4
    rows = spark.createDataFrame(enumerate(points.tolist()), "vec_id long, embedding array<double>")
    found = {}
    for r in vectors.nearest_neighbours(rows, F.col("vec_id") % 500 == 0, sample=200).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id))
    hits = 0
    for q, near in found.items():
        exact = ((points - points[q]) ** 2).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(len(points)), exact))[:11] if i != q][:10]
        hits += len(set(best) & {v for _, v in near})
        assert sorted(rank for rank, _ in near) == list(range(1, 11))
    assert len(found) == 36 and hits >= 0.9 * 360
    assert sorted(found[500]) == [(i + 1, i) for i in range(10)]
