"""Token alignment against a plain version that compares all tokens of small made-up texts."""

import os
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from sluice.llm import token_alignment as ta

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


def byte_letters():
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


def plain(texts):
    """Rows as the operator returns them, from every pair of tokens with their byte ranges."""
    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    letters = byte_letters()

    def spans(ids, spell):
        at, found, joined = 0, [], b""
        for i in ids:
            joined += spell(i)
            found.append((i, at, len(joined)))
            at = len(joined)
        return found, joined

    def piece(i):
        p = second.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if p.startswith("<0x") else p.replace("▁", " ").encode()

    rows, held = [], defaultdict(set)
    for n, text in enumerate(texts):
        a, a_bytes = spans(first.encode(" " + (text or ""), add_special_tokens=False).ids, lambda i: bytes(letters[c] for c in first.id_to_token(i)))
        b, b_bytes = spans(second.encode(text or ""), piece)
        if not text or a_bytes != (" " + text).encode() or b_bytes != a_bytes:
            rows.append((0, 0, 0, [], ""))
            continue
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        ends = sorted({e for *_, e in a} & {f for *_, f in b})
        groups = [([i for i, _, e in a if low < e <= high], [j for j, _, f in b if low < f <= high]) for low, high in zip([0, *ends], ends)]
        written = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
        rows.append((len(a), len(b), len(groups), links, sha256(written.encode()).hexdigest()))
        for pair in links:
            held[pair].add(n)
    highest = Counter()
    for (i, _), docs in held.items():
        highest[i] = max(highest[i], len(docs))
    return [
        (a, b, g, len(links), sum(len(held[p]) == highest[p[0]] for p in links), sum(len(held[p]) for p in links), digest) for a, b, g, links, digest in rows
    ]


TEXTS = [
    None, "", " ", "  two  spaces \n\tand a tab", "a", "the cat sat on the mat, the the the THE", "the cat sat on the mat, the the the THE", "under▁score",
    "Éa ΣΑΣ ñ́ 日本語 🙂 <s> </s> <|endoftext|> <0x41> <unk>", "x = {'a': 1.5e-3}; // 12345 isn't", "\x00\x1f\r\n  ", "no " * 300,
]


@pytest.mark.parametrize("entries", [0, ta.BLOCK_ENTRIES])
def test_alignment_equals_comparing_all_tokens(spark, monkeypatch, entries):
    monkeypatch.setattr(ta, "BLOCK_ENTRIES", entries)
    monkeypatch.setattr(ta, "SLICE_CHARS", 50 if not entries else ta.SLICE_CHARS)
    texts = TEXTS + [" ".join(f"word{j % (i + 2)} the" for j in range(i)) for i in range(30)]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], "doc_id long, text string, block string, n_a int").repartition(3)
    found = ta.aligned(docs, *PATHS)
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert [tuple(r)[1:] for r in found.orderBy("doc_id").collect()] == plain(texts)


def test_no_rows_repeated_rows_and_null_keys(spark):
    docs = spark.createDataFrame([(None, "the cat"), (1, "the cat"), (1, "the cat"), (2, None)], "doc_id long, text string")
    found = sorted(ta.aligned(docs, *PATHS).collect(), key=str)
    assert len(found) == 4 and {r.count_sum for r in found if r.n_a} == {3 * found[0].n_links}
    assert ta.aligned(docs.where("false"), *PATHS).count() == 0
    assert ta.aligned(docs.where("doc_id = 2"), *PATHS).first().n_links == 0


def test_very_long_texts(spark):
    texts = ["x" * 200_000, " " * 100_000 + "x", "word " * 100_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in ta.aligned(docs, *PATHS).collect()}
    assert found[2].n_a >= 100_000 and found[0].n_links >= found[0].n_groups > 0
