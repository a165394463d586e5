"""Even packing against the tokenizer library, on small made-up texts with odd cases."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sluice.llm import even_packing as ep

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_differencing_gives_even_windows():
    assert sorted(map(sorted, ep.differenced([8, 7, 6, 5, 4], 2))) in ([[0, 1], [2, 3, 4]], [[0, 2], [1, 3, 4]], [[0, 3, 4], [1, 2]])
    rng = random.Random(1)
    lengths = [min(4096, int(rng.lognormvariate(6.5, 1))) + 1 for _ in range(400)]
    windows = ep.differenced(lengths, 80)
    sums = [sum(lengths[i] for i in w) for w in windows]
    assert sorted(i for w in windows for i in w) == list(range(400))
    assert max(sums) - min(sums) < 0.1 * sum(sums) / 80
    assert ep.differenced([], 2) == [[], []] and ep.differenced([3], 2) == [[0], []]


def test_the_number_of_whole_windows_rises_with_the_need():
    assert len(ep.whole_windows([6, 6, 6], 10)) == 3
    assert len(ep.whole_windows([5, 5, 5, 5], 10)) == 2
    assert ep.whole_windows([], 10) == []
    with pytest.raises(ValueError):
        ep.whole_windows([11], 10)


@pytest.mark.parametrize("capacity", [1, 7, 64])
def test_windows_hold_every_token_once_without_padding(capacity):
    rng = random.Random(2)
    lengths = [rng.choice([1, 1, 3, 60, 64, 65, 500, rng.randint(1, 90)]) for _ in range(300)]
    seen = defaultdict(list)
    for window in ep.windows_of(lengths, capacity):
        size = sum(n for *_, n in window)
        assert size == capacity or (size < capacity and size & (size - 1) == 0)
        for doc, start, n in window:
            seen[doc].append((start, n))
    for doc, length in enumerate(lengths):
        ends = 0
        for start, n in sorted(seen[doc]):
            assert start == ends and n > 0
            ends += n
        assert ends == length


def test_pieces_carry_the_library_ids(spark):
    library = Tokenizer.from_file(VOCABULARY)
    library.encode_special_tokens = True
    long = " ".join(f"word{i}" for i in range(3000))
    texts = [None, "", " \n", "Éa ΣΑΣ <|endoftext|> 日本語 🙂", "the same text", "the same text", long, *(f"text {i} " * (i % 40) for i in range(200))]
    rows = [(i, t, i, "clash") for i, t in enumerate(texts)] + [(None, "no id", None, None), (4, "the same text", 4, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long, offset string")
    found = ep.pack_evenly(docs, VOCABULARY, 128)
    assert found.columns == ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in found.collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for i, text in [*enumerate(texts), (None, "no id")]:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        copies = 2 if i == 4 else 1
        assert sum(p.length for p in pieces[i]) == copies * len(ids)
        for p in pieces[i]:
            assert p.doc_tokens == len(ids) and p.ids_crc32 == zlib.crc32(ids[p.start : p.start + p.length].tobytes())
    for held in sequences.values():
        size = 0
        for p in sorted(held, key=lambda p: p.offset):
            assert p.offset == size
            size += p.length
        assert size == 128 or (size < 128 and size & (size - 1) == 0)
    assert ep.pack_evenly(docs.where("false"), VOCABULARY).count() == 0
