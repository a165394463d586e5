"""Byte-level BPE as a finite-state transducer, and streaming decoding.

Merging pairs needs the whole piece; the transducer reads it byte by byte.
It relies on two facts about BPE: the encoding of a prefix ends in exactly
one token, and a token sequence is an encoding if and only if each adjacent
pair of it is the encoding of its own bytes. A state holds the encoding of
every prefix that a longer token could still start from; tokens with which
all of these begin are emitted, which happens after a lookahead bounded by
the longest token. States and their transitions are made when first met.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Hashable, Sequence
from functools import lru_cache
from hashlib import sha256

import regex
import tiktoken
from pyspark.sql import DataFrame

from sluice.llm.rows import map_texts

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# No match of SPLIT_PATTERN goes on from other characters to white space, so
# texts can be cut there first. `\s` would also match U+001C to U+001F.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACED_WORDS = re.compile(f"[{WHITE_SPACE}]*+[^{WHITE_SPACE}]++|[{WHITE_SPACE}]++")

# Entries kept per Python worker, and the longest text that is kept.
REMEMBERED_PIECES = 400_000
REMEMBERED_STEPS = 400_000
REMEMBERED_LENGTH = 100

NEVER = 1 << 62


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file: base64 token and rank per line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


class Transducer:
    """Encode pieces of bytes with the merges that ``ranks`` implies.

    A state has an entry for each prefix that a token may still start from,
    the longest possible token first: the place in the token tree that the
    bytes after the prefix lead to, the last token before them (-1 at the
    start of the piece), and the tokens not yet emitted up to there. The last
    entry is for all bytes read.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        # The tree of all beginnings of tokens: places are numbered from the root, 0.
        self.tree: dict[int, int] = {}
        self.rank_at, self.goes_on = [-1], [True]
        for token, rank in ranks.items():
            place = 0
            for byte in token:
                self.goes_on[place] = True
                step = place << 8 | byte
                place = self.tree.get(step, 0)
                if not place:
                    place = self.tree[step] = len(self.rank_at)
                    self.rank_at.append(-1)
                    self.goes_on.append(False)
            self.rank_at[place] = rank
        self.pairs: dict[tuple[int, int], bool] = {}
        self.edges: dict[int, tuple[list, list] | None] = {}
        self._forget()

    def _forget(self) -> None:
        # States are multiples of 256, so that a state and a byte make one number. Numbers and tuples of them cost the garbage collector no time.
        start = ((0, -1, ()),)
        self.states: dict[tuple, int] = {start: 0}
        self.open: list[tuple] = [start]
        self.steps: dict[int, tuple[int, tuple[int, ...]]] = {}

    def encode(self, piece: bytes) -> list[int]:
        """The token ids of ``piece``. A piece that is a token itself is that token."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(self.steps) > REMEMBERED_STEPS:
            self._forget()
        if len(self.pairs) > REMEMBERED_STEPS:
            self.pairs.clear()
        steps, state, out = self.steps, 0, []
        for byte in piece:
            step = steps.get(state | byte)
            if step is None:
                step = steps[state | byte] = self._step(self.open[state >> 8], byte)
            state, emitted = step
            if emitted:
                out += emitted
        out += self.open[state >> 8][-1][2]
        return out

    def _step(self, entries: tuple, byte: int) -> tuple[int, tuple[int, ...]]:
        """The next state and the tokens emitted."""
        tree, still_open, whole = self.tree, [], None
        for place, last, path in entries:
            place = tree.get(place << 8 | byte)
            if place is None:
                continue
            rank = self.rank_at[place]
            if whole is None and rank >= 0 and self._adjacent(last, rank):
                whole = (0, rank, (*path, rank))
            if self.goes_on[place]:
                still_open.append((place, last, path))
        still_open.append(whole)
        # Emit the tokens with which all encodings still possible begin.
        agreed = still_open[0][2]
        for _, _, path in still_open[1:]:
            while agreed and path[: len(agreed)] != agreed:
                agreed = agreed[:-1]
        if agreed:
            still_open = [(place, last, path[len(agreed) :]) for place, last, path in still_open]
        key = tuple(still_open)
        state = self.states.get(key)
        if state is None:
            state = self.states[key] = len(self.open) << 8
            self.open.append(key)
        return state, agreed

    def _adjacent(self, left: int, right: int) -> bool:
        """Whether the bytes of the two tokens encode to just these tokens."""
        known = self.pairs.get((left, right))
        if known is None:
            known = self.pairs[left, right] = self._stays_apart(left, right)
        return known

    def _stays_apart(self, left: int, right: int) -> bool:
        """Let both tokens grow from the bytes at their border, merges of lower rank first: none may come first across the border."""
        after = self._edges(right)
        if left < 0 or after is None:
            return after is not None
        before = self._edges(left)
        if before is None:
            return False
        lefts, rights = iter(before[1]), iter(after[0])
        (a, grows_left), (b, grows_right) = next(lefts), next(rights)
        while True:
            # Of equal merges the leftmost goes first.
            across = self.ranks.get(a + b, NEVER)
            if across < grows_left and across <= grows_right:
                return False
            if grows_left <= grows_right:
                if grows_left == NEVER:
                    return True
                a, grows_left = next(lefts)
            else:
                b, grows_right = next(rights)

    def _edges(self, token: int) -> tuple[list, list] | None:
        """What stands at the left and at the right edge of a token while it is merged, from a byte to all of it.

        Each entry has the rank of the merge that ends it. None if the
        token's bytes encode otherwise.
        """
        if token not in self.edges:
            text = self.tokens[token]
            parts = self._merge(text, token)
            edges = None
            if len(parts) == 1:
                edges = [(text, NEVER)], [(text, NEVER)]
            elif len(parts) == 2:
                first, second = (self._edges(self.ranks[p]) for p in parts)
                edges = tuple([*side[:-1], (part, token), (text, NEVER)] for side, part in ((first[0], parts[0]), (second[1], parts[1])))
            self.edges[token] = edges
        return self.edges[token]

    def _merge(self, text: bytes, below: int) -> list[bytes]:
        """Plain pair merging of a token's bytes with the merges of rank under ``below``."""
        parts = [text[i : i + 1] for i in range(len(text))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= below:
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts


class StreamingDecoder:
    """Turn token ids into text as they arrive, holding back incomplete characters.

    The state is the incomplete character's bytes so far. Bytes that cannot
    continue or start a character become U+FFFD.
    """

    def __init__(self, tokens: dict[Hashable, bytes]) -> None:
        self.tokens = tokens
        self.steps: dict[tuple[bytes, Hashable], tuple[bytes, str]] = {}
        self.held = b""
        # Tokens of whole characters need no state.
        self.whole = {rank: text for rank, token in tokens.items() if "\ufffd" not in (text := token.decode("utf-8", "replace"))}

    def feed(self, ids: Sequence[Hashable]) -> str:
        if not self.held:
            try:
                return "".join(map(self.whole.__getitem__, ids))
            except KeyError:
                pass
        out = []
        for token in ids:
            step = self.steps.get((self.held, token))
            if step is None:
                step = self.steps[self.held, token] = self._step(self.held + self.tokens[token])
            self.held, text = step
            out.append(text)
        return "".join(out)

    def finish(self) -> str:
        """The text for what is still held back; the decoder is then as new."""
        held, self.held = self.held, b""
        return held.decode("utf-8", "replace")

    @staticmethod
    def _step(data: bytes) -> tuple[bytes, str]:
        for back in range(1, min(3, len(data)) + 1):
            lead = data[-back]
            if lead >= 0xC0:
                width = 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4
                if back < width:
                    return data[-back:], data[:-back].decode("utf-8", "replace")
            if lead < 0x80 or lead >= 0xC0:
                break
        return b"", data.decode("utf-8", "replace")


@lru_cache(maxsize=1)
def stand_ins() -> dict[int, str]:
    """Characters that `regex` and tiktoken put into different classes, each with one of the class that tiktoken sees.

    The two know different versions of Unicode, which matters to split patterns.
    """
    every = "".join(map(chr, [*range(0x80, 0xD800), *range(0xE000, 0x110000)]))
    single = {bytes([b]): b for b in range(256)}
    different, seen = set(), {}
    for like, kind in (("a", r"\p{L}"), ("0", r"\p{N}"), ("\u2003", r"\s")):
        # Only what the pattern matches is encoded, here byte by byte.
        theirs = set(bytes(tiktoken.Encoding("class", pat_str=kind, mergeable_ranks=single, special_tokens={}).encode_ordinary(every)).decode())
        different |= theirs ^ set(regex.findall(kind, every))
        seen |= dict.fromkeys(theirs, like)
    return {ord(c): seen.get(c, "!") for c in different}


class Memory(dict):
    """Results of ``compute`` for short strings. When it is full, what is still in use is taken over."""

    def __init__(self, compute: Callable[[str], str]) -> None:
        self.compute = compute
        self.older: dict[str, str] = {}

    def __missing__(self, key: str) -> str:
        value = self.older.get(key) or self.compute(key)
        if len(key) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_PIECES:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class TextCodec:
    """Encode and decode whole texts, remembering the words seen before."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.pattern = regex.compile(pattern)
        # Nearly all such characters are beyond U+FFFF. A range is tested fast, a long list of single characters is not.
        self.perhaps_unlike = re.compile(f"[{''.join(chr(c) for c in stand_ins() if c < 0x10000)}\U00010000-\U0010ffff]")
        self.unlike = frozenset(map(chr, stand_ins()))
        self.words = SPACED_WORDS.findall if pattern == SPLIT_PATTERN else self.split
        self.transducer = Transducer(ranks)
        self.decimal = {rank: f"{rank}," for rank in ranks.values()}
        # By decimal ids, as `pieces` gives them.
        self.decoder = StreamingDecoder({str(rank): token for token, rank in ranks.items()})
        self.encoded = Memory(self._encode_word)

    def split(self, text: str) -> list[str]:
        """The matches of the split pattern, as tiktoken finds them."""
        if text.isascii() or not self.perhaps_unlike.search(text) or self.unlike.isdisjoint(text):
            return self.pattern.findall(text)
        return [text[m.start() : m.end()] for m in self.pattern.finditer(text.translate(stand_ins()))]

    def _encode_word(self, word: str) -> str:
        pieces = self.split(word)
        if len(pieces) > 1:
            return "".join([self.encoded[p] for p in pieces])
        return "".join([self.decimal[i] for p in pieces for i in self.transducer.encode(p.encode())])

    def pieces(self, text: str) -> list[str]:
        """For each word of the text, with the white space before it, its ids in decimal, each followed by a comma."""
        return list(map(self.encoded.__getitem__, self.words(text)))

    def encode(self, text: str) -> list[int]:
        return [int(i) for i in "".join(self.pieces(text)).split(",")[:-1]]

    def decode(self, ids: str) -> str:
        """The text of decimal ids that are each followed by a comma. Common tokens are few, so this is faster than remembering words."""
        return self.decoder.feed(ids.split(",")[:-1]) + self.decoder.finish()


@lru_cache(maxsize=1)
def _codec(path_bytes: bytes, pattern: str) -> TextCodec:
    return TextCodec({base64.b64decode(t): int(r) for t, r in (line.split() for line in path_bytes.splitlines() if line)}, pattern)


def _round_trip_worker(ranks: bytes, pattern: str) -> Callable:
    def worker() -> Callable:
        codec = _codec(ranks, pattern)

        def round_trip(texts: list[str]) -> tuple[None, list[list]]:
            counts, ids_hash, text_hash = [], [], []
            for text in texts:
                ids = "".join(codec.pieces(text))
                counts.append(ids.count(","))
                ids_hash.append(sha256(ids[:-1].encode()).hexdigest())
                text_hash.append(sha256(codec.decode(ids).encode()).hexdigest())
            return None, [counts, ids_hash, text_hash]

        return round_trip

    return worker


def encode_decode(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode whole texts, decode the ids, and return digests of both.

    Returns ``key``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by commas) and ``decoded_sha256`` (of the decoded bytes), one row per
    input row. Null and empty texts have no tokens.
    """
    with open(ranks_path, "rb") as f:
        ranks = f.read()
    fields = [("n_tokens", "long"), ("ids_sha256", "string"), ("decoded_sha256", "string")]
    return map_texts(docs, [key], text, fields, _round_trip_worker(ranks, pattern))
