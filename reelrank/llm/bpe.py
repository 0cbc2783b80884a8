"""Byte-pair encoding and decoding with a segment tree over adjacent pair ranks."""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank.llm.pieces import PieceMemory
from reelrank.llm.workers import once_per_worker

#: The published split pattern of byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded words remembered per Python worker beside the pieces that hold them.
REMEMBERED_WORDS = 200_000
#: Documents whose ids are returned together.
OUTPUT_ROWS = 500
#: Characters of the texts whose unseen words are merged together.
PREPARED_CHARACTERS = 1_000_000
#: Words whose segment trees are updated together, and the longest such word in bytes.
TREES_TOGETHER = 8_192
SHORT_WORD = 64
_NO_PAIR = 1 << 62


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    shown = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCodec:
    """Encoder and decoder of one byte-level BPE vocabulary file in JSON form."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, alphabet = spec["model"]["vocab"], byte_alphabet()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = {i: bytes(alphabet[c] for c in t) for t, i in vocabulary.items()}
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        self.byte_ids = [0] * 256
        for char, byte in alphabet.items():
            self.byte_ids[byte] = vocabulary[char]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.merges = {(vocabulary[a], vocabulary[b]): (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(pairs)}
        self._split = regex.compile(SPLIT_PATTERN)
        self._cut = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._merged: dict[str, bytes] = {}
        self._memory = PieceMemory(self._encode_pieces)
        self._byte_ids = np.array(self.byte_ids, np.int64)
        # Pairs as sorted numbers, first id times the base plus second id, with rank and merged id at the same places.
        self._base = max(self.token_bytes) + 2
        numbers = np.array([a * self._base + b for a, b in self.merges], np.int64)
        order = np.argsort(numbers)
        self._pairs = np.append(numbers[order], np.iinfo(np.int64).max)
        self._ranks = np.append(np.array([rank for rank, _ in self.merges.values()], np.int64)[order], 0)
        self._results = np.zeros(int(self._ranks.max()) + 1, np.int64)
        for rank, merged in self.merges.values():
            self._results[rank] = merged

    def encode_all(self, texts: Iterable[str]) -> Iterator[array]:
        """Token ids of every text in order; words not met before are merged together for many texts."""
        waiting, characters = [], 0
        for text in texts:
            waiting.append(text)
            characters += len(text)
            if characters >= PREPARED_CHARACTERS:
                yield from self._encode_prepared(waiting)
                waiting, characters = [], 0
        yield from self._encode_prepared(waiting)

    def _encode_prepared(self, texts: list[str]) -> Iterator[array]:
        self._memory.prepare(texts)
        yield from map(self.encode, texts)

    def encode(self, text: str) -> array:
        """Token ids of a whole text; strings of special tokens become those tokens."""
        return array("I", b"".join(self._memory.values(text)))

    def decode(self, ids: array) -> str:
        """Text of a list of ids; bytes that are no valid UTF-8 become the replacement character."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of a single text, or of pieces that each are one space and a word."""
        if len(self._merged) > REMEMBERED_WORDS:
            self._merged.clear()
        text = "".join(pieces)
        if len(pieces) == 1 or (self._cut and self._cut.search(text)):
            return [self._encode_words(list(self._parts(piece))) for piece in pieces]
        # Pieces side by side split as they do alone, and only the first word of each starts with a space.
        words = self._split.findall(text)
        values = self._values(words)
        starts = [i for i, word in enumerate(words) if word[0] == " "]
        return [values[a] if b - a == 1 else b"".join(values[a:b]) for a, b in zip(starts, [*starts[1:], len(words)])]

    def _encode_words(self, words: list[int | str]) -> bytes:
        texts = iter(self._values([w for w in words if isinstance(w, str)]))
        return b"".join([next(texts) if isinstance(w, str) else array("I", [w]).tobytes() for w in words])

    def _values(self, words: list[str]) -> list[bytes]:
        unseen = set(words).difference(self._merged)
        if unseen:
            self._merged.update(self.merge_all(unseen))
        return list(map(self._merged.__getitem__, words))

    def words(self, text: str) -> Iterator[int | bytes]:
        """The parts of a text that are encoded on their own: ids of special tokens, and words in UTF-8."""
        return (part.encode() if isinstance(part, str) else part for part in self._parts(text))

    def _parts(self, text: str) -> Iterator[int | str]:
        for part in self._cut.split(text) if self._cut else [text]:
            if part in self.special:
                yield self.special[part]
            else:
                yield from self._split.findall(part)

    def merge_all(self, words: Iterable[str]) -> dict[str, bytes]:
        """Ids of every word as unsigned 32-bit integers; short words of similar length are merged together."""
        by_width: dict[int, list[str]] = {}
        for word in words:
            size = len(word) if word.isascii() else len(word.encode())
            by_width.setdefault((size - 1).bit_length(), []).append(word)
        merged = {}
        for bits, group in by_width.items():
            if 1 << bits > SHORT_WORD or len(group) < 8:
                merged.update((word, array("I", self.merge(word.encode())).tobytes()) for word in group)
                continue
            for start in range(0, len(group), TREES_TOGETHER):
                part = group[start : start + TREES_TOGETHER]
                merged.update(zip(part, self._merge_together(list(map(str.encode, part)), max(2, 1 << bits)), strict=True))
        return merged

    def _leaves(self, first: np.ndarray, second: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        """Leaf values of pairs that start at ``at``: rank joined with place, or no pair."""
        pair = np.where(second < 0, -1, first * self._base + second)
        place = np.searchsorted(self._pairs, pair)
        return np.where(self._pairs[place] == pair, self._ranks[place] * width + at, _NO_PAIR)

    def _merge_together(self, words: list[bytes], width: int) -> Iterator[bytes]:
        """``merge`` for words of up to ``width`` bytes: one segment tree a word, all trees updated at once.

        ``levels[0]`` holds the leaves of all trees one after the other, the last level their roots.
        Symbols have one more place a word, which stays empty and ends the longest words.
        """
        row = width + 1
        letters = np.frombuffer(b"".join([w.ljust(row, b"\0") for w in words]), np.uint8).reshape(-1, row)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        places = np.arange(row)
        symbols = np.where(places < lengths[:, None], self._byte_ids[letters], -1)
        leaves = self._leaves(symbols[:, :-1], symbols[:, 1:], places[:-1], width)
        levels = [leaves.ravel()]
        while len(levels[-1]) > len(words):
            levels.append(levels[-1].reshape(-1, 2).min(axis=1))
        symbols = symbols.ravel()
        after = np.tile(places + 1, len(words))
        before = np.tile(places - 1, len(words))
        active = np.flatnonzero(levels[-1] != _NO_PAIR)
        while len(active):
            rank, at = np.divmod(levels[-1][active], width)
            start = active * row
            gone = after[start + at]
            follower = after[start + gone]
            symbols[start + at] = merged = self._results[rank]
            symbols[start + gone] = -1
            after[start + at] = follower
            before[start + follower] = at
            levels[0][active * width + gone] = _NO_PAIR
            levels[0][active * width + at] = self._leaves(merged, symbols[start + follower], at, width)
            inner = np.flatnonzero(before[start + at] >= 0)
            previous = before[start + at][inner]
            levels[0][active[inner] * width + previous] = self._leaves(symbols[start[inner] + previous], merged[inner], previous, width)
            node = np.concatenate([active * width + at, active * width + gone, active[inner] * width + previous])
            for below, level in zip(levels, levels[1:]):
                node >>= 1
                level[node] = np.minimum(below[2 * node], below[2 * node + 1])
            active = active[levels[-1][active] != _NO_PAIR]
        left = symbols >= 0
        ids = symbols[left].astype(np.uint32).tobytes()
        ends = (4 * np.cumsum(left.reshape(-1, row).sum(axis=1))).tolist()
        return (ids[a:b] for a, b in zip([0, *ends], ends))

    def merge(self, word: bytes) -> list[int]:
        """Apply merges to one word: always the lowest rank, the leftmost among equals.

        Leaf i of the tree holds the rank of the pair that starts at symbol i,
        joined with i, so the root names the next merge.  A merge changes three
        leaves, each updated on its way to the root.
        """
        symbols = [self.byte_ids[b] for b in word]
        count = len(symbols)
        if count < 2:
            return symbols
        merges = self.merges
        width = 1 << (count - 1).bit_length()
        tree = [_NO_PAIR] * (2 * width)
        for i in range(count - 1):
            pair = merges.get((symbols[i], symbols[i + 1]))
            if pair:
                tree[width + i] = pair[0] * width + i
        for node in range(width - 1, 0, -1):
            left, right = tree[2 * node], tree[2 * node + 1]
            tree[node] = left if left < right else right
        after = list(range(1, count + 1))
        before = list(range(-1, count - 1))
        while tree[1] != _NO_PAIR:
            at = tree[1] % width
            gone = after[at]
            symbols[at] = merges[symbols[at], symbols[gone]][1]
            symbols[gone] = -1
            follower = after[at] = after[gone]
            if follower < count:
                before[follower] = at
            for leaf in (gone, at, before[at]):
                if leaf < 0:
                    continue
                pair = merges.get((symbols[leaf], symbols[after[leaf]])) if leaf != gone and after[leaf] < count else None
                node = width + leaf
                tree[node] = pair[0] * width + leaf if pair else _NO_PAIR
                while node > 1:
                    node >>= 1
                    left, right = tree[2 * node], tree[2 * node + 1]
                    least = left if left < right else right
                    if tree[node] == least:
                        break
                    tree[node] = least
        return [s for s in symbols if s >= 0]


def round_trip(text: Column, vocabulary: str) -> Column:
    """Encode and decode every text; a struct of n_tokens, ids_sha256 and decoded_sha256.

    The digests are of the decimal ids joined by commas and of the decoded
    text in UTF-8.  A null text counts as empty: no tokens, digests of "".
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = once_per_worker(BytePairCodec, vocabulary)
        decimal = {i: str(i) for i in bpe.token_bytes}
        for texts in batches:
            rows = []
            for ids in bpe.encode_all(value or "" for value in texts):
                shown = ",".join(map(decimal.__getitem__, ids))
                rows.append((len(ids), hashlib.sha256(shown.encode()).hexdigest(), hashlib.sha256(bpe.decode(ids).encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digests(text)


def encoded(text: Column, vocabulary: str) -> Column:
    """Token ids of every text, and whether they decode to exactly that text; a null text counts as empty."""

    @F.pandas_udf("ids array<int>, restored boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = once_per_worker(BytePairCodec, vocabulary)
        for texts in batches:
            for start in range(0, len(texts), OUTPUT_ROWS):
                part = texts.iloc[start : start + OUTPUT_ROWS]
                ids = list(bpe.encode_all(value or "" for value in part))
                restored = [bpe.decode(x) == (value or "") for x, value in zip(ids, part, strict=True)]
                yield pd.DataFrame({"ids": [np.asarray(x, np.int32) for x in ids], "restored": restored})

    return encode(text)
