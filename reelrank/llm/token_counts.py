"""Token counts from a finite-state transducer compiled from a byte-level BPE vocabulary.

The transducer reads a word byte by byte.  Every transition carries the change
of the token count, so the sum over a word is its number of tokens.  States are
worked out when text first reaches them.

Long texts are read in chunks that end before white space, where a word always
ends.  Where none comes for long, words are read one by one, and a long word in
parts with the transducer's state carried on.  Beside the text, memory holds the
running count and one chunk or word, whatever the text's length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.bpe import REMEMBERED_WORDS, SPLIT_PATTERN, BytePairCodec
from reelrank.llm.pieces import PieceMemory
from reelrank.llm.workers import once_per_worker

#: Characters of one chunk.
CHUNK_CHARS = 1 << 15
#: Compiled states kept per Python worker; beyond it the table starts anew.
COMPILED_STATES = 400_000
#: Longer words are counted anew each time, so that the memory of counted words stays small.
REMEMBERED_BYTES = 256
_NEVER = 1 << 62
_NEXT_CUT = regex.compile(r"(?<=\S)(?=\s)")
_LAST_CUT = regex.compile(r"(?r)(?<=\S)(?=\s)")
_WORD = regex.compile(SPLIT_PATTERN)
T = TypeVar("T")


class CountingTransducer:
    """Counts the BPE tokens of single words.

    The last token of every prefix of a word is unique: it is the token that
    ends there and that no merge would join with the last token before it.  A
    state therefore holds, for each position where a token may still be under
    way, the vocabulary node reached, the token before it and the count there
    relative to the count of the whole prefix.
    """

    def __init__(self, bpe: BytePairCodec):
        self._merges = bpe.merges
        self._made_by = {made: (rank, pair) for pair, (rank, made) in bpe.merges.items()}
        self._children: list[dict[int, int]] = [{}]
        self._token: list[int | None] = [None]
        for token in {*bpe.byte_ids, *self._made_by}:
            node = 0
            for byte in bpe.token_bytes[token]:
                if byte not in self._children[node]:
                    self._children[node][byte] = len(self._children)
                    self._children.append({})
                    self._token.append(None)
                node = self._children[node][byte]
            self._token[node] = token
        self._edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self._reset()

    def _reset(self) -> None:
        self._states: list[tuple] = []
        self._numbers: dict[tuple, int] = {}
        self._moves: list[dict[int, tuple[int, int]]] = []
        self._apart: dict[tuple[int, int], bool] = {}
        self._number(((0, None, 0),))

    def _number(self, state: tuple) -> int:
        """The number of a state, which is added if it is new."""
        if state not in self._numbers:
            self._numbers[state] = len(self._states)
            self._states.append(state)
            self._moves.append({})
        return self._numbers[state]

    def count(self, word: bytes) -> int:
        """Number of tokens of one word."""
        state = total = 0
        for start in range(0, len(word), CHUNK_CHARS):
            if len(self._states) > COMPILED_STATES:
                reached = self._states[state]
                self._reset()
                state = self._number(reached)
            for byte in word[start : start + CHUNK_CHARS]:
                move = self._moves[state].get(byte) or self._compile(state, byte)
                state = move[0]
                total += move[1]
        return total

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """Work out the transition of a state on a byte: the next state and the change of the count."""
        under_way, last, count = [], None, 0
        for node, before, offset in self._states[state]:
            child = self._children[node].get(byte)
            if child is None:
                continue
            if self._children[child]:
                under_way.append((child, before, offset))
            token = self._token[child]
            if last is None and token is not None:
                apart = before is None or self._apart.get((before, token))
                if apart is None:
                    apart = self._apart[before, token] = self._stay_apart(before, token)
                if apart:
                    last, count = token, offset + 1
        reached = (*((node, before, offset - count) for node, before, offset in under_way), (0, last, 0))
        move = self._moves[state][byte] = (self._number(reached), count)
        return move

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Symbols that stand at one end of a token while it is built, each with the rank of the merge that ends it."""
        if (token, side) not in self._edges:
            steps, symbol, until = [], token, _NEVER
            while symbol in self._made_by:
                steps.append((symbol, until))
                until, pair = self._made_by[symbol]
                symbol = pair[side]
            self._edges[token, side] = [*steps, (symbol, until)]
        return self._edges[token, side]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether no merge reaches across the border of two neighbouring tokens.

        A merge across wins if its turn comes while both symbols at the border
        stand; at equal rank the merge further left comes first.
        """
        for a, a_until in self._edge(left, 1):
            for b, b_until in self._edge(right, 0):
                merge = self._merges.get((a, b))
                if merge and merge[0] < a_until and merge[0] <= b_until:
                    return False
        return True


def prefix_scan(items: list[T], compose: Callable[[T, T], T]) -> list[T]:
    """All prefix compositions in a logarithmic number of steps, each step free of order."""
    reach = 1
    while reach < len(items):
        items = items[:reach] + [compose(a, b) for a, b in zip(items, items[reach:])]
        reach *= 2
    return items


class TokenCounter:
    """Counts the tokens of whole texts."""

    def __init__(self, path: str):
        bpe = BytePairCodec(path)
        self._transducer = CountingTransducer(bpe)
        self._special = regex.compile("|".join(map(regex.escape, bpe.special))) if bpe.special else None
        self._counted: dict[bytes, int] = {}

        def count(piece: str) -> int:
            return sum(1 if isinstance(word, int) else self._word(word) for word in bpe.words(piece))

        self._memory = PieceMemory(lambda pieces: list(map(count, pieces)))

    def _word(self, word: bytes) -> int:
        total = self._counted.get(word)
        if total is None:
            total = self._transducer.count(word)
            if len(word) <= REMEMBERED_BYTES:
                if len(self._counted) > REMEMBERED_WORDS:
                    self._counted.clear()
                self._counted[word] = total
        return total

    def _tokens(self, text: str) -> int:
        return sum(self._memory.values(text))

    def _stretch(self, text: str, start: int, end: int) -> int:
        """Tokens of a long part of a text, read word by word, so that only one word is held at a time."""
        total = 0
        for special in self._special.finditer(text, start, end) if self._special else ():
            total += 1 + sum(self._word(word[0].encode()) for word in _WORD.finditer(text, start, special.start()))
            start = special.end()
        return total + sum(self._word(word[0].encode()) for word in _WORD.finditer(text, start, end))

    def count(self, text: str) -> int:
        """Number of tokens of a whole text."""
        total = start = 0
        while len(text) - start > CHUNK_CHARS:
            chunk = text[start : start + CHUNK_CHARS]
            cut = _LAST_CUT.search(chunk)
            if cut:
                total += self._tokens(chunk[: cut.start()])
                start += cut.start()
            else:
                cut = _NEXT_CUT.search(text, start + CHUNK_CHARS)
                end = cut.start() if cut else len(text)
                total += self._stretch(text, start, end)
                start = end
        return total + self._tokens(text[start:])


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it has more than ``limit`` tokens.

    Takes doc_id and text and ignores other columns; a null text counts as
    empty, repeated rows are counted each on their own.
    """

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = once_per_worker(TokenCounter, vocabulary).count
        for texts in batches:
            yield pd.Series([count(value or "") for value in texts], dtype="int64")

    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), tokens(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
