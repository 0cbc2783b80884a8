"""Quality rules for documents: plain text counts, and how well public vocabularies fit the text."""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from reelrank.llm.bpe import SPLIT_PATTERN
from reelrank.llm.workers import once_per_worker

#: Tokens of one window of the entropy measure.
WINDOW = 256
#: Words remembered per Python worker; beyond it the memory starts anew.
REMEMBERED_WORDS = 500_000
#: The least entropy rises by so much with every halving of the window, up to a limit.
RISE_PER_HALVING = 0.03
MOST_RISE = 0.08
WHITE_SPACE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"


class Vocabularies:
    """Token ids and byte-fallback pieces of single words under two public vocabularies.

    ``byte_bpe_multi_50k.tiktoken`` gives the tokens, ``piece_bpe_32k.model``
    the pieces; both lie in ``folder``.
    """

    def __init__(self, folder: str):
        import sentencepiece
        import tiktoken

        with open(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"), "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self._bpe = tiktoken.Encoding("multilingual", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        self._is_byte = [self._pieces.is_byte(i) for i in range(self._pieces.get_piece_size())]
        self._opens = np.zeros(1 << 16, bool)
        self._opens[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = True
        self._tokens: dict[bytes, bytes] = {}
        self._counts: dict[bytes, complex] = {}

    def _learn(self, words: list[bytes]) -> None:
        texts = [word.decode() for word in words]
        ids = np.array(self._bpe.encode_ordinary(" " + " ".join(texts)), np.uint16)
        # Words hold no spaces, so the tokens that open with one tell them apart.
        starts, raw = (2 * np.flatnonzero(self._opens[ids])).tolist(), ids.tobytes()
        for word, start, end, pieces in zip(words, starts, [*starts[1:], len(raw)], self._pieces.encode(texts, num_threads=1), strict=True):
            self._tokens[word] = raw[start:end]
            self._counts[word] = complex(len(pieces), sum(map(self._is_byte.__getitem__, pieces)))

    def read(self, words: list[bytes]) -> tuple[np.ndarray, int, int]:
        """Token ids of a list of words, their number of pieces, and how many of these stand for single bytes."""
        if len(self._tokens) > REMEMBERED_WORDS:
            self._tokens.clear()
            self._counts.clear()
        unseen = list(set(words).difference(self._tokens))
        if unseen:
            self._learn(unseen)
        total = sum(map(self._counts.__getitem__, words))
        return np.frombuffer(b"".join(map(self._tokens.__getitem__, words)), np.uint16), int(total.real), int(total.imag)


def token_entropy(ids: np.ndarray) -> float:
    """Mean entropy of windows of up to 256 tokens, as a share of the most that a window can have.

    Windows keep long texts comparable; shorter ones have more.  Fewer than two tokens have entropy 1.
    """
    if len(ids) < 2:
        return 1.0
    count = -(-len(ids) // WINDOW)
    edges = np.linspace(0, len(ids), count + 1).astype(np.int64)
    keys = np.sort(np.repeat(np.arange(count, dtype=np.uint64) << np.uint64(16), np.diff(edges)) | ids)
    uses = np.diff(np.r_[np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]), len(keys)])
    sizes = np.diff(edges)
    lost = float((uses * np.log2(uses)).sum())
    most = float((sizes * np.log2(sizes)).sum())
    return 1.0 - lost / most


class Band(NamedTuple):
    """What a language or script may measure: characters per token, share of byte pieces, token entropy in full windows."""

    least_chars: float
    most_chars: float
    most_fallback: float
    least_entropy: float


#: Bands by language code.  Texts in other languages take the band of their script.
LANGUAGE_BANDS = {
    "en": Band(1.5, 6.5, 0.05, 0.750),
    "de": Band(1.5, 6.0, 0.05, 0.752),
    "fr": Band(1.5, 6.0, 0.05, 0.745),
    "es": Band(1.4, 6.0, 0.05, 0.742),
}
#: Bands for letters A-Z with their accented forms, for scripts of syllables or ideographs, and for all others.
LATIN = Band(1.3, 6.5, 0.10, 0.740)
DENSE = Band(0.25, 3.0, 0.90, 0.600)
OTHER = Band(0.30, 6.0, 0.90, 0.600)


def entropy_rise(tokens: int) -> float:
    """What the least entropy rises by for a text whose windows are not full.

    Few tokens repeat less, so good short texts have a higher share of the most possible entropy.
    """
    if not tokens:
        return 0.0
    window = tokens / -(-tokens // WINDOW)
    return min(RISE_PER_HALVING * math.log2(WINDOW / window), MOST_RISE)


def script_band(text: str) -> Band:
    """The band of the script that most letters of a text belong to; texts without letters count as Latin."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    latin = int((((codes | 32) >= 97) & ((codes | 32) <= 122) | (codes >= 0xC0) & (codes < 0x250)).sum())
    dense = int(((codes >= 0x2E80) & (codes < 0xD7B0) | (codes >= 0x20000)).sum())
    other = int(((codes >= 0x250) & (codes < 0x2000)).sum())
    return LATIN if latin >= max(dense, other) else DENSE if dense >= other else OTHER


def repeated_words(words: list[bytes], width: int = 5) -> int:
    """Number of words in windows of ``width`` words that occur twice or more in the text."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple, int] = {}
    again = np.zeros(len(words) + 1, np.int64)  # +1 where a repeated window opens, -1 behind its end
    for i, window in enumerate(windows):
        at = first.setdefault(window, i)
        if at != i:
            for start in (at, i):
                again[start] += 1
                again[start + width] -= 1
    return int((np.cumsum(again) > 0).sum())


def repeated_lines(text: str) -> int:
    """Number of lines that hold a word and equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def quality_measures(text: Column, lang: Column, vocabularies: str) -> Column:
    """Measures and verdict for every text, as a struct.

    A text fails the base rules with fewer than 10 words, or with over 20 % of
    its words in repeated five-word windows.  Others are kept if their
    characters per token, byte-fallback share and token entropy lie in the
    band of their language, or of their script where the language is null or
    not listed; the entropy limit is higher for short windows.  A null text has no words and fails.
    """
    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
        "chars_per_token double, byte_fallback_share double, token_entropy double, kept boolean"
    )
    names = [field.split()[0] for field in schema.split(", ")]

    def measure(text: str, lang: str | None, vocabulary: Vocabularies) -> tuple:
        words = text.encode().split()
        ids, pieces, fallback = vocabulary.read(words)
        word_chars = len(text) - sum(map(text.count, WHITE_SPACE))
        repeated = repeated_words(words)
        failed = len(words) < 10 or 100 * repeated > 20 * len(words)
        chars, share, entropy = word_chars / max(len(ids), 1), fallback / max(pieces, 1), token_entropy(ids)
        band = LANGUAGE_BANDS.get(lang) or script_band(text)
        varied = entropy >= band.least_entropy + entropy_rise(len(ids))
        fits = band.least_chars <= chars <= band.most_chars and share <= band.most_fallback and varied
        symbols = sum(map(text.count, SYMBOLS))
        return len(words), word_chars, symbols, repeated_lines(text), repeated, failed, chars, share, entropy, fits and not failed

    @F.pandas_udf(schema)
    def measures(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        vocabulary = once_per_worker(Vocabularies, vocabularies)
        for texts, langs in batches:
            rows = [measure(text or "", lang, vocabulary) for text, lang in zip(texts, langs, strict=True)]
            yield pd.DataFrame(rows, columns=names)

    return measures(text, lang.cast("string"))
