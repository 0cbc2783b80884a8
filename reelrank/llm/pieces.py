"""Per-task memory of values that depend on one piece of text only, such as its token ids.

A text is cut before every single space that stands between two characters
other than white space.  Byte-level tokenizers never join text across such a
place, so whatever they do to a text is what they do to its pieces, one after
the other, and frequent words are worked out once per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any

#: Pieces remembered per Python worker; beyond it the memory is emptied and filled anew.
REMEMBERED_PIECES = 600_000


class PieceMemory:
    """Maps every piece of a text to a value.

    ``compute`` takes a list and returns a value for each entry: a single text
    of any kind, or unseen pieces that each are one space and a word.
    """

    def __init__(self, compute: Callable[[list[str]], Iterable[Any]], size: int = REMEMBERED_PIECES):
        self._compute = compute
        self._size = size
        # Keys leave out the space that precedes the word; None marks words next to white space.
        self._after_space: dict[str, Any] = {}

    def values(self, text: str) -> list[Any]:
        """The values of the text's pieces in order."""
        first, *rest = text.split(" ")
        unseen = set(rest).difference(self._after_space)
        if unseen:
            if len(self._after_space) > self._size:
                self._after_space.clear()
                unseen = set(rest)
            self._learn(unseen)
        values = list(map(self._after_space.__getitem__, rest))
        if None in values or (rest and first and first[-1].isspace()):
            return list(self._compute([text]))  # runs of white space: taken as a whole
        return [*self._compute([first]), *values]

    def prepare(self, texts: list[str]) -> None:
        """Work out the unseen pieces of several texts in one call of ``compute``, which pays where it handles many at once."""
        words = set().union(*(text.split(" ")[1:] for text in texts))
        unseen = words.difference(self._after_space)
        if len(self._after_space) + len(unseen) > self._size:
            self._after_space.clear()
            unseen = words
        self._learn(unseen)

    def _learn(self, words: set[str]) -> None:
        whole = [w for w in words if w and not w[0].isspace() and not w[-1].isspace()]
        self._after_space.update(dict.fromkeys(words))
        if whole:
            self._after_space.update(zip(whole, self._compute([" " + w for w in whole]), strict=True))
