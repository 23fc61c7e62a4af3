"""Words of tokenizers: a bounded memory of what a slow function gives for each word."""

from __future__ import annotations

from collections.abc import Callable, Iterable

# Words remembered in each of two generations, and the longest of them.
KNOWN_WORDS, KNOWN_LENGTH = 150_000, 64


def printable_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable characters of Latin-1 stand for themselves, U+0100 and following for the other bytes.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordCache:
    """Values of words by ``find``, which takes a list of words and gives their values in order.

    When one generation of words is full, the one before it is forgotten, so words that
    keep coming stay known.
    """

    def __init__(self, find: Callable[[list], Iterable]):
        self.find = find
        self.recent: dict = {}
        self.older: dict = {}
        self.long: list = []

    def values(self, words: set) -> dict:
        """A mapping that holds all of ``words``, valid until the next call."""
        for word in self.long:
            del self.recent[word]
        if len(self.recent) + len(words) > KNOWN_WORDS:
            self.older, self.recent = self.recent, {}
        missing = words - self.recent.keys()
        self.long = [w for w in missing if len(w) > KNOWN_LENGTH]
        known = missing & self.older.keys()
        self.recent.update((w, self.older[w]) for w in known)
        new = list(missing - known)
        for at in range(0, len(new), 4096):
            self.recent.update(zip(new[at : at + 4096], self.find(new[at : at + 4096])))
        return self.recent
