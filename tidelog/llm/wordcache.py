"""Results for words, remembered by the process that computes them."""

from __future__ import annotations

from collections.abc import Callable, Iterable

# Words remembered before the older ones are forgotten.
MAX_WORDS = 150_000
# Longer words are computed each time. A text without spaces is one word, and hardly comes again.
MAX_LETTERS = 40


class WordCache(dict):
    """Values of words, computed where they are first asked for.

    Words repeat, so most cost one lookup. When the cache holds ``limit`` words
    it starts afresh, but takes back those that come up again before it is next
    full. This bounds its memory to twice the limit.
    """

    def __init__(self, compute: Callable[[str], object], limit: int = MAX_WORDS):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, word: str):
        if len(word) > MAX_LETTERS:
            return self.compute(word)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        value = self.older.get(word)
        self[word] = value = self.compute(word) if value is None else value
        return value

    def values_of(self, words: Iterable[str]) -> Iterable:
        return map(self.__getitem__, words)
