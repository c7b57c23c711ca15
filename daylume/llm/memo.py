"""A bounded cache for per-word computations."""

from collections.abc import Callable

# Longer words are not cached: they rarely recur, and would make memory usage depend on the input text.
MAX_WORD_LENGTH = 64

# The cache is cleared after this many eviction rounds, in case the language of the input has changed.
MAX_EVICTIONS_BEFORE_CLEAR = 64


class WordCache(dict):
    """Memoizes ``compute(word)``. When full, evicts the newest 25% of entries, since frequent words appear early."""

    def __init__(self, compute: Callable[[bytes], object], capacity: int):
        super().__init__()
        self._compute = compute
        self._capacity = capacity
        self._trims = 0

    def __missing__(self, word: bytes):
        value = self._compute(word)
        if len(self) >= self._capacity:
            self._trim()
        if len(word) <= MAX_WORD_LENGTH:
            self[word] = value
        return value

    def _trim(self) -> None:
        self._trims += 1
        target_size = (
            self._capacity * 3 // 4 if self._trims % MAX_EVICTIONS_BEFORE_CLEAR else 0
        )
        while len(self) > target_size:
            self.popitem()
