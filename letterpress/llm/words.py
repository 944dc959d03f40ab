"""Words of a text as 64-bit hashes, for the operators that work on word sequences."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

#: Most words whose hashes one Python worker remembers.
CACHED_WORDS = 500_000


class WordHashes(dict):
    """Word (bytes) to 64-bit hash, remembered up to a fixed number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def split_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased; other letters keep their case.

    ``text`` is UTF-8. ``bytes.lower`` and ``bytes.split`` touch ASCII only.
    """
    return text.lower().split()


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(33)
    v *= np.uint64(0xFF51AFD7ED558CCD)
    v ^= v >> np.uint64(33)
    v *= np.uint64(0xC4CEB9FE1A85EC53)
    v ^= v >> np.uint64(33)
    return v
