"""Word shingles of whole texts and their circulant MinHash signatures, in numpy.

Words are runs of characters other than ASCII white space, with A-Z in lower case. A text's
set holds the hashes of its distinct five-word shingles; a shorter text counts as one
shingle, and a text without words has an empty set.

Circulant MinHash needs two permutations however many coordinates a signature has: the first
spreads the shingles over ``SPACE`` places, the second is a table that is shifted by one
place for each further coordinate. The coordinates of one shingle therefore lie side by side
in the table, and the elementwise minimum of such slices tells which place comes first for each
coordinate. The smallest hash in that place is the coordinate, so texts with far more shingles than
places have unlike signatures too.
"""

from __future__ import annotations

import numpy as np
import xxhash

WORDS = 5
SPACE = 1 << 16
BANDS, ROWS = 32, 4
COORDINATES = BANDS * ROWS
_CHUNK = 1 << 13


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective mix of unsigned 64-bit numbers that spreads every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_WEIGHTS = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingle_set(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted distinct shingle hashes of a whole text (None: empty)."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    width = min(words, len(h))
    total = np.full(len(h) - width + 1, width, np.uint64)
    for k in range(width):
        total += h[k : len(h) - width + 1 + k] * _WEIGHTS[k]
    return np.unique(mix(total))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the Jaccard similarity of two non-empty sets is at least ``percent``."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


class CirculantMinHash:
    """Signatures and band keys from two permutations."""

    def __init__(self, bands: int = BANDS, rows: int = ROWS, seed: int = 7):
        self.bands, self.rows = bands, rows
        table = np.random.default_rng(seed).permutation(SPACE).astype(np.uint16)
        around = np.concatenate([table, table[: bands * rows - 1]])
        self.shifted = np.lib.stride_tricks.sliding_window_view(around, bands * rows).copy()
        self.place_of = np.argsort(table)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """One coordinate per shift of the second permutation (shingles: sorted, not empty)."""
        places = (shingles >> np.uint64(48)).astype(np.int64)
        least = np.flatnonzero(np.diff(places, prepend=-1))  # the smallest hash of every place
        places = places[least]
        parts = [np.take(self.shifted, places[i : i + _CHUNK], axis=0).min(axis=0) for i in range(0, len(places), _CHUNK)]
        first = (self.place_of[np.minimum.reduce(parts)] - np.arange(self.bands * self.rows)) % SPACE
        return shingles[least[np.searchsorted(places, first)]]

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """One signed 64-bit key per band; equal keys make two texts candidates."""
        rows = self.signature(shingles).reshape(self.bands, self.rows)
        total = np.arange(1, self.bands + 1, dtype=np.uint64)
        for k in range(self.rows):
            total = mix(total + rows[:, k] * _WEIGHTS[k])
        return total.view(np.int64)
