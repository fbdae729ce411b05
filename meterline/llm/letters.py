"""Texts as arrays of letters, and hashes of their character n-grams, in numpy."""

from __future__ import annotations

from functools import cache

import numpy as np

#: Odd multipliers: one for each place of an n-gram.
_WEIGHTS = (np.random.default_rng(11).integers(1, 1 << 31, 32, np.uint32) << np.uint32(1)) | np.uint32(1)


@cache
def _lower_letters() -> np.ndarray:
    """The lower-case letter of every code point, 0 for all that are no letters."""
    lower = (chr(c).lower() if chr(c).isalpha() else "\0" for c in range(0x110000))
    return np.fromiter((ord(x[0]) for x in lower), np.uint32, 0x110000)


def letters(text: str | None) -> np.ndarray:
    """Code points of a text's letters in lower case, with one 0 before, between and after words.

    A word is a run of letters. Null, empty and letterless texts give an empty array.
    """
    codes = _lower_letters()[np.frombuffer((text or "").encode("utf-32-le"), np.uint32)]
    kept = np.zeros(len(codes) + 2, bool)
    kept[1:-1] = codes != 0
    if not kept.any():
        return np.empty(0, np.uint32)
    kept[1:] |= kept[:-1]
    return np.concatenate([np.zeros(1, np.uint32), np.append(codes, np.uint32(0))[kept[1:]]])


def gram_hashes(codes: np.ndarray, longest: int, shortest: int | None = None) -> dict[int, np.ndarray]:
    """For each length a 32-bit hash of every run of so many codes."""
    found = {}
    total = np.full(len(codes), 1, np.uint32)
    for n in range(1, longest + 1):
        total = total[: max(len(codes) - n + 1, 0)] + codes[n - 1 :] * _WEIGHTS[n]
        if n >= (shortest or longest):
            found[n] = total ^ (total >> np.uint32(15))
    return found
