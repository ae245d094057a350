"""Hashes of all words of a block of text at once, with numpy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE, BASE_INVERSE = 0x9E3779B97F4A7C15, pow(0x9E3779B97F4A7C15, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)

# Words up to white space, and words of letters and digits only (every non-ASCII byte counts).
WORD_SIGNS = np.ones(256, dtype=bool)
WORD_SIGNS[[9, 10, 11, 12, 13, 32]] = False
LETTERS_AND_DIGITS = np.zeros(256, dtype=bool)
LETTERS_AND_DIGITS[48:58] = LETTERS_AND_DIGITS[97:123] = LETTERS_AND_DIGITS[128:] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, dtype=np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def word_hashes(data: bytes, signs_of_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the words of a text, A-Z in lower case, and the position of each in it.

    ``signs_of_words`` tells for each byte value whether it belongs to words.

    A word's hash is its slice of one running polynomial sum, moved back to exponent zero.
    """
    signs = np.frombuffer(b" " + data.lower() + b" ", dtype=np.uint8)
    inside = signs_of_words[signs]
    edge = np.diff(inside.astype(np.int8))
    starts, ends = np.flatnonzero(edge == 1) + 1, np.flatnonzero(edge == -1) + 1
    room = 1 << max(20, int(len(signs)).bit_length())
    total = np.append(np.uint64(0), np.cumsum(BYTE_VALUES[signs] * powers(BASE, room)[:len(signs)]))
    return mix((total[ends] - total[starts]) * powers(BASE_INVERSE, room)[starts]), starts - 1
