"""Word shingles of whole texts as sorted arrays of 64-bit hashes, computed with numpy.

Words are runs of bytes other than space and \\t\\n\\v\\f\\r, with A-Z lower-cased. A word's hash is a
polynomial in its bytes, taken for all words at once from prefix sums modulo 2**64; a shingle's
hash mixes its words' hashes by position. Equal shingles always get equal hashes; different ones
collide with probability of about 2**-60.
"""

from __future__ import annotations

import numpy as np

_random = np.random.Generator(np.random.PCG64(7))
_BYTE_VALUES = _random.integers(0, 2**64, 256, dtype=np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z count as a-z
_PLACE_VALUES = _random.integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i for i < size, kept and grown between calls."""
    if len(_powers["up"]) < size:
        for name, factor in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(2 * size, factor, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def word_hashes(text: str) -> np.ndarray:
    """One hash per word of the text, in order."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    if not len(raw):
        return np.empty(0, np.uint64)
    space = np.concatenate(([True], _IS_SPACE[raw], [True]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _power_tables(len(raw))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[raw] * up[:len(raw)])))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's shingles of `words` words.

    A text with fewer words is one shingle; null and wordless texts have none.
    """
    hashes = word_hashes(text or "")
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    count = len(hashes) - size + 1
    total = np.full(count, size, np.uint64)
    for place in range(size):
        total += hashes[place:place + count] * _PLACE_VALUES[place]
    total = mix(total)
    total.sort()
    return total[np.concatenate(([True], total[1:] != total[:-1]))]
