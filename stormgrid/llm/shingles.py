"""Word shingles of whole texts as 64-bit hashes, for a batch of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from stormgrid.llm.texts import flat

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, in which every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of all texts, with A-Z in lower case, and the text each belongs to.

    Words are split at the ASCII space and the control characters 9 to 13 alone.
    """
    data, starts, _ = flat(texts)
    space = _SPACE[data]
    word, end = np.flatnonzero(space[:-1] & ~space[1:]) + 1, np.flatnonzero(~space[:-1] & space[1:]) + 1
    # A word's hash is a polynomial in its bytes: a difference of running sums, moved to the word's start.
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * _powers(BASE, len(data)), dtype=np.uint64)))
    back = _powers(pow(BASE, -1, 1 << 64), len(data))
    return mix((sums[end] - sums[word]) * back[word]), np.searchsorted(starts, word, "right") - 1


def shingle_sets(texts: pa.Array, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, sorted within it, and the number each text has.

    A text with fewer words than a shingle has its whole sequence as the only one; a text
    without words has none.
    """
    word, text = word_hashes(texts)
    count = np.bincount(text, minlength=len(texts))
    first = np.cumsum(count) - count
    take = np.minimum(count, words)  # words that each shingle of a text has
    owner = np.repeat(np.arange(len(texts)), np.maximum(count - words + 1, np.minimum(count, 1)))
    begin = first[owner] + np.arange(len(owner)) - np.searchsorted(owner, owner)
    out = take[owner].astype(np.uint64)
    for k in range(words):
        more = k < take[owner]
        out = np.where(more, mix(out * np.uint64(BASE) + word[np.minimum(begin + k, max(len(word) - 1, 0))]), out) if len(word) else out
    order = np.lexsort((out, owner))
    out, owner = out[order], owner[order]
    new = np.ones(len(out), bool)
    new[1:] = (out[1:] != out[:-1]) | (owner[1:] != owner[:-1])
    return out[new], np.bincount(owner[new], minlength=len(texts))
