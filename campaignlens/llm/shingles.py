"""Word shingles and SuperMinHash signatures, computed a batch of texts at a time.

Words are maximal runs of characters other than ASCII white space, lower-cased for A-Z
only. A text's shingle set holds each distinct run of ``width`` words once, as a 64-bit
hash; a text with fewer words has its whole word sequence as the only shingle, and a text
without words has the empty set.
"""

from __future__ import annotations

import numpy as np
import xxhash

MASK = (1 << 64) - 1
FRACTION = 22  # bits of a signature value below its visit rank


class WordHashes(dict):
    """Word to 64-bit hash, remembered for at most ``limit`` words."""

    def __init__(self, limit: int = 1 << 19):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers in which every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes, words: WordHashes, width: int = 5) -> np.ndarray:
    """Sorted distinct shingle hashes of one UTF-8 text."""
    tokens = text.lower().split()  # of bytes: A-Z only, and ASCII white space only
    if not tokens:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(words.__getitem__, tokens), np.uint64, len(tokens))
    size = min(width, len(tokens))
    rolled = np.full(len(tokens) - size + 1, size, np.uint64)
    for k in range(size):
        rolled = mix(rolled + hashes[k : k + len(rolled)])
    rolled.sort()
    return rolled[np.concatenate(([True], rolled[1:] != rolled[:-1]))]


def superminhash(sets: list[np.ndarray], size: int = 128) -> np.ndarray:
    """SuperMinHash signatures of non-empty sets, one row of ``size`` 32-bit values each.

    Every element visits all ``size`` positions in an order of its own, adding the rank of
    the visit to a random fraction, and each position keeps the smallest value it saw. An
    element thus competes with a low value at one position and higher ones elsewhere, which
    makes positions negatively correlated and the estimate of the similarity more precise
    than with independent permutations. After visit ``j`` all later values are above
    ``j + 1``, so a set leaves as soon as each of its positions holds less. ``size`` must
    be a power of two below 1,024: an element's order is start + rank * odd step, modulo ``size``.
    """
    bits = size.bit_length() - 1
    best = np.full((len(sets), size), (size + 1) << FRACTION, np.uint32)
    flat = best.reshape(-1)
    lengths = np.fromiter(map(len, sets), np.int64, len(sets))
    element = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), lengths)
    order = mix(element ^ np.uint64(0x9E3779B97F4A7C15))
    start, step = order & np.uint64(size - 1), (order >> np.uint64(bits)) | np.uint64(1)
    for rank in range(size):
        noise = mix(element + np.uint64((rank + 1) * 0xD1342543DE82EF95 & MASK)) >> np.uint64(64 - FRACTION)
        at = owner * size + ((start + np.uint64(rank) * step) & np.uint64(size - 1)).astype(np.int64)
        np.minimum.at(flat, at, (noise + np.uint64(rank << FRACTION)).astype(np.uint32))
        open_sets = best.max(axis=1) >= (rank + 1) << FRACTION
        if not open_sets.any():
            break
        stay = open_sets[owner]
        if not stay.all():
            element, owner, start, step = element[stay], owner[stay], start[stay], step[stay]
    return best
