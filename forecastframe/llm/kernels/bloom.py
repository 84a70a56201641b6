"""A log-frequency Bloom filter (Talbot and Osborne 2007) over 64-bit keys.

A count c is quantised to the level 1 + floor(log2 c) and encoded in unary by inserting the pairs
(key, 1) to (key, level). A lookup probes successive levels until one is absent, so a level is
never underestimated, and is overestimated by d with probability about 0.02 ** d.
"""

from itertools import count

import numpy as np

BITS_PER_ENTRY = 8
N_HASHES = 5
_MIN_BYTES = 64
# The increment and the multipliers of the SplitMix64 generator.
_STEP = 0x9E3779B97F4A7C15
_FIRST = 0xBF58476D1CE4E5B9
_SECOND = 0x94D049BB133111EB


def hash_keys(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit keys with the bijective SplitMix64 mixing function."""
    keys = (keys ^ (keys >> 30)) * np.uint64(_FIRST)
    keys = (keys ^ (keys >> 27)) * np.uint64(_SECOND)
    return keys ^ (keys >> 31)


def quantise_counts(counts: np.ndarray) -> np.ndarray:
    """Quantise each count c to the level 1 + floor(log2 c)."""
    return np.frexp(counts)[1]


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter for the distinct ``keys``, sized for their counts, and return its bytes."""
    levels = quantise_counts(counts)
    n_bytes = max(_MIN_BYTES, int(levels.sum()) * BITS_PER_ENTRY // 8)
    bits = np.zeros(8 * n_bytes, bool)
    for level in range(1, levels.max(initial=0) + 1):
        mask = levels >= level
        keys, levels = keys[mask], levels[mask]
        hashes = _hash_entries(keys, level)
        for probe in range(N_HASHES):
            bits[_bit_index(hashes, probe, np.uint64(len(bits)))] = True
    return np.packbits(bits, bitorder="little")


def read_levels(
    filters: np.ndarray, starts: np.ndarray, ends: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Look up each key's level in the filter at its byte range of ``filters``; 0 means absent."""
    levels = np.zeros(len(keys), np.uint8)
    n_bits = (8 * (ends - starts)).astype(np.uint64)
    active = np.flatnonzero(n_bits)
    for level in count(1):
        hashes = _hash_entries(keys[active], level)
        start = starts[active]
        size = n_bits[active]
        found = np.ones(len(active), np.uint8)
        for probe in range(N_HASHES):
            bit = _bit_index(hashes, probe, size)
            found &= filters[start + (bit >> 3)] >> (bit & 7).astype(np.uint8)
        active = active[found.view(bool)]
        if not len(active):
            return levels
        levels[active] = level


def expected_count(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of the count range that each level represents."""
    return np.where(levels > 0, 0.75 * np.exp2(levels, dtype=float) - 0.5, 0.0)


def _hash_entries(keys: np.ndarray, level: int) -> np.ndarray:
    return hash_keys(keys + np.uint64(level * _STEP % 2**64))


def _bit_index(hashes: np.ndarray, probe: int, n_bits: np.ndarray) -> np.ndarray:
    """Compute bit indices by double hashing each hash's two halves, scaled to the filter size."""
    position = (hashes + probe * (hashes << 32)) >> 32
    return (position * n_bits >> 32).view(np.int64)
