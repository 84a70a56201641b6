"""N-gram hashing and smoothed probability estimation for a block of texts."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from forecastframe.llm.kernels.bloom import expected_count, hash_keys
from forecastframe.llm.kernels.packing import pack_binary, run_bounds

# Boundary token added to the start and end of every text. No word can equal it.
END = b"\n"
# The estimate from a context seen c times has weight INTERPOLATION_WEIGHT * c / (c + HALF_WEIGHT_COUNT).
INTERPOLATION_WEIGHT = 0.6
HALF_WEIGHT_COUNT = 8.0


class Ngrams:
    """The hashed n-gram keys of a block of texts, indexed by token position.

    Tokens are the words, ASCII-lowercased, followed by one end token. Unigram keys are even and
    higher-order keys are odd.
    """

    def __init__(self, texts: Iterable[bytes], order: int):
        hashes_per_text = [
            np.fromiter(
                map(xxh3_64_intdigest, [END, *text.lower().split(), END]), np.uint64
            )
            for text in texts
        ]
        lengths = np.array([len(hashes) for hashes in hashes_per_text])
        self.n_tokens = lengths - 1
        self.starts = np.cumsum(lengths) - lengths
        tokens = np.concatenate(hashes_per_text) & ~np.uint64(1)
        self.place = np.arange(len(tokens)) - np.repeat(self.starts, lengths)

        grams = [tokens]
        while len(grams) < order:
            grams.append(
                hash_keys(hash_keys(np.roll(grams[-1], 1)) + tokens) | np.uint64(1)
            )
        self._grams = np.stack(grams)
        self._whole = self.place >= np.arange(order)[:, None]

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct keys and their counts, excluding start-of-text unigrams."""
        return np.unique(
            self._grams[self._whole & (self.place > 0)], return_counts=True
        )

    def index(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted distinct keys and their indices by n-gram order and end position.

        The index is -1 where the n-gram would extend past the start of its text.
        """
        keys, inverse = np.unique(self._grams[self._whole], return_inverse=True)
        key_indices = np.full(self._grams.shape, -1)
        key_indices[self._whole] = inverse
        return keys, key_indices

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-position ``values`` over the tokens of each text."""
        return np.add.reduceat(np.where(self.place > 0, values, 0), self.starts)


def interpolate(
    levels: np.ndarray, key_indices: np.ndarray, unigram_mass: float
) -> np.ndarray:
    """Estimate the probability of each token from the quantised n-gram counts.

    Starts from add-one smoothed unigrams and interpolates each higher order, weighted by its
    context count (Jelinek and Mercer 1980). An n-gram's count is capped at those of its prefix and
    suffix, which removes most overestimates caused by Bloom filter false positives.
    """
    estimated_counts = expected_count(levels)
    ngram_counts = estimated_counts[key_indices[0]]
    probs = np.minimum((ngram_counts + 1) / unigram_mass, 1)
    for indices in key_indices[1:]:
        context_counts = np.where(indices >= 0, np.roll(ngram_counts, 1), 0)
        ngram_counts = np.minimum(
            estimated_counts[indices], np.minimum(context_counts, ngram_counts)
        )
        probs += (
            INTERPOLATION_WEIGHT
            * (ngram_counts - context_counts * probs)
            / (context_counts + HALF_WEIGHT_COUNT)
        )
    return probs


def shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return each key's shard id. Shards are equal key ranges, so sorted keys give sorted ids."""
    return ((keys >> 32) * np.uint64(n_shards) >> 32).view(np.int64)


def group_by_shard(
    keys: np.ndarray, n_shards: int, **value_columns: np.ndarray
) -> pa.RecordBatch:
    """Pack the sorted ``keys`` and their aligned ``value_columns`` into one row per shard."""
    shards = shard_ids(keys, n_shards)
    bounds = run_bounds(shards)
    packed = {
        name: pack_binary(values, bounds)
        for name, values in {"keys": keys, **value_columns}.items()
    }
    return pa.record_batch({"shard": shards[bounds[:-1]], **packed})
