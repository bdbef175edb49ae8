"""Shingle sets and MinHash signatures for tensored LSH banding (Andoni and Indyk 2006; Christiani 2019).

Standard banding computes a separate band of minhashes for each of its L hash tables. Here each document has m small
groups of minhashes, each hashed into a *half key*, and every pair of half keys forms the key for one table. This gives
L = m (m - 1) / 2 tables while the number of minhashes grows with the square root of L.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import xxhash

from tallygrove.functions.draws import DEFAULT_SEED

HASHES_PER_HALF = 3

# An odd multiplier with well-mixed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_BATCH_SIZE = 2048


def compute_shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's ``width``-word shingles.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than ``width`` words
    forms a single shingle, and a text without words has none.
    """
    words = text.lower().split()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    if not words:
        return word_hashes.view(np.int64)
    n_shingles = max(1, len(words) - width + 1)
    columns = [
        word_hashes[offset : offset + n_shingles]
        for offset in range(min(width, len(words)))
    ]
    shingles = np.sort(_combine_hashes(columns).view(np.int64))
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def miss_probability(similarity: float, n_half_keys: int) -> float:
    """Return the probability that two sets with this Jaccard similarity share no LSH bucket.

    This happens when fewer than two of their half keys match.
    """
    p_match = similarity**HASHES_PER_HALF
    return (1 - p_match) ** n_half_keys + n_half_keys * p_match * (1 - p_match) ** (
        n_half_keys - 1
    )


@dataclass(frozen=True)
class TensoredMinHash:
    """A MinHash family of seeded permutations of the 64-bit integers, with :data:`HASHES_PER_HALF` per half key."""

    multipliers: np.ndarray

    @classmethod
    def for_threshold(
        cls, threshold: float, miss_rate: float, seed: int = DEFAULT_SEED
    ) -> TensoredMinHash:
        """Build a family with the fewest half keys whose false negative rate at ``threshold`` is at most ``miss_rate``."""
        if not (0 < threshold <= 1 and miss_rate > 0):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and the miss rate above 0"
            )
        n_half_keys = next(
            n for n in count(2) if miss_probability(threshold, n) <= miss_rate
        )
        random_values = np.random.default_rng(seed).integers(
            2**64, size=n_half_keys * HASHES_PER_HALF, dtype=np.uint64
        )
        return cls(random_values | np.uint64(1))

    def half_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return the half keys for a set of shingle hashes, or an empty array if the set is empty."""
        if not len(shingles):
            return shingles
        minhashes = np.full(len(self.multipliers), np.iinfo(np.uint64).max)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = np.outer(
                self.multipliers,
                shingles[start : start + _SHINGLE_BATCH_SIZE].view(np.uint64),
            )
            minhashes = np.minimum(minhashes, permuted.min(axis=1))
        return _combine_hashes(list(minhashes.reshape(HASHES_PER_HALF, -1))).view(
            np.int64
        )


def shares_lsh_bucket(half_keys: np.ndarray, other_half_keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the rows in ``other_half_keys`` that share an LSH bucket with ``half_keys``."""
    return np.count_nonzero(other_half_keys == half_keys, axis=1) >= 2


def _combine_hashes(columns: list[np.ndarray]) -> np.ndarray:
    """Combine the columns into one hash per row. The result depends on column order."""
    combined = np.zeros_like(columns[0])
    for column in columns:
        combined += column
        combined *= _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(32)
    return combined
