"""Gap-weighted subsequence kernel for words (Lodhi, Saunders, Shawe-Taylor, Cristianini and Watkins 2002).

Each word is padded with start and end markers and has one feature per three-character subsequence. Every occurrence
contributes, discounted by ``decay`` for each skipped character, so ``stuxpid`` remains similar to ``stupid``. Feature
vectors are normalised to unit length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, combinations

import numpy as np

MAX_WORD_CHARS = 24

# Two symbols are reserved for the markers, most map to one character each, and the rest are out-of-alphabet buckets.
_N_SYMBOLS = 128
_N_SHARED_SYMBOLS = 32
_START, _END = _N_SYMBOLS - 2, _N_SYMBOLS - 1
_MAX_CELLS_PER_BATCH = 2**19


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel for words of 1 to :data:`MAX_WORD_CHARS` characters. Only ``alphabet`` characters get unique symbols."""

    alphabet: str
    decay: float

    @classmethod
    def for_words(cls, words: Iterable[str], decay: float) -> SubsequenceKernel:
        """Create a kernel whose alphabet consists of the most frequent characters in ``words``."""
        most_common = Counter(chain.from_iterable(words)).most_common(
            _START - _N_SHARED_SYMBOLS
        )
        return cls("".join(character for character, _ in most_common), decay)

    def between(self, words: Sequence[str], landmarks: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between ``words`` (rows) and ``landmarks`` (columns)."""
        batches = list(self._features(landmarks))
        landmark_codes = np.unique(
            np.concatenate([codes.ravel() for _, codes, _, _ in batches])
        )
        code_to_row = np.full(_N_SYMBOLS**3, len(landmark_codes), np.int32)
        code_to_row[landmark_codes] = np.arange(len(landmark_codes))
        features = np.zeros((len(landmark_codes) + 1, len(landmarks)), np.float32)
        for indices, codes, weights, norms in batches:
            np.add.at(
                features, (code_to_row[codes], indices), np.outer(weights, 1 / norms)
            )

        kernel_matrix = np.empty((len(words), len(landmarks)), np.float32)
        for indices, codes, weights, norms in self._features(words):
            for index, rows, norm in zip(
                indices, code_to_row[codes.T], norms, strict=True
            ):
                in_landmarks = rows < len(landmark_codes)
                kernel_matrix[index] = (
                    weights[in_landmarks] @ features[rows[in_landmarks]] / norm
                )
        return kernel_matrix

    def combine(self, landmarks: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Sum the weighted landmarks into one feature table, making scoring cost independent of the landmark count."""
        table = np.zeros(_N_SYMBOLS**3, np.float32)
        for indices, codes, weights, norms in self._features(landmarks):
            np.add.at(
                table,
                codes,
                np.outer(weights, coefficients[indices] / norms).astype(np.float32),
            )
        return table

    def apply(self, table: np.ndarray, words: Sequence[str]) -> np.ndarray:
        """Score each word as the weighted sum of its kernel values against the landmarks combined in ``table``."""
        scores = np.empty(len(words))
        for indices, codes, weights, norms in self._features(words):
            scores[indices] = weights @ table.take(codes) / norms
        return scores

    def _features(self, words: Sequence[str]) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield indices, subsequence codes (one column per word), weights and norms per batch of equal-length words."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbol_lookup = np.resize(
            np.arange(_N_SHARED_SYMBOLS, dtype=np.uint8), 0x110000
        )
        symbol_lookup[list(map(ord, self.alphabet))] = _N_SHARED_SYMBOLS + np.arange(
            len(self.alphabet)
        )
        for length in np.unique(lengths).tolist():
            first, second, third = np.array(list(combinations(range(length + 2), 3))).T
            weights = (self.decay ** (third - first - 2)).astype(np.float32)
            same_length = np.flatnonzero(lengths == length)
            for indices in np.array_split(
                same_length, 1 + len(same_length) * len(weights) // _MAX_CELLS_PER_BATCH
            ):
                code_points = np.frombuffer(
                    "".join([words[i] for i in indices.tolist()]).encode("utf-32-le"),
                    "<u4",
                )
                symbols = np.empty((length + 2, len(indices)), np.int32)
                symbols[0], symbols[1:-1], symbols[-1] = (
                    _START,
                    symbol_lookup[code_points].reshape(-1, length).T,
                    _END,
                )
                codes = (
                    (symbols * _N_SYMBOLS**2)[first]
                    + (symbols * _N_SYMBOLS)[second]
                    + symbols[third]
                )
                yield indices, codes, weights, self._norms(symbols)

    def _norms(self, symbols: np.ndarray) -> np.ndarray:
        """Compute each word's L2 norm, the square root of its kernel with itself.

        Each match of a middle symbol contributes the product of the gap-weighted matches before and after it.
        """
        positions = np.arange(len(symbols))
        gap_weights = np.tril(
            self.decay ** (positions[:, None] - positions - 1.0), -1
        ).astype(np.float32)
        matches = (symbols[:, None] == symbols).astype(np.float32)
        before, after = (
            weights @ np.tensordot(weights, matches, 1)
            for weights in (gap_weights, gap_weights.T)
        )
        return np.sqrt((before * matches * after).sum(axis=(0, 1)))
