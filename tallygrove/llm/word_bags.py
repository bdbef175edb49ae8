"""Bag-of-words representation of texts, including words that were split up to evade a filter."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    replace,
    transform,
)

from tallygrove.llm.batches import CHUNK_BYTES, chunk_by_size, sanitize_text
from tallygrove.llm.string_kernel import MAX_WORD_CHARS

NO_WORD = -1

_SPELLED_OUT_PATTERN = r"(?<![\p{L}\p{N}])\p{L}(?: \p{L}(?![\p{L}\p{N}])){2,}+"
_FRAGMENT_PATTERN = re.compile(r"[^\W_]+")


def normalise_text(text: Column | str) -> Column:
    """Lowercase the text and append the joined form of each spelled-out word, such as ``fool`` for ``f o o l``."""
    spelled_out_words = regexp_extract_all(
        sanitize_text(text), lit(_SPELLED_OUT_PATTERN), 0
    )
    joined_words = transform(
        spelled_out_words, lambda letters: replace(letters, lit(" "))
    )
    return lower(concat_ws(" ", sanitize_text(text), joined_words))


def readings(token: str) -> list[str]:
    """Return the candidate words for a token: each alphanumeric run, plus their concatenation.

    Words too long for the kernel are split into overlapping windows.
    """
    words = _FRAGMENT_PATTERN.findall(token)
    if len(words) > 1:
        words.append("".join(words))
    if len(token) <= MAX_WORD_CHARS:
        return words
    stride = MAX_WORD_CHARS // 2
    return [
        word[start : start + MAX_WORD_CHARS]
        for word in words
        for start in range(0, max(1, len(word) - stride), stride)
    ]


class WordBags:
    """The vocabulary (``words``) of a batch of texts, with a mapping from each text to its words."""

    def __init__(self, texts: pa.Array):
        token_to_id = defaultdict(count().__next__)
        token_ids = [np.empty(0, np.int32)]
        n_tokens = []
        for chunk in chunk_by_size(pc.binary_length(texts), 4 * CHUNK_BYTES):
            token_lists = pc.utf8_split_whitespace(texts[chunk])
            encoded = token_lists.flatten().dictionary_encode()
            global_ids = np.fromiter(
                map(token_to_id.__getitem__, encoded.dictionary.to_pylist()), np.int32
            )
            token_ids.append(global_ids[encoded.indices.to_numpy()])
            n_tokens += pc.list_value_length(token_lists).to_pylist()
        self._token_ids = np.concatenate(token_ids)
        self.n_tokens = np.array(n_tokens, np.int64)

        word_to_id = defaultdict(count().__next__)
        word_ids = []
        n_words = []
        for words in map(readings, token_to_id):
            word_ids += map(word_to_id.__getitem__, words)
            n_words.append(len(words))
        self._word_ids = np.array(word_ids, np.int32)
        self._n_words = np.array(n_words, np.int64)
        self.words = list(word_to_id)

    def highest(self, values: np.ndarray) -> np.ndarray:
        """Return the index of each text's highest-valued word, or :data:`NO_WORD` if the text has no words."""
        sort_order = np.argsort(values, kind="stable")
        word_ranks = np.empty(len(values), np.int32)
        word_ranks[sort_order] = np.arange(len(values))
        token_ranks = _reduce_groups(
            np.maximum, word_ranks[self._word_ids], self._n_words, NO_WORD
        )
        return np.append(sort_order, NO_WORD)[
            _reduce_groups(
                np.maximum, token_ranks[self._token_ids], self.n_tokens, NO_WORD
            )
        ]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the token values of each text, where a token's value is the maximum over its candidate words."""
        token_values = _reduce_groups(
            np.maximum, values[self._word_ids], self._n_words, 0
        )
        return _reduce_groups(np.add, token_values[self._token_ids], self.n_tokens, 0)

    def occurrences(self) -> Counter:
        """Count the occurrences of each word across all texts."""
        token_counts = np.bincount(self._token_ids, minlength=len(self._n_words))
        return Counter(
            dict(
                zip(
                    self.words,
                    np.bincount(
                        self._word_ids, np.repeat(token_counts, self._n_words)
                    ).tolist(),
                )
            )
        )


def _reduce_groups(
    ufunc: np.ufunc, values: np.ndarray, sizes: np.ndarray, fill_value: int
) -> np.ndarray:
    """Reduce consecutive groups of the given sizes, using ``fill_value`` for empty groups."""
    reduced = np.full(len(sizes), fill_value, values.dtype)
    if len(values):
        reduced[sizes > 0] = ufunc.reduceat(
            values, (np.cumsum(sizes) - sizes)[sizes > 0]
        )
    return reduced
