"""Batch byte-pair encoding (BPE) of words using a depth-first trie traversal.

Removing the last token from a string's encoding leaves the encoding of the remaining prefix. An encoding is therefore
determined by the *last token* of each prefix: the unique token that ends there and is compatible with the preceding
token (van Antwerpen and Neubeck 2024). It is computed once per trie node and shared by all words with that prefix.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

_SINGLE_BYTE = -1
_MAX_CACHE_SIZE = 500_000


class _BoundedCache(dict):
    """A memoisation cache that computes values on first access and is cleared when it reaches its size limit."""

    def __init__(self, function: Callable):
        self.function = function

    def __missing__(self, key):
        if len(self) >= _MAX_CACHE_SIZE:
            self.clear()
        self[key] = value = self.function(key)
        return value


class TrieEncoder:
    """BPE encoder for a byte-level vocabulary, given its token ``ids`` and its ``merges`` in priority order."""

    def __init__(self, ids: Mapping[bytes, int], merges: Sequence[tuple[bytes, bytes]]):
        self.n_ids = max(ids.values()) + 1
        self.lengths = {token_id: len(token) for token, token_id in ids.items()}
        self.ranks = {
            (ids[left], ids[right]): rank for rank, (left, right) in enumerate(merges)
        }
        self.usable = {
            token: token_id for token, token_id in ids.items() if len(token) == 1
        }
        self.made_at = dict.fromkeys(self.usable.values(), _SINGLE_BYTE)
        self.halves = {}
        if len(self.usable) != 256:
            raise ValueError("The vocabulary must have a token for every byte")
        for rank, (left, right) in enumerate(merges):
            merged_id, pair = ids[left + right], (ids[left], ids[right])
            if merged_id in self.made_at or not all(
                token_id in self.made_at for token_id in pair
            ):
                raise ValueError(
                    "Each merge must make a new token out of two earlier ones"
                )
            self.made_at[merged_id], self.halves[merged_id] = rank, pair
            if (
                left in self.usable
                and right in self.usable
                and self._stay_apart(*pair, until=rank)
            ):
                self.usable[left + right] = merged_id

        self.beginnings = {
            token[:end] for token in self.usable for end in range(1, len(token) + 1)
        }
        self.steps = _BoundedCache(self._step)
        self.can_follow = _BoundedCache(
            lambda pair_key: self._stay_apart(
                *divmod(pair_key, self.n_ids), until=len(merges)
            )
        )

    def encode(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, array]]:
        """Yield each distinct word with its token ids, in no particular order."""
        transitions = self.steps
        can_follow = self.can_follow
        lengths = self.lengths
        n_ids = self.n_ids
        # For each prefix of the current path, track its last token and its longest suffix that is a token prefix.
        last_tokens, suffixes = [0], [b""]
        stack = [(0, b"", _build_trie(words))]
        while stack:
            depth, edge, node = stack.pop()
            del last_tokens[depth + 1 :], suffixes[depth + 1 :]
            is_leaf = isinstance(node, bytes)
            for byte in node[depth:] if is_leaf else edge:
                depth += 1
                suffix, candidates = transitions[suffixes[-1], byte]
                for token_id, length in candidates:
                    if (
                        length == depth
                        or can_follow[last_tokens[-length] * n_ids + token_id]
                    ):
                        break
                last_tokens.append(token_id)
                suffixes.append(suffix)
            if is_leaf:
                token_ids = array("i")
                while depth:
                    token_ids.append(last_tokens[depth])
                    depth -= lengths[last_tokens[depth]]
                yield node, token_ids[::-1]
            else:
                stack += [(depth, *branch) for branch in node.items()]

    def _step(
        self, transition: tuple[bytes, int]
    ) -> tuple[bytes, tuple[tuple[int, int], ...]]:
        """Given a suffix and the next byte, return the new suffix and the tokens ending at that byte, longest first."""
        text = transition[0] + bytes([transition[1]])
        suffixes = [text[start:] for start in range(len(text))]
        candidates = tuple(
            (self.usable[suffix], len(suffix))
            for suffix in suffixes
            if suffix in self.usable
        )
        return (
            next(suffix for suffix in suffixes if suffix in self.beginnings),
            candidates,
        )

    def _stay_apart(self, left: int, right: int, until: int) -> bool:
        """Return True if no merge with a rank below ``until`` crosses the boundary between the two tokens.

        Undoes the tokens' merges in reverse order to check every pair that was adjacent at the boundary. Ties in rank
        go to the leftmost merge.
        """
        while self.ranks.get((left, right), until) >= until:
            if self.made_at[left] > self.made_at[right]:
                until = self.made_at[left]
                left = self.halves[left][1]
            elif self.made_at[right] != _SINGLE_BYTE:
                until = self.made_at[right] + 1
                right = self.halves[right][0]
            else:
                return True
        return False


def _build_trie(words: Iterable[bytes]) -> dict:
    """Build a trie of nested dicts keyed by the next byte, with empty bytes marking the end of a word.

    A subtree containing a single word is stored as the word itself.
    """
    root = {}
    for word in words:
        node, depth = root, 0
        while (child := node.setdefault(word[depth : depth + 1], word)) != word:
            if isinstance(child, bytes):
                child = node[word[depth : depth + 1]] = {
                    child[depth + 1 : depth + 2]: child
                }
            node, depth = child, depth + 1
    return root
