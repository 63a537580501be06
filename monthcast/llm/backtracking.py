"""Byte-pair encoding (BPE) of a single word by backtracking, without replaying its merges.

A token sequence is the BPE encoding of its text if and only if re-encoding each adjacent pair from
its characters yields the same two tokens (van Antwerpen and Neubeck 2024). Only one such sequence
ends at any given position, so a failed position never needs to be retried.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping
from math import inf
from operator import add

import ahocorasick

_MAX_CACHE_ENTRIES = 1 << 19


class BoundedCache(dict):
    """A memoization cache that is cleared when full, so hits have no eviction overhead."""

    def __init__(self, function: Callable) -> None:
        super().__init__()
        self._function = function

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        result = self[key] = self._function(key)
        return result


class BacktrackingEncoder:
    """A BPE tokenizer for a vocabulary in which higher-scoring tokens merge first."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        self._scores = scores
        self._automaton = ahocorasick.Automaton()
        for token in scores:
            if len(token) > 1:
                self._automaton.add_word(token, (len(token) - 1, token))
        self._automaton.make_automaton()
        self._compatible = BoundedCache(self._stay_apart)

    def split(self, word: str) -> list[str]:
        """Split a word into tokens. Each out-of-vocabulary character becomes its own token."""
        longest_matches = list(word)
        for last_index, (offset, token) in self._automaton.iter(word):
            longest_matches[last_index - offset] = token

        compatible = self._compatible
        word_length = len(word)
        failed_bitmap = bytearray((word_length >> 3) + 1)
        tokens = [""]
        position = 0
        token = longest_matches[0]
        while True:
            end = position + len(token)
            if (
                not failed_bitmap[end >> 3] >> (end & 7) & 1
                and compatible[tokens[-1], token]
            ):
                tokens.append(token)
                if end == word_length:
                    return tokens[1:]
                position, token = end, longest_matches[end]
                continue
            while len(token) == 1:
                failed_bitmap[position >> 3] |= 1 << (position & 7)
                token = tokens.pop()
                position -= len(token)
            token = token[:-1]
            while token not in self._scores and len(token) > 1:
                token = token[:-1]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Return whether re-encoding a pair yields the same tokens. The left one may be empty."""
        (left, right), get_score = pair, self._scores.get
        tokens = list(left + right)
        merge_scores = [
            get_score(merged, -inf) for merged in map(add, tokens, tokens[1:])
        ]
        while merge_scores and (best_score := max(merge_scores)) > -inf:
            index = merge_scores.index(best_score)
            tokens[index] += tokens.pop(index + 1)
            del merge_scores[index]
            if index > 0:
                merge_scores[index - 1] = get_score(
                    tokens[index - 1] + tokens[index], -inf
                )
            if index < len(merge_scores):
                merge_scores[index] = get_score(tokens[index] + tokens[index + 1], -inf)
        return tokens == ([left, right] if left else [right])
