"""Run-length Burrows-Wheeler (BWT) index over a block of passages (Gagie, Navarro and Prezza 2018).

The index stores one entry per BWT run, so more repetitive blocks produce smaller indexes. The
suffix array is needed only during construction.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from monthcast.llm.batches import lengths_to_offsets, change_mask


class RunIndex(NamedTuple):
    """Run-length encoded BWT with suffix array samples at both ends of each run.

    ``overlaps`` holds the longest common prefix (LCP) length of each run's first suffix and the
    previous run's last suffix. Each passage ends in a unique sentinel above 255, so matches never
    cross passage boundaries.
    """

    symbols: np.ndarray
    lengths: np.ndarray
    first_samples: np.ndarray
    last_samples: np.ndarray
    overlaps: np.ndarray

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each position's LCP length with the previous and next suffix in sorted order.

        The larger of the two is its longest match elsewhere in the block. Adjacent suffixes in a
        run are preceded by the same symbol, so the suffixes one position earlier are also adjacent,
        with an LCP one longer. In text order, a match's end offset therefore stays constant until
        the next sampled position.
        """
        prev_lcp = self._stream(self.first_samples, self.overlaps)
        next_lcp = self._stream(self.last_samples, np.append(self.overlaps[1:], 0))
        return prev_lcp, next_lcp

    def _stream(self, samples: np.ndarray, match_lengths: np.ndarray) -> np.ndarray:
        match_ends = np.zeros(self.lengths.sum(), np.int64)
        match_ends[samples] = samples + match_lengths
        return np.maximum.accumulate(match_ends) - np.arange(len(match_ends))


class _SuffixRanks(NamedTuple):
    """Ranks of all suffixes when sorted by their first ``span`` symbols."""

    span: int
    ranks: np.ndarray


def passage_bounds(passages: Sequence[bytes]) -> np.ndarray:
    """Return passage boundary offsets in the indexed text, including one sentinel per passage."""
    return lengths_to_offsets(np.array([len(passage) + 1 for passage in passages]))


def build_index(passages: Sequence[bytes]) -> RunIndex:
    """Build a run-length BWT index over one or more passages."""
    text = np.frombuffer(b"\0".join(passages) + b"\0", np.uint8).astype(np.uint32)
    text[passage_bounds(passages)[1:] - 1] = 256 + np.arange(len(passages))
    suffix_array, levels = _sort_suffixes(text)
    bwt = text[suffix_array - 1]
    run_starts = np.flatnonzero(change_mask(bwt))
    lengths = np.diff(run_starts, append=len(text))
    first_samples = suffix_array[run_starts]
    last_samples = suffix_array[run_starts + lengths - 1]
    overlaps = np.append(
        0, _common_prefix_lengths(levels, first_samples[1:], last_samples[:-1])
    )
    return RunIndex(bwt[run_starts], lengths, first_samples, last_samples, overlaps)


def _sort_suffixes(text: np.ndarray) -> tuple[np.ndarray, list[_SuffixRanks]]:
    """Build the suffix array and per-level ranks by prefix doubling.

    Each 64-bit sort key packs as many ranks as fit alongside the position.
    """
    size = len(text)
    position_bits = size.bit_length()
    positions = np.arange(size, dtype=np.uint64)
    levels = [_SuffixRanks(1, text)]
    while True:
        span, ranks = levels[-1]
        rank_bits = int(ranks.max()).bit_length()
        ranks_per_key = max(2, (64 - position_bits) // rank_bits)
        keys = ranks.astype(np.uint64)
        for offset in range(span, ranks_per_key * span, span):
            keys <<= np.uint64(rank_bits)
            keys[:-offset] |= ranks[offset:]
        if ranks_per_key * rank_bits + position_bits <= 64:
            packed = np.sort(keys << np.uint64(position_bits) | positions)
            order = (packed & np.uint64((1 << position_bits) - 1)).view(np.int64)
            keys = packed >> np.uint64(position_bits)
        else:
            order = np.argsort(keys)
            keys = keys[order]
        dense_ranks = np.cumsum(change_mask(keys), dtype=np.uint32)
        if dense_ranks[-1] == size:
            return order, levels
        ranks = np.empty(size, np.uint32)
        ranks[order] = dense_ranks
        levels.append(_SuffixRanks(ranks_per_key * span, ranks))


def _common_prefix_lengths(
    levels: list[_SuffixRanks], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the LCP length of each pair of distinct suffixes, trying the longest spans first."""
    lcp = np.zeros(len(left), np.int64)
    for span, ranks in reversed(levels):
        active = np.flatnonzero(ranks[left + lcp] == ranks[right + lcp])
        while len(active):
            lcp[active] += span
            offsets = lcp[active]
            active = active[
                ranks[left[active] + offsets] == ranks[right[active] + offsets]
            ]
    return lcp
