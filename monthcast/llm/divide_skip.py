"""T-occurrence search over the posting lists of a block of sets (Li, Lu and Lu 2008).

A set that appears in T of a query's posting lists appears in at least T - L of them once the L
longest are excluded. DivideSkip merges only the short lists and probes the rest by binary search.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from fractions import Fraction
from heapq import heapify, heappop, heappush
from math import log2

import numpy as np

from monthcast.llm.batches import lengths_to_offsets, offsets_to_row_indices

# Cost of a probe relative to a heap operation. It is low because probes are vectorised.
_PROBE_COST = 0.002


class InvertedIndex:
    """Maps each element to the sorted IDs of the sets containing it. Sets must be non-empty."""

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self._sizes = np.array([len(elements) for elements in sets])
        self._bounds = lengths_to_offsets(self._sizes)
        _, self._lists, self._lengths = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        self._postings = np.sort(
            self._lists * len(sets) + offsets_to_row_indices(self._bounds)
        )
        self._members = memoryview(self._postings % len(sets))
        self._starts = lengths_to_offsets(self._lengths)
        is_shared = self._lengths[self._lists] > 1
        self._shared = np.add.reduceat(is_shared, self._bounds[:-1], dtype=np.int64)

    def central_first(self) -> np.ndarray:
        """Return set IDs sorted by the fraction of elements shared with other sets, descending."""
        return np.argsort(-self._shared / self._sizes, kind="stable")

    def jaccard(self, left_id: int, right_id: int) -> float:
        """Return the Jaccard similarity of two indexed sets."""
        left = self._lists_of(left_id)
        right = self._lists_of(right_id)
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return overlap / (len(left) + len(right) - overlap)

    def similar(
        self, query_id: int, threshold: Fraction, candidate_mask: np.ndarray
    ) -> Iterator[int]:
        """Yield candidate set IDs whose Jaccard similarity to the query is at least ``threshold``.

        ``candidate_mask`` must exclude ``query_id`` and is modified in place. The caller may clear
        entries between results, and the merge then skips those sets.
        """
        numerator = threshold.numerator
        denominator = threshold.denominator
        required_overlap = -(
            -numerator
            * (self._sizes + self._sizes[query_id])
            // (numerator + denominator)
        )
        candidate_mask &= required_overlap <= np.minimum(
            self._shared, self._shared[query_id]
        )
        if not candidate_mask.any():
            return
        min_overlap = int(required_overlap[candidate_mask].min())
        list_ids = self._lists_of(query_id)
        list_ids = list_ids[np.argsort(-self._lengths[list_ids], kind="stable")][
            : self._shared[query_id]
        ]
        n_long = min(
            min_overlap - 1,
            int(min_overlap / (_PROBE_COST * log2(self._lengths[list_ids[0]]) + 1)),
        )
        long_list_keys = np.sort(list_ids[:n_long]) * len(self._sizes)
        for set_id, short_hits in self._merge_skip(
            list_ids[n_long:], min_overlap - n_long, candidate_mask
        ):
            probes = long_list_keys + set_id
            postings = self._postings.take(
                self._postings.searchsorted(probes), mode="clip"
            )
            if (
                short_hits + np.count_nonzero(postings == probes)
                >= required_overlap[set_id]
            ):
                yield set_id

    def _lists_of(self, set_id: int) -> np.ndarray:
        return self._lists[self._bounds[set_id] : self._bounds[set_id + 1]]

    def _merge_skip(
        self, list_ids: np.ndarray, min_occurrences: int, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, count)`` for candidates in at least ``min_occurrences`` of the lists."""
        set_ids = self._members
        cursors = zip(
            self._starts[list_ids].tolist(), self._starts[list_ids + 1].tolist()
        )
        heap = [(set_ids[pos], pos, stop) for pos, stop in cursors]
        heapify(heap)
        while len(heap) >= min_occurrences:
            min_id, popped = heap[0][0], []
            while heap and heap[0][0] == min_id:
                popped.append(heappop(heap))
            if len(popped) >= min_occurrences:
                if candidate_mask[min_id]:
                    yield min_id, len(popped)
                next_id = min_id + 1
            else:
                while len(popped) < min_occurrences - 1:
                    popped.append(heappop(heap))
                next_id = heap[0][0]
            if next_id == len(candidate_mask):
                return
            next_id += int(candidate_mask[next_id:].argmax())
            if not candidate_mask[next_id]:
                return
            for _, pos, stop in popped:
                pos = bisect_left(set_ids, next_id, pos, stop)
                if pos < stop:
                    heappush(heap, (set_ids[pos], pos, stop))
