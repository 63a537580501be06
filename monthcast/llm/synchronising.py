"""Find all periodic runs in a sequence with string synchronising sets (Kempa and Kociumaka 2019).

At scale ``t``, every window of ``t`` symbols is hashed. A position is synchronising if the first or
last window in its context of ``2t`` symbols has the minimum hash. Equal contexts are therefore
selected consistently, and in a run with a period from ``t`` to ``2t - 1``, each selected context
recurs exactly one period later. These pairs give candidate periods, which are then verified against
the symbols.

Highly periodic windows are excluded because all their positions would tie. They lie within runs
found at smaller scales. Below the first scale, runs are found by comparing the sequence with
shifted copies of itself.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from monthcast.llm.batches import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    change_mask,
    mix64,
    offsets_to_row_indices,
)

# Minimum number of periods in a run, which ensures it is long enough for two equal contexts.
MIN_REPEATS = 4
_FIRST_SCALE = 8
_EXCLUDED_HASH = np.uint64(2**64 - 1)


class Runs(NamedTuple):
    """Maximal periodic intervals ``[starts, stops)``, each with its smallest period."""

    starts: np.ndarray
    stops: np.ndarray
    periods: np.ndarray

    def take(self, indexer: np.ndarray) -> Runs:
        return Runs(*(values[indexer] for values in self))

    def plus(self, *others: Runs) -> Runs:
        return Runs(*map(np.concatenate, zip(self, *others)))


def find_runs(symbols: np.ndarray, max_length: int) -> Runs:
    """Return all runs of at least ``MIN_REPEATS`` periods, in no particular order.

    Assumes that no run is longer than ``max_length``.
    """
    runs, scale = _highly_periodic_regions(symbols), 1
    window_hashes = mix64(symbols.astype(np.uint64) + GOLDEN_GAMMA)
    while MIN_REPEATS * scale <= max_length:
        context_hashes = mix64(
            window_hashes[:-scale] * GOLDEN_GAMMA + window_hashes[scale:]
        )
        if scale >= _FIRST_SCALE:
            positions = synchronising_set(window_hashes, scale, runs)
            runs = runs.plus(
                _verify_runs(
                    symbols,
                    _find_candidate_runs(positions, context_hashes[positions], scale),
                )
            )
        window_hashes, scale = context_hashes, 2 * scale
    return runs


def coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any interval."""
    if not len(starts):
        return np.zeros(size, bool)
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, stops, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def synchronising_set(
    window_hashes: np.ndarray, scale: int, known_runs: Runs
) -> np.ndarray:
    """Return the synchronising positions, given window hashes and runs with periods < ``scale``."""
    spans_window = known_runs.stops - known_runs.starts >= scale
    highly_periodic = known_runs.take(
        spans_window & (MIN_REPEATS * known_runs.periods <= scale)
    )
    is_excluded = coverage_mask(
        highly_periodic.starts, highly_periodic.stops - scale + 1, len(window_hashes)
    )
    rolling_min = hashes = np.where(is_excluded, _EXCLUDED_HASH, window_hashes)
    for step in (1, *(1 << bit for bit in range(scale.bit_length() - 1))):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
    is_min_at_boundary = (rolling_min == hashes[:-scale]) | (
        rolling_min == hashes[scale:]
    )
    return np.flatnonzero(is_min_at_boundary & (rolling_min != _EXCLUDED_HASH))


def _highly_periodic_regions(symbols: np.ndarray) -> Runs:
    """Find runs with periods below ``_FIRST_SCALE`` by comparing the sequence to shifted copies."""
    runs_by_period = []
    for period in range(1, _FIRST_SCALE):
        starts, stops = _mask_to_intervals(symbols[:-period] == symbols[period:])
        runs_by_period.append(
            _filter_by_min_repeats(
                Runs(starts, stops + period, np.full(len(starts), period))
            )
        )
    runs = Runs.plus(*runs_by_period)
    runs = runs.take(np.lexsort(runs[::-1]))
    # Multiples of a period give the same interval, so deduplicate and keep the smallest period.
    return runs.take(change_mask(runs.starts) | change_mask(runs.stops))


def _find_candidate_runs(
    positions: np.ndarray, context_hashes: np.ndarray, scale: int
) -> Runs:
    """Return intervals where selected contexts recur with a period in ``[scale, 2 * scale)``."""
    order = np.argsort(context_hashes, kind="stable")
    distances = np.diff(positions[order])
    is_repeat = (
        ~change_mask(context_hashes[order])[1:]
        & (distances >= scale)
        & (distances < 2 * scale)
    )
    starts = positions[order][:-1][is_repeat]
    periods = distances[is_repeat]
    pairs = Runs(starts, starts + periods + 2 * scale, periods).take(
        np.lexsort((starts, periods))
    )
    is_run_start = change_mask(pairs.periods) | (
        np.diff(pairs.starts, prepend=0) > 2 * scale
    )
    return Runs(
        pairs.starts[is_run_start],
        pairs.stops[np.roll(is_run_start, -1)],
        pairs.periods[is_run_start],
    )


def _verify_runs(symbols: np.ndarray, candidates: Runs) -> Runs:
    """Verify candidates symbol by symbol, padded by one period since a run can extend that far."""
    starts = np.maximum(candidates.starts - candidates.periods, 0)
    stops = np.minimum(candidates.stops, len(symbols) - candidates.periods)
    offsets = lengths_to_offsets(stops - starts + 1)
    candidate_indices = offsets_to_row_indices(offsets)
    positions = np.arange(offsets[-1]) + (starts - offsets[:-1])[candidate_indices]
    periods = candidates.periods[candidate_indices]
    is_match = symbols[positions] == symbols.take(positions + periods, mode="clip")
    is_match[offsets[1:] - 1] = False
    match_starts, match_stops = _mask_to_intervals(is_match)
    return _filter_by_min_repeats(
        Runs(
            positions[match_starts],
            positions[match_stops] + periods[match_starts],
            periods[match_starts],
        )
    )


def _mask_to_intervals(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def _filter_by_min_repeats(runs: Runs) -> Runs:
    return runs.take(runs.stops - runs.starts >= MIN_REPEATS * runs.periods)
