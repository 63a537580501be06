"""Local alignment of two sequences of word hashes (Smith and Waterman 1981)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1


class Alignment(NamedTuple):
    """The best alignment score and its word span ``[start, stop)`` in the passage."""

    score: int
    start: int
    stop: int


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the highest-scoring local alignment, keeping the first one found on ties.

    The scoring matrix is computed row by row, using memory linear in the passage length. Each cell
    is encoded as ``score * scale + start``, so no traceback is needed.
    """
    scale = len(passage) + 1
    zero_score_row = np.arange(scale)
    gap_penalties = zero_score_row * (GAP * scale)
    row, best = zero_score_row, Alignment(0, 0, 0)
    for word in query:
        diagonal = row[:-1] + np.where(passage == word, MATCH * scale, MISMATCH * scale)
        row = np.maximum(row + GAP * scale, zero_score_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        stop = int((row // scale).argmax())
        score, start = divmod(int(row[stop]), scale)
        if score > best.score:
            best = Alignment(score, start, stop)
    return best
