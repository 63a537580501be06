"""Detect and collapse periodic runs: word sequences that repeat consecutively in a text.

Degenerate generated text and scraped lists both teach a model to repeat itself. Runs never span
documents, so this takes a single pass over the texts with no shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.batches import (
    WordBatch,
    to_list_array,
    lengths_to_offsets,
    iter_chunks,
    unflatten_bytes,
    flatten_bytes,
    offsets_to_row_indices,
    split_words,
)
from monthcast.llm.frames import with_fields
from monthcast.llm.synchronising import MIN_REPEATS, Runs, coverage_mask, find_runs

_FINDING_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, cut string"


def collapse_runs(
    docs: DataFrame, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Add ``n_words``, ``runs`` and ``collapsed`` (the text with each run reduced to one period).

    Words are split on ASCII whitespace and compared exactly. Each run is maximal and has a
    ``start`` and ``length`` in words, plus its smallest ``period``. It must span at least
    ``min_words`` words and ``min_repeats`` periods. Runs may nest and overlap, and are sorted by
    start, then period. Words after the first period of any run are removed along with their
    leading whitespace; all other formatting is preserved.

    A null text is treated as empty and has no runs. Each text is searched in full for periods of
    any length, using under 200 bytes of memory per word. Ids are ignored, so duplicate rows get the
    same result. Empty input gives empty output. Existing columns with the output names are replaced.
    """
    if min_repeats < MIN_REPEATS:
        raise ValueError(f"a run must hold its period at least {MIN_REPEATS} times")

    @F.arrow_udf(_FINDING_SCHEMA)
    def search_runs(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts.fill_null("")})])
        return pa.concat_arrays(
            [
                _detect_batch_runs(chunk["text"], min_repeats, min_words)
                for chunk in chunks
            ]
        )

    return with_fields(
        docs,
        search_runs("text"),
        lambda result: {
            "n_words": result["n_words"],
            "runs": result["runs"],
            "collapsed": F.coalesce(result["cut"], "text", F.lit("")),
        },
    )


def _detect_batch_runs(
    texts: pa.Array, min_repeats: int, min_words: int
) -> pa.StructArray:
    """Detect runs in a batch of texts. The collapsed text (``cut``) is null if there are no runs."""
    words = split_words(texts, keep_case=True)
    n_words = np.diff(words.bounds)
    runs = find_runs(_assign_word_ids(words), int(n_words.max()))
    runs = runs.take(
        runs.stops - runs.starts >= np.maximum(min_words, min_repeats * runs.periods)
    )
    runs = runs.take(np.lexsort((runs.periods, runs.starts)))

    run_offsets = np.searchsorted(runs.starts, words.bounds)
    row_indices = offsets_to_row_indices(run_offsets)
    run_structs = pa.StructArray.from_arrays(
        [
            runs.starts - words.bounds[row_indices],
            runs.stops - runs.starts,
            runs.periods,
        ],
        ["start", "length", "period"],
    )
    collapsed = _remove_repeats(texts, words, runs, row_indices)
    changed_indices = pa.array(np.arange(len(texts)), mask=np.diff(run_offsets) == 0)
    return pa.StructArray.from_arrays(
        [
            n_words,
            to_list_array(run_structs, run_offsets),
            collapsed.take(changed_indices),
        ],
        ["n_words", "runs", "cut"],
    )


def _assign_word_ids(words: WordBatch) -> np.ndarray:
    """Assign each word an id shared only by identical words in the same text."""
    boundaries = np.column_stack([words.starts, words.starts + words.lengths]).ravel()
    words_and_gaps = unflatten_bytes(
        np.frombuffer(words.data, np.uint8), np.append(boundaries, len(words.data))
    )
    encoded_words = words_and_gaps.take(
        np.arange(0, len(boundaries), 2)
    ).dictionary_encode()
    return offsets_to_row_indices(words.bounds) * len(
        encoded_words.dictionary
    ) + np.asarray(encoded_words.indices)


def _remove_repeats(
    texts: pa.Array, words: WordBatch, runs: Runs, row_indices: np.ndarray
) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    word_ends = words.starts + words.lengths
    starts, stops = (
        word_ends[x - 1] - row_indices - 1
        for x in (runs.starts + runs.periods, runs.stops)
    )
    drop_mask = coverage_mask(starts, stops, len(data))
    n_dropped_bytes = np.diff(np.searchsorted(np.flatnonzero(drop_mask), offsets))
    collapsed = unflatten_bytes(
        data[~drop_mask], lengths_to_offsets(np.diff(offsets) - n_dropped_bytes)
    )
    return collapsed.cast(pa.binary()).view(pa.string())
