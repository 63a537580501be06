"""Tests for periodic run detection against a brute-force search over all periods."""

import hashlib
import re
import tracemalloc
from fractions import Fraction
from itertools import groupby
from random import Random

import numpy as np
import pytest

from monthcast.llm.batches import mix64
from monthcast.llm.frames import WORD_PATTERN
from monthcast.llm.periodic_runs import collapse_runs
from monthcast.llm.queries import periodic_run_report
from monthcast.llm.synchronising import Runs, find_runs, synchronising_set
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    generate_text,
)
from tests.support import assert_rows


def reference_runs(words: list, min_words: int = 0) -> list[tuple[int, int, int]]:
    """Return (start, length, smallest period) for each run of at least four periods."""
    symbols = np.unique(words, return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // 4 + 1):
        matches = symbols[:-period] == symbols[period:]
        start = 0
        for is_match, group in groupby(
            matches.tolist() if matches.sum() >= 3 * period else ()
        ):
            size = len(list(group))
            if is_match and size + period >= max(min_words, 4 * period):
                period_by_span.setdefault((start, size + period), period)
            start += size
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda x: (x[0], x[2]),
    )


def reference_report(doc_id: int, words: list[str]) -> tuple:
    runs = reference_runs(words, min_words=6)
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: Fraction(run[1], run[2]), default=None)
    serialized_runs = "".join("{},{},{}\n".format(*run) for run in runs)
    collapsed_text = " ".join(
        word for index, word in enumerate(words) if index not in dropped_indices
    )
    return (
        doc_id,
        len(runs),
        *((*top_run, 1000 * top_run[1] // top_run[2]) if top_run else [None] * 4),
        *(
            hashlib.sha256(text.encode()).hexdigest()
            for text in (serialized_runs, collapsed_text)
        ),
    )


def generate_nested_repeats(rng: Random, depth: int) -> list[int]:
    """Generate nested repeats of about four periods each over a small alphabet."""
    if depth == 0:
        return rng.choices(range(rng.choice((2, 3, 30))), k=rng.randint(1, 12))
    pattern = generate_nested_repeats(rng, depth - 1) + generate_nested_repeats(
        rng, rng.randrange(depth)
    )
    length = rng.choice((4, 4, 5)) * len(pattern) + rng.choice(
        (-1, 0, 0, 1, len(pattern) // 2)
    )
    return generate_nested_repeats(rng, 0)[1:] + (pattern * 6)[:length]


def detect_sorted_runs(symbols: list[int]) -> list[tuple[int, int, int]]:
    starts, stops, periods = find_runs(np.array(symbols, np.int64), len(symbols))
    return sorted(
        zip(starts, stops - starts, periods), key=lambda run: (run[0], run[2])
    )


@pytest.mark.parametrize("depth, count", [(0, 100), (1, 600), (2, 200), (3, 30)])
def test_nested_runs_match_brute_force(depth, count):
    rng = Random(depth)
    for _ in range(count):
        symbols = (
            generate_nested_repeats(rng, depth)
            + generate_nested_repeats(rng, depth)[: rng.choice((0, 9999))]
        )
        assert detect_sorted_runs(symbols) == reference_runs(symbols)


def test_detects_each_period_at_exactly_four_repeats():
    for period in (*range(2, 140), 255, 256, 257, 1023):
        for pattern in (
            list(range(period)),
            [0] * (period - 1) + [1],
            [1] + [0] * (period - 1),
        ):
            assert (0, 4 * period, period) in detect_sorted_runs(pattern * 4)
            assert all(
                run[2] != period for run in detect_sorted_runs((pattern * 4)[1:])
            )


def test_no_false_positives_on_fibonacci_and_thue_morse_words():
    fibonacci, previous = [0, 1], [0]
    while len(fibonacci) < 4000:
        fibonacci, previous = fibonacci + previous, fibonacci
    assert (
        detect_sorted_runs(fibonacci)
        == detect_sorted_runs([n.bit_count() % 2 for n in range(8192)])
        == []
    )


def test_synchronising_set_is_sparse_and_skips_periodic_regions():
    window_hashes = mix64(np.arange(20_000, dtype=np.uint64))
    window_hashes[5000:15_000] = 1
    periodic_region = Runs(np.array([5000]), np.array([15_063]), np.array([1]))
    positions = synchronising_set(window_hashes, 64, periodic_region)
    assert len(positions) < 3 * 10_000 / 64
    assert not ((positions >= 5000) & (positions < 15_000 - 64)).any()


def test_report_matches_reference(spark):
    rng = Random(9)
    texts = [
        "".join(
            f"é{x}" + rng.choice((" ", "\n", " \t"))
            for x in generate_nested_repeats(rng, n % 3)
        )
        for n in range(120)
    ]
    texts += [
        None,
        "",
        " \n",
        "a a a",
        "a a a",
        "a a a a a A",
        f"{generate_text(1, 9001)} " * 4,
    ]
    expected = [
        reference_report(n, re.findall(WORD_PATTERN, text or ""))
        for n, text in enumerate(texts)
    ]
    assert_rows(
        periodic_run_report(make_documents_df(spark, list(enumerate(texts)))), expected
    )


def test_collapse_runs_preserves_whitespace_and_extra_columns(spark):
    repetitive_text = " Title\n\ngo on go on go on go on go\tend "
    rows = [
        (1, repetitive_text),
        (1, repetitive_text),
        (None, None),
        (2, "no\nloop"),
        (3, "x " * 200_000),
    ]
    docs = make_documents_df(spark, rows)
    result = collapse_runs(docs.withColumnsRenamed({"leaks": "runs", "row": "value"}))
    assert_rows(
        result.select("doc_id", "n_words", "runs.period", "collapsed"),
        [
            *[(1, 11, [2], " Title\n\ngo on\tend ")] * 2,
            (None, 0, [], ""),
            (2, 2, [], "no\nloop"),
            (3, 200_000, [1], "x "),
        ],
    )
    assert_extra_columns_preserved(result, replaced=["n_words", "leaks", "row"])
    assert result.first().value == "row"
    assert_rows(
        collapse_runs(docs.limit(1), min_repeats=5).select("collapsed"),
        [(repetitive_text,)],
    )
    assert collapse_runs(make_documents_df(spark, [])).collect() == []
    assert_rows(
        collapse_runs(make_documents_df(spark, [(1, None)])).select("n_words"), [(0,)]
    )


def fibonacci_word(size: int) -> list[int]:
    """Return a Fibonacci word prefix, which has 2x and 3x repeats at every scale but no 4x repeats."""
    previous, current = [0], [0, 1]
    while len(current) < size:
        previous, current = current, current + previous
    return current[:size]


@pytest.mark.parametrize(
    "symbols, runs",
    [
        (fibonacci_word(200_000), []),
        ([7] * 200_000, [(0, 200_000, 1)]),
        (list(range(9)) * 22_000, [(0, 198_000, 9)]),
        (list(range(50_000)) * 4, [(0, 200_000, 50_000)]),
    ],
    ids=["fibonacci", "one word", "short period", "long period"],
)
def test_highly_repetitive_inputs_use_linear_memory(symbols, runs):
    tracemalloc.start()
    try:
        actual = detect_sorted_runs(symbols)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert actual == runs
    assert peak_bytes < 200 * len(symbols)
