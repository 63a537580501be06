"""Tests for substring deduplication and its run-length index against brute-force references."""

from collections import Counter
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from monthcast.llm.queries import repeated_passages
from monthcast.llm.repeats import Passage, _find_anchors, remove_repeats
from monthcast.llm.run_index import build_index
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    replace_words,
    generate_text,
)
from tests.stages import recorded_stages
from tests.support import assert_rows

PASSAGES = st.lists(
    st.text("ab\0", max_size=40).map(str.encode), min_size=1, max_size=5
)


def brute_force_deduplicate(texts, min_length):
    """Yield each text's removed span starts, removed span stops and remaining bytes."""
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        hash(content[offset : offset + min_length])
        for content in contents
        for offset in range(len(content) - min_length + 1)
    )
    for content in contents:
        duplicate_mask = np.zeros(len(content), bool)
        for offset in range(len(content) - min_length + 1):
            if window_counts[hash(content[offset : offset + min_length])] > 1:
                duplicate_mask[offset : offset + min_length] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        yield boundaries[::2], boundaries[1::2], np.frombuffer(content, np.uint8)[
            ~duplicate_mask
        ].tobytes()


def assert_matches_brute_force(spark, rows, min_length, **options):
    result_df = remove_repeats(make_documents_df(spark, rows), min_length, **options)
    expected = brute_force_deduplicate([text for _, text in rows], min_length)
    actual_df = result_df.select("doc_id", "removed.start", "removed.stop", "kept")
    assert_rows(
        actual_df, [(doc_id, *rest) for (doc_id, _), rest in zip(rows, expected)]
    )
    return result_df


@given(PASSAGES)
@settings(deadline=None)
def test_index_stores_bwt_and_returns_longest_matches(passages):
    text = [
        symbol for n, passage in enumerate(passages) for symbol in (*passage, 256 + n)
    ]
    suffixes = [text[offset:] for offset in range(len(text))]
    bwt = [
        text[offset - 1]
        for offset in sorted(range(len(text)), key=suffixes.__getitem__)
    ]
    match_lengths = [
        max(
            (
                len(commonprefix([suffix, other]))
                for other in suffixes
                if other is not suffix
            ),
            default=0,
        )
        for suffix in suffixes
    ]
    index = build_index(passages)
    runs = [(symbol, len(list(run))) for symbol, run in groupby(bwt)]
    assert list(zip(index.symbols, index.lengths)) == runs
    assert np.maximum(*index.matching_statistics()).tolist() == match_lengths


def test_duplicates_add_few_runs_to_index():
    passage = generate_text(1, 500).encode()
    assert (
        len(build_index([passage] * 50).lengths)
        < len(build_index([passage]).lengths) + 60
    )


def test_edge_cases_match_brute_force(spark):
    shared_text = generate_text(1, 100)
    long_text = generate_text(2, 12_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "x" * 400),
        (4, "y" * 401),
        (5, f"{generate_text(3, 30)} {shared_text}"),
        (5, f"{shared_text} {generate_text(4, 30)}"),
        (None, f"é{generate_text(5, 90)}©"),
        (None, f"©{generate_text(5, 90)}®"),
        *[(6, generate_text(6, 80))] * 2,
        *[(7, "too short to count")] * 2,
        (8, long_text),
        (9, long_text[31_000:33_000]),
        (10, "z" * 399),
        (11, "z" * 399),
        (12, f"{generate_text(7, 70)} | {generate_text(7, 70)}"),
    ]
    assert_extra_columns_preserved(
        assert_matches_brute_force(spark, rows, 400), replaced=["removed", "kept"]
    )


def test_large_duplicate_cluster_is_split_without_losing_matches(spark, no_broadcasts):
    original = generate_text(1, 60)
    variants = [replace_words(original, [n % 60], f"v{n}x") for n in range(40)]
    texts = [*[original] * 20, *variants, *variants[::7], generate_text(2, 60)]
    assert_matches_brute_force(spark, list(enumerate(texts)), 40, block_bytes=4000)


def test_periodic_text_has_no_more_anchor_rows_than_prose():
    def count_anchor_rows(text):
        passage = {
            "source": [0],
            "text_key": [b""],
            "offset": [0],
            "bytes": [text.encode()],
        }
        return sum(map(len, _find_anchors([pa.record_batch(passage)], 400, 100)))

    assert (
        max(count_anchor_rows("=" * 32_000), count_anchor_rows("ab c" * 8000))
        == 1
        < count_anchor_rows(generate_text(1, 5000))
    )


def test_repeats_below_removal_threshold_are_flagged(spark):
    passage = generate_text(1, 52)
    embedded_passage = generate_text(2, 52)
    assert len(passage.encode()) < 390 > len(embedded_passage.encode())
    cases = [
        *((f"{generate_text(n, 30)} <{n} {passage} {n}>", 0, True) for n in (10, 11)),
        *[(f"{generate_text(12, 90)} {embedded_passage}", 1, True)] * 2,
        (f"{embedded_passage} {generate_text(13, 9)}", 0, True),
        *(
            (f"{generate_text(n, 30)} <{n} {generate_text(3, 45)} {n}>", 0, False)
            for n in (14, 15)
        ),
        (None, 0, False),
    ]
    docs_df = make_documents_df(spark, [(None, text) for text, *_ in cases])
    result_df = remove_repeats(
        docs_df.withColumn("has_repeat", docs_df.text), flag=Passage()
    )
    assert_rows(result_df.selectExpr("text", "size(removed)", "has_repeat"), cases)


def test_unique_anchors_are_shuffled_once_even_without_broadcasts(spark, no_broadcasts):
    unique_texts = [generate_text(n, 2000) for n in range(10, 40)]
    duplicate_text = generate_text(1, 90)
    passage = generate_text(2, 52)
    cases = [
        *((text, 0, False) for text in (*unique_texts, None, "")),
        *[(f"{duplicate_text} {passage}", 1, True)] * 2,
        (f"{passage} {generate_text(3, 9)}", 0, True),
    ]
    docs_df = make_documents_df(spark, [(None, text) for text, *_ in cases])
    with recorded_stages(spark) as stages:
        result_df = remove_repeats(docs_df, flag=Passage())
    assert_rows(result_df.selectExpr("text", "size(removed)", "has_repeat"), cases)

    batches = [
        pa.record_batch(
            {"source": [0], "text_key": [b""], "offset": [0], "bytes": [text.encode()]}
        )
        for text in unique_texts
    ]
    n_anchors = sum(
        len(x) for n in (400, 200) for x in _find_anchors(batches, n, n // 4)
    )
    assert n_anchors < sum(stage.rows_sent for stage in stages) < 1.2 * n_anchors


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_repeated_passages_query_matches_brute_force(spark, sample_root):
    table = pq.read_table(sample_root / "sf0.001" / "documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(starts),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, text, (starts, _, kept_bytes) in zip(
            table["doc_id"], table["text"], brute_force_deduplicate(table["text"], 400)
        )
        for size in [len(text.encode())]
    ]
    rows = repeated_passages(spark, str(sample_root / "sf0.001")).collect()
    assert_rows((row[:5] for row in rows), expected)
    text_by_id = dict(zip(table["doc_id"], table["text"]))
    for row in rows:
        assert row.n_removed == sum(stop - start for start, stop in row.removed_spans)
        assert (
            row.has_repeat if row.n_removed else row.kept_text == text_by_id[row.doc_id]
        )
