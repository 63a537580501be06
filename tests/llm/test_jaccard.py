"""Tests for the Jaccard join, DivideSkip and connected components against brute-force results."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from monthcast.llm import jaccard
from monthcast.llm.components import connected_components
from monthcast.llm.divide_skip import InvertedIndex
from monthcast.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from monthcast.llm.queries import near_duplicate_classes
from monthcast.llm.queries_sql import NEAR_DUPLICATE_CLASSES
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    replace_words,
    tokenize_lowercase,
    generate_text,
)
from tests.support import assert_matches_sql, assert_rows, make_df

TIED_TEXT = " ".join(f"w{n}" for n in range(12))
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, "Two words"),
    (5, "two\tWORDS "),
    (6, "two words é"),
    (7, "two words É"),
    (8, TIED_TEXT),
    (9, TIED_TEXT.removesuffix(" w11")),
    *[(10, generate_text(1, 50))] * 2,
    (10, generate_text(2, 50)),
    (None, generate_text(2, 50)),
    (None, generate_text(3, 50)),
    (12, generate_text(4, 30_000)),
    (11, replace_words(generate_text(4, 30_000), range(0, 30_000, 100), "x")),
]


def shingles(text, width):
    words = tokenize_lowercase(text)
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_clusters(rows, similarity):
    shingle_sets = [shingles(text, similarity.width) for _, text in rows]
    neighbors = [
        {
            n
            for n, right in enumerate(shingle_sets)
            if left and len(left & right) >= similarity.ratio * len(left | right)
        }
        for left in shingle_sets
    ]
    for i, (doc_id, _) in enumerate(rows):
        component = {i}
        while frontier := set().union(*(neighbors[n] for n in component)) - component:
            component |= frontier
        min_id = min(
            (rows[n][0] for n in component if rows[n][0] is not None), default=None
        )
        yield doc_id, len(shingle_sets[i]), min_id, len(neighbors[i] - {i})


def assert_matches_brute_force(spark, rows, similarity):
    clusters_df = cluster_near_duplicates(
        make_documents_df(spark, rows), similarity, count_links=True
    )
    assert_rows(clusters_df, brute_force_clusters(rows, similarity))


@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=12),
    st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(1)]),
    st.sampled_from([1, 300]),
)
@settings(deadline=None)
def test_divide_skip_matches_brute_force(sets, threshold, scale):
    scaled_sets = [
        np.add.outer(np.array(list(values)) * scale, np.arange(scale)).ravel()
        for values in sets
    ]
    index = InvertedIndex(scaled_sets)
    for query_id, values in enumerate(sets):
        is_similar = [
            len(values & other) >= threshold * len(values | other) for other in sets
        ]
        candidate_mask = np.arange(len(sets)) != query_id
        expected = np.flatnonzero(candidate_mask & is_similar).tolist()
        assert list(index.similar(query_id, threshold, candidate_mask)) == expected


def test_chain_and_star_graphs_each_form_one_component(spark):
    edges = [*((n, n + 1) for n in range(40)), *((100, n) for n in range(100, 130))]
    edges_df = make_df(spark, edges, "left long, right long")
    labels = dict(connected_components(edges_df, links_per_block=4).collect())
    assert len(labels) == 71
    assert len({(node < 100, label) for node, label in labels.items()}) == 2
    assert len(set(labels.values())) == 2


def test_handles_edge_cases_and_similarity_at_threshold(spark):
    assert_matches_brute_force(spark, EDGE_CASE_ROWS, SimilarityConfig(3, 0.9))


def test_splitting_groups_preserves_similar_pairs(spark, no_broadcasts):
    original = generate_text(1, 120)
    near_variants = [replace_words(original, [n, n + 50], f"a{n}x") for n in range(30)]
    distant_variants = [
        replace_words(original, range(n, 100, 20), f"b{n}x") for n in range(8)
    ]
    edited_distant_variants = [
        replace_words(text, [110], "c") for text in distant_variants
    ]
    texts = [
        *[original] * 10,
        *near_variants,
        *distant_variants,
        *edited_distant_variants,
        generate_text(2, 120),
    ]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), SimilarityConfig(3, 0.8, block_bytes=3000)
    )


def test_regrouping_templated_texts_preserves_clusters(spark, monkeypatch):
    def links_spy(tiles, similarity):
        tile_row_counts.append(tiles.count())
        return original_links(tiles, similarity)

    def generate_templated_text():
        words = generate_text(7, 60).split()
        words[2::5] = (f"slot{n}{rng.choice('abc')}" for n in range(12))
        return " ".join(words)

    rng = Random(1)
    original_links = jaccard._links
    tile_row_counts = []
    rows = [(n, generate_templated_text()) for n in range(900)]
    similarity = SimilarityConfig(3, 0.9, block_bytes=9000)
    monkeypatch.setattr(jaccard, "_links", links_spy)
    expected = [row[:3] for row in brute_force_clusters(rows, similarity)]
    assert sum(doc_id != min_id for doc_id, _, min_id in expected) > 10
    assert_rows(
        cluster_near_duplicates(make_documents_df(spark, rows), similarity), expected
    )
    assert tile_row_counts[-1] < 30 * len(rows)


def test_returns_each_similar_pair_of_distinct_texts_once(spark):
    variant_rows = [
        (20 + n, replace_words(generate_text(5, 120), range(n, 120, 30 + 4 * n), "x"))
        for n in range(20)
    ]
    rows = [*EDGE_CASE_ROWS, *variant_rows, (50, variant_rows[-1][1])]
    similarity = SimilarityConfig(3, 0.8, block_bytes=3000)
    pairs_df, membership_df = find_similar_pairs(
        make_documents_df(spark, rows), similarity
    )

    def get_min_doc_id(text):
        ids = (
            n
            for n, row_text in rows
            if (row_text or "") == (text or "") and n is not None
        )
        return min(ids, default=None)

    shingle_sets = [
        (get_min_doc_id(text), shingles(text, 3)) for text in {text for _, text in rows}
    ]
    expected = [
        (*sorted([left_id, right_id]), len(a & b) / len(a | b))
        for (left_id, a), (right_id, b) in combinations(shingle_sets, 2)
        if a and len(a & b) >= similarity.ratio * len(a | b)
    ]
    assert 50 < len(expected) < 150, "about half of the near copies' pairs should link"
    assert_rows(
        pairs_df.select("left.doc_id", "right.doc_id", "jaccard").collect(), expected
    )
    representatives = membership_df.select("doc_id", "representative.doc_id").collect()
    assert_rows(
        representatives, [(doc_id, get_min_doc_id(text)) for doc_id, text in rows]
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs = make_documents_df(spark, EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id"), zip([1, 2, 3, 4, 6, 7, 8, 10, 10, None, 11])
    )
    assert_extra_columns_preserved(deduplicated_df)


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], SimilarityConfig())


def test_query_matches_sql_on_sample_corpus(spark, corpus_dir):
    assert_matches_sql(
        near_duplicate_classes(spark, corpus_dir), NEAR_DUPLICATE_CLASSES, corpus_dir
    )
