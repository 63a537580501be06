"""Tests for BPE encoding and decoding against the sentencepiece library."""

import os
from hashlib import sha256
from random import Random

import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from monthcast.llm.backtracking import BacktrackingEncoder
from monthcast.llm.pieces import decode_tokens, encode_texts
from monthcast.llm.queries import PIECE_MODEL, piece_round_trip, load_piece_vocabulary
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents_df,
    generate_text,
)
from tests.support import assert_rows, make_df


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL}"
    )


@pytest.fixture(scope="module")
def vocabulary():
    return load_piece_vocabulary()


def apply_bpe_merges(word, scores):
    parts = list(word)
    while candidates := [
        i for i in range(len(parts) - 1) if parts[i] + parts[i + 1] in scores
    ]:
        best = max(candidates, key=lambda i: scores[parts[i] + parts[i + 1]])
        parts[best : best + 2] = [parts[best] + parts[best + 1]]
    return parts


@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(0, 4), min_size=1
    ),
    st.text("abc", min_size=1, max_size=30),
)
@settings(deadline=None, max_examples=300)
def test_backtracking_matches_bpe_with_tied_and_unreachable_pieces(scores, word):
    assert BacktrackingEncoder(scores).split(word) == apply_bpe_merges(word, scores)


def test_edge_case_round_trip_matches_sentencepiece(spark, library, vocabulary):
    rng = Random(1)
    fragments = [
        *" \n\t\0▁.-=é中文𝄞\u0301\ufffd",
        "   ",
        "<s>",
        "<0x41>",
        "the",
        "ing",
        "Привет",
        "12",
    ]
    pieces = [piece.replace("▁", " ") for piece in vocabulary.ids]
    texts = [
        *(None, "", " ", " " * 77, "a" * 5000, "=" * 333, generate_text(1, 200_000)),
        *("".join(rng.choices(fragments, k=30)) for _ in range(300)),
        *("".join(rng.choices(pieces, k=100)) for _ in range(300)),
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    docs = make_documents_df(spark, rows).selectExpr("*", "0 AS decoded")
    result = encode_texts(docs, vocabulary, round_trip=True)
    expected = [
        (doc_id, ids, library.decode(ids))
        for doc_id, text in rows
        for ids in [library.encode(text or "", add_eos=True)]
    ]
    assert_rows(result.select("doc_id", "token_ids", "decoded"), expected)
    assert_extra_columns_preserved(result, replaced=["token_ids"])


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library, vocabulary):
    rng = Random(2)
    candidate_ids = [0, 1, 2, 35, 100, 131, 172, 198, 229, 259, 272, 28705, 31999]
    sequences = [rng.choices(candidate_ids, k=rng.randint(0, 6)) for _ in range(2000)]
    tokens_df = make_df(
        spark, zip([*sequences, None, [None, 272]]), "token_ids array<int>"
    )
    expected = [
        *((ids, library.decode(ids)) for ids in sequences),
        (None, ""),
        ([None, 272], "the"),
    ]
    assert_rows(decode_tokens(tokens_df, vocabulary), expected)


def test_bos_and_eos_tokens_are_optional(spark, vocabulary):
    docs = make_documents_df(spark, [(1, "the")])
    encoded_df = encode_texts(docs, vocabulary, add_start=True, add_end=False)
    assert encoded_df.first().token_ids == [1, 272]


def test_handles_empty_input(spark, vocabulary):
    assert (
        decode_tokens(
            encode_texts(make_documents_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_query_matches_sentencepiece_on_sample_corpus(spark, library, corpus_dir):
    def hash_text(text):
        return sha256(text.encode()).hexdigest()

    table = pq.read_table(f"{corpus_dir}/documents.parquet").to_pydict()
    expected = [
        (
            doc_id,
            len(ids),
            hash_text(" ".join(map(str, ids))),
            hash_text(library.decode(ids)),
        )
        for doc_id, ids in zip(
            table["doc_id"], library.encode(table["text"], add_eos=True)
        )
    ]
    assert_rows(piece_round_trip(spark, corpus_dir), expected)
