"""Tests that the sparse join matches a regular join on every code path."""

import pytest
from pyspark.sql import functions as F

from monthcast.llm.frames import join_sparse, materialize
from tests.llm.corpus import make_documents_df
from tests.support import assert_rows, make_df

ROWS = [
    *((doc_id, f"text {doc_id}") for doc_id in range(400)),
    (7, None),
    (7, None),
    (None, ""),
]
NOTES = [
    (7, "a"),
    (7, "b"),
    (None, "c"),
    (1000, "d"),
    *((n, None) for n in range(100, 400, 7)),
]


@pytest.mark.parametrize(
    ("notes", "id_type", "sieve_words"),
    [
        (NOTES, "long", 64),
        (NOTES, "long", 2),
        (NOTES, "long", 1),
        (NOTES, "int", 64),
        ([], "long", 64),
    ],
    ids=[
        "roomy sieve",
        "crowded sieve",
        "too many keys",
        "another key type",
        "empty table",
    ],
)
def test_sparse_join_matches_regular_join(
    spark, no_broadcasts, monkeypatch, notes, id_type, sieve_words
):
    monkeypatch.setattr("monthcast.llm.frames._SIEVE_WORDS", sieve_words)
    docs = make_documents_df(spark, ROWS).withColumn("sieve_bits", F.lit("mine"))
    notes_df = materialize(
        make_df(spark, notes, f"doc_id {id_type}, note string"), "notes"
    )
    for how in ("inner", "left"):
        actual_df = join_sparse(
            docs, notes_df, ["doc_id"], keep_unmatched=how == "left"
        )
        expected_df = docs.join(notes_df, "doc_id", how)
        assert actual_df.columns == expected_df.columns
        assert_rows(actual_df, expected_df)
