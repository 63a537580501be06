"""Tests for the corpus pipeline, using synthetic documents that each exercise one stage."""

import os

import pytest
import sentencepiece
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_extra_columns_preserved,
    make_documents_df,
    replace_words,
    generate_text,
)
from tests.support import assert_rows, write_parquet

EXTRA_COLUMNS_SCHEMA = ", ".join(f"`{name}` int" for name in CONFLICTING_COLUMNS)
DOCUMENTS_SCHEMA = (
    f"doc_id long, text string, lang string, n_chars long, {EXTRA_COLUMNS_SCHEMA}"
)
BENCHMARK_SCHEMA = "item_id long, text string"
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    *[(3, generate_text(3, 100))] * 2,
    (4, generate_text(3, 100)),
    (None, generate_text(5, 100)),
    (6, f"{generate_text(6, 20_000)} {generate_text(99, 40)}"),
]
EXPECTED_RETAINED_IDS = {
    "quality_rules": [3, 3, 4, None, 6],
    "near_duplicates": [1, 2, 3, None, 6],
    "decontamination": [1, 2, 3, 3, 4, None],
    "personal_data": [1, 2, 3, 3, 4, None, 6],
    "piece_encoding": [1, 2, 3, 3, 4, None, 6],
}


def run_pipeline(spark, input_dir, docs, items):
    write_parquet(
        input_dir / "documents.parquet", docs, StructType.fromDDL(DOCUMENTS_SCHEMA)
    )
    write_parquet(
        input_dir / "benchmark.parquet", items, StructType.fromDDL(BENCHMARK_SCHEMA)
    )
    return corpus_pipeline.run(spark, str(input_dir)).collect()


def test_pipeline_applies_all_stages(spark, tmp_path, surrogate_secret):
    clean_rows = [
        *((n, generate_text(n, 200)) for n in range(30)),
        (None, generate_text(30, 5_000)),
    ]
    # The email address is synthetic.
    pii_row = (40, f"{generate_text(40, 200)} jo.doe@post.example.com")
    rejected_rows = [
        (50, None),
        (51, ""),
        (52, generate_text(52, 200).upper().replace(" ", "!! ")),
        clean_rows[0],
        (53, clean_rows[1][1]),
        (54, replace_words(clean_rows[2][1], [100], "x")),
        (55, f"{generate_text(55, 200)} {generate_text(99, 40)}"),
    ]
    rows = run_pipeline(
        spark,
        tmp_path,
        [*clean_rows, pii_row, *rejected_rows],
        [(1, generate_text(99, 40))],
    )

    tokenizer = sentencepiece.SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    texts = {row.doc_id: tokenizer.decode(row.token_ids) for row in rows}
    assert len(rows) == len(texts)
    assert all(row.n_chars == len(texts[row.doc_id]) for row in rows)
    masked_text = texts.pop(40)
    assert texts == dict(clean_rows)
    assert (
        masked_text.startswith(generate_text(40, 200))
        and "@" in masked_text
        and "jo.doe" not in masked_text
    )


@pytest.mark.parametrize("name", EXPECTED_RETAINED_IDS)
def test_individual_stage_handles_edge_case_rows(
    spark, tmp_path, surrogate_secret, no_broadcasts, name
):
    items = [(1, generate_text(99, 40)), (None, None)]
    write_parquet(
        tmp_path / "benchmark.parquet", items, StructType.fromDDL(BENCHMARK_SCHEMA)
    )
    docs = make_documents_df(spark, EDGE_CASE_ROWS).withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    assert_rows(result.select("doc_id"), zip(EXPECTED_RETAINED_IDS[name]))
    if name == "piece_encoding":
        assert_extra_columns_preserved(result, replaced=["token_ids"])
    else:
        assert result.dtypes == docs.dtypes
        assert_extra_columns_preserved(result)


def test_handles_empty_inputs(spark, tmp_path, surrogate_secret):
    assert run_pipeline(spark, tmp_path, [], []) == []


def test_cli_exits_without_surrogate_secret(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        corpus_pipeline.main(
            ["--input", str(tmp_path), "--output", f"{tmp_path}/tokens"]
        )
    assert "surrogates.secret" in capsys.readouterr().err
