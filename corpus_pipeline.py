"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, pseudonymise and tokenise.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last return the columns of ``docs``. ``sf_dir`` is the directory of the input tables.

In every stage, texts are never truncated, empty input produces empty output, and rows with a null
id or null metadata are evaluated on their text like any other row. Extra columns pass through
unless their name collides with an output column of the last stage. Only ``deduplicate``
distinguishes between duplicate rows; the other stages process them identically.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.llm.decontamination import decontaminate
from monthcast.llm.frames import materialize
from monthcast.llm.jaccard import SimilarityConfig, drop_near_duplicates
from monthcast.llm.pieces import encode_texts
from monthcast.llm.quality import keep_good_documents
from monthcast.llm.queries import (
    SURROGATE_KEY_SETTING,
    load_piece_vocabulary,
    read_table,
    get_surrogate_key,
)
from monthcast.llm.surrogates import replace_entities
from monthcast.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the weighted quality rules, including null and empty texts."""
    return keep_good_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id per group.

    Null ids sort last, and the text digest breaks ties. All null and empty texts are kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(width=5, threshold=0.8))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Texts without words are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars``, which is null for null text."""
    pseudonymised_df = replace_entities(docs, get_surrogate_key(spark))
    return pseudonymised_df.withColumn("n_chars", F.length("text").cast("long"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace text with ``token_ids`` and ``n_tokens``. Empty text yields only the end token."""
    encoded_df = encode_texts(docs, load_piece_vocabulary())
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", pseudonymise),
    ("piece_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, storing each result under ``spark.checkpoint.dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "--input", required=True, help="folder with documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the encoded documents"
    )
    args = parser.parse_args(argv)
    spark = build_session()
    if not spark.conf.get(SURROGATE_KEY_SETTING, None):
        parser.error(
            f"set {SURROGATE_KEY_SETTING}: with a public key, surrogates protect nobody"
        )
    run(spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
