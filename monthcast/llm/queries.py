"""Entry points that run each corpus operator with production parameters on a table directory."""

from __future__ import annotations

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthcast.llm.chats import format_chats
from monthcast.llm.decontamination import with_leaks
from monthcast.llm.frames import join_sparse, materialize, text_key, text_or_empty
from monthcast.llm.jaccard import SimilarityConfig, cluster_near_duplicates
from monthcast.llm.language_model import score_documents
from monthcast.llm.line_blocks import extract_main_text
from monthcast.llm.ngram_counts import train_ngram_model
from monthcast.llm.periodic_runs import collapse_runs
from monthcast.llm.pieces import Vocabulary, encode_texts, load_vocabulary
from monthcast.llm.prefix_trie import build_trie, digest_terminal_ids
from monthcast.llm.quality import score_quality
from monthcast.llm.repeats import Passage, remove_repeats
from monthcast.llm.sharding import assign_shards, text_size
from monthcast.llm.surrogates import replace_entities
from monthcast.llm.toxicity import train_toxicity, with_toxicity

PIECE_MODEL = "piece_bpe_32k.model"
SURROGATE_KEY_SETTING = "spark.monthcast.surrogates.secret"
# This key is public, so use it only for sample data.
SAMPLE_SURROGATE_KEY = "sample tables"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_piece_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the production tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's pseudonymization key, or warn and use the sample key if it is unset."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if key is None:
        warnings.warn(
            f"{SURROGATE_KEY_SETTING} is not set; surrogates use a public key",
            stacklevel=2,
        )
    return SAMPLE_SURROGATE_KEY if key is None else key


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes and report each document's remaining text.

    Fifty short words can fall below that threshold. Such passages are flagged but not removed.
    """
    size = F.octet_length(text_or_empty()).cast("long")
    docs = read_table(spark, sf_dir, "documents")
    return remove_repeats(docs, min_length=400, flag=Passage(min_words=50)).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        "has_repeat",
        F.col("removed").alias("removed_spans"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text"),
    )


def piece_round_trip(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token IDs and decoded text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encode_texts(
        docs, load_piece_vocabulary(tokenizer_dir), round_trip=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic quality signals and whether it passes the quality filter."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    signal_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = score_quality(docs, keep_text=False)
    return scored.select(
        "doc_id", *signal_cols, "base_failed", "kept", "quality_probability"
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a 0.9 Jaccard threshold on three-word shingles."""
    docs = read_table(spark, sf_dir, "documents")
    return cluster_near_duplicates(docs, SimilarityConfig(width=3, threshold=0.9))


def maximal_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the conversations that are not a prefix of a longer one, rendered as ChatML."""
    return format_chats(read_table(spark, sf_dir, "conversations"))


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 16 shards of similar byte size by length, language and source."""
    dimensions = ["n_chars", "lang", "source"]
    checksum = F.crc32(text_or_empty().cast("binary")).alias("text_crc32")
    docs = read_table(spark, sf_dir, "documents")
    metadata_cols = text_size().alias("size"), checksum, text_key().alias("text_key")
    doc_metadata = materialize(
        docs.select("doc_id", *metadata_cols, *dimensions), "sizes"
    )
    sharded = assign_shards(
        doc_metadata,
        dimensions,
        n_shards=16,
        size=F.col("size"),
        group=F.col("text_key"),
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def surrogate_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates and count the replaced mentions."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return replace_entities(docs, get_surrogate_key(spark), count_as="n_replaced")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and report the best-matching item."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    best_match = F.get("leaks", 0)
    return with_leaks(docs, read_table(spark, sf_dir, "benchmark")).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_items"),
        F.zeroifnull(best_match["similarity"]).alias("similarity"),
        *(
            best_match[field].alias(field)
            for field in ("item_id", "start_word", "stop_word")
        ),
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on labels from four of five ID folds."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = _in_fold(0, of=5)
    labels = (
        read_table(spark, sf_dir, "labels").filter(~held_out).select("doc_id", "toxic")
    )
    model = train_toxicity(
        join_sparse(docs, materialize(labels.distinct(), "labels"), ["doc_id"])
    )
    scored = with_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return document log10 probabilities from a bigram model trained on six of seven ID folds."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(2, of=7)
    model = train_ngram_model(docs.filter(~held_out), order=2)
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    texts = extract_main_text(read_table(spark, sf_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def shared_prefix_report(
    turns: DataFrame, conv_ids: DataFrame | None = None
) -> DataFrame:
    """Return one row per conversation trie node, keyed by its minimum ``conv_id`` and depth."""
    trie = build_trie(turns, conv_ids)
    return trie.nodes.join(digest_terminal_ids(trie.ends), "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Return each document's most repeated run and hashes of all its runs and collapsed text."""
    run_lines = F.transform(
        "runs",
        lambda run: F.format_string("%d,%d,%d\n", run.start, run.length, run.period),
    )
    normalized = F.trim(
        F.regexp_replace("collapsed", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )

    def max_by_repeats(best: Column, run: Column) -> Column:
        return F.when(
            run.length * best.period > best.length * run.period, run
        ).otherwise(best)

    runs_df = collapse_runs(docs.select("doc_id", "text"), min_repeats=4, min_words=6)
    return runs_df.withColumn(
        "top", F.aggregate("runs", F.get("runs", 0), max_by_repeats)
    ).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.*",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(run_lines, ""), 256).alias("runs_sha256"),
        F.sha2(normalized, 256).alias("collapsed_sha256"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``crc32(doc_id) % of`` equals ``fold``. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(
        fold
    )
