"""Shared DataFrame helpers for the corpus operators. None of them runs Python on the executors."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.operators.joins import broadcast_if_small
from monthcast.sources.folders import new_work_folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Lookup keys are hashes, which Parquet cannot compress, so a byte limit also bounds the row count.
LOOKUP_LIMIT_BYTES = 8 * 1024 * 1024
# Maximum Bloom filter size in 64-bit words. Each key sets three bits within a single word.
_SIEVE_WORDS = 1 << 20
_PREFILTER_BITS = 3
# Keys per word that give false positive rates of about 1% and 50%, respectively.
_SPARSE_KEYS_PER_WORD, _FULL_KEYS_PER_WORD = 4, 32


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_key() -> Column:
    """Return a 128-bit text digest. Unlike ``doc_id``, it is non-null and unique to each text."""
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a frame to a new table under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage in a way that survives lost executors. It also gives the frame a known
    size, and lets adaptive execution split the hot keys of a join that follows an aggregation.
    """
    spark = df.sparkSession
    path = new_work_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_join_hint(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its files are small enough."""
    return broadcast_if_small(df, LOOKUP_LIMIT_BYTES)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def join_sparse(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    keep_unmatched: bool = False,
) -> DataFrame:
    """Join wide rows to a materialized lookup table that few of them match, minimizing shuffle.

    A small table is broadcast. For a larger one, a size-limited Bloom filter is broadcast and only
    the rows that pass it are shuffled. Too many keys for the filter means a regular join. The
    result always equals an inner join, or a left join if ``keep_unmatched`` is set.
    """
    how = "left" if keep_unmatched else "inner"
    if (hinted_df := with_join_hint(lookup_df)) is not lookup_df:
        return df.join(hinted_df, list(keys), how)
    n_keys = lookup_df.count()
    key_types_match = df.select(*keys).dtypes == lookup_df.select(*keys).dtypes
    if n_keys > _FULL_KEYS_PER_WORD * _SIEVE_WORDS or not key_types_match:
        return df.join(lookup_df, list(keys), how)

    n_words = min(_SIEVE_WORDS, n_keys // _SPARSE_KEYS_PER_WORD + 1)
    word_index = F.pmod(F.xxhash64(*keys), F.lit(n_words))
    one = F.lit(1).cast("long")
    hashes = (F.hash(F.lit(i), *keys) for i in range(_PREFILTER_BITS))
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", one, shift) for shift in hashes),
    )
    word_col = unique_column_name(df, "sieve_word")
    bits_col = unique_column_name(df, "sieve_bits")
    bloom_df = materialize(
        lookup_df.groupBy(word_index.alias(word_col)).agg(
            F.bit_or(mask).alias(bits_col)
        ),
        "sieve",
    )
    probed_df = df.join(F.broadcast(bloom_df), word_index == F.col(word_col), "left")
    might_match = F.zeroifnull(bits_col).bitwiseAND(mask) == mask
    joined_df = (
        probed_df.filter(might_match)
        .drop(word_col, bits_col)
        .join(lookup_df, list(keys), how)
    )
    if not keep_unmatched:
        return joined_df
    unmatched_df = probed_df.filter(~might_match).drop(word_col, bits_col)
    return joined_df.union(unmatched_df.join(lookup_df.limit(0), list(keys), how))


def with_finding(docs: DataFrame, findings: DataFrame, output_col: str) -> DataFrame:
    """Left join each text's finding as ``output_col``, which is null for texts without one.

    ``findings`` is a materialized table of ``text_key`` and ``finding``, with one row per key.
    """
    docs = docs.drop(output_col)
    join_key = unique_column_name(docs, f"{output_col}_key")
    lookup_df = findings.select(
        F.col("text_key").alias(join_key), F.col("finding").alias(output_col)
    )
    keyed_df = docs.withColumn(join_key, text_key())
    return join_sparse(keyed_df, lookup_df, [join_key], keep_unmatched=True).drop(
        join_key
    )


def with_fields(
    df: DataFrame, value: Column, build_fields: Callable[[Column], dict[str, Column]]
) -> DataFrame:
    """Evaluate ``value`` once, then add or replace the columns ``build_fields`` derives from it."""
    temp_col = unique_column_name(df, "value")
    return (
        df.withColumn(temp_col, value)
        .withColumns(build_fields(F.col(temp_col)))
        .drop(temp_col)
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, avoiding per-element recomputation inside a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def filter_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Keep at most ``limit`` rows, using the lowest possible power-of-two cutoff on ``count``."""
    bit_length = F.length(F.bin("count"))
    histogram = counts.groupBy(bit_length).agg(F.count("*")).collect()
    for n_bits, n_rows in sorted(histogram, reverse=True):
        limit -= n_rows
        if limit < 0:
            return counts.filter(bit_length > n_bits)
    return counts
