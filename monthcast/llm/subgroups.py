"""Split groups of templated texts, where every shingle is frequent, without losing similar pairs.

If two sets differ in at most ``d`` shingles and the shingles are partitioned into ``d + 1`` parts,
at least one part is identical in both (Arasu, Ganti and Kaushik 2006). A part combines many of a
template's variable values, so its signature is selective even when no single shingle is.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.batches import (
    GOLDEN_GAMMA,
    to_list_array,
    lengths_to_offsets,
    iter_chunks,
    mix64,
    to_signed,
)
from monthcast.llm.frames import WORD_PATTERN, with_join_hint, materialize
from monthcast.llm.shingle_groups import shingle_sets


def assign_subgroups(members: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Materialize ``group``, ``text_key`` and ``subgroup`` so that similar texts share a subgroup.

    Texts with a matching part signature join the subgroup identified by their minimum hash of
    ``group`` and ``text_key``. Texts that share no signature are omitted.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    max_words = F.max(F.regexp_count("text", F.lit(WORD_PATTERN))).cast("long")
    n_parts = (
        F.floor(2 * max_words * (denominator - numerator) / (denominator + numerator))
        + 1
    )
    part_counts = materialize(
        members.groupBy("group").agg(n_parts.alias("n_parts")), "parts"
    )
    texts = members.join(with_join_hint(part_counts), "group").select(
        "group", "text_key", "n_parts", "text"
    )
    signatures = texts.mapInArrow(
        partial(_compute_signatures, width=width),
        "group long, text_key binary, signatures array<long>",
    )
    postings = materialize(signatures, "signatures").withColumn(
        "signature", F.explode("signatures")
    )

    member_hash = F.xxhash64("group", "text_key")
    bucket_keys = ["group", "signature"]
    hash_ranges = postings.groupBy(*bucket_keys).agg(
        F.min(member_hash).alias("subgroup"), F.max(member_hash).alias("last")
    )
    shared_signatures = materialize(
        hash_ranges.filter(F.col("subgroup") != F.col("last")), "shared-signatures"
    )
    assignments = postings.join(with_join_hint(shared_signatures), bucket_keys).select(
        "group", "text_key", "subgroup"
    )
    return materialize(assignments.distinct(), "subgroups")


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        part_counts = np.asarray(chunk["n_parts"])
        digests = map(
            _part_digests, shingle_sets(chunk["text"], width), part_counts.tolist()
        )
        signatures = to_list_array(
            to_signed(np.concatenate(list(digests))), lengths_to_offsets(part_counts)
        )
        yield chunk.select(["group", "text_key"]).append_column(
            "signatures", signatures
        )


def _part_digests(shingles: np.ndarray, n_parts: int) -> np.ndarray:
    hashes = mix64(shingles)
    digests = np.arange(n_parts, dtype=np.uint64) * GOLDEN_GAMMA
    np.add.at(digests, (hashes % np.uint64(n_parts)).view(np.int64), hashes)
    return digests
