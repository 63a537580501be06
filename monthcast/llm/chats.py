"""Deduplicate and render cumulative chat logs using only native Spark expressions.

A service that logs the whole conversation on every request produces many snapshots of it. A rolling
128-bit hash identifies every prefix of turns, and a conversation is a snapshot if its full hash
matches a proper prefix of another. Turn-level windows are partitioned by conversation part, with
only a count and a hash carried between parts, so a very long conversation does not cause skew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthcast.llm.frames import with_join_hint, materialize, text_or_empty
from monthcast.operators.joins import join_null_safe

TURNS_PER_PART = 1024
UNKNOWN_ROLE = "unknown"

_HASH_COLUMNS = ("high", "low")
_PREFIX_KEYS = ["n_turns", *_HASH_COLUMNS]


@dataclass(frozen=True)
class ChatTemplate:
    """A ChatML-style turn template: ``opening``, role, ``separator``, text, ``closing``."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn, escaping embedded markers with a space to prevent turn injection."""
        for marker in filter(None, (self.opening.strip(), self.closing.strip())):
            escaped = F.lit(f"{marker[0]} {marker[1:]}")
            role, text = (
                F.replace(column, F.lit(marker), escaped) for column in (role, text)
            )
        return F.concat(
            F.lit(self.opening), role, F.lit(self.separator), text, F.lit(self.closing)
        )


def maximal_conversations(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the conversations that are not a proper prefix of any other conversation.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. The
    result has ``conv_id``, ``n_turns`` and ``n_copies``. Identical conversations are deduplicated
    to the smallest ID, and ``n_copies`` counts all of them.

    Turn numbers are used only for ordering: gaps are allowed, nulls sort first, and ties are broken
    by a hash of role and text. Duplicate rows count once. A null text is treated as empty, a null
    role becomes ``UNKNOWN_ROLE``, and rows with a null ``conv_id`` form one conversation.
    """
    prefixes = materialize(
        _prefix_hashes(_normalize_turns(turns, turns_per_part)), "turn-prefixes"
    )
    proper_prefixes = (
        prefixes.filter(~F.col("is_last")).select(*_PREFIX_KEYS).distinct()
    )
    return (
        prefixes.filter("is_last")
        .groupBy(*_PREFIX_KEYS)
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
        .join(proper_prefixes, _PREFIX_KEYS, "left_anti")
        .select("conv_id", "n_turns", "n_copies")
    )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return one row for each of the ``maximal_conversations``, with its rendered ``text``.

    Turns are never truncated, empty input gives empty output, and ``turns_per_part`` does not affect
    the result. Each text must fit in a single value; use ``format_turns`` for longer conversations.
    """
    sorted_turns = F.sort_array(F.collect_set(F.struct("order", "text")))
    chats = format_turns(turns, template, turns_per_part).groupBy(
        "conv_id", "n_turns", "n_copies"
    )
    return chats.agg(F.array_join(sorted_turns["text"], "").alias("text"))


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Return each turn of the ``maximal_conversations`` with its rendered ``text`` and ``order``."""
    maximal = materialize(
        maximal_conversations(turns, turns_per_part), "maximal-conversations"
    )
    maximal_turns = join_null_safe(
        _normalize_turns(turns, turns_per_part),
        with_join_hint(maximal),
        ["conv_id"],
        "inner",
    )
    rendered = template.render(F.col("role"), F.col("text")).alias("text")
    return maximal_turns.select(
        *maximal.columns, F.struct("turn", *_HASH_COLUMNS).alias("order"), rendered
    )


def _normalize_turns(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Fill null roles and texts, and add each turn's part number and two content hashes."""
    normalized = turns.select(
        "conv_id",
        F.floor(F.greatest("turn", F.lit(0)) / turns_per_part).alias("part"),
        "turn",
        F.coalesce("role", F.lit(UNKNOWN_ROLE)).alias("role"),
        text_or_empty().alias("text"),
    )
    return normalized.withColumns(
        {col: F.xxhash64(F.lit(col), "role", "text") for col in _HASH_COLUMNS}
    )


def _prefix_hashes(turns: DataFrame) -> DataFrame:
    """Return the length and hash of the prefix ending at each turn, and flag the last turn.

    The prefix hash is the XOR of position-salted turn hashes, so per-part hashes can be combined.
    """
    part_keys = ["conv_id", "part"]
    turn_window = Window.partitionBy(*part_keys).orderBy("turn", *_HASH_COLUMNS)
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    part_window = Window.partitionBy("conv_id").orderBy("part")
    preceding_parts = part_window.rowsBetween(Window.unboundedPreceding, -1)

    turn_hashes = materialize(turns.drop("role", "text").distinct(), "turn-hashes")
    offsets = turn_hashes.groupBy(*part_keys).count()
    offsets = offsets.select(
        *part_keys,
        F.zeroifnull(F.sum("count").over(preceding_parts)).alias("offset"),
        F.sum("count").over(Window.partitionBy("conv_id")).alias("total"),
    )
    ranked = turn_hashes.withColumn("rank", F.row_number().over(turn_window))
    indexed = (
        join_null_safe(ranked, offsets, part_keys, "inner")
        .withColumn("n_turns", F.col("offset") + F.col("rank"))
        .withColumns(
            {f"own_{col}": F.xxhash64(col, "n_turns") for col in _HASH_COLUMNS}
        )
    )
    indexed = materialize(indexed, "placed-turns")
    part_hashes = indexed.groupBy(*part_keys).agg(
        *(F.bit_xor(f"own_{col}").alias(col) for col in _HASH_COLUMNS)
    )
    carried_hashes = part_hashes.select(
        *part_keys,
        *(
            F.bit_xor(col).over(preceding_parts).alias(f"carried_{col}")
            for col in _HASH_COLUMNS
        ),
    )
    rolling_hashes = (
        F.bit_xor(f"own_{col}")
        .over(running_window)
        .bitwiseXOR(F.zeroifnull(f"carried_{col}"))
        .alias(col)
        for col in _HASH_COLUMNS
    )
    return join_null_safe(indexed, carried_hashes, part_keys, "inner").select(
        "conv_id",
        "n_turns",
        *rolling_hashes,
        (F.col("n_turns") == F.col("total")).alias("is_last"),
    )
