"""Build a prefix trie of conversation turns and compute the token savings from prefix sharing.

Conversations that share a system prompt or opening turns need that prefix computed only once.
Each node is a distinct prefix, identified by a 128-bit rolling hash, so the trie is built by
aggregation rather than traversal. ``time_forward`` then computes subtree totals for every node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import count, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from monthcast.llm.frames import with_join_hint, materialize, text_or_empty
from monthcast.llm.time_forward import QUEUE_CAPACITY, subtree_totals
from monthcast.operators.joins import join_null_safe

_HASH_COLUMNS = ("high", "low")
_TURN_NUMBERS_PER_PART = 4096
_ID_BITS_PER_CHUNK = 8
_DIGESTS_PER_BATCH = 10_000


class PrefixTrie(NamedTuple):
    """A trie's ``nodes`` and its ``ends``, which maps each ``conv_id`` to its terminal ``node``."""

    nodes: DataFrame
    ends: DataFrame


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    n_tokens: Column | None = None,
    shard_span: int = 1024,
    queue_capacity: int = QUEUE_CAPACITY,
) -> PrefixTrie:
    """Build a prefix trie from ``turns`` (columns ``conv_id``, ``turn``, ``role`` and ``text``).

    A node contains the conversations that start with its prefix. The root, at depth 0, contains
    all conversations, including those in ``conv_ids`` with no turns. Node columns:

    - ``node``, ``parent``, ``depth``: the node's ID, its parent's ID and its depth.
    - ``conv_id``, ``parent_conv_id``: the minimum conversation ID of the node and of its parent.
      The node's turns can be read from conversation ``conv_id``.
    - ``n_convs``, ``n_ending``, ``n_children``: counts of the node's conversations, those that
      end at it, and its children.
    - ``n_tokens``: the length of the node's last turn, given by the ``n_tokens`` expression or,
      by default, in code points.
    - ``n_nodes``, ``n_leaves``, ``saved_tokens``: subtree totals, including the node itself.
      ``saved_tokens`` is the sum of ``(n_convs - 1) * n_tokens``.

    A shard has at most ``shard_span`` levels of at most ``shard_span`` nodes each. If the number
    of shard roots exceeds that size, they are sharded recursively. Neither ``shard_span`` nor
    ``queue_capacity`` affects the result.

    Turn numbers are used only for ordering: gaps are allowed, nulls sort first, and ties are broken
    by a hash of role and text. Duplicate rows count as separate turns. A null role or text is
    treated as empty, and text is hashed without truncation. Rows with a null ``conv_id`` form one
    conversation, which is ignored when taking the minimum ID. Other columns are ignored. If there
    are no conversations, the trie has no nodes, not even a root.
    """
    if shard_span < 2:
        raise ValueError("a shard must span at least two levels")
    token_count = (
        F.length(text_or_empty()) if n_tokens is None else F.zeroifnull(n_tokens)
    )
    content_cols = (F.coalesce("role", F.lit("")), text_or_empty())
    hash_exprs = (
        F.xxhash64(F.lit(name), *content_cols).alias(name) for name in _HASH_COLUMNS
    )
    hashed_turns = turns.select(
        "conv_id", "turn", *hash_exprs, token_count.cast("long").alias("n_tokens")
    )
    prefixes = _build_prefixes(
        materialize(hashed_turns, "turn-hashes"), conv_ids, shard_span
    )
    shard_levels = _iter_shard_levels(prefixes, shard_span)

    nodes = (
        next(shard_levels)
        .groupBy("node", "parent", "depth", "shard")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.count_if("is_last").alias("n_ending"),
            F.max("n_tokens").alias("n_tokens"),
        )
    )
    node_metrics = {
        "n_nodes": F.lit(1).cast("long"),
        "n_leaves": (F.col("n_ending") == F.col("n_convs")).cast("long"),
        "saved_tokens": (F.col("n_convs") - 1) * F.col("n_tokens"),
    }
    linked_nodes = _with_parents(materialize(nodes, "trie-nodes"), shard_span)
    totals = subtree_totals(
        linked_nodes.withColumns(node_metrics),
        list(node_metrics),
        queue_capacity,
        shard_levels,
        shard_span**2,
    )
    node_cols = ("node", "parent", "depth", "conv_id", "parent_conv_id")
    metric_cols = ("n_convs", "n_ending", "n_children", "n_tokens", *node_metrics)
    ends = prefixes.filter("is_last").select("conv_id", "node")
    return PrefixTrie(totals.select(*node_cols, *metric_cols), ends)


def with_depth(turns: DataFrame, *tiebreak_cols: str) -> DataFrame:
    """Add ``depth``, the 1-based row number per conversation by ``turn`` and ``tiebreak_cols``.

    Rows are sorted within ranges of turn numbers to spread very long conversations across tasks.
    """
    partition_keys = ["conv_id", "part"]
    bucketed_turns = turns.withColumn(
        "part", F.floor(F.col("turn") / _TURN_NUMBERS_PER_PART)
    )
    n_preceding = F.sum("count").over(_preceding_rows_window("part"))
    offsets = (
        bucketed_turns.groupBy(*partition_keys)
        .count()
        .select(*partition_keys, n_preceding.alias("offset"))
    )
    offsets = materialize(offsets.filter(F.col("offset") > 0), "turn-offsets")
    row_number = F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy("turn", *tiebreak_cols)
    )
    return (
        join_null_safe(
            bucketed_turns.withColumn("depth", row_number),
            with_join_hint(offsets),
            partition_keys,
            "left",
        )
        .withColumn("depth", F.col("depth") + F.zeroifnull("offset"))
        .drop("part", "offset")
    )


def _preceding_rows_window(order: str) -> WindowSpec:
    return (
        Window.partitionBy("conv_id")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _build_prefixes(
    hashed_turns: DataFrame, conv_ids: DataFrame | None, span: int
) -> DataFrame:
    """Materialize one row per conversation and depth (from 0), with its ``node`` and ``parent``.

    A prefix hash is the XOR of its turn hashes, each rehashed with its depth. It can therefore be
    accumulated within bands of ``span`` levels, carrying only one value per band to later bands.
    """
    all_conv_ids = hashed_turns.select("conv_id")
    if conv_ids is not None:
        all_conv_ids = all_conv_ids.union(conv_ids.select("conv_id"))
    root_rows = all_conv_ids.distinct().withColumns(
        {name: F.lit(0).cast("long") for name in ("depth", "n_tokens", *_HASH_COLUMNS)}
    )
    hash_terms = (
        with_depth(hashed_turns, *_HASH_COLUMNS)
        .withColumns({name: F.xxhash64(name, "depth") for name in _HASH_COLUMNS})
        .drop("turn")
        .unionByName(root_rows)
        .withColumn("band", F.floor(F.col("depth") / span))
    )
    band_keys = ["conv_id", "band"]
    carry_hashes = (
        hash_terms.groupBy(*band_keys)
        .agg(*(F.bit_xor(name).alias(name) for name in _HASH_COLUMNS))
        .select(
            *band_keys,
            F.max("band").over(Window.partitionBy("conv_id")).alias("last_band"),
            *(
                F.bit_xor(name)
                .over(_preceding_rows_window("band"))
                .alias(f"carried_{name}")
                for name in _HASH_COLUMNS
            ),
        )
        .filter(F.col("last_band") > 0)
    )
    band_window = Window.partitionBy(*band_keys).orderBy("depth")
    running_window = band_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefix_hash = [
        F.bit_xor(name).over(running_window).bitwiseXOR(F.zeroifnull(f"carried_{name}"))
        for name in _HASH_COLUMNS
    ]
    parent_hash = [
        value.bitwiseXOR(F.col(name)) for value, name in zip(prefix_hash, _HASH_COLUMNS)
    ]
    is_last = F.lead("depth").over(band_window).isNull() & (
        F.col("band") == F.zeroifnull("last_band")
    )
    prefixes = join_null_safe(
        hash_terms,
        with_join_hint(materialize(carry_hashes, "carries")),
        band_keys,
        "left",
    ).select(
        *band_keys,
        "depth",
        "n_tokens",
        _node_id(prefix_hash).alias("node"),
        F.when(F.col("depth") > 0, _node_id(parent_hash)).alias("parent"),
        is_last.alias("is_last"),
    )
    return materialize(prefixes, "prefixes")


def _node_id(hash_halves: Iterable[Column]) -> Column:
    return F.unhex(F.concat(*(F.lpad(F.hex(half), 16, "0") for half in hash_halves)))


def _iter_shard_levels(prefixes: DataFrame, span: int) -> Iterator[DataFrame]:
    """Yield ``prefixes`` with a ``shard`` column indefinitely, squaring the span each time.

    The trie is split at band boundaries and wherever the conversation count drops below a power of
    ``span``. Nodes at the same depth in a shard hold disjoint subsets of its root's conversations,
    each more than ``1 / span`` of them. This bounds shard width even if all share one prompt.
    """
    hot_nodes = prefixes.groupBy("node").count().filter(F.col("count") >= span)
    tier = F.floor(F.log(float(span), "count")).alias("tier")
    tiered_prefixes = prefixes.join(
        with_join_hint(materialize(hot_nodes.select("node", tier), "crowded")),
        "node",
        "left",
    )
    for exponent in (2**level for level in count()):
        band = F.floor(F.col("depth") / float(span**exponent))
        shard_window = Window.partitionBy(
            "conv_id", band, F.floor(F.zeroifnull("tier") / exponent)
        )
        yield tiered_prefixes.withColumn(
            "shard", F.first("node").over(shard_window.orderBy("depth"))
        )


def _with_parents(nodes: DataFrame, span: int) -> DataFrame:
    """Add ``parent_conv_id`` and ``parent_shard`` to materialized nodes.

    Within a band, a parent with one conversation has the same values as its child and needs no
    lookup. The few hot parents are joined first, so that their keys do not skew the large join.
    """
    node_attrs = F.struct("conv_id", "shard")
    is_hot = F.col("n_convs") >= span
    needs_lookup = (F.col("n_convs") > 1) | ((F.col("depth") + 1) % span == 0)
    hot_parents = nodes.filter(is_hot).select(
        F.col("node").alias("parent"), node_attrs.alias("crowded")
    )
    other_parents = nodes.filter(needs_lookup & ~is_hot).select(
        F.col("node").alias("wanted"), node_attrs.alias("other")
    )
    parent_attrs = F.when(
        F.col("depth") > 0, F.coalesce("crowded", "other", node_attrs)
    )
    return (
        nodes.join(
            with_join_hint(materialize(hot_parents, "crowded-parents")),
            "parent",
            "left",
        )
        .withColumn("wanted", F.nvl2("crowded", "node", "parent"))
        .join(other_parents, "wanted", "left")
        .withColumns(
            {
                "parent_conv_id": parent_attrs["conv_id"],
                "parent_shard": parent_attrs["shard"],
            }
        )
        .drop("crowded", "wanted", "other")
    )


def digest_terminal_ids(ends: DataFrame) -> DataFrame:
    """Compute ``ends_sha256``, the SHA-256 of the conversation IDs that end at each ``node``.

    The digest fingerprints a group of identical conversations. Non-null IDs are sorted ascending
    and comma-separated. They are concatenated in small chunks across the cluster; hashing must
    consume the chunks in order, but holds only one at a time.
    """
    sorted_ids = F.sort_array(F.collect_list("conv_id")).cast("array<string>")
    return (
        ends.dropna(subset="conv_id")
        .groupBy("node", F.shiftright("conv_id", _ID_BITS_PER_CHUNK).alias("chunk"))
        .agg(F.array_join(sorted_ids, ",").cast("binary").alias("ids"))
        .repartition("node")
        .sortWithinPartitions("node", "chunk")
        .mapInArrow(_digest_chunks, "node binary, ends_sha256 string")
    )


def _digest_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(chunks: Iterator[tuple[bytes, bytes]]) -> str:
        hasher = hashlib.sha256(next(chunks)[1])
        for _, ids in chunks:
            hasher.update(b"," + ids)
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
    )
    digests = (
        (node, compute_digest(chunks)) for node, chunks in groupby(rows, itemgetter(0))
    )
    while digest_batch := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.record_batch(
            list(map(list, zip(*digest_batch))), names=["node", "ends_sha256"]
        )
