"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Identical texts are deduplicated before the join. Potentially similar texts are assigned to
candidate groups, and each size-limited block of a group is searched with DivideSkip. Clustering
does not enumerate pairs: a block emits one link (graph edge) per text, to its local cluster.

A group too large for one block is split, and its most central text (the pivot) is replicated to
every block. This connects a large set of near duplicates in linear time. Only members outside the
pivot's cluster are then searched against all blocks. If there are many, the group is first split
with ``assign_subgroups``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthcast.llm.batches import iter_chunks
from monthcast.llm.components import connected_components
from monthcast.llm.divide_skip import InvertedIndex
from monthcast.llm.frames import (
    with_join_hint,
    unique_column_name,
    materialize,
    with_finding,
)
from monthcast.llm.shingle_groups import (
    candidate_groups,
    build_prefix_table,
    shingle_sets,
)
from monthcast.llm.subgroups import assign_subgroups

_TILE_KEYS = ("group", "query_block", "target_block")
_ROWS_PER_BATCH = 10_000
# Search cost is quadratic in the number of texts just below the threshold, however short they are.
_TEXTS_PER_BLOCK = 200
# Subgrouping also replicates each text a few times, so skip it up to this replication factor.
_COPIES_PER_TEXT = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Match criteria. ``block_bytes`` limits the text per search and does not affect results.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``width``
    words forms a single shingle. Shingles are compared by their length and a 54-bit hash,
    and the threshold is inclusive.
    """

    width: int = 5
    threshold: float = 0.8
    block_bytes: int = 1 << 21

    def __post_init__(self) -> None:
        if self.width < 1 or self.block_bytes < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "width and block_bytes must be positive, and threshold in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that comparisons use exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its cluster's lowest id).

    ``count_links`` adds ``n_links``, the number of other rows that each row matches. This requires
    comparing every pair of near duplicates, which clustering alone avoids.

    Null texts and texts without words never match. Repeated rows count as exact duplicates, and
    rows sharing an id are still compared by their own texts. ``component_id`` ignores null ids, so
    it is null only if every id in the cluster is. Other columns are ignored, and empty input
    returns an empty DataFrame.
    """
    prefixes = build_prefix_table(docs, similarity.width, similarity.ratio)
    candidates = candidate_groups(docs, prefixes)
    clustered_df = _with_cluster(prefixes, candidates, similarity)
    cluster_ids = clustered_df.groupBy("class").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("rows")
    )
    cluster_ids = materialize(
        cluster_ids.filter(F.col("rows") > 1).drop("rows"), "class-ids"
    )
    result = clustered_df.join(with_join_hint(cluster_ids), "class", "left")
    columns = [
        "doc_id",
        "n_shingles",
        F.coalesce("least", "doc_id").alias("component_id"),
    ]
    if count_links:
        result = result.join(
            with_join_hint(_link_counts(prefixes, candidates, similarity)),
            "text_key",
            "left",
        )
        columns.append(F.coalesce("n_links", F.lit(0)).alias("n_links"))
    return result.select(*columns)


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct texts, and a mapping from input rows to texts.

    Each pair appears once as ``left``, ``right`` and ``jaccard``, with ``left < right``. A text is
    identified by a struct of its lowest ``doc_id`` and its digest, which is unique even when ids
    are null or shared. The second table maps each row's ``doc_id`` to that struct, as
    ``representative``. Exact duplicates and repeated rows therefore add mapping rows but no pairs.
    Null and empty texts never match, and other columns are ignored.
    """
    prefixes = build_prefix_table(docs, similarity.width, similarity.ratio)
    pairs = _build_all_pairs_tiles(
        candidate_groups(docs, prefixes), similarity
    ).mapInArrow(
        partial(_list_neighbours, similarity=similarity),
        "one binary, other binary, jaccard double",
    )
    representative = F.struct(F.min("doc_id").alias("doc_id"), "text_key").alias(
        "representative"
    )
    representatives = materialize(
        prefixes.groupBy("text_key").agg(representative), "representatives"
    )
    pairs = materialize(pairs, "pairs")
    pair_cols = ("one", "other")
    for pair_col in pair_cols:
        joined_df = pairs.join(
            with_join_hint(representatives.withColumnRenamed("text_key", pair_col)),
            pair_col,
        )
        pairs = joined_df.withColumn(pair_col, F.col("representative")).drop(
            "representative"
        )
    return (
        pairs.select(
            F.least(*pair_cols).alias("left"),
            F.greatest(*pair_cols).alias("right"),
            "jaccard",
        ),
        prefixes.join(with_join_hint(representatives), "text_key").select(
            "doc_id", "representative"
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster from ``cluster_near_duplicates``, with exactly the input columns.

    The row with the lowest id is kept, with nulls sorted last and ties broken by text digest. Among
    rows with the same id and text, an arbitrary one is kept. Rows without words are all kept.
    """
    prefixes = build_prefix_table(docs, similarity.width, similarity.ratio)
    clustered_df = _with_cluster(prefixes, candidate_groups(docs, prefixes), similarity)
    row_counts = (
        clustered_df.filter(F.col("class").isNotNull())
        .groupBy("class", "text_key", "doc_id")
        .count()
    )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key", "count"
    )
    canonical_df = row_counts.groupBy("class").agg(
        F.min(sort_key).alias("winner"), F.sum("count").alias("rows")
    )
    canonical_df = materialize(canonical_df.filter(F.col("rows") > 1), "class-winners")
    decision_struct = F.struct(
        (F.col("winner.text_key") == F.col("text_key")).alias("wins"),
        F.col("winner.doc_id").alias("doc_id"),
        F.when(F.col("winner.count") > 1, F.col("text_key")).alias("repeated"),
    )
    decisions = clustered_df.join(with_join_hint(canonical_df), "class").select(
        "text_key", decision_struct.alias("finding")
    )

    decision_col = unique_column_name(docs, "verdict")
    decisions = materialize(decisions.distinct(), "class-verdicts")
    decision = F.col(decision_col)
    is_canonical = decision["wins"] & decision["doc_id"].eqNullSafe(F.col("doc_id"))
    annotated_df = with_finding(docs, decisions, decision_col)
    deduped_df = annotated_df.filter(
        decision.isNull() | (is_canonical & decision["repeated"].isNull())
    )
    if not decisions.filter(F.col("finding.repeated").isNotNull()).isEmpty():
        deduped_df = deduped_df.union(
            annotated_df.filter(
                is_canonical & decision["repeated"].isNotNull()
            ).dropDuplicates([decision_col])
        )
    return deduped_df.drop(decision_col)


def _with_cluster(
    prefixes: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add ``class``, the digest of one text in the row's cluster; null for rows without words."""
    labels = _text_components(candidates, similarity).withColumnRenamed(
        "node", "text_key"
    )
    cluster_key = F.when(F.col("n_shingles") > 0, F.coalesce("component", "text_key"))
    labelled_df = prefixes.drop("prefix").join(
        with_join_hint(labels), "text_key", "left"
    )
    return labelled_df.withColumn("class", cluster_key)


def _text_components(candidates: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    members = candidates.select("text_key", "text", "size", F.inline("groups"))
    pivot = F.max(F.struct("weight", "text_key"))["text_key"].alias("pivot")
    group_sizes = members.groupBy("group").agg(
        _blocks_needed(similarity).alias("blocks"), pivot
    )
    split_groups = materialize(group_sizes.filter(F.col("blocks") > 1), "split-groups")

    is_pivot = F.col("text_key") == F.col("pivot")
    block_ids = F.when(is_pivot, _all_block_ids("blocks")).otherwise(
        F.array(_assign_block("blocks"))
    )
    tiles = members.join(with_join_hint(split_groups), "group", "left").select(
        "group",
        F.lit(0).alias("query_block"),
        F.explode(block_ids).alias("target_block"),
        "text",
        F.col("text_key").alias("component"),
        F.lit(True).alias("is_query"),
    )
    links = _links(tiles, similarity)
    labels = connected_components(links)
    if split_groups.isEmpty():
        return labels

    pivot_labels = labels.select(
        F.col("node").alias("pivot"), F.col("component").alias("main")
    )
    split_groups = materialize(
        split_groups.join(with_join_hint(pivot_labels), "pivot", "left"), "split-groups"
    )
    split_members = (
        members.join(with_join_hint(split_groups), "group")
        .join(
            with_join_hint(labels.withColumnRenamed("node", "text_key")),
            "text_key",
            "left",
        )
        .withColumn("component", F.coalesce("component", "text_key"))
    )
    is_outside = F.col("component") != F.coalesce("main", "pivot")
    split_members = _split_large_groups(
        split_members.withColumn("is_outside", is_outside), similarity
    )
    extra_links = _links(
        _build_tiles(split_members.filter("is_outside"), split_members, similarity),
        similarity,
    )
    return (
        labels
        if extra_links.isEmpty()
        else connected_components(links.union(extra_links))
    )


def _split_large_groups(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replace each group with its subgroups if that reduces text replication across tiles."""

    def estimate_replication(df: DataFrame, *keys: str) -> DataFrame:
        n_texts = F.count("*")
        n_outside = F.count_if("is_outside")
        n_blocks = _blocks_needed(similarity)
        n_copies = n_outside * n_blocks + n_texts * F.ceil(
            n_blocks * n_outside / n_texts
        )
        return df.groupBy(*keys).agg(
            n_texts.alias("n_texts"), n_copies.alias("n_copies")
        )

    costly_groups = estimate_replication(members, "group").filter(
        F.col("n_copies") > _COPIES_PER_TEXT * F.col("n_texts")
    )
    if (costly_groups := materialize(costly_groups, "dear-groups")).isEmpty():
        return members
    subgroups = assign_subgroups(
        members.join(with_join_hint(costly_groups), "group"),
        similarity.width,
        similarity.ratio,
    )
    subgroup_members = members.join(with_join_hint(subgroups), ["group", "text_key"])
    split_costs = (
        estimate_replication(subgroup_members, "group", "subgroup")
        .groupBy("group")
        .agg(F.sum("n_copies").alias("after"))
    )
    groups_to_split = costly_groups.join(split_costs, "group", "left").filter(
        F.zeroifnull("after") < F.col("n_copies")
    )
    groups_to_split = with_join_hint(
        materialize(groups_to_split.select("group"), "regrouped")
    )
    regrouped_df = (
        subgroup_members.join(groups_to_split, "group")
        .withColumn("group", F.col("subgroup"))
        .drop("subgroup")
    )
    return members.join(groups_to_split, "group", "left_anti").unionByName(regrouped_df)


def _link_counts(
    prefixes: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a materialized table of ``text_key`` and ``n_links``, including exact duplicates."""
    duplicate_counts = (
        prefixes.filter(F.col("n_shingles") > 0).groupBy("text_key").count()
    )
    duplicate_counts = materialize(
        duplicate_counts.filter(F.col("count") > 1), "copies"
    )
    candidates = candidates.join(
        with_join_hint(duplicate_counts), "text_key", "left"
    ).fillna({"count": 1})
    counts = _build_all_pairs_tiles(candidates, similarity, "count").mapInArrow(
        partial(_count_neighbours, similarity=similarity), "text_key binary, count long"
    )
    counts = counts.union(duplicate_counts.withColumn("count", F.col("count") - 1))
    return materialize(
        counts.groupBy("text_key").agg(F.sum("count").alias("n_links")), "link-counts"
    )


def _build_all_pairs_tiles(
    candidates: DataFrame, similarity: SimilarityConfig, *extra_cols: str
) -> DataFrame:
    """Build tiles that compare each text against all texts in each of its groups."""
    groups = F.col("groups.group")
    members = candidates.select(
        "*", groups.alias("all_groups"), F.explode(groups).alias("group")
    )
    return _partition_by_tile(
        _build_tiles(members, members, similarity),
        "text_key",
        "all_groups",
        *extra_cols,
    )


def _blocks_needed(similarity: SimilarityConfig) -> Column:
    n_blocks = F.greatest(
        F.sum("size") / similarity.block_bytes, F.count("*") / _TEXTS_PER_BLOCK
    )
    return F.least(F.ceil(n_blocks), F.count("*"))


def _assign_block(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("group", "text_key"), F.coalesce(n_blocks_col, F.lit(1)))


def _all_block_ids(n_blocks_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(n_blocks_col) - 1)


def _build_tiles(
    queries: DataFrame, targets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Replicate both sides so each query-target pair in a group shares one size-limited tile."""
    query_blocks = queries.groupBy("group").agg(
        _blocks_needed(similarity).alias("query_blocks")
    )
    target_blocks = targets.groupBy("group").agg(
        _blocks_needed(similarity).alias("target_blocks")
    )
    grid = with_join_hint(
        materialize(query_blocks.join(target_blocks, "group"), "tile-grid")
    )

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.join(grid, "group").select(
            "*",
            F.lit(side == "query").alias("is_query"),
            _assign_block(f"{side}_blocks").alias(f"{side}_block"),
            F.explode(_all_block_ids(f"{other_side}_blocks")).alias(
                f"{other_side}_block"
            ),
        )

    return assign_tiles(queries, "query", "target").unionByName(
        assign_tiles(targets, "target", "query")
    )


def _partition_by_tile(tiles: DataFrame, *extra_cols: str) -> DataFrame:
    df = tiles.select(*_TILE_KEYS, "is_query", "text", *extra_cols)
    return df.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS)


def _links(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    find_links = partial(_link_components, similarity=similarity)
    links = _partition_by_tile(tiles, "component").mapInArrow(
        find_links, "left binary, right binary"
    )
    return materialize(links, "links")


def _index_tiles(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[tuple[list[dict], InvertedIndex]]:
    rows = (
        dict(row, shingles=shingles)
        for chunk in iter_chunks(batches)
        for row, shingles in zip(
            chunk.drop_columns("text").to_pylist(), shingle_sets(chunk["text"], width)
        )
    )
    for _, tile in groupby(rows, itemgetter(*_TILE_KEYS)):
        members = list(tile)
        yield members, InvertedIndex([member.pop("shingles") for member in members])


def _link_components(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Find links between each tile's components, skipping pairs that are already connected."""

    def iter_links() -> Iterator[dict]:
        threshold = similarity.ratio
        for members, index in _index_tiles(batches, similarity.width):
            roots = {member["component"]: i for i, member in enumerate(members)}
            labels = np.array([roots[member["component"]] for member in members])
            unvisited = np.ones(len(members), bool)
            for query_idx in index.central_first().tolist():
                if members[query_idx]["is_query"]:
                    unvisited[query_idx] = False
                    candidate_mask = unvisited & (labels != labels[query_idx])
                    for match_idx in index.similar(
                        query_idx, threshold, candidate_mask
                    ):
                        merge_mask = labels == labels[match_idx]
                        labels[merge_mask], candidate_mask[merge_mask] = (
                            labels[query_idx],
                            False,
                        )
            for component, root in roots.items():
                if labels[root] != root:
                    yield {
                        "left": component,
                        "right": members[labels[root]]["component"],
                    }

    return _to_record_batches(iter_links())


def _find_neighbours(
    members: list[dict], index: InvertedIndex, threshold: Fraction
) -> Iterator[tuple[int, list[int]]]:
    """Yield each query in a tile with its matches. A pair counts only in its lowest shared group."""
    is_target = np.array([not member["is_query"] for member in members])
    for query_idx in np.flatnonzero(~is_target).tolist():
        query = members[query_idx]
        lower_groups = {
            group for group in query["all_groups"] if group < query["group"]
        }
        matches = [
            i
            for i in index.similar(query_idx, threshold, is_target.copy())
            if members[i]["text_key"] != query["text_key"]
            and lower_groups.isdisjoint(members[i]["all_groups"])
        ]
        yield query_idx, matches


def _count_neighbours(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        {
            "text_key": members[query_idx]["text_key"],
            "count": sum(members[i]["count"] for i in matches),
        }
        for members, index in _index_tiles(batches, similarity.width)
        for query_idx, matches in _find_neighbours(members, index, similarity.ratio)
    )


def _list_neighbours(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    def iter_pairs() -> Iterator[dict]:
        for members, index in _index_tiles(batches, similarity.width):
            for query_idx, matches in _find_neighbours(
                members, index, similarity.ratio
            ):
                for match_idx in matches:
                    query_key = members[query_idx]["text_key"]
                    match_key = members[match_idx]["text_key"]
                    if query_key < match_key:
                        yield {
                            "one": query_key,
                            "other": match_key,
                            "jaccard": index.jaccard(query_idx, match_idx),
                        }

    return _to_record_batches(iter_pairs())


def _to_record_batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows)
