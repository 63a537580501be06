"""Tests for k-d tree sharding: size balance, data locality and slot assignment."""

from collections import defaultdict
from datetime import date
from math import asinh
from random import Random
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from monthcast.llm.queries import balanced_shards
from monthcast.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import assert_extra_columns_preserved, make_documents_df
from tests.support import assert_rows, make_df


def group_by_shard(sharded_df):
    """Collect rows by shard and assert that each shard's slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in sharded_df.collect():
        shards[row.shard].append(row)
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return shards


def reference_kd_tree_leaves(points, target_bytes):
    """Return the ids in each leaf of a recursive k-d tree over (id, size, *coordinates) rows."""
    sizes = points[:, 1]
    if sizes.sum() <= target_bytes or len(points) == 1:
        return [sorted(points[:, 0])]
    widths = np.ptp(points[:, 2:], axis=0)
    points = points[
        np.argsort(points[:, 2 + np.flatnonzero(widths == widths.max())[-1]])
    ]
    left_mask = np.cumsum(points[:, 1]) - points[:, 1] / 2 <= sizes.sum() / 2
    return reference_kd_tree_leaves(
        points[left_mask], target_bytes
    ) + reference_kd_tree_leaves(points[~left_mask], target_bytes)


def test_shards_match_reference_kd_tree_leaves(spark):
    rng, target_bytes = Random(3), 1700
    sizes = [2000, *rng.choices((1, 5, 40, 400), k=79)]
    axes = rng.sample(range(900), 80), rng.sample(range(-200, 200), 80)
    docs_df = make_df(
        spark, zip(range(80), sizes, *axes), "doc_id long, slot long, x int, y int"
    )
    sharded_df = assign_shards(
        docs_df, ["x", "y"], target_bytes, size=F.col("slot"), group=F.col("doc_id")
    )
    ids_by_shard = {
        shard: sorted(x.doc_id for x in rows)
        for shard, rows in group_by_shard(sharded_df).items()
    }

    scaled_axes = (np.array(list(map(asinh, axis))) for axis in axes)
    points = np.column_stack(
        [range(80), sizes, *((x - x.min()) / np.ptp(x) for x in scaled_axes)]
    )
    assert ids_by_shard == dict(
        enumerate(reference_kd_tree_leaves(points, target_bytes))
    )
    assert all(
        ids == [0] or sum(sizes[n] for n in ids) <= target_bytes
        for ids in ids_by_shard.values()
    )


def test_groups_up_to_shard_size_are_colocated_without_skew(spark):
    texts = [
        *["copy1"] * 95,
        *["copy2"] * 60,
        *["copy3"] * 29,
        *(f"{n:05}" for n in range(216)),
    ]
    Random(1).shuffle(texts)
    shards = group_by_shard(
        assign_shards(
            make_documents_df(spark, enumerate(texts)), ["doc_id"], n_shards=4
        )
    )
    assert [len(rows) for rows in shards.values()] == [100] * 4
    assert sum(len({row.text for row in rows}) for rows in shards.values()) == len(
        set(texts)
    )


def test_grid_is_partitioned_into_quadrants_and_written_in_slot_order(spark, tmp_path):
    rows = [
        (16 * x + y, "abc", 1000 + x, date(2023, 1, 1 + y))
        for x in range(16)
        for y in range(16)
    ]
    grid_df = make_df(spark, rows, "doc_id long, text string, x int, day date")
    write_shards(
        assign_shards(grid_df, ["x", "day"], target_bytes=300), f"{tmp_path}/shards"
    )
    shards = group_by_shard(spark.read.parquet(f"{tmp_path}/shards"))
    assert sorted(shards) == [0, 1, 2, 3]
    for shard_rows in shards.values():
        assert [row.slot for row in shard_rows] == list(range(64))
        assert len({(row.x < 1008, row.day.day <= 8) for row in shard_rows}) == 1


def test_skewed_key_is_split_and_edge_case_rows_are_assigned(spark, no_broadcasts):
    rows = [
        *((n, "same") for n in range(400)),
        (None, None),
        (None, None),
        (400, ""),
        (400, "é"),
    ]
    edge_values = F.array(
        *map(F.lit, (None, float("nan"), float("inf"), float("-inf"), -1.0))
    )
    coordinate = F.when(F.col("doc_id") < 5, edge_values[F.col("doc_id")]).otherwise(
        7.0
    )
    docs_df = make_documents_df(spark, rows).withColumns(
        {"x": coordinate, "shard": F.lit(None).cast("int")}
    )
    sharded_df = assign_shards(docs_df, ["x", "size", "shard"], n_shards=4)
    assert_rows(sharded_df.select("doc_id", "text"), rows)
    assert_extra_columns_preserved(sharded_df)
    assert all(
        97 <= len(shard_rows) <= 105
        for shard_rows in group_by_shard(sharded_df).values()
    )


def test_duplicates_are_colocated_regardless_of_metadata(spark):
    docs_df = make_documents_df(spark, [(n, f"text {n % 100:02}") for n in range(300)])
    shards = group_by_shard(assign_shards(docs_df, ["doc_id"], n_shards=2))
    assert [
        (len(rows), len({row.text for row in rows})) for rows in shards.values()
    ] == [(150, 50)] * 2


def test_oversized_document_gets_its_own_shard(spark):
    docs_df = make_documents_df(spark, [(1, "a"), (2, "b"), (3, "x" * 2_000_000)])
    shards = group_by_shard(assign_shards(docs_df, ["doc_id"], n_shards=2))
    assert {shard: len(shard_rows) for shard, shard_rows in shards.items()} == {
        0: 2,
        1: 1,
    }


def test_empty_input_writes_no_shards_and_existing_path_is_rejected(spark, tmp_path):
    sharded_df = assign_shards(make_documents_df(spark, []), ["doc_id"], n_shards=2)
    assert sharded_df.collect() == []
    write_shards(sharded_df, f"{tmp_path}/shards")
    assert not list(tmp_path.glob("shards/shard=*"))
    with pytest.raises(Exception, match="already exists"):
        write_shards(sharded_df, f"{tmp_path}/shards")


@pytest.mark.parametrize(
    "options", [{}, {"n_shards": 3}, {"n_shards": 2, "target_bytes": 9}]
)
def test_invalid_sizing_options_are_rejected(spark, options):
    with pytest.raises(ValueError):
        assign_shards(make_documents_df(spark, []), ["doc_id"], **options)


def test_shards_query_preserves_documents_and_balances_sizes(spark, corpus_dir):
    shards = group_by_shard(balanced_shards(spark, corpus_dir))
    docs = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    expected = [
        (d["doc_id"], len(d["text"].encode()) + 1, crc32(d["text"].encode()))
        for d in docs
    ]
    assert_rows(
        (row[:3] for shard_rows in shards.values() for row in shard_rows), expected
    )
    sizes = [size for _, size, _ in expected]
    for shard in range(16):
        assert abs(sum(row.size for row in shards[shard]) - sum(sizes) / 16) < max(
            sizes
        )
