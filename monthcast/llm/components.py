"""Connected components of an edge list, using local contraction (Łącki et al. 2018)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.frames import with_join_hint, materialize


def connected_components(edges: DataFrame, links_per_block: int = 10_000) -> DataFrame:
    """Return each ``node`` and its ``component`` for a materialized edge list (``left``, ``right``).

    Each component is labelled with one of its node IDs. Every iteration assigns new random
    priorities and relabels each node to the first node, in priority order, reachable within a block
    of edges. Even a long chain therefore converges in a logarithmic number of iterations, and there
    is no limit on node degree.
    """
    node_type = edges.schema["left"].dataType.simpleString()
    contract = partial(_contract_edges, links_per_block=links_per_block)
    labels, n_edges = None, edges.count()
    for iteration in count():
        priorities = (
            F.xxhash64(side, F.lit(iteration)).alias(f"{side}_lot")
            for side in ("left", "right")
        )
        mapping = (
            edges.coalesce(n_edges // links_per_block + 1)
            .select("left", "right", *priorities)
            .mapInArrow(contract, f"old {node_type}, lot long, new {node_type}")
            .groupBy("old")
            .agg(F.min_by("new", "lot").alias("new"))
        )
        mapping = materialize(mapping, "component-names")
        labels = (
            _relabel_nodes(labels, "component", mapping)
            if iteration
            else mapping.toDF("node", "component")
        )
        edges = _relabel_nodes(_relabel_nodes(edges, "left", mapping), "right", mapping)
        edges = edges.filter(F.col("left") != F.col("right")).select(
            F.least("left", "right").alias("left"),
            F.greatest("left", "right").alias("right"),
        )
        edges = materialize(edges.distinct(), "component-links")
        if not (n_edges := edges.count()):
            return (
                materialize(labels.select("node", "component"), "components")
                if iteration
                else labels
            )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = df.join(
        with_join_hint(mapping.withColumnRenamed("old", column)), column, "left"
    )
    return joined.withColumn(column, F.coalesce("new", column)).drop("new")


def _contract_edges(
    batches: Iterable[pa.RecordBatch], links_per_block: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        node_type = batch["left"].type
        for start in range(0, len(batch), links_per_block):
            roots = _find_component_roots(
                batch.slice(start, links_per_block).to_pylist()
            )
            rows = [
                {"old": old, "lot": priority, "new": new}
                for (_, old), (priority, new) in roots.items()
            ]
            schema = pa.schema({"old": node_type, "lot": pa.int64(), "new": node_type})
            yield pa.RecordBatch.from_pylist(rows, schema)


def _find_component_roots(edges: Iterable[dict]) -> dict[tuple, tuple]:
    """Map each node to its root using union-find. Nodes are ``(priority, node ID)`` tuples."""
    parents: dict[tuple, tuple] = {}

    def find_root(node: tuple) -> tuple:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parent
        return node

    for edge in edges:
        low, high = sorted(
            find_root((edge[f"{side}_lot"], edge[side])) for side in ("left", "right")
        )
        parents[high] = low
    return {node: find_root(node) for node in parents}
