"""Compute subtree totals of a large forest with time-forward processing (Chiang et al. 1995).

Spark's external sort puts the nodes in reverse level order, and a task scans them in one pass. Each
node pops its children's totals from a priority queue, adds its own values, and pushes the sum keyed
by its parent's position in the scan order. No random access to nodes is needed.
"""

from __future__ import annotations

import heapq
import pickle
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import islice
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthcast.llm.frames import with_join_hint, materialize

QUEUE_CAPACITY = 200_000
_ITEMS_PER_PAGE = 256
_RUNS_PER_MERGE = 64

_Sweep = Callable[[DataFrame, Sequence[str]], DataFrame]
_SumRoots = Callable[[DataFrame, int], DataFrame]


class SpillingQueue:
    """A priority queue of tuples that spills to sorted runs on disk when it reaches ``capacity``.

    Each run buffers one page in memory, and runs are merged once there are too many. Spill files
    are anonymous temporary files local to the running task, like Spark's own spills.
    """

    def __init__(self, capacity: int = QUEUE_CAPACITY) -> None:
        self._capacity = capacity
        self._fresh: list[tuple] = []
        self._runs: list[tuple[tuple, int, Iterator[tuple]]] = []
        self.n_spills = 0

    def push(self, item: tuple) -> None:
        heapq.heappush(self._fresh, item)
        if len(self._fresh) >= self._capacity:
            self._spill()

    def pop_through(self, priority: tuple) -> Iterator[tuple]:
        """Pop and yield every item whose first element is at most ``priority``."""
        while self._fresh and self._fresh[0][0] <= priority:
            yield heapq.heappop(self._fresh)
        while self._runs and self._runs[0][0][0] <= priority:
            item, run_id, rest = heapq.heappop(self._runs)
            if (next_item := next(rest, None)) is not None:
                heapq.heappush(self._runs, (next_item, run_id, rest))
            yield item

    def _spill(self) -> None:
        runs_to_merge = []
        if len(self._runs) >= _RUNS_PER_MERGE:
            runs_to_merge, self._runs = self._runs, []
        in_memory = sorted([*self._fresh, *(head for head, _, _ in runs_to_merge)])
        run = _spill_to_disk(
            heapq.merge(in_memory, *(rest for _, _, rest in runs_to_merge))
        )
        self._fresh = []
        self.n_spills += 1
        heapq.heappush(self._runs, (next(run), self.n_spills, run))


def _spill_to_disk(items: Iterator[tuple]) -> Iterator[tuple]:
    with tempfile.TemporaryFile() as file:
        n_pages = 0
        while page := list(islice(items, _ITEMS_PER_PAGE)):
            pickle.dump(page, file)
            n_pages += 1
        file.seek(0)
        for _ in range(n_pages):
            yield from pickle.load(file)


def subtree_totals(
    nodes: DataFrame,
    measures: Sequence[str],
    queue_capacity: int = QUEUE_CAPACITY,
    coarser_shardings: Iterable[DataFrame] = (),
    max_roots: int = 0,
) -> DataFrame:
    """Replace each long-typed column in ``measures`` with its sum over the node's subtree.

    ``nodes`` must have ``node``, ``parent``, ``depth``, ``shard`` and ``parent_shard`` (the shard
    of the node's parent). A shard is a connected subgraph of bounded size, identified by its root
    node. ``n_children`` is added and other columns pass through.

    Totals are aggregated bottom-up within each shard, then across the shard roots. The few shards
    with child shards are swept again to add those children's totals. This takes three sweeps
    regardless of the forest's depth.

    A single task handles up to ``max_roots`` roots. Beyond that, the roots form their own forest,
    which is aggregated recursively using the next entry of ``coarser_shardings``. Each entry maps
    every ``node`` to a ``shard`` that is a union of shards from the previous level.
    """
    sweep = partial(_sweep, queue_capacity=queue_capacity)
    shardings = iter(coarser_shardings)

    def sum_roots(contracted: DataFrame, n_roots: int) -> DataFrame:
        if n_roots <= max_roots or (sharding := next(shardings, None)) is None:
            return sweep(contracted.withColumn("shard", F.lit(0)), measures)
        return _compute_subtree_totals(
            _reshard(contracted, sharding), measures, sweep, sum_roots
        )

    return _compute_subtree_totals(
        nodes.withColumn("due", F.col("depth") - 1), measures, sweep, sum_roots
    )


def _compute_subtree_totals(
    nodes: DataFrame, measures: Sequence[str], sweep: _Sweep, sum_roots: _SumRoots
) -> DataFrame:
    """Compute ``subtree_totals`` for a forest where ``due`` is the depth of each node's parent."""
    is_root = F.col("node") == F.col("shard")
    initialized = nodes.withColumns(
        {"due": F.when(~is_root, F.col("due")), "n_children": F.lit(0).cast("long")}
    )
    local_totals = materialize(sweep(initialized, measures), "shard-totals")

    roots = local_totals.filter(is_root)
    sum_exprs = [F.sum(name).alias(f"sent_{name}") for name in measures]
    child_total_cols = [f"sent_{name}" for name in measures]
    internal_shards = materialize(
        roots.select(F.col("parent_shard").alias("shard")).dropna().distinct(), "inner"
    )
    child_shard_totals = (
        _aggregate_shard_roots(
            roots, with_join_hint(internal_shards), measures, sum_roots
        )
        .groupBy(F.col("parent").alias("node"))
        .agg(F.count("*").alias("n_senders"), *sum_exprs)
    )
    internal_shard_nodes = (
        local_totals.join(with_join_hint(internal_shards), "shard", "left_semi")
        .join(child_shard_totals, "node", "left")
        .fillna(0, ["n_senders", *child_total_cols])
        .withColumn("n_children", F.col("n_senders"))
    )
    internal_shard_totals = sweep(internal_shard_nodes, child_total_cols).withColumns(
        {name: F.col(name) + F.col(f"sent_{name}") for name in measures}
    )
    leaf_shard_totals = local_totals.join(
        with_join_hint(internal_shards), "shard", "left_anti"
    )
    return leaf_shard_totals.unionByName(
        internal_shard_totals.select(*local_totals.columns)
    ).drop("due")


def _aggregate_shard_roots(
    roots: DataFrame,
    internal_shards: DataFrame,
    measures: Sequence[str],
    sum_roots: _SumRoots,
) -> DataFrame:
    """Return each shard root's ``parent`` and the totals of that shard and its descendants.

    Leaf shard totals are already final. They are pre-aggregated into their parent shard, so the
    sweep reads one row per internal shard regardless of fan-out.
    """
    leaf_roots, internal_roots = (
        roots.join(internal_shards, "shard", how) for how in ("left_anti", "left_semi")
    )
    partial_totals = internal_roots.select("shard", *measures).union(
        leaf_roots.select("parent_shard", *measures)
    )
    parent_depths = internal_roots.select(
        F.col("shard").alias("parent_shard"), F.col("depth").alias("due")
    )
    contracted = (
        partial_totals.groupBy("shard")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .join(
            internal_roots.select(
                "shard", "depth", "parent", "parent_shard", "n_children"
            ),
            "shard",
        )
        .join(parent_depths, "parent_shard", "left")
        .withColumnsRenamed(
            {"parent": "hangs_from", "shard": "node", "parent_shard": "parent"}
        )
    )
    root_totals = sum_roots(contracted, internal_shards.count())
    return leaf_roots.select("parent", *measures).union(
        root_totals.select("hangs_from", *measures)
    )


def _reshard(forest: DataFrame, sharding: DataFrame) -> DataFrame:
    """Add ``shard`` and ``parent_shard`` from ``sharding``, which may contain duplicate rows."""
    sharded = materialize(
        forest.join(sharding.select("node", "shard").distinct(), "node"), "upper-forest"
    )
    parents = sharded.select(
        F.col("node").alias("parent"), F.col("shard").alias("parent_shard")
    )
    return sharded.join(with_join_hint(parents), "parent", "left")


def _sweep(nodes: DataFrame, measures: Sequence[str], queue_capacity: int) -> DataFrame:
    """Scan each shard bottom-up, adding each node's totals to its parent at depth ``due``, if set."""
    sorted_nodes = nodes.repartition("shard").sortWithinPartitions(
        "shard", F.desc("depth"), "node"
    )
    propagate = partial(
        _propagate_totals, measures=list(measures), queue_capacity=queue_capacity
    )
    return sorted_nodes.mapInArrow(propagate, nodes.schema)


def _propagate_totals(
    batches: Iterable[pa.RecordBatch], measures: list[str], queue_capacity: int
) -> Iterator[pa.RecordBatch]:
    queue = SpillingQueue(queue_capacity)
    sum_cols = ["n_children", *measures]
    for batch in batches:
        columns = (
            batch[name].to_pylist()
            for name in ("depth", "node", "due", "parent", *sum_cols)
        )
        results = []
        for depth, node, parent_depth, parent, n_children, *totals in zip(*columns):
            for _, child_totals in queue.pop_through((-depth, node)):
                n_children += 1
                totals = list(map(add, totals, child_totals))
            if parent_depth is not None:
                queue.push(((-parent_depth, parent), totals))
            results.append((n_children, *totals))
        for name, values in zip(sum_cols, zip(*results)):
            col_index = batch.schema.get_field_index(name)
            batch = batch.set_column(
                col_index, batch.field(col_index), pa.array(values, pa.int64())
            )
        yield batch
