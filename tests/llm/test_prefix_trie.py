"""Tests for the conversation trie against a dict-based reference. All turns are synthetic."""

import hashlib
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from monthcast.llm import prefix_trie, time_forward
from monthcast.llm.prefix_trie import build_trie
from monthcast.llm.queries import shared_prefix_report
from monthcast.llm.time_forward import SpillingQueue, subtree_totals
from tests.support import assert_rows, make_df, collect_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
COUNT_COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens".split()
)


def reference_prefix_report(conversations: dict[int, list]) -> list[tuple]:
    """Compute the expected ``shared_prefix_report`` rows from lists of (role, text) turns."""
    conv_ids = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids[tuple(turns[:depth])].append(conv_id)
    for prefix in filter(None, conv_ids):
        children[prefix[:-1]].add(prefix)

    def get_subtree(prefix):
        nodes = [prefix]
        for node in nodes:
            nodes += children[node]
        return nodes

    def build_row(prefix):
        terminal_ids = (
            str(x) for x in conv_ids[prefix] if len(conversations[x]) == len(prefix)
        )
        return (
            conv_ids[prefix][0],
            len(prefix),
            conv_ids[prefix[:-1]][0] if prefix else None,
            len(conv_ids[prefix]),
            len(children[prefix]),
            sum(not children[node] for node in get_subtree(prefix)),
            sum(
                (len(conv_ids[node]) - 1) * len(node[-1][1])
                for node in get_subtree(prefix)
                if node
            ),
            hashlib.sha256(",".join(terminal_ids).encode()).hexdigest(),
        )

    return list(map(build_row, conv_ids))


def generate_branching_conversations(count: int) -> dict[int, list]:
    """Generate conversations that extend earlier prefixes; about a third duplicate the first."""
    rng = Random(5)
    conversations = {-7: [("system", "é😀"), ("user", "hi"), ("assistant", "")]}
    for conv_id in rng.sample(range(2000), count):
        base_turns = rng.choice(list(conversations.values()))
        new_turns = [
            ("user", "ab"[: rng.randint(0, 2)]) for _ in range(rng.randint(0, 7))
        ]
        conversations[conv_id] = (
            conversations[-7]
            if conv_id % 3 == 0
            else base_turns[: rng.randint(0, 20)] + new_turns
        )
    return conversations


def make_conversation_dfs(spark, conversations: dict[int, list]):
    rows = [
        (conv_id, index * 1500 - 3000, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    Random(1).shuffle(rows)
    return make_df(spark, rows, TURNS_SCHEMA), make_df(
        spark, [(x,) for x in conversations], "conv_id long"
    )


def test_report_matches_reference_trie(spark):
    conversations = {**generate_branching_conversations(200), 5000: []}
    assert_rows(
        shared_prefix_report(*make_conversation_dfs(spark, conversations)),
        reference_prefix_report(conversations),
    )


def test_small_shards_and_queues_preserve_results_and_bound_shard_size(
    spark, no_broadcasts, monkeypatch
):
    def subtree_totals_spy(nodes, *args):
        shard_sizes.extend(collect_rows(nodes.groupBy("shard").count().select("count")))
        return subtree_totals(nodes, *args)

    shard_sizes = []
    conversations = generate_branching_conversations(200)
    monkeypatch.setattr(prefix_trie, "subtree_totals", subtree_totals_spy)
    trie = build_trie(
        *make_conversation_dfs(spark, conversations), shard_span=3, queue_capacity=2
    )
    nodes = collect_rows(trie.nodes.select(*COUNT_COLUMNS, "n_nodes"))
    expected = reference_prefix_report(conversations)
    assert_rows([row[:-1] for row in nodes], [row[:-1] for row in expected])
    assert max(row[-1] for row in nodes) == len(expected)
    assert max(shard_sizes) <= (3 * 3,)


def test_many_roots_are_resharded_to_bound_single_task_input(spark, monkeypatch):
    def sweep_spy(nodes, *args, **kwargs):
        if dict(nodes.dtypes)["shard"] != "binary":
            single_task_row_counts.append(nodes.count())
        return original_sweep(nodes, *args, **kwargs)

    single_task_row_counts = []
    original_sweep = time_forward._sweep
    monkeypatch.setattr(time_forward, "_sweep", sweep_spy)
    chains = {
        3000 + n: [("user", str(n % 4)), *[("user", str(n))] * 2 * n] for n in range(12)
    }
    conversations = generate_branching_conversations(150) | chains
    trie = build_trie(*make_conversation_dfs(spark, conversations), shard_span=5)
    assert_rows(
        trie.nodes.select(*COUNT_COLUMNS),
        [row[:-1] for row in reference_prefix_report(conversations)],
    )
    assert 0 < sum(single_task_row_counts) <= 5 * 5


def test_handles_edge_case_turns(spark):
    long_text = "x" * 300_000
    rows = [
        *((1, 0, "user", text) for text in ("tie", "other")),
        *((2, 9, "user", text) for text in ("other", "tie")),
        (3, None, None, None),
        *[(3, -5, "user", long_text)] * 2,
        (None, 0, "", ""),
        (None, 1, "user", long_text),
    ]
    conflicting_columns = [
        F.lit("x").alias(name) for name in ("node", "depth", "part", "high", "n_tokens")
    ]
    trie = build_trie(
        make_df(spark, rows, TURNS_SCHEMA).select("*", *conflicting_columns)
    )
    assert_rows(
        trie.nodes.select("conv_id", "depth", "n_convs", "n_ending"),
        [
            (1, 0, 4, 0),
            (1, 1, 2, 0),
            (1, 2, 2, 2),
            (3, 1, 2, 0),
            (3, 2, 2, 1),
            (3, 3, 1, 1),
        ],
    )
    assert_rows(trie.nodes.select(F.max("saved_tokens")), [(300_008,)])


def test_empty_input_yields_no_nodes(spark):
    assert shared_prefix_report(make_df(spark, [], TURNS_SCHEMA)).collect() == []


@pytest.mark.parametrize("capacity", [1, 7, 10_000])
def test_spilling_queue_pops_all_items_when_due(capacity):
    rng = Random(capacity)
    queue = SpillingQueue(capacity)
    pushed_items = []
    for now in range(400):
        for _ in range(5):
            pushed_items.append(((now + rng.randint(1, 300),), rng.random()))
            queue.push(pushed_items[-1])
        assert sorted(queue.pop_through((now,))) == sorted(
            x for x in pushed_items if x[0] == (now,)
        )
    assert (queue.n_spills > 64) == (capacity < 10)
