import random
from collections import Counter, defaultdict

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tenantlens.llm.sharding import (
    assign_shards,
    compute_move_quotas,
    build_shared_key_links,
)
from tests.llm.corpus import TEXTS_SCHEMA, assert_balanced_and_contiguous, make_df
from tests.support import collect_sorted_tuples

LINKS_SCHEMA = "left long, right long, weight double"
ROUTES = [
    (source, target) for source in range(4) for target in range(4) if source != target
]


@given(
    st.dictionaries(st.sampled_from(ROUTES), st.integers(1, 20)),
    st.lists(st.integers(0, 10), min_size=4, max_size=4),
)
def test_move_quotas_fill_free_capacity_without_exceeding_it(
    requested_moves, free_capacity
):
    quotas = compute_move_quotas(requested_moves, free_capacity)
    net_growth = Counter()
    for (source, target), count in quotas.items():
        net_growth.update({source: -count, target: count})
    assert all(
        0 <= quotas[route] <= requested_moves[route] for route in requested_moves
    )
    assert all(
        net_growth[shard] <= free_slots
        for shard, free_slots in enumerate(free_capacity)
    )
    for route in requested_moves:
        inbound_moves = sum(
            count for (_, target), count in quotas.items() if target == route[1]
        )
        assert (
            quotas[route] == requested_moves[route]
            or inbound_moves >= free_capacity[route[1]]
        )


def test_small_groups_stay_colocated_despite_skewed_key(spark):
    group_texts = [f"group {i}" for i in range(40) for _ in range(2 + i % 4)]
    texts = [*group_texts, *["crowd"] * 300, *(f"single {i}" for i in range(461))]
    random.Random(1).shuffle(texts)
    docs_df = make_df(spark, list(enumerate(texts)))
    links_df = build_shared_key_links(docs_df, F.col("text"))
    assignments = collect_sorted_tuples(assign_shards(docs_df, links_df, 6))
    assert_balanced_and_contiguous(assignments, 6)

    shard_counts = defaultdict(Counter)
    for _, text, shard, _ in assignments:
        shard_counts[text][shard] += 1
    assert all(len(shard_counts[text]) == 1 for text in group_texts)
    assert max(shard_counts["crowd"].values()) > 100
    assert (
        collect_sorted_tuples(
            assign_shards(docs_df.repartition(5), links_df.repartition(3), 6)
        )
        == assignments
    )


def test_swaps_colocate_communities_when_shards_are_at_capacity(spark):
    rng = random.Random(2)
    edges = {
        (node, 30 * (node // 30) + rng.randrange(30))
        for node in range(240)
        for _ in range(8)
    }
    docs_df = make_df(spark, [(node, "") for node in range(240)])
    links_df = make_df(spark, [(*edge, 1.0) for edge in edges], LINKS_SCHEMA)
    assignments = collect_sorted_tuples(
        assign_shards(docs_df, links_df, 4), "doc_id", "shard", "slot"
    )
    assert_balanced_and_contiguous(assignments, 4)
    assert sum(
        assignments[left][1] != assignments[right][1] for left, right in edges
    ) < 0.3 * len(edges)


def test_handles_edge_case_rows_and_column_collisions(spark):
    rows = [
        (None, "a", "x", 1),
        (1, None, "x", 2),
        *[(2, "a", "x", 3)] * 2,
        (3, "", "", 4),
    ]
    docs_df = make_df(spark, rows, f"{TEXTS_SCHEMA}, shard string, node int")
    edge_case_links = [
        (1, 2, 1.0),
        (1, 1, 1.0),
        (None, 1, 1.0),
        (1, 99, 1.0),
        (1, 3, None),
        (3, 1, 2.0),
    ]
    sharded_df = assign_shards(
        docs_df, make_df(spark, edge_case_links, LINKS_SCHEMA), 8
    )
    assert sharded_df.columns == ["doc_id", "text", "node", "shard", "slot"]
    assert collect_sorted_tuples(
        sharded_df, "doc_id", "text", "node"
    ) == collect_sorted_tuples(docs_df.drop("shard"))
    assert_balanced_and_contiguous(collect_sorted_tuples(sharded_df), 8)


def test_empty_input_produces_no_shards(spark):
    assert assign_shards(
        make_df(spark, []), make_df(spark, [], LINKS_SCHEMA), 3
    ).isEmpty()
