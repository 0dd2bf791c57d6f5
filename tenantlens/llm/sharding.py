"""Balanced label propagation that co-locates linked documents in evenly sized shards.

Linked documents start in arbitrary shards. In each iteration, a join finds the shard with the most
link weight for each document, and quotas allow the highest-gain moves that keep every shard within
capacity (after Ugander and Backstrom, 2013). Unlinked documents then fill the remaining capacity.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantlens.llm.tables import settle
from tenantlens.operators.joins import join_on
from tenantlens.sinks.scratch import IterationStore
from tenantlens.sources.inline import inline_table

# Quotas need one count per pair of shards, so the number of shards is capped.
MAX_SHARDS = 1024
ROWS_PER_SLICE = 20_000
MIN_SLICES = 1024
UNASSIGNED_SHARD = -1

Route = tuple[int, int]


def build_shared_key_links(docs: DataFrame, key: Column) -> DataFrame:
    """Build (left, right, weight) links between documents that share a non-null `key`.

    Each document is linked only to the smallest id in its group, rather than pairwise. Weights sum
    to 1 per group, so that a very large group cannot displace small groups from a shard.
    """
    members = docs.select(F.col("doc_id").alias("left"), key.alias("key")).dropna()
    groups = members.groupBy("key").agg(
        F.min("left").alias("right"), F.count("*").alias("size")
    )
    return (
        join_on(members, groups.where(F.col("size") > 1), ["key"], "inner")
        .where(F.col("left") != F.col("right"))
        .select("left", "right", (1 / (F.col("size") - 1)).alias("weight"))
    )


def assign_shards(
    docs: DataFrame, links: DataFrame, num_shards: int, max_iterations: int = 8
) -> DataFrame:
    """Add `shard` and `slot` columns, aiming for a small edge cut of `links` (left, right, weight).

    Shard row counts differ by at most one, and slots are contiguous from 0 within each shard.
    Links reference rows by `doc_id`. Null or duplicate ids do not identify a single document, so
    those rows are treated as unlinked. Existing `shard` and `slot` columns are replaced. The result
    is deterministic and independent of input partitioning.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"The number of shards must be between 1 and {MAX_SHARDS}")
    total = docs.count()
    capacities = [
        total // num_shards + (shard < total % num_shards)
        for shard in range(num_shards)
    ]
    num_slices = max(MIN_SLICES, total // ROWS_PER_SLICE)
    assignments, loads = _propagate_labels(
        _build_edges(docs, links), capacities, max_iterations, num_slices
    )

    row = F.struct("*")
    rows = docs.drop("shard", "slot").select(
        F.col("doc_id").alias("node"),
        row.alias("row"),
        F.xxhash64(row.cast("string")).alias("lot"),
    )
    joined = join_on(rows, assignments, ["node"], "left").fillna(
        UNASSIGNED_SHARD, "shard"
    )
    numbered = _add_row_numbers(
        joined, ["shard"], F.pmod("lot", F.lit(num_slices)), ["lot"]
    )

    # Unassigned rows fill the free slots in row-number order, one shard at a time.
    ends = list(
        accumulate(
            capacity - load for capacity, load in zip(capacities, loads, strict=True)
        )
    )
    row_number = F.col("number")
    is_unassigned = F.col("shard") == UNASSIGNED_SHARD
    fill_shard = F.size(F.filter(F.lit(ends), lambda end: end <= row_number))
    offsets = F.lit(
        [capacity - end for capacity, end in zip(capacities, ends, strict=True)]
    )
    return numbered.select(
        "row.*",
        F.when(is_unassigned, fill_shard).otherwise(F.col("shard")).alias("shard"),
        F.when(is_unassigned, row_number + offsets[fill_shard])
        .otherwise(row_number)
        .alias("slot"),
    )


def compute_move_quotas(
    move_counts: Mapping[Route, int], free_slots: Sequence[int]
) -> dict[Route, int]:
    """Return how many of the proposed moves are allowed for each (source, target) shard pair.

    Moves in opposite directions are paired as swaps, which leave shard loads unchanged. The
    remaining moves share the target shard's free slots proportionally.
    """
    quotas = {
        route: min(count, move_counts.get(route[::-1], 0))
        for route, count in move_counts.items()
    }
    demand = [0] * len(free_slots)
    free_slots = list(free_slots)
    for route, count in move_counts.items():
        demand[route[1]] += count - quotas[route]
    for route in sorted(move_counts):
        pending = move_counts[route] - quotas[route]
        target = route[1]
        if pending:
            allowed = min(pending, free_slots[target] * pending // demand[target])
            quotas[route] += allowed
            free_slots[target] -= allowed
            demand[target] -= pending
    return quotas


def _build_edges(docs: DataFrame, links: DataFrame) -> DataFrame:
    """Build bidirectional edges, plus zero-weight self-loops to look up each node's own shard."""
    id_counts = docs.groupBy("doc_id").count()
    unique_ids = id_counts.where(
        F.col("doc_id").isNotNull() & (F.col("count") == 1)
    ).select("doc_id")
    valid_links = links.where((F.col("left") != F.col("right")) & (F.col("weight") > 0))
    for side in ("left", "right"):
        valid_links = join_on(valid_links, unique_ids.toDF(side), [side], "left_semi")

    def build_edge(node: str, neighbour: str) -> Column:
        weight = F.col("weight").cast("double") if node != neighbour else F.lit(0.0)
        endpoints = F.col(node).alias("node"), F.col(neighbour).alias("neighbour")
        return F.struct(*endpoints, weight.alias("weight"))

    sides = ("left", "right")
    edges = valid_links.select(
        F.inline(F.array(*(build_edge(a, b) for a in sides for b in sides)))
    )
    # Decimal sums are exact regardless of order, which keeps tie-breaking deterministic.
    weight = F.sum(F.col("weight").cast("decimal(28, 14)"))
    return settle(edges.groupBy("node", "neighbour").agg(weight.alias("weight")))


def _propagate_labels(
    edges: DataFrame, capacities: Sequence[int], max_iterations: int, num_slices: int
) -> tuple[DataFrame, list[int]]:
    """Return the (node, shard) assignments of linked documents and the node count per shard."""
    num_shards = len(capacities)
    nodes = edges.where(F.col("node") == F.col("neighbour")).select("node")
    numbered = _add_row_numbers(
        nodes, [], F.pmod(F.xxhash64("node"), F.lit(num_slices)), ["node"]
    )
    assignments = numbered.select(
        "node", (F.col("number") % num_shards).cast("int").alias("shard")
    )
    num_nodes = nodes.count()
    loads = [
        num_nodes // num_shards + (shard < num_nodes % num_shards)
        for shard in range(num_shards)
    ]

    checkpoints = IterationStore()
    for iteration in range(max_iterations):
        free_slots = [
            capacity - load for capacity, load in zip(capacities, loads, strict=True)
        ]
        proposals = settle(
            _propose_moves(edges, assignments, free_slots, iteration), checkpoints.store
        )
        counts = (
            proposals.where(F.col("gain") > 0)
            .groupBy("shard", "target", "active")
            .count()
        )
        active_counts, total_counts = {}, {}
        for shard, target, is_active, count in counts.collect():
            total_counts[shard, target] = total_counts.get((shard, target), 0) + count
            if is_active:
                active_counts[shard, target] = count
        quotas = compute_move_quotas(active_counts, free_slots)
        assignments = _apply_moves(proposals, active_counts, quotas)
        for (shard, target), count in quotas.items():
            loads[shard] -= count
            loads[target] += count
        if not any(compute_move_quotas(total_counts, free_slots).values()):
            break
    return assignments, loads


def _propose_moves(
    edges: DataFrame, assignments: DataFrame, free_slots: Sequence[int], iteration: int
) -> DataFrame:
    """Return each node's current `shard`, best `target`, move `gain` and `active` flag.

    Neighbours that move simultaneously would just swap shards, so only active nodes may move. The
    first iteration freezes nodes with a smaller id than all their neighbours, the second freezes
    all other nodes, and later iterations freeze a pseudorandom half.
    """
    is_self_loop = F.col("node") == F.col("neighbour")
    shard_weights = (
        join_on(
            edges,
            assignments.withColumnRenamed("node", "neighbour"),
            ["neighbour"],
            "inner",
        )
        .groupBy("node", "shard")
        .agg(
            F.sum("weight").cast("double").alias("pull"),
            F.max(is_self_loop).alias("own"),
            F.min("neighbour").alias("smallest"),
        )
    )
    has_capacity = F.lit([count > 0 for count in free_slots])[F.col("shard")]
    ranking_key = F.struct(
        "pull", has_capacity, F.xxhash64("node", "shard", F.lit(iteration))
    )
    is_local_min = F.min("smallest") == F.col("node")
    is_sampled = F.xxhash64("node", F.lit(iteration // 2)) < 0
    return shard_weights.groupBy("node").agg(
        F.max_by("shard", "own").alias("shard"),
        F.max_by("shard", ranking_key).alias("target"),
        (F.max("pull") - F.max_by("pull", "own")).alias("gain"),
        ((is_local_min if iteration < 2 else is_sampled) == bool(iteration % 2)).alias(
            "active"
        ),
    )


def _apply_moves(
    proposals: DataFrame, move_counts: Mapping[Route, int], quotas: Mapping[Route, int]
) -> DataFrame:
    """Apply moves up to each quota, highest gain first, and return the new (node, shard) rows."""
    if not any(quotas.values()):
        return proposals.select("node", "shard")
    is_candidate = F.col("active") & (F.col("gain") > 0)
    num_slices = 1 + max(move_counts.values()) // ROWS_PER_SLICE
    slice_key = F.struct(
        -F.floor(F.log2("gain")), F.pmod(F.xxhash64("node"), F.lit(num_slices))
    )
    ranked = _add_row_numbers(
        proposals.where(is_candidate),
        ["shard", "target"],
        slice_key,
        [-F.col("gain"), "node"],
    )
    quotas_df = inline_table(
        proposals.sparkSession,
        [(*route, quota) for route, quota in quotas.items()],
        "shard int, target int, quota long",
    )
    is_within_quota = F.col("number") < F.col("quota")
    updated = ranked.join(F.broadcast(quotas_df), ["shard", "target"]).select(
        "node", F.when(is_within_quota, F.col("target")).otherwise(F.col("shard"))
    )
    return proposals.where(~is_candidate).select("node", "shard").union(updated)


def _add_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    slice_key: Column,
    order_cols: Sequence[Column | str],
) -> DataFrame:
    """Add a zero-based row `number` within each group, ordered by `slice_key`, then `order_cols`.

    Each slice is numbered independently and offset by the row count of the preceding slices, so no
    single task has to process an entire group.
    """
    keys = [*group_cols, "piece"]
    sliced = df.withColumn("piece", slice_key)
    running_total = F.sum("count").over(
        Window.partitionBy(*group_cols).orderBy("piece")
    )
    offsets = (
        sliced.groupBy(*keys)
        .count()
        .select(*keys, (running_total - F.col("count")).alias("start"))
    )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return sliced.join(offsets, keys).withColumn(
        "number", F.col("start") + row_number - 1
    )
