"""Exact set similarity self-join under Jaccard distance, using recursive Voronoi partitioning.

Each set is a *resident* of exactly one region, and all its neighbours are *members* of that region.
A region is split by pivots: each resident is assigned to its nearest pivot's cell, and each member
is replicated to every cell that the triangle inequality cannot prune. Oversized cells are split
again. Residents are then compared with members in tiles of bounded weight, and each tile emits only
link counts and spanning edges. Within the *core* around a pivot, the triangle inequality guarantees
the links, so large clusters of near-duplicates are never compared pairwise.
"""

from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantlens.functions.columns import sum_where
from tenantlens.llm.shingles import SetBlock
from tenantlens.llm.tables import settle
from tenantlens.operators.joins import join_on
from tenantlens.operators.picks import top_n_per_key

NUM_PIVOTS = 32

# Initial pivots are further apart than this. Sets beyond it from every pivot go to an outer cell.
CELL_RADIUS = 0.5

# A cell retaining more than this fraction of its parent's weight is too dense to split and is tiled.
SHRINK_FACTOR = 0.8

# Lower bound on a set's weight (its shingle count), which also limits the rows per block.
MIN_WEIGHT = 500

# Widens the replication windows and narrows the core so that rounding errors never affect a link.
TOLERANCE = 1e-9

MEMBER_SCHEMA = "set_id long, copies long, shingles array<long>"


def similarity_join_by_region(
    sets: DataFrame, percent: int, block_weight: int, count_links: bool = True
) -> DataFrame:
    """Self-join `sets` (region, set_id, copies, shingles) on Jaccard similarity >= `percent`.

    Returns (set_id, root, links) rows. The (`set_id`, `root`) edges have the same connected
    components as the full similarity graph, and a set's `links` sum to the total `copies` of its
    neighbours. If `count_links` is false, the cores are up to twice as wide and that sum only
    indicates whether the set has any neighbours.
    """
    radius = 1 - percent / 100
    members = _partition_into_leaves(sets, radius, block_weight)
    leaf_keys = ["level", "region"]
    centres = members.groupBy(*leaf_keys).agg(
        F.min(F.struct("distance", "set_id")).alias("centre")
    )

    # Core members all link to each other, or at least to the member nearest the pivot.
    core_radius = radius / 2 if count_links else radius - F.col("centre.distance")
    is_core = F.col("distance") <= core_radius - TOLERANCE
    is_resident = F.col("resident")
    region_stats = (
        join_on(members, centres, leaf_keys, "inner")
        .groupBy(*leaf_keys, "centre")
        .agg(
            _block_counts(is_resident, is_core, block_weight).alias("resident_blocks"),
            _block_counts(F.lit(True), is_core, block_weight).alias("member_blocks"),
            sum_where(is_core, "copies").alias("core_copies"),
        )
    )
    members = join_on(members, settle(region_stats), leaf_keys, "inner").withColumn(
        "core", is_core
    )

    tiled_residents = _replicate_to_tiles(
        members.where(is_resident), "resident", "member"
    )
    tiled_members = _replicate_to_tiles(members, "member", "resident")
    tile_keys = [*leaf_keys, "resident_block", "member_block"]
    tile_links = (
        tiled_residents.groupBy(*tile_keys)
        .cogroup(tiled_members.groupBy(*tile_keys))
        .applyInArrow(partial(_compare, percent), "set_id long, root long, links long")
    )
    core_links = F.when(is_resident, F.col("core_copies") - F.col("copies")).otherwise(
        0
    )
    return tile_links.union(
        members.where("core").select("set_id", "centre.set_id", core_links)
    )


def _partition_into_leaves(
    sets: DataFrame, radius: float, block_weight: int
) -> DataFrame:
    """Split regions level by level until each fits in a block or stops shrinking."""
    members = sets.withColumns(
        {"resident": F.lit(True), "weight": _capped_weight(block_weight)}
    )
    regions_to_split = settle(
        members.groupBy("region").agg(F.sum("weight").alias("total"))
    )
    leaves = []
    for level in count():
        members = join_on(members, regions_to_split, ["region"], "inner")
        members = settle(_split_regions(members, level, radius, block_weight))
        total = F.col("total")
        regions_to_split = settle(
            members.groupBy("region", "parent_total")
            .agg(F.sum("weight").alias("total"), F.max("resident").alias("inhabited"))
            .where("inhabited")
            .where(
                (total > block_weight)
                & (total <= SHRINK_FACTOR * F.col("parent_total"))
            )
            .select("region", "total")
        )
        level_members = members.withColumn("level", F.lit(level))
        if regions_to_split.isEmpty():
            return reduce(DataFrame.unionByName, leaves, level_members)
        leaves.append(join_on(level_members, regions_to_split, ["region"], "left_anti"))


def _capped_weight(block_weight: int) -> Column:
    """Return a set's weight, capped so that a few very long texts do not inflate the block count."""
    return F.least(
        F.greatest(F.size("shingles"), F.lit(MIN_WEIGHT)), F.lit(block_weight)
    )


def _split_regions(
    members: DataFrame, level: int, radius: float, block_weight: int
) -> DataFrame:
    """Split each region into Voronoi cells.

    Pivot candidates are replicated to every block of a region, so all blocks select the same pivots.
    """
    num_blocks = F.ceil(F.col("total") / block_weight)
    id_hash = F.xxhash64("set_id", F.lit(level))
    block_ids = F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias("block")
    candidates = top_n_per_key(
        members.where("resident"), ["region"], [id_hash], NUM_PIVOTS, "rank"
    )
    candidates = candidates.select("region", block_ids, "rank", "set_id", "shingles")
    bucketed = members.withColumn("block", F.pmod(id_hash, num_blocks)).select(
        "region", "block", "total", "resident", "set_id", "copies", "shingles"
    )
    cells = (
        _realias_columns(bucketed)
        .groupBy("region", "block")
        .cogroup(_realias_columns(candidates).groupBy("region", "block"))
        .applyInArrow(
            partial(_assign_cells, radius),
            f"{MEMBER_SCHEMA}, parent_total long, region long, resident boolean, distance double",
        )
    )
    return cells.withColumn("weight", _capped_weight(block_weight))


def _realias_columns(df: DataFrame) -> DataFrame:
    """Alias every column to get new expression IDs, which the sides of a cogroup must not share."""
    return df.select(*(F.col(name).alias(name) for name in df.columns))


def _assign_cells(radius: float, members: pa.Table, candidates: pa.Table) -> pa.Table:
    if not len(members):
        return pa.table({})
    pivots = _select_pivots(candidates.sort_by("rank"))
    distances = SetBlock.of(members["shingles"]).distances(
        SetBlock.of(pivots["shingles"])
    )
    min_distances = distances.min(axis=1)
    outer_cell = len(pivots)
    primary_cells = np.where(
        min_distances <= CELL_RADIUS, distances.argmin(axis=1), outer_cell
    )

    # A resident's distance to its pivot is bounded by the cell radius and by its distance to any
    # other pivot. A neighbour's distance to each pivot differs by at most `radius`.
    window = np.minimum(min_distances + 2 * radius, CELL_RADIUS + radius) + TOLERANCE
    near_outer = min_distances >= CELL_RADIUS - radius - TOLERANCE
    member_idx, cell_idx = np.nonzero(
        np.column_stack([distances <= window[:, None], near_outer])
    )

    pivot_ids = pivots["set_id"].to_numpy()
    replicated = members.take(member_idx)
    return pa.table(
        {
            **{name: replicated[name] for name in ("set_id", "copies", "shingles")},
            "parent_total": replicated["total"],
            "region": np.append(pivot_ids, ~pivot_ids[0])[cell_idx],
            "resident": replicated["resident"].to_numpy()
            & (primary_cells[member_idx] == cell_idx),
            "distance": np.column_stack([distances, np.ones(len(members))])[
                member_idx, cell_idx
            ],
        }
    )


def _select_pivots(candidates: pa.Table) -> pa.Table:
    """Select well-separated candidates as pivots and recentre each on the candidates in its cell.

    Near-duplicates are half as far from their original as from each other, and a majority vote
    over their shingles reconstructs that original.
    """
    sets = SetBlock.of(candidates["shingles"])
    distances = sets.distances(sets)
    selected: list[int] = []
    for candidate in range(len(candidates)):
        if (distances[candidate, selected] > CELL_RADIUS).all():
            selected.append(candidate)
    assignments = distances[:, selected].argmin(axis=1)
    centres = [
        sets.majority(assignments == cell, pivot) for cell, pivot in enumerate(selected)
    ]
    return pa.table(
        {"set_id": candidates["set_id"].take(selected), "shingles": centres}
    )


def _block_counts(side: Column, core: Column, block_weight: int) -> Column:
    """Aggregate the number of core and rim (non-core) blocks needed for one side of a region."""
    zones = {"core": core, "rim": ~core}
    weights = {
        name: sum_where(side & in_zone, "weight") for name, in_zone in zones.items()
    }
    return F.struct(
        *(F.ceil(total / block_weight).alias(name) for name, total in weights.items())
    )


def _replicate_to_tiles(members: DataFrame, side: str, other_side: str) -> DataFrame:
    """Replicate each row to every tile of its block.

    Core blocks have negative ids and are never paired with each other.
    """
    own_counts = F.col(f"{side}_blocks")
    other_counts = F.col(f"{other_side}_blocks")
    is_core = F.col("core")
    id_hash = F.xxhash64("set_id")
    block = F.when(is_core, -1 - F.pmod(id_hash, own_counts["core"])).otherwise(
        F.pmod(id_hash, own_counts["rim"])
    )
    start = F.when(is_core, 0).otherwise(-other_counts["core"])
    paired_blocks = F.when(
        start < other_counts["rim"], F.sequence(start, other_counts["rim"] - 1)
    )
    replicated = members.select(
        "level",
        "region",
        block.alias(f"{side}_block"),
        F.explode(paired_blocks).alias(f"{other_side}_block"),
        "set_id",
        "copies",
        "shingles",
    )
    return _realias_columns(replicated)


def _compare(percent: int, residents: pa.Table, members: pa.Table) -> pa.Table:
    if not len(residents) or not len(members):
        return pa.table({})
    intersections, unions = SetBlock.of(residents["shingles"]).overlaps(
        SetBlock.of(members["shingles"])
    )
    all_ids = np.append(residents["set_id"].to_numpy(), members["set_id"].to_numpy())
    ids, nodes = np.unique(all_ids, return_inverse=True)
    resident_nodes = nodes[: len(residents)]
    member_nodes = nodes[len(residents) :]
    is_link = (100 * intersections >= percent * unions) & (
        resident_nodes[:, None] != member_nodes
    )

    link_counts = np.zeros(len(ids), np.int64)
    link_counts[resident_nodes] = is_link @ members["copies"].to_numpy()
    row_idx, col_idx = np.nonzero(is_link)
    roots = ids[
        _find_component_roots(len(ids), resident_nodes[row_idx], member_nodes[col_idx])
    ]
    result = pa.table({"set_id": ids, "root": roots, "links": link_counts})
    return result.filter((roots != ids) | (link_counts > 0))


def _find_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    roots = np.arange(num_nodes)
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
