"""Reachability and shortest-path distances in a directed graph.

The number of reachable pairs explodes when a *hub* connects many sources to many targets. Hubs are
detected by path count rather than degree, so a low-degree bottleneck also qualifies. Pairs are
enumerated only as far as the hubs. Downstream reachability is computed once for all sources that
reach the same hubs at the same distances, then joined back to those sources as counts.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlens.functions.columns import sum_where
from tenantlens.operators.joins import join_on
from tenantlens.operators.reshape import sum_by_key
from tenantlens.sinks.scratch import materialize

# A node is a hub if joining through it outputs more than this multiple of its input paths.
HUB_GROWTH = 4
# A search doubles its step length each time it runs this many iterations without converging.
PASSES_PER_DOUBLING = 6


@dataclass(frozen=True)
class _Paths:
    """Paths (source, target, distance) of up to `span` hops.

    Includes every shortest path within that limit that has none of `hubs` as an intermediate node.
    """

    found: DataFrame
    longest: DataFrame
    hubs: DataFrame
    span: int

    @classmethod
    def of(cls, edges: DataFrame) -> "_Paths":
        one_hop_paths = edges.select("source", "target", F.lit(1).alias("distance"))
        return cls(one_hop_paths, one_hop_paths, edges.select("target").limit(0), 1)

    def doubled(self) -> "_Paths":
        path_counts = sum_by_key(
            "target",
            (self.longest, {"arriving": F.lit(1.0)}),
            (
                self.found.select(F.col("source").alias("target")),
                {"leaving": F.lit(1.0)},
            ),
            (self.hubs, {"known": F.lit(1)}),
        )
        fan_in = F.col("arriving")
        fan_out = F.col("leaving")
        is_hub = (F.col("known") > 0) | (
            fan_in * fan_out > HUB_GROWTH * (fan_in + fan_out)
        )
        hubs = materialize(path_counts.where(is_hub).select("target"))

        extended = _join_paths(
            join_on(self.longest, hubs, ["target"], "left_anti"), self.found
        )
        extended = extended.where(F.col("source") != F.col("target"))
        new = materialize(extended.join(self.found, ["source", "target"], "left_anti"))
        span = 2 * self.span
        return _Paths(
            self.found.unionByName(new),
            new.where(F.col("distance") == span),
            hubs,
            span,
        )


def find_reachable(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (source, target, distance) for every node each start node reaches, including itself.

    `start_nodes` has one column, and `edges` has (source, target). The search expands only from the
    start nodes, and for long paths the iteration count is logarithmic in the path length.
    """
    return _search_paths(start_nodes, _Paths.of(edges))


def count_reachable_by_distance(edges: DataFrame, marked_nodes: DataFrame) -> DataFrame:
    """Return (source, distance, targets, marked_targets) counts by shortest-path distance.

    `edges` must have distinct (source, target) rows without self-loops, and `marked_nodes` must be
    a single column of distinct nodes. A node is not counted as reachable from itself.
    """
    paths = _Paths.of(edges)
    while not paths.longest.isEmpty():
        paths = paths.doubled()
    marks = marked_nodes.toDF("target").withColumn("marked", F.lit(True))
    if paths.hubs.isEmpty():
        counts = join_on(paths.found, marks, ["target"], "left").withColumn(
            "targets", F.lit(1)
        )
    else:
        counts = _count_reachable_via_hubs(paths, marks)
    return (
        counts.where(F.col("distance") > 0)
        .groupBy("source", "distance")
        .agg(
            F.sum("targets").alias("targets"),
            sum_where(F.col("marked"), "targets").alias("marked_targets"),
        )
        .where(F.col("targets") > 0)
    )


def _join_paths(first: DataFrame, second: DataFrame) -> DataFrame:
    """Extend paths in `first` with paths in `second`, keeping the shortest per (source, target)."""
    prefixes = first.select(
        "source", F.col("target").alias("via"), F.col("distance").alias("lead_in")
    )
    joined = join_on(
        prefixes, second.withColumnRenamed("source", "via"), ["via"], "inner"
    )
    return _shortest_paths(
        joined.withColumn("distance", F.col("lead_in") + F.col("distance"))
    )


def _shortest_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("source", "target").agg(F.min("distance").alias("distance"))


def _zero_length_paths(nodes: DataFrame) -> DataFrame:
    """Return a zero-length path from each node to itself."""
    path_cols = {"target": F.col("source"), "distance": F.lit(0)}
    return nodes.toDF("source").distinct().withColumns(path_cols)


def _search_paths(start_nodes: DataFrame, steps: _Paths) -> DataFrame:
    """Find shortest paths by iteratively expanding the frontier of new or shortened paths."""
    visited = frontier = materialize(_zero_length_paths(start_nodes))
    for iteration in count(1):
        known = visited.withColumnRenamed("distance", "known")
        is_not_shorter = F.col("known") <= F.col("distance")
        candidates = _join_paths(frontier, steps.found)
        improved = join_on(
            candidates, known, ["source", "target"], "left_anti", is_not_shorter
        )
        frontier = materialize(improved)
        if frontier.isEmpty():
            return _shortest_paths(visited)
        visited = visited.unionByName(frontier)
        if iteration % PASSES_PER_DOUBLING == 0:
            steps = steps.doubled()


def _count_reachable_via_hubs(paths: _Paths, marks: DataFrame) -> DataFrame:
    """Return signed counts (source, distance, marked, targets) that sum to the reachable totals.

    A source's `view` is a signature of the hubs its paths end at and their distances. Each source
    starts with the counts computed for its signature. If it has a shorter path of its own to a
    target, a +1/-1 adjustment moves that target to the shorter distance.
    """
    hub_paths = join_on(paths.found, paths.hubs, ["target"], "left_semi")
    hub_list = F.sort_array(F.collect_list(F.struct("target", "distance")))
    signatures = materialize(
        hub_paths.groupBy("source").agg(F.md5(F.to_json(hub_list)).alias("view"))
    )
    representatives = signatures.groupBy("view").agg(F.min("source").alias("source"))
    signature_paths = hub_paths.join(representatives, "source").withColumn(
        "source", F.col("view")
    )
    reachable = _join_paths(signature_paths, _search_paths(paths.hubs, paths))
    downstream = materialize(reachable.withColumnRenamed("source", "view"))

    grouped = join_on(downstream, marks, ["target"], "left").groupBy(
        "view", "distance", "marked"
    )
    base_counts = join_on(
        signatures, grouped.agg(F.count("*").alias("targets")), ["view"], "inner"
    )

    direct = paths.found.unionByName(_zero_length_paths(signatures.select("source")))
    direct = join_on(
        join_on(direct, marks, ["target"], "left"), signatures, ["source"], "left"
    )
    via_hubs = downstream.withColumnRenamed("distance", "detour")
    shorter_paths = join_on(direct, via_hubs, ["view", "target"], "left").where(
        F.col("detour").isNull() | (F.col("distance") < F.col("detour"))
    )
    deltas = F.stack(F.lit(2), "distance", F.lit(1), "detour", F.lit(-1))
    adjustments = shorter_paths.select(
        "source", "marked", deltas.alias("distance", "targets")
    )
    return base_counts.drop("view").unionByName(adjustments)
