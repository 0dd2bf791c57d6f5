"""Chain traversal and connected components for graphs of any size, using iterative joins.

The number of iterations is logarithmic in the length of the longest path. Each iteration is
checkpointed to shared storage, so losing an executor only recomputes part of one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlens.operators.joins import join_on
from tenantlens.sinks.scratch import IterationStore, materialize

# A link is expanded into node pairs only if one of its sides has at most this many nodes.
NARROW_SIDE = 4


def chain_positions(nodes: DataFrame) -> DataFrame:
    """Follow `next_node` from each start node and return (node, position) for reachable nodes.

    `nodes` has the columns node, next_node and is_start. A revisited node keeps its first position.
    Uses pointer jumping: each iteration doubles the distance that a pointer spans.
    """
    state = nodes.select(
        "node", "next_node", F.when(F.col("is_start"), 0).alias("position")
    )
    checkpoints, stride = IterationStore(), 1
    while True:
        pointers = state.where(F.col("next_node").isNotNull())
        next_hops = pointers.select(
            F.col("node").alias("next_node"), F.col("next_node").alias("far")
        )
        doubled_pointers = join_on(pointers, next_hops, ["next_node"], "inner").select(
            "node", "far"
        )
        visited = state.where(F.col("position").isNotNull())
        next_positions = visited.where(F.col("next_node").isNotNull()).select(
            "next_node", F.col("position") + stride
        )
        state = checkpoints.store(
            visited.select("node", "position")
            .union(next_positions)
            .unionByName(doubled_pointers, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("far").alias("next_node"), F.min("position").alias("position"))
        )
        stride *= 2
        if state.where(F.col("position") == stride - 1).isEmpty():
            return state.where(F.col("position").isNotNull()).select("node", "position")


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for the undirected edges in `links` (left, right).

    A component is identified by its smallest node, which has no row of its own. This is the
    large-star, small-star algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which never collects a node's neighbours in one place.
    """
    checkpoints = IterationStore()
    edges = checkpoints.store(
        links.where(F.col("left") != F.col("right"))
        .select(
            F.greatest("left", "right").alias("node"),
            F.least("left", "right").alias("parent"),
        )
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoints.store(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("parent", "component")


def _smallest_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    grandparents = _smallest_parents(edges).withColumnRenamed("node", "parent")
    joined = join_on(edges, grandparents, ["parent"], "left")
    return joined.select("node", F.coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    joined = join_on(edges, _smallest_parents(edges), ["node"], "inner")
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(
        child.alias("node"), F.col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("side", "end")
    )
    is_non_leaf_child = (F.min("side") == 0) & (F.count("*") > 1)
    return (
        endpoints.groupBy("end")
        .agg(is_non_leaf_child.alias("tangled"))
        .where("tangled")
        .isEmpty()
    )


def count_neighbours(memberships: DataFrame) -> DataFrame:
    """Return (node, partners), counting the other nodes on the opposite side of any of its links.

    `memberships` has distinct rows (link, node, side) with a boolean side. A link with many nodes
    on both sides is never expanded into pairs. Instead, nodes with the same memberships in such
    links are grouped into equivalence classes, which are counted in aggregate.
    """
    smaller_side_size = F.least(F.count_if("side"), F.count_if(~F.col("side")))
    link_widths = memberships.groupBy("link").agg(
        (smaller_side_size > NARROW_SIDE).alias("is_wide")
    )
    memberships = materialize(join_on(memberships, link_widths, ["link"], "inner"))
    pairs = _opposite_pairs(memberships.where(~F.col("is_wide"))).where(
        F.col("node") != F.col("partner")
    )

    class_key = F.sort_array(F.collect_list(F.struct("link", "side")))
    classes = materialize(
        memberships.where("is_wide").groupBy("node").agg(class_key.alias("class"))
    )
    class_sizes = classes.groupBy("class").agg(F.count("*").alias("members"))
    class_memberships = class_sizes.select(
        F.col("class").alias("node"), F.inline("class")
    )
    class_pairs = _opposite_pairs(class_memberships).toDF("class", "partner_class")

    size_excluding_self = F.col("members") - (
        F.col("class") == F.col("partner_class")
    ).cast("int")
    class_partner_counts = (
        class_pairs.join(
            class_sizes.withColumnRenamed("class", "partner_class"), "partner_class"
        )
        .groupBy("class")
        .agg(F.sum(size_excluding_self).alias("partners"))
    )
    wide_partner_counts = join_on(
        classes, class_partner_counts, ["class"], "inner"
    ).select("node", "partners")

    pairs = join_on(pairs, classes, ["node"], "left")
    pairs = join_on(
        pairs, classes.toDF("partner", "partner_class"), ["partner"], "left"
    )
    uncounted_pairs = join_on(
        pairs, class_pairs, ["class", "partner_class"], "left_anti"
    )
    counts = wide_partner_counts.union(uncounted_pairs.select("node", F.lit(1)))
    return counts.groupBy("node").agg(F.sum("partners").alias("partners"))


def _opposite_pairs(memberships: DataFrame) -> DataFrame:
    opposite = memberships.select(
        "link", (~F.col("side")).alias("side"), F.col("node").alias("partner")
    )
    return (
        join_on(memberships, opposite, ["link", "side"], "inner")
        .select("node", "partner")
        .distinct()
    )
