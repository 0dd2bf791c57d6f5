"""Build the ordered map from a deployment's source ids to its target workspace ids.

The map starts with the workspace and connections, followed by one (old_id, new_id) pair per item.
When an item is deployed, only the pairs before its own are available.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.columns import coalesce_array
from tenantlens.functions.text import has_text
from tenantlens.plans.deployment.connections import CONNECTION_NAMES, plan_connections
from tenantlens.plans.deployment.matching import resolve_items
from tenantlens.sinks.scratch import materialize
from tenantlens.sources.listings import read_entries
from tenantlens.sources.manifests import (
    ITEM_KEY,
    explode_manifest_items,
    old_connection_ids,
    read_manifests,
)
from tenantlens.sources.tables import read_source

NUM_LEADING_PAIRS = 1 + len(CONNECTION_NAMES)


def own_map_pos() -> Column:
    """Return the position of an item's own pair in the identifier map."""
    return F.col("item_pos") + NUM_LEADING_PAIRS


def collect_ordered_pairs() -> Column:
    """Aggregate a manifest's id pairs into an array sorted by `map_pos`."""
    return F.sort_array(F.collect_list(F.struct("map_pos", "old_id", "new_id")))


def extract_source_identifiers(manifests: DataFrame) -> DataFrame:
    """Return every non-empty `old_id` in each manifest, with its `kind` and `map_pos`."""
    ids = _explode_with_map_pos(manifests, F.concat(_leading_ids(), "items.org_id"))
    return ids.where(has_text("old_id")).drop("workspace_id")


def build_identifier_pairs(
    manifests: DataFrame, connections: DataFrame, items: DataFrame
) -> DataFrame:
    """Build the map from planned connections and resolved items, dropping pairs missing an id."""
    leading = _explode_with_map_pos(manifests, _leading_ids()).join(
        connections.withColumn("map_pos", F.col("connection_pos") + 1),
        ["deploy_id", "map_pos"],
        "left",
    )
    new_id = F.when(F.col("map_pos") == 0, F.col("workspace_id")).otherwise(
        F.col("connection_id")
    )
    pairs = leading.select(
        "deploy_id", "map_pos", "kind", "old_id", new_id.alias("new_id")
    ).union(items.select("deploy_id", own_map_pos(), F.lit("item"), "org_id", "new_id"))
    return pairs.where(has_text("old_id") & has_text("new_id"))


def _leading_ids() -> Column:
    return F.concat(F.array("old_workspace"), old_connection_ids())


def _explode_with_map_pos(manifests: DataFrame, old_ids: Column) -> DataFrame:
    map_pos = F.col("map_pos")
    kind = F.when(map_pos == 0, "workspace").when(
        map_pos < NUM_LEADING_PAIRS, "connection"
    )
    exploded_ids = F.posexplode(old_ids).alias("map_pos", "old_id")
    return manifests.select("deploy_id", "workspace_id", exploded_ids).withColumn(
        "kind", kind.otherwise("item")
    )


def read_identifier_pairs(
    spark: SparkSession, source_dir: str, manifests: DataFrame
) -> DataFrame:
    """Build the identifier map for `manifests` from the source listings and service calls."""
    entries = read_entries(spark, source_dir)
    calls = read_source(spark, source_dir, "service_calls")
    connections = plan_connections(
        read_source(spark, source_dir, "manifests"), entries, calls
    )
    items = resolve_items(explode_manifest_items(manifests), entries, calls)
    return build_identifier_pairs(manifests, connections, items)


def with_known_pairs(items: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add `known`, an array of all id pairs that precede the item's own."""
    id_maps = pairs.groupBy("deploy_id").agg(collect_ordered_pairs().alias("known"))
    prior_pairs = F.filter(
        coalesce_array("known"), lambda pair: pair["map_pos"] < own_map_pos()
    )
    return items.join(id_maps, "deploy_id", "left").withColumn("known", prior_pairs)


def identifier_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each deployment's complete identifier map, one row per pair."""
    return read_identifier_pairs(spark, source_dir, read_manifests(spark, source_dir))


def running_identifier_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the pairs known when each item is deployed, and whether its id is already mapped."""
    manifests = materialize(read_manifests(spark, source_dir))
    pairs = read_identifier_pairs(spark, source_dir, manifests)
    is_mapped = F.exists(
        "known", lambda pair: pair["old_id"].eqNullSafe(F.col("org_id"))
    )
    return with_known_pairs(explode_manifest_items(manifests), pairs).select(
        *ITEM_KEY,
        F.transform("known", lambda pair: pair.dropFields("map_pos")).alias("known"),
        is_mapped.alias("already_mapped"),
    )
