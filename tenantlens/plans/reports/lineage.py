"""Lineage reports: dependencies between artifacts and between workspaces."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.columns import sorted_distinct, sum_where
from tenantlens.operators.graphs import connected_components, count_neighbours
from tenantlens.operators.joins import join_on
from tenantlens.operators.reach import count_reachable_by_distance, find_reachable
from tenantlens.sinks.scratch import materialize
from tenantlens.sources.activities import deduplicate_activities, read_activities
from tenantlens.sources.inventory import (
    explode_artifacts,
    prune_artifact_fields,
    latest,
    lineage_edges,
    explode_members,
)
from tenantlens.sources.tables import Source, read_source

DATASOURCE_KEY = ["source_type", "server", "database_name"]


def lineage_impact(spark: SparkSession, source: Source) -> DataFrame:
    """Count the direct and transitive downstream dependents of each artifact."""
    scans = read_source(spark, source, "workspace_scans")
    latest_scans = latest(
        scans, "workspace_id", prune_artifact_fields("artifact_type", "upstream_ids")
    )
    artifacts = materialize(
        explode_artifacts(latest_scans).drop("workspace_id", "position")
    )
    artifact_ids = artifacts.select("artifact_id").distinct()
    report_ids = (
        artifacts.where(F.col("artifact_type") == "Report")
        .select("artifact_id")
        .distinct()
    )
    edges = join_on(
        lineage_edges(artifacts), artifact_ids.toDF("source"), ["source"], "left_semi"
    )
    reachable_counts = count_reachable_by_distance(materialize(edges), report_ids)
    impact = reachable_counts.groupBy(F.col("source").alias("artifact_id")).agg(
        sum_where(F.col("distance") == 1, "targets").alias("direct_readers"),
        F.sum("targets").alias("downstream"),
        F.sum("marked_targets").alias("downstream_reports"),
        F.max("distance").alias("max_distance"),
    )
    return artifact_ids.join(impact, "artifact_id", "left").fillna(0)


def guest_source_exposure(spark: SparkSession, source: Source) -> DataFrame:
    """Return the data sources exposed to each external guest, with export counts.

    Guests can see every artifact in their workspaces. An artifact exposes its own data sources and
    those of all upstream artifacts, at any depth; `min_distance` is the shortest path to a source.
    """
    scans = read_source(spark, source, "workspace_scans")
    artifacts_col = prune_artifact_fields("upstream_ids", "datasources")
    artifacts = materialize(
        explode_artifacts(latest(scans, "workspace_id", artifacts_col))
    )
    members = explode_members(latest(scans, "workspace_id", "members"))
    guests = members.where(F.col("user_type") == "Guest").select(
        "workspace_id", "user_id"
    )
    access_keys = ["user_id", "artifact_id"]
    guest_access = materialize(
        join_on(guests.distinct(), artifacts, ["workspace_id"], "inner")
        .select(access_keys)
        .distinct()
    )

    upstream_edges = lineage_edges(artifacts).toDF("target", "source")
    direct_sources = artifacts.select(
        F.col("artifact_id").alias("target"), F.inline("datasources")
    )
    direct_sources = direct_sources.withColumn("server", F.lower("server")).distinct()
    reachable = find_reachable(
        guest_access.select("artifact_id"), materialize(upstream_edges)
    )
    exposed_sources = (
        join_on(reachable, direct_sources, ["target"], "inner")
        .groupBy(F.col("source").alias("artifact_id"), *DATASOURCE_KEY)
        .agg(F.min("distance").alias("distance"))
    )

    exports = read_activities(spark, source, *access_keys).where(
        F.col("operation") == "Export"
    )
    export_counts = (
        deduplicate_activities(exports, *access_keys).groupBy(access_keys).count()
    )
    return (
        join_on(
            guest_access.join(export_counts, access_keys, "left"),
            exposed_sources,
            ["artifact_id"],
            "inner",
        )
        .groupBy("user_id", *DATASOURCE_KEY)
        .agg(
            F.count("*").alias("artifacts"),
            F.min("distance").alias("min_distance"),
            F.sum(F.coalesce("count", F.lit(0))).alias("exports"),
        )
    )


def workspace_dependency_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group workspaces into connected components by lineage and count their direct neighbours.

    An artifact that is both hosted and referenced connects all workspaces that host or reference
    it. One edge from each to the host with the lowest ID is enough to compute the components.
    """
    scans = read_source(spark, source, "workspace_scans")
    artifacts = explode_artifacts(
        latest(scans, "workspace_id", prune_artifact_fields("upstream_ids"))
    )
    linked_ids = F.concat(F.array("artifact_id"), sorted_distinct("upstream_ids"))
    artifact_links = materialize(
        artifacts.select("workspace_id", F.posexplode(linked_ids).alias("pos", "link"))
        .select(
            F.col("workspace_id").alias("node"),
            "link",
            (F.col("pos") == 0).alias("side"),
        )
        .distinct()
    )
    is_host = F.col("side")
    canonical_hosts = (
        artifact_links.groupBy("link")
        .agg(
            F.min(F.when(is_host, F.col("node"))).alias("holder"),
            F.bool_or(~is_host).alias("read"),
        )
        .where(F.col("holder").isNotNull() & F.col("read"))
    )
    edges = join_on(artifact_links, canonical_hosts, ["link"], "inner").select(
        "node", "holder"
    )

    workspaces = (
        scans.select(F.col("workspace_id").alias("node"))
        .distinct()
        .join(connected_components(edges.toDF("left", "right")), "node", "left")
        .withColumn("group_id", F.coalesce("component", "node"))
    )
    group_sizes = workspaces.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return join_on(
        workspaces.join(count_neighbours(artifact_links), "node", "left"),
        group_sizes,
        ["group_id"],
        "inner",
    ).select(
        F.col("node").alias("workspace_id"),
        "group_id",
        "group_size",
        F.coalesce("partners", F.lit(0)).alias("neighbours"),
    )
