"""Workspace reports: content and usage, version history, access review and Git coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.columns import coalesce_array
from tenantlens.operators.joins import join_on
from tenantlens.sources.activities import deduplicate_activities, read_activities
from tenantlens.sources.extractions import git_connections, read_current_pages
from tenantlens.sources.inventory import (
    prune_artifact_fields,
    build_version_history,
    is_active,
    latest,
    explode_members,
)
from tenantlens.sources.refreshes import FAILED, read_runs
from tenantlens.sources.tables import Source, read_source

# Ordered from most to least privileged.
ACCESS_RIGHTS = ["Admin", "Member", "Contributor", "Viewer"]


def _read_usage_per_user(spark: SparkSession, source: Source) -> DataFrame:
    """Return `activities` and `last_activity_at` per workspace and user, including null users."""
    keys = ["workspace_id", "user_id"]
    return (
        deduplicate_activities(
            read_activities(spark, source, "workspace_id"), *keys, "created_at"
        )
        .groupBy(keys)
        .agg(
            F.count("*").alias("activities"),
            F.max("created_at").alias("last_activity_at"),
        )
    )


def workspace_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return each workspace's capacity, artifact counts by type, usage and failed refresh count."""
    extracts = read_source(spark, source, "workspace_extracts")
    workspaces = latest(
        extracts, "workspace_id", "display_name", "state", "capacity_id"
    )
    capacity_skus = latest(
        read_source(spark, source, "capacity_extracts"), "capacity_id", "sku"
    )

    scans = read_source(spark, source, "workspace_scans")
    counts_by_type = F.sort_array(
        F.collect_list(F.struct("artifact_type", "artifacts"))
    )
    artifact_counts = (
        latest(scans, "workspace_id", prune_artifact_fields("artifact_type"))
        .select("workspace_id", F.inline(F.array_distinct("artifacts")))
        .where(F.col("artifact_type").isNotNull())
        .groupBy("workspace_id", "artifact_type")
        .agg(F.count("artifact_id").alias("artifacts"))
        .groupBy("workspace_id")
        .agg(counts_by_type.alias("artifact_types"))
    )

    user_sort_key = F.when(
        F.col("user_id").isNotNull(), F.struct(-F.col("activities"), "user_id")
    )
    usage = (
        _read_usage_per_user(spark, source)
        .groupBy("workspace_id")
        .agg(
            F.sum("activities").alias("activities"),
            F.max("last_activity_at").alias("last_activity_at"),
            F.min_by("user_id", user_sort_key).alias("top_user"),
        )
    )
    failures = (
        read_runs(spark, source, "workspace_id", "status")
        .where(F.col("status") == FAILED)
        .groupBy("workspace_id")
        .agg(F.count("*").alias("failed_refreshes"))
    )

    profiles = workspaces
    for metrics in (artifact_counts, usage, failures):
        profiles = profiles.join(metrics, "workspace_id", "left")
    return (
        join_on(profiles, capacity_skus, ["capacity_id"], "left")
        .select(*workspaces.columns, "sku", *profiles.drop(*workspaces.columns).columns)
        .withColumn("artifact_types", coalesce_array("artifact_types"))
        .fillna(0, ["activities", "failed_refreshes"])
    )


def workspace_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return workspace versions with validity periods, tracking name, state and capacity."""
    extracts = read_source(spark, source, "workspace_extracts")
    return build_version_history(
        extracts, "workspace_id", "display_name", "state", "capacity_id"
    )


def workspace_access_review(spark: SparkSession, source: Source) -> DataFrame:
    """Return each workspace member's highest access right, guest status and usage."""
    keys = ["workspace_id", "user_id"]
    scans = latest(
        read_source(spark, source, "workspace_scans"), "workspace_id", "members"
    )
    rights = F.lit(ACCESS_RIGHTS)
    rank = F.nullifzero(F.array_position(rights, F.col("access_right"))).cast("int")
    members = (
        explode_members(scans)
        .groupBy(keys)
        .agg(
            F.get(rights, F.min(rank) - 1).alias("access_right"),
            F.bool_or(F.col("user_type").eqNullSafe("Guest")).alias("is_guest"),
        )
    )
    return members.join(_read_usage_per_user(spark, source), keys, "left").fillna(
        0, "activities"
    )


def git_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and share of each tenant's active team workspaces connected to Git."""
    extracts = read_source(spark, source, "workspace_extracts")
    connections = git_connections(read_current_pages(spark, source, "git_connections"))
    return (
        latest(extracts, "workspace_id", "tenant_id", "state", "workspace_type")
        .where(is_active() & (F.col("workspace_type") == "Workspace"))
        .join(connections, ["tenant_id", "workspace_id"], "left")
        .groupBy("tenant_id")
        .agg(
            F.count("*").alias("workspaces"),
            F.count("extracted_at").alias("connected"),
            F.count_distinct("repository").alias("repositories"),
        )
        .withColumn("coverage", F.col("connected") / F.col("workspaces"))
    )
