"""Overview reports by tenant and by region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.operators.reshape import sum_by_key, rollup_with_depth
from tenantlens.sources.activities import deduplicate_activities, read_activities
from tenantlens.sources.inventory import (
    count_artifacts,
    capacity_regions,
    is_active,
    latest,
)
from tenantlens.sources.refreshes import FAILED, read_runs
from tenantlens.sources.tables import Source, read_source


def tenant_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise capacities, workspaces, artifacts, activity and failed refreshes per tenant."""
    capacities = read_source(spark, source, "capacity_extracts")
    workspaces = read_source(spark, source, "workspace_extracts")
    scans = read_source(spark, source, "workspace_scans")
    activities = deduplicate_activities(
        read_activities(spark, source), "tenant_id", "user_id"
    )
    runs = read_runs(spark, source, "tenant_id", "status")
    refreshables = read_source(spark, source, "refreshable_extracts")

    active_flag = is_active().cast("int")
    usage_metrics = {
        "activities": F.col("count"),
        "users": F.col("user_id").isNotNull().cast("int"),
    }
    return sum_by_key(
        "tenant_id",
        (
            latest(capacities, "capacity_id", "tenant_id", "state"),
            {"active_capacities": active_flag},
        ),
        (
            latest(workspaces, "workspace_id", "tenant_id", "state"),
            {"active_workspaces": active_flag},
        ),
        (count_artifacts(scans), {"artifacts": F.col("artifacts")}),
        (activities.groupBy("tenant_id", "user_id").count(), usage_metrics),
        (runs, {"failed_refreshes": (F.col("status") == FAILED).cast("int")}),
        # Keep a row for each tenant, even if all its resources have moved to other tenants.
        *[(extracts, {}) for extracts in (capacities, workspaces, scans, refreshables)],
    )


def inventory_drilldown(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up active workspaces and their artifacts by capacity, region, continent and overall."""
    extracts = read_source(spark, source, "workspace_extracts")
    workspaces = latest(extracts, "workspace_id", "state", "capacity_id").where(
        is_active()
    )
    artifact_counts = count_artifacts(read_source(spark, source, "workspace_scans"))
    per_capacity = (
        workspaces.join(artifact_counts, "workspace_id", "left")
        .fillna(0, "artifacts")
        .groupBy("capacity_id")
        .agg(F.count("*").alias("workspaces"), F.sum("artifacts").alias("artifacts"))
    )
    regions = capacity_regions(
        read_source(spark, source, "capacity_extracts"),
        read_source(spark, source, "region_catalog"),
    )
    return rollup_with_depth(
        per_capacity.join(regions, "capacity_id", "left"),
        ["continent", "region_name", "capacity_id"],
        workspaces=F.sum("workspaces"),
        artifacts=F.sum("artifacts"),
    )
