"""Artifact reports: usage, ownership, change history and data sources."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlens.functions.text import user_name
from tenantlens.functions.times import utc_day
from tenantlens.operators.joins import join_on
from tenantlens.operators.picks import top_n_per_key
from tenantlens.operators.reshape import align_lists
from tenantlens.sources.activities import (
    has_failed,
    deduplicate_activities,
    read_activities,
    with_details,
)
from tenantlens.sources.inventory import (
    prune_artifact_fields,
    get_current_artifacts,
    deduplicate_snapshots,
    with_membership,
)
from tenantlens.sources.refreshes import FAILED, read_runs
from tenantlens.sources.tables import Source, read_source

REPORT_DAY = date(2025, 4, 28)


def artifact_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return usage, duration, export and refresh metrics for each current artifact."""
    scans = read_source(spark, source, "workspace_scans")
    artifacts = get_current_artifacts(scans, "artifact_type", "display_name")

    activities = with_details(read_activities(spark, source, "artifact_id"))
    metric_cols = ["user_id", "created_at", "succeeded", "duration_ms", "export_rows"]
    usage_stats = (
        deduplicate_activities(activities, "artifact_id", *metric_cols)
        .groupBy("artifact_id")
        .agg(
            F.count("*").alias("activities"),
            F.count_distinct("user_id").alias("users"),
            F.count_if(has_failed()).alias("failures"),
            F.max("created_at").alias("last_used_at"),
            F.avg("duration_ms").alias("mean_duration_ms"),
            F.try_sum("export_rows").alias("exported_rows"),
        )
    )
    refresh_stats = (
        read_runs(spark, source, "status")
        .groupBy("artifact_id")
        .agg(
            F.count("*").alias("refreshes"),
            F.count_if(F.col("status") == FAILED).alias("failed_refreshes"),
            F.max_by("status", "started_at").alias("last_refresh_status"),
        )
    )
    metrics = usage_stats.join(refresh_stats, "artifact_id", "full")
    count_cols = ["activities", "users", "failures", "refreshes", "failed_refreshes"]
    return join_on(artifacts, metrics, ["artifact_id"], "left").fillna(0, count_cols)


def top_viewed_artifacts(
    spark: SparkSession, source: Source, top_n: int = 10
) -> DataFrame:
    """Return each tenant's most viewed artifacts, with names from the latest scans if available."""
    artifact_keys = ["workspace_id", "artifact_id"]
    views = read_activities(spark, source, *artifact_keys).where(
        F.col("operation") == "View"
    )
    view_counts = (
        deduplicate_activities(views, "tenant_id", *artifact_keys, "user_id")
        .groupBy("tenant_id", *artifact_keys)
        .agg(F.count("*").alias("views"), F.count_distinct("user_id").alias("viewers"))
    )
    order_by = [F.desc("views"), "artifact_id", "workspace_id"]
    scans = read_source(spark, source, "workspace_scans")
    label_cols = ["display_name", "artifact_type"]
    return (
        top_n_per_key(view_counts, ["tenant_id"], order_by, top_n, "place")
        .join(
            get_current_artifacts(scans, *label_cols).drop("tenant_id"),
            artifact_keys,
            "left",
        )
        .select("tenant_id", "place", *artifact_keys, "views", "viewers", *label_cols)
    )


def unused_artifacts(
    spark: SparkSession, source: Source, report_day: date = REPORT_DAY, days: int = 30
) -> DataFrame:
    """Return current artifacts that were never used or are idle over `days` as of `report_day`."""
    scans = read_source(spark, source, "workspace_scans")
    artifacts = get_current_artifacts(scans, "artifact_type", "modified_at").drop(
        "tenant_id"
    )
    last_used = (
        read_activities(spark, source, "artifact_id")
        .groupBy("artifact_id")
        .agg(F.max("created_at").alias("last_used_at"))
    )
    return (
        join_on(artifacts, last_used, ["artifact_id"], "left")
        .withColumn(
            "idle_days", F.date_diff(F.lit(report_day), utc_day("last_used_at"))
        )
        .where(F.col("idle_days").isNull() | (F.col("idle_days") > days))
    )


def ownerless_artifacts(
    spark: SparkSession, source: Source, report_day: date = REPORT_DAY, days: int = 30
) -> DataFrame:
    """Return current artifacts that need a new owner, with the first matching `reason`.

    The reasons, in order, are 'no_owner', 'not_a_member' (only if the workspace's members are
    known) and 'inactive' (no owner activity in the tenant for over `days` as of `report_day`).
    """
    scans = read_source(spark, source, "workspace_scans")
    artifacts = get_current_artifacts(scans, "artifact_type", "owner_id")
    artifact_owners = artifacts.withColumn("user_id", user_name("owner_id"))
    last_seen = (
        read_activities(spark, source, "user_id")
        .groupBy("tenant_id", "user_id")
        .agg(F.max("created_at").alias("owner_last_seen_at"))
    )
    idle_days = F.date_diff(F.lit(report_day), utc_day("owner_last_seen_at"))
    reason = (
        F.when(F.col("user_id").isNull(), "no_owner")
        .when(~F.col("is_member"), "not_a_member")
        .when(idle_days.isNull() | (idle_days > days), "inactive")
    )
    return (
        join_on(
            with_membership(artifact_owners, scans),
            last_seen,
            ["tenant_id", "user_id"],
            "left",
        )
        .withColumns({"owner_id": F.col("user_id"), "reason": reason})
        .where(F.col("reason").isNotNull())
        .select(*artifacts.columns, "owner_last_seen_at", "reason")
    )


def artifact_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Detect artifacts added, removed, renamed or modified between consecutive workspace scans."""
    scans = read_source(spark, source, "workspace_scans")
    snapshots = deduplicate_snapshots(
        scans.where(F.col("artifacts").isNotNull()),
        "workspace_id",
        prune_artifact_fields("display_name", "modified_at"),
    ).withColumnsRenamed({"extracted_at": "scanned_at", "artifacts": "new"})
    prev_artifacts = F.lag("new").over(
        Window.partitionBy("workspace_id").orderBy("scanned_at")
    )
    changed_scans = snapshots.withColumn("old", prev_artifacts).where(
        F.col("old") != F.col("new")
    )

    keys = ["workspace_id", "scanned_at"]
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(
            ~F.col("old.display_name").eqNullSafe(F.col("new.display_name")), "renamed"
        )
        .when(
            ~F.col("old.modified_at").eqNullSafe(F.col("new.modified_at")), "modified"
        )
    )
    return (
        align_lists(changed_scans, keys, "old", "new", ["artifact_id"])
        .select(
            *keys,
            "artifact_id",
            change_type.alias("change"),
            F.col("old.display_name").alias("old_name"),
            F.col("new.display_name").alias("new_name"),
        )
        .dropna(subset=["artifact_id", "change"])
    )


def datasource_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the artifacts, workspaces and models that read each data source, per tenant."""
    scans = read_source(spark, source, "workspace_scans")
    model_id = F.when(F.col("artifact_type") == "SemanticModel", F.col("artifact_id"))
    return (
        get_current_artifacts(scans, "artifact_type", "datasources")
        .select("*", F.inline("datasources"))
        .groupBy(
            "tenant_id",
            "source_type",
            F.lower("server").alias("server"),
            "database_name",
        )
        .agg(
            F.count_distinct("artifact_id").alias("artifacts"),
            F.count_distinct("workspace_id").alias("workspaces"),
            F.count_distinct(model_id).alias("models"),
        )
    )
