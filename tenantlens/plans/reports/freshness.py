"""Freshness reports: extract lag per tenant and views of stale data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlens.functions.times import utc_day
from tenantlens.operators.history import as_of_join, build_scd2_history
from tenantlens.operators.joins import join_on
from tenantlens.operators.picks import last_per_key
from tenantlens.operators.reach import find_reachable
from tenantlens.sinks.scratch import materialize
from tenantlens.sources.activities import deduplicate_activities, read_activities
from tenantlens.sources.inventory import (
    explode_artifacts,
    prune_artifact_fields,
    latest,
    lineage_edges,
)
from tenantlens.sources.refreshes import filter_finished_runs, read_runs
from tenantlens.sources.tables import Source, read_source

# Extracts with a dedicated table. Paginated extracts are identified by the `extract_name` column.
EXTRACT_TABLES = {
    "workspaces": "workspace_extracts",
    "capacities": "capacity_extracts",
    "scan_metadata": "workspace_scans",
    "refreshables": "refreshable_extracts",
}


def extract_freshness(spark: SparkSession, source: Source) -> DataFrame:
    """Return the number of extraction days and the longest gap per tenant and extract.

    `days_behind` is the lag behind the most recently extracted tenant for the same extract,
    which reveals extractions that have silently stopped.
    """
    keys = ["tenant_id", "extract_name"]
    extracts = [read_source(spark, source, "extract_pages")] + [
        read_source(spark, source, table).withColumn("extract_name", F.lit(name))
        for name, table in EXTRACT_TABLES.items()
    ]
    extract_dates = [
        df.select(*keys, utc_day("extracted_at").alias("day")) for df in extracts
    ]
    gap_days = F.date_diff(
        "day", F.lag("day").over(Window.partitionBy(keys).orderBy("day"))
    )
    tenant_stats = materialize(
        reduce(DataFrame.union, extract_dates)
        .distinct()
        .withColumn("pause", gap_days)
        .groupBy(keys)
        .agg(
            F.count("*").alias("extracted_days"),
            F.max("pause").alias("longest_pause_days"),
            F.max("day").alias("last_extracted_on"),
        )
    )
    latest_dates = tenant_stats.groupBy("extract_name").agg(
        F.max("last_extracted_on").alias("newest")
    )
    days_behind = F.date_diff("newest", "last_extracted_on").alias("days_behind")
    return join_on(tenant_stats, latest_dates, ["extract_name"], "inner").select(
        *tenant_stats.columns, days_behind
    )


def stale_data_views(spark: SparkSession, source: Source) -> DataFrame:
    """Count views per model and day that occurred while the model's latest refresh had failed.

    This measures the user impact of failures. It includes views of the model itself and of all
    downstream artifacts, at any depth. A refresh outcome takes effect at its end time, so a
    failure applies until the next refresh completes.
    """
    runs = filter_finished_runs(read_runs(spark, source, "status", "ended_at"))
    valid_runs = runs.where(
        F.col("ended_at") >= F.col("started_at")
    ).withColumnsRenamed({"artifact_id": "model_id", "ended_at": "created_at"})
    deduped_runs = last_per_key(
        valid_runs, ["model_id", "created_at"], ["started_at"], ["failed"]
    )
    status_history = materialize(
        build_scd2_history(deduped_runs, "model_id", "created_at", ["failed"])
    )
    failed_models = status_history.where("failed").select("model_id").distinct()
    model_artifacts = _map_models_to_artifacts(
        failed_models, read_source(spark, source, "workspace_scans")
    )

    activities = read_activities(spark, source, "artifact_id", "created_at")
    view_cols = ["created_at", "user_id"]
    all_views = deduplicate_activities(
        activities.where(F.col("operation") == "View"), "artifact_id", *view_cols
    )
    model_views = materialize(
        join_on(all_views, model_artifacts, ["artifact_id"], "inner").select(
            "model_id", *view_cols
        )
    )
    return (
        as_of_join(model_views, status_history, "model_id", "created_at")
        .where("failed")
        .groupBy("model_id", utc_day("created_at").alias("view_date"))
        .agg(F.count("*").alias("views"), F.count_distinct("user_id").alias("viewers"))
    )


def _map_models_to_artifacts(models: DataFrame, scans: DataFrame) -> DataFrame:
    """Map each `model_id` to its own `artifact_id` and those of all downstream artifacts."""
    artifacts = explode_artifacts(
        latest(scans, "workspace_id", prune_artifact_fields("upstream_ids"))
    )
    reachable = find_reachable(models, materialize(lineage_edges(artifacts)))
    return reachable.drop("distance").toDF("model_id", "artifact_id")
