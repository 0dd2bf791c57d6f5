"""Reports on activity volume by location and time, and on activity log data quality."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlens.functions.times import utc_day
from tenantlens.operators.documents import with_json_object
from tenantlens.operators.joins import join_on
from tenantlens.operators.reshape import rollup_with_depth
from tenantlens.sources.activities import (
    has_failed,
    deduplicate_activities,
    read_activities,
    read_log,
)
from tenantlens.sources.inventory import capacity_regions, with_capacity
from tenantlens.sources.tables import Source, read_source


def activity_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Count activities, active users and failures per tenant, day and operation."""
    keys = ["tenant_id", "activity_date", "operation"]
    activities = read_activities(spark, source, "created_at")
    return (
        deduplicate_activities(activities, *keys, "user_id", "succeeded")
        .groupBy(keys)
        .agg(
            F.count("*").alias("activities"),
            F.count_distinct("user_id").alias("users"),
            F.count_if(has_failed()).alias("failures"),
        )
    )


def activity_drilldown(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up activity totals by tenant, workspace and artifact, including a grand total."""
    levels = ["tenant_id", "workspace_id", "artifact_id"]
    per_user = (
        deduplicate_activities(
            read_activities(spark, source), *levels, "user_id", "created_at"
        )
        .groupBy(*levels, "user_id")
        .agg(F.count("*").alias("count"), F.max("created_at").alias("last_at"))
    )
    return rollup_with_depth(
        per_user,
        levels,
        activities=F.sum("count"),
        users=F.count_distinct("user_id"),
        last_activity_at=F.max("last_at"),
    )


def activity_by_region(spark: SparkSession, source: Source) -> DataFrame:
    """Count daily activity per hosting region, using the workspace's capacity as of event time.

    Activities with no matching region are counted under a null region.
    """
    log = read_activities(spark, source, "created_at")
    extracts = read_source(spark, source, "workspace_extracts")
    enriched = with_capacity(
        deduplicate_activities(log, "workspace_id", "created_at"), extracts
    )
    activity_date = utc_day("created_at").alias("activity_date")
    daily = enriched.groupBy("workspace_id", "capacity_id", activity_date).count()
    regions = capacity_regions(
        read_source(spark, source, "capacity_extracts"),
        read_source(spark, source, "region_catalog"),
    )
    return (
        join_on(daily, regions, ["capacity_id"], "left")
        .groupBy("activity_date", "region_name", "continent")
        .agg(
            F.sum("count").alias("activities"),
            F.count_distinct("workspace_id").alias("workspaces"),
        )
    )


def activity_spikes(
    spark: SparkSession,
    source: Source,
    baseline_days: int = 14,
    factor: int = 5,
    min_activities: int = 20,
) -> DataFrame:
    """Find days when a workspace's activity count exceeds `factor` times its trailing average.

    A workspace is evaluated only once it has a full baseline period of history. The window runs
    over daily counts, so it holds one row per date regardless of activity volume.
    """
    keys = ["workspace_id", "activity_date"]
    activities = read_activities(spark, source, "workspace_id", "created_at")
    daily = (
        deduplicate_activities(activities, *keys)
        .groupBy(keys)
        .agg(F.count("*").alias("activities"))
    )

    day = F.col("day_number")
    window = Window.partitionBy("workspace_id").orderBy(day)
    baseline_sum = F.sum("activities").over(window.rangeBetween(-baseline_days, -1))
    return (
        daily.withColumn("day_number", F.unix_date("activity_date"))
        .withColumns(
            {
                "earlier": F.coalesce(baseline_sum, F.lit(0)),
                "age": day - F.min(day).over(window),
            }
        )
        .where(
            (F.col("age") >= baseline_days) & (F.col("activities") >= min_activities)
        )
        .where(F.col("activities") * baseline_days > F.col("earlier") * factor)
        .select(
            *keys, "activities", (F.col("earlier") / baseline_days).alias("baseline")
        )
    )


def activity_arrival_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Count activities and duplicates per tenant by publication delay in days.

    `share_arrived` is the fraction of a tenant's activities that a lookback of that many days
    would capture. Its window holds one row per distinct delay.
    """
    days_late = F.date_diff(utc_day("published_at"), "activity_date").alias("days_late")
    delays = (
        read_log(spark, source, "created_at")
        .groupBy("activity_id", "tenant_id", days_late)
        .count()
        .groupBy("tenant_id", "days_late")
        .agg(
            F.count("*").alias("activities"),
            F.sum(F.col("count") - 1).alias("extra_copies"),
        )
    )
    by_tenant = Window.partitionBy("tenant_id")
    running_total = F.sum("activities").over(by_tenant.orderBy("days_late"))
    return delays.withColumn(
        "share_arrived", running_total / F.sum("activities").over(by_tenant)
    )


def activity_detail_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the top-level `details` fields per operation: counts, nulls and first/last seen."""
    log = read_log(spark, source, "details")
    parsed = with_json_object(log, "details", "map<string, string>", "fields")
    field_arrays = parsed.where(F.col("fields").isNotNull()).withColumns(
        {
            "names": F.reverse(F.map_keys("fields")),
            "nulls": F.reverse(
                F.transform(F.map_values("fields"), lambda value: value.isNull())
            ),
        }
    )
    # The arrays are reversed, so the first match for a duplicate key is its last value.
    is_null = F.get(
        "nulls", F.array_position("names", F.col("field_name")).cast("int") - 1
    )
    return (
        deduplicate_activities(
            field_arrays, "operation", "created_at", "names", "nulls"
        )
        .withColumn("field_name", F.explode(F.array_distinct("names")))
        .groupBy("operation", "field_name")
        .agg(
            F.count("*").alias("activities"),
            F.count_if(is_null).alias("null_values"),
            F.min("created_at").alias("first_seen_at"),
            F.max("created_at").alias("last_seen_at"),
        )
    )
