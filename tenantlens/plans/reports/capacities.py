"""Capacity reports: SKU and state history, provisioned compute, chargeback and efficiency."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlens.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    micros_between,
    split_span,
    utc_day,
)
from tenantlens.operators.joins import join_on
from tenantlens.operators.reshape import sum_by_key
from tenantlens.sinks.scratch import materialize
from tenantlens.sources.activities import (
    deduplicate_activities,
    read_activities,
    with_details,
)
from tenantlens.sources.inventory import (
    build_version_history,
    is_active,
    latest,
    deduplicate_snapshots,
    with_capacity,
)
from tenantlens.sources.refreshes import duration_seconds, read_runs
from tenantlens.sources.tables import Source, read_source

CAPACITY_DAY_KEY = ["capacity_id", "usage_date"]

# Compute units per capacity SKU.
SKU_UNITS = {
    "C2": 2,
    "C4": 4,
    "C8": 8,
    "C16": 16,
    "C32": 32,
    "C64": 64,
    "C128": 128,
    "C256": 256,
}


def capacity_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each capacity's SKU, state and region history, with validity intervals."""
    extracts = read_source(spark, source, "capacity_extracts")
    return build_version_history(extracts, "capacity_id", "sku", "state", "region_name")


def capacity_unit_hours(spark: SparkSession, source: Source) -> DataFrame:
    """Sum active capacity hours and SKU-weighted unit hours per tenant and day."""
    daily_intervals = _daily_active_intervals(
        read_source(spark, source, "capacity_extracts")
    )
    return daily_intervals.groupBy("tenant_id", "usage_date").agg(
        F.count_distinct("capacity_id").alias("capacities"),
        _total_hours("span_start", "span_end").alias("active_hours"),
        _total_hours("span_start", "span_end", F.col("units")).alias("unit_hours"),
    )


def capacity_chargeback(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each capacity's daily unit hours to workspaces in proportion to their usage.

    Usage is the duration of activities and refreshes, attributed to their start date. Days with no
    usage are allocated to a null workspace, so every unit hour is charged exactly once.
    """
    provisioned = (
        _daily_active_intervals(read_source(spark, source, "capacity_extracts"))
        .groupBy(CAPACITY_DAY_KEY)
        .agg(_total_hours("span_start", "span_end", F.col("units")).alias("rented"))
        .where(F.col("rented") > 0)
    )
    usage = materialize(_read_daily_work_seconds(spark, source))
    totals = usage.groupBy(CAPACITY_DAY_KEY).agg(
        F.sum("work_seconds").alias("all_work")
    )
    usage_share = F.coalesce(F.col("work_seconds") / F.col("all_work"), F.lit(1.0))
    capacity_days = provisioned.join(totals, CAPACITY_DAY_KEY, "left")
    billable_usage = join_on(usage, capacity_days, CAPACITY_DAY_KEY, "inner")
    idle_days = capacity_days.where(F.col("all_work").isNull())
    return billable_usage.unionByName(idle_days, allowMissingColumns=True).select(
        *CAPACITY_DAY_KEY,
        "workspace_id",
        F.coalesce("work_seconds", F.lit(0.0)).alias("work_seconds"),
        (F.col("rented") * usage_share).alias("unit_hours"),
    )


def capacity_efficiency(spark: SparkSession, source: Source) -> DataFrame:
    """Compare provisioned compute with usage to identify oversized capacities.

    Activities are attributed to the capacity that hosted their workspace at event time.
    `workspaces` counts the active workspaces that the capacity currently hosts.
    """
    extracts = read_source(spark, source, "capacity_extracts")
    unit_hours = _total_hours("extracted_at", "held_until", F.col("units")).alias(
        "hours"
    )
    provisioned = _active_intervals(extracts).groupBy("capacity_id").agg(unit_hours)

    workspaces = read_source(spark, source, "workspace_extracts")
    active_workspaces = latest(
        workspaces, "workspace_id", "capacity_id", "state"
    ).where(is_active())
    as_of_cols = ["workspace_id", "created_at"]
    activities = with_capacity(
        deduplicate_activities(
            read_activities(spark, source, *as_of_cols), *as_of_cols
        ),
        workspaces,
    )
    runs = read_runs(spark, source, "capacity_id", "ended_at")
    totals = sum_by_key(
        "capacity_id",
        (provisioned, {"unit_hours": F.col("hours")}),
        (active_workspaces, {"workspaces": F.lit(1)}),
        (activities, {"activities": F.lit(1)}),
        (runs, {"refresh_hours": duration_seconds() / HOUR}),
        (extracts, {}),
    )
    return (
        latest(extracts, "capacity_id", "tenant_id", "sku", "state")
        .join(totals, "capacity_id")
        .withColumn(
            "activities_per_unit_hour", F.try_divide("activities", "unit_hours")
        )
    )


def _read_daily_work_seconds(spark: SparkSession, source: Source) -> DataFrame:
    """Sum activity and refresh durations as `work_seconds` per capacity, day and workspace."""
    as_of_cols = ["workspace_id", "created_at"]
    activities = with_details(read_activities(spark, source, *as_of_cols)).where(
        F.col("duration_ms") > 0
    )
    activities_with_capacity = with_capacity(
        materialize(deduplicate_activities(activities, *as_of_cols, "duration_ms")),
        read_source(spark, source, "workspace_extracts"),
    )
    runs = read_runs(spark, source, "capacity_id", "workspace_id", "ended_at")
    seconds = (F.col("duration_ms") / 1000).alias("seconds")
    return (
        activities_with_capacity.select("capacity_id", *as_of_cols, seconds)
        .union(
            runs.select("capacity_id", "workspace_id", "started_at", duration_seconds())
        )
        .dropna()
        .where(F.col("seconds") > 0)
        .groupBy(
            "capacity_id", utc_day("created_at").alias("usage_date"), "workspace_id"
        )
        .agg(F.sum("seconds").alias("work_seconds"))
    )


def _daily_active_intervals(extracts: DataFrame) -> DataFrame:
    """Split active intervals at UTC midnight, adding `span_start`, `span_end` and `usage_date`."""
    day_spans = F.inline(split_span("extracted_at", "held_until", DAY))
    daily_intervals = _active_intervals(extracts).select("*", day_spans)
    return daily_intervals.withColumn("usage_date", utc_day("span_start"))


def _active_intervals(extracts: DataFrame) -> DataFrame:
    """Return snapshots of active capacities with their compute `units`.

    Each snapshot is assumed valid until the capacity's next snapshot, at `held_until`.
    """
    snapshots = deduplicate_snapshots(
        extracts, "capacity_id", "tenant_id", "state", "sku"
    )
    capacity_window = Window.partitionBy("capacity_id").orderBy("extracted_at")
    units_by_sku = F.map_from_arrays(
        F.lit(list(SKU_UNITS)), F.lit(list(SKU_UNITS.values()))
    )
    return (
        snapshots.withColumn("held_until", F.lead("extracted_at").over(capacity_window))
        .where(is_active())
        .withColumn(
            "units", F.coalesce(F.try_element_at(units_by_sku, "sku"), F.lit(0))
        )
    )


def _total_hours(start_col: str, end_col: str, weight: Column | int = 1) -> Column:
    micros = micros_between(start_col, end_col).cast("double")
    return F.sum(micros * weight) / (HOUR * MICROS_PER_SECOND)
