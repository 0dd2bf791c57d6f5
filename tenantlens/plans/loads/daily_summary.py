"""Incrementally maintain a daily summary per workspace, accounting for late-arriving activities."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.times import week_start
from tenantlens.plans.loads.activities import LOAD_TIMES
from tenantlens.plans.loads.summaries import (
    DAILY_ACTIVITY,
    WORKSPACE_DAY_KEY,
    update_daily_activity,
)
from tenantlens.sinks.lakehouse import Lakehouse
from tenantlens.sinks.tables import AppendedTable
from tenantlens.sources.activities import deduplicate_activities, read_activities

# Distinct user counts are not additive across increments, so per-user counts are stored as well.
DAILY_USER_ACTIVITY = AppendedTable(
    "daily_user_activity",
    """workspace_id string, activity_date date, user_id string, activities bigint, week date,
    load_run int""",
    day="week",
)


def update_daily_summary(lake: Lakehouse, activities: DataFrame, load_run: int) -> None:
    """Update the summary rows affected by an increment of normalized activities.

    Only the affected weekly partitions are read and rewritten. The update is idempotent.
    """
    valid_activities = activities.where(
        F.col("workspace_id").isNotNull() & F.col("created_at").isNotNull()
    )
    keys = [*WORKSPACE_DAY_KEY, "user_id"]
    user_counts = (
        deduplicate_activities(valid_activities, *keys)
        .groupBy(keys)
        .agg(F.count("*").alias("activities"))
    )
    counts_with_week = user_counts.withColumn("week", week_start("activity_date"))
    DAILY_USER_ACTIVITY.append(lake, counts_with_week, load_run)
    weeks = DAILY_USER_ACTIVITY.days_of_run(lake, load_run)
    update_daily_activity(lake, DAILY_USER_ACTIVITY.read(lake, weeks), weeks, load_run)


def merge_daily_activity(
    spark: SparkSession, source_dir: str, load_times: Sequence[datetime] = LOAD_TIMES
) -> DataFrame:
    """Apply the activity log in increments split at `load_times` and return the daily summary."""
    lake = Lakehouse.temporary(spark)
    remaining = read_activities(spark, source_dir)
    for load_run, load_time in enumerate(load_times, start=1):
        is_published = F.col("published_at") < load_time
        update_daily_summary(lake, remaining.where(is_published), load_run)
        remaining = remaining.where(~is_published)
    update_daily_summary(lake, remaining, len(load_times) + 1)
    return DAILY_ACTIVITY.read(lake).drop("week")
