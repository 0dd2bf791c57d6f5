"""Scheduled monitoring job: load extracts, update summaries and report period over period."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.times import date_range, utc_day, get_week_starts
from tenantlens.operators.reshape import sum_by_key
from tenantlens.plans.loads.activities import ACTIVITIES, LOAD_TIMES
from tenantlens.plans.loads.inventory import WORKSPACE_STATES
from tenantlens.plans.loads.job import EXTRACT_LOADS, run_loads
from tenantlens.plans.loads.refreshes import REFRESH_RUNS
from tenantlens.sinks.lakehouse import Lakehouse
from tenantlens.sinks.tables import AppendedTable
from tenantlens.sources.refreshes import FAILED
from tenantlens.sources.tables import Source, read_source

PERIOD_REPORTS = AppendedTable(
    "period_reports",
    """load_run int, tenant_id bigint, activities bigint, users bigint, used_workspaces bigint,
    previous_activities bigint, new_workspaces bigint, failed_refreshes bigint, first_day date""",
    day="first_day",
)


def build_period_report(lake: Lakehouse, first_day: date, days: int) -> DataFrame:
    """Return tenant metrics for `days` days from `first_day` and the prior period's activity count.

    Reads only curated tables, pruned to the relevant day and week partitions.
    """
    period = date_range(first_day, days)
    period_bounds = (period[0], period[-1])
    current_activities = ACTIVITIES.read(lake, period)
    previous_activities = ACTIVITIES.read(
        lake, date_range(first_day - timedelta(days), days)
    )
    new_workspaces = WORKSPACE_STATES.read(lake).where(
        utc_day("first_seen_at").between(*period_bounds)
    )
    runs = REFRESH_RUNS.read(lake, get_week_starts(period))
    failed_runs = runs.where(
        utc_day("started_at").between(*period_bounds) & (F.col("status") == FAILED)
    )

    def select_distinct(column: str) -> DataFrame:
        return (
            current_activities.select("tenant_id", column)
            .dropna(subset=column)
            .distinct()
        )

    metric_inputs = {
        "activities": current_activities,
        "users": select_distinct("user_id"),
        "used_workspaces": select_distinct("workspace_id"),
        "previous_activities": previous_activities,
        "new_workspaces": new_workspaces,
        "failed_refreshes": failed_runs,
    }
    return sum_by_key(
        "tenant_id", *((df, {name: F.lit(1)}) for name, df in metric_inputs.items())
    )


def run_schedule(
    lake: Lakehouse, source: Source, first_day: date, days: int = 14
) -> DataFrame:
    """Run the incremental loads, update the summaries, then store and return the period report.

    Each period is written once, under the next `load_run`. Rerunning a period still runs the loads
    but returns the stored report. An interrupted run is completed by the next call.
    """
    run_loads(lake, source)
    journal = lake.journal("period_reports")
    period = [str(first_day), days]
    reported_periods = journal.last().get("periods", [])
    if period not in reported_periods:
        reported_periods.append(period)
        report = build_period_report(lake, first_day, days).withColumn(
            "first_day", F.lit(first_day)
        )
        PERIOD_REPORTS.append(lake, report, len(reported_periods))
        journal.record(periods=reported_periods)
    PERIOD_REPORTS.publish(lake)
    stored_reports = PERIOD_REPORTS.read(lake, [first_day])
    return stored_reports.where(F.col("load_run") == reported_periods.index(period) + 1)


def load_and_report(
    spark: SparkSession,
    source: Source,
    load_times: Sequence[datetime] = LOAD_TIMES,
    first_day: date = date(2025, 3, 17),
    days: int = 14,
) -> DataFrame:
    """Replay scheduled runs over consecutive periods and return their stored reports.

    Each run reads the extracts that arrived before its load time; a final run reads all of them.
    """
    lake = Lakehouse.temporary(spark)

    def read_as_of(table: str, load_time: datetime | None) -> DataFrame:
        df = read_source(spark, source, table)
        arrival_time = F.col(
            "published_at" if "published_at" in df.columns else "extracted_at"
        )
        return df if load_time is None else df.where(arrival_time < load_time)

    tables = {load.source_table for load in EXTRACT_LOADS.values()}
    regions = {"region_catalog": read_source(spark, source, "region_catalog")}
    for run_index, load_time in enumerate([*load_times, None]):
        extracts = {table: read_as_of(table, load_time) for table in tables} | regions
        run_schedule(lake, extracts, first_day + timedelta(run_index * days), days)
    return PERIOD_REPORTS.read(lake).drop("first_day")
