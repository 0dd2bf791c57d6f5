"""Activity streams: the curated table, daily counts, and hourly load per capacity."""

from abc import abstractmethod
from functools import cached_property
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.times import HOUR, period_start, utc_day, week_start
from tenantlens.operators.joins import join_on
from tenantlens.plans.loads.activities import (
    filter_invalid_activities,
    filter_valid_activities,
)
from tenantlens.session import run_concurrently
from tenantlens.sinks.lakehouse import Lakehouse
from tenantlens.sinks.scratch import materialize
from tenantlens.sinks.tables import AppendedTable, MergedTable
from tenantlens.sources.activities import has_failed
from tenantlens.sources.inventory import latest
from tenantlens.sources.tables import read_source
from tenantlens.streaming.copies import BatchSpan, append_new_to_ledger
from tenantlens.streaming.feed import Feed

STREAMED_ACTIVITIES = AppendedTable(
    "streamed_activities",
    """activity_id bigint, tenant_id bigint, created_at timestamp, published_at timestamp,
    activity_date date, operation string, user_id string, workspace_id string, artifact_id string,
    load_run int""",
    day="activity_date",
)
OPERATION_TREND = MergedTable(
    "operation_trend",
    """activity_date date, operation string, activities bigint, failures bigint,
    last_activity_at timestamp, week date""",
    divided_by="week",
)
CAPACITY_LOAD = MergedTable(
    "capacity_load",
    "capacity_id string, hour_start timestamp, activities bigint, failures bigint, week date",
    divided_by="week",
)


class ActivityFeed(Feed):
    """Deduplicates activities, appends valid ones to a curated table and quarantines the rest."""

    name = "streamed_activities"
    source_table = "activity_log"
    arrival_column = "published_at"
    tables = (STREAMED_ACTIVITIES,)

    def narrow(self, df: DataFrame) -> DataFrame:
        return df.drop("succeeded", "details")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        span = BatchSpan.of(batch, batch_id)
        if span is None:
            return
        existing_activities = STREAMED_ACTIVITIES.read(self.lake, span.activity_dates)
        new_activities = span.unseen(
            filter_valid_activities(batch), existing_activities
        )
        quarantine_dir = f"quarantine/{self.name}"
        run_concurrently(
            self.lake.spark,
            lambda: STREAMED_ACTIVITIES.append(self.lake, new_activities, batch_id),
            lambda: append_new_to_ledger(
                self.lake, quarantine_dir, filter_invalid_activities(batch), span
            ),
        )

    def result(self) -> DataFrame:
        return STREAMED_ACTIVITIES.read(self.lake).drop("load_run")


class CountingFeed(Feed):
    """Counts each activity that has a `created_at` exactly once, using a deduplication ledger."""

    source_table = "activity_log"
    arrival_column = "published_at"
    # The grouping column that the aggregation needs in addition to event time and outcome.
    counted_by: ClassVar[str]

    @abstractmethod
    def add(self, counts: DataFrame, batch_id: int) -> None:
        """Merge rows with `week`, `activities` and `failures` columns into the stored counts."""

    def narrow(self, df: DataFrame) -> DataFrame:
        time_cols = ["created_at", "published_at"]
        return df.select("activity_id", *time_cols, "succeeded", self.counted_by)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        timestamped = batch.where(F.col("created_at").isNotNull())
        span = BatchSpan.of(timestamped, batch_id)
        if span is None:
            return
        new_activities = append_new_to_ledger(
            self.lake, f"ledgers/{self.name}", timestamped, span
        )
        count_cols = {
            "week": week_start(utc_day("created_at")),
            "activities": F.lit(1),
            "failures": has_failed().cast("int"),
        }
        self.add(new_activities.withColumns(count_cols), batch_id)


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("activities", "failures")]


class OperationTrendFeed(CountingFeed):
    """Maintains counts per day and operation; late activities count towards their event date."""

    name = "operation_trend"
    tables = (OPERATION_TREND,)
    counted_by = "operation"

    def add(self, counts: DataFrame, batch_id: int) -> None:
        def aggregate_by_day(df: DataFrame) -> DataFrame:
            last_activity_at = F.max("last_activity_at").alias("last_activity_at")
            return df.groupBy("week", "activity_date", "operation").agg(
                *_sum_counts(), last_activity_at
            )

        time_cols = {
            "activity_date": utc_day("created_at"),
            "last_activity_at": F.col("created_at"),
        }
        OPERATION_TREND.upsert(
            self.lake,
            aggregate_by_day(counts.withColumns(time_cols)),
            aggregate_by_day,
            batch_id,
        )

    def result(self) -> DataFrame:
        return OPERATION_TREND.read(self.lake).drop("week")


class CapacityLoadFeed(CountingFeed):
    """Maintains counts per capacity and hour, using the inventory in `source_dir` at job start."""

    name = "capacity_load"
    tables = (CAPACITY_LOAD,)
    counted_by = "workspace_id"

    @cached_property
    def placements(self) -> DataFrame:
        """The workspace-to-capacity lookup, materialized once and reused across micro-batches."""
        extracts = read_source(self.lake.spark, self.source_dir, "workspace_extracts")
        return materialize(latest(extracts, "workspace_id", "capacity_id"))

    def add(self, counts: DataFrame, batch_id: int) -> None:
        def aggregate_by_capacity(df: DataFrame) -> DataFrame:
            return df.groupBy("week", "hour_start", "capacity_id").agg(*_sum_counts())

        hour_start = period_start("created_at", HOUR).alias("hour_start")
        hourly_counts = counts.groupBy("week", hour_start, "workspace_id").agg(
            *_sum_counts()
        )
        capacity_counts = hourly_counts.join(
            self.placements, "workspace_id", "left"
        ).drop("workspace_id")
        CAPACITY_LOAD.upsert(
            self.lake, capacity_counts, aggregate_by_capacity, batch_id
        )

    def result(self) -> DataFrame:
        extracts = read_source(self.lake.spark, self.source_dir, "capacity_extracts")
        capacity_skus = latest(extracts, "capacity_id", "sku")
        capacity_load = join_on(
            CAPACITY_LOAD.read(self.lake), capacity_skus, ["capacity_id"], "left"
        )
        return capacity_load.select(
            "capacity_id", "hour_start", "sku", "activities", "failures"
        )


def stream_activity_load(
    spark: SparkSession, source_dir: str, deliveries: int = 2
) -> DataFrame:
    """Replay the full activity log, restarting after each delivery, and return the curated table."""
    return ActivityFeed(Lakehouse.temporary(spark), source_dir).replay(deliveries)


def stream_activity_trend(
    spark: SparkSession, source_dir: str, deliveries: int = 2
) -> DataFrame:
    """Replay the full activity log and return the counts per day and operation."""
    return OperationTrendFeed(Lakehouse.temporary(spark), source_dir).replay(deliveries)


def stream_activity_by_capacity(
    spark: SparkSession, source_dir: str, deliveries: int = 2
) -> DataFrame:
    """Replay the full activity log and return the counts per capacity and hour."""
    return CapacityLoadFeed(Lakehouse.temporary(spark), source_dir).replay(deliveries)
