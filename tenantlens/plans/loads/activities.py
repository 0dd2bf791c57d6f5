"""Initial and incremental loads of the activity log, and partition rebuilds from the raw layer."""

from collections.abc import Collection, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.times import date_range, utc_day
from tenantlens.operators.placement import distinct_by_group
from tenantlens.operators.reshape import sum_by_key
from tenantlens.plans.loads.extract import ExtractLoad
from tenantlens.plans.loads.summaries import (
    DAILY_ACTIVITY,
    USER_SKETCHES,
    merge_user_sketches,
    update_daily_activity,
)
from tenantlens.session import run_concurrently
from tenantlens.sinks.lakehouse import Lakehouse
from tenantlens.sinks.scratch import materialize
from tenantlens.sinks.tables import AppendedTable
from tenantlens.sources.activities import (
    normalize_activities,
    deduplicate_activities,
    with_details,
)

ACTIVITIES = AppendedTable(
    "activities",
    """activity_id bigint, tenant_id bigint, created_at timestamp, activity_date date,
    operation string, user_id string, workspace_id string, artifact_id string, succeeded boolean,
    client string, duration_ms bigint, export_rows bigint, published_at timestamp, load_run int""",
    day="activity_date",
    order=("tenant_id", "workspace_id", "artifact_id", "user_id"),
)

EXPIRY_JOURNAL = "expiry/activities"

# Number of tenant hash buckets used to split a large daily partition into files. Each workspace and
# user then appears in few files, so summaries and reports can pre-aggregate before the shuffle.
TENANT_GROUPS = 64

# Default schedule for replayed loads; a final load picks up the remaining rows.
LOAD_TIMES = (datetime(2025, 3, 31, tzinfo=UTC), datetime(2025, 4, 14, tzinfo=UTC))


def rejection_reason() -> Column:
    """Return the reason an activity fails validation, or null if it is valid."""
    return F.when(F.col("created_at").isNull(), "no created_at").when(
        F.col("operation").isNull(), "no operation"
    )


def retention_date() -> Column:
    """Return the date used for retention: the event date, falling back to the publication date."""
    return utc_day(F.coalesce("created_at", "published_at"))


def tenant_group() -> Column:
    """Return the hash bucket used to co-locate a tenant's activities."""
    return F.pmod(F.hash("tenant_id"), F.lit(TENANT_GROUPS)).alias("tenant_group")


def filter_invalid_activities(activity_log: DataFrame) -> DataFrame:
    """Return the rows to quarantine, with their rejection `reason`."""
    return activity_log.withColumn("reason", rejection_reason()).where(
        F.col("reason").isNotNull()
    )


def filter_valid_activities(activity_log: DataFrame) -> DataFrame:
    """Normalize and return the rows that pass validation."""
    return normalize_activities(activity_log.where(rejection_reason().isNull()))


class ActivityLoad(ExtractLoad):
    """Load activities, partitioning raw data by publication date and curated data by event date.

    Duplicates are published together and arrive in the same run, so no cross-run deduplication is needed.
    """

    name = "activities"
    source_table = "activity_log"
    tables = (ACTIVITIES,)
    id_column = "activity_id"
    mark_columns = ("published_at", "created_at")

    def take_stock(self, df: DataFrame, load_run: int) -> dict[str, int]:
        """Write the run's date index and compute its high-water marks in one source scan."""
        daily_stats = df.groupBy(
            utc_day("published_at").alias("published_date"),
            utc_day("created_at").alias("activity_date"),
            tenant_group(),
        ).agg(
            F.count("*").alias("rows"),
            *[F.max(name).alias(name) for name in self.mark_columns],
        )
        return super().take_stock(self.write_raw_index(daily_stats, load_run), load_run)

    def write_raw(self, df: DataFrame, load_run: int) -> None:
        """Write raw JSON and quarantine invalid rows. Filtering here avoids parsing the JSON twice."""
        with_date = df.withColumn("published_date", utc_day("published_at"))
        folder = self.raw_folder(load_run)
        run_concurrently(
            self.lake.spark,
            lambda: self.lake.write_json(
                folder, with_date, ["published_date"], compress=True
            ),
            lambda: self.set_aside(filter_invalid_activities(df), load_run),
        )

    def never_landed(self, df: DataFrame) -> DataFrame:
        """Exclude previously landed rows, including those since expired from the raw layer."""
        expiry = self.lake.journal(EXPIRY_JOURNAL).last()
        if expiry:
            is_after_watermark = (
                F.unix_micros("published_at") > expiry["published_mark"]
            )
            df = df.where(is_after_watermark | (retention_date() >= expiry["cutoff"]))
        return super().never_landed(df)

    def parsed(self, raw: DataFrame, load_run: int) -> DataFrame:
        """Return `raw` unchanged, since the curated table already serves as the typed history."""
        return raw

    def curate(self, df: DataFrame, load_run: int) -> None:
        """Deduplicate and partition by date in one shuffle sized from the run's index, then append."""
        reader = self.lake.spark.read.schema(
            "activity_date date, tenant_group int, rows bigint"
        )
        group_sizes = reader.parquet(self.lake.path(self.raw_index_folder(load_run)))
        typed = self._typed(df).select("*", tenant_group())
        group_keys = ["activity_date", "tenant_group"]
        activities = distinct_by_group(typed, group_keys, "activity_id", group_sizes)
        ACTIVITIES.append(self.lake, activities, load_run, placed=True)

    def all_activities(self, days: Collection[date] | None = None) -> DataFrame:
        """Return each curated or quarantined activity once, optionally filtered to `days`."""
        curated = ACTIVITIES.read(self.lake, days)
        if not self.lake.has_quarantine(self.name):
            return curated
        invalid = with_details(normalize_activities(self.lake.quarantined(self.name)))
        invalid = invalid.where(F.col("load_run") <= self.progress()["curated"])
        if days is not None:
            invalid = invalid.where(F.col("activity_date").isin(list(days)))
        return curated.union(invalid.select(curated.columns))

    def reconcile(self) -> DataFrame:
        """Reconcile daily raw activity counts against the curated and quarantined counts.

        Days with `unaccounted` activities need a rebuild.
        """
        if not self.progress()["marks"]:
            raise LookupError(f"No activities have been loaded into {self.lake.root}")
        activities_by_layer = {
            "raw": deduplicate_activities(self.read_raw(), "created_at"),
            "curated": ACTIVITIES.read(self.lake),
            "quarantined": self.lake.quarantined(self.name),
        }
        day = utc_day("created_at").alias("day")
        layers = [
            (df.select(day), {layer: F.lit(1)})
            for layer, df in activities_by_layer.items()
        ]
        unaccounted = F.col("raw") - F.col("curated") - F.col("quarantined")
        return sum_by_key("day", *layers).withColumn("unaccounted", unaccounted)

    def rebuild(self, first_day: date, last_day: date) -> None:
        """Rebuild the curated partitions in the inclusive date range from the raw layer."""
        if self.progress()["marks"]:
            days = date_range(first_day, (last_day - first_day).days + 1)
            ACTIVITIES.replace_days(
                self.lake, self._typed(self.raw_log(days)).distinct(), days
            )

    def raw_log(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the raw layer, optionally filtered to `days` using the index to prune partitions."""
        progress = self.progress()
        if days is None or not progress["marks"]:
            return self.read_raw()
        index = self.read_raw_index().where(F.col("load_run") <= progress["landed"])
        matching_entries = index.where(F.col("activity_date").isin(list(days)))
        partitions = (
            matching_entries.select("load_run", "published_date").distinct().collect()
        )
        raw = self.read_raw(
            [f"load_run={run}/published_date={day}" for run, day in partitions]
        )
        return raw.where(utc_day("created_at").isin(list(days)))

    @staticmethod
    def _typed(raw: DataFrame) -> DataFrame:
        """Parse valid activities' details before the deduplication shuffle, as they can be large."""
        return with_details(filter_valid_activities(raw))


class SummarizedActivityLoad(ActivityLoad):
    """Activity load that also updates the daily summary and user sketches when curating each run.

    Summaries for expired days are left unchanged, since their distinct users cannot be recounted.
    """

    tables = (ACTIVITIES, DAILY_ACTIVITY, USER_SKETCHES)

    def curate(self, df: DataFrame, load_run: int) -> None:
        super().curate(df, load_run)
        days = ACTIVITIES.days_of_run(self.lake, load_run)
        affected = ACTIVITIES.read(self.lake, days)
        cutoff = self.lake.journal(EXPIRY_JOURNAL).last().get("cutoff")
        unexpired = (
            affected
            if cutoff is None
            else affected.where(F.col("activity_date") >= cutoff)
        )
        counts = unexpired.withColumn("activities", F.lit(1))
        run_concurrently(
            self.lake.spark,
            lambda: update_daily_activity(self.lake, counts, days, load_run),
            lambda: merge_user_sketches(
                self.lake, affected.where(F.col("load_run") == load_run)
            ),
        )


def load_activities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run an initial load and return the curated table, with one typed row per valid activity."""
    lake = ActivityLoad.replayed(spark, source_dir, runs=1)
    return ACTIVITIES.read(lake).drop("published_at", "load_run")


def load_activities_incremental(
    spark: SparkSession, source_dir: str, load_times: Sequence[datetime] = LOAD_TIMES
) -> DataFrame:
    """Replay scheduled loads and count the activities each run added per tenant and day.

    Each run reads the log as of its load time, and a final run reads the full log.
    """
    load = ActivityLoad(Lakehouse.temporary(spark), source_dir)
    for load_time in load_times:
        load.run(load.source_rows().where(F.col("published_at") < load_time))
    load.run()
    return (
        ACTIVITIES.read(load.lake)
        .groupBy("load_run", "tenant_id", "activity_date")
        .agg(
            F.count("*").alias("activities"),
            F.max("published_at").alias("last_published_at"),
        )
    )


def rebuild_curated_from_raw(
    spark: SparkSession,
    source_dir: str,
    first_day: date = date(2025, 3, 31),
    last_day: date = date(2025, 4, 9),
    curated_until: datetime = datetime(2025, 4, 7, tzinfo=UTC),
) -> DataFrame:
    """Backfill a date range of a curated table that lags behind the raw layer.

    Simulates curation stopping at `curated_until` while raw ingestion continues. Returns activity
    counts per tenant and day after the rebuild, and how many activities the rebuild added.
    """
    load = ActivityLoad(Lakehouse.temporary(spark), source_dir)
    load.run(load.source_rows().where(F.col("published_at") < curated_until))
    load.land(load.source_rows())

    keys = ["tenant_id", "activity_date"]
    before = materialize(
        ACTIVITIES.read(load.lake).groupBy(keys).agg(F.count("*").alias("held"))
    )
    load.rebuild(first_day, last_day)
    after = (
        ACTIVITIES.read(load.lake).groupBy(keys).agg(F.count("*").alias("activities"))
    )
    added = F.col("activities") - F.coalesce("held", F.lit(0))
    return after.join(before, keys, "left").select(
        *keys, "activities", added.alias("added")
    )
