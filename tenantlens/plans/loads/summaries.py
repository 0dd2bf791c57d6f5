"""Activity summary tables: daily counts per workspace and HyperLogLog user sketches."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlens.functions.times import week_start, get_week_starts
from tenantlens.operators.picks import last_per_key
from tenantlens.sinks.lakehouse import Lakehouse
from tenantlens.sinks.tables import MergedTable

WORKSPACE_DAY_KEY = ["workspace_id", "activity_date"]

DAILY_ACTIVITY = MergedTable(
    "daily_activity",
    """workspace_id string, activity_date date, activities bigint, users bigint,
    last_increment int, week date""",
    divided_by="week",
)

# 2^14 HyperLogLog registers: at most 16 KB per sketch, for a standard error below 1%.
SKETCH_PRECISION = 14
USER_SKETCHES = MergedTable(
    "user_sketches",
    "tenant_id bigint, activity_date date, week_start date, sketch binary",
    divided_by="week_start",
)


def update_daily_activity(
    lake: Lakehouse, counts: DataFrame, days: Iterable[date], increment: int
) -> None:
    """Recompute daily counts only for the workspaces and `days` affected by an increment.

    `counts` holds the `activities` of all increments on those days, by `user_id` and `load_run`.
    """
    updates = (
        counts.where(F.col("workspace_id").isNotNull())
        .groupBy(WORKSPACE_DAY_KEY)
        .agg(
            F.sum("activities").alias("activities"),
            F.count_distinct("user_id").alias("users"),
            F.max("load_run").alias("last_increment"),
            F.bool_or(F.col("load_run") == increment).alias("touched"),
        )
        .where("touched")
        .drop("touched")
        .withColumn("week", week_start("activity_date"))
    )
    weeks = get_week_starts(days)
    combined = DAILY_ACTIVITY.read(lake, weeks).unionByName(updates)
    DAILY_ACTIVITY.replace(
        lake, last_per_key(combined, WORKSPACE_DAY_KEY, ["last_increment"]), weeks
    )


def merge_user_sketches(lake: Lakehouse, activities: DataFrame) -> None:
    """Merge normalized activities into the stored user sketch for each tenant and day.

    Adding a user to a sketch is idempotent, so duplicates and replayed increments are safe.
    """
    keys = ["tenant_id", "activity_date", "week_start"]
    sketches = (
        activities.dropna(subset=["activity_date", "user_id"])
        .withColumn("week_start", week_start("activity_date"))
        .groupBy(keys)
        .agg(F.hll_sketch_agg("user_id", SKETCH_PRECISION).alias("sketch"))
    )
    merged_sketch = F.hll_union_agg("sketch").alias("sketch")
    USER_SKETCHES.upsert(
        lake, sketches, lambda rows: rows.groupBy(keys).agg(merged_sketch)
    )
