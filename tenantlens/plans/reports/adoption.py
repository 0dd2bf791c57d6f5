"""Platform adoption reports, using exact user counts and sketch-based estimates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlens.functions.times import week_start
from tenantlens.plans.loads.summaries import USER_SKETCHES, merge_user_sketches
from tenantlens.sinks.lakehouse import Lakehouse
from tenantlens.sinks.scratch import materialize
from tenantlens.sources.activities import deduplicate_activities, read_activities
from tenantlens.sources.tables import Source

ROLLING_PERIODS = {"users_1d": 1, "users_7d": 7, "users_28d": 28}


def active_users_rolling(spark: SparkSession, source: Source) -> DataFrame:
    """Compute exact rolling 1-, 7- and 28-day active users, plus new users, per tenant and day.

    A user adds +1 to a period's count after an inactivity gap longer than the period, and -1 one
    period after the next such gap starts. A running sum of these deltas avoids a distinct count
    per window. Each window partition holds at most a few rows per calendar day.
    """
    day = F.col("activity_date")
    activities = read_activities(spark, source, "created_at", "user_id")
    by_user = Window.partitionBy("tenant_id", "user_id").orderBy(day)
    gaps = (
        activities.select("tenant_id", "user_id", day)
        .distinct()
        .withColumn("pause_before", F.date_diff(day, F.lag(day).over(by_user)))
        .withColumn("pause_after", F.date_diff(F.lead(day).over(by_user), day))
    )
    deltas = (
        gaps.select("tenant_id", F.inline(_rolling_count_deltas(day)))
        .groupBy("tenant_id", day)
        .agg(*[F.sum(name).alias(name) for name in [*ROLLING_PERIODS, "new_users"]])
    )

    by_tenant = Window.partitionBy("tenant_id")
    last_day = F.date_sub(F.max(day).over(by_tenant), max(ROLLING_PERIODS.values()))
    valid_until = F.least(
        F.date_sub(F.lead(day).over(by_tenant.orderBy(day)), 1), last_day
    )
    running_totals = deltas.select(
        "tenant_id",
        day.alias("changed_on"),
        valid_until.alias("until"),
        *[
            F.sum(name).over(by_tenant.orderBy(day)).alias(name)
            for name in ROLLING_PERIODS
        ],
        "new_users",
    )
    new_users = F.when(day == F.col("changed_on"), F.col("new_users")).otherwise(0)
    return (
        running_totals.where(F.col("changed_on") <= F.col("until"))
        .withColumn("activity_date", F.explode(F.sequence("changed_on", "until")))
        .withColumn("new_users", new_users)
        .select("tenant_id", day, *ROLLING_PERIODS, "new_users")
    )


def _rolling_count_deltas(day: Column) -> Column:
    """Build the count deltas for a user's active day: same-day increments and later decrements."""

    def gap_exceeds(gap_col: str, days: int) -> Column:
        return F.col(gap_col).isNull() | (F.col(gap_col) > days)

    def build_delta(effective_date: Column, **amounts: Column) -> Column:
        names = [*ROLLING_PERIODS, "new_users"]
        fields = [amounts.get(name, F.lit(0)).cast("int").alias(name) for name in names]
        return F.struct(effective_date.alias("activity_date"), *fields)

    increments = {
        name: gap_exceeds("pause_before", days)
        for name, days in ROLLING_PERIODS.items()
    }
    decrements = [
        F.when(
            gap_exceeds("pause_after", days),
            build_delta(F.date_add(day, days), **{name: F.lit(-1)}),
        )
        for name, days in ROLLING_PERIODS.items()
    ]
    is_new = F.col("pause_before").isNull()
    return F.array_compact(
        F.array(build_delta(day, new_users=is_new, **increments), *decrements)
    )


def user_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly cohort retention per tenant, grouping users by their first active week.

    `retained` is the active fraction of the cohort. The windows hold one row per calendar week.
    """
    activities = read_activities(spark, source, "created_at", "user_id")
    weeks = activities.select(
        "tenant_id", "user_id", week_start("activity_date").alias("week")
    )
    first_week = F.min("week").over(Window.partitionBy("tenant_id", "user_id"))
    weeks_later = (
        (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later")
    )
    cohort_size = F.max("users").over(Window.partitionBy("tenant_id", "cohort_week"))
    return (
        weeks.distinct()
        .withColumn("cohort_week", first_week)
        .groupBy("tenant_id", "cohort_week", weeks_later)
        .agg(F.count("*").alias("users"))
        .withColumn("retained", F.col("users") / cohort_size)
    )


def approx_active_users(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate active users per tenant and week from daily sketches; null keys mark totals."""
    lake = Lakehouse.temporary(spark)
    merge_user_sketches(lake, read_activities(spark, source))
    users = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("users")
    return USER_SKETCHES.read(lake).cube("tenant_id", "week_start").agg(users)


def approx_heavy_users(
    spark: SparkSession, source: Source, one_in: int = 500
) -> DataFrame:
    """Find heavy hitters: users who account for at least 1/`one_in` of all activities.

    The exact total already requires a shuffle to deduplicate. Counting per user afterwards costs
    little more than a sketch would, so the counts are exact.
    """
    activities = deduplicate_activities(
        read_activities(spark, source, "user_id"), "user_id"
    )
    user_counts = materialize(
        activities.groupBy("user_id").agg(F.count("*").alias("activities"))
    )
    total = F.lit(user_counts.agg(F.sum("activities")).first()[0]).cast("bigint")
    return user_counts.withColumn("total", total).where(
        F.col("activities") * one_in >= total
    )
