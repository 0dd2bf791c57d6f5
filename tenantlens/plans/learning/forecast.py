"""Forecast each tenant's daily activity as its recent level times its weekly seasonality."""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlens.functions.times import date_range
from tenantlens.sinks.scratch import materialize
from tenantlens.sources.activities import deduplicate_activities, read_activities
from tenantlens.sources.tables import Source

HISTORY_DAYS = 49
LEVEL_DAYS = 28
# Daily counts are capped at this many standard deviations above the typical count. The variance is
# the Poisson variance plus an overdispersion term, EXTRA_VARIANCE times the typical count squared.
SPIKE_STDDEV_THRESHOLD = 3
EXTRA_VARIANCE = 0.01
# Weight of the global seasonality prior, as a pseudo-count of a tenant's own activities.
GLOBAL_PRIOR_WEIGHT = 200_000


def activity_forecast(
    spark: SparkSession,
    source: Source,
    first_day: date = date(2025, 4, 21),
    days: int = 7,
) -> DataFrame:
    """Return a forecast for `days` days from `first_day`, with actual counts and a flat baseline.

    Only earlier days are used for training. Spikes are first capped near a weighted median, so that
    one outlier does not inflate the whole next week. The level is then an exponentially weighted
    mean with a four-week half-life. The forecast is the median count at that level.
    """
    daily_counts = materialize(_read_daily_counts(spark, source, first_day, days))
    is_past = F.col("day") < first_day
    past_count = F.when(is_past, F.col("actual"))
    tenant_window = Window.partitionBy("tenant_id")

    weekday_total = F.sum(past_count).over(
        Window.partitionBy("tenant_id", F.weekday("day"))
    )
    tenant_total = F.sum(past_count).over(tenant_window)
    shares = _compute_weekday_shares(daily_counts, first_day)
    global_share = F.get(F.lit(shares), F.weekday("day"))
    seasonality = (weekday_total + GLOBAL_PRIOR_WEIGHT * global_share) / (
        tenant_total + GLOBAL_PRIOR_WEIGHT
    )

    level_start = F.greatest("active_since", F.lit(first_day - timedelta(LEVEL_DAYS)))
    weight = F.when(is_past & (F.col("day") >= level_start), F.col("rhythm"))
    deseasonalized = F.col("actual") / F.col("rhythm")
    cumulative_weight = F.sum(weight).over(tenant_window.orderBy(deseasonalized))
    is_upper_half = 2 * cumulative_weight >= F.sum(weight).over(tenant_window)
    median_level = F.min(F.when(F.col("is_upper_half"), deseasonalized)).over(
        tenant_window
    )

    typical = F.col("typical")
    spike_cap = typical + SPIKE_STDDEV_THRESHOLD * F.sqrt(
        1 + typical + EXTRA_VARIANCE * typical**2
    )
    age = F.date_diff(F.lit(first_day), "day")
    decay_weight = F.when(
        is_past & (F.col("day") >= F.col("active_since")), 0.5 ** (age / LEVEL_DAYS)
    )
    weighted_total = F.sum(decay_weight * F.least("actual", spike_cap)).over(
        tenant_window
    )
    level = weighted_total / F.sum(decay_weight * F.col("rhythm")).over(tenant_window)
    return (
        daily_counts.repartition("tenant_id")
        .withColumns({"rhythm": seasonality, "baseline": tenant_total / HISTORY_DAYS})
        .withColumn("is_upper_half", is_upper_half)
        .withColumn("typical", median_level * F.col("rhythm"))
        .withColumn(
            "predicted", F.floor(level * F.col("rhythm") + 1 / 3).cast("double")
        )
        .where(~is_past)
        .select(
            "tenant_id",
            F.col("day").alias("forecast_date"),
            "actual",
            "baseline",
            "predicted",
        )
    )


def _read_daily_counts(
    spark: SparkSession, source: Source, first_day: date, days: int
) -> DataFrame:
    """Return zero-filled `actual` counts per history and forecast day for previously active tenants."""
    start = first_day - timedelta(HISTORY_DAYS)
    end = first_day + timedelta(days - 1)
    keys = ["tenant_id", "activity_date"]
    daily = (
        deduplicate_activities(read_activities(spark, source, "created_at"), *keys)
        .groupBy(keys)
        .count()
    )
    entry = F.when(
        F.col("activity_date").between(start, end), F.struct("activity_date", "count")
    )
    return (
        daily.groupBy("tenant_id")
        .agg(
            F.min("activity_date").alias("active_since"),
            F.map_from_entries(F.collect_list(entry)).alias("counts"),
        )
        .where(F.col("active_since") < first_day)
        .withColumn("day", F.explode(F.sequence(F.lit(start), F.lit(end))))
        .withColumn("actual", F.coalesce(F.try_element_at("counts", "day"), F.lit(0)))
        .drop("counts")
    )


def _compute_weekday_shares(daily_counts: DataFrame, first_day: date) -> list[float]:
    """Return each weekday's share of global activity, Monday first, smoothed to avoid zeros.

    Uses a trimmed mean: each weekday's highest and lowest week are dropped to exclude spikes and holidays.
    """
    totals = dict(daily_counts.groupBy("day").sum("actual").collect())
    history_dates = date_range(first_day - timedelta(HISTORY_DAYS), HISTORY_DAYS)
    weeks = np.reshape([totals.get(day, 0) + 1 / 7 for day in history_dates], (-1, 7))
    shares = np.sort(weeks / weeks.sum(axis=1, keepdims=True), axis=0)[1:-1].mean(
        axis=0
    )
    return np.roll(shares / shares.sum(), first_day.weekday()).tolist()
