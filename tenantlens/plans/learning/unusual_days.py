"""Detect anomalies in each user's daily activity and rank them for review."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlens.functions.columns import sum_where
from tenantlens.operators.documents import with_column_once
from tenantlens.operators.joins import join_on
from tenantlens.operators.ordering import KeyOrder, running_total
from tenantlens.sinks.scratch import materialize
from tenantlens.sources.activities import (
    has_failed,
    deduplicate_activities,
    read_activities,
    with_details,
)
from tenantlens.sources.inventory import with_membership
from tenantlens.sources.tables import Source, read_source

USER_KEY = ["tenant_id", "user_id"]
USER_DAY_KEY = [*USER_KEY, "activity_date"]

# Daily metrics and their minimum standard deviations on the log scale. Without a floor, even the
# smallest change would be flagged for a user with near-zero variance.
METRIC_STDDEV_FLOORS = {
    "activities": 0.5,
    "exports": 0.5,
    "exported_rows": 2.5,
    "failures": 0.5,
    "workspaces": 0.4,
    "foreign_workspaces": 0.3,
}
# Weight of the tenant-level prior, as a pseudo-count of a user's own days.
TENANT_PRIOR_WEIGHT = 3


def unusual_user_days(
    spark: SparkSession, source: Source, min_score: float = 3.0
) -> DataFrame:
    """Return anomalous user days, ranked per tenant, with the most anomalous metric as `reason`.

    The baseline is the same user's other active days, so a consistently busy service account is not
    flagged. For users with little history, the tenant prior dominates. `score` combines the
    z-scores of all metrics that are above their baseline (`usual`).
    """
    daily_metrics = materialize(_read_daily_user_metrics(spark, source))
    tenant_stats = daily_metrics.groupBy("tenant_id").agg(
        *[F.avg(F.log1p(name)).alias(f"{name}_mean") for name in METRIC_STDDEV_FLOORS],
        *[
            F.var_pop(F.log1p(name)).alias(f"{name}_variance")
            for name in METRIC_STDDEV_FLOORS
        ],
    )
    z_scores = F.array(
        *[_z_score(name, floor) for name, floor in METRIC_STDDEV_FLOORS.items()]
    )
    sum_squares = F.aggregate(
        "departures.excess", F.lit(0.0), lambda acc, z: acc + z * z
    )
    top_deviation = F.array_max("departures")
    with_stats = join_on(
        _with_user_totals(daily_metrics), tenant_stats, ["tenant_id"], "inner"
    )
    scored = materialize(
        with_column_once(with_stats, "departures", z_scores)
        .select(
            *USER_DAY_KEY,
            F.round(F.sqrt(sum_squares), 3).alias("score"),
            top_deviation["measure"].alias("reason"),
            F.round(top_deviation["usual"], 3).alias("usual"),
            *METRIC_STDDEV_FLOORS,
        )
        .where(F.col("score") >= min_score)
    )
    negated_score = -F.col("score")
    order = [negated_score, "activity_date", "user_id"]
    ranking = KeyOrder(["tenant_id"], order, F.floor(negated_score * 1000))
    ranked = ranking.annotate(scored, place=running_total(F.lit(1)))
    return ranked.select("tenant_id", "place", *scored.drop("tenant_id").columns)


def _read_daily_user_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return metrics per user and day. A workspace is foreign if its known members omit the user."""
    is_export = F.lower("operation") == "export"
    activity_log = with_details(
        read_activities(spark, source, "created_at", "user_id"), is_export
    )
    activities = deduplicate_activities(
        activity_log,
        *USER_DAY_KEY,
        "workspace_id",
        "operation",
        "succeeded",
        "export_rows",
    )
    aggregations = {
        "activities": F.count("*"),
        "exports": F.count_if(is_export),
        "exported_rows": sum_where(
            is_export, F.greatest("export_rows", F.lit(0)).cast("double")
        ),
        "failures": F.count_if(has_failed()),
    }
    workspace_metrics = activities.groupBy(*USER_DAY_KEY, "workspace_id").agg(
        *[expr.alias(name) for name, expr in aggregations.items()]
    )
    workspace_metrics = with_membership(
        workspace_metrics, read_source(spark, source, "workspace_scans")
    )
    return workspace_metrics.groupBy(USER_DAY_KEY).agg(
        *[F.sum(name).alias(name) for name in aggregations],
        F.count("workspace_id").alias("workspaces"),
        F.count_if(~F.col("is_member")).alias("foreign_workspaces"),
    )


def _with_user_totals(daily_metrics: DataFrame) -> DataFrame:
    """Add per-user totals across all days. Each window partition has at most one row per date."""
    user_window = Window.partitionBy(USER_KEY)
    totals = {"own_days": F.count("*")}
    for name in METRIC_STDDEV_FLOORS:
        totals[f"{name}_sum"] = F.sum(F.log1p(name))
        totals[f"{name}_squares"] = F.sum(F.log1p(name) * F.log1p(name))
    return daily_metrics.withColumns(
        {name: total.over(user_window) for name, total in totals.items()}
    )


def _z_score(metric: str, stddev_floor: float) -> Column:
    """Return a struct of the metric's leave-one-out z-score (clipped at zero), name and baseline."""
    value = F.log1p(metric)
    other_days = F.col("own_days") - 1
    other_sum = F.col(f"{metric}_sum") - value
    other_sum_squares = F.col(f"{metric}_squares") - value * value
    squared_deviations = other_sum_squares - other_sum * other_sum / F.greatest(
        other_days, F.lit(1)
    )

    total_weight = other_days + TENANT_PRIOR_WEIGHT
    mean = (other_sum + TENANT_PRIOR_WEIGHT * F.col(f"{metric}_mean")) / total_weight
    variance = (
        squared_deviations + TENANT_PRIOR_WEIGHT * F.col(f"{metric}_variance")
    ) / total_weight
    z_score = F.greatest(
        (value - mean) / F.sqrt(variance + stddev_floor**2), F.lit(0.0)
    )
    return F.struct(
        z_score.alias("excess"),
        F.lit(metric).alias("measure"),
        F.expm1(mean).alias("usual"),
    )
