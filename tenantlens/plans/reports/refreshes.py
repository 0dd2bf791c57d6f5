"""Model refresh reports: failures, durations and concurrency."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlens.functions.columns import sum_where
from tenantlens.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_number,
    split_span,
    utc_day,
)
from tenantlens.operators.ordering import KeyOrder, lead_value, key_total, running_total
from tenantlens.sources.refreshes import (
    COMPLETED,
    FAILED,
    completed_seconds,
    filter_finished_runs,
    read_runs,
    refresh_runs,
)
from tenantlens.sources.tables import Source, read_source

CAPACITY_DAY_KEY = ["capacity_id", "run_date"]
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def refresh_health(spark: SparkSession, source: Source) -> DataFrame:
    """Return run and failure counts, top error and exact median duration per capacity and day.

    Runs are pre-aggregated by outcome and duration. The median is derived from the cumulative
    counts, which avoids holding a group's durations in memory.
    """
    extracts = read_source(spark, source, "refreshable_extracts")
    runs = refresh_runs(extracts, "capacity_id", "status", "ended_at", "error_code")
    has_failed = F.col("status") == FAILED
    run_counts = runs.groupBy(
        "capacity_id",
        utc_day("started_at").alias("run_date"),
        completed_seconds().alias("seconds"),
        "status",
        F.when(has_failed, F.col("error_code")).alias("error_code"),
    ).count()

    duration_count = F.when(F.col("seconds").isNotNull(), F.col("count")).otherwise(0)
    minute_bucket = F.floor(F.col("seconds") / MINUTE)
    order = KeyOrder(
        CAPACITY_DAY_KEY, ["seconds", "status", "error_code"], minute_bucket
    )
    ranked = order.annotate(
        run_counts, rank=running_total(duration_count), ranks=key_total(duration_count)
    )

    def min_duration_where(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("seconds")))

    lower_median = min_duration_where(2 * F.col("rank") >= F.col("ranks"))
    upper_median = min_duration_where(2 * F.col("rank") > F.col("ranks"))
    completed_count = sum_where(F.col("status") == COMPLETED, "count")
    failed_count = sum_where(has_failed, "count")
    error_code = F.col("error_code")
    error_sort_key = F.when(
        error_code.isNotNull(), F.struct(-F.col("count"), error_code)
    )
    return ranked.groupBy(CAPACITY_DAY_KEY).agg(
        F.sum("count").alias("runs"),
        completed_count.alias("completed"),
        failed_count.alias("failed"),
        F.try_divide(failed_count, completed_count + failed_count).alias(
            "failure_rate"
        ),
        ((lower_median + upper_median) / 2).alias("median_seconds"),
        F.min_by(error_code, error_sort_key).alias("top_error"),
    )


def refresh_failure_streaks(
    spark: SparkSession, source: Source, min_failures: int = 2
) -> DataFrame:
    """Find each model's streaks of consecutive refresh failures and their recovery times.

    Each extract has one run per model, so window partition size is bounded by the time covered.
    """
    extracts = read_source(spark, source, "refreshable_extracts")
    runs = filter_finished_runs(refresh_runs(extracts, "status", "error_code"))
    model_window = Window.partitionBy("artifact_id").orderBy("started_at")
    success_flag = (~F.col("failed")).cast("int")
    failed_at = F.when(F.col("failed"), F.col("started_at"))
    # Gaps and islands: a streak's failures and its recovery run share a count of prior successes.
    return (
        runs.withColumn("successes", F.sum(success_flag).over(model_window))
        .groupBy("artifact_id", (F.col("successes") - success_flag).alias("streak"))
        .agg(
            F.min(failed_at).alias("first_failed_at"),
            F.max(failed_at).alias("last_failed_at"),
            F.count(failed_at).alias("failures"),
            F.max_by("error_code", failed_at).alias("last_error"),
            F.max(F.when(~F.col("failed"), F.col("started_at"))).alias("recovered_at"),
        )
        .where(F.col("failures") >= min_failures)
        .drop("streak")
    )


def refresh_concurrency(spark: SparkSession, source: Source) -> DataFrame:
    """Return peak concurrent refreshes and total busy time per capacity and day.

    Each run emits +1 at its start and -1 at its end; the running total is the active run count.
    """
    extracts = read_source(spark, source, "refreshable_extracts")
    runs = refresh_runs(extracts, "capacity_id", "ended_at").where(
        F.col("capacity_id").isNotNull()
    )
    endpoints = F.stack(F.lit(2), "span_start", F.lit(1), "span_end", F.lit(-1)).alias(
        "at", "step"
    )
    deltas = (
        runs.select("capacity_id", F.inline(split_span("started_at", "ended_at", DAY)))
        .select("capacity_id", utc_day("span_start").alias("run_date"), endpoints)
        .groupBy(*CAPACITY_DAY_KEY, "at")
        .agg(F.sum("step").alias("step"))
    )
    order = KeyOrder(CAPACITY_DAY_KEY, ["at"], period_number("at", HOUR))
    concurrency = order.annotate(
        deltas, active=running_total("step"), until=lead_value("at")
    )
    busy_micros = sum_where(F.col("active") > 0, micros_between("at", "until"))
    return concurrency.groupBy(CAPACITY_DAY_KEY).agg(
        F.max("active").alias("peak"),
        F.min_by("at", F.struct(-F.col("active"), "at")).alias("peak_at"),
        (busy_micros / MICROS_PER_SECOND).alias("busy_seconds"),
    )


def _read_durations(spark: SparkSession, source: Source, *extra_cols: str) -> DataFrame:
    """Read completed runs with a non-null duration in the `seconds` column."""
    runs = read_runs(spark, source, "status", "ended_at", *extra_cols)
    return runs.withColumn("seconds", completed_seconds()).where(
        F.col("seconds").isNotNull()
    )


def refresh_duration_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return each model's mean refresh duration and its linear trend in seconds per day."""
    epoch_days = F.unix_micros("started_at") / (DAY * MICROS_PER_SECOND)
    is_constant = F.min("seconds") == F.max("seconds")
    slope = F.when(is_constant, 0.0).otherwise(F.regr_slope("seconds", epoch_days))
    return (
        _read_durations(spark, source)
        .groupBy("artifact_id")
        .agg(
            F.count("*").alias("runs"),
            F.avg("seconds").alias("mean_seconds"),
            slope.alias("seconds_per_day"),
        )
        .where(F.col("runs") >= 2)
    )


def approx_refresh_percentiles(
    spark: SparkSession, source: Source, accuracy: int = 2000
) -> DataFrame:
    """Return approximate duration percentiles per tenant, plus an overall row with a null tenant.

    The estimates come from mergeable sketches with a relative rank error of at most 1/`accuracy`.
    """
    estimates = F.percentile_approx("seconds", list(QUANTILES.values()), accuracy)
    quantile_cols = [
        estimates[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    durations = _read_durations(spark, source, "tenant_id")
    return durations.rollup("tenant_id").agg(F.count("*").alias("runs"), *quantile_cols)
