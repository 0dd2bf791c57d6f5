"""Estimate the probability that a model's next refresh fails, based on its refresh history."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlens.sinks.scratch import materialize
from tenantlens.sources.refreshes import filter_finished_runs, refresh_runs
from tenantlens.sources.tables import Source, read_source

# `track_record` is the number of these thresholds that a model's historical failure rate exceeds.
FAILURE_SHARE_STEPS = [0.0, 0.1, 0.3]
# Weight of the parent segment's failure rate when smoothing, as a pseudo-count of runs.
PRIOR_RUNS = 20


def refresh_failure_risk(
    spark: SparkSession,
    source: Source,
    trained_until: datetime = datetime(2025, 4, 14, tzinfo=UTC),
) -> DataFrame:
    """Train on the runs before `trained_until` and score the remaining runs.

    The risk is the failure rate of training runs with the same features: the previous run's outcome
    and the historical failure rate bucket. Features exclude a run's own outcome to avoid leakage.
    """
    runs = materialize(
        _build_run_features(read_source(spark, source, "refreshable_extracts"))
    )
    is_training = F.col("started_at") < trained_until
    risk = _fit_failure_risk(runs.where(is_training)).alias("risk")
    return runs.where(~is_training).select("artifact_id", "started_at", "failed", risk)


def _build_run_features(extracts: DataFrame) -> DataFrame:
    """Return each finished run with its `last_outcome` and `track_record` as of its start time.

    Each extraction has one run per model, so window partition size is bounded by the date range.
    """
    failure = F.col("failed").cast("int")
    history_window = Window.partitionBy("artifact_id").orderBy("started_at")
    runs = filter_finished_runs(refresh_runs(extracts, "status")).withColumns(
        {
            "last_outcome": F.lag("status").over(history_window),
            "runs": F.row_number().over(history_window),
            "failures": F.sum(failure).over(history_window),
        }
    )
    earlier_runs = F.col("runs") - 1
    earlier_failures = F.col("failures") - failure
    threshold_flags = [
        (earlier_failures > rate * earlier_runs).cast("int")
        for rate in FAILURE_SHARE_STEPS
    ]
    failure_rate_bucket = sum(threshold_flags).alias("track_record")
    return runs.select(
        "artifact_id", "started_at", "failed", "last_outcome", failure_rate_bucket
    ).fillna("None", "last_outcome")


def _fit_failure_risk(training_runs: DataFrame) -> Column:
    """Fit failure rates for about a dozen feature segments and return a lookup expression.

    Each rate is smoothed towards its parent's rate, which is also the fallback for unseen segments.
    """
    features = ["last_outcome", "track_record"]
    rollup_rows = (
        training_runs.rollup(features).agg(F.count_if("failed"), F.count("*")).collect()
    )
    segment_counts = {
        tuple(value for value in values if value is not None): (failures, runs)
        for *values, failures, runs in rollup_rows
    }
    failures, runs = segment_counts.pop((), (0, 0))
    rates = {(): (failures + 1) / (runs + 2)}
    risk = F.lit(rates[()])
    for segment, (failures, runs) in sorted(segment_counts.items()):
        rates[segment] = (failures + PRIOR_RUNS * rates[segment[:-1]]) / (
            runs + PRIOR_RUNS
        )
        in_segment = F.struct(*features[: len(segment)]) == F.struct(
            *map(F.lit, segment)
        )
        risk = F.when(in_segment, rates[segment]).otherwise(risk)
    return risk
