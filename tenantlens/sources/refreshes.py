"""Refresh runs, reconstructed from daily snapshots of each model's latest run."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.times import MICROS_PER_SECOND, micros_between
from tenantlens.operators.picks import last_per_key
from tenantlens.sources.inventory import EXTRACT_ORDER
from tenantlens.sources.tables import Source, read_source

RUN_KEY = ["artifact_id", "started_at"]
COMPLETED = "Completed"
FAILED = "Failed"


def extract_run_snapshots(extracts: DataFrame) -> DataFrame:
    """Keep the extract rows that contain a run and flatten `last_refresh` into columns."""
    extracts_with_run = extracts.where(F.col("last_refresh.started_at").isNotNull())
    return extracts_with_run.select("*", "last_refresh.*").drop("last_refresh")


def refresh_runs(extracts: DataFrame, *value_cols: str) -> DataFrame:
    """Return one row per run, with `value_cols` from its latest snapshot."""
    return last_per_key(
        extract_run_snapshots(extracts), RUN_KEY, EXTRACT_ORDER, value_cols
    )


def read_runs(spark: SparkSession, source: Source, *value_cols: str) -> DataFrame:
    """Read `refreshable_extracts` and return one row per run; see `refresh_runs`."""
    return refresh_runs(read_source(spark, source, "refreshable_extracts"), *value_cols)


def filter_finished_runs(runs: DataFrame) -> DataFrame:
    """Keep completed and failed runs, and add a `failed` flag."""
    finished_runs = runs.where(F.col("status").isin(COMPLETED, FAILED))
    return finished_runs.withColumn("failed", F.col("status") == FAILED)


def duration_seconds() -> Column:
    """Return the run duration in seconds; null if `ended_at` is missing or before `started_at`."""
    seconds = micros_between("started_at", "ended_at") / MICROS_PER_SECOND
    return F.when(F.col("ended_at") >= F.col("started_at"), seconds)


def completed_seconds() -> Column:
    """Return the duration of a completed run in seconds; null for any other status."""
    return F.when(F.col("status") == COMPLETED, duration_seconds())
