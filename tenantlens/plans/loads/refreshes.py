"""Load for the refresh run history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.times import utc_day, week_start
from tenantlens.operators.picks import last_per_key
from tenantlens.plans.loads.extract import ExtractLoad
from tenantlens.sinks.tables import MergedTable
from tenantlens.sources.inventory import EXTRACT_ORDER
from tenantlens.sources.refreshes import (
    RUN_KEY,
    duration_seconds,
    extract_run_snapshots,
)

REFRESH_RUNS = MergedTable(
    "refresh_runs",
    """artifact_id string, started_at timestamp, tenant_id bigint, workspace_id string,
    capacity_id string, ended_at timestamp, status string, refresh_type string, error_code string,
    duration_seconds bigint, run_week date, extracted_at timestamp, record_id bigint""",
    divided_by="run_week",
)


class RefreshLoad(ExtractLoad):
    """Upserts each refresh run's latest snapshot, so in-progress runs get their final status later.

    The table is partitioned by the week a run started, so a load does not rewrite older weeks.
    """

    name = "refreshables"
    source_table = "refreshable_extracts"
    tables = (REFRESH_RUNS,)

    def curate(self, rows: DataFrame, load_run: int) -> None:
        snapshots = (
            extract_run_snapshots(rows)
            .withColumn("duration_seconds", F.floor(duration_seconds()))
            .withColumn("run_week", week_start(utc_day("started_at")))
        )
        REFRESH_RUNS.upsert(
            self.lake,
            snapshots,
            lambda runs: last_per_key(runs, RUN_KEY, EXTRACT_ORDER),
        )


def load_refreshables(spark: SparkSession, source_dir: str, runs: int = 2) -> DataFrame:
    """Load the extracts in `runs` batches and return the refresh history."""
    lake = RefreshLoad.replayed(spark, source_dir, runs)
    return REFRESH_RUNS.read(lake).drop("run_week", *EXTRACT_ORDER)
