"""Metadata scans, flattened into tables of artifacts, members, data sources and lineage."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.columns import array_size_or_zero, sorted_distinct
from tenantlens.functions.text import user_name
from tenantlens.plans.loads.extract import ExtractLoad
from tenantlens.session import run_concurrently
from tenantlens.sinks.lakehouse import Lakehouse
from tenantlens.sinks.scratch import staged
from tenantlens.sinks.tables import KeyedTable
from tenantlens.sources.inventory import (
    explode_artifacts,
    distinct_artifacts,
    latest,
    explode_members,
)

# Tracks the scan that each workspace's rows come from, including workspaces that are now empty.
SCANNED_WORKSPACES = KeyedTable(
    "scanned_workspaces",
    "workspace_id string, tenant_id bigint, scanned_at timestamp, record_id bigint",
    key=("workspace_id",),
)
ARTIFACTS = KeyedTable(
    "artifacts",
    """workspace_id string, artifact_id string, tenant_id bigint, scanned_at timestamp,
    artifact_type string, display_name string, owner_id string, modified_at timestamp,
    upstream_count int, datasource_count int""",
    key=("workspace_id",),
)
MEMBERS = KeyedTable(
    "workspace_members",
    "workspace_id string, user_id string, user_type string, access_right string",
    key=("workspace_id",),
)
DATASOURCES = KeyedTable(
    "artifact_datasources",
    """workspace_id string, artifact_id string, source_type string, server string,
    database_name string""",
    key=("workspace_id",),
)
LINEAGE = KeyedTable(
    "lineage_edges",
    "workspace_id string, artifact_id string, upstream_id string",
    key=("workspace_id",),
)


def artifact_rows(scans: DataFrame) -> DataFrame:
    """Build the artifact table rows from one scan per workspace."""
    artifacts = distinct_artifacts(scans.drop("members"))
    return artifacts.withColumns(
        {
            "owner_id": user_name("owner_id"),
            "upstream_count": F.array_size(sorted_distinct("upstream_ids")),
            "datasource_count": array_size_or_zero("datasources"),
        }
    )


def _member_rows(scans: DataFrame) -> DataFrame:
    return explode_members(scans).distinct()


def _datasource_rows(scans: DataFrame) -> DataFrame:
    artifacts = distinct_artifacts(scans.select("workspace_id", "artifacts"))
    return artifacts.select("workspace_id", "artifact_id", F.inline("datasources"))


def _lineage_rows(scans: DataFrame) -> DataFrame:
    upstream_id = F.explode(F.array_compact("upstream_ids")).alias("upstream_id")
    return (
        explode_artifacts(scans)
        .select("workspace_id", "artifact_id", upstream_id)
        .distinct()
    )


def merge_scans(
    lake: Lakehouse,
    scans: DataFrame,
    state_table: KeyedTable,
    flatteners: Mapping[KeyedTable, Callable[[DataFrame], DataFrame]],
) -> None:
    """Replace a workspace's rows when its incoming scan is newer than the one in `state_table`.

    `state_table` is updated last, so after a failure the same scans still count as newer and
    rerunning the merge makes all tables consistent.
    """
    incoming = latest(
        scans, "workspace_id", *scans.drop("workspace_id").columns
    ).withColumnRenamed("extracted_at", "scanned_at")
    version = F.struct("scanned_at", "record_id")
    stored_versions = state_table.read(lake).select(
        "workspace_id", version.alias("stored")
    )
    is_newer = F.col("stored").isNull() | (version > F.col("stored"))
    joined = incoming.join(stored_versions, "workspace_id", "left")

    with staged(joined.where(is_newer).drop("stored")) as newer_scans:
        workspaces = newer_scans.select("workspace_id")
        replace_tasks = [
            partial(table.replace_keys, lake, workspaces, flatten(newer_scans))
            for table, flatten in flatteners.items()
        ]
        run_concurrently(lake.spark, *replace_tasks)
        state_table.replace_keys(lake, workspaces, newer_scans)


class ScanLoad(ExtractLoad):
    """Stores the latest scan per workspace, replacing all rows from its older scans."""

    name = "scan_metadata"
    source_table = "workspace_scans"
    tables = (ARTIFACTS, MEMBERS, DATASOURCES, LINEAGE, SCANNED_WORKSPACES)

    def curate(self, rows: DataFrame, load_run: int) -> None:
        flatteners = {
            ARTIFACTS: artifact_rows,
            MEMBERS: _member_rows,
            DATASOURCES: _datasource_rows,
            LINEAGE: _lineage_rows,
        }
        merge_scans(self.lake, rows, SCANNED_WORKSPACES, flatteners)


def load_scan_metadata(
    spark: SparkSession, source_dir: str, runs: int = 1
) -> DataFrame:
    """Load the scans and return their artifacts; an empty workspace gets one null-padded row."""
    lake = ScanLoad.replayed(spark, source_dir, runs)
    artifacts = ARTIFACTS.read(lake).drop("tenant_id", "scanned_at")
    return (
        SCANNED_WORKSPACES.read(lake)
        .drop("record_id")
        .join(artifacts, "workspace_id", "left")
    )
