"""Maintain the artifact inventory from a stream of workspace scans."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tenantlens.plans.loads.scans import SCANNED_WORKSPACES, merge_scans
from tenantlens.sinks.lakehouse import Lakehouse
from tenantlens.sinks.tables import KeyedTable
from tenantlens.sources.inventory import (
    EXTRACT_ORDER,
    prune_artifact_fields,
    distinct_artifacts,
)
from tenantlens.streaming.feed import Feed

INVENTORY_SCANS = replace(SCANNED_WORKSPACES, name="inventory_scans")
INVENTORY = KeyedTable(
    "artifact_inventory",
    """workspace_id string, artifact_id string, tenant_id bigint, scanned_at timestamp,
    artifact_type string, display_name string, modified_at timestamp""",
    key=("workspace_id",),
)


class InventoryFeed(Feed):
    """Replaces all of a workspace's artifacts when a newer scan arrives; ignores stale scans."""

    name = "artifact_inventory"
    source_table = "workspace_scans"
    arrival_column = "record_id"
    tables = (INVENTORY, INVENTORY_SCANS)

    def narrow(self, df: DataFrame) -> DataFrame:
        artifacts = prune_artifact_fields(
            "artifact_type", "display_name", "modified_at"
        )
        return df.select("workspace_id", "tenant_id", *EXTRACT_ORDER, artifacts)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        merge_scans(self.lake, batch, INVENTORY_SCANS, {INVENTORY: distinct_artifacts})

    def result(self) -> DataFrame:
        return INVENTORY.read(self.lake)


def stream_scan_inventory(
    spark: SparkSession, source_dir: str, deliveries: int = 2
) -> DataFrame:
    """Replay all workspace scans and return the artifact inventory."""
    return InventoryFeed(Lakehouse.temporary(spark), source_dir).replay(deliveries)
