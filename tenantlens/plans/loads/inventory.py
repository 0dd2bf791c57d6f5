"""Current-state tables for workspaces and capacities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.columns import sorted_distinct
from tenantlens.functions.text import user_name
from tenantlens.operators.joins import join_on
from tenantlens.plans.loads.extract import ExtractLoad
from tenantlens.session import run_concurrently
from tenantlens.sinks.tables import DerivedTable, KeyedTable
from tenantlens.sources.inventory import EXTRACT_ORDER, latest
from tenantlens.sources.tables import read_source

STORED_REGIONS = "history/regions"

WORKSPACE_STATES = KeyedTable(
    "workspace_states",
    """workspace_id string, tenant_id bigint, display_name string, workspace_type string,
    state string, capacity_id string, description string, first_seen_at timestamp,
    last_seen_at timestamp, record_id bigint""",
    key=("workspace_id",),
)

# Timestamp of each tenant's latest workspace listing. It cannot be derived from the workspace
# table alone, because a workspace can move to another tenant.
WORKSPACE_LISTINGS = KeyedTable(
    "workspace_listings", "tenant_id bigint, listed_at timestamp", key=("tenant_id",)
)

# `is_listed` is computed on read because a new listing also affects the workspaces it omits.
WORKSPACES = DerivedTable(
    "workspaces",
    f"{WORKSPACE_STATES.schema}, is_listed boolean",
    query="""
        SELECT states.*, last_seen_at = listed_at AS is_listed
        FROM {workspace_states} AS states
        LEFT JOIN {workspace_listings} AS listings ON states.tenant_id <=> listings.tenant_id""",
    inputs=(WORKSPACE_STATES, WORKSPACE_LISTINGS),
)

CAPACITIES = KeyedTable(
    "capacities",
    """capacity_id string, tenant_id bigint, display_name string, sku string, state string,
    region_name string, admins array<string>, continent string, latitude double, longitude double,
    place string, extracted_at timestamp, record_id bigint""",
    key=("capacity_id",),
)


class WorkspaceLoad(ExtractLoad):
    """Upserts the latest row per workspace and flags those missing from their tenant's listing."""

    name = "workspaces"
    source_table = "workspace_extracts"
    tables = (WORKSPACES,)

    def curate(self, rows: DataFrame, load_run: int) -> None:
        times = dict.fromkeys(
            ["first_seen_at", "last_seen_at", "listed_at"], F.col("extracted_at")
        )
        snapshots = rows.withColumns(times)
        states, listings = (
            snapshots.select(table.fields.names) for table in WORKSPACES.inputs
        )
        run_concurrently(
            self.lake.spark,
            lambda: WORKSPACE_STATES.upsert(self.lake, states, self._latest_states),
            lambda: WORKSPACE_LISTINGS.upsert(self.lake, listings, self._last_listings),
        )

    @staticmethod
    def _latest_states(states: DataFrame) -> DataFrame:
        attributes = F.struct(*states.drop("workspace_id", "first_seen_at").columns)
        return (
            states.groupBy("workspace_id")
            .agg(
                F.min("first_seen_at").alias("first_seen_at"),
                F.max_by(attributes, F.struct("last_seen_at", "record_id")).alias(
                    "latest"
                ),
            )
            .select("workspace_id", "first_seen_at", "latest.*")
        )

    @staticmethod
    def _last_listings(listings: DataFrame) -> DataFrame:
        return listings.groupBy("tenant_id").agg(F.max("listed_at").alias("listed_at"))


class CapacityLoad(ExtractLoad):
    """Upserts the latest row per capacity, with normalized admin names and region location."""

    name = "capacities"
    source_table = "capacity_extracts"
    tables = (CAPACITIES,)

    def curate(self, rows: DataFrame, load_run: int) -> None:
        catalog = read_source(self.lake.spark, self.source, "region_catalog")
        regions = self.lake.write_parquet(STORED_REGIONS, catalog)
        cleaned = rows.withColumn(
            "admins", sorted_distinct(F.transform("admins", user_name))
        )

        def get_latest_rows(capacities: DataFrame) -> DataFrame:
            return latest(
                capacities, "capacity_id", *capacities.drop("capacity_id").columns
            )

        enriched = join_on(get_latest_rows(cleaned), regions, ["region_name"], "left")
        CAPACITIES.upsert(self.lake, enriched, get_latest_rows)


def load_workspaces(spark: SparkSession, source_dir: str, runs: int = 2) -> DataFrame:
    """Load the extracts in `runs` batches and return every workspace ever seen."""
    return WORKSPACES.read(WorkspaceLoad.replayed(spark, source_dir, runs)).drop(
        "record_id"
    )


def load_capacities(spark: SparkSession, source_dir: str, runs: int = 2) -> DataFrame:
    """Load the extracts in `runs` batches and return every capacity ever seen."""
    return CAPACITIES.read(CapacityLoad.replayed(spark, source_dir, runs)).drop(
        *EXTRACT_ORDER
    )
