"""Main load job: runs an initial or incremental load of any or all of the eight extracts."""

from collections.abc import Collection
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.plans.loads.activities import ActivityLoad, SummarizedActivityLoad
from tenantlens.plans.loads.inventory import STORED_REGIONS, CapacityLoad, WorkspaceLoad
from tenantlens.plans.loads.paged import (
    DelegatedSettingLoad,
    GitConnectionLoad,
    TenantSettingLoad,
)
from tenantlens.plans.loads.refreshes import RefreshLoad
from tenantlens.plans.loads.scans import ScanLoad
from tenantlens.session import run_concurrently
from tenantlens.sinks.lakehouse import Lakehouse
from tenantlens.sources.inline import empty_table
from tenantlens.sources.schemas import TABLE_SCHEMAS
from tenantlens.sources.tables import Source

EXTRACT_LOADS = {
    load.name: load
    for load in (
        SummarizedActivityLoad,
        WorkspaceLoad,
        CapacityLoad,
        ScanLoad,
        RefreshLoad,
        TenantSettingLoad,
        DelegatedSettingLoad,
        GitConnectionLoad,
    )
}


def run_loads(
    lake: Lakehouse,
    source: Source,
    initial: bool = False,
    extracts: Collection[str] = tuple(EXTRACT_LOADS),
) -> DataFrame:
    """Load the given extracts, publish their tables for SQL, and return their record counts.

    Extracts load concurrently and track progress independently. If one fails, the others still
    finish, and the next call resumes the failed load.
    """
    loads = {name: EXTRACT_LOADS[name](lake, source) for name in extracts}

    def load_and_count(name: str) -> DataFrame:
        load = loads[name]
        load.run(initial=initial)
        for table in load.tables:
            table.publish(lake)
        record_count = F.count("*").alias("records")
        return (
            load.tables[0]
            .read(lake)
            .agg(F.lit(name).alias("extract_name"), record_count)
        )

    counts = run_concurrently(
        lake.spark, *[partial(load_and_count, name) for name in loads]
    )
    empty_counts = empty_table(lake.spark, "extract_name string, records bigint")
    return reduce(DataFrame.union, counts, empty_counts)


def get_load_status(lake: Lakehouse, source: Source) -> DataFrame:
    """Return each extract's last landed and curated run, and pending and quarantined row counts."""
    statuses = [load(lake, source).status() for load in EXTRACT_LOADS.values()]
    return reduce(DataFrame.union, statuses)


def build_lakehouse_source(
    lake: Lakehouse, days: Collection[date] | None = None
) -> Source:
    """Expose the lakehouse as a source that any report can read.

    Activities come from the curated table and the quarantine, so they are already deduplicated.
    If `days` is given, only those days are read. Other extracts come from their typed history.
    """
    activity_load = ActivityLoad(lake, {})
    empty_regions = empty_table(lake.spark, TABLE_SCHEMAS["region_catalog"])
    has_regions = lake.location(STORED_REGIONS).exists()
    tables = {
        "activities": activity_load.all_activities(days),
        "activity_log": activity_load.raw_log(days).drop("load_run"),
        "region_catalog": (
            lake.read_parquet(STORED_REGIONS) if has_regions else empty_regions
        ),
    }
    for name in TABLE_SCHEMAS.keys() - tables.keys():
        loads = [load for load in EXTRACT_LOADS.values() if load.source_table == name]
        if loads:
            tables[name] = reduce(
                DataFrame.union, [load.typed_rows(lake) for load in loads]
            )
    return tables


def load_all_extracts(spark: SparkSession, source: Source) -> DataFrame:
    """Load all eight extracts into a temporary lakehouse and return their record counts."""
    return run_loads(Lakehouse.temporary(spark), source, initial=True)
