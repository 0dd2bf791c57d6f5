"""Paginated extracts of tenant settings, delegated settings and git connections.

Pages with the same tenant, extract name and timestamp form an *extraction*: a full tenant snapshot.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.columns import ColumnOrName, sorted_distinct
from tenantlens.operators.documents import with_json_object
from tenantlens.operators.joins import join_on
from tenantlens.operators.picks import first_per_key
from tenantlens.sources.schemas import EXTRACT_ENTRIES
from tenantlens.sources.tables import Source, read_source

EXTRACTION_KEY = ["tenant_id", "extracted_at"]
ENTRY_ORDER = ["page_id", "position"]
SYNC_TIME_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def read_pages(spark: SparkSession, source: Source, extract_name: str) -> DataFrame:
    """Read the raw pages of one extract."""
    pages = read_source(spark, source, "extract_pages")
    return pages.where(F.col("extract_name") == extract_name)


def parse_extract_pages(pages: DataFrame, extract_name: str) -> DataFrame:
    """Parse each page of an extract into typed `entries` and a `readable` flag."""
    page_schema = f"struct<value array<{EXTRACT_ENTRIES[extract_name]}>>"
    parsed = with_json_object(pages, "body", page_schema, "page")
    entries = F.col("page.value")
    is_readable = entries.isNotNull().alias("readable")
    return parsed.select(
        *EXTRACTION_KEY, "page_id", "body", is_readable, entries.alias("entries")
    )


def summarize_extractions(pages: DataFrame) -> DataFrame:
    """Return one row per extraction, flagged `readable` if all of its pages are readable."""
    return pages.groupBy(*EXTRACTION_KEY).agg(F.bool_and("readable").alias("readable"))


def get_latest_readable_extractions(pages: DataFrame) -> DataFrame:
    """Return each tenant's latest extraction that has no unreadable pages.

    In a partial snapshot, every record on a missing page would appear to have been deleted.
    """
    readable_extractions = summarize_extractions(pages).where("readable")
    return readable_extractions.groupBy("tenant_id").agg(
        F.max("extracted_at").alias("extracted_at")
    )


def filter_pages_by_extraction(pages: DataFrame, extractions: DataFrame) -> DataFrame:
    """Return the pages that belong to the given extractions."""
    return join_on(pages, extractions, EXTRACTION_KEY, "left_semi")


def read_current_pages(
    spark: SparkSession, source: Source, extract_name: str
) -> DataFrame:
    """Read and parse the pages of each tenant's latest fully readable extraction."""
    pages = read_pages(spark, source, extract_name)
    latest_extractions = get_latest_readable_extractions(
        parse_extract_pages(pages, extract_name)
    )
    return parse_extract_pages(
        filter_pages_by_extraction(pages, latest_extractions), extract_name
    )


def explode_setting_entries(pages: DataFrame) -> DataFrame:
    """Explode tenant-setting pages into one row per entry, keeping duplicate and unnamed entries."""
    return _entries(pages).select(
        *EXTRACTION_KEY,
        *ENTRY_ORDER,
        F.col("entry.settingName").alias("setting_name"),
        "entry.area",
        "entry.enabled",
        "entry.delegated",
        sorted_distinct("entry.securityGroups").alias("security_groups"),
    )


def tenant_settings(pages: DataFrame, *value_cols: ColumnOrName) -> DataFrame:
    """Return `value_cols` from the first entry for each extraction and non-null setting name."""
    named_settings = explode_setting_entries(pages).where(
        F.col("setting_name").isNotNull()
    )
    return first_per_key(
        named_settings, [*EXTRACTION_KEY, "setting_name"], ENTRY_ORDER, value_cols
    )


def get_setting_overrides(pages: DataFrame) -> DataFrame:
    """Return `enabled` from the first override for each extraction, capacity and setting."""
    overrides = (
        _entries(pages)
        .select("*", F.posexplode("entry.overrides").alias("override_pos", "override"))
        .withColumn("capacity_id", F.col("entry.capacityId"))
        .withColumn("setting_name", F.col("override.settingName"))
        .where(F.col("capacity_id").isNotNull() & F.col("setting_name").isNotNull())
    )
    keys = [*EXTRACTION_KEY, "capacity_id", "setting_name"]
    return first_per_key(
        overrides, keys, [*ENTRY_ORDER, "override_pos"], ["override.enabled"]
    )


def git_connections(pages: DataFrame) -> DataFrame:
    """Return the first git connection entry for each extraction and workspace."""
    synced_at = F.col("entry.syncedAt")
    connections = _entries(pages).select(
        *EXTRACTION_KEY,
        *ENTRY_ORDER,
        F.col("entry.workspaceId").alias("workspace_id"),
        "entry.remote.*",
        F.when(
            synced_at.rlike(SYNC_TIME_PATTERN), synced_at.try_cast("timestamp")
        ).alias("synced_at"),
    )
    valid_entries = connections.where(F.col("workspace_id").isNotNull())
    return first_per_key(
        valid_entries, [*EXTRACTION_KEY, "workspace_id"], ENTRY_ORDER
    ).drop(*ENTRY_ORDER)


def _entries(pages: DataFrame) -> DataFrame:
    return pages.select(
        *EXTRACTION_KEY, "page_id", F.posexplode("entries").alias("position", "entry")
    )
