"""Paginated listings of connections, items, lakehouses and tables fetched by a deployment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.columns import ColumnOrName
from tenantlens.operators.documents import with_json_object
from tenantlens.operators.picks import first_per_key
from tenantlens.sources.schemas import LISTING_PAGE
from tenantlens.sources.tables import read_source

LISTING_ORDER = ["page_id", "position"]
ITEM_NAME_KEY = ["deploy_id", "display_name", "item_type"]


def parse_listing_pages(pages: DataFrame) -> DataFrame:
    """Add `entries` (null for an unreadable page) and `next_token` (null on the last page)."""
    parsed = with_json_object(pages, "body", LISTING_PAGE, "page")
    return parsed.select(
        *pages.columns,
        F.col("page.value").alias("entries"),
        F.nullif("page.continuationToken", F.lit("")).alias("next_token"),
    )


def explode_page_entries(pages: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode parsed pages into one row per entry, with its position and `extra_cols`."""
    page_cols = ["deploy_id", "listing", "page_id", *extra_cols]
    entry = F.col("entry")
    name = F.when(F.col("listing") == "tables", entry["name"]).otherwise(
        entry["displayName"]
    )
    return pages.select(
        *page_cols, F.posexplode("entries").alias("position", "entry")
    ).select(
        *page_cols,
        "position",
        entry["id"].alias("entry_id"),
        name.alias("display_name"),
        entry["type"].alias("item_type"),
        entry["properties"]["sqlEndpointProperties"].alias("endpoint"),
    )


def read_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the entries of all readable pages, including duplicate pages."""
    return explode_page_entries(
        parse_listing_pages(read_source(spark, source_dir, "listing_pages"))
    )


def filter_by_listing(entries: DataFrame, listing: str) -> DataFrame:
    """Filter entries by listing type. The predicate is pushed down to the scan, before parsing."""
    return entries.where(F.col("listing") == listing)


def get_first_entries(
    entries: DataFrame, listing: str, keys: Sequence[str], *value_cols: ColumnOrName
) -> DataFrame:
    """Return `value_cols` from each key's first entry, with a `listed` flag to mark join matches."""
    first_entries = first_per_key(
        filter_by_listing(entries, listing), keys, LISTING_ORDER, value_cols
    )
    return first_entries.withColumn("listed", F.lit(True))
