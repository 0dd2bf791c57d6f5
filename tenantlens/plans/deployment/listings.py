"""Flatten and audit the paginated listings used by deployments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.operators.graphs import chain_positions
from tenantlens.operators.joins import join_on
from tenantlens.operators.ordering import KeyOrder, running_total
from tenantlens.operators.picks import first_per_key, last_per_key
from tenantlens.plans.deployment.landing import store_listing_pages
from tenantlens.sinks.lakehouse import Lakehouse
from tenantlens.sinks.scratch import materialize
from tenantlens.sources.listings import (
    ITEM_NAME_KEY,
    LISTING_ORDER,
    filter_by_listing,
    explode_page_entries,
    parse_listing_pages,
    read_entries,
)
from tenantlens.sources.tables import read_source

LISTING_KEY = ["deploy_id", "listing"]


def deduplicate_pages(readable_pages: DataFrame, *value_columns: str) -> DataFrame:
    """Keep the first page fetched for each listing and request token."""
    keys = [*LISTING_KEY, "request_token"]
    return first_per_key(readable_pages, keys, ["page_id"], ["page_id", *value_columns])


def listing_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per entry with its position in the listing, deduplicating refetched pages."""
    raw_pages = read_source(spark, source_dir, "listing_pages")
    pages = deduplicate_pages(
        store_listing_pages(Lakehouse.temporary(spark), raw_pages), "entries"
    )
    page_bucket = F.shiftright("page_id", 14)
    order = KeyOrder(LISTING_KEY, ["page_id"], page_bucket)
    page_size = F.array_size("entries")
    pages_with_offset = order.annotate(
        pages, entries_so_far=running_total(page_size)
    ).withColumn("offset", F.col("entries_so_far") - page_size)
    return explode_page_entries(pages_with_offset, "offset").select(
        *LISTING_KEY,
        (F.col("offset") + F.col("position")).cast("int").alias("entry_pos"),
        "page_id",
        "entry_id",
        "display_name",
        F.col("item_type").alias("entry_type"),
    )


def listing_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check that each listing has a first page, a last page and a page per continuation token.

    Each page is exploded into two rows, one for its request token and one for its next token.
    A null token marks either end of the chain.
    """
    parsed = parse_listing_pages(read_source(spark, source_dir, "listing_pages"))
    readable_flag = F.col("entries").isNotNull().alias("readable")
    pages = parsed.select(
        *LISTING_KEY, "page_id", "request_token", "next_token", readable_flag
    )
    exploded_tokens = F.posexplode(F.array("request_token", "next_token")).alias(
        "side", "token"
    )
    is_request_token = F.col("side") == 0
    is_readable = F.col("readable")
    token_stats = (
        pages.distinct()
        .select(*LISTING_KEY, "readable", exploded_tokens)
        .groupBy(*LISTING_KEY, "token")
        .agg(
            F.count_if(is_request_token).alias("pages"),
            F.count_if(is_request_token & ~is_readable).alias("unreadable_pages"),
            F.bool_or(is_request_token & is_readable).alias("answered"),
            F.bool_or(~is_request_token & is_readable).alias("handed_on"),
        )
    )
    is_boundary = F.col("token").isNull()
    missing_token = F.when(F.col("handed_on") & ~F.col("answered"), F.col("token"))
    listings = token_stats.groupBy(*LISTING_KEY).agg(
        F.sum("pages").alias("pages"),
        F.sum("unreadable_pages").alias("unreadable_pages"),
        F.bool_or(is_boundary & F.col("answered")).alias("has_first"),
        F.bool_or(is_boundary & F.col("handed_on")).alias("has_last"),
        F.sort_array(F.collect_list(missing_token)).alias("missing_tokens"),
    )
    has_no_gaps = F.array_size("missing_tokens") == 0
    return listings.withColumn(
        "complete", F.col("has_first") & F.col("has_last") & has_no_gaps
    )


def listing_chain_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order each listing's pages by following continuation tokens from the first page.

    `chain_pos` is null for unreachable pages. On the last reachable page, `ending` gives the reason
    the traversal stopped: 'end' (no next token), 'loop' (a cycle) or 'cut' (next page missing).
    """
    raw_pages = read_source(spark, source_dir, "listing_pages")
    readable_pages = parse_listing_pages(raw_pages).where(F.col("entries").isNotNull())
    pages = materialize(deduplicate_pages(readable_pages, "next_token"))
    next_pages = pages.where(F.col("request_token").isNotNull()).select(
        *LISTING_KEY,
        F.col("request_token").alias("next_token"),
        F.col("page_id").alias("next_node"),
    )
    nodes = materialize(
        join_on(pages, next_pages, [*LISTING_KEY, "next_token"], "left").select(
            *LISTING_KEY,
            F.col("page_id").alias("node"),
            "next_node",
            F.col("request_token").isNull().alias("is_start"),
            F.when(F.col("next_token").isNull(), "end")
            .when(F.col("next_node").isNull(), "cut")
            .otherwise("loop")
            .alias("ending"),
        )
    )
    nodes_with_position = nodes.join(chain_positions(nodes), "node", "left")
    reachable = nodes_with_position.where(F.col("position").isNotNull())
    endings = last_per_key(
        reachable, LISTING_KEY, ["position"], ["node", "ending"]
    ).drop(*LISTING_KEY)
    return (
        nodes_with_position.drop("ending")
        .join(endings, "node", "left")
        .select("node", *LISTING_KEY, "position", "ending")
        .withColumnsRenamed({"node": "page_id", "position": "chain_pos"})
    )


def first_listed_per_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the first listed id for each item name and type, and the ids it shadows."""
    ids_by_name = (
        filter_by_listing(read_entries(spark, source_dir), "items_before")
        .groupBy(*ITEM_NAME_KEY)
        .agg(
            F.min_by("entry_id", F.struct(*LISTING_ORDER)).alias("item_id"),
            F.collect_set("entry_id").alias("ids"),
        )
    )
    shadowed_ids = F.sort_array(F.array_except("ids", F.array("item_id")))
    return ids_by_name.select(
        *ITEM_NAME_KEY, "item_id", shadowed_ids.alias("shadowed_ids")
    )
