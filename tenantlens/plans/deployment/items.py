"""Deploy manifest items with one create or update request per item, in manifest order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.payloads import encode_payload
from tenantlens.operators.documents import STRICT_JSON_OPTIONS, with_value_at
from tenantlens.plans.deployment.connections import plan_connections
from tenantlens.plans.deployment.identifiers import build_identifier_pairs
from tenantlens.plans.deployment.landing import store_manifests
from tenantlens.plans.deployment.matching import resolve_items
from tenantlens.plans.deployment.requests import build_route, write_requests
from tenantlens.plans.deployment.rewriting import rewrite_in_order
from tenantlens.session import run_concurrently
from tenantlens.sinks.lakehouse import Lakehouse
from tenantlens.sinks.scratch import staged
from tenantlens.sources.listings import read_entries
from tenantlens.sources.manifests import (
    ITEM_KEY,
    explode_manifest_items,
    explode_items_with_json,
    with_decoded_payload,
)
from tenantlens.sources.schemas import MANIFEST_ITEM
from tenantlens.sources.tables import read_source

IDENTIFIER_MAP_PATH = "deployment/identifier_map"
DEPLOYED_ITEMS_PATH = "deployment/items"
FIRST_PAYLOAD_JSON_PATH = ("definition", "parts", 0, "payload")


def store_items(
    lake: Lakehouse,
    manifests: DataFrame,
    connections: DataFrame,
    entries: DataFrame,
    calls: DataFrame,
) -> DataFrame:
    """Store the identifier map and the items with their rewritten `payload`, and write requests.

    Items whose definition cannot be decoded are quarantined rather than sent with stale ids.
    Updates with no target id are also quarantined. The requests cover the full plan; the outbox
    determines which are ready to send.
    """
    with staged(
        resolve_items(explode_manifest_items(manifests), entries, calls)
    ) as resolved:
        pairs = lake.write_parquet(
            IDENTIFIER_MAP_PATH,
            build_identifier_pairs(manifests, connections, resolved),
        )
        items = explode_items_with_json(manifests).withColumn(
            "has_definition", F.isnotnull("definition")
        )
        rewritten = rewrite_in_order(
            with_decoded_payload(items).drop("definition", "first_payload"), pairs
        )
        encoded = rewritten.withColumn("payload", encode_payload(F.col("text"))).drop(
            "text"
        )
        stored = lake.write_parquet(
            DEPLOYED_ITEMS_PATH, encoded.join(resolved.drop("org_id"), ITEM_KEY, "left")
        )

    reason = F.when(has_corrupt_payload(), "undecodable definition").when(
        item_route().isNull(), "no route"
    )
    checked_items = stored.select(
        *ITEM_KEY, "display_name", "document", reason.alias("reason")
    )
    valid_items = stored.where(reason.isNull())
    extra_cols = ["item_pos", "org_id", "action"]
    run_concurrently(
        lake.spark,
        lambda: lake.set_aside("items", checked_items.dropna(subset="reason")),
        lambda: write_requests(
            lake, "items", valid_items, item_route(), build_item_request(), *extra_cols
        ),
    )
    return stored


def has_corrupt_payload() -> Column:
    """Check whether a stored item has a definition but no decodable first payload."""
    return F.col("has_definition") & F.col("payload").isNull()


def item_route() -> Column:
    """Return a stored item's API route, or null if it updates an item listed without an id."""
    is_new = F.col("action") == "create"
    return F.when(is_new, build_route("create item")).otherwise(
        build_route("update item")
    )


def build_item_request() -> Column:
    """Build the request body from a stored item's original JSON and its rewritten payload.

    Fields outside the schema are preserved, unless the JSON has duplicate keys. Spark variants do
    not support duplicate keys, so such items keep only the fields declared in the schema.
    """
    fallback = F.parse_json(
        F.to_json(F.from_json("document", MANIFEST_ITEM, STRICT_JSON_OPTIONS))
    )
    item = F.coalesce(F.try_parse_json("document"), fallback, F.parse_json(F.lit("{}")))
    rewritten = with_value_at(
        item, FIRST_PAYLOAD_JSON_PATH, F.col("payload").cast("variant")
    )
    return F.when(F.col("payload").isNull(), item).otherwise(rewritten)


def deploy_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each item's action, new id and payload, rewritten with the ids mapped before it."""
    lake = Lakehouse.temporary(spark)
    manifests = store_manifests(lake, read_source(spark, source_dir, "manifests"))
    entries = read_entries(spark, source_dir)
    calls = read_source(spark, source_dir, "service_calls")
    connections = plan_connections(manifests, entries, calls)
    items = store_items(lake, manifests, connections, entries, calls)
    return items.select(*ITEM_KEY, "action", "new_id", "payload")
