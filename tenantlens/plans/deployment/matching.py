"""Match manifest items to workspace items, before and after deployment.

Items are matched on exact name and type with null-safe equality. If several entries match, the
first one listed is used.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.operators.joins import join_on
from tenantlens.operators.picks import first_per_key
from tenantlens.sources.calls import CALL_ORDER, filter_calls_by_kind, has_final_status
from tenantlens.sources.listings import (
    ITEM_NAME_KEY,
    LISTING_ORDER,
    get_first_entries,
    filter_by_listing,
    read_entries,
)
from tenantlens.sources.manifests import (
    ITEM_KEY,
    explode_manifest_items,
    read_manifests,
)

# Placeholder shown in a plan for the id of an item that does not exist yet.
NEW_ITEM_LABEL = "New Item"


def plan_items(items: DataFrame, entries: DataFrame) -> DataFrame:
    """Add `action`: 'update' if the item is already listed (as `existing_id`), else 'create'."""
    existing = get_first_entries(entries, "items_before", ITEM_NAME_KEY, "entry_id")
    return (
        join_on(items, existing, ITEM_NAME_KEY, "left")
        .withColumn("action", F.when(F.col("listed"), "update").otherwise("create"))
        .withColumnRenamed("entry_id", "existing_id")
        .drop("listed")
    )


def resolve_items(items: DataFrame, entries: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each item's `org_id`, its `action` and its `new_id` in the target workspace.

    A created item takes its id from the first response with a result id or a final status.
    `new_id` is null if that response has no result id.
    """
    is_terminal = F.col("result_id").isNotNull() | has_final_status()
    responses = filter_calls_by_kind(calls, "item", "poll").where(is_terminal)
    created_ids = first_per_key(responses, ITEM_KEY, CALL_ORDER, ["result_id"])
    new_id = F.when(F.col("action") == "update", F.col("existing_id")).otherwise(
        F.col("result_id")
    )
    planned = plan_items(items, entries).join(created_ids, ITEM_KEY, "left")
    return planned.select(*ITEM_KEY, "org_id", "action", new_id.alias("new_id"))


def deploy_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a dry-run plan of the items to create and the existing items to update."""
    items = explode_manifest_items(read_manifests(spark, source_dir))
    display_id = F.when(F.col("action") == "update", F.col("existing_id")).otherwise(
        NEW_ITEM_LABEL
    )
    return plan_items(items, read_entries(spark, source_dir)).select(
        *ITEM_KEY,
        "display_name",
        "item_type",
        "action",
        display_id.alias("existing_id")
    )


def verify_deployments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each item's id before and after deployment, and classify the result."""
    items = explode_manifest_items(read_manifests(spark, source_dir))
    entries = read_entries(spark, source_dir)
    for listing, id_column in (
        ("items_before", "id_before"),
        ("items_after", "id_after"),
    ):
        listed = get_first_entries(
            entries, listing, ITEM_NAME_KEY, F.col("entry_id").alias(id_column)
        )
        items = join_on(items, listed.drop("listed"), ITEM_NAME_KEY, "left")
    id_before = F.col("id_before")
    id_after = F.col("id_after")
    verdict = (
        F.when(id_before.isNull() & id_after.isNull(), "absent")
        .when(id_before.isNull(), "created")
        .when(id_after.isNull(), "lost")
        .when(id_before == id_after, "kept")
        .otherwise("other_id")
    )
    return items.select(*ITEM_KEY, id_before, id_after, verdict.alias("verdict"))


def unmanaged_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the target workspace items left untouched, since deployments never delete items.

    An item is either 'not_in_manifest', or 'shadowed' by an earlier one of the same name and type.
    """
    manifests = read_manifests(spark, source_dir)
    entries = filter_by_listing(read_entries(spark, source_dir), "items_before")
    existing = first_per_key(
        entries.where(F.col("entry_id").isNotNull()),
        ["deploy_id", "entry_id"],
        LISTING_ORDER,
        ["display_name", "item_type", *LISTING_ORDER],
    )
    matched = join_on(
        existing, explode_manifest_items(manifests), ITEM_NAME_KEY, "left_semi"
    )
    managed = first_per_key(
        matched, ITEM_NAME_KEY, LISTING_ORDER, [F.col("entry_id").alias("managed_id")]
    )
    target_items = join_on(existing, manifests, ["deploy_id"], "left_semi")
    reason = F.when(F.col("managed_id").isNull(), "not_in_manifest").otherwise(
        "shadowed"
    )
    return (
        join_on(target_items, managed, ITEM_NAME_KEY, "left")
        .where(~F.col("entry_id").eqNullSafe(F.col("managed_id")))
        .withColumnRenamed("entry_id", "item_id")
        .select(
            "deploy_id", "item_id", "display_name", "item_type", reason.alias("reason")
        )
    )
