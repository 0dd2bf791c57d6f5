"""Inspect, validate and diff manifests before deployment."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlens.functions.columns import array_size_or_zero, coalesce_array
from tenantlens.functions.payloads import (
    decode_payload,
    encode_payload,
    decode_base64,
    decode_utf8,
)
from tenantlens.functions.text import has_text
from tenantlens.operators.documents import with_column_once
from tenantlens.operators.reshape import align_lists
from tenantlens.sources.manifests import (
    ITEM_KEY,
    explode_definition_parts,
    explode_manifest_items,
    old_connection_ids,
    parse_manifests,
    read_manifests,
)
from tenantlens.sources.tables import read_source

MANIFEST_LEVEL_POS = -1


def manifest_items_in_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one typed row per item, with its position and its first payload, still encoded."""
    return explode_manifest_items(read_manifests(spark, source_dir)).select(
        *ITEM_KEY,
        "org_id",
        "display_name",
        "item_type",
        F.col("definition").isNotNull().alias("has_definition"),
        array_size_or_zero("definition.parts").alias("part_count"),
        "first_payload",
    )


def decode_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each definition part's decode status and, if valid, its text and re-encoded form."""
    parts = explode_definition_parts(
        explode_manifest_items(read_manifests(spark, source_dir))
    )
    parts = with_column_once(parts, "bytes", decode_base64("payload"))
    content = decode_utf8(F.col("bytes"))
    state = (
        F.when(F.col("payload").isNull(), "missing")
        .when(F.col("bytes").isNull(), "bad_base64")
        .when(content.isNull(), "bad_utf8")
        .otherwise("ok")
    )
    return parts.select(
        *ITEM_KEY,
        "part_pos",
        state.alias("state"),
        F.octet_length("bytes").alias("byte_count"),
        content.alias("content"),
        encode_payload(content).alias("encoded"),
    )


def validate_manifests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per validation issue that would cause a failed or incorrect deployment.

    Manifest-level issues have `item_pos` -1.
    """
    manifests = parse_manifests(read_source(spark, source_dir, "manifests"))
    df = manifests.select("deploy_id", "readable", "manifest.*").withColumn(
        "manifest_issues", _manifest_issues()
    )
    df = df.select(
        "deploy_id",
        "manifest_issues",
        F.posexplode_outer("items").alias("item_pos", "item"),
    )
    first_payload = F.get("item.definition.parts.payload", 0)
    df = df.select(
        *ITEM_KEY,
        "manifest_issues",
        "item.org_id",
        "item.displayName",
        "item.type",
        (F.col("item.definition").isNotNull() & first_payload.isNull()).alias(
            "no_payload"
        ),
        (first_payload.isNotNull() & decode_payload(first_payload).isNull()).alias(
            "bad_payload"
        ),
    ).repartition("deploy_id")

    def is_duplicate(*columns: str) -> Column:
        window = Window.partitionBy("deploy_id", *columns).orderBy("item_pos")
        return F.row_number().over(window) > 1

    item_issues = _build_issues(
        F.col("item_pos"),
        missing_org_id=~has_text("org_id"),
        missing_name=F.col("displayName").isNull() | F.col("type").isNull(),
        repeated_org_id=has_text("org_id") & is_duplicate("org_id"),
        repeated_name=is_duplicate("displayName", "type"),
        no_payload=F.col("no_payload"),
        bad_payload=F.col("bad_payload"),
    )
    issues = (
        F.when(F.col("item_pos").isNull(), F.col("manifest_issues"))
        .when(F.col("item_pos") == 0, F.concat("manifest_issues", "item_issues"))
        .otherwise(F.col("item_issues"))
    )
    return df.withColumn("item_issues", item_issues).select(
        "deploy_id", F.inline(issues)
    )


def _manifest_issues() -> Column:
    endpoint = F.col("sqlEndPointProperties")
    header = F.array("old_workspace", endpoint["connectionString"], endpoint["id"])
    has_null_field = F.exists(
        F.concat(header, old_connection_ids()), lambda field: field.isNull()
    )
    return _build_issues(
        F.lit(MANIFEST_LEVEL_POS),
        unreadable=~F.col("readable"),
        missing_header=F.col("readable")
        & (has_null_field | F.col("table_definitions").isNull()),
        no_items=F.array_size("items") == 0,
    )


def _build_issues(item_pos: Column, **conditions: Column) -> Column:
    """Build an array with an (item_pos, issue) struct for each named condition that is true."""
    issues = [
        F.when(
            condition, F.struct(item_pos.alias("item_pos"), F.lit(issue).alias("issue"))
        )
        for issue, condition in conditions.items()
    ]
    return F.array_compact(F.array(*issues))


def release_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the items each upgrade adds, drops or changes from its workspace's previous manifest.

    Definitions are compared by a SHA-256 digest of their payloads to avoid shuffling the payloads.
    """

    def summarize_item(item: Column) -> Column:
        payloads = coalesce_array(item["definition"]["parts"]["payload"])
        return F.struct(
            item["displayName"].alias("display_name"),
            item["type"].alias("item_type"),
            F.sha2(F.to_json(payloads), 256).alias("digest"),
        )

    releases = read_manifests(spark, source_dir).select(
        "workspace_id",
        "started_at",
        "deploy_id",
        F.transform("items", summarize_item).alias("new"),
    )
    window = Window.partitionBy("workspace_id").orderBy("started_at", "deploy_id")
    previous_release = F.lag(F.struct("deploy_id", "new")).over(window)
    upgrades = releases.withColumn("before", previous_release).select(
        "deploy_id",
        F.col("before.deploy_id").alias("previous_deploy_id"),
        F.col("before.new").alias("old"),
        "new",
    )
    id_fields = ["display_name", "item_type"]
    items = align_lists(
        upgrades, ["deploy_id", "previous_deploy_id"], "old", "new", id_fields
    )
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "dropped")
        .when(F.col("old.digest") != F.col("new.digest"), "changed")
    )
    changes = items.select(
        "deploy_id", *id_fields, "previous_deploy_id", change.alias("change")
    )
    return changes.where(F.col("change").isNotNull())
