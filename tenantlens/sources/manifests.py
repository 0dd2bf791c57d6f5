"""Manifests: the JSON documents that specify what a deployment installs.

Each manifest is a single input row, so a deployment's items always fit in one Spark task. The
same is not assumed for its listings or service calls.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.payloads import decode_payload
from tenantlens.operators.documents import with_column_once, with_json_object
from tenantlens.sources.schemas import MANIFEST
from tenantlens.sources.tables import read_source

ITEM_KEY = ["deploy_id", "item_pos"]

# The connections required by every deployment, in order, each mapped to the manifest field that
# holds its id in the source workspace.
CONNECTION_FIELDS = {
    "pbi-service-api admin": "conn_pbi_service_api_admin_old",
    "fabric-service-api admin": "conn_fabric_service_api_admin_old",
}


def parse_manifests(raw_manifests: DataFrame, schema: str = MANIFEST) -> DataFrame:
    """Parse `body` into `manifest`, flagged `readable` if it is a JSON object with an items array."""
    parsed = with_json_object(raw_manifests, "body", schema, "manifest")
    return parsed.withColumn("readable", F.col("manifest.items").isNotNull())


def read_manifests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the readable manifests, with their top-level fields flattened into columns."""
    parsed = parse_manifests(read_source(spark, source_dir, "manifests"))
    return parsed.where("readable").select(
        "deploy_id", "workspace_id", "started_at", "manifest.*"
    )


def explode_manifest_items(manifests: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode manifests into one row per item, with its position, first payload and `extra_cols`."""
    manifest_cols = ["deploy_id", *extra_cols]
    items = manifests.select(
        *manifest_cols, F.posexplode("items").alias("item_pos", "item")
    )
    return items.select(*manifest_cols, "item_pos", *_item_columns(F.col("item")))


def explode_items_with_json(landed_manifests: DataFrame) -> DataFrame:
    """Like `explode_manifest_items`, but add `workspace_id` and each item's JSON as `document`."""
    manifest_cols = ["deploy_id", "workspace_id"]
    item_with_json = F.posexplode(F.arrays_zip("items", "documents")).alias(
        "item_pos", "both"
    )
    return landed_manifests.select(*manifest_cols, item_with_json).select(
        *manifest_cols,
        "item_pos",
        *_item_columns(F.col("both.items")),
        F.col("both.documents").alias("document"),
    )


def _item_columns(item: Column) -> list[Column]:
    return [
        item["org_id"].alias("org_id"),
        item["displayName"].alias("display_name"),
        item["type"].alias("item_type"),
        item["definition"].alias("definition"),
        F.get(item["definition"]["parts"]["payload"], 0).alias("first_payload"),
    ]


def explode_definition_parts(items: DataFrame) -> DataFrame:
    """Explode item definitions into one row per part, with its position and encoded `payload`."""
    parts = F.posexplode("definition.parts.payload").alias("part_pos", "payload")
    return items.select(*ITEM_KEY, parts)


def with_decoded_payload(items: DataFrame) -> DataFrame:
    """Add the decoded first payload as `text`; null if the payload is missing or malformed."""
    return with_column_once(items, "text", decode_payload("first_payload"))


def table_definitions(manifests: DataFrame) -> DataFrame:
    """Explode manifests into one row per table definition, with its position."""
    definitions = F.posexplode("table_definitions").alias(
        "definition_pos", "definition"
    )
    manifest_cols = ["deploy_id", "workspace_id", "started_at"]
    return manifests.select(*manifest_cols, definitions).select(
        *manifest_cols,
        "definition_pos",
        F.col("definition.table").alias("table_name"),
        "definition.create_sql",
    )


def old_connection_ids() -> Column:
    """Return the source workspace's connection ids as an array, in `CONNECTION_FIELDS` order."""
    return F.array(
        *[F.col("connections")[field] for field in CONNECTION_FIELDS.values()]
    )


def with_first_payload(definition: Column, payload: Column) -> Column:
    """Replace the payload of the definition's first part, unless `payload` is null."""

    def replace_if_first(part: Column, position: Column) -> Column:
        updated_part = part.withField("payload", F.coalesce(payload, part["payload"]))
        return F.when(position == 0, updated_part).otherwise(part)

    return definition.withField(
        "parts", F.transform(definition["parts"], replace_if_first)
    )
