"""Ingest downloaded manifests and listing pages so that downstream steps read typed columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.columns import array_size_or_zero
from tenantlens.operators.documents import STRICT_JSON_OPTIONS
from tenantlens.sinks.lakehouse import (
    FAST_GZIP_OPTIONS,
    JSON_TIMESTAMP_OPTIONS,
    Lakehouse,
)
from tenantlens.sources.listings import parse_listing_pages
from tenantlens.sources.manifests import old_connection_ids, parse_manifests
from tenantlens.sources.schemas import MANIFEST_HEADER, MANIFEST_ITEM
from tenantlens.sources.tables import read_source

LANDING_FOLDER = "landing/manifests"
TYPED_MANIFESTS_PATH = "deployment/manifests"
TYPED_PAGES_PATH = "deployment/listing_pages"

LANDED_RECORD_SCHEMA = f"""
    deployment struct<deploy_id bigint, workspace_id string, started_at timestamp, body string>,
    manifest struct<{MANIFEST_HEADER}, items array<string>>, readable boolean"""

# Minimal schema for checking that a manifest is readable; the parser skips all other fields.
MANIFEST_OUTLINE_SCHEMA = "struct<items array<struct<type string>>>"


def store_manifests(lake: Lakehouse, raw_manifests: DataFrame) -> DataFrame:
    """Land the manifests as JSON Lines, quarantine the unreadable ones and return the rest.

    Readable manifests are written as is, including unknown fields. Only line breaks are removed,
    as they are insignificant in well-formed JSON. Unreadable manifests are written as quoted
    strings. The result has the typed `items`, with each item's JSON in `documents`.
    """
    is_readable = F.col("readable")
    unreadable_body = F.when(~is_readable, F.col("body")).alias("body")
    deployment = F.struct("deploy_id", "workspace_id", "started_at", unreadable_body)
    single_line_body = F.replace(F.replace("body", F.lit("\r")), F.lit("\n"))
    record = F.concat(
        F.lit('{"deployment":'),
        F.to_json(deployment, JSON_TIMESTAMP_OPTIONS),
        F.lit(',"manifest":'),
        F.when(is_readable, single_line_body).otherwise("null"),
        F.lit("}"),
    )
    parsed = parse_manifests(raw_manifests, MANIFEST_OUTLINE_SCHEMA)
    writer = parsed.select(record, "readable").write.partitionBy("readable")
    writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.options(**FAST_GZIP_OPTIONS).text(lake.path(LANDING_FOLDER))

    landed = lake.read_json(LANDING_FOLDER, LANDED_RECORD_SCHEMA).select(
        "*", "deployment.*"
    )
    reason = F.lit("unreadable").alias("reason")
    lake.set_aside(
        "manifests", landed.where(~is_readable).select("deploy_id", "body", reason)
    )
    valid = landed.where(is_readable).select(
        "deploy_id", "workspace_id", "started_at", "manifest.*"
    )
    items = F.transform(
        "items", lambda item: F.from_json(item, MANIFEST_ITEM, STRICT_JSON_OPTIONS)
    )
    typed_manifests = valid.withColumns({"documents": F.col("items"), "items": items})
    return lake.write_parquet(TYPED_MANIFESTS_PATH, typed_manifests)


def read_landed_deploy_ids(lake: Lakehouse) -> DataFrame:
    """Return the `deploy_id` of every landed manifest, including quarantined ones."""
    readable_ids = lake.read_parquet(TYPED_MANIFESTS_PATH).select("deploy_id")
    return readable_ids.union(lake.quarantined("manifests").select("deploy_id"))


def store_listing_pages(lake: Lakehouse, pages: DataFrame) -> DataFrame:
    """Parse the pages once, quarantine the unreadable ones and return the rest."""
    is_unreadable = F.col("entries").isNull()
    parsed = parse_listing_pages(pages).withColumn(
        "body", F.when(is_unreadable, F.col("body"))
    )
    stored = lake.write_parquet(TYPED_PAGES_PATH, parsed)
    rejected = stored.where(is_unreadable).select(
        *pages.columns, F.lit("unreadable").alias("reason")
    )
    lake.set_aside("listing_pages", rejected.distinct())
    return stored.where(~is_unreadable)


def land_manifests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land all manifests and summarize each from the stored data; details are null if unreadable."""
    raw_manifests = read_source(spark, source_dir, "manifests")
    landed = store_manifests(Lakehouse.temporary(spark), raw_manifests).select(
        "deploy_id",
        F.lit(True).alias("readable"),
        "old_workspace",
        old_connection_ids().alias("old_connections"),
        F.col("sqlEndPointProperties.connectionString").alias("old_server"),
        F.col("sqlEndPointProperties.id").alias("old_database"),
        array_size_or_zero("items").alias("item_count"),
        array_size_or_zero("table_definitions").alias("table_count"),
    )
    return (
        raw_manifests.select("deploy_id")
        .join(landed, "deploy_id", "left")
        .fillna(False, "readable")
    )
