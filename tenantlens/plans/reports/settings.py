"""Tenant setting reports: change history and effective values per capacity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlens.operators.joins import join_on
from tenantlens.sources.extractions import (
    parse_extract_pages,
    read_current_pages,
    read_pages,
    get_setting_overrides,
    tenant_settings,
)
from tenantlens.sources.inventory import latest
from tenantlens.sources.tables import Source, read_source


def tenant_setting_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per observed change to a setting's enabled flag or security groups."""
    pages = read_pages(spark, source, "tenant_settings")
    value = F.struct("enabled", "security_groups").alias("new")
    snapshots = tenant_settings(parse_extract_pages(pages, "tenant_settings"), value)
    setting_keys = ["tenant_id", "setting_name"]
    setting_window = Window.partitionBy(setting_keys).orderBy("extracted_at")
    return (
        snapshots.withColumn("old", F.lag("new").over(setting_window))
        .where(F.col("old") != F.col("new"))
        .select(
            *setting_keys,
            F.col("extracted_at").alias("changed_at"),
            F.col("old.enabled").alias("old_enabled"),
            F.col("new.enabled").alias("new_enabled"),
            F.array_except("new.security_groups", "old.security_groups").alias(
                "groups_added"
            ),
            F.array_except("old.security_groups", "new.security_groups").alias(
                "groups_removed"
            ),
        )
    )


def effective_capacity_settings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each setting's effective value per capacity and its origin (tenant or capacity).

    A capacity override applies only if the tenant has delegated that setting.
    """
    setting_pages = read_current_pages(spark, source, "tenant_settings")
    settings = tenant_settings(
        setting_pages, F.col("enabled").alias("tenant_enabled"), "delegated"
    )
    overrides = get_setting_overrides(
        read_current_pages(spark, source, "delegated_settings")
    )
    extracts = read_source(spark, source, "capacity_extracts")
    capacities = latest(extracts, "capacity_id", "tenant_id")

    override = F.when(F.col("delegated"), F.col("enabled"))
    return (
        join_on(capacities, settings, ["tenant_id"], "inner")
        .join(overrides, ["tenant_id", "capacity_id", "setting_name"], "left")
        .select(
            "capacity_id",
            "setting_name",
            "tenant_id",
            "tenant_enabled",
            F.coalesce(override, "tenant_enabled").alias("enabled"),
            F.when(override.isNull(), "tenant")
            .otherwise("capacity")
            .alias("decided_by"),
        )
    )
