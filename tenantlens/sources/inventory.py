"""Current workspaces, capacities and artifacts, derived from the latest extracts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantlens.functions.columns import ColumnOrName
from tenantlens.functions.text import user_name
from tenantlens.operators.documents import with_column_once
from tenantlens.operators.history import as_of_join, build_scd2_history
from tenantlens.operators.joins import join_on
from tenantlens.operators.picks import last_per_key

EXTRACT_ORDER = ["extracted_at", "record_id"]


def latest(extracts: DataFrame, key: str, *value_cols: ColumnOrName) -> DataFrame:
    """Return `value_cols` from the latest record for each key, regardless of arrival order."""
    return last_per_key(extracts, [key], EXTRACT_ORDER, value_cols)


def deduplicate_snapshots(
    extracts: DataFrame, key: str, *value_cols: ColumnOrName
) -> DataFrame:
    """Deduplicate by key and `extracted_at`, keeping `value_cols` from the last row to arrive."""
    return last_per_key(extracts, [key, "extracted_at"], ["record_id"], value_cols)


def build_version_history(
    extracts: DataFrame, key: str, *tracked_cols: str
) -> DataFrame:
    """Build the SCD Type 2 history of each key, with a new version when `tracked_cols` change."""
    return build_scd2_history(
        deduplicate_snapshots(extracts, key, *tracked_cols),
        key,
        "extracted_at",
        tracked_cols,
    )


def with_capacity(activities: DataFrame, workspace_extracts: DataFrame) -> DataFrame:
    """Add the `capacity_id` that hosted each activity's workspace as of its `created_at`."""
    capacity_history = build_version_history(
        workspace_extracts, "workspace_id", "capacity_id"
    )
    return as_of_join(activities, capacity_history, "workspace_id", "created_at")


def is_active() -> Column:
    """Return whether a workspace or capacity is active; never null."""
    return F.col("state").eqNullSafe("Active")


def capacity_regions(capacity_extracts: DataFrame, regions: DataFrame) -> DataFrame:
    """Return `region_name` and `continent` for capacities whose latest region is in `regions`."""
    capacities = latest(capacity_extracts, "capacity_id", "region_name")
    return join_on(
        capacities, regions.select("region_name", "continent"), ["region_name"], "inner"
    )


def prune_artifact_fields(*fields: str) -> Column:
    """Prune a scan's `artifacts` to `artifact_id` and `fields` so no other fields are read."""
    field_arrays = [
        F.col(f"artifacts.{name}").alias(name) for name in ("artifact_id", *fields)
    ]
    return F.arrays_zip(*field_arrays).alias("artifacts")


def explode_artifacts(scans: DataFrame) -> DataFrame:
    """Explode `artifacts`, dropping elements with a null id and keeping the other scan columns."""
    scan_cols = [name for name in scans.columns if name != "artifacts"]
    exploded = scans.select(
        *scan_cols, F.posexplode("artifacts").alias("position", "artifact")
    )
    return exploded.select(*scan_cols, "position", "artifact.*").where(
        F.col("artifact_id").isNotNull()
    )


def lineage_edges(artifacts: DataFrame) -> DataFrame:
    """Return distinct edges from upstream id `source` to artifact `target`, excluding self-loops."""
    source = F.explode("upstream_ids").alias("source")
    edges = artifacts.select(source, F.col("artifact_id").alias("target"))
    return edges.where(F.col("source") != F.col("target")).distinct()


def distinct_artifacts(scans: DataFrame) -> DataFrame:
    """Return one row per artifact, keeping its first occurrence. Expects one scan per workspace.

    Duplicates are in the same row, so sorting that row's ids finds them without a shuffle.
    """
    sorted_ids = F.col("_ids")

    def pair_id_with_position(artifact: Column, position: Column) -> Column:
        return F.struct(artifact["artifact_id"].alias("id"), position.alias("position"))

    def is_first(entry: Column, index: Column) -> Column:
        return ~entry["id"].eqNullSafe(F.get(sorted_ids, index - 1)["id"])

    indexed = with_column_once(
        scans, "_ids", F.sort_array(F.transform("artifacts", pair_id_with_position))
    )
    deduplicated = F.transform(
        F.filter(sorted_ids, is_first)["position"], lambda pos: F.get("artifacts", pos)
    )
    artifacts = explode_artifacts(
        indexed.withColumn("artifacts", deduplicated).drop("_ids")
    )
    keys = ["workspace_id", "artifact_id"]
    return artifacts.select(*keys, *artifacts.drop(*keys, "position").columns)


def get_current_artifacts(scans: DataFrame, *fields: str) -> DataFrame:
    """Return the artifacts in each workspace's latest scan, with `tenant_id` and `fields`."""
    return distinct_artifacts(
        latest(scans, "workspace_id", "tenant_id", prune_artifact_fields(*fields))
    )


def count_artifacts(scans: DataFrame) -> DataFrame:
    """Return `tenant_id` and the distinct `artifacts` count from each workspace's latest scan."""
    distinct_ids = F.array_distinct(F.array_compact("artifacts.artifact_id"))
    count = F.coalesce(F.array_size(distinct_ids), F.lit(0))
    return latest(scans, "workspace_id", "tenant_id", count.alias("artifacts"))


def explode_members(scans: DataFrame) -> DataFrame:
    """Explode `members`, normalise `user_id` and drop rows where it is null."""
    members = scans.select("workspace_id", F.inline("members"))
    return members.withColumn("user_id", user_name("user_id")).where(
        F.col("user_id").isNotNull()
    )


def with_membership(df: DataFrame, scans: DataFrame) -> DataFrame:
    """Add `is_member`: whether the latest scan of the row's `workspace_id` lists its `user_id`.

    The flag is null if the workspace has no known members.
    """
    join_keys = ["workspace_id", "user_id"]
    members = explode_members(latest(scans, "workspace_id", "members")).select(
        join_keys
    )
    memberships = members.distinct().withColumn("_listed", F.lit(True))
    known_workspaces = (
        members.select("workspace_id").distinct().withColumn("_otherwise", F.lit(False))
    )
    joined = join_on(
        join_on(df, memberships, join_keys, "left"),
        known_workspaces,
        ["workspace_id"],
        "left",
    )
    return joined.select(
        *df.columns, F.coalesce("_listed", "_otherwise").alias("is_member")
    )
