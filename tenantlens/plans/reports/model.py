"""A star schema over the curated tables for self-service reporting.

Surrogate keys are hashes of natural keys, so republishing gives the same model. Each foreign key
matches exactly one dimension row; null or unmatched IDs map to the 'unknown' row.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.times import DAY, period_number, utc_day, week_start
from tenantlens.operators.history import (
    VALIDITY_COLUMNS,
    as_of_join,
    build_scd2_history,
)
from tenantlens.operators.joins import join_on
from tenantlens.operators.picks import last_per_key
from tenantlens.plans.loads.activities import ACTIVITIES
from tenantlens.plans.loads.inventory import CapacityLoad, WorkspaceLoad
from tenantlens.plans.loads.job import run_loads
from tenantlens.plans.loads.refreshes import REFRESH_RUNS
from tenantlens.plans.loads.scans import ScanLoad
from tenantlens.session import run_concurrently
from tenantlens.sinks.catalog import overwrite_table
from tenantlens.sinks.lakehouse import Lakehouse
from tenantlens.sources.inline import inline_table
from tenantlens.sources.inventory import (
    EXTRACT_ORDER,
    explode_artifacts,
    prune_artifact_fields,
    build_version_history,
)
from tenantlens.sources.tables import Source

UNKNOWN = "unknown"
MODELLED_EXTRACTS = [
    "activities",
    "refreshables",
    "workspaces",
    "capacities",
    "scan_metadata",
]

# Range join bin size: a fact is compared only with workspace versions that overlap its period.
KEY_LOOKUP_PERIOD = 91 * DAY

WEEKLY_USAGE_SQL = """
    WITH facts AS (
        SELECT tenant_id, date_key, workspace_key, capacity_key, artifact_key, user_key,
            true AS is_activity
        FROM {database}.fact_activity
        UNION ALL
        SELECT tenant_id, date_key, workspace_key, capacity_key, artifact_key, 'unknown', false
        FROM {database}.fact_refresh
    )
    SELECT facts.tenant_id, week_start, workspace_type, sku, artifact_type,
        count_if(is_activity) AS activities,
        count_if(NOT is_activity) AS refreshes,
        count(DISTINCT user_id) AS users
    FROM facts
    JOIN {database}.dim_calendar USING (date_key)
    JOIN {database}.dim_workspace USING (workspace_key)
    JOIN {database}.dim_capacity USING (capacity_key)
    JOIN {database}.dim_artifact USING (artifact_key)
    JOIN {database}.dim_user USING (user_key)
    GROUP BY ALL
"""


def publish_model(lake: Lakehouse) -> None:
    """Write five dimensions and two fact tables, and register them in the catalog.

    Workspaces and capacities are SCD Type 2 dimensions, and each fact references the version valid
    at its event time. Deleted artifacts remain in the artifact dimension.
    """
    activities = ACTIVITIES.read(lake).drop("published_at", "load_run")
    refreshes = REFRESH_RUNS.read(lake).drop("run_week", *EXTRACT_ORDER)
    workspace_cols = [
        "tenant_id",
        "display_name",
        "workspace_type",
        "state",
        "capacity_id",
    ]
    capacity_cols = ["tenant_id", "display_name", "sku", "state", "region_name"]
    workspaces = build_version_history(
        WorkspaceLoad.typed_rows(lake), "workspace_id", *workspace_cols
    )
    capacities = build_version_history(
        CapacityLoad.typed_rows(lake), "capacity_id", *capacity_cols
    )
    users = activities.select("user_id").dropna().distinct()
    fact_dates = activities.select("activity_date").union(
        refreshes.select(utc_day("started_at"))
    )
    dimensions = _publish_tables(
        lake,
        dim_calendar=_build_date_dimension(fact_dates),
        dim_workspace=_build_dimension(
            workspaces, "workspace_key", "workspace_id", "version_no"
        ),
        dim_capacity=_build_dimension(
            capacities, "capacity_key", "capacity_id", "version_no"
        ),
        dim_artifact=_build_dimension(
            _read_current_artifacts(lake), "artifact_key", "workspace_id", "artifact_id"
        ),
        dim_user=_build_dimension(users, "user_key", "user_id"),
    )

    workspaces = dimensions["dim_workspace"].select(
        "workspace_id", "workspace_key", "capacity_id", *VALIDITY_COLUMNS
    )
    capacities = dimensions["dim_capacity"].select(
        "capacity_id", "capacity_key", *VALIDITY_COLUMNS
    )
    artifacts = dimensions["dim_artifact"].select(
        "workspace_id", "artifact_id", "artifact_key"
    )
    activity_facts = _with_dimension_keys(
        activities,
        "created_at",
        _join_capacity_versions(workspaces, capacities),
        artifacts,
    )
    refreshes_with_capacity = as_of_join(
        refreshes, capacities, "capacity_id", "started_at"
    )
    refresh_facts = _with_dimension_keys(
        refreshes_with_capacity, "started_at", workspaces.drop("capacity_id"), artifacts
    )

    user_key = F.when(F.col("user_id").isNull(), UNKNOWN).otherwise(_key("user_id"))
    activity_cols = [
        *activities.drop("user_id", "activity_date").columns,
        user_key.alias("user_key"),
    ]
    foreign_keys = ["capacity_key", "artifact_key", "date_key"]
    _publish_tables(
        lake,
        fact_activity=activity_facts.select(
            *activity_cols, "workspace_key", "capacity_id", *foreign_keys
        ),
        fact_refresh=refresh_facts.select(
            *refreshes.columns, "workspace_key", *foreign_keys
        ),
    )


def publish_reporting_model(spark: SparkSession, source: Source) -> DataFrame:
    """Load and publish the model; return weekly usage by workspace type, SKU and artifact type."""
    lake = Lakehouse.temporary(spark)
    run_loads(lake, source, extracts=MODELLED_EXTRACTS)
    publish_model(lake)
    return spark.sql(WEEKLY_USAGE_SQL.format(database=lake.database))


def _publish_tables(lake: Lakehouse, **tables: DataFrame) -> dict[str, DataFrame]:
    write_tasks = [
        partial(overwrite_table, lake, name, df) for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(lake.spark, *write_tasks), strict=True))


def _key(*columns: str) -> Column:
    return F.md5(F.to_json(F.struct(*columns)))


def _build_dimension(df: DataFrame, key_col: str, *natural_keys: str) -> DataFrame:
    unknown_row = inline_table(df.sparkSession, [(UNKNOWN,)], f"{key_col} string")
    return unknown_row.unionByName(
        df.withColumn(key_col, _key(*natural_keys)), allowMissingColumns=True
    )


def _build_date_dimension(dates: DataFrame) -> DataFrame:
    """Build one row per day for every month that contains a fact."""
    months = (
        dates.toDF("day")
        .select(F.trunc("day", "month").alias("month_start"))
        .distinct()
    )
    date_key = F.explode(F.sequence("month_start", F.last_day("month_start"))).alias(
        "date_key"
    )
    return months.select(date_key, "month_start").withColumns(
        {"week_start": week_start("date_key"), "weekday": F.weekday("date_key")}
    )


def _read_current_artifacts(lake: Lakehouse) -> DataFrame:
    """Return each artifact's first occurrence in the latest workspace scan that contains it."""
    attribute_cols = ["artifact_type", "display_name"]
    scans = ScanLoad.typed_rows(lake)
    artifacts = explode_artifacts(
        scans.withColumn("artifacts", prune_artifact_fields(*attribute_cols))
    )
    order_by = [*EXTRACT_ORDER, -F.col("position")]
    return last_per_key(
        artifacts, ["workspace_id", "artifact_id"], order_by, attribute_cols
    )


def _join_capacity_versions(workspaces: DataFrame, capacities: DataFrame) -> DataFrame:
    """Split workspace versions at capacity version boundaries and add `capacity_key`."""
    version_cols = ["workspace_id", "workspace_key", "capacity_id"]
    since = F.col("since")
    capacity_changes = capacities.select(
        "capacity_id", F.col("valid_from").alias("since")
    ).dropna()
    is_before_end = F.col("valid_to").isNull() | (since < F.col("valid_to"))
    is_within_version = (F.col("valid_from") < since) & is_before_end
    split_points = join_on(
        workspaces, capacity_changes, ["capacity_id"], "inner", is_within_version
    )
    boundaries = split_points.select(*version_cols, since).union(
        workspaces.select(*version_cols, "valid_from")
    )
    versions = as_of_join(boundaries, capacities, "capacity_id", "since")
    return build_scd2_history(
        versions, "workspace_id", "since", [*version_cols[1:], "capacity_key"]
    )


def _with_dimension_keys(
    facts: DataFrame, time_col: str, workspaces: DataFrame, artifacts: DataFrame
) -> DataFrame:
    """Add the date and artifact keys, plus the keys of the workspace version valid at `time_col`.

    Keys are looked up once per artifact and period, so the fact rows are shuffled only once.
    """
    artifact_keys = ["workspace_id", "artifact_id"]
    period = F.col("period")
    first_period, last_period = (
        period_number(name, KEY_LOOKUP_PERIOD) for name in ("valid_from", "valid_to")
    )
    binned_facts = facts.withColumn(
        "period", period_number(time_col, KEY_LOOKUP_PERIOD)
    )
    artifact_periods = join_on(
        binned_facts.select(*artifact_keys, period).distinct(),
        artifacts,
        artifact_keys,
        "left",
    )

    # Add a leading interval so facts that predate a workspace's first version get an artifact key.
    versions = workspaces.dropna(subset=["workspace_id", "valid_from"])
    leading_intervals = versions.groupBy("workspace_id").agg(
        F.min("valid_from").alias("valid_to")
    )
    intervals = versions.unionByName(leading_intervals, allowMissingColumns=True)
    overlaps_period = _is_not_true((period < first_period) | (period > last_period))
    key_lookup = join_on(
        artifact_periods, intervals, ["workspace_id"], "left", overlaps_period
    )

    is_valid_at_time = _is_not_true(
        (F.col(time_col) < F.col("valid_from")) | (F.col(time_col) >= F.col("valid_to"))
    )
    keyed_facts = join_on(
        binned_facts, key_lookup, [*artifact_keys, "period"], "left", is_valid_at_time
    )
    foreign_keys = ["workspace_key", "capacity_key", "artifact_key"]
    return keyed_facts.withColumn("date_key", utc_day(time_col)).fillna(
        UNKNOWN, foreign_keys
    )


def _is_not_true(condition: Column) -> Column:
    """Return true if `condition` is false or null, so null interval bounds act as unbounded."""
    return ~condition.eqNullSafe(True)
