"""Create a deployment's lakehouse tables and overwrite its region lookup table."""

from datetime import UTC, datetime

from pyspark.errors import AnalysisException, ArithmeticException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantlens.operators.picks import first_per_key
from tenantlens.operators.reshape import cast_columns
from tenantlens.sinks.catalog import (
    attach_tables,
    create_table,
    list_columns,
    list_tables,
    overwrite_table,
)
from tenantlens.sinks.lakehouse import Lakehouse
from tenantlens.sinks.scratch import materialize
from tenantlens.sources.inline import inline_table
from tenantlens.sources.inventory import latest
from tenantlens.sources.listings import filter_by_listing, read_entries
from tenantlens.sources.manifests import read_manifests, table_definitions
from tenantlens.sources.tables import read_source

DEPLOYED_TABLE_KEY = ["deploy_id", "table_name"]
DEFINITION_COLUMNS = ["table_name", "create_sql"]
DEFINITION_ORDER = ["started_at", "deploy_id", "definition_pos"]

# The only DDL allowed in a manifest: CREATE TABLE with a table name and a column list.
CREATE_TABLE_PATTERN = r"(?is)\A\s*CREATE\s+TABLE\s+(`?)(\w+)\1\s*\((.+)\)\s*;?\s*\z"

# Columns of the region lookup table, as (target name, source column, data type).
REGION_LOOKUP_TABLE = "capacity_regions"
REGION_COLUMNS = [
    ("Continent", "continent", "string"),
    ("FabricRegion", "region_name", "string"),
    ("Latitude", "latitude", "double"),
    ("Longitude", "longitude", "double"),
    ("Location", "place", "string"),
]


def get_listed_tables(entries: DataFrame) -> DataFrame:
    """Return the distinct table names in each deployment's lakehouse listing."""
    name = F.col("display_name").alias("table_name")
    return filter_by_listing(entries, "tables").select("deploy_id", name).distinct()


def find_unlisted_definitions(manifests: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the named table definitions that have no match in their deployment's listing."""
    return (
        table_definitions(manifests)
        .where(F.col("table_name").isNotNull())
        .join(get_listed_tables(entries), DEPLOYED_TABLE_KEY, "left_anti")
        .select("deploy_id", "definition_pos", *DEFINITION_COLUMNS)
    )


def missing_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the definitions of the tables missing from each deployment's lakehouse."""
    return find_unlisted_definitions(
        read_manifests(spark, source_dir), read_entries(spark, source_dir)
    )


def table_definition_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find existing tables whose DDL in an upgrade differs from the DDL that created them.

    Existing tables are never altered, so these need a manual migration. A table's creation is
    attributed to the latest prior deployment that found it missing, falling back to the first one
    in the workspace that defined it. The comparison ignores whitespace, case and quoting.
    """
    definitions = table_definitions(read_manifests(spark, source_dir)).dropna(
        subset=DEFINITION_COLUMNS
    )
    expected = first_per_key(definitions, DEPLOYED_TABLE_KEY, ["definition_pos"])
    listed = get_listed_tables(read_entries(spark, source_dir)).withColumn(
        "listed", F.lit(True)
    )

    history_window = Window.partitionBy("workspace_id", "table_name").orderBy(
        "started_at", "deploy_id"
    )
    creates_table = F.col("listed").isNull() | (
        F.row_number().over(history_window) == 1
    )
    creation = F.when(F.col("creates"), F.struct("deploy_id", "create_sql"))
    return (
        expected.join(listed, DEPLOYED_TABLE_KEY, "left")
        .withColumn("creates", creates_table)
        .withColumn("origin", F.last(creation, ignorenulls=True).over(history_window))
        .where(
            _tokenize_statement("create_sql")
            != _tokenize_statement("origin.create_sql")
        )
        .select(
            *DEPLOYED_TABLE_KEY,
            F.col("origin.deploy_id").alias("created_by"),
            F.col("origin.create_sql").alias("created_as"),
            F.col("create_sql").alias("wanted_as"),
        )
    )


def _tokenize_statement(sql_column: str) -> Column:
    return F.regexp_extract_all(F.lower(sql_column), F.lit(r"\w+|[^\w\s`;]"), 0)


def create_defined_tables(lake: Lakehouse, definitions: DataFrame) -> list[str]:
    """Create each table missing from the catalog, using its earliest valid definition.

    Returns the names of the new tables. Definitions are deduplicated on the cluster, so only one
    per missing table is fetched to the driver and executed. If Spark rejects a column list, the
    table's next definition is tried. Malformed and rejected definitions are quarantined.
    """
    parsed_name = F.regexp_extract("create_sql", CREATE_TABLE_PATTERN, 2)
    is_valid_ddl = (parsed_name != "") & (parsed_name == F.col("table_name"))
    columns = F.when(
        is_valid_ddl, F.regexp_extract("create_sql", CREATE_TABLE_PATTERN, 3)
    )
    deduplicated = materialize(
        first_per_key(definitions, DEFINITION_COLUMNS, DEFINITION_ORDER).withColumns(
            {"name": F.lower("table_name"), "columns": columns}
        )
    )
    reason = F.when(
        F.col("columns").isNull(), "not a CREATE TABLE statement for this table"
    )
    validated = deduplicated.withColumn("reason", reason)

    attach_tables(lake)
    created, rejected = [], []
    while True:
        candidates = validated.where(F.col("reason").isNull())
        earliest = first_per_key(
            candidates, ["name"], DEFINITION_ORDER, ["create_sql", "columns"]
        )
        missing = earliest.join(list_tables(lake).toDF("name"), "name", "left_anti")
        previous_rejected_count = len(rejected)
        for row in materialize(missing).toLocalIterator():
            try:
                create_table(lake, row.name, row.columns)
                created.append(row.name)
            except (AnalysisException, ArithmeticException) as error:
                rejected.append(
                    (row.create_sql, error.getCondition() or "invalid column list")
                )
        if len(rejected) == previous_rejected_count:
            break
        ddl_errors = inline_table(
            lake.spark, rejected, "create_sql string, refusal string"
        )
        validated = deduplicated.join(ddl_errors, "create_sql", "left").withColumn(
            "reason", F.coalesce(reason, "refusal")
        )

    invalid = validated.where(F.col("reason").isNotNull())
    lake.set_aside(
        "table_definitions",
        invalid.select(*DEFINITION_ORDER, *DEFINITION_COLUMNS, "reason"),
    )
    return sorted(created)


def create_missing_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the tables from all manifests in one shared lakehouse and list their columns."""
    lake = Lakehouse.temporary(spark)
    create_defined_tables(lake, table_definitions(read_manifests(spark, source_dir)))
    return list_columns(lake)


def store_region_lookup(lake: Lakehouse, regions: DataFrame) -> DataFrame:
    """Create or overwrite the lookup table of hosting regions, and return it."""
    columns = [
        F.col(source).cast(dtype).alias(name) for name, source, dtype in REGION_COLUMNS
    ]
    return overwrite_table(lake, REGION_LOOKUP_TABLE, regions.select(columns))


def publish_capacity_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the region catalog as the lookup table that reports join with."""
    regions = read_source(spark, source_dir, "region_catalog")
    return store_region_lookup(Lakehouse.temporary(spark), regions)


def regions_as_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the region catalog with every column losslessly cast to string."""
    regions = read_source(spark, source_dir, "region_catalog")
    return cast_columns(regions, dict.fromkeys(regions.columns, "string"))


def overwrite_with_merged_schema(
    spark: SparkSession,
    source_dir: str,
    upgraded_at: datetime = datetime(2025, 3, 31, tzinfo=UTC),
) -> DataFrame:
    """Simulate an upgrade of the capacity table that drops `state` and adds `region_name`.

    The resulting table has the rows of the new release and the merged schema of both releases.
    """
    lake = Lakehouse.temporary(spark)
    extracts = read_source(spark, source_dir, "capacity_extracts")
    is_old = F.col("extracted_at") < upgraded_at
    old_snapshot = latest(
        extracts.where(is_old), "capacity_id", "display_name", "sku", "state"
    )
    new_snapshot = latest(
        extracts.where(~is_old), "capacity_id", "region_name", "sku", "display_name"
    )
    overwrite_table(lake, "capacity_snapshot", old_snapshot)
    return overwrite_table(lake, "capacity_snapshot", new_snapshot)
