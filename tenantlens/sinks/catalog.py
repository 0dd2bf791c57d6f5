"""Tables and views in a lakehouse's catalog database.

Every table is external, with its files in `tables/<name>`. The data therefore outlives a
session-scoped catalog and can be registered again by the next session.
"""

from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenantlens.sinks.lakehouse import PARQUET_OPTIONS, Lakehouse
from tenantlens.sinks.scratch import materialize
from tenantlens.sources.inline import empty_table, inline_table

COLUMNS_PER_PAGE = 20_000


def list_tables(lake: Lakehouse) -> DataFrame:
    """Return the lowercased `table_name` of every table and view in the database."""
    tables = lake.spark.sql(f"SHOW TABLES IN {_ensure_database(lake)}")
    return tables.where(~F.col("isTemporary")).select(
        F.lower("tableName").alias("table_name")
    )


def list_columns(lake: Lakehouse) -> DataFrame:
    """Return one row per column of every table in the database, with names and types lowercased."""
    schema = "table_name string, column_pos int, column_name string, data_type string"
    columns = (
        (table, position, name.lower(), data_type.lower())
        for (table,) in list_tables(lake).toLocalIterator()
        for position, (name, data_type) in enumerate(read_table(lake, table).dtypes)
    )
    result = empty_table(lake.spark, schema)
    while page := list(islice(columns, COLUMNS_PER_PAGE)):
        result = result.union(materialize(inline_table(lake.spark, page, schema)))
    return result


def read_table(lake: Lakehouse, name: str) -> DataFrame:
    """Read a table or view by name."""
    return lake.spark.table(f"`{lake.database}`.`{name}`")


def create_table(lake: Lakehouse, name: str, columns_ddl: str) -> None:
    """Create an empty table if it doesn't exist. Raise if `columns_ddl` is not a plain column list.

    An empty Parquet file is written so that later sessions can infer the schema.
    """
    StructType.fromDDL(columns_ddl)
    _register_table(lake, name, columns_ddl)
    if not _has_files(lake, name):
        read_table(lake, name).limit(0).write.insertInto(f"`{lake.database}`.`{name}`")


def attach_tables(lake: Lakehouse) -> None:
    """Register tables written by earlier sessions in this session's catalog."""
    for name in lake.location("tables").names("*"):
        if _has_files(lake, name):
            _register_table(lake, name, None)


def overwrite_table(lake: Lakehouse, name: str, rows: DataFrame) -> DataFrame:
    """Overwrite a table, creating it if needed, and return it.

    Schemas are merged by column name to avoid breaking downstream readers: existing columns
    keep their position and are null if missing from `rows`, and new columns are appended.
    """
    if _has_files(lake, name):
        _register_table(lake, name, None)
    table = f"{_ensure_database(lake)}.`{name}`"
    if lake.spark.catalog.tableExists(table):
        empty_target = empty_table(lake.spark, lake.spark.table(table).schema.toDDL())
        rows = empty_target.unionByName(rows, allowMissingColumns=True)
    writer = rows.write.options(**PARQUET_OPTIONS)
    writer.saveAsTable(table, "parquet", "overwrite", path=lake.path(f"tables/{name}"))
    return lake.spark.table(table)


def publish_view(lake: Lakehouse, name: str, query: str) -> None:
    """Create or replace a view."""
    lake.spark.sql(
        f"CREATE OR REPLACE VIEW {_ensure_database(lake)}.`{name}` AS {query}"
    )


def _ensure_database(lake: Lakehouse) -> str:
    """Create the lakehouse's database if it is missing, and return its quoted name."""
    database = f"`{lake.database}`"
    lake.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} {_location_clause(lake, 'tables')}"
    )
    return database


def _register_table(lake: Lakehouse, name: str, columns_ddl: str | None) -> None:
    """Register an external table, inferring the schema from its files if `columns_ddl` is None."""
    table = f"{_ensure_database(lake)}.`{name}`"
    schema_clause = "" if columns_ddl is None else f"({columns_ddl})"
    location = _location_clause(lake, f"tables/{name}")
    lake.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} {schema_clause} USING parquet {location}"
    )


def _has_files(lake: Lakehouse, name: str) -> bool:
    return bool(lake.location(f"tables/{name}").names("*.parquet"))


def _location_clause(lake: Lakehouse, folder: str) -> str:
    escaped = lake.path(folder).replace("'", r"\'")
    return f"LOCATION '{escaped}'"
