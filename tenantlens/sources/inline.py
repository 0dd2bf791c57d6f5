"""Small DataFrames built from literal rows."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame by embedding rows of strings and numbers as a literal in the query plan.

    `createDataFrame` would start a Python worker on every core just to deserialize the rows.
    """
    row_schema = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_schema.names, row, strict=True)) for row in rows]
    )
    rows_array = F.from_json(F.lit(rows_json), ArrayType(row_schema))
    return spark.range(1, numPartitions=1).select(F.inline(rows_array))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that Catalyst recognises as empty and can optimise away."""
    return spark.sql(empty_table_sql(schema))


def empty_table_sql(schema: str) -> str:
    """Return the SQL query used by `empty_table`."""
    return f"SELECT inline(array(CAST(NULL AS struct<{schema}>))) LIMIT 0"
