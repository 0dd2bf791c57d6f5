"""Read the source tables."""

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tenantlens.operators.documents import STRICT_JSON_OPTIONS
from tenantlens.sources.schemas import TABLE_SCHEMAS

# Supported input formats and their read options. A malformed record fails the job because it has
# no id to quarantine it under.
SOURCE_FORMATS = {
    "parquet": {},
    "json": {**STRICT_JSON_OPTIONS, "mode": "FAILFAST", "timeZone": "UTC"},
}

# A job's input: a directory of files, or a mapping from table name to DataFrame.
Source = str | Mapping[str, DataFrame]


def read_source(spark: SparkSession, source: Source, table: str) -> DataFrame:
    """Read a source table. For a directory, try `<table>.parquet` first, then `<table>.json`."""
    if isinstance(source, Mapping):
        if table not in source:
            raise LookupError(f"The source has no table {table}, only {sorted(source)}")
        return source[table]
    for file_format, options in SOURCE_FORMATS.items():
        path = f"{source}/{table}.{file_format}"
        try:
            return spark.read.load(path, file_format, TABLE_SCHEMAS[table], **options)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
    raise FileNotFoundError(f"{source} has neither {table}.parquet nor {table}.json")
