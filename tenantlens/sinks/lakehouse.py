"""Lakehouse storage, consisting of a root folder and a catalog database."""

import re
import uuid
from collections.abc import Collection, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tenantlens.operators.documents import STRICT_JSON_OPTIONS
from tenantlens.session import under_settings
from tenantlens.sinks.files import Journal, Location
from tenantlens.sinks.scratch import ScratchFolder
from tenantlens.sources.inline import empty_table

# Spark's default timestamp format drops microseconds on write. Reads need no explicit format and
# are much faster without one.
JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# Gzip files are not splittable, so cap the rows per file to keep reads parallel.
FAST_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "FOUR",
    "maxRecordsPerFile": "20000",
}

# IDs and encoded payloads are random strings over a small alphabet, which Snappy cannot compress.
PARQUET_OPTIONS = {"compression": "zstd"}

# Each task keeps one file open per output partition and falls back to sorting beyond this limit.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "100"}


class Lakehouse:
    """Storage for job output. Names passed to its methods are folders relative to `root`.

    Writes overwrite their target folder by default, so rerunning a step is idempotent.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str = "monitoring"
    ) -> None:
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(f"{database!r} is not a valid database name")
        self.spark = spark
        self.root = Location(spark, root).absolute()
        self.database = database
        self._written_schemas: dict[str, StructType] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lakehouse":
        """Create an empty lakehouse in shared storage that is deleted on application exit."""
        return cls(
            spark, ScratchFolder(spark).absolute(), f"monitoring_{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def location(self, name: str) -> Location:
        return Location(self.spark, self.path(name))

    def journal(self, job: str) -> Journal:
        """Return the journal that tracks a job's progress."""
        return Journal(self.spark, self.path(f"progress/{job}"))

    def write_json(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        compress: bool = False,
        mode: str = "overwrite",
    ) -> None:
        """Write the rows as JSON Lines without a shuffle."""
        with (
            under_settings(rows, CONCURRENT_WRITER_SETTINGS)
            if partition_by
            else nullcontext(rows)
        ) as output:
            writer = output.write.mode(mode).partitionBy(*partition_by)
            writer = writer.options(
                partitionOverwriteMode="static", **JSON_TIMESTAMP_OPTIONS
            )
            writer.options(**FAST_GZIP_OPTIONS if compress else {}).json(
                self.path(name)
            )

    def read_json(
        self, name: str, schema: str, subfolders: Collection[str] | None = None
    ) -> DataFrame:
        """Read JSON Lines from a folder, or from the given subfolders without listing the rest."""
        root = self.path(name)
        paths = (
            [root]
            if subfolders is None
            else [f"{root}/{folder}" for folder in subfolders]
        )
        if not paths:
            return empty_table(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .options(basePath=root, **STRICT_JSON_OPTIONS)
            .json(paths)
        )

    def write_parquet(self, name: str, rows: DataFrame) -> DataFrame:
        """Write the rows as Parquet and return a DataFrame backed by the written files."""
        rows.write.mode("overwrite").options(**PARQUET_OPTIONS).parquet(self.path(name))
        self._written_schemas[name] = rows.schema
        return self.read_parquet(name)

    def read_parquet(self, name: str) -> DataFrame:
        """Read a Parquet folder. Runs a schema inference job unless this instance wrote it."""
        return self.spark.read.load(
            self.path(name), "parquet", self._written_schemas.get(name)
        )

    def set_aside(self, name: str, rows: DataFrame) -> None:
        """Quarantine rejected rows, whose `reason` column holds the rejection reason."""
        self.write_parquet(f"quarantine/{name}", rows)

    def has_quarantine(self, name: str) -> bool:
        return self.location(f"quarantine/{name}").exists()

    def quarantined(self, name: str) -> DataFrame:
        """Read the rows quarantined under `name`."""
        return self.read_parquet(f"quarantine/{name}")
