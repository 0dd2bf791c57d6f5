"""Shared load logic: incremental reads, raw ingestion and resuming interrupted runs."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.operators.arrival import (
    filter_after_watermarks,
    split_by_arrival,
    get_high_water_marks,
)
from tenantlens.operators.joins import join_on
from tenantlens.sinks.lakehouse import Lakehouse
from tenantlens.sinks.tables import CuratedTable
from tenantlens.sources.inline import empty_table
from tenantlens.sources.schemas import TABLE_SCHEMAS
from tenantlens.sources.tables import Source, read_source

logger = logging.getLogger(__name__)


class ExtractLoad(ABC):
    """Base class for loading an extract from `source` into a lakehouse. Subclass it per extract.

    Each numbered run has two steps, checkpointed on completion: new rows are *landed* as raw
    JSON, then *curated* into typed tables. Both steps are idempotent. If a run is interrupted
    between them, the next run completes it from the raw layer.
    """

    name: ClassVar[str]
    source_table: ClassVar[str]
    # Curated output tables, with the primary table first.
    tables: ClassVar[Sequence[CuratedTable]]
    # Deduplication key.
    id_column: ClassVar[str] = "record_id"
    # Watermark columns: a row is new if it exceeds the high-water mark in any of them.
    mark_columns: ClassVar[Sequence[str]] = ("record_id", "extracted_at")

    def __init__(self, lake: Lakehouse, source: Source) -> None:
        self.lake = lake
        self.source = source
        self._journal = lake.journal(f"loads/{self.name}")

    @classmethod
    def replayed(cls, spark: SparkSession, source: Source, runs: int) -> Lakehouse:
        """Load the full source in `runs` increments and return the resulting temporary lakehouse."""
        load = cls(Lakehouse.temporary(spark), source)
        for increment in split_by_arrival(
            load.source_rows(), cls.mark_columns[0], runs
        ):
            load.run(increment)
        return load.lake

    def source_rows(self) -> DataFrame:
        """Read all source rows for this extract."""
        return read_source(self.lake.spark, self.source, self.source_table)

    def run(self, df: DataFrame | None = None, initial: bool = False) -> None:
        """Load new rows from `df`, which defaults to the full source.

        An incremental run reads only rows after the stored watermarks. An `initial` run reads all
        rows and skips IDs already in the raw layer, so it can also be used for backfills.
        """
        resumed = self.curate_landed()
        if self.land(self.source_rows() if df is None else df, initial):
            self.curate_landed()
        elif not resumed:
            self._record_idle_run()

    def progress(self) -> dict:
        """Return the last `landed` and `curated` run numbers and the high-water `marks`."""
        return {"landed": 0, "curated": 0, "marks": {}, **self._journal.last()}

    def status(self) -> DataFrame:
        """Return a one-row progress summary. `waiting_rows` counts rows after the watermarks."""
        progress = self.progress()
        pending_rows = filter_after_watermarks(self.source_rows(), progress["marks"])
        pending_flags = pending_rows.select(F.lit(True).alias("waiting"))
        if progress["curated"] and self.lake.has_quarantine(self.name):
            pending_flags = pending_flags.union(
                self.lake.quarantined(self.name).select(F.lit(False))
            )
        return pending_flags.agg(
            F.lit(self.name).alias("extract_name"),
            F.lit(progress["landed"]).alias("landed_run"),
            F.lit(progress["curated"]).alias("curated_run"),
            F.count_if("waiting").alias("waiting_rows"),
            F.count_if(~F.col("waiting")).alias("quarantined_rows"),
        )

    def land(self, df: DataFrame, initial: bool = False) -> bool:
        """Write new rows as raw JSON for the next run. Return False if there are none."""
        progress = self.progress()
        watermarks = progress["marks"]
        new_rows = (
            self.never_landed(df)
            if initial and watermarks
            else filter_after_watermarks(df, watermarks)
        )
        load_run = progress["landed"] + 1
        run_watermarks = self.take_stock(new_rows, load_run)
        if not run_watermarks:
            return False
        self.write_raw(new_rows, load_run)
        new_watermarks = {
            name: max(value, watermarks.get(name, value))
            for name, value in run_watermarks.items()
        }
        self._record(landed=load_run, marks=watermarks | new_watermarks)
        logger.info("%s: landed run %d", self.name, load_run)
        return True

    def take_stock(self, df: DataFrame, load_run: int) -> dict[str, int]:
        """Return the high-water marks of the rows that a run is about to land."""
        return get_high_water_marks(df, self.mark_columns)

    def never_landed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose IDs were not landed by an earlier run."""
        landed_ids = self.read_raw().select(self.id_column).distinct()
        return join_on(df, landed_ids, [self.id_column], "left_anti")

    def curate_landed(self) -> bool:
        """Curate all landed runs that are still pending. Return False if there are none."""
        progress = self.progress()
        pending_runs = range(progress["curated"] + 1, progress["landed"] + 1)
        for load_run in pending_runs:
            raw = self.lake.read_json(
                self.raw_folder(load_run), TABLE_SCHEMAS[self.source_table]
            )
            self.curate(self.parsed(raw, load_run), load_run)
            self._record(curated=load_run)
            logger.info("%s: curated run %d", self.name, load_run)
        return bool(pending_runs)

    def parsed(self, raw: DataFrame, load_run: int) -> DataFrame:
        """Write a run's rows to the typed Parquet history so the JSON is parsed only once."""
        return self.lake.write_parquet(f"history/{self.name}/load_run={load_run}", raw)

    @classmethod
    def typed_rows(cls, lake: Lakehouse) -> DataFrame:
        """Read the unmodified source rows of all curated runs from the typed history."""
        progress = lake.journal(f"loads/{cls.name}").last()
        schema = TABLE_SCHEMAS[cls.source_table]
        if not lake.location(f"history/{cls.name}").exists():
            return empty_table(lake.spark, schema)
        reader = lake.spark.read.schema(f"{schema}, load_run int")
        history = reader.parquet(lake.path(f"history/{cls.name}"))
        return history.where(cls.counts_in_history(progress)).drop("load_run")

    @classmethod
    def counts_in_history(cls, progress: dict) -> Column:
        """Return the predicate selecting visible history rows. It may reference `load_run`."""
        return F.col("load_run") <= progress["curated"]

    @abstractmethod
    def curate(self, df: DataFrame, load_run: int) -> None:
        """Load a run's raw rows into the curated tables. Implementations must be idempotent."""

    def raw_folder(self, load_run: int) -> str:
        return f"raw/{self.name}/load_run={load_run}"

    def write_raw(self, df: DataFrame, load_run: int) -> None:
        self.lake.write_json(self.raw_folder(load_run), df, compress=True)

    def read_raw(self, subfolders: Collection[str] | None = None) -> DataFrame:
        """Read rows from fully landed runs with their `load_run`, optionally only from `subfolders`."""
        schema = f"{TABLE_SCHEMAS[self.source_table]}, load_run int"
        if not self.progress()["marks"]:
            return empty_table(self.lake.spark, schema)
        raw = self.lake.read_json(f"raw/{self.name}", schema, subfolders)
        return raw.where(F.col("load_run") <= self.progress()["landed"])

    def raw_index_folder(self, load_run: int) -> str:
        return f"raw_index/{self.name}/load_run={load_run}"

    def write_raw_index(self, summary: DataFrame, load_run: int) -> DataFrame:
        """Write an index of a run's contents so that later jobs can prune raw partitions."""
        return self.lake.write_parquet(self.raw_index_folder(load_run), summary)

    def read_raw_index(self) -> DataFrame:
        return self.lake.read_parquet(f"raw_index/{self.name}")

    def set_aside(self, df: DataFrame, load_run: int) -> None:
        """Deduplicate and quarantine the given rows for a run."""
        self.lake.set_aside(f"{self.name}/load_run={load_run}", df.distinct())

    def _record_idle_run(self) -> None:
        """Record an empty run, unless that would mark a partially written raw folder as landed."""
        empty_run = self.progress()["landed"] + 1
        if not self.lake.location(self.raw_folder(empty_run)).exists():
            self._record(landed=empty_run, curated=empty_run)
        logger.info("%s: found nothing new", self.name)

    def _record(self, **changes: object) -> None:
        self._journal.record(**self.progress() | changes)
