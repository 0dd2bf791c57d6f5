"""Audit log retention: deletes expired activities and archives their daily totals."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.operators.reshape import sum_by_key
from tenantlens.plans.loads.activities import (
    ACTIVITIES,
    EXPIRY_JOURNAL,
    ActivityLoad,
    retention_date,
)
from tenantlens.sinks.lakehouse import PARQUET_OPTIONS, Lakehouse
from tenantlens.sinks.scratch import ScratchFolder, staged
from tenantlens.sources.inline import empty_table

ARCHIVE_PATH = "archive/activities"
ARCHIVED_TOTALS_SCHEMA = (
    "tenant_id bigint, activity_date date, activities bigint, expiry int"
)


@dataclass(frozen=True)
class ActivityRetention:
    """Applies a retention policy to an activity load.

    The library never deletes directly from a caller-provided lakehouse. It passes each file or
    folder to be removed to `erase`, a caller-supplied callback that deletes a path.
    """

    load: ActivityLoad
    erase: Callable[[str], None]

    def expire(self, cutoff: date) -> None:
        """Archive curated totals for days before `cutoff`, then delete those days from all layers.

        The archive is committed before any deletion, and an interrupted deletion is completed
        first, so no data is lost or double-counted. The cutoff never moves backwards.
        """
        lake = self.load.lake
        journal = self.load.lake.journal(EXPIRY_JOURNAL)
        self._finish_erasing(resumed=True)
        self.load.curate_landed()
        progress = self.load.progress()
        last_expiry = journal.last()
        if not progress["marks"]:
            return

        cutoff = max(cutoff, date.fromisoformat(last_expiry.get("cutoff", str(cutoff))))
        expiry_id = last_expiry.get("number", 0) + 1
        expired = ACTIVITIES.read(lake).where(F.col("activity_date") < cutoff)
        totals = expired.groupBy("tenant_id", "activity_date").agg(
            F.count("*").alias("activities")
        )
        lake.write_parquet(f"{ARCHIVE_PATH}/expiry={expiry_id}", totals)
        journal.record(
            number=expiry_id,
            cutoff=str(cutoff),
            load_run=progress["curated"],
            published_mark=progress["marks"]["published_at"],
            done_before={
                name: last_expiry[name]
                for name in ("cutoff", "load_run")
                if last_expiry
            },
            erased=False,
        )
        self._finish_erasing(resumed=False)

    def archive(self) -> DataFrame:
        """Return archived activity counts, one row per tenant, day and contributing expiry run."""
        lake = self.load.lake
        expiry_id = lake.journal(EXPIRY_JOURNAL).last().get("number")
        if expiry_id is None:
            return empty_table(lake.spark, ARCHIVED_TOTALS_SCHEMA)
        archived = lake.spark.read.schema(ARCHIVED_TOTALS_SCHEMA).parquet(
            lake.path(ARCHIVE_PATH)
        )
        return archived.where(F.col("expiry") <= expiry_id)

    def holdings(self) -> DataFrame:
        """Return the archived total and each layer's remaining activity count by tenant and day."""
        lake = self.load.lake
        curated = ACTIVITIES.read(lake)
        is_loaded = bool(self.load.progress()["marks"])
        layers = {
            "curated": curated,
            "quarantined": lake.quarantined(self.load.name) if is_loaded else curated,
            "raw": self.load.read_raw(),
        }
        tenant_day = F.struct(
            "tenant_id", retention_date().alias("activity_date")
        ).alias("day")
        count_inputs = [
            (rows.select("activity_id", tenant_day).distinct(), {layer: F.lit(1)})
            for layer, rows in layers.items()
        ]
        archived = self.archive().withColumn(
            "day", F.struct("tenant_id", "activity_date")
        )
        totals = sum_by_key(
            "day", (archived, {"archived": F.col("activities")}), *count_inputs
        )
        return totals.select("day.*", "archived", *layers)

    def _finish_erasing(self, resumed: bool) -> None:
        lake = self.load.lake
        journal = self.load.lake.journal(EXPIRY_JOURNAL)
        state = journal.last()
        if state.get("erased", True):
            return
        cutoff = date.fromisoformat(state["cutoff"])
        load_run = state["load_run"]

        for folder in lake.location(ACTIVITIES.folder).names(
            "activity_date=*/load_run=*"
        ):
            day, run = (segment.partition("=")[2] for segment in folder.split("/"))
            if date.fromisoformat(day) < cutoff and int(run) <= load_run:
                self.erase(lake.path(f"{ACTIVITIES.folder}/{folder}"))

        def append_raw(rows: DataFrame) -> None:
            partition_cols = ["load_run", "published_date"]
            lake.write_json(
                f"raw/{self.load.name}",
                rows,
                partition_cols,
                compress=True,
                mode="append",
            )

        def append_quarantined(rows: DataFrame) -> None:
            writer = (
                rows.write.mode("append")
                .options(**PARQUET_OPTIONS)
                .partitionBy("load_run")
            )
            writer.parquet(lake.path(f"quarantine/{self.load.name}"))

        layers = {"quarantine": (lake.quarantined(self.load.name), append_quarantined)}
        if folders := self._raw_folders(state):
            layers["raw"] = (self.load.read_raw(folders), append_raw)
        for layer, (rows, append) in layers.items():
            in_scope = rows.where(F.col("load_run") <= load_run)
            with_path = in_scope.withColumn("file", F.col("_metadata.file_path"))
            with staged(
                with_path.where(retention_date() < cutoff).select("file").distinct()
            ) as files:
                if layer not in state.setdefault("kept", []):
                    append(
                        _find_rows_to_rewrite(
                            with_path.where(retention_date() >= cutoff), files, resumed
                        )
                    )
                    state["kept"].append(layer)
                    journal.record(**state)
                for (file,) in files.toLocalIterator():
                    self.erase(unquote(file))
        journal.record(**state | {"erased": True})

    def _raw_folders(self, state: dict) -> list[str]:
        """List raw partitions with activities covered by this expiry but not the previous one."""
        day = F.coalesce("activity_date", "published_date")
        index = self.load.read_raw_index()
        for expiry, include in ((state, True), (state["done_before"], False)):
            if expiry:
                is_covered = (day < expiry["cutoff"]) & (
                    F.col("load_run") <= expiry["load_run"]
                )
                index = index.where(is_covered == include)
        partitions = index.select("load_run", "published_date").distinct().collect()
        return [
            f"load_run={run}/published_date={published}"
            for run, published in partitions
        ]


def _find_rows_to_rewrite(
    unexpired: DataFrame, files: DataFrame, resumed: bool
) -> DataFrame:
    """Return the unexpired rows that must be rewritten before `files` are deleted.

    Only a `resumed` deletion can have rewritten some already, so only then is that checked.
    """
    to_rewrite = unexpired.join(files, "file", "left_semi")
    if resumed:
        in_retained_files = unexpired.join(files, "file", "left_anti")
        to_rewrite = to_rewrite.join(in_retained_files, "activity_id", "left_anti")
    return to_rewrite.select(unexpired.drop("file").columns)


def expire_activity_history(
    spark: SparkSession,
    source_dir: str,
    first_load_at: datetime = datetime(2025, 3, 31, tzinfo=UTC),
    cutoffs: Sequence[date] = (date(2025, 3, 28), date(2025, 4, 7)),
) -> DataFrame:
    """Run two load-and-expire cycles and return each layer's activity counts by tenant and day."""
    folder = ScratchFolder(spark)
    load = ActivityLoad(Lakehouse(spark, folder.absolute()), source_dir)
    retention = ActivityRetention(load, folder.remove_inside)
    log = load.source_rows()
    for rows, cutoff in zip(
        [log.where(F.col("published_at") < first_load_at), log], cutoffs
    ):
        load.run(rows)
        retention.expire(cutoff)
    return retention.holdings()
