"""Deduplicate activities across micro-batches.

`dropDuplicates` would need unbounded state, since a duplicate can arrive at any time. Duplicates
share the original's `published_at`, so only stored rows in the batch's time range are checked.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantlens.functions.times import utc_day
from tenantlens.operators.arrival import as_watermark, filter_between_watermarks
from tenantlens.sinks.lakehouse import Lakehouse


@dataclass(frozen=True)
class BatchSpan:
    """The `published_at` range and distinct activity dates of a micro-batch."""

    batch_id: int
    first_mark: int
    last_mark: int
    first_published_on: date
    last_published_on: date
    activity_dates: list[date]

    @classmethod
    def of(cls, batch: DataFrame, batch_id: int) -> "BatchSpan | None":
        """Compute the span of a micro-batch, or return None if the batch is empty."""
        watermark = as_watermark(batch, "published_at")
        bounds = batch.agg(
            F.min(watermark).alias("first_mark"),
            F.max(watermark).alias("last_mark"),
            utc_day(F.min("published_at")).alias("first_published_on"),
            utc_day(F.max("published_at")).alias("last_published_on"),
            F.collect_set(utc_day("created_at")).alias("activity_dates"),
        ).first()
        return None if bounds.first_mark is None else cls(batch_id, **bounds.asDict())

    def unseen(self, incoming: DataFrame, existing: DataFrame) -> DataFrame:
        """Return the distinct `incoming` rows that no earlier `load_run` wrote to `existing`."""
        previous_batches = existing.where(F.col("load_run") < self.batch_id)
        seen = filter_between_watermarks(
            previous_batches, "published_at", self.first_mark - 1, self.last_mark
        )
        return (
            incoming.withColumn("_seen", F.lit(False))
            .union(seen.select(*incoming.columns, F.lit(True)))
            .groupBy(incoming.columns)
            .agg(F.bool_or("_seen").alias("_seen"))
            .where(~F.col("_seen"))
            .drop("_seen")
        )


def append_new_to_ledger(
    lake: Lakehouse, ledger_dir: str, df: DataFrame, span: BatchSpan
) -> DataFrame:
    """Append the distinct rows that are not already in `ledger_dir`, and return them.

    Each micro-batch is written to the partition for its latest publication date. Later batches
    only read partitions from their own earliest date onwards, however long the stream has run.
    """
    partition_dates = lake.location(ledger_dir).partition_values("published_until")
    partition_paths = [
        lake.path(f"{ledger_dir}/published_until={day}")
        for day in partition_dates
        if date.fromisoformat(day) >= span.first_published_on
    ]
    if partition_paths:
        reader = lake.spark.read.schema(f"{df.schema.toDDL()}, load_run int")
        new_rows = span.unseen(
            df,
            reader.option("basePath", lake.path(ledger_dir)).parquet(*partition_paths),
        )
    else:
        new_rows = df.distinct()
    batch_dir = f"{ledger_dir}/published_until={span.last_published_on}/load_run={span.batch_id}"
    return lake.write_parquet(batch_dir, new_rows)
