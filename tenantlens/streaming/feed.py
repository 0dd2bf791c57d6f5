"""Base class for streaming jobs, providing the file source, checkpointing and historical replay."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tenantlens.operators.arrival import split_by_arrival
from tenantlens.sinks.lakehouse import Lakehouse
from tenantlens.sinks.tables import CuratedTable
from tenantlens.sources.schemas import TABLE_SCHEMAS
from tenantlens.sources.tables import SOURCE_FORMATS, read_source

logger = logging.getLogger(__name__)


class Feed(ABC):
    """Streams files from a landing directory into a lakehouse, one micro-batch at a time.

    On restart, Spark retries the uncommitted micro-batch with the same batch id. Applying a batch
    is idempotent, which gives exactly-once semantics.
    """

    name: ClassVar[str]
    source_table: ClassVar[str]
    # The column that defines the original arrival order of the rows.
    arrival_column: ClassVar[str]
    tables: ClassVar[Sequence[CuratedTable]]

    def __init__(self, lake: Lakehouse, source_dir: str) -> None:
        """`source_dir` contains the lookup tables and the historical data to replay."""
        self.lake = lake
        self.source_dir = source_dir

    @abstractmethod
    def narrow(self, df: DataFrame) -> DataFrame:
        """Select the columns that `apply` needs; Spark does not prune across `foreachBatch`."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the target tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the stored result of all micro-batches so far; safe while the stream is running."""

    def start(
        self,
        landing_dir: str,
        file_format: str = "parquet",
        interval: str | None = None,
        max_batch_bytes: int = 256 * 2**30,
        publish: bool = False,
    ) -> StreamingQuery:
        """Poll for files every `interval` (e.g. '1 minute'); if unset, process the backlog and stop.

        If `publish` is set, the tables are republished for SQL access after each micro-batch.
        """
        file_stream = (
            self.lake.spark.readStream.schema(TABLE_SCHEMAS[self.source_table])
            .options(recursiveFileLookup=True, maxBytesPerTrigger=max_batch_bytes)
            .load(landing_dir, file_format, **SOURCE_FORMATS[file_format])
        )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self.apply(batch, batch_id)
            if publish:
                for table in self.tables:
                    table.publish(self.lake)
            logger.info("%s: applied micro-batch %d", self.name, batch_id)

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.narrow(file_stream)
            .writeStream.foreachBatch(process_batch)
            .option(
                "checkpointLocation", self.lake.path(f"progress/streams/{self.name}")
            )
            .trigger(**trigger)
            .start()
        )

    def deliver(self, df: DataFrame) -> None:
        """Append `df` to the lakehouse's landing directory, process all available files and stop."""
        landing_dir = self.lake.path(f"landing/{self.name}")
        self.narrow(df).write.mode("append").parquet(landing_dir)
        self.start(landing_dir).awaitTermination()

    def replay(self, deliveries: int) -> DataFrame:
        """Stream the full source in `deliveries` chunks, in arrival order, and return the result."""
        history = read_source(self.lake.spark, self.source_dir, self.source_table)
        for delivery in split_by_arrival(history, self.arrival_column, deliveries):
            self.deliver(delivery)
        return self.result()
