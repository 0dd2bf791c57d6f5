"""Track the status of long-running operations from a stream of service calls."""

from pyspark.sql import DataFrame, SparkSession

from tenantlens.plans.deployment.replies import (
    deciding_polls,
    operation_outcomes,
    filter_operation_polls,
)
from tenantlens.sinks.lakehouse import Lakehouse
from tenantlens.sinks.tables import KeyedTable
from tenantlens.streaming.feed import Feed

DECIDING_POLLS = KeyedTable(
    "deciding_polls",
    """deploy_id bigint, operation_id bigint, called_at timestamp, call_id bigint, status string,
    result_id string""",
    key=("deploy_id", "operation_id"),
)


class OperationFeed(Feed):
    """Upserts the poll that determines each operation's status, by event time, not arrival time.

    A later poll never overwrites a terminal status, but a late-arriving earlier terminal poll does.
    """

    name = "operation_status"
    source_table = "service_calls"
    arrival_column = "call_id"
    tables = (DECIDING_POLLS,)

    def narrow(self, df: DataFrame) -> DataFrame:
        return df.drop("target_name", "item_pos", "status_code")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        DECIDING_POLLS.upsert(self.lake, filter_operation_polls(batch), deciding_polls)

    def result(self) -> DataFrame:
        return operation_outcomes(DECIDING_POLLS.read(self.lake))


def stream_operation_status(
    spark: SparkSession, source_dir: str, deliveries: int = 2
) -> DataFrame:
    """Replay all service calls and return the outcome of each operation."""
    return OperationFeed(Lakehouse.temporary(spark), source_dir).replay(deliveries)
