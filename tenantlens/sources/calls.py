"""Helpers for the service call responses logged during deployments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CALL_ORDER = ["called_at", "call_id"]

# Terminal statuses of a long-running operation.
FINAL_STATUSES = ["Succeeded", "Failed"]


def filter_calls_by_kind(calls: DataFrame, *kinds: str) -> DataFrame:
    """Return the calls whose `call_kind` is one of `kinds`."""
    return calls.where(F.col("call_kind").isin(*kinds))


def has_final_status() -> Column:
    """Return whether the response has a terminal status. The result is never null."""
    return F.col("status").isNotNull() & F.col("status").isin(FINAL_STATUSES)
