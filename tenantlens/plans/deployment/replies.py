"""Aggregate poll and retry logs into outcomes."""

from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.times import MICROS_PER_SECOND, micros_between
from tenantlens.operators.joins import join_on
from tenantlens.operators.picks import top_n_per_key
from tenantlens.sources.calls import CALL_ORDER, filter_calls_by_kind, has_final_status
from tenantlens.sources.tables import read_source

OPERATION_KEY = ["deploy_id", "operation_id"]
MAX_REBIND_TRIES = 3


def filter_operation_polls(calls: DataFrame) -> DataFrame:
    """Return the poll calls that have an `operation_id`."""
    polls = filter_calls_by_kind(calls, "poll").where(F.col("operation_id").isNotNull())
    return polls.select(*OPERATION_KEY, *CALL_ORDER, "status", "result_id")


def deciding_polls(polls: DataFrame) -> DataFrame:
    """Return each operation's first poll with a final status, falling back to its latest poll.

    Can be applied incrementally: reducing a subset first and adding the rest gives the same row.
    """
    poll = F.struct(*[name for name in polls.columns if name not in OPERATION_KEY])
    sort_key = F.struct(*CALL_ORDER)
    outcome_poll = F.coalesce(
        F.min_by(poll, F.when(has_final_status(), sort_key)), F.max_by(poll, sort_key)
    )
    return (
        polls.groupBy(*OPERATION_KEY)
        .agg(outcome_poll.alias("poll"))
        .select(*OPERATION_KEY, "poll.*")
    )


def operation_outcomes(outcome_polls: DataFrame, *extra_columns: str) -> DataFrame:
    """Project the output of `deciding_polls` to operation outcomes."""
    return outcome_polls.select(
        *OPERATION_KEY,
        "status",
        has_final_status().alias("terminal"),
        "result_id",
        F.col("called_at").alias("decided_at"),
        *extra_columns,
    )


def operation_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the outcome of each long-running operation and the number of polls it took."""
    polls = filter_operation_polls(read_source(spark, source_dir, "service_calls"))
    outcome_polls = deciding_polls(polls)
    distinct_polls = polls.select(
        *OPERATION_KEY, F.struct(*CALL_ORDER).alias("asked")
    ).distinct()
    poll_counts = (
        join_on(distinct_polls, outcome_polls, OPERATION_KEY, "inner")
        .where(F.col("asked") <= F.struct(*CALL_ORDER))
        .groupBy(outcome_polls.columns)
        .agg(F.count("*").alias("polls"))
    )
    return operation_outcomes(poll_counts, "polls")


def rebind_outcomes(calls: DataFrame, max_tries: int = MAX_REBIND_TRIES) -> DataFrame:
    """Summarize each model's rebind attempts up to the first success, capped at `max_tries`."""
    keys = ["deploy_id", "target_name"]
    rebind_calls = (
        filter_calls_by_kind(calls, "rebind")
        .select(*keys, *CALL_ORDER, "status_code")
        .distinct()
    )
    sorted_attempts = F.sort_array(F.collect_list(F.struct("try_no", "status_code")))
    is_success = F.col("status_code") == HTTPStatus.OK
    attempts_by_model = (
        top_n_per_key(rebind_calls, keys, CALL_ORDER, max_tries, "try_no")
        .groupBy(*keys)
        .agg(
            sorted_attempts["status_code"].alias("codes"),
            F.min(F.when(is_success, F.col("try_no"))).alias("success_at"),
        )
    )
    attempt_count = F.coalesce("success_at", F.array_size("codes"))
    return attempts_by_model.select(
        *keys,
        attempt_count.alias("attempts"),
        F.slice("codes", 1, attempt_count).alias("codes"),
        F.get("codes", attempt_count - 1).alias("last_code"),
        F.col("success_at").isNotNull().alias("succeeded"),
    )


def rebind_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each model's rebind outcome: at most three attempts, ending at the first success."""
    return rebind_outcomes(read_source(spark, source_dir, "service_calls"))


def deployment_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the duration and response counts per deployment and call kind.

    `refused` counts client errors other than throttling, and `failed` counts server errors.
    """
    keys = ["deploy_id", "call_kind"]
    calls = read_source(spark, source_dir, "service_calls")
    status_code = F.col("status_code")
    is_throttled = status_code == HTTPStatus.TOO_MANY_REQUESTS
    is_server_error = status_code >= HTTPStatus.INTERNAL_SERVER_ERROR
    is_client_error = (
        (status_code >= HTTPStatus.BAD_REQUEST) & ~is_throttled & ~is_server_error
    )
    return (
        calls.select(*keys, *CALL_ORDER, status_code)
        .distinct()
        .groupBy(keys)
        .agg(
            F.count("*").alias("calls"),
            F.count_if(is_throttled).alias("throttled"),
            F.count_if(is_client_error).alias("refused"),
            F.count_if(is_server_error).alias("failed"),
            F.count_if(status_code.isNull()).alias("timed_out"),
            F.min("called_at").alias("began_at"),
            F.max("called_at").alias("ended_at"),
        )
        .withColumn(
            "seconds", micros_between("began_at", "ended_at") / MICROS_PER_SECOND
        )
    )
