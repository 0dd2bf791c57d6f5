"""Readers and helpers for the activity audit log, which may contain duplicate deliveries."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.functions.columns import ColumnOrName
from tenantlens.functions.text import user_name
from tenantlens.functions.times import utc_day
from tenantlens.operators.documents import with_json_object
from tenantlens.sources.schemas import ACTIVITY_DETAILS
from tenantlens.sources.tables import Source, read_source

# Column metadata key set on `activity_id` when the activities are already deduplicated.
DEDUPLICATED_MARKER = "without_copies"


def normalize_activities(log: DataFrame) -> DataFrame:
    """Normalize `user_id` and add `activity_date`, the UTC date of `created_at`."""
    return log.withColumns(
        {"user_id": user_name("user_id"), "activity_date": utc_day("created_at")}
    )


def read_log(spark: SparkSession, source: Source, *required: str) -> DataFrame:
    """Read the normalized log, keeping duplicates but dropping nulls in `required` columns."""
    return _drop_missing_required(
        normalize_activities(read_source(spark, source, "activity_log")), required
    )


def read_activities(spark: SparkSession, source: Source, *required: str) -> DataFrame:
    """Read the source's curated `activities` if available, falling back to `read_log`."""
    if isinstance(source, Mapping) and "activities" in source:
        curated = source["activities"].withMetadata(
            "activity_id", {DEDUPLICATED_MARKER: True}
        )
        return _drop_missing_required(curated, required)
    return read_log(spark, source, *required)


def deduplicate_activities(activities: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select `activity_id` and `columns`, then deduplicate. Curated input skips the shuffle."""
    projected = activities.select("activity_id", *columns)
    is_deduplicated = activities.schema["activity_id"].metadata.get(DEDUPLICATED_MARKER)
    return projected if is_deduplicated else projected.distinct()


def with_details(activities: DataFrame, condition: Column | None = None) -> DataFrame:
    """Replace the JSON `details` column with typed fields, which are null for malformed JSON.

    If `condition` is given, only matching rows are parsed. Curated activities are already parsed.
    """
    if "details" not in activities.columns:
        return activities
    if condition is not None:
        activities = activities.withColumn(
            "details", F.when(condition, F.col("details"))
        )
    parsed = with_json_object(activities, "details", ACTIVITY_DETAILS, "parsed")
    fields = {
        "client": F.col("parsed.client"),
        "duration_ms": F.col("parsed.durationMs"),
        "export_rows": F.col("parsed.export.rowCount"),
    }
    return parsed.withColumns(fields).drop("details", "parsed")


def has_failed() -> Column:
    """Return whether the activity failed. A null `succeeded` does not count as a failure."""
    return F.col("succeeded").eqNullSafe(False)


def _drop_missing_required(activities: DataFrame, required: Iterable[str]) -> DataFrame:
    for name in required:
        activities = activities.where(F.col(name).isNotNull())
    return activities
