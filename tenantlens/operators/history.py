"""Build SCD Type 2 history from periodic snapshots, and run point-in-time joins against it.

A key has at most one snapshot per extraction, so the number of extractions bounds the size of each
window partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantlens.functions.times import utc_day
from tenantlens.operators.joins import join_on

VALIDITY_COLUMNS = ["version_no", "valid_from", "valid_to", "sightings"]


def build_scd2_history(
    snapshots: DataFrame, key: str, time_column: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive snapshots with unchanged `tracked_columns` into one version.

    `snapshots` has one row per `key` and `time_column`. Each version has a `version_no` starting at
    1, is valid from `valid_from` until `valid_to` (null for the latest version), and has its
    snapshot count in `sightings`.
    """
    key_window = Window.partitionBy(key)
    ordered_window = key_window.orderBy(time_column)
    tracked_values = F.struct(*tracked_columns)
    numbered = snapshots.withColumns(
        {
            "before": F.lag(tracked_values).over(ordered_window),
            "number": F.row_number().over(ordered_window),
            "total": F.count("*").over(key_window),
        }
    )
    next_version_row = F.coalesce(
        F.lead("number").over(ordered_window), F.col("total") + 1
    )
    return numbered.where(~tracked_values.eqNullSafe(F.col("before"))).select(
        key,
        F.row_number().over(ordered_window).alias("version_no"),
        *tracked_columns,
        F.col(time_column).alias("valid_from"),
        F.lead(time_column).over(ordered_window).alias("valid_to"),
        (next_version_row - F.col("number")).alias("sightings"),
    )


def as_of_join(
    events: DataFrame, history: DataFrame, key: str, time_column: str
) -> DataFrame:
    """Add to each event the tracked columns of the version valid for its key at the event time.

    `history` is the output of `build_scd2_history`. The added columns are null before a key's first
    version, and for a null key or time. Versions are expanded to the days that have events and then
    equi-joined on key and day. This spreads a hot key across partitions and compares each event
    only with that day's versions.
    """

    def is_in_effect(has_started: Column, has_not_ended: Column) -> Column:
        return has_started & (F.col("valid_to").isNull() | has_not_ended)

    day = F.col("_day")
    event_time = F.col(time_column)
    dated_events = events.withColumn("_day", utc_day(time_column))
    event_days = dated_events.select(key, day).dropna().distinct()
    valid_on_day = is_in_effect(
        utc_day("valid_from") <= day, day <= utc_day("valid_to")
    )
    daily_versions = join_on(event_days, history, [key], "inner", valid_on_day)
    valid_at_event = is_in_effect(
        F.col("valid_from") <= event_time, event_time < F.col("valid_to")
    )
    return join_on(
        dated_events, daily_versions, [key, "_day"], "left", valid_at_event
    ).drop("_day", *VALIDITY_COLUMNS)
