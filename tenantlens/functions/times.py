"""UTC date and time arithmetic that is independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenantlens.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000


def period_number(timestamp: ColumnOrName, seconds: int) -> Column:
    """Return the number of whole periods of length `seconds` from the epoch to the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def period_start(timestamp: ColumnOrName, seconds: int) -> Column:
    """Truncate a timestamp to the start of its UTC period, such as a minute, hour or day."""
    return F.timestamp_seconds(period_number(timestamp, seconds) * seconds)


def utc_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def week_start(day: ColumnOrName) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.date_sub(day, F.weekday(day))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact difference `end - start` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def split_span(start: ColumnOrName, end: ColumnOrName, seconds: int) -> Column:
    """Split the interval [start, end) at period boundaries into an array of (span_start, span_end).

    Return null if either bound is null or the interval is empty.
    """
    inclusive_end = F.timestamp_micros(F.unix_micros(end) - 1)
    periods = F.sequence(
        period_number(start, seconds), period_number(inclusive_end, seconds)
    )
    spans = F.transform(
        periods,
        lambda period: F.struct(
            F.greatest(start, F.timestamp_seconds(period * seconds)).alias(
                "span_start"
            ),
            F.least(end, F.timestamp_seconds((period + 1) * seconds)).alias("span_end"),
        ),
    )
    return F.when(as_column(end) > as_column(start), spans)


def date_range(first_day: date, num_days: int) -> list[date]:
    """Return `num_days` consecutive dates starting at `first_day`."""
    return [first_day + timedelta(offset) for offset in range(num_days)]


def get_week_starts(days: Iterable[date]) -> set[date]:
    """Return the distinct week start dates (Mondays) for the given dates."""
    return {day - timedelta(day.weekday()) for day in days}
