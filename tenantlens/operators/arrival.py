"""Filter rows by arrival order, as given by an id or timestamp column.

A *watermark* is such a value represented as an integer, so that it can be stored losslessly.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def get_high_water_marks(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Return the maximum of each column as a watermark, omitting columns with no non-null values."""
    max_values = df.agg(
        *[F.max(as_watermark(df, name)).alias(name) for name in columns]
    ).first()
    return {
        name: watermark
        for name, watermark in max_values.asDict().items()
        if watermark is not None
    }


def filter_after_watermarks(df: DataFrame, watermarks: Mapping[str, int]) -> DataFrame:
    """Return the rows that exceed any of the watermarks. The filter is pushed down to the scan."""
    if not watermarks:
        return df
    return df.where(
        reduce(
            or_,
            [
                _is_after_watermark(df, name, watermark)
                for name, watermark in watermarks.items()
            ],
        )
    )


def filter_between_watermarks(
    df: DataFrame, column: str, lower: int, upper: int
) -> DataFrame:
    """Return the rows between the watermarks `lower` (exclusive) and `upper` (inclusive)."""
    return df.where(
        _is_after_watermark(df, column, lower) & ~_is_after_watermark(df, column, upper)
    )


def split_by_arrival(df: DataFrame, column: str, num_splits: int) -> list[DataFrame]:
    """Split `df` into `num_splits` equal-width ranges of `column`, which must not contain nulls."""
    if num_splits == 1:
        return [df]
    watermark = as_watermark(df, column)
    first, last = df.agg(F.min(watermark), F.max(watermark)).first()
    if first is None:
        return [df]
    boundaries = [
        first - 1 + (last - first + 1) * i // num_splits for i in range(num_splits + 1)
    ]
    return [
        filter_between_watermarks(df, column, lower, upper)
        for lower, upper in pairwise(boundaries)
    ]


def as_watermark(df: DataFrame, column: str) -> Column:
    """Return the column's values as watermarks, converting timestamps to epoch microseconds."""
    return F.unix_micros(column) if _is_timestamp(df, column) else F.col(column)


def _is_after_watermark(df: DataFrame, column: str, watermark: int) -> Column:
    bound = (
        F.timestamp_micros(F.lit(watermark))
        if _is_timestamp(df, column)
        else F.lit(watermark)
    )
    return F.col(column) > bound


def _is_timestamp(df: DataFrame, column: str) -> bool:
    return dict(df.dtypes)[column] == "timestamp"
