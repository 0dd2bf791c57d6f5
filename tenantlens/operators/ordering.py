"""Skew-resistant window functions that stay parallel when one key has many rows.

A regular window sorts all rows of a key in one task. That is fine when the row count is bounded by
time, as with one row per extraction. For other keys, this module splits the rows into ordered
slices, such as hours. Each slice is aggregated to one summary row, a window over the summaries
computes its *carry* (the state it needs from other slices), and it is then evaluated independently.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tenantlens.functions.columns import ColumnOrName

CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

# Nulls sort first, so rows with a null slice id go in the first slice.
FIRST_SLICE = -(2**63)


@dataclass(frozen=True)
class Running:
    """A window function decomposed into steps that can be evaluated per slice."""

    # Builds the aggregate that summarizes a slice, given the sort key of its rows.
    summary: Callable[[Column], Column]
    # Computes a slice's carry, given the summary column and a window over the key's slices.
    carry: Callable[[Column, WindowSpec], Column]
    # Computes the final value, given a window over one slice's rows and that slice's carry.
    resume: Callable[[WindowSpec, Column], Column]


@dataclass(frozen=True)
class KeyOrder:
    """The partition keys, sort order and slice expression of a sliced window.

    Results must not depend on how ties in `order` are broken, so that task retries are
    deterministic. `slice_by` must be an integer that is non-decreasing in the sort order.
    """

    keys: Sequence[str]
    order: Sequence[ColumnOrName]
    slice_by: Column

    def annotate(self, df: DataFrame, **columns: Running) -> DataFrame:
        """Add the named window columns, shuffling each row once regardless of the column count."""
        slice_id = F.coalesce(self.slice_by, F.lit(FIRST_SLICE))
        # Struct equality is null-safe, so a plain equi-join works and shares the window's shuffle.
        partition_cols = {"_slice": slice_id, "_key": F.struct(*self.keys)}
        sliced = df.withColumns(partition_cols)

        sort_key = F.struct(*self.order)
        summaries = sliced.groupBy(*partition_cols).agg(
            *[spec.summary(sort_key).alias(name) for name, spec in columns.items()]
        )
        summary_window = Window.partitionBy("_key").orderBy("_slice")
        carries = summaries.withColumns(
            {
                name: spec.carry(F.col(name), summary_window)
                for name, spec in columns.items()
            }
        )
        row_window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        results = {
            name: spec.resume(row_window, F.col(name)) for name, spec in columns.items()
        }
        return (
            sliced.join(carries, list(partition_cols))
            .withColumns(results)
            .drop(*partition_cols)
        )


def lead_value(value: ColumnOrName) -> Running:
    """Compute the next row's value, or null for the last row of a key."""

    def resume(window: WindowSpec, carry: Column) -> Column:
        return F.when(
            F.lead(F.lit(True)).over(window), F.lead(value).over(window)
        ).otherwise(carry)

    return Running(
        summary=lambda sort_key: F.min_by(value, sort_key),
        carry=lambda summary, window: F.lead(summary).over(window),
        resume=resume,
    )


def running_total(amount: ColumnOrName) -> Running:
    """Compute the cumulative sum of a non-null amount, including the current row."""
    return Running(
        summary=lambda _: F.sum(amount),
        carry=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*CUMULATIVE_FRAME)
        )
        - summary,
        resume=lambda window, carry: carry
        + F.sum(amount).over(window.rowsBetween(*CUMULATIVE_FRAME)),
    )


def key_total(amount: ColumnOrName) -> Running:
    """Compute the sum of an amount over all rows with the same key."""
    return Running(
        summary=lambda _: F.sum(amount),
        carry=lambda summary, window: F.sum(summary).over(
            window.rowsBetween(*UNBOUNDED_FRAME)
        ),
        resume=lambda _, carry: carry,
    )
