"""Higher-order expression helpers for array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SCAN_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. In lambdas, Spark re-evaluates it per use."""
    return F.transform(F.array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan over an integer array, returning n + 1 states starting with 0.

    Appending to an array copies it, so the states are accumulated in blocks.
    """

    def append_state(acc: Column, value: Column) -> Column:
        return F.array_append(acc, combine(F.element_at(acc, -1), value))

    def append_block(acc: Column, start: Column) -> Column:
        block = F.aggregate(
            F.slice(values, start, SCAN_BLOCK_SIZE), F.slice(acc, -1, 1), append_state
        )
        return F.concat(acc, F.slice(block, 2, SCAN_BLOCK_SIZE))

    starts = F.sequence(
        F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(SCAN_BLOCK_SIZE)
    )
    return F.aggregate(starts, F.array(F.lit(0)), append_block)
