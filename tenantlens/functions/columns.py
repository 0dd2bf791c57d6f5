"""General-purpose helpers for columns, arrays and aggregations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def coalesce_array(values: ColumnOrName) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(values, F.array())


def array_size_or_zero(values: ColumnOrName) -> Column:
    """Return the array size, or 0 if the array is null."""
    return F.coalesce(F.array_size(values), F.lit(0))


def sorted_distinct(values: ColumnOrName) -> Column:
    """Return the distinct non-null elements in ascending order, or an empty array for null."""
    return F.sort_array(F.array_distinct(F.array_compact(coalesce_array(values))))


def sum_where(condition: Column, amount: ColumnOrName) -> Column:
    """Sum `amount` over the rows matching `condition`; non-matching rows contribute 0."""
    return F.sum(F.when(condition, as_column(amount)).otherwise(0))
