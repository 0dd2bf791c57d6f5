"""Select the first, last or top N rows per key.

Each task reduces its rows before the shuffle, so these operators tolerate skewed keys.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantlens.functions.columns import ColumnOrName


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    values: Sequence[ColumnOrName] | None = None,
) -> DataFrame:
    """Return each key with `values` (default: all other columns) from its first sorted row."""
    return _pick_per_key(df, keys, order_by, values, F.min_by)


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    values: Sequence[ColumnOrName] | None = None,
) -> DataFrame:
    """Return each key with `values` (default: all other columns) from its last sorted row."""
    return _pick_per_key(df, keys, order_by, values, F.max_by)


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows per key, with a 1-based row number in `rank_col`.

    Spark optimizes the filter into a window group limit that is also applied before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= n)


def _pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    values: Sequence[ColumnOrName] | None,
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    if values is None:
        values = [name for name in df.columns if name not in keys]
    selected_row = agg_func(F.struct(*values), F.struct(*order_by))
    return (
        df.groupBy(*keys).agg(selected_row.alias("_picked")).select(*keys, "_picked.*")
    )
