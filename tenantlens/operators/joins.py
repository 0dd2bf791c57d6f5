"""Equi-joins for nullable or skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *conditions: Column,
) -> DataFrame:
    """Join on null-safe key equality and any extra `conditions`, keeping the left key columns.

    Also use this join for skewed keys. Adaptive query execution splits a skewed partition only if
    both sides come directly from a shuffle, and a plain join reuses the partitioning of a side that
    was just grouped by the key. Null-safe keys hash differently, so both sides are shuffled for the
    join itself and the split is always possible.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(aliases), [*key_conditions, *conditions], how
    )
    return joined.drop(*aliases.values())
