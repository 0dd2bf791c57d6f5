"""Partition rows by group so that one shuffle serves both aggregation and writing."""

from collections.abc import Sequence
from math import ceil

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Approximate number of rows a task can group and sort without spilling.
ROWS_PER_TASK = 250_000


def distinct_by_group(
    df: DataFrame, group_cols: Sequence[str], key: str, group_sizes: DataFrame
) -> DataFrame:
    """Deduplicate rows into balanced, bounded-size partitions that each hold consecutive groups.

    `group_sizes` holds the row count of each group in its `rows` column. The groups must be few
    enough to broadcast (e.g. days). Each group gets a contiguous offset range, and a row's offset
    within that range is a hash of its `key`. Duplicates are therefore co-located, and a large group
    spans as many partitions as it needs. Incorrect or missing sizes cause partition skew but never
    change the result.
    """
    spark = df.sparkSession
    counts = (
        group_sizes.where(F.col("rows") > 0)
        .groupBy(*group_cols)
        .agg(F.sum("rows").alias("_size"))
    )
    sizes = counts.toArrow().sort_by([(name, "ascending") for name in group_cols])
    total_rows = pc.sum(sizes["_size"]).as_py()
    if not total_rows:
        return df.distinct().hint("rebalance", *group_cols)
    ranges = spark.createDataFrame(
        sizes.append_column("_end", pc.cumulative_sum(sizes["_size"]))
    )
    num_partitions = max(
        ceil(total_rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )

    group_end, group_size = (
        F.coalesce(name, F.lit(total_rows)) for name in ("_end", "_size")
    )
    offset = group_end - group_size + F.pmod(F.xxhash64(key), group_size)
    return (
        df.join(F.broadcast(ranges), list(group_cols), "left")
        .select(
            *df.columns,
            F.floor(offset * num_partitions / total_rows).cast("int").alias("_task"),
        )
        .repartitionById(num_partitions, "_task")
        .distinct()
        .drop("_task")
    )
