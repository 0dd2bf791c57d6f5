"""DataFrame reshaping: casts, rollups and array comparisons."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantlens.functions.text import format_plain_decimal


def cast_columns(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns to the given SQL types, leaving other columns unchanged.

    Doubles cast to string are formatted in plain decimal notation.
    """
    source_types = dict(df.dtypes)

    def cast_column(name: str, data_type: str) -> Column:
        if (source_types[name], data_type.lower()) == ("double", "string"):
            return format_plain_decimal(name)
        return F.col(name).cast(data_type)

    return df.withColumns(
        {name: cast_column(name, dtype) for name, dtype in target_types.items()}
    )


def rollup_with_depth(
    df: DataFrame, levels: Sequence[str], **measures: Column
) -> DataFrame:
    """Aggregate at every prefix of `levels`.

    `depth` is the number of levels a row is grouped by, which distinguishes nulls in the data from
    the nulls in subtotal rows.
    """
    depth = (len(levels) - F.bit_count(F.grouping_id())).cast("int")
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    aggregated = df.rollup(*levels).agg(depth.alias("depth"), *agg_exprs)
    return aggregated.select("depth", *levels, *measures)


def sum_by_key(key: str, *sources: tuple[DataFrame, Mapping[str, Column]]) -> DataFrame:
    """Sum each source's named measures for every key in any source, defaulting to 0.

    This needs one shuffle of partial sums, whereas a chain of outer joins would need several.
    """
    projections = [
        df.select(key, *[measure.alias(name) for name, measure in measures.items()])
        for df, measures in sources
    ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), projections
    )
    sums = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in unioned.columns[1:]
    ]
    return unioned.groupBy(key).agg(*sums)


def align_lists(
    df: DataFrame,
    keys: Sequence[str],
    old_col: str,
    new_col: str,
    id_fields: Sequence[str],
) -> DataFrame:
    """Match the elements of two struct arrays on `id_fields`.

    Returns one row per combination of `keys` and `id_fields`. `old_col` and `new_col` hold the
    first matching element of each array, or null if there is none. Input rows where either array
    is null are dropped.
    """
    exploded = df.select(
        *keys,
        F.array_size(old_col).alias("_old_size"),
        F.posexplode(F.concat(old_col, new_col)).alias("_pos", "_record"),
    )
    is_old = F.col("_pos") < F.col("_old_size")
    return exploded.groupBy(
        *keys, *[F.col("_record")[name].alias(name) for name in id_fields]
    ).agg(
        F.min_by("_record", F.when(is_old, F.col("_pos"))).alias(old_col),
        F.min_by("_record", F.when(~is_old, F.col("_pos"))).alias(new_col),
    )
