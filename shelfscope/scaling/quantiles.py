"""Exact ranks and quantiles for groups of any size.

Spark's ``percentile`` keeps all distinct values of a group in one task's memory. These functions
compute value counts first and then rank them block by block. Callers that have verified their
groups are small can pass ``hot=False`` to use a regular window instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, floor, median, when

from shelfscope.scaling.groups import lookup
from shelfscope.scaling.running import (
    magnitude_block,
    sum_preceding,
    sum_over_group,
    with_running_aggregates,
)
from shelfscope.sources.scratch import materialize_to_scratch


def count_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per group and distinct value, with its count in ``rows``."""
    return df.groupBy(*keys, value_col).agg(count("*").alias("rows"))


def rank_values(
    counts: DataFrame, keys: Sequence[str], value_col: str, hot: bool = True
) -> DataFrame:
    """Add ``rows_below`` and ``group_rows`` to counts of non-null values."""
    row_count = col("rows")
    if hot:
        aggregates = {
            "rows_below": sum_preceding(row_count),
            "group_rows": sum_over_group(row_count),
        }
        return with_running_aggregates(
            counts, keys, [value_col], magnitude_block(col(value_col)), **aggregates
        )
    window = Window.partitionBy(*keys)
    running_total = F.sum(row_count).over(window.orderBy(value_col))
    return counts.withColumns(
        {
            "rows_below": running_total - row_count,
            "group_rows": F.sum(row_count).over(window),
        }
    )


def value_at_rank(value_col: str, index: Column) -> Column:
    """Aggregate ranked values to the value at zero-based ``index`` in the sorted group."""
    return F.max(when(col("rows_below") <= index, col(value_col)))


def quantile(value_col: str, fraction: float) -> Column:
    """Aggregate ranked values to a quantile, using linear interpolation."""
    index = (col("group_rows") - 1) * fraction
    lower = value_at_rank(value_col, floor(index))
    upper = value_at_rank(value_col, ceil(index))
    weight = F.max(index - floor(index))
    return when(lower == upper, lower).otherwise(lower * (1 - weight) + upper * weight)


def compute_group_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return one row per group, with its row count in ``rows`` and median in ``output_col``."""
    ranked = rank_values(count_values(df, keys, value_col), keys, value_col)
    return ranked.groupBy(*keys).agg(
        F.sum("rows").alias("rows"), quantile(value_col, 0.5).alias(output_col)
    )


def with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    hot: bool = True,
) -> DataFrame:
    """Add the group's row count (``rows``) and median (``output_col``) to every row."""
    if hot:
        return lookup(
            df,
            materialize_to_scratch(
                compute_group_medians(df, keys, value_col, output_col)
            ),
            keys,
        )
    window = Window.partitionBy(*keys)
    return df.withColumns(
        {"rows": count("*").over(window), output_col: median(value_col).over(window)}
    )
