"""Running aggregates over ordered groups that are too large for one task.

A regular window sorts each group in a single task. This module splits groups into ordered blocks:
one window runs within each block, a second runs over one summary row per block, and the results
are combined.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from typing import Literal, NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    signum,
    spark_partition_id,
    struct,
    xxhash64,
)

from shelfscope.sources.scratch import checkpoint_eagerly

_SAMPLES_PER_BLOCK = 16


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` over the preceding rows, the following rows or the whole group."""

    value: Column
    span: Literal["before", "after", "group"]
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left, lit(0)) + coalesce(right, lit(0))


def sum_preceding(value: Column) -> RunningAggregate:
    """Define a sum over the group's preceding rows, which is 0 for the first row."""
    return RunningAggregate(value, "before", F.sum, _null_safe_add)


def sum_over_group(value: Column) -> RunningAggregate:
    """Define a sum over all rows in the group."""
    return RunningAggregate(value, "group", F.sum, _null_safe_add)


def max_preceding(value: Column) -> RunningAggregate:
    """Define a maximum over the group's preceding rows, ignoring nulls."""
    return RunningAggregate(value, "before", F.max, greatest)


def min_following(value: Column) -> RunningAggregate:
    """Define a minimum over the group's following rows, ignoring nulls."""
    return RunningAggregate(value, "after", F.min, least)


def _build_window(span: str, keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    window = Window.partitionBy(*keys)
    if span == "group":
        return window
    # Spark recomputes a shrinking window frame for every row, so "after" reverses the sort instead.
    direction = asc if span == "before" else desc
    return window.orderBy(*map(direction, order)).rowsBetween(
        Window.unboundedPreceding, -1
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates within each group of ``keys``, in ascending ``order``.

    ``block`` must be non-decreasing in that order. A task processes one block of a group, or
    one summary row per block, rather than the whole group.
    """
    # Struct equality is null-safe for its fields, and the leading hash keeps sorting cheap.
    block_key = struct(block.alias("_block"), *keys)
    block_cols = ["_hash", "_cell"]
    blocked = df.withColumn("_cell", block_key).withColumn("_hash", xxhash64("_cell"))
    block_summaries = blocked.groupBy(*block_cols).agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items())
    )
    group_cols = [f"_cell.{key}" for key in keys]
    carry_exprs, result_exprs = {}, {}
    for name, (value, span, aggregate, combine) in aggregates.items():
        carry_col = f"_carried_{name}"
        carry_exprs[carry_col] = aggregate(col(name)).over(
            _build_window(span, group_cols, ["_cell._block"])
        )
        within_block = aggregate(value).over(_build_window(span, block_cols, order))
        result_exprs[name] = (
            col(carry_col) if span == "group" else combine(col(carry_col), within_block)
        )
    cross_block_aggs = block_summaries.withColumns(carry_exprs).select(
        *block_cols, *carry_exprs
    )
    return (
        blocked.join(cross_block_aggs, block_cols)
        .withColumns(result_exprs)
        .drop(*block_cols, *carry_exprs)
    )


def magnitude_block(value: Column) -> Column:
    """Bucket distinct numbers into log-scale blocks, each about 0.4% wide.

    This needs no pass over the data, and the full range of doubles maps to under 400,000 blocks.
    """
    return floor(signum(value) * log1p(F.abs(value)) * 256)


def with_range_bucket(
    df: DataFrame, value_col: str, boundaries: Iterable[float], output_col: str
) -> DataFrame:
    """Add the bucket index of a non-null numeric column. Boundary values go to the upper bucket."""
    splits = sorted({-math.inf, 0.0, math.inf, *map(float, boundaries)})
    return Bucketizer(
        splits=splits, inputCol=value_col, outputCol=output_col
    ).transform(df)


def with_sampled_block(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Bucket unique numbers of any distribution into similarly sized blocks.

    Targets two blocks per shuffle partition. The sampled boundaries are embedded in the query
    plan, so a retried task assigns the same blocks.
    """
    num_blocks = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = num_blocks * _SAMPLES_PER_BLOCK
    sample = df.select(value_col).sample(
        fraction=sample_size / max(df.count(), sample_size), seed=0
    )
    sampled_values = sorted(row[value_col] for row in sample.take(2 * sample_size))
    return with_range_bucket(
        df, value_col, sampled_values[::_SAMPLES_PER_BLOCK], output_col
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: str, output_col: str
) -> DataFrame:
    """Add a 1-based bigint row number per group, sorted by the unique numeric column ``order``."""
    blocked = with_sampled_block(df, order, "_range")
    counted = with_running_aggregates(
        blocked, keys, [order], col("_range"), _earlier=sum_preceding(lit(1))
    )
    return counted.withColumn(output_col, col("_earlier") + 1).drop(
        "_range", "_earlier"
    )


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based bigint row number. ``order`` can use any types but must have no ties.

    Rows are numbered within each partition of a distributed sort, then offset by the row counts
    of the preceding partitions, using one summary row per partition. The sort is checkpointed
    because recomputing it could change the partition boundaries.
    """
    position_exprs = {
        "_range": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    sorted_df = checkpoint_eagerly(df.orderBy(*order).withColumns(position_exprs))
    partition_stats = sorted_df.groupBy("_range").agg(
        count("*").alias("rows"), F.max("_place").alias("last")
    )
    offset = F.sum("rows").over(Window.orderBy("_range")) - col("last")
    with_offsets = sorted_df.join(
        broadcast(partition_stats.select("_range", offset.alias("_shift"))), "_range"
    )
    return with_offsets.withColumn(output_col, col("_place") + col("_shift")).drop(
        *position_exprs, "_shift"
    )
