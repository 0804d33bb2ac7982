"""Helpers to parallelize expensive per-row expressions and avoid re-evaluating them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression only once per row.

    Catalyst inlines a column's expression into every downstream filter that references it,
    which would repeat a parse or keyword search many times. It does not inline through a
    generator, so a single-row generator serves as an optimization barrier.
    """
    passthrough_cols = [name for name in df.columns if name not in columns]
    # Put new columns last: if one is constant-folded, Spark 4.1 loses the column after it.
    computed = df.select(
        *passthrough_cols, *(column.alias(name) for name, column in columns.items())
    )
    return computed.select(*passthrough_cols, inline(array(struct(*columns))))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a batch DataFrame if it has fewer partitions than the default parallelism."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)
