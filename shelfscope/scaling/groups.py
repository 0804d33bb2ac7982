"""Skew-resistant deduplication and joins. Null keys compare as equal."""

import math
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from shelfscope.sources.scratch import cached, materialize_to_scratch

# Keys with more rows than this are hot and should be split across tasks.
HOT_KEY_ROWS = 10_000

# Fraction of rows sampled to detect hot keys.
_SAMPLED = 0.01

# A key that fits into an average task this many times cannot cause skew, whatever its row count.
_FITS_PER_TASK = 64
_FEWEST_SALTS = 16

MAX_BROADCAST_BYTES = 16 << 20

# Target rows per task for ``repartition_by_key``; a hash table of this many keys is about 100 MB.
TASK_ROWS = 500_000


def keep_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    without: Collection[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Return the latest row for each key, using partial aggregation before the shuffle.

    Args:
        df: the DataFrame to deduplicate.
        keys: the columns that identify duplicates.
        order: the columns that determine the latest row; there must be no ties within a key.
        without: columns to exclude from the result. ``aggregates`` may still reference them.
        aggregates: aggregates over all rows of a key. They replace columns of the same name.
    """
    output_cols = [name for name in df.columns if name not in without]
    value_cols = [
        name for name in output_cols if name not in (*keys, *order, *aggregates)
    ]
    if len(order) == 1:
        # Separate aggregation buffers let Spark use hash aggregation for fixed-width values.
        latest = struct(
            *(max_by(name, order[0]).alias(name) for name in (*order, *value_cols))
        )
    else:
        latest = F.max(struct(*order, *value_cols))
    # Titles and URLs share prefixes, so a leading hash short-circuits most sort comparisons.
    grouped = df.groupBy(xxhash64(*keys), *keys)
    deduplicated = grouped.agg(
        latest.alias("_last"), *(agg.alias(name) for name, agg in aggregates.items())
    )
    return deduplicated.select(*keys, "_last.*", *aggregates).select(
        *dict.fromkeys([*output_cols, *aggregates])
    )


def find_hot_keys_from_counts(
    key_counts: DataFrame, keys: Sequence[str], size: str
) -> DataFrame | None:
    """Build the hot-key table for ``lookup`` from the row counts in the ``size`` column.

    Returns None if no key exceeds ``HOT_KEY_ROWS``. The table contains every key that could
    overload a task. There are at most ``_FITS_PER_TASK`` such keys per shuffle partition, so the
    table is safe to broadcast.
    """
    candidates = key_counts.filter(col(size) > HOT_KEY_ROWS)
    total_rows = candidates.agg(F.sum(size)).first()[0]
    if total_rows is None:
        return None
    num_partitions = int(
        key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    skew_threshold = max(HOT_KEY_ROWS, total_rows / (num_partitions * _FITS_PER_TASK))
    num_salts = least(
        ceil(_FEWEST_SALTS * F.sum(size) / skew_threshold), lit(num_partitions)
    )
    hot_keys = candidates.filter(col(size) > skew_threshold).groupBy(
        xxhash64(*keys).alias("_hot")
    )
    return materialize_to_scratch(hot_keys.agg(num_salts.cast("int").alias("_salts")))


def find_hot_keys_by_sampling(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Build the hot-key table for ``lookup`` from a sample; None (the usual case) if no key is hot."""
    sample = rows.sample(fraction=_SAMPLED, seed=0)
    estimated_counts = sample.groupBy(*keys).agg((count("*") / _SAMPLED).alias("_size"))
    return find_hot_keys_from_counts(estimated_counts, keys, "_size")


def _with_salt_count(
    df: DataFrame, keys: Sequence[str], hot: DataFrame | None
) -> DataFrame:
    """Add ``_salts``, the number of salt buckets for each row's key."""
    if hot is None:
        return df.withColumn("_salts", lit(1))
    joined = df.withColumn("_hot", xxhash64(*keys)).join(broadcast(hot), "_hot", "left")
    return joined.drop("_hot").withColumn("_salts", coalesce("_salts", lit(1)))


def _salt_rows(
    rows: DataFrame, keys: Sequence[str], hot: DataFrame | None
) -> DataFrame:
    salt = pmod(F.hash(*rows.columns), "_salts")
    return _with_salt_count(rows, keys, hot).withColumn("_salt", salt).drop("_salts")


def _replicate_per_salt(
    table: DataFrame, keys: Sequence[str], hot: DataFrame | None
) -> DataFrame:
    all_salts = explode(sequence(lit(0), col("_salts") - 1))
    return (
        _with_salt_count(table, keys, hot).withColumn("_salt", all_salts).drop("_salts")
    )


def estimate_partition_count(*dfs: DataFrame) -> int | None:
    """Estimate the partitions needed at ``TASK_ROWS`` rows each, with at least one per core.

    Returns None if all rows fit in a single partition.
    """
    num_partitions = math.ceil(sum(df.count() for df in dfs) / TASK_ROWS)
    return (
        max(num_partitions, dfs[0].sparkSession.sparkContext.defaultParallelism)
        if num_partitions > 1
        else None
    )


def repartition_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition to about ``TASK_ROWS`` rows per task before grouping by high-cardinality keys.

    One split of a well-compressed file can hold tens of millions of rows, which partial
    aggregation would keep in memory without reducing them. Unless a hot key needs salting, this
    shuffle replaces the aggregation's own. The input is counted and sampled first, so it should
    be cheap to read.
    """
    num_partitions = estimate_partition_count(rows)
    if num_partitions is None:
        return rows
    hot_keys = find_hot_keys_by_sampling(rows, keys)
    if hot_keys is None:
        return rows.repartition(num_partitions, *keys)
    return (
        _salt_rows(rows, keys, hot_keys)
        .repartition(num_partitions, *keys, "_salt")
        .select(*rows.columns)
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup table with few rows per key.

    Rows with ``hot`` keys are salted across shuffle partitions, and the matching table rows are
    replicated for each salt. For other keys, adaptive query execution (AQE) broadcasts the table
    if it is small and otherwise splits skewed partitions. Splitting requires both sides to come
    directly from a shuffle, which the null-safe join condition ensures. The join keys must have
    the same types on both sides.
    """
    if hot is not None:
        salted = _salt_rows(rows, keys, hot)
        replicated = _replicate_per_salt(table, keys, hot)
        return lookup(salted, replicated, [*keys, "_salt"], how).drop("_salt")
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def _is_auto_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within Spark's auto-broadcast threshold."""
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def salted_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``lookup``, sampling for hot keys to salt if the table is too large to broadcast."""
    hot_keys = (
        None if _is_auto_broadcast(table) else find_hot_keys_by_sampling(rows, keys)
    )
    return lookup(rows, table, keys, how, hot_keys)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table is small enough to broadcast, based on its size as JSON."""
    size_bytes = table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_or_salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on non-null keys, broadcasting the table if it is small and salting otherwise."""
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(keys), how)
    return salted_lookup(rows, table, keys, how)


@contextmanager
def repeated_lookup(
    rows: DataFrame, keys: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable function that joins ``rows`` to a lookup table on non-null keys.

    The rows are salted, shuffled, sorted and cached once, so each join only shuffles the table.
    """
    hot_keys = find_hot_keys_by_sampling(rows, keys)
    salted_keys = [*keys, "_salt"]
    shuffled = _salt_rows(rows, keys, hot_keys).repartition(*salted_keys)
    with cached(shuffled.sortWithinPartitions(*salted_keys)) as cached_df:
        yield lambda table: cached_df.join(
            _replicate_per_salt(table, keys, hot_keys), salted_keys
        ).drop("_salt")


def apply_with_hot_key_isolation(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, bool], DataFrame],
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Apply a per-key transformation to regular and hot keys separately and union the results.

    The second argument of ``transform`` is True for hot keys, which it must keep distributed
    across tasks. Regular keys arrive already partitioned by key, so its windows and aggregations
    need no further shuffle.
    """
    hot_keys = materialize_to_scratch(
        rows.groupBy(*keys).count().filter(col("count") > hot_rows).select(*keys)
    )
    regular_result = transform(
        lookup(rows, hot_keys, keys, "left_anti").repartition(*keys), False
    )
    if hot_keys.isEmpty():
        return regular_result
    return regular_result.unionByName(
        transform(
            materialize_to_scratch(lookup(rows, hot_keys, keys, "left_semi")), True
        )
    )


def join_in_chunks(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    group_size_col: str,
    right_id_col: str,
    chunk_rows: int = 256,
) -> DataFrame:
    """Inner join on high-fan-out keys, whose output is much larger than their input.

    AQE only sees input sizes, so it would process such a key in a single task. Instead, each
    key's right rows are salted into chunks of about ``chunk_rows`` and its left rows are
    replicated to every chunk. Both sides need ``group_size_col``, the key's right-side row count.
    """
    num_chunks = ceil(col(group_size_col) / chunk_rows)
    replicated_left = left.withColumn(
        "_chunk", explode(sequence(lit(0), num_chunks - 1))
    )
    salted_right = right.withColumn(
        "_chunk", pmod(xxhash64(right_id_col), num_chunks)
    ).drop(group_size_col)
    return replicated_left.join(salted_right, [*keys, "_chunk"]).drop("_chunk")
