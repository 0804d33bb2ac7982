"""Correlation of discount, rating and price with demand."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    lit,
    sqrt,
    try_divide,
    when,
)

from shelfscope.functions.categories import DEMAND_LEVELS
from shelfscope.scaling.running import (
    magnitude_block,
    sum_preceding,
    sum_over_group,
    with_running_aggregates,
)
from shelfscope.sources.scratch import checkpoint_eagerly

_GROUP_KEYS = ("brand", "driver")
_LEVELS = range(1, len(DEMAND_LEVELS.labels) + 1)


def _build_contingency_table(sliced: DataFrame) -> DataFrame:
    """Count listings at each demand level, grouped by brand, driver and distinct value.

    Each row is duplicated with a null brand to produce market-wide totals.
    """
    price, rating = col("price"), col("rating")
    driver_values = sliced.select(
        "brand",
        DEMAND_LEVELS.position_for(col("sales_estimate")).alias("level"),
        F.round("discount_pct", 6).alias("discount"),
        when(rating > 0, rating).alias("rating"),
        when(price > 0, price).alias("price"),
    ).unpivot(["brand", "level"], None, "driver", "value")
    return (
        driver_values.filter(col("value").isNotNull())
        .withColumn("brand", explode(array("brand", lit(None))))
        .groupBy(*_GROUP_KEYS, "value")
        .agg(
            *(count_if(col("level") == level).alias(f"at_{level}") for level in _LEVELS)
        )
        .withColumn("rows", sum(col(f"at_{level}") for level in _LEVELS))
    )


def _pearson_correlation(value_dev: Column, level_devs: list[Column]) -> Column:
    """Build a Pearson's r aggregate from mean-centered values and demand levels."""
    counts = [col(f"at_{level}") for level in _LEVELS]
    covariance = F.sum(
        value_dev * sum(n * dev for n, dev in zip(counts, level_devs, strict=True))
    )
    value_sum_sq = F.sum(col("rows") * value_dev * value_dev)
    demand_sum_sq = F.sum(
        sum(n * dev * dev for n, dev in zip(counts, level_devs, strict=True))
    )
    distinct_levels = sum((F.max(n) > 0).cast("int") for n in counts)
    has_variance = (count("*") > 1) & (distinct_levels > 1)
    return when(
        has_variance, try_divide(covariance, sqrt(value_sum_sq * demand_sum_sq))
    )


def compute_demand_correlations(sliced: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations with demand level, per brand and overall.

    Overall rows have a null brand. Unrated and unpriced listings are excluded from the rating and
    price correlations respectively. Both coefficients are computed from counts per distinct
    value, which avoids sorting the listings. Tied values get their average rank.
    """
    value = col("value")
    row_count = col("rows")
    total = col("total")
    contingency_table = with_running_aggregates(
        checkpoint_eagerly(_build_contingency_table(sliced)),
        _GROUP_KEYS,
        ["value"],
        magnitude_block(value),
        rows_below=sum_preceding(row_count),
        total=sum_over_group(row_count),
        value_total=sum_over_group(value * row_count),
        **{f"size_{level}": sum_over_group(col(f"at_{level}")) for level in _LEVELS},
    )
    level_sizes = [col(f"size_{level}") for level in _LEVELS]
    mean_level = (
        sum(level * size for level, size in zip(_LEVELS, level_sizes, strict=True))
        / total
    )
    centered = contingency_table.withColumns(
        {
            "mean_level": mean_level,
            **{
                f"rank_{level}": sum(level_sizes[: level - 1])
                + (level_sizes[level - 1] - total) / 2
                for level in _LEVELS
            },
        }
    )
    pearson = _pearson_correlation(
        value - col("value_total") / total,
        [level - col("mean_level") for level in _LEVELS],
    )
    spearman = _pearson_correlation(
        col("rows_below") + (row_count - total) / 2,
        [col(f"rank_{level}") for level in _LEVELS],
    )
    return centered.groupBy(*_GROUP_KEYS).agg(
        F.sum("rows").alias("n"), pearson.alias("pearson"), spearman.alias("spearman")
    )
