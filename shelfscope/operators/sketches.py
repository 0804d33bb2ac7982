"""Single-pass estimates over all crawls, using fixed-size mergeable sketches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    lit,
    nullif,
    percentile_approx,
    sequence,
    spark_partition_id,
)

from shelfscope.functions.links import item_of
from shelfscope.functions.numbers import parse_price
from shelfscope.functions.words import brand_of, brand_or_unknown, brand_text
from shelfscope.rules import BrandDictionary
from shelfscope.scaling.rows import with_columns_once

PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# Per-partition sketches are merged into this many intermediate groups before the final merge.
_MERGE_GROUPS = 256


def estimate_price_quantiles(
    raw: DataFrame, dictionary: BrandDictionary, rank_error: float = 0.001
) -> DataFrame:
    """Estimate percentiles of positive prices per brand and overall (null ``brand``).

    Each estimate is an observed price with a relative rank error of at most ``rank_error``.
    """
    prices = with_columns_once(raw, {"price": parse_price(col("new_money"))})
    brand_prices = prices.filter(col("price") > 0).select(
        brand_or_unknown(brand_of(brand_text(), dictionary)).alias("brand"), "price"
    )
    sketch = percentile_approx(
        "price", list(PERCENTILES.values()), math.ceil(1 / rank_error)
    )
    brand_rollup = brand_prices.rollup("brand").agg(
        count("*").alias("n"), sketch.alias("prices")
    )
    percentiles = [
        col("prices")[index].alias(name) for index, name in enumerate(PERCENTILES)
    ]
    return brand_rollup.select("brand", "n", *percentiles)


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate cardinality, merging the sketch with itself so row order does not affect the result."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def estimate_market_reach(
    raw: DataFrame, trailing_days: int = 28, precision: int = 14
) -> DataFrame:
    """Estimate distinct adverts, titles and sellers for each crawl day and its trailing window.

    Each day is sketched once with HyperLogLog (0.8% standard error at the default ``precision``),
    and a trailing window merges the daily sketches instead of rescanning the rows.
    """
    distinct_cols = {
        "item_count": item_of(col("url")),
        "title_count": col("name"),
        "seller_count": col("seller"),
    }
    daily_sketches = raw.groupBy(col("crawled_at").cast("date").alias("day")).agg(
        count("*").alias("rows"),
        *(
            hll_sketch_agg(nullif(value, lit("")), precision).alias(name)
            for name, value in distinct_cols.items()
        ),
    )
    window_estimates = (
        daily_sketches.withColumn(
            "window_days", explode(lit(sorted({1, trailing_days})))
        )
        .withColumn("age", explode(sequence(lit(0), col("window_days") - 1)))
        .groupBy(date_add("day", "age").alias("crawl_date"), "window_days")
        .agg(
            F.min("age").alias("newest"),
            F.sum("rows").alias("row_count"),
            *(
                _estimate_distinct_count(hll_union_agg(name)).alias(name)
                for name in distinct_cols
            ),
        )
    )
    return window_estimates.filter(col("newest") == 0).drop("newest")


def estimate_frequent_sellers(raw: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return sellers appearing in at least ``1 / inverse_support`` of rows, with estimated counts.

    The frequent-items sketch never underestimates, and at this size its error is under a third of
    that threshold. No qualifying seller is missed, and none below half the threshold is returned.
    Using a sketch also avoids a shuffle by seller.
    """
    max_items_tracked = 12 * inverse_support
    partial_sketches = (
        raw.filter(col("seller").isNotNull())
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(seller, {max_items_tracked})").alias(
                "sketch"
            ),
        )
    )
    merged_sketch = partial_sketches.groupBy(lit(True).alias("market")).agg(
        F.sum("rows").alias("total_rows"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    top_sellers = inline(expr(f"approx_top_k_estimate(sketch, {2 * inverse_support})"))
    seller_counts = merged_sketch.select(
        top_sellers.alias("seller", "sightings"), "total_rows"
    )
    return seller_counts.filter(col("sightings") * inverse_support >= col("total_rows"))
