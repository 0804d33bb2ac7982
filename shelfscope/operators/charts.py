"""Datasets for the dashboard's ten charts, each computed from a slice of enriched listings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    broadcast,
    col,
    count,
    count_if,
    desc,
    element_at,
    floor,
    inline,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shelfscope.functions.categories import DEMAND_LEVELS, PRICE_SEGMENTS, BucketScale
from shelfscope.functions.numbers import round_mean_for_ranking
from shelfscope.scaling.groups import lookup
from shelfscope.scaling.quantiles import count_values, quantile, rank_values
from shelfscope.sources.constants import create_literal_df
from shelfscope.sources.scratch import materialize_to_scratch

# Marker sizes of the positioning map, one per demand level.
DEMAND_MARKER_SIZES = (10, 20, 40, 70, 110, 160)

# Prevents floating-point error from making a rating exactly on a box plot fence an outlier.
_FENCE_TOLERANCE = 1e-9


def _count_listings() -> Column:
    return count("*").alias("listings")


def _count_categories(
    sliced: DataFrame, scale: BucketScale, category_col: str
) -> DataFrame:
    """Count listings per category, with 0 for empty categories."""
    zero_rows = [(label, 0) for label in scale.labels]
    zeros = create_literal_df(
        sliced.sparkSession, "label string, listings int", zero_rows
    )
    ones = sliced.select(category_col, lit(1).alias("listings"))
    return (
        ones.union(zeros).groupBy(category_col).agg(F.sum("listings").alias("listings"))
    )


def _rank_top_groups(groups: DataFrame, top_n: int, *order_cols: Column) -> DataFrame:
    """Rank (label, metric) rows and return the top ``top_n`` as (label, position, metric)."""
    label_col, metric_col = groups.columns
    position = row_number().over(Window.orderBy(*order_cols))
    return (
        groups.orderBy(*order_cols)
        .limit(top_n)
        .select(label_col, position.alias("position"), metric_col)
    )


def demand_distribution(sliced: DataFrame) -> DataFrame:
    """Count listings in each of the six demand levels, with the level's ordinal as ``position``."""
    counts = _count_categories(sliced, DEMAND_LEVELS, "demand_level")
    position = DEMAND_LEVELS.position_of(col("demand_level"))
    return counts.select("demand_level", position.alias("position"), "listings")


def price_segment_counts(sliced: DataFrame) -> DataFrame:
    """Rank the three price segments by descending listing count, cheaper first on a tie."""
    counts = _count_categories(sliced, PRICE_SEGMENTS, "price_bucket")
    segment_order = PRICE_SEGMENTS.position_of(col("price_bucket"))
    return _rank_top_groups(
        counts, len(PRICE_SEGMENTS.labels), desc("listings"), segment_order
    )


def price_histogram(sliced: DataFrame, bins: int = 30) -> DataFrame:
    """Count listings in equal-width bins from the minimum to maximum price, including empty bins.

    The maximum price belongs to the last bin. If all prices are equal there is only one bin.
    """
    low, high = sliced.agg(F.min("price"), F.max("price")).first()
    if low is None:
        low, high, bins = 0.0, 0.0, 0
    elif low == high:
        bins = 1
    unclamped_bin = 1 + floor(try_divide(bins * (col("price") - low), lit(high - low)))
    ones = sliced.select(
        least(unclamped_bin, lit(bins)).alias("bin"), lit(1).alias("listings")
    )
    zeros = sliced.sparkSession.range(1, bins + 1, 1, 1).select("id", lit(0))
    counts = ones.union(zeros).groupBy("bin").agg(F.sum("listings").alias("listings"))
    bin_number = col("bin")
    return counts.select(
        bin_number.cast("int"),
        (low + (bin_number - 1) * (high - low) / bins).alias("bin_low"),
        (low + bin_number * (high - low) / bins).alias("bin_high"),
        "listings",
    )


def top_brands_by_price(sliced: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the brands with the highest mean price."""
    avg_prices = sliced.groupBy("brand").agg(avg("price").alias("avg_price"))
    return _rank_top_groups(
        avg_prices, top_n, round_mean_for_ranking(col("avg_price")).desc(), asc("brand")
    )


def brand_market_share(sliced: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the brands with the most listings."""
    return _rank_top_groups(
        sliced.groupBy("brand").agg(_count_listings()),
        top_n,
        desc("listings"),
        asc("brand"),
    )


def top_brand_listings(sliced: DataFrame, top_n: int = 10) -> DataFrame:
    """Filter to the top brands by listing count. Only those ``top_n`` names are broadcast."""
    top_brands = brand_market_share(sliced, top_n).select("brand")
    return sliced.join(broadcast(top_brands), "brand", "left_semi").select(
        *sliced.columns
    )


def brand_vs_demand(sliced: DataFrame, top_n: int = 10) -> DataFrame:
    """Count listings per demand level for the most listed brands, omitting empty levels."""
    level_counts = [
        struct(
            lit(level).alias("demand_level"),
            count_if(col("demand_level") == level).alias("listings"),
        )
        for level in DEMAND_LEVELS.labels
    ]
    brand_counts = sliced.groupBy("brand").agg(
        count("*").alias("size"), array(*level_counts).alias("split")
    )
    top_brands = brand_counts.orderBy(desc("size"), "brand").limit(top_n)
    return top_brands.select("brand", inline("split")).filter(col("listings") > 0)


def rating_by_demand(sliced: DataFrame) -> DataFrame:
    """Compute rating box plots per demand level: exact quartiles, 1.5 IQR whiskers and outliers."""
    counts = count_values(sliced, ["demand_level"], "rating")
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    level_quartiles = (
        rank_values(counts, ["demand_level"], "rating")
        .groupBy("demand_level")
        .agg(
            *(
                quantile("rating", fraction).alias(name)
                for name, fraction in quartiles.items()
            )
        )
    )
    rating = col("rating")
    q1 = col("q1")
    q3 = col("q3")
    fence_offset = 1.5 * (q3 - q1) + _FENCE_TOLERANCE
    is_inlier = rating.between(q1 - fence_offset, q3 + fence_offset)
    return (
        lookup(counts, level_quartiles, ["demand_level"])
        .groupBy("demand_level")
        .agg(
            F.sum("rows").alias("listings"),
            *(F.max(name).alias(name) for name in quartiles),
            F.min(when(is_inlier, rating)).alias("whisker_low"),
            F.max(when(is_inlier, rating)).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("rows"))).alias("outliers"),
        )
    )


def discount_by_demand(sliced: DataFrame) -> DataFrame:
    """Compute the mean discount per demand level, counting undiscounted listings as 0."""
    return sliced.groupBy("demand_level").agg(
        avg("discount_pct").alias("avg_discount_pct")
    )


def price_vs_demand(sliced: DataFrame) -> DataFrame:
    """Return distinct strip chart points with the empirical CDF of price per demand level."""
    points = sliced.groupBy("demand_level", "brand", "price").agg(_count_listings())
    price_counts = points.groupBy("demand_level", "price").agg(
        F.sum("listings").alias("rows")
    )
    cumulative_share = (col("rows_below") + col("rows")) / col("group_rows")
    price_cdf = rank_values(price_counts, ["demand_level"], "price").select(
        "demand_level", "price", cumulative_share.alias("share_at_or_below")
    )
    return lookup(points, price_cdf, ["demand_level", "price"])


def market_landscape(sliced: DataFrame) -> DataFrame:
    """Return one positioning map point per listing, with the marker sized by demand level."""
    level_position = DEMAND_LEVELS.position_of(col("demand_level"))
    marker_size = element_at(lit(list(DEMAND_MARKER_SIZES)), level_position).alias(
        "demand_size"
    )
    id_cols = ["listing_id"] if "listing_id" in sliced.columns else []
    return sliced.select(
        *id_cols, "brand", "price", "rating", "demand_level", marker_size
    )


def sample_landscape(
    sliced: DataFrame, per_stratum: int = 200, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample stratified by brand and demand level, with inverse-probability weights.

    Selecting the smallest seeded hashes makes the sample independent of row order. Hashes far
    above the expected cutoff are filtered out before the shuffle (Meng, ICML 2013); the probability
    that this undersamples a stratum is below 1e-30.
    """
    stratum_cols = ["brand", "demand_level"]
    stratum_counts = materialize_to_scratch(
        sliced.groupBy(*stratum_cols).agg(count("*").alias("stratum_size"))
    )
    stratum_size = col("stratum_size")
    sample_key = xxhash64(lit(seed), "listing_id") / 2.0**64 + 0.5
    candidates = lookup(sliced, stratum_counts, stratum_cols).filter(
        sample_key <= (2 * per_stratum + 100) / stratum_size
    )
    rank = row_number().over(
        Window.partitionBy(*stratum_cols).orderBy(sample_key, "listing_id")
    )
    sampled = candidates.withColumn("place", rank).filter(col("place") <= per_stratum)
    weight = stratum_size / least(stratum_size, lit(per_stratum))
    return sampled.select(
        "listing_id",
        *stratum_cols,
        "price",
        "rating",
        stratum_size,
        weight.alias("weight"),
    )
