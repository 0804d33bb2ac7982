"""Seller profiles, market concentration and price indices."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    md5,
    regexp_replace,
    struct,
    trim,
    try_divide,
    unhex,
    when,
)

from shelfscope.functions.categories import has_high_traction
from shelfscope.operators.products import get_product_offers
from shelfscope.scaling.groups import repeated_lookup, salted_lookup
from shelfscope.scaling.quantiles import quantile, rank_values
from shelfscope.sources.scratch import checkpoint_eagerly


def seller_scorecard(enriched: DataFrame) -> DataFrame:
    """Summarize each seller's assortment, top brand, median price, ratings, discounts and traction.

    Zero prices and ratings are excluded from the median and average. Each metric is pre-aggregated
    on a finer key, so large sellers are distributed across tasks.
    """
    listings = enriched.filter(col("seller").isNotNull())
    rating = when(col("rating") > 0, col("rating"))
    partial_aggs = listings.groupBy("seller", "brand", "price").agg(
        count("*").alias("rows"),
        F.sum(rating).alias("rating_sum"),
        count(rating).alias("rated"),
        count_if(col("discount_pct") > 0).alias("discounted"),
        count_if(has_high_traction(col("sales_estimate"))).alias("high_traction"),
    )
    partial_aggs, sums = checkpoint_eagerly(partial_aggs), [
        F.sum(name).alias(name) for name in partial_aggs.columns[3:]
    ]
    by_brand = partial_aggs.groupBy("seller", "brand").agg(*sums)
    profiles = by_brand.groupBy("seller").agg(
        F.sum("rows").alias("listings"),
        count("*").alias("brands"),
        F.min(struct(-col("rows"), "brand"))["brand"].alias("top_brand"),
        try_divide(F.sum("rating_sum"), F.sum("rated")).alias("avg_rating"),
        (100 * F.sum("discounted") / F.sum("rows")).alias("pct_discounted"),
        F.sum("high_traction").alias("high_traction_count"),
    )
    title_counts = listings.groupBy("seller").agg(
        count_distinct("name").alias("titles")
    )
    price_counts = (
        partial_aggs.filter("price > 0")
        .groupBy("seller", "price")
        .agg(F.sum("rows").alias("rows"))
    )
    ranked = rank_values(price_counts, ["seller"], "price")
    median_prices = ranked.groupBy("seller").agg(
        quantile("price", 0.5).alias("median_price")
    )
    return (
        profiles.join(title_counts, "seller")
        .join(median_prices, "seller", "left")
        .select(
            "seller",
            "listings",
            "brands",
            "titles",
            "top_brand",
            "median_price",
            "avg_rating",
            "pct_discounted",
            "high_traction_count",
        )
    )


def get_canonical_seller_names(listings: DataFrame) -> DataFrame:
    """Map each seller name to its most frequent variant, ignoring case and whitespace differences.

    Reports match seller names exactly, so each variant counts as a separate seller. Join listings
    to this table and report on ``canonical_seller`` to count each seller once.
    """
    normalized_name = trim(regexp_replace(lower("seller"), r"(?U)\s+", " "))
    variants = checkpoint_eagerly(
        listings.filter(col("seller").isNotNull())
        .groupBy("seller")
        .agg(count("*").alias("listings"))
        .withColumn("folded", normalized_name)
    )
    canonical_names = variants.groupBy("folded").agg(
        F.min(struct(-col("listings"), "seller"))["seller"].alias("canonical_seller"),
        count("*").alias("spellings"),
        F.sum("listings").alias("total_listings"),
    )
    return salted_lookup(variants, canonical_names, ["folded"]).drop("folded")


def seller_concentration(enriched: DataFrame) -> DataFrame:
    """Compute seller concentration for each brand and price bucket.

    Returns the Herfindahl-Hirschman index, the share of the three largest sellers and the number of
    sellers that account for 80% of listings. Sellers of equal size are grouped into one tier, and
    n listings form at most sqrt(2n) tiers, which avoids sorting individual sellers.
    """
    market_keys = ["brand", "price_bucket"]
    tiers = (
        enriched.filter(col("seller").isNotNull() & col("price").isNotNull())
        .groupBy(*market_keys, "seller")
        .agg(count("*").alias("size"))
        .groupBy(*market_keys, "size")
        .agg(count("*").alias("members"))
    )
    size = col("size")
    seller_count = col("members")
    total = col("total")
    market_window = Window.partitionBy(*market_keys)
    cumulative_window = market_window.orderBy(desc("size"))
    cumulative_tiers = tiers.withColumns(
        {
            "total": F.sum(size * seller_count).over(market_window),
            "larger_sellers": F.sum(seller_count).over(cumulative_window)
            - seller_count,
            "larger_listings": F.sum(size * seller_count).over(cumulative_window)
            - size * seller_count,
        }
    )
    sellers_in_top3 = greatest(lit(0), least(seller_count, 3 - col("larger_sellers")))
    sellers_needed = ceil((4 * total - 5 * col("larger_listings")) / (5 * size))
    return cumulative_tiers.groupBy(*market_keys).agg(
        F.max(total).alias("listings"),
        F.sum(seller_count).alias("sellers"),
        (10000 * F.sum(seller_count * F.pow(size / total, 2))).alias("hhi"),
        (F.sum(sellers_in_top3 * size) / F.max(total)).alias("top3_share"),
        F.sum(greatest(lit(0), least(seller_count, sellers_needed))).alias(
            "sellers_for_80"
        ),
    )


def seller_price_levels(
    listings: DataFrame, num_iterations: int = 10, shrinkage: float = 5
) -> DataFrame:
    """Estimate each seller's price index, adjusted for product mix; 100 is the market level.

    Log prices are decomposed into a product level and a seller effect by alternating least squares.
    ``shrinkage`` acts as that many extra listings at the market level, which regularizes small
    sellers towards 100.
    """
    pairs = checkpoint_eagerly(
        get_product_offers(listings)
        .groupBy(unhex(md5("name")).alias("product"), "seller")
        .agg(count("*").alias("rows"), F.sum(log("price")).alias("log_prices"))
    )
    row_count = col("rows")
    log_price_sum = col("log_prices")
    listing_count = F.sum(row_count).alias("listings")
    level = (F.sum(log_price_sum - row_count * col("effect")) / F.sum(row_count)).alias(
        "level"
    )
    effect = (
        F.sum(log_price_sum - row_count * col("level")) / (F.sum(row_count) + shrinkage)
    ).alias("effect")

    effects = pairs.groupBy("seller").agg(listing_count, lit(0.0).alias("effect"))
    with (
        repeated_lookup(pairs, ["seller"]) as join_on_seller,
        repeated_lookup(pairs, ["product"]) as join_on_product,
    ):
        for _ in range(num_iterations):
            levels = join_on_seller(effects).groupBy("product").agg(level)
            effects = checkpoint_eagerly(
                join_on_product(levels).groupBy("seller").agg(listing_count, effect)
            )
    return effects.select(
        "seller", "listings", (100 * exp("effect")).alias("price_level")
    )
