"""Price comparisons across offers of the same product, identified by exact title."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, when

from shelfscope.scaling.groups import HOT_KEY_ROWS, apply_with_hot_key_isolation
from shelfscope.scaling.quantiles import (
    quantile,
    rank_values,
    value_at_rank,
    with_median,
)

# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_Z = 0.6745


def get_product_offers(listings: DataFrame) -> DataFrame:
    """Return the ``name``, ``seller`` and positive ``price`` of listings that have all three."""
    offers = listings.select("name", "seller", col("new_money").alias("price"))
    has_name_and_seller = col("name").isNotNull() & col("seller").isNotNull()
    return offers.filter(has_name_and_seller & (col("price") > 0))


def get_lowest_price_offers(offers: DataFrame) -> DataFrame:
    """Return each seller's lowest ``price`` for each product."""
    return offers.groupBy("name", "seller").agg(F.min("price").alias("price"))


def _compute_price_spread(offers: DataFrame, hot: bool) -> DataFrame:
    price_counts = (
        get_lowest_price_offers(offers)
        .groupBy("name", "price")
        .agg(count("*").alias("rows"), F.min("seller").alias("seller"))
    )
    min_price = F.min("price")
    max_price = F.max("price")
    return (
        rank_values(price_counts, ["name"], "price", hot)
        .filter(col("group_rows") >= 2)
        .groupBy("name")
        .agg(
            F.sum("rows").alias("sellers"),
            min_price.alias("min_price"),
            quantile("price", 0.5).alias("median_price"),
            max_price.alias("max_price"),
            (100 * (max_price - min_price) / min_price).alias("spread_pct"),
            min_by("seller", "price").alias("cheapest_seller"),
            value_at_rank("price", lit(1)).alias("runner_up_price"),
        )
    )


def product_price_spread(
    listings: DataFrame, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return the price spread and cheapest seller of each product with multiple sellers.

    Only each seller's lowest price counts. Products with more than ``hot_rows`` listings are
    treated as hot keys and distributed across tasks.
    """
    return apply_with_hot_key_isolation(
        get_product_offers(listings), ["name"], _compute_price_spread, hot_rows
    )


def price_outliers(
    listings: DataFrame,
    min_listings: int = 5,
    max_score: float = 3.5,
    min_mad: float = 0.001,
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Return listings whose price is an outlier for their product, using the modified z-score.

    The score is based on the median absolute deviation (``mad``), which is robust to outliers
    (Iglewicz and Hoaglin, 1993). Products with fewer than ``min_listings`` listings or a ``mad``
    below ``min_mad`` are skipped. Products with more than ``hot_rows`` listings are treated as hot
    keys and distributed across tasks.
    """
    priced = listings.select(
        "listing_id", "name", col("new_money").alias("price")
    ).filter(col("name").isNotNull() & (col("price") > 0))
    deviation = col("price") - col("median_price")
    score = when(col("mad") >= min_mad, _MAD_TO_Z * deviation / col("mad"))

    def compute_scores(df: DataFrame, hot: bool) -> DataFrame:
        with_median_price = with_median(df, ["name"], "price", "median_price", hot)
        eligible = with_median_price.filter(col("rows") >= min_listings).drop("rows")
        abs_deviations = eligible.withColumn("gap", F.abs(deviation))
        with_mad = with_median(abs_deviations, ["name"], "gap", "mad", hot)
        return with_mad.select(
            *priced.columns, "median_price", "mad", score.alias("score")
        )

    return apply_with_hot_key_isolation(
        priced, ["name"], compute_scores, hot_rows
    ).filter(F.abs("score") > max_score)
