"""Enrich cleaned listings with analytic columns and apply the dashboard filters."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from shelfscope.functions.categories import DEMAND_LEVELS, PRICE_SEGMENTS
from shelfscope.functions.numbers import clip, sales_estimate
from shelfscope.functions.words import brand_or_unknown
from shelfscope.rules import UNKNOWN_BRAND
from shelfscope.scaling.rows import with_columns_once
from shelfscope.schemas import require_columns

# Maps stored numeric columns to their analytic column names.
_ANALYTIC_COLUMN_MAP = {
    "new_money": "price",
    "old_money": "old_price",
    "reviews_rating_number": "rating",
}
_REQUIRED_COLUMNS = ("brand", "sales_bucket", *_ANALYTIC_COLUMN_MAP)
_MAX_RATING = 5.0


def enrich(listings: DataFrame) -> DataFrame:
    """Add row-level price, rating, segment, demand and discount columns to cleaned listings.

    Ratings are clipped to 0..5 and null brands are labeled as unknown. ``discount_pct`` is
    clipped to 0..100 and defaults to 0 when undefined.

    Raises:
        ValueError: If required columns are missing. The message lists each one.
    """
    require_columns(listings, _REQUIRED_COLUMNS)
    numeric_cols = {
        new: col(old).try_cast("double") for old, new in _ANALYTIC_COLUMN_MAP.items()
    }
    price = col("price")
    old_price = col("old_price")
    discount = old_price - price
    discount_pct = clip(100 * discount / old_price, 0.0, 100.0)
    sales = sales_estimate(col("sales_bucket").cast("string"))
    return (
        listings.withColumns(numeric_cols)
        .withColumns(
            {
                "brand": brand_or_unknown(col("brand")),
                "rating": clip(col("rating"), 0.0, _MAX_RATING),
                "price_bucket": PRICE_SEGMENTS.label_for(price),
                "sales_estimate": sales,
            }
        )
        .withColumns(
            {
                "demand_level": DEMAND_LEVELS.label_for(col("sales_estimate")),
                "discount_amount": when(discount < 0, 0.0).otherwise(discount),
                "discount_pct": coalesce(when(old_price > 0, discount_pct), lit(0.0)),
            }
        )
    )


@dataclass(frozen=True)
class MarketFilter:
    """Dashboard filter criteria. ``None`` disables a filter; an empty collection matches nothing.

    Bounds are inclusive. Listings with a null price or rating are always excluded, even when no
    filter is set.
    """

    brands: Collection[str] | None = None
    price_min: float | None = None
    price_max: float | None = None
    demand_levels: Collection[str] | None = None
    min_rating: float | None = None
    excluded_brands: Collection[str] = ()


WHOLE_MARKET = MarketFilter()


def _has_brand(brands: Collection[str]) -> Column:
    """Check whether the stored brand is in ``brands``. Never null, so it is safe to negate."""
    brand = col("brand")
    is_match = brand.isin(list(brands))
    return (
        (is_match | brand.isNull())
        if UNKNOWN_BRAND in brands
        else (is_match & brand.isNotNull())
    )


def _build_pushdown_predicate(market_filter: MarketFilter) -> Column:
    """Build a predicate on stored columns for pushdown, covering all filters but demand level."""
    price = col("new_money").try_cast("double")
    rating = col("reviews_rating_number").try_cast("double")
    predicate = price.isNotNull() & rating.isNotNull()
    if market_filter.price_min is not None:
        predicate &= price >= market_filter.price_min
    if market_filter.price_max is not None:
        predicate &= price <= market_filter.price_max
    # Ratings are clipped later, so all meet a minimum of 0 and none meet one above _MAX_RATING.
    if market_filter.min_rating is not None and market_filter.min_rating > 0:
        predicate &= (rating >= market_filter.min_rating) & lit(
            market_filter.min_rating <= _MAX_RATING
        )
    if market_filter.brands is not None:
        predicate &= _has_brand(market_filter.brands)
    if market_filter.excluded_brands:
        predicate &= ~_has_brand(market_filter.excluded_brands)
    return predicate


def get_market_slice(
    listings: DataFrame, market_filter: MarketFilter = WHOLE_MARKET
) -> DataFrame:
    """Return the enriched listings matching the filter, used as input to every dashboard table."""
    require_columns(listings, _REQUIRED_COLUMNS)
    sliced = enrich(listings.filter(_build_pushdown_predicate(market_filter)))
    if market_filter.demand_levels is None:
        return sliced
    matches_demand = col("demand_level").isin(list(market_filter.demand_levels))
    return (
        with_columns_once(sliced, {"_wanted": matches_demand})
        .filter("_wanted")
        .drop("_wanted")
    )


def explorer_rows(sliced: DataFrame) -> DataFrame:
    """Drop the stored numeric columns that duplicate analytic columns in the explorer view."""
    return sliced.drop(*_ANALYTIC_COLUMN_MAP)
