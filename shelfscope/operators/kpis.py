"""Compute the five executive KPIs for a market slice, the filter cube and saved filters.

All three use the same additive aggregates, so listings are pre-aggregated before rows fan out
across subtotals or filters.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    floor,
    greatest,
    lit,
    try_divide,
    when,
)

from shelfscope.functions import display
from shelfscope.functions.categories import DEMAND_LEVELS, has_high_traction
from shelfscope.scaling.groups import salted_lookup
from shelfscope.scaling.running import with_range_bucket

KPI_NAMES = (
    "total_listings",
    "avg_price",
    "avg_rating",
    "pct_discounted",
    "high_traction_count",
)

_SPAN_KEYS = ("brand", "demand_level", "width", "span")


def _additive_aggregates() -> dict[str, Column]:
    """Return listing aggregates that can be summed across any set of cells."""
    price, rating = (when(col(name) > 0, col(name)) for name in ("price", "rating"))
    return {
        "listings": count("*"),
        "priced": count(price),
        "price_sum": F.sum(price),
        "rated": count(rating),
        "rating_sum": F.sum(rating),
        "discounted": count_if(col("discount_pct") > 0),
        "high_traction": count_if(has_high_traction(col("sales_estimate"))),
    }


def _aggregate_cells(sliced: DataFrame, *keys: str, **extra_aggs: Column) -> DataFrame:
    return sliced.groupBy(*keys).agg(
        *(
            agg.alias(name)
            for name, agg in (_additive_aggregates() | extra_aggs).items()
        )
    )


def _kpi_rollup_aggregates() -> list[Column]:
    """Return the expressions that roll up pre-aggregated cells into the five KPIs."""
    totals = {name: coalesce(F.sum(name), lit(0)) for name in _additive_aggregates()}
    kpis = (
        totals["listings"],
        totals["price_sum"] / greatest(totals["priced"], lit(1)),
        totals["rating_sum"] / greatest(totals["rated"], lit(1)),
        try_divide(100 * totals["discounted"], totals["listings"]),
        totals["high_traction"],
    )
    return [kpi.alias(name) for name, kpi in zip(KPI_NAMES, kpis, strict=True)]


def market_kpis(sliced: DataFrame) -> DataFrame:
    """Return a single row of KPIs, as both numeric values and display strings.

    Averages exclude zeros, which mean "unpriced" or "unrated", and are 0 if no values remain.
    ``pct_discounted`` is null for an empty slice.
    """
    return (
        _aggregate_cells(sliced)
        .agg(*_kpi_rollup_aggregates())
        .withColumns(
            {
                "listings_text": display.format_count("total_listings"),
                "price_text": display.format_money("avg_price", 0),
                "rating_text": display.format_rating("avg_rating"),
                "discounted_text": display.format_percent("pct_discounted"),
                "traction_text": display.format_count("high_traction_count"),
            }
        )
    )


def kpi_cube(sliced: DataFrame) -> DataFrame:
    """Cube KPIs and distinct sellers by brand, segment and demand level. Null means all values."""
    dimensions = ("brand", "price_bucket", "demand_level")
    total_listings, *other_kpis = _kpi_rollup_aggregates()
    seller_count = count_distinct("seller").alias("sellers")
    cells = _aggregate_cells(sliced, *dimensions, "seller")
    return cells.cube(*dimensions).agg(total_listings, seller_count, *other_kpis)


def _fill_missing_bounds(filters: DataFrame) -> DataFrame:
    """Fill null bounds with infinities. Adding 0.0 normalizes -0.0, which would sort below 0.0."""
    defaults = {"price_min": -math.inf, "price_max": math.inf, "min_rating": -math.inf}
    return filters.withColumns(
        {name: coalesce(name, lit(default)) + 0.0 for name, default in defaults.items()}
    )


def _collect_filter_boundaries(filters: DataFrame) -> tuple[set[float], set[float]]:
    """Collect the price and rating boundaries at which any filter starts or stops matching."""
    bounds = map(collect_set, ("price_min", "price_max", "min_rating"))
    min_prices, max_prices, min_ratings = filters.agg(*bounds).first()
    return {
        *min_prices,
        *(math.nextafter(price, math.inf) for price in max_prices),
    }, set(min_ratings)


def _get_covering_spans(
    filters: DataFrame, price_bounds: set[float], widths: Column
) -> DataFrame:
    """Decompose each filter's price range into the fewest spans, per brand and demand level.

    A span is a dyadic interval: ``width`` buckets starting at a multiple of that width. A null
    brand matches any brand.
    """
    for bound_col, bucket_col in (("price_min", "first"), ("price_max", "last")):
        filters = with_range_bucket(filters, bound_col, price_bounds, bucket_col)
    width = col("width")
    start = ceil(col("first") / width)
    end = floor((col("last") + 1) / width)
    # Spans in [start, end) are within range. All but these two are covered by a wider span.
    edge_spans = array(when(start % 2 == 1, start), when(end % 2 == 1, end - 1))
    spans = filters.withColumn("width", explode(widths)).filter(start < end)
    levels = coalesce("demand_levels", lit(list(DEMAND_LEVELS.labels)))
    return (
        spans.withColumn("span", explode(array_compact(edge_spans)))
        .withColumn("brand", explode_outer(array_distinct("brands")))
        .filter(col("brands").isNull() | col("brand").isNotNull())
        .withColumn("demand_level", explode(array_distinct(levels)))
        .select("filter_id", "min_rating", *_SPAN_KEYS)
    )


def saved_filter_kpis(sliced: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute the KPIs for every saved filter in a single pass over the unfiltered slice.

    Prices and ratings are bucketed on the filters' distinct bounds, so no filter splits a bucket.
    Listings are aggregated per bucket, and price buckets are rolled up into spans of 1, 2, 4, ...
    buckets. Each price range decomposes into a few spans, which are matched with an equi-join.
    This avoids joining a filter to every bucket in its range, and the query plan is the same for
    any number of filters.
    """
    bounded_filters = _fill_missing_bounds(filters)
    price_bounds, rating_bounds = _collect_filter_boundaries(bounded_filters)
    widths = lit([1 << bit for bit in range((len(price_bounds) + 2).bit_length())])
    bucketed = sliced.withColumns(
        {name: col(name) + 0.0 for name in ("price", "rating")}
    )
    bucketed = with_range_bucket(
        with_range_bucket(bucketed, "price", price_bounds, "band"),
        "rating",
        rating_bounds,
        "stars",
    )
    span_totals = (
        _aggregate_cells(
            bucketed, "brand", "demand_level", "band", "stars", rating=F.min("rating")
        )
        .withColumn("brand", explode(array("brand", lit(None))))
        .withColumn("width", explode(widths))
        .withColumn("span", floor(col("band") / col("width")))
        .groupBy(*_SPAN_KEYS, "stars")
        .agg(
            *(F.sum(name).alias(name) for name in _additive_aggregates()),
            F.min("rating").alias("rating")
        )
    )
    joined = salted_lookup(
        _get_covering_spans(bounded_filters, price_bounds, widths),
        span_totals,
        _SPAN_KEYS,
    )
    matched = joined.filter(col("rating") >= col("min_rating"))
    all_filters = matched.unionByName(
        filters.select("filter_id"), allowMissingColumns=True
    )
    return all_filters.groupBy("filter_id").agg(*_kpi_rollup_aggregates())
