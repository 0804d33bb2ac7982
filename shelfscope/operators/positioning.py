"""Competitive positioning of listings, computed with ordered aggregates instead of self-joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    getbit,
    inline,
    lit,
    shiftright,
    struct,
    when,
)

from shelfscope.scaling.groups import lookup, salted_lookup
from shelfscope.scaling.running import (
    magnitude_block,
    max_preceding,
    min_following,
    with_running_aggregates,
)
from shelfscope.sources.scratch import checkpoint_eagerly, materialize_to_scratch

_PRICE_POINT_KEYS = ("demand_level", "cents")


def _filter_non_dominated(points: DataFrame) -> DataFrame:
    """Return the points that are not dominated by another point in the same ``scope``.

    Each point is the lowest price for one rating and sales estimate. A higher sales estimate
    shares a binary prefix with a lower one, followed by a 1 where the lower has a 0. Dominance can
    therefore be checked once per bit among points with the same prefix, comparing only rating and
    price. One additional comparison covers points with equal sales.
    """
    sales = col("sales_estimate")
    num_bits = (points.agg(F.max(sales)).first()[0] or 0).bit_length()

    def build_comparison(
        bit: int, can_dominate: Column, can_be_dominated: Column
    ) -> Column:
        group_key = struct(
            lit(bit).alias("bit"), shiftright(sales, bit + 1).alias("prefix")
        )
        return struct(
            group_key.alias("arena"),
            can_dominate.alias("attacks"),
            can_be_dominated.alias("defends"),
        )

    comparisons = [build_comparison(-1, lit(True), lit(True))]
    for bit in range(num_bits):
        is_set = getbit(sales, lit(bit)) == 1
        comparisons.append(build_comparison(bit, is_set, ~is_set))

    compared = with_running_aggregates(
        points.select("*", inline(array(*comparisons))),
        ["scope", "arena"],
        ["rating", "attacks"],
        magnitude_block(col("rating")),
        best_attack=min_following(when(col("attacks"), col("price"))),
    )
    is_dominated = col("defends") & (col("best_attack") <= col("price"))
    domination_counts = compared.groupBy(*points.columns).agg(
        count_if(is_dominated).alias("defeats")
    )
    return domination_counts.filter(col("defeats") == 0).drop("defeats")


def best_value_frontier(enriched: DataFrame) -> DataFrame:
    """Return each brand's Pareto-optimal listings among those with a positive price and rating.

    One listing dominates another if it is no worse in price, rating and sales, and better in at
    least one. ``market_best`` flags listings that are also Pareto-optimal across all brands.
    """
    metric_cols = ["price", "rating", "sales_estimate"]
    listings = enriched.filter((col("price") > 0) & (col("rating") > 0))
    points = checkpoint_eagerly(
        listings.select(explode(array("brand", lit(None))).alias("scope"), *metric_cols)
        .groupBy("scope", "rating", "sales_estimate")
        .agg(F.min("price").alias("price"))
    )
    frontier = materialize_to_scratch(
        _filter_non_dominated(points).withColumnRenamed("scope", "brand")
    )
    market_frontier = frontier.filter(col("brand").isNull()).select(
        *metric_cols, lit(True).alias("best")
    )
    frontier_listings = lookup(listings, frontier, ["brand", *metric_cols], "left_semi")
    return lookup(frontier_listings, market_frontier, metric_cols, "left").select(
        "listing_id",
        "brand",
        *metric_cols,
        col("best").isNotNull().alias("market_best"),
    )


def _aggregate_price_points(listings: DataFrame) -> DataFrame:
    """Aggregate listings to one row per demand level and price in cents.

    The ``here`` struct holds the ``first`` listing and a ``second`` from another brand, if any.
    """
    brand_listings = listings.groupBy(*_PRICE_POINT_KEYS, "brand", "price").agg(
        F.min("listing_id").alias("listing_id")
    )
    offer = struct("cents", "price", "listing_id", "brand")
    first_listings = brand_listings.groupBy(*_PRICE_POINT_KEYS).agg(
        F.min(offer).alias("first")
    )
    return (
        lookup(brand_listings, first_listings, _PRICE_POINT_KEYS)
        .groupBy(*_PRICE_POINT_KEYS, "first")
        .agg(F.min(when(col("brand") != col("first.brand"), offer)).alias("second"))
        .select(*_PRICE_POINT_KEYS, struct("first", "second").alias("here"))
    )


def _first_other_brand_listing(brand: Column, price_point_col: str) -> Column:
    """Return a price point's first listing from another brand, or null if there is none."""
    first = col(f"{price_point_col}.first")
    second = col(f"{price_point_col}.second")
    return when(first["brand"] != brand, first).otherwise(second)


def _fill_from_adjacent_prices(
    price_points: DataFrame, forward_fill_col: str, backward_fill_col: str
) -> DataFrame:
    """Add the nearest non-null values from lower (``from_below``) and higher (``from_above``) prices."""
    return with_running_aggregates(
        checkpoint_eagerly(price_points),
        ["demand_level"],
        ["cents"],
        magnitude_block(col("cents")),
        from_below=max_preceding(col(forward_fill_col)),
        from_above=min_following(col(backward_fill_col)),
    )


def _with_nearest_competitor(price_points: DataFrame) -> DataFrame:
    """Add ``nearby``, the closest competitor listing at another price point.

    A competitor is any brand other than that of this price point's first listing. The closest one
    is at a boundary of the run of price points exclusive to that brand, so one ordered pass finds
    the boundaries and a second propagates them across each run.
    """
    first_brand = col("here.first.brand")
    boundaries = _fill_from_adjacent_prices(price_points, "here", "here").select(
        *price_points.columns,
        _first_other_brand_listing(first_brand, "from_below").alias("lower"),
        _first_other_brand_listing(first_brand, "from_above").alias("upper"),
    )
    lower = coalesce("lower", "from_below")
    upper = coalesce("upper", "from_above")
    upper_is_nearer = upper["cents"] - col("cents") < col("cents") - lower["cents"]
    nearest = when(lower.isNull() | upper_is_nearer, upper).otherwise(lower)
    return _fill_from_adjacent_prices(boundaries, "lower", "upper").select(
        *price_points.columns, nearest.alias("nearby")
    )


def nearest_rival_listing(enriched: DataFrame) -> DataFrame:
    """Match each priced listing to the closest-priced one of another brand at its demand level.

    Prices are compared in whole cents; ties go to the lower price and then the lower id. The
    search runs on one row per demand level and price, however many listings share it.
    """
    price = col("price")
    listings = enriched.filter(price > 0).select(
        "listing_id",
        "brand",
        "demand_level",
        "price",
        F.round(price * 100).alias("cents"),
    )
    price_points = _with_nearest_competitor(_aggregate_price_points(listings))
    competitor = coalesce(_first_other_brand_listing(col("brand"), "here"), "nearby")
    return salted_lookup(listings, price_points, _PRICE_POINT_KEYS).select(
        "listing_id",
        "demand_level",
        "price",
        competitor["listing_id"].alias("rival_id"),
        competitor["brand"].alias("rival_brand"),
        competitor["price"].alias("rival_price"),
    )
