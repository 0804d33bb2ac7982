"""Dashboard summaries: filter options, text insights and brand rankings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    format_string,
    inline,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from shelfscope.functions import display
from shelfscope.functions.categories import (
    DEMAND_LEVELS,
    HIGH_TRACTION_SALES,
    PRICE_SEGMENTS,
    has_high_traction,
)
from shelfscope.functions.numbers import round_mean_for_ranking
from shelfscope.scaling.running import with_global_row_number
from shelfscope.sources.constants import create_literal_df

TOP_RATING = 4.5

# Markdown templates for dashboard insights, formatted with the most frequent value and its count.
INSIGHT_TEMPLATES = {
    "brand": "**%s** dominates the current selection with %s listings.",
    "segment": "The **%s** segment is the most populated, suggesting it's the market's sweet spot.",
    "demand": "**%s** is the most frequent demand level observed.",
    "quality": "Ratings of **%s** go with high demand in %s listings.",
    "none": "No data available for insights.",
}
_INSIGHT_COLUMNS = {
    "brand": "brand",
    "segment": "price_bucket",
    "demand": "demand_level",
}

_SCALES = {"price_bucket": PRICE_SEGMENTS, "demand_level": DEMAND_LEVELS}


def _ordinal_position(dimension: Column, label: Column) -> Column:
    """Return a label's position on its dimension's scale, or null if the dimension has no scale."""
    return coalesce(
        *(
            when(dimension == name, scale.position_of(label))
            for name, scale in _SCALES.items()
        )
    )


def filter_domains(enriched: DataFrame) -> DataFrame:
    """Return each filter's options in display order, with listing counts and price ranges."""
    options = enriched.select(
        lit(1).alias("listings"),
        col("price").alias("amount"),
        "brand",
        *_SCALES,
        lit("all").alias("price"),
    ).unpivot(["listings", "amount"], None, "dimension", "choice")
    static_labels = {name: scale.labels for name, scale in _SCALES.items()} | {
        "price": ("all",)
    }
    static_options = create_literal_df(
        enriched.sparkSession,
        "dimension string, choice string, listings int",
        [
            (name, label, 0)
            for name, labels in static_labels.items()
            for label in labels
        ],
    )
    options = options.unionByName(static_options, allowMissingColumns=True)
    option_stats = options.groupBy("dimension", "choice").agg(
        F.sum("listings").alias("listings"),
        F.min("amount").alias("min_price"),
        F.max("amount").alias("max_price"),
    )
    is_brand = col("dimension") == "brand"
    scale_position = _ordinal_position(col("dimension"), col("choice"))
    position = coalesce(when(is_brand, col("by_name")), scale_position, lit(1)).cast(
        "int"
    )
    return with_global_row_number(
        option_stats, [is_brand.desc(), "dimension", "choice"], "by_name"
    ).select(
        "dimension",
        "choice",
        position.alias("position"),
        "listings",
        "min_price",
        "max_price",
    )


def get_most_frequent_values(sliced: DataFrame) -> DataFrame:
    """Return the most frequent brand, segment and demand level, or one "none" row if empty.

    Ties resolve to the first brand by name, the cheaper segment and the lower demand level.
    """
    dimension_structs = [
        struct(
            lit(ordinal).alias("ordinal"),
            lit(kind).alias("kind"),
            lit(column).alias("dimension"),
            col(column).alias("top_value"),
            lit(1).alias("listings"),
        )
        for ordinal, (kind, column) in enumerate(_INSIGHT_COLUMNS.items(), start=1)
    ]
    # The placeholder ranks below every brand, so it is only returned when there are no listings.
    placeholder = create_literal_df(
        sliced.sparkSession, "ordinal int, kind string, listings int", [(1, "none", 0)]
    )
    counts = (
        sliced.select(inline(array(*dimension_structs)))
        .unionByName(placeholder, allowMissingColumns=True)
        .groupBy("ordinal", "kind", "dimension", "top_value")
        .agg(F.sum("listings").alias("listings"))
    )
    scale_position = _ordinal_position(col("dimension"), col("top_value"))
    sort_key = struct(-col("listings"), scale_position, "top_value")
    top_row = min_by(struct("kind", "top_value", "listings"), sort_key)
    return (
        counts.groupBy("ordinal")
        .agg(top_row.alias("leader"))
        .select("ordinal", "leader.*")
    )


def market_insights(sliced: DataFrame, with_quality: bool = False) -> DataFrame:
    """Format the most frequent values as sentences, or one no-data sentence for an empty slice.

    ``with_quality`` appends a quality insight if any listing is both top-rated and in high demand.
    """
    insights = get_most_frequent_values(sliced)
    if with_quality:
        quality_insight = compute_rating_demand_lift(sliced).agg(
            lit(len(_INSIGHT_COLUMNS) + 1).alias("ordinal"),
            lit("quality").alias("kind"),
            lit(f"{TOP_RATING}+").alias("top_value"),
            F.sum("cluster_size").alias("listings"),
        )
        insights = insights.unionByName(quality_insight.filter(col("listings") > 0))
    sentences = [
        when(col("kind") == kind, format_string(template, "top_value", "listings"))
        for kind, template in INSIGHT_TEMPLATES.items()
    ]
    return insights.withColumn("sentence", coalesce(*sentences))


def brand_league(sliced: DataFrame) -> DataFrame:
    """Compute per-brand counts, average price, rating and discount, and high-traction percentage.

    Brands are ranked by listing count, then price, then name. A stored table may contain any
    number of brands outside the dictionary, so the ranking avoids a single-partition sort.
    """
    is_high_traction = has_high_traction(col("sales_estimate"))
    brand_stats = sliced.groupBy("brand").agg(
        count("*").alias("total_listings"),
        avg("price").alias("avg_price"),
        avg("rating").alias("avg_rating"),
        avg("discount_pct").alias("avg_discount"),
        (100 * count_if(is_high_traction) / count("*")).alias("high_traction_share"),
    )
    price_desc = round_mean_for_ranking(col("avg_price")).desc()
    ranked = with_global_row_number(
        brand_stats, [desc("total_listings"), price_desc, "brand"], "position"
    )
    return ranked.select("brand", col("position").cast("int"), *brand_stats.columns[1:])


def with_ranking_display_columns(ranking: DataFrame) -> DataFrame:
    """Add formatted display columns for the metrics present in the ranking."""
    display_cols = {
        "avg_price": display.format_money("avg_price", 2).alias("price_text"),
        "avg_rating": display.format_rating("avg_rating").alias("rating_text"),
        "avg_discount": display.format_percent("avg_discount").alias("discount_text"),
        "high_traction_share": display.format_percent("high_traction_share").alias(
            "traction_text"
        ),
    }
    return ranking.select(
        "*", *(display_cols[name] for name in ranking.columns if name in display_cols)
    )


def compute_rating_demand_lift(
    sliced: DataFrame,
    min_rating: float = TOP_RATING,
    min_sales: int = HIGH_TRACTION_SALES,
) -> DataFrame:
    """Compute the count and lift of listings that are both top-rated and in high demand, per brand.

    A ``lift`` above 1 means that the two co-occur more often than expected under independence.
    """
    is_top_rated = col("rating") >= min_rating
    is_high_traction = col("sales_estimate") >= min_sales
    brand_stats = sliced.groupBy("brand").agg(
        count("*").alias("listings"),
        count_if(is_top_rated).alias("top_rated"),
        count_if(is_high_traction).alias("high_traction"),
        count_if(is_top_rated & is_high_traction).alias("cluster_size"),
    )
    observed = col("cluster_size").cast("double") * col("listings")
    expected = col("top_rated").cast("double") * col("high_traction")
    return brand_stats.withColumns(
        {"has_cluster": col("cluster_size") > 0, "lift": try_divide(observed, expected)}
    )
