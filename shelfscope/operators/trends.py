"""Daily and weekly market trends. Every function takes listing observations.

Market-wide windows run on data already aggregated to one row per period and brand or level.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    exp,
    explode,
    lag,
    lead,
    least,
    lit,
    log,
    sequence,
    when,
)

from shelfscope.functions.categories import DEMAND_LEVELS, PRICE_SEGMENTS
from shelfscope.functions.numbers import sales_estimate
from shelfscope.functions.words import brand_of, brand_or_unknown, brand_text
from shelfscope.operators.sightings import (
    lag_one_week,
    get_latest_per_day,
    get_latest_per_week,
    advert_history_window,
)
from shelfscope.rules import BrandDictionary
from shelfscope.scaling.quantiles import compute_group_medians


def _get_weekly_observations(
    observations: DataFrame, dictionary: BrandDictionary
) -> DataFrame:
    brand = brand_or_unknown(brand_of(brand_text(), dictionary))
    return get_latest_per_week(observations, brand.alias("brand"))


def weekly_brand_trend(
    observations: DataFrame, dictionary: BrandDictionary
) -> DataFrame:
    """Compute weekly listing count, market share, median price and price change per brand."""
    group_cols = ["week", "brand"]
    weekly_observations = _get_weekly_observations(observations, dictionary)
    prev_median = lag_one_week(
        "median_price", Window.partitionBy("brand").orderBy("week")
    )
    return compute_group_medians(
        weekly_observations, group_cols, "price", "median_price"
    ).select(
        *group_cols,
        col("rows").alias("item_count"),
        (col("rows") / F.sum("rows").over(Window.partitionBy("week"))).alias("share"),
        "median_price",
        (100 * (col("median_price") / prev_median - 1)).alias("change_pct"),
    )


def matched_price_index(
    observations: DataFrame, dictionary: BrandDictionary
) -> DataFrame:
    """Compute a chained Jevons price index per brand, with a base of 100.

    Each week's ``link`` compares only listings observed in both weeks, so a change in the product
    mix does not affect the index.
    """
    log_price_ratio = log(
        col("price") / lag_one_week("price", advert_history_window("week"))
    )
    weekly_links = (
        _get_weekly_observations(observations, dictionary)
        .withColumn("change", log_price_ratio)
        .groupBy("week", "brand")
        .agg(
            count("change").alias("matched"),
            coalesce(avg("change"), lit(0.0)).alias("log_link"),
        )
    )
    cumulative_log_link = F.sum("log_link").over(
        Window.partitionBy("brand").orderBy("week")
    )
    return weekly_links.select(
        "week",
        "brand",
        "matched",
        exp("log_link").alias("link"),
        (100 * exp(cumulative_log_link)).alias("price_index"),
    )


def _fill_missing_weeks(weekly_counts: DataFrame) -> DataFrame:
    """Fill the gaps between weekly counts with rows of zeros."""
    week, offset = col("week"), col("offset")
    days_to_next = datediff(lead(week).over(Window.orderBy(week)), week)
    count_cols = weekly_counts.drop("week").columns
    return (
        weekly_counts.withColumn("gap", coalesce(days_to_next - 7, lit(0)))
        .withColumn("offset", explode(sequence(lit(0), "gap", lit(7))))
        .select(
            date_add(week, offset).alias("week"),
            *(
                when(offset == 0, col(name)).otherwise(0).alias(name)
                for name in count_cols
            ),
        )
    )


def weekly_item_churn(observations: DataFrame) -> DataFrame:
    """Count listings added, removed or repriced per calendar week, including empty weeks."""
    price = col("price")
    prev_price = col("before")
    with_prev_price = get_latest_per_week(observations).withColumns(
        {
            "is_new": lag("week").over(advert_history_window("week")).isNull(),
            "before": lag_one_week("price", advert_history_window("week")),
        }
    )
    count_exprs = {
        "active": count("*"),
        "first_seen": count_if("is_new"),
        "returned": count_if(~col("is_new") & prev_price.isNull()),
        "cheaper": count_if(price < prev_price),
        "dearer": count_if(price > prev_price),
        "unchanged": count_if(price == prev_price),
    }
    weekly_counts = with_prev_price.groupBy("week").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    retained_count = col("cheaper") + col("dearer") + col("unchanged")
    prev_active_count = lag("active", default=0).over(Window.orderBy("week"))
    return _fill_missing_weeks(weekly_counts).withColumn(
        "gone", prev_active_count - retained_count
    )


def demand_transitions(observations: DataFrame) -> DataFrame:
    """Count demand level transitions between consecutive weeks, and those with a price cut."""
    weekly_observations = get_latest_per_week(observations, "sales_bucket")
    with_sales = weekly_observations.withColumn(
        "sales", sales_estimate(col("sales_bucket"))
    )
    transitions = with_sales.withColumn(
        "to_level", DEMAND_LEVELS.label_for(col("sales"))
    ).select(
        lag_one_week("to_level", advert_history_window("week")).alias("from_level"),
        "to_level",
        (col("price") < lag_one_week("price", advert_history_window("week"))).alias(
            "cheaper"
        ),
    )
    transition_counts = (
        transitions.filter(col("from_level").isNotNull())
        .groupBy("from_level", "to_level")
        .agg(count("*").alias("moves"), count_if("cheaper").alias("with_price_cut"))
    )
    share = col("moves") / F.sum("moves").over(Window.partitionBy("from_level"))
    return transition_counts.select(
        "from_level", "to_level", "moves", share.alias("share"), "with_price_cut"
    )


def market_as_of(observations: DataFrame, forward_fill_days: int = 13) -> DataFrame:
    """Aggregate the listings active at the end of each day, by price segment.

    A listing's last observed price is forward-filled for ``forward_fill_days``, since crawls miss
    cards. Observations are pre-aggregated by validity interval before exploding to daily rows.
    """
    day = col("day")
    day_before_next = date_sub(lead(day).over(advert_history_window("day")), 1)
    validity_intervals = (
        get_latest_per_day(observations)
        .withColumn("until", least(date_add(day, forward_fill_days), day_before_next))
        .groupBy(
            "day", "until", PRICE_SEGMENTS.label_for(col("price")).alias("price_bucket")
        )
        .agg(count("*").alias("items"), F.sum("price").alias("price_sum"))
        .withColumn("until", least("until", F.max(day).over(Window.partitionBy())))
    )
    return (
        validity_intervals.withColumn(
            "age", explode(sequence(lit(0), datediff("until", day)))
        )
        .groupBy(date_add(day, "age").alias("as_of"), "price_bucket")
        .agg(
            F.sum("items").alias("item_count"),
            F.sum(when(col("age") > 0, col("items")).otherwise(0)).alias("carried"),
            (F.sum("price_sum") / F.sum("items")).alias("avg_price"),
        )
    )
