"""Units, revenue, margin and promotion lift by brand, from sellers' daily sales reports.

Reports are deduplicated to one per advert and day before any window function runs, so an advert's
window partition is bounded by the number of days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    last,
    min_by,
    struct,
    try_divide,
    when,
)

from shelfscope.functions.links import item_of
from shelfscope.functions.times import week_of
from shelfscope.functions.words import brand_of, brand_or_unknown, brand_text
from shelfscope.operators.sightings import advert_history_window
from shelfscope.rules import BrandDictionary
from shelfscope.scaling.groups import (
    keep_latest_per_key,
    find_hot_keys_from_counts,
    lookup,
    repartition_by_key,
)
from shelfscope.sources.scratch import materialize_to_scratch

_SALES_DAY_KEYS = ("item", "sold_on")
_REPORT_COLUMNS = ("sale_id", *_SALES_DAY_KEYS, "units", "price", "unit_cost")

# Minimum discount percentage for each band, largest first.
_DISCOUNT_BANDS = {"20+": 20, "10-20": 10, "5-10": 5}


def _rejection_reason() -> Column:
    """Return the reason for a report's first failed validation check, or null if it is valid."""
    checks = {
        "no_item": col("item") != "",
        "bad_units": col("units") >= 0,
        "bad_price": col("price") > 0,
        "bad_cost": col("unit_cost") > 0,
    }
    return coalesce(
        *(
            when(~is_valid.eqNullSafe(True), reason)
            for reason, is_valid in checks.items()
        )
    )


def _margin() -> Column:
    return col("units") * (col("price") - col("unit_cost"))


def sales_days(reports: DataFrame) -> DataFrame:
    """Keep the latest report per advert and day, then drop those that fail validation."""
    repartitioned = repartition_by_key(
        reports.select(*_REPORT_COLUMNS), _SALES_DAY_KEYS
    )
    return keep_latest_per_key(repartitioned, _SALES_DAY_KEYS, ["sale_id"]).filter(
        _rejection_reason().isNull()
    )


def get_rejected_reports(reports: DataFrame) -> DataFrame:
    """Return the reports that ``sales_days`` drops, with a rejection ``reason``.

    The reason is "corrected" if a later report supersedes it, otherwise its first failed check.
    """
    repartitioned = repartition_by_key(
        reports.select("sale_id", *_SALES_DAY_KEYS), _SALES_DAY_KEYS
    )
    daily_counts = repartitioned.groupBy(*_SALES_DAY_KEYS).agg(
        F.max("sale_id").alias("last"), count("*").alias("count")
    )
    duplicate_keys = materialize_to_scratch(daily_counts.filter(col("count") > 1))
    hot_keys = find_hot_keys_from_counts(duplicate_keys, _SALES_DAY_KEYS, "count")
    reason = when(col("sale_id") < col("last"), "corrected").otherwise(
        _rejection_reason()
    )
    joined = lookup(
        reports.select(*_REPORT_COLUMNS),
        duplicate_keys,
        _SALES_DAY_KEYS,
        "left",
        hot_keys,
    )
    return joined.select(*_REPORT_COLUMNS, reason.alias("reason")).filter(
        "reason IS NOT NULL"
    )


def attribute_sales(
    daily_sales: DataFrame,
    raw: DataFrame,
    dictionary: BrandDictionary,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add the ``brand`` and ``seller`` from each advert's latest card on or before the sale date.

    This as-of lookup unions cards with sales and forward-fills in time order to avoid a join. The
    brand is "Unknown" if there is no card or known brand. The sort uses ``num_partitions``
    partitions, defaulting to the session's shuffle partitions.
    """
    cards = raw.select(
        item_of(col("url")).alias("item"),
        col("crawled_at").cast("date").alias("sold_on"),
        "crawled_at",
        "line_id",
        struct(brand_of(brand_text(), dictionary).alias("brand"), "seller").alias(
            "card"
        ),
    )
    daily_cards = keep_latest_per_key(
        cards.filter(col("item") != ""), _SALES_DAY_KEYS, ["crawled_at", "line_id"]
    )
    combined = daily_sales.unionByName(
        daily_cards.select(*_SALES_DAY_KEYS, "card"), allowMissingColumns=True
    )
    if num_partitions:
        combined = combined.repartition(num_partitions, "item")
    cards_first_window = Window.partitionBy("item").orderBy(
        "sold_on", asc_nulls_first("sale_id")
    )
    forward_filled = combined.withColumn(
        "card", last("card", ignorenulls=True).over(cards_first_window)
    )
    brand = brand_or_unknown(col("card.brand")).alias("brand")
    return forward_filled.filter("sale_id IS NOT NULL").select(
        *daily_sales.columns, brand, "card.seller"
    )


def aggregate_weekly_brand_sales(attributed_sales: DataFrame) -> DataFrame:
    """Aggregate advert and seller counts, units, revenue, margin and revenue share by week and brand."""
    advert_keys = ("week", "brand", "item", "seller")
    with_week = attributed_sales.withColumn("week", week_of(col("sold_on")))
    weekly = repartition_by_key(with_week, advert_keys).groupBy(*advert_keys)
    units = col("units")
    metrics = {"units": units, "revenue": units * col("price"), "margin": _margin()}
    advert_totals = weekly.agg(
        *(F.sum(value).alias(name) for name, value in metrics.items())
    )
    brand_totals = advert_totals.groupBy("week", "brand").agg(
        count_distinct("item").alias("adverts"),
        count_distinct("seller").alias("sellers"),
        *(F.sum(name).alias(name) for name in metrics),
    )
    weekly_revenue = F.sum("revenue").over(Window.partitionBy("week"))
    return brand_totals.withColumn(
        "revenue_share", try_divide("revenue", weekly_revenue)
    )


def _build_price_periods(attributed_sales: DataFrame) -> DataFrame:
    """Group each advert's consecutive sales days at the same price into periods."""
    cents = F.round(col("price") * 100)
    day_window = advert_history_window("sold_on")
    flagged = attributed_sales.withColumn(
        "changed", ~cents.eqNullSafe(lag(cents).over(day_window))
    )
    with_period = flagged.withColumn("period", count_if("changed").over(day_window))
    return with_period.groupBy("item", "period", cents.alias("cents")).agg(
        min_by("brand", "sold_on").alias("brand"),
        count("*").alias("days"),
        F.sum("units").alias("units"),
        F.sum(_margin()).alias("margin"),
    )


def promotion_lift(attributed_sales: DataFrame) -> DataFrame:
    """Compare promotional units and margin with their baselines, by brand and discount band.

    A promotion is a period priced at least 5% below the advert's previous period. Its baseline is
    the previous period's daily average multiplied by the number of promotion days.
    """

    def lag_one_period(value: Column | str) -> Column:
        return lag(value).over(advert_history_window("period"))

    cents, days = col("cents"), col("days")
    band_exprs = (
        when(100 * cents <= (100 - min_pct) * lag_one_period(cents), band)
        for band, min_pct in _DISCOUNT_BANDS.items()
    )
    baselines = {
        f"baseline_{name}": lag_one_period(col(name) / days) * days
        for name in ("units", "margin")
    }
    periods = _build_price_periods(attributed_sales).withColumns(
        {"depth": coalesce(*band_exprs), **baselines}
    )
    metric_cols = ("units", "baseline_units", "margin", "baseline_margin")
    return (
        periods.filter("depth IS NOT NULL")
        .groupBy("brand", "depth")
        .agg(
            count("*").alias("promotions"),
            F.sum(days).alias("promotion_days"),
            *(F.sum(name).alias(name) for name in metric_cols),
        )
        .withColumn("lift", try_divide("units", "baseline_units"))
    )
