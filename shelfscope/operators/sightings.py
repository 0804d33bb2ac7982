"""Point-in-time observations of advert prices, extracted from raw cards.

Histories are built from observations deduplicated to one per advert and crawl, day or week. An
advert's window therefore holds at most one row per crawl, however often its card was repeated.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, datediff, lag, when

from shelfscope.functions.links import item_of
from shelfscope.functions.numbers import parse_price
from shelfscope.functions.times import week_of
from shelfscope.rules import DEFAULT_RULES, CleaningRules
from shelfscope.scaling.groups import keep_latest_per_key
from shelfscope.scaling.rows import with_columns_once


def filter_priced_cards(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Parse each raw card's current price into ``price`` and keep those within the valid range."""
    parsed = with_columns_once(raw, {"price": parse_price(col("new_money"))})
    return parsed.filter(col("price").between(rules.price_min, rules.price_max))


def extract_observations(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Return the priced cards that link to an advert, with its canonical URL as ``item``."""
    with_item = with_columns_once(
        filter_priced_cards(raw, rules), {"item": item_of(col("url"))}
    )
    return with_item.filter(col("item") != "")


def get_latest_per_crawl(
    observations: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Return the latest observation per advert and crawl, with ``price`` and any ``extra_cols``."""
    projected = observations.select(
        "item", "crawled_at", "line_id", "price", *extra_cols
    )
    return keep_latest_per_key(projected, ["item", "crawled_at"], ["line_id"])


def _get_latest_per_period(
    observations: DataFrame, period_col: str, *extra_cols: Column | str
) -> DataFrame:
    projected = observations.select(
        "item", period_col, "crawled_at", "line_id", "price", *extra_cols
    )
    return keep_latest_per_key(
        projected, ["item", period_col], ["crawled_at", "line_id"]
    )


def get_latest_per_day(observations: DataFrame) -> DataFrame:
    """Return the latest observation per advert and ``day``."""
    return _get_latest_per_period(
        observations.withColumn("day", col("crawled_at").cast("date")), "day"
    )


def get_latest_per_week(
    observations: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Return the latest observation per advert and ``week``, identified by its Monday's date."""
    with_week = observations.withColumn("week", week_of(col("crawled_at")))
    return _get_latest_per_period(with_week, "week", *extra_cols)


def advert_history_window(time_col: str = "crawled_at") -> WindowSpec:
    """Return a window over each advert's deduplicated observations, ordered by ``time_col``."""
    return Window.partitionBy("item").orderBy(time_col)


def lag_one_week(column: str, week_window: WindowSpec) -> Column:
    """Return a column's value in the previous calendar week, or null if that week has no row."""
    is_consecutive = datediff("week", lag("week").over(week_window)) == 7
    return when(is_consecutive, lag(column).over(week_window))
