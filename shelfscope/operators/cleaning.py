"""Clean raw product cards into listings, with one typed row per laptop offer."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from shelfscope.functions.numbers import parse_price, parse_rating
from shelfscope.functions.times import timestamp_ntz_literal
from shelfscope.functions.words import brand_of, brand_text, has_term
from shelfscope.rules import DEFAULT_RULES, CleaningRules
from shelfscope.scaling.groups import keep_latest_per_key
from shelfscope.scaling.rows import with_columns_once
from shelfscope.schemas import (
    CARD_FIELDS,
    CLEAN_LISTING_SCHEMA,
    OFFER_KEY,
    require_columns,
)

REQUIRED_FIELDS = ("name", "new_money", "old_money", "reviews_rating_number")

# Line ids only order rows within a file; file names determine crawl order.
ARRIVAL_ORDER = ("source_file", "line_id")


def conform_schema(raw: DataFrame) -> DataFrame:
    """Conform cards from any crawl schema to include all eight string fields and ``source_file``.

    ``title`` is a fallback for ``name``, and missing optional columns are filled with null.

    Raises:
        ValueError: if any of ``REQUIRED_FIELDS`` is missing.
    """
    if "title" in raw.columns:
        title_cols = [column for column in ("name", "title") if column in raw.columns]
        raw = raw.withColumn("name", coalesce(*title_cols)).drop("title")
    require_columns(raw, REQUIRED_FIELDS)
    return raw.withColumns(
        {
            field: (col(field) if field in raw.columns else lit(None)).cast("string")
            for field in (*CARD_FIELDS, "source_file")
        }
    )


def repair_prices(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Parse both price columns and ensure the old price is never below the current price.

    A missing current price falls back to the old, strikethrough price (``used_fallback``). An old
    price that is missing, an instalment amount or below the current price is replaced with the
    current price (``old_healed``).
    """
    parsed = with_columns_once(
        raw, {field: parse_price(col(field)) for field in ("old_money", "new_money")}
    )
    old_price = col("old_money")
    new_price = col("new_money")
    price = coalesce(new_price, old_price)
    repaired_old_price = when(
        (old_price >= rules.old_price_floor) & (old_price >= price), old_price
    ).otherwise(price)
    return parsed.withColumns(
        {
            "old_money": repaired_old_price,
            "new_money": price,
            "used_fallback": new_price.isNull() & old_price.isNotNull(),
            "old_healed": ~repaired_old_price.eqNullSafe(old_price),
        }
    )


def with_offer_key(raw: DataFrame, rules: CleaningRules) -> DataFrame:
    """Resolve the brand and repair the prices so that ``OFFER_KEY`` identifies an offer."""
    repaired = repair_prices(conform_schema(raw), rules).drop(
        "used_fallback", "old_healed"
    )
    return with_columns_once(
        repaired, {"brand": brand_of(brand_text(), rules.brand_keywords)}
    )


def rejection_reason(rules: CleaningRules) -> Column:
    """Return the first rule violated by a row from ``with_offer_key``, or null if it is valid."""
    name, price = col("name"), col("new_money")
    return (
        when(name.isNull(), "no_title")
        .when(has_term(name, rules.noise_terms), "accessory")
        .when(price.isNull(), "no_price")
        .when(price < rules.price_min, "price_low")
        .when(price > rules.price_max, "price_high")
        .when(col("brand").isNull(), "unknown_brand")
    )


def _cast_offer_columns(offers: DataFrame) -> DataFrame:
    rating = coalesce(parse_rating(col("reviews_rating_number")), lit(0.0))
    return offers.withColumn("reviews_rating_number", rating).withColumnRenamed(
        "url", "_source"
    )


def validate_offers(
    raw: DataFrame, rules: CleaningRules, line_order: Sequence[str]
) -> DataFrame:
    """Return the latest record per offer, typed, with a rejection ``reason`` (null if valid).

    Unlike ``clean_offers``, this shuffles all invalid cards too, so that each stage can be counted.
    """
    order_cols = ["source_file", *line_order]
    offers = keep_latest_per_key(
        with_offer_key(raw, rules).select(*CARD_FIELDS, *order_cols),
        OFFER_KEY,
        order_cols,
    )
    return _cast_offer_columns(
        offers.drop(*line_order).withColumn("reason", rejection_reason(rules))
    )


def clean_offers(
    raw: DataFrame,
    rules: CleaningRules,
    line_order: Sequence[str] = ("line_id",),
    within: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Return the latest record per valid offer, typed, with aggregates over the offer's cards.

    The rules depend only on the offer key, so their order does not affect the result. Cheap filters
    run before the shuffle, and the expensive title search runs after it, once per offer.
    """
    prefiltered = with_offer_key(raw, rules).filter(
        col("name").isNotNull()
        & col("new_money").between(rules.price_min, rules.price_max)
        & col("brand").isNotNull()
    )
    order_cols = ["source_file", *line_order]
    excluded_cols = set(prefiltered.columns) - {*within, *CARD_FIELDS, *order_cols}
    offers = keep_latest_per_key(
        prefiltered,
        [*within, *OFFER_KEY],
        order_cols,
        without=excluded_cols,
        **aggregates,
    )
    flagged = with_columns_once(
        offers, {"_accessory": has_term(col("name"), rules.noise_terms)}
    )
    return _cast_offer_columns(flagged.filter(~col("_accessory")).drop("_accessory"))


def to_clean_schema(
    offers: DataFrame, run_time: datetime | None, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Project offers onto the clean listing schema with one load timestamp, defaulting to now."""
    timestamped = offers.withColumn(
        "_datetime", timestamp_ntz_literal(run_time or datetime.now())
    )
    return timestamped.select(*CLEAN_LISTING_SCHEMA.names, *extra_cols)


def clean_listings(
    raw: DataFrame,
    rules: CleaningRules = DEFAULT_RULES,
    run_time: datetime | None = None,
    line_order: Sequence[str] = ("line_id",),
    within: Sequence[str] = (),
) -> DataFrame:
    """Clean raw cards with a single shuffle.

    Args:
        raw: cards with string fields, plus the ``line_order`` columns.
        rules: keyword lists and price limits.
        run_time: the value of ``_datetime``; defaults to now.
        line_order: the columns that order cards within a ``source_file``.
        within: extra columns to add to the deduplication key and keep in the output.
    """
    return to_clean_schema(
        clean_offers(raw, rules, line_order, within), run_time, within
    )
