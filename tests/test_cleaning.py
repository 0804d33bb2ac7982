"""Tests for listing cleaning and dashboard metrics, using hand-computed expected results."""

from collections import Counter
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql.functions import rand

from shelfscope.operators import charts, cleaning_audit, kpis, overview
from shelfscope.operators.cleaning import clean_listings
from shelfscope.operators.enrichment import MarketFilter, enrich, get_market_slice
from shelfscope.plans.quarantine import quarantine_rejected_rows
from shelfscope.rules import BRAND_ALIASES, BRAND_KEYWORDS, DEFAULT_RULES
from shelfscope.schemas import CLEAN_LISTING_SCHEMA
from tests.example_crawls import SURVIVORS, get_card_ids, raw_listings
from tests.support import assert_rows_equal, create_df


@pytest.fixture(scope="module")
def raw(spark):
    return raw_listings(spark)


@pytest.fixture(scope="module")
def listings(spark, raw):
    return create_df(spark, CLEAN_LISTING_SCHEMA, clean_listings(raw).collect())


def test_cleaned_listings_have_expected_derived_columns(listings):
    columns = (
        "_source brand old_price price rating price_bucket demand_level discount_pct"
    )
    assert_rows_equal(
        enrich(listings).select(*columns.split()),
        [
            ("2", "Apple", 10000, 10000, 4.9, "Premium", "1k-5k", 0),
            ("3", "Lenovo", 2000, 2000, 0, "Mid-range", "0-100", 0),
            ("5", "HP", 1000, 1000, 4.5, "Budget", "500-1k", 0),
            ("10", "Asus", 5000, 5000, 4.8, "Premium", "0-100", 0),
            ("12", "Dell", 4000, 3000, 4.7, "Mid-range", "100-500", 25),
            ("13", "Dell", 4000, 3600, 5, "Mid-range", "10k+", 10),
        ],
    )


def test_cleaning_is_independent_of_partitioning_and_row_order(raw):
    assert (
        get_card_ids(clean_listings(raw.orderBy(rand(1)).repartition(5))) == SURVIVORS
    )


def test_rows_in_a_run_share_one_load_timestamp(raw):
    started_at = datetime.now()
    (loaded_at,) = {row["_datetime"] for row in clean_listings(raw).collect()}
    assert started_at <= loaded_at <= datetime.now()


@pytest.mark.parametrize(
    ("changes", "survivors"),
    [
        ({"price_min": 999, "price_max": 3000}, [3, 5, 8, 12]),
        ({"noise_terms": ["capa", "air"]}, [3, 5, 6, 10, 12, 13]),
        (
            {"brand_keywords": (*BRAND_KEYWORDS, *BRAND_ALIASES)},
            [2, 3, 4, 5, 10, 12, 13],
        ),
    ],
)
def test_price_bounds_and_keyword_lists_are_configurable(raw, changes, survivors):
    assert (
        get_card_ids(clean_listings(raw, replace(DEFAULT_RULES, **changes)))
        == survivors
    )


def test_supports_legacy_schema_with_missing_columns_and_title_alias(raw):
    legacy_df = raw.drop("brand", "seller", "sales_bucket", "url").withColumnRenamed(
        "name", "title"
    )
    cleaned_df = clean_listings(legacy_df)

    assert cleaned_df.schema.simpleString() == CLEAN_LISTING_SCHEMA.simpleString()
    assert_rows_equal(
        cleaned_df.filter("brand = 'Dell'").select(
            "new_money", "reviews_rating_number", "seller"
        ),
        [(3000, 4.7, None), (3600, 7, None), (9000, 5, None)],
    )


def test_error_lists_all_missing_columns(raw, listings):
    with pytest.raises(ValueError, match="name, old_money$"):
        clean_listings(raw.drop("old_money", "name"))
    with pytest.raises(ValueError, match="brand, sales_bucket$"):
        enrich(listings.drop("sales_bucket", "brand"))


def test_cleaning_funnel_counts_rows_per_stage(raw):
    assert_rows_equal(
        cleaning_audit.compute_cleaning_funnel(raw, DEFAULT_RULES).drop("stage_no"),
        [
            ("input", 13, 0),
            ("dedup", 12, 1),
            ("noise", 10, 2),
            ("price", 8, 2),
            ("brand", 6, 2),
        ],
    )


def test_quarantine_partitions_by_reason_and_preserves_raw_fields(raw, tmp_path):
    rejected_df = quarantine_rejected_rows(raw, str(tmp_path))

    expected = [
        ("1", "duplicate", -8, None, "3.000"),
        ("4", "unknown_brand", None, None, "1.800"),
        ("6", "accessory", None, None, "3.200"),
        ("7", "accessory", None, None, "1.100"),
        ("8", "price_low", None, None, "999"),
        ("9", "unknown_brand", None, "Genérica", "9.000"),
        ("11", "no_price", None, None, None),
    ]
    assert_rows_equal(
        rejected_df.select("url", "reason", "superseded_by", "brand", "new_money"),
        expected,
    )
    partition_dirs = {path.name for path in tmp_path.glob("*/reason=*")}
    assert partition_dirs == {f"reason={row[1]}" for row in expected}


def test_empty_keyword_lists_reject_all_rows(raw):
    rules = replace(DEFAULT_RULES, brand_keywords=(), noise_terms=())
    reason_counts = Counter(
        row.reason for row in cleaning_audit.get_rejected_rows(raw, rules).collect()
    )
    assert reason_counts == {
        "unknown_brand": 10,
        "duplicate": 1,
        "price_low": 1,
        "no_price": 1,
    }


def test_average_rating_kpi_excludes_unrated_listings(listings):
    formatted = ("6", "R$ 4,100", "4.78", "33.3%", "3")
    assert_rows_equal(
        kpis.market_kpis(get_market_slice(listings)),
        [(6, 4100, 4.78, 100 / 3, 3, *formatted)],
    )


def test_brand_ranking_orders_by_listing_count_then_price(listings):
    ranking = (
        overview.brand_league(get_market_slice(listings)).orderBy("position").collect()
    )
    assert [row.brand for row in ranking] == ["Dell", "Apple", "Asus", "Lenovo", "HP"]
    assert_rows_equal(ranking[:1], [("Dell", 1, 2, 3300, 4.85, 17.5, 50)])


def test_ranking_adds_display_columns_only_for_existing_metrics(listings):
    ranking_df = overview.brand_league(get_market_slice(listings)).select(
        "brand", "avg_price"
    )
    formatted_df = overview.with_ranking_display_columns(ranking_df).filter(
        "brand = 'Dell'"
    )
    assert_rows_equal(formatted_df, [("Dell", 3300, "R$ 3,300.00")])


def test_quality_insight_is_optional_and_requires_enough_high_ratings(listings):
    def collect_insights(market_filter, **options):
        insights_df = overview.market_insights(
            get_market_slice(listings, market_filter), **options
        )
        return [
            (row.top_value, row.listings)
            for row in insights_df.orderBy("ordinal").collect()
        ]

    default_insights = [("Dell", 2), ("Mid-range", 3), ("0-100", 2)]
    assert collect_insights(MarketFilter()) == default_insights
    assert collect_insights(MarketFilter(), with_quality=True) == [
        *default_insights,
        ("4.5+", 3),
    ]
    assert len(collect_insights(MarketFilter(brands=["Asus"]), with_quality=True)) == 3
    assert collect_insights(MarketFilter(brands=[]), with_quality=True) == [(None, 0)]


def test_top_brand_ties_are_broken_alphabetically(listings):
    assert get_card_ids(
        charts.top_brand_listings(get_market_slice(listings), top_n=2)
    ) == [2, 12, 13]


def test_single_price_histogram_has_one_bin(listings):
    hp_df = get_market_slice(listings, MarketFilter(brands=["HP"]))
    assert_rows_equal(charts.price_histogram(hp_df), [(1, 1000, 1000, 1)])


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (MarketFilter(), SURVIVORS),
        (MarketFilter(price_min=2000, price_max=5000), [3, 10, 12, 13]),
        (MarketFilter(min_rating=4.8, excluded_brands=["Apple"]), [10, 13]),
        (
            MarketFilter(brands=["Dell", "HP"], demand_levels=["10k+", "500-1k"]),
            [5, 13],
        ),
        (MarketFilter(demand_levels=[]), []),
        (MarketFilter(min_rating=6), []),
    ],
)
def test_market_filter_selects_matching_listings(listings, selection, expected):
    assert get_card_ids(get_market_slice(listings, selection)) == expected


@pytest.mark.parametrize(
    ("selection", "passes"),
    [
        (MarketFilter(brands=["Unknown"], min_rating=0), True),
        (MarketFilter(excluded_brands=["Dell"]), True),
        (MarketFilter(excluded_brands=["Unknown"]), False),
        (MarketFilter(brands=["Dell"]), False),
    ],
)
def test_null_brand_and_negative_rating_are_normalized_before_filtering(
    spark, selection, passes
):
    edge_case_df = create_df(
        spark,
        CLEAN_LISTING_SCHEMA,
        [{"new_money": 2000.0, "reviews_rating_number": -1.0}],
    )
    assert get_market_slice(edge_case_df, selection).count() == passes
