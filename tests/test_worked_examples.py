"""Boundary tests for queries, using small synthetic inputs and hand-calculated results."""

import math
from datetime import date, datetime, timedelta

import pytest

from shelfscope.queries.index import all_queries
from tests.awkward_tables import write_tables
from tests.support import assert_rows_equal

MONDAY = datetime(2025, 3, 3)
WEEKS = [MONDAY.date() + timedelta(weeks=offset) for offset in range(4)]

# Table name -> (row ID column, default values for omitted columns).
_TABLE_DEFAULTS = {
    "raw_listings": ("line_id", {"source_file": "a.jsonl", "crawled_at": MONDAY}),
    "stored_listings": (
        "listing_id",
        {"source_file": "a.jsonl", "_datetime": MONDAY, "reviews_rating_number": 4.0},
    ),
    "advert_sales": ("sale_id", {"item": "/a", "unit_cost": 50.0}),
    "title_labels": ("label_id", {}),
}
_LOOKUP_TABLES = {
    "brand_keywords": [(1, "rog", "Asus"), (2, "dell", "Dell"), (3, "dell", "Dell")],
    "brand_aliases": [(1, "aspire", "Acer")],
    "noise_terms": [("capa",), ("ssd",), ("cabo",)],
}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name: str, **tables: list):
        for table in tables.keys() & _TABLE_DEFAULTS.keys():
            id_col, defaults = _TABLE_DEFAULTS[table]
            tables[table] = [
                defaults | row | {id_col: i} for i, row in enumerate(tables[table])
            ]
        return all_queries()[name](
            spark, write_tables(tmp_path, _LOOKUP_TABLES | tables)
        )

    return run_query


def make_timestamp(days: float, microseconds: int = 0) -> datetime:
    return MONDAY + timedelta(days=days, microseconds=microseconds)


def make_observation(item: str, crawled_at: datetime, price: int, **fields) -> dict:
    return {"url": item, "crawled_at": crawled_at, "new_money": str(price), **fields}


def make_offer(
    price: float | None, rating: float | None = 4.0, sales: str | None = None, **fields
):
    return {
        "new_money": price,
        "reviews_rating_number": rating,
        "sales_bucket": sales,
        **fields,
    }


def make_sale(day: int, units: int | None, price: float, **fields) -> dict:
    return {
        "sold_on": make_timestamp(day).date(),
        "units": units,
        "price": price,
        **fields,
    }


def test_reverted_price_starts_new_version(run):
    prices = [(0, 9000), (0, 2000), (40, 2000), (41, 1900), (42, 999), (43, 2000)]
    assert_rows_equal(
        run(
            "item_price_history",
            raw_listings=[
                make_observation("/a?x", make_timestamp(d), p) for d, p in prices
            ],
        ),
        [
            ("/a", 1, 2000, None, make_timestamp(0), make_timestamp(41), 2),
            ("/a", 2, 1900, 2000, make_timestamp(41), make_timestamp(43), 1),
            ("/a", 3, 2000, 1900, make_timestamp(43), None, 1),
        ],
    )


def test_gap_of_exactly_168_hours_does_not_split_listing_session(run):
    raw_rows = [
        make_observation("/a", make_timestamp(0), 2000),
        make_observation("/a", make_timestamp(7), 2100),
        make_observation("/a", make_timestamp(14, 1), 2200),
    ]
    raw_rows += [make_observation("/b", make_timestamp(7, 1), 3000)]
    assert_rows_equal(
        run("listing_spells", raw_listings=raw_rows),
        [
            ("/a", 1, make_timestamp(0), make_timestamp(7), 2, 2000, 2100, False),
            (
                "/a",
                2,
                make_timestamp(14, 1),
                make_timestamp(14, 1),
                1,
                2200,
                2200,
                True,
            ),
            ("/b", 1, make_timestamp(7, 1), make_timestamp(7, 1), 1, 3000, 3000, True),
        ],
    )


def test_price_cut_responses_include_5_percent_and_168_hour_boundaries(run):
    price_cuts = [
        ("A", make_timestamp(1), 1900),
        ("B", make_timestamp(8), 1900),
        ("C", make_timestamp(15, 1), 1900),
        ("D", make_timestamp(2), 1901),
    ]
    raw_rows = [
        make_observation(seller, crawled_at, price, seller=seller, name="x")
        for seller, *price_cut in price_cuts
        for crawled_at, price in [(make_timestamp(0), 2000), price_cut]
    ]
    expected = [("A", 1, 1, 168), ("B", 1, 0, None), ("C", 1, 0, None)]
    assert_rows_equal(run("price_cut_responses", raw_listings=raw_rows), expected)


def test_inflated_discounts_use_30_day_lookback_and_10_percent_tolerance(run):
    discount_claims = [
        ("/a", make_timestamp(30), "2201"),
        ("/b", make_timestamp(30), "2200"),
        ("/c", make_timestamp(30, 1), "9000"),
    ]
    raw_rows = [
        make_observation(item, make_timestamp(0), 2000)
        for item, _, _ in discount_claims
    ]
    raw_rows += [
        make_observation(item, crawled_at, 1500, old_money=old_price, seller="S")
        for item, crawled_at, old_price in discount_claims
    ]
    assert_rows_equal(
        run("inflated_discounts", raw_listings=raw_rows), [("S", 3, 2, 1, 0.5)]
    )


# Two items are observed for two weeks; one reappears after a week with no observations.
WEEKLY_OBSERVATIONS = [
    make_observation("/a", make_timestamp(0), 9000, name="Dell"),
    make_observation("/a", make_timestamp(7, -1), 1000, name="Dell", sales_bucket="99"),
    make_observation("/b", make_timestamp(1), 4000, name="Dell"),
    make_observation("/a", make_timestamp(7), 8000, name="Dell", sales_bucket="100"),
    make_observation("/b", make_timestamp(8), 2000, name="Dell"),
    make_observation("/a", make_timestamp(21), 3000, name="Dell", sales_bucket="5mil"),
]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (
            "weekly_item_churn",
            [
                (WEEKS[0], 2, 2, 0, 0, 0, 0, 0),
                (WEEKS[1], 2, 0, 0, 1, 1, 0, 0),
                (WEEKS[2], 0, 0, 0, 0, 0, 0, 2),
                (WEEKS[3], 1, 0, 1, 0, 0, 0, 0),
            ],
        ),
        (
            "weekly_brand_trend",
            [
                (WEEKS[0], "Dell", 2, 1, 2500, None),
                (WEEKS[1], "Dell", 2, 1, 5000, 100),
                (WEEKS[3], "Dell", 1, 1, 3000, None),
            ],
        ),
        (
            "matched_price_index",
            [
                (WEEKS[0], "Dell", 0, 1, 100),
                (WEEKS[1], "Dell", 2, 2, 200),
                (WEEKS[3], "Dell", 0, 1, 200),
            ],
        ),
        (
            "demand_transitions",
            [("0-100", "100-500", 1, 0.5, 0), ("0-100", "0-100", 1, 0.5, 1)],
        ),
    ],
)
def test_week_over_week_comparisons_do_not_span_empty_week(run, name, expected):
    assert_rows_equal(run(name, raw_listings=WEEKLY_OBSERVATIONS), expected)


def test_market_snapshots_forward_fill_items_for_13_days(run):
    snapshots_df = run(
        "market_as_of",
        raw_listings=[
            make_observation("/a", make_timestamp(0), 1999),
            make_observation("/b", make_timestamp(15), 5000),
        ],
    )
    filled_rows = [
        (make_timestamp(day).date(), "Budget", 1, min(day, 1), 1999)
        for day in range(14)
    ]
    assert_rows_equal(
        snapshots_df, [*filled_rows, (date(2025, 3, 18), "Premium", 1, 0, 5000)]
    )


def test_seller_scorecard_handles_even_count_median_and_tied_brands(run):
    stored_rows = [
        make_offer(1000, 0, "499", seller="S", brand="b", name="x", old_money=1000),
        make_offer(2000, 9, "500", seller="S", brand="b", name="x", old_money=2001),
        make_offer(0, 4, seller="S", name="X"),
        make_offer(None, None, seller="S"),
    ]
    expected = [("S", 4, 2, 2, "Unknown", 1500, 4.5, 25, 1)]
    assert_rows_equal(run("seller_scorecard", stored_listings=stored_rows), expected)


def test_seller_concentration_when_two_sellers_hold_exactly_80_percent(run):
    stored_rows = [
        make_offer(2000, seller=seller, brand="B") for seller in "aaaaaabbcd"
    ]
    expected = [("B", "Mid-range", 10, 4, 4200, 0.9, 2)]
    assert_rows_equal(
        run("seller_concentration", stored_listings=stored_rows), expected
    )


def test_seller_price_index_shrinks_towards_market_level(run):
    stored_rows = [
        make_offer(1000, seller="cheap", name="x"),
        make_offer(4000, seller="dear", name="x"),
    ] * 5
    expected = [("cheap", 5, 100 / math.sqrt(2)), ("dear", 5, 100 * math.sqrt(2))]
    assert_rows_equal(run("seller_price_levels", stored_listings=stored_rows), expected)


def test_price_spread_breaks_cheapest_seller_ties_by_name(run):
    prices = [("b", 1000), ("B", 1000), ("B", 9000), ("c", 1200), ("d", 1500)]
    stored_rows = [
        make_offer(price, seller=seller, name="x") for seller, price in prices
    ]
    expected = [("x", 4, 1000, 1100, 1500, 50, "B", 1000)]
    assert_rows_equal(
        run("product_price_spread", stored_listings=stored_rows), expected
    )


def test_price_outliers_require_five_rows_and_nonzero_mad(run):
    prices_by_name = {
        "x": [949, 990, 1000, 1010, 1052, 1000, 1000],
        "few": [1, 2, 3, 9000],
    }
    prices_by_name["flat"] = [5, 5, 5, 5, 9000]
    stored_rows = [
        make_offer(price, name=name)
        for name, prices in prices_by_name.items()
        for price in prices
    ]
    assert_rows_equal(
        run("price_outliers", stored_listings=stored_rows),
        [(4, "x", 1052, 1000, 10, 3.5074)],
    )


def test_pareto_frontier_keeps_tied_listings(run):
    stored_rows = [
        make_offer(1000, 5, brand="A"),
        make_offer(1000, 7, brand="A"),
        make_offer(1000, 4.9, brand="A"),
    ]
    stored_rows += [make_offer(1001, 5, brand="B"), make_offer(9000, 1, "1", brand="B")]
    assert_rows_equal(
        run("best_value_frontier", stored_listings=stored_rows).select(
            "listing_id", "market_best"
        ),
        [(0, True), (1, True), (3, False), (4, True)],
    )


def test_nearest_competitor_breaks_ties_by_lower_price_then_listing_id(run):
    stored_rows = [
        make_offer(2000.1, brand="A"),
        make_offer(2000.2, brand="B"),
        make_offer(2000, brand="C"),
    ]
    stored_rows += [
        make_offer(2000, brand="C"),
        make_offer(2000, sales="100", brand="D"),
    ]
    assert_rows_equal(
        run("nearest_rival_listing", stored_listings=stored_rows).select(
            "listing_id", "rival_id"
        ),
        [(0, 2), (1, 0), (2, 0), (3, 0), (4, None)],
    )


def test_tied_values_share_rank_and_constant_columns_have_null_correlation(run):
    stored_rows = [
        make_offer(1000, sales="1"),
        make_offer(2000, sales="1"),
        make_offer(6000, sales="100"),
    ]
    correlations = [("price", 3, 3 / math.sqrt(28 / 3), math.sqrt(3) / 2)]
    correlations += [("rating", 3, None, None), ("discount", 3, None, None)]
    expected = [(brand, *row) for brand in ("Unknown", None) for row in correlations]
    assert_rows_equal(run("demand_drivers", stored_listings=stored_rows), expected)


TITLED_LISTINGS = [
    {"name": "Capa SSD capa"},
    {"name": "Dell programador SSD", "brand": "DELL"},
    {"name": "Dell 256ssd", "brand": ""},
    {"name": "Aspire"},
]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (
            "noise_term_impact",
            [("capa", 1, 1, 0, 0, 0), ("ssd", 2, 2, 1, 1, 1), ("cabo", 0, 0, 0, 0, 0)],
        ),
        (
            "brand_keyword_audit",
            [
                (1, "rog", "Asus", 1, 1, 0, 1),
                (2, "dell", "Dell", 2, 1, 1, 0),
                (3, "dell", "Dell", 2, 0, 1, 0),
            ],
        ),
        (
            "brand_recovery",
            [(0, None, "none"), (2, "Dell", "title"), (3, "Acer", "alias")],
        ),
    ],
)
def test_word_list_audits(run, name, expected):
    labels = [
        {"name": "SSD", "is_laptop": is_laptop} for is_laptop in (True, False, None)
    ]
    assert_rows_equal(
        run(name, raw_listings=TITLED_LISTINGS, title_labels=labels), expected
    )


def test_kpi_cube_subtotals_count_distinct_sellers(run):
    stored_rows = [make_offer(1000, 0, brand="A", seller="S", old_money=2000)]
    stored_rows += [make_offer(1500, 4, "500", brand="A", seller="S")]
    kpis_by_demand_level = [
        ("0-100", 1, 1, 1000, 0, 100, 0),
        ("500-1k", 1, 1, 1500, 4, 0, 1),
        (None, 2, 1, 1250, 4, 50, 1),
    ]
    expected = [
        (b, s, *row)
        for b in ("A", None)
        for s in ("Budget", None)
        for row in kpis_by_demand_level
    ]
    assert_rows_equal(run("kpi_cube", stored_listings=stored_rows), expected)


def test_saved_filter_bounds_are_inclusive(run):
    stored_rows = [
        make_offer(1999.99, 5),
        make_offer(2000, 4.5, brand="A"),
        make_offer(3000, 4.4, "500", brand="A"),
    ]
    filters = [
        {
            "filter_id": 1,
            "price_min": 2000,
            "price_max": 3000,
            "brands": ["A", "A", None],
        },
        {"filter_id": 2, "price_min": 2000, "min_rating": 4.5},
        {"filter_id": 3, "price_min": 3000, "price_max": 2000},
        {"filter_id": 4, "demand_levels": []},
    ]
    empty_kpis = (0, 0, 0, None, 0)
    assert_rows_equal(
        run("saved_filter_kpis", stored_listings=stored_rows, saved_filters=filters),
        [
            (1, 2, 2500, 4.45, 0, 1),
            (2, 1, 2000, 4.5, 0, 0),
            (3, *empty_kpis),
            (4, *empty_kpis),
        ],
    )


def test_filter_options_include_empty_levels_and_bucket_null_price_as_premium(run):
    empty_levels = ["100-500", "500-1k", "1k-5k", "5k-10k", "10k+"]
    assert_rows_equal(
        run(
            "filter_domains",
            stored_listings=[make_offer(None), make_offer(2000, brand="a")],
        ),
        [
            ("brand", "Unknown", 1, 1, None, None),
            ("brand", "a", 2, 1, 2000, 2000),
            ("demand_level", "0-100", 1, 2, 2000, 2000),
            *(
                ("demand_level", level, n, 0, None, None)
                for n, level in enumerate(empty_levels, 2)
            ),
            ("price_bucket", "Budget", 1, 0, None, None),
            ("price_bucket", "Mid-range", 2, 1, 2000, 2000),
            ("price_bucket", "Premium", 3, 1, None, None),
            ("price", "all", 1, 2, 2000, 2000),
        ],
    )


def test_file_names_are_reconciled_by_exact_match(run):
    landing_files = [(name, MONDAY) for name in ("a.jsonl", "b.jsonl", "c.JSONL")]
    log_entries = [("a.jsonl ",), ("b.jsonl",), ("b.jsonl",)]
    assert_rows_equal(
        run(
            "ingest_counts",
            raw_listings=[{}, {}],
            landing_files=landing_files,
            processed_log=log_entries,
        ),
        [
            ("a.jsonl", "new", MONDAY, 0, 2),
            ("a.jsonl ", "gone", None, 1, 0),
            ("b.jsonl", "skipped", MONDAY, 2, 0),
            ("c.JSONL", "ignored", MONDAY, 0, 0),
        ],
    )


def test_missing_rate_increase_of_exactly_25_points_does_not_trigger_drift_alert(run):
    names_by_file = {"a": ["x"] * 4, "b": ["x", "x", "x", " \t"], "c": ["x", None]}
    raw_rows = [
        {"source_file": file, "name": name}
        for file, names in names_by_file.items()
        for name in names
    ]
    assert_rows_equal(
        run("crawl_quality_drift", raw_listings=raw_rows)
        .filter("field = 'name'")
        .drop("field"),
        [
            ("a", 4, 0, None, False),
            ("b", 4, 0.25, 0, False),
            ("c", 2, 0.5, 0.125, True),
        ],
    )


def test_duplicate_offers_and_instalment_prices_violate_quality_rules(run):
    valid_offer = make_offer(1000, name="x", brand="Dell", old_money=1000)
    stored_rows = [
        valid_offer,
        valid_offer,
        valid_offer | {"reviews_rating_number": 5.1},
        valid_offer | {"old_money": 499},
    ]
    stored_rows += [valid_offer | {"_datetime": make_timestamp(7)}]
    assert_rows_equal(
        run("stored_rule_breaches", stored_listings=stored_rows).filter("breaches > 0"),
        [
            (MONDAY, 4, "offer_stored_once", 2),
            (MONDAY, 4, "old_price_no_instalment", 1),
            (MONDAY, 4, "old_price_not_lower", 1),
            (MONDAY, 4, "rating_in_range", 1),
        ],
    )


def test_mean_discounts_include_zeros_and_are_clipped(run):
    stored_rows = [
        make_offer(price, old_money=old_price)
        for price, old_price in [(80, 100), (-5, 100), (9, 8), (9, 0)]
    ]
    assert_rows_equal(
        run("discount_by_demand", stored_listings=stored_rows), [("0-100", 30)]
    )


def test_top_brands_break_ties_by_name(run):
    stored_rows = [make_offer(1000, brand=brand) for brand in "ponmlkjihgfedcba"]
    stored_rows += [make_offer(0, brand="z"), make_offer(3000, brand="z")]
    tied_rows = [(brand, rank, 1000) for rank, brand in enumerate("abcdefghijklmn", 2)]
    assert_rows_equal(
        run("top_brands_by_price", stored_listings=stored_rows),
        [("z", 1, 1500), *tied_rows],
    )


def test_rating_equal_to_iqr_fence_is_not_an_outlier(run):
    stored_rows = [
        make_offer(1000, rating) for rating in (3.3, 3.4, 4, 4.1, 4.2, 4.3, 4.4, 4.5, 9)
    ]
    expected = [("0-100", 9, 4, 4.2, 4.4, 3.4, 5, 1)]
    assert_rows_equal(run("rating_by_demand", stored_listings=stored_rows), expected)


def test_sales_mart_uses_listing_as_of_sale_date_and_latest_correction(run):
    raw_rows = [
        make_observation("/a#x", make_timestamp(1), 0, name="ROG", seller="S"),
        make_observation("/a", make_timestamp(2, -1), 0, name="Dell"),
    ]
    raw_rows += [make_observation("/a", make_timestamp(7), 0, name="ROG", seller="T")]
    reports = [
        make_sale(0, 1, 100),
        make_sale(1, 9, 100),
        make_sale(1, 3, 100),
        make_sale(2, 5, 100),
    ]
    reports += [
        make_sale(2, None, 100),
        make_sale(7, 0, 100),
        make_sale(0, 1, 100, item=""),
    ]
    assert_rows_equal(
        run("sales_mart", raw_listings=raw_rows, advert_sales=reports),
        [
            (WEEKS[0], "Unknown", 1, 0, 1, 100, 50, 0.25),
            (WEEKS[0], "Dell", 1, 0, 3, 300, 150, 0.75),
            (WEEKS[1], "Asus", 1, 1, 0, 0, 0, None),
        ],
    )


def test_promotion_buckets_start_at_exactly_5_10_and_20_percent(run):
    daily_sales = [
        (0, 1, 100),
        (9, 3, 100),
        (10, 6, 95),
        (11, 0, 85.5),
        (12, 4, 68.4),
        (13, 9, 64.99),
    ]
    assert_rows_equal(
        run(
            "promotion_lift",
            raw_listings=[],
            advert_sales=[make_sale(*sale) for sale in daily_sales],
        ),
        [
            ("Unknown", "5-10", 1, 1, 6, 2, 270, 100, 3),
            ("Unknown", "10-20", 1, 1, 0, 6, 0, 270, 0),
            ("Unknown", "20+", 1, 1, 4, 0, 73.6, 0, None),
        ],
    )
