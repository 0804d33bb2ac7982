"""Tests for exact operators that avoid all-pairs joins, checked against brute-force SQL."""

import random
import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shelfscope.operators import products, rivals
from shelfscope.operators.rivals import find_seller_competitors
from shelfscope.operators.title_matching import match_titles
from shelfscope.queries import competition, dashboard
from shelfscope.queries.index import get_reference_sql
from shelfscope.sources.tables import read_table
from tests.awkward_tables import write_tables
from tests.support import (
    NO_BROADCAST_NO_AQE_CONF,
    assert_matches_sql,
    create_df,
    get_physical_plan,
    session_settings,
    read_table_rows,
)


def _write_stored_listings(output_dir, listings: list[dict]) -> str:
    defaults = {
        "source_file": "a.jsonl",
        "_datetime": datetime(2025, 1, 1),
        "new_money": 2000.0,
    }
    rows = [
        defaults | row | {"listing_id": listing_id}
        for listing_id, row in enumerate(listings)
    ]
    return write_tables(output_dir, {"stored_listings": rows})


@pytest.fixture(scope="module")
def market_dir(tmp_path_factory):
    """Write listings with long-tailed product and seller distributions and one dominant brand.

    Prices are positively correlated with rating and sales.
    """
    rng = random.Random(6)
    listings = []
    for _ in range(1500):
        rating_tenths = rng.randrange(1, 55)
        sales = int(3000 * rng.random() ** 3)
        price = 5 * (
            200 + 4 * rating_tenths + sales // 20 + rng.randrange(60)
        ) + rng.choice([0, 0.01])
        listings.append(
            {
                "name": f"product {int(150 * rng.random() ** 4)}",
                "seller": f"seller {int(200 * rng.random() ** 2) * 37 % 200}",
                "brand": rng.choices("ABC", [30, 1, 1])[0],
                "new_money": price,
                "reviews_rating_number": rating_tenths / 10,
                "sales_bucket": str(sales),
            }
        )
    return _write_stored_listings(tmp_path_factory.mktemp("market"), listings)


@pytest.mark.parametrize(
    ("crowd", "max_staples"), [(1, 1), (3, 20), (20, 3), (10_000, 6)]
)
def test_seller_competitors_are_independent_of_skew_settings(
    spark, market_dir, crowd, max_staples
):
    listings_df = read_table(spark, market_dir, "stored_listings")
    competitors_df = find_seller_competitors(
        listings_df, crowd=crowd, max_staples=max_staples
    )
    assert (
        assert_matches_sql(competitors_df, competition.SELLER_RIVALS_SQL, market_dir)
        > 900
    )


def test_product_with_50k_sellers_avoids_pair_explosion(spark):
    listings_df = spark.range(50_000).selectExpr(
        "'best-seller' AS name",
        "format_string('%05d', id) AS seller",
        "2000.0D AS new_money",
    )
    summary_df = find_seller_competitors(listings_df).agg(count("*"), F.max("rival"))
    assert tuple(summary_df.first()) == (250_000, "00005")


def _select_all_products(rng: random.Random) -> list[int]:
    return list(range(16))


def _sample_zipf_products(rng: random.Random) -> list[int]:
    return rng.choices(range(300), [1 / rank for rank in range(1, 301)], k=6)


@pytest.mark.parametrize("choose", [_select_all_products, _sample_zipf_products])
def test_candidate_pairs_scale_roughly_linearly_with_sellers(
    spark, monkeypatch, choose
):
    rng = random.Random(7)
    original_tally = rivals._tally
    candidate_counts = Counter()

    def tally_spy(pairs_df):
        candidate_counts[num_sellers] += pairs_df.count()
        return original_tally(pairs_df)

    monkeypatch.setattr(rivals, "_tally", tally_spy)
    for num_sellers in (2000, 4000):
        offers = [
            (str(product), str(seller), 9.0)
            for seller in range(num_sellers)
            for product in choose(rng)
        ]
        find_seller_competitors(
            create_df(spark, "name string, seller string, new_money double", offers)
        )

    assert candidate_counts[4000] <= 2.4 * candidate_counts[2000] <= 1200 * 2000


@pytest.mark.parametrize(
    "query", [competition.best_value_frontier, competition.nearest_rival_listing]
)
def test_positioning_queries_match_sql_on_high_cardinality_data(
    spark, market_dir, query
):
    assert (
        assert_matches_sql(
            query(spark, market_dir), get_reference_sql(query), market_dir
        )
        > 30
    )


@pytest.mark.parametrize("hot_rows", [0, 20])
@pytest.mark.parametrize(
    ("operator", "query"),
    [
        (products.product_price_spread, competition.product_price_spread),
        (products.price_outliers, competition.price_outliers),
    ],
)
def test_hot_key_handling_preserves_product_metrics(
    spark, awkward_dir, operator, query, hot_rows
):
    metrics_df = operator(
        read_table(spark, awkward_dir, "stored_listings"), hot_rows=hot_rows
    )
    assert assert_matches_sql(metrics_df, get_reference_sql(query), awkward_dir) > 10


def test_match_titles_finds_all_similar_pairs_across_title_lengths(spark, tmp_path):
    rng = random.Random(8)
    listings = []
    for length in (1, 9, 10, 11, 17, 18, 19, 20, 21, 29, 30, 40, 70):
        base_tokens = rng.sample(range(80), length)
        for _ in range(25):
            sampled_tokens = rng.sample(
                base_tokens, max(0, length - rng.choice([0, 0, 1, 1, 2, 4]))
            )
            variant = sampled_tokens + rng.sample(
                range(80, 84), rng.choice([0, 0, 1, 2])
            )
            title = rng.choice([" ", " - "]).join(f"w{token}" for token in variant)
            listings.append({"name": title, "brand": rng.choice("AAAAB")})
    data_dir = _write_stored_listings(tmp_path, listings)

    matches_df = match_titles(read_table(spark, data_dir, "stored_listings"))

    assert (
        assert_matches_sql(matches_df, competition.MATCH_PRODUCT_TITLES_SQL, data_dir)
        > 500
    )


def test_physical_plan_is_independent_of_saved_filter_count(
    spark, market_dir, tmp_path
):
    rng, plans = random.Random(9), []
    for num_filters in (200, 20_000):
        bounds = [
            sorted(rng.randrange(100_000, 320_000) / 100 for _ in "ab")
            for _ in range(num_filters)
        ]
        filters = [
            (filter_id, None, *pair, None, filter_id % 6)
            for filter_id, pair in enumerate(bounds)
        ]
        tables = {"stored_listings": read_table_rows(market_dir, "stored_listings")}
        data_dir = write_tables(tmp_path, tables | {"saved_filters": filters})

        with session_settings(spark, NO_BROADCAST_NO_AQE_CONF):
            kpis_df = dashboard.saved_filter_kpis(spark, data_dir)
            plans.append(
                re.findall(r"[+:]- (?:\S+\) )?(\w+)", get_physical_plan(kpis_df))
            )

        assert_matches_sql(kpis_df, dashboard.SAVED_FILTER_KPIS_SQL, data_dir)
    assert plans[0] == plans[1]
