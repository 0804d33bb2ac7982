"""Tests for price recommendations: known synthetic demand curves and a backtest on real data."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest

from shelfscope.models.price_advice import recommend_prices
from shelfscope.operators.sightings import extract_observations
from shelfscope.queries import learned
from shelfscope.rules import BRAND_KEYWORDS
from shelfscope.schemas import RAW_LISTING_SCHEMA
from tests import brute_force
from tests.support import get_data_dir, create_df, read_table_rows

DAILY_SALES_SCHEMA = (
    "item string, sold_on date, units long, price double, unit_cost double"
)

# Brand -> (demand as a function of price relative to the base price, unit cost).
MARKETS = {
    "Dell": (lambda price: price**-3, 1200),
    "Acer": (lambda price: price**-2, 1150),
    "HP": (lambda price: 1 - 3 * (price - 1), 1000),
    "Asus": (lambda price: 1, 1000),
    "Apple": (lambda price: price**2, 1000),
}


@pytest.fixture(scope="module")
def advice(spark):
    rng = np.random.default_rng(1)
    cards, daily_sales = [], []
    for brand, (demand_curve, unit_cost) in MARKETS.items():
        for index in range(150):
            item = f"/{brand}/{index}"
            crawled_at = datetime(2025, 3, 1)
            cards.append(
                {
                    "crawled_at": crawled_at,
                    "name": brand,
                    "url": item,
                    "new_money": "2000",
                }
            )
            for day, price in enumerate([*rng.choice([1500, 2000, 2500], 60), 2000]):
                units = rng.poisson(
                    (50 + index) * demand_curve(price / 2000) * rng.gamma(100, 0.01)
                )
                daily_sales.append(
                    (item, date(2025, 3, 1) + timedelta(day), units, price, unit_cost)
                )
    observations_df = extract_observations(create_df(spark, RAW_LISTING_SCHEMA, cards))
    return recommend_prices(
        observations_df,
        create_df(spark, DAILY_SALES_SCHEMA, daily_sales),
        BRAND_KEYWORDS,
    ).toPandas()


@pytest.mark.parametrize(
    ("brand", "sensitivity", "best", "action"),
    [("Dell", -3, 1800, "lower"), ("Acer", -2, 2300, "raise")],
)
def test_recovers_price_elasticity_per_brand(advice, brand, sensitivity, best, action):
    brand_pdf = advice[advice.brand == brand]
    assert brand_pdf.price_sensitivity.mean() == pytest.approx(sensitivity, 0.05)
    assert brand_pdf.advised_price.median() == pytest.approx(best, 0.05)
    assert (
        brand_pdf.action == action
    ).mean() >= 0.8 and brand_pdf.clamped.mean() <= 0.05
    assert (
        abs(brand_pdf.price_sensitivity - sensitivity) <= 2 * brand_pdf.standard_error
    ).mean() >= 0.85


def test_recommends_correct_direction_for_linear_demand(advice):
    """With this linear demand curve, the margin peaks at a price of 1,833, below the current 2,000."""
    assert (advice[advice.brand == "HP"].action == "lower").mean() >= 0.9


def test_holds_price_when_elasticity_is_non_negative(advice):
    assert (advice[advice.brand == "Asus"].action == "hold").mean() >= 0.9
    assert set(advice[advice.brand == "Apple"].basis) == {"thin_evidence"}
    assert (advice[advice.action != "hold"].price_sensitivity < 0).all()


def test_edge_case_adverts_get_recommendations_near_observed_price_range(
    spark, awkward_dir
):
    cards = read_table_rows(awkward_dir, "raw_listings")
    priced_cards = [
        card
        for card in cards
        if 1000 <= (brute_force.price(card["new_money"]) or 0) <= 1e4
    ]

    recommendations = learned.optimal_price_advice(spark, awkward_dir).collect()

    expected_items = {brute_force.item(card["url"]) for card in priced_cards} - {""} | {
        "/never-crawled"
    }
    assert sorted(row.item for row in recommendations) == sorted(expected_items)
    assert "no_sales" in {row.basis for row in recommendations}
    for row in recommendations:
        assert (
            0.949 * row.lowest_price <= row.advised_price <= 1.051 * row.highest_price
        )
        assert row.daily_margin_gain > -1e-6
        assert row.basis == "evidence" or (row.action, row.daily_margin_gain) == (
            "hold",
            0,
        )


def test_elasticity_sales_forecast_beats_baseline_in_backtest(spark):
    backtest_pdf = learned.price_advice_backtest(
        spark, get_data_dir("sf0.01")
    ).toPandas()
    totals_pdf = backtest_pdf.groupby("move").sum()
    model_error = (totals_pdf.predicted_units - totals_pdf.units).abs().sum()
    assert (
        model_error <= 0.5 * (totals_pdf.baseline_units - totals_pdf.units).abs().sum()
    )
