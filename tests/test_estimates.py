"""Tests for sketch estimates and stratified chart sampling, checked against exact results."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfscope.operators import charts, sketches
from shelfscope.operators.enrichment import get_market_slice
from shelfscope.queries import history
from shelfscope.queries.charts import landscape_sample
from shelfscope.sources.tables import read_table
from tests import brute_force
from tests.support import assert_rows_equal, read_table_rows


def test_price_quantiles_are_observed_values_within_half_percent_rank_error(
    spark, data_dir
):
    prices_by_brand = defaultdict(list)
    for card in read_table_rows(data_dir, "raw_listings"):
        if (price := brute_force.price(card["new_money"]) or 0) > 0:
            for brand in (None, brute_force.brand(card, data_dir) or "Unknown"):
                prices_by_brand[brand].append(price)

    estimates = history.approx_price_quantiles(spark, data_dir).collect()

    assert_rows_equal(
        [row[:2] for row in estimates],
        [(key, len(prices)) for key, prices in prices_by_brand.items()],
    )
    for row in estimates:
        prices = np.array(prices_by_brand[row.brand])
        assert list(row[2:]) == sorted(row[2:])
        for column, quantile in sketches.PERCENTILES.items():
            assert row[column] in prices
            assert (prices < row[column]).sum() <= (quantile + 0.005) * row.n + 1
            assert (prices <= row[column]).sum() >= (quantile - 0.005) * row.n - 1


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    rows_by_day = defaultdict(list)
    for card in read_table_rows(data_dir, "raw_listings"):
        keys = (brute_force.item(card["url"]), card["name"], card["seller"])
        rows_by_day[card["crawled_at"].date()].append(keys)

    estimates = history.approx_market_reach(spark, data_dir).collect()

    assert_rows_equal(
        [row[:2] for row in estimates],
        [(day, window_days) for day in rows_by_day for window_days in (1, 28)],
    )
    for end_date, window_days, row_count, *approx_counts in estimates:
        window_rows = [
            row
            for day in rows_by_day
            if 0 <= (end_date - day).days < window_days
            for row in rows_by_day[day]
        ]
        exact_counts = [
            len(set(column) - {None, ""}) for column in zip(*window_rows, strict=True)
        ]
        assert row_count == len(window_rows)
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_large_distinct_counts_ignore_duplicates_and_row_order(spark):
    raw_df = spark.range(0, 40_000, 1, 1).selectExpr(
        "timestamp_ntz '2025-03-03' AS crawled_at",
        "string(id) AS url",
        "string(id % 9000) AS name",
        "string(id % 1500) AS seller",
    )
    duplicated_df = raw_df.union(raw_df).repartition(7)

    estimates, duplicated_estimates = (
        sketches.estimate_market_reach(df).first()[3:] for df in (raw_df, duplicated_df)
    )

    assert (
        estimates
        == duplicated_estimates
        == pytest.approx((40_000, 9000, 1500), rel=0.05)
    )


def _assert_frequency_estimates(estimates, exact_counts: Counter) -> None:
    total = exact_counts.total()
    approx_counts = {row.seller: row.sightings for row in estimates}
    assert {row.total_rows for row in estimates} == {total}
    assert {
        seller for seller, count in exact_counts.items() if count >= total / 1000
    } <= set(approx_counts)
    for seller, approx_count in approx_counts.items():
        assert (
            abs(approx_count - exact_counts[seller])
            <= total / 2000
            <= exact_counts[seller]
        )


def test_frequent_seller_estimates_are_within_error_bounds(spark, data_dir):
    sellers = [card["seller"] for card in read_table_rows(data_dir, "raw_listings")]
    exact_counts = Counter(seller for seller in sellers if seller is not None)
    _assert_frequency_estimates(
        history.approx_top_sellers(spark, data_dir).collect(), exact_counts
    )


def test_frequent_sellers_when_cardinality_exceeds_sketch_capacity(spark):
    seller_expr = "string(if(id % 3 = 0, -floor(sqrt(id % 30011)), id)) AS seller"
    raw_df = spark.range(0, 300_000, 1, 5).selectExpr(seller_expr)
    exact_counts = Counter(raw_df.toArrow()["seller"].to_pylist())
    _assert_frequency_estimates(
        sketches.estimate_frequent_sellers(raw_df).collect(), exact_counts
    )


def test_sample_is_representative_of_each_stratum(spark, data_dir):
    population_pdf = get_market_slice(
        read_table(spark, data_dir, "stored_listings")
    ).toPandas()
    strata = dict(list(population_pdf.groupby(["brand", "demand_level"])))

    sample_pdf = landscape_sample(spark, data_dir).toPandas()

    assert sample_pdf.weight.sum() == pytest.approx(len(population_pdf))
    assert sample_pdf.listing_id.is_unique
    assert len(sample_pdf.merge(population_pdf)) == len(sample_pdf)
    for key, stratum_sample in sample_pdf.groupby(["brand", "demand_level"]):
        prices = np.sort(strata[key].price)
        assert set(stratum_sample.stratum_size) == {len(prices)}
        assert len(stratum_sample) == min(200, len(prices))
        sample_cdf = np.sort(stratum_sample.price).searchsorted(prices, "right") / len(
            stratum_sample
        )
        assert (
            abs(sample_cdf - prices.searchsorted(prices, "right") / len(prices)).max()
            <= 0.2
        )


def test_sample_depends_on_seed_but_not_partitioning(spark, data_dir):
    listings_df = get_market_slice(read_table(spark, data_dir, "stored_listings"))

    def sample_ids(df, seed):
        sample_df = charts.sample_landscape(df, per_stratum=5, seed=seed)
        return {row.listing_id for row in sample_df.collect()}

    assert (
        sample_ids(listings_df, 1)
        == sample_ids(listings_df.repartition(3, col("price")), 1)
        != sample_ids(listings_df, 2)
    )
