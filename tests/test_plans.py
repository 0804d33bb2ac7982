"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from shelfscope.operators import sales
from shelfscope.operators.cleaning import clean_listings
from shelfscope.operators.cleaning_audit import get_rejected_rows
from shelfscope.operators.extraction import extract_cards
from shelfscope.operators.overview import brand_league, filter_domains
from shelfscope.queries import (
    charts,
    cleaning,
    competition,
    dashboard,
    history,
    loads,
    pages,
)
from shelfscope.rules import DEFAULT_RULES
from shelfscope.scaling import groups
from shelfscope.sources.tables import read_table
from tests.support import (
    NO_BROADCAST_NO_AQE_CONF,
    assert_rows_equal,
    get_physical_plan,
    session_settings,
)


def test_cleaning_shuffles_once_after_partial_deduplication(spark, awkward_dir):
    plan = get_physical_plan(
        clean_listings(read_table(spark, awkward_dir, "raw_listings"))
    )
    _, pre_shuffle_plan = plan.split("Exchange")
    assert "partial_max" in pre_shuffle_plan
    assert "crawled_at" not in plan


@pytest.mark.parametrize(
    "query",
    [
        cleaning.resolve_brands,
        cleaning.repair_prices,
        cleaning.parse_card_labels,
        cleaning.filter_accessories,
        cleaning.brand_recovery,
        dashboard.enrich_listings,
        dashboard.explorer_rows,
        charts.market_landscape,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(spark, awkward_dir, query):
    assert not re.search(
        "Exchange|Python|Arrow", get_physical_plan(query(spark, awkward_dir))
    )


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (loads.vw_price_buckets, {"new_money"}),
        (charts.brand_market_share, {"brand", "new_money", "reviews_rating_number"}),
        (history.approx_top_sellers, {"seller"}),
        (history.weekly_item_churn, {"line_id", "crawled_at", "new_money", "url"}),
    ],
)
def test_scans_prune_unused_columns(spark, awkward_dir, query, columns):
    (scan,) = re.findall(
        r"FileScan parquet \[(.*?)\]", get_physical_plan(query(spark, awkward_dir))
    )
    assert set(re.findall(r"(\w+)#", scan)) == columns


def test_brand_price_and_rating_filters_are_pushed_down(spark, awkward_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        _, pushed_filters = get_physical_plan(
            dashboard.explorer_rows(spark, awkward_dir)
        ).split("PushedFilters")
    assert (
        "GreaterThanOrEqual(new_money,2000.0), LessThanOrEqual(new_money,6000.0)"
        in pushed_filters
    )
    assert "GreaterThanOrEqual(reviews_rating_number,4.5)" in pushed_filters
    assert "In(brand," in pushed_filters


@pytest.mark.parametrize(
    "query",
    [
        competition.seller_rivals,
        competition.match_product_titles,
        competition.nearest_rival_listing,
        dashboard.saved_filter_kpis,
        history.price_cut_responses,
        history.listing_spells,
        history.market_as_of,
        loads.vw_top_sellers,
        pages.follow_pagination,
    ],
)
def test_comparison_queries_avoid_cross_joins_in_all_steps(
    spark, awkward_dir, stored_plans, query
):
    final_plan = get_physical_plan(query(spark, awkward_dir))
    assert not re.search("Cartesian|NestedLoop", final_plan + "".join(stored_plans))


def test_pages_are_deduplicated_before_exploding_cards(spark, awkward_dir):
    plan = get_physical_plan(
        extract_cards(read_table(spark, awkward_dir, "result_pages"))
    )
    assert plan.index("Generate") < plan.index("Exchange")


def _create_sales_df(spark, item_expr: str):
    return spark.range(0, 60_000, 1, 1).selectExpr(
        "id AS sale_id",
        f"string({item_expr}) AS item",
        # Derive the date from id: unlike a stored column, a constant grouping key is optimized away.
        "date_add(DATE'2025-03-03', int(id div 60000)) AS sold_on",
        "1L AS units",
        "9D AS price",
        "5D AS unit_cost",
    )


def test_large_sales_input_split_is_aggregated_in_bounded_tasks(
    spark, monkeypatch, stored_plans
):
    monkeypatch.setattr(groups, "TASK_ROWS", 2000, raising=False)
    reports_df = _create_sales_df(spark, "id % 59990")

    daily_sales_df = sales.sales_days(reports_df)
    rejected_df = sales.get_rejected_reports(reports_df)

    for plan in (get_physical_plan(daily_sales_df), stored_plans[0]):
        _, pre_shuffle_plan = plan.split("Exchange")
        assert "Aggregate" not in pre_shuffle_plan
    actual_pdf = (
        daily_sales_df.select("sale_id", spark_partition_id().alias("task"))
        .toArrow()
        .to_pandas()
    )
    assert sorted(actual_pdf.sale_id) == list(range(10, 60_000))
    assert actual_pdf.task.value_counts().max() < 2500
    assert_rows_equal(
        rejected_df.select("sale_id", "reason"), [(n, "corrected") for n in range(10)]
    )


def test_skewed_item_and_day_key_is_deduplicated_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(groups, "TASK_ROWS", 2000)
    reports_df = _create_sales_df(spark, "if(id < 59990, NULL, id)")

    repartitioned_df = groups.repartition_by_key(reports_df, ["item", "sold_on"])

    assert (
        repartitioned_df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 30_000
    )
    latest_df = groups.keep_latest_per_key(
        repartitioned_df, ["item", "sold_on"], ["sale_id"]
    )
    assert_rows_equal(
        latest_df.select("sale_id"), [(n,) for n in range(59_989, 60_000)]
    )


def test_duplicates_of_one_offer_are_audited_across_tasks(spark):
    raw_df = spark.range(0, 60_000, 1, 16).selectExpr(
        "id AS line_id",
        "concat('Capa Dell ', if(id % 3 = 0, 0, id)) AS name",
        "'2.000' AS new_money",
        "'2.000' AS old_money",
        "'4.5' AS reviews_rating_number",
        "sha2(string(id), 512) AS url",
    )
    with session_settings(spark, NO_BROADCAST_NO_AQE_CONF):
        rejected_df = get_rejected_rows(raw_df, DEFAULT_RULES).withColumn(
            "task", spark_partition_id()
        )
        rows_per_task = rejected_df.toArrow()["task"].to_pandas().value_counts()

    assert rows_per_task.sum() == 60_000
    assert rows_per_task.max() < 6_000


@pytest.mark.parametrize(
    ("ranking", "standing"),
    [
        (
            brand_league,
            lambda brand_id: (brand_id >= 1000, -(brand_id % 7), str(brand_id)),
        ),
        (
            lambda df: filter_domains(df)
            .filter("dimension = 'brand'")
            .drop("dimension"),
            str,
        ),
    ],
    ids=["league", "choices"],
)
def test_high_cardinality_brands_are_ranked_across_tasks(spark, ranking, standing):
    enriched_df = spark.range(0, 5000, 1, 4).selectExpr(
        "string(id % 4000) AS brand",
        "double(id % 4000 % 7) AS price",
        "4d AS rating",
        "0d AS discount_pct",
        "0 AS sales_estimate",
        "'Budget' AS price_bucket",
        "'0-100' AS demand_level",
    )
    with session_settings(spark, NO_BROADCAST_NO_AQE_CONF):
        ranked_table = (
            ranking(enriched_df).withColumn("task", spark_partition_id()).toArrow()
        )

    sorted_table = ranked_table.sort_by("position")
    assert sorted_table["position"].to_pylist() == list(range(1, 4001))
    assert list(map(int, sorted_table[0].to_pylist())) == sorted(
        range(4000), key=standing
    )
    assert ranked_table["task"].to_pandas().value_counts().max() < 2000
