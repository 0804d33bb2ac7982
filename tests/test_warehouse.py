"""Tests for persistence of the warehouse table, its views and the sales mart across jobs."""

from dataclasses import replace
from pathlib import Path

import pytest

from shelfscope.operators.cleaning import clean_listings
from shelfscope.plans import merge
from shelfscope.plans.sales_mart import load_sales, read_mart
from shelfscope.plans.views import VIEW_NAMES
from shelfscope.plans.warehouse import open_warehouse
from shelfscope.schemas import CLEAN_LISTING_SCHEMA
from shelfscope.sources.tables import read_table
from tests.example_crawls import SURVIVORS, get_card_ids, raw_listings
from tests.support import assert_rows_equal

TOP_SELLERS = [("Loja B", 1, 3, 6200), ("Loja A", 2, 2, 2500)]


@pytest.fixture
def shared(spark, warehouse):
    yield replace(warehouse, shared_catalog=True)
    other_session = spark.newSession()
    for name in VIEW_NAMES:
        other_session.sql(f"DROP VIEW IF EXISTS {name}")
    other_session.sql(f"DROP TABLE IF EXISTS {warehouse.table_name}")


def test_new_session_reopens_table_and_views_from_warehouse_dir(spark, warehouse):
    warehouse.publish(clean_listings(raw_listings(spark)))
    files_before = sorted(Path(warehouse.root).rglob("*"))
    new_session = spark.newSession()
    assert new_session.catalog.listTables() == []

    open_warehouse(new_session, warehouse.root)

    assert get_card_ids(new_session.table("laptops")) == SURVIVORS
    assert_rows_equal(new_session.table("vw_top_sellers"), TOP_SELLERS)
    assert sorted(Path(warehouse.root).rglob("*")) == files_before


def test_open_warehouse_requires_exactly_one_table(spark, warehouse):
    with pytest.raises(FileNotFoundError, match="holds no warehouse"):
        open_warehouse(spark, warehouse.root)
    for name in ("laptops", "phones"):
        replace(warehouse, table_name=name).replace_table(
            warehouse.listings(), keep_if_empty=False
        )
    with pytest.raises(ValueError, match="laptops, phones"):
        open_warehouse(spark, warehouse.root)


def test_catalog_schema_tracks_data_schema(spark, warehouse, shared):
    listings_df = clean_listings(raw_listings(spark))
    for target, reader_session in [(warehouse, spark), (shared, spark.newSession())]:
        merge.upsert(listings_df, target)
        assert "action" in spark.table("laptops").columns
        target.publish(listings_df)
        target.register()
        assert reader_session.table("laptops").columns == CLEAN_LISTING_SCHEMA.names
        assert_rows_equal(reader_session.table("vw_top_sellers"), TOP_SELLERS)


def test_publish_does_not_overwrite_unrelated_table_with_same_name(spark, shared):
    spark.range(3).write.saveAsTable("laptops")
    with pytest.raises(ValueError, match="does not belong"):
        shared.publish(clean_listings(raw_listings(spark)))
    assert spark.table("laptops").count() == 3


def test_every_sales_report_is_either_loaded_or_quarantined(
    spark, awkward_dir, tmp_path
):
    reports_df, raw_df = (
        read_table(spark, awkward_dir, t) for t in ("advert_sales", "raw_listings")
    )
    load_sales(reports_df.limit(9), raw_df, str(tmp_path))
    load_sales(reports_df, raw_df, str(tmp_path))

    daily_sales_df, quarantined_df = (
        read_mart(spark, str(tmp_path), t) for t in ("sales_days", "quarantine")
    )

    combined_df = daily_sales_df.select(reports_df.columns).union(
        quarantined_df.select(reports_df.columns)
    )
    assert_rows_equal(combined_df, reports_df.collect())
    expected_reasons = {"corrected", "no_item", "bad_units", "bad_price", "bad_cost"}
    assert {row.reason for row in quarantined_df.collect()} == expected_reasons
