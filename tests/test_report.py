"""Tests for publishing the dashboard report tables."""

import pytest
from pyspark.sql import functions as F

from shelfscope.operators.cleaning import clean_listings
from shelfscope.operators.enrichment import MarketFilter
from shelfscope.plans import report
from shelfscope.schemas import CLEAN_LISTING_SCHEMA
from tests.example_crawls import get_card_ids, raw_listings
from tests.support import SimulatedCrash, create_df, stop

MID_RANGE_CARD_IDS = [3, 12, 13]


@pytest.fixture(scope="module")
def listings(spark):
    return create_df(
        spark, CLEAN_LISTING_SCHEMA, clean_listings(raw_listings(spark)).collect()
    )


@pytest.fixture(scope="module")
def report_dir(listings, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("report"))
    report.publish_report(
        listings, output_dir, MarketFilter(price_min=2000, price_max=4000)
    )
    return output_dir


def test_market_filter_applies_to_all_report_tables(spark, report_dir):
    tables = report.read_report(spark, report_dir)

    assert len(tables) == 14
    assert get_card_ids(tables["explorer_rows"]) == MID_RANGE_CARD_IDS
    assert tables["market_landscape"].count() == tables.pop("insights").count() == 3
    assert tables["kpis"].first().price_text == "R$ 2,867"
    for name, table_df in tables.items():
        for count_col in {"listings", "total_listings"} & set(table_df.columns):
            assert table_df.agg(F.sum(count_col)).first()[0] == 3, name


def test_writes_nothing_when_filter_matches_no_rows(spark, listings, tmp_path):
    assert (
        report.publish_report(listings, str(tmp_path), MarketFilter(brands=["Nobody"]))
        == {}
    )
    assert not list(tmp_path.iterdir())
    assert report.read_report(spark, str(tmp_path)) == {}


def test_partially_written_report_is_not_visible_to_readers(
    spark, listings, report_dir, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setitem(report.SUMMARY_BUILDERS, "kpis", stop)
        report.publish_report(listings, report_dir)

    assert (
        get_card_ids(report.read_report(spark, report_dir)["explorer_rows"])
        == MID_RANGE_CARD_IDS
    )


def test_error_message_lists_missing_columns(listings, tmp_path):
    with pytest.raises(ValueError, match="old_money, reviews_rating_number"):
        report.publish_report(
            listings.drop("old_money", "reviews_rating_number"), str(tmp_path)
        )
