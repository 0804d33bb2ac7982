"""Tests that each built-in query matches its DuckDB reference SQL, where one is defined."""

import pytest

from shelfscope.queries import cleaning, competition, history, learned
from shelfscope.queries.index import all_queries, get_reference_sql
from shelfscope.scaling import groups
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    assert_rows_equal,
    get_data_dir,
    session_settings,
)

WITH_SQL = [
    pytest.param(query, id=name)
    for name, query in all_queries().items()
    if get_reference_sql(query)
]
WITHOUT_SQL = [
    pytest.param(query, id=name)
    for name, query in all_queries().items()
    if not get_reference_sql(query)
]


@pytest.mark.parametrize("query", WITH_SQL)
def test_matches_sql_on_sample_tables(spark, query):
    data_dir = get_data_dir("sf0.01")
    assert (
        assert_matches_sql(query(spark, data_dir), get_reference_sql(query), data_dir)
        > 0
    )


@pytest.mark.parametrize("query", WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, awkward_dir, query):
    assert (
        assert_matches_sql(
            query(spark, awkward_dir), get_reference_sql(query), awkward_dir
        )
        > 0
    )


@pytest.mark.parametrize("query", WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_matches_sql(query(spark, empty_dir), get_reference_sql(query), empty_dir)


@pytest.mark.parametrize("query", WITHOUT_SQL)
def test_queries_without_sql_return_no_rows_on_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "query",
    [
        cleaning.rejected_listings,
        competition.match_product_titles,
        competition.nearest_rival_listing,
        competition.seller_price_levels,
        competition.seller_rivals,
        competition.seller_spellings,
        history.price_cut_responses,
        history.relisting_groups,
        learned.brand_classifier,
        learned.product_catalogue,
    ],
)
def test_results_are_unchanged_when_most_keys_are_salted(
    spark, awkward_dir, monkeypatch, query
):
    unsalted_rows = query(spark, awkward_dir).collect()
    monkeypatch.setattr(groups, "HOT_KEY_ROWS", 1)
    monkeypatch.setattr(groups, "_SAMPLED", 1.0)
    with session_settings(spark, NO_BROADCAST_CONF):
        assert_rows_equal(query(spark, awkward_dir), unsalted_rows)
