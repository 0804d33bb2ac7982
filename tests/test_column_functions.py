"""Tests for number, category, URL, time and formatting column functions on synthetic inputs."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import array

from shelfscope.functions import display, links, numbers, times
from shelfscope.functions.categories import (
    DEMAND_LEVELS,
    PRICE_BANDS,
    PRICE_SEGMENTS,
    BucketScale,
)
from tests.support import evaluate_column_function


def assert_cases(spark, function, cases: dict, dtype="string"):
    assert (
        dict(
            zip(
                cases,
                evaluate_column_function(spark, function, cases, dtype),
                strict=True,
            )
        )
        == cases
    )


def test_parse_price_handles_thousands_dot_and_decimal_comma(spark):
    cases = {
        "4.321,09": 4321.09,
        "3.500": 3500.0,
        "1899": 1899.0,
        "27.5": 275.0,
        " 2.100\t": 2100.0,
        "-1.200": -1200.0,
        ",5": 0.5,
        "2e3": 2000.0,
    }
    assert_cases(spark, numbers.parse_price, cases)


def test_parse_price_returns_null_unless_finite_decimal(spark):
    invalid_values = [
        None,
        "",
        " ",
        "R$ 3.150",
        "2d",
        "0x10",
        "2_600",
        "NaN",
        "Infinity",
        "1e999",
        "1,2,3",
    ]
    assert_cases(spark, numbers.parse_price, dict.fromkeys(invalid_values))


def test_parse_rating_does_not_validate_range(spark):
    valid_cases = {
        "4,6": 4.6,
        "4.2": 4.2,
        "3,9 ou": 3.9,
        "\n5 ": 5.0,
        "7": 7.0,
        "-1": -1.0,
    }
    invalid_cases = dict.fromkeys(
        [None, "", "4,8 ou 5", "4,6 OU", "nan", "+100 vendidos"]
    )
    assert_cases(spark, numbers.parse_rating, valid_cases | invalid_cases)


def test_sales_estimate_parses_first_integer_with_optional_thousands_multiplier(spark):
    cases = {
        "+500 vendidos": 500,
        "+10mil vendidos": 10_000,
        "3K vendas": 3000,
        "+1.7 MIL": 1000,
        "+1.000": 1,
        "Kit com 2": 2000,
        "mil": 0,
        "": 0,
        None: 0,
        "0" * 30 + "7": 7,
        "9" * 30: numbers.MAX_BIGINT,
        "9" * 17 + "k": numbers.MAX_BIGINT,
    }
    assert_cases(spark, numbers.sales_estimate, cases)


def test_clip_preserves_null(spark):
    cases = {-1.0: 0.0, 4.5: 4.5, 7.0: 5.0, None: None}
    assert_cases(spark, lambda value: numbers.clip(value, 0.0, 5.0), cases, "double")


@pytest.mark.parametrize("scale", [PRICE_SEGMENTS, PRICE_BANDS, DEMAND_LEVELS])
def test_boundary_value_falls_in_upper_bucket(spark, scale):
    below_boundary = {
        limit - 0.01: label
        for limit, label in zip(scale.limits, scale.labels, strict=False)
    }
    at_boundary = dict(zip(map(float, scale.limits), scale.labels[1:], strict=True))
    assert_cases(
        spark,
        scale.label_for,
        below_boundary | at_boundary | {None: scale.labels[-1]},
        "double",
    )


def test_bucket_scale_requires_boundary_between_adjacent_labels():
    with pytest.raises(ValueError, match="one limit"):
        BucketScale(("low", "middle", "high"), (1,))


def test_item_key_strips_url_query_and_fragment(spark):
    cases = {"/a?x=1#y": "/a", "/a#y?x": "/a", "/a": "/a", "?x": "", None: None}
    assert_cases(spark, links.item_of, cases)


def test_page_number_uses_first_url_offset(spark):
    cases = {
        "/s/": 1,
        "/s/_Desde_50": 1,
        "/s/_Desde_51_NoIndex_True": 2,
        "/s/_Desde_0101_Desde_501": 3,
        "/s/_Desde_0": 0,
        "/s/_Desde_x_Desde_51": 1,
        "/s/_Desde_1234567890": 1,
    }
    assert_cases(spark, links.page_number, cases)


def test_timestamp_ntz_functions_ignore_daylight_saving(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    monday = datetime(2025, 3, 10)
    timestamps = [dst_gap_time, monday]
    dtype = "timestamp_ntz"
    midnight = times.timestamp_ntz_literal(datetime(2025, 3, 9))

    assert evaluate_column_function(spark, times.minute_stamp, timestamps, dtype) == [
        "20250309_0230",
        "20250310_0000",
    ]
    assert evaluate_column_function(spark, times.week_of, timestamps, dtype) == [
        date(2025, 3, 3),
        monday.date(),
    ]
    hours = evaluate_column_function(
        spark, lambda ts: times.hours_between(midnight, ts), timestamps, dtype
    )
    assert hours == [2.5, 24.0]


def test_display_formatting(spark):
    formatted = array(
        display.format_count("value"),
        display.format_money("value", 2),
        display.format_rating("value"),
        display.format_percent("value"),
    )
    assert evaluate_column_function(
        spark, lambda _: formatted, [4.5, 61234.56, None], "double"
    ) == [
        ["4", "R$ 4.50", "4.50", "4.5%"],
        ["61,235", "R$ 61,234.56", "61,234.56", "61,234.6%"],
        [None] * 4,
    ]
