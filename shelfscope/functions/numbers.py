"""Numeric parsing of the Brazilian Portuguese text on product cards."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    replace,
    try_multiply,
    when,
)

MAX_BIGINT = 2**63 - 1

# A cast alone would also accept "2d", "0x1p3", "NaN" and "Infinity".
_DECIMAL_PATTERN = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)

# Case-insensitive "mil" or "k", including the Kelvin sign, which also lowercases to "k".
_THOUSANDS_PATTERN = r"(?i)mil|k|\x{212A}"


def _parse_finite_number(text: Column) -> Column:
    number = regexp_extract(text, _DECIMAL_PATTERN, 1).try_cast("double")
    return nullif(nullif(number, lit(math.inf)), lit(-math.inf))


def parse_price(text: Column) -> Column:
    """Parse "1.234,56" as 1234.56. Return null for non-numeric text, including "R$ 5"."""
    ungrouped = replace(text, lit("."))
    return _parse_finite_number(replace(ungrouped, lit(","), lit(".")))


def parse_rating(text: Column) -> Column:
    """Parse "4.8", "4,8" or "4,8 ou" as 4.8, without a range check. Return null if unparseable."""
    return _parse_finite_number(replace(replace(text, lit(","), lit(".")), lit("ou")))


def sales_estimate(text: Column) -> Column:
    """Parse "+5mil vendidos" as 5000: the first integer, times 1000 if "mil" or "k" is present.

    Text without digits returns 0, and values that overflow a bigint are capped at ``MAX_BIGINT``.
    """
    digits = concat(lit("0"), regexp_extract(text, "[0-9]+", 0))
    multiplier = when(text.rlike(_THOUSANDS_PATTERN), 1000).otherwise(1)
    sales = try_multiply(digits.try_cast("bigint"), multiplier)
    return when(text.isNull(), 0).otherwise(coalesce(sales, lit(MAX_BIGINT)))


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value <= low, low).when(value >= high, high).otherwise(value)


def round_mean_for_ranking(mean: Column) -> Column:
    """Round off floating-point error from summation order, so equal means tie in a ranking."""
    return F.round(mean, 8)
