"""Number formatting for the dashboard. Nulls are preserved."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, format_number, lit


def format_count(column: str) -> Column:
    """Format a count, e.g. 1234 as "1,234"."""
    return format_number(column, 0)


def format_money(column: str, decimal_places: int) -> Column:
    """Format an amount in Brazilian reais, e.g. 1234.5 as "R$ 1,234.50"."""
    return concat(lit("R$ "), format_number(column, decimal_places))


def format_rating(column: str) -> Column:
    """Format a rating, e.g. 4.5 as "4.50"."""
    return format_number(column, 2)


def format_percent(column: str) -> Column:
    """Format a percentage, e.g. 12.34 as "12.3%"."""
    return concat(format_number(column, 1), lit("%"))
