"""Date and time arithmetic on timezone-naive timestamps.

Values are never converted to instants, so results do not depend on the session time zone or its
daylight saving transitions.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_sub, lit, substring_index, translate, weekday


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal with the datetime's wall-clock time."""
    return lit(dt.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def week_of(time: Column) -> Column:
    """Return the week start date: the Monday on or before the timestamp."""
    day = time.cast("date")
    return date_sub(day, weekday(day))


def hours_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional hours."""
    return (end - start).cast("decimal(20, 6)").cast("double") / 3600


def minute_stamp(time: Column) -> Column:
    """Format the timestamp as yyyyMMdd_HHmm."""
    return translate(substring_index(time.cast("string"), ":", 2), " -:", "_")
