"""URL helpers for marketplace adverts and paginated search results."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    floor,
    length,
    lit,
    regexp_extract,
    substr,
    substring_index,
    when,
)

# From page 2 on, a search URL ends in _Desde_<position of the page's first card>_NoIndex_True.
OFFSET_MARKER = "_Desde_"
OFFSET_SUFFIX = "_NoIndex_True"
CARDS_PER_PAGE = 50


def item_of(url: Column) -> Column:
    """Return an advert's canonical URL, without the volatile query string and fragment."""
    return substring_index(substring_index(url, "?", 1), "#", 1)


def base_url(url: Column) -> Column:
    """Strip the pagination offset to get the URL of the search's first page."""
    return substring_index(url, OFFSET_MARKER, 1)


def is_first_page(url: Column) -> Column:
    """Return whether the URL has no pagination offset."""
    return ~url.contains(OFFSET_MARKER)


def page_number(url: Column) -> Column:
    """Return the 1-based page number, defaulting to 1 if the offset cannot be parsed."""
    suffix = substr(url, length(base_url(url)) + 1)
    digits = regexp_extract(suffix, f"^{OFFSET_MARKER}([0-9]{{1,9}})(?![0-9])", 1)
    offset = when(digits == "", 1).otherwise(digits.cast("bigint"))
    return (1 + floor((offset - 1) / CARDS_PER_PAGE)).cast("int")


def next_page_url(search_url: Column, page_count: Column) -> Column:
    """Build the URL of the page that follows the first ``page_count`` pages of a search."""
    offset = page_count.cast("bigint") * CARDS_PER_PAGE + 1
    return concat(
        search_url, lit(OFFSET_MARKER), offset.cast("string"), lit(OFFSET_SUFFIX)
    )
