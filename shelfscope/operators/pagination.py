"""Resolve next-page links for stored pages and measure the crawl depth of each search."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, struct, when

from shelfscope.functions import links
from shelfscope.operators.extraction import scan_next_buttons
from shelfscope.scaling.groups import keep_latest_per_key, lookup


def _with_pagination_links(fetches: DataFrame, pages: DataFrame) -> DataFrame:
    """Add each fetch's base URL, page number and next URL, and whether that URL is in ``pages``."""
    url = col("url")
    with_links = fetches.withColumns(
        {"base_url": links.base_url(url), "page_no": links.page_number(url)}
    ).withColumn("next_url", links.next_page_url(col("base_url"), col("page_no")))
    stored_urls = pages.select(
        "crawled_at", url.alias("next_url"), lit(True).alias("found")
    )
    joined = lookup(
        with_links, stored_urls.distinct(), ["crawled_at", "next_url"], "left"
    )
    has_next = col("has_next")
    return joined.withColumns(
        {
            "next_url": when(has_next, col("next_url")),
            "next_stored": when(has_next, col("found").isNotNull()),
        }
    ).drop("found")


def get_next_page_links(pages: DataFrame) -> DataFrame:
    """Return each page's next-page URL, if any, and whether it was stored in the same crawl."""
    fetches = scan_next_buttons(pages).dropDuplicates(["page_id"])
    return _with_pagination_links(fetches, pages).select(
        "page_id", "base_url", "page_no", "has_next", "next_url", "next_stored"
    )


def trace_pagination_chains(pages: DataFrame) -> DataFrame:
    """Trace how far the next-page links reach from the first page, per crawl and search.

    The outcome is "ended", "broken" if a next page was never stored, or "no_start". Only the
    latest fetch of each URL is used. Page n always links to the canonical URL of page n + 1, so
    the chain ends at the lowest canonical page with no stored successor; no iteration is needed.
    """
    parsed_pages = scan_next_buttons(pages)
    fetches = keep_latest_per_key(
        parsed_pages, ["crawled_at", "url"], ["fetched_at", "page_id"]
    )
    url = col("url")
    base_url = col("base_url")
    page_no = col("page_no")
    is_canonical = (url == base_url) | (
        (page_no > 1) & (url == links.next_page_url(base_url, page_no - 1))
    )
    is_terminal = is_canonical & ~coalesce("next_stored", lit(False))
    first_terminal_page = F.min(when(is_terminal, struct("page_no", "url", "has_next")))
    searches = (
        _with_pagination_links(fetches, pages)
        .groupBy("crawled_at", "base_url")
        .agg(
            count("*").alias("pages_stored"),
            when(bool_or(url == base_url), first_terminal_page).alias("stop"),
        )
    )
    last_page = col("stop")
    outcome = (
        when(last_page.isNull(), "no_start")
        .when(last_page["has_next"], "broken")
        .otherwise("ended")
    )
    return searches.select(
        "crawled_at",
        "base_url",
        "pages_stored",
        coalesce(last_page["page_no"], lit(0)).cast("bigint").alias("pages_reached"),
        last_page["url"].alias("last_url"),
        outcome.alias("outcome"),
    )
