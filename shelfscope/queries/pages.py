"""Queries over stored search-result pages."""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import extraction, pagination
from shelfscope.plans import crawl
from shelfscope.plans.warehouse import Warehouse
from shelfscope.queries import RUN_TIME
from shelfscope.sources.scratch import new_scratch_dir
from shelfscope.sources.tables import read_brand_dictionary, read_rules, read_table


def _read_result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "result_pages")


def extract_crawl_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract product cards into one JSONL batch per crawl and read them back."""
    raw_dir = new_scratch_dir(spark, "feed")
    crawl.extract_feed(_read_result_pages(spark, data_dir), raw_dir)
    return crawl.read_cards(spark, raw_dir)


def crawl_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract cards from all pages, load the batches and return the clean table."""
    root = new_scratch_dir(spark, "crawl")
    warehouse = Warehouse(spark, root)
    rules = read_rules(spark, data_dir)
    crawl.extract_and_load(
        _read_result_pages(spark, data_dir), f"{root}/raw", warehouse, rules, RUN_TIME
    )
    return warehouse.listings()


def selector_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fallback selector matched each field, per crawl."""
    return extraction.compute_selector_coverage(
        extraction.extract_cards(_read_result_pages(spark, data_dir))
    )


def first_page_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's weekly share of first-page cards and of all cards."""
    cards = extraction.extract_cards(_read_result_pages(spark, data_dir))
    return extraction.compute_first_page_share(
        cards, read_brand_dictionary(spark, data_dir)
    )


def next_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's next-page URL and whether it was already fetched in the same crawl."""
    return pagination.get_next_page_links(_read_result_pages(spark, data_dir))


def follow_pagination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pagination depth reached by each search in each crawl."""
    return pagination.trace_pagination_chains(_read_result_pages(spark, data_dir))
