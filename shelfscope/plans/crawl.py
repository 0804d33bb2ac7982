"""Extraction job: convert stored result pages into one raw JSONL batch per crawl."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import IntegerType, LongType, StringType, StructType

from shelfscope.functions.times import minute_stamp
from shelfscope.operators.extraction import explode_cards, parse_distinct_pages
from shelfscope.plans.load import LoadResult, load_new_batches
from shelfscope.plans.warehouse import Warehouse
from shelfscope.rules import DEFAULT_RULES, CleaningRules
from shelfscope.schemas import CARD_SCHEMA, record
from shelfscope.sources import jsonl, raw_feed

_LINEAGE_SCHEMA = record(
    page_id=LongType(), card_pos=IntegerType(), source_file=StringType()
)
FEED_CARD_SCHEMA = StructType([*_LINEAGE_SCHEMA.fields, *CARD_SCHEMA.fields])


def format_batch_name(crawled_at: Column, tag: str = "") -> Column:
    """Build the batch file name for a crawl, such as listings_20250303_0600.jsonl."""
    suffix = lit(tag + raw_feed.BATCH_SUFFIX)
    return concat(lit("listings_"), minute_stamp(crawled_at), suffix)


def write_cards(parsed_pages: DataFrame, raw_dir: str, tag: str = "") -> None:
    """Write cards from parsed pages to one batch per crawl, ordered by page and card position."""
    batch_name = format_batch_name(col("crawled_at"), tag)
    cards = explode_cards(
        parsed_pages.repartitionByRange(batch_name, "page_id")
    ).withColumn("source_file", batch_name)
    raw_feed.write_batches(
        cards.select(*FEED_CARD_SCHEMA.names), raw_dir, ["page_id", "card_pos"]
    )


def read_cards(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Read cards from a directory of extracted batches, with their source page and position."""
    return jsonl.read_jsonl(spark, raw_dir, FEED_CARD_SCHEMA).select(
        *FEED_CARD_SCHEMA.names
    )


def extract_feed(pages: DataFrame, raw_dir: str) -> None:
    """Extract cards into ``raw_dir``. A rerun overwrites only the batches of the same crawls."""
    write_cards(parse_distinct_pages(pages), raw_dir)


def extract_and_load(
    pages: DataFrame,
    raw_dir: str,
    warehouse: Warehouse,
    rules: CleaningRules = DEFAULT_RULES,
    run_time: datetime | None = None,
) -> LoadResult:
    """Extract the pages and then load the batches that are new to the warehouse."""
    extract_feed(pages, raw_dir)
    if not raw_feed.list_batches(warehouse.spark, raw_dir):
        return LoadResult(read=[], skipped=0, published=False)
    return load_new_batches(raw_dir, warehouse, rules, run_time)
