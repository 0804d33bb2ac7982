"""Streaming extraction that writes cards to the raw directory while a crawl is still running."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, size
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, TimestampNTZType

from shelfscope.operators.extraction import explode_cards, scan_pages
from shelfscope.plans.crawl import write_cards
from shelfscope.schemas import record
from shelfscope.sources.scratch import cached
from shelfscope.sources.upserts import UpsertTable
from shelfscope.streaming.runner import start_job

_COUNT_COLUMNS = ("page_count", "empty_pages", "cards", "titled_cards", "priced_cards")
CRAWL_STATS_SCHEMA = record(
    crawled_at=TimestampNTZType(),
    **dict.fromkeys(_COUNT_COLUMNS, LongType()),
    last_fetched=TimestampNTZType(),
)


def _merge_crawl_stats(yields: DataFrame) -> DataFrame:
    """Aggregate partial statistics into one row per crawl, treating null counts as zero."""
    return yields.groupBy("crawled_at").agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS),
        F.max("last_fetched").alias("last_fetched"),
    )


def _compute_crawl_stats(pages: DataFrame, cards: DataFrame) -> DataFrame:
    """Compute partial statistics per crawl from scanned pages and their cards."""
    page_stats = pages.select(
        "crawled_at",
        lit(1).alias("page_count"),
        (size("cards") == 0).cast("int").alias("empty_pages"),
        col("fetched_at").alias("last_fetched"),
    )
    card_stats = cards.select(
        "crawled_at",
        lit(1).alias("cards"),
        col("name").isNotNull().cast("int").alias("titled_cards"),
        col("new_money").isNotNull().cast("int").alias("priced_cards"),
    )
    return _merge_crawl_stats(
        page_stats.unionByName(card_stats, allowMissingColumns=True)
    )


def _get_crawl_stats_table(spark: SparkSession, job_dir: str) -> UpsertTable:
    return UpsertTable(
        spark,
        f"{job_dir}/crawl_yield",
        CRAWL_STATS_SCHEMA,
        ["crawled_at"],
        _merge_crawl_stats,
    )


def read_crawl_stats(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the running page and card counts for each crawl."""
    return _get_crawl_stats_table(spark, job_dir).read()


def start_page_extraction(
    pages: DataFrame, raw_dir: str, job_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append each page's cards to ``raw_dir`` exactly once, as batches that the load job can read.

    Page IDs are kept in streaming state, so duplicates are dropped however late they arrive.
    Output batches are tagged with the micro-batch ID, so a replay overwrites them idempotently.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as scanned_pages:
            write_cards(scanned_pages, raw_dir, tag=f"_{batch_id:012d}")
            crawl_stats = _compute_crawl_stats(
                scanned_pages, explode_cards(scanned_pages)
            )
            _get_crawl_stats_table(batch_df.sparkSession, job_dir).upsert(
                batch_id, crawl_stats
            )

    return start_job(
        scan_pages(pages).dropDuplicates(["page_id"]), job_dir, process_batch, every
    )
