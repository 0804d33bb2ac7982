"""Daily price aggregates per brand, updated incrementally from a stream of raw listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from shelfscope.functions.numbers import parse_price
from shelfscope.functions.words import brand_of, brand_or_unknown, brand_text
from shelfscope.operators.sightings import filter_priced_cards
from shelfscope.rules import DEFAULT_RULES, CleaningRules
from shelfscope.schemas import record
from shelfscope.sources.upserts import UpsertTable
from shelfscope.streaming.runner import start_job

DAILY_PRICES_SCHEMA = record(
    crawl_date=DateType(),
    brand=StringType(),
    listings=LongType(),
    avg_price=DoubleType(),
    min_price=DoubleType(),
    max_price=DoubleType(),
    discounted=LongType(),
)


def _get_price_table(spark: SparkSession, job_dir: str) -> UpsertTable:
    return UpsertTable(
        spark, f"{job_dir}/daily_prices", DAILY_PRICES_SCHEMA, ["crawl_date", "brand"]
    )


def read_daily_prices(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the job's output table, which has one row per crawl date and brand."""
    return _get_price_table(spark, job_dir).read()


def aggregate_daily_brand_prices(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Compute listing counts, price statistics and discount counts for batch or streaming input."""
    return (
        filter_priced_cards(raw, rules)
        .groupBy(
            col("crawled_at").cast("date").alias("crawl_date"),
            brand_or_unknown(brand_of(brand_text(), rules.brand_keywords)).alias(
                "brand"
            ),
        )
        .agg(
            count("*").alias("listings"),
            avg("price").alias("avg_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            count_if(parse_price(col("old_money")) > col("price")).alias("discounted"),
        )
    )


def start_daily_prices(
    raw: DataFrame,
    job_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that upserts the aggregates changed by each micro-batch.

    There is no watermark, so late data always counts toward its crawl date. The state holds
    one small row per date and brand.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        _get_price_table(batch_df.sparkSession, job_dir).upsert(batch_id, batch_df)

    return start_job(
        aggregate_daily_brand_prices(raw, rules), job_dir, upsert_batch, every, "update"
    )
