"""A cumulative table of clean offers, updated incrementally from a stream of raw listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType, TimestampNTZType

from shelfscope.operators.cleaning import ARRIVAL_ORDER, clean_offers
from shelfscope.rules import DEFAULT_RULES, CleaningRules
from shelfscope.scaling.groups import keep_latest_per_key
from shelfscope.schemas import CLEAN_LISTING_SCHEMA, OFFER_KEY, record
from shelfscope.sources.upserts import UpsertTable
from shelfscope.streaming.runner import start_job

OFFER_SCHEMA = StructType(
    [
        *record(line_id=LongType()),
        *(field for field in CLEAN_LISTING_SCHEMA if field.name != "_datetime"),
        *record(
            sightings=LongType(),
            first_seen=TimestampNTZType(),
            last_seen=TimestampNTZType(),
        ),
    ]
)


def _merge_offers(versions: DataFrame) -> DataFrame:
    """Merge each offer's versions. The latest is chosen by file and line, not by batch order."""
    return keep_latest_per_key(
        versions,
        OFFER_KEY,
        ARRIVAL_ORDER,
        sightings=F.sum("sightings"),
        first_seen=F.min("first_seen"),
        last_seen=F.max("last_seen"),
    )


def _get_offer_table(spark: SparkSession, job_dir: str) -> UpsertTable:
    return UpsertTable(
        spark, f"{job_dir}/offers", OFFER_SCHEMA, OFFER_KEY, _merge_offers
    )


def read_offers(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read each offer's latest row, with its observation count and first and last seen times."""
    return _get_offer_table(spark, job_dir).read()


def start_offer_upsert(
    raw: DataFrame,
    job_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each batch's offers. The table is the only state, so late data is never dropped."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        offers = clean_offers(
            batch_df,
            rules,
            sightings=count("*"),
            first_seen=F.min("crawled_at"),
            last_seen=F.max("crawled_at"),
        )
        _get_offer_table(batch_df.sparkSession, job_dir).upsert(batch_id, offers)

    return start_job(raw, job_dir, upsert_batch, every)
