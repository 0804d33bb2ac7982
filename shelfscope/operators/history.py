"""Track advert changes across crawls. Every function takes a sightings DataFrame."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    product,
    try_divide,
    when,
)

from shelfscope.functions.categories import PRICE_SEGMENTS
from shelfscope.functions.numbers import parse_price
from shelfscope.functions.times import hours_between, timestamp_ntz_literal
from shelfscope.operators.sightings import get_latest_per_crawl, advert_history_window
from shelfscope.scaling.groups import salted_lookup
from shelfscope.sources.scratch import checkpoint_eagerly


def build_price_history(sightings: DataFrame) -> DataFrame:
    """Build a gapless SCD Type 2 price history per advert. Current rows have null ``valid_to``."""
    price_changed = ~col("price").eqNullSafe(lag("price").over(advert_history_window()))
    versions = (
        get_latest_per_crawl(sightings)
        .withColumn("changed", price_changed)
        .withColumn(
            "version", count_if("changed").over(advert_history_window()).cast("int")
        )
        .groupBy("item", "version", "price")
        .agg(F.min("crawled_at").alias("valid_from"), count("*").alias("sightings"))
    )
    return versions.select(
        "item",
        "version",
        "price",
        lag("price").over(advert_history_window("version")).alias("previous_price"),
        "valid_from",
        lead("valid_from").over(advert_history_window("version")).alias("valid_to"),
        "sightings",
    )


def listing_spells(
    sightings: DataFrame, max_gap: timedelta = timedelta(days=7)
) -> DataFrame:
    """Group each advert's sightings into sessions (``spell``), splitting on gaps over ``max_gap``.

    A session ``is_open`` if its last sighting is within ``max_gap`` of the latest crawl.
    """
    crawled_at = col("crawled_at")
    is_new_session = crawled_at - lag(crawled_at).over(advert_history_window()) > lit(
        max_gap
    )
    sessions = checkpoint_eagerly(
        get_latest_per_crawl(sightings)
        .withColumn("resumes", is_new_session)
        .withColumn(
            "spell", (1 + count_if("resumes").over(advert_history_window())).cast("int")
        )
        .groupBy("item", "spell")
        .agg(
            F.min(crawled_at).alias("first_seen"),
            F.max(crawled_at).alias("last_seen"),
            count("*").alias("sightings"),
            min_by("price", crawled_at).alias("first_price"),
            max_by("price", crawled_at).alias("last_price"),
        )
    )
    latest_crawl = sessions.agg(F.max("last_seen")).scalar()
    return sessions.withColumn(
        "is_open", latest_crawl - col("last_seen") <= lit(max_gap)
    )


def estimate_advert_survival(sightings: DataFrame) -> DataFrame:
    """Estimate the probability that a listing session exceeds ``days``, per price segment.

    Uses the Kaplan-Meier estimator. Open sessions are right-censored: they count as at risk while
    observed, but not as ended. A session's first price determines its segment.
    """
    durations = (
        listing_spells(sightings)
        .groupBy(
            PRICE_SEGMENTS.label_for(col("first_price")).alias("price_bucket"),
            datediff(col("last_seen"), col("first_seen")).alias("days"),
        )
        .agg(
            count_if(~col("is_open")).alias("ended"), count_if("is_open").alias("open")
        )
    )
    window = Window.partitionBy("price_bucket")
    ended = col("ended")
    at_risk = col("at_risk")
    at_risk_count = F.sum(ended + col("open")).over(window.orderBy(desc("days")))
    survival = product(1 - ended / at_risk).over(window.orderBy("days"))
    return durations.withColumn("at_risk", at_risk_count).withColumn(
        "survival", survival
    )


def inflated_discounts(
    sightings: DataFrame, lookback: timedelta = timedelta(days=30)
) -> DataFrame:
    """Count each seller's strikethrough prices more than 10% above the advert's recent high.

    A claim is a strikethrough price above the current price. It is checkable if the advert was
    seen, under any seller, during the preceding ``lookback`` period.
    """
    microsecond = timedelta(microseconds=1)
    since_epoch = col("crawled_at") - timestamp_ntz_literal(datetime(1970, 1, 1))
    epoch_micros = (since_epoch.cast("decimal(18, 6)") * 1_000_000).cast("bigint")
    lookback_window = advert_history_window("clock").rangeBetween(
        -(lookback // microsecond), -1
    )
    claimed_price = col("claimed")
    recent_high = col("recent_high")
    seller_stats = (
        get_latest_per_crawl(
            sightings, "seller", parse_price(col("old_money")).alias("claimed")
        )
        .withColumn("clock", epoch_micros)
        .withColumn("recent_high", F.max("price").over(lookback_window))
        .filter(col("seller").isNotNull() & (claimed_price > col("price")))
        .groupBy("seller")
        .agg(
            count("*").alias("claims"),
            count(recent_high).alias("checkable"),
            count_if(10 * claimed_price > 11 * recent_high).alias("inflated"),
        )
    )
    return seller_stats.withColumn(
        "inflated_share", try_divide("inflated", "checkable")
    )


def _count_price_cuts(sightings: DataFrame) -> DataFrame:
    """Count price cuts of at least 5% per title, crawl and seller."""
    previous_price = lag("price").over(advert_history_window())
    return (
        get_latest_per_crawl(sightings, "name", "seller")
        .withColumn("is_cut", 20 * col("price") <= 19 * previous_price)
        .filter(col("is_cut") & col("seller").isNotNull() & (col("name") != ""))
        .groupBy("name", "crawled_at", "seller")
        .agg(count("*").alias("cuts"))
    )


def price_cut_responses(sightings: DataFrame, max_hours: float = 168) -> DataFrame:
    """Compute how often and how quickly competitors follow each seller's price cuts on a title.

    To avoid a pairwise self-join, cuts are aggregated into one event per title and crawl, which
    records whether a single seller made them all. The response to a cut is the next event, unless
    that event has only the same seller; then it is the first event after that seller's run.
    """
    cuts = checkpoint_eagerly(_count_price_cuts(sightings))
    crawled_at = col("crawled_at")
    sole_seller = col("sole_seller")
    sole_seller_agg = when(F.min("seller") == F.max("seller"), F.min("seller"))
    window = Window.partitionBy("name").orderBy(crawled_at.desc())
    run_end = when(~sole_seller.eqNullSafe(col("next_seller")), col("next_at"))
    later_events_window = window.rowsBetween(Window.unboundedPreceding, -1)
    cut_events = (
        cuts.groupBy("name", "crawled_at")
        .agg(sole_seller_agg.alias("sole_seller"))
        .withColumns(
            {
                "next_at": lag(crawled_at).over(window),
                "next_seller": lag(sole_seller).over(window),
            }
        )
        .withColumn("after_run", F.min(run_end).over(later_events_window))
    )
    response_at = when(col("next_seller") == col("seller"), col("after_run"))
    hours = hours_between(crawled_at, response_at.otherwise(col("next_at")))
    followed_cuts = when(hours <= max_hours, col("cuts")).otherwise(0)
    return (
        salted_lookup(cuts, cut_events, ["name", "crawled_at"])
        .groupBy("seller")
        .agg(
            F.sum("cuts").alias("cuts"),
            F.sum(followed_cuts).alias("followed"),
            try_divide(F.sum(followed_cuts * hours), F.sum(followed_cuts)).alias(
                "avg_hours"
            ),
        )
    )
