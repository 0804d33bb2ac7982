"""Price drop alerts, corrected when late crawls arrive.

Observations can be arbitrarily late, so the job uses tables instead of streaming state: the alerts,
each advert's latest observation, and the full history. Each stored observation records its
predecessor's timestamp and price. In-order data therefore needs only the latest observation, and
a late arrival needs only its own advert's history from its crawl date onward.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, lag, lead, max_by, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    TimestampNTZType,
)

from shelfscope.operators.sightings import (
    get_latest_per_crawl,
    extract_observations,
    advert_history_window,
)
from shelfscope.rules import DEFAULT_RULES, CleaningRules
from shelfscope.schemas import record
from shelfscope.sources.scratch import work_tables
from shelfscope.sources.upserts import UpsertTable
from shelfscope.streaming.runner import start_job

_PRICE_TRANSITION_SCHEMA = record(
    item=StringType(),
    crawled_at=TimestampNTZType(),
    price=DoubleType(),
    previous_at=TimestampNTZType(),
    previous_price=DoubleType(),
    line_id=LongType(),
    day=DateType(),
)
_OBSERVATION_KEYS = ("item", "crawled_at")
_ALERT_CONDITION_TEMPLATE = "10 * {0}price <= 9 * {0}previous_price"


def _get_alert_table(spark: SparkSession, job_dir: str) -> UpsertTable:
    """Return the alert table, in which rows that no longer qualify act as retractions."""
    return UpsertTable(
        spark, f"{job_dir}/alerts", _PRICE_TRANSITION_SCHEMA, _OBSERVATION_KEYS
    )


def read_alerts(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the observations priced at least 10% below the advert's previous observation."""
    alerts = (
        _get_alert_table(spark, job_dir)
        .read()
        .filter(_ALERT_CONDITION_TEMPLATE.format(""))
    )
    drop_pct = 100 * (col("previous_price") - col("price")) / col("previous_price")
    return alerts.drop("line_id", "day").withColumn("drop_pct", drop_pct)


def _read_related_observations(
    incoming: DataFrame,
    batch_id: int,
    latest_table: UpsertTable,
    history_table: UpsertTable,
) -> DataFrame:
    """Read the stored observations that the incoming ones may follow, precede or replace."""
    latest = latest_table.read_before(
        batch_id, lambda df: df.join(incoming, "item", "left_semi")
    )
    joined = incoming.join(
        latest.select("item", col("crawled_at").alias("newest_at")), "item"
    )
    late_arrivals = joined.filter(col("crawled_at") < col("newest_at"))
    start_date = late_arrivals.agg(F.min("crawled_at").cast("date")).first()[0]
    if start_date is None:
        return latest

    def filter_affected_history(df: DataFrame) -> DataFrame:
        return df.filter(col("day") >= start_date).join(
            late_arrivals, "item", "left_semi"
        )

    return latest.union(history_table.read_before(batch_id, filter_affected_history))


def _detect_changed_observations(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return new or changed observations, with any prior values in the ``stored`` column."""
    values = struct("line_id", "price", "previous_at", "previous_price")
    stored = existing.select(*incoming.columns, values.alias("stored"))
    # Each side has at most one row per advert and crawl, so a single shuffle by advert is safe.
    by_advert = stored.unionByName(incoming, allowMissingColumns=True).repartition(
        "item"
    )
    observations = by_advert.groupBy(*_OBSERVATION_KEYS).agg(
        F.max("line_id").alias("line_id"),
        max_by("price", "line_id").alias("price"),
        F.max("stored").alias("stored"),
    )
    unbounded_window = advert_history_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    earliest_stored = first("stored", ignorenulls=True).over(unbounded_window)
    lag_columns = {
        name: coalesce(lag(column).over(advert_history_window()), earliest_stored[name])
        for name, column in (("previous_at", "crawled_at"), ("previous_price", "price"))
    }
    is_latest = lead("crawled_at").over(advert_history_window()).isNull()
    transitions = observations.withColumns(
        {**lag_columns, "is_latest": is_latest, "day": col("crawled_at").cast("date")}
    )
    return transitions.filter(~values.eqNullSafe(col("stored")))


def apply_batch(observations: DataFrame, batch_id: int, job_dir: str) -> None:
    """Upsert one micro-batch into the job's tables. A replay applies only the missing writes."""
    spark = observations.sparkSession
    latest_table = UpsertTable(
        spark, f"{job_dir}/latest", _PRICE_TRANSITION_SCHEMA, ["item"]
    )
    history_table = UpsertTable(
        spark,
        f"{job_dir}/sightings",
        _PRICE_TRANSITION_SCHEMA,
        _OBSERVATION_KEYS,
        order=["day"],
    )
    with work_tables(spark) as stage:
        incoming = stage(get_latest_per_crawl(observations))
        changes = stage(
            _detect_changed_observations(
                incoming,
                _read_related_observations(
                    incoming, batch_id, latest_table, history_table
                ),
            )
        )
        is_or_was_alert = f"{_ALERT_CONDITION_TEMPLATE.format('')} OR {_ALERT_CONDITION_TEMPLATE.format('stored.')}"
        _get_alert_table(spark, job_dir).upsert(
            batch_id, changes.filter(is_or_was_alert)
        )
        history_table.upsert(batch_id, changes)
        latest_table.upsert(batch_id, changes.filter("is_latest"))


def start_price_alerts(
    raw: DataFrame,
    job_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that updates the alerts on each micro-batch, handling out-of-order crawls."""
    observations = extract_observations(raw, rules).select(
        *_OBSERVATION_KEYS, "line_id", "price"
    )
    return start_job(
        observations,
        job_dir,
        lambda batch_df, batch_id: apply_batch(batch_df, batch_id, job_dir),
        every,
    )
