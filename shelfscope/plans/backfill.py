"""Backfill job: rebuild the snapshot that each historical daily load would have published."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, last, sequence
from pyspark.sql.types import DateType, StructField, StructType

from shelfscope.operators.cleaning import clean_listings
from shelfscope.rules import DEFAULT_RULES, CleaningRules
from shelfscope.schemas import CLEAN_LISTING_SCHEMA
from shelfscope.sources import folders, snapshots
from shelfscope.sources.raw_feed import BATCH_SUFFIX

_DATED_LISTING_SCHEMA = StructType(
    [*CLEAN_LISTING_SCHEMA.fields, StructField("run_date", DateType())]
)
_DAYS_METADATA_FILE = "_days.json"


def _get_batch_run_dates(landed_files: DataFrame) -> DataFrame:
    """Map each batch to its run date, which is the landing date rather than the crawl date."""
    batches = landed_files.filter(col("source_file").endswith(BATCH_SUFFIX))
    return batches.select(
        "source_file", col("landed_at").cast("date").alias("run_date")
    )


def backfill(
    raw: DataFrame,
    landed_files: DataFrame,
    snapshots_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
    run_time: datetime | None = None,
    days: Collection[date] | None = None,
) -> None:
    """Write the snapshots for ``days`` (default: all days) in one job, partitioned by run date.

    Publishes a single version whose metadata lists the days it covers. It supersedes earlier
    versions for those days, even if no rows pass cleaning; other days are unaffected. If ``raw``
    is partitioned by ``source_file``, only the files for ``days`` are read.
    """
    spark, batch_dates = raw.sparkSession, _get_batch_run_dates(landed_files)
    if days is None:
        days = [
            row.run_date for row in batch_dates.select("run_date").distinct().collect()
        ]
    else:
        batch_dates = batch_dates.filter(col("run_date").isin(list(days)))
    cleaned = clean_listings(
        raw.join(batch_dates, "source_file"), rules, run_time, within=["run_date"]
    )
    with snapshots.new_version(spark, snapshots_dir) as version_dir:
        rebalanced = cleaned.hint("rebalance", "run_date").withColumn(
            "day", col("run_date")
        )
        rebalanced.write.partitionBy("day").parquet(version_dir)
        folders.write_json_metadata(
            spark,
            f"{version_dir}/{_DAYS_METADATA_FILE}",
            sorted(map(date.isoformat, days)),
        )


def read_snapshots(spark: SparkSession, snapshots_dir: str) -> DataFrame:
    """Read the latest snapshot for each ``run_date``."""
    latest_path_by_day = {}
    for version_dir in snapshots.iter_complete_versions(spark, snapshots_dir):
        for day in folders.read_json_metadata(
            spark, f"{version_dir}/{_DAYS_METADATA_FILE}"
        ):
            latest_path_by_day.setdefault(day, f"{version_dir}/day={day}")
    paths = [
        folders.literal_path(path)
        for path in latest_path_by_day.values()
        if folders.exists(spark, path)
    ]
    return spark.read.schema(_DATED_LISTING_SCHEMA).parquet(
        *paths, recursiveFileLookup=True
    )


def build_backfill_run_log(
    raw: DataFrame, landed_files: DataFrame, snapshots_dir: str
) -> DataFrame:
    """Return input counts, output counts and the resulting table size for each calendar day.

    The table size is forward-filled for days without a snapshot.
    """
    line_counts = raw.groupBy("source_file").agg(count("*").alias("lines"))
    input_counts = (
        _get_batch_run_dates(landed_files)
        .join(line_counts, "source_file", "left")
        .groupBy("run_date")
        .agg(count("*").alias("new_files"), F.sum("lines").alias("rows_read"))
    )
    output_counts = (
        read_snapshots(raw.sparkSession, snapshots_dir)
        .groupBy("run_date")
        .agg(count("*").alias("rows_clean"))
    )
    date_spine = (
        _get_batch_run_dates(landed_files)
        .agg(sequence(F.min("run_date"), F.max("run_date")).alias("days"))
        .select(explode("days").alias("run_date"))
    )
    latest_row_count = last("rows_clean", ignorenulls=True).over(
        Window.orderBy("run_date")
    )
    daily_counts = date_spine.join(input_counts, "run_date", "left").join(
        output_counts, "run_date", "left"
    )
    return daily_counts.withColumn("table_rows", latest_row_count).fillna(0)
