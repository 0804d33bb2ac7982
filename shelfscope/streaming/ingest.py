"""The load job as a file stream, tracking progress with a checkpoint instead of the manifest."""

from datetime import datetime

from pyspark.sql import DataFrame

from shelfscope.operators import cleaning, feeds
from shelfscope.plans.warehouse import Warehouse
from shelfscope.rules import DEFAULT_RULES, CleaningRules
from shelfscope.scaling.groups import keep_latest_per_key
from shelfscope.schemas import OFFER_KEY
from shelfscope.sources import folders, raw_feed
from shelfscope.streaming.runner import start_job


def _list_unpublished_batches(warehouse: Warehouse, staging_dir: str) -> list[str]:
    """List the paths of micro-batches staged after the last published one, newest first."""
    pending_paths = []
    for name in reversed(folders.list_names(warehouse.spark, staging_dir)):
        if folders.is_complete(warehouse.spark, f"{staging_dir}/{name}"):
            break
        pending_paths.append(f"{staging_dir}/{name}")
    return pending_paths


def ingest_new_batches(
    raw_dir: str,
    warehouse: Warehouse,
    rules: CleaningRules = DEFAULT_RULES,
    run_time: datetime | None = None,
    max_files: int | None = None,
) -> bool:
    """Overwrite the outputs with listings from all new batches; return whether the table changed.

    Micro-batches of up to ``max_files`` files are cleaned into a durable staging area and then
    published as a single snapshot, so the batch size does not affect the result. They are marked
    complete only after publishing: if a run stops earlier, the next run picks them up.
    """
    spark = warehouse.spark
    job_dir = warehouse.folder("ingest")
    staging_dir = f"{job_dir}/staged"

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        cards = feeds.parse_or_fail(raw_feed.with_line_ids(batch_df))
        offers = cleaning.clean_offers(cards, rules, raw_feed.LINE_ORDER)
        offers.write.mode("overwrite").parquet(f"{staging_dir}/{batch_id:012d}")

    line_stream = raw_feed.stream_lines(spark, raw_dir, f"{job_dir}/copies", max_files)
    start_job(line_stream, job_dir, stage_batch).awaitTermination()

    pending_paths = _list_unpublished_batches(warehouse, staging_dir)
    if not pending_paths:
        return False
    offers = spark.read.parquet(*map(folders.literal_path, pending_paths))
    if len(pending_paths) > 1:
        offers = keep_latest_per_key(
            offers, OFFER_KEY, ["source_file", *raw_feed.LINE_ORDER]
        )
    published = warehouse.publish(cleaning.to_clean_schema(offers, run_time))
    folders.mark_complete(spark, pending_paths[0])
    return published
