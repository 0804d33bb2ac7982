"""Load job: clean raw JSONL batches and publish the clean table, its views and its copy."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, concat_ws, format_string, lit, when

from shelfscope.functions.json_lines import is_blank
from shelfscope.operators import cleaning, feeds
from shelfscope.operators.cleaning_audit import count_remaining_rows_per_file
from shelfscope.plans import run_log
from shelfscope.plans.run_log import RowCounts
from shelfscope.plans.warehouse import Warehouse
from shelfscope.rules import DEFAULT_RULES, CleaningRules
from shelfscope.scaling.groups import lookup
from shelfscope.scaling.rows import ensure_min_parallelism
from shelfscope.sources import manifest, raw_feed, snapshots
from shelfscope.sources.raw_feed import Batch
from shelfscope.sources.scratch import materialize_to_scratch, work_tables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """Summary of a load run.

    Attributes:
        read: the names of the new batches.
        skipped: the number of batches already in the manifest.
        published: whether the table changed.
        counts: rows read and rows remaining after each cleaning stage, per loaded batch.
    """

    read: Sequence[str]
    skipped: int
    published: bool
    counts: Mapping[str, RowCounts] = field(default_factory=dict)


def _find_new_batches(raw_dir: str, warehouse: Warehouse) -> tuple[list[Batch], int]:
    """Return the batches not yet in the manifest and the number already recorded."""
    batches = raw_feed.list_batches(warehouse.spark, raw_dir)
    if not batches:
        raise FileNotFoundError(f"{raw_dir} holds no {raw_feed.BATCH_SUFFIX} batch")
    batch_names_df = manifest.create_batch_names_df(
        warehouse.spark, [batch.name for batch in batches]
    )
    new_names_df = manifest.filter_not_in_manifest(
        batch_names_df, warehouse.manifest_folder
    )
    new_names = {row.source_file for row in new_names_df.collect()}
    new_batches = [batch for batch in batches if batch.name in new_names]
    log.info(
        "%d of the %d batches in %s are new", len(new_batches), len(batches), raw_dir
    )
    return new_batches, len(batches) - len(new_batches)


def _clean_and_publish(
    lines: DataFrame,
    warehouse: Warehouse,
    rules: CleaningRules,
    run_time: datetime | None,
    line_order: Sequence[str],
) -> tuple[bool, dict[str, RowCounts]]:
    """Publish clean listings; return whether the table changed and counts per non-empty file."""
    with work_tables(warehouse.spark) as materialize:
        offers = materialize(
            cleaning.validate_offers(feeds.parse_or_fail(lines), rules, line_order)
        )
        published = warehouse.publish(
            cleaning.to_clean_schema(offers.filter("reason IS NULL"), run_time)
        )
        input_counts = (
            lines.filter(~is_blank(col("json_text"))).groupBy("source_file").count()
        )
        file_counts = input_counts.join(
            count_remaining_rows_per_file(offers), "source_file", "left"
        ).fillna(0)
        return published, {
            name: RowCounts(*counts) for name, *counts in file_counts.collect()
        }


def _validate_and_record_rejected_files(
    lines: DataFrame, warehouse: Warehouse, line_order: Sequence[str]
) -> DataFrame:
    """Validate files, record invalid ones in ``rejected_files``, and return each file's status."""
    validation_results = materialize_to_scratch(feeds.validate_files(lines, line_order))
    malformed_message = format_string(
        "%s malformed lines from line %s", "bad_lines", "first_bad_line"
    )
    reason = concat_ws(
        "; ",
        when(col("bad_lines") > 0, malformed_message),
        when(col("missing_keys") != "", concat(lit("missing keys "), "missing_keys")),
    )
    rejected_files = validation_results.filter(~col("accepted")).select(
        "source_file", reason.alias("reason")
    )
    snapshots.replace_table(rejected_files, warehouse.folder("rejected_files"))
    return validation_results.select("source_file", "accepted")


def load_new_batches(
    raw_dir: str,
    warehouse: Warehouse,
    rules: CleaningRules = DEFAULT_RULES,
    run_time: datetime | None = None,
    skip_broken: bool = False,
) -> LoadResult:
    """Clean the batches not yet in the manifest and overwrite the outputs with their listings.

    The table is a snapshot of the latest load; it is unchanged if no rows pass cleaning.
    The manifest is updated last, so a load interrupted at any point can be safely rerun.
    With ``skip_broken``, invalid batches are rejected as in ``load_accepted_files``; an empty
    batch is valid. Every successful run is appended to the warehouse's run log.

    Raises:
        FileNotFoundError: if ``raw_dir`` contains no batches.
        PySparkException: if a new batch has a malformed line. Nothing is published or recorded.
    """
    batches, skipped_count = _find_new_batches(raw_dir, warehouse)
    batch_names = sorted({batch.name for batch in batches})
    spark = warehouse.spark
    line_order = raw_feed.LINE_ORDER
    published, file_counts, rejected_names = False, {}, set()
    if batches:
        lines = raw_feed.read_lines(spark, batches)
        if skip_broken:
            # Materialize so that every job sees the same line ids, regardless of input splits.
            lines = materialize_to_scratch(lines)
            rejected_files = _validate_and_record_rejected_files(
                lines, warehouse, line_order
            ).filter(~col("accepted"))
            rejected_names = {row.source_file for row in rejected_files.collect()}
            lines = lookup(lines, rejected_files, ["source_file"], "left_anti")
        published, file_counts = _clean_and_publish(
            lines, warehouse, rules, run_time, line_order
        )

    loaded_counts = {
        name: file_counts.get(name, RowCounts())
        for name in batch_names
        if name not in rejected_names
    }
    run_log.append(
        warehouse,
        loaded_counts,
        files_new=len(batch_names),
        files_skipped=skipped_count,
    )
    if loaded_counts:
        manifest.record(
            manifest.create_batch_names_df(spark, list(loaded_counts)),
            warehouse.manifest_folder,
        )
    return LoadResult(batch_names, skipped_count, published, loaded_counts)


def load_accepted_files(
    lines: DataFrame,
    warehouse: Warehouse,
    rules: CleaningRules = DEFAULT_RULES,
    run_time: datetime | None = None,
    line_order: Sequence[str] = ("line_id",),
) -> bool:
    """Load the unparsed lines of files that pass validation; return whether the table changed.

    Every file is validated first. A file with a malformed line or a missing required key is
    skipped entirely: it is recorded in the warehouse's ``rejected_files`` table and left out of
    the manifest, so that it is loaded once it has been fixed.
    """
    pending_lines = manifest.filter_not_in_manifest(
        ensure_min_parallelism(lines), warehouse.manifest_folder
    )
    accepted_files = _validate_and_record_rejected_files(
        pending_lines, warehouse, line_order
    ).filter("accepted")
    cards = feeds.parse_lines(
        lookup(pending_lines, accepted_files, ["source_file"], "left_semi")
    )
    published = warehouse.publish(
        cleaning.clean_listings(cards, rules, run_time, line_order)
    )
    manifest.record(accepted_files, warehouse.manifest_folder)
    return published
