"""Persistent audit log of load runs: files loaded and row counts after each cleaning stage."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, LongType, StringType

from shelfscope.plans.warehouse import Warehouse
from shelfscope.schemas import record
from shelfscope.sources import snapshots
from shelfscope.sources.constants import create_literal_df
from shelfscope.sources.folders import literal_path

log = logging.getLogger(__name__)


class RowCounts(NamedTuple):
    """Rows read and remaining after each stage. An offer is attributed to its last row's file."""

    rows_read: int = 0
    after_dedup: int = 0
    after_noise: int = 0
    after_price: int = 0
    after_brand: int = 0


RUN_LOG_SCHEMA = record(
    run_no=IntegerType(),
    source_file=StringType(),
    **dict.fromkeys(
        [*RowCounts._fields, "files_new", "files_skipped", "table_rows"], LongType()
    ),
)


def _list_run_versions(warehouse: Warehouse) -> list[str]:
    return list(
        snapshots.iter_complete_versions(warehouse.spark, warehouse.folder("run_log"))
    )


def append(
    warehouse: Warehouse,
    file_counts: Mapping[str, RowCounts],
    files_new: int,
    files_skipped: int,
) -> None:
    """Atomically append a run: one row per file, plus a totals row with a null ``source_file``."""
    run_no = len(_list_run_versions(warehouse)) + 1
    totals = RowCounts(*map(sum, zip(*file_counts.values(), strict=True)))
    table_row_count = totals.after_brand or warehouse.listings().count()
    rows = [
        (run_no, source_file, *counts, None, None, None)
        for source_file, counts in file_counts.items()
    ]
    rows.append((run_no, None, *totals, files_new, files_skipped, table_row_count))
    with snapshots.new_version(
        warehouse.spark, warehouse.folder("run_log")
    ) as version_dir:
        create_literal_df(warehouse.spark, RUN_LOG_SCHEMA, rows).coalesce(
            1
        ).write.parquet(version_dir)
    log.info("Run %d: %s; the table has %d rows", run_no, totals, table_row_count)


def read_run_log(warehouse: Warehouse) -> DataFrame:
    """Read all logged runs, numbered from 1."""
    return warehouse.spark.read.schema(RUN_LOG_SCHEMA).parquet(
        *map(literal_path, _list_run_versions(warehouse))
    )
