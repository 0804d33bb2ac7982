"""Readers and writers for the raw directory, which has one JSONL batch of product cards per crawl.

A batch is either a file written by a crawler, such as ``listings_20250303_0600.jsonl``, or a
partition directory written by Spark, such as ``source_file=listings_20250303_0600.jsonl``. Line
order is preserved within each file and across part files in file name order.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    replace,
    substr,
    substring_index,
    url_decode,
    when,
)

from shelfscope.sources import folders
from shelfscope.sources.inbox import file_stream_reader
from shelfscope.sources.jsonl import WRITE_OPTIONS
from shelfscope.sources.scratch import new_scratch_dir

BATCH_SUFFIX = ".jsonl"
FOLDER_PREFIX = "source_file="

# Sort key for the lines within a batch.
LINE_ORDER = ("part_file", "split_start", "line_id")


class Batch(NamedTuple):
    """A batch's name, as recorded in its rows and the manifest, and its storage path."""

    name: str
    path: str


def write_batches(cards: DataFrame, raw_dir: str, order: Sequence[str]) -> None:
    """Write one batch per ``source_file``, overwriting only the partitions present in ``cards``.

    ``cards`` must be range-partitioned by ``source_file`` and ``order``, so that a large batch
    stays in order when multiple tasks write it.
    """
    (
        cards.sortWithinPartitions("source_file", *order)
        .write.mode("overwrite")
        .options(partitionOverwriteMode="dynamic", **WRITE_OPTIONS)
        .partitionBy("source_file")
        .json(raw_dir)
    )


def list_batches(spark: SparkSession, raw_dir: str) -> list[Batch]:
    """List the batches directly inside ``raw_dir``, without recursing into other subdirectories."""
    batches = []
    for entry in folders.list_names(spark, raw_dir):
        if entry.endswith(BATCH_SUFFIX):
            is_partition_dir = entry.startswith(FOLDER_PREFIX)
            name = (
                unquote(entry.removeprefix(FOLDER_PREFIX))
                if is_partition_dir
                else entry
            )
            batches.append(Batch(name, f"{raw_dir}/{entry}"))
    return batches


def _ensure_readable_path(spark: SparkSession, batch: Batch, staging_dir: str) -> str:
    """Return a readable path, copying the batch if Spark would skip it as hidden (_ or . prefix)."""
    if not batch.path.rpartition("/")[2].startswith((".", "_")):
        return batch.path
    partition_dir = f"{staging_dir}/{FOLDER_PREFIX}{quote(batch.name, safe='')}"
    fs, hadoop_path = folders.resolve_hadoop_path(spark, batch.path)
    target = (
        partition_dir
        if fs.getFileStatus(hadoop_path).isDirectory()
        else f"{partition_dir}/part-0"
    )
    if not folders.exists(spark, target):
        folders.copy(spark, batch.path, target)
    return partition_dir


def _url_decode(text: Column) -> Column:
    decoded = url_decode(replace(text, lit("+"), lit("%2B")))
    return when(text.contains("%"), decoded).otherwise(text)


def _with_source_metadata(lines: DataFrame) -> DataFrame:
    """Add the batch name, part file and split offset to each scanned line."""
    file_name = col("_metadata.file_name")
    parent_dir = substring_index(
        substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    # Partition directory names are URL-encoded twice: by the writer and again in the file URI.
    partition_value = _url_decode(
        _url_decode(substr(parent_dir, lit(len(FOLDER_PREFIX) + 1)))
    )
    batch_name = (
        when(parent_dir.startswith(FOLDER_PREFIX), partition_value)
        .when(file_name.endswith(BATCH_SUFFIX), _url_decode(file_name))
        .otherwise(_url_decode(parent_dir))
    )
    return lines.select(
        batch_name.alias("source_file"),
        file_name.alias("part_file"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("json_text"),
    )


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Add ``line_id``, the last ``LINE_ORDER`` column. ``lines`` must come directly from a scan.

    Splits are always read sequentially, so a retried task produces the same line order.
    """
    return lines.withColumn("line_id", monotonically_increasing_id())


def read_lines(spark: SparkSession, batches: Iterable[Batch]) -> DataFrame:
    """Read batches as lines with ``source_file``, ``json_text`` and the ``LINE_ORDER`` columns."""
    staging_dir = new_scratch_dir(spark, "batches")
    paths = [
        folders.literal_path(_ensure_readable_path(spark, batch, staging_dir))
        for batch in batches
    ]
    return with_line_ids(
        _with_source_metadata(spark.read.text(paths, recursiveFileLookup=True))
    )


def stream_lines(
    spark: SparkSession, raw_dir: str, staging_dir: str, max_files: int | None = None
) -> DataFrame:
    """Stream lines from the batches in ``raw_dir``. Each micro-batch still needs ``with_line_ids``.

    Batches that Spark would skip as hidden are copied to ``staging_dir`` at call time. That
    directory must be retained as long as the stream's checkpoint.
    """
    for batch in list_batches(spark, raw_dir):
        _ensure_readable_path(spark, batch, staging_dir)
    raw_stream, staged_stream = (
        file_stream_reader(spark, max_files).text(
            f"{folders.literal_path(path)}/*{BATCH_SUFFIX}"
        )
        for path in (raw_dir, staging_dir)
    )
    return _with_source_metadata(raw_stream).union(_with_source_metadata(staged_stream))
