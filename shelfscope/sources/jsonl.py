"""Sorted JSONL exports that round-trip losslessly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit, monotonically_increasing_id
from pyspark.sql.types import StructType

from shelfscope.scaling.running import sum_preceding, with_running_aggregates
from shelfscope.sources import snapshots
from shelfscope.sources.folders import literal_path

# By default Spark omits null fields and truncates timestamps to milliseconds.
WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def export_by_name(listings: DataFrame, root: str, ties: Sequence[str]) -> str:
    """Atomically replace the export in ``root`` and return the new version's directory.

    Listings are sorted by title, nulls last, across part files in file name order. ``ties`` are
    tie-breaker columns, which also let a very common title span several files.
    """
    sorted_df = listings.orderBy(asc_nulls_last("name"), *ties)
    with snapshots.new_version(listings.sparkSession, root) as version_dir:
        sorted_df.write.options(**WRITE_OPTIONS).json(version_dir)
    return version_dir


def read_jsonl(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read JSONL written by these jobs, failing on any line that does not match the schema."""
    return spark.read.schema(schema).json(literal_path(path), mode="FAILFAST")


def read_jsonl_with_position(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read an export and add ``position``, the 1-based row number across all of its files.

    Rows are numbered within each file, which was written by a single task. Only the per-file row
    counts are combined globally.
    """
    df = read_jsonl(spark, path, schema).withColumns(
        {
            "_file": col("_metadata.file_name"),
            "_split": col("_metadata.file_block_start"),
            "_line": monotonically_increasing_id(),
        }
    )
    preceding_count = sum_preceding(lit(1))
    counted = with_running_aggregates(
        df, [], ["_split", "_line"], col("_file"), _earlier=preceding_count
    )
    return counted.select(*schema.names, (col("_earlier") + 1).alias("position"))
