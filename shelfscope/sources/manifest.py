"""The manifest: an append-only table of the raw batches that have been loaded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfscope.sources import folders
from shelfscope.sources.constants import create_literal_df


def create_batch_names_df(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Create a DataFrame with the given batch names in a ``source_file`` column."""
    return create_literal_df(spark, "source_file string", [(name,) for name in names])


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read all manifest entries, or return an empty DataFrame if there is no manifest yet."""
    if not folders.exists(spark, folder):
        return create_batch_names_df(spark, [])
    return spark.read.schema("source_file string").parquet(folders.literal_path(folder))


def filter_not_in_manifest(rows: DataFrame, folder: str) -> DataFrame:
    """Keep rows whose ``source_file`` is not in the manifest (case- and whitespace-sensitive)."""
    return rows.join(
        read_manifest(rows.sparkSession, folder), "source_file", "left_anti"
    )


def record(batches: DataFrame, folder: str) -> None:
    """Append one run's batch names as a single file, so that they are recorded atomically."""
    batches.select("source_file").coalesce(1).write.mode("append").parquet(folder)
