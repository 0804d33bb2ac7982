"""Streaming readers for files that arrive in a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from shelfscope.sources.folders import literal_path


def file_stream_reader(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    """Return a recursive reader that reads each file once, up to ``max_files`` per micro-batch."""
    # Late-arriving files may keep their original modification time and must not be skipped.
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="36500d")
    return (
        reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)
    )


def stream_table(
    spark: SparkSession,
    inbox_dir: str,
    schema: StructType,
    max_files: int | None = None,
) -> DataFrame:
    """Stream rows from Parquet files that arrive anywhere under ``inbox_dir``."""
    return (
        file_stream_reader(spark, max_files)
        .schema(schema)
        .parquet(literal_path(inbox_dir))
    )
