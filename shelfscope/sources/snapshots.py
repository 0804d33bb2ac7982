"""Versioned outputs that are replaced atomically, so readers never see a partial write.

Each version is written to a new subdirectory and then marked complete; readers use the latest
complete version. Older versions remain available to active readers, and cleanup is left to the
storage retention policy. Concurrent writers to the same output are not supported.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfscope.sources import folders

_VERSION_PATTERN = re.compile(r"v[0-9]{10}")


def _versions(spark: SparkSession, root: str) -> list[str]:
    return [
        name
        for name in folders.list_names(spark, root)
        if _VERSION_PATTERN.fullmatch(name)
    ]


def _get_next_version(spark: SparkSession, root: str) -> str:
    existing_versions = _versions(spark, root)
    next_version = int(existing_versions[-1][1:]) + 1 if existing_versions else 1
    return f"{root}/v{next_version:010d}"


def iter_complete_versions(spark: SparkSession, root: str) -> Iterator[str]:
    """Iterate over the directories of all complete versions, latest first."""
    version_dirs = (f"{root}/{name}" for name in reversed(_versions(spark, root)))
    return (path for path in version_dirs if folders.is_complete(spark, path))


def get_current_version(spark: SparkSession, root: str) -> str | None:
    """Return the directory of the latest complete version, or None if there is none."""
    return next(iter_complete_versions(spark, root), None)


@contextmanager
def new_version(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield a new version directory and commit it as the current version if the block succeeds."""
    version_dir = _get_next_version(spark, root)
    yield version_dir
    folders.mark_complete(spark, version_dir)


def replace_table(df: DataFrame, root: str, keep_if_empty: bool = False) -> bool:
    """Replace a Parquet table with ``df`` and return whether a new version was committed.

    ``df`` may be derived from the table itself. With ``keep_if_empty``, an empty ``df`` leaves the
    table unchanged. The check reads the written files, so ``df`` is computed only once.
    """
    spark = df.sparkSession
    version_dir = _get_next_version(spark, root)
    df.write.parquet(version_dir)
    if keep_if_empty:
        written_df = spark.read.schema(df.schema).parquet(
            folders.literal_path(version_dir)
        )
        if written_df.isEmpty():
            return False
    folders.mark_complete(spark, version_dir)
    return True


def read_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Read the current version of a table written by ``replace_table``."""
    version_dir = get_current_version(spark, root)
    if version_dir is None:
        raise FileNotFoundError(
            f"No table has been published in {root}; run a load first"
        )
    return spark.read.parquet(folders.literal_path(version_dir))
