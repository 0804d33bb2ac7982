"""Directory listings and completion markers for any Hadoop-compatible file system."""

import json
import re
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_COMPLETE = "_COMPLETE"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify a path, since a catalog resolves relative paths against its own directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children; empty if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file or directory via a temporary path, so the target appears only when complete."""
    source_fs, source_path = resolve_hadoop_path(spark, source)
    target_fs, target_path = resolve_hadoop_path(spark, target)
    temp_path = target_path.getParent().suffix(f"/_copying-{uuid.uuid4().hex}")
    getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").copy(
        source_fs, source_path, target_fs, temp_path, False, target_fs.getConf()
    )
    if not target_fs.rename(temp_path, target_path):
        raise OSError(f"{source} could not be copied to {target}")


def write_json_metadata(spark: SparkSession, path: str, metadata: dict | list) -> None:
    """Write a small metadata object to a JSON file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(json.dumps(metadata, indent=1).encode())


def read_json_metadata(spark: SparkSession, path: str) -> dict | list:
    """Read metadata written by ``write_json_metadata``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def mark_complete(spark: SparkSession, path: str) -> None:
    """Write the completion marker to signal that a directory is fully written."""
    fs, marker_path = resolve_hadoop_path(spark, f"{path}/{_COMPLETE}")
    fs.create(marker_path).close()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the directory contains the marker written by ``mark_complete``."""
    return exists(spark, f"{path}/{_COMPLETE}")


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)
