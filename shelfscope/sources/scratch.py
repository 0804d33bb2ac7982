"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Whatever is kept there outlives any executor.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

from shelfscope.sources.folders import literal_path, qualify_path, resolve_hadoop_path

Stage = Callable[[DataFrame], DataFrame]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session, whose tasks all share one disk, may leave the setting out.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if current_dir is None or not current_dir.startswith(
            qualify_path(spark, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfscope-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch directory path that all executors can access."""
    return f"{_get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint_eagerly(frame: DataFrame) -> DataFrame:
    """Compute a DataFrame now and truncate its lineage, for results that are read repeatedly.

    A checkpoint retains the optimizer's size estimate, and joins multiply those estimates.
    Iterative self-joins must therefore use ``materialize_to_scratch``, or query planning soon
    takes longer than execution.
    """
    _get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def checkpoint_rdd_lazily(rdd: RDD) -> None:
    """Mark a cached RDD for checkpointing, so that its first action truncates its lineage."""
    _get_checkpoint_dir(SparkSession.active())
    rdd.checkpoint()


def _written(frame: DataFrame, folder: str) -> DataFrame:
    spark = frame.sparkSession
    frame.write.parquet(folder)
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(frame.schema).parquet(literal_path(folder))


def materialize_to_scratch(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table, deleted on application exit, and read it back.

    Unlike a checkpoint, the table has accurate size statistics. If it is under Spark's broadcast
    threshold, a join can broadcast it without first shuffling the other side.
    """
    return _written(frame, new_scratch_dir(frame.sparkSession, "stage"))


@contextmanager
def work_tables(spark: SparkSession) -> Iterator[Stage]:
    """Yield a variant of ``materialize_to_scratch`` whose tables are deleted when the block exits.

    Results used after the block must not depend on those tables.
    """
    work_dir = new_scratch_dir(spark, "work")
    try:
        yield lambda frame: _written(frame, f"{work_dir}/{uuid.uuid4().hex}")
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, work_dir)
        fs.delete(hadoop_path, True)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame until the block exits. Lost partitions are recomputed from lineage."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
