"""A keyed Parquet table for streaming upserts, whose write cost scales with the micro-batch.

Each micro-batch is written to its own segment directory, and keys that occur in several segments
are merged on read. Compaction is tiered: a segment is rewritten only when the newer segments total
several times its size. This keeps both write amplification and the number of segments per read
logarithmic. Superseded segments are no longer read and are left to the storage retention policy.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from shelfscope.scaling.groups import fits_broadcast, keep_latest_per_key
from shelfscope.sources import folders

_BATCH_COLUMN = "_batch"
_COMPACTION_FACTOR = 3


class _Segment(NamedTuple):
    """A directory holding the merged rows of batches ``first`` through ``last``."""

    first: int
    last: int

    @property
    def name(self) -> str:
        return f"{self.first:012d}-{self.last:012d}"


@dataclass(frozen=True)
class UpsertTable:
    """An upsert table stored in ``root``, tied to the one checkpoint that assigns its batch IDs.

    Attributes:
        spark: the session used for reads and writes.
        root: a directory accessible to all executors.
        schema: the table schema.
        keys: the primary key columns. A batch has at most one row per key.
        merge: reduces the rows of consecutive batches to one per key, and must accept its own
            output as input. Defaults to keeping the row from the latest batch.
        order: columns to sort each file by, so that filters on them benefit from data skipping.
    """

    spark: SparkSession
    root: str
    schema: StructType
    keys: Sequence[str]
    merge: Callable[[DataFrame], DataFrame] | None = None
    order: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first batch.

        If the keys of the newer segments can be broadcast, only rows with those keys are shuffled.
        """
        segments = self._live_folders()
        delta_df = self._versions(segments[:-1])
        base_df = self._versions(segments[-1:])
        if len(segments) < 2:
            return base_df.drop(_BATCH_COLUMN)
        delta_key_hashes = delta_df.select(xxhash64(*self.keys).alias("_touched"))
        if not fits_broadcast(delta_key_hashes):
            return self._merged(base_df.union(delta_df))
        join_condition = xxhash64(*self.keys) == col("_touched")
        changed, unchanged = (
            base_df.join(broadcast(delta_key_hashes), join_condition, how)
            for how in ("left_semi", "left_anti")
        )
        return unchanged.drop(_BATCH_COLUMN).union(
            self._merged(changed.union(delta_df))
        )

    def read_before(
        self, batch_id: int, key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the rows selected by ``key_filter`` as they were before a batch, even on replay."""
        prior_segments = [
            segment for segment in self._live_folders() if segment.last < batch_id
        ]
        return self._merged(key_filter(self._versions(prior_segments)))

    def upsert(self, batch_id: int, batch_df: DataFrame) -> None:
        """Merge a batch into the table. Idempotent: replaying an applied batch changes nothing."""
        segments = self._live_folders()
        if segments and segments[0].last >= batch_id:
            # A stateful stream commits its state only when the micro-batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        self._compact(segments)
        self._write(batch_df, _Segment(batch_id, batch_id))

    def _compact(self, segments: Sequence[_Segment]) -> None:
        sizes = [
            folders.size_in_bytes(self.spark, self._path(segment))
            for segment in segments
        ]
        cumulative_sizes = accumulate(sizes, initial=0)
        eligible_counts = [
            count
            for count, (size, newer_size) in enumerate(
                zip(sizes, cumulative_sizes, strict=False), start=1
            )
            if newer_size >= _COMPACTION_FACTOR * size
        ]
        if eligible_counts:
            to_compact = segments[: max(eligible_counts)]
            target = _Segment(to_compact[-1].first, to_compact[0].last)
            self._write(self._merged(self._versions(to_compact)), target)

    def _merged(self, versions: DataFrame) -> DataFrame:
        merged = (
            self.merge(versions)
            if self.merge
            else keep_latest_per_key(versions, self.keys, [_BATCH_COLUMN])
        )
        return merged.select(*self.schema.names)

    def _write(self, df: DataFrame, segment: _Segment) -> None:
        columns = (col(field.name).cast(field.dataType) for field in self.schema)
        output_df = df.select(
            *columns, lit(segment.last).cast("bigint").alias(_BATCH_COLUMN)
        )
        if self.order:
            output_df = output_df.sortWithinPartitions(*self.order)
        output_df.write.mode("overwrite").parquet(self._path(segment))
        folders.mark_complete(self.spark, self._path(segment))

    def _path(self, segment: _Segment) -> str:
        return f"{self.root}/{segment.name}"

    def _live_folders(self) -> list[_Segment]:
        """List the committed segments not superseded by compaction, newest first."""
        all_segments = []
        for name in folders.list_names(self.spark, self.root):
            if not re.fullmatch(r"[0-9]{12}-[0-9]{12}", name):
                raise ValueError(f"{self.root}/{name} is no part of an upsert table")
            all_segments.append(_Segment(*map(int, name.split("-"))))
        live_segments = []
        for segment in sorted(all_segments, key=lambda s: (-s.last, s.first)):
            is_superseded = live_segments and segment.last >= live_segments[-1].first
            if not is_superseded and folders.is_complete(
                self.spark, self._path(segment)
            ):
                live_segments.append(segment)
        return live_segments

    def _versions(self, segments: Sequence[_Segment]) -> DataFrame:
        storage_schema = StructType(
            [*self.schema.fields, StructField(_BATCH_COLUMN, LongType())]
        )
        paths = [folders.literal_path(self._path(segment)) for segment in segments]
        return self.spark.read.schema(storage_schema).parquet(*paths)
