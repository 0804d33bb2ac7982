"""Shared query setup for all streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_job(
    stream: DataFrame,
    job_dir: str,
    handle_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that checkpoints to ``job_dir`` and resumes from there on restart.

    By default it processes all available data and stops. If ``every`` is a trigger interval such
    as "5 minutes", it keeps running. After a failure, the last batch is replayed to ``handle_batch``.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{job_dir}/checkpoint")
        .foreachBatch(handle_batch)
        .trigger(**trigger)
        .start()
    )
