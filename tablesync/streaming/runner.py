"""Running Structured Streaming queries to completion of the available input.

Jobs here process what the source holds now (``availableNow``) and record their progress in a
checkpoint folder, so running them again on the same checkpoint resumes where they stopped and
re-reads nothing. With a live source the same queries run with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablesync.staging import stage


def run_available(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def to_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
             available_now: bool = True, partition_by: list[str] | None = None) -> StreamingQuery:
    """Append a stream to a file sink; the sink's log makes replayed batches exactly-once."""
    writer = stream.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def each_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append", available_now: bool = True) -> StreamingQuery:
    """Hand every micro-batch to ``fn(batch, batch_id)``. ``fn`` must be idempotent per batch id,
    because a batch interrupted before its commit is replayed after a restart."""
    writer = (
        stream.writeStream.foreachBatch(fn)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stage_decoded(batch: DataFrame, run_dir: str) -> DataFrame:
    """A micro-batch of decoded messages for several outputs: decoded once, into ``run_dir/decoded``,
    where the next batch replaces it. A cached batch would hold all texts of a task's input in memory,
    while each output reads only its own columns here. Raw bytes are kept for bad records alone."""
    raw = {name: F.when(F.col("bad"), F.col(name)) for name in ("key", "value")}
    return stage(batch.withColumns(raw), f"{run_dir}/decoded")
