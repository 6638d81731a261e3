"""Shared utilities for Structured Streaming jobs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from barwright.filesystem import join

# Partition count for tables keyed by ticker, so a small micro-batch rewrites only some partitions.
# Changing it requires a new output folder. It does not limit parallelism: large shards span many files.
TICKER_SHARDS = 16


def ticker_shard() -> Column:
    """Return the hash partition ID for the ``ticker`` column."""
    return pmod(xxhash64("ticker"), lit(TICKER_SHARDS)).cast("int")


def process_available(
    stream_df: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``write_batch`` on each micro-batch, blocking until all available data is processed.

    Spark replays an uncommitted batch on restart, so ``write_batch`` must be idempotent.
    """
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", join(folder, "progress"))
        .trigger(availableNow=True)
        .foreachBatch(write_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
