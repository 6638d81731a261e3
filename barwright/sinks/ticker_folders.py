"""Write ticker partitions and count their rows on a filesystem mounted by every executor.

There is one small file per ticker, so per-file overhead costs more than the data volume.
On such a filesystem, Spark's writer reinitializes for each file, spawns several ``chmod`` processes for it
unless Hadoop's native library is installed, and commits it with a rename on the driver. Here Spark only
distributes the tickers across tasks, and each task does its own file I/O with Arrow.
"""

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from barwright.functions.symbols import PARTITION_ESCAPE_PATTERN, HASHED_TICKER_PREFIX
from barwright.session import get_shuffle_partitions

_PARTITION_PREFIX = "ticker="
# Large enough to flush a typical ticker's file in a single write, instead of several per column.
_BUFFER_BYTES = 64 * 1024


def write_ticker_partitions(df: DataFrame, path: str) -> None:
    """Write ``df`` to the new directory ``path`` in the same layout as ``partitionBy("ticker")``.

    The directory must not be read until this returns. Files are named by Spark partition ID and renamed
    into place atomically, so task retries are idempotent. This requires ``df`` to be partitioned
    deterministically by row values, as it is after a shuffle by key.
    """
    schema = to_arrow_schema(df.drop("ticker").schema)

    def split_by_ticker(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.Table]]:
        for batch in batches:
            tickers = pc.run_end_encode(batch["ticker"])
            table = pa.table(batch.drop_columns("ticker")).cast(schema)
            ends = tickers.run_ends.to_pylist()
            for ticker, start, end in zip(
                tickers.values.cast(pa.large_binary()).to_pylist(), [0, *ends], ends
            ):
                yield ticker.decode(errors="replace"), table.slice(start, end - start)

    def write_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        temp_name = f".draft-{uuid.uuid4().hex}"
        for index, (ticker, chunks) in enumerate(
            groupby(split_by_ticker(batches), itemgetter(0))
        ):
            escaped = re.sub(
                PARTITION_ESCAPE_PATTERN, lambda match: f"%{ord(match[0]):02X}", ticker
            )
            folder = os.path.join(path, _PARTITION_PREFIX + escaped)
            os.makedirs(folder, exist_ok=True)
            with (
                pa.output_stream(
                    os.path.join(folder, temp_name),
                    compression=None,
                    buffer_size=_BUFFER_BYTES,
                ) as file,
                pq.ParquetWriter(
                    file, schema, use_dictionary=False, store_schema=False
                ) as writer,
            ):
                for _, chunk in chunks:
                    writer.write_table(chunk)
            os.replace(
                os.path.join(folder, temp_name),
                os.path.join(folder, f"part-{partition_id:05d}-{index}.snappy.parquet"),
            )
        return iter(())

    os.makedirs(path)
    df.sortWithinPartitions("ticker").mapInArrow(
        write_batches, "ticker string"
    ).write.format("noop").mode("append").save()
    open(os.path.join(path, "_SUCCESS"), "x").close()


def list_ticker_partitions(path: str, prefix: str = "") -> list[str]:
    """List the names of the partition directories in ``path`` whose ticker value starts with ``prefix``.

    Avoids Hadoop's listing, which fetches the status of every entry sequentially regardless of the filter.
    """
    return [
        name for name in os.listdir(path) if name.startswith(_PARTITION_PREFIX + prefix)
    ]


def count_ticker_partition_rows(spark: SparkSession, path: str) -> DataFrame:
    """Return the row ``count`` for each ``ticker`` in ``path``, read from the Parquet footers."""

    def count_partition(name: str) -> dict:
        folder = os.path.join(path, name)
        ticker = unquote(name.removeprefix(_PARTITION_PREFIX))
        row_count = 0
        is_hashed = ticker.startswith(HASHED_TICKER_PREFIX)
        for file_name in os.listdir(folder):
            if not file_name.startswith(("_", ".")):
                with (
                    pa.OSFile(os.path.join(folder, file_name)) as source,
                    pq.ParquetFile(source) as file,
                ):
                    row_count += file.metadata.num_rows
                    ticker = (
                        file.read_row_group(0, ["true_ticker"])[0][0].as_py()
                        if is_hashed
                        else ticker
                    )
        return {"ticker": ticker, "count": row_count}

    def count_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"ticker": pa.string(), "count": pa.int64()})
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(map(count_partition, batch["name"].to_pylist())), schema
            )

    # The driver holds only one name per partition, which the catalog has to list anyway.
    names = pa.array(list_ticker_partitions(path), pa.string())
    partitions = spark.createDataFrame(pa.table({"name": names})).repartition(
        get_shuffle_partitions(spark), "name"
    )
    return partitions.mapInArrow(count_rows, "ticker string, count bigint").where(
        "count > 0"
    )
