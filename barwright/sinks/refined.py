"""Write, read and register the refined table."""

from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.types import StructType

from barwright.filesystem import Folder, join, empty_dataframe, read_parquet
from barwright.functions.symbols import (
    HASHED_TICKER_PREFIX,
    fits_folder_name,
    ticker_partition_value,
)
from barwright.operators.bars import filter_valid_rows
from barwright.operators.files import FileSelection
from barwright.operators.refined import (
    REFINED_COLUMNS,
    REFINED_SCHEMA,
    refine_files,
    refine_rows,
)
from barwright.session import get_shuffle_partitions, compute_task_count
from barwright.sinks.catalog import register_value_mapping_view, register_table
from barwright.sinks.ticker_folders import (
    count_ticker_partition_rows,
    list_ticker_partitions,
    write_ticker_partitions,
)
from barwright.sinks.versioned import VersionedTable
from barwright.sources.schemas import BIGINT, STRING, schema_of


class Layout(StrEnum):
    """The storage layout of a refined table version.

    ``BY_TICKER`` has one partition per ticker, so a lookup reads only that ticker's files. The files
    are small, and their count grows with the number of tickers. A ticker that is not a valid folder
    name is stored under a hash, with its original name in the ``true_ticker`` column.

    ``SORTED`` has one file per task, sorted by ticker, so a lookup skips most of each file. It suits
    scans and scales to any number of tickers. Its ``row_id`` orders duplicate rows within a date.
    """

    BY_TICKER = "by-ticker"
    SORTED = "sorted"

    @classmethod
    def of(cls, spark: SparkSession, path: str) -> "Layout":
        """Detect the layout of the version stored at ``path``."""
        return cls.SORTED if Folder(spark, path).holds("part-*") else cls.BY_TICKER

    @property
    def partition_by(self) -> tuple[str, ...]:
        """The partition columns."""
        return ("ticker",) if self is Layout.BY_TICKER else ()

    @property
    def schema(self) -> StructType:
        """The storage schema. The catalog exposes only the refined table's columns."""
        return schema_of(
            **REFINED_COLUMNS,
            **({"true_ticker": STRING} if self.partition_by else {"row_id": BIGINT}),
        )


class _TickerPartitionedTable(VersionedTable):
    """A versioned table partitioned by ticker, with a faster write path for mounted file systems."""

    def _write(self, df: DataFrame, path: str) -> None:
        if mounted_path := Folder(self.spark, path).mounted_path():
            write_ticker_partitions(df, mounted_path)
        else:
            super()._write(df, path)


def refined_table(
    spark: SparkSession, folder: str, layout: Layout = Layout.BY_TICKER
) -> VersionedTable:
    """Return the versioned refined table stored in ``folder``."""
    table_cls = (
        _TickerPartitionedTable if layout is Layout.BY_TICKER else VersionedTable
    )
    return table_cls(spark, folder, layout.schema, layout.partition_by)


def publish_refined(
    raw: DataFrame,
    selection: FileSelection,
    folder: str,
    layout: Layout = Layout.BY_TICKER,
) -> str:
    """Rebuild the refined table from the selected files, publish it and return the new version.

    The write reuses the window's shuffle and sort. Opening a file per ticker costs more than the data
    size suggests, so the partition count is set explicitly to prevent AQE from coalescing partitions.
    """
    spark, ticker = raw.sparkSession, col("ticker")
    num_partitions = max(
        get_shuffle_partitions(spark), compute_task_count(spark, selection.row_count)
    )
    if layout is Layout.BY_TICKER:
        ticker_cols = {
            "true_ticker": when(~fits_folder_name(ticker), ticker),
            "ticker": ticker_partition_value(ticker),
        }
        valid_rows = filter_valid_rows(raw.where(selection.is_selected())).withColumns(
            ticker_cols
        )
        refined = refine_rows(
            valid_rows, selection.row_count, num_partitions, carry=["true_ticker"]
        )
    else:
        refined = refine_files(raw, selection, num_partitions)
    return refined_table(spark, folder, layout).publish(refined)


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """Read a refined table version in either layout. Return an empty DataFrame if ``path`` does not exist."""
    if not Folder(spark, path).exists():
        return empty_dataframe(spark, REFINED_SCHEMA)
    df = read_parquet(spark, [path], Layout.BY_TICKER.schema)
    return df.withColumn("ticker", coalesce("true_ticker", "ticker")).select(
        *REFINED_COLUMNS
    )


def count_version_rows(spark: SparkSession, path: str) -> DataFrame:
    """Return the current row ``count`` per ``ticker`` in a version's folder."""
    folder = Folder(spark, path)
    mounted_path = folder.mounted_path()
    if mounted_path and folder.exists() and Layout.of(spark, path) is Layout.BY_TICKER:
        return count_ticker_partition_rows(spark, mounted_path)
    return read_version(spark, path).groupBy("ticker").count()


def read_refined(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current version directly from storage, bypassing the catalog."""
    paths = refined_table(spark, folder).current_paths()
    return (
        read_version(spark, paths[0])
        if paths
        else empty_dataframe(spark, REFINED_SCHEMA)
    )


def register_refined(
    spark: SparkSession, table: str, path: str, layout: Layout
) -> None:
    """Register a version as ``table``, mapping hashed tickers back to their original names."""
    placeholder_paths = [
        join(path, name) for name in _list_placeholder_folders(Folder(spark, path))
    ]
    if placeholder_paths:
        # Safe to collect: there is one row per partition, and the catalog already lists every partition.
        mapping = (
            read_parquet(spark, placeholder_paths, layout.schema, basePath=path)
            .select("ticker", "true_ticker")
            .distinct()
        )
        register_value_mapping_view(
            spark, table, path, REFINED_SCHEMA, "ticker", dict(mapping.collect())
        )
    else:
        register_table(spark, table, path, REFINED_SCHEMA, layout.partition_by)


def _list_placeholder_folders(version_folder: Folder) -> list[str]:
    if (mounted_path := version_folder.mounted_path()) and version_folder.exists():
        return list_ticker_partitions(mounted_path, HASHED_TICKER_PREFIX)
    return version_folder.names(f"ticker={HASHED_TICKER_PREFIX}*")
