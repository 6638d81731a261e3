"""A plain partitioned Parquet table with partition-level updates."""

import secrets
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from barwright.filesystem import Folder, join, read_parquet
from barwright.sinks.lease import renew_leases
from barwright.workspace import cached

_JOURNAL = "_journal"
_READY = "_READY"
_APPLIED = "_APPLIED"


@dataclass(frozen=True)
class PartitionedTable:
    """A single-writer table stored as ``<folder>/<partition>=<value>/*.parquet``.

    The partition column must be non-null and low-cardinality: days, months or a fixed number
    of shards. Files are sorted by ``sort_by``, so that filters on those columns skip row groups.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    partition: str
    sort_by: tuple[str, ...] = ()

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Return an empty DataFrame if the table does not exist."""
        root = Folder(self.spark, self.folder)
        subpaths = (
            [()]
            if partitions is None
            else [(f"{self.partition}={value}",) for value in partitions]
        )
        paths = [
            join(self.folder, *subpath) for subpath in subpaths if root.exists(*subpath)
        ]
        return read_parquet(self.spark, paths, self.schema, basePath=str(self.folder))

    def partitions_of(self, df: DataFrame) -> list:
        """Return the sorted distinct partition values in ``df``."""
        return sorted(row[0] for row in df.select(self.partition).distinct().collect())

    def append(self, df: DataFrame) -> None:
        """Append rows as new files, leaving existing files unchanged."""
        # Use a unique attempt ID: Hadoop commits everything in the attempt folder, even files from a killed run.
        attempt_options = {"mapreduce.job.application.attempt.id": secrets.randbits(31)}
        self._writer(df).options(**attempt_options).mode("append").parquet(
            str(self.folder)
        )

    def replace(self, df: DataFrame, *, arranged: bool = False) -> None:
        """Overwrite only the partitions present in ``df``.

        If interrupted, retry the call. This is only safe if ``df`` is not derived from this table;
        otherwise use `rewrite`. Set ``arranged`` to skip the shuffle when ``df`` is already
        distributed so that each task writes to few partitions.
        """
        writer = self._writer(df, arranged).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(str(self.folder))

    def rewrite(self, df: DataFrame) -> None:
        """Overwrite partitions like `replace`, for data derived from this table.

        Spark swaps a partition in two steps, and a crash between them would lose its only copy. The
        new data is therefore written to a write-ahead journal first, which `recover` can replay.
        """
        entry = Folder(self.spark, join(self.folder, _JOURNAL)).new_entry()
        df.select(*self.schema.names).write.parquet(entry.path)
        renew_leases()
        Folder(self.spark, entry.path).write_text(_READY)
        self._apply(entry.path)
        # Delete the ready marker first, so that a partially deleted entry is never replayed.
        entry.delete(_READY)
        entry.delete()

    def recover(self) -> None:
        """Replay the journal to finish an interrupted rewrite. Call this before deriving changes from the table."""
        journal = Folder(self.spark, join(self.folder, _JOURNAL))
        for name in journal.entries():
            if journal.exists(name, _READY) and not journal.exists(name, _APPLIED):
                self._apply(join(journal.path, name))
                journal.write_text(join(name, _APPLIED))

    def merge(
        self, updates: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions present in ``updates`` with ``merge_fn(existing, updates)``."""
        self.recover()
        with cached(updates):
            partitions = self.partitions_of(updates)
            if not partitions:
                return
            existing = self.read(partitions)
            write = self.rewrite if existing.inputFiles() else self.replace
            write(merge_fn(existing, updates))

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert ``df``, replacing existing rows with matching keys. A key must never move between partitions."""
        df = df.select(*self.schema.names)
        self.merge(
            df,
            lambda existing, updates: existing.join(
                updates, list(keys), "left_anti"
            ).unionByName(updates),
        )

    def _apply(self, entry_path: str) -> None:
        self.replace(read_parquet(self.spark, [entry_path], self.schema))

    def _writer(self, df: DataFrame, arranged: bool = False) -> DataFrameWriter:
        renew_leases()
        df = df.select(*self.schema.names)
        if not arranged:
            # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
            df = df.hint("rebalance", self.partition)
        return df.sortWithinPartitions(self.partition, *self.sort_by).write.partitionBy(
            self.partition
        )
