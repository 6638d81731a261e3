"""Utilities for materializing intermediate results so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from itertools import cycle

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast

from barwright.filesystem import Folder, join, read_parquet

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maximum number of tickers or file names to broadcast. Callers check this limit and use a fallback above it.
MAX_BROADCAST_ROWS = 1_000_000


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir:
        if not current_dir.startswith(join(Folder(spark, configured_dir).uri(), "")):
            sc.setCheckpointDir(configured_dir)
        return configured_dir
    if not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="barwright-"))
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder for a job with no explicit output folder."""
    return join(get_shared_folder(spark), "barwright", f"{purpose}-{uuid.uuid4().hex}")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    with _with_shuffle_cleanup(rows) as df:
        return df.checkpoint()


class ScratchTables(AbstractContextManager):
    """Context manager for temporary Parquet tables in the shared folder, deleted on exit.

    Unlike checkpoints, these tables support column pruning, split into read tasks by size, and give the
    optimizer accurate size statistics. A checkpoint only propagates an estimate, which every join multiplies:
    after a dozen iterations it has millions of digits, and query planning takes longer than execution.
    """

    def __init__(self, spark: SparkSession):
        self._entry = Folder(
            spark, join(get_shared_folder(spark), "barwright")
        ).new_entry()

    def __exit__(self, *_) -> None:
        self._entry.delete()

    def store(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a new table and return a DataFrame that reads from it."""
        with _with_shuffle_cleanup(rows) as df:
            df.write.parquet(join(self._entry.path, name))
        return read_parquet(
            rows.sparkSession, [join(self._entry.path, name)], rows.schema
        )

    def drop(self, name: str) -> None:
        """Delete a table before the context exits."""
        self._entry.delete(name)


def iterate_until_done(
    rows: DataFrame,
    steps: Sequence[Callable[[DataFrame], DataFrame]],
    is_done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Cycle through ``steps`` until ``is_done`` is true, materializing each state and dropping the previous one."""
    with ScratchTables(rows.sparkSession) as scratch:
        for iteration, step in enumerate(cycle(steps)):
            rows = scratch.store(f"state{iteration}", rows)
            scratch.drop(f"state{iteration - 1}")
            if is_done(rows):
                return checkpoint(rows)
            rows = step(rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` on the executors until the context exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def broadcast_if_small(rows: DataFrame) -> DataFrame | None:
    """Materialize ``rows`` with a broadcast hint, or return None if the row count exceeds `MAX_BROADCAST_ROWS`."""
    table = rows.limit(MAX_BROADCAST_ROWS + 1).toArrow()
    return (
        broadcast(rows.sparkSession.createDataFrame(table))
        if len(table) <= MAX_BROADCAST_ROWS
        else None
    )


def evaluate_constants(spark: SparkSession, columns: Mapping[str, Column]) -> Row:
    """Evaluate constant column expressions, so a job's driver code can reuse operator logic."""
    return (
        spark.sql("VALUES (0)")
        .select(*(expr.alias(name) for name, expr in columns.items()))
        .first()
    )


@contextmanager
def _with_shuffle_cleanup(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a copy of ``rows`` whose shuffle files are deleted after execution rather than on garbage collection."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield rows.select("*")
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
