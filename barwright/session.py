"""Spark session configuration. The library works with any session; the CLI builds its own."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Clean up checkpoint files once their DataFrames go out of scope.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Window operators generate many small classes, exceeding the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Target number of rows to sort per task. Larger inputs get more tasks.
TASK_ROWS_SETTING = "spark.barwright.taskRows"
TASK_ROWS = 500_000

_LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def build_local_settings(cores: int, memory: str = "4g") -> dict[str, str]:
    """Return settings for local mode, where more tasks than cores only add overhead."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        # For batch jobs, GC throughput matters more than short pauses.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.ui.showConsoleProgress": "false",
    }


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    return (
        SparkSession.builder.appName("barwright")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, or its default parallelism if that is higher."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(
        spark.sparkContext.defaultParallelism,
        int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows to sort per task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))


def compute_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count needed to stay within `get_rows_per_task`: one, or a multiple of the core count."""
    min_tasks = math.ceil(row_count / get_rows_per_task(spark))
    cores = spark.sparkContext.defaultParallelism
    return math.ceil(min_tasks / cores) * cores if min_tasks > 1 else 1


def coalesce_scan(df: DataFrame) -> DataFrame:
    """Read many small files in `get_shuffle_partitions` tasks. By default, Spark starts one per few dozen files."""
    return df.coalesce(get_shuffle_partitions(df.sparkSession))


def limit_listing_tasks(spark: SparkSession) -> None:
    """Cap partition discovery parallelism at `get_shuffle_partitions`, unless it is already configured.

    By default, Spark starts one task per folder, up to 10,000. For a table partitioned by
    ticker, that makes listing several times slower than reading the data.
    """
    if spark.conf.get(_LISTING_TASKS_SETTING, None) is None:
        spark.conf.set(_LISTING_TASKS_SETTING, get_shuffle_partitions(spark))
