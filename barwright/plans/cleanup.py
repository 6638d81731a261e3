"""Vacuum superseded versions of the refined table."""

import logging
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from barwright.conventions import REFINED_SESSIONS, REFINED_TABLE
from barwright.defaults import REFRESH_DAYS
from barwright.plans.refresh import refresh_refined
from barwright.sinks.catalog import is_registered
from barwright.sinks.lease import lease
from barwright.sinks.refined import count_version_rows, refined_table
from barwright.sinks.versioned import CleanupReport
from barwright.sources.raw import open_raw
from barwright.sources.tables import raw_path
from barwright.workspace import checkpoint, new_output_path

log = logging.getLogger(__name__)

REPLAY_TABLE = f"{REFINED_TABLE}_versions"


def vacuum_refined(
    spark: SparkSession, folder: str, table: str = REFINED_TABLE, keep: int = 1
) -> CleanupReport:
    """Delete all but ``keep`` superseded versions in ``folder``, plus orphaned files from interrupted refreshes.

    The current version is retained, as is the one registered as ``table`` if it differs. Only this run's
    output is deleted. Output from other runs is reported in ``left`` and is subject to the storage retention policy.
    Raises `AlreadyRunningError` while a refresh is writing. An interrupted vacuum can be completed by rerunning it.
    """
    with lease(spark, folder):
        versioned_table = refined_table(spark, folder)
        registered_paths = [
            path
            for path in versioned_table.unused_paths(keep)
            if is_registered(spark, table, path)
        ]
        report = versioned_table.remove_unused(keep, spared=registered_paths)
    log.info(
        "Deleted %d files; unused folders of other runs: %s",
        report.files_deleted,
        report.left or "none",
    )
    return report


def refined_version_cleanup(
    spark: SparkSession, data_dir: str, refresh_dates: Sequence[date] = REFRESH_DAYS
) -> DataFrame:
    """Refresh at the start of each date, retain the last two versions, and return row counts per version and ticker.

    A ticker is ``purged`` if it appears in no remaining version.
    """
    raw = raw_path(spark, data_dir)
    folder = new_output_path(spark, "refined")
    counts_by_path = {}
    for version_age, day in zip(reversed(range(len(refresh_dates))), refresh_dates):
        snapshot = open_raw(
            spark,
            raw,
            REFINED_SESSIONS,
            until=datetime.combine(day, time()) - timedelta.resolution,
        )
        path = refresh_refined(
            spark, snapshot, folder, REPLAY_TABLE, keep=len(refresh_dates)
        ).path
        version_columns = {
            "refreshed_on": lit(day),
            "state": lit(("current", "previous", "removed")[min(version_age, 2)]),
        }
        counts_by_path[path] = checkpoint(
            _count_stored_rows(spark, path, "rows_written").withColumns(version_columns)
        )
    vacuum_refined(spark, folder, REPLAY_TABLE, keep=1)

    version_counts = (
        df.join(_count_stored_rows(spark, path, "rows_left"), "ticker", "left")
        for path, df in counts_by_path.items()
    )
    is_purged = (F.sum("rows_left").over(Window.partitionBy("ticker")) == 0).alias(
        "purged"
    )
    summary_df = reduce(DataFrame.unionByName, version_counts).fillna(0, "rows_left")
    return summary_df.select(
        "refreshed_on", "ticker", "state", "rows_written", "rows_left", is_purged
    )


def _count_stored_rows(spark: SparkSession, path: str, count_column: str) -> DataFrame:
    return count_version_rows(spark, path).withColumnRenamed("count", count_column)
