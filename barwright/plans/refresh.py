"""Publish and query the refined table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barwright.conventions import REFINED_SESSIONS, REFINED_TABLE
from barwright.defaults import BENCHMARK
from barwright.functions.symbols import is_non_empty
from barwright.operators.bars import get_lookback_start_date
from barwright.operators.files import FileSelection, select_files
from barwright.operators.refined import (
    REFINED_COLUMNS,
    REFINED_SCHEMA,
    refine_with_lookback,
)
from barwright.operators.validation import BAR_RULES, PLACEMENT_RULES
from barwright.plans.validation import quarantine_invalid_rows
from barwright.session import coalesce_scan
from barwright.sinks.catalog import is_registered, register_table
from barwright.sinks.lease import lease
from barwright.sinks.refined import (
    Layout,
    publish_refined,
    refined_table,
    register_refined,
)
from barwright.sinks.versioned import CleanupReport, VersionedTable
from barwright.sources.raw import RawInput, open_raw, read_raw
from barwright.sources.tables import raw_path
from barwright.workspace import new_output_path

log = logging.getLogger(__name__)

LOOKBACK_TABLE = f"{REFINED_TABLE}_lookback"


@dataclass(frozen=True)
class RefreshReport:
    """Result of a refresh: the raw files found and selected, the new version's path, and the cleanup of old versions."""

    selection: FileSelection
    path: str
    cleanup: CleanupReport


def refresh_refined(
    spark: SparkSession,
    raw: RawInput,
    folder: str,
    table: str = REFINED_TABLE,
    sessions: int = REFINED_SESSIONS,
    layout: Layout = Layout.BY_TICKER,
    keep: int = 0,
) -> RefreshReport:
    """Rebuild the refined table from the latest day files and register it as ``table``.

    This is a full overwrite, so tickers absent from those files are dropped. Invalid rows in those files, and
    all rows in files without a valid date, are quarantined; older day files are not read. Superseded versions
    beyond the latest ``keep`` are deleted if this run wrote them, and reported otherwise.
    Raises `AlreadyRunningError` while another refresh of ``folder`` is running.
    """
    with lease(spark, folder):
        landed = open_raw(spark, raw, sessions)
        selection = select_files(landed.arrivals, sessions)
        log.info(
            "Found %d raw files, selected %d",
            selection.files_found,
            len(selection.dates),
        )
        is_invalid = selection.is_stray() | (
            selection.is_selected() & ~is_non_empty(col("ticker"))
        )
        quarantine_invalid_rows(landed.rows.where(is_invalid), PLACEMENT_RULES, folder)
        path = publish_refined(landed.rows, selection, folder, layout)
        register_refined(spark, table, path, layout)
        return RefreshReport(
            selection, path, refined_table(spark, folder).remove_unused(keep)
        )


def refresh_with_lookback(
    spark: SparkSession,
    raw: RawInput,
    folder: str,
    table: str = LOOKBACK_TABLE,
    sessions: int = REFINED_SESSIONS,
) -> str:
    """Like `refresh_refined`, but with one bar per ticker and date, lookback rows for indicator warm-up, and no downtime.

    The lookback can reach any file, so invalid rows from all files are quarantined. The table is unpartitioned,
    so a single catalog update switches readers from the old version to the new one. The previous
    version is retained for in-flight reads.
    """
    with lease(spark, folder):
        raw_df = read_raw(spark, raw)
        versioned_table = VersionedTable(spark, folder, REFINED_SCHEMA)
        quarantine_invalid_rows(raw_df, BAR_RULES, folder)
        path = versioned_table.publish(
            refine_with_lookback(raw_df, get_lookback_start_date(raw_df, sessions))
        )
        register_table(spark, table, path, REFINED_SCHEMA)
        versioned_table.remove_unused(keep=1)
    return path


def ensure_refined_registered(
    spark: SparkSession, folder: str, table: str = REFINED_TABLE
) -> bool:
    """Ensure ``table`` points to the latest version published in ``folder``. Return False if there is none.

    A session without a persistent catalog must call this before querying the table.
    """
    paths = refined_table(spark, folder).current_paths()
    if paths and not is_registered(spark, table, paths[0]):
        register_refined(spark, table, paths[0], Layout.of(spark, paths[0]))
    return bool(paths)


def query_ticker_history(
    spark: SparkSession, ticker: str, table: str = REFINED_TABLE
) -> DataFrame:
    """Return one ticker's refined rows, newest first, using a parameterised SQL query."""
    query = f"SELECT {', '.join(REFINED_COLUMNS)} FROM IDENTIFIER(:table) WHERE ticker = :ticker ORDER BY date DESC"
    return spark.sql(query, args={"table": table, "ticker": ticker})


def refined_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild, register and return the refined table."""
    refresh_refined(spark, raw_path(spark, data_dir), new_output_path(spark, "refined"))
    return coalesce_scan(spark.table(REFINED_TABLE)).select(*REFINED_COLUMNS)


def refined_lookback_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a refined table that uses lookback rows for indicator warm-up."""
    refresh_with_lookback(
        spark, raw_path(spark, data_dir), new_output_path(spark, "refined")
    )
    return spark.table(LOOKBACK_TABLE)


def serve_ticker_history(
    spark: SparkSession, data_dir: str, ticker: str = BENCHMARK
) -> DataFrame:
    """Publish the refined table for all tickers, then query one ticker's history with SQL."""
    refresh_refined(spark, raw_path(spark, data_dir), new_output_path(spark, "refined"))
    return query_ticker_history(spark, ticker)
