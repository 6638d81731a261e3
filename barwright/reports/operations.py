"""Reports on buckets and their scheduled ingestion and refresh runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barwright.defaults import CATCH_UP_DAY
from barwright.operators import buckets, scheduling
from barwright.sources.tables import read_table, read_tables


def recent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each bucket's last 60 raw Parquet keys in sort order, showing where other files would displace daily ones."""
    return buckets.recent_files(read_table(spark, data_dir, "store_objects"))


def latest_landed_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bucket's latest landed date and raw object counts."""
    return buckets.landed_range(read_table(spark, data_dir, "store_objects"))


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weekdays for which a bucket has no daily file, distinguishing data gaps from likely holidays."""
    return buckets.missing_sessions(read_table(spark, data_dir, "store_objects"))


def landing_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the landing latency of daily files, per bucket and month."""
    return buckets.landing_delays(read_table(spark, data_dir, "store_objects"))


def misplaced_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily files under the wrong key, distinguishing redundant files from those that would fill a gap."""
    return buckets.find_misplaced_files(read_table(spark, data_dir, "store_objects"))


def refresh_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each bucket's refined table is up to date with its landed daily files."""
    return buckets.refresh_lags(read_table(spark, data_dir, "store_objects"))


def overlapping_refreshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find refreshes triggered manually while another was still writing to the same table."""
    return scheduling.find_overlapping_runs(read_table(spark, data_dir, "refresh_runs"))


def fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates each ingestion run needed to download, given the data landed at that time."""
    return scheduling.plan_fetches(
        *read_tables(spark, data_dir, "schedule_firings", "store_objects")
    )


def ticker_fetch_plan(
    spark: SparkSession, data_dir: str, today: date = CATCH_UP_DAY
) -> DataFrame:
    """Plan the next download per ticker, so that lagging tickers are backfilled."""
    return scheduling.plan_ticker_fetches(
        *read_tables(spark, data_dir, "downloads", "raw_bars"), today
    )


def freshness_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each scheduled refresh starts or is skipped due to a missing file or an active run."""
    inputs = read_tables(
        spark, data_dir, "schedule_firings", "store_objects", "refresh_runs"
    )
    return scheduling.decide_refresh_starts(*inputs)
