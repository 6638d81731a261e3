"""Convert vendor downloads to bars, audit them and write them to the landing zone."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array

from barwright.operators import quotes
from barwright.operators.audit import STATUSES, audit_quotes
from barwright.sinks.landing import land_by_date, landing_table
from barwright.sinks.versioned import VersionedTable
from barwright.sources.tables import read_tables, read_wide_quotes
from barwright.workspace import checkpoint, new_output_path

log = logging.getLogger(__name__)

_MAX_LOGGED_NAMES = 20


def log_audit(audit_df: DataFrame) -> dict[str, int]:
    """Log an audit summary and return the number of tickers per status."""
    status_counts = dict.fromkeys(STATUSES, 0) | dict(
        audit_df.groupBy("status").count().collect()
    )
    log.info(
        "%d of %d requested tickers returned data",
        status_counts["ok"],
        sum(status_counts.values()),
    )

    failed_df = (
        audit_df.where(col("status") != "ok").select("status", "ticker").distinct()
    )
    row_number = F.row_number().over(Window.partitionBy("status").orderBy("ticker"))
    examples_df = failed_df.withColumn("place", row_number).where(
        col("place") <= _MAX_LOGGED_NAMES
    )
    for status, tickers in (
        examples_df.groupBy("status").agg(sort_array(collect_list("ticker"))).collect()
    ):
        log.warning(
            "%d requested tickers are %s, among them %s",
            status_counts[status],
            status,
            tickers,
        )
    return status_counts


def publish_audit(audit_df: DataFrame, folder: str) -> DataFrame:
    """Publish the full audit, since the log lists only a few tickers, and return the stored rows."""
    table = VersionedTable(audit_df.sparkSession, folder, audit_df.schema)
    log.info("The status of every requested ticker is in %s", table.publish(audit_df))
    return table.read()


def download_long_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every download and return bars for the requested tickers that have data."""
    downloads, frames, single_quotes = read_tables(
        spark, data_dir, "downloads", "quote_frames", "single_quotes"
    )
    inputs = downloads, checkpoint(quotes.get_ticker_quotes(frames)), single_quotes
    log_audit(publish_audit(audit_quotes(*inputs), new_output_path(spark, "audit")))
    return quotes.build_download_bars(*inputs)


def wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the polled watch list quotes from one column per ticker and field to one row per ticker and date."""
    wide_df = read_wide_quotes(spark, data_dir)
    no_data_tickers = [
        ticker
        for ticker, fields in quotes.parse_wide_columns(wide_df).items()
        if "close" not in fields
    ]
    if no_data_tickers:
        log.warning(
            "%d tickers are no_data, having no close column: %s",
            len(no_data_tickers),
            no_data_tickers,
        )
    return quotes.wide_to_long(wide_df)


def land_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all download runs by date, with later runs overwriting whole dates, and return the landed rows.

    If a date cannot be written, the job writes the remaining dates and then raises an error naming it.
    """
    folder = new_output_path(spark, "landing")
    bars = quotes.get_last_run_bars(
        *read_tables(spark, data_dir, "downloads", "quote_frames")
    )
    land_by_date(checkpoint(bars), folder).raise_on_failure()
    return landing_table(spark, folder).read()
