"""Reports on quote vendor requests and responses."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import actions, audit, quality, quotes, scheduling
from barwright.sources.tables import read_table, read_tables


def audit_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each requested ticker in each download as ok, no_data or missing."""
    inputs = read_tables(spark, data_dir, "downloads", "quote_frames", "single_quotes")
    return audit.audit_downloads(*inputs).drop("position")


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how many tickers in each download returned data, and which were missing or empty."""
    downloads, quote_frames, single_quotes = read_tables(
        spark, data_dir, "downloads", "quote_frames", "single_quotes"
    )
    return audit.summarise_audit(
        downloads, audit.audit_downloads(downloads, quote_frames, single_quotes)
    )


def missing_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers that the vendor has stopped returning or has never returned."""
    return audit.find_dropped_tickers(
        *read_tables(spark, data_dir, "downloads", "quote_frames")
    )


def symbol_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ticker variants in requests, responses and landed rows, with the normalised ticker and vendor symbol."""
    return quotes.count_ticker_variants(
        *read_tables(spark, data_dir, "downloads", "quote_frames", "raw_bars")
    )


def vendor_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find revisions to a date's close or volume between consecutive vendor responses."""
    return quotes.find_quote_revisions(read_table(spark, data_dir, "quote_frames"))


def raw_vendor_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed bars with the vendor's latest quotes, by date."""
    return quality.reconcile_bars_with_quotes(
        *read_tables(spark, data_dir, "raw_bars", "quote_frames")
    )


def adjusted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dividend- and split-adjusted bars from each ticker's latest single-ticker download."""
    return quotes.build_adjusted_bars(
        *read_tables(spark, data_dir, "downloads", "single_quotes")
    )


def corporate_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer dividends and splits from step changes in the vendor's adjusted closes."""
    return actions.corporate_actions(adjusted_history(spark, data_dir))


def point_in_time_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's latest landed close as of the request time, and the age of that close."""
    return scheduling.get_closes_as_of_request(
        *read_tables(spark, data_dir, "downloads", "raw_bars")
    )
