"""Data quality reports on the landed rows."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import quality
from barwright.operators.bars import daily_bars
from barwright.sources.tables import read_table


def rows_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed records and tickers per date, with the change in ticker count from the previous date."""
    return quality.rows_per_date(read_table(spark, data_dir, "raw_bars"))


def repeated_bar_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate bars per ticker and date, distinguishing exact duplicates from conflicting versions."""
    return quality.find_duplicate_bars(read_table(spark, data_dir, "raw_bars"))


def ticker_gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's ranges of missing sessions, which row-based window frames silently span."""
    return quality.find_gap_ranges(read_table(spark, data_dir, "raw_bars"))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more consecutive bars in which a ticker's close is unchanged."""
    return quality.find_stale_runs(daily_bars(read_table(spark, data_dir, "raw_bars")))


def price_jump_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jumps in unadjusted closes, distinguishing one-day bad ticks from level shifts such as splits."""
    return quality.find_price_jumps(daily_bars(read_table(spark, data_dir, "raw_bars")))
