"""Reports on rolling indicators and the signals derived from them."""

from pyspark.sql import DataFrame, SparkSession

from barwright.conventions import REFINED_SESSIONS
from barwright.operators import refined, signals, spans
from barwright.operators.bars import daily_bars
from barwright.operators.files import select_files
from barwright.sources.tables import read_table


def refined_rows(
    spark: SparkSession, data_dir: str, sessions: int = REFINED_SESSIONS
) -> DataFrame:
    """Preview the output of a refresh: rows from the latest daily files with their four indicators."""
    raw = read_table(spark, data_dir, "raw_bars")
    return refined.refine_files(raw, select_files(raw, sessions)).drop("row_id")


def hilo_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's highest high and lowest low over its last ten sessions."""
    return refined.hilo_snapshot(read_table(spark, data_dir, "raw_bars"))


def close_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the EMA inputs for each landed row: its last twenty closes as lag columns."""
    return refined.close_lags(read_table(spark, data_dir, "raw_bars"))


def warmup_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how truncating the input to 60 sessions changes the initial EMA and VWAP values."""
    return refined.warmup_drift(read_table(spark, data_dir, "raw_bars"))


def indicator_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four indicators over 5-, 50- and 200-bar windows for the full history."""
    return spans.indicator_spans(daily_bars(read_table(spark, data_dir, "raw_bars")))


def recursive_ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the recursive 20-session EMA with the refined table's truncated EMA."""
    return signals.recursive_ema(daily_bars(read_table(spark, data_dir, "raw_bars")))


def technical_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute technical indicators not in the refined table: relative strength, average true range and bands."""
    return signals.technical_indicators(
        daily_bars(read_table(spark, data_dir, "raw_bars"))
    )


def latest_screener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each close in the latest session with its EMA, VWAP and 10-session range."""
    return signals.screen_latest_session(read_table(spark, data_dir, "raw_bars"))


def breakout_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes that break the previous 10-session high or low, with their forward returns."""
    return signals.find_breakouts(daily_bars(read_table(spark, data_dir, "raw_bars")))


def ema_vwap_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sessions in which a ticker's EMA crosses its VWAP."""
    return signals.find_crossovers(daily_bars(read_table(spark, data_dir, "raw_bars")))


def volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sessions in which a ticker traded at least five times its baseline volume."""
    return signals.volume_spikes(daily_bars(read_table(spark, data_dir, "raw_bars")))
