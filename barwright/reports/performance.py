"""Reports on returns."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import performance
from barwright.operators.bars import daily_bars
from barwright.sources.tables import read_table


def ticker_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's trailing 4-, 13- and 52-week returns and its 52-week range."""
    return performance.compute_trailing_performance(
        daily_bars(read_table(spark, data_dir, "raw_bars"))
    )


def trend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding tickers above their 20-session EMA against the market, with daily returns and equity curves."""
    return performance.trend_backtest(
        daily_bars(read_table(spark, data_dir, "raw_bars"))
    )
