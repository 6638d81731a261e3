"""Market-wide reports."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import actions, market
from barwright.operators.bars import daily_bars
from barwright.sources.tables import read_table


def aligned_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align all tickers to one session calendar, forward-filling the close for missing sessions."""
    return market.aligned_closes(daily_bars(read_table(spark, data_dir, "raw_bars")))


def split_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and adjust for splits in the landed history, including for tickers without an adjusted close."""
    return actions.adjust_for_splits(
        daily_bars(read_table(spark, data_dir, "raw_bars"))
    )


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily bars into weekly and monthly bars."""
    return market.period_bars(daily_bars(read_table(spark, data_dir, "raw_bars")))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each session's advancers, decliners, new highs and lows, and the advance-decline line."""
    return market.compute_market_breadth(
        daily_bars(read_table(spark, data_dir, "raw_bars"))
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's top ten gainers and top ten losers."""
    return market.top_movers(daily_bars(read_table(spark, data_dir, "raw_bars")))


def liquidity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tickers by traded value in each month, with their market share."""
    return market.liquidity_ranking(daily_bars(read_table(spark, data_dir, "raw_bars")))


def approx_turnover_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of daily traded value per month, for setting liquidity thresholds."""
    return market.compute_turnover_quantiles(
        daily_bars(read_table(spark, data_dir, "raw_bars"))
    )
