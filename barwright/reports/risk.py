"""Reports on ticker volatility and correlation."""

from pyspark.sql import DataFrame, SparkSession

from barwright.defaults import BENCHMARK
from barwright.operators import risk, similarity
from barwright.operators.bars import daily_bars
from barwright.sources.tables import read_table


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's daily return and annualised 20-session volatility."""
    return risk.rolling_volatility(daily_bars(read_table(spark, data_dir, "raw_bars")))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's maximum drawdown and its recovery date."""
    return risk.max_drawdown(daily_bars(read_table(spark, data_dir, "raw_bars")))


def benchmark_beta(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK
) -> DataFrame:
    """Compute each ticker's beta and correlation against the benchmark."""
    return risk.compute_betas(
        daily_bars(read_table(spark, data_dir, "raw_bars")), benchmark
    )


def traded_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise return correlations for the 50 most traded tickers."""
    return risk.compute_correlation_matrix(
        daily_bars(read_table(spark, data_dir, "raw_bars"))
    )


def approx_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs across the market whose last 60 returns correlate at 0.9 or more. A few pairs may be missed."""
    return similarity.find_correlated_pairs(
        similarity.build_return_profiles(read_table(spark, data_dir, "raw_bars"))
    )


def comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster highly correlated tickers, such as the share classes of one issuer."""
    return similarity.comovement_groups(
        similarity.build_return_profiles(read_table(spark, data_dir, "raw_bars"))
    )


def market_factor_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's loading on the common market factor over the last 60 returns."""
    return similarity.compute_factor_loadings(
        similarity.build_return_profiles(read_table(spark, data_dir, "raw_bars"))
    )
