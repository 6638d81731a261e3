"""Risk measures from daily returns."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    covar_pop,
    desc,
    lag,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
    year,
)

from barwright.conventions import AVERAGE_SPAN
from barwright.functions.indicators import trailing_window, turnover
from barwright.functions.numbers import clip_symmetric, correlation, has_multiple_values
from barwright.operators.bars import (
    ticker_date_window,
    filter_priced_bars,
    filter_traded_bars,
    with_returns,
)
from barwright.sources.schemas import BIGINT, DOUBLE, STRING, schema_of

SESSIONS_PER_YEAR = 252

# Minimum number of paired returns for a meaningful beta or correlation.
MIN_PAIRS = 20

# The matrix grows quadratically with the number of tickers, so it is capped. To search the whole market,
# see the similarity module.
MAX_MATRIX_TICKERS = 500

_MOMENTS = (
    "sum_a",
    "sum_b",
    "sum_aa",
    "sum_ab",
    "sum_bb",
    "min_a",
    "max_a",
    "min_b",
    "max_b",
)
_MOMENTS_SCHEMA = schema_of(
    ticker_a=STRING, ticker_b=STRING, days=BIGINT, **dict.fromkeys(_MOMENTS, DOUBLE)
)


def rolling_volatility(bars: DataFrame, span: int = AVERAGE_SPAN) -> DataFrame:
    """Compute each bar's return and the annualised standard deviation of the last ``span`` returns."""
    volatility = stddev_samp("day_return").over(
        trailing_window(ticker_date_window(), span)
    ) * math.sqrt(SESSIONS_PER_YEAR)
    return with_returns(bars).select(
        "ticker", "date", "day_return", volatility.alias(f"volatility_{span}d")
    )


def max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown, with its peak, trough and recovery dates."""
    close = col("close")
    bar_date = col("date")
    peak = col("peak")
    trough = col("worst")
    # Structs compare field by field, so the negated date breaks ties in favour of the earliest date.
    tiebreaker = (-unix_date(bar_date)).alias("earliest")
    depth = 1 - close / peak["close"]
    drawdown = when(depth > 0, struct(depth.alias("depth"), tiebreaker, bar_date, peak))
    has_recovered = (bar_date > trough["date"]) & (close >= trough["peak"]["close"])
    return (
        filter_priced_bars(bars)
        .withColumn(
            "peak",
            F.max(struct(close, tiebreaker, bar_date)).over(ticker_date_window()),
        )
        .withColumn("worst", F.max(drawdown).over(Window.partitionBy("ticker")))
        .groupBy("ticker")
        .agg(
            coalesce(F.max(trough["depth"]), lit(0.0)).alias("max_drawdown"),
            F.max(trough["peak"]["date"]).alias("peak_date"),
            F.max(trough["date"]).alias("trough_date"),
            F.min(when(has_recovered, bar_date)).alias("recovery_date"),
        )
    )


def compute_betas(bars: DataFrame, benchmark: str) -> DataFrame:
    """Compute each ticker's beta and correlation against the benchmark, using returns that span the same dates."""
    returns = with_returns(bars).withColumn(
        "since", lag("date").over(ticker_date_window())
    )
    is_benchmark = col("ticker") == benchmark
    ticker_return = col("day_return")
    market_return = col("market_return")
    # Small enough to broadcast: a single ticker has one row per date.
    benchmark_returns = broadcast(
        returns.where(is_benchmark).select(
            "date", "since", ticker_return.alias("market_return")
        )
    )
    return (
        returns.where(~is_benchmark)
        .join(benchmark_returns, ["date", "since"])
        .groupBy("ticker")
        .agg(
            count("*").alias("pairs"),
            when(
                has_multiple_values(market_return),
                try_divide(
                    covar_pop(ticker_return, market_return), var_pop(market_return)
                ),
            ).alias("beta"),
            correlation(ticker_return, market_return).alias("correlation"),
        )
        .where(col("pairs") >= MIN_PAIRS)
    )


def get_most_traded_tickers(bars: DataFrame, top_n: int) -> list[str]:
    """Return the ``top_n`` tickers by total traded value over the full history."""
    totals = (
        filter_traded_bars(bars)
        .groupBy("ticker")
        .agg(F.sum(turnover()).alias("turnover"))
    )
    return [
        row.ticker
        for row in totals.orderBy(desc("turnover"), "ticker").limit(top_n).collect()
    ]


def compute_correlation_matrix(bars: DataFrame, top_n: int = 50) -> DataFrame:
    """Compute pairwise return correlations for the ``top_n`` most traded tickers, over each pair's common dates.

    The tickers are selected first so the filter is pushed down to the scan. To avoid a self-join, each year's
    returns are pivoted into a small matrix, whose products give that year's partial aggregates for every pair.
    """
    if top_n > MAX_MATRIX_TICKERS:
        raise ValueError(
            f"A matrix has at most {MAX_MATRIX_TICKERS} tickers, not {top_n}"
        )
    tickers = sorted(get_most_traded_tickers(bars, top_n))

    def compute_yearly_moments(returns: pd.DataFrame) -> pd.DataFrame:
        return _compute_pairwise_moments(
            returns.pivot(index="date", columns="ticker", values="day_return"), tickers
        )

    def comoment(left: str, right: str) -> Column:
        return F.sum(f"sum_{left}{right}") - try_divide(
            F.sum(f"sum_{left}") * F.sum(f"sum_{right}"), F.sum("days")
        )

    # Mean-centring leaves correlations unchanged and avoids catastrophic cancellation in the sums of squares.
    centred_return = col("day_return") - avg("day_return").over(
        Window.partitionBy("ticker")
    )
    both_have_variance = (F.min("min_a") < F.max("max_a")) & (
        F.min("min_b") < F.max("max_b")
    )
    pearson = try_divide(
        comoment("a", "b"), sqrt(F.abs(comoment("a", "a") * comoment("b", "b")))
    )
    return (
        with_returns(bars.where(col("ticker").isin(tickers)))
        .select(
            year("date").alias("year"),
            "date",
            "ticker",
            centred_return.alias("day_return"),
        )
        .groupBy("year")
        .applyInPandas(compute_yearly_moments, _MOMENTS_SCHEMA)
        .groupBy("ticker_a", "ticker_b")
        .agg(
            F.sum("days").alias("days"),
            when(
                (F.sum("days") >= MIN_PAIRS) & both_have_variance,
                clip_symmetric(pearson, 1.0),
            ).alias("correlation"),
        )
    )


def _compute_pairwise_moments(
    returns_by_date: pd.DataFrame, tickers: list[str]
) -> pd.DataFrame:
    """Compute the sums, minima and maxima of each ticker pair's returns over their common dates."""
    returns = returns_by_date.reindex(columns=tickers).to_numpy(dtype=float)
    valid_mask = ~np.isnan(returns)
    values = np.where(valid_mask, returns, 0.0)
    weights = valid_mask.astype(float)
    # Element [a, b] aggregates the returns of a over the dates on which b also has a return.
    sums = values.T @ weights
    sums_of_squares = (values**2).T @ weights
    minima = np.column_stack(
        [
            np.fmin.reduce(returns[date_mask], initial=np.inf)
            for date_mask in valid_mask.T
        ]
    )
    maxima = np.column_stack(
        [
            np.fmax.reduce(returns[date_mask], initial=-np.inf)
            for date_mask in valid_mask.T
        ]
    )

    a, b = np.triu_indices(len(tickers), 1)
    moments = {
        "days": (weights.T @ weights)[a, b].astype(int),
        "sum_ab": (values.T @ values)[a, b],
    }
    for side, row_idx, col_idx in (("a", a, b), ("b", b, a)):
        moments[f"ticker_{side}"] = np.array(tickers, dtype=object)[row_idx]
        moments[f"sum_{side}"], moments[f"sum_{side}{side}"] = (
            sums[row_idx, col_idx],
            sums_of_squares[row_idx, col_idx],
        )
        moments[f"min_{side}"], moments[f"max_{side}"] = (
            minima[row_idx, col_idx],
            maxima[row_idx, col_idx],
        )
    return pd.DataFrame(moments)
