"""Predict the probability that a ticker's next close is higher."""

import logging
from datetime import date

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    floor,
    lag,
    lead,
    try_divide,
)

from barwright.conventions import AVERAGE_SPAN
from barwright.defaults import HOLDOUT_FROM
from barwright.functions.indicators import trailing_window, standard_indicators
from barwright.functions.numbers import clip_symmetric
from barwright.models.linear import Backtest, LinearModel, fit_linear, split_examples
from barwright.operators.bars import ticker_date_window, daily_bars, with_returns
from barwright.sources.tables import read_table

log = logging.getLogger(__name__)

# Limit the influence of splits and bad ticks: clip returns at 10 percent when computing a ticker's
# mean absolute return, and clip scaled features at three times that mean.
_MAX_MOVE = 0.1
_MAX_FEATURE = 3.0

_ROC_BINS = 10_000


def with_rolling_stats(bars: DataFrame) -> DataFrame:
    """Return priced bars with rolling statistics, including mean absolute return, price range and VWAP."""
    window = ticker_date_window()
    day_return = col("day_return")
    rolling_window = trailing_window(window, AVERAGE_SPAN)
    indicators = standard_indicators(window)
    return with_returns(bars).withColumns(
        {
            **{name: indicators[name] for name in ("max_10d", "min_10d", "vwap_20d")},
            "return_before": lag(day_return).over(window),
            "usual_move": avg(F.abs(clip_symmetric(day_return, _MAX_MOVE))).over(
                rolling_window
            ),
            "unchanged_share": avg((day_return == 0).cast("double")).over(
                rolling_window
            ),
        }
    )


def direction_features() -> dict[str, Column]:
    """Build the features available at a bar's close, scaling returns by volatility to make tickers comparable."""
    close = col("close")
    day_return = col("day_return")

    def scale_by_volatility(change: Column, sessions: int = 1) -> Column:
        return clip_symmetric(
            try_divide(change, col("usual_move") * sessions**0.5), _MAX_FEATURE
        )

    def compute_range_position(low: Column, high: Column) -> Column:
        return clip_symmetric(2 * try_divide(close - low, high - low) - 1, 1.0)

    return {
        "last_move": scale_by_volatility(day_return),
        "move_before": scale_by_volatility(col("return_before")),
        "since_open": scale_by_volatility(try_divide(close, "open") - 1),
        "to_vwap": scale_by_volatility(
            try_divide(close, "vwap_20d") - 1, AVERAGE_SPAN // 2
        ),
        "in_day_range": compute_range_position(col("low"), col("high")),
        "in_recent_range": compute_range_position(col("min_10d"), col("max_10d")),
        # Stale prices tend to stay unchanged, which counts as a negative label.
        "is_unchanged": (day_return == 0).cast("double"),
        "unchanged_share": col("unchanged_share"),
    }


def backtest_direction(bars: DataFrame, holdout_from: date) -> Backtest:
    """Fit a logistic regression on the sessions before ``holdout_from`` and score the holdout set."""
    features = direction_features()
    label = lead("close").over(ticker_date_window()) > col("close")
    train_df, holdout_df = split_examples(
        with_rolling_stats(bars), {"went_up": label, **features}, holdout_from
    )
    # With so few features, Newton's method needs a fifth as many passes as a gradient-based solver.
    estimator = GeneralizedLinearRegression(family="binomial", regParam=1e-3, tol=1e-2)
    model = fit_linear(
        estimator, train_df, list(features), "went_up", fallback=LinearModel()
    )
    predictions = holdout_df.select(
        "ticker", "date", "went_up", (1 / (1 + exp(-model.score()))).alias("p_up")
    )
    metrics = compute_ranking_metrics(predictions)
    log.info("Direction model on the sessions from %s: %s", holdout_from, metrics)
    return Backtest(model, predictions, metrics)


def compute_ranking_metrics(predictions: DataFrame) -> dict[str, float | None]:
    """Compute the example count and ROC AUC from a histogram of ``p_up``."""
    histogram = predictions.groupBy(floor(col("p_up") * _ROC_BINS)).agg(
        count_if("went_up"), count("*")
    )
    positives = negatives = concordant_pairs = 0
    for _, bin_positives, bin_count in sorted(histogram.collect()):
        bin_negatives = bin_count - bin_positives
        concordant_pairs += bin_positives * (negatives + bin_negatives / 2)
        positives = positives + bin_positives
        negatives = negatives + bin_negatives
    return {
        "examples": positives + negatives,
        "auc": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
    }


def next_direction_model(
    spark: SparkSession, data_dir: str, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Return the predicted probability of a higher next close and the actual outcome for each holdout bar."""
    return backtest_direction(
        daily_bars(read_table(spark, data_dir, "raw_bars")), holdout_from
    ).scores
