"""Forecast each ticker's next traded volume."""

import logging
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lag, lead, sqrt

from barwright.conventions import AVERAGE_SPAN
from barwright.defaults import HOLDOUT_FROM
from barwright.functions.indicators import trailing_window
from barwright.models.linear import Backtest, LinearModel, fit_linear, split_examples
from barwright.operators.bars import ticker_date_window, daily_bars
from barwright.sources.tables import read_table

log = logging.getLogger(__name__)

_SESSIONS_PER_WEEK = 5


def volume_features() -> dict[str, Column]:
    """Build log volume features over increasing lookbacks, since volume is autocorrelated and mean-reverting."""
    window = ticker_date_window()
    return {
        "log_vol": col("log_vol"),
        "day_before": lag("log_vol").over(window),
        "week": avg("log_vol").over(trailing_window(window, _SESSIONS_PER_WEEK)),
        "month": avg("log_vol").over(trailing_window(window, AVERAGE_SPAN)),
        "so_far": avg("log_vol").over(window),
    }


def backtest_volume(bars: DataFrame, holdout_from: date) -> Backtest:
    """Fit a single-pass linear regression on the sessions before ``holdout_from`` and score the holdout set."""
    features = volume_features()
    volumes = bars.where(col("vol") > 0).withColumn("log_vol", F.log("vol"))
    columns = {"next_log_vol": lead("log_vol").over(ticker_date_window()), **features}
    train_df, holdout_df = split_examples(volumes, columns, holdout_from)
    estimator = LinearRegression(solver="normal", regParam=1e-4)
    model = fit_linear(
        estimator,
        train_df,
        list(features),
        "next_log_vol",
        fallback=LinearModel({"log_vol": 1.0}),
    )
    predictions = holdout_df.select(
        "ticker", "date", "log_vol", "next_log_vol", model.score().alias("forecast")
    )

    def compute_rmse(prediction_col: str) -> Column:
        return sqrt(avg(F.pow(col(prediction_col) - col("next_log_vol"), 2)))

    metrics_df = predictions.agg(
        count("*").alias("examples"),
        compute_rmse("forecast").alias("rmse"),
        compute_rmse("log_vol").alias("naive_rmse"),
    )
    metrics = metrics_df.first().asDict()
    log.info("Volume model on the sessions from %s: %s", holdout_from, metrics)
    return Backtest(model, predictions, metrics)


def next_volume_forecast(
    spark: SparkSession, data_dir: str, holdout_from: date = HOLDOUT_FROM
) -> DataFrame:
    """Return the predicted and actual log volume of the next bar for each holdout bar."""
    return backtest_volume(
        daily_bars(read_table(spark, data_dir, "raw_bars")), holdout_from
    ).scores
