"""Unsupervised anomaly detection for bars.

Fixed rules catch impossible bars. This model catches possible but implausible ones, such as a close
in the wrong unit or a volume with extra digits. No labels are needed: medians are robust to
outliers, so the model can be fitted on data that still contains bad bars.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    get,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    when,
)

from barwright.functions.numbers import clip_symmetric
from barwright.operators.bars import ticker_date_window, daily_bars
from barwright.sources.tables import read_table
from barwright.workspace import checkpoint

SIGNALS = ("price_level", "body", "upper_wick", "lower_wick", "volume")

# Scores are comparable to standard deviations. The threshold is high because market data is heavy-tailed.
ANOMALY_SCORE = 8.0

# Compare each close with this many bars on either side, so a lasting level shift such as a split is not flagged.
_NEIGHBOURS = 3
# Weight of the market-wide prior, in bars, when estimating a ticker's spread.
_PRIOR_BARS = 20
# Scales a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826
# Lower bound on each signal's market-wide spread, in log units.
_MIN_SPREAD = 1e-3
# Z-scores are clipped to this magnitude when estimating the covariance.
_INLIER_LIMIT = 4.0
_RIDGE = 0.1
# Lower bound that keeps the logarithm defined for non-positive values. It is far below any real value.
_FLOOR = 1e-6


def bar_deviations(bars: DataFrame) -> DataFrame:
    """Compute the deviation from the ticker's median (``off``) and the ticker's ``spread`` per bar and signal.

    Signals are log ratios and are null when a required input is missing. The volume signal is also
    null on days without trades, so its score depends only on how rare such days are.
    """
    open_, high, low, close = (
        _clamped_log(col(name)) for name in ("open", "high", "low", "close")
    )
    window_closes = col("around")
    count = size("around")
    signals = {
        "price_level": close
        - (
            get(window_closes, shiftright(count - 1, 1))
            + get(window_closes, shiftright(count, 1))
        )
        / 2,
        "body": close - open_,
        "upper_wick": high - greatest(open_, close),
        "lower_wick": least(open_, close) - low,
        "volume": when(col("vol") != 0, _clamped_log(col("vol"))),
    }
    ticker_window = Window.partitionBy("ticker")

    def mask_untraded(value: Column) -> Column:
        # Flat bars from an illiquid ticker's zero-volume days would make all its real moves look anomalous.
        return when(col("vol") > 0, value)

    def median(value: Column) -> Column:
        return coalesce(
            percentile_approx(mask_untraded(value), 0.5, 200).over(ticker_window),
            lit(0.0),
        )

    def summarize_signal(signal: Column) -> Column:
        spread = median(F.abs(signal)) * _MAD_TO_SIGMA
        bar_count = F.count(mask_untraded(signal)).over(ticker_window)
        return struct(
            signal.alias("off"), spread.alias("spread"), bar_count.alias("bars")
        )

    return (
        bars.withColumn(
            "around",
            collect_list(close).over(
                ticker_date_window().rowsBetween(-_NEIGHBOURS, _NEIGHBOURS)
            ),
        )
        .withColumn("around", sort_array(window_closes))
        .select(
            "row_id",
            "ticker",
            "date",
            "vol",
            *(signals[name].alias(name) for name in SIGNALS),
        )
        .withColumns({name: col(name) - median(col(name)) for name in SIGNALS})
        .withColumns({name: summarize_signal(col(name)) for name in SIGNALS})
    )


@dataclass(frozen=True)
class NormalBar:
    """Market-wide baseline for anomaly scoring, with parameters in `SIGNALS` order.

    ``spreads`` are priors for tickers with little history, ``surprises`` are penalties for missing
    signals (higher for those rarely missing), and ``whitening`` is the matrix that decorrelates the signals.
    """

    spreads: list[float]
    surprises: list[float]
    whitening: np.ndarray

    @classmethod
    def fit(cls, deviations: DataFrame) -> "NormalBar":
        """Fit the model to the output of `bar_deviations` using two aggregations."""
        market_stats = deviations.agg(
            array(
                *(percentile_approx(f"{name}.spread", 0.5, 100) for name in SIGNALS)
            ).alias("spreads"),
            array(*(F.count(f"{name}.off") for name in SIGNALS)).alias("present"),
            F.count("*").alias("bars"),
        ).first()
        spreads = [max(spread or 0.0, _MIN_SPREAD) for spread in market_stats.spreads]
        null_penalties = [
            -2
            * math.log(
                (market_stats.bars - non_null_count + 1) / (market_stats.bars + 1)
            )
            for non_null_count in market_stats.present
        ]

        clipped_z_scores = deviations.select(
            *(
                clip_symmetric(z, _INLIER_LIMIT).alias(name)
                for name, z in _z_scores(spreads).items()
            )
        )
        moment_exprs = (
            coalesce(avg(col(a) * col(b)), lit(0.0)) for a in SIGNALS for b in SIGNALS
        )
        moments = np.reshape(
            clipped_z_scores.agg(*moment_exprs).first(), (len(SIGNALS), -1)
        )
        covariance = (1 - _RIDGE) * moments + _RIDGE * np.eye(len(SIGNALS))
        return cls(
            spreads, null_penalties, np.linalg.inv(np.linalg.cholesky(covariance))
        )

    def score(
        self, deviations: DataFrame, threshold: float = ANOMALY_SCORE
    ) -> DataFrame:
        """Score each bar by Mahalanobis distance, penalizing missing signals, and report the top contributor."""
        imputed_z_scores = [coalesce(name, lit(0.0)) for name in SIGNALS]
        whitened = (
            sum(
                z * float(weight)
                for z, weight in zip(imputed_z_scores, row, strict=True)
            )
            for row in self.whitening
        )
        null_penalties = dict(zip(SIGNALS, self.surprises, strict=True))
        penalty_terms = (
            when(col(name).isNull(), penalty).otherwise(0.0)
            for name, penalty in null_penalties.items()
        )
        contributions = (
            struct(
                coalesce(F.pow(name, 2), lit(penalty)).alias("weight"),
                when(col(name).isNull(), f"no_{name}").otherwise(name).alias("name"),
            )
            for name, penalty in null_penalties.items()
        )
        return (
            deviations.withColumns(_z_scores(self.spreads))
            .select(
                "row_id",
                "ticker",
                "date",
                sqrt(
                    sum(F.pow(component, 2) for component in whitened)
                    + sum(penalty_terms)
                ).alias("score"),
                greatest(*contributions)["name"].alias("main_signal"),
            )
            .withColumn("is_anomaly", col("score") >= threshold)
        )


def score_bars(bars: DataFrame) -> DataFrame:
    """Fit the anomaly model to ``bars`` and score each bar."""
    deviations = checkpoint(bar_deviations(bars))
    return NormalBar.fit(deviations).score(deviations)


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly score and top contributing signal for every ingested bar."""
    return score_bars(daily_bars(read_table(spark, data_dir, "raw_bars")))


def _clamped_log(value: Column) -> Column:
    return log(when(value < _FLOOR, _FLOOR).otherwise(value))


def _z_scores(market_spreads: list[float]) -> dict[str, Column]:
    """Divide deviations by the ticker's spread, shrunk toward the market spread and floored at half of it."""
    scores = {}
    for name, market_spread in zip(SIGNALS, market_spreads, strict=True):
        deviation, ticker_spread, bar_count = (
            col(name)[field] for field in ("off", "spread", "bars")
        )
        scores[name] = deviation / greatest(
            (ticker_spread * bar_count + market_spread * _PRIOR_BARS)
            / (bar_count + _PRIOR_BARS),
            lit(market_spread / 2),
        )
    return scores
