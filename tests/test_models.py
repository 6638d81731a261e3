"""Tests that models detect patterns injected into synthetic market data without look-ahead bias."""

import numpy as np
import pytest

from barwright import models
from barwright.models.anomalies import score_bars
from barwright.models.clusters import (
    CLUSTER_FEATURES,
    cluster_tickers,
    compute_ticker_features,
)
from barwright.models.direction import backtest_direction
from barwright.models.volume import backtest_volume
from tests.builders import (
    make_bars_df,
    make_day_file_name,
    raw_row,
    make_price_series,
    weekdays,
)
from tests.comparison import assert_same_rows, values

DAYS = weekdays(120)
HOLDOUT_DATE = DAYS[90]


@pytest.fixture(scope="module")
def market():
    """Generate bars with negatively autocorrelated returns and log-normal volumes around a per-ticker level."""
    rng, rows = np.random.default_rng(6), []
    for ticker_index in range(40):
        close = 20.0
        daily_return = 0.0
        mean_log_vol = rng.uniform(8, 14)
        for day in DAYS:
            daily_return = -0.4 * daily_return + rng.normal(0, 0.01)
            open_, close = close, close * (1 + daily_return)
            high = max(open_, close) * rng.uniform(1, 1.01)
            low = min(open_, close) * rng.uniform(0.99, 1)
            vol = int(rng.lognormal(mean_log_vol, 0.4))
            rows.append(
                raw_row(
                    day,
                    f"T{ticker_index:02}",
                    close,
                    open=open_,
                    high=high,
                    low=low,
                    vol=vol,
                )
            )
    return rows


def compute_roc_auc(scores):
    num_positives = scores.went_up.sum()
    num_negatives = (~scores.went_up).sum()
    return (
        scores.p_up.rank()[scores.went_up].sum()
        - num_positives * (num_positives + 1) / 2
    ) / (num_positives * num_negatives)


def compute_relative_rmse(scores):
    return np.linalg.norm(scores.forecast - scores.next_log_vol) / np.linalg.norm(
        scores.log_vol - scores.next_log_vol
    )


def assert_well_clustered(clusters):
    features = clusters[list(CLUSTER_FEATURES)]
    scaled_features = ((features - features.mean()) / features.std()).fillna(0)
    centroids = scaled_features.groupby(clusters.cluster).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == clusters.cluster).mean() >= 0.98
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.6 * (scaled_features.to_numpy() ** 2).sum()
    )


def test_direction_model_detects_reversals_and_reports_auc(spark, market):
    backtest = backtest_direction(make_bars_df(spark, market), HOLDOUT_DATE)
    scores = backtest.scores.toPandas().sort_values(["ticker", "date"])
    closes = np.array([row["close"] for row in market]).reshape(40, -1)
    assert list(scores.went_up) == list((closes[:, 91:] > closes[:, 90:-1]).ravel())
    assert compute_roc_auc(scores) > 0.62
    assert backtest.quality == {
        "examples": len(scores),
        "auc": pytest.approx(compute_roc_auc(scores), abs=1e-3),
    }


def test_volume_model_beats_naive_baseline_and_reports_rmse(spark, market):
    backtest = backtest_volume(make_bars_df(spark, market), HOLDOUT_DATE)
    relative_rmse = compute_relative_rmse(backtest.scores.toPandas())
    assert relative_rmse < 0.8
    assert backtest.quality["rmse"] / backtest.quality["naive_rmse"] == pytest.approx(
        relative_rmse
    )


@pytest.mark.parametrize(
    ("backtest", "output"),
    [(backtest_direction, "p_up"), (backtest_volume, "forecast")],
)
def test_predictions_do_not_depend_on_later_bars(spark, market, backtest, output):
    def predict_holdout_date(rows):
        scores_df = backtest(make_bars_df(spark, rows), HOLDOUT_DATE).scores
        return scores_df.where(scores_df.date == HOLDOUT_DATE).select("ticker", output)

    perturbed_rows = [
        (
            row | {"close": 3.0, "vol": 5}
            if row["file_name"] > make_day_file_name(HOLDOUT_DATE)
            else row
        )
        for row in market
    ]
    assert_same_rows(predict_holdout_date(perturbed_rows), predict_holdout_date(market))


@pytest.mark.parametrize("backtest", [backtest_direction, backtest_volume])
def test_first_holdout_session_does_not_leak_into_training(spark, market, backtest):
    perturbed_rows = [
        (
            row | {"close": 3.0, "vol": 5}
            if row["file_name"] >= make_day_file_name(HOLDOUT_DATE)
            else row
        )
        for row in market
    ]
    original_model, perturbed_model = (
        backtest(make_bars_df(spark, rows), HOLDOUT_DATE).model
        for rows in (market, perturbed_rows)
    )
    assert original_model.weights == pytest.approx(perturbed_model.weights)


def test_models_fall_back_to_naive_baseline_without_training_data(spark):
    bars_df = make_bars_df(spark, make_price_series("A", range(1, 23), vol=1))
    assert values(backtest_direction(bars_df, DAYS[0]).scores, "p_up") == [0.5]
    assert values(backtest_volume(bars_df, DAYS[0]).scores, "forecast") == [0.0]


def test_injected_anomalies_get_highest_scores(spark, market):
    rows = [dict(row) for row in market]
    rows[50]["close"] *= 100
    rows[500]["vol"] *= 1000
    rows[1000]["high"] *= 1.5
    rows[2500]["low"], rows[3000]["vol"] = 0.0, -5
    # A zero-volume day is not an anomaly.
    rows[3500]["vol"] = 0
    for price_col in ("open", "high", "low", "close"):
        rows[1500][price_col] *= 10
        # A stock split is a persistent level shift, not an anomaly.
        for row in rows[2100:2160]:
            row[price_col] /= 2
    scores = (
        score_bars(make_bars_df(spark, rows))
        .toPandas()
        .set_index("row_id")
        .sort_index()
    )
    assert len(scores) == len(rows)
    assert list(scores[scores.is_anomaly].index) == [51, 501, 1001, 1501, 2501, 3001]
    assert list(scores.main_signal[[501, 1001, 1501]]) == [
        "volume",
        "upper_wick",
        "price_level",
    ]


def test_illiquid_ticker_is_not_anomalous_on_active_days(spark, market):
    def to_no_trade_bar(row):
        return row | dict.fromkeys(("open", "high", "low"), row["close"]) | {"vol": 0}

    illiquid_rows = [
        to_no_trade_bar(row) if i % 4 else row for i, row in enumerate(market[:120])
    ]
    assert (
        score_bars(make_bars_df(spark, illiquid_rows + market[120:]))
        .where("is_anomaly")
        .isEmpty()
    )


def test_ticker_features_match_hand_computed_values(spark):
    rows = make_price_series("A", [10, 11] * 10 + [10], vol=1) + make_price_series(
        "TOO SHORT", [10] * 19 + [None]
    )
    (actual,) = compute_ticker_features(make_bars_df(spark, rows)).collect()
    assert actual[1:] == pytest.approx(
        ((1 / 10 + 1 / 11) / 2, (11 * np.log(10) + 10 * np.log(11)) / 21)
    )


@pytest.mark.parametrize("distinct_points", [1, 2, 4])
def test_each_distinct_point_gets_own_cluster_regardless_of_frequency(
    spark, distinct_points
):
    points = [0.0] * 300 + [float(n) for n in range(distinct_points)]
    features_df = spark.createDataFrame(
        [(f"T{n}", 0.01, point) for n, point in enumerate(points)],
        ["ticker", *CLUSTER_FEATURES],
    )
    assert set(values(cluster_tickers(features_df), "log_turnover", "cluster")) == {
        (n, n) for n in range(distinct_points)
    }


def test_models_meet_quality_thresholds_on_sample_tables(spark, sample_dir):
    assert (
        compute_roc_auc(models.next_direction_model(spark, sample_dir).toPandas())
        >= 0.53
    )
    assert (
        compute_relative_rmse(models.next_volume_forecast(spark, sample_dir).toPandas())
        <= 0.92
    )
    assert_well_clustered(models.ticker_clusters(spark, sample_dir).toPandas())


@pytest.mark.parametrize("name", models.__all__)
def test_edge_case_tables_yield_non_null_finite_results(spark, odd_dir, name):
    result = getattr(models, name)(spark, odd_dir).toPandas()
    assert len(result) and result.notna().all(axis=None)
    assert np.isfinite(result.select_dtypes("float")).all(axis=None)
