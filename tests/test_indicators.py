"""Tests for indicators against hand-computed values and pure Python reference implementations."""

from datetime import timedelta
from itertools import accumulate, pairwise
from random import Random
from statistics import fmean

import pytest

from barwright import workspace
from barwright.operators import files
from barwright.operators.bars import (
    get_bars_with_lookback,
    daily_bars,
    filter_valid_rows,
)
from barwright.operators.refined import (
    INDICATORS,
    refine_files,
    refine_rows,
    refine_with_lookback,
)
from barwright.operators.signals import recursive_ema, technical_indicators
from barwright.operators.spans import indicator_spans
from tests.builders import FRIDAY, make_raw_df, raw_row, make_price_series, weekdays
from tests.comparison import assert_close, assert_same_rows, values


def build_refined_df(spark, rows):
    return refine_rows(filter_valid_rows(make_raw_df(spark, rows)))


def test_five_sessions_match_hand_computed_values(spark):
    bars = [(10.0, 100), (11.0, 200), (12.0, 300), (None, 400), (14.0, 0)]
    rows = [
        raw_row(day, close=close, vol=vol, high=10.5 + i, low=9.5 + i)
        for i, (day, (close, vol)) in enumerate(zip(weekdays(5), bars))
    ]
    # The bar with a null close leaves the EMA unchanged, but its volume still counts in the VWAP denominator.
    assert values(build_refined_df(spark, rows), *INDICATORS) == [
        (10.5, 9.5, 10.0, 10.0),
        (11.5, 9.5, 10.525, 10.6667),
        (12.5, 9.5, 11.0666, 11.3333),
        (13.5, 9.5, 11.0666, 6.8),
        (14.5, 9.5, 11.975, 6.8),
    ]


def test_window_frames_are_limited_to_ten_and_twenty_rows(spark):
    actual = values(
        build_refined_df(spark, make_price_series("A", range(1, 26), vol=1)),
        *INDICATORS,
    )
    assert actual[19] == (20.5, 10.5, 13.6243, 10.5)
    assert actual[24] == (25.5, 15.5, 18.6243, 15.5)


def test_division_by_zero_returns_null(spark):
    rows = make_price_series("NO CLOSE", [None]) + make_price_series(
        "NO VOLUME", [10], vol=0
    )
    actual = values(build_refined_df(spark, rows), "ticker", "ema_20d", "vwap_20d")
    assert actual == [("NO CLOSE", None, None), ("NO VOLUME", 10.0, None)]


def test_window_frames_are_row_based_regardless_of_dates(spark):
    far_apart_rows = [
        raw_row(FRIDAY - timedelta(days=400), close=10.0),
        raw_row(FRIDAY, close=11.0),
    ]
    same_day_rows = [raw_row(FRIDAY, "B", 10.0), raw_row(FRIDAY, "B", 11.0)]
    assert values(
        build_refined_df(spark, far_apart_rows + same_day_rows), "ema_20d"
    ) == [10.0, 10.0, 10.525, 10.525]


def test_file_selection_excludes_older_files_and_invalid_names(spark):
    invalid_name_rows = [
        raw_row(FRIDAY, file_name=name)
        for name in ("b3_latest.parquet", "b3_20250132.parquet")
    ]
    raw_df = make_raw_df(
        spark, make_price_series("A", [1000] + [10] * 60) + invalid_name_rows
    )
    selection = files.select_files(raw_df)
    assert (selection.dates, selection.files_found, selection.row_count) == (
        weekdays(60),
        63,
        60,
    )
    assert values(refine_files(raw_df, selection), "ema_20d") == [10.0] * 60


def test_invalid_file_names_are_detected_when_too_many_to_list(spark, monkeypatch):
    monkeypatch.setattr(files, "MAX_NAMED_STRAYS", 2)
    raw_df = make_raw_df(
        spark, [raw_row(FRIDAY), *(raw_row(FRIDAY, file_name=name) for name in "abcde")]
    )
    selection = files.select_files(raw_df)
    assert (selection.files_found, selection.stray_names) == (6, None)
    assert values(raw_df.where(selection.is_stray()), "file_name") == list("abcde")


def test_lookback_loads_full_history_only_for_sparse_tickers(spark):
    rows = (
        make_price_series("DAILY", range(1, 501))
        + make_price_series("RARE", range(1, 501))[::-2]
    )
    counts_df = (
        get_bars_with_lookback(make_raw_df(spark, rows), FRIDAY, lookback=19)
        .groupBy("ticker")
        .count()
    )
    assert values(counts_df, "ticker", "count") == [("DAILY", 29), ("RARE", 250)]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_lookback_matches_full_recompute_for_sparse_tickers(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_ROWS", broadcast_rows)
    daily_rows = make_price_series("DAILY", range(1, 501))
    sparse_rows = make_price_series("RARE", range(1, 501))[::-17]
    paused_rows = make_price_series("PAUSED", range(1, 501))
    rows = (
        daily_rows
        + sparse_rows
        + paused_rows[:30]
        + paused_rows[-2:]
        + make_price_series("NEW", [5, 6])
        + make_price_series("GONE", range(1, 501))[:9]
    )
    expected_df = (
        build_refined_df(spark, rows)
        .drop("row_id")
        .where(f"date >= '{weekdays(5)[0]}'")
    )
    assert_same_rows(
        refine_with_lookback(make_raw_df(spark, rows), weekdays(5)[0]), expected_df
    )


def test_indicator_spans_match_reference_implementation(spark):
    rng, spans = Random(1), (1, 2, 7, 24, 131)
    rows = [
        raw_row(
            day,
            close=rng.choice([None, rng.uniform(5, 50)]),
            vol=rng.choice([None, 0, 7, 2**50]),
        )
        for day in weekdays(150)
    ]
    results = indicator_spans(daily_bars(make_raw_df(spark, rows)), spans).collect()
    assert len(results) == len(rows) * len(spans)
    for result in results:
        window_rows = rows[weekdays(150).index(result.date) :: -1][: result.span]
        decay = (result.span - 1) / (result.span + 1)
        close_weight_pairs = [
            (bar["close"], decay**lag)
            for lag, bar in enumerate(window_rows)
            if bar["close"]
        ]
        turnovers = [
            bar["close"] * bar["vol"]
            for bar in window_rows
            if bar["close"] and bar["vol"] is not None
        ]
        total_weight = sum(weight for _, weight in close_weight_pairs)
        total_volume = sum(bar["vol"] or 0 for bar in window_rows)
        expected = [
            len(window_rows),
            max(bar["high"] for bar in window_rows),
            min(bar["low"] for bar in window_rows),
            (
                sum(close * weight for close, weight in close_weight_pairs)
                / total_weight
                if total_weight
                else None
            ),
            sum(turnovers) / total_volume if turnovers and total_volume else None,
        ]
        assert_close(result[3:], expected, tolerance=1e-12)


@pytest.mark.parametrize(("span", "length"), [(2, 700), (20, 9000)])
def test_recursive_ema_matches_reference_on_long_history(spark, span, length):
    rng = Random(2)
    closes = [
        None,
        None,
        *(None if rng.random() < 0.1 else rng.uniform(1, 100) for _ in range(length)),
    ]
    expected, ema = [], None
    for close in closes:
        if close is not None:
            ema = close if ema is None else ema + 2 / (span + 1) * (close - ema)
        expected.append(ema)
    actual = values(
        recursive_ema(
            daily_bars(make_raw_df(spark, make_price_series("A", closes))), span
        ),
        "date",
        "ema_recursive",
    )
    assert_close([ema for _, ema in actual], expected, tolerance=1e-11)


@pytest.mark.parametrize(("span", "length"), [(2, 1000), (14, 8500)])
def test_rsi_and_atr_match_reference_on_long_history(spark, span, length):
    def apply_wilder_smoothing(series):
        return list(
            accumulate(
                series[span:],
                lambda acc, x: acc + (x - acc) / span,
                initial=fmean(series[:span]),
            )
        )

    rng = Random(3)
    closes = [rng.uniform(1, 100) for _ in range(length)]
    avg_gains = apply_wilder_smoothing(
        [max(close - prev_close, 0) for prev_close, close in pairwise(closes)]
    )
    avg_losses = apply_wilder_smoothing(
        [max(prev_close - close, 0) for prev_close, close in pairwise(closes)]
    )
    expected_atr = apply_wilder_smoothing(
        [
            max(close + 0.5, prev_close) - min(close - 0.5, prev_close)
            for prev_close, close in pairwise(closes)
        ]
    )
    expected_rsi = [
        100 * gain / (gain + loss) for gain, loss in zip(avg_gains, avg_losses)
    ]

    indicators_df = technical_indicators(
        daily_bars(make_raw_df(spark, make_price_series("A", closes))), span
    )
    _, rsi, atr = zip(*values(indicators_df, "date", f"rsi_{span}", f"atr_{span}"))
    assert_close(rsi, [None] * span + expected_rsi, tolerance=1e-11)
    assert_close(atr, [None] * span + expected_atr, tolerance=1e-11)
