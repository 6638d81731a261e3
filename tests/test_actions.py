"""Tests that injected splits and dividends are detected without false positives."""

import pytest

from barwright.operators.actions import corporate_actions, adjust_for_splits
from barwright.operators.quotes import build_adjusted_bars
from tests.builders import (
    FRIDAY,
    timestamp_at,
    make_bars_df,
    make_price_series,
    make_table_df,
    weekdays,
)
from tests.comparison import values


def test_adjusts_for_forward_and_reverse_splits(spark):
    adjusted_df = adjust_for_splits(
        make_bars_df(spark, make_price_series("A", [40, 40, 10.1, 10, None, 20, 20]))
    )
    _, splits, closes, volumes = zip(
        *values(adjusted_df, "date", "split", "adj_close", "adj_vol")
    )
    assert splits == (None, None, 4.0, None, 0.5, None)
    assert closes == (20.0, 20.0, 20.2, 20.0, 20.0, 20.0)
    assert volumes == (200.0, 200.0, 50.0, 50.0, 100.0, 100.0)


def test_ignores_non_split_price_jumps(spark):
    bad_tick = make_price_series("A", [10, 1000, 10, 10])
    crash = make_price_series("B", [10, 4, 4])
    unconfirmed_jump = make_price_series("C", [10, 10, 5])
    jump_after_gap = make_price_series(
        "D", [10], last=weekdays(30)[0]
    ) + make_price_series("D", [5, 5])
    assert set(
        values(
            adjust_for_splits(
                make_bars_df(
                    spark, bad_tick + crash + unconfirmed_jump + jump_after_gap
                )
            ),
            "shares",
        )
    ) == {1.0}


@pytest.mark.parametrize(
    ("closes", "splits"),
    [
        ([100, 100, 7.3, 7.3], []),
        ([1000, 10, 10, 10], []),
        ([100, 100, 5.15, 5.2], [20.0]),
        ([30, 30, 20.1, 20], [1.5]),
        ([20, 20, 30, 30], []),
        ([40, 40, 20, 10, 10], []),
    ],
)
def test_split_requires_common_ratio_and_stable_prices(spark, closes, splits):
    assert (
        values(
            adjust_for_splits(
                make_bars_df(spark, make_price_series("A", closes))
            ).dropna(subset="split"),
            "split",
        )
        == splits
    )


def test_infers_dividend_and_split_from_adjusted_closes(spark):
    closes = [
        (20.0, 9.945),
        (20.0, 9.75),
        (20.0, 9.7500001),
        (19.5, 9.75),
        (9.75, 9.75),
    ]
    quotes = [
        {
            "download_id": 1,
            "quoted_at": timestamp_at(day),
            "close": close,
            "adj_close": adj_close,
        }
        for day, (close, adj_close) in zip(weekdays(5), closes)
    ]
    downloads_df = make_table_df(
        spark,
        "downloads",
        [{"download_id": 1, "requested_at": timestamp_at(FRIDAY), "tickers": ["A"]}],
    )
    actions_df = corporate_actions(
        build_adjusted_bars(downloads_df, make_table_df(spark, "single_quotes", quotes))
    )
    assert values(actions_df, "date", "kind", "step", "dividend") == [
        (weekdays(4)[0], "unexplained", pytest.approx(1.02), None),
        (weekdays(2)[0], "dividend", pytest.approx(0.975), pytest.approx(0.5)),
        (FRIDAY, "split", 0.5, None),
    ]
