"""Property-based tests for the refined rows."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barwright.operators.bars import filter_valid_rows
from barwright.operators.refined import refine_rows
from tests.builders import make_day_file_name, numbered, make_raw_df, raw_row, weekdays
from tests.comparison import assert_same_rows

DAYS = weekdays(30)

ROWS = st.builds(
    raw_row,
    st.sampled_from(DAYS),
    st.sampled_from(["A", "a", " A"]),
    st.none() | st.integers(1, 10**7).map(lambda cents: cents / 100),
    vol=st.none() | st.integers(0, 2**40),
)
MARKETS = st.lists(ROWS, min_size=70, max_size=120).map(numbered)

# Keep the example count low because each example runs several Spark jobs.
property_test_settings = settings(
    max_examples=4, deadline=None, database=None, derandomize=True
)


def build_refined_df(spark, rows):
    return refine_rows(filter_valid_rows(make_raw_df(spark, rows)), row_count=len(rows))


@property_test_settings
@given(rows=MARKETS)
def test_indicators_are_bounded_by_window_min_and_max(spark, rows):
    for _, ticker_pdf in (
        build_refined_df(spark, rows)
        .toPandas()
        .sort_values(["date", "row_id"])
        .groupby("ticker")
    ):
        close_window = ticker_pdf.cl.astype(float).rolling(20, min_periods=1)
        ema = ticker_pdf.ema_20d.astype(float)
        assert list(ticker_pdf.max_10d) == list(
            ticker_pdf.hi.rolling(10, min_periods=1).max()
        )
        assert list(ticker_pdf.min_10d) == list(
            ticker_pdf.lo.rolling(10, min_periods=1).min()
        )
        assert list(ema.between(close_window.min(), close_window.max())) == list(
            close_window.count() > 0
        )


@property_test_settings
@given(rows=MARKETS)
def test_moving_averages_equal_close_when_close_is_constant(spark, rows):
    for row in build_refined_df(
        spark, [row | {"close": 12.34} for row in rows]
    ).collect():
        assert row.ema_20d == pytest.approx(12.34) and row.vwap_20d in (None, 12.34)


@property_test_settings
@given(rows=MARKETS.flatmap(st.permutations), last=st.sampled_from(DAYS))
def test_refined_row_is_independent_of_other_tickers_future_rows_and_input_order(
    spark, rows, last
):
    ticker_history = [
        row
        for row in reversed(rows)
        if row["ticker"] == "A" and row["file_name"] <= make_day_file_name(last)
    ]
    assert_same_rows(
        build_refined_df(spark, ticker_history),
        build_refined_df(spark, rows).where(f"ticker = 'A' AND date <= '{last}'"),
    )
