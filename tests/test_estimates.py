"""Tests that approximate reports stay within their documented error bounds."""

from collections import defaultdict
from random import Random

import pytest

from barwright.operators.bars import daily_bars
from barwright.operators.market import active_tickers, compute_turnover_quantiles
from barwright.plans.archive import sketch_table, write_activity_sketches
from tests.builders import FRIDAY, make_raw_df, raw_row, weekdays
from tests.comparison import values


def test_active_tickers_are_estimated_from_stored_daily_sketches(spark, tmp_path):
    days = weekdays(90)[::30]
    day_ticker_pairs = [
        (day, f"T{n}") for i, day in enumerate(days) for n in range(5000 * i, 14000)
    ]
    rows = [raw_row(day, ticker) for day, ticker in day_ticker_pairs * 2]
    ignored_rows = [
        raw_row(FRIDAY, None),
        raw_row(FRIDAY, vol=0),
        raw_row(FRIDAY, vol=None),
        raw_row(FRIDAY, file_name="x"),
    ]
    write_activity_sketches(
        spark, make_raw_df(spark, rows + ignored_rows), str(tmp_path)
    )

    tickers_by_period = defaultdict(list)
    for day, ticker in day_ticker_pairs:
        for key in (
            ("day", day),
            ("month", day.replace(day=1)),
            ("year", day.replace(month=1, day=1)),
        ):
            tickers_by_period[key].append(ticker)
    estimates = active_tickers(sketch_table(spark, str(tmp_path)).read()).collect()
    assert {
        (row.period, row.period_start): (row.records, row.active_tickers)
        for row in estimates
    } == {
        key: (2 * len(tickers), pytest.approx(len(set(tickers)), rel=0.03))
        for key, tickers in tickers_by_period.items()
    }


def test_reprocessing_day_overwrites_only_its_sketch(spark, tmp_path):
    thursday = weekdays(2)[0]
    write_activity_sketches(
        spark,
        make_raw_df(spark, [raw_row(thursday, "A"), raw_row(FRIDAY, "B")]),
        str(tmp_path),
    )
    write_activity_sketches(
        spark,
        make_raw_df(spark, [raw_row(FRIDAY, "A"), raw_row(FRIDAY, "C")]),
        str(tmp_path),
    )
    monthly_df = active_tickers(sketch_table(spark, str(tmp_path)).read(), ["month"])
    assert values(monthly_df, "records", "active_tickers") == [(3, 2)]


def test_turnover_quantile_rank_error_is_within_half_percentage_point(spark):
    rng = Random(5)
    sizes = (1, 2, 3, 10, 99, 101, 150, 499, 1000, 2001, 30_000)
    month_sizes = {
        day.replace(day=1): size for day, size in zip(weekdays(300)[::25], sizes)
    }
    volumes = {
        month: [int(rng.paretovariate(0.5) * 50) for _ in range(size)]
        for month, size in month_sizes.items()
    }
    rows = [
        raw_row(month, f"T{n}", 1.0, vol=vol)
        for month in month_sizes
        for n, vol in enumerate(volumes[month])
    ]
    ignored_rows = [
        raw_row(min(month_sizes), "IDLE", vol=0),
        raw_row(min(month_sizes), "VOID", None),
    ]

    quantiles = compute_turnover_quantiles(
        daily_bars(make_raw_df(spark, rows + ignored_rows)).repartition(7)
    ).collect()
    assert len(quantiles) == 4 * len(sizes)
    for row in quantiles:
        turnovers = volumes[row.month]
        assert row.bars == len(turnovers) and row.turnover in turnovers
        assert sum(value <= row.turnover for value in turnovers) >= (
            row.percent - 0.5
        ) / 100 * len(turnovers)
        assert sum(value < row.turnover for value in turnovers) <= (
            row.percent + 0.5
        ) / 100 * len(turnovers)
