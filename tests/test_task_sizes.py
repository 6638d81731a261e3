"""Test that rows per task stay bounded as the number of tickers grows."""

from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from barwright.operators.bars import bars_by_month, get_bars_with_lookback, daily_bars
from barwright.operators.quality import find_stale_runs
from barwright.operators.signals import technical_indicators
from barwright.plans.refresh import refined_refresh
from barwright.session import TASK_ROWS_SETTING, get_shuffle_partitions
from tests.builders import (
    make_bars_df,
    make_raw_df,
    make_price_series,
    weekdays,
    write_table,
)
from tests.comparison import values

ROWS_PER_TASK = 100


@pytest.fixture
def small_tasks(spark):
    spark.conf.set(TASK_ROWS_SETTING, ROWS_PER_TASK)
    yield
    spark.conf.unset(TASK_ROWS_SETTING)


def create_market_df(spark, num_tickers: int):
    return make_raw_df(
        spark,
        [
            row
            for i in range(num_tickers)
            for row in make_price_series(f"T{i}", [7] * 5)
        ],
    )


@pytest.mark.parametrize("tickers", [100, 800])
@pytest.mark.parametrize(
    "to_bars",
    [
        daily_bars,
        bars_by_month,
        lambda raw_df: get_bars_with_lookback(raw_df, weekdays(2)[0], 5),
    ],
)
def test_partition_size_stays_bounded_as_row_count_grows(
    spark, small_tasks, to_bars, tickers
):
    partition_sizes = values(
        to_bars(create_market_df(spark, tickers)).groupBy(spark_partition_id()).count(),
        "count",
    )
    assert (
        sum(partition_sizes) == 5 * tickers
        and max(partition_sizes) <= 2 * ROWS_PER_TASK
    )


@pytest.mark.parametrize(
    ("min_bars", "lengths"), [(1, [1, 5, 2, 1]), (2, [5, 2]), (5, [5])]
)
def test_stale_runs_include_first_and_last_bars(spark, min_bars, lengths):
    bars_df = make_bars_df(
        spark, make_price_series("A", [1, 2, 2, 2, 2, 2, None, None, 2, 2, 3])
    )
    assert [
        length
        for _, length in values(
            find_stale_runs(bars_df, min_bars), "first_date", "bars"
        )
    ] == lengths


def test_refresh_task_count_scales_with_rows_not_files(spark, tmp_path, small_tasks):
    write_table(
        tmp_path,
        "raw_bars",
        [row for i in range(400) for row in make_price_series(f"T{i}", [7] * 10)],
    )
    refined_df = refined_refresh(spark, str(tmp_path))
    write_task_ids = {Path(file).name.split("-")[1] for file in refined_df.inputFiles()}
    assert refined_df.count() == 4000 and len(write_task_ids) >= 4000 / (
        2 * ROWS_PER_TASK
    )
    assert refined_df.rdd.getNumPartitions() <= get_shuffle_partitions(spark)


def test_technical_indicators_bound_partition_size_without_changing_results(
    spark, small_tasks
):
    raw_df = make_raw_df(
        spark,
        [
            row
            for n in range(160)
            for row in make_price_series(
                f"T{n}", [1 + n * day % 7 for day in range(25)]
            )
        ],
    )
    indicators_df = technical_indicators(daily_bars(raw_df))
    partition_sizes = values(
        indicators_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 4000 and max(partition_sizes) <= 3 * ROWS_PER_TASK

    spark.conf.set(TASK_ROWS_SETTING, 4000)
    assert values(indicators_df, *indicators_df.columns) == values(
        technical_indicators(daily_bars(raw_df)), *indicators_df.columns
    )
