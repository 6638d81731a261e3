"""Tests that sliced windows and salted joins match the plain versions and spread skewed keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lag,
    lit,
    pmod,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)

from barwright.operators import skew
from tests.comparison import assert_same_rows

ROWS = 3000

pytestmark = pytest.mark.usefixtures("tiny_slices")


@pytest.fixture
def rows(spark):
    """Build skewed rows: a third share one key, a third have a null key, and the rest have keys of varying frequency."""
    key = when(col("id") % 3 == 0, "large").when(
        col("id") % 3 == 1, floor(sqrt("id")).cast("string")
    )
    value = when(col("id") % 7 > 0, pmod(F.hash("id"), lit(1000)).cast("bigint"))
    time = pmod(xxhash64("id"), lit(40))
    return spark.range(ROWS).withColumns({"key": key, "time": time, "value": value})


def build_key_window():
    return Window.partitionBy("key").orderBy("time", "id")


def get_max_task_share(df, key):
    tasks_pdf = (
        df.withColumn("task", spark_partition_id()).toPandas().fillna({"key": "none"})
    )
    return tasks_pdf[tasks_pdf.key == key].task.value_counts(normalize=True).max()


@pytest.mark.parametrize("lookback", [1, 19, 150])
def test_rolling_matches_plain_window(rows, lookback):
    def build_columns(window):
        total = F.sum("value").over(window.rowsBetween(-lookback, 0))
        return {"total": total, "oldest": lag("id", lookback).over(window)}

    sliced_df = skew.rolling(rows, ["key"], ["time", "id"], lookback, build_columns)
    assert_same_rows(sliced_df, rows.withColumns(build_columns(build_key_window())))


@pytest.mark.parametrize("key", ["large", "none"])
def test_rolling_spreads_skewed_key_across_tasks(rows, key):
    def build_columns(window):
        return {"before": lag("value").over(window)}

    assert (
        get_max_task_share(
            skew.rolling(rows, ["key"], ["time", "id"], 1, build_columns, tasks=16), key
        )
        < 0.15
    )


def test_rolling_slices_using_precomputed_sample(spark, rows):
    def build_columns(window):
        return {"before": lag("value", 3).over(window)}

    spark.conf.set(skew.MIN_SLICE_ROWS_SETTING, 200)
    sample_df = rows.where(skew.in_rolling_sample(spark, "id", 3)).drop("value")
    sliced_df = skew.rolling(
        rows, ["key"], ["time", "id"], 3, build_columns, sample=sample_df
    )
    assert (
        sample_df.count() < 0.6 * ROWS and get_max_task_share(sliced_df, "large") < 0.3
    )
    assert_same_rows(sliced_df, rows.withColumns(build_columns(build_key_window())))


def test_slicing_adds_no_extra_shuffle(rows, capsys):
    skew.rolling(
        rows,
        ["key"],
        ["time", "id"],
        1,
        lambda window: {"before": lag("value").over(window)},
    ).explain()
    assert capsys.readouterr().out.count("- Exchange ") == 1


@pytest.mark.parametrize("misleading_sample", [False, True])
def test_running_totals_match_plain_window(rows, misleading_sample):
    aggregations = {
        agg_func.__name__: (agg_func, col("value"))
        for agg_func in (F.sum, F.min, F.max)
    }
    sample_df = rows.where("time < 9") if misleading_sample else None
    expected_df = rows.withColumns(
        {
            name: agg_func(value).over(build_key_window())
            for name, (agg_func, value) in aggregations.items()
        }
    )
    assert_same_rows(
        skew.with_running_totals(
            rows, ["key"], ["time", "id"], aggregations, shaped_like=sample_df
        ),
        expected_df,
    )


def test_as_of_join_matches_inequality_join(rows):
    probes_df = rows.where(
        "key IS NOT NULL AND id % 2 = 0 AND time BETWEEN 3 AND 30"
    ).drop("value")
    events_df = rows.where("id % 5 = 1").selectExpr(
        "key", "time AS happened", "value + 50 * time AS value"
    )
    join_condition = (col("key") == col("event_key")) & (col("happened") <= col("time"))
    joined_df = probes_df.join(
        events_df.withColumnRenamed("key", "event_key"), join_condition, "left"
    )
    expected_df = joined_df.groupBy("id", "key", "time").agg(
        F.max("value").alias("value")
    )
    assert_same_rows(
        skew.as_of_join(probes_df, events_df, ["key"], "time", "happened", "value"),
        expected_df,
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, rows, how):
    lookup_df = spark.createDataFrame(
        [("large", 1), ("large", 2), ("3", 3), (None, 4), ("other", 5)],
        "key string, tag int",
    )
    assert_same_rows(
        skew.salted_join(rows, lookup_df, ["key"], ["id"], how),
        rows.join(lookup_df, "key", how),
    )


def test_salted_join_rejects_full_outer_join(rows):
    with pytest.raises(ValueError, match="inner or left"):
        skew.salted_join(rows, rows, ["key"], ["id"], "full")


def test_skewed_key_count_is_capped_at_broadcast_limit(rows, monkeypatch):
    monkeypatch.setattr(skew, "MAX_SLICES", 2)
    assert set(skew.find_skewed_keys(rows, ["key"])["key"].to_pylist()) == {
        "large",
        None,
    }


@pytest.mark.parametrize("row_count", [0, 300_000])
def test_row_count_is_estimated_from_skewed_key_sample(spark, row_count):
    spark.conf.set(skew.MIN_SLICE_ROWS_SETTING, 5000)
    skewed_keys = skew.find_skewed_keys(spark.range(row_count, numPartitions=4), ["id"])
    assert (
        not skewed_keys
        and row_count <= skew.estimate_row_count(skewed_keys) <= 1.1 * row_count
    )
