"""Edge case tests for column expressions."""

import re
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit

from barwright.functions import dates, numbers, symbols
from barwright.workspace import evaluate_constants


def apply_column_function(spark, column_fn, data_type, inputs):
    df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def parse_date_strict(file_name):
    match = re.fullmatch(r"b3_([0-9]{4})([0-9]{2})([0-9]{2})\.parquet", file_name)
    try:
        return date(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def test_file_date_requires_exact_file_name_format(spark):
    valid_name = "b3_20240229.parquet"
    chars = "0139 T-+./\t\n\0é٢B"
    names = {
        valid_name,
        "",
        "b3_00000101.parquet",
        "b3_00010101.parquet",
        "b3_15821010.parquet",
        "b3_99991231.parquet",
    }
    for i in range(len(valid_name) + 1):
        for text in (*chars, *(a + b for a in chars for b in chars)):
            names |= {
                valid_name[:i] + text + valid_name[i + num_replaced :]
                for num_replaced in (0, 1, 2)
            }
    names = sorted(names)
    assert dict(
        zip(names, apply_column_function(spark, dates.file_date, "string", names))
    ) == {n: parse_date_strict(n) for n in names}


def test_date_round_trips_through_file_name(spark):
    days = [date.min, date(225, 2, 28), date(1582, 10, 10), date(2018, 11, 4), date.max]
    round_trips = {
        str(day): dates.file_date(dates.file_name(dates.date_literal(day)))
        for day in days
    }
    assert list(evaluate_constants(spark, round_trips)) == days


def test_parses_leading_and_trailing_dates_from_object_key(spark):
    keys = [
        "b3_daily/raw/b3_20250228.parquet.tmp",
        "b3_daily/raw/old/xb3_20250228.parquet",
        "b3",
    ]
    assert apply_column_function(spark, dates.leading_file_date, "string", keys) == [
        date(2025, 2, 28),
        None,
        None,
    ]
    assert apply_column_function(spark, dates.trailing_file_date, "string", keys) == [
        None,
        date(2025, 2, 28),
        None,
    ]


def test_previous_business_day_skips_weekends(spark):
    saturday_to_tuesday = [date(2025, 3, day) for day in range(1, 5)]
    expected = [date(2025, 2, 28)] * 3 + [date(2025, 3, 3)]
    assert (
        apply_column_function(
            spark, dates.previous_business_day, "date", saturday_to_tuesday
        )
        == expected
    )


@pytest.mark.parametrize(
    ("latest", "status", "start"),
    [
        (None, "bootstrap", date(2025, 3, 4)),
        (date(2025, 3, 11), "up_to_date", None),
        (date(2025, 3, 9), "up_to_date", None),
        (date(2025, 3, 8), "incremental", date(2025, 3, 9)),
        (date(2025, 2, 6), "incremental", date(2025, 2, 7)),
        (date(2025, 2, 5), "capped", date(2025, 3, 4)),
    ],
)
def test_fetch_window(spark, latest, status, start):
    window = evaluate_constants(
        spark, dates.fetch_window(dates.date_literal(latest), lit(date(2025, 3, 10)))
    )
    assert tuple(window) == (status, start, date(2025, 3, 9))


def test_timestamp_literals_are_normalized_to_utc(spark):
    noon = datetime(2025, 3, 10, 12)
    local_time = noon.replace(tzinfo=UTC).astimezone(timezone(timedelta(hours=9)))
    assert tuple(
        evaluate_constants(
            spark,
            {
                "a": dates.utc_timestamp_literal(noon),
                "b": dates.utc_timestamp_literal(local_time),
            },
        )
    ) == (noon, noon)


def test_symbol_ticker_strips_only_trailing_suffix(spark):
    actual = apply_column_function(
        spark,
        symbols.symbol_ticker,
        "string",
        ["A3.SA", "A.SA3.SA.SA", ".SA", "A3", "a3.sa", None],
    )
    assert actual == ["A3", "A.SA3.SA", "", None, None, None]


def test_plain_ticker_normalizes_input(spark):
    actual = apply_column_function(
        spark,
        symbols.plain_ticker,
        "string",
        [" a3.sa ", "ação3", "\tA3", "A3 .SA", " .sa", "  "],
    )
    assert actual == ["A3", "AçãO3", "\tA3", "A3 ", None, None]


def test_rejects_tickers_invalid_as_partition_directory_names(spark):
    tickers = [
        "A" * 248,
        "/" * 82,
        "A" * 249,
        "/" * 83,
        "é" * 125,
        "A\0",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    assert (
        apply_column_function(spark, symbols.fits_folder_name, "string", tickers)
        == [True] * 2 + [False] * 5
    )


def test_whole_shares_truncates_and_returns_null_for_invalid_volumes(spark):
    volumes = [2.9, -2.9, 5e9, float("nan"), 1e30, None]
    assert apply_column_function(spark, numbers.whole_shares, "double", volumes) == [
        2,
        -2,
        5_000_000_000,
        None,
        None,
        None,
    ]


def test_ties_are_rounded_away_from_zero(spark):
    assert apply_column_function(
        spark, numbers.round_half_up, "double", [1.00005, -1.00005, 1.000049]
    ) == [1.0001, -1.0001, 1.0]
