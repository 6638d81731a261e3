"""Tests for reading raw rows from tables and from folders written by multiple producers."""

import os
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest

from barwright.operators.bars import daily_bars
from barwright.operators.files import file_date_between, select_files, with_session_date
from barwright.sources import landing
from barwright.sources.raw import open_raw, read_raw
from barwright.sources.schemas import MissingColumnsError
from tests.builders import (
    FRIDAY,
    make_arrow_table,
    make_day_file_name,
    make_raw_df,
    raw_row,
    weekdays,
    write_day_file,
)
from tests.comparison import values


def write_landing_file(path, landed_at, rows):
    write_day_file(path, rows)
    os.utime(path, (landed_at.replace(tzinfo=UTC).timestamp(),) * 2)


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_file_name_and_date_are_parsed_from_every_path_format(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(landing, "MAX_BROADCAST_ROWS", broadcast_rows)
    expected_by_path = {
        "b3_20250224.parquet": ("b3_20250224.parquet", date(2025, 2, 24)),
        "b3_20250225.parquet/part-0.parquet": (
            "b3_20250225.parquet",
            date(2025, 2, 25),
        ),
        "file_name=b3_20250226.parquet/part-0.parquet": (
            "b3_20250226.parquet",
            date(2025, 2, 26),
        ),
        "date=2025-02-27/part-0.parquet": ("b3_20250227.parquet", date(2025, 2, 27)),
        "b3_20250228 (1)+ç%41.parquet": ("b3_20250228 (1)+ç%41.parquet", None),
        "b3_20250230.parquet": ("b3_20250230.parquet", None),
    }
    root = tmp_path / "raw [new] 100%"
    for path in (
        *expected_by_path,
        "b3_20250228.parquet.tmp",
        "B3_20250228.PARQUET",
        "_audit/part-0.parquet",
    ):
        write_day_file(root / path, [raw_row(FRIDAY)])
    assert values(
        with_session_date(read_raw(spark, str(root))), "file_name", "date"
    ) == list(expected_by_path.values())


def test_volumes_of_every_stored_type_are_read_without_precision_loss(spark, tmp_path):
    volumes_by_dtype = {
        "int32": [7],
        "int64": [2**60 + 1],
        "float64": [5e9, float("nan"), None],
    }
    for day, (dtype, volumes) in zip(weekdays(3), volumes_by_dtype.items()):
        write_day_file(
            tmp_path / make_day_file_name(day),
            [raw_row(day, vol=vol) for vol in volumes],
            dtype,
        )
    assert values(read_raw(spark, str(tmp_path)), "vol") == [
        None,
        None,
        7,
        5_000_000_000,
        2**60 + 1,
    ]


def test_deduplication_keeps_last_row_from_latest_file(spark, tmp_path):
    noon = datetime(2025, 3, 1, 12)
    initial_rows = [
        raw_row(FRIDAY, "A", 1.0),
        raw_row(FRIDAY, "A", 2.0),
        raw_row(FRIDAY, "B", 3.0),
    ]
    write_landing_file(tmp_path / "date=2025-02-28" / "z.parquet", noon, initial_rows)
    write_landing_file(
        tmp_path / "date=2025-02-27" / "z.parquet", noon, initial_rows[:1]
    )
    write_landing_file(
        tmp_path / "date=2025-02-28" / "a.parquet",
        noon.replace(second=1),
        [raw_row(FRIDAY, "B", 4.0)],
    )
    source = open_raw(spark, str(tmp_path))
    assert len(set(values(source.rows, "row_id"))) == 5
    assert values(daily_bars(source.rows), "close") == [1.0, 2.0, 4.0]
    assert values(daily_bars(source.until(noon).rows), "close") == [1.0, 2.0, 3.0]


def test_files_are_selected_without_being_read(spark, tmp_path):
    for day in weekdays(3):
        write_day_file(tmp_path / make_day_file_name(day), [raw_row(day)] * 2)
    source = open_raw(spark, str(tmp_path))
    # Corrupt the oldest file so that any later attempt to open it fails.
    (tmp_path / make_day_file_name(weekdays(3)[0])).write_bytes(b"not Parquet")
    selection = select_files(source.arrivals, sessions=2)
    assert (selection.files_found, selection.dates, selection.row_count) == (
        3,
        weekdays(2),
        4,
    )
    assert (
        values(
            source.rows.where(selection.is_selected() | selection.is_stray()), "close"
        )
        == [10.0] * 4
    )
    assert (
        values(source.rows.where(file_date_between(FRIDAY, FRIDAY)), "close")
        == [10.0] * 2
    )


def test_malformed_file_fails_read_only_if_named_as_day_file(spark, tmp_path, caplog):
    write_day_file(tmp_path / make_day_file_name(FRIDAY), [raw_row(FRIDAY)])
    (tmp_path / "notes.parquet").write_text("not Parquet")
    assert read_raw(spark, str(tmp_path)).count() == 1
    assert "notes.parquet" in caplog.text

    pq.write_table(
        make_arrow_table("raw_bars", []).drop_columns(["low", "vol"]),
        tmp_path / "b3_20250227.parquet",
    )
    with pytest.raises(
        MissingColumnsError, match="b3_20250227.parquet lacks the columns: low, vol"
    ):
        read_raw(spark, str(tmp_path))


def test_table_with_missing_column_is_rejected(spark, tmp_path):
    pq.write_table(
        make_arrow_table("raw_bars", [raw_row(FRIDAY)]).drop_columns("close"),
        tmp_path / "part-0.parquet",
    )
    for source in (
        str(tmp_path),
        str(tmp_path / "part-0.parquet"),
        make_raw_df(spark, []).drop("close"),
    ):
        with pytest.raises(MissingColumnsError, match="lacks the columns: close"):
            read_raw(spark, source)


def test_empty_folder_returns_no_rows_and_missing_folder_raises(spark, tmp_path):
    (tmp_path / "_SUCCESS").touch()
    assert read_raw(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileNotFoundError):
        read_raw(spark, str(tmp_path / "mistyped"))


def test_read_tolerates_mixed_volume_types_and_invalid_non_day_files(spark, tmp_path):
    for part, dtype in enumerate(("int64", "float64", "int64")):
        write_day_file(
            tmp_path / f"date={FRIDAY}" / f"{part}.parquet",
            [raw_row(FRIDAY, vol=part)],
            dtype,
        )
    write_day_file(tmp_path / "texts.parquet", [raw_row(FRIDAY, vol="many")], "string")
    write_day_file(tmp_path / "copy at 9:30.parquet", [raw_row(FRIDAY)])
    assert [
        vol for _, vol in values(read_raw(spark, str(tmp_path)), "row_id", "vol")
    ] == [0, 1, 2]


def test_latest_sessions_exclude_late_arriving_and_empty_days(spark, tmp_path):
    days, noon = weekdays(6), datetime(2025, 3, 1, 12)
    (tmp_path / make_day_file_name(days[0])).write_bytes(b"spoilt on purpose")
    for day, hour in zip(days[1:], (9, 9, 9, 15)):
        write_landing_file(
            tmp_path / make_day_file_name(day), noon.replace(hour=hour), [raw_row(day)]
        )
    (tmp_path / f"date={FRIDAY}").mkdir()
    source = open_raw(spark, str(tmp_path), sessions=2, until=noon)
    assert (
        values(with_session_date(source.rows), "date")
        == select_files(source.arrivals, 2).dates
        == days[2:4]
    )
