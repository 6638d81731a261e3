"""Tests for publishing, scheduling refreshes of, and querying the refined table."""

import os
import time
import uuid
from datetime import datetime
from pathlib import Path

import pytest

from barwright.filesystem import OwnEntry
from barwright.plans import refresh
from barwright.plans.cleanup import vacuum_refined
from barwright.plans.gate import run_scheduled_refresh
from barwright.plans.refresh import (
    ensure_refined_registered,
    refresh_refined,
    refresh_with_lookback,
    query_ticker_history,
)
from barwright.plans.validation import quarantine_table, validate_rows, validated_table
from barwright.sinks.lease import LEASE_SECONDS, AlreadyRunningError, lease
from barwright.sinks.refined import Layout, read_refined
from barwright.sinks.versioned import VersionedTable
from barwright.sources.day_files import UnreadableFileError
from tests.builders import (
    FRIDAY,
    PATH_UNSAFE_TICKERS,
    timestamp_at,
    make_day_file_name,
    make_raw_df,
    raw_row,
    make_price_series,
    weekdays,
    write_day_file,
)
from tests.comparison import get_parquet_mtimes, values
from tests.faults import stopped_at

MONDAY_MORNING = datetime(2025, 3, 3, 9)


@pytest.mark.parametrize("layout", Layout)
def test_refresh_from_folder_overwrites_all_previous_output(
    spark, tmp_path, folder, table_name, layout
):
    raw_dir, days = tmp_path / "raw", weekdays(3)
    write_day_file(
        raw_dir / make_day_file_name(days[0]),
        [raw_row(days[0], "GONE"), raw_row(days[0], "A", 500.0)],
    )
    refresh_refined(spark, str(raw_dir), folder, table_name, sessions=2, layout=layout)
    assert values(spark.table(table_name), "ticker") == ["A", "GONE"]

    write_day_file(
        raw_dir / make_day_file_name(days[1]), [raw_row(days[1], "A", 10.0)], "float64"
    )
    write_day_file(raw_dir / make_day_file_name(days[2]), [raw_row(days[2], "A", 11.0)])
    report = refresh_refined(
        spark, str(raw_dir), folder, table_name, sessions=2, layout=layout
    )
    assert (report.selection.files_found, report.selection.dates) == (3, days[1:])
    assert values(spark.table(table_name), "ticker", "ema_20d") == [
        ("A", 10.0),
        ("A", 10.525),
    ]
    assert [str(version) for version in Path(folder, "data").iterdir()] == [report.path]


def test_corrupt_file_fails_refresh_only_within_selected_sessions(
    spark, tmp_path, folder, table_name
):
    raw_dir, days = tmp_path / "raw", weekdays(61)
    for day in days[1:]:
        write_day_file(raw_dir / make_day_file_name(day), [raw_row(day)])
    (raw_dir / make_day_file_name(days[0])).write_bytes(b"spoilt on purpose")
    selection = refresh_refined(spark, str(raw_dir), folder, table_name).selection
    assert (
        selection.files_found,
        selection.dates,
        spark.table(table_name).count(),
    ) == (61, days[1:], 60)
    with pytest.raises(
        UnreadableFileError, match=f"{make_day_file_name(days[0])} is unreadable"
    ):
        refresh_refined(spark, str(raw_dir), folder, table_name, sessions=61)


def test_path_unsafe_tickers_round_trip(spark, folder, table_name):
    tickers = sorted(["A", *PATH_UNSAFE_TICKERS])
    for published_tickers in (["A"], tickers, ["A"], tickers, tickers):
        report = refresh_refined(
            spark,
            make_raw_df(spark, [raw_row(FRIDAY, t) for t in published_tickers]),
            folder,
            table_name,
        )
        assert (
            values(spark.table(table_name), "ticker")
            == values(read_refined(spark, folder), "ticker")
            == published_tickers
        )
    assert quarantine_table(spark, folder).read().isEmpty()
    assert ensure_refined_registered(
        spark, folder, table_name
    ) and ensure_refined_registered(spark, folder, f"{table_name}_again")

    file_contents = {
        file: file.read_bytes() for file in Path(report.path).glob("ticker=*/*.parquet")
    }
    for intact_file in file_contents:
        for file, content in file_contents.items():
            file.write_bytes(content if file == intact_file else b"spoilt on purpose")
        ticker = spark.read.parquet(str(intact_file)).first().true_ticker or "A"
        assert values(
            query_ticker_history(spark, ticker, f"{table_name}_again"), "ticker"
        ) == [ticker]
    assert len(file_contents) == len(tickers)


def test_invalid_rows_are_quarantined(spark, folder, table_name):
    invalid_rows = [raw_row(FRIDAY, ""), raw_row(FRIDAY, None, file_name="x.parquet")]
    refresh_refined(
        spark,
        make_raw_df(spark, [raw_row(FRIDAY, "A"), *invalid_rows]),
        folder,
        table_name,
    )
    assert values(spark.table(table_name), "ticker") == ["A"]
    reasons = values(quarantine_table(spark, folder).read(), "row_id", "reasons")
    assert reasons == [(2, "no_ticker"), (3, "bad_file_name,no_ticker")]


def test_ticker_lookup_returns_latest_first_and_prunes_other_partitions(
    spark, folder, table_name
):
    report = refresh_refined(
        spark,
        make_raw_df(
            spark, make_price_series("O'A", [1, 2, 3]) + make_price_series("B", [4])
        ),
        folder,
        table_name,
    )
    (other_ticker_file,) = Path(report.path, "ticker=B").glob("*.parquet")
    other_ticker_file.write_bytes(b"spoilt on purpose")
    assert [
        row.cl for row in query_ticker_history(spark, "O'A", table_name).collect()
    ] == [3.0, 2.0, 1.0]
    # A simulated SQL injection attempt is treated as an unknown ticker.
    assert query_ticker_history(spark, "' OR ''='", table_name).isEmpty()


@pytest.mark.parametrize(
    ("job", "last"),
    [(refresh_refined, "register_refined"), (refresh_with_lookback, "register_table")],
)
def test_interrupted_refresh_preserves_previous_table_and_succeeds_on_retry(
    spark, folder, table_name, job, last
):
    job(spark, make_raw_df(spark, make_price_series("OLD", [1])), folder, table_name)
    new_df = make_raw_df(spark, make_price_series("NEW", [2, 3]))
    # Interrupt the second commit because the first one is for the quarantine table.
    for fault in (
        stopped_at(VersionedTable, "commit", call=2),
        stopped_at(refresh, last),
    ):
        with fault:
            job(spark, new_df, folder, table_name)
        assert values(spark.table(table_name), "cl") == [1.0]
    job(spark, new_df, folder, table_name)
    assert values(spark.table(table_name), "cl") == [2.0, 3.0]


def test_lookback_refresh_quarantines_rows_from_all_files(spark, folder, table_name):
    rows = [
        *make_price_series("A", [10, 99]),
        raw_row(FRIDAY, "A", 11.0),
        raw_row(FRIDAY, None),
        raw_row(FRIDAY, file_name="a"),
    ]
    rows += [raw_row(weekdays(2)[0], "A", 10.0), raw_row(weekdays(9)[0], "")]
    refresh_with_lookback(
        spark, make_raw_df(spark, rows), folder, table_name, sessions=1
    )
    assert values(spark.table(table_name), "date", "ema_20d") == [(FRIDAY, 10.525)]
    reasons = values(quarantine_table(spark, folder).read(), "row_id", "reasons")
    assert reasons == [
        (1, "superseded"),
        (2, "superseded"),
        (4, "no_ticker"),
        (5, "bad_file_name"),
        (7, "no_ticker"),
    ]


def test_scheduled_refresh_skips_when_day_file_is_missing_or_lease_is_held(
    spark, folder, table_name
):
    raw_df = make_raw_df(spark, [raw_row(FRIDAY, landed_at=MONDAY_MORNING)])
    early_outcome = run_scheduled_refresh(
        spark, raw_df, folder, timestamp_at(MONDAY_MORNING.date(), 8), table_name
    )
    assert (early_outcome.decision, early_outcome.reason) == (
        "skipped",
        "b3_20250228.parquet has not landed",
    )
    assert not Path(folder).exists()

    with lease(spark, folder):
        concurrent_outcome = run_scheduled_refresh(
            spark, raw_df, folder, MONDAY_MORNING, table_name
        )
    assert (concurrent_outcome.decision, concurrent_outcome.reason) == (
        "skipped",
        "a refresh is already running",
    )
    assert not get_parquet_mtimes(folder)

    assert (
        run_scheduled_refresh(
            spark, raw_df, folder, MONDAY_MORNING, table_name
        ).decision
        == "started"
    )
    assert spark.table(table_name).count() == 1


def test_scheduled_refresh_starts_despite_lease_from_recently_killed_run(
    spark, folder, table_name
):
    stale_lease = Path(folder, "_leases", "killed")
    stale_lease.parent.mkdir(parents=True)
    stale_lease.touch()
    os.utime(stale_lease, (time.time() - LEASE_SECONDS + 3,) * 2)
    outcome = run_scheduled_refresh(
        spark, make_raw_df(spark, [raw_row(FRIDAY)]), folder, MONDAY_MORNING, table_name
    )
    assert outcome.decision == "started"


def test_lookback_refresh_retains_previous_version_for_readers(
    spark, folder, table_name
):
    paths = [
        refresh_with_lookback(
            spark, make_raw_df(spark, make_price_series("A", [n])), folder, table_name
        )
        for n in (1, 2, 3)
    ]
    assert [Path(path).exists() for path in paths] == [False, True, True]


def test_vacuum_deletes_only_superseded_versions_from_own_run(
    spark, folder, table_name
):
    def publish(close):
        return refresh_refined(
            spark,
            make_raw_df(spark, make_price_series("A", [close])),
            folder,
            table_name,
            keep=9,
        ).path

    paths = [publish(close) for close in (1, 2, 3)]
    with stopped_at(VersionedTable, "commit", call=2):
        publish(4)
    other_run_dir = Path(folder, "data", uuid.uuid4().hex)
    unrelated_dir = Path(folder, "data", "notes")
    for path in (other_run_dir, unrelated_dir):
        path.mkdir()
    with lease(spark, folder), pytest.raises(AlreadyRunningError):
        vacuum_refined(spark, folder, table_name)

    with stopped_at(OwnEntry, "delete", after=True):
        vacuum_refined(spark, folder, table_name)
    vacuum_report = vacuum_refined(spark, folder, table_name)
    assert (
        len(vacuum_report.removed),
        vacuum_report.files_deleted,
        vacuum_report.left,
    ) == (1, 2, [str(other_run_dir)])
    assert set(Path(folder, "data").iterdir()) == {
        *map(Path, paths[1:]),
        other_run_dir,
        unrelated_dir,
    }
    assert vacuum_refined(spark, folder, table_name).files_deleted == 0

    with stopped_at(refresh, "register_refined"):
        publish(5)
    assert vacuum_refined(spark, folder, table_name, keep=0).removed == [paths[1]]
    assert values(spark.table(table_name), "cl") == [3.0]


def test_validation_accepts_or_quarantines_every_row(spark, folder):
    rows = [
        raw_row(FRIDAY, vol=-1, open=None),
        raw_row(FRIDAY),
        raw_row(FRIDAY, "B", low=0.0, high=5.0, vol=None),
    ]
    reason_counts = validate_rows(spark, make_raw_df(spark, rows), folder)
    assert reason_counts == {
        "bad_range": 1,
        "bad_volume": 2,
        "non_positive_price": 1,
        "null_price": 1,
        "superseded": 1,
    }
    assert values(
        validated_table(spark, folder).read(), "row_id", "date", "verdict", "reasons"
    ) == [
        (1, FRIDAY, "quarantined", "superseded,null_price,bad_volume"),
        (2, FRIDAY, "accepted", ""),
        (3, FRIDAY, "quarantined", "non_positive_price,bad_range,bad_volume"),
    ]
