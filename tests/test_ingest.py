"""Tests for daily ingestion, gap filling and the end-to-end daily pipeline."""

from datetime import date
from pathlib import Path

import pytest

from barwright import cli
from barwright.plans import cycle, ingest
from barwright.plans.refresh import query_ticker_history
from barwright.sinks.landing import land_by_date, landing_table
from tests.builders import (
    FRIDAY,
    make_bars_df,
    make_day_file_name,
    make_list_page,
    make_quote,
    make_quote_frame,
    make_raw_df,
    raw_row,
    make_table_df,
    weekdays,
    write_day_file,
    write_table,
)
from tests.comparison import get_parquet_mtimes, values
from tests.faults import stopped_at

MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (date(2025, 3, day) for day in range(3, 7))


@pytest.fixture
def data_dir(tmp_path):
    """Write ticker pages that list A twice, and quotes through Wednesday. B has NaN closes and C has no quotes."""
    pages = [
        make_list_page(i, day, "A", "B", "A", "C")
        for i, day in enumerate(weekdays(4, date(2025, 3, 7)))
    ]
    quotes = [make_quote("A"), make_quote("B", float("nan")), make_quote("UNLISTED")]
    write_table(tmp_path, "ticker_pages", pages)
    write_table(
        tmp_path,
        "quote_frames",
        [make_quote_frame(day.day, day, *quotes) for day in weekdays(9, WEDNESDAY)],
    )
    return tmp_path


def landed(spark, folder):
    return values(landing_table(spark, folder).read(), "date", "ticker", "vol")


def test_ingestion_resumes_after_last_landed_date(spark, data_dir, folder):
    write_table(
        data_dir,
        "raw_bars",
        [raw_row(FRIDAY), raw_row(FRIDAY, file_name="b3_20251340.parquet")],
    )
    first_report = ingest.ingest_day(spark, str(data_dir), folder, WEDNESDAY)
    assert (first_report.plan.status, first_report.landed) == (
        "incremental",
        {MONDAY: 2, TUESDAY: 2},
    )
    assert first_report.audit == {"ok": 1, "no_data": 1, "missing": 1}

    mtimes_before = get_parquet_mtimes(folder)
    assert (
        ingest.ingest_day(spark, str(data_dir), folder, WEDNESDAY).outcome
        == "up_to_date"
    )
    assert get_parquet_mtimes(folder) == mtimes_before
    assert ingest.ingest_day(spark, str(data_dir), folder, THURSDAY).landed == {
        WEDNESDAY: 2
    }
    assert landed(spark, folder) == [
        (day, "A", 100) for day in (MONDAY, TUESDAY, WEDNESDAY) for _ in range(2)
    ]


def test_initial_load_uses_fallback_days_as_lookback(spark, data_dir, folder):
    report = ingest.ingest_day(spark, str(data_dir), folder, TUESDAY, fallback_days=3)
    assert (report.plan.status, list(report.landed)) == ("bootstrap", [FRIDAY, MONDAY])


def test_day_files_from_another_producer_count_as_landed(spark, data_dir, folder):
    write_day_file(Path(folder, make_day_file_name(TUESDAY)), [raw_row(TUESDAY)])
    assert (
        ingest.ingest_day(spark, str(data_dir), folder, WEDNESDAY).outcome
        == "up_to_date"
    )


@pytest.mark.parametrize(
    ("today", "outcome"), [(MONDAY, "no_tickers"), (date(2025, 3, 7), "no_quotes")]
)
def test_nothing_is_written_without_tickers_or_quotes(
    spark, data_dir, folder, today, outcome
):
    assert (
        ingest.ingest_day(spark, str(data_dir), folder, today, fallback_days=0).outcome
        == outcome
    )
    assert not Path(folder).exists()


def test_full_audit_is_returned_when_no_ticker_has_quotes(spark, data_dir, folder):
    missing_tickers = [f"T{n:02}" for n in range(30)]
    write_table(
        data_dir, "ticker_pages", [make_list_page(99, MONDAY, "B", *missing_tickers)]
    )
    report = ingest.ingest_day(spark, str(data_dir), folder, MONDAY)
    assert report.outcome == "no_quotes" and not Path(folder).exists()
    assert values(report.statuses, "ticker", "status") == [
        ("B", "no_data"),
        *((ticker, "missing") for ticker in missing_tickers),
    ]


@pytest.mark.parametrize("options", [[], ["--day-files", "--distinct-tickers"]])
def test_report_reads_ingestion_output(spark, data_dir, folder, monkeypatch, options):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    assert (
        cli.main(
            [
                "ingest",
                "--data",
                str(data_dir),
                "--out",
                folder,
                "--today",
                str(TUESDAY),
                *options,
            ]
        )
        == 0
    )
    assert (
        cli.main(
            ["report", "hilo_snapshot", "--raw", folder, "--save", f"{folder}-report"]
        )
        == 0
    )
    assert values(
        spark.read.parquet(f"{folder}-report"), "ticker", "sessions", "last_date"
    ) == [("A", 4, MONDAY)]
    assert Path(folder, make_day_file_name(MONDAY)).is_file() == bool(options)


def test_failed_day_file_is_retried_on_next_run(spark, data_dir, folder):
    write_table(data_dir, "raw_bars", [raw_row(FRIDAY)])
    with stopped_at(ingest, "land_by_date"):
        ingest.ingest_day(spark, str(data_dir), folder, WEDNESDAY, day_files=True)
    write_day_file(Path(folder, make_day_file_name(TUESDAY)), [raw_row(TUESDAY)])
    assert list(
        ingest.ingest_day(
            spark, str(data_dir), folder, WEDNESDAY, day_files=True
        ).landed
    ) == [MONDAY, TUESDAY]
    assert (
        ingest.ingest_day(
            spark, str(data_dir), folder, WEDNESDAY, day_files=True
        ).outcome
        == "up_to_date"
    )


def test_partial_write_of_last_date_triggers_full_rerun(spark, data_dir, folder):
    write_table(data_dir, "raw_bars", [raw_row(FRIDAY)])
    land_by_date(make_bars_df(spark, [raw_row(TUESDAY, "A")]), folder)
    ingest.ingest_day(spark, str(data_dir), folder, WEDNESDAY)
    assert landed(spark, folder) == [(MONDAY, "A", 100)] * 2 + [(TUESDAY, "A", 100)] * 2


def test_fill_gaps_is_idempotent_and_preserves_existing_rows(spark, folder):
    land_by_date(make_bars_df(spark, [raw_row(WEDNESDAY, "A", None, vol=None)]), folder)
    raw_df = make_raw_df(spark, [raw_row(MONDAY, "A"), raw_row(MONDAY, "B")])
    mtimes_before = get_parquet_mtimes(folder)
    frame_rows = [
        make_quote_frame(day.day, day, make_quote("A"), make_quote("B"))
        for day in weekdays(5, THURSDAY)
    ]
    frames_df = make_table_df(spark, "quote_frames", frame_rows)

    added_rows = values(
        ingest.fill_gaps(spark, raw_df, frames_df, folder), "date", "ticker", "gap_kind"
    )
    assert added_rows == [
        (TUESDAY, "A", "whole_date"),
        (TUESDAY, "B", "whole_date"),
        (WEDNESDAY, "B", "ticker"),
    ]
    mtimes_after = get_parquet_mtimes(folder)
    assert (
        mtimes_before.items() < mtimes_after.items() and len(landed(spark, folder)) == 4
    )
    assert (
        ingest.fill_gaps(spark, raw_df, frames_df, folder).isEmpty()
        and get_parquet_mtimes(folder) == mtimes_after
    )


def test_run_day_resumes_after_interruption_and_serves_last_table_when_no_quotes(
    spark, data_dir, folder, table_name
):
    def run_pipeline(today):
        report = cycle.run_day(spark, str(data_dir), folder, today, table=table_name)
        return report.ingest.outcome, report.gate.decision, report.is_served

    write_table(data_dir, "raw_bars", [raw_row(MONDAY, "A", 20.0)])
    with stopped_at(cycle, "refresh_if_fresh"):
        run_pipeline(THURSDAY)
    assert run_pipeline(THURSDAY) == ("up_to_date", "started", True)
    spark.sql(f"DROP TABLE {table_name}")
    assert run_pipeline(date(2025, 3, 7)) == ("no_quotes", "skipped", True)
    assert values(query_ticker_history(spark, "A", table_name), "vwap_20d") == [
        13.3333,
        15.0,
        20.0,
    ]
