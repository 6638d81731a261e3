"""Tests that jobs processing stored downloads report missing or unusable data."""

import logging
import re

import pyarrow as pa
import pytest

from barwright import plans, reports
from barwright.plans import downloads
from barwright.sinks.landing import LandingReport
from tests.builders import (
    FRIDAY,
    timestamp_at,
    make_quote,
    make_quote_frame,
    weekdays,
    write_table,
    write_wide_quotes,
)
from tests.comparison import values


@pytest.fixture
def data_dir(tmp_path):
    write_table(
        tmp_path,
        "downloads",
        [
            {
                "download_id": 1,
                "requested_at": timestamp_at(FRIDAY),
                "tickers": ["A", "B", "C"],
            }
        ],
    )
    write_table(
        tmp_path,
        "quote_frames",
        [
            make_quote_frame(
                1, FRIDAY, make_quote("A"), make_quote("A", None), make_quote("B", None)
            )
        ],
    )
    write_table(tmp_path, "single_quotes", [])
    return str(tmp_path)


def test_download_long_bars_audits_every_requested_ticker(spark, data_dir, caplog):
    with caplog.at_level(logging.INFO, "barwright"):
        assert values(plans.download_long_bars(spark, data_dir), "ticker", "close") == [
            ("A", 10.0)
        ]
    assert "1 of 3 requested tickers returned data" in caplog.text
    assert (
        "no_data, among them ['B']" in caplog.text
        and "missing, among them ['C']" in caplog.text
    )
    audit_df = spark.read.parquet(
        re.search("every requested ticker is in (.*)", caplog.text)[1]
    )
    assert values(audit_df, "ticker", "status") == [
        ("A", "ok"),
        ("B", "no_data"),
        ("C", "missing"),
    ]


@pytest.mark.parametrize("copies", [1, 40])
def test_duplicates_and_nulls_yield_same_bars_and_audit_with_skewed_key(
    spark, tmp_path, tiny_slices, copies
):
    thursday = weekdays(2)[0]
    requests = [
        (1, ["A", None, "A", "B", "C", "D"]),
        (2, ["S"]),
        (2, ["T"]),
        (3, ["U"]),
        (4, []),
        (None, ["A", "B"]),
    ]
    duplicate_ticker_frame = make_quote_frame(
        1,
        thursday,
        make_quote("A", 1.0),
        make_quote("A", 2.0),
        make_quote("A", float("nan")),
    )
    frames = [
        *[duplicate_ticker_frame] * copies,
        make_quote_frame(
            2,
            FRIDAY,
            make_quote("B", 3.0),
            make_quote("B", 4.0),
            make_quote("C", None),
            make_quote("X"),
            make_quote("D", symbol=None),
        ),
        *[make_quote_frame(3, FRIDAY, make_quote("B", 5.0))] * 2,
        make_quote_frame(4, FRIDAY, make_quote("A"), download_id=None),
        make_quote_frame(5, FRIDAY, make_quote("U"), download_id=3),
    ]
    write_table(
        tmp_path,
        "downloads",
        [
            {"download_id": download_id, "tickers": tickers}
            for download_id, tickers in requests
        ],
    )
    write_table(tmp_path, "quote_frames", frames)
    write_table(
        tmp_path,
        "single_quotes",
        [{"download_id": 2, "quoted_at": timestamp_at(FRIDAY), "close": 6.0}] * 2,
    )

    bars = values(
        plans.download_long_bars(spark, str(tmp_path)), "ticker", "position", "close"
    )
    assert bars == [
        ("A", 1, 2),
        ("A", 3, 2),
        ("B", 4, 4),
        ("B", 4, 5),
        *[("S", 1, 6)] * 2,
        *[("T", 1, 6)] * 2,
    ]
    assert values(
        reports.audit_status(spark, str(tmp_path)),
        "download_id",
        "ticker",
        "status",
        "close_days",
    ) == [
        (None, "A", "missing", 0),
        (None, "B", "missing", 0),
        (1, "A", "ok", 1),
        (1, "B", "ok", 1),
        (1, "C", "no_data", 0),
        (1, "D", "missing", 0),
        (2, "S", "ok", 1),
        (2, "T", "ok", 1),
        (3, "U", "no_data", 0),
    ]


def test_wide_to_long_logs_ticker_without_close_column(spark, tmp_path, caplog):
    polls = pa.table(
        {
            "poll_id": [1],
            "quoted_at": [timestamp_at(FRIDAY)],
            "a_close": [1.0],
            "b_open": [2.0],
        }
    )
    write_wide_quotes(tmp_path, polls)
    assert values(plans.wide_to_long(spark, str(tmp_path)), "ticker") == ["A"]
    assert "no_data, having no close column: ['B']" in caplog.text


def test_failed_date_write_fails_job(spark, data_dir, monkeypatch):
    monkeypatch.setattr(
        downloads, "land_by_date", lambda *_: LandingReport(failed={FRIDAY: "no space"})
    )
    with pytest.raises(OSError, match=str(FRIDAY)):
        plans.land_daily_files(spark, data_dir)
