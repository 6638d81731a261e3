"""Test that streaming results are independent of micro-batch boundaries and restart points."""

import os
from pathlib import Path

import pytest

from barwright import streaming
from barwright.sinks.partitioned import PartitionedTable
from barwright.sinks.versioned import VersionedTable
from barwright.streaming.vendor import IDS_PER_LOG_PARTITION
from tests.builders import (
    FRIDAY,
    PATH_UNSAFE_TICKERS,
    timestamp_at,
    make_quote,
    make_quote_frame,
    raw_row,
    make_price_series,
    weekdays,
    write_table,
)
from tests.comparison import values

# (stream, input tables, sink write after which a failure can be injected before the batch is committed)
STREAMS = [
    (streaming.stream_refined_refresh, ["raw_bars"], (VersionedTable, "publish")),
    (streaming.stream_landing_monitor, ["raw_bars"], (VersionedTable, "publish")),
    (streaming.stream_latest_indicators, ["raw_bars"], (PartitionedTable, "replace")),
    (streaming.stream_bar_dedup, ["raw_bars"], (PartitionedTable, "append")),
    (
        streaming.stream_ticker_sightings,
        ["ticker_pages"],
        (PartitionedTable, "replace"),
    ),
    (streaming.stream_quote_landing, ["quote_frames"], (PartitionedTable, "replace")),
    (
        streaming.stream_download_audit,
        ["downloads", "quote_frames"],
        (PartitionedTable, "upsert"),
    ),
]


def test_refresh_drops_dates_and_tickers_outside_sixty_session_window(
    spark, tmp_path, folder
):
    write_table(
        tmp_path, "raw_bars", make_price_series("GONE", [1], last=weekdays(61)[0])
    )
    assert values(
        streaming.stream_refined_refresh(spark, str(tmp_path), folder), "ticker"
    ) == ["GONE"]
    write_table(tmp_path, "raw_bars", make_price_series("A", [2] * 60))
    refined_df = streaming.stream_refined_refresh(spark, str(tmp_path), folder)
    assert values(refined_df, "date") == weekdays(60)
    assert {Path(file).parent.name for file in refined_df.inputFiles()} == {"ticker=A"}


def test_download_audit_updates_as_frames_arrive(spark, tmp_path, folder):
    def ingest_and_audit(*frames):
        write_table(tmp_path, "quote_frames", frames)
        return values(
            streaming.stream_download_audit(spark, str(tmp_path), folder),
            "frames",
            "status",
        )

    write_table(
        tmp_path,
        "downloads",
        [
            {
                "download_id": 1,
                "requested_at": timestamp_at(FRIDAY, 24),
                "tickers": ["A", "B"],
            }
        ],
    )
    assert ingest_and_audit(
        make_quote_frame(
            1, FRIDAY, make_quote("B"), received_at=timestamp_at(FRIDAY, 25.01)
        )
    ) == [(0, "timed_out")]
    assert ingest_and_audit(
        make_quote_frame(2, FRIDAY, make_quote("A"), make_quote("B", None))
    ) == [(1, "partial")]
    assert ingest_and_audit(make_quote_frame(3, FRIDAY, make_quote("B"))) == [
        (2, "complete")
    ]


def test_refresh_retains_only_sixty_dates_and_one_version(spark, tmp_path, folder):
    for end_date in weekdays(180)[59::60]:
        write_table(
            tmp_path,
            "raw_bars",
            [
                *make_price_series("A", [2] * 60, end_date),
                raw_row(end_date, file_name="stray.parquet"),
            ],
        )
    write_table(
        tmp_path,
        "raw_bars",
        [raw_row(FRIDAY, ticker) for ticker in PATH_UNSAFE_TICKERS],
    )
    refined_df = streaming.stream_refined_refresh(
        spark, str(tmp_path), folder, files_per_batch=1
    )
    assert values(refined_df, "ticker") == sorted(["A"] * 60 + PATH_UNSAFE_TICKERS)
    stored_df = spark.read.parquet(f"{folder}/received/data", recursiveFileLookup=True)
    assert (
        stored_df.count() == refined_df.count()
        and len(os.listdir(f"{folder}/table/data")) == 1
    )
    assert (
        values(spark.read.parquet(f"{folder}/quarantine"), "reasons")
        == ["bad_file_name"] * 3
    )


def test_late_frame_reads_only_its_log_partition(spark, tmp_path, folder):
    download_ids = [1, IDS_PER_LOG_PARTITION + 1, 2 * IDS_PER_LOG_PARTITION + 1]
    requests = [
        {
            "download_id": download_id,
            "requested_at": timestamp_at(FRIDAY, 24),
            "tickers": ["A", "B"],
        }
        for download_id in download_ids
    ]
    write_table(tmp_path, "downloads", requests)
    write_table(tmp_path, "quote_frames", [])
    streaming.stream_download_audit(spark, str(tmp_path), folder)
    (middle_partition_file,) = Path(folder, "messages", "part=1").glob("*.parquet")
    middle_partition_file.write_bytes(b"spoilt on purpose")

    write_table(
        tmp_path,
        "quote_frames",
        [
            make_quote_frame(n, FRIDAY, make_quote("A"), download_id=n)
            for n in download_ids[::2]
        ],
    )
    audit_df = streaming.stream_download_audit(spark, str(tmp_path), folder)
    assert values(audit_df, "download_id", "status") == list(
        zip(download_ids, ["partial", "timed_out", "partial"])
    )
