"""Tests that incrementally updated tables match a full rebuild."""

from datetime import date
from random import Random

import pytest
from pyspark.sql.functions import col

from barwright.operators import history
from barwright.operators.bars import filter_valid_rows
from barwright.operators.refined import (
    REFINED_COLUMNS,
    to_published_format,
    refine_rows,
    with_indicators,
)
from barwright.plans.archive import archive_table, compact_months
from barwright.plans.backfill import backfill_history, backfill_table
from barwright.plans.membership import membership_table, merge_crawls
from barwright.plans.merge import build_history, merge_into_history, read_history
from barwright.plans.upsert import bar_table, load_bar_table, upsert_quotes
from barwright.plans.validation import quarantine_table
from barwright.sinks.partitioned import PartitionedTable
from barwright.sinks.versioned import VersionedTable
from tests.builders import (
    FRIDAY,
    make_bars_df,
    make_day_file_name,
    make_list_page,
    numbered,
    make_quote,
    make_quote_frame,
    make_raw_df,
    raw_row,
    make_price_series,
    make_table_df,
    weekdays,
    write_day_file,
)
from tests.comparison import assert_same_rows, get_parquet_mtimes, values
from tests.faults import stopped_at

DAYS = weekdays(200)


def recompute_refined_bars(spark, rows):
    return to_published_format(with_indicators(make_bars_df(spark, rows))).select(
        *REFINED_COLUMNS
    )


def get_written_month_partitions(folder, mtimes_before):
    return sorted(
        {
            path.split("/")[0].removeprefix("month=")
            for path in get_parquet_mtimes(folder).keys() - mtimes_before.keys()
        }
    )


def test_backfill_reruns_only_incomplete_or_stale_steps(spark, folder):
    def run_and_verify_backfill(rows):
        steps = backfill_history(
            spark, make_raw_df(spark, rows), folder, rows_per_step=80
        )
        assert_same_rows(
            backfill_table(spark, folder).read(),
            refine_rows(filter_valid_rows(make_raw_df(spark, rows))),
        )
        return len(steps)

    sparse_rows = [
        raw_row(day, "RARE", float(day.day))
        for day in (DAYS[0], DAYS[1], DAYS[1], FRIDAY)
    ]
    rows = [*make_price_series("A", range(1, 201)), *sparse_rows, raw_row(FRIDAY, None)]
    # Call 4 stages the second step, after the quarantine table, the first step and its carry-over state.
    with stopped_at(VersionedTable, "stage", call=4, after=True):
        run_and_verify_backfill(rows)
    assert backfill_table(spark, folder).read().isEmpty()
    assert run_and_verify_backfill(rows) == 2
    assert run_and_verify_backfill([*rows, raw_row(DAYS[-9], "RARE", 77.0)]) == 1
    assert run_and_verify_backfill([*rows, raw_row(DAYS[-9], "RARE", 7.7)]) == 1


def test_sliced_backfill_preserves_duplicates_and_quarantines_invalid_rows(
    spark, folder, tiny_slices
):
    invalid_rows = [
        raw_row(FRIDAY, None),
        raw_row(DAYS[0], ""),
        raw_row(FRIDAY, "A", file_name="b3_20240931.parquet"),
    ]
    raw_df = make_raw_df(
        spark,
        numbered(
            [
                *invalid_rows,
                *make_price_series("A", [None, *range(1, 200)]),
                *make_price_series("B", [3, 4]),
            ]
        )
        * 2,
    )
    assert len(backfill_history(spark, raw_df, folder, rows_per_step=250)) == 2
    assert_same_rows(
        backfill_table(spark, folder).read(),
        refine_rows(filter_valid_rows(raw_df), row_count=0),
    )
    rejected = [(1, "no_ticker"), (2, "no_ticker"), (3, "bad_file_name")]
    assert values(
        quarantine_table(spark, folder).read(), "row_id", "reasons"
    ) == sorted(rejected * 2)


def test_merge_rewrites_only_affected_month_partitions(spark, folder):
    rows = numbered(
        [*make_price_series("A", range(1, 201)), raw_row(date(2024, 8, 20), "A", 900.0)]
    )
    build_history(spark, make_raw_df(spark, rows[:-1]), folder)
    mtimes_before = get_parquet_mtimes(folder)
    merge_into_history(spark, make_raw_df(spark, rows[-1:]), folder)
    assert get_written_month_partitions(folder, mtimes_before) == [
        "2024-08-01",
        "2024-09-01",
    ]
    assert_same_rows(
        read_history(spark, folder).drop("action"), recompute_refined_bars(spark, rows)
    )

    mtimes_before = get_parquet_mtimes(folder)
    merge_into_history(spark, make_raw_df(spark, rows), folder)
    assert get_parquet_mtimes(folder) == mtimes_before


@pytest.mark.parametrize("broadcast_rows", [3, 100])
def test_out_of_order_and_interrupted_merges_match_full_rebuild(
    spark, folder, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(history, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = Random(8)
    tickers = rng.choices(["BUSY"] * 8 + ["RARE"], k=400)
    rows = numbered(
        raw_row(rng.choice(DAYS), ticker, rng.choice([None, 5.0, 9.5, 30.0]))
        for ticker in tickers
    )
    rng.shuffle(rows)
    merge_into_history(spark, make_raw_df(spark, rows[:390]), folder)
    with stopped_at(PartitionedTable, "replace"):
        merge_into_history(spark, make_raw_df(spark, rows[390:395]), folder)
    merge_into_history(spark, make_raw_df(spark, rows[390:]), folder)
    assert_same_rows(
        read_history(spark, folder).drop("action"), recompute_refined_bars(spark, rows)
    )


def test_merge_skips_invalid_rows_and_deduplicates(spark, folder):
    invalid_rows = [
        raw_row(FRIDAY, None),
        raw_row(DAYS[0], ""),
        raw_row(FRIDAY, "A", file_name=None),
    ]
    rows = numbered(
        [
            *make_price_series("A", [1, 2]),
            *invalid_rows,
            raw_row(FRIDAY, "A", None),
            raw_row(FRIDAY, "B"),
        ]
    )
    build_history(spark, make_raw_df(spark, rows[:2]), folder)
    mtimes_before = get_parquet_mtimes(folder)
    for noop_batch in ([], rows[2:5]):
        merge_into_history(spark, make_raw_df(spark, noop_batch), folder)
        assert get_parquet_mtimes(folder) == mtimes_before

    merge_into_history(spark, make_raw_df(spark, rows[2:] * 2), folder)
    bars = values(read_history(spark, folder), "ticker", "cl", "ema_20d", "action")
    assert bars == [
        ("A", None, 1.0, "replaced"),
        ("A", 1.0, 1.0, "kept"),
        ("B", 10.0, 10.0, "inserted"),
    ]


def test_redelivered_day_file_corrects_history(spark, tmp_path, folder):
    path = tmp_path / "raw" / make_day_file_name(FRIDAY)
    write_day_file(path, [raw_row(FRIDAY, "A"), raw_row(FRIDAY, "B", 1000.0)])
    build_history(spark, str(path.parent), folder)
    write_day_file(path, [raw_row(FRIDAY, "B", 11.0)])
    merge_into_history(spark, str(path.parent), folder)
    assert values(read_history(spark, folder), "cl", "action") == [
        (10.0, "kept"),
        (11.0, "replaced"),
    ]


@pytest.mark.parametrize("after", [False, True])
def test_interrupted_upsert_is_idempotent_on_retry(spark, folder, after):
    load_bar_table(
        spark,
        make_raw_df(
            spark, [raw_row(DAYS[0], "A"), raw_row(FRIDAY, "A"), raw_row(FRIDAY, "B")]
        ),
        folder,
    )
    frames_df = make_table_df(
        spark,
        "quote_frames",
        [
            make_quote_frame(
                1, FRIDAY, make_quote("A", 11.0, volume=None), make_quote("C", 12.0)
            )
        ],
    )
    unaffected_mtimes = get_parquet_mtimes(f"{folder}/month={DAYS[0].replace(day=1)}")
    with stopped_at(PartitionedTable, "replace", after=after):
        upsert_quotes(frames_df, folder)
    upsert_quotes(frames_df, folder)
    bars = values(bar_table(spark, folder).read(), "ticker", "close", "vol")
    assert bars == [
        ("A", 10.0, 100),
        ("A", 11.0, None),
        ("B", 10.0, 100),
        ("C", 12.0, 100),
    ]
    assert (
        unaffected_mtimes
        and get_parquet_mtimes(f"{folder}/month={DAYS[0].replace(day=1)}")
        == unaffected_mtimes
    )


def test_recompacting_month_overwrites_only_its_partition(spark, folder):
    compact_months(spark, make_raw_df(spark, make_price_series("A", [1] * 22)), folder)
    mtimes_before = get_parquet_mtimes(folder)
    summary_df = compact_months(
        spark,
        make_raw_df(spark, make_price_series("B", [2] * 22) * 2),
        folder,
        months=[FRIDAY],
    )
    assert [tuple(row) for row in summary_df.collect()] == [
        (date(2025, 2, 1), 20, 40, 20, 1, 2000)
    ]
    assert get_written_month_partitions(folder, mtimes_before) == ["2025-02-01"]
    assert (
        values(archive_table(spark, folder).read(), "ticker") == ["A"] * 2 + ["B"] * 20
    )


def test_merge_crawls_opens_and_closes_validity_intervals_idempotently(spark, folder):
    days = weekdays(5)
    ticker_lists = [("A", "B"), ("A", "A"), (), ("A", "B"), ("B",)]
    pages_df = make_table_df(
        spark,
        "ticker_pages",
        [
            make_list_page(n, days[n], *tickers)
            for n, tickers in enumerate(ticker_lists)
        ],
    )
    for first, last in ((0, 0), (1, 3), (1, 3), (3, 4)):
        merge_crawls(
            pages_df.where(col("crawl_date").between(days[first], days[last])), folder
        )
    assert values(
        membership_table(spark, folder).read(),
        "ticker",
        "valid_from",
        "valid_to",
        "crawls",
    ) == [
        ("A", days[0], days[4], 3),
        ("B", days[0], days[1], 1),
        ("B", days[3], None, 2),
    ]
