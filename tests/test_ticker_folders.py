"""Test that ticker partitions are cheap to write, count and read, and consistent across filesystems."""

import uuid
from datetime import date
from pathlib import Path

import pytest

from barwright.filesystem import Folder
from barwright.plans.cycle import run_day
from barwright.plans.refresh import refresh_refined, query_ticker_history
from barwright.session import get_shuffle_partitions
from barwright.sinks.refined import Layout, count_version_rows, register_refined
from barwright.sinks.ticker_folders import (
    count_ticker_partition_rows,
    write_ticker_partitions,
)
from barwright.streaming.bars import stream_refined_refresh
from tests.builders import (
    FRIDAY,
    PATH_UNSAFE_TICKERS,
    make_list_page,
    make_quote,
    make_quote_frame,
    make_raw_df,
    raw_row,
    make_price_series,
    write_table,
)
from tests.comparison import values

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture
def tiny_batches(spark):
    spark.conf.set(ARROW_BATCH_SIZE_KEY, 2)
    yield
    spark.conf.unset(ARROW_BATCH_SIZE_KEY)


def get_ticker_folder_per_file(folder) -> list[str]:
    """Return the ticker partition directory name for each file, including hidden files."""
    return sorted(file.parent.name for file in Path(folder).rglob("ticker=*/*"))


def test_partitions_and_rows_match_native_spark_writer(spark, tmp_path, tiny_batches):
    tickers = [f"A{chr(code)}" for code in range(1, 128) if not chr(code).isalnum()] + [
        "Ação",
        "%41",
        "..",
        "007",
    ]
    daily_closes = [
        (date(999, 1, 1), None),
        (date(2025, 2, 27), 1.5),
        (date(2025, 2, 28), float("inf")),
    ]
    df = spark.createDataFrame(
        [(t, *daily_close) for t in tickers for daily_close in daily_closes],
        "ticker string, date date, cl double",
    )
    custom_dir = tmp_path / "own 100%"
    native_dir = tmp_path / "plain"
    write_ticker_partitions(df.repartition(3, "ticker"), str(custom_dir))
    df.write.partitionBy("ticker").parquet(str(native_dir))

    assert {path.name for path in custom_dir.glob("[!.]*")} == {
        path.name for path in native_dir.glob("[!.]*")
    }
    assert values(
        spark.read.schema(df.schema).parquet(str(custom_dir)), *df.columns
    ) == values(df, *df.columns)
    assert values(
        count_ticker_partition_rows(spark, str(custom_dir)), "ticker", "count"
    ) == [(t, 3) for t in sorted(tickers)]


def test_writes_one_file_per_ticker_and_counts_rows_from_parquet_footer(
    spark, folder, table_name
):
    path = refresh_refined(
        spark,
        make_raw_df(
            spark, make_price_series("A", [1, 2, 3]) + make_price_series("B", [4])
        ),
        folder,
        table_name,
    ).path
    assert get_ticker_folder_per_file(path) == ["ticker=A", "ticker=B"]

    # Zero out everything except the Parquet footer to verify that counting reads only metadata.
    for file in Path(path).glob("ticker=*/*.parquet"):
        content = file.read_bytes()
        footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
        file.write_bytes(footer.rjust(len(content), b"\0"))
    assert values(count_version_rows(spark, path), "ticker", "count") == [
        ("A", 3),
        ("B", 1),
    ]


@pytest.mark.parametrize("is_mounted", [True, False])
def test_row_counts_include_multi_file_and_escaped_tickers_across_filesystems(
    spark, tmp_path, table_name, tiny_slices, is_mounted
):
    mount_table = f"s{uuid.uuid4().hex}"
    spark.conf.set(f"fs.viewfs.mounttable.{mount_table}.link./out", tmp_path.as_uri())
    folder = (
        f"{tmp_path.as_uri()}/refined"
        if is_mounted
        else f"viewfs://{mount_table}/out/refined"
    )
    rows = make_price_series("BUSY", range(1, 31)) * 4 + [
        row
        for ticker in PATH_UNSAFE_TICKERS
        for row in make_price_series(ticker, [1, 2])
    ]
    path = refresh_refined(spark, make_raw_df(spark, rows), folder, table_name).path

    expected = sorted([("BUSY", 120), *((ticker, 2) for ticker in PATH_UNSAFE_TICKERS)])
    assert len(list(tmp_path.rglob("ticker=BUSY/*.parquet"))) > 1
    assert values(count_version_rows(spark, path), "ticker", "count") == expected
    assert (
        values(spark.table(table_name).groupBy("ticker").count(), "ticker", "count")
        == expected
    )
    assert count_version_rows(spark, f"{path}-gone").isEmpty()


def test_stream_writes_one_file_per_ticker_and_bounds_read_partitions(
    spark, tmp_path, folder
):
    tickers = [f"T{i:03d}" for i in range(400)]
    write_table(tmp_path, "raw_bars", [raw_row(FRIDAY, ticker) for ticker in tickers])
    refined_df = stream_refined_refresh(spark, str(tmp_path), folder)
    assert get_ticker_folder_per_file(folder) == [
        f"ticker={ticker}" for ticker in tickers
    ]
    assert values(
        refined_df, "ticker"
    ) == tickers and refined_df.rdd.getNumPartitions() <= get_shuffle_partitions(spark)


def test_daily_run_writes_one_file_per_ticker(spark, tmp_path, folder, table_name):
    thursday = date(2025, 2, 27)
    monday = date(2025, 3, 3)
    write_table(tmp_path, "raw_bars", [raw_row(thursday, "A", 9.0)])
    write_table(tmp_path, "ticker_pages", [make_list_page(1, monday, "A", "B")])
    write_table(
        tmp_path,
        "quote_frames",
        [make_quote_frame(1, FRIDAY, make_quote("A"), make_quote("B"))],
    )
    assert run_day(spark, str(tmp_path), folder, monday, table=table_name).is_served
    assert get_ticker_folder_per_file(folder) == ["ticker=A", "ticker=B"]
    assert [
        row.cl for row in query_ticker_history(spark, "A", table_name).collect()
    ] == [10.0, 9.0]


def test_register_refined_lists_partitions_once_and_skips_file_stats(
    spark, folder, table_name, monkeypatch
):
    path = refresh_refined(
        spark,
        make_raw_df(
            spark, make_price_series("A", [1, 2]) + make_price_series("B", [3])
        ),
        folder,
        table_name,
    ).path
    monkeypatch.setattr(
        Folder, "names", lambda *_: pytest.fail("The folders were listed a second time")
    )
    register_refined(spark, table_name, path, Layout.BY_TICKER)

    assert values(spark.sql(f"SHOW PARTITIONS {table_name}"), "partition") == [
        "ticker=A",
        "ticker=B",
    ]
    assert values(spark.table(table_name), "ticker", "cl") == [
        ("A", 1.0),
        ("A", 2.0),
        ("B", 3.0),
    ]
    assert "totalSize" not in str(
        spark.sql(f"DESCRIBE EXTENDED {table_name} PARTITION (ticker = 'A')").collect()
    )
    assert spark.conf.get("spark.sql.hive.gatherFastStats") == "true"
