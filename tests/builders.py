"""Test data builders. All tickers, prices and URLs in the tests are synthetic."""

import uuid
from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from barwright.operators.bars import daily_bars
from barwright.sources.schemas import TABLE_SCHEMAS

FRIDAY = date(2025, 2, 28)

# Tickers that are too long (in bytes or after escaping), are reserved, contain a NUL, or resemble a hashed placeholder.
PATH_UNSAFE_TICKERS = [
    "A" * 300,
    "é" * 130,
    "/" * 90,
    "__HIVE_DEFAULT_PARTITION__",
    "A\0'B",
    "~sha256-x",
]


def weekdays(count: int, last: date = FRIDAY) -> list[date]:
    """Return the latest ``count`` weekdays on or before ``last``, in ascending order."""
    return np.busday_offset(last, range(1 - count, 1), roll="backward").tolist()


def timestamp_at(day: date, hours: float = 0) -> datetime:
    """Return the timestamp ``hours`` hours after the start of ``day``."""
    return datetime.combine(day, time()) + timedelta(hours=hours)


def make_day_file_name(day: date) -> str:
    return f"b3_{day:%Y%m%d}.parquet"


def raw_row(
    day: date, ticker: str | None = "AAAA3", close: float | None = 10.0, **changes
) -> dict:
    """Build a valid raw row that landed at 02:00 on the day after its trading session."""
    price = close or 10.0
    ohlcv = {
        "high": price + 0.5,
        "low": price - 0.5,
        "open": price,
        "close": close,
        "vol": 100,
    }
    return {
        "file_name": make_day_file_name(day),
        "landed_at": timestamp_at(day, 26),
        "ticker": ticker,
        **ohlcv,
        **changes,
    }


def make_price_series(
    ticker: str, closes: Iterable[float | None], last: date = FRIDAY, **changes
) -> list[dict]:
    """Build raw rows with the given close prices on consecutive weekdays."""
    closes = [None if close is None else float(close) for close in closes]
    return [
        raw_row(day, ticker, close, **changes)
        for day, close in zip(weekdays(len(closes), last), closes)
    ]


def numbered(rows: Iterable[dict]) -> list[dict]:
    """Add a sequential ``row_id`` to each raw row, preserving any existing ID."""
    return [{"row_id": row_id, **row} for row_id, row in enumerate(rows, 1)]


def make_quote(ticker: str, close: float | None = 10.0, **changes) -> dict:
    ohlcv = {
        "open": 9.0,
        "high": 12.0,
        "low": 8.0,
        "close": close,
        "adj_close": close,
        "volume": 100.9,
    }
    return {"symbol": f"{ticker}.SA", **ohlcv, **changes}


def make_quote_frame(frame_id: int, day: date, *quotes: dict, **changes) -> dict:
    timestamps = {"received_at": timestamp_at(day, 25), "quoted_at": timestamp_at(day)}
    return {
        "frame_id": frame_id,
        "download_id": 1,
        **timestamps,
        "quotes": list(quotes),
        **changes,
    }


def make_list_html(*tickers: str) -> str:
    rows = "".join(
        f'<tr><td><span class="font-semibold">{ticker}</span></td></tr>'
        for ticker in tickers
    )
    return f'<html><table id="rankigns"><tbody>{rows}</tbody></table></html>'


def make_list_page(page_id: int, day: date, *tickers: str, **changes) -> dict:
    crawl = {"base_url": "https://lists.example/a", "crawl_date": day}
    return {
        "page_id": page_id,
        **crawl,
        "page_no": 1,
        "http_status": 200,
        "html": make_list_html(*tickers),
        **changes,
    }


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        numbered(rows) if table_name == "raw_bars" else list(rows),
        to_arrow_schema(TABLE_SCHEMAS[table_name]),
    )


def make_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of ``table_name``."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def make_raw_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_table_df(spark, "raw_bars", rows)


def make_bars_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return daily_bars(make_raw_df(spark, rows))


def write_table(data_dir: Path, table_name: str, rows: Iterable[dict]) -> str:
    """Append ``rows`` to a table in ``data_dir`` as a new Parquet file and return the table path."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{uuid.uuid4().hex}.parquet",
    )
    return str(table_dir)


def write_wide_quotes(data_dir: Path, wide_quotes: pa.Table) -> None:
    pq.write_table(wide_quotes, data_dir / "wide_quotes.parquet")


def write_day_file(
    path: Path, rows: Iterable[dict], volume_type: str = "int64"
) -> None:
    """Write a landing file in the external producers' format: six columns, with the date only in the file name."""
    price_fields = [(name, "float64") for name in ("high", "low", "open", "close")]
    schema = pa.schema([("ticker", "string"), *price_fields, ("vol", volume_type)])
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("wb") as file:
        pq.write_table(pa.Table.from_pylist(list(rows), schema), file)
