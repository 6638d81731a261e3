"""Build daily bars from raw rows.

A *raw row* is any record in a landed file; a ticker can have any number of them. A *bar* is the
latest row written for a ticker and date. Each ticker has at most one bar per calendar day, so
per-ticker window partitions stay small regardless of market size.
"""

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    lag,
    lead,
    max_by,
    row_number,
    trunc,
)

from barwright.functions.dates import date_literal
from barwright.functions.symbols import is_non_empty
from barwright.operators.files import filter_dated_rows, landed_dates, file_date_between
from barwright.operators.skew import estimate_row_count, find_skewed_keys
from barwright.session import compute_task_count
from barwright.sources.schemas import BAR_VALUES
from barwright.workspace import broadcast_if_small

# Each file holds one date, so this key identifies a bar before the file name is parsed.
_FILE_KEY = ("ticker", "file_name")


def filter_valid_rows(raw: DataFrame) -> DataFrame:
    """Keep raw rows that have both a date and a ticker, including duplicates."""
    return filter_dated_rows(raw.where(is_non_empty(col("ticker"))))


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str] = ("ticker", "date")
) -> DataFrame:
    """Return the bar values from the row with the highest ``row_id`` per key."""
    # One max_by per column keeps this a hash aggregate and allows column pruning.
    return rows.groupBy(*keys).agg(
        F.max("row_id").alias("row_id"),
        *(max_by(name, "row_id").alias(name) for name in BAR_VALUES)
    )


def deduplicate_by_date(
    rows: DataFrame, partition_cols: Sequence[str] = ("ticker",)
) -> DataFrame:
    """Deduplicate like `deduplicate_by_key`, using a window to keep each ticker's bars co-located.

    Assumes that no ticker has a large number of duplicates.
    """
    next_date = lead("date").over(
        Window.partitionBy(*partition_cols).orderBy("date", "row_id")
    )
    is_latest = ~next_date.eqNullSafe(col("date"))
    return (
        rows.withColumn("_is_last", is_latest)
        .where("_is_last")
        .drop("_is_last", "file_name")
    )


def daily_bars(raw: DataFrame) -> DataFrame:
    """Return one bar per ticker and date. Corrections and later snapshots replace earlier rows.

    Rows are shuffled once by ticker and sorted by date, so downstream per-ticker windows and
    aggregations need no further shuffle. Skewed tickers are deduplicated first, using map-side
    partial aggregation. The task count scales with the row count, so the sort size per task does
    not grow with the market. A single sample provides both the skewed tickers and the estimated
    row count.
    """
    rows = _rows_with_ticker(raw)
    skewed_keys = find_skewed_keys(rows, ["ticker"])
    return deduplicate_by_date(
        _repartition_by_ticker(
            filter_dated_rows(_deduplicate_skewed_tickers(rows, skewed_keys)),
            estimate_row_count(skewed_keys),
        )
    )


def bars_by_month(raw: DataFrame) -> DataFrame:
    """Return `daily_bars` with a ``month`` column, shuffled once for a write partitioned by month."""
    rows = with_month(
        filter_dated_rows(_deduplicate_skewed_tickers(_rows_with_ticker(raw)))
    )
    keys = ("month", "ticker")
    num_tasks = compute_task_count(raw.sparkSession, raw.count())
    return deduplicate_by_date(
        (
            rows.repartitionByRange(num_tasks, *keys)
            if num_tasks > 1
            else rows.repartitionByRange(*keys)
        ),
        keys,
    )


def get_bars_with_lookback(
    raw: DataFrame, start_date: date, lookback: int
) -> DataFrame:
    """Return bars from ``start_date`` on, plus at least ``lookback`` earlier bars per ticker if available.

    Regularly traded tickers have enough bars in the weeks before ``start_date``, so their older rows
    are dropped during the scan and never shuffled. Other tickers retain their full history. If there
    are too many regular tickers to broadcast, all tickers retain their full history.
    """
    rows = _rows_with_ticker(raw)
    # Use two calendar days per session to allow for weekends and holidays.
    lookback_start = date.fromordinal(max(start_date.toordinal() - 2 * lookback, 1))
    regular_tickers = broadcast_if_small(
        filter_dated_rows(rows.where(file_date_between(lookback_start, start_date)))
        .where(col("date") < date_literal(start_date))
        .groupBy("ticker")
        .agg(count_distinct("date").alias("bars"))
        .where(col("bars") >= lookback)
        .select("ticker")
    )
    if regular_tickers is None:
        return daily_bars(raw)
    is_recent = file_date_between(lookback_start, date.max)
    older_rows = deduplicate_by_key(
        rows.where(~is_recent).join(regular_tickers, "ticker", "left_anti"), _FILE_KEY
    )
    required_rows = filter_dated_rows(
        _deduplicate_skewed_tickers(rows.where(is_recent)).unionByName(older_rows)
    )
    return deduplicate_by_date(_repartition_by_ticker(required_rows, raw.count()))


def with_month(bars: DataFrame) -> DataFrame:
    """Add a ``month`` column holding the first day of each bar's month."""
    return bars.withColumn("month", trunc("date", "month"))


def filter_priced_bars(bars: DataFrame) -> DataFrame:
    """Keep bars with a positive close, which is required to compute returns."""
    return bars.where(col("close") > 0)


def filter_traded_bars(bars: DataFrame) -> DataFrame:
    """Keep bars with a positive close and volume."""
    return filter_priced_bars(bars).where(col("vol") > 0)


def ticker_date_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by ascending date."""
    return Window.partitionBy("ticker").orderBy("date")


def calendar_window() -> WindowSpec:
    """Return an unpartitioned date window for tables with one row per date, which always stay small."""
    return Window.orderBy("date")


def get_latest_bars(bars: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` bars per ticker, regardless of age."""
    recency_rank = row_number().over(Window.partitionBy("ticker").orderBy(desc("date")))
    return (
        bars.withColumn("_age", recency_rank).where(col("_age") <= count).drop("_age")
    )


def with_returns(bars: DataFrame) -> DataFrame:
    """Keep priced bars and add ``day_return`` since the previous priced bar, regardless of date gaps."""
    return filter_priced_bars(bars).withColumn(
        "day_return", col("close") / lag("close").over(ticker_date_window()) - 1
    )


def session_calendar(rows: DataFrame) -> DataFrame:
    """Return the distinct dates in ``rows`` with a 1-based ``session`` number. Safe to broadcast."""
    return (
        rows.select("date")
        .distinct()
        .withColumn("session", row_number().over(calendar_window()))
    )


def get_latest_dates(rows: DataFrame, count: int) -> list[date]:
    """Return the latest ``count`` distinct dates in ``rows``, in ascending order."""
    dates = rows.select("date").dropna().distinct().orderBy(desc("date")).limit(count)
    return sorted(row.date for row in dates.collect())


def bar_dates(raw: DataFrame) -> DataFrame:
    """Return the dates that have at least one bar."""
    return landed_dates(raw.where(is_non_empty(col("ticker"))))


def get_lookback_start_date(raw: DataFrame, sessions: int) -> date:
    """Return the earliest of the latest ``sessions`` bar dates, or ``date.max`` if there are none."""
    return min(get_latest_dates(bar_dates(raw), sessions), default=date.max)


def _rows_with_ticker(raw: DataFrame) -> DataFrame:
    return raw.where(is_non_empty(col("ticker"))).select(
        *_FILE_KEY, "row_id", *BAR_VALUES
    )


def _repartition_by_ticker(rows: DataFrame, row_count: int) -> DataFrame:
    """Repartition by ticker into enough tasks for ``row_count`` rows. Small inputs are unchanged."""
    num_tasks = compute_task_count(rows.sparkSession, row_count)
    return rows.repartition(num_tasks, "ticker") if num_tasks > 1 else rows


def _deduplicate_skewed_tickers(
    rows: DataFrame, skewed_keys: pa.Table | None = None
) -> DataFrame:
    skewed_keys = (
        find_skewed_keys(rows, ["ticker"]) if skewed_keys is None else skewed_keys
    )
    if not skewed_keys:
        return rows
    is_skewed = col("ticker").isin(skewed_keys["ticker"].to_pylist())
    return rows.where(~is_skewed).unionByName(
        deduplicate_by_key(rows.where(is_skewed), _FILE_KEY)
    )
