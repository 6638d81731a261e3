"""Build the refined table: abbreviated price columns and four rolling indicators per ticker."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    first,
    lead,
    lit,
    row_number,
)

from barwright.conventions import AVERAGE_SPAN, RANGE_SPAN, REFINED_SESSIONS
from barwright.functions.dates import date_literal
from barwright.functions.indicators import LOOKBACK, lagged_closes, standard_indicators
from barwright.functions.numbers import round_half_up
from barwright.operators.bars import (
    get_bars_with_lookback,
    ticker_date_window,
    get_lookback_start_date,
    get_latest_bars,
    filter_valid_rows,
)
from barwright.operators.files import FileSelection
from barwright.operators.skew import rolling
from barwright.sources.schemas import (
    BAR_VALUES,
    BIGINT,
    DATE,
    DOUBLE,
    STRING,
    schema_of,
)

SHORT_NAMES = {"open": "op", "high": "hi", "low": "lo", "close": "cl"}
INDICATORS = dict.fromkeys(("max_10d", "min_10d", "ema_20d", "vwap_20d"), DOUBLE)
REFINED_COLUMNS = {
    "ticker": STRING,
    "date": DATE,
    **dict.fromkeys(SHORT_NAMES.values(), DOUBLE),
    "vol": BIGINT,
    **INDICATORS,
}
REFINED_SCHEMA = schema_of(**REFINED_COLUMNS)

_ROW_ORDER = ("date", "row_id")


def to_published_format(rows: DataFrame) -> DataFrame:
    """Rename price columns to their short names, and round prices and indicators. Nothing is rounded upstream."""
    rounded_columns = {
        name: round_half_up(name) for name in (*SHORT_NAMES.values(), *INDICATORS)
    }
    return rows.withColumnsRenamed(SHORT_NAMES).withColumns(rounded_columns)


def refine_rows(
    rows: DataFrame,
    row_count: int | None = None,
    num_tasks: int | None = None,
    carry: Sequence[str] = (),
    sample: DataFrame | None = None,
) -> DataFrame:
    """Refine valid raw rows, passing through ``row_id`` and the ``carry`` columns.

    Duplicates are kept and count towards the window frames. A ticker written as snapshots has an unbounded
    row count, so the window is computed in slices. See `rolling` for ``row_count``, ``num_tasks`` and ``sample``.
    """
    rows = rows.select("ticker", *_ROW_ORDER, *BAR_VALUES, *carry)
    rows = rolling(
        rows,
        ["ticker"],
        _ROW_ORDER,
        LOOKBACK,
        standard_indicators,
        row_count=row_count,
        tasks=num_tasks,
        sample=sample,
    )
    return to_published_format(rows).select("row_id", *REFINED_COLUMNS, *carry)


def refine_files(
    raw: DataFrame, selection: FileSelection, num_tasks: int | None = None
) -> DataFrame:
    """Refine only the selected files, keeping ``row_id``. The earliest rows therefore get partial window frames."""
    return refine_rows(
        filter_valid_rows(raw.where(selection.is_selected())),
        selection.row_count,
        num_tasks,
    )


def trailing_rows(rows: DataFrame) -> DataFrame:
    """Keep the last ``LOOKBACK`` of each ticker's valid rows, as needed by its next row's window frames."""
    recency_rank = row_number().over(
        Window.partitionBy("ticker").orderBy(*map(desc, _ROW_ORDER))
    )
    return (
        rows.withColumn("_age", recency_rank)
        .where(col("_age") <= LOOKBACK)
        .drop("_age")
    )


def with_indicators(bars: DataFrame) -> DataFrame:
    """Add the four indicators to bars, unrounded."""
    return bars.withColumns(standard_indicators(ticker_date_window()))


def compute_indicators_from(bars: DataFrame, start_date: date) -> DataFrame:
    """Return the bars on or after ``start_date`` with indicators, using earlier bars as lookback."""
    start = date_literal(start_date)
    last_dependent_date = lead("date", LOOKBACK).over(ticker_date_window())
    required_bars = bars.withColumn(
        "_needed", coalesce(last_dependent_date >= start, lit(True))
    ).where("_needed")
    return with_indicators(required_bars.drop("_needed")).where(col("date") >= start)


def refine_with_lookback(raw: DataFrame, start_date: date) -> DataFrame:
    """Refine the bars on or after ``start_date``, using earlier bars to warm up the indicators.

    Unlike with `refine_files`, a bar's values do not change as the session range advances.
    """
    return to_published_format(
        compute_indicators_from(
            get_bars_with_lookback(raw, start_date, LOOKBACK), start_date
        )
    ).select(*REFINED_COLUMNS)


def warmup_drift(raw: DataFrame, sessions: int = REFINED_SESSIONS) -> DataFrame:
    """Compare the EMA and VWAP with and without lookback, for bars whose window frames the cutoff date truncates."""
    start_date = get_lookback_start_date(raw, sessions)
    has_earlier_bars = first("date").over(ticker_date_window()) < date_literal(
        start_date
    )
    bars = (
        get_bars_with_lookback(raw, start_date, LOOKBACK)
        .withColumn("has_older", has_earlier_bars)
        .where("has_older")
    )
    truncated_indicators = standard_indicators(ticker_date_window())
    return (
        compute_indicators_from(bars, start_date)
        .withColumn("place", row_number().over(ticker_date_window()))
        .where(col("place") < AVERAGE_SPAN)
        .select(
            "ticker",
            "date",
            truncated_indicators["ema_20d"].alias("ema_cut"),
            col("ema_20d").alias("ema_full"),
            truncated_indicators["vwap_20d"].alias("vwap_cut"),
            col("vwap_20d").alias("vwap_full"),
        )
    )


def close_lags(raw: DataFrame, span: int = AVERAGE_SPAN) -> DataFrame:
    """Return each valid row's last ``span`` closes as lag columns, where ``lag_0`` is the current close."""

    def build_lag_columns(window):
        return {
            f"lag_{offset}": close
            for offset, close in enumerate(lagged_closes(window, span))
        }

    rows = filter_valid_rows(raw).select("row_id", "ticker", "date", "close")
    return rolling(
        rows, ["ticker"], _ROW_ORDER, span - 1, build_lag_columns, row_count=raw.count()
    ).drop("close")


def hilo_snapshot(raw: DataFrame) -> DataFrame:
    """Return each ticker's highest high and lowest low over its last ten bars, regardless of their age."""
    bars = get_bars_with_lookback(
        raw, get_lookback_start_date(raw, sessions=1), RANGE_SPAN
    )
    return (
        get_latest_bars(bars, RANGE_SPAN)
        .groupBy("ticker")
        .agg(
            count("*").cast("int").alias("sessions"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.max("high").alias("max_10d"),
            F.min("low").alias("min_10d"),
        )
        .withColumns({name: round_half_up(name) for name in ("max_10d", "min_10d")})
    )
