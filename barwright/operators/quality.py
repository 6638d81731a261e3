"""Data quality checks on landed data: counts, duplicates, gaps, stale prices, jumps and vendor reconciliation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lead,
    lit,
    try_divide,
    when,
)

from barwright.functions.dates import previous_business_day
from barwright.functions.symbols import is_non_empty
from barwright.operators.bars import (
    calendar_window,
    bar_dates,
    ticker_date_window,
    daily_bars,
    filter_priced_bars,
    session_calendar,
    filter_valid_rows,
)
from barwright.operators.crawls import CRAWL_KEY, get_listed_tickers
from barwright.operators.files import filter_dated_rows, filter_to_date_range
from barwright.operators.quotes import get_valid_quotes, get_latest_quotes
from barwright.operators.skew import salted_join
from barwright.sources.schemas import BAR_VALUES
from barwright.workspace import checkpoint


def rows_per_date(raw: DataFrame) -> DataFrame:
    """Count records and tickers per landed date, with the change in ticker count from the previous date."""
    file_counts = raw.groupBy("file_name").agg(
        count("*").alias("records"),
        count_distinct(when(is_non_empty(col("ticker")), col("ticker"))).alias(
            "tickers"
        ),
        count_if(col("close").isNull()).alias("null_closes"),
    )
    ticker_change = col("tickers") - lag("tickers").over(calendar_window())
    return filter_dated_rows(file_counts).select(
        "date",
        "records",
        "tickers",
        "null_closes",
        ticker_change.alias("ticker_change"),
    )


def find_duplicate_bars(raw: DataFrame) -> DataFrame:
    """Find duplicate (ticker, date) keys. One version means exact duplicates; more mean conflicting values."""
    versions = (
        filter_valid_rows(raw)
        .groupBy("ticker", "date", *BAR_VALUES)
        .agg(count("*").alias("copies"), F.max("row_id").alias("row_id"))
    )
    return (
        versions.groupBy("ticker", "date")
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("versions"),
            F.max("row_id").alias("last_row_id"),
            F.min("close").alias("min_close"),
            F.max("close").alias("max_close"),
        )
        .where(col("row_count") > 1)
    )


def find_gap_ranges(raw: DataFrame) -> DataFrame:
    """Find the ranges of landed sessions that each ticker is missing after its first bar.

    Each gap is derived from the sessions on either side, so missing sessions are never materialised as rows.
    """
    unbounded_window = calendar_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    calendar = session_calendar(bar_dates(raw)).withColumns(
        {
            "day_before": lag("date").over(calendar_window()),
            "day_after": lead("date").over(calendar_window()),
            "newest_date": F.max("date").over(unbounded_window),
            "newest_session": F.max("session").over(unbounded_window),
        }
    )
    next_session = lead("session").over(ticker_date_window())
    sessions_missed = coalesce(next_session - 1, "newest_session") - col("session")
    return (
        daily_bars(raw)
        .join(broadcast(calendar), "date")
        .select(
            "ticker",
            col("day_after").alias("gap_start"),
            coalesce(
                lead("day_before").over(ticker_date_window()), "newest_date"
            ).alias("gap_end"),
            sessions_missed.cast("bigint").alias("sessions_missed"),
            next_session.isNull().alias("ongoing"),
        )
        .where(col("sessions_missed") > 0)
    )


def find_stale_runs(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of at least ``min_bars`` bars with an identical close, indicating a trading halt or a stale feed."""
    close_changed = coalesce(
        col("close") != lag("close").over(ticker_date_window()), lit(True)
    )
    return (
        bars.withColumns(
            {
                "moved": close_changed,
                "stays": col("close") == lead("close").over(ticker_date_window()),
            }
        )
        # Drop single-bar runs early: they cover most bars, and each would form its own group.
        .where(~col("moved") | col("stays") | lit(min_bars <= 1))
        .withColumn("run", count_if("moved").over(ticker_date_window()))
        .dropna(subset="close")
        .groupBy("ticker", "run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("bars"),
            F.max("close").alias("close"),
            count_if(col("vol") == 0).alias("zero_volume_bars"),
        )
        .where(col("bars") >= min_bars)
        .drop("run")
    )


def with_price_jumps(
    bars: DataFrame, jump_factor: float = 1.5, tolerance: float = 0.25
) -> DataFrame:
    """Return priced bars with the ``ratio`` to the previous close, and a ``kind`` for moves by ``jump_factor`` or more.

    Jumps count in either direction. A bad tick appears as a ``spike`` followed by a ``rebound``, and a split
    as a persistent ``shift``. A jump on the latest bar is ``unconfirmed`` unless it is a rebound.
    """

    def is_within_tolerance(value: Column, reference: Column) -> Column:
        return value.between(reference * (1 - tolerance), reference * (1 + tolerance))

    close = col("close")
    previous_close = col("previous_close")
    next_close = col("next_close")
    lag_lead_columns = {
        "previous_date": lag("date").over(ticker_date_window()),
        "previous_close": lag(close).over(ticker_date_window()),
        "earlier_close": lag(close, 2).over(ticker_date_window()),
        "next_close": lead(close).over(ticker_date_window()),
    }
    is_jump = (close >= previous_close * jump_factor) | (
        previous_close >= close * jump_factor
    )
    kind = (
        when(is_within_tolerance(close, col("earlier_close")), "rebound")
        .when(next_close.isNull(), "unconfirmed")
        .when(is_within_tolerance(next_close, previous_close), "spike")
        .otherwise("shift")
    )
    return (
        filter_priced_bars(bars)
        .withColumns(lag_lead_columns)
        .withColumns({"ratio": close / previous_close, "kind": when(is_jump, kind)})
    )


def find_price_jumps(bars: DataFrame) -> DataFrame:
    """Return the bars with a price jump, as classified by `with_price_jumps`."""
    return (
        with_price_jumps(bars)
        .dropna(subset="kind")
        .select("ticker", "date", "previous_close", "close", "ratio", "kind")
    )


def reconcile_bars_with_quotes(
    raw: DataFrame, frames: DataFrame, tolerance: float = 0.005
) -> DataFrame:
    """Count matching and mismatched tickers between the landed bars and the latest quotes, per quoted date."""
    landed_bars = daily_bars(
        filter_to_date_range(raw, frames, col("quoted_at").cast("date"))
    ).select(
        "ticker",
        "date",
        "row_id",
        col("close").alias("landed_close"),
        col("vol").alias("landed_vol"),
    )
    closes_match = coalesce(
        F.abs(col("landed_close") - col("close")) <= tolerance, lit(False)
    )
    match_status = (
        when(col("frame_id").isNull(), "only_raw")
        .when(col("row_id").isNull(), "only_vendor")
        .when(~closes_match, "close_differs")
        .when(~col("landed_vol").eqNullSafe(col("vol")), "volume_differs")
        .otherwise("agreeing")
    )
    statuses = (
        "only_raw",
        "only_vendor",
        "close_differs",
        "volume_differs",
        "agreeing",
    )
    return (
        landed_bars.join(
            get_latest_quotes(get_valid_quotes(frames)), ["date", "ticker"], "full"
        )
        .withColumn("finding", match_status)
        .groupBy("date")
        .agg(
            count("frame_id").alias("quotes"),
            *(count_if(col("finding") == s).alias(s) for s in statuses)
        )
        .where(col("quotes") > 0)
        .drop("quotes")
    )


def compute_list_coverage(pages: DataFrame, raw: DataFrame) -> DataFrame:
    """Compute the fraction of each crawl's tickers that have a close for the previous business day."""
    expected_date = previous_business_day(col("crawl_date"))
    closes = filter_valid_rows(filter_to_date_range(raw, pages, expected_date)).dropna(
        subset="close"
    )
    landed_tickers = closes.select(
        "ticker", "date", lit(True).alias("has_close")
    ).distinct()
    listed_tickers = checkpoint(get_listed_tickers(pages)).withColumn(
        "date", expected_date
    )
    return (
        salted_join(
            listed_tickers, landed_tickers, ["ticker", "date"], ["base_url"], "left"
        )
        # Add a null-ticker row per fetch so that crawls with no tickers stay in the result.
        .unionByName(pages.select(*CRAWL_KEY), allowMissingColumns=True)
        .groupBy(*CRAWL_KEY, expected_date.alias("expected_date"))
        .agg(count("ticker").alias("listed"), count("has_close").alias("landed"))
        .withColumn("coverage", try_divide("landed", "listed"))
    )
