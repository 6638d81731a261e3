"""Market-wide views: calendar alignment, period rollups, breadth, rankings and distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lag,
    lead,
    lit,
    map_from_arrays,
    max_by,
    min_by,
    percentile_approx,
    row_number,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
)

from barwright.conventions import RANGE_SPAN
from barwright.functions.indicators import preceding_window, turnover, vwap
from barwright.functions.symbols import is_non_empty
from barwright.operators.bars import (
    calendar_window,
    ticker_date_window,
    filter_priced_bars,
    session_calendar,
    filter_traded_bars,
    with_returns,
)
from barwright.operators.files import filter_dated_rows
from barwright.operators.skew import with_running_totals
from barwright.workspace import checkpoint

# 2^14 registers: about 8 KB per sketch, with a standard error of 0.8 percent.
_SKETCH_BITS = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def explode_periods(date_col: Column, periods: Sequence[str]) -> Column:
    """Generate one row with ``period`` and ``period_start`` for each period containing ``date_col``."""
    period_starts = {
        period: date_col if period == "day" else trunc(date_col, period)
        for period in periods
    }
    structs = (
        struct(lit(period).alias("period"), start.alias("period_start"))
        for period, start in period_starts.items()
    )
    return inline(array(*structs))


def aligned_closes(bars: DataFrame) -> DataFrame:
    """Forward-fill each ticker's close across all sessions between its first and last priced bars."""
    closes = checkpoint(filter_priced_bars(bars).select("ticker", "date", "close"))
    calendar = broadcast(session_calendar(closes))
    # Each bar covers the sessions until the ticker's next bar.
    sessions_covered = coalesce(
        lead("session").over(ticker_date_window()) - col("session"), lit(1)
    )
    return (
        closes.join(calendar, "date")
        .withColumn("covered", sessions_covered)
        .withColumn("sessions_stale", explode(sequence(lit(0), col("covered") - 1)))
        .withColumn("session", col("session") + col("sessions_stale"))
        .withColumnRenamed("date", "source_date")
        .join(calendar, "session")
        .select("ticker", "date", "close", "source_date", "sessions_stale")
    )


def period_bars(
    bars: DataFrame, periods: Sequence[str] = ("week", "month")
) -> DataFrame:
    """Resample daily bars into OHLCV bars for each of ``periods``."""

    def date_if_not_null(price_col: str) -> Column:
        return when(col(price_col).isNotNull(), col("date"))

    return (
        bars.select("*", explode_periods(col("date"), periods))
        .groupBy("ticker", "period", "period_start")
        .agg(
            F.count("*").cast("int").alias("sessions"),
            min_by("open", date_if_not_null("open")).alias("op"),
            F.max("high").alias("hi"),
            F.min("low").alias("lo"),
            max_by("close", date_if_not_null("close")).alias("cl"),
            F.sum("vol").alias("vol"),
            vwap().alias("vwap"),
        )
    )


def compute_market_breadth(bars: DataFrame, span: int = RANGE_SPAN) -> DataFrame:
    """Compute advancers, decliners, new highs and lows, and the cumulative advance-decline line per session."""
    lookback_window = preceding_window(ticker_date_window(), span - 1)
    has_full_window = row_number().over(ticker_date_window()) >= span
    close = col("close")
    prev_close = lag("close").over(ticker_date_window())
    flags = {
        "advancing": close > prev_close,
        "declining": close < prev_close,
        "unchanged": close == prev_close,
        "new_highs": has_full_window
        & (col("high") > F.max("high").over(lookback_window)),
        "new_lows": has_full_window & (col("low") < F.min("low").over(lookback_window)),
    }
    return (
        filter_priced_bars(bars)
        .withColumns(flags)
        .groupBy("date")
        .agg(
            F.count("*").alias("tickers"),
            *(count_if(flag).alias(flag) for flag in flags)
        )
        .withColumn(
            "ad_line",
            F.sum(col("advancing") - col("declining")).over(calendar_window()),
        )
    )


def top_movers(bars: DataFrame, count: int = 10) -> DataFrame:
    """Return the top gainers and losers per session. Each task applies the limit before the shuffle."""
    day_return = col("day_return")
    rank_window = Window.partitionBy("date", "side").orderBy(
        F.abs(day_return).desc(), "ticker"
    )
    return (
        with_returns(bars)
        .where(day_return != 0)
        .withColumn("side", when(day_return > 0, "gain").otherwise("loss"))
        .withColumn("position", row_number().over(rank_window))
        .where(col("position") <= count)
        .select("date", "side", "position", "ticker", "close", day_return)
    )


def liquidity_ranking(bars: DataFrame) -> DataFrame:
    """Rank all tickers by monthly turnover and compute their market share.

    Each month contains every ticker, so ranks and running totals are computed in slices to avoid
    one large window partition.
    """
    # Floating-point sums can differ in the last bit when recomputed; checkpoint to keep the order stable.
    monthly_turnover = checkpoint(
        filter_traded_bars(bars)
        .groupBy(trunc("date", "month").alias("month"), "ticker")
        .agg(
            F.count("*").cast("int").alias("sessions"),
            F.sum(turnover()).alias("turnover"),
        )
    )
    # Safe to broadcast: one row per month.
    market_totals = broadcast(
        monthly_turnover.groupBy("month").agg(F.sum("turnover").alias("market"))
    )
    running_totals = {
        "position": (F.sum, lit(1).cast("bigint")),
        "so_far": (F.sum, col("turnover")),
    }
    return (
        with_running_totals(
            monthly_turnover.withColumn("descending", -col("turnover")),
            ["month"],
            ["descending", "ticker"],
            running_totals,
        )
        .join(market_totals, "month")
        .select(
            "month",
            "ticker",
            "sessions",
            "turnover",
            "position",
            try_divide("turnover", "market").alias("share"),
            try_divide("so_far", "market").alias("running_share"),
        )
    )


def compute_turnover_quantiles(
    bars: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of per-bar turnover by month, using mergeable summaries."""
    quantiles = percentile_approx(
        turnover(), [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        filter_traded_bars(bars)
        .groupBy(trunc("date", "month").alias("month"))
        .agg(
            F.count("*").alias("bars"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("quantiles"),
        )
        .select("month", "bars", explode("quantiles").alias("percent", "turnover"))
        .select("month", "percent", "bars", "turnover")
    )


def build_activity_sketches(raw: DataFrame) -> DataFrame:
    """Count rows with positive volume per date and build a HyperLogLog sketch of their tickers."""
    file_sketches = (
        raw.where(is_non_empty(col("ticker")) & (col("vol") > 0))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("records"),
            hll_sketch_agg("ticker", _SKETCH_BITS).alias("sketch"),
        )
    )
    return filter_dated_rows(file_sketches).select("date", "records", "sketch")


def active_tickers(
    sketches: DataFrame, periods: Sequence[str] = ("day", "month", "year")
) -> DataFrame:
    """Estimate the number of distinct tickers per period by merging the daily sketches."""
    return (
        sketches.select("*", explode_periods(col("date"), periods))
        .groupBy("period", "period_start")
        .agg(
            F.sum("records").alias("records"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("active_tickers"),
        )
    )
