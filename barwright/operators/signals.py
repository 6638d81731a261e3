"""Additional indicators not in the refined table, and the trading signals derived from them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    floor,
    get,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    row_number,
    size,
    sort_array,
    stddev_pop,
    try_divide,
    when,
)

from barwright.conventions import AVERAGE_SPAN, RANGE_SPAN
from barwright.functions.indicators import (
    LOOKBACK,
    ema_decay,
    trailing_window,
    preceding_window,
    truncated_ema,
)
from barwright.operators.bars import (
    get_bars_with_lookback,
    ticker_date_window,
    get_lookback_start_date,
    filter_priced_bars,
)
from barwright.operators.refined import compute_indicators_from, with_indicators


def recursive_ema(bars: DataFrame, span: int = AVERAGE_SPAN) -> DataFrame:
    """Compute the full-history recursive EMA, seeded with the first close, alongside the truncated EMA."""
    if span < 2:
        raise ValueError(f"span must be at least 2, not {span}")
    # The first close has weight 1; later closes are weighted by the smoothing factor (1 - decay).
    term = col("close") * when(col("step") == 1, 1.0).otherwise(1 - ema_decay(span))
    bars = bars.withColumns(
        {
            "step": count("close").over(ticker_date_window()),
            f"ema_{span}d": truncated_ema(ticker_date_window(), span),
        }
    )
    smoothed = _with_decayed_sums(bars, {"ema_recursive": term}, span)
    return smoothed.select("ticker", "date", "ema_recursive", f"ema_{span}d")


def technical_indicators(
    bars: DataFrame, span: int = 14, band_span: int = AVERAGE_SPAN
) -> DataFrame:
    """Compute Wilder's RSI and ATR, and Bollinger Bands at two standard deviations from the mean close.

    Only priced bars are used. Wilder's smoothing is seeded with the mean of the first ``span`` values and
    uses a smoothing factor of 1/``span``. Each indicator is null during its warm-up period.
    """
    close = col("close")
    prev_close = col("previous")
    num_changes = col("moves")
    prices = [
        close,
        prev_close,
        *(when(col(name) > 0, col(name)) for name in ("high", "low")),
    ]
    series = {
        "gain": greatest(close - prev_close, lit(0.0)),
        "loss": greatest(prev_close - close, lit(0.0)),
        "range": when(prev_close.isNotNull(), greatest(*prices) - least(*prices)),
    }
    band_window = trailing_window(ticker_date_window(), band_span)
    window_columns = {
        "previous": lag(close).over(ticker_date_window()),
        "moves": row_number().over(ticker_date_window()) - 1,
        "mean": avg(close).over(band_window),
        "width": 2 * stddev_pop(close).over(band_window),
    }
    # Assign all warm-up values to the same step so that they are weighted equally.
    bars = (
        filter_priced_bars(bars)
        .withColumns(window_columns)
        .withColumn("step", greatest(num_changes, lit(span)))
    )
    smoothed = _with_decayed_sums(
        bars, {name: value / span for name, value in series.items()}, 2 * span - 1
    )
    return smoothed.select(
        "ticker",
        "date",
        when(
            num_changes >= span,
            try_divide(100 * col("gain"), col("gain") + col("loss")),
        ).alias(f"rsi_{span}"),
        when(num_changes >= span, col("range")).alias(f"atr_{span}"),
        when(num_changes + 1 >= band_span, col("mean") - col("width")).alias("band_lo"),
        when(num_changes + 1 >= band_span, col("mean") + col("width")).alias("band_hi"),
    )


def screen_latest_session(raw: DataFrame) -> DataFrame:
    """Compare each close in the latest session with its EMA, VWAP and recent high-low range."""
    latest_date = get_lookback_start_date(raw, sessions=1)
    close = col("close")
    low = col("min_10d")
    return compute_indicators_from(
        get_bars_with_lookback(raw, latest_date, LOOKBACK), latest_date
    ).select(
        "ticker",
        "date",
        close.alias("cl"),
        try_divide(close, "ema_20d").alias("to_ema"),
        try_divide(close, "vwap_20d").alias("to_vwap"),
        try_divide(close - low, col("max_10d") - low).alias("range_position"),
    )


def find_breakouts(
    bars: DataFrame, span: int = RANGE_SPAN, horizons: Sequence[int] = (5, 20)
) -> DataFrame:
    """Return closes outside the range of the preceding ``span`` bars, with their forward returns."""
    close = col("close")
    lookback_window = preceding_window(ticker_date_window(), span)
    forward_returns = {
        f"return_{horizon}": lead(close, horizon).over(ticker_date_window()) / close - 1
        for horizon in horizons
    }
    bounds = {
        "ceiling": F.max("high").over(lookback_window),
        "floor": F.min("low").over(lookback_window),
    }
    breaks_up = close > col("ceiling")
    breaks_down = close < col("floor")
    return (
        filter_priced_bars(bars)
        .withColumns(
            {
                "position": row_number().over(ticker_date_window()),
                **bounds,
                **forward_returns,
            }
        )
        .where((col("position") > span) & (breaks_up | breaks_down))
        .select(
            "ticker",
            "date",
            when(breaks_up, "up").otherwise("down").alias("direction"),
            close,
            when(breaks_up, col("ceiling")).otherwise(col("floor")).alias("level"),
            *forward_returns,
        )
    )


def find_crossovers(bars: DataFrame, dead_band: float = 0.0001) -> DataFrame:
    """Return bars where the EMA crosses the VWAP, ignoring differences within ``dead_band``."""
    spread = col("ema_20d") - col("vwap_20d")
    history_window = ticker_date_window().rowsBetween(Window.unboundedPreceding, -1)
    return (
        with_indicators(bars)
        .withColumn(
            "side", when(spread > dead_band, "above").when(spread < -dead_band, "below")
        )
        .withColumn("last_side", last("side", ignorenulls=True).over(history_window))
        .where(col("side") != col("last_side"))
        .select("ticker", "date", "side", "ema_20d", "vwap_20d")
    )


def volume_spikes(
    bars: DataFrame, span: int = AVERAGE_SPAN, factor: float = 5.0
) -> DataFrame:
    """Return bars whose volume is at least ``factor`` times the median of the preceding ``span`` bars."""
    vol = col("vol")
    median_vol = col("usual_vol")
    sorted_vols = col("ordered")
    return (
        bars.where(vol >= 0)
        .withColumn(
            "earlier",
            collect_list(vol.cast("double")).over(
                preceding_window(ticker_date_window(), span)
            ),
        )
        # The minimum is a lower bound on the median, so this filters out most bars before sorting.
        .where((size("earlier") == span) & (vol >= array_min("earlier") * factor))
        .withColumn("ordered", sort_array("earlier"))
        .withColumn(
            "usual_vol",
            (get(sorted_vols, (span - 1) // 2) + get(sorted_vols, span // 2)) / 2,
        )
        .where((median_vol > 0) & (vol >= median_vol * factor))
        .select("ticker", "date", vol, median_vol, (vol / median_vol).alias("ratio"))
    )


def _with_decayed_sums(
    bars: DataFrame, terms: Mapping[str, Column], span: int
) -> DataFrame:
    """Add running sums of ``terms`` that decay at the EMA rate for ``span`` each time ``step`` increments.

    The recursion unrolls into a running sum with exponentially growing weights. To avoid overflow, the
    weights reset in each block, and each block carries over the discounted sum of the previous one.
    Blocks are long enough that older terms have decayed by a factor of 1e-86, far below double precision.

    A block's total is taken from its last running sum so that both windows share one sort. Recomputing
    the total would make Spark evaluate that window first and buffer the task's rows in an extra sort.
    """
    decay = ema_decay(span)
    block_size = 100 * span
    step = col("step")
    weight = F.pow(lit(decay), -(step % block_size))
    block_window = Window.partitionBy("ticker", "block").orderBy("date")
    prev_block_window = (
        Window.partitionBy("ticker").orderBy("block").rangeBetween(-1, -1)
    )

    def compute_decayed_sum(name: str) -> Column:
        carryover = coalesce(
            max_by(name, "date").over(prev_block_window) * decay**block_size, lit(0.0)
        )
        return (col(name) + carryover) / weight

    weighted = bars.withColumns({name: term * weight for name, term in terms.items()})
    weighted = weighted.withColumn("block", floor(step / block_size))
    running_sums = weighted.withColumns(
        {name: F.sum(name).over(block_window) for name in terms}
    )
    return running_sums.withColumns({name: compute_decayed_sum(name) for name in terms})
