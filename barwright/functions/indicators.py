"""Rolling indicators over the ``high``, ``low``, ``close`` and ``vol`` columns of an ordered series.

Window frames are row-based rather than date-based, include the current row and may be partial. The
result is null if a frame has no values or the denominator is zero.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from barwright.conventions import AVERAGE_SPAN, RANGE_SPAN

# Number of preceding rows that the standard indicators depend on.
LOOKBACK = max(RANGE_SPAN, AVERAGE_SPAN) - 1


def trailing_window(series: WindowSpec, span: int) -> WindowSpec:
    """Return a window over the last ``span`` rows, including the current row."""
    return series.rowsBetween(1 - span, Window.currentRow)


def preceding_window(series: WindowSpec, span: int) -> WindowSpec:
    """Return a window over the ``span`` rows before the current row."""
    return series.rowsBetween(-span, -1)


def ema_decay(span: int) -> float:
    """Return the per-row decay factor of an exponential moving average with the given span."""
    return (span - 1) / (span + 1)


def lagged_closes(series: WindowSpec, span: int = AVERAGE_SPAN) -> list[Column]:
    """Return the last ``span`` closing prices, most recent first. Nulls keep their position."""
    return [col("close"), *(F.lag("close", lag).over(series) for lag in range(1, span))]


def truncated_ema(series: WindowSpec, span: int = AVERAGE_SPAN) -> Column:
    """Compute the exponentially weighted mean of the non-null closing prices in the last ``span`` rows."""
    terms = [
        (close, ema_decay(span) ** lag)
        for lag, close in enumerate(lagged_closes(series, span))
    ]
    zero = lit(0.0)
    weighted_sum = reduce(
        add, (coalesce(close * weight, zero) for close, weight in terms)
    )
    total_weight = reduce(
        add, (when(close.isNull(), zero).otherwise(weight) for close, weight in terms)
    )
    return try_divide(weighted_sum, total_weight)


def turnover() -> Column:
    """Compute a bar's traded value as closing price times volume."""
    return col("close") * col("vol")


def vwap(window: WindowSpec | None = None) -> Column:
    """Compute the volume-weighted average price over ``window``, or as a group aggregate if omitted.

    Each sum skips nulls independently, so a bar with a null close still adds its volume to the denominator.
    """
    totals = F.sum(turnover()), F.sum(col("vol").cast("double"))
    return try_divide(
        *(total if window is None else total.over(window) for total in totals)
    )


def standard_indicators(series: WindowSpec) -> dict[str, Column]:
    """Return the refined table's four indicator expressions, unrounded."""
    return {
        "max_10d": F.max("high").over(trailing_window(series, RANGE_SPAN)),
        "min_10d": F.min("low").over(trailing_window(series, RANGE_SPAN)),
        "ema_20d": truncated_ema(series),
        "vwap_20d": vwap(trailing_window(series, AVERAGE_SPAN)),
    }
