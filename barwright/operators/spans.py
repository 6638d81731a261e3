"""Rolling high, low, EMA and VWAP over window frames of any length.

Spark re-aggregates a sliding frame for every row, so its cost grows with the span. Here each bar
instead stores a partial aggregate (a *summary*) of its frame, and longer frames are built by merging a
few shorter ones: 5 bars, then 25, 50 and 200. All steps share one shuffle and one sort. Nothing is
subtracted, so a very large volume leaves no residual rounding error when it exits the frame.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    lag,
    least,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from barwright.functions.indicators import ema_decay, turnover
from barwright.operators.bars import ticker_date_window

# Merging more frames per step makes Spark's generated code too large for the JVM to compile.
_FRAME_GROWTH_FACTOR = 5


def indicator_spans(bars: DataFrame, spans: Sequence[int] = (5, 50, 200)) -> DataFrame:
    """Return one row per bar and span, with the frame's bar count, high, low, EMA and VWAP."""
    spans = sorted(set(spans))
    position = row_number().over(ticker_date_window())
    rows = bars.select(
        "ticker",
        "date",
        _summarise_bar(spans).alias("last_1"),
        position.alias("position"),
    )
    frame_sizes = [1]
    while remaining_spans := [span for span in spans if span > frame_sizes[-1]]:
        size = min(remaining_spans[0], _FRAME_GROWTH_FACTOR * frame_sizes[-1])
        subframes = dict(_decompose_frame(size, frame_sizes))
        lagged = {
            f"back_{offset}": lag(f"last_{length}", offset).over(ticker_date_window())
            for offset, length in subframes.items()
        }
        rows = (
            rows.withColumns(lagged)
            .withColumn(
                f"last_{size}", _merge_frame_summaries(list(subframes), remaining_spans)
            )
            .drop(*lagged)
        )
        frame_sizes.append(size)
    return rows.select(
        "ticker", "date", inline(array(*map(_build_indicator_struct, spans)))
    )


def _decompose_frame(size: int, lengths: Sequence[int]) -> Iterator[tuple[int, int]]:
    """Greedily split a frame into subframes of the given ``lengths``, yielding each one's lag offset and length."""
    offset = 0
    for length in reversed(lengths):
        while offset + length <= size:
            yield offset, length
            offset += length


def _summarise_bar(spans: Sequence[int]) -> Column:
    """Build the summary struct for a single bar. Nulls contribute 0 to the totals."""
    totals = {
        "turnover": turnover(),
        "turnovers": turnover().isNotNull(),
        "vol": col("vol"),
    }
    for span in spans:
        totals |= {
            f"weighted_{span}": col("close"),
            f"weight_{span}": col("close").isNotNull(),
        }
    total_fields = (
        coalesce(value.cast("double"), lit(0.0)).alias(name)
        for name, value in totals.items()
    )
    return struct("high", "low", *total_fields)


def _merge_frame_summaries(offsets: Sequence[int], spans: Sequence[int]) -> Column:
    """Merge the adjacent frame summaries in ``back_<offset>``, including the EMA weights for ``spans``."""
    decays = {"turnover": 1.0, "turnovers": 1.0, "vol": 1.0}
    decays |= {
        f"{name}_{span}": ema_decay(span)
        for span in spans
        for name in ("weighted", "weight")
    }
    fields = [
        greatest(*(f"back_{offset}.high" for offset in offsets)).alias("high"),
        least(*(f"back_{offset}.low" for offset in offsets)).alias("low"),
    ]
    for name, decay in decays.items():
        terms = (
            f"coalesce(back_{offset}.{name}, 0) * {decay**offset!r}D"
            for offset in offsets
        )
        fields.append(expr(" + ".join(terms)).alias(name))
    return struct(*fields)


def _build_indicator_struct(span: int) -> Column:
    summary = col(f"last_{span}")
    return struct(
        lit(span).alias("span"),
        least("position", lit(span)).alias("bars"),
        summary["high"].alias("max_hi"),
        summary["low"].alias("min_lo"),
        try_divide(summary[f"weighted_{span}"], summary[f"weight_{span}"]).alias("ema"),
        when(
            summary["turnovers"] > 0, try_divide(summary["turnover"], summary["vol"])
        ).alias("vwap"),
    )
