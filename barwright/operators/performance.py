"""Buy-and-hold returns and strategy backtests. Closes are unadjusted and transaction costs are ignored."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lag,
    lit,
    min_by,
    product,
    row_number,
    when,
)

from barwright.conventions import AVERAGE_SPAN
from barwright.functions.indicators import truncated_ema
from barwright.operators.bars import (
    calendar_window,
    ticker_date_window,
    filter_priced_bars,
)

# A close must exceed its EMA by more than this margin, so rounding error cannot trigger a signal.
_SIGNAL_MARGIN = 0.0001


def compute_trailing_performance(
    bars: DataFrame, weeks: Sequence[int] = (4, 13, 52)
) -> DataFrame:
    """Compute each ticker's latest priced close, trailing returns over ``weeks``, and range over the longest period.

    Each return is measured from the latest close at least that many weeks old, and is null if there is none.
    """
    age, max_weeks = col("age"), max(weeks)

    def get_close_days_ago(days: int) -> Column:
        return min_by("close", when(age >= days, age))

    close_in_range = when(age < 7 * max_weeks, col("close"))
    return (
        filter_priced_bars(bars)
        .withColumn(
            "age", datediff(F.max("date").over(Window.partitionBy("ticker")), "date")
        )
        .groupBy("ticker")
        .agg(
            F.max("date").alias("date"),
            get_close_days_ago(0).alias("close"),
            *(
                (get_close_days_ago(0) / get_close_days_ago(7 * span) - 1).alias(
                    f"return_{span}w"
                )
                for span in weeks
            ),
            F.max(close_in_range).alias(f"high_{max_weeks}w"),
            F.min(close_in_range).alias(f"low_{max_weeks}w"),
            count(close_in_range).cast("int").alias(f"sessions_{max_weeks}w"),
        )
    )


def trend_backtest(
    bars: DataFrame, span: int = AVERAGE_SPAN, jump_factor: float = 1.5
) -> DataFrame:
    """Backtest, per date, an equal-weight portfolio of tickers that last closed above their EMA against holding all.

    A ticker can signal once it has ``span`` priced bars, and is then held for the next bar. A move by ``jump_factor``
    or more is treated as a split or a bad tick and gets a zero return. There is no look-ahead to later dates.
    """
    close = col("close")
    previous_close = lag("close").over(ticker_date_window())
    is_held = col("held")
    is_jump = (close >= jump_factor * previous_close) | (
        previous_close >= jump_factor * close
    )
    signal = (row_number().over(ticker_date_window()) >= span) & (
        close - truncated_ema(ticker_date_window(), span) > _SIGNAL_MARGIN
    )
    position_returns = {"strategy": when(is_held, col("move")), "market": col("move")}
    equity_curves = {
        f"{name}_equity": product(1 + col(f"{name}_return")).over(calendar_window())
        for name in position_returns
    }
    return (
        filter_priced_bars(bars)
        .withColumns(
            {
                "move": when(is_jump, 0.0).otherwise(close / previous_close - 1),
                "signal": signal,
            }
        )
        .withColumn("held", lag("signal").over(ticker_date_window()))
        .groupBy("date")
        .agg(
            count_if(is_held).alias("positions"),
            *(
                coalesce(avg(daily_return), lit(0.0)).alias(f"{name}_return")
                for name, daily_return in position_returns.items()
            ),
        )
        .withColumns(equity_curves)
    )
