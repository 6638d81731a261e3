"""Stock splits and dividends. Raw prices are unadjusted, so these events cause a jump in every indicator."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    desc,
    lag,
    lead,
    lit,
    product,
    when,
)

from barwright.operators.bars import ticker_date_window, filter_priced_bars
from barwright.operators.quotes import PRICE_FIELDS

# Common split ratios, in new shares per old share: integer splits, reverse splits, 3-for-2 and 5-for-2.
_WHOLE_RATIOS = (2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 25, 30, 40, 50, 100)
SPLIT_RATIOS = (
    *map(float, _WHOLE_RATIOS),
    *(1 / ratio for ratio in _WHOLE_RATIOS),
    1.5,
    2.5,
)

# After a longer gap between bars, any price change could be a real market move.
MAX_SPLIT_GAP_DAYS = 7

# A price level is stable if the two closes on that side of the jump differ by at most this fraction.
_STABLE_PRICE_TOLERANCE = 0.2
# Upper bound on rounding noise in the adjustment factors, caused by the vendor's single-precision prices.
_FACTOR_NOISE = 1e-5
# Changes in the vendor's factors exclude market moves, so they must match a split ratio within this tolerance.
_STEP_TOLERANCE = 0.005
# Largest payout classified as a dividend, as a fraction of the price.
_MAX_YIELD = 0.2


def match_split_ratio(price_ratio: Column, tolerance: float) -> Column:
    """Return the first ratio in `SPLIT_RATIOS` that explains the price change within ``tolerance``, or null."""
    return coalesce(
        *(
            when(F.abs(price_ratio * split_ratio - 1) <= tolerance, split_ratio)
            for split_ratio in SPLIT_RATIOS
        )
    )


def adjust_for_splits(bars: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Adjust priced bars to each ticker's latest share basis, inferring splits from the bars alone.

    A split is a price jump within ``tolerance`` of a common ratio, with at least two bars of stable
    prices on each side. ``split`` is that day's ratio of new to old shares, and ``shares`` is the
    product of all later split ratios: prices are divided by it and volume is multiplied by it. A crash
    that matches a split ratio is indistinguishable from a split without the vendor's `corporate_actions`.
    """

    def get_close(offset: int) -> Column:
        return lead("close", offset).over(ticker_date_window())

    split_factor = col("shares")
    is_within_max_gap = (
        datediff("date", lag("date").over(ticker_date_window())) <= MAX_SPLIT_GAP_DAYS
    )
    is_stable = (
        F.abs(get_close(-2) / get_close(-1) - 1) <= _STABLE_PRICE_TOLERANCE
    ) & (F.abs(get_close(1) / get_close(0) - 1) <= _STABLE_PRICE_TOLERANCE)
    later_bars_window = (
        Window.partitionBy("ticker")
        .orderBy(desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        filter_priced_bars(bars)
        .withColumn(
            "jump", when(is_stable & is_within_max_gap, get_close(0) / get_close(-1))
        )
        .withColumn("split", match_split_ratio(col("jump"), tolerance))
        .withColumn(
            "shares", coalesce(product("split").over(later_bars_window), lit(1.0))
        )
        .select(
            "ticker",
            "date",
            "split",
            split_factor,
            *(
                (col(price_col) / split_factor).alias(f"adj_{price_col}")
                for price_col in PRICE_FIELDS
            ),
            (col("vol") * split_factor).alias("adj_vol"),
        )
    )


def corporate_actions(adjusted_closes: DataFrame) -> DataFrame:
    """Infer corporate actions from adjusted closes, since the vendor does not list them.

    Each action multiplies the ``factor`` of all earlier bars by ``step``. A small decrease is classified
    as a ``dividend`` of that fraction of the previous close, and a step matching a common split ratio as
    a ``split``. Any other step is ``unexplained``: a rights issue, two actions on one day, or a vendor error.
    """
    factor_ratio = col("step")
    is_dividend = factor_ratio.between(1 - _MAX_YIELD, 1)
    is_split = match_split_ratio(factor_ratio, _STEP_TOLERANCE).isNotNull()
    lag_cols = {
        "previous_date": lag("date").over(ticker_date_window()),
        "previous_close": lag(col("adj_close") / col("factor")).over(
            ticker_date_window()
        ),
        "step": lag("factor").over(ticker_date_window()) / col("factor"),
    }
    return (
        adjusted_closes.withColumns(lag_cols)
        .where(F.abs(factor_ratio - 1) > _FACTOR_NOISE)
        .select(
            "ticker",
            "date",
            "previous_date",
            factor_ratio,
            when(is_dividend, "dividend")
            .when(is_split, "split")
            .otherwise("unexplained")
            .alias("kind"),
            when(is_dividend, col("previous_close") * (1 - factor_ratio)).alias(
                "dividend"
            ),
        )
    )
