"""Validation rules for raw rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    concat_ws,
    greatest,
    lag,
    least,
    when,
)

from barwright.functions.symbols import is_non_empty
from barwright.operators.files import with_session_date
from barwright.operators.skew import rolling

# Rows that fail these rules lack a date or ticker, so they cannot be assigned to a time series.
PLACEMENT_RULES = ("bad_file_name", "no_ticker")
# Rows that pass these rules form the deduplicated bars.
BAR_RULES = (*PLACEMENT_RULES, "superseded")
ALL_RULES = (*BAR_RULES, "null_price", "non_positive_price", "bad_range", "bad_volume")


def with_rejection_reasons(
    raw: DataFrame, rules: Sequence[str] = ALL_RULES
) -> DataFrame:
    """Add ``date`` and ``reasons``, a comma-separated list of violated rules (an empty string for valid rows)."""
    rows = with_session_date(_with_next_row_id(raw) if "superseded" in rules else raw)
    violations = _build_violation_conditions()
    reasons = concat_ws(",", *(when(violations[rule], rule) for rule in rules))
    return rows.select(*raw.columns, "date", reasons.alias("reasons"))


def _build_violation_conditions() -> dict[str, Column]:
    """Map each rule to its violation condition. A comparison with null does not count as a violation."""
    has_ticker = is_non_empty(col("ticker"))
    vol = col("vol")
    open_, high, low, close = prices = [
        col(name) for name in ("open", "high", "low", "close")
    ]
    return {
        "bad_file_name": col("date").isNull(),
        "no_ticker": ~has_ticker,
        "superseded": has_ticker & col("_later_row").isNotNull(),
        "null_price": open_.isNull() | high.isNull() | low.isNull() | close.isNull(),
        "non_positive_price": least(*prices) <= 0,
        "bad_range": (greatest(open_, close, low) > high) | (least(open_, close) < low),
        "bad_volume": vol.isNull() | (vol < 0),
    }


def _with_next_row_id(raw: DataFrame) -> DataFrame:
    """Add the next row's id per file and ticker. Uses a skew-aware window, as one ticker may fill a whole file."""
    with_sort_key = raw.withColumn("_age", bitwise_not("row_id"))
    return rolling(
        with_sort_key,
        ["file_name", "ticker"],
        ["_age"],
        1,
        lambda window: {"_later_row": lag("row_id").over(window)},
    )
