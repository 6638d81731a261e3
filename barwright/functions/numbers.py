"""Numeric expressions that return null instead of raising on missing market data or division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    covar_pop,
    greatest,
    isnan,
    least,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from barwright.conventions import DECIMALS


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. The vendor encodes missing numbers as NaN, but downstream code expects null."""
    return when(~isnan(value), value)


def whole_shares(volume: Column) -> Column:
    """Truncate a volume to a bigint, returning null on NaN or overflow."""
    return volume.try_cast("bigint")


def round_half_up(value: Column | str) -> Column:
    """Round a price half up to the published number of decimal places."""
    return F.round(value, DECIMALS)


def has_multiple_values(value: Column) -> Column:
    """Check whether a group has multiple distinct values. Avoids variance, which rounding can make nonzero."""
    return F.min(value) < F.max(value)


def correlation(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation of a group's paired values, or null if either column is constant."""
    return when(
        has_multiple_values(x) & has_multiple_values(y),
        try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)),
    )


def clip_symmetric(value: Column, limit: float) -> Column:
    """Clip a value to ``[-limit, limit]``, treating null as 0."""
    return least(greatest(coalesce(value, lit(0.0)), lit(-limit)), lit(limit))
