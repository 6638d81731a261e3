"""Joins that are always salted, for graphs and fingerprints, where any key may turn out to be hot.

Unlike `skew.salted_join` these take no sample, so they start no job of their own. The side with many rows is
dealt to 64 salts by a column that varies within a key. Its aggregate notes in the bits of one number which
salts each key fell on, and a key's partners are copied to those alone, so small groups cost nothing extra.
Adaptive execution splits whatever is still too large.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    explode,
    getbit,
    lit,
    pmod,
    sequence,
    xxhash64,
)

_NUM_SALTS = 64


def aggregate_with_salts(
    rows: DataFrame, keys: Sequence[str], spread: Column | str, *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys``, noting for `attach` which ``salts`` each group's values of ``spread`` fall on."""
    salts = bit_or(
        call_function("shiftleft", lit(1).cast("long"), _salt(spread))
    ).alias("salts")
    return rows.groupBy(*keys).agg(*aggregates, salts)


def join_salted_aggregates(
    rows: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    spread: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join the result of `summarise`, or a part of it, back to its rows."""
    used = F.filter(
        sequence(lit(0), lit(_NUM_SALTS - 1)), lambda salt: getbit("salts", salt) == 1
    )
    salted = groups.withColumn("salt", explode(used)).drop("salts")
    return (
        rows.withColumn("salt", _salt(spread))
        .join(salted, [*keys, "salt"], how)
        .drop("salt")
    )


def join_with_salting(
    many: DataFrame,
    few: DataFrame,
    keys: Sequence[str],
    spread: str,
    how: str = "inner",
) -> DataFrame:
    """An inner or left join in which a key may be very frequent on the ``many`` side, which is read twice."""
    return join_salted_aggregates(
        many,
        few.join(aggregate_with_salts(many, keys, spread), list(keys)),
        keys,
        spread,
        how,
    )


def _salt(spread: Column | str) -> Column:
    return pmod(xxhash64(spread), lit(_NUM_SALTS)).cast("int")
