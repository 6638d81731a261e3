"""Skew-aware window and join operators.

Spark sends each window partition, and each join key, to a single task. These operators use a small
sample to detect keys that are too large for one task, and split only those keys into slices.
Sampling affects only the partitioning: every row is processed, and the results match those of a
regular window or join, which is the fallback when no key is skewed.
"""

import math
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    get,
    greatest,
    grouping_id,
    lag,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from barwright.session import get_shuffle_partitions, get_rows_per_task
from barwright.workspace import checkpoint

# Keys with fewer rows than this setting are never split.
MIN_SLICE_ROWS_SETTING = "spark.barwright.minSliceRows"
MIN_SLICE_ROWS = 50_000

# Caps the slice count to bound the broadcast size. Larger inputs get larger slices instead.
MAX_SLICES = 20_000

_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 100
_SEED = 1

Aggregate = Callable[[Column], Column]


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the configured row count below which a key is never split across tasks."""
    return int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)))


def find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> pa.Table:
    """Sample ``rows`` to find keys too large for one task, with the number of splits each needs in ``_shares``.

    Returns at most `MAX_SLICES` keys, largest first, so any omitted key holds a tiny fraction of the rows.
    The estimated input size is stored in the schema metadata for `estimate_row_count`.
    """
    spark = rows.sparkSession
    sample_rate = min(
        1.0,
        _SAMPLES_PER_SLICE / min(get_min_slice_rows(spark), get_rows_per_task(spark)),
    )
    num_splits = ceil(col("count") / (sample_rate * get_min_slice_rows(spark)))
    total_and_keys = (
        rows.select(*keys)
        .sample(sample_rate, _SEED)
        .groupingSets([list(keys), []], *keys)
        .agg(F.count("*").alias("count"), (grouping_id() > 0).alias("_is_total"))
        .where(col("_is_total") | (num_splits > 1))
        .orderBy(desc("_is_total"), desc("count"))
        .limit(1 + MAX_SLICES)
        .select(
            *keys,
            least(num_splits, lit(get_shuffle_partitions(spark)))
            .cast("int")
            .alias("_shares"),
            "count",
        )
        .toArrow()
    )
    sample_size = total_and_keys["count"][0].as_py() if total_and_keys else 0
    row_count = math.ceil(
        (sample_size + 3 * math.sqrt(sample_size * (1 - sample_rate))) / sample_rate
    )
    return (
        total_and_keys[1:]
        .drop_columns("count")
        .replace_schema_metadata({"rows": str(row_count)})
    )


def estimate_row_count(skewed_keys: pa.Table) -> int:
    """Return the input row count estimated by `find_skewed_keys`, padded by three standard errors to avoid undercounting."""
    return int(skewed_keys.schema.metadata[b"rows"])


def split_skewed_rows(
    rows: DataFrame, skewed_keys: pa.Table, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into skewed and non-skewed DataFrames, using the result of `find_skewed_keys`."""
    joined = _join_skewed_keys(rows, skewed_keys, keys)
    is_skewed = col("_shares").isNotNull()
    return joined.where(is_skewed).drop("_shares"), joined.where(~is_skewed).drop(
        "_shares"
    )


def in_rolling_sample(spark: SparkSession, unique: str, lookback: int) -> Column:
    """Build a predicate that selects the ``sample`` for `rolling`, at a rate high enough for any input size.

    Sampling hashes the ``unique`` column so that a retried task selects the same rows.
    """
    return F.abs(xxhash64(unique) / 2.0**63) <= _max_sample_rate(spark, lookback)


def rolling(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lookback: int,
    columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    row_count: int | None = None,
    tasks: int | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add window ``columns`` whose frames cover at most ``lookback`` preceding rows per key.

    Each slice of a skewed key also gets a copy of the rows just before it, to complete its first frames.
    Like a regular window, this takes one shuffle and leaves the rows sorted by key within each partition.

    ``order_by`` must be unique within a key. Pass ``row_count`` to skip counting the rows; an estimate is
    enough. ``tasks`` sets the number of tasks, which Spark otherwise derives from the shuffle size.
    Pass ``sample`` to skip a scan. It must hold the key and ordering columns of exactly the rows
    selected by `in_rolling_sample`.
    """
    boundaries = _find_slice_boundaries(
        rows, keys, order_by, lookback, row_count, sample
    )
    if not boundaries:
        partitioned = rows.repartition(tasks, *keys) if tasks else rows
        return partitioned.withColumns(
            dict(columns(Window.partitionBy(*keys).orderBy(*order_by)))
        )

    # Boundaries alternate between the start of an overlap and the split point that ends it.
    boundary_index = col("_passed")
    primary_slice = shiftright(boundary_index, 1)
    last_slice = shiftright(boundary_index + 1, 1)
    sliced = (
        _with_boundary_index(rows, boundaries, keys, order_by)
        .withColumn("_slice", explode(sequence(primary_slice, last_slice)))
        .select(
            *rows.columns, "_slice", (col("_slice") != primary_slice).alias("_is_copy")
        )
    )
    return (
        _distribute_round_robin(sliced, keys, tasks)
        .withColumns(
            dict(
                columns(Window.partitionBy(*keys, "_slice", "_task").orderBy(*order_by))
            )
        )
        .where(~col("_is_copy"))
        .drop("_is_copy", "_slice", "_task")
    )


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, tuple[Aggregate, Column]],
    *,
    shaped_like: DataFrame | None = None,
) -> DataFrame:
    """Add running ``totals`` over each key's rows up to and including the current one.

    ``totals`` maps each output column to an aggregate (``F.sum``, ``F.min`` or ``F.max``) and its input.
    Each slice of a skewed key is seeded with one extra row that aggregates the preceding slices.

    If ``rows`` is expensive to compute, pass a cheap DataFrame with a similar distribution of ``keys``
    and ``order_by`` as ``shaped_like``; it is sampled instead.
    """
    boundaries = _find_slice_boundaries(
        rows if shaped_like is None else shaped_like, keys, order_by
    )
    values = rows.withColumns({name: value for name, (_, value) in totals.items()})

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {
            name: aggregate(col(name)).over(window)
            for name, (aggregate, _) in totals.items()
        }

    def cumulative_window(
        partition_cols: Sequence[str], *order_cols: str
    ) -> WindowSpec:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    if not boundaries:
        return values.withColumns(aggregate_over(cumulative_window(keys, *order_by)))

    indexed = _with_boundary_index(
        values if shaped_like is None else checkpoint(values),
        boundaries,
        keys,
        order_by,
    )
    sliced = indexed.withColumnRenamed("_passed", "_slice").withColumn(
        "_is_input", lit(True)
    )
    carryover = (
        sliced.where("_is_cut")
        .groupBy(*keys, "_slice")
        .agg(
            *(
                aggregate(col(name)).alias(name)
                for name, (aggregate, _) in totals.items()
            )
        )
        .withColumns(
            aggregate_over(
                Window.partitionBy(*keys)
                .orderBy("_slice")
                .rowsBetween(Window.unboundedPreceding, -1)
            )
        )
        .withColumn("_is_input", lit(False))
    )
    return (
        _distribute_round_robin(
            sliced.unionByName(carryover, allowMissingColumns=True), keys
        )
        .withColumns(
            aggregate_over(
                cumulative_window([*keys, "_slice", "_task"], "_is_input", *order_by)
            )
        )
        .where("_is_input")
        .select(*values.columns)
    )


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    event_time: str,
    value: str,
) -> DataFrame:
    """Join each probe row to the maximum ``value`` among events with the same key at or before its time.

    Probes and events are unioned into one timeline per key, so the cost scales with the sum of their sizes
    rather than the product, as it would in an inequality join. Events before the first probe are
    pre-aggregated map-side to one per key, so a long history does not increase the shuffle size.
    """

    def with_sort_keys(rows: DataFrame, is_probe: bool) -> DataFrame:
        # The hash is a tiebreaker that lets a slice boundary fall between probes with the same timestamp.
        return rows.withColumns(
            {"_is_probe": lit(is_probe), "_tie": F.hash(*rows.columns)}
        )

    min_probe_time, max_probe_time = (
        probes.select(aggregate(probe_time)).scalar() for aggregate in (F.min, F.max)
    )
    event_rows = (
        events.where(col(event_time) <= max_probe_time)
        .withColumn("_time", greatest(event_time, min_probe_time))
        .groupBy(*keys, "_time")
        .agg(F.max(value).alias(value))
    )
    probe_rows = with_sort_keys(probes.withColumn("_time", col(probe_time)), True)
    timeline = checkpoint(
        probe_rows.unionByName(
            with_sort_keys(event_rows, False), allowMissingColumns=True
        )
    )
    running_max = with_running_totals(
        timeline, keys, ["_time", "_is_probe", "_tie"], {value: (F.max, col(value))}
    )
    return running_max.where("_is_probe").select(*probes.columns, value)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    *,
    shaped_like: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting the join keys that are skewed in ``left``.

    Skewed rows are salted with a hash of ``spread_by``, which unlike a random salt is deterministic
    across task retries. Matching ``right`` rows are replicated for each salt value.
    If given, ``shaped_like`` is sampled instead of ``left``, as in `with_running_totals`.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A salted join is inner or left, not {how}")
    keys = list(keys)
    skewed_keys = find_skewed_keys(left if shaped_like is None else shaped_like, keys)
    if not skewed_keys:
        return left.join(right, keys, how)

    def with_salt(rows: DataFrame, salt_fn: Callable[[Column], Column]) -> DataFrame:
        num_splits = coalesce("_shares", lit(1))
        return (
            _join_skewed_keys(rows, skewed_keys, keys)
            .withColumn("_salt", salt_fn(num_splits))
            .drop("_shares")
        )

    salted_left = with_salt(
        left, lambda count: pmod(xxhash64(*spread_by), count).cast("int")
    )
    replicated_right = with_salt(
        right, lambda count: explode(sequence(lit(0), count - 1))
    )
    return salted_left.join(replicated_right, [*keys, "_salt"], how).drop("_salt")


def _compute_slice_size(
    spark: SparkSession, row_count: int, overlap: int
) -> tuple[int, int]:
    """Return the number of rows per slice and the stride (sampled rows per slice)."""
    num_slices = min(MAX_SLICES, _SLICES_PER_TASK * get_shuffle_partitions(spark))
    slice_rows = max(
        get_min_slice_rows(spark), math.ceil(row_count / num_slices), overlap + 1
    )
    # A stride of 20 times the overlap replicates about 5% of a skewed key's rows.
    return slice_rows, min(slice_rows, max(_SAMPLES_PER_SLICE, 20 * overlap))


def _max_sample_rate(spark: SparkSession, overlap: int) -> float:
    """Return the sample rate at the minimum slice size."""
    slice_rows, stride = _compute_slice_size(spark, 0, overlap)
    return stride / slice_rows


def _find_slice_boundaries(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    overlap: int = 0,
    row_count: int | None = None,
    sample: DataFrame | None = None,
) -> pa.Table | None:
    """Return each skewed key's sorted slice boundaries in ``_marks``; empty or None if no key is skewed.

    Every ``stride``-th sampled row of a key is a split point. With an overlap, each split point is preceded
    by the sampled row ``overlap`` positions earlier. The sample is a subset of the input, so at least
    ``overlap`` rows lie between the two boundaries regardless of which rows are sampled.
    """
    spark = rows.sparkSession
    row_count = rows.count() if row_count is None else row_count
    slice_rows, stride = _compute_slice_size(spark, row_count, overlap)
    if row_count <= slice_rows:
        return None

    source, source_rate = (
        (rows, 1.0) if sample is None else (sample, _max_sample_rate(spark, overlap))
    )
    key_window = Window.partitionBy(*keys).orderBy("_mark")
    boundary_cols = (
        [lag("_mark", overlap).over(key_window), "_mark"] if overlap else ["_mark"]
    )
    return (
        source.select(*keys, struct(*order_by).alias("_mark"))
        .sample(stride / slice_rows / source_rate, _SEED)
        .select(
            *keys,
            array(*boundary_cols).alias("_marks"),
            row_number().over(key_window).alias("_place"),
        )
        .where(col("_place") % stride == 0)
        .groupBy(*keys)
        .agg(sort_array(flatten(collect_list("_marks"))).alias("_marks"))
        .toArrow()
    )


def _with_boundary_index(
    rows: DataFrame, boundaries: pa.Table, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Count the boundaries at or before each row by binary search (``_passed``), and flag split keys (``_is_cut``)."""
    columns = rows.columns
    max_boundaries = pc.max(pc.list_value_length(boundaries["_marks"])).as_py()
    rows = _join_skewed_keys(rows, boundaries, keys).withColumn("_passed", lit(0))
    boundary_index = col("_passed")
    for step in (2**power for power in reversed(range(max_boundaries.bit_length()))):
        reached_boundary = get("_marks", boundary_index + (step - 1)) <= struct(
            *order_by
        )
        rows = rows.withColumn(
            "_passed", boundary_index + when(reached_boundary, step).otherwise(0)
        )
    return rows.select(*columns, "_passed", col("_marks").isNotNull().alias("_is_cut"))


def _distribute_round_robin(
    rows: DataFrame, keys: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Repartition each key's slices round-robin by ``_task``. Hash partitioning would distribute them unevenly."""
    tasks = tasks or get_shuffle_partitions(rows.sparkSession)
    partition_id = (pmod(F.hash(*keys), lit(tasks)) + col("_slice")) % tasks
    return rows.withColumn("_task", partition_id).repartitionById(tasks, "_task")


def _join_skewed_keys(
    rows: DataFrame, skewed_keys: pa.Table, keys: Sequence[str]
) -> DataFrame:
    """Broadcast and left-join ``skewed_keys`` (at most `MAX_SLICES` rows). Null-safe, since null can be a skewed key."""
    key_aliases = {key: f"_large_{key}" for key in keys}
    lookup = broadcast(
        rows.sparkSession.createDataFrame(skewed_keys).withColumnsRenamed(key_aliases)
    )
    join_condition = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup, join_condition, "left").drop(*key_aliases.values())
