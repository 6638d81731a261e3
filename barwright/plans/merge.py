"""Incrementally merge new rows into the refined history without a full rebuild."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from barwright.defaults import MERGE_FROM
from barwright.functions.dates import utc_timestamp_literal
from barwright.operators.bars import bar_dates, daily_bars, with_month
from barwright.operators.history import (
    BAR_KEY,
    get_affected_bars,
    get_effective_changes,
    get_affected_months,
    recompute_indicators,
)
from barwright.operators.refined import (
    INDICATORS,
    REFINED_COLUMNS,
    to_published_format,
    with_indicators,
)
from barwright.sinks.lease import lease
from barwright.sinks.partitioned import PartitionedTable
from barwright.sources.raw import RawInput, read_raw
from barwright.sources.schemas import BIGINT, DATE, LANDED_COLUMNS, schema_of
from barwright.sources.tables import raw_path
from barwright.workspace import ScratchTables, checkpoint, new_output_path

# Values are stored unrounded, since later merges compute from them. original_row_id is the bar's
# row_id at the initial build, or null for a bar inserted later.
HISTORY_SCHEMA = schema_of(
    month=DATE,
    date=DATE,
    row_id=BIGINT,
    original_row_id=BIGINT,
    **LANDED_COLUMNS,
    **INDICATORS
)


def history_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the history table, partitioned by month because a daily batch touches every ticker but few months."""
    return PartitionedTable(
        spark, folder, HISTORY_SCHEMA, "month", sort_by=tuple(BAR_KEY)
    )


def build_history(spark: SparkSession, raw: RawInput, folder: str) -> None:
    """Build the history table from scratch, with one bar per ticker and date."""
    bars = with_month(daily_bars(read_raw(spark, raw))).withColumn(
        "original_row_id", col("row_id")
    )
    with lease(spark, folder):
        history_table(spark, folder).replace(with_indicators(bars))


def merge_into_history(spark: SparkSession, raw: RawInput, folder: str) -> None:
    """Merge newly landed rows into the history, producing the same result as a full rebuild.

    Only month partitions with changed bars are rewritten. Rows that are already merged, or older than
    the stored ones, are ignored, so the merge is idempotent.
    """
    table = history_table(spark, folder)
    raw_df = read_raw(spark, raw)
    with lease(spark, folder), ScratchTables(spark) as scratch:
        table.recover()
        # New rows are often a small subset of a large table, so materialise them to avoid repeated scans.
        staged_df = scratch.store("arrivals", raw_df)
        incoming_bars = with_month(daily_bars(staged_df))
        months = table.partitions_of(with_month(bar_dates(staged_df)))
        changes = checkpoint(get_effective_changes(incoming_bars, table.read(months)))
        if changes.isEmpty():
            return
        existing_bars = table.read()
        affected_bars = get_affected_bars(
            existing_bars, checkpoint(get_affected_months(changes, existing_bars))
        )
        table.upsert(recompute_indicators(changes, affected_bars), BAR_KEY)


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the history in the refined format. ``action`` shows how merges have changed each bar since the initial build."""
    original_id = col("original_row_id")
    action = (
        when(original_id.isNull(), "inserted")
        .when(original_id != col("row_id"), "replaced")
        .otherwise("kept")
    )
    return to_published_format(history_table(spark, folder).read()).select(
        *REFINED_COLUMNS, action.alias("action")
    )


def refined_incremental_merge(
    spark: SparkSession, data_dir: str, merge_from: datetime = MERGE_FROM
) -> DataFrame:
    """Build a history from the rows landed before ``merge_from``, merge the rest, and return it."""
    raw_df = read_raw(spark, raw_path(spark, data_dir))
    folder = new_output_path(spark, "history")
    is_new = col("landed_at") >= utc_timestamp_literal(merge_from)
    build_history(spark, raw_df.where(~is_new), folder)
    merge_into_history(spark, raw_df.where(is_new), folder)
    return read_history(spark, folder)
