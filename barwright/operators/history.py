"""Incremental updates to stored bars: late-arriving rows, corrections, vendor quotes and gap filling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    least,
    lit,
    struct,
    when,
)

from barwright.functions.dates import date_literal
from barwright.functions.indicators import LOOKBACK, trailing_window
from barwright.operators.bars import ticker_date_window, deduplicate_by_date, with_month
from barwright.operators.refined import with_indicators
from barwright.sources.schemas import BAR_VALUES
from barwright.workspace import MAX_BROADCAST_ROWS, checkpoint

BAR_KEY = ["ticker", "date"]


def get_effective_changes(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return incoming bars that are new or supersede a stored bar, preserving its ``original_row_id``."""
    stored_versions = stored.select(
        *BAR_KEY, col("row_id").alias("stored_row_id"), "original_row_id"
    )
    is_newer = coalesce(col("row_id") > col("stored_row_id"), lit(True))
    return (
        incoming.join(stored_versions, BAR_KEY, "left")
        .where(is_newer)
        .drop("stored_row_id")
    )


def get_affected_months(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each ticker's months that contain a change or a bar that may share a window frame with one.

    Frames are row-based, so they can span many months for a rarely traded ticker. The span is
    derived from monthly bar counts, which only requires reading the ticker column.
    """
    months = (
        stored.select("ticker", "month", lit(False).alias("changed"))
        .union(changes.select("ticker", "month", lit(True)))
        .groupBy("ticker", "month")
        .agg(
            count_if(~col("changed")).alias("bars"), bool_or("changed").alias("changed")
        )
    )
    asc_window, desc_window = (
        Window.partitionBy("ticker").orderBy(order)
        for order in (asc("month"), desc("month"))
    )
    end_offset = col("end")
    start_offset = col("end") - col("bars")
    is_changed = col("changed")
    bars_since_change = start_offset - F.max(when(is_changed, end_offset)).over(
        asc_window
    )
    bars_until_change = (
        F.min(when(is_changed, start_offset)).over(desc_window) - end_offset
    )
    return (
        months.withColumn("end", F.sum("bars").over(asc_window))
        .withColumn("distance", least(bars_since_change, bars_until_change))
        .where(col("distance") < LOOKBACK)
        .select("ticker", "month")
    )


def get_affected_bars(stored: DataFrame, affected_months: DataFrame) -> DataFrame:
    """Return stored bars for at least the ticker-months in ``affected_months``, without shuffling history.

    Older months are only needed for rarely traded tickers and are filtered with a broadcast semi-join.
    Months with too many affected tickers to broadcast, typically the recent ones, are read in full.
    """
    broadcast_months = []
    full_scan_months = []
    pair_count = 0
    for month, ticker_count in sorted(
        affected_months.groupBy("month").count().collect(), key=lambda row: row["count"]
    ):
        pair_count += ticker_count
        (
            broadcast_months if pair_count <= MAX_BROADCAST_ROWS else full_scan_months
        ).append(date_literal(month))
    is_broadcast_month = col("month").isin(broadcast_months)
    is_full_scan_month = col("month").isin(full_scan_months)
    matched_bars = stored.where(is_broadcast_month).join(
        broadcast(affected_months.where(is_broadcast_month)),
        ["ticker", "month"],
        "left_semi",
    )
    return matched_bars.unionByName(stored.where(is_full_scan_month))


def recompute_indicators(changes: DataFrame, context_bars: DataFrame) -> DataFrame:
    """Recompute indicators for changed bars and for later bars whose window frames include them."""
    unchanged = context_bars.select(*changes.columns, lit(False))
    merged_bars = deduplicate_by_date(
        changes.withColumn("changed", lit(True)).union(unchanged)
    )
    is_affected = bool_or("changed").over(
        trailing_window(ticker_date_window(), LOOKBACK + 1)
    )
    return (
        with_indicators(merged_bars)
        .withColumn("affected", is_affected)
        .where("affected")
        .drop("changed", "affected")
    )


def upserted_quotes(stored: DataFrame, quotes: DataFrame) -> DataFrame:
    """Upsert quotes into the stored bars, recording the outcome for each bar in ``action``."""

    def pack_bar_values(
        bars: DataFrame, struct_name: str, *extra_cols: str
    ) -> DataFrame:
        return bars.select(
            *BAR_KEY, struct(*BAR_VALUES).alias(struct_name), *extra_cols
        )

    old, new = col("old"), col("new")
    # Struct equality compares field by field and treats null fields as equal.
    action = (
        when(new.isNull(), col("action"))
        .when(old.isNull(), "inserted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return with_month(
        pack_bar_values(stored, "old", "action")
        .join(pack_bar_values(quotes, "new"), BAR_KEY, "full")
        .select(*BAR_KEY, coalesce(new, old).alias("bar"), action.alias("action"))
        .select(*BAR_KEY, "bar.*", "action")
    )


def get_gap_fill_quotes(
    quotes: DataFrame, landed_rows: DataFrame, landed_dates: DataFrame
) -> DataFrame:
    """Return quotes in the range of ``landed_dates`` that match no landed row, with their ``gap_kind``."""
    # Safe to broadcast: one row per date.
    calendar = checkpoint(landed_dates.withColumn("gap_kind", lit("ticker")))
    start_date, end_date = map(
        date_literal, calendar.agg(F.min("date"), F.max("date")).first()
    )
    return (
        quotes.where(col("date").between(start_date, end_date))
        .join(
            landed_rows.select("date", "ticker").distinct(),
            ["date", "ticker"],
            "left_anti",
        )
        .join(broadcast(calendar), "date", "left")
        .select(
            "date",
            "ticker",
            *BAR_VALUES,
            coalesce("gap_kind", lit("whole_date")).alias("gap_kind")
        )
    )
