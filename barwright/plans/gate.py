"""Gate the scheduled refresh on a freshness check: the previous business day's data must have landed."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, struct

from barwright.conventions import REFINED_SESSIONS, REFINED_TABLE
from barwright.defaults import REFRESH_TRIGGER_TIMES
from barwright.functions.dates import file_name, to_naive_utc, previous_business_day
from barwright.plans.refresh import RefreshReport, refresh_refined
from barwright.sinks.lease import AlreadyRunningError
from barwright.sinks.refined import Layout, refined_table
from barwright.sources.landing import Landed
from barwright.sources.raw import RawInput, open_raw
from barwright.sources.tables import raw_path
from barwright.workspace import checkpoint, evaluate_constants, new_output_path

log = logging.getLogger(__name__)

REPLAY_TABLE = f"{REFINED_TABLE}_replay"


@dataclass(frozen=True)
class GateOutcome:
    """A trigger's ``decision`` (``started`` or ``skipped``), with the refresh report or the skip reason."""

    decision: str
    reason: str | None = None
    refresh: RefreshReport | None = None


def refresh_if_fresh(
    landed: Landed,
    folder: str,
    today: date,
    table: str = REFINED_TABLE,
    layout: Layout = Layout.BY_TICKER,
) -> GateOutcome:
    """Refresh if data for the business day before ``today`` has landed and no other refresh is running.

    Skipping is not an error: it writes nothing and leaves the table unchanged.
    """
    spark = landed.rows.sparkSession
    expected_file = evaluate_constants(
        spark, {"name": file_name(previous_business_day(lit(today)))}
    ).name
    if landed.arrivals.where(col("file_name") == expected_file).isEmpty():
        return _skipped_outcome(f"{expected_file} has not landed")
    try:
        return GateOutcome(
            "started",
            refresh=refresh_refined(spark, landed, folder, table, layout=layout),
        )
    except AlreadyRunningError:
        return _skipped_outcome("a refresh is already running")


def run_scheduled_refresh(
    spark: SparkSession,
    raw: RawInput,
    folder: str,
    fired_at: datetime,
    table: str = REFINED_TABLE,
    layout: Layout = Layout.BY_TICKER,
) -> GateOutcome:
    """Run one scheduled refresh, using only the rows that had landed by ``fired_at`` (UTC)."""
    landed = open_raw(spark, raw, REFINED_SESSIONS, until=fired_at)
    return refresh_if_fresh(
        landed, folder, to_naive_utc(fired_at).date(), table, layout
    )


def gated_refresh(
    spark: SparkSession,
    data_dir: str,
    trigger_times: Sequence[datetime] = REFRESH_TRIGGER_TIMES,
) -> DataFrame:
    """Replay successive triggers against one refined table and return a per-ticker summary after each.

    The replay registers a separate table so that historical states never reach the one analysts query.
    The replay table is always read in full, so it is not partitioned by ticker.
    """
    raw = raw_path(spark, data_dir)
    folder = new_output_path(spark, "refined")
    table = refined_table(spark, folder, Layout.SORTED)
    snapshots = []
    summary_df = _summarise_refined(table.read())
    for fired_at in trigger_times:
        outcome = run_scheduled_refresh(
            spark, raw, folder, fired_at, REPLAY_TABLE, Layout.SORTED
        )
        if outcome.refresh:
            summary_df = checkpoint(_summarise_refined(table.read()))
        trigger_columns = {
            "fired_on": lit(to_naive_utc(fired_at).date()),
            "decision": lit(outcome.decision),
        }
        snapshots.append(summary_df.withColumns(trigger_columns))
    return reduce(DataFrame.unionByName, snapshots).select(
        "fired_on",
        "ticker",
        "decision",
        "row_count",
        "first_date",
        "last_date",
        "last_cl",
    )


def _summarise_refined(refined_df: DataFrame) -> DataFrame:
    """Return the row count, date range and latest close for each ticker."""
    return refined_df.groupBy("ticker").agg(
        count("*").alias("row_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        max_by("cl", struct("date", "row_id")).alias("last_cl"),
    )


def _skipped_outcome(reason: str) -> GateOutcome:
    log.warning("Refresh skipped: %s", reason)
    return GateOutcome("skipped", reason)
