"""Run the daily ingestion and backfill the gaps it leaves."""

import logging
from dataclasses import dataclass, field
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, lit

from barwright.conventions import FALLBACK_DAYS
from barwright.defaults import TODAY
from barwright.filesystem import Folder, join
from barwright.functions.dates import date_literal, fetch_window
from barwright.operators.audit import audit_tickers
from barwright.operators.bars import get_latest_dates
from barwright.operators.crawls import ticker_lists
from barwright.operators.files import (
    filter_dated_rows,
    landed_dates,
    file_date_between,
    filter_to_date_range,
)
from barwright.operators.history import get_gap_fill_quotes
from barwright.operators.quotes import (
    get_valid_quotes,
    explode_frame_quotes,
    get_latest_quotes,
)
from barwright.operators.skew import salted_join
from barwright.plans.downloads import log_audit, publish_audit
from barwright.sinks.landing import land_by_date, landing_table
from barwright.sinks.lease import lease
from barwright.sources.landing import DAY_FILE_PATTERN, open_landing
from barwright.sources.raw import RawInput, open_raw
from barwright.sources.tables import (
    raw_path,
    read_table,
    read_table_if_present,
    read_tables,
)
from barwright.workspace import checkpoint, evaluate_constants, new_output_path

log = logging.getLogger(__name__)

# Folders of empty marker files. A run writes one named after its first date on start, and its last date on completion.
_STARTED, _COMPLETED = "_started", "_completed"
# Stores the status of every ticker requested by an ingestion run.
_AUDIT_FOLDER = "_audit"


@dataclass(frozen=True)
class IngestReport:
    """Result of an ingestion run.

    ``outcome`` is ``landed``, or the reason nothing was written: ``up_to_date``, ``no_tickers`` or
    ``no_quotes``. ``plan`` holds the download status and date range, ``audit`` the ticker count per
    status, and ``landed`` the record count per date written. ``statuses`` holds the status of every
    requested ticker, even if nothing was written.
    """

    outcome: str
    plan: Row
    audit: dict[str, int] = field(default_factory=dict)
    landed: dict[date, int] = field(default_factory=dict)
    statuses: DataFrame | None = field(default=None, repr=False)


def ingest_day(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    today: date,
    fallback_days: int = FALLBACK_DAYS,
    day_files: bool = False,
    distinct_tickers: bool = False,
) -> IngestReport:
    """Ingest the missing dates before ``today`` into ``folder``, for the tickers listed today.

    The download resumes after the latest date in the raw table (if it exists) or in ``folder``.
    This watermark only advances once all dates in a run are written. If a run is interrupted or fails
    on one date, the next run ingests the same dates again.

    A ticker is written once per listing, unless ``distinct_tickers`` is set to deduplicate them.
    ``day_files`` selects the layout, as in `land_by_date`.
    """
    pages, frames = read_tables(spark, data_dir, "ticker_pages", "quote_frames")
    watermark = date_literal(
        _get_latest_date(read_table_if_present(spark, data_dir, "raw_bars"), folder)
    )
    plan = evaluate_constants(spark, fetch_window(watermark, lit(today), fallback_days))
    log.info("Download plan for %s: %s", today, plan.asDict())
    if plan.status == "up_to_date":
        return IngestReport("up_to_date", plan)

    tickers = ticker_lists(pages.where(col("crawl_date") == today))
    tickers = checkpoint(
        tickers.dropDuplicates(["ticker"]) if distinct_tickers else tickers
    )
    if tickers.isEmpty():
        log.error("No list has any ticker on %s", today)
        return IngestReport("no_tickers", plan)

    frames = frames.where(
        col("quoted_at").cast("date").between(plan.start_date, plan.end_date)
    )
    audit_df = checkpoint(
        audit_tickers(tickers, explode_frame_quotes(frames, ["close"]))
    )
    status_counts = log_audit(audit_df)
    if not status_counts["ok"]:
        log.error(
            "No listed ticker has a close from %s to %s", plan.start_date, plan.end_date
        )
        return IngestReport("no_quotes", plan, status_counts, statuses=audit_df)

    quotes = get_latest_quotes(explode_frame_quotes(frames).dropna(subset="close"))
    bars = salted_join(tickers, quotes, ["ticker"], ["base_url", "position"])
    with lease(spark, folder):
        publish_audit(audit_df, join(folder, _AUDIT_FOLDER))
        Folder(spark, join(folder, _STARTED)).write_text(plan.start_date.isoformat())
        landing_report = land_by_date(checkpoint(bars), folder, day_files)
        landing_report.raise_on_failure()
        Folder(spark, join(folder, _COMPLETED)).write_text(
            max(landing_report.written).isoformat()
        )
    return IngestReport("landed", plan, status_counts, landing_report.written, audit_df)


def fill_gaps(
    spark: SparkSession, raw: RawInput, frames: DataFrame, folder: str
) -> DataFrame:
    """Append to the landing ``folder`` the quotes that are missing from both it and ``raw``.

    The daily ingestion only moves forward, so it never retries a missed date or ticker. This job is
    append-only and idempotent: quotes already added are skipped on later runs. Returns the appended rows.
    """
    existing_raw = open_raw(spark, raw)
    quotes = get_latest_quotes(get_valid_quotes(frames))
    with lease(spark, folder):
        landed = existing_raw.union(open_landing(spark, folder))
        rows_in_range = filter_dated_rows(
            filter_to_date_range(landed.rows, frames, col("quoted_at").cast("date"))
        )
        missing_quotes = checkpoint(
            get_gap_fill_quotes(quotes, rows_in_range, landed_dates(landed.arrivals))
        )
        if not missing_quotes.isEmpty():
            landing_table(spark, folder).append(missing_quotes)
    return missing_quotes


def daily_ingest(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Run the ingestion for ``today`` and return the ingested rows."""
    folder = new_output_path(spark, "landing")
    report = ingest_day(spark, data_dir, folder, today)
    return landing_table(spark, folder).read(list(report.landed))


def raw_gap_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill gaps in the landed data from vendor quotes and return the appended rows."""
    frames = read_table(spark, data_dir, "quote_frames")
    return fill_gaps(
        spark, raw_path(spark, data_dir), frames, new_output_path(spark, "landing")
    )


def _get_latest_date(raw: DataFrame, folder: str) -> date | None:
    """Return the latest date across the raw table, completed runs, and day files that precede any incomplete run."""
    spark = raw.sparkSession
    started_dates, completed_dates = (
        list(map(date.fromisoformat, Folder(spark, join(folder, marker_dir)).entries()))
        for marker_dir in (_STARTED, _COMPLETED)
    )
    cutoff_dates = [
        day - timedelta(days=1)
        for day in started_dates
        if day > max(completed_dates, default=date.min)
    ]
    file_names = pa.table(
        {
            "file_name": pa.array(
                Folder(spark, folder).names(DAY_FILE_PATTERN), pa.string()
            )
        }
    )
    committed_files = spark.createDataFrame(file_names).where(
        file_date_between(date.min, min(cutoff_dates, default=date.max))
    )
    return max(
        [
            *get_latest_dates(
                landed_dates(raw.select("file_name").union(committed_files)), 1
            ),
            *completed_dates,
        ],
        default=None,
    )
