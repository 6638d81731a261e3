"""Batch jobs. Each can be safely rerun after an interruption at any point.

Each module defines a job, which takes its inputs and output folder as arguments, and an entry point
``(spark, data_dir)`` that runs it on a data folder, writes under the session's shared folder and
returns the result.
"""

from barwright.plans.archive import approx_active_tickers, raw_compaction
from barwright.plans.backfill import refined_backfill
from barwright.plans.cleanup import refined_version_cleanup
from barwright.plans.cycle import daily_cycle
from barwright.plans.downloads import download_long_bars, land_daily_files, wide_to_long
from barwright.plans.gate import gated_refresh
from barwright.plans.ingest import daily_ingest, raw_gap_backfill
from barwright.plans.membership import ticker_membership_history
from barwright.plans.merge import refined_incremental_merge
from barwright.plans.publish import publish_day_files
from barwright.plans.refresh import (
    refined_lookback_refresh,
    refined_refresh,
    serve_ticker_history,
)
from barwright.plans.upsert import quotes_upsert
from barwright.plans.validation import bar_validation

__all__ = [
    "approx_active_tickers",
    "bar_validation",
    "daily_cycle",
    "daily_ingest",
    "download_long_bars",
    "gated_refresh",
    "land_daily_files",
    "publish_day_files",
    "quotes_upsert",
    "raw_compaction",
    "raw_gap_backfill",
    "refined_backfill",
    "refined_incremental_merge",
    "refined_lookback_refresh",
    "refined_refresh",
    "refined_version_cleanup",
    "serve_ticker_history",
    "ticker_membership_history",
    "wide_to_long",
]
