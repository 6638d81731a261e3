"""Incremental streaming jobs. Each processes the files that have arrived since its last run, then stops.

Pass the same ``folder`` on every run: it holds the job's checkpoint and output table. Market data
corrections can arrive weeks late, so no job uses a watermark. Late rows are never dropped, and results
do not depend on arrival order or micro-batch boundaries.
"""

from barwright.streaming.bars import (
    stream_bar_dedup,
    stream_landing_monitor,
    stream_latest_indicators,
    stream_refined_refresh,
)
from barwright.streaming.listings import stream_ticker_sightings
from barwright.streaming.vendor import stream_download_audit, stream_quote_landing

__all__ = [
    "stream_bar_dedup",
    "stream_download_audit",
    "stream_landing_monitor",
    "stream_latest_indicators",
    "stream_quote_landing",
    "stream_refined_refresh",
    "stream_ticker_sightings",
]
