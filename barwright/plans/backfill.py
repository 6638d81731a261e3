"""Backfill the refined table from the full raw history in resumable steps."""

import hashlib
import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    col,
    count,
    isnull,
    struct,
    when,
    xxhash64,
)

from barwright.filesystem import join
from barwright.functions.dates import date_literal, file_date
from barwright.functions.indicators import LOOKBACK
from barwright.functions.symbols import is_non_empty
from barwright.operators.bars import filter_valid_rows
from barwright.operators.files import file_date_between, with_session_date
from barwright.operators.refined import REFINED_COLUMNS, refine_rows, trailing_rows
from barwright.operators.skew import in_rolling_sample
from barwright.operators.validation import PLACEMENT_RULES
from barwright.plans.validation import quarantine_invalid_rows
from barwright.sinks.lease import lease
from barwright.sinks.versioned import VersionedTable
from barwright.sources.raw import RawInput, read_raw
from barwright.sources.schemas import BIGINT, DATE, LANDED_COLUMNS, schema_of
from barwright.sources.tables import raw_path
from barwright.workspace import checkpoint, new_output_path

log = logging.getLogger(__name__)

# About 100 GB of raw rows. Caps the work lost to an interruption, unless a single day is larger.
ROWS_PER_STEP = 2_000_000_000

_CARRY_SCHEMA = schema_of(row_id=BIGINT, date=DATE, **LANDED_COLUMNS)


@dataclass(frozen=True)
class BackfillStep:
    """A date range to backfill. ``fingerprint`` hashes all rows up to its end date, since its output depends on them."""

    first: date
    last: date
    row_count: int
    fingerprint: str


def backfill_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the refined history table, which has one row per valid raw row."""
    return VersionedTable(spark, folder, schema_of(row_id=BIGINT, **REFINED_COLUMNS))


def backfill_history(
    spark: SparkSession, raw: RawInput, folder: str, rows_per_step: int = ROWS_PER_STEP
) -> list[BackfillStep]:
    """Refine all landed rows in date order and return the steps that had to be computed.

    Each step reads its own files, plus the lookback rows per ticker carried over from the previous step
    to fill its first window frames. Completed steps are staged by fingerprint, so a later run reuses
    a step unless a row in or before it has changed. Nothing is committed until all steps are complete.
    """
    with lease(spark, folder):
        raw_df = read_raw(spark, raw)
        file_stats = checkpoint(compute_file_stats(raw_df))
        daily_stats = collect_daily_stats(file_stats)
        quarantine_invalid_rows(
            raw_df.where(_may_be_unusable(daily_stats)), PLACEMENT_RULES, folder
        )
        history_table = backfill_table(spark, folder)
        lookback_table = VersionedTable(spark, join(folder, "carry"), _CARRY_SCHEMA)

        steps = plan_steps([day for day in daily_stats if day.date], rows_per_step)
        pending_steps = [
            step for step in steps if not history_table.has_staged(step.fingerprint)
        ]
        staged_paths, lookback_df = [], lookback_table.read_paths([])
        for step in steps:
            step_df = filter_valid_rows(
                raw_df.where(file_date_between(step.first, step.last))
            )
            series = lookback_df.unionByName(step_df.select(*_CARRY_SCHEMA.names))
            staged_paths.append(
                history_table.stage_once(
                    step.fingerprint, partial(_refine_step, series, file_stats, step)
                )
            )
            if step != steps[-1]:
                lookback_df = lookback_table.read_paths(
                    [
                        lookback_table.stage_once(
                            step.fingerprint, partial(trailing_rows, series)
                        )
                    ]
                )
            log.info("History is refined up to %s", step.last)
        history_table.commit(staged_paths)
    return pending_steps


def compute_file_stats(raw: DataFrame) -> DataFrame:
    """Compute each file's ``records`` count, ``content`` hash and ``has_tickers`` flag (true if every row has a ticker).

    The same pass draws the sample used to split skewed tickers. Each sampled row forms its own group,
    keyed by ``ticker`` and ``row_id``. Both columns are null for the file's remaining rows.
    """
    is_sampled = in_rolling_sample(raw.sparkSession, "row_id", LOOKBACK)
    sample_keys = (
        when(is_sampled, col(name)).alias(name) for name in ("ticker", "row_id")
    )
    return raw.groupBy("file_name", *sample_keys).agg(
        count("*").alias("records"),
        bit_xor(
            xxhash64("row_id", *LANDED_COLUMNS, *map(isnull, LANDED_COLUMNS))
        ).alias("content"),
        bool_and(is_non_empty(col("ticker"))).alias("has_tickers"),
    )


def collect_daily_stats(tallies: DataFrame) -> list[Row]:
    """Aggregate `compute_file_stats` output by date: ``records``, ``content`` and the name range of files with invalid rows.

    Results are sorted by date. Files without a valid date are grouped under a null date, which sorts first.
    """
    invalid_file_name = when(
        col("date").isNull() | ~col("has_tickers"), col("file_name")
    )
    totals = F.sum("records").alias("records"), bit_xor("content").alias("content")
    daily_stats = (
        with_session_date(tallies)
        .groupBy("date")
        .agg(
            *totals,
            struct(F.min(invalid_file_name), F.max(invalid_file_name)).alias(
                "suspects"
            ),
        )
    )
    return sorted(
        daily_stats.collect(), key=lambda day: (day.date is not None, day.date)
    )


def plan_steps(daily_stats: list[Row], rows_per_step: int) -> list[BackfillStep]:
    """Batch consecutive dates into steps of at least ``rows_per_step`` rows. The last step may be smaller."""
    steps = []
    digest = hashlib.sha256()
    start_date = None
    row_count = 0
    for day in daily_stats:
        start_date = start_date or day.date
        row_count = row_count + day.records
        digest.update(f"{start_date} {day.date} {day.records} {day.content};".encode())
        if row_count >= rows_per_step or day is daily_stats[-1]:
            steps.append(
                BackfillStep(start_date, day.date, row_count, digest.hexdigest())
            )
            start_date, row_count = None, 0
    return steps


def refined_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the refined history and return the written table."""
    folder = new_output_path(spark, "backfill")
    backfill_history(spark, raw_path(spark, data_dir), folder)
    return backfill_table(spark, folder).read()


def _refine_step(
    series: DataFrame, tallies: DataFrame, step: BackfillStep
) -> DataFrame:
    sample = filter_valid_rows(tallies.where(file_date_between(step.first, step.last)))
    return refine_rows(series, step.row_count, sample=sample).where(
        col("date") >= date_literal(step.first)
    )


def _may_be_unusable(daily_stats: list[Row]) -> Column:
    """Build a predicate that matches every invalid row and lets the scan skip files that the stats show are valid."""
    file_name = col("file_name")
    is_candidate = file_has_missing_tickers = file_name.isin(
        [day.suspects[0] for day in daily_stats if day.date and day.suspects[0]]
    )
    if daily_stats and daily_stats[0].date is None:
        is_candidate |= (
            file_name.between(*daily_stats[0].suspects) & file_date(file_name).isNull()
        )
    # Drop the valid rows of flagged day files here, before the file name is parsed for each row.
    return is_candidate & ~(file_has_missing_tickers & is_non_empty(col("ticker")))
