"""Run the daily pipeline end to end: ingest, check freshness, refresh, register and serve."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barwright.conventions import FALLBACK_DAYS, REFINED_SESSIONS, REFINED_TABLE
from barwright.defaults import BENCHMARK, TODAY
from barwright.filesystem import join, empty_dataframe
from barwright.operators.refined import REFINED_SCHEMA
from barwright.plans.gate import GateOutcome, refresh_if_fresh
from barwright.plans.ingest import IngestReport, ingest_day
from barwright.plans.refresh import ensure_refined_registered, query_ticker_history
from barwright.sinks.refined import Layout
from barwright.sources.landing import Landed, open_landing
from barwright.sources.tables import read_table_if_present
from barwright.workspace import new_output_path


@dataclass(frozen=True)
class CycleReport:
    """Results of the ingestion and refresh stages, and whether the refined table is available to query."""

    ingest: IngestReport
    gate: GateOutcome
    is_served: bool


def run_day(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    today: date,
    fallback_days: int = FALLBACK_DAYS,
    table: str = REFINED_TABLE,
    layout: Layout = Layout.BY_TICKER,
    day_files: bool = False,
) -> CycleReport:
    """Ingest missing dates into ``<folder>/raw`` and refresh ``<folder>/refined`` if the freshness check passes.

    Tickers are deduplicated across lists, since duplicate rows would fill the indicators' window frames.
    The refresh reads the raw table together with everything landed since. Each step is
    idempotent, so an interrupted run can be completed by rerunning it. If the refresh is skipped, ``table``
    serves the last published version.
    """
    landing_path = join(folder, "raw")
    refined_path = join(folder, "refined")
    ingest_report = ingest_day(
        spark,
        data_dir,
        landing_path,
        today,
        fallback_days,
        day_files,
        distinct_tickers=True,
    )
    existing_raw = Landed.from_rows(read_table_if_present(spark, data_dir, "raw_bars"))
    landed = existing_raw.union(open_landing(spark, landing_path, REFINED_SESSIONS))
    outcome = refresh_if_fresh(landed, refined_path, today, table, layout)
    return CycleReport(
        ingest_report,
        outcome,
        is_served=outcome.refresh is not None
        or ensure_refined_registered(spark, refined_path, table),
    )


def daily_cycle(
    spark: SparkSession, data_dir: str, today: date = TODAY, ticker: str = BENCHMARK
) -> DataFrame:
    """Run the daily pipeline for ``today`` and return one ticker's history from the refreshed table."""
    report = run_day(spark, data_dir, new_output_path(spark, "cycle"), today)
    return (
        query_ticker_history(spark, ticker)
        if report.is_served
        else empty_dataframe(spark, REFINED_SCHEMA)
    )
