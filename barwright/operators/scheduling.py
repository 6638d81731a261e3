"""Point-in-time decisions for scheduled jobs, using only the data available when each job fired."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    greatest,
    lit,
    stack,
    struct,
    when,
)

from barwright.conventions import FALLBACK_DAYS, RAW_PREFIX
from barwright.functions.dates import (
    fetch_window,
    file_key,
    previous_business_day,
    trailing_file_date,
    utc_timestamp_literal,
)
from barwright.operators.bars import filter_valid_rows
from barwright.operators.buckets import filter_day_file_objects
from barwright.operators.quotes import get_requested_tickers
from barwright.operators.skew import as_of_join, with_running_totals, salted_join


def get_distinct_firings(firings: DataFrame, job_name: str) -> DataFrame:
    """Return the firings of one job, deduplicating redelivered events."""
    return (
        firings.where(col("job_name") == job_name)
        .select("firing_id", "bucket_name", "fired_at")
        .distinct()
    )


def plan_fetches(
    firings: DataFrame, objects: DataFrame, fallback_days: int = FALLBACK_DAYS
) -> DataFrame:
    """Compute the date range each ingest firing must download, and the number of days skipped if it is capped."""
    landed_files = (
        objects.where(col("object_key").startswith(RAW_PREFIX))
        .withColumn("latest_date", trailing_file_date(col("object_key")))
        .dropna(subset="latest_date")
    )
    days_skipped = when(
        col("status") == "capped", datediff("start_date", "latest_date") - 1
    )
    return (
        as_of_join(
            get_distinct_firings(firings, "ingest"),
            landed_files,
            ["bucket_name"],
            "fired_at",
            "modified_at",
            "latest_date",
        )
        .withColumns(
            fetch_window(
                col("latest_date"), col("fired_at").cast("date"), fallback_days
            )
        )
        .withColumn("days_skipped", greatest(days_skipped, lit(0)))
        .drop("fired_at")
    )


def plan_ticker_fetches(
    downloads: DataFrame,
    raw: DataFrame,
    today: date,
    fallback_days: int = FALLBACK_DAYS,
) -> DataFrame:
    """Compute a download window for every ticker ever requested, based on the date of its latest close."""
    latest_dates = (
        filter_valid_rows(raw)
        .dropna(subset="close")
        .groupBy("ticker")
        .agg(F.max("date").alias("latest_date"))
    )
    return (
        get_requested_tickers(downloads)
        .select("ticker")
        .distinct()
        .join(latest_dates, "ticker", "left")
        .withColumns(fetch_window(col("latest_date"), lit(today), fallback_days))
    )


def decide_refresh_starts(
    firings: DataFrame, objects: DataFrame, runs: DataFrame
) -> DataFrame:
    """Decide whether each refresh firing starts a run or is skipped because of a missing file or an active run."""
    # A run is active if the latest end time among the runs already started is after the firing time.
    run_intervals = runs.withColumn(
        "busy_until", coalesce("ended_at", utc_timestamp_literal(datetime.max))
    )
    refresh_firings = as_of_join(
        get_distinct_firings(firings, "refresh"),
        run_intervals,
        ["bucket_name"],
        "fired_at",
        "started_at",
        "busy_until",
    )
    expected_date_column = {
        "expected_date": previous_business_day(col("fired_at").cast("date"))
    }
    file_arrivals = (
        filter_day_file_objects(objects)
        .groupBy("bucket_name", col("date").alias("expected_date"))
        .agg(F.min("modified_at").alias("arrived_at"))
    )
    is_file_present = coalesce(col("arrived_at") <= col("fired_at"), lit(False))
    decision = (
        when(~is_file_present, "skipped_missing")
        .when(col("busy_until") > col("fired_at"), "skipped_running")
        .otherwise("started")
    )
    joined = salted_join(
        refresh_firings.withColumns(expected_date_column),
        file_arrivals,
        ["bucket_name", "expected_date"],
        spread_by=["firing_id"],
        how="left",
        shaped_like=firings.withColumns(expected_date_column),
    )
    return joined.select(
        "firing_id",
        "bucket_name",
        "expected_date",
        file_key(col("expected_date")).alias("expected_key"),
        is_file_present.alias("present"),
        decision.alias("decision"),
    )


def find_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Find refresh runs that started while others were writing to the same bucket, and count those other runs.

    Uses a per-bucket running total (+1 per start, -1 per end) to avoid a self-join.
    """
    positive_duration_runs = runs.where(
        col("ended_at").isNull() | (col("ended_at") > col("started_at"))
    )
    events = positive_duration_runs.select(
        "bucket_name",
        "run_id",
        stack(lit(2), "started_at", lit(1), "ended_at", lit(-1)).alias("at", "change"),
    ).dropna(subset="at")
    # End events sort before start events at the same timestamp, so back-to-back runs do not overlap.
    timeline = with_running_totals(
        events,
        ["bucket_name"],
        ["at", "change", "run_id"],
        {"active": (F.sum, col("change"))},
    )
    return timeline.where((col("change") > 0) & (col("active") > 1)).select(
        "run_id",
        "bucket_name",
        col("at").alias("started_at"),
        (col("active") - 1).alias("other_runs"),
    )


def get_closes_as_of_request(downloads: DataFrame, raw: DataFrame) -> DataFrame:
    """Return each requested ticker's latest landed close as of the request time, and its age in days."""
    closes = (
        filter_valid_rows(raw)
        .dropna(subset="close")
        .withColumn("known", struct("date", "row_id", "close"))
    )
    return as_of_join(
        get_requested_tickers(downloads),
        closes,
        ["ticker"],
        "requested_at",
        "landed_at",
        "known",
    ).select(
        "download_id",
        "ticker",
        col("known.date").alias("known_date"),
        col("known.close").alias("known_close"),
        datediff(col("requested_at").cast("date"), "known.date").alias("age_days"),
    )
