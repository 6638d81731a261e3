"""Audit the download status of each requested ticker.

The status is ``ok`` if the vendor returned a close price, ``no_data`` if it returned the ticker
without one, and ``missing`` if it omitted the ticker from the response.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_size,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode_outer,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from barwright.operators.quotes import (
    explode_frame_quotes,
    normalize_vendor_rows,
    explode_requested_entries,
    get_requested_tickers,
)
from barwright.operators.skew import with_running_totals, salted_join

STATUSES = ("ok", "missing", "no_data")
DEADLINE = timedelta(hours=1)


def close_days() -> Column:
    """Return an aggregate expression that counts distinct dates with a non-null close."""
    return count_distinct(when(col("close").isNotNull(), col("date"))).alias(
        "close_days"
    )


def with_status(audit: DataFrame) -> DataFrame:
    """Derive ``status`` from ``close_days``, which is null for tickers missing from the response."""
    close_days = col("close_days")
    status = (
        when(close_days.isNull(), "missing")
        .when(close_days > 0, "ok")
        .otherwise("no_data")
    )
    return audit.withColumns(
        {"status": status, "close_days": coalesce(close_days, lit(0))}
    )


def audit_tickers(tickers: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return the ``status`` of each distinct ticker in a single list, based on the quotes received."""
    close_counts = quotes.groupBy("ticker").agg(close_days())
    return with_status(
        tickers.select("ticker").distinct().join(close_counts, "ticker", "left")
    )


def audit_downloads(
    downloads: DataFrame, frames: DataFrame, singles: DataFrame
) -> DataFrame:
    """Return the ``status`` and first request ``position`` of each distinct ticker per download."""
    return audit_quotes(downloads, explode_frame_quotes(frames, ["close"]), singles)


def audit_quotes(
    downloads: DataFrame, quotes: DataFrame, singles: DataFrame
) -> DataFrame:
    """Run the same audit as `audit_downloads` on frames already exploded into ``quotes``."""
    entries = explode_requested_entries(downloads)
    list_counts = _listed_close_days(entries.where(~col("is_single")), quotes)
    close_counts = list_counts.unionByName(
        _single_close_days(entries.where("is_single"), singles)
    )
    return with_status(close_counts).select(
        "download_id", "ticker", "position", "status", "close_days"
    )


def summarise_audit(downloads: DataFrame, audit: DataFrame) -> DataFrame:
    """Count tickers by status per download, and list ``missing`` and ``no_data`` tickers in request order.

    Each collected list is bounded by the size of its request, which already fits in a single row.
    """

    def format_ticker_list(status: str) -> Column:
        entries = collect_list(
            when(col("status") == status, struct("position", "ticker"))
        )
        return when(size(entries) > 0, array_join(sort_array(entries)["ticker"], ", "))

    counts = {
        "total": count("*"),
        **{f"{s}_count": count_if(col("status") == s) for s in STATUSES},
    }
    lists = {
        f"{status}_list": format_ticker_list(status)
        for status in ("missing", "no_data")
    }
    summary = audit.groupBy("download_id").agg(
        *(expr.alias(name) for name, expr in (counts | lists).items())
    )
    return (
        downloads.select("download_id")
        .join(summary, "download_id", "left")
        .fillna(0, list(counts))
    )


def find_dropped_tickers(downloads: DataFrame, frames: DataFrame) -> DataFrame:
    """Find tickers omitted from their latest answered download. These are likely delisted or invalid."""
    answered_downloads = downloads.where(array_size("tickers") > 1).join(
        frames.select("download_id").distinct(), "download_id"
    )
    returned_tickers = explode_frame_quotes(frames, fields=()).selectExpr(
        "download_id", "ticker", "download_id AS returned_id"
    )

    def get_tickers_with_age(requests: DataFrame) -> DataFrame:
        return get_requested_tickers(requests).withColumn(
            "age", bitwise_not("download_id")
        )

    history = with_running_totals(
        get_tickers_with_age(answered_downloads).join(
            returned_tickers.distinct(), ["download_id", "ticker"], "left"
        ),
        ["ticker"],
        ["age"],
        {"returned_since": (F.max, col("returned_id"))},
        shaped_like=get_tickers_with_age(downloads),
    )
    return (
        history.groupBy("ticker")
        .agg(
            count("*").alias("requests"),
            count_if(col("returned_id").isNull()).alias("misses"),
            count_if(col("returned_since").isNull()).alias("miss_streak"),
            F.max("returned_id").alias("last_returned_id"),
        )
        .where(col("miss_streak") > 0)
    )


def audit_timeliness(
    requests: DataFrame, responses: DataFrame, deadline: timedelta = DEADLINE
) -> DataFrame:
    """Classify each request as complete, partial or timed out, using responses within ``deadline``.

    The ``tickers`` column holds the distinct entries in ``requests``, and the tickers with a close
    in ``responses``.
    """
    requested_at = col("requested_at")
    on_time_counts = (
        salted_join(
            responses.withColumnRenamed("tickers", "closed"),
            requests,
            ["download_id"],
            ["frame_id"],
        )
        .where(col("received_at").between(requested_at, requested_at + lit(deadline)))
        .select(
            "download_id",
            "frame_id",
            explode_outer(array_intersect("closed", "tickers")).alias("ticker"),
        )
        .groupBy("download_id")
        .agg(
            count_distinct("frame_id").alias("frames"),
            count_distinct("ticker").alias("ok_tickers"),
        )
    )
    status = (
        when(col("frames") == 0, "timed_out")
        .when(col("ok_tickers") == col("requested"), "complete")
        .otherwise("partial")
    )
    return (
        requests.select(
            "download_id",
            requested_at,
            size("tickers").cast("bigint").alias("requested"),
        )
        .join(on_time_counts, "download_id", "left")
        .fillna(0, ["frames", "ok_tickers"])
        .withColumn("status", status)
    )


def _listed_close_days(entries: DataFrame, quotes: DataFrame) -> DataFrame:
    """Count close days for list requests with a union and aggregate. A join would reshuffle both sides."""
    keys = ["download_id", "ticker"]
    days = quotes.dropna(subset=keys).select(
        *keys, when(col("close").isNotNull(), col("date")).alias("day")
    )
    close_flags = days.distinct().select(
        *keys, col("day").isNotNull().cast("int").alias("close_days")
    )
    return (
        entries.select(*keys, "position")
        .unionByName(close_flags, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.min("position").alias("position"), F.sum("close_days").alias("close_days")
        )
        .where(col("position").isNotNull())
    )


def _single_close_days(entries: DataFrame, singles: DataFrame) -> DataFrame:
    """Count close days for single-ticker requests.

    A flat response contains no symbol, so its ticker is never ``missing``, even if the response is empty.
    """
    requests = entries.groupBy("download_id", "ticker").agg(
        F.min("position").alias("position")
    )
    close_counts = (
        normalize_vendor_rows(singles).groupBy("download_id").agg(close_days())
    )
    return requests.join(close_counts, "download_id", "left").fillna(0, ["close_days"])
