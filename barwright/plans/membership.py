"""Maintain the history of ticker list membership."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barwright.defaults import TODAY
from barwright.operators.crawls import get_listed_tickers
from barwright.operators.membership import MEMBERSHIP_SCHEMA, merge_listings
from barwright.sinks.lease import lease
from barwright.sinks.versioned import VersionedTable
from barwright.sources.tables import read_table
from barwright.workspace import checkpoint, new_output_path


def membership_table(spark: SparkSession, folder: str) -> VersionedTable:
    """Return the membership table: one row per list, ticker and interval of consecutive crawls that listed it."""
    return VersionedTable(spark, folder, MEMBERSHIP_SCHEMA)


def merge_crawls(pages: DataFrame, folder: str) -> None:
    """Merge complete crawls into the membership history, creating it if it does not exist.

    Each list's crawls must arrive in date order. Crawls dated on or before its last merged crawl are ignored.
    """
    table = membership_table(pages.sparkSession, folder)
    with lease(pages.sparkSession, folder):
        table.publish(
            merge_listings(table.read(), checkpoint(get_listed_tickers(pages)))
        )


def ticker_membership_history(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Build the membership history from crawls before ``today``, merge the remaining crawls, and return it."""
    pages = read_table(spark, data_dir, "ticker_pages")
    folder = new_output_path(spark, "membership")
    merge_crawls(pages.where(col("crawl_date") < today), folder)
    merge_crawls(pages.where(col("crawl_date") >= today), folder)
    return membership_table(spark, folder).read().drop("last_listed")
