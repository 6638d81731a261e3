"""Ticker list membership history as SCD Type 2 intervals, which later crawls extend, close and open."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lead, lit, max_by, row_number, when

from barwright.operators.crawls import CRAWL_KEY
from barwright.operators.skew import salted_join
from barwright.sources.schemas import BIGINT, DATE, STRING, schema_of

# An interval is open while valid_to is null. last_listed is the date of its last crawl.
MEMBERSHIP_SCHEMA = schema_of(
    base_url=STRING,
    ticker=STRING,
    valid_from=DATE,
    valid_to=DATE,
    crawls=BIGINT,
    last_listed=DATE,
)


def merge_listings(history: DataFrame, listings: DataFrame) -> DataFrame:
    """Merge all crawls in ``listings`` into the membership history in a single batch.

    Crawls dated on or before the last merged crawl of their list are ignored, so the merge is
    idempotent. The open intervals represent that last crawl; closed intervals are immutable and
    are not shuffled.
    """
    is_open = col("valid_to").isNull()
    open_intervals = history.where(is_open).select(
        "base_url",
        col("last_listed").alias("crawl_date"),
        "ticker",
        "valid_from",
        "crawls",
        lit(True).alias("old"),
    )
    new_listings = listings.select(
        *CRAWL_KEY,
        "ticker",
        col("crawl_date").alias("valid_from"),
        lit(1).alias("crawls"),
        lit(False).alias("old")
    )
    observations = open_intervals.unionByName(new_listings)
    join_keys = [*CRAWL_KEY, "old"]

    # Each list has one crawl per day and one row per ticker in it, so these window partitions are small.
    list_window = Window.partitionBy("base_url").orderBy("crawl_date")
    last_merged_date = F.max(when(col("old"), col("crawl_date"))).over(
        Window.partitionBy("base_url")
    )
    crawls = (
        observations.select(*join_keys)
        .distinct()
        .withColumn(
            "is_later", coalesce(col("crawl_date") > last_merged_date, lit(True))
        )
        .where(col("old") | col("is_later"))
        .select(
            *join_keys,
            row_number().over(list_window).alias("turn"),
            lead("crawl_date").over(list_window).alias("next")
        )
    )
    # Gaps and islands: a ticker's count of missed crawls is constant across consecutive appearances.
    missed_crawls = col("turn") - row_number().over(
        Window.partitionBy("base_url", "ticker").orderBy("turn")
    )
    intervals = (
        salted_join(observations, crawls, join_keys, ["ticker"])
        .withColumn("absences", missed_crawls)
        .groupBy("base_url", "ticker", "absences")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("next", "turn").alias("valid_to"),
            F.sum("crawls").alias("crawls"),
            F.max("crawl_date").alias("last_listed"),
        )
    )
    return history.where(~is_open).unionByName(
        intervals.select(*MEMBERSHIP_SCHEMA.names)
    )
