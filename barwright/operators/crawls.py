"""Extract ticker lists from crawled pages. A *crawl* is one list (``base_url``) on one ``crawl_date``."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from barwright.functions.markup import extract_list_items
from barwright.functions.symbols import is_non_empty
from barwright.operators.skew import with_running_totals

CRAWL_KEY = ("base_url", "crawl_date")
HTTP_OK = 200


def parse_pages(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with parsed ``items``, which is null if the fetch failed or has no list table.

    This is the only step that runs Python on every row. It runs before any grouping, so that
    shuffles move short ticker lists instead of full pages.
    """
    schema = StructType(
        [*pages.drop("html").schema, StructField("items", ArrayType(StringType()))]
    )
    masked_pages = pages.withColumn(
        "html", when(col("http_status") == HTTP_OK, col("html"))
    )
    return _repartition_small_input(masked_pages).mapInArrow(_parse_batches, schema)


def page_items(pages: DataFrame) -> DataFrame:
    """Explode each successful fetch into one row per ticker, with its 1-based ``position`` on the page."""
    items = parse_pages(pages).select(
        "*", posexplode("items").alias("position", "ticker")
    )
    return items.withColumn("position", col("position") + 1).drop("items")


def get_listed_tickers(pages: DataFrame) -> DataFrame:
    """Return the distinct, non-empty tickers across each crawl's successful fetches."""
    return (
        page_items(pages)
        .where(is_non_empty(col("ticker")))
        .select(*CRAWL_KEY, "ticker")
        .distinct()
    )


def mark_reachable_pages(pages: DataFrame) -> DataFrame:
    """Return the latest fetch of each page, flagged ``walked`` if reachable by paginating from page 1.

    Pagination stops at the first missing or empty page. A page is therefore reachable when the
    running count of non-empty pages, ``filled_so_far``, equals its page number.
    """
    numbered_pages = pages.where(col("page_no") >= 1)
    latest_fetches = (
        parse_pages(numbered_pages)
        .groupBy(*CRAWL_KEY, "page_no")
        .agg(
            max_by(struct("page_id", "http_status", "items"), "page_id").alias("fetch")
        )
        .select(*CRAWL_KEY, "page_no", "fetch.*")
        .withColumn("item_count", coalesce(array_size("items"), lit(0)))
    )
    totals = {
        "filled_so_far": (F.sum, (col("item_count") > 0).cast("bigint")),
        "items_so_far": (F.sum, col("item_count").cast("bigint")),
    }
    pages_with_totals = with_running_totals(
        latest_fetches, CRAWL_KEY, ["page_no"], totals, shaped_like=numbered_pages
    )
    return pages_with_totals.withColumn(
        "walked", col("filled_so_far") == col("page_no")
    )


def ticker_lists(pages: DataFrame) -> DataFrame:
    """Number each crawl's reachable tickers in pagination order, including duplicates and empty values."""
    position = col("items_so_far") - col("item_count") + col("index") + 1
    return (
        mark_reachable_pages(pages)
        .where("walked")
        .select("*", posexplode("items").alias("index", "ticker"))
        .select(*CRAWL_KEY, position.cast("int").alias("position"), "page_no", "ticker")
    )


def summarise_crawl_stops(pages: DataFrame) -> DataFrame:
    """Report where and why each crawl's pagination stopped, with item counts before and after that page."""
    is_reachable = col("walked")
    item_count = col("item_count")
    is_stop_page = (item_count == 0) & (col("filled_so_far") == col("page_no") - 1)
    reason = (
        when(~col("http_status").eqNullSafe(HTTP_OK), "http_error")
        .when(col("items").isNull(), "no_table")
        .otherwise("no_items")
    )
    # Retain crawls that only have pages numbered below 1, which pagination never visits.
    out_of_range_pages = pages.where(col("page_no") < 1).select(*CRAWL_KEY)
    return (
        mark_reachable_pages(pages)
        .unionByName(out_of_range_pages, allowMissingColumns=True)
        .groupBy(*CRAWL_KEY)
        .agg(
            (count_if(is_reachable) + 1).cast("int").alias("stop_page"),
            coalesce(F.max(when(is_stop_page, reason)), lit("absent")).alias(
                "stop_reason"
            ),
            F.sum(when(is_reachable, item_count).otherwise(0)).alias("items_walked"),
            F.sum(when(~is_reachable, item_count).otherwise(0)).alias("items_lost"),
        )
    )


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items = [
            extract_list_items(html.as_py()) if html.is_valid else None
            for html in batch["html"]
        ]
        yield batch.drop_columns("html").append_column(
            "items", pa.array(items, pa.list_(pa.string()))
        )


def _repartition_small_input(pages: DataFrame) -> DataFrame:
    """Repartition small batch inputs to use all cores. Large and streaming inputs are unchanged.

    HTML compresses well, so a single input split can contain a lot of parsing work.
    """
    parallelism = pages.sparkSession.sparkContext.defaultParallelism
    if pages.isStreaming or pages.rdd.getNumPartitions() >= parallelism:
        return pages
    return pages.repartition(parallelism, "page_id")
