"""Reports on the crawled ticker lists."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import crawls, quality
from barwright.sources.tables import read_table, read_tables


def page_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the tickers from every successfully fetched page, in document order."""
    pages = read_table(spark, data_dir, "ticker_pages").select(
        "page_id", "http_status", "html"
    )
    return crawls.page_items(pages).drop("http_status")


def contiguous_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page fetches used in each crawl's ticker list, for tracing a ticker to its source page."""
    marked_pages = crawls.mark_reachable_pages(
        read_table(spark, data_dir, "ticker_pages")
    )
    return marked_pages.where("walked").select(
        *crawls.CRAWL_KEY, "page_no", "page_id", "item_count"
    )


def scrape_ticker_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawl's ordered ticker list, up to the first page without tickers."""
    return crawls.ticker_lists(read_table(spark, data_dir, "ticker_pages"))


def crawl_stop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and why each crawl stopped, and how many tickers it left unread."""
    return crawls.summarise_crawl_stops(read_table(spark, data_dir, "ticker_pages"))


def listed_ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tickers in each crawl that have a landed close for the previous business day."""
    return quality.compute_list_coverage(
        *read_tables(spark, data_dir, "ticker_pages", "raw_bars")
    )
