"""Streaming jobs that process crawled ticker listing pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from barwright.filesystem import join
from barwright.functions.symbols import is_non_empty
from barwright.operators.crawls import page_items
from barwright.sinks.partitioned import PartitionedTable
from barwright.sources.schemas import BIGINT, DATE, INT, STRING, schema_of
from barwright.sources.tables import stream_table
from barwright.streaming.runner import process_available, ticker_shard
from barwright.workspace import new_output_path

_REGISTRY_SCHEMA = schema_of(
    shard=INT, ticker=STRING, first_seen=DATE, last_seen=DATE, sightings=BIGINT
)


def stream_ticker_sightings(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update and return each ticker's first-seen date, last-seen date and occurrence count across all listings.

    Spark's state store holds the running totals, and each micro-batch upserts only the tickers it contains.
    """
    folder = folder or new_output_path(spark, "sightings")
    table = PartitionedTable(
        spark, join(folder, "table"), _REGISTRY_SCHEMA, "shard", sort_by=("ticker",)
    )
    totals = (
        page_items(stream_table(spark, data_dir, "ticker_pages", files_per_batch))
        .where(is_non_empty(col("ticker")))
        .groupBy("ticker")
        .agg(
            F.min("crawl_date").alias("first_seen"),
            F.max("crawl_date").alias("last_seen"),
            count("*").alias("sightings"),
        )
        .withColumn("shard", ticker_shard())
    )
    process_available(
        totals, folder, lambda batch_df, _: table.upsert(batch_df, ["ticker"]), "update"
    )
    return table.read().drop("shard")
