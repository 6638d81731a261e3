"""Upsert vendor quotes to keep the bar table in sync with revisions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barwright.operators.bars import bars_by_month, with_month
from barwright.operators.history import upserted_quotes
from barwright.operators.quotes import get_valid_quotes, get_latest_quotes
from barwright.sinks.lease import lease
from barwright.sinks.partitioned import PartitionedTable
from barwright.sources.raw import RawInput, read_raw
from barwright.sources.schemas import DATE, LANDED_COLUMNS, STRING, schema_of
from barwright.sources.tables import raw_path, read_table
from barwright.workspace import new_output_path

BAR_TABLE_SCHEMA = schema_of(month=DATE, date=DATE, **LANDED_COLUMNS, action=STRING)


def bar_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the bar table, keyed by ticker and date. ``action`` is a bar's last upsert result, or ``kept`` if it had none."""
    return PartitionedTable(
        spark, folder, BAR_TABLE_SCHEMA, "month", sort_by=("ticker", "date")
    )


def load_bar_table(spark: SparkSession, raw: RawInput, folder: str) -> None:
    """Run the initial load of the table from the landed bars."""
    bars = bars_by_month(read_raw(spark, raw)).withColumn("action", lit("kept"))
    with lease(spark, folder):
        bar_table(spark, folder).replace(bars, arranged=True)


def upsert_quotes(frames: DataFrame, folder: str) -> None:
    """Upsert the latest quote per ticker and date. Month partitions without quotes are not rewritten."""
    spark = frames.sparkSession
    with lease(spark, folder):
        bar_table(spark, folder).merge(
            with_month(get_latest_quotes(get_valid_quotes(frames))), upserted_quotes
        )


def quotes_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed bars, upsert the vendor's quotes into them, and return the table."""
    folder = new_output_path(spark, "bars")
    load_bar_table(spark, raw_path(spark, data_dir), folder)
    upsert_quotes(read_table(spark, data_dir, "quote_frames"), folder)
    return bar_table(spark, folder).read().drop("month")
