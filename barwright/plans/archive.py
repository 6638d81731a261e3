"""Long-term storage for raw data: a monthly archive and mergeable daily sketches."""

from calendar import monthrange
from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, year

from barwright.operators.bars import bars_by_month, with_month
from barwright.operators.files import count_records_per_file, file_date_between
from barwright.operators.market import active_tickers, build_activity_sketches
from barwright.sinks.lease import lease
from barwright.sinks.partitioned import PartitionedTable
from barwright.sources.raw import RawInput, open_raw, read_raw
from barwright.sources.schemas import (
    BIGINT,
    BINARY,
    DATE,
    INT,
    LANDED_COLUMNS,
    schema_of,
)
from barwright.sources.tables import raw_path
from barwright.workspace import new_output_path

ARCHIVE_SCHEMA = schema_of(month=DATE, date=DATE, **LANDED_COLUMNS)
SKETCH_SCHEMA = schema_of(year=INT, date=DATE, records=BIGINT, sketch=BINARY)


def archive_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the archive table: one bar per ticker and date, partitioned by month."""
    return PartitionedTable(
        spark, folder, ARCHIVE_SCHEMA, "month", sort_by=("ticker", "date")
    )


def compact_months(
    spark: SparkSession, raw: RawInput, folder: str, months: Sequence[date] = ()
) -> DataFrame:
    """Compact ``months`` (all by default) into the archive, overwriting only their partitions.

    Any date within a month selects that month. Returns input and output statistics per month.
    The daily files are left in place.
    """
    source, months = open_raw(spark, raw), sorted(
        {day.replace(day=1) for day in months}
    )
    if months:
        month_filters = (
            file_date_between(
                month, month.replace(day=monthrange(month.year, month.month)[1])
            )
            for month in months
        )
        source = source.where(reduce(or_, month_filters))
    table = archive_table(spark, folder)
    with lease(spark, folder):
        table.replace(bars_by_month(source.rows), arranged=True)

    input_stats = (
        with_month(count_records_per_file(source.arrivals).dropna(subset="date"))
        .groupBy("month")
        .agg(count("*").alias("files_in"), F.sum("records").alias("rows_in"))
    )
    output_stats = (
        table.read(months or None)
        .groupBy("month")
        .agg(
            count("*").alias("rows_out"),
            count_distinct("ticker").alias("tickers"),
            F.sum("vol").alias("total_vol"),
        )
    )
    return input_stats.join(output_stats, "month", "left").fillna(
        0, ["rows_out", "tickers"]
    )


def sketch_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the sketch table: one sketch of traded tickers per date, partitioned by year."""
    return PartitionedTable(spark, folder, SKETCH_SCHEMA, "year", sort_by=("date",))


def write_activity_sketches(spark: SparkSession, raw: RawInput, folder: str) -> None:
    """Upsert an activity sketch for each date in ``raw``, leaving other dates unchanged."""
    sketches = build_activity_sketches(read_raw(spark, raw)).withColumn(
        "year", year("date")
    )
    with lease(spark, folder):
        sketch_table(spark, folder).upsert(sketches, ["date"])


def raw_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all daily files into a monthly archive and return per-month statistics."""
    return compact_months(
        spark, raw_path(spark, data_dir), new_output_path(spark, "archive")
    )


def approx_active_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and use them to estimate the distinct tickers traded per day, month and year."""
    folder = new_output_path(spark, "activity")
    write_activity_sketches(spark, raw_path(spark, data_dir), folder)
    return active_tickers(sketch_table(spark, folder).read())
