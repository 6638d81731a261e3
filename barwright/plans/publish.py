"""Export the bar history to a bucket as the day files that downstream consumers expect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lag, lit

from barwright.conventions import DAY_FILE_PREFIX, RAW_PREFIX
from barwright.filesystem import join
from barwright.functions.dates import trailing_file_date, weekdays_between
from barwright.operators.bars import calendar_window, daily_bars
from barwright.sinks.landing import LandingReport, land_by_date
from barwright.sinks.lease import lease
from barwright.sources.landing import open_landing
from barwright.sources.objects import list_bucket
from barwright.sources.raw import RawInput, read_raw
from barwright.sources.tables import raw_path
from barwright.workspace import checkpoint, new_output_path


def publish_history(spark: SparkSession, raw: RawInput, folder: str) -> LandingReport:
    """Write the bars in ``raw`` to the bucket at ``folder``, one file per date under `RAW_PREFIX`.

    Each date overwrites only its own file, so an interrupted run can be completed by rerunning it. If a
    date cannot be written, the job fails after writing the remaining dates.
    """
    with lease(spark, folder):
        report = land_by_date(
            checkpoint(daily_bars(read_raw(spark, raw))),
            join(folder, RAW_PREFIX),
            day_files=True,
        )
    report.raise_on_failure()
    return report


def build_day_file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List each day file in a bucket with its record count, total volume and weekdays missing since the previous file."""
    object_key = col("object_key")
    day_files = list_bucket(spark, folder).where(
        object_key.startswith(RAW_PREFIX + DAY_FILE_PREFIX)
    )
    file_stats = (
        open_landing(spark, join(folder, RAW_PREFIX))
        .rows.groupBy(concat(lit(RAW_PREFIX), "file_name").alias("object_key"))
        .agg(count("*").alias("records"), F.sum("vol").alias("total_vol"))
    )
    weekdays_missing = coalesce(
        weekdays_between(lag("date").over(calendar_window()), col("date")), lit(0)
    )
    manifest_df = day_files.select(
        object_key, trailing_file_date(object_key).alias("date")
    ).join(file_stats, "object_key", "left")
    return manifest_df.fillna(0, "records").withColumn(
        "weekdays_missing", weekdays_missing
    )


def publish_day_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all bars to a new bucket and return its manifest."""
    folder = new_output_path(spark, "bucket")
    publish_history(spark, raw_path(spark, data_dir), folder)
    return build_day_file_manifest(spark, folder)
