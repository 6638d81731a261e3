"""Reports on the files in the landing folder."""

from pyspark.sql import DataFrame, SparkSession

from barwright.operators import files
from barwright.sources.tables import read_table


def date_from_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landed file with its record count and the date parsed from its name, to detect unexpected files."""
    return files.count_records_per_file(read_table(spark, data_dir, "raw_bars"))


def recent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 60 daily files, which the next refresh will read."""
    return files.get_latest_files(read_table(spark, data_dir, "raw_bars"))


def listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the total, unexpected and selected file counts for a refresh, and the latest landed date."""
    return files.count_files(read_table(spark, data_dir, "raw_bars"))


def session_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each ingestion date, check whether a refresh that evening would have found its expected session."""
    return files.check_session_arrivals(read_table(spark, data_dir, "raw_bars"))
