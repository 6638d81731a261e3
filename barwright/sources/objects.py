"""List a bucket's objects using the ``store_objects`` schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros

from barwright.filesystem import Folder, escape_glob, empty_dataframe
from barwright.session import limit_listing_tasks
from barwright.sources.day_files import relative_file_path, micros_to_timestamp
from barwright.sources.schemas import TABLE_SCHEMAS


def list_bucket(
    spark: SparkSession, bucket_path: str, bucket_name: str | None = None
) -> DataFrame:
    """List the objects under ``bucket_path``, for use by the gate check, fetch plan and bucket reports.

    ``bucket_name`` defaults to the last path segment. Like all Spark file listings, this excludes
    empty objects and those whose names start with a dot or an underscore.
    """
    root = Folder(spark, bucket_path)
    if not root.exists():
        return empty_dataframe(spark, TABLE_SCHEMAS["store_objects"])
    limit_listing_tasks(spark)
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(escape_glob(bucket_path))
    )
    return listing.select(
        lit(bucket_name or root.uri().rstrip("/").rpartition("/")[2]).alias(
            "bucket_name"
        ),
        relative_file_path(root.uri()).alias("object_key"),
        col("length").alias("size_bytes"),
        micros_to_timestamp(unix_micros("modificationTime")).alias("modified_at"),
    )
