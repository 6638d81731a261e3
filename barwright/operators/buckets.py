"""Audit the day files in each bucket using an object listing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    col,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lead,
    length,
    median,
    row_number,
    sequence,
    trunc,
    when,
)

from barwright.conventions import (
    DAY_FILE_SUFFIX,
    RAW_PREFIX,
    REFINED_PREFIX,
    REFINED_SESSIONS,
)
from barwright.functions.dates import (
    DAY_FILE_LENGTH,
    file_key,
    is_weekday,
    leading_file_date,
    trailing_file_date,
)

LATE_AFTER_HOURS = 24


def filter_day_file_objects(objects: DataFrame) -> DataFrame:
    """Keep objects prefixed by a day file key. Flag extra suffixes, such as ``.tmp``, with ``is_leftover``."""
    key = col("object_key")
    columns = {
        "date": leading_file_date(key),
        "is_leftover": length(key) > len(RAW_PREFIX) + DAY_FILE_LENGTH,
    }
    return (
        objects.where(key.startswith(RAW_PREFIX))
        .withColumns(columns)
        .where(col("date").isNotNull())
    )


def recent_files(objects: DataFrame, count: int = REFINED_SESSIONS) -> DataFrame:
    """Return the top ``count`` raw Parquet keys per bucket by descending key, including undated files.

    Spark applies the limit in each task before the shuffle, so this scales to large buckets.
    """
    key = col("object_key")
    candidates = objects.where(
        key.startswith(RAW_PREFIX) & key.endswith(DAY_FILE_SUFFIX)
    )
    file_counts = candidates.groupBy("bucket_name").agg(
        F.count("*").alias("files_found")
    )
    return (
        candidates.withColumn(
            "position",
            row_number().over(Window.partitionBy("bucket_name").orderBy(key.desc())),
        )
        .where(col("position") <= count)
        .join(file_counts, "bucket_name")
        .select(
            "bucket_name",
            "position",
            key,
            trailing_file_date(key).alias("date"),
            "files_found",
        )
    )


def landed_range(objects: DataFrame) -> DataFrame:
    """Return raw object counts and the earliest and latest file dates per bucket."""
    is_raw = col("object_key").startswith(RAW_PREFIX)
    return (
        objects.withColumn("date", when(is_raw, trailing_file_date(col("object_key"))))
        .groupBy("bucket_name")
        .agg(
            count_if(is_raw).alias("raw_objects"),
            F.count("date").alias("dated_files"),
            count_distinct("date").alias("landed_dates"),
            F.min("date").alias("first_date"),
            F.max("date").alias("latest_date"),
        )
    )


def missing_sessions(objects: DataFrame) -> DataFrame:
    """Find missing weekdays between each bucket's day files. A date missing from all buckets is a holiday."""
    dated_objects = filter_day_file_objects(objects).select(
        "bucket_name", "date", "is_leftover"
    )
    files = dated_objects.where(~col("is_leftover"))
    gaps = (
        files.withColumn(
            "next_date",
            lead("date").over(Window.partitionBy("bucket_name").orderBy("date")),
        )
        .where(datediff("next_date", "date") > 1)
        .select(
            "bucket_name",
            explode(sequence(date_add("date", 1), date_sub("next_date", 1))).alias(
                "date"
            ),
        )
        .where(is_weekday(col("date")))
    )
    # Safe to broadcast: one row per date.
    bucket_counts = broadcast(
        files.groupBy("date").agg(F.count("*").alias("buckets_with_file"))
    )
    leftovers = (
        dated_objects.where("is_leftover")
        .distinct()
        .withColumnRenamed("is_leftover", "has_leftover")
    )
    return (
        gaps.join(bucket_counts, "date", "left")
        .join(leftovers, ["bucket_name", "date"], "left")
        .fillna({"buckets_with_file": 0, "has_leftover": False})
    )


def landing_delays(objects: DataFrame) -> DataFrame:
    """Summarise landing delays per bucket and month, in hours since the end of each file's date.

    Keys are unique within a bucket, so each exact median covers at most 31 values.
    """
    delay = col("modified_at") - date_add("date", 1).cast("timestamp_ntz")
    return (
        filter_day_file_objects(objects)
        .where(~col("is_leftover"))
        .withColumn("hours", delay.cast("decimal(20, 6)").cast("double") / 3600)
        .groupBy("bucket_name", trunc("date", "month").alias("month"))
        .agg(
            F.count("*").alias("files"),
            count_if(col("hours") >= LATE_AFTER_HOURS).alias("late_files"),
            count_if(col("size_bytes") == 0).alias("empty_files"),
            median("hours").alias("median_delay_hours"),
            F.max("hours").alias("max_delay_hours"),
        )
    )


def find_misplaced_files(objects: DataFrame) -> DataFrame:
    """Find objects that end in a day file name but have an unexpected key, per bucket and date.

    They are redundant if the expected file exists. Otherwise ``fills_hole`` is true, since moving
    one to the expected key would fill the gap.
    """
    key = col("object_key")
    is_misplaced = key != file_key(col("date"))
    return (
        objects.withColumn("date", trailing_file_date(key))
        .dropna(subset="date")
        .groupBy("bucket_name", "date")
        .agg(
            count_if(is_misplaced).alias("misplaced"),
            F.min(when(is_misplaced, key)).alias("first_key"),
            bool_and(is_misplaced).alias("fills_hole"),
        )
        .where(col("misplaced") > 0)
    )


def refresh_lags(objects: DataFrame) -> DataFrame:
    """Report each bucket's last refined table refresh and the day files that have landed since."""
    refined_at = when(col("object_key").startswith(REFINED_PREFIX), col("modified_at"))
    refreshes = objects.groupBy("bucket_name").agg(
        F.max(refined_at).alias("refreshed_at")
    )
    # A bucket has one day file per date.
    files = (
        filter_day_file_objects(objects)
        .where(~col("is_leftover"))
        .select("bucket_name", "date", "modified_at")
    )
    pending_date = when(
        col("refreshed_at").isNull() | (col("modified_at") > col("refreshed_at")),
        col("date"),
    )
    status = when(col("refreshed_at").isNull(), "never_refreshed").when(
        col("pending_files") > 0, "behind"
    )
    return (
        refreshes.join(files, "bucket_name", "left")
        .groupBy("bucket_name", "refreshed_at")
        .agg(
            F.count(pending_date).alias("pending_files"),
            F.min(pending_date).alias("oldest_pending"),
        )
        .withColumn("status", status.otherwise("current"))
    )
