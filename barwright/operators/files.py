"""Parse session dates from raw file names and select the files a job needs to read.

File names are parsed after grouping, so these operators read one column and shuffle one row per
file. Results collected to the driver have at most one row per calendar day.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
)

from barwright.conventions import REFINED_SESSIONS
from barwright.functions.dates import (
    date_literal,
    file_date,
    file_name,
    previous_business_day,
)

# Maximum number of undated (stray) files to look up by name.
MAX_NAMED_STRAYS = 1000


def with_session_date(raw: DataFrame) -> DataFrame:
    """Add the session ``date`` parsed from the file name, or null if it cannot be parsed."""
    # The generator ensures each name is parsed once. With a plain column, Spark would inline the
    # parsing into every date filter and push it down to the scan, below any aggregate.
    return raw.withColumn("date", explode(array(file_date(col("file_name")))))


def filter_dated_rows(raw: DataFrame) -> DataFrame:
    """Add the ``date`` parsed from the file name and drop rows without one."""
    return with_session_date(raw).dropna(subset="date")


def landed_dates(raw: DataFrame) -> DataFrame:
    """Return the distinct session dates in the raw rows."""
    return filter_dated_rows(raw.select("file_name").distinct()).select("date")


def file_date_between(first: date, last: date) -> Column:
    """Build a predicate for files in an inclusive date range. Names sort by date, which allows pushdown."""
    return col("file_name").between(
        file_name(date_literal(first)), file_name(date_literal(last))
    )


def filter_to_date_range(raw: DataFrame, other: DataFrame, day: Column) -> DataFrame:
    """Filter raw rows to the date range of ``other``, so the scan can skip files outside it."""
    first, last = other.agg(F.min(day), F.max(day)).first()
    return raw.where(file_date_between(first or date.max, last or date.min))


def count_records_per_file(raw: DataFrame) -> DataFrame:
    """Return each file's ``date`` and number of ``records``. The date is null for undated (*stray*) files.

    ``raw`` may also be a file listing with pre-aggregated counts in a ``records`` column.
    """
    record_count = F.sum("records") if "records" in raw.columns else count("*")
    return with_session_date(
        raw.groupBy("file_name").agg(record_count.alias("records"))
    ).select("file_name", "date", "records")


def get_latest_files(raw: DataFrame, sessions: int = REFINED_SESSIONS) -> DataFrame:
    """Return record counts for the latest ``sessions`` day files, newest first."""
    return (
        count_records_per_file(raw)
        .dropna(subset="date")
        .orderBy(desc("date"))
        .limit(sessions)
    )


def count_files(raw: DataFrame, sessions: int = REFINED_SESSIONS) -> DataFrame:
    """Return one row with the latest date and the counts of files found, undated and selected for refresh."""
    return count_records_per_file(raw).agg(
        count("*").alias("files_found"),
        count_if(col("date").isNull()).alias("stray_files"),
        least(count("date"), lit(sessions)).alias("files_selected"),
        F.max("date").alias("latest_date"),
    )


def check_session_arrivals(raw: DataFrame) -> DataFrame:
    """Check whether the previous business day's data had arrived by the end of each landing date."""
    arrivals = with_session_date(
        raw.select(
            "file_name", col("landed_at").cast("date").alias("landed_on")
        ).distinct()
    )
    first_arrivals = arrivals.groupBy(col("date").alias("expected_date")).agg(
        F.min("landed_on").alias("arrived_on")
    )
    is_present = coalesce(col("arrived_on") <= col("landed_on"), lit(False))
    return (
        arrivals.select(
            "landed_on", previous_business_day(col("landed_on")).alias("expected_date")
        )
        .distinct()
        .join(first_arrivals, "expected_date", "left")
        .select("landed_on", "expected_date", "arrived_on", is_present.alias("present"))
    )


@dataclass(frozen=True)
class FileSelection:
    """The ``dates`` and total ``row_count`` of the latest day files selected from a raw input.

    ``stray_names`` is None if there are too many undated files to list.
    """

    dates: list[date]
    row_count: int
    files_found: int
    stray_names: list[str] | None

    def __repr__(self) -> str:
        return f"<{len(self.dates)} of {self.files_found} files, with {self.row_count} rows>"

    def is_selected(self) -> Column:
        """Return a predicate matching all selected files and no older ones. Undated files may also match."""
        return (
            file_date_between(self.dates[0], self.dates[-1])
            if self.dates
            else lit(False)
        )

    def is_stray(self) -> Column:
        """Return a predicate matching undated files. If their names are known, the scan can skip other files."""
        name = col("file_name")
        return (
            file_date(name).isNull()
            if self.stray_names is None
            else name.isin(self.stray_names)
        )


def select_files(raw: DataFrame, sessions: int = REFINED_SESSIONS) -> FileSelection:
    """Select the latest ``sessions`` day files. Undated files do not count towards the limit."""
    file_stats = count_records_per_file(raw)
    is_undated = col("date").isNull()
    files = (
        file_stats.where(~is_undated)
        .union(file_stats.where(is_undated).limit(MAX_NAMED_STRAYS + 1))
        .collect()
    )
    latest_files = sorted(
        (file for file in files if file.date), key=lambda file: file.date, reverse=True
    )[:sessions]
    undated_names = sorted(file.file_name for file in files if not file.date)
    is_complete = len(undated_names) <= MAX_NAMED_STRAYS
    return FileSelection(
        dates=sorted(file.date for file in latest_files),
        row_count=sum(file.records for file in latest_files),
        files_found=len(files) if is_complete else file_stats.count(),
        stray_names=undated_names if is_complete else None,
    )
