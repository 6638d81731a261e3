"""Write bars to the landing folder as Parquet, partitioned by date."""

import logging
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barwright.conventions import DAY_FILE_PREFIX, DAY_FILE_SUFFIX
from barwright.filesystem import Folder, join
from barwright.functions.dates import date_literal
from barwright.session import get_shuffle_partitions
from barwright.sinks.lease import renew_leases
from barwright.sinks.partitioned import PartitionedTable
from barwright.sources.schemas import DATE, LANDED_COLUMNS, require_columns, schema_of

log = logging.getLogger(__name__)

LANDING_SCHEMA = schema_of(date=DATE, **LANDED_COLUMNS)

_STAGING_FOLDER = "_staging"


@dataclass
class LandingReport:
    """Record counts for the dates that were written and error messages for those that failed."""

    written: dict[date, int] = field(default_factory=dict)
    failed: dict[date, str] = field(default_factory=dict)

    def raise_on_failure(self) -> None:
        """Raise `OSError` if any date failed. The successful dates are already written."""
        if self.failed:
            raise OSError(f"Could not land {', '.join(map(str, self.failed))}")


def landing_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the landing table in ``folder``, partitioned by date with the six landed columns in the data files."""
    return PartitionedTable(spark, folder, LANDING_SCHEMA, "date", sort_by=("ticker",))


def land_by_date(
    bars: DataFrame, folder: str, day_files: bool = False
) -> LandingReport:
    """Write ``bars``, overwriting the dates they contain and leaving all other dates unchanged.

    Each date is a partition folder that any number of tasks can write to. With ``day_files``, each date
    is instead a single file named by date, as external consumers and the bucket reports expect.

    Nothing is written if a column is missing or the input is empty. All dates are written in one batch.
    On failure, the batch is recursively bisected to isolate the failing dates, so the rest are still written.
    """
    require_columns(bars.columns, LANDING_SCHEMA.names, "The input to land")
    table = landing_table(bars.sparkSession, folder)
    overwrite = (
        partial(_replace_day_files, folder=folder) if day_files else table.replace
    )
    row_counts = dict(bars.groupBy("date").count().collect())
    if None in row_counts:
        raise ValueError(f"{row_counts[None]} rows to land have no date")
    report = LandingReport()

    def write_batch(days: list[date]) -> None:
        in_date_range = col("date").between(
            date_literal(days[0]), date_literal(days[-1])
        )
        try:
            overwrite(bars.where(in_date_range).to(LANDING_SCHEMA))
        except (PySparkException, Py4JJavaError, OSError) as error:
            if len(days) > 1:
                write_batch(days[: len(days) // 2])
                write_batch(days[len(days) // 2 :])
            else:
                report.failed[days[0]] = str(error)
                log.error("Could not land %s: %s", days[0], error)
        else:
            for day in days:
                report.written[day] = row_counts[day]
                log.info("Landed %s with %d records", day, row_counts[day])

    if row_counts:
        write_batch(sorted(row_counts))
    return report


def _replace_day_files(bars: DataFrame, folder: str) -> None:
    """Write one file per date to a staging folder, then rename the completed files into place."""
    spark = bars.sparkSession
    root = Folder(spark, folder)
    staging = Folder(spark, join(folder, _STAGING_FOLDER)).new_entry()
    try:
        sorted_bars = bars.repartition(
            get_shuffle_partitions(spark), "date"
        ).sortWithinPartitions("date", "ticker")
        sorted_bars.write.option("maxRecordsPerFile", 0).partitionBy("date").parquet(
            staging.path
        )
        part_files = root.names(join(_STAGING_FOLDER, staging.name, "date=*", "part-*"))
        date_by_file = {
            path: path.split("/")[-2].removeprefix("date=").replace("-", "")
            for path in part_files
        }
        renew_leases()
        root.rename_all(
            {
                path: f"{DAY_FILE_PREFIX}{day}{DAY_FILE_SUFFIX}"
                for path, day in date_by_file.items()
            }
        )
    finally:
        staging.delete()
