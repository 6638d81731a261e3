"""Read a job's raw input from a landing directory, a table or an existing DataFrame."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from barwright.filesystem import Folder
from barwright.sources.landing import Landed, is_landing_folder, open_landing
from barwright.sources.schemas import RAW_COLUMNS, require_columns
from barwright.sources.tables import read_with_schema_check

# A path to a landing directory or raw table, or data that is already loaded.
RawInput = str | DataFrame | Landed


def open_raw(
    spark: SparkSession,
    raw: RawInput,
    sessions: int | None = None,
    until: datetime | None = None,
) -> Landed:
    """Read the raw rows that landed by ``until``, using the declared schema. Raise if a column is missing.

    Set ``sessions`` to read only that many of the latest dates from a landing directory, without opening older files.
    """
    if isinstance(raw, DataFrame):
        require_columns(raw.columns, RAW_COLUMNS, "The raw input")
        raw = Landed.from_rows(raw.select(*RAW_COLUMNS))
    elif not isinstance(raw, Landed):
        folder = Folder(spark, raw)
        if not folder.exists():
            raise FileNotFoundError(f"The raw input {raw} does not exist")
        if is_landing_folder(folder):
            return open_landing(spark, raw, sessions, until)
        raw = Landed.from_rows(read_with_schema_check(spark, raw, "raw_bars"))
    return raw.until(until) if until else raw


def read_raw(spark: SparkSession, raw: RawInput) -> DataFrame:
    """Return only the rows from `open_raw`, for jobs that do not need file selection."""
    return open_raw(spark, raw).rows
