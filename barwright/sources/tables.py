"""Read input tables from a data directory. Each is ``<name>.parquet``: a single file or a directory of files.

A landing directory can replace ``raw_bars``: pass it as the data directory, or as a `DataFolder`'s ``raw`` path.
"""

from pyspark.sql import DataFrame, SparkSession

from barwright.filesystem import (
    Folder,
    escape_glob,
    join,
    empty_dataframe,
    read_parquet,
)
from barwright.sources.landing import is_landing_folder, open_landing, stream_landing
from barwright.sources.schemas import TABLE_SCHEMAS, require_columns


class DataFolder(str):
    """A data directory path whose raw input is stored separately at ``raw``, as a table or landing directory."""

    def __new__(cls, path: str, raw: str) -> "DataFolder":
        folder = super().__new__(cls, path)
        folder.raw = raw
        return folder


def raw_path(spark: SparkSession, data_dir: str) -> str:
    """Resolve the raw input path for a data directory."""
    if isinstance(data_dir, DataFolder):
        return data_dir.raw
    folder = Folder(spark, data_dir)
    is_landing = not folder.exists("raw_bars.parquet") and is_landing_folder(folder)
    return str(data_dir) if is_landing else table_path(data_dir, "raw_bars")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    path = _resolve_table_path(spark, data_dir, name)
    if name == "raw_bars" and is_landing_folder(Folder(spark, path)):
        return open_landing(spark, path).rows
    return read_parquet(spark, [path], TABLE_SCHEMAS[name])


def read_table_if_present(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame if it does not exist yet, as in a new installation."""
    exists = Folder(spark, _resolve_table_path(spark, data_dir, name)).exists()
    return (
        read_table(spark, data_dir, name)
        if exists
        else empty_dataframe(spark, TABLE_SCHEMAS[name])
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_with_schema_check(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read ``path`` with the schema of table ``name``, raising if a declared column is missing.

    Applying the schema without this check would silently fill missing columns with nulls.
    """
    require_columns(
        spark.read.parquet(escape_glob(path)).columns, TABLE_SCHEMAS[name].names, path
    )
    return read_parquet(spark, [path], TABLE_SCHEMAS[name])


def read_wide_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read polled watchlist quotes. Column names depend on the tickers, so the schema is merged from the files."""
    path = table_path(data_dir, "wide_quotes")
    wide_df = spark.read.option("mergeSchema", True).parquet(escape_glob(path))
    require_columns(wide_df.columns, ("poll_id", "quoted_at"), path)
    return wide_df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    path = _resolve_table_path(spark, data_dir, name)
    # Do not treat an empty table as a landing directory, since a stream cannot change its source type later.
    if name == "raw_bars" and is_landing_folder(folder := Folder(spark, path)):
        if not (path.endswith(".parquet") and folder.is_bare()):
            return stream_landing(spark, path, files_per_batch)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory; a glob pattern can also match a single file.
    parent, separator, basename = escape_glob(path.rstrip("/")).rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{basename}}}")


def _resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return (
        raw_path(spark, data_dir) if name == "raw_bars" else table_path(data_dir, name)
    )
