"""Read a landing directory, in any of the layouts described in `day_files`, as a single raw table."""

import logging
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    struct,
    when,
)

from barwright.conventions import DAY_FILE_PREFIX, DAY_FILE_SUFFIX
from barwright.filesystem import (
    Folder,
    escape_glob,
    join,
    empty_dataframe,
    read_parquet,
)
from barwright.functions.dates import file_date, utc_timestamp_literal
from barwright.session import limit_listing_tasks
from barwright.sources.day_files import (
    BY_DATE,
    BY_NAME,
    day_file_name,
    parse_file_listing,
    entry_uri,
    build_file_error,
    in_declared_types,
    inspect_footer,
    landed_name,
    micros_to_timestamp,
    open_parquet,
)
from barwright.sources.schemas import (
    BIGINT,
    DOUBLE,
    LANDED_COLUMNS,
    RAW_COLUMNS,
    TABLE_SCHEMAS,
    schema_of,
)
from barwright.workspace import MAX_BROADCAST_ROWS, checkpoint

log = logging.getLogger(__name__)

DAY_FILE_PATTERN = f"{DAY_FILE_PREFIX}*{DAY_FILE_SUFFIX}"

_LISTING_COLUMNS = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FOOTER_SCHEMA = pa.schema(
    {"fault": pa.string(), "fractional_volume": pa.bool_(), "records": pa.int64()}
)


@dataclass(frozen=True)
class Landed:
    """Raw ``rows`` and their ``arrivals`` metadata: ``file_name``, ``landed_at`` and the number of ``records``.

    For a directory, arrivals come from the file listing, so a job can select files without scanning rows.
    """

    rows: DataFrame
    arrivals: DataFrame

    @classmethod
    def from_rows(cls, rows: DataFrame) -> "Landed":
        """Wrap raw rows that have no file listing, treating each row as a separate arrival."""
        return cls(
            rows,
            rows.select(
                "file_name", "landed_at", lit(1).cast("bigint").alias("records")
            ),
        )

    def where(self, condition: Column) -> "Landed":
        """Filter rows and arrivals by a condition on ``file_name`` and ``landed_at``."""
        return Landed(self.rows.where(condition), self.arrivals.where(condition))

    def until(self, cutoff: datetime) -> "Landed":
        """Keep data that landed at or before ``cutoff``. Naive datetimes are treated as UTC."""
        return self.where(col("landed_at") <= utc_timestamp_literal(cutoff))

    def union(self, other: "Landed") -> "Landed":
        """Union the rows and arrivals with those of ``other``."""
        return Landed(
            self.rows.unionByName(other.rows), self.arrivals.unionByName(other.arrivals)
        )


def is_landing_folder(folder: Folder) -> bool:
    """Return whether a directory contains day files in any supported layout, or has no data yet."""
    return (
        folder.holds(f"{{{DAY_FILE_PATTERN},{BY_NAME}*,{BY_DATE}*}}")
        or folder.is_bare()
    )


def open_landing(
    spark: SparkSession,
    folder: str,
    sessions: int | None = None,
    until: datetime | None = None,
) -> Landed:
    """Read the ``.parquet`` files that landed at or before ``until``, using the ``raw_bars`` schema.

    If ``sessions`` is set, only that many of the latest dates are selected, based on file names. Older entries
    are neither listed recursively nor opened, and appear only in the arrivals, with zero records.

    Producers store volume as a double whenever it has missing values, and a single Parquet scan cannot
    read both types. Executors therefore inspect the footers first, and each type is scanned separately. A day
    file that is unreadable or missing a column fails the read; an invalid undated file is skipped with a warning.
    """
    root = Folder(spark, folder)
    entries = _list_entries(spark, root)
    selected = _select_entries(
        spark, root, entries.select("entry", "date").collect(), sessions, until
    )
    landed = (
        _read_entries(spark, root, selected)
        if selected
        else Landed.from_rows(empty_dataframe(spark, TABLE_SCHEMAS["raw_bars"]))
    )
    if sessions:
        skipped_df = entries.where(~col("entry").isin(selected)).select(
            "file_name", "landed_at", lit(0)
        )
        landed = Landed(landed.rows, landed.arrivals.union(skipped_df))
    return landed.until(until) if until else landed


def stream_landing(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the rows that `open_landing` reads. As with any file source, each path is processed once.

    A stream cannot plan its scans from the footers, so each task reads its files with their stored types.
    Row IDs start at the file's modification time, so a day's part files with the same time have no defined order.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(_LISTING_COLUMNS)
        .option("recursiveFileLookup", True)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = parse_file_listing(
        reader.load(escape_glob(folder)), Folder(spark, folder).uri()
    )
    files = files.where(col("file_name").endswith(DAY_FILE_SUFFIX))
    rows = files.mapInArrow(
        _read_file_rows, schema_of(**RAW_COLUMNS, fractional_vol=DOUBLE)
    )
    normalized_df = rows.withColumn(
        "vol", coalesce("vol", col("fractional_vol").try_cast("bigint"))
    )
    return in_declared_types(normalized_df).select(*RAW_COLUMNS)


def _list_entries(spark: SparkSession, root: Folder) -> DataFrame:
    """List the directory's top-level entries with the file name and date derived from each."""
    mtimes = {
        name: round(mtime * 1e6)
        for name, mtime in root.entries().items()
        if not name.startswith(("_", "."))
    }
    table = pa.table(
        {
            "entry": pa.array(list(mtimes), pa.string()),
            "micros": pa.array(mtimes.values(), pa.int64()),
        }
    )
    name = landed_name(col("entry"))
    landed_at = micros_to_timestamp(col("micros"))
    entries_df = spark.createDataFrame(table).withColumns(
        {"file_name": name, "landed_at": landed_at}
    )
    return entries_df.withColumn("date", file_date(col("file_name")))


def _select_entries(
    spark: SparkSession,
    root: Folder,
    entries: list[Row],
    sessions: int | None,
    until: datetime | None,
) -> list[str]:
    """Select undated entries and the latest ``sessions`` dates. A date counts if a file landed by ``until``."""
    older_dates = (
        sorted({entry.date for entry in entries if entry.date}, reverse=True)
        if sessions
        else []
    )
    sessions_needed = sessions
    while sessions_needed and sessions_needed < len(older_dates):
        candidate_dates, older_dates = (
            set(older_dates[:sessions_needed]),
            older_dates[sessions_needed:],
        )
        files = _list_files(
            spark,
            root,
            [entry.entry for entry in entries if entry.date in candidate_dates],
        )
        eligible_files = (
            files.where(col("landed_at") <= utc_timestamp_literal(until))
            if until
            else files
        )
        sessions_needed -= eligible_files.select("file_name").distinct().count()
    skipped_dates = set() if sessions_needed else set(older_dates)
    return [entry.entry for entry in entries if entry.date not in skipped_dates]


def _list_files(spark: SparkSession, root: Folder, entries: list[str]) -> DataFrame:
    limit_listing_tasks(spark)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return parse_file_listing(
        reader.load([escape_glob(join(root.path, entry)) for entry in entries]),
        root.uri(),
    )


def _read_entries(spark: SparkSession, root: Folder, chosen: list[str]) -> Landed:
    """Read the selected entries, collecting only one row per entry to the driver.

    Each entry is passed to Spark as a single path unless its files differ in volume type or readability.
    """
    listing = _list_files(spark, root, chosen)
    metadata_schema = f"{listing.schema.toDDL()}, fault string, fractional_volume boolean, records bigint"
    entry_window = Window.partitionBy("entry").orderBy("micros", "path")
    type_code = coalesce(col("fractional_volume").cast("int"), lit(-1))
    window_columns = {
        "offset": F.sum("records").over(entry_window) - col("records"),
        "mixed": F.min(type_code).over(Window.partitionBy("entry"))
        < F.max(type_code).over(Window.partitionBy("entry")),
    }
    files = checkpoint(
        listing.mapInArrow(_with_footer_metadata, metadata_schema).withColumns(
            window_columns
        )
    )
    entries = _collect_readable_entries(files)
    if not entries:
        return Landed.from_rows(empty_dataframe(spark, TABLE_SCHEMAS["raw_bars"]))

    first_ids = pa.table(
        {
            "entry": [entry.entry for entry in entries],
            "first_id": list(_generate_first_row_ids(entries)),
        }
    )
    files = files.dropna(subset="records")
    lookup = files.join(spark.createDataFrame(first_ids), "entry")
    lookup = lookup.select(
        "uri",
        "file_name",
        "landed_at",
        (col("first_id") + col("offset")).alias("first_id"),
    )
    if sum(entry.files for entry in entries) <= MAX_BROADCAST_ROWS:
        lookup = broadcast(lookup)

    path_groups, scans = defaultdict(list), []
    for entry in entries:
        for path, is_fractional in entry.parts or [
            (join(root.path, entry.entry), entry.fractional_volume)
        ]:
            path_groups[entry.dated, DOUBLE if is_fractional else BIGINT].append(path)
    for (is_dated, volume_type), paths in path_groups.items():
        schema = schema_of(**LANDED_COLUMNS | {"vol": volume_type})
        source_df = read_parquet(spark, paths, schema, recursiveFileLookup="true")
        path_columns = entry_uri(root.uri()).alias("entry"), col(
            "_metadata.file_path"
        ).alias("uri")
        rows = source_df.select("*", *path_columns, "_metadata.row_index").join(
            lookup, "uri"
        )
        # Deriving the name from the scan's own metadata lets Spark prune files when filtering on it.
        name = day_file_name(col("entry")) if is_dated else col("file_name")
        scans.append(
            rows.withColumns(
                {"file_name": name, "row_id": col("first_id") + col("row_index")}
            )
        )
    rows = reduce(DataFrame.unionByName, map(in_declared_types, scans)).select(
        *RAW_COLUMNS
    )
    return Landed(rows, files.select("file_name", "landed_at", "records"))


def _collect_readable_entries(files: DataFrame) -> list[Row]:
    """Collect the entries with at least one readable file, oldest first. Raise if a dated file is invalid."""
    is_readable = col("records").isNotNull()
    entries = files.groupBy("entry").agg(
        *(F.max(name).alias(name) for name in ("dated", "micros", "fractional_volume")),
        F.sum("records").alias("records"),
        count("records").alias("files"),
        F.min(when(col("fault").isNotNull(), struct("path", "fault"))).alias("faulty"),
        collect_list(
            when(col("mixed") & is_readable, struct("path", "fractional_volume"))
        ).alias("parts"),
    )
    entries = sorted(entries.collect(), key=lambda entry: (entry.micros, entry.entry))
    for entry in entries:
        if entry.faulty and entry.dated:
            raise build_file_error(*entry.faulty)
        if entry.faulty:
            log.warning("Skipping the stray file %s, which %s", *entry.faulty)
    return [entry for entry in entries if entry.files]


def _generate_first_row_ids(entries: list[Row]) -> Iterator[int]:
    """Yield each entry's first row ID, based on its modification time in nanoseconds.

    Files have no row IDs of their own. Using the time makes a redelivered day sort after the one it replaced.
    """
    next_id = 0
    for entry in entries:
        first_id = max(next_id, entry.micros * 1000)
        yield first_id
        next_id = first_id + entry.records


def _with_footer_metadata(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        files = zip(batch["uri"].to_pylist(), batch["file_name"].to_pylist())
        metadata = [
            inspect_footer(uri) if name.endswith(DAY_FILE_SUFFIX) else {}
            for uri, name in files
        ]
        footers = pa.RecordBatch.from_pylist(metadata, _FOOTER_SCHEMA)
        yield pa.record_batch(
            [*batch.columns, *footers.columns],
            names=[*batch.schema.names, *footers.schema.names],
        )


def _read_file_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in (file for batch in batches for file in batch.to_pylist()):
        footer = inspect_footer(file["uri"])
        if "fault" in footer:
            if file["dated"]:
                raise build_file_error(file["path"], footer["fault"])
            continue
        with open_parquet(file["uri"]) as parquet:
            next_id = file["micros"] * 1000
            for rows in parquet.iter_batches():
                rows, row_count = rows.rename_columns(
                    [name.lower() for name in rows.schema.names]
                ), len(rows)
                is_fractional, nulls = footer["fractional_volume"], pa.nulls(row_count)
                yield pa.record_batch(
                    {
                        "row_id": np.arange(next_id, next_id := next_id + row_count),
                        **{
                            name: pa.repeat(file[name], row_count)
                            for name in ("file_name", "landed_at")
                        },
                        "ticker": rows["ticker"].cast(pa.string()),
                        **{
                            price: rows[price].cast(pa.float64())
                            for price in ("high", "low", "open", "close")
                        },
                        "vol": (nulls if is_fractional else rows["vol"]).cast(
                            pa.int64()
                        ),
                        "fractional_vol": (
                            rows["vol"] if is_fractional else nulls
                        ).cast(pa.float64()),
                    }
                )
