"""Extract metadata from a landed file: its name from the path, and its schema and row count from the footer.

The files have no date column. The date is encoded in the path, in any of these layouts::

    b3_20250228.parquet                      a single file, as written by most producers
    b3_20250228.parquet/part-0.parquet       a directory of part files with the same name
    file_name=b3_20250228.parquet/part-...   a raw table partitioned by file name
    date=2025-02-28/part-...                 a date partition written by multiple tasks

A name too long for ``file_name=`` continues in subdirectories ``file_name_1=``, ``file_name_2=`` and so on.
"""

import re
from datetime import datetime
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring,
    substring_index,
    timestamp_add,
    try_url_decode,
    unix_micros,
    when,
)

from barwright.conventions import DAY_FILE_PREFIX, DAY_FILE_SUFFIX
from barwright.functions.dates import file_date, utc_timestamp_literal
from barwright.functions.numbers import nan_to_null, whole_shares
from barwright.sources.schemas import LANDED_COLUMNS, MissingColumnsError

BY_NAME, BY_DATE = "file_name=", "date="

_MISSING_COLUMNS_MESSAGE = "lacks the columns"


class UnreadableFileError(OSError):
    """Raised when a day file is not valid Parquet or has an unsupported column type."""


def entry_uri(root_uri: str) -> Column:
    """Truncate a scanned file's URI to its top-level entry in the landing directory."""
    return substring_index(
        "_metadata.file_path", "/", root_uri.rstrip("/").count("/") + 2
    )


def relative_file_path(root_uri: str) -> Column:
    """Return a scanned file's decoded path relative to ``root_uri``."""
    depth = root_uri.rstrip("/").count("/") + 1
    return _percent_decode(
        regexp_extract("_metadata.file_path", rf"\A(?:[^/]*/){{{depth}}}(.*)", 1)
    )


def landed_name(path: Column) -> Column:
    """Derive the landed file name from a file or directory path relative to the landing directory."""
    entry = substring_index(path, "/", 1)
    name_parts = regexp_extract_all(path, lit(r"(?:\A|/)file_name(?:_\d+)?=([^/]*)"))
    return (
        when(entry.startswith(BY_NAME), _percent_decode(array_join(name_parts, "")))
        .when(entry.rlike(rf"\A{BY_DATE}\d{{4}}-\d\d-\d\d\z"), day_file_name(entry))
        .otherwise(entry)
    )


def day_file_name(entry: Column) -> Column:
    """Return the `landed_name` of an entry known to have a date. Cheap enough to evaluate per row."""
    digits = substring(replace(replace(entry, lit(DAY_FILE_SUFFIX)), lit("-")), -8, 8)
    return concat(lit(DAY_FILE_PREFIX), digits, lit(DAY_FILE_SUFFIX))


def parse_file_listing(listing: DataFrame, root_uri: str) -> DataFrame:
    """Derive each file's top-level ``entry``, name and arrival time from a Spark listing, without opening files."""
    relative_path = relative_file_path(root_uri)
    micros = unix_micros("modificationTime")
    return listing.select(
        "path",
        col("_metadata.file_path").alias("uri"),
        micros.alias("micros"),
        micros_to_timestamp(micros).alias("landed_at"),
        substring_index(relative_path, "/", 1).alias("entry"),
        landed_name(relative_path).alias("file_name"),
    ).withColumn("dated", file_date(col("file_name")).isNotNull())


def micros_to_timestamp(micros: Column) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz`` in UTC."""
    return timestamp_add(
        "MICROSECOND", micros, utc_timestamp_literal(datetime(1970, 1, 1))
    )


def in_declared_types(rows: DataFrame) -> DataFrame:
    """Normalize values to the raw schema: replace NaN prices with null and convert volume to an integer."""
    prices = {
        price: nan_to_null(col(price)) for price in ("high", "low", "open", "close")
    }
    return rows.withColumns({**prices, "vol": whole_shares(col("vol"))})


def open_parquet(uri: str) -> pq.ParquetFile:
    """Open a Parquet file with Arrow, given its Hadoop URI.

    The URI is normalized because Hadoop uses its own S3 schemes and leaves non-ASCII characters unescaped.
    """
    filesystem, path = pyarrow.fs.FileSystem.from_uri(
        quote(re.sub(r"^s3[an]:", "s3:", uri), safe=punctuation)
    )
    return pq.ParquetFile(path, filesystem=filesystem)


def inspect_footer(uri: str) -> dict:
    """Validate a Parquet footer and return ``records`` and ``fractional_volume``, or an error message in ``fault``."""
    if ":" in uri.rpartition("/")[2]:
        return {"fault": "is unreadable: Spark opens no file with a colon in its name"}
    try:
        with open_parquet(uri) as file:
            types = {field.name.lower(): field.type for field in file.schema_arrow}
            row_count = file.metadata.num_rows
    except (pa.ArrowInvalid, OSError) as error:
        return {"fault": f"is unreadable: {error}"}
    if missing := [name for name in LANDED_COLUMNS if name not in types]:
        return {"fault": f"{_MISSING_COLUMNS_MESSAGE}: {', '.join(missing)}"}
    if type_errors := [
        f"{name} is {types[name]}"
        for name in LANDED_COLUMNS
        if not _is_readable_type(name, types[name])
    ]:
        return {"fault": f"is unreadable: {', '.join(type_errors)}"}
    return {
        "fractional_volume": pa.types.is_floating(types["vol"]),
        "records": row_count,
    }


def build_file_error(path: str, reason: str) -> Exception:
    """Build the exception to raise for an invalid day file."""
    return (
        MissingColumnsError
        if reason.startswith(_MISSING_COLUMNS_MESSAGE)
        else UnreadableFileError
    )(f"{path} {reason}")


def _is_readable_type(name: str, dtype: pa.DataType) -> bool:
    if name == "ticker":
        return getattr(dtype, "value_type", dtype) in (
            pa.string(),
            pa.large_string(),
            pa.string_view(),
            pa.binary(),
        )
    return pa.types.is_floating(dtype) or (
        pa.types.is_signed_integer(dtype) and (name == "vol" or dtype.bit_width <= 32)
    )


def _percent_decode(text: Column) -> Column:
    """Decode a percent-encoded path. Plus signs are preserved, since they mean a space only in form encoding."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
