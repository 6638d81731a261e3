"""Declared input schemas. Timestamps are in UTC and stored without a time zone."""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
BINARY = BinaryType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


# A bar's OHLCV fields, and the six columns of a landed file.
BAR_VALUES = {
    "high": DOUBLE,
    "low": DOUBLE,
    "open": DOUBLE,
    "close": DOUBLE,
    "vol": BIGINT,
}
LANDED_COLUMNS = {"ticker": STRING, **BAR_VALUES}

# The landed columns plus ingestion metadata: write order, source file and arrival time.
RAW_COLUMNS = {
    "row_id": BIGINT,
    "file_name": STRING,
    "landed_at": TIMESTAMP,
    **LANDED_COLUMNS,
}

# Fields the vendor reports for each symbol and trading session.
QUOTE_FIELDS = dict.fromkeys(
    ("open", "high", "low", "close", "adj_close", "volume"), DOUBLE
)

TABLE_SCHEMAS = {
    "raw_bars": schema_of(**RAW_COLUMNS),
    "ticker_pages": schema_of(
        page_id=BIGINT,
        base_url=STRING,
        crawl_date=DATE,
        page_no=INT,
        http_status=INT,
        html=STRING,
    ),
    "downloads": schema_of(
        download_id=BIGINT, requested_at=TIMESTAMP, tickers=ArrayType(STRING)
    ),
    "quote_frames": schema_of(
        frame_id=BIGINT,
        download_id=BIGINT,
        received_at=TIMESTAMP,
        quoted_at=TIMESTAMP,
        quotes=ArrayType(schema_of(symbol=STRING, **QUOTE_FIELDS)),
    ),
    "single_quotes": schema_of(download_id=BIGINT, quoted_at=TIMESTAMP, **QUOTE_FIELDS),
    "store_objects": schema_of(
        bucket_name=STRING, object_key=STRING, size_bytes=BIGINT, modified_at=TIMESTAMP
    ),
    "schedule_firings": schema_of(
        firing_id=BIGINT, bucket_name=STRING, job_name=STRING, fired_at=TIMESTAMP
    ),
    "refresh_runs": schema_of(
        run_id=BIGINT, bucket_name=STRING, started_at=TIMESTAMP, ended_at=TIMESTAMP
    ),
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    actual: Iterable[str], required: Iterable[str], source_name: str
) -> None:
    """Raise `MissingColumnsError` listing any required columns that are missing from ``actual``."""
    names = {name.lower() for name in actual}
    missing = [name for name in required if name not in names]
    if missing:
        raise MissingColumnsError(
            f"{source_name} lacks the columns: {', '.join(missing)}"
        )
