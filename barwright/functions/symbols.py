"""Normalize tickers and map them to vendor symbols and partition values."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    nullif,
    octet_length,
    regexp_count,
    sha2,
    translate,
    trim,
    when,
)

from barwright.conventions import VENDOR_SUFFIX

# File names are limited to 255 bytes. Spark percent-encodes each of these characters as three bytes,
# and reads the Hive default partition value back as null.
_MAX_PARTITION_VALUE_BYTES = 255 - len("ticker=")
PARTITION_ESCAPE_PATTERN = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

HASHED_TICKER_PREFIX = "~sha256-"


def is_non_empty(text: Column) -> Column:
    """Check whether a string is neither null nor empty. The result is never null."""
    return text.isNotNull() & (text != "")


def vendor_symbol(ticker: Column) -> Column:
    """Build the vendor symbol by appending the exchange suffix to a ticker."""
    return concat(ticker, lit(VENDOR_SUFFIX))


def symbol_ticker(symbol: Column) -> Column:
    """Invert `vendor_symbol` by stripping the exchange suffix. Return null if the suffix is missing."""
    return when(
        symbol.endswith(VENDOR_SUFFIX),
        left(symbol, length(symbol) - len(VENDOR_SUFFIX)),
    )


def plain_ticker(spelling: Column) -> Column:
    """Trim a ticker, uppercase its ASCII letters and strip the exchange suffix. Return null if that leaves it empty."""
    normalized = translate(trim(spelling), ascii_lowercase, ascii_uppercase)
    return nullif(coalesce(symbol_ticker(normalized), normalized), lit(""))


def fits_folder_name(ticker: Column) -> Column:
    """Check whether a ticker can be used as a partition value without hashing."""
    num_bytes = octet_length(ticker)
    num_escapes = regexp_count(ticker, lit(PARTITION_ESCAPE_PATTERN))
    within_limit = (num_bytes <= _MAX_PARTITION_VALUE_BYTES // 3) | (
        num_bytes + 2 * num_escapes <= _MAX_PARTITION_VALUE_BYTES
    )
    return (
        within_limit
        & ~ticker.contains("\0")
        & (ticker != _HIVE_DEFAULT_PARTITION)
        & ~ticker.startswith(HASHED_TICKER_PREFIX)
    )


def ticker_partition_value(ticker: Column) -> Column:
    """Return the ticker if it is a valid partition value, otherwise its prefixed SHA-256 hash."""
    return when(fits_folder_name(ticker), ticker).otherwise(
        concat(lit(HASHED_TICKER_PREFIX), sha2(ticker, 256))
    )
