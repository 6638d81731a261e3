"""Trading date helpers for day file names, business days and download windows."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_add,
    date_format,
    date_sub,
    datediff,
    floor,
    least,
    lit,
    octet_length,
    right,
    when,
)

from barwright.conventions import (
    DAY_FILE_PREFIX,
    DAY_FILE_SUFFIX,
    FALLBACK_DAYS,
    MAX_CATCH_UP_DAYS,
    RAW_PREFIX,
)

DAY_FILE_LENGTH = len(f"{DAY_FILE_PREFIX}yyyyMMdd{DAY_FILE_SUFFIX}")

_MONDAY, _FRIDAY, _SUNDAY = 0, 4, 6


def file_date(name: Column) -> Column:
    """Parse the date from an exact day file name. Return null for other names and invalid dates."""
    start = len(DAY_FILE_PREFIX) + 1
    year = name.substr(start, 4)
    month = name.substr(start + 4, 2)
    day = name.substr(start + 6, 2)
    has_affixes = name.startswith(DAY_FILE_PREFIX) & name.endswith(DAY_FILE_SUFFIX)
    # This runs for every raw row, so the cast validates the digits instead of a regex. Its only
    # false positives are the year 0000 and a single-digit day followed by whitespace or "T".
    is_well_formed = ~name.startswith(f"{DAY_FILE_PREFIX}0000") & name.substr(
        start + 7, 1
    ).between("0", "9")
    is_day_file = (octet_length(name) == DAY_FILE_LENGTH) & has_affixes & is_well_formed
    return when(is_day_file, concat_ws("-", year, month, day).try_cast("date"))


def trailing_file_date(key: Column) -> Column:
    """Parse the date from an object key that ends with a day file name, ignoring any prefix."""
    return file_date(right(key, lit(DAY_FILE_LENGTH)))


def leading_file_date(key: Column) -> Column:
    """Parse the date from an object key that starts with a day file key, ignoring any suffix."""
    return when(
        key.startswith(RAW_PREFIX),
        file_date(key.substr(len(RAW_PREFIX) + 1, DAY_FILE_LENGTH)),
    )


def file_name(day: Column) -> Column:
    """Build the day file name for a trading date."""
    return concat(
        lit(DAY_FILE_PREFIX), date_format(day, "yyyyMMdd"), lit(DAY_FILE_SUFFIX)
    )


def file_key(day: Column) -> Column:
    """Build the day file object key for a trading date."""
    return concat(lit(RAW_PREFIX), file_name(day))


def date_literal(day: date | None) -> Column:
    """Build a date literal. ``F.lit`` fails on years before 1000, which a mistyped file name can produce."""
    return lit(day and day.isoformat()).cast("date")


def utc_timestamp_literal(timestamp: datetime) -> Column:
    """Build a UTC ``timestamp_ntz`` literal to match stored timestamps, regardless of the session time zone."""
    return lit(to_naive_utc(timestamp).isoformat()).cast("timestamp_ntz")


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be in UTC already."""
    offset = timestamp.utcoffset()
    return timestamp if offset is None else (timestamp - offset).replace(tzinfo=None)


def is_weekday(day: Column) -> Column:
    """Check whether a date falls on Monday to Friday."""
    return F.weekday(day) <= _FRIDAY


def weekdays_between(start: Column, end: Column) -> Column:
    """Count the weekdays between two dates, excluding both endpoints."""

    def count_weekdays_before(day: Column) -> Column:
        # date.min is a Monday.
        return floor(datediff(day, date_literal(date.min)) / 7) * 5 + least(
            F.weekday(day), lit(5)
        )

    return (
        count_weekdays_before(end) - count_weekdays_before(date_add(start, 1))
    ).cast("int")


def previous_business_day(day: Column) -> Column:
    """Return the last weekday before ``day``. Does not account for holidays."""
    weekday = F.weekday(day)
    return date_sub(
        day, when(weekday == _MONDAY, 3).when(weekday == _SUNDAY, 2).otherwise(1)
    )


def fetch_window(
    latest_date: Column, today: Column, fallback_days: int = FALLBACK_DAYS
) -> dict[str, Column]:
    """Compute the ``status``, ``start_date`` and ``end_date`` of the next download after ``latest_date``.

    The window runs from the day after the latest landed date through yesterday. If no data has landed
    (``bootstrap``) or the gap is too long (``capped``), it starts ``fallback_days`` before yesterday instead.
    """
    end = date_sub(today, 1)
    days_missing = datediff(end, latest_date)
    status = (
        when(latest_date.isNull(), "bootstrap")
        .when(days_missing <= 0, "up_to_date")
        .when(days_missing - 1 > MAX_CATCH_UP_DAYS, "capped")
        .otherwise("incremental")
    )
    start = when(status == "incremental", date_add(latest_date, 1)).when(
        status != "up_to_date", date_sub(end, fallback_days)
    )
    return {"status": status, "start_date": start, "end_date": end}
