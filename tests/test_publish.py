"""Tests for publishing the history as day files visible to the bucket reports."""

from pathlib import Path

import pytest

from barwright.conventions import RAW_PREFIX
from barwright.filesystem import Folder
from barwright.operators.buckets import landed_range
from barwright.plans.publish import build_day_file_manifest, publish_history
from barwright.sources.objects import list_bucket
from barwright.sources.schemas import LANDED_COLUMNS, TABLE_SCHEMAS
from tests.builders import (
    FRIDAY,
    make_day_file_name,
    make_raw_df,
    raw_row,
    make_price_series,
    weekdays,
)
from tests.comparison import get_parquet_mtimes, values
from tests.faults import stopped_at


def test_publish_writes_one_file_per_date_and_overwrites_only_that_file(spark, folder):
    earlier_date = weekdays(8)[0]
    publish_history(
        spark,
        make_raw_df(
            spark, [raw_row(earlier_date), raw_row(FRIDAY, "A"), raw_row(FRIDAY, "B")]
        ),
        folder,
    )
    mtimes_before = get_parquet_mtimes(folder)
    assert sorted(mtimes_before) == [
        RAW_PREFIX + make_day_file_name(earlier_date),
        RAW_PREFIX + make_day_file_name(FRIDAY),
    ]
    assert spark.read.parquet(f"{folder}/{min(mtimes_before)}").columns == list(
        LANDED_COLUMNS
    )

    publish_history(spark, make_raw_df(spark, [raw_row(FRIDAY, vol=None)]), folder)
    assert (
        get_parquet_mtimes(folder).keys() == mtimes_before.keys()
        and get_parquet_mtimes(folder)[min(mtimes_before)]
        == mtimes_before[min(mtimes_before)]
    )
    manifest = values(
        build_day_file_manifest(spark, folder),
        "date",
        "records",
        "total_vol",
        "weekdays_missing",
    )
    assert manifest == [(earlier_date, 1, 100, 0), (FRIDAY, 1, None, 6)]

    objects_df = list_bucket(spark, folder, "bars")
    assert (
        objects_df.schema.simpleString()
        == TABLE_SCHEMAS["store_objects"].simpleString()
    )
    assert values(
        landed_range(objects_df), "bucket_name", "raw_objects", "latest_date"
    ) == [("bars", 2, FRIDAY)]


def test_interrupted_publish_exposes_no_files_and_failed_date_does_not_block_others(
    spark, folder
):
    raw_df = make_raw_df(spark, make_price_series("A", [1, 2, 3]))
    days = weekdays(3)
    with stopped_at(Folder, "rename_all"):
        publish_history(spark, raw_df, folder)
    assert not get_parquet_mtimes(folder)

    conflicting_dir = Path(folder, RAW_PREFIX, make_day_file_name(days[1]))
    conflicting_dir.mkdir()
    with pytest.raises(OSError, match=str(days[1])):
        publish_history(spark, raw_df, folder)
    assert values(build_day_file_manifest(spark, folder), "date") == [days[0], days[2]]

    conflicting_dir.rmdir()
    publish_history(spark, raw_df, folder)
    assert values(build_day_file_manifest(spark, folder), "date", "records") == [
        (day, 1) for day in days
    ]
