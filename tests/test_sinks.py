"""Tests that writes modify only the targeted data and recover from an interruption at any point."""

import os
import time
from pathlib import Path

import pytest
from pyspark.errors import UnsupportedOperationException
from pyspark.sql.functions import col, raise_error, when

from barwright.sinks.catalog import register_table
from barwright.sinks.landing import land_by_date, landing_table
from barwright.sinks.lease import AlreadyRunningError, LeaseLostError, lease
from barwright.sinks.partitioned import PartitionedTable
from barwright.sinks.versioned import VersionedTable
from barwright.sources.schemas import (
    INT,
    LANDED_COLUMNS,
    STRING,
    MissingColumnsError,
    schema_of,
)
from tests.builders import (
    FRIDAY,
    make_bars_df,
    raw_row,
    make_price_series,
    weekdays,
    write_day_file,
)
from tests.comparison import get_parquet_mtimes, values
from tests.faults import stopped_at

SCHEMA = schema_of(part=INT, key=STRING, value=INT)


def create_df(spark, *rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_landing_existing_date_overwrites_only_its_partition(spark, folder):
    thursday = weekdays(2)[0]
    report = land_by_date(
        make_bars_df(
            spark, make_price_series("A", [1, 2]) + make_price_series("B", [3])
        ),
        folder,
    )
    assert report.written == {thursday: 1, FRIDAY: 2}
    mtimes_before = get_parquet_mtimes(f"{folder}/date={thursday}")

    land_by_date(make_bars_df(spark, make_price_series("A", [9])), folder)
    assert values(landing_table(spark, folder).read(), "date", "close") == [
        (thursday, 1.0),
        (FRIDAY, 9.0),
    ]
    assert get_parquet_mtimes(f"{folder}/date={thursday}") == mtimes_before
    assert spark.read.parquet(f"{folder}/date={FRIDAY}").columns == list(LANDED_COLUMNS)


def test_landing_writes_nothing_for_empty_input_or_missing_columns(spark, folder):
    assert land_by_date(make_bars_df(spark, []), folder).written == {}
    with pytest.raises(MissingColumnsError, match="open, vol"):
        land_by_date(make_bars_df(spark, [raw_row(FRIDAY)]).drop("vol", "open"), folder)
    assert not Path(folder).exists()


def test_landing_reports_failed_date_and_writes_remaining_dates(spark, folder):
    days = weekdays(4)
    land_by_date(make_bars_df(spark, make_price_series("A", [1, 2, 3, 4])), folder)
    failing_close = when(col("date") == days[1], raise_error("no space")).otherwise(
        col("close")
    )
    report = land_by_date(
        make_bars_df(spark, make_price_series("A", [5, 6, 7, 8])).withColumn(
            "close", failing_close
        ),
        folder,
    )
    assert (
        list(report.written) == [days[0], *days[2:]]
        and "no space" in report.failed[days[1]]
    )
    assert values(landing_table(spark, folder).read(), "close") == [2.0, 5.0, 7.0, 8.0]
    with pytest.raises(OSError, match=str(days[1])):
        report.raise_on_failure()


def test_upsert_rewrites_only_affected_partitions(spark, folder):
    table = PartitionedTable(spark, folder, SCHEMA, "part")
    table.upsert(create_df(spark, (1, "a", 1), (2, "b", 2), (2, "c", 3)), ["key"])
    mtimes_before = get_parquet_mtimes(f"{folder}/part=1")
    table.upsert(create_df(spark, (2, "b", 20), (3, "d", 40)), ["key"])
    assert values(table.read(), "value") == [1, 3, 20, 40]
    assert get_parquet_mtimes(
        f"{folder}/part=1"
    ) == mtimes_before and not get_parquet_mtimes(f"{folder}/_journal")


def test_partition_corrupted_by_interrupted_upsert_is_recovered_once(spark, folder):
    table = PartitionedTable(spark, folder, SCHEMA, "part")
    table.replace(create_df(spark, (1, "a", 1), (1, "b", 2)))
    with stopped_at(PartitionedTable, "replace"):
        table.upsert(create_df(spark, (1, "b", 20)), ["key"])
    for file in Path(folder, "part=1").glob("*.parquet"):
        file.write_bytes(b"")

    table.upsert(create_df(spark, (1, "c", 30)), ["key"])
    table.recover()
    assert values(table.read(), "value") == [1, 20, 30]


def test_append_does_not_commit_orphaned_files_from_killed_append(spark, folder):
    orphaned_file = Path(
        folder,
        "_temporary",
        "0",
        "task_202503010000_0001_m_000000",
        f"date={FRIDAY}",
        "part-0.parquet",
    )
    write_day_file(orphaned_file, [raw_row(FRIDAY)])
    landing_table(spark, folder).append(make_bars_df(spark, [raw_row(FRIDAY)]))
    assert landing_table(spark, folder).read().count() == 1


def test_versioned_table_readers_see_consistent_snapshot(spark, folder):
    table = VersionedTable(spark, folder, SCHEMA)
    assert table.read().isEmpty()
    first_path = table.publish(create_df(spark, (1, "a", 1)))
    first_version_df = table.read()
    with stopped_at(VersionedTable, "commit"):
        table.publish(create_df(spark, (1, "a", 2)))
    assert values(table.read(), "value") == [1]

    table.publish(create_df(spark, (1, "a", 3)))
    assert (values(first_version_df, "value"), values(table.read(), "value")) == (
        [1],
        [3],
    )
    assert len(table.unused_paths()) == 2 and first_path in table.unused_paths()


def test_register_table_handles_location_and_partitioning_changes(
    spark, tmp_path, table_name
):
    for value, partition_by in enumerate([(), (), ("key",), ("key",), ()]):
        df = create_df(spark, (1, "007", value), (1, f"a/b={value}", value))
        path = VersionedTable(
            spark, str(tmp_path / "it's here"), SCHEMA, partition_by
        ).publish(df)
        register_table(spark, table_name, path, SCHEMA, partition_by)
        assert values(spark.table(table_name), "key", "value") == [
            ("007", value),
            (f"a/b={value}", value),
        ]


def test_register_table_works_without_catalog_rename_support(
    spark, folder, table_name, monkeypatch
):
    original_sql = spark.sql

    def run_sql_without_rename(statement):
        if "RENAME" in statement:
            raise UnsupportedOperationException("no renaming here")
        return original_sql(statement)

    path = VersionedTable(spark, folder, SCHEMA, ("key",)).publish(
        create_df(spark, (1, "a", 1))
    )
    monkeypatch.setattr(spark, "sql", run_sql_without_rename)
    register_table(spark, table_name, path, SCHEMA, ("key",))
    assert values(spark.table(table_name), "key") == ["a"]
    assert [
        table.name for table in spark.catalog.listTables(table_name.partition(".")[0])
    ] == ["refined"]


def test_managed_table_is_never_replaced(spark, folder, table_name):
    spark.sql(f"CREATE DATABASE {table_name.partition('.')[0]}")
    spark.range(1).write.saveAsTable(table_name)
    with pytest.raises(ValueError, match="not an external table"):
        register_table(spark, table_name, folder, SCHEMA)
    assert spark.table(table_name).count() == 1


@pytest.mark.parametrize("name", ["refined", "a.b.c", "a.b; SELECT 1"])
def test_table_names_are_validated_before_use_in_sql(spark, folder, name):
    with pytest.raises(ValueError, match="database.table"):
        register_table(spark, name, folder, SCHEMA)


def test_lease_is_held_until_run_exits(spark, folder):
    with pytest.raises(ZeroDivisionError), lease(spark, folder, seconds=2):
        time.sleep(3)
        with pytest.raises(AlreadyRunningError), lease(spark, folder, seconds=2):
            pass
        raise ZeroDivisionError
    assert not os.listdir(f"{folder}/_leases")


def test_stale_lease_is_taken_over_after_expiry(spark, folder):
    stale_lease = Path(folder, "_leases", "killed")
    stale_lease.parent.mkdir(parents=True)
    stale_lease.touch()
    with lease(spark, folder, seconds=2):
        assert time.time() - stale_lease.stat().st_mtime > 2


def test_run_cannot_commit_after_losing_lease(spark, folder, table_name):
    table = VersionedTable(spark, folder, SCHEMA)
    df = create_df(spark, (1, "a", 1))
    # The outer lease is renewed so rarely that the inner run treats it as expired.
    with lease(spark, folder, seconds=1000):
        path = table.publish(df)
        with lease(spark, folder, seconds=1):
            pass
        partitioned_table = PartitionedTable(spark, f"{folder}/parts", SCHEMA, "part")
        for write in (
            table.publish,
            partitioned_table.replace,
            partitioned_table.rewrite,
            partitioned_table.append,
        ):
            with pytest.raises(LeaseLostError):
                write(df)
        with pytest.raises(LeaseLostError):
            register_table(spark, table_name, path, SCHEMA)
    assert table.current_paths() == [path]
