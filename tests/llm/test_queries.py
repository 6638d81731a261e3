"""Tests for the corpus queries: DuckDB parity, empty tables, shuffle output loss and the CLI."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barwright.llm import __main__ as command_line
from barwright.llm import queries
from barwright.llm.tables import REQUIRED_COLUMNS
from barwright.statements import get_duckdb_statement
from tests.comparison import assert_same_rows, run_duckdb_statement

QUERIES = [getattr(queries, name) for name in queries.__all__]


def write_derived_tables(sample_dir: str, folder: Path, transform) -> str:
    for name in REQUIRED_COLUMNS:
        pq.write_table(
            transform(pq.read_table(Path(sample_dir, f"{name}.parquet"))),
            folder / f"{name}.parquet",
        )
    return str(folder)


def with_nulls_and_copies(table: pa.Table) -> pa.Table:
    """Repeat the first 40 rows three times with new IDs, setting the other columns to null in every seventh row."""
    indices = pa.array([None if i % 7 == 0 else i % 40 for i in range(120)])
    return table.take(indices).set_column(0, table.field(0), pa.array(range(120)))


@pytest.mark.parametrize(
    "query", [query for query in QUERIES if get_duckdb_statement(query)]
)
def test_query_matches_duckdb(spark, sample_dir, tmp_path, query):
    for data_dir in (
        sample_dir,
        write_derived_tables(sample_dir, tmp_path, with_nulls_and_copies),
    ):
        assert_same_rows(
            query(spark, data_dir),
            run_duckdb_statement(get_duckdb_statement(query), data_dir),
        )


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_on_empty_tables(spark, sample_dir, tmp_path, query):
    assert (
        query(
            spark,
            write_derived_tables(sample_dir, tmp_path, lambda table: table.slice(0, 0)),
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "query",
    [queries.repeated_bytes, queries.repeated_sentences, queries.near_duplicates],
)
def test_result_is_unchanged_after_partial_shuffle_output_loss(
    spark, sample_dir, query
):
    result_df = query(spark, sample_dir)
    expected = sorted(result_df.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    shuffle_statuses = spark_env.mapOutputTracker().shuffleStatuses().values().toList()
    for status in map(shuffle_statuses.apply, range(shuffle_statuses.size())):
        for map_index in range(0, len(status.mapStatuses()), 2):
            status.removeMapOutput(
                map_index, spark_env.blockManager().shuffleServerId()
            )
    assert sorted(result_df.collect()) == expected


def test_cli_saves_query_result(spark, sample_dir, folder, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda _: spark)
    command_line.main(["benchmark_overlap", "--data", sample_dir, "--save", folder])
    assert_same_rows(
        spark.read.parquet(folder), queries.benchmark_overlap(spark, sample_dir)
    )
