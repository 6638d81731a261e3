"""Shared pytest fixtures for the Spark session and test data folders."""

import os
import uuid
from pathlib import Path

import pytest

from barwright.operators.skew import MIN_SLICE_ROWS_SETTING
from barwright.session import build_session
from barwright.sources.schemas import TABLE_SCHEMAS
from tests.builders import write_table, write_wide_quotes
from tests.odd_market import generate_edge_case_tables, generate_edge_case_wide_quotes


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            # Plans too large for codegen should fail in tests rather than run slowly in production.
            "spark.sql.codegen.fallback": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def tiny_slices(spark):
    """Lower the skew threshold so that keys with a few dozen rows exercise the skew-handling paths."""
    spark.conf.set(MIN_SLICE_ROWS_SETTING, 25)
    yield
    spark.conf.unset(MIN_SLICE_ROWS_SETTING)


@pytest.fixture
def folder(tmp_path) -> str:
    """Return an output folder path that does not exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def table_name() -> str:
    """Return a qualified table name in a database that does not exist yet."""
    return f"db_{uuid.uuid4().hex}.refined"


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in generate_edge_case_tables().items():
        write_table(data_dir, name, rows)
    write_wide_quotes(data_dir, generate_edge_case_wide_quotes())
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        write_table(data_dir, name, [])
    write_wide_quotes(data_dir, generate_edge_case_wide_quotes().slice(0, 0))
    return str(data_dir)
