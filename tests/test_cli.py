"""Tests for CLI job dispatch and the exit codes reported to a scheduler."""

import inspect
import re

import pytest

from barwright import cli
from barwright.sinks.lease import lease
from tests.builders import FRIDAY, make_price_series, write_table
from tests.comparison import values

COMMANDS = re.findall(r"^    ([a-z-]+)", cli.build_parser().format_help(), re.MULTILINE)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a CLI runner that uses the test Spark session and returns the exit code and captured output."""
    monkeypatch.setattr(cli, "build_session", lambda _: spark)

    def run_command(*args):
        exit_code = cli.main([str(arg) for arg in args])
        return exit_code, "".join(capsys.readouterr())

    return run_command


@pytest.mark.parametrize("command", COMMANDS)
def test_cli_options_match_job_signature(command, capsys):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args([command])
    required = capsys.readouterr().err.rpartition("required: ")[2].strip().split(", ")
    job_name = "stream_bar_dedup" if command == "stream" else "rows_per_date"
    argv = [
        f"{option}=x" if option.startswith("--") else job_name for option in required
    ]
    args = vars(cli.build_parser().parse_args([command, *argv]))
    job = args.pop("job")
    inspect.signature(job).bind(
        None, **{key: args[key] for key in args.keys() - {"cores", "conf", "show"}}
    )


def test_refreshed_table_can_be_served_by_later_session(
    spark, run, tmp_path, folder, table_name
):
    raw_path = write_table(tmp_path, "raw_bars", make_price_series("A", [10, 11]))
    exit_code, output = run(
        "refresh",
        "--raw",
        raw_path,
        "--out",
        folder,
        "--table",
        table_name,
        "--layout",
        "sorted",
    )
    assert exit_code == 0 and "2 of 2 files" in output
    spark.sql(f"DROP TABLE {table_name}")
    exit_code, output = run("serve", "--out", folder, "--table", table_name, "A")
    assert exit_code == 0 and "10.525" in output


def test_exit_codes_distinguish_skip_locked_output_and_error(
    spark, run, tmp_path, folder
):
    raw_path = write_table(tmp_path, "raw_bars", make_price_series("A", [10]))
    exit_code, output = run(
        "gate",
        "--raw",
        raw_path,
        "--out",
        folder,
        "--fired-at",
        "2025-03-05T06:00-03:00",
    )
    assert exit_code == 0 and "b3_20250304.parquet has not landed" in output
    with lease(spark, folder):
        assert run("refresh", "--raw", raw_path, "--out", folder)[0] == cli.EXIT_BUSY
    assert run("refresh", "--raw", tmp_path / "mistyped", "--out", folder)[0] == 1
    assert run("serve", "--out", folder, "A")[0] == 1


def test_report_can_be_saved(spark, run, tmp_path, folder):
    write_table(tmp_path, "raw_bars", make_price_series("A", [10]))
    assert run("report", "rows_per_date", "--data", tmp_path, "--save", folder) == (
        0,
        "",
    )
    assert values(spark.read.parquet(folder), "date", "records") == [(FRIDAY, 1)]


def test_bucket_report_reads_listing_of_published_bucket(run, tmp_path, folder):
    raw_path = write_table(tmp_path, "raw_bars", make_price_series("A", [10, 11]))
    assert run("publish", "--raw", raw_path, "--out", folder)[0] == 0
    assert (
        run("list-bucket", folder, "--save", tmp_path / "store_objects.parquet")[0] == 0
    )
    exit_code, output = run("report", "latest_landed_date", "--data", tmp_path)
    assert exit_code == 0 and str(FRIDAY) in output
