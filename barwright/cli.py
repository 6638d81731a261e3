"""Command-line interface with one subcommand per job, for scheduled or manual runs.

Only this module reads the system clock. Jobs take the run date as an argument, so any run can be replayed.
"""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barwright import models, reports, streaming
from barwright.conventions import FALLBACK_DAYS, REFINED_SESSIONS, REFINED_TABLE
from barwright.plans import (
    archive,
    backfill,
    cleanup,
    cycle,
    gate,
    ingest,
    membership,
    merge,
    publish,
    refresh,
    upsert,
    validation,
)
from barwright.session import build_session, build_local_settings
from barwright.sinks.lease import AlreadyRunningError
from barwright.sinks.refined import Layout
from barwright.sources.day_files import UnreadableFileError
from barwright.sources.objects import list_bucket
from barwright.sources.schemas import MissingColumnsError
from barwright.sources.tables import DataFolder, read_table

# Exit code when another run holds the output lease (EX_TEMPFAIL). Schedulers treat it as retryable.
EXIT_BUSY = 75

REPORTS = {
    name: getattr(package, name)
    for package in (reports, models)
    for name in package.__all__
}
STREAMS = {name: getattr(streaming, name) for name in streaming.__all__}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code. A skipped refresh counts as success."""
    arguments = vars(build_parser().parse_args(argv))
    job, cores, spark_conf, show_limit = (
        arguments.pop(name) for name in ("job", "cores", "conf", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("barwright").setLevel(logging.INFO)
    spark = build_session(
        (build_local_settings(cores) if cores else {}) | dict(spark_conf)
    )
    try:
        result = job(spark, **arguments)
    except (
        AlreadyRunningError,
        FileNotFoundError,
        MissingColumnsError,
        UnreadableFileError,
    ) as error:
        print(f"barwright: {error}", file=sys.stderr)
        return EXIT_BUSY if isinstance(error, AlreadyRunningError) else 1
    if isinstance(result, DataFrame):
        result.show(show_limit, truncate=False)
    elif result is not None:
        print(result)
    return 0


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand option's ``dest`` matches a parameter of its job."""
    parser = argparse.ArgumentParser(
        "barwright", description="Collect, land, refine and analyse daily bars."
    )
    parser.add_argument(
        "--cores", type=int, help="run on this machine, with so many cores"
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting, as key=value",
    )
    parser.add_argument(
        "--show", type=int, default=20, help="rows of a result to print (default: 20)"
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    options = _build_option_specs(datetime.now(UTC))

    def add_command(
        name: str, job: Callable, summary: str, flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for flag in flags.split():
            subparser.add_argument(flag, **options[flag])
        return subparser

    ingest_flags = "--data --out --today --fallback-days --day-files"
    add_command(
        "day", cycle.run_day, "ingest, then refresh", f"{ingest_flags} --table --layout"
    )
    add_command(
        "ingest",
        _run_ingest,
        "land the missing days",
        f"{ingest_flags} --distinct-tickers",
    )
    add_command(
        "refresh",
        refresh.refresh_refined,
        "rebuild the refined table",
        "--raw --out --table --sessions --layout",
    )
    add_command(
        "gate",
        gate.run_scheduled_refresh,
        "refresh if the day is in",
        "--raw --out --fired-at --table --layout",
    )
    add_command(
        "lookback",
        refresh.refresh_with_lookback,
        "refresh with warmed-up frames",
        "--raw --out --sessions",
    )
    add_command(
        "serve",
        _get_ticker_history,
        "look a ticker up in a refined table",
        "--out --table",
    ).add_argument("ticker")
    add_command(
        "expired",
        _run_cleanup,
        "list the replaced versions of a refined table",
        "--out --table --keep",
    )
    add_command(
        "publish",
        publish.publish_history,
        "write the bars into a bucket as day files",
        "--raw --out",
    )
    add_command(
        "list-bucket", _list_bucket, "list a bucket as store_objects", "--save"
    ).add_argument("bucket")
    add_command(
        "validate",
        validation.validate_rows,
        "accept or quarantine every landed row",
        "--raw --out",
    )
    add_command(
        "backfill", backfill.backfill_history, "refine the whole history", "--raw --out"
    )
    add_command(
        "merge",
        merge.merge_into_history,
        "merge new rows into a refined history",
        "--raw --out",
    )
    add_command(
        "compact",
        archive.compact_months,
        "archive day files by month",
        "--raw --out --month",
    )
    add_command(
        "fill-gaps",
        _fill_gaps,
        "add the quotes that never landed",
        "--data --raw --out",
    )
    add_command(
        "load-bars",
        upsert.load_bar_table,
        "start a bar table from landed rows",
        "--raw --out",
    )
    add_command(
        "upsert", _upsert, "put the newest quotes into a bar table", "--data --out"
    )
    add_command(
        "membership",
        _merge_membership,
        "merge crawls into the history of the lists",
        "--data --out --since",
    )
    stream = add_command(
        "stream",
        _run_stream,
        "take in the files that are new to a stream",
        "--out --files-per-batch",
    )
    report = add_command("report", _report, "print or save a report", "--save")
    for subparser, names in ((stream, STREAMS), (report, REPORTS)):
        subparser.add_argument(
            "name", choices=names, metavar="name", help=", ".join(names)
        )
        for flag in ("--data", "--raw"):
            subparser.add_argument(flag, **options[flag] | {"required": False})
    return parser


def _build_option_specs(now: datetime) -> dict[str, dict]:
    date_spec = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    return {
        "--data": {
            "dest": "data_dir",
            "required": True,
            "help": "the folder of the input tables",
        },
        "--raw": {
            "required": True,
            "help": "a folder of day files, or a table of raw rows",
        },
        "--out": {
            "dest": "folder",
            "required": True,
            "help": "the job's folder; give the same one every time",
        },
        "--today": {
            **date_spec,
            "default": now.date(),
            "help": "the day to run for (default: today in UTC)",
        },
        "--fired-at": {
            "type": datetime.fromisoformat,
            "default": now,
            "help": "later rows are unseen (default: now)",
        },
        "--fallback-days": {
            "type": int,
            "default": FALLBACK_DAYS,
            "help": "how far back a first load reaches",
        },
        "--table": {
            "default": REFINED_TABLE,
            "help": f"the name in the catalog (default: {REFINED_TABLE})",
        },
        "--sessions": {
            "type": int,
            "default": REFINED_SESSIONS,
            "help": "how many day files to refine",
        },
        "--layout": {
            "type": Layout,
            "choices": list(Layout),
            "default": Layout.BY_TICKER,
        },
        "--day-files": {
            "action": "store_true",
            "help": "land each date as one file b3_yyyyMMdd.parquet",
        },
        "--distinct-tickers": {
            "action": "store_true",
            "help": "land a ticker once, however often it is listed",
        },
        "--keep": {
            "type": int,
            "default": 1,
            "help": "how many replaced versions to keep (default: 1)",
        },
        "--month": {
            **date_spec,
            "dest": "months",
            "action": "append",
            "default": [],
            "help": "any day of it (default: all)",
        },
        "--since": {
            **date_spec,
            "default": date.min,
            "help": "leave earlier crawls unread",
        },
        "--files-per-batch": {
            "type": int,
            "help": "the most files in one batch (default: all)",
        },
        "--save": {"help": "write Parquet to this new folder instead of printing"},
    }


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _run_ingest(spark: SparkSession, **arguments) -> DataFrame | None:
    """Run ingestion, print its report and return the statuses of tickers with no data."""
    report = ingest.ingest_day(spark, **arguments)
    print(report)
    return (
        None
        if report.statuses is None
        else report.statuses.where(col("status") != "ok")
    )


def _run_cleanup(spark: SparkSession, folder: str, table: str, keep: int) -> str:
    return "\n".join(cleanup.vacuum_refined(spark, folder, table, keep).left)


def _list_bucket(
    spark: SparkSession, bucket: str, save: str | None
) -> DataFrame | None:
    return _save_or_return(list_bucket(spark, bucket), save)


def _get_ticker_history(
    spark: SparkSession, folder: str, table: str, ticker: str
) -> DataFrame:
    if not refresh.ensure_refined_registered(spark, folder, table):
        raise FileNotFoundError(f"No refined table has been published in {folder}")
    return refresh.query_ticker_history(spark, ticker, table)


def _fill_gaps(spark: SparkSession, data_dir: str, raw: str, folder: str) -> DataFrame:
    return ingest.fill_gaps(
        spark, raw, read_table(spark, data_dir, "quote_frames"), folder
    )


def _upsert(spark: SparkSession, data_dir: str, folder: str) -> None:
    upsert.upsert_quotes(read_table(spark, data_dir, "quote_frames"), folder)


def _merge_membership(
    spark: SparkSession, data_dir: str, folder: str, since: date
) -> None:
    pages_df = read_table(spark, data_dir, "ticker_pages")
    membership.merge_crawls(
        pages_df.where(col("crawl_date") >= since.isoformat()), folder
    )


def _run_stream(
    spark: SparkSession, name: str, data_dir: str | None, raw: str | None, **arguments
) -> None:
    STREAMS[name](spark, _resolve_input_dir(data_dir, raw), **arguments)


def _report(
    spark: SparkSession,
    name: str,
    data_dir: str | None,
    raw: str | None,
    save: str | None,
) -> DataFrame | None:
    return _save_or_return(
        REPORTS[name](spark, _resolve_input_dir(data_dir, raw)), save
    )


def _resolve_input_dir(data_dir: str | None, raw: str | None) -> str:
    if not (data_dir or raw):
        raise FileNotFoundError("No input was named: give --data, --raw or both")
    return DataFolder(data_dir or raw, raw) if raw else data_dir


def _save_or_return(rows: DataFrame, save: str | None) -> DataFrame | None:
    return rows.write.parquet(save) if save else rows
