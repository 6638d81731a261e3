"""Command-line interface that runs a corpus query on a data directory and writes the result as Parquet."""

import argparse
from collections.abc import Sequence

from barwright.llm import queries
from barwright.session import build_session, build_local_settings


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        "barwright.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument("query", choices=queries.__all__)
    parser.add_argument("--data", required=True, help="the folder of the input tables")
    parser.add_argument("--save", required=True, help="a new folder for the result")
    parser.add_argument(
        "--cores", type=int, help="run on this machine, with so many cores"
    )
    arguments = parser.parse_args(argv)
    spark = build_session(
        build_local_settings(arguments.cores) if arguments.cores else {}
    )
    getattr(queries, arguments.query)(spark, arguments.data).write.parquet(
        arguments.save
    )


if __name__ == "__main__":
    main()
