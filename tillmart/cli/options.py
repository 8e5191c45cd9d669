"""Shared CLI options and output helpers."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import datetime, timezone
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillmart.clock import to_utc
from tillmart.jobs.naming import DEFAULT_PREFIX, Names
from tillmart.sources.database import Database

Command = Callable[[SparkSession, Namespace], None]

MAX_DISPLAY_ROWS = 40

_LOCATION_HELP = {
    "source": "the shop tables: an export folder, or the target of an extract or a load",
    "inputs": "the folder with the offered batches and the catalogue",
    "tables": "where the loaded shop tables are kept",
    "landing": "where the raw copies are kept",
    "marts": "where the marts are published",
    "target": "where the job keeps its tables and its progress",
}


def add_command(
    subparsers: Any, name: str, handler: Command, *locations: str
) -> ArgumentParser:
    """Register a subcommand with required location options, using the handler docstring as help."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    for location in locations:
        help_text = _LOCATION_HELP[location]
        parser.add_argument(
            f"--{location}", required=True, metavar="URI", help=help_text
        )
    return parser


def add_now_option(parser: ArgumentParser) -> None:
    """Add ``--now``."""
    parser.add_argument(
        "--now",
        type=lambda text: to_utc(datetime.fromisoformat(text)),
        default=datetime.now(timezone.utc),
        metavar="TIME",
        help="the ISO time of the run, UTC unless it names a zone (default: the current time)",
    )


def add_schema_prefix_option(parser: ArgumentParser) -> None:
    """Add ``--schema-prefix``, which is parsed into ``args.names``."""
    parser.add_argument(
        "--schema-prefix",
        dest="names",
        type=Names,
        default=Names(),
        metavar="PREFIX",
        help=f"of the catalog schemas, such as PREFIX_marts (default: {DEFAULT_PREFIX})",
    )


def add_marker_option(parser: ArgumentParser, option: str, help_text: str) -> None:
    """Add an option that identifies a load completion marker by URI and run ID."""
    parser.add_argument(option, nargs=2, metavar=("URI", "RUN_ID"), help=help_text)


def add_database_options(parser: ArgumentParser) -> None:
    """Add the connection options used with ``--jdbc-url``."""
    parser.add_argument(
        "--jdbc-properties",
        type=Path,
        metavar="FILE",
        help="a local file with one NAME=VALUE per line, such as the user and the password",
    )
    parser.add_argument(
        "--connections", type=int, default=Database.connections, help="per table"
    )


def database_from_args(args: Namespace) -> Database:
    """Build a ``Database`` from the parsed JDBC options."""
    lines = (
        args.jdbc_properties.read_text().splitlines() if args.jdbc_properties else []
    )
    properties = dict(
        pair(line) for line in lines if line.strip() and not line.startswith("#")
    )
    return Database(args.jdbc_url, properties, args.connections)


def pair(text: str) -> tuple[str, str]:
    """Parse ``NAME=VALUE`` into a ``(name, value)`` tuple."""
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError("expected NAME=VALUE")
    return name.strip(), value.strip()


def show(df: DataFrame) -> None:
    """Print up to ``MAX_DISPLAY_ROWS`` rows without truncating values."""
    df.show(MAX_DISPLAY_ROWS, truncate=False)
