"""CLI commands to list and run predefined queries and to run ad hoc SQL against the marts."""

from __future__ import annotations

import inspect
from argparse import Namespace
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillmart.cdc import queries as cdc
from tillmart.cli.options import add_now_option, add_command, show
from tillmart.clock import REPORTING_TIME_SETTING
from tillmart.jobs import queries as jobs
from tillmart.jobs.build import register_marts
from tillmart.learning import queries as learning
from tillmart.loading import queries as loading
from tillmart.plans import queries as plans
from tillmart.quality import queries as quality
from tillmart.reports import queries as reports
from tillmart.session import preferred_settings
from tillmart.streaming import queries as streaming

_OUTPUT_HELP = "a new folder for the result, as Parquet"


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in (plans, loading, jobs, quality, cdc, streaming, reports, learning)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def add_commands(subparsers: Any) -> None:
    """Register the ``queries``, ``query`` and ``sql`` commands."""
    add_command(subparsers, "queries", _list)
    parser = add_command(subparsers, "query", _query, "source")
    parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    parser.add_argument("--output", metavar="URI", help=_OUTPUT_HELP)
    add_now_option(parser)

    parser = add_command(subparsers, "sql", _sql, "marts")
    parser.add_argument("statement")
    parser.add_argument("--output", metavar="URI", help=_OUTPUT_HELP)


def _list(spark: SparkSession, args: Namespace) -> None:
    """List the predefined queries."""
    for name, function in discover_queries().items():
        print(f"{name:33} {inspect.getdoc(function).splitlines()[0]}")


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query and print a preview or write the full result."""
    with preferred_settings(spark, {REPORTING_TIME_SETTING: args.now.isoformat()}):
        result_df = discover_queries()[args.name](spark, args.source)
    _write_or_show(result_df, args.output)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL against the published marts and print a preview or write the full result."""
    register_marts(spark, args.marts)
    _write_or_show(spark.sql(args.statement), args.output)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        show(df)
