"""Command-line interface for scheduled and manual runs. Exits with 1 if a data test fails."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillmart.cli import batch, queries, streams
from tillmart.quality.suite import DataTestsFailed
from tillmart.session import Scratch, build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    parser = argparse.ArgumentParser(
        prog="tillmart", description="Data marts for an online shop."
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for command_module in (batch, streams, queries):
        command_module.add_commands(subparsers)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillmart").setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        with Scratch(spark, "command") as scratch, scratch.taking_all_work():
            args.run(spark, args)
    except DataTestsFailed as exc:
        print(exc, file=sys.stderr)
        return 1
    return 0
