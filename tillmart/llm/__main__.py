"""Run one corpus operator on a directory of tables and write the result."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillmart.llm import queries
from tillmart.llm.packing import assemble_sequences, pack_documents
from tillmart.llm.sharding import assign_shards, write_shards
from tillmart.llm.token_files import write_token_files
from tillmart.llm.tokenizer import Tokenizer
from tillmart.llm.tool_calls import link_tool_calls, build_transcripts
from tillmart.session import Scratch, build_session

_QUERIES = (
    queries.near_duplicates,
    queries.licenses,
    queries.contamination,
    queries.toxicity,
    queries.unrepeated_texts,
    queries.repetition,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and delete its intermediate results on exit."""
    parser = argparse.ArgumentParser(prog="python -m tillmart.llm", description=__doc__)
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for job in (*_QUERIES, token_files, sequences, shards, chats):
        help_text = job.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=help_text
        )
        subparser.add_argument("corpus", help="the folder of the input tables")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
        if job in (token_files, sequences):
            subparser.add_argument(
                "--tokenizer", metavar="FILE", help="a tokenizers JSON file"
            )
            subparser.add_argument(
                "--end-id", type=int, default=0, help="follows each document"
            )
        if job is sequences:
            subparser.add_argument(
                "--length", type=int, default=2048, help="tokens per sequence"
            )
        if job is shards:
            subparser.add_argument("--count", type=int, default=queries.SHARDS)
            subparser.add_argument("--seed", type=int, default=0)
        if job is chats:
            subparser.add_argument(
                "--tools", type=Path, help="a JSON file of schemas by tool name"
            )
    args = parser.parse_args(argv)

    spark = spark or build_session()
    with Scratch(spark, "command") as scratch, scratch.taking_all_work():
        if args.job in _QUERIES:
            args.job(spark, args.corpus).write.parquet(args.output)
        else:
            args.job(partial(queries.read_table, spark, args.corpus), args)


def token_files(table: Callable[[str], DataFrame], args: argparse.Namespace) -> None:
    """Write documents as bit-packed token files."""
    write_token_files(
        table("documents"), args.output, Tokenizer.load(args.tokenizer, args.end_id)
    )


def sequences(table: Callable[[str], DataFrame], args: argparse.Namespace) -> None:
    """Pack documents into training sequences."""
    tokenizer = Tokenizer.load(args.tokenizer, args.end_id)
    segments = pack_documents(table("documents"), tokenizer, args.length)
    assemble_sequences(segments).write.parquet(args.output)


def shards(table: Callable[[str], DataFrame], args: argparse.Namespace) -> None:
    """Shuffle documents into shards with equal row counts."""
    write_shards(assign_shards(table("documents"), args.count, args.seed), args.output)


def chats(table: Callable[[str], DataFrame], args: argparse.Namespace) -> None:
    """Convert conversations to canonical JSON, with tool calls linked, ordered and validated."""
    tool_schemas = json.loads(args.tools.read_text()) if args.tools else {}
    build_transcripts(
        link_tool_calls(table("conversations"), tool_schemas)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
