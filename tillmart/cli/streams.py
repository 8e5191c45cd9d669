"""The ``stream`` command, with one subcommand for each streaming job."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillmart.cdc.messages import ORDERS_TOPIC
from tillmart.cli.options import add_command
from tillmart.sources import schemas
from tillmart.sources.change_feed import stream_files, stream_kafka
from tillmart.sources.tables import ShopTables
from tillmart.streaming import bestsellers, landing, monitor, orders, rollups, signups
from tillmart.streaming.marts import keep_marts
from tillmart.streaming.waiting_lines import start_line_matches_stream

# Without rate limits, the first micro-batch would read the entire backlog.
FILES_PER_BATCH = 1000
MESSAGES_PER_BATCH = 10_000_000


def add_commands(subparsers: Any) -> None:
    """Register the ``stream`` command. Each job resumes from the checkpoint under its target."""
    help_text = "Keep tables current from the change feed or from streamed batches."
    job_subparsers = subparsers.add_parser(
        "stream", help=help_text, description=help_text
    ).add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, handler, locations, option_builders in (
        ("land", _land_messages, (), [_add_feed_options]),
        ("events", _stream_events, (), [_add_feed_options]),
        ("quarantine", _quarantine_messages, (), [_add_feed_options]),
        ("latest", _stream_latest_orders, (), [_add_feed_options]),
        ("monitor", _monitor_feed, (), [_add_feed_options]),
        ("orders", _stream_orders, ("source",), [_add_feed_options]),
        ("fact", _stream_fact, ("source",), [_add_feed_options]),
        ("summaries", _stream_summaries, ("source",), [_add_feed_options]),
        ("marts", _stream_marts, ("source",), [_add_feed_options, _add_batch_options]),
        (
            "waiting-lines",
            _buffer_pending_lines,
            ("source",),
            [_add_feed_options, _add_batch_options],
        ),
        ("signups", _stream_signups, ("source",), [_add_batch_options]),
        ("bestsellers", _stream_bestsellers, (), [_add_batch_options]),
    ):
        parser = add_command(job_subparsers, name, handler, *locations, "target")
        for add_options in option_builders:
            add_options(parser)
        parser.add_argument(
            "--files-per-batch", type=int, default=FILES_PER_BATCH, metavar="N"
        )
        parser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="keep running, such as every '1 minute' (default: take what has arrived and end)",
        )


def _land_messages(spark: SparkSession, args: Namespace) -> None:
    """Land all raw CDC messages, partitioned by date."""
    landing.land_raw_messages(
        _read_feed_stream(spark, args), args.target, args.every
    ).awaitTermination()


def _stream_events(spark: SparkSession, args: Namespace) -> None:
    """Store each order message as a typed row image or delete event."""
    landing.keep_order_events(
        _read_feed_stream(spark, args), **_job_options(args)
    ).awaitTermination()


def _quarantine_messages(spark: SparkSession, args: Namespace) -> None:
    """Quarantine malformed order messages with their rejection reasons."""
    landing.keep_quarantine(
        _read_feed_stream(spark, args), **_job_options(args)
    ).awaitTermination()


def _stream_latest_orders(spark: SparkSession, args: Namespace) -> None:
    """Maintain the latest row image of each order in the change feed."""
    orders.keep_latest_orders(
        _read_feed_stream(spark, args), **_job_options(args)
    ).awaitTermination()


def _monitor_feed(spark: SparkSession, args: Namespace) -> None:
    """Count upserts, deletes, malformed messages and duplicates per hour."""
    monitor.start_hourly_changes_stream(
        _read_feed_stream(spark, args), **_job_options(args)
    ).awaitTermination()


def _stream_orders(spark: SparkSession, args: Namespace) -> None:
    """Merge the change feed into a copy of the exported orders."""
    shop = ShopTables.at(spark, args.source)
    orders.keep_merged_orders(
        _read_feed_stream(spark, args), shop=shop, **_job_options(args)
    ).awaitTermination()


def _stream_fact(spark: SparkSession, args: Namespace) -> None:
    """Update the sales fact table from the change feed."""
    shop = ShopTables.at(spark, args.source)
    orders.keep_sales_fact(
        _read_feed_stream(spark, args), shop=shop, **_job_options(args)
    ).awaitTermination()


def _stream_summaries(spark: SparkSession, args: Namespace) -> None:
    """Land, quarantine and merge CDC messages, then roll up sales by day, category and customer."""
    feed_df = _read_feed_stream(spark, args)
    shop = ShopTables.at(spark, args.source)
    rollups.keep_rollups(
        feed_df, shop=shop, keep_messages=True, **_job_options(args)
    ).awaitTermination()


def _stream_marts(spark: SparkSession, args: Namespace) -> None:
    """Update all four marts from the change feed and order line batches."""
    lines_df = _read_batch_stream(spark, args, schemas.INCOMING_ORDER_LINES)
    shop = ShopTables.at(spark, args.source)
    keep_marts(
        _read_feed_stream(spark, args), lines_df, shop=shop, **_job_options(args)
    ).awaitTermination()


def _buffer_pending_lines(spark: SparkSession, args: Namespace) -> None:
    """Buffer order lines until the matching order arrives in the change feed."""
    lines_df = _read_batch_stream(spark, args, schemas.INCOMING_ORDER_LINES)
    shop = ShopTables.at(spark, args.source)
    start_line_matches_stream(
        lines_df, _read_feed_stream(spark, args), shop=shop, **_job_options(args)
    ).awaitTermination()


def _stream_signups(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate sign-ups, keeping the first valid record for each new email."""
    signups_df = _read_batch_stream(spark, args, schemas.INCOMING_USERS)
    shop = ShopTables.at(spark, args.source)
    signups.start_new_users_stream(
        signups_df, args.target, shop, args.every
    ).awaitTermination()


def _stream_bestsellers(spark: SparkSession, args: Namespace) -> None:
    """Track the most ordered products using a fixed number of counters."""
    lines_df = _read_batch_stream(spark, args, schemas.ORDER_LINES)
    bestsellers.start_bestsellers_stream(
        lines_df, args.target, args.every
    ).awaitTermination()


def _add_feed_options(parser: ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--feed", metavar="URI", help="a folder that Parquet messages arrive in"
    )
    source_group.add_argument(
        "--kafka", metavar="SERVERS", help="the brokers that carry the feed"
    )
    parser.add_argument(
        "--topic", default=ORDERS_TOPIC, help="the topic of the orders table"
    )
    parser.add_argument(
        "--messages-per-batch", type=int, default=MESSAGES_PER_BATCH, metavar="N"
    )


def _add_batch_options(parser: ArgumentParser) -> None:
    help_text = "a folder that Parquet batches arrive in"
    parser.add_argument("--batches", required=True, metavar="URI", help=help_text)


def _read_feed_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.kafka:
        max_offsets = str(args.messages_per_batch)
        return stream_kafka(
            spark, args.kafka, args.topic, maxOffsetsPerTrigger=max_offsets
        )
    return stream_files(
        spark, args.feed, schemas.ORDER_CHANGES.schema, args.files_per_batch
    )


def _read_batch_stream(
    spark: SparkSession, args: Namespace, table: schemas.Table
) -> DataFrame:
    return stream_files(spark, args.batches, table.schema, args.files_per_batch)


def _job_options(args: Namespace) -> dict[str, Any]:
    return {"target": args.target, "topic": args.topic, "every": args.every}
