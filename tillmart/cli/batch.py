"""Batch CLI commands, from extracting and loading to publishing and exporting the marts."""

from __future__ import annotations

from argparse import Namespace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillmart.cli import options
from tillmart.cli.options import (
    add_now_option,
    add_command,
    add_marker_option,
    add_schema_prefix_option,
    show,
)
from tillmart.jobs import layouts, refresh
from tillmart.jobs.build import build, control_totals
from tillmart.jobs.compare import compare_builds
from tillmart.jobs.dictionary import write_dictionary
from tillmart.jobs.export import export_marts
from tillmart.jobs.extract import extract_sources
from tillmart.jobs.late_lines import merge_late_lines
from tillmart.loading import backlog, synthetic
from tillmart.loading.loader import DEFAULT_SENDER, load_sources, read_offers
from tillmart.loading.marker import LOAD_TIMEOUT_SECONDS, LoadMarker
from tillmart.plans.warehouse import Warehouse
from tillmart.quality import audits
from tillmart.quality.suite import DataTestsFailed, run_tests, select_tests
from tillmart.sources.catalog import read_catalog_text
from tillmart.sources.database import shop_in_database
from tillmart.sources.schemas import ORDER_LINES, ORDERS, PRODUCTS, USERS
from tillmart.sources.store import TableStore
from tillmart.sources.tables import ShopTables, has_table, read_table
from tillmart.streaming.rollups import restate_orders

_EXISTING_HELP = "shop tables to start from where --tables has none yet"
_CATALOG_HELP = (
    "catalogue text files, one CSV record per line, to fill an empty product table"
)
_GENERATED_TABLES = {"users": USERS, "orders": ORDERS, "lines": ORDER_LINES}


def add_commands(subparsers: Any) -> None:
    """Register the batch commands in pipeline order."""
    parser = add_command(subparsers, "extract", _extract, "landing")
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--source", metavar="URI", help="an export folder")
    source_group.add_argument("--jdbc-url", help="the operational database")
    parser.add_argument(
        "--table",
        type=options.pair,
        action="append",
        metavar="DECLARED=ACTUAL",
        help="the database's own name for a table, such as shop_users=shop.users",
    )
    options.add_database_options(parser)

    parser = add_command(subparsers, "generate", _generate, "tables")
    parser.add_argument("--catalog", metavar="URI", help=_CATALOG_HELP)
    for name, table in _GENERATED_TABLES.items():
        parser.add_argument(
            f"--{name}", type=int, default=synthetic.ROWS_PER_RUN[table]
        )
    add_now_option(parser)

    parser = add_command(subparsers, "load", _load, "inputs", "tables")
    parser.add_argument("--existing", metavar="URI", help=_EXISTING_HELP)
    parser.add_argument("--catalog", metavar="URI", help=_CATALOG_HELP)
    parser.add_argument(
        "--sender", default=DEFAULT_SENDER, help="whose row numbers these are"
    )
    add_marker_option(
        parser, "--marker", "mark this run's load as finished in this folder"
    )

    parser = add_command(subparsers, "load-backlog", _load_backlog, "inputs", "tables")
    parser.add_argument("--parts", type=int, default=backlog.DEFAULT_PARTS)

    parser = add_command(subparsers, "build", _build, "source", "marts")
    parser.add_argument(
        "--select", nargs="+", default=(), help="layers, models or +models"
    )
    add_schema_prefix_option(parser)
    add_now_option(parser)

    parser = add_command(subparsers, "test", _run_data_tests, "source")
    parser.add_argument("--marts", metavar="URI", help="test the fact published here")
    parser.add_argument(
        "--select", nargs="+", default=(), help="'sources', tables or layers"
    )
    add_now_option(parser)

    add_now_option(add_command(subparsers, "freshness", _check_freshness, "source"))

    parser = add_command(subparsers, "refresh", _refresh, "source", "marts")
    add_schema_prefix_option(parser)
    add_marker_option(
        parser, "--wait-for", "start once this run's load is marked in this folder"
    )
    parser.add_argument("--timeout", type=float, default=LOAD_TIMEOUT_SECONDS)
    parser.add_argument(
        "--gate",
        nargs="*",
        metavar="SELECTOR",
        help="test first, and publish only if these tests (without any: all) pass",
    )
    add_now_option(parser)

    parser = add_command(subparsers, "run", _run_pipeline, "inputs", "tables", "marts")
    add_schema_prefix_option(parser)
    parser.add_argument("--existing", metavar="URI", help=_EXISTING_HELP)
    add_now_option(parser)

    add_now_option(
        add_command(
            subparsers, "merge-lines", _merge_lines, "source", "inputs", "marts"
        )
    )
    add_command(subparsers, "restate", _restate, "source", "inputs", "target")

    parser = add_command(subparsers, "lay-out", _write_layout, "marts")
    parser.add_argument(
        "--folder", required=True, metavar="URI", help="where the files go"
    )
    parser.add_argument(
        "--grain", choices=layouts.GRAINS, default=layouts.DEFAULT_GRAIN
    )
    parser.add_argument(
        "--by-customer", metavar="TABLE", help="bucket into this catalog table"
    )

    parser = add_command(subparsers, "export", _export, "marts")
    parser.add_argument("--jdbc-url", required=True, help="the analytical database")
    parser.add_argument(
        "--table-options", default="", help="the end of each CREATE TABLE"
    )
    options.add_database_options(parser)

    add_schema_prefix_option(
        add_command(subparsers, "dictionary", _build_data_dictionary, "target")
    )

    parser = add_command(subparsers, "compare", _compare, "target")
    for side in ("old", "new"):
        parser.add_argument(
            f"--{side}", required=True, metavar="URI", help=f"the {side} marts"
        )

    add_command(subparsers, "compact", _compact, "target")
    add_command(subparsers, "unused", _list_unreferenced, "target")


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Land the four shop tables unchanged, with a manifest."""
    source = args.source or shop_in_database(
        spark, options.database_from_args(args), dict(args.table or ())
    )
    show(extract_sources(spark, source, args.landing))


def _generate(spark: SparkSession, args: Namespace) -> None:
    """Generate and load synthetic users, orders and order lines."""
    row_counts = {
        table: getattr(args, name) for name, table in _GENERATED_TABLES.items()
    }
    show(
        synthetic.generate_and_load(
            spark, args.tables, args.now, row_counts, _read_catalog(spark, args)
        )
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load users, products, orders and order lines, enforcing table constraints."""
    batches = read_offers(spark, args.inputs)
    if args.catalog:
        batches[PRODUCTS] = _read_catalog(spark, args)
    marker = LoadMarker(*args.marker) if args.marker else None
    show(
        load_sources(
            spark,
            batches,
            args.tables,
            _open_existing_shop(spark, args),
            marker,
            args.sender,
        )
    )


def _load_backlog(spark: SparkSession, args: Namespace) -> None:
    """Load a multi-day order backlog in chunks, resuming after an interruption."""
    orders_df = read_offers(spark, args.inputs, ORDERS)[ORDERS]
    backlog.load_order_backlog(spark, orders_df, args.tables, args.parts)
    show(
        backlog.orders_by_batch_day(TableStore(spark, args.tables), orders_df).orderBy(
            "batch_date"
        )
    )


def _build(spark: SparkSession, args: Namespace) -> None:
    """Rebuild all or selected models and publish the resulting views and marts."""
    store = build(spark, args.source, args.marts, args.now, args.select, args.names)
    if store.tables:
        show(control_totals(store))


def _run_data_tests(spark: SparkSession, args: Namespace) -> None:
    """Run all or selected data tests."""
    warehouse = Warehouse.at(spark, args.source, args.now)
    if args.marts:
        warehouse.use_stored(
            "fct_sales", TableStore(spark, args.marts).read("fct_sales")
        )
    report = run_tests(spark, warehouse, select_tests(*args.select))
    show(report.to_frame(spark))
    report.raise_if_failed()


def _check_freshness(spark: SparkSession, args: Namespace) -> None:
    """Report the freshness of each timestamped source and fail if any is stale."""
    sources = {ORDERS: ShopTables.at(spark, args.source).orders}
    for table in audits.TIME_COLUMNS:
        if table not in sources and has_table(spark, args.source, table):
            sources[table] = read_table(spark, args.source, table)
    freshness_rows = audits.source_freshness(sources, args.now).collect()
    for row in freshness_rows:
        print(f"{row.status:5} {row.table_name}: newest {row.newest}")
    if stale_tables := [
        row.table_name for row in freshness_rows if row.status == "error"
    ]:
        raise DataTestsFailed(f"Stale sources: {', '.join(stale_tables)}")


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild and test the marts, optionally waiting for the load to finish first."""
    if args.wait_for:
        LoadMarker(*args.wait_for).wait(spark, args.timeout)
    job_args = (spark, args.source, args.marts, args.now)
    if args.gate is None:
        run = refresh.refresh(*job_args, names=args.names)
    else:
        run = refresh.publish_if_tests_pass(
            *job_args, select_tests(*args.gate), args.names
        )
    _report_run(spark, args, run)


def _run_pipeline(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline: load incoming batches, then rebuild and test the marts."""
    locations = (args.inputs, args.tables, args.marts)
    run = refresh.load_and_refresh(
        spark, *locations, args.now, _open_existing_shop(spark, args), args.names
    )
    _report_run(spark, args, run)


def _merge_lines(spark: SparkSession, args: Namespace) -> None:
    """Merge late-arriving order lines into the published fact table without rebuilding it."""
    lines_df = read_offers(spark, args.inputs, ORDER_LINES)[ORDER_LINES]
    merge_late_lines(
        spark, ShopTables.at(spark, args.source), lines_df, args.marts, args.now
    )


def _restate(spark: SparkSession, args: Namespace) -> None:
    """After a load, restate the streaming rollups for orders affected by the incoming lines."""
    lines_df = read_offers(spark, args.inputs, ORDER_LINES)[ORDER_LINES]
    restate_orders(
        TableStore(spark, args.target), ShopTables.at(spark, args.source), lines_df
    )


def _write_layout(spark: SparkSession, args: Namespace) -> None:
    """Copy the published fact table to a folder, partitioned by date or bucketed by customer."""
    fact_df = TableStore(spark, args.marts).read("fct_sales")
    if args.by_customer:
        layouts.write_by_customer(fact_df, args.by_customer, args.folder)
    else:
        layouts.SalesByDate(spark, args.folder).write(fact_df, args.grain)


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the marts to the dashboard database, replacing the existing copies."""
    show(
        export_marts(
            spark, args.marts, options.database_from_args(args), args.table_options
        )
    )


def _build_data_dictionary(spark: SparkSession, args: Namespace) -> None:
    """Write a data dictionary of source and model columns with descriptions, tests and lineage."""
    show(write_dictionary(spark, args.names, args.target))


def _compare(spark: SparkSession, args: Namespace) -> None:
    """Write a row-level diff of two mart builds and print the change counts."""
    diff_df = compare_builds(spark, args.old, args.new, args.target)
    show(diff_df.groupBy("mart", "change").count().orderBy("mart", "change"))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact each unpartitioned table by rewriting it into a single folder."""
    store = TableStore(spark, args.target)
    for table in store.tables:
        if not store.partitioning(table):
            store.replace(table, store.read(table))
    store.publish()


def _list_unreferenced(spark: SparkSession, args: Namespace) -> None:
    """List paths that no published table references, for a retention job. Nothing is deleted."""
    for path in TableStore(spark, args.target).unused_paths():
        print(path)


def _report_run(spark: SparkSession, args: Namespace, run: refresh.Run) -> None:
    show(refresh.run_summary(TableStore(spark, args.marts), run))
    print(
        f"Run {run.number} {'published its' if run.published else 'kept the earlier'} marts."
    )
    run.report.raise_if_failed()


def _open_existing_shop(spark: SparkSession, args: Namespace) -> ShopTables | None:
    return ShopTables.at(spark, args.existing, verify=True) if args.existing else None


def _read_catalog(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return read_catalog_text(spark, args.catalog) if args.catalog else None
