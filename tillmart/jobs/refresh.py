"""Orchestrate the load, build and test stages of scheduled runs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions.calendar import timestamp_lit
from tillmart.jobs.build import count_mart_rows, register_models, write_marts
from tillmart.jobs.naming import Names
from tillmart.loading.loader import load_sources, read_offers
from tillmart.loading.marker import LOAD_TIMEOUT_SECONDS, LoadMarker
from tillmart.plans.lineage import select_models
from tillmart.plans.warehouse import Warehouse
from tillmart.quality.suite import (
    ALL_TESTS,
    TESTED_COLUMNS,
    DataTest,
    Report,
    run_tests,
)
from tillmart.session import create_small_dataframe
from tillmart.sources.store import TableStore
from tillmart.sources.tables import ShopTables

# Test report history for all runs, stored alongside the marts.
TEST_REPORTS_TABLE = "test_reports"


@dataclass(frozen=True)
class Run:
    """The result of a run. Call ``report.raise_if_failed()`` to fail the task on test failures."""

    number: int
    report: Report
    published: bool


def refresh(
    spark: SparkSession,
    source: str,
    target: str,
    now: datetime,
    load_marker: LoadMarker | None = None,
    timeout: float = LOAD_TIMEOUT_SECONDS,
    names: Names | None = None,
) -> Run:
    """Wait for the load, publish new marts, then test the sources and the written fact table.

    A failed build raises, so no tests run. Test failures do not roll back the published marts;
    use ``publish_if_tests_pass`` to test before publishing.
    """
    if load_marker:
        load_marker.wait(spark, timeout)
    warehouse = Warehouse(ShopTables.at(spark, source), now)
    store = TableStore(spark, target)
    write_marts(store, warehouse, select_models())
    if names:
        register_models(store, names, source, now, select_models())
    store.publish(built_at=now.isoformat())
    return _finalize_run(store, run_tests(spark, warehouse), now, published=True)


def publish_if_tests_pass(
    spark: SparkSession,
    source: str,
    target: str,
    now: datetime,
    tests: Sequence[DataTest] = ALL_TESTS,
    names: Names | None = None,
) -> Run:
    """Stage all four marts and publish them only if ``tests`` pass (write-audit-publish)."""
    warehouse = Warehouse(ShopTables.at(spark, source), now)
    staging_store = TableStore(spark, target)
    write_marts(staging_store, warehouse, select_models("marts"))
    report = run_tests(spark, warehouse, tests)
    if report.failed:
        return _finalize_run(TableStore(spark, target), report, now, published=False)
    if names:
        register_models(staging_store, names, source, now, select_models())
    return _finalize_run(staging_store, report, now, published=True)


def load_and_refresh(
    spark: SparkSession,
    input_dir: str,
    tables_dir: str,
    marts_dir: str,
    now: datetime,
    existing_tables: ShopTables | None = None,
    names: Names | None = None,
) -> Run:
    """Load batches from ``input_dir`` into ``tables_dir``, then refresh the marts on success."""
    load_sources(spark, read_offers(spark, input_dir), tables_dir, existing_tables)
    return refresh(spark, tables_dir, marts_dir, now, names=names)


def last_published_run(store: TableStore) -> int | None:
    """Return the number of the last run that published its marts, if any."""
    return store.notes.get("visible_run")


def run_summary(store: TableStore, run: Run) -> DataFrame:
    """Summarise a run by stage: row counts per mart, failed tests per table and total failed tests."""
    failures_by_table = Counter(test.table_name for test in run.report.failed)
    test_results = [
        ("test", table, failures_by_table[table]) for table in TESTED_COLUMNS
    ]
    test_results.append(("run", "all", failures_by_table.total()))
    rows = [
        *(
            ("build", mart, row_count, "pass")
            for mart, row_count in count_mart_rows(store).items()
        ),
        *(
            (stage, name, count, "fail" if count else "pass")
            for stage, name, count in test_results
        ),
    ]
    schema = "stage string, target string, amount bigint, status string"
    return create_small_dataframe(store.spark, rows, schema)


def _finalize_run(
    store: TableStore, report: Report, now: datetime, published: bool
) -> Run:
    """Append the run's test report and publish it along with the store's other pending writes."""
    run_number = store.notes.get("runs", 0) + 1
    audit_columns = {"run_no": F.lit(run_number), "run_at": timestamp_lit(now)}
    store.append(
        TEST_REPORTS_TABLE,
        report.to_frame(store.spark).withColumns(audit_columns).coalesce(1),
    )
    store.publish(
        runs=run_number,
        visible_run=run_number if published else last_published_run(store),
    )
    return Run(run_number, report, published)
