"""The 17 data tests that run after every build: 15 on the sources and 2 on the sales fact table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions.conditions import is_not_positive, is_null
from tillmart.functions.numbers import or_zero
from tillmart.plans.lineage import select_models
from tillmart.plans.warehouse import Warehouse
from tillmart.quality.checks import has_large_text_key, find_duplicate_keys_by_hash
from tillmart.session import run_concurrently, create_small_dataframe
from tillmart.sources.schemas import SHOP_TABLES

# Columns to test in each table, by check type.
TESTED_COLUMNS = {
    "shop_users": {"not_null": ("id", "name", "email"), "unique": ("id",)},
    "shop_products": {"not_null": ("id", "price"), "unique": ("id", "name")},
    "shop_orders": {
        "not_null": ("id", "user_id", "order_timestamp"),
        "unique": ("id",),
    },
    "shop_order_lines": {"not_null": ("order_id", "product_id", "quantity")},
    "fct_sales": {"unique": ("sales_id",), "positive": ("revenue",)},
}

_ROW_TESTS = {"not_null": is_null, "positive": is_not_positive}


@dataclass(frozen=True)
class DataTest:
    """A single check on one column of a table."""

    check_name: str
    table_name: str
    column_name: str


ALL_TESTS = tuple(
    DataTest(check, table, column)
    for table, checks in TESTED_COLUMNS.items()
    for check, columns in checks.items()
    for column in columns
)


class DataTestsFailed(RuntimeError):
    """Raised for callers that want a failed test to fail their task."""


@dataclass(frozen=True)
class Report:
    """Failure counts per test: the number of invalid rows, or of duplicated values for 'unique'."""

    failures: dict[DataTest, int]

    @property
    def failed(self) -> list[DataTest]:
        """The tests with at least one failure."""
        return [test for test, count in self.failures.items() if count]

    def raise_if_failed(self) -> None:
        """Raise ``DataTestsFailed`` if any test failed."""
        if self.failed:
            names = ", ".join(
                f"{t.check_name} {t.table_name}.{t.column_name}" for t in self.failed
            )
            raise DataTestsFailed(f"Failed data tests: {names}")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the report as a DataFrame with one row per test."""
        return create_small_dataframe(
            spark,
            [
                (*astuple(t), n, "fail" if n else "pass")
                for t, n in self.failures.items()
            ],
            "check_name string, table_name string, column_name string, failures bigint,"
            " status string",
        )


def select_tests(*selectors: str) -> list[DataTest]:
    """Select tests by source table name, 'sources' or model selector. Defaults to all tests.

    A staging model has no tests of its own, so it resolves to the tests of its source table.
    """
    sources = {table.name for table in SHOP_TABLES}
    tables = set() if selectors else set(TESTED_COLUMNS)
    for selector in selectors:
        if selector == "sources":
            tables |= sources
        elif selector in sources:
            tables.add(selector)
        else:
            for model in select_models(selector):
                tables |= {model.name, *sources.intersection(model.inputs)}
    return [test for test in ALL_TESTS if test.table_name in tables]


def run_tests(
    spark: SparkSession, warehouse: Warehouse, tests: Sequence[DataTest] = ALL_TESTS
) -> Report:
    """Run all given tests without stopping on failure, sharing table scans where possible."""
    scans = (
        partial(_count_failures, warehouse[group[0].table_name], group)
        for group in _group_tests_by_scan(tests)
    )
    failures = {
        test: n
        for counts in run_concurrently(spark, *scans)
        for test, n in counts.items()
    }
    return Report({test: failures[test] for test in tests})


def _group_tests_by_scan(tests: Sequence[DataTest]) -> Iterator[list[DataTest]]:
    """Yield groups of tests that can share a scan.

    Each 'unique' test needs its own groupBy. A table's row-level tests run with the first one.
    """
    for table in dict.fromkeys(test.table_name for test in tests):
        table_tests = [test for test in tests if test.table_name == table]
        uniqueness_tests = [
            test for test in table_tests if test.check_name not in _ROW_TESTS
        ]
        yield [test for test in table_tests if test not in uniqueness_tests[1:]]
        yield from ([test] for test in uniqueness_tests[1:])


def _count_failures(rows: DataFrame, tests: Sequence[DataTest]) -> dict[DataTest, int]:
    for test in tests:
        if test.check_name not in _ROW_TESTS and has_large_text_key(
            rows, [test.column_name]
        ):
            remaining_tests = [other for other in tests if other != test]
            failures = _count_failures(rows, remaining_tests) if remaining_tests else {}
            return failures | {
                test: find_duplicate_keys_by_hash(rows, [test.column_name]).count()
            }
    keys, key_aggs, total_aggs = [], [], []
    for index, test in enumerate(tests):
        name = f"_test_{index}"
        if test.check_name in _ROW_TESTS:
            key_aggs.append(
                F.count_if(_ROW_TESTS[test.check_name](test.column_name)).alias(name)
            )
            total_aggs.append(or_zero(F.sum(name)))
        else:
            keys.append(test.column_name)
            key_aggs.append(F.count(test.column_name).alias(name))
            total_aggs.append(F.count_if(F.col(name) > 1))
    return dict(
        zip(
            tests,
            rows.groupBy(*keys).agg(*key_aggs).agg(*total_aggs).first(),
            strict=True,
        )
    )
