"""Test data quality checks and audits on invalid rows against hand-computed results."""

from __future__ import annotations

from dataclasses import astuple
from decimal import Decimal
from hashlib import md5

import pytest

from tests.shops import NOW, at, clean_tables, delete, upsert_message, write_tables
from tillmart.cdc.queries import cdc_extract_drift
from tillmart.plans.warehouse import Warehouse
from tillmart.quality import queries
from tillmart.quality.suite import run_tests
from tillmart.session import create_small_dataframe
from tillmart.sources.schemas import (
    INCOMING_ORDER_LINES,
    INCOMING_ORDERS,
    ORDER_CHANGES,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    USERS,
)

ORDER_TIME = at("2024-01-30 00:00")

# Rows appended to the clean dataset. All names and addresses are synthetic.
INVALID_ROWS = {
    USERS: [
        (3, "😀" * 50, "e" * 51, None, None),
        (4, "", "Elm", "ada@shop.example", None),
    ],
    PRODUCTS: [
        (12, "Cable", "cables", None, None),
        (13, "cable", "cables", Decimal(-5), None),
        (14, None, "Cables", Decimal(1), None),
    ],
    ORDERS: [(103, 9, ORDER_TIME, " " * 52)],
    ORDER_LINES: [
        (100, 12, 4),
        (100, 13, 2),
        (101, 13, -1),
        (101, 11, 0),
        (102, 10, None),
        (102, 99, 6),
        (103, 10, 3),
        (999, 99, 1),
    ],
    INCOMING_ORDERS: [(1, at("2024-01-30 12:00"), 1, ORDER_TIME, None)],
    INCOMING_ORDER_LINES: [
        *[(1, ORDER_TIME, 100, 10, 0)] * 2,
        (2, at("2024-01-31 00:01"), 100, 12, 1),
    ],
    ORDER_CHANGES: [
        upsert_message(1, 100, 1, "2024-01-05 09:00", "Eastmere"),
        upsert_message(2, 101, 1, "2024-01-06 10:00"),
        delete(3, 102),
        delete(4, 555),
        upsert_message(5, 999, 1, "2024-01-06 10:00"),
    ],
}


@pytest.fixture(scope="module")
def faulty(tmp_path_factory):
    tables = {
        table: [*clean_tables().get(table, ()), *rows]
        for table, rows in INVALID_ROWS.items()
    }
    return write_tables(tmp_path_factory.mktemp("faults"), tables)


def test_all_data_tests_report_exact_failure_counts(spark, tmp_path):
    price = Decimal(1)
    tables = {
        USERS: [
            *[(None, None, "Elm", None, None)] * 2,
            *[(1, "", "Elm", None, None)] * 3,
        ],
        PRODUCTS: [
            (None, None, None, None, None),
            *(
                (*id_and_name, None, price, None)
                for id_and_name in ((1, "a"), (1, "a"), (2, "A"), (2, "b"))
            ),
        ],
        ORDERS: [
            (None, None, None, None),
            (5, None, ORDER_TIME, None),
            (5, None, None, None),
        ],
        ORDER_LINES: [(None, None, None), (5, None, None), (5, 1, None)],
    }
    warehouse = Warehouse.at(spark, write_tables(tmp_path, tables), NOW)
    sales = [("a", 0), ("a", -1), ("b", None), ("b", 1), ("c", -2)]
    warehouse.use_stored(
        "fct_sales",
        create_small_dataframe(spark, sales, "sales_id string, revenue int"),
    )
    report = run_tests(spark, warehouse)
    assert len(report.failed) == 17
    assert {
        " ".join(astuple(test)): count for test, count in report.failures.items()
    } == {
        "not_null shop_users id": 2,
        "not_null shop_users name": 2,
        "not_null shop_users email": 5,
        "unique shop_users id": 1,
        "not_null shop_products id": 1,
        "not_null shop_products price": 1,
        "unique shop_products id": 2,
        "unique shop_products name": 1,
        "not_null shop_orders id": 1,
        "not_null shop_orders user_id": 3,
        "not_null shop_orders order_timestamp": 2,
        "unique shop_orders id": 1,
        "not_null shop_order_lines order_id": 1,
        "not_null shop_order_lines product_id": 2,
        "not_null shop_order_lines quantity": 3,
        "unique fct_sales sales_id": 2,
        "positive fct_sales revenue": 3,
    }
