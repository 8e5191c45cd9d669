"""Tests for mart results on a small, hand-checkable dataset, and for their query plans."""

from __future__ import annotations

import re
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.compare import assert_matches_sql
from tests.shops import NOW, at, collect_sorted_rows, write_tables
from tillmart.clock import REPORTING_TIME_SETTING
from tillmart.operators.sizing import input_bytes
from tillmart.plans import queries, sql
from tillmart.plans.lineage import select_models
from tillmart.plans.warehouse import Warehouse
from tillmart.sources.schemas import ORDER_LINES, ORDERS, PRODUCTS, USERS

UNKNOWN_ID = 99


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables = {
        USERS: [(id_, "Ada", "Alder", None, date(2006, 2, 1)) for id_ in (1, 2, 3)],
        PRODUCTS: [
            (10, "Cable", "cables", Decimal("100"), None),
            (11, "Camera", None, Decimal("900"), None),
            (12, "Gift", "cables", Decimal("0"), None),
        ],
        ORDERS: [
            (100, 1, at("2024-01-05 09:00"), None),
            (101, 2, at("2024-01-05 23:59"), None),
            (102, UNKNOWN_ID, at("2024-01-05 00:00"), None),
        ],
        ORDER_LINES: [
            (100, 10, -4),
            (100, 11, 2),
            (100, 12, 5),
            (101, 10, None),
            (102, 10, 3),
            (UNKNOWN_ID, 10, 1),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("models"), tables)


@pytest.fixture(scope="module")
def warehouse(spark, folder):
    return Warehouse.at(spark, folder, NOW)


def test_unpriced_line_counts_in_order_totals_but_is_excluded_from_sales(warehouse):
    columns = (
        "order_id",
        "product_id",
        "quantity",
        "revenue",
        "order_total",
        "total_items_count",
    )
    assert collect_sorted_rows(
        warehouse["fct_sales"], *columns, "unique_products_count"
    ) == [
        (100, 10, 1, 100, 1900, 8, 3),
        (100, 11, 2, 1800, 1900, 8, 3),
        (101, 10, None, None, None, None, 1),
        (102, 10, 3, 300, 300, 3, 1),
    ]


def test_user_with_orders_but_no_revenue_is_in_no_purchases_segment(warehouse):
    columns = (
        "user_id",
        "total_orders",
        "total_spent",
        "avg_order_value",
        "customer_segment",
    )
    assert collect_sorted_rows(warehouse["dim_users"], *columns) == [
        (1, 1, 1900, 1900.0, "Occasional"),
        (2, 1, 0, 0.0, "No purchases"),
        (3, 0, 0, 0.0, "No purchases"),
    ]


def test_per_order_averages_are_computed_over_lines_with_revenue(warehouse):
    expected_row = (date(2024, 1, 5), 3, 3, 2200, 6, 2200 / 3, 2.0, 2200 / 3)
    assert collect_sorted_rows(warehouse["kpi_daily_sales"]) == [expected_row]
    assert collect_sorted_rows(warehouse["kpi_category_sales"]) == [
        (None, 1, 1800, 2, 1800.0, 1, 900.0),
        ("cables", 3, 400, 4, 200.0, 1, 100.0),
    ]


@pytest.mark.parametrize(
    ("mart", "statement"),
    [
        ("kpi_daily_sales", sql.KPI_DAILY_SALES_SQL),
        ("kpi_category_sales", sql.KPI_CATEGORY_SALES_SQL),
    ],
    ids=["daily", "category"],
)
def test_kpis_from_fact_table_match_sql(spark, odd_data, mart, statement):
    assert_matches_sql(Warehouse.at(spark, odd_data, NOW)[mart], statement, odd_data)


def test_ages_are_computed_as_of_reporting_time(spark, folder, settings):
    assert set(collect_sorted_rows(queries.stg_users(spark, folder), "age_group")) == {
        ("Under 18",)
    }
    settings({REPORTING_TIME_SETTING: (NOW + timedelta(days=1)).isoformat()})
    assert set(collect_sorted_rows(queries.stg_users(spark, folder), "age_group")) == {
        ("18-25",)
    }


def test_scans_use_column_pruning_and_predicate_pushdown(
    spark, folder, settings, capsys
):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    queries.kpi_category_sales(spark, folder).explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThan(price,0.00)" in plan
    assert "ReadSchema: struct<id:bigint,category:string,price:decimal(12,2)>" in plan
    assert "ReadSchema: struct<id:bigint>" in plan


@pytest.mark.parametrize("spare_bytes", [0, -1])
def test_products_are_broadcast_only_within_threshold(
    spark, folder, settings, capsys, spare_bytes
):
    warehouse = Warehouse.at(spark, folder, NOW)
    threshold = input_bytes(warehouse.shop.products) + spare_bytes
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    warehouse.priced_lines.explain("extended")
    assert ("strategy=broadcast" in capsys.readouterr().out) == (spare_bytes == 0)


def test_fact_skips_aggregation_when_order_totals_are_not_selected(warehouse, capsys):
    warehouse["fct_sales"].select("sales_id", "revenue").explain()
    assert not re.search("Aggregate|Window", capsys.readouterr().out)


def test_large_fact_shuffles_its_lines_once_by_product_and_once_by_order(
    spark, small_data, as_if_large, capsys
):
    queries.fct_sales(spark, small_data).explain()
    plan = capsys.readouterr().out
    # Each key appears twice because the products or orders side of the join is also shuffled.
    shuffle_keys = re.findall(r"Exchange hashpartitioning\((\w+)#", plan)
    assert sorted(shuffle_keys) == ["order_id", "order_id", "product_id", "product_id"]
    assert plan.count("FileScan") == 3


@pytest.mark.parametrize("grain", ["sales", "product_sales"])
def test_skewed_order_is_salted_without_relying_on_session_config(
    spark, odd_data, as_if_large, capsys, grain
):
    getattr(Warehouse.at(spark, odd_data, NOW), grain).explain()
    secondary_keys = re.findall(
        r"hashpartitioning\(order_id#\w+, (\w+)", capsys.readouterr().out
    )
    assert secondary_keys == ["_salt", "_salt"]


@pytest.mark.parametrize(
    "model", ["stg_users", "stg_products", "stg_orders", "stg_order_items"]
)
def test_staging_does_not_shuffle(warehouse, capsys, model):
    warehouse[model].explain()
    assert "Exchange" not in capsys.readouterr().out


def test_selected_models_are_in_dependency_order():
    assert [model.name for model in select_models("+dim_users", "kpi_daily_sales")] == [
        "stg_users",
        "stg_products",
        "stg_orders",
        "stg_order_items",
        "int_order_aggregates",
        "int_user_metrics",
        "dim_users",
        "kpi_daily_sales",
    ]


@pytest.mark.parametrize("selector", ["mart", "+marts", "shop_users", ""])
def test_unknown_selector_is_rejected(selector):
    with pytest.raises(ValueError, match="Unknown selector"):
        select_models(selector)
