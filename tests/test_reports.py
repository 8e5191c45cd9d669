"""Test reports on a small dataset against hand-computed results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from tests.shops import NOW, at, clean_tables, collect_sorted_rows, write_tables
from tillmart.plans.warehouse import Warehouse
from tillmart.reports import baskets, catalog, customers, queries, sales
from tillmart.sources.schemas import CATALOG_FILE, ORDER_LINES, ORDERS, PRODUCTS


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    return Warehouse.at(
        spark, write_tables(tmp_path_factory.mktemp("clean"), clean_tables()), NOW
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write the clean dataset plus a spring order of five cords, for total revenue of 62,500."""
    tables = clean_tables()
    tables[PRODUCTS] = [*tables[PRODUCTS], (12, "Cord", "cables", Decimal(200), None)]
    tables[ORDERS] = [*tables[ORDERS], (103, 2, at("2024-03-01"), " EASTMERE ")]
    tables[ORDER_LINES] = [*tables[ORDER_LINES], (103, 12, 5)]
    records = ["Cable,,n/a,", "Cable,,600,", "Cable,,7,", "Cord,,200,"]
    tables[CATALOG_FILE] = list(enumerate(records))
    return write_tables(tmp_path_factory.mktemp("spring"), tables)


@pytest.mark.parametrize(
    ("query", "column", "values"),
    [
        (queries.daily_latest_first, "total_revenue", [1000, 500, 31_000, 30_000]),
        (queries.top_categories_by_revenue, "category", ["cameras", "cables"]),
        (queries.catalog_category_profile, "product_count", [2, 1]),
        (queries.latest_sales, "order_id", [103, 101, 100, 100, 102]),
    ],
)
def test_reports_return_rows_in_expected_order(
    spark, folder, as_if_large, query, column, values
):
    assert [row[column] for row in query(spark, folder).collect()] == values


def test_sales_by_city_normalizes_city_names(spark, folder):
    assert collect_sorted_rows(queries.sales_by_city(spark, folder)) == [
        (None, 1, 1, 30_000, 0.48),
        ("eastmere", 2, 2, 32_000, 0.512),
        ("westford", 1, 1, 500, 0.008),
    ]


def test_cohort_retention_omits_months_without_orders(spark, folder):
    assert collect_sorted_rows(queries.monthly_cohort_retention(spark, folder)) == [
        (date(2023, 12, 1), 0, 1, 1, 1.0, 30_000),
        (date(2023, 12, 1), 1, 1, 1, 1.0, 31_000),
        (date(2024, 1, 1), 0, 1, 1, 1.0, 500),
        (date(2024, 1, 1), 2, 1, 1, 1.0, 1000),
    ]


def test_top_products_include_category_revenue_share(spark, folder):
    assert collect_sorted_rows(queries.top_products_per_category(spark, folder)) == [
        (10, "cables", 1, "Cable", 3, 1500, 0.6),
        (11, "cameras", 1, "Camera", 2, 60_000, 1.0),
        (12, "cables", 2, "Cord", 5, 1000, 0.4),
    ]


def test_price_restatement_uses_first_valid_catalog_record(spark, folder):
    actual = collect_sorted_rows(queries.catalog_price_restatement(spark, folder))
    assert actual == [(10, 500, 600, 3, 1500, 1800)]


def test_cube_counts_distinct_orders_at_every_grouping_level(spark, folder):
    rows = collect_sorted_rows(queries.sales_cube_season_category_band(spark, folder))
    cells = {row[:4]: row[4:] for row in rows}
    assert len(cells) == 3 + 3 + 3 + 2 + 2 + 2 + 2 + 1
    assert cells[0, "Winter", "cables", "Budget"] == (2, 2, 1500)
    assert cells[3, "Winter", None, None] == (3, 2, 61_500)
    assert cells[5, None, "cables", None] == (3, 2, 2500)
    assert cells[6, None, None, "Luxury"] == (2, 1, 60_000)
    assert cells[7, None, None, None] == (4, 2, 62_500)


@pytest.mark.parametrize(("count", "orders"), [(1, [101]), (3, [101, 100, 100])])
def test_newest_sales_include_earlier_days_when_needed(warehouse, count, orders):
    actual = collect_sorted_rows(
        sales.newest_sales(warehouse, count), "row_no", "order_id"
    )
    assert actual == list(enumerate(orders, 1))


def test_newest_sales_skip_latest_order_without_lines(spark, tmp_path):
    tables = clean_tables()
    tables[ORDERS] = [*tables[ORDERS], (103, 1, at("2031-01-01"), None)]
    warehouse = Warehouse.at(spark, write_tables(tmp_path, tables), NOW)
    assert collect_sorted_rows(sales.newest_sales(warehouse, 1), "order_id") == [(101,)]


def test_daily_trend_includes_days_without_sales(warehouse):
    metrics_by_day = {
        day: metrics
        for day, *metrics in collect_sorted_rows(
            sales.daily_trend(warehouse.order_sales)
        )
    }
    assert len(metrics_by_day) == 14
    assert metrics_by_day[date(2023, 12, 25)] == [0, 15_000.0, 30_000, None]
    assert metrics_by_day[date(2023, 12, 31)] == [0, 0.0, 30_000, 0.0]
    assert metrics_by_day[date(2024, 1, 6)] == [500, 4500.0, 31_500, None]


def test_segment_transitions_omit_intermediate_same_day_segments(warehouse):
    assert collect_sorted_rows(
        customers.segment_transitions(warehouse.order_sales)
    ) == [
        (1, date(2023, 12, 24), "No purchases", "Regular", 30_000),
        (1, date(2024, 1, 5), "Regular", "VIP", 61_000),
        (2, date(2024, 1, 6), "No purchases", "New", 500),
    ]


def test_product_crossing_abc_threshold_stays_in_higher_class(warehouse):
    classes_df = catalog.abc_classes(warehouse.product_sales)
    assert collect_sorted_rows(classes_df, "place", "product_id", "abc_class") == [
        (1, 11, "A"),
        (2, 10, "C"),
    ]


def test_lift_includes_single_product_orders(warehouse):
    [pair] = collect_sorted_rows(
        baskets.frequently_bought_together(warehouse.shop.lines, min_baskets=1)
    )
    assert pair == (10, 11, 1, 0.5, 0.5, 0.75)
