"""Tests for batch jobs: published outputs, preserved data and failure handling."""

from __future__ import annotations

import shutil
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.shops import NOW, at, clean_tables, collect_sorted_rows, write_tables
from tillmart.jobs import queries, refresh, sql
from tillmart.jobs.build import build
from tillmart.jobs.extract import extract_sources
from tillmart.loading.marker import LoadMarker
from tillmart.plans.warehouse import Warehouse
from tillmart.quality.suite import select_tests
from tillmart.session import materialize
from tillmart.sources.schemas import INCOMING_ORDER_LINES, ORDER_LINES, ORDERS, USERS
from tillmart.sources.tables import ShopTables

CLEAN_ROW_COUNTS = {
    "fct_sales": 4,
    "dim_users": 2,
    "kpi_daily_sales": 3,
    "kpi_category_sales": 2,
}


@pytest.fixture(scope="module")
def clean(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("clean"), clean_tables())


@pytest.fixture(scope="module")
def faulty(tmp_path_factory):
    """Write the clean dataset plus one user with a null email."""
    tables = clean_tables()
    tables[USERS] = [*tables[USERS], (3, "Clara", "Cedar", None, None)]
    return write_tables(tmp_path_factory.mktemp("faulty"), tables)


@pytest.fixture(scope="module")
def odd_fact(spark, odd_data):
    return materialize(Warehouse.at(spark, odd_data, NOW)["fct_sales"], "test")


def test_refresh_times_out_when_load_does_not_finish(spark, clean, tmp_path):
    marker = LoadMarker(str(tmp_path), "run 1")
    target = str(tmp_path / "marts")
    with pytest.raises(TimeoutError):
        refresh.refresh(spark, clean, target, NOW, load_marker=marker, timeout=0.1)
    assert not Path(target).exists()


@pytest.mark.parametrize(
    ("selectors", "count"),
    [
        ((), 17),
        (("sources",), 15),
        (("staging",), 15),
        (("marts",), 2),
        (("shop_orders",), 4),
    ],
)
def test_data_tests_can_be_selected_by_table_or_layer(selectors, count):
    assert len(select_tests(*selectors)) == count


def test_second_extract_overwrites_the_first(spark, clean, odd_data, tmp_path):
    for source in (clean, odd_data):
        extract_sources(spark, source, str(tmp_path))
    assert_same_rows(
        ShopTables.at(spark, str(tmp_path)).users, ShopTables.at(spark, odd_data).users
    )


def test_each_customer_is_written_to_one_bucket(spark, odd_data):
    customers = queries.sink_fct_by_customer(spark, odd_data)
    assert set(collect_sorted_rows(customers, "bucket")) == {(0,), (1,)}
    assert_matches_sql(customers.drop("bucket"), sql.SALES_PER_CUSTOMER_SQL, odd_data)
