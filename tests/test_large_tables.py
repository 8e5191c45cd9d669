"""Tests for shuffle and partitioning behavior on the large-table code paths."""

from __future__ import annotations

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows, shuffled_columns
from tests.shops import NOW, clean_tables, collect_sorted_rows, write_tables
from tillmart.jobs import layouts
from tillmart.jobs import queries as jobs
from tillmart.jobs.build import build
from tillmart.jobs.sql import SALES_PER_DATE_SQL
from tillmart.learning.recommendations import Recommender
from tillmart.operators import joins, sizing
from tillmart.plans import sql
from tillmart.plans.warehouse import Warehouse
from tillmart.quality import checks
from tillmart.quality.suite import run_tests, select_tests
from tillmart.reports.queries import sales_by_segment_and_age
from tillmart.reports.sql import SALES_BY_SEGMENT_AND_AGE_SQL
from tillmart.session import materialize, create_small_dataframe
from tillmart.sources.schemas import INCOMING_ORDER_LINES, ORDER_CHANGES, ORDER_LINES
from tillmart.sources.store import TableStore

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("clean"), clean_tables())


@pytest.fixture
def warehouse(spark, folder):
    return Warehouse.at(spark, folder, NOW)


@pytest.mark.parametrize(
    ("model", "key", "statement"),
    [
        pytest.param(
            "int_order_aggregates",
            "product_id",
            sql.INT_ORDER_AGGREGATES_SQL,
            id="sums",
        ),
        pytest.param("fct_sales", "order_id", sql.FCT_SALES_SQL, id="fact"),
    ],
)
def test_join_partition_count_scales_with_input_size(
    spark, odd_data, monkeypatch, capsys, model, key, statement
):
    warehouse = Warehouse.at(spark, odd_data, NOW)
    column_bytes = sizing.input_bytes(warehouse.shop.lines) // len(
        warehouse.shop.lines.columns
    )
    monkeypatch.setattr(sizing, "_COLUMN_BYTES_PER_TASK", column_bytes // 9)
    warehouse[model].explain()
    partition_counts = re.findall(
        rf"hashpartitioning\({key}#.*, (\d+)\)", capsys.readouterr().out
    )
    assert max(map(int, partition_counts)) >= 9
    assert_matches_sql(warehouse[model], statement, odd_data)


@pytest.fixture
def repeating_sales(spark):
    ids = [*map(str, range(100)), "7", "7", "8", None, None]
    return create_small_dataframe(
        spark, list(enumerate(ids)), "revenue int, sales_id string"
    )


@pytest.fixture
def grouped_texts(monkeypatch):
    """Record how many candidate rows each key check groups by the full string key."""
    original_split, counts = checks.split_by_keys, []

    def split_and_count(*args):
        parts = original_split(*args)
        counts.append(parts[0].count())
        return parts

    monkeypatch.setattr(checks, "split_by_keys", split_and_count)
    return counts


def test_uniqueness_check_groups_only_keys_with_duplicate_hashes(
    spark, warehouse, repeating_sales, grouped_texts
):
    warehouse.use_stored("fct_sales", repeating_sales)
    report = run_tests(spark, warehouse, select_tests("fct_sales"))
    assert (list(report.failures.values()), grouped_texts) == ([2, 1], [5])


def test_key_summary_groups_only_keys_with_duplicate_hashes(
    repeating_sales, grouped_texts
):
    assert collect_sorted_rows(checks.key_summary(repeating_sales, ["sales_id"])) == [
        (105, 2, 100, 2, "fail")
    ]
    assert grouped_texts == [5]


def test_fact_by_date_shuffles_only_the_rewritten_date(
    spark, folder, shuffled_for_writing
):
    daily_sales = jobs.sink_fct_partitioned(spark, folder)
    assert_matches_sql(daily_sales, SALES_PER_DATE_SQL, folder)
    assert (
        shuffled_for_writing("sales_id")
        == max(collect_sorted_rows(daily_sales, "order_date", "row_count"))[1]
    )


def test_fact_by_customer_does_not_shuffle_surrogate_key(
    warehouse, tmp_path, monkeypatch
):
    saved_dfs = []
    monkeypatch.setattr(
        DataFrameWriter, "saveAsTable", lambda writer, _: saved_dfs.append(writer._df)
    )
    layouts.write_by_customer(warehouse["fct_sales"], "by_customer", str(tmp_path))
    assert {"customer_id", "sales_id"} - set().union(
        *shuffled_columns(saved_dfs[0])
    ) == {"sales_id"}
    assert_same_rows(saved_dfs[0], warehouse["fct_sales"])


def test_category_kpis_sum_amounts_only_for_product_rows(warehouse, capsys):
    warehouse["kpi_category_sales"].explain()
    partial_sums = re.findall(
        r"partial_sum\((CASE WHEN of_product)?", capsys.readouterr().out
    )
    assert partial_sums.count("CASE WHEN of_product") == 2


def test_fact_does_not_shuffle_columns_derived_from_timestamp_or_price(
    spark, small_data
):
    fact = Warehouse.at(spark, small_data, NOW)["fct_sales"]
    shuffled = set().union(*shuffled_columns(fact))
    assert {"order_timestamp", "unit_price"} <= shuffled
    assert not shuffled & {
        "order_date",
        "order_hour",
        "season",
        "price_category",
        "revenue_cents",
    }
    assert_matches_sql(fact, sql.FCT_SALES_SQL, small_data)


def test_daily_kpis_shuffle_ids_without_amounts(spark, odd_data, tmp_path):
    warehouse = Warehouse.at(spark, odd_data, NOW)
    store = TableStore(spark, str(tmp_path))
    warehouse.use_stored(
        "fct_sales", store.replace("fct_sales", warehouse["fct_sales"])
    )
    daily_kpis = warehouse["kpi_daily_sales"]
    assert [
        len(cols) for cols in shuffled_columns(daily_kpis) if "customer_id" in cols
    ] == [3, 3]
    assert_matches_sql(daily_kpis, sql.KPI_DAILY_SALES_SQL, odd_data)


def test_bestseller_baseline_does_not_reshuffle_purchases(spark):
    train_date = date(2023, 1, 1)
    test_date = date(2023, 3, 1)
    train = [(1, 10), (2, 10), (3, 10), (1, 11), (2, 11), (4, 12)]
    test = [(1, 12), (3, 12), (4, 10), (5, 10)]
    rows = [
        (*pair, "cables", train_date if pair in train else test_date)
        for pair in train + test
    ]
    schema = "customer_id bigint, product_id bigint, category string, order_date date"
    model = Recommender(
        create_small_dataframe(spark, rows, schema), date(2023, 2, 1), count=1
    )
    metrics = model.quality(
        create_small_dataframe(
            spark, [(3, 12)], "customer_id bigint, product_id bigint"
        )
    )
    assert {"customer_id", "product_id", "category"} not in shuffled_columns(metrics)
    assert tuple(metrics.first()) == pytest.approx((3, 1 / 3, 2 / 3))


def test_uniqueness_check_shuffles_short_hashes_and_resolves_collisions(
    spark, grouped_texts
):
    keys = spark.range(300_001).selectExpr("CAST(id % 300000 AS string) AS sales_id")
    assert collect_sorted_rows(
        checks.find_duplicate_keys_by_hash(keys, ["sales_id"])
    ) == [("0", 2)]
    assert 2 < grouped_texts[0] < 100


@pytest.fixture
def many_tasks(spark, small_data, monkeypatch):
    """Return the sample warehouse, with sizing patched so orders and lines each need 9+ tasks."""
    warehouse = Warehouse.at(spark, small_data, NOW)
    tables = warehouse.shop.orders, warehouse.shop.lines
    column_bytes = min(sizing.input_bytes(df) // len(df.columns) for df in tables)
    monkeypatch.setattr(sizing, "_COLUMN_BYTES_PER_TASK", column_bytes // 9)
    return warehouse


def test_skewed_order_is_not_shuffled_into_one_partition(many_tasks):
    lines = many_tasks.shop.lines.withColumn("order_id", F.lit(1).cast("bigint"))
    skewed_warehouse = many_tasks.over(many_tasks.shop.orders, lines)
    assert sizing.estimate_task_count(skewed_warehouse.priced_lines) >= 9
    assert skewed_warehouse.lines_by_order is skewed_warehouse.priced_lines


def test_large_order_batch_prefilters_lines_before_join(spark, small_data, monkeypatch):
    warehouse = Warehouse.at(spark, small_data, NOW)
    join_input_counts = []

    def count_and_join(table, batch, key):
        join_input_counts.append(table.count())
        return joins.semi_join(table, batch, key)

    monkeypatch.setattr("tillmart.plans.warehouse.semi_join", count_and_join)
    subset = warehouse.for_orders(
        materialize(warehouse.shop.orders.filter("id <= 20"), "test")
    )
    expected = warehouse.shop.lines.join(
        subset.shop.orders, F.expr("order_id = id"), "left_semi"
    )
    assert_same_rows(subset.shop.lines, expected)
    assert 0 < join_input_counts[0] == expected.count()


def test_fact_dictionary_encodes_product_but_not_order_columns(
    spark, small_data, tmp_path
):
    fact = build(spark, small_data, str(tmp_path), NOW, ["fct_sales"]).read("fct_sales")
    columns = pq.read_metadata(fact.inputFiles()[0]).row_group(0).to_dict()["columns"]
    dict_encoded = {
        column["path_in_schema"] for column in columns if column["has_dictionary_page"]
    }
    assert "product_name" in dict_encoded
    assert not dict_encoded & {
        "order_id",
        "customer_id",
        "order_timestamp",
        "order_total",
    }
    assert_matches_sql(fact, sql.FCT_SALES_SQL, small_data)


def test_segment_report_reuses_sized_partitions_for_aggregation_and_join(
    spark, many_tasks, small_data, capsys
):
    report = sales_by_segment_and_age(spark, small_data)
    report.explain()
    partition_counts = re.findall(
        r"hashpartitioning\(order_id#.*, (\d+)\)", capsys.readouterr().out
    )
    assert len(partition_counts) == 2 and min(map(int, partition_counts)) >= 9
    assert_matches_sql(report, SALES_BY_SEGMENT_AND_AGE_SQL, small_data)
