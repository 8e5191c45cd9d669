"""Tests for loading: validation rules, ID assignment, quarantine, reruns and interrupted runs."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from tests.shops import NOW, at, clean_tables, collect_sorted_rows, write_tables
from tillmart.loading import queries
from tillmart.loading.generator import Generator
from tillmart.loading.synthetic import generate_and_load
from tillmart.sources.catalog import parse_catalog, read_catalog_text
from tillmart.sources.schemas import ORDER_LINES, ORDERS, PRODUCTS, USERS
from tillmart.sources.tables import ShopTables

SENT_AT = at("2024-01-25 10:00")
ORDER_TIME = at("2024-01-24 08:00")

# All names and email addresses are fictional.
INCOMING_ROWS = {
    USERS: [
        (1, SENT_AT, None, "Elm", "new@shop.example", None),
        (2, SENT_AT, "Clara", "Elm", "new@shop.example", None),
        (2, SENT_AT, "Clara", "Elm", "new@shop.example", None),
        (3, SENT_AT, "Denis", "Elm", "new@shop.example", None),
        (4, SENT_AT, "Elena", "Elm", "ada@shop.example", None),
        (5, SENT_AT, "Felix", "Elm", None, None),
        (6, SENT_AT, "Greta", "Elm", None, None),
    ],
    PRODUCTS: [(1, "Lamp,lighting,15,")],
    ORDERS: [
        (1, SENT_AT, 1, ORDER_TIME, None),
        (2, SENT_AT, 1, ORDER_TIME, None),
        (3, SENT_AT, 7, None, "x" * 51),
    ],
    ORDER_LINES: [
        (1, SENT_AT, 100, 10, 9),
        (2, SENT_AT, 101, 11, 0),
        (3, SENT_AT, 101, 11, None),
        (4, SENT_AT, 101, 11, 2),
        (5, SENT_AT, 103, 10, 1),
    ],
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    return ShopTables.at(
        spark, write_tables(tmp_path_factory.mktemp("clean"), clean_tables())
    )


@pytest.fixture(scope="module")
def target(tmp_path_factory):
    return str(tmp_path_factory.mktemp("loaded"))


def new_rows(store, table):
    return store.read(table.name).filter(F.col("seq").isNotNull())


def test_catalog_lines_are_numbered_in_file_order(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": 64})
    (tmp_path / "b.csv").write_text("Last,cables,n/a,\n")
    (tmp_path / "a.csv").write_text(
        "".join(f"Item {n},cables,{n}.5,\r\n" for n in range(1, 13))
    )
    parsed = parse_catalog(read_catalog_text(spark, str(tmp_path)))
    expected = [(n, "ok", Decimal(f"{n}.5")) for n in range(1, 13)]
    assert collect_sorted_rows(parsed, "line_no", "status", "price") == [
        *expected,
        (13, "bad_price", None),
    ]


def test_generated_users_have_valid_ages_and_unique_emails(spark, odd_data):
    users = collect_sorted_rows(
        queries.gen_users(spark, odd_data), "email", "birthdate", "name"
    )
    assert (
        len({email for email, *_ in users})
        == ShopTables.at(spark, odd_data).users.count()
    )
    assert all(
        date(1954, 1, 31) <= birthdate <= date(2010, 1, 31) for _, birthdate, _ in users
    )
    assert all(0 < len(name) <= 50 for *_, name in users)


def test_generated_orders_and_lines_have_valid_foreign_keys(spark, odd_data):
    shop = ShopTables.at(spark, odd_data)
    user_ids, order_ids, product_ids = (
        {id_ for (id_,) in collect_sorted_rows(shop[table], "id")}
        for table in (USERS, ORDERS, PRODUCTS)
    )
    new_orders = collect_sorted_rows(
        queries.gen_orders(spark, odd_data), "user_id", "order_timestamp"
    )
    assert len(new_orders) == len(order_ids)
    assert all(
        user in user_ids and at("2024-01-24") <= t <= at("2024-01-31")
        for user, t in new_orders
    )
    lines = collect_sorted_rows(
        queries.gen_order_lines(spark, odd_data), "order_id", "product_id", "quantity"
    )
    line_order_ids, line_product_ids, quantities = map(set, zip(*lines, strict=True))
    assert line_order_ids <= order_ids
    assert (line_product_ids, quantities) == (product_ids, {1, 2})


def test_generator_depends_on_the_seed_and_not_on_partitioning(shop, settings):
    baseline = collect_sorted_rows(Generator(shop, NOW, seed=1).order_lines(50))
    assert collect_sorted_rows(Generator(shop, NOW, seed=2).order_lines(50)) != baseline
    settings(
        {"spark.sql.leafNodeDefaultParallelism": 7, "spark.sql.shuffle.partitions": 3}
    )
    assert collect_sorted_rows(Generator(shop, NOW, seed=1).order_lines(50)) == baseline


def test_generated_rows_pass_load_validation(spark, odd_data):
    for row in queries.generate_and_load_job(spark, odd_data).collect():
        assert row.offered == (
            0 if row.table_name == PRODUCTS.name else row.rows_before // 10
        )
        assert (row.rejected, row.rows_after) == (0, row.rows_before + row.inserted)
