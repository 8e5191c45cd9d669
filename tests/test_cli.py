"""Tests for the CLI, invoked as a scheduler would invoke it."""

from __future__ import annotations

import shlex

import pyarrow.parquet as pq
import pytest

from tests.shops import (
    make_arrow_table,
    clean_tables,
    delete,
    collect_sorted_rows,
    write_tables,
)
from tillmart.cli import main
from tillmart.sources.schemas import ORDER_CHANGES
from tillmart.sources.store import TableStore
from tillmart.sources.tables import ShopTables


@pytest.fixture
def run(spark):
    return lambda command: main(shlex.split(command), spark)


def test_generated_shop_refreshes_and_passes_data_tests(spark, run, tmp_path):
    tables, marts, catalog = (
        tmp_path / name for name in ("tables", "marts", "catalog.csv")
    )
    catalog.write_text(
        "Cable,cables,500,\nCamera,cameras,30000,\nCable,cables,1,\nbroken\n"
    )
    generate_cmd = f"generate --tables {tables} --catalog {catalog} --lines 30 --now 2024-03-01T12:00"
    assert [run(generate_cmd), run(generate_cmd)] == [0, 0]
    shop = ShopTables.at(spark, str(tables))
    assert [table.count() for table in (shop.users, shop.products, shop.orders)] == [
        5,
        2,
        10,
    ]

    assert run(f"refresh --source {tables} --marts {marts} --gate") == 0
    assert TableStore(spark, str(marts)).read("fct_sales").count() == shop.lines.count()
    layout_cmd = f"lay-out --marts {marts} --folder {tmp_path / 'by-date'}"
    assert [run(layout_cmd), run(f"{layout_cmd} --grain day")] == [0, 0]
    assert run(f"dictionary --target {tmp_path / 'dictionary'}") == 0
    assert (
        run(f"compare --old {marts} --new {marts} --target {tmp_path / 'differences'}")
        == 0
    )
    # Simulate a new session without a persistent catalog: the command must re-register the models.
    spark.sql("DROP VIEW public_staging.stg_orders")
    assert run(f"sql --marts {marts} 'SELECT * FROM public_staging.stg_orders'") == 0
    assert (
        run(
            f"sql --marts {marts} 'SELECT * FROM dim_users' --output {tmp_path / 'users'}"
        )
        == 0
    )
    assert pq.read_table(tmp_path / "users").num_rows == 5


def test_refresh_waits_for_load_marker_of_same_run(run, tmp_path):
    tables = tmp_path / "tables"
    markers = tmp_path / "markers"
    existing = write_tables(tmp_path / "export", clean_tables())
    load_cmd = (
        f"load --inputs {tmp_path / 'nothing'} --tables {tables} --existing {existing}"
    )
    assert run(f"{load_cmd} --marker {markers} 2024-03-01T12:00") == 0
    refresh_cmd = (
        f"refresh --source {tables} --marts {tmp_path / 'marts'} --timeout 0.1"
    )
    assert run(f"{refresh_cmd} --wait-for {markers} 2024-03-01T12:00") == 0
    with pytest.raises(TimeoutError):
        run(f"{refresh_cmd} --wait-for {markers} 2024-03-01T12:01")


def test_failed_data_test_fails_the_command_after_all_have_run(run, odd_data, capsys):
    assert run(f"test --source {odd_data} --select shop_products") == 1
    captured = capsys.readouterr()
    assert (captured.out.count("|pass"), captured.out.count("|fail ")) == (2, 2)
    assert "unique shop_products.name" in captured.err


def test_stale_source_fails_the_command(run, odd_data):
    assert run(f"freshness --source {odd_data} --now 2024-01-01T06:00") == 0
    assert run(f"freshness --source {odd_data} --now 2024-01-02T06:00") == 1


def test_stream_processes_available_files_and_stops(spark, run, tmp_path):
    feed = tmp_path / "feed"
    target = tmp_path / "target"
    feed.mkdir()
    for name in ("0.parquet", "1.parquet"):
        pq.write_table(make_arrow_table(ORDER_CHANGES, [delete(1, 100)]), feed / name)
    source = write_tables(tmp_path / "export", clean_tables())
    path_args = f"--feed {feed} --source {source} --target {target}"
    assert run(f"stream orders {path_args} --files-per-batch 1") == 0
    assert TableStore(spark, str(target)).notes["last_batch"][1] == 1
    assert run(f"restate --source {source} --inputs {source} --target {target}") == 0
    assert run(f"compact --target {target}") == 0
    orders = TableStore(spark, str(target)).read("orders")
    assert collect_sorted_rows(orders, "id", "is_deleted") == [
        (100, True),
        (101, False),
        (102, False),
    ]


def test_query_is_listed_and_written_as_of_the_given_time(run, tmp_path, capsys):
    assert run("queries") == 0
    assert "stg_users " in capsys.readouterr().out
    source = write_tables(tmp_path / "export", clean_tables())
    output = tmp_path / "result"
    assert (
        run(f"query stg_users --source {source} --output {output} --now 2030-05-01")
        == 0
    )
    assert pq.read_table(output)["age"].to_pylist() == [40, None]


@pytest.mark.parametrize(
    "command", ["", "query no_such_query --source x", "build --source x"]
)
def test_invalid_arguments_fail_fast(run, command):
    with pytest.raises(SystemExit):
        run(command)
