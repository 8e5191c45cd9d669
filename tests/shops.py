"""Builders for small shop datasets. All people, addresses and malformed records are synthetic."""

from __future__ import annotations

import json
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillmart.cdc.messages import ORDERS_TOPIC
from tillmart.functions.calendar import epoch_micros
from tillmart.sources.partitioning import IDS_PER_RANGE_SETTING
from tillmart.sources.schemas import (
    CATALOG_FILE,
    INCOMING_ORDER_LINES,
    INCOMING_ORDERS,
    INCOMING_USERS,
    ORDER_CHANGES,
    ORDER_LINES,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
    USERS,
    Table,
)
from tillmart.sources.tables import table_path

Rows = Sequence[Sequence[Any]]

NOW = datetime(2024, 1, 31, tzinfo=timezone.utc)
# Spark settings that force small tables to use the query plans intended for large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 4,
    IDS_PER_RANGE_SETTING: 256,
}
ALL_TABLES = (
    *SHOP_TABLES,
    CATALOG_FILE,
    INCOMING_USERS,
    INCOMING_ORDERS,
    INCOMING_ORDER_LINES,
    ORDER_CHANGES,
)


def at(text: str) -> datetime:
    """Parse an ISO timestamp without a time zone into a naive datetime."""
    return datetime.fromisoformat(text)


def make_arrow_table(table: Table, rows: Rows) -> pa.Table:
    """Build an Arrow table from rows using the table's declared schema."""
    records = [dict(zip(table.schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema))


def make_df(spark: SparkSession, table: Table, rows: Rows) -> DataFrame:
    """Build a DataFrame from rows using the table's declared schema."""
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_tables(export_dir: Path, tables: Mapping[Table, Rows]) -> str:
    """Write all tables to an export directory as Parquet. Omitted tables are written empty."""
    export_dir.mkdir(exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            make_arrow_table(table, tables.get(table, ())),
            table_path(str(export_dir), table),
        )
    return str(export_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple[Any, ...]]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def message(
    offset: int, key: str | None, value: str | None, time: str = "2024-01-25 10:00"
) -> tuple[Any, ...]:
    """Build a change feed row for the orders topic."""
    return (offset, 0, ORDERS_TOPIC, at(time), key, value)


def upsert_message(
    offset: int,
    order_id: int,
    user_id: int,
    order_time: str,
    city: str | None = None,
    **kwargs: str,
) -> tuple[Any, ...]:
    """Build a CDC message that upserts an order."""
    micros = epoch_micros(at(order_time))
    payload = {
        "id": order_id,
        "user_id": user_id,
        "order_timestamp": micros,
        "delivery_city": city,
    }
    return message(offset, json.dumps({"id": order_id}), json.dumps(payload), **kwargs)


def delete(offset: int, order_id: int, **kwargs: str) -> tuple[Any, ...]:
    """Build a tombstone message that deletes an order."""
    return message(offset, json.dumps({"id": order_id}), None, **kwargs)


def clean_tables() -> dict[Table, Rows]:
    """Return a minimal shop dataset that passes every data quality check."""
    return {
        USERS: [
            (1, "Ada", "Alder", "ada@shop.example", date(1990, 5, 1)),
            (2, "Boris", "Birch", "boris@shop.example", None),
        ],
        PRODUCTS: [
            (10, "Cable", "cables", Decimal("500"), None),
            (11, "Camera", "cameras", Decimal("30000"), "With a lens"),
        ],
        ORDERS: [
            (100, 1, at("2024-01-05 09:00"), "Eastmere"),
            (101, 2, at("2024-01-06 10:00"), "Westford"),
            (102, 1, at("2023-12-24 11:00"), None),
        ],
        ORDER_LINES: [(100, 10, 2), (100, 11, 1), (101, 10, 1), (102, 11, 1)],
    }


def edge_case_tables() -> dict[Table, Rows]:
    """Generate all nine tables from edge-case values, each with a hot key in about a third of its rows."""
    rng = random.Random(7)
    long_text, large_id = "ж" * 51, 2**40

    def sample_skewed(hot_value: Any, other_values: Sequence[Any]) -> Any:
        return hot_value if rng.random() < 1 / 3 else rng.choice(other_values)

    def random_user() -> tuple[Any, ...]:
        email = f"user{rng.randrange(60)}@shop.example"
        emails = [
            email,
            email,
            email,
            email.upper(),
            f"{email} ",
            None,
            None,
            "",
            long_text,
        ]
        birth_dates = [
            None,
            date(1900, 1, 1),
            date(2004, 2, 29),
            date(2006, 1, 31),
            date(2025, 6, 1),
        ]
        return (
            rng.choice(["Ада", " ада ", "Boris", "", "😀" * 50, long_text]),
            rng.choice(["Alder", "ALDER", "Birch", "Cedar"]),
            sample_skewed("none@shop.example", emails),
            rng.choice(
                [*birth_dates, date(1973, 1, 31), date(1973, 2, 1), date(1990, 5, 1)]
            ),
        )

    def random_timestamp() -> datetime:
        # Includes times in the DST gap and overlap of the test time zone.
        base_times = [
            "2023-03-12 02:30",
            "2023-11-05 01:30",
            "2023-12-31 23:59:59.999999",
            "2022-06-01",
        ]
        return sample_skewed(
            at("2023-11-17 12:00"),
            [at(t) - timedelta(rng.randrange(9)) for t in base_times],
        )

    def random_city() -> str | None:
        return sample_skewed(
            "Ёлкино", ["ёлкино ", "Ёлкино", "Westford", "", " ", None, long_text]
        )

    def random_quantity() -> int | None:
        return rng.choice([1, 1, 1, 2, 2, 40, 0, -3, None])

    def make_incoming_rows(count: int, row_factory: Any) -> list[tuple[Any, ...]]:
        start = at("2024-01-24 23:00")
        minute = timedelta(minutes=1)
        rows = [
            (3 * n, start + minute * rng.randrange(6000), *row_factory())
            for n in range(count)
        ]
        return rng.sample(
            rows + rows[:9] + rows[:1] * (count // 2), count + 9 + count // 2
        )

    user_ids = [*range(1, 80), large_id]
    product_ids = [*range(1, 60), large_id]
    order_ids = [*range(1, 400, 2), large_id]
    feed_only_ids = list(range(1000, 1020))
    prices = [
        "0",
        "-5",
        "0.01",
        "999.99",
        "1000",
        "5000",
        "5000.50",
        "5001",
        "20000",
        "20000.01",
    ]
    product_names = [f"Item {n}" for n in range(45)]

    order_line_keys = {
        (
            rng.choice([*order_ids[:-20], *feed_only_ids]),
            sample_skewed(1, [*product_ids[:20], 99]),
        )
        for _ in range(800)
    }
    order_line_keys |= {(3, product_id) for product_id in range(1, 330)} | {
        (large_id, large_id)
    }

    csv_records = [
        *(
            f"{name},cables,{rng.choice(['15', '15.5', '700.25', ''])},text"
            for name in product_names[:30]
        ),
        *(
            '"Lamp, ""big""",lighting,10,""',
            ",,,",
            "name,category,price,description",
            "",
        ),
        *(
            '"Open,cables,1,x',
            'a"b,cables,1,x',
            "a,b,1",
            "a,b,1,c,d",
            f"{long_text},cables,1,",
        ),
        *(
            f"Bad,cables,{bad_price},"
            for bad_price in ("0.00", "-250", "1e3", "12 490", "15.999", "1" * 11)
        ),
    ]

    def random_change(offset: int) -> tuple[Any, ...]:
        order_id = sample_skewed(5, [*order_ids[:40], *feed_only_ids[:15]])
        sent_at = str(
            at("2024-01-24") + timedelta(minutes=20 * offset + rng.randrange(-50, 50))
        )
        key = json.dumps({"id": order_id})
        malformed_messages = [
            (None, None),
            ("junk", "{}"),
            (key, ""),
            (key, '{"id":5,"user_id":1'),
            (
                key,
                json.dumps({"id": order_id, "user_id": 1, "order_timestamp": "today"}),
            ),
            (key, json.dumps({"id": -1, "user_id": 1, "order_timestamp": 0})),
        ]
        upsert = upsert_message(
            offset,
            order_id,
            sample_skewed(1, [2, 3, 999]),
            str(random_timestamp()),
            random_city(),
            time=sent_at,
        )
        row = rng.choice([*[upsert] * 6, delete(offset, order_id, time=sent_at), None])
        row = row or message(offset, *rng.choice(malformed_messages), time=sent_at)
        return (
            offset,
            rng.choice([0, 0, 0, 1]),
            sample_skewed("pg.public.users", [row[2]]),
            *row[3:],
        )

    changes = [random_change(offset) for offset in rng.sample(range(450), 400)]
    return {
        USERS: [(id_, *random_user()) for id_ in user_ids],
        PRODUCTS: [
            (
                id_,
                sample_skewed("Item 0", [*product_names, None, long_text]),
                sample_skewed("cables", ["Cables", "cables ", "cameras", "", None]),
                (
                    Decimal("12.50")
                    if id_ == 1
                    else rng.choice([*map(Decimal, prices), None])
                ),
                rng.choice([None, 'Long, "soft"\ncord']),
            )
            for id_ in product_ids
        ],
        ORDERS: [
            (
                id_,
                sample_skewed(1, [*user_ids[:50], 999]),
                random_timestamp(),
                random_city(),
            )
            for id_ in order_ids
        ],
        ORDER_LINES: [(*pair, random_quantity()) for pair in sorted(order_line_keys)],
        CATALOG_FILE: [
            (2 * n, sample_skewed(csv_records[0], csv_records)) for n in range(200)
        ],
        INCOMING_USERS: make_incoming_rows(
            120, lambda: rng.choice([*[random_user()] * 9, (None, None, "x", None)])
        ),
        INCOMING_ORDERS: make_incoming_rows(
            90,
            lambda: (
                sample_skewed(1, [*user_ids, 999, None]),
                rng.choice([random_timestamp(), None]),
                random_city(),
            ),
        ),
        INCOMING_ORDER_LINES: make_incoming_rows(
            240,
            lambda: (
                sample_skewed(1001, [*order_ids[:30], *feed_only_ids, None]),
                sample_skewed(1, [*product_ids[:12], 99, None]),
                random_quantity(),
            ),
        ),
        ORDER_CHANGES: changes + rng.sample(changes, 40) + changes[:1] * 30,
    }
