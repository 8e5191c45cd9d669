"""Schemas and constraints for all input tables.

Loads enforce these constraints and data quality tests check for violations, both using the same
definitions.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MAX_TEXT_LENGTH = 50

ID = LongType()
TEXT = StringType()
TIME = TimestampNTZType()
PRICE = DecimalType(12, 2)


def columns(**types: DataType) -> StructType:
    """Build a schema from column names and types, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True, eq=False)
class Table:
    """A table's name, schema and constraints."""

    name: str
    schema: StructType
    key: tuple[str, ...]
    # Columns that must be non-null in incoming rows.
    required: tuple[str, ...] = ()
    # Columns limited to MAX_TEXT_LENGTH code points.
    short_text: tuple[str, ...] = ()
    # Columns that must be positive or null.
    positive: tuple[str, ...] = ()
    # Foreign keys: pairs of a column and the parent table whose id it references.
    parents: tuple[tuple[str, Table], ...] = ()
    # Unique key: a new row is skipped if another row has the same non-null values in these columns.
    conflict_key: tuple[str, ...] = ()

    @property
    def has_serial_id(self) -> bool:
        """Whether ids for new rows are generated at load time."""
        return self.key == ("id",)

    def without_parent(self, parent: Table) -> Table:
        """Return a copy without the foreign key constraints that reference ``parent``."""
        return replace(
            self, parents=tuple(fk for fk in self.parents if fk[1] is not parent)
        )


USERS = Table(
    "shop_users",
    columns(id=ID, name=TEXT, surname=TEXT, email=TEXT, birthdate=DateType()),
    key=("id",),
    required=("name", "surname"),
    short_text=("name", "surname", "email"),
    conflict_key=("email",),
)
PRODUCTS = Table(
    "shop_products",
    columns(id=ID, name=TEXT, category=TEXT, price=PRICE, description=TEXT),
    key=("id",),
    short_text=("name", "category"),
    positive=("price",),
    conflict_key=("name",),
)
ORDERS = Table(
    "shop_orders",
    columns(id=ID, user_id=ID, order_timestamp=TIME, delivery_city=TEXT),
    key=("id",),
    required=("user_id", "order_timestamp"),
    short_text=("delivery_city",),
    parents=(("user_id", USERS),),
)
ORDER_LINES = Table(
    "shop_order_lines",
    columns(order_id=ID, product_id=ID, quantity=IntegerType()),
    key=("order_id", "product_id"),
    required=("order_id", "product_id"),
    positive=("quantity",),
    parents=(("order_id", ORDERS), ("product_id", PRODUCTS)),
    conflict_key=("order_id", "product_id"),
)

# The operational tables, parents before children.
SHOP_TABLES = (USERS, PRODUCTS, ORDERS, ORDER_LINES)


def _make_incoming_table(table: Table, name: str) -> Table:
    """Derive an incoming table: add the source sequence number and batch time, and drop ``id``."""
    fields = [field for field in table.schema if field.name != "id"]
    return Table(
        name, StructType([*columns(seq=ID, batch_time=TIME), *fields]), key=("seq",)
    )


INCOMING_USERS = _make_incoming_table(USERS, "incoming_users")
INCOMING_ORDERS = _make_incoming_table(ORDERS, "incoming_orders")
INCOMING_ORDER_LINES = _make_incoming_table(ORDER_LINES, "incoming_order_lines")

CATALOG_FILE = Table(
    "catalog_file", columns(line_no=ID, line_text=TEXT), key=("line_no",)
)

ORDER_CHANGES = Table(
    "order_changes",
    columns(
        msg_offset=LongType(),
        msg_partition=IntegerType(),
        topic=TEXT,
        broker_time=TIME,
        msg_key=TEXT,
        msg_value=TEXT,
    ),
    key=("topic", "msg_partition", "msg_offset"),
)
