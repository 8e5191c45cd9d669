"""Read the input tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillmart.sources.files import FileSystemClient
from tillmart.sources.schemas import ORDER_LINES, ORDERS, PRODUCTS, USERS, Table
from tillmart.sources.store import TableStore


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source or has the wrong type."""


def table_path(export_dir: str, table: Table) -> str:
    """Return the path of a table's Parquet file or directory within an export directory."""
    return f"{export_dir.rstrip('/')}/{table.name}.parquet"


def has_table(spark: SparkSession, export_dir: str, table: Table) -> bool:
    """Return whether the table exists in the export directory."""
    return FileSystemClient(spark, export_dir).exists(table_path(export_dir, table))


def read_table(spark: SparkSession, export_dir: str, table: Table) -> DataFrame:
    """Read an exported table using its declared schema, which avoids eager schema inference."""
    return spark.read.schema(table.schema).parquet(table_path(export_dir, table))


def enforce_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the declared columns from ``df``, validating that each exists with the right type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in table.schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{table.name}: {'; '.join(mismatches)}")
    return df.select(*table.schema.names)


class ShopTables:
    """The four operational tables, each opened lazily on first access."""

    def __init__(
        self,
        open_table: Callable[[Table], DataFrame],
        reopen: Callable[[], ShopTables] | None = None,
    ) -> None:
        self._open_table = open_table
        self._reopen = reopen
        self._opened: dict[Table, DataFrame] = {}

    @classmethod
    def at(
        cls, spark: SparkSession, location: str, *, verify: bool = True
    ) -> ShopTables:
        """Open the tables in an export directory, or in the target of a load or extract job.

        A file that does not match its declared schema raises ``SchemaError``. Disabling ``verify``
        saves a small Spark job per table, but missing columns are then read as null.
        """

        def open_table(table: Table) -> DataFrame:
            if verify:
                return enforce_schema(
                    spark.read.parquet(table_path(location, table)), table
                )
            return read_table(spark, location, table)

        store = TableStore(spark, location)
        reopen = partial(cls.at, spark, location, verify=verify)
        return cls(
            cls.of_store(store).__getitem__ if store.version else open_table, reopen
        )

    @classmethod
    def of_store(cls, store: TableStore) -> ShopTables:
        """Read the tables from an open store, selecting only the declared columns."""
        return cls(lambda table: enforce_schema(store.read(table.name), table))

    def reopened(self) -> ShopTables:
        """Return a fresh snapshot. Tables that are already open keep their original file listing."""
        return self._reopen() if self._reopen else ShopTables(self._open_table)

    def replacing(self, overrides: Mapping[Table, DataFrame]) -> ShopTables:
        """Return a copy with the given tables overridden."""
        return ShopTables(
            lambda table: overrides[table] if table in overrides else self[table]
        )

    def __getitem__(self, table: Table) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self._open_table(table)
        return self._opened[table]

    @property
    def users(self) -> DataFrame:
        """One row per account."""
        return self[USERS]

    @property
    def products(self) -> DataFrame:
        """One row per product, with its current price."""
        return self[PRODUCTS]

    @property
    def orders(self) -> DataFrame:
        """One row per order."""
        return self[ORDERS]

    @property
    def lines(self) -> DataFrame:
        """One row per order and product."""
        return self[ORDER_LINES]
