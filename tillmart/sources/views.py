"""Persistent catalog views that let any Spark SQL client query a table without this library."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


class View(NamedTuple):
    """A view in the session catalog, with its description and column comments."""

    schema: str
    name: str
    description: str
    columns: Mapping[str, str]

    @property
    def identifier(self) -> str:
        """The quoted, schema-qualified view name."""
        return f"{quoted(self.schema)}.{quoted(self.name)}"

    def define(self, spark: SparkSession, query: str) -> None:
        """Create or replace the view, selecting its columns from ``query``.

        The catalog schema is created if it does not exist.
        """
        column_defs = (
            f"{quoted(name)} COMMENT {_quote_sql_string(comment)}"
            for name, comment in self.columns.items()
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(self.schema)}")
        spark.sql(
            f"CREATE OR REPLACE VIEW {self.identifier} ({', '.join(column_defs)})"
            f" COMMENT {_quote_sql_string(self.description)}"
            f" AS SELECT {', '.join(map(quoted, self.columns))} FROM ({query})"
        )


def scan_sql(root: str, folders: Sequence[str], schema: StructType) -> str:
    """Build a query that scans the given Parquet directories under ``root``."""
    if not folders:
        null_columns = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {quoted(f.name)}"
            for f in schema
        )
        return f"SELECT {', '.join(null_columns)} WHERE false"
    pattern = folders[0] if len(folders) == 1 else "{" + ",".join(folders) + "}"
    return f"SELECT * FROM parquet.{quoted(f'{root}/{pattern}')}"


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
