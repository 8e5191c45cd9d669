"""Build a data dictionary of the published tables and views from Spark catalog metadata."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillmart.jobs.naming import Names, layer_of
from tillmart.plans.descriptions import TABLE_DESCRIPTIONS
from tillmart.plans.lineage import MODELS
from tillmart.quality.suite import TESTED_COLUMNS
from tillmart.session import run_concurrently, create_small_dataframe
from tillmart.sources.store import TableStore

DICTIONARY_TABLE = "data_dictionary"

_SCHEMA = (
    "table_name string, column_name string, layer string, ordinal int, data_type string,"
    " row_count bigint, tests string, parents string, table_description string,"
    " column_description string"
)


def write_dictionary(spark: SparkSession, names: Names, target: str) -> DataFrame:
    """Publish the data dictionary to ``target``, with one row per source, staging or mart column."""
    entries_by_table = run_concurrently(
        spark,
        *(
            partial(_build_column_entries, spark, names, table)
            for table in TABLE_DESCRIPTIONS
        ),
    )
    entries_df = create_small_dataframe(
        spark, [entry for entries in entries_by_table for entry in entries], _SCHEMA
    )
    store = TableStore(spark, target)
    dictionary_df = store.replace(DICTIONARY_TABLE, entries_df.coalesce(1))
    store.publish()
    return dictionary_df


def _build_column_entries(
    spark: SparkSession, names: Names, table: str
) -> list[tuple[Any, ...]]:
    description = spark.catalog.getTable(names[table]).description
    row_count = spark.table(names[table]).count()
    parents = _join_sorted(MODELS[table].inputs if table in MODELS else ())
    columns_by_test = TESTED_COLUMNS.get(table, {})
    return [
        (
            table,
            column.name,
            layer_of(table),
            ordinal,
            column.dataType,
            row_count,
            _join_sorted(
                test
                for test, columns in columns_by_test.items()
                if column.name in columns
            ),
            parents,
            description,
            column.description,
        )
        for ordinal, column in enumerate(spark.catalog.listColumns(names[table]), 1)
    ]


def _join_sorted(items: Iterable[str]) -> str | None:
    return ",".join(sorted(items)) or None
