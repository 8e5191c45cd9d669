"""Extract raw source tables to a landing zone so downstream jobs need not query the database."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.functions.conditions import is_null
from tillmart.operators.joins import labelled_union
from tillmart.session import run_concurrently
from tillmart.sources.schemas import SHOP_TABLES
from tillmart.sources.store import TableStore
from tillmart.sources.tables import ShopTables

MANIFEST_TABLE = "manifest"


def extract_sources(
    spark: SparkSession, source: str | ShopTables, landing_dir: str
) -> DataFrame:
    """Copy the four source tables to ``landing_dir`` and return the manifest.

    Replaces any previous extract. A missing column or type mismatch raises ``SchemaError`` before
    anything is written. The manifest profiles each column as read back from the landed files.
    """
    shop = (
        ShopTables.at(spark, source, verify=True) if isinstance(source, str) else source
    )
    store = TableStore(spark, landing_dir)
    copy_tasks = [
        partial(store.replace, table.name, shop[table]) for table in SHOP_TABLES
    ]
    run_concurrently(spark, *copy_tasks)
    profiles = (
        (table.name, _profile_columns(store.read(table.name))) for table in SHOP_TABLES
    )
    manifest = store.replace(MANIFEST_TABLE, labelled_union("table_name", profiles))
    store.publish()
    return manifest


def _profile_columns(df: DataFrame) -> DataFrame:
    column_stats = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(is_null(name)).alias("null_count"),
        )
        for ordinal, (name, data_type) in enumerate(df.dtypes, 1)
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
