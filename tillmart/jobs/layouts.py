"""Read-optimised layouts of the sales fact table: partitioned by date or bucketed by customer."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillmart.plans.marts import sales_id
from tillmart.session import shuffle_partitions
from tillmart.sources.partitioning import Partitioning
from tillmart.sources.store import COMPRESSION, TableStore

# The partition key is the date as yyyymmdd, integer-divided by the grain's divisor.
GRAINS = {"day": 1, "month": 100}
DEFAULT_GRAIN = "month"


@dataclass(frozen=True)
class SalesByDate:
    """The sales fact table at ``folder``, partitioned by day or month with files sorted by date."""

    spark: SparkSession
    folder: str

    def write(
        self,
        sales: DataFrame,
        grain: str = DEFAULT_GRAIN,
        dates: DataFrame | None = None,
    ) -> None:
        """Publish the full fact table, replacing any previous version.

        ``dates`` is a cheap-to-compute DataFrame containing every ``order_date`` in ``sales``. If
        the dates span few partitions, a large table is written without an extra shuffle.
        """
        if grain not in GRAINS:
            raise ValueError(f"The grain must be 'day' or 'month', not {grain!r}.")
        date_key_expr = (
            "year(order_date) * 10000L + month(order_date) * 100 + day(order_date)"
        )
        partition_expr = f"({date_key_expr}) div {GRAINS[grain]}"
        store = TableStore(self.spark, self.folder)
        store.replace(
            "fct_sales",
            sales,
            by=Partitioning(["order_date"], partition_expr),
            keys=dates,
        )
        store.publish(grain=grain)

    def read(self, start_date: date = date.min, end_date: date = date.max) -> DataFrame:
        """Read sales in an inclusive date range, pruning partitions outside it."""
        store = TableStore(self.spark, self.folder)
        if (start_date, end_date) == (date.min, date.max):
            return store.read("fct_sales")
        min_partition, max_partition = (
            int(f"{day:%Y%m%d}") // GRAINS[store.notes["grain"]]
            for day in (start_date, end_date)
        )
        in_range = F.col("order_date").between(
            start_date.isoformat(), end_date.isoformat()
        )
        return store.read("fct_sales", range(min_partition, max_partition + 1)).filter(
            in_range
        )

    def replace_dates(self, dates: DataFrame, sales: DataFrame) -> None:
        """Overwrite each ``order_date`` in ``dates`` with its rows from ``sales``, if any.

        Other dates are preserved. Only affected partitions are rewritten, in one atomic commit.
        """
        store = TableStore(self.spark, self.folder)
        dates = store.scratch(dates.select("order_date").distinct())
        store.replace_keys(
            "fct_sales", dates, sales.join(dates, "order_date", "left_semi")
        )
        store.publish()


def write_by_customer(
    sales: DataFrame, table: str, base_dir: str, num_buckets: int | None = None
) -> None:
    """Save ``sales`` as a catalog table bucketed by customer, with each file sorted by date.

    Joins and aggregations by customer then avoid a shuffle, and a lookup reads one bucket. Each
    call writes to a new subdirectory of ``base_dir`` and sets it as the table location.
    """
    num_buckets = num_buckets or shuffle_partitions(sales.sparkSession)
    (
        _repartition_by_customer(sales, num_buckets)
        .write.bucketBy(num_buckets, "customer_id")
        .sortBy("order_date")
        .format("parquet")
        .option("compression", COMPRESSION)
        .option("path", f"{base_dir.rstrip('/')}/{uuid.uuid4().hex}")
        .mode("overwrite")
        .saveAsTable(table)
    )


def _repartition_by_customer(sales: DataFrame, num_buckets: int) -> DataFrame:
    # Use one shuffle partition per bucket so each task writes a single file.
    # A skewed customer's bucket is split across several tasks and files.
    rebalanced = sales.drop("sales_id").hint("rebalance", num_buckets, "customer_id")
    # Recompute sales_id from the order and product, as it would be a third of the shuffle data.
    return rebalanced.withColumn("sales_id", sales_id()).select(*sales.columns)


def bucket_id_from_filename() -> Column:
    """Extract the bucket ID that Spark encodes in the name of a row's source file."""
    return F.regexp_extract("_metadata.file_name", r"_(\d+)\.c\d+", 1).cast("int")
