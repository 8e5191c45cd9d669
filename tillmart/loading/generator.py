"""Generate synthetic batches of any size for demos and load tests.

Values are derived from a hash of the seed and row number, so output is deterministic across
clusters and task retries. Names, cities and ids are sampled from existing shop rows, so foreign
keys stay valid even when ids have gaps.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.functions import calendar
from tillmart.functions.conditions import is_too_long
from tillmart.operators.sequences import SortedRanges
from tillmart.session import create_small_dataframe
from tillmart.sources.schemas import (
    INCOMING_ORDER_LINES,
    INCOMING_ORDERS,
    INCOMING_USERS,
)
from tillmart.sources.tables import ShopTables

# Generated values are uniformly distributed over these ranges.
YOUNGEST_AGE, OLDEST_AGE = 14, 70
ORDER_TIME_SPAN = timedelta(days=7)
MAX_QUANTITY = 2

# Fallback values for when the shop has none to sample from.
STARTER_VALUES = {
    "name": ("Ada", "Boris", "Clara", "Denis", "Elena", "Felix", "Greta", "Hugo"),
    "surname": ("Alder", "Birch", "Cedar", "Elm", "Hazel", "Larch", "Maple", "Rowan"),
    "delivery_city": ("Eastmere", "Northwick", "Southollow", "Westford"),
}
EMAIL_DOMAIN = "generated.example"


@dataclass(frozen=True)
class Generator:
    """Generates rows matching the incoming table schemas, with ``seq`` starting at 1."""

    shop: ShopTables
    now: datetime
    seed: int = 0

    def users(self, count: int) -> DataFrame:
        """Generate sign-ups for users aged 14 to 70, each with a unique email."""
        today = calendar.utc_date_lit(self.now)
        earliest, latest = (
            F.add_months(today, -12 * age) for age in (OLDEST_AGE, YOUNGEST_AGE)
        )
        day_offset = self._below("birthdate", F.datediff(latest, earliest) + 1).cast(
            "int"
        )
        df = self._rows(count).withColumns(
            {
                "email": F.format_string(
                    f"u%d.%x@{EMAIL_DOMAIN}", "seq", F.hash(F.lit(self.seed))
                ),
                "birthdate": F.date_add(earliest, day_offset),
            }
        )
        for column in ("name", "surname"):
            df = self._draw(df, count, self._texts(self.shop.users, column))
        return df.select(*INCOMING_USERS.schema.names)

    def orders(self, count: int) -> DataFrame:
        """Generate orders for existing users, placed within the last seven days."""
        micros_ago = self._below(
            "order_timestamp", ORDER_TIME_SPAN // timedelta(microseconds=1)
        )
        order_timestamp = calendar.from_epoch_micros(
            calendar.epoch_micros(self.now) - micros_ago
        )
        df = self._rows(count).withColumn("order_timestamp", order_timestamp)
        df = self._draw(df, count, self.shop.users.select(F.col("id").alias("user_id")))
        df = self._draw(df, count, self._texts(self.shop.orders, "delivery_city"))
        return df.select(*INCOMING_ORDERS.schema.names)

    def order_lines(self, count: int) -> DataFrame:
        """Generate lines for existing orders and products. The load skips any duplicate pairs."""
        quantity = (self._below("quantity", MAX_QUANTITY) + 1).cast("int")
        df = self._rows(count).withColumn("quantity", quantity)
        df = self._draw(
            df, count, self.shop.products.select(F.col("id").alias("product_id"))
        )
        df = self._draw(
            df, count, self.shop.orders.select(F.col("id").alias("order_id"))
        )
        return df.select(*INCOMING_ORDER_LINES.schema.names)

    def _rows(self, count: int) -> DataFrame:
        ids = self.shop.users.sparkSession.range(1, count + 1)
        batch_time = calendar.timestamp_ntz_lit(
            self.now.replace(second=0, microsecond=0)
        )
        return ids.select(F.col("id").alias("seq"), batch_time.alias("batch_time"))

    def _below(self, salt: str, upper_bound: Column | int) -> Column:
        """Return a uniform integer in ``[0, upper_bound)``, independent for each row and salt."""
        return F.pmod(
            F.xxhash64(F.lit(self.seed), F.lit(salt), "seq"), F.lit(upper_bound)
        )

    def _draw(self, df: DataFrame, count: int, choices: DataFrame) -> DataFrame:
        """Assign each of ``count`` rows a value sampled from one column of distinct ``choices``.

        Values come from a seeded candidate pool several times larger than ``count``, which avoids
        sorting a huge table for a few new rows. Every value is equally likely to be in the pool.
        Returns no rows if ``choices`` is empty.
        """
        column = choices.columns[0]
        bucket = F.pmod(
            F.xxhash64(F.lit(self.seed), column), F.lit(max(choices.count(), 1))
        )
        candidates = SortedRanges.of(
            choices.filter(bucket < 16 * count + 1000), [column]
        )
        lookup = candidates.scan(running={"_slot": F.lit(1)}).rows
        assigned = df.withColumn(
            "_slot", self._below(column, max(candidates.rows.count(), 1)) + 1
        )
        return assigned.join(lookup, "_slot").drop("_slot")

    @staticmethod
    def _texts(df: DataFrame, column: str) -> DataFrame:
        valid_values = df.select(column).filter(
            (F.trim(column) != "") & ~is_too_long(column)
        )
        if valid_values.isEmpty():
            fallback_rows = [(value,) for value in STARTER_VALUES[column]]
            return create_small_dataframe(
                df.sparkSession, fallback_rows, f"{column} string"
            )
        return valid_values.distinct()
