"""Staging models: rename columns and derive attributes at the source grain, without shuffles.

Models are written as SQL expressions so one definition yields a DataFrame and a persistent view.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from tillmart.clock import to_utc
from tillmart.functions import calendar
from tillmart.functions.bands import AGE_GROUPS, PRICE_BANDS
from tillmart.sources.schemas import ORDER_LINES, ORDERS, PRODUCTS, USERS, Table

# Replaced with the run date when expressions are rendered.
_TODAY_PLACEHOLDER = "{today}"


@dataclass(frozen=True)
class StagingModel:
    """A filter and projection over a source table, with a ``loaded_at`` column appended."""

    source: Table
    columns: Mapping[str, str]
    condition: str = "true"

    def __call__(self, rows: DataFrame, now: datetime) -> DataFrame:
        return rows.filter(self.condition).selectExpr(*self._expressions(now))

    def sql(self, relation: str, now: datetime) -> str:
        """Render the model as a SQL query over a table or view."""
        return f"SELECT {', '.join(self._expressions(now))} FROM {relation} WHERE {self.condition}"

    def _expressions(self, now: datetime) -> list[str]:
        columns = {
            **self.columns,
            "loaded_at": f"timestamp_micros({calendar.epoch_micros(now)})",
        }
        today = f"DATE '{to_utc(now).date().isoformat()}'"
        return [
            f"{expr.replace(_TODAY_PLACEHOLDER, today)} AS {name}"
            for name, expr in columns.items()
        ]


def _passthrough_columns(*names: str) -> dict[str, str]:
    return {name: name for name in names}


_AGE = calendar.completed_years_sql("birthdate", _TODAY_PLACEHOLDER)
_ORDER_DATE = "CAST(order_timestamp AS date)"

# Columns of ``stg_orders`` derived from ``order_timestamp``.
ORDER_CALENDAR_COLUMNS = ("order_date", "order_hour", "order_day_of_week", "season")

STAGING = {
    "stg_users": StagingModel(
        USERS,
        {
            "user_id": "id",
            "first_name": "name",
            "last_name": "surname",
            "full_name": "concat_ws('', name, ' ', surname)",
            **_passthrough_columns("email", "birthdate"),
            "age": _AGE,
            "age_group": AGE_GROUPS.sql(_AGE),
        },
    ),
    "stg_products": StagingModel(
        PRODUCTS,
        {
            "product_id": "id",
            "product_name": "name",
            **_passthrough_columns("category", "price", "description"),
            "price_category": PRICE_BANDS.sql("price"),
        },
        condition="price > 0",
    ),
    "stg_orders": StagingModel(
        ORDERS,
        {
            "order_id": "id",
            "customer_id": "user_id",
            **_passthrough_columns("order_timestamp"),
            "order_date": _ORDER_DATE,
            "order_hour": "hour(order_timestamp)",
            "order_day_of_week": calendar.weekday_from_sunday_sql(_ORDER_DATE),
            **_passthrough_columns("delivery_city"),
            "season": calendar.season_sql(_ORDER_DATE),
        },
    ),
    "stg_order_items": StagingModel(
        ORDER_LINES,
        {
            **_passthrough_columns("order_id", "product_id", "quantity"),
            "cleaned_quantity": "nvl2(quantity, greatest(quantity, 1), NULL)",
        },
    ),
}
