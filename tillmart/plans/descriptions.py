"""Catalog descriptions for the published tables and their columns."""

from __future__ import annotations

from collections.abc import Sequence

TABLE_DESCRIPTIONS = {
    "shop_users": "The accounts of the shop, as the operational database holds them.",
    "shop_products": "The catalogue, with each product's current price.",
    "shop_orders": "The placed orders, without their lines.",
    "shop_order_lines": "What was ordered: one row per order and product.",
    "stg_users": "Every account, with a full name and its age at the time of the run.",
    "stg_products": "The products that can be sold, which are those priced above zero.",
    "stg_orders": "Every order, with the calendar attributes of its time as written.",
    "stg_order_items": "Every order line, with a repaired quantity beside the stored one.",
    "fct_sales": "One row per sale: an order line with a known order and a priced product.",
    "dim_users": "Every account, with its order history and spending segment.",
    "kpi_daily_sales": "The key figures of each day that has sales.",
    "kpi_category_sales": "The key figures of each category that has sales; null is one.",
}

# Descriptions are shared across tables unless overridden by a ``table.column`` entry.
_COLUMN_DESCRIPTIONS = {
    "shop_users.id": "The key of the account. 1 is the shared guest checkout.",
    "shop_users.name": "The given name, as typed.",
    "shop_products.id": "The key of the product.",
    "shop_products.name": "The title in the catalogue, meant to be unique.",
    "shop_orders.id": "The key of the order. Keys have gaps and do not follow time.",
    "shop_orders.user_id": "The account that placed the order.",
    "fct_sales.quantity": "The units sold: at least 1, or null if unknown.",
    "dim_users.total_orders": "All orders of the account, with or without sales.",
    "user_id": "The key of the account.",
    "surname": "The family name, as typed.",
    "first_name": "The given name, as typed.",
    "last_name": "The family name, as typed.",
    "full_name": "Both names with a space between them.",
    "email": "The address to write to, meant to be unique; may be missing.",
    "birthdate": "The day of birth, if given. 1900-01-01 is a placeholder.",
    "age": "The years completed at the time of the run.",
    "age_group": "The band of the age. '50+' starts at 51.",
    "product_id": "The key of the product.",
    "product_name": "The title in the catalogue.",
    "category": "The shelf of the catalogue, exactly as spelled there.",
    "price": "What one unit costs now. Earlier prices are not kept.",
    "description": "The sales text of the product.",
    "price_category": "The band of the price: Budget, Standard, Premium or Luxury.",
    "order_id": "The key of the order.",
    "customer_id": "The account that placed the order, which need not exist.",
    "order_timestamp": "When the order was placed, in UTC without a zone.",
    "order_date": "The day on which the order was placed.",
    "order_hour": "The hour in which the order was placed, from 0 to 23.",
    "order_day_of_week": "0 for Sunday to 6 for Saturday.",
    "season": "Three months each, with Winter starting in December.",
    "delivery_city": "Where the order goes, as typed.",
    "quantity": "The units ordered, as stored; meant to be above zero.",
    "cleaned_quantity": "The units ordered, raised to 1 where less; null stays null.",
    "unit_price": "The price of the product when the row was built.",
    "revenue": "Units times price. This is the column to sum.",
    "order_total": "The revenue of the whole order. It repeats on each row, so do not sum it.",
    "unique_products_count": "The lines of the whole order, priced or not.",
    "total_items_count": "The units of the whole order, priced or not.",
    "sales_id": "The key of the sale: an MD5 of its order and product.",
    "total_spent": "The revenue of all orders of the account; 0 without any.",
    "avg_order_value": "The spend per order that has revenue; 0 without any.",
    "first_order_date": "The day of the earliest order.",
    "last_order_date": "The day of the latest order.",
    "customer_segment": "The band of the spend, from 'No purchases' to 'VIP'.",
    "total_orders": "The distinct orders among the sales.",
    "unique_customers": "The distinct buyers among the sales.",
    "unique_products": "The distinct products among the sales.",
    "total_revenue": "The revenue of the sales.",
    "total_items_sold": "The units of the sales.",
    "avg_revenue_per_order": "The mean revenue of a sale, not of an order.",
    "avg_items_per_order": "The mean units of a sale, not of an order.",
    "revenue_per_customer": "The revenue divided by the distinct buyers.",
    "avg_price_per_item": "The revenue divided by the units.",
    "loaded_at": "The time of the run that defined or built the row.",
    "updated_at": "The time of the run that last wrote the row.",
}


def column_descriptions(table: str, columns: Sequence[str]) -> dict[str, str]:
    """Return the description of each of the given columns, preserving their order."""
    return {
        name: _COLUMN_DESCRIPTIONS.get(f"{table}.{name}") or _COLUMN_DESCRIPTIONS[name]
        for name in columns
    }
