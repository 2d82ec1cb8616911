"""Declared schemas of the raw exports.

Every export is read with these types, never inferred. Money is
``decimal(18,2)``, timestamps carry no time zone, customer ids are text
because the placeholder customer is ``UNKNOWN``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CHANNEL_LOOKUP = _schema(("channel_key", IntegerType()), ("channel", StringType()))

RAW_CUSTOMERS = _schema(
    ("customer_id", StringType()),
    ("first_name", StringType()),
    ("last_name", StringType()),
    ("gender", StringType()),
    ("country", StringType()),
    ("customer_segment", StringType()),
    ("acquisition_channel_key", IntegerType()),
    ("signup_date", DateType()),
    ("exported_at", TimestampNTZType()),
)

RAW_PRODUCTS = _schema(
    ("product_id", LongType()),
    ("product_name", StringType()),
    ("category", StringType()),
    ("sub_category", StringType()),
    ("brand", StringType()),
    ("cost_price", MONEY),
    ("list_price", MONEY),
    ("launch_date", DateType()),
)

RAW_ORDERS = _schema(
    ("order_id", LongType()),
    ("customer_id", StringType()),
    ("order_date", TimestampNTZType()),
    ("order_status", StringType()),
    ("order_total", MONEY),
    ("delivery_days", IntegerType()),
    ("coupon_code", StringType()),
    ("payment_method", StringType()),
    ("loaded_at", TimestampNTZType()),
)

RAW_ORDER_ITEMS = _schema(
    ("order_id", LongType()),
    ("product_id", LongType()),
    ("quantity", IntegerType()),
    ("unit_price", MONEY),
    ("line_discount_pct", DecimalType(5, 2)),
    ("line_total", MONEY),
)

RAW_CAMPAIGNS = _schema(
    ("campaign_id", LongType()),
    ("campaign_name", StringType()),
    ("channel_key", IntegerType()),
    ("budget_usd", MONEY),
    ("clicks", LongType()),
    ("impressions", LongType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
)

RAW_WEB_TRAFFIC = _schema(
    ("traffic_row_id", LongType()),
    ("traffic_date", DateType()),
    ("channel_key", IntegerType()),
    ("device", StringType()),
    ("landing_page", StringType()),
    ("sessions", IntegerType()),
    ("bounce_rate", DecimalType(5, 4)),
    ("avg_session_duration_sec", DecimalType(9, 2)),
)

RAW_TICKETS = _schema(
    ("ticket_id", LongType()),
    ("order_id", LongType()),
    ("customer_id", StringType()),
    ("channel_key", IntegerType()),
    ("issue_type", StringType()),
    ("opened_date", DateType()),
    ("resolved_date", DateType()),
    ("satisfaction_score", DecimalType(3, 1)),
    ("notes", StringType()),
)

#: Export name -> declared schema, in load order.
EXPORTS: dict[str, StructType] = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_products": RAW_PRODUCTS,
    "raw_orders": RAW_ORDERS,
    "raw_order_items": RAW_ORDER_ITEMS,
    "raw_campaigns": RAW_CAMPAIGNS,
    "raw_web_traffic": RAW_WEB_TRAFFIC,
    "raw_tickets": RAW_TICKETS,
    "channel_lookup": CHANNEL_LOOKUP,
}
