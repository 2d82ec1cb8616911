"""The star schema built from the raw exports.

Cleaning runs in a fixed order, which matters for the results:

1. standardise text (gender in sentence case; category and sub-category
   trimmed, then merged across case to their most common spelling);
2. deduplicate customers, products and orders, keeping the latest row per key;
3. fill NULLs (customer segment -> ``Unknown``, coupon -> ``No Coupon``);
4. quarantine invalid rows (order lines are removed, products only copied);
5. copy orphans (order lines and tickets whose order is missing);
6. truncate order dates to calendar dates.

Every table is a lazy DataFrame; a job that needs two of them lets Catalyst
prune the columns it does not read. ``build_star_schema`` in
:mod:`storelens.plans.publish` stores them once so that later jobs start
from the cleaned tables instead of re-running deduplication.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.calendar import month_name
from storelens.functions.text import sentence_case
from storelens.operators.dedupe import latest_per_key, tie_order
from storelens.operators.spelling import apply_canonical, canonical_map
from storelens.sources.exports import Exports

UNKNOWN_SEGMENT = "Unknown"
NO_COUPON = "No Coupon"

DIM_CUSTOMERS_COLUMNS = [
    "customer_id", "first_name", "last_name", "gender", "country",
    "customer_segment", "acquisition_channel_key", "signup_date",
]
DIM_PRODUCTS_COLUMNS = [
    "product_id", "product_name", "category", "sub_category", "brand",
    "cost_price", "list_price", "launch_date",
]
FACT_ORDERS_COLUMNS = [
    "order_id", "customer_id", "order_date", "order_status", "order_total",
    "delivery_days", "coupon_code", "payment_method",
]
ORDER_ITEM_COLUMNS = [
    "order_id", "product_id", "quantity", "unit_price", "line_discount_pct", "line_total",
]
TICKET_COLUMNS = [
    "ticket_id", "order_id", "customer_id", "channel_key", "issue_type",
    "opened_date", "resolved_date", "satisfaction_score",
]
CAMPAIGN_COLUMNS = [
    "campaign_id", "channel_key", "budget_usd", "clicks", "impressions", "start_date", "end_date",
]
TRAFFIC_COLUMNS = [
    "traffic_row_id", "traffic_date", "channel_key", "device", "sessions",
    "bounce_rate", "avg_session_duration_sec",
]

#: Tie order after the latest business date, per deduplicated table.
CUSTOMER_TIES = [
    "first_name", "last_name", "gender", "country", "customer_segment",
    "acquisition_channel_key", "exported_at",
]
PRODUCT_TIES = ["product_name", "category", "sub_category", "brand", "cost_price", "list_price"]
ORDER_TIES = [
    "customer_id", "order_status", "order_total", "delivery_days", "coupon_code",
    "payment_method", "loaded_at",
]


# ---------------------------------------------------------------- customers

def standardise_customers(raw: DataFrame) -> DataFrame:
    return raw.withColumn("gender", sentence_case("gender"))


def dedupe_customers(df: DataFrame) -> DataFrame:
    """Latest signup_date per customer_id (NULL ids are one group)."""
    return latest_per_key(df, ["customer_id"], [F.col("signup_date").desc_nulls_last(), *tie_order(CUSTOMER_TIES)])


def fill_customer_segment(df: DataFrame) -> DataFrame:
    """NULL segment -> ``Unknown``; keeps ``segment_was_null`` for disclosure."""
    return df.withColumn("segment_was_null", F.col("customer_segment").isNull()).withColumn(
        "customer_segment", F.coalesce(F.col("customer_segment"), F.lit(UNKNOWN_SEGMENT))
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Customer dimension with bookkeeping columns (``exported_at``,
    ``segment_was_null``)."""
    return fill_customer_segment(dedupe_customers(standardise_customers(raw)))


# ---------------------------------------------------------------- products

def standardise_products(raw: DataFrame) -> DataFrame:
    """Trim category and sub_category, then give each case-insensitive group
    its most common trimmed spelling (counted over all raw rows)."""
    out = raw
    for column in ("category", "sub_category"):
        out = apply_canonical(out, column, canonical_map(raw, column))
    return out


def dedupe_products(df: DataFrame) -> DataFrame:
    return latest_per_key(df, ["product_id"], [F.col("launch_date").desc_nulls_last(), *tie_order(PRODUCT_TIES)])


def clean_products(raw: DataFrame) -> DataFrame:
    return dedupe_products(standardise_products(raw)).select(*DIM_PRODUCTS_COLUMNS)


def invalid_product():
    """Negative cost or non-positive list price; NULL tests are not invalid."""
    return F.coalesce((F.col("cost_price") < 0) | (F.col("list_price") <= 0), F.lit(False))


# ---------------------------------------------------------------- orders

def dedupe_orders(raw: DataFrame) -> DataFrame:
    """Latest order_date (full timestamp) per order_id."""
    return latest_per_key(raw, ["order_id"], [F.col("order_date").desc_nulls_last(), *tie_order(ORDER_TIES)])


def finish_orders(deduped: DataFrame) -> DataFrame:
    """Fill the coupon and drop the time of day; keeps ``coupon_was_null``."""
    return (
        deduped.withColumn("coupon_was_null", F.col("coupon_code").isNull())
        .withColumn("coupon_code", F.coalesce(F.col("coupon_code"), F.lit(NO_COUPON)))
        .withColumn("order_date", F.to_date(F.col("order_date")))
    )


def clean_orders(raw: DataFrame) -> DataFrame:
    """Order fact with the bookkeeping column ``coupon_was_null``."""
    return finish_orders(dedupe_orders(raw))


# ---------------------------------------------------------------- order lines

def invalid_order_item():
    """Non-positive quantity or unit price. A NULL test (NULL quantity with a
    positive price) is not invalid, so such lines stay."""
    return F.coalesce((F.col("quantity") <= 0) | (F.col("unit_price") <= 0), F.lit(False))


# ---------------------------------------------------------------- model

class StarModel:
    """Cleaned star schema over one set of raw exports."""

    def __init__(self, exports: Exports):
        self.exports = exports
        self.spark = exports.spark

    def shared(self, result: Callable[[StarModel], DataFrame]) -> DataFrame:
        """``result`` of this model, from which several reports start. A model
        that serves many reports in one run can keep it after the first."""
        return result(self)

    # dimensions ----------------------------------------------------------
    @cached_property
    def customers_clean(self) -> DataFrame:
        return clean_customers(self.exports.customers)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return self.customers_clean.select(*DIM_CUSTOMERS_COLUMNS)

    @cached_property
    def dim_products(self) -> DataFrame:
        return clean_products(self.exports.products)

    @cached_property
    def dim_channel(self) -> DataFrame:
        return self.exports.channel_lookup.select("channel_key", "channel").distinct()

    @cached_property
    def date_bounds(self) -> DataFrame:
        """One row: first and last day of the whole calendar years that hold
        every fact date."""
        dates = [
            self.fact_orders.select(F.col("order_date").alias("d")),
            self.fact_marketing_campaigns.select(F.col("start_date").alias("d")),
            self.fact_marketing_campaigns.select(F.col("end_date").alias("d")),
            self.fact_website_traffic.select(F.col("traffic_date").alias("d")),
            self.fact_support_tickets.select(F.col("opened_date").alias("d")),
            self.fact_support_tickets.select(F.col("resolved_date").alias("d")),
        ]
        lo_hi = [d.agg(F.min("d").alias("lo"), F.max("d").alias("hi")) for d in dates]
        union = lo_hi[0]
        for part in lo_hi[1:]:
            union = union.unionByName(part)
        return union.agg(
            F.make_date(F.year(F.min("lo")), F.lit(1), F.lit(1)).alias("first_day"),
            F.make_date(F.year(F.max("hi")), F.lit(12), F.lit(31)).alias("last_day"),
        )

    @cached_property
    def dim_date(self) -> DataFrame:
        """One row per day of the covered calendar years."""
        days = self.date_bounds.where(F.col("first_day").isNotNull()).select(
            F.explode(F.sequence("first_day", "last_day", F.expr("interval 1 day"))).alias("date")
        )
        return days.select(
            "date",
            F.year("date").alias("year"),
            F.month("date").alias("month_number"),
            month_name("date").alias("month_name"),
        )

    @cached_property
    def months(self) -> DataFrame:
        """One row per calendar month of the date dimension (``month_start``)."""
        return self.date_bounds.where(F.col("first_day").isNotNull()).select(
            F.explode(F.sequence("first_day", F.trunc("last_day", "month"), F.expr("interval 1 month"))).alias(
                "month_start"
            )
        )

    @cached_property
    def years(self) -> DataFrame:
        """One row per calendar year of the date dimension (``year``)."""
        return self.date_bounds.where(F.col("first_day").isNotNull()).select(
            F.explode(F.sequence(F.year("first_day"), F.year("last_day"))).alias("year")
        )

    # facts ---------------------------------------------------------------
    @cached_property
    def orders_clean(self) -> DataFrame:
        return clean_orders(self.exports.orders)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self.orders_clean.select(*FACT_ORDERS_COLUMNS)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return self.exports.order_items.where(~invalid_order_item()).select(*ORDER_ITEM_COLUMNS)

    @cached_property
    def fact_support_tickets(self) -> DataFrame:
        return self.exports.tickets.select(*TICKET_COLUMNS)

    @cached_property
    def fact_marketing_campaigns(self) -> DataFrame:
        return self.exports.campaigns.select(*CAMPAIGN_COLUMNS)

    @cached_property
    def fact_website_traffic(self) -> DataFrame:
        return self.exports.web_traffic.select(*TRAFFIC_COLUMNS)

    # quarantine and orphans ------------------------------------------------
    @cached_property
    def quarantine_order_items(self) -> DataFrame:
        return self.exports.order_items.where(invalid_order_item()).select(*ORDER_ITEM_COLUMNS)

    @cached_property
    def quarantine_products(self) -> DataFrame:
        return self.dim_products.where(invalid_product())

    @cached_property
    def orphan_order_items(self) -> DataFrame:
        """Valid lines whose order is not in the order fact (NULL ids too)."""
        return self.fact_order_items.join(self.fact_orders.select("order_id"), "order_id", "left_anti")

    @cached_property
    def orphan_tickets(self) -> DataFrame:
        """Tickets naming an order missing from the order fact; a NULL
        order_id is not an orphan."""
        return self.fact_support_tickets.where(F.col("order_id").isNotNull()).join(
            self.fact_orders.select("order_id"), "order_id", "left_anti"
        ).select(*TICKET_COLUMNS)

    def tables(self) -> dict[str, DataFrame]:
        """The published tables by name."""
        return {
            "fact_orders": self.fact_orders,
            "fact_order_items": self.fact_order_items,
            "fact_marketing_campaigns": self.fact_marketing_campaigns,
            "fact_website_traffic": self.fact_website_traffic,
            "fact_support_tickets": self.fact_support_tickets,
            "dim_customers": self.dim_customers,
            "dim_products": self.dim_products,
            "dim_channel": self.dim_channel,
            "dim_date": self.dim_date,
            "quarantine_order_items": self.quarantine_order_items,
            "quarantine_products": self.quarantine_products,
            "orphan_order_items": self.orphan_order_items,
            "orphan_tickets": self.orphan_tickets,
        }


def model_from_exports(spark, export_dir: str, fmt: str = "parquet") -> StarModel:
    return StarModel(Exports(spark, export_dir, fmt))


#: The facts and dimensions a measure reads.
MODEL_TABLES = (
    "fact_orders", "fact_order_items", "fact_marketing_campaigns", "fact_website_traffic",
    "fact_support_tickets", "dim_customers", "dim_products", "dim_channel",
)


class StoredModel(StarModel):
    """The star schema read back from tables stored by
    :func:`storelens.plans.publish.store_model`: cleaning and deduplication
    ran once when they were written, and every later job starts from the
    stored facts and dimensions."""

    def __init__(self, spark, star_dir: str):
        self.spark = spark
        self.star_dir = star_dir.rstrip("/")

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.star_dir}/{name}")

    @cached_property
    def customers_clean(self) -> DataFrame:
        return self.dim_customers

    @cached_property
    def dim_customers(self) -> DataFrame:
        return self._table("dim_customers")

    @cached_property
    def dim_products(self) -> DataFrame:
        return self._table("dim_products")

    @cached_property
    def dim_channel(self) -> DataFrame:
        return self._table("dim_channel")

    @cached_property
    def orders_clean(self) -> DataFrame:
        return self.fact_orders

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self._table("fact_orders")

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return self._table("fact_order_items")

    @cached_property
    def fact_support_tickets(self) -> DataFrame:
        return self._table("fact_support_tickets")

    @cached_property
    def fact_marketing_campaigns(self) -> DataFrame:
        return self._table("fact_marketing_campaigns")

    @cached_property
    def fact_website_traffic(self) -> DataFrame:
        return self._table("fact_website_traffic")
