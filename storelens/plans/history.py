"""Every version of a customer that the exports have shown."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.status import measure_live
from storelens.operators.dedupe import latest_per_key, tie_order
from storelens.plans.measures import MONEY_SUM
from storelens.plans.model import CUSTOMER_TIES, DIM_CUSTOMERS_COLUMNS, StarModel, fill_customer_segment, standardise_customers

ATTRIBUTES = [c for c in DIM_CUSTOMERS_COLUMNS if c != "customer_id"]


def customer_versions(raw: DataFrame) -> DataFrame:
    """Customer attributes with ``valid_from`` and ``valid_to`` (NULL while valid), from all exported rows.

    Exports that repeat what the one before showed extend its version. A version
    that comes back after another is a new one."""
    known = standardise_customers(raw.where(F.col("customer_id").isNotNull()))
    kept = latest_per_key(known, ["customer_id", "exported_at"], [F.col("signup_date").desc_nulls_last(), *tie_order(CUSTOMER_TIES)])
    shown = fill_customer_segment(kept).select("customer_id", F.col("exported_at").alias("valid_from"), F.struct(*ATTRIBUTES).alias("shown"))
    in_time = Window.partitionBy("customer_id").orderBy("valid_from")
    changed = shown.withColumn("before", F.lag("shown").over(in_time)).where(~F.col("shown").eqNullSafe(F.col("before")))
    return changed.select("customer_id", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), "shown.*")


def customer_history(m: StarModel) -> DataFrame:
    """Customer versions with the live orders placed while each was the latest.

    Orders dated before a customer's first version count under that one. Orders
    are summed per customer and day first, and then take their place among the
    versions in one pass over each customer's days."""
    versions = customer_versions(m.exports.customers)
    days = m.fact_orders.where(measure_live()).groupBy("customer_id", F.col("order_date").alias("date")).agg(
        F.count(F.lit(1)).alias("live_orders"), F.sum("order_total").alias("live_revenue")
    )
    starts = versions.select("customer_id", F.to_date("valid_from").alias("date"), "valid_from")
    events = starts.unionByName(days, allowMissingColumns=True)
    customer = Window.partitionBy("customer_id")
    so_far = customer.orderBy("date", F.col("valid_from").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    version = F.coalesce(F.last("valid_from", ignorenulls=True).over(so_far), F.min("valid_from").over(customer))
    placed = events.select("customer_id", version.alias("valid_from"), "live_orders", "live_revenue")
    sums = placed.groupBy("customer_id", "valid_from").agg(
        F.coalesce(F.sum("live_orders"), F.lit(0)).alias("live_orders"), F.coalesce(F.sum("live_revenue"), F.lit(0)).cast(MONEY_SUM).alias("live_revenue")
    )
    return versions.join(sums, ["customer_id", "valid_from"]).select("customer_id", "valid_from", "valid_to", *ATTRIBUTES, "live_orders", "live_revenue")
