"""Data-quality disclosure and star-schema integrity jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.calendar import month_label
from storelens.functions.status import report_live
from storelens.operators.spelling import canonical_map, spelling_counts
from storelens.plans.model import StarModel, clean_orders
from storelens.plans.measures import PLACEHOLDER_CUSTOMER

MONEY_SUM = "decimal(28,2)"


def _checks(spark, rows: Sequence[tuple[str, DataFrame]], value_columns: Sequence[str]) -> DataFrame:
    """Union one-row aggregates into a ``check_name`` table."""
    out = None
    for name, df in rows:
        part = df.select(F.lit(name).alias("check_name"), *[F.col(c).cast("long").alias(c) for c in value_columns])
        out = part if out is None else out.unionByName(part)
    return out


def _count(df: DataFrame, alias: str = "row_count") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(alias))


def data_quality_summary(m: StarModel) -> DataFrame:
    """Raw rows touched by each documented cleaning rule."""
    raw = m.exports

    def diff(raw_df: DataFrame, clean_df: DataFrame) -> DataFrame:
        signed = raw_df.select(F.lit(1).alias("_s")).unionByName(clean_df.select(F.lit(-1).alias("_s")))
        return signed.agg(F.coalesce(F.sum("_s"), F.lit(0)).alias("row_count"))

    rows = [
        ("customer_duplicates", diff(raw.customers, m.dim_customers)),
        ("product_duplicates", diff(raw.products, m.dim_products)),
        ("order_duplicates", diff(raw.orders, m.fact_orders)),
        ("null_segment", _count(m.customers_clean.where("segment_was_null"))),
        ("null_channel", _count(m.dim_customers.where(F.col("acquisition_channel_key").isNull()))),
        ("null_coupon", _count(m.orders_clean.where("coupon_was_null"))),
        ("invalid_order_items", _count(m.quarantine_order_items)),
        ("invalid_products", _count(m.quarantine_products)),
        ("orphan_order_items", _count(m.orphan_order_items)),
        ("orphan_tickets", _count(m.orphan_tickets)),
    ]
    return _checks(m.spark, rows, ["row_count"])


def _failing(many: DataFrame, key: str, one: DataFrame, one_key: str, null_fails: bool) -> DataFrame:
    """rows_checked = rows of ``many``; rows_failing = rows whose ``key`` has
    no match in ``one`` (NULL keys fail only when ``null_fails``)."""
    members = one.select(F.col(one_key).alias("_k"), F.lit(True).alias("_hit")).where(F.col("_k").isNotNull()).distinct()
    # Counted per key first: a key that many rows share is joined once.
    keys = many.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n")).join(members, "_k", "left")
    miss = F.col("_hit").isNull() & (F.col("_k").isNotNull() | F.lit(null_fails))
    return keys.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows_checked"),
        F.coalesce(F.sum(F.when(miss, F.col("_n"))), F.lit(0)).alias("rows_failing"),
    )


def star_schema_integrity_check(m: StarModel) -> DataFrame:
    """Fact rows whose keys find no dimension member, per relationship; all
    nine checks are always reported."""
    rows = [
        ("orders_customer", _failing(m.fact_orders, "customer_id", m.dim_customers, "customer_id", True)),
        ("items_order", _failing(m.fact_order_items, "order_id", m.fact_orders, "order_id", True)),
        ("items_product", _failing(m.fact_order_items, "product_id", m.dim_products, "product_id", True)),
        ("tickets_order", _failing(m.fact_support_tickets, "order_id", m.fact_orders, "order_id", False)),
        ("tickets_customer", _failing(m.fact_support_tickets, "customer_id", m.dim_customers, "customer_id", False)),
        (
            "customers_channel",
            _failing(m.dim_customers, "acquisition_channel_key", m.dim_channel, "channel_key", False),
        ),
        ("campaigns_channel", _failing(m.fact_marketing_campaigns, "channel_key", m.dim_channel, "channel_key", True)),
        ("traffic_channel", _failing(m.fact_website_traffic, "channel_key", m.dim_channel, "channel_key", True)),
        ("tickets_channel", _failing(m.fact_support_tickets, "channel_key", m.dim_channel, "channel_key", True)),
    ]
    return _checks(m.spark, rows, ["rows_checked", "rows_failing"])


def category_spelling_map(m: StarModel) -> DataFrame:
    """Every raw category and sub-category spelling with the canonical
    spelling it becomes and the number of raw rows holding it."""
    out = None
    for column in ("category", "sub_category"):
        counts = spelling_counts(m.exports.products, column)
        mapping = canonical_map(m.exports.products, column)
        part = counts.join(mapping, F.lower(F.trim(counts["raw_value"])) == mapping["fold"], "inner").select(
            F.lit(column).alias("column_name"),
            "raw_value",
            F.col("rows").cast("long").alias("rows"),
            "canonical",
        )
        out = part if out is None else out.unionByName(part)
    return out


def dq_unattributed_channel(m: StarModel) -> DataFrame:
    """Customers without an acquisition channel and the live orders and
    revenue they carry."""
    no_channel = m.dim_customers.where(F.col("acquisition_channel_key").isNull())
    per_customer = m.fact_orders.where(report_live()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_o"), F.sum("order_total").alias("_r")
    )
    live = per_customer.join(
        no_channel.where(F.col("customer_id").isNotNull()).select("customer_id"), "customer_id", "left_semi"
    )
    tagged = no_channel.select(F.lit(1).alias("_c")).unionByName(live.select("_o", "_r"), allowMissingColumns=True)
    return tagged.agg(
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("customers_without_channel"),
        F.coalesce(F.sum("_o"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.sum("_r"), F.lit(0)).cast(MONEY_SUM).alias("live_revenue"),
    )


def dq_placeholder_customers(m: StarModel, placeholders: Sequence[str] = (PLACEHOLDER_CUSTOMER,)) -> DataFrame:
    """Orders carrying a placeholder customer id, one row per placeholder
    (zeros when it has none), plus one row (customer_id NULL) for orders whose
    customer is neither in the dimension nor a placeholder."""
    spark = m.spark
    listed = spark.createDataFrame([(p,) for p in placeholders], "customer_id string")
    known = m.dim_customers.where(F.col("customer_id").isNotNull()).select("customer_id").withColumn("_known", F.lit(True))
    orders = m.fact_orders.select("customer_id", "order_status", "order_total")
    per_customer = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(report_live(), 1)).alias("live_orders"),
        F.sum(F.when(report_live(), F.col("order_total"))).alias("live_revenue"),
    )
    is_listed = F.col("customer_id").isin(*placeholders)
    unknown = (
        per_customer.where(~is_listed)
        .join(known, "customer_id", "left")
        .where(F.col("_known").isNull())
        .agg(F.sum("orders").alias("orders"), F.sum("live_orders").alias("live_orders"), F.sum("live_revenue").alias("live_revenue"))
        .select(F.lit(None).cast("string").alias("customer_id"), "orders", "live_orders", "live_revenue")
    )
    listed_rows = listed.join(per_customer.where(is_listed), "customer_id", "left")
    out = listed_rows.unionByName(unknown)
    return out.select(
        "customer_id",
        F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders"),
        F.coalesce(F.col("live_orders"), F.lit(0)).cast("long").alias("live_orders"),
        F.coalesce(F.col("live_revenue"), F.lit(0)).cast(MONEY_SUM).alias("live_revenue"),
    )


DEFAULT_RESTATEMENT_CUTOFF = "2024-12-31 23:59:59"


def late_order_restatement(m: StarModel, cutoff: str = DEFAULT_RESTATEMENT_CUTOFF) -> DataFrame:
    """How rows loaded after ``cutoff`` restate monthly live revenue.

    ``before`` applies the order-fact rule to rows loaded by the cutoff,
    ``after`` to all rows; months whose revenue or order count differ are
    returned with both sides and the change.
    """
    raw = m.exports.orders
    t = F.to_timestamp(F.lit(cutoff)).cast("timestamp_ntz")

    def monthly(orders: DataFrame, side: str) -> DataFrame:
        return orders.where(report_live()).groupBy(month_label("order_date").alias("order_month")).agg(
            F.sum("order_total").alias(f"revenue_{side}"), F.count(F.lit(1)).alias(f"orders_{side}")
        )

    before = monthly(clean_orders(raw.where(F.col("loaded_at") <= t)), "before")
    after = monthly(m.fact_orders, "after")
    both = before.join(after, "order_month", "full_outer").select(
        "order_month",
        F.col("revenue_before").cast(MONEY_SUM).alias("revenue_before"),
        F.col("revenue_after").cast(MONEY_SUM).alias("revenue_after"),
        F.coalesce(F.col("orders_before"), F.lit(0)).cast("long").alias("orders_before"),
        F.coalesce(F.col("orders_after"), F.lit(0)).cast("long").alias("orders_after"),
    )
    change = F.coalesce(F.col("revenue_after"), F.lit(0)) - F.coalesce(F.col("revenue_before"), F.lit(0))
    out = both.withColumn("revenue_change", change.cast(MONEY_SUM))
    differs = (~F.col("revenue_before").eqNullSafe(F.col("revenue_after"))) | (
        F.col("orders_before") != F.col("orders_after")
    )
    return out.where(differs)
