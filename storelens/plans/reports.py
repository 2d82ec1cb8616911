"""Business-question reports.

Reports follow SQL semantics: a NULL order status fails the status filters,
percentages run 0-100 and are rounded half away from zero on exact numbers.

Every report that needs a dimension attribute first aggregates the fact to the
dimension's key (customer or product), then joins the much smaller aggregate
to the dimension. Map-side partial aggregation collapses hot keys (the
placeholder customer, a best-selling product) before any shuffle, and the
join that follows has one row per key on both sides.

Aggregates that several reports start from are marked ``shared``: a model that
serves many reports in one run computes them once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.buckets import NULL_LAST, delivery_bucket, delivery_bucket_sort
from storelens.functions.calendar import month_label
from storelens.functions.numeric import mean, ratio, round_ratio, truncated_quotient
from storelens.functions.status import CANCELLED, DELIVERED, RETURNED, report_kept, report_live
from storelens.operators.ranking import positions, rank_by, running_total
from storelens.plans.model import NO_COUPON, StarModel

MONEY_SUM = "decimal(28,2)"
WIDE_MONEY = "decimal(38,2)"


# ------------------------------------------------------------- shared pieces

def shared(result: Callable[[StarModel], DataFrame]) -> Callable[[StarModel], DataFrame]:
    """Let the model decide whether ``result`` is computed anew or kept."""
    return wraps(result)(lambda m: m.shared(result))


def live_orders_per_customer_month(m: StarModel) -> DataFrame:
    """Live (report) revenue and orders per (customer_id, order_month)."""
    return (
        m.fact_orders.where(report_live())
        .groupBy("customer_id", month_label("order_date").alias("order_month"))
        .agg(F.sum("order_total").alias("revenue"), F.count(F.lit(1)).alias("order_count"))
    )


@shared
def live_orders_per_customer(m: StarModel) -> DataFrame:
    """Live (report) revenue, orders and order count per customer_id."""
    return (
        m.fact_orders.where(report_live())
        .groupBy("customer_id")
        .agg(F.sum("order_total").alias("revenue"), F.count(F.lit(1)).alias("order_count"))
    )


def kept_lines_per_product(m: StarModel) -> DataFrame:
    """Kept (report) order lines aggregated per product_id.

    A line is kept when its order exists and is neither Cancelled nor
    Returned; the status test is a semi join against the qualifying order ids,
    so the lines are never widened with order columns.
    """
    kept_orders = m.fact_orders.where(report_kept()).select("order_id")
    lines = m.fact_order_items.join(kept_orders, "order_id", "left_semi")
    return lines.groupBy("product_id").agg(
        F.sum("line_total").alias("revenue"),
        F.sum("quantity").alias("units"),
    )


def _with_product_money(per_product: DataFrame, products: DataFrame) -> DataFrame:
    """Join per-product line sums to the product dimension and derive cost
    and list-price revenue. ``cost_price * sum(quantity)`` equals the sum of
    ``quantity * cost_price`` over lines with both values present, exactly."""
    p = products.select("product_id", "product_name", "category", "cost_price", "list_price")
    return per_product.join(p, "product_id", "inner").select(
        "product_id",
        "product_name",
        "category",
        "revenue",
        "units",
        (F.col("cost_price") * F.col("units")).alias("cost"),
        (F.col("list_price") * F.col("units")).alias("gross"),
    )


# ------------------------------------------------------------- revenue

def revenue_trend_mom(m: StarModel) -> DataFrame:
    """Monthly live revenue and orders by country and segment, with the
    previous month's revenue (the latest earlier month with a row for the same
    country and segment; gaps are not filled) and the growth in percent."""
    per_cm = live_orders_per_customer_month(m)
    cust = m.dim_customers.select("customer_id", "country", "customer_segment")
    monthly = (
        per_cm.join(cust, "customer_id", "inner")
        .groupBy("order_month", "country", "customer_segment")
        .agg(F.sum("revenue").alias("revenue"), F.sum("order_count").alias("order_count"))
    )
    w = Window.partitionBy("country", "customer_segment").orderBy("order_month")
    prev = F.lag("revenue").over(w)
    out = monthly.withColumn("prev_month_revenue", prev)
    return out.select(
        "order_month",
        "country",
        "customer_segment",
        F.col("revenue").cast(MONEY_SUM).alias("revenue"),
        F.col("order_count").cast("long").alias("order_count"),
        F.col("prev_month_revenue").cast(MONEY_SUM).alias("prev_month_revenue"),
        round_ratio(F.col("revenue") - F.col("prev_month_revenue"), F.col("prev_month_revenue"), 1, factor=100).alias(
            "mom_growth_pct"
        ),
    )


def revenue_by_year(m: StarModel) -> DataFrame:
    """Live revenue and order count per calendar year."""
    return (
        m.fact_orders.where(report_live())
        .groupBy(F.year("order_date").alias("order_year"))
        .agg(
            F.sum("order_total").cast(MONEY_SUM).alias("total_revenue"),
            F.count(F.lit(1)).cast("long").alias("total_orders"),
        )
    )


def top_decile_customers(m: StarModel, tiles: int = 10) -> DataFrame:
    """Customers in the first of ``tiles`` equal tiles by live revenue.

    Customers are ordered by revenue descending, ties by customer_id; tile
    sizes differ by at most one with larger tiles first, so the first tile
    holds the first ``ceil(n / tiles)`` customers. Ranks and positions come
    from the distributed ranking operators, not a single-partition window.
    """
    per_customer = live_orders_per_customer(m)
    cust = m.dim_customers.select("customer_id", "first_name", "last_name", "country", "customer_segment")
    base = cust.join(per_customer, "customer_id", "inner").select(
        "customer_id",
        "first_name",
        "last_name",
        "country",
        "customer_segment",
        F.col("revenue").alias("total_revenue"),
        F.col("order_count").alias("order_count"),
        mean(F.col("revenue"), F.col("order_count")).alias("avg_order_value"),
    )
    # Ranks are taken over every participating customer, then the first tile
    # is cut by position in the total order (revenue desc, customer_id asc).
    ranked = rank_by(rank_by(base, "total_revenue", "revenue_rank"), "order_count", "frequency_rank")
    placed = positions(ranked, [F.col("total_revenue").desc(), F.col("customer_id").asc()], out="_pos")
    first_tile = placed.where(F.col("_pos") <= F.ceil(F.col("_count") / F.lit(tiles)))
    return first_tile.select(
        "customer_id",
        "first_name",
        "last_name",
        "country",
        "customer_segment",
        F.col("total_revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.col("order_count").cast("long").alias("order_count"),
        "avg_order_value",
        F.col("revenue_rank").cast("int").alias("revenue_rank"),
        F.col("frequency_rank").cast("int").alias("frequency_rank"),
        F.lit(1).cast("int").alias("revenue_decile"),
    )


def pareto_concentration(m: StarModel, share: str = "0.80") -> DataFrame:
    """Percentage of customers whose cumulative revenue share stays within
    ``share`` of live revenue.

    A customer's cumulative share is the revenue of all customers with
    revenue at least theirs (ties move together) over the grand total; the
    customer who crosses the threshold is not counted. Customers are first
    collapsed to one row per distinct revenue value, so the running total runs
    over distinct values and never over a hot tie group.
    """
    per_customer = live_orders_per_customer(m)
    values = per_customer.groupBy("revenue").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("value_total")
    )
    run = running_total(values, [F.col("revenue").desc()], weight=F.col("value_total"))
    inclusive = F.col("_before") + F.col("value_total")
    # Exact decimal comparison: inclusive <= share * total.
    within = inclusive <= F.col("_total") * F.lit(share).cast("decimal(3,2)")
    counted = run.agg(
        F.sum(F.when(within, F.col("customers")).otherwise(F.lit(0))).alias("within"),
        F.sum("customers").alias("customers"),
    )
    return counted.select(
        round_ratio(F.col("within"), F.col("customers"), 1, factor=100, scale=0).alias(
            "pct_customers_driving_80pct_revenue"
        )
    )


# ------------------------------------------------------------- marketing

def _channel_names(m: StarModel) -> DataFrame:
    return m.dim_channel.select("channel_key", "channel")


def channel_value(m: StarModel) -> DataFrame:
    """Per acquisition channel: customers (with or without orders), live
    revenue and orders, revenue per customer and two ranks. The channel table
    is bounded by the channel lookup, so its ranks use a plain window."""
    per_customer = live_orders_per_customer(m)
    cust = m.dim_customers.where(F.col("acquisition_channel_key").isNotNull()).select(
        "customer_id", F.col("acquisition_channel_key").alias("channel_key")
    )
    joined = cust.join(_channel_names(m), "channel_key", "inner").join(per_customer, "customer_id", "left")
    per_channel = joined.groupBy("channel").agg(
        F.count("customer_id").alias("customer_count"),
        F.sum("revenue").alias("total_revenue"),
        F.coalesce(F.sum("order_count"), F.lit(0)).alias("total_orders"),
    )
    return per_channel.select(
        "channel",
        F.col("customer_count").cast("long").alias("customer_count"),
        F.col("total_revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.col("total_orders").cast("long").alias("total_orders"),
        round_ratio(F.col("total_revenue"), F.col("customer_count"), 2, as_decimal=True).alias("revenue_per_customer"),
        F.rank().over(Window.orderBy(F.col("customer_count").desc())).cast("int").alias("acquisition_rank"),
        F.rank().over(Window.orderBy(F.col("total_revenue").desc_nulls_last())).cast("int").alias("value_rank"),
    )


@shared
def _live_orders_per_channel(m: StarModel) -> DataFrame:
    """Live (report) revenue and orders per acquisition channel key of the
    ordering customer (customers found in the dimension only)."""
    per_customer = live_orders_per_customer(m)
    cust = m.dim_customers.select("customer_id", F.col("acquisition_channel_key").alias("channel_key"))
    return (
        per_customer.join(cust, "customer_id", "inner")
        .groupBy("channel_key")
        .agg(F.sum("revenue").alias("revenue"), F.sum("order_count").alias("orders"))
    )


def traffic_by_channel_device(m: StarModel) -> DataFrame:
    """Sessions, unweighted bounce and duration per channel and device, beside
    the channel's live order count (repeated on each device row)."""
    traffic = m.fact_website_traffic.groupBy("channel_key", "device").agg(
        F.sum("sessions").alias("total_sessions"),
        F.sum("bounce_rate").alias("_bounce_sum"),
        F.count("bounce_rate").alias("_bounce_n"),
        F.sum("avg_session_duration_sec").alias("_dur_sum"),
        F.count("avg_session_duration_sec").alias("_dur_n"),
    )
    orders = _live_orders_per_channel(m).select("channel_key", "orders")
    return (
        traffic.join(_channel_names(m), "channel_key", "inner")
        .join(orders, "channel_key", "left")
        .select(
            "channel",
            "device",
            F.col("total_sessions").cast("long").alias("total_sessions"),
            mean(F.col("_bounce_sum"), F.col("_bounce_n")).alias("avg_bounce_rate"),
            mean(F.col("_dur_sum"), F.col("_dur_n")).alias("avg_session_duration"),
            F.coalesce(F.col("orders"), F.lit(0)).cast("long").alias("orders_from_channel"),
        )
    )


def channel_cac_roas(m: StarModel) -> DataFrame:
    """Per channel with customers: campaign spend, customers acquired, live
    revenue, acquisition cost (spend per customer) and return on ad spend."""
    cust = m.dim_customers.select("customer_id", F.col("acquisition_channel_key").alias("channel_key"))
    customers = cust.join(_channel_names(m), "channel_key", "inner").groupBy("channel").agg(
        F.countDistinct("customer_id").alias("customers_acquired")
    )
    revenue = _live_orders_per_channel(m).join(_channel_names(m), "channel_key", "inner").groupBy("channel").agg(
        F.sum("revenue").alias("revenue")
    )
    spend = (
        m.fact_marketing_campaigns.join(_channel_names(m), "channel_key", "inner")
        .groupBy("channel")
        .agg(F.sum("budget_usd").alias("total_spend"))
    )
    out = customers.join(spend, "channel", "left").join(revenue, "channel", "left")
    return out.select(
        "channel",
        F.col("total_spend").cast(MONEY_SUM).alias("total_spend"),
        F.col("customers_acquired").cast("long").alias("customers_acquired"),
        F.col("revenue").cast(MONEY_SUM).alias("revenue"),
        round_ratio(F.col("total_spend"), F.col("customers_acquired"), 2, as_decimal=True).alias("cac"),
        round_ratio(F.col("revenue"), F.col("total_spend"), 2, as_decimal=True).alias("roas"),
    )


# ------------------------------------------------------------- merchandising

@shared
def _kept_product_money(m: StarModel) -> DataFrame:
    return _with_product_money(kept_lines_per_product(m), m.dim_products)


def category_profitability(m: StarModel) -> DataFrame:
    """Per category of kept lines: revenue, gross profit (revenue minus the sum
    of quantity x cost), margin in percent and units sold."""
    per_category = _kept_product_money(m).groupBy("category").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("cost").alias("cost"),
        F.sum("units").alias("units_sold"),
    )
    gross_profit = F.col("revenue") - F.col("cost")
    return per_category.select(
        "category",
        F.col("revenue").cast(MONEY_SUM).alias("revenue"),
        gross_profit.cast(WIDE_MONEY).alias("gross_profit"),
        round_ratio(gross_profit, F.col("revenue"), 1, factor=100).alias("margin_pct"),
        F.col("units_sold").cast("long").alias("units_sold"),
    )


def product_rank_gap(m: StarModel, top: int = 20) -> DataFrame:
    """The ``top`` (category, product name) groups ranked much better on gross
    profit than on revenue: largest ``revenue_rank - profit_rank`` first, ties
    by category and name. SKUs sharing a name in a category merge."""
    groups = _kept_product_money(m).groupBy("category", "product_name").agg(
        F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost")
    )
    groups = groups.withColumn("gross_profit", F.col("revenue") - F.col("cost"))
    ranked = rank_by(groups, "revenue", "revenue_rank")
    ranked = rank_by(ranked, "gross_profit", "profit_rank")
    ranked = ranked.withColumn("rank_gap", F.col("revenue_rank") - F.col("profit_rank"))
    best = ranked.orderBy(F.col("rank_gap").desc(), F.col("category").asc(), F.col("product_name").asc()).limit(top)
    return best.select(
        "category",
        "product_name",
        F.col("revenue").cast(MONEY_SUM).alias("revenue"),
        round_ratio(F.col("gross_profit"), F.col("revenue"), 1, factor=100).alias("margin_pct"),
        F.col("revenue_rank").cast("int").alias("revenue_rank"),
        F.col("profit_rank").cast("int").alias("profit_rank"),
        F.col("rank_gap").cast("int").alias("rank_gap"),
    )


def discount_erosion(m: StarModel) -> DataFrame:
    """Per category of kept lines: net revenue, revenue at list price and the
    discount between them (the stored line discount is not used)."""
    per_category = _kept_product_money(m).groupBy("category").agg(
        F.sum("revenue").alias("net_revenue"), F.sum("gross").alias("gross")
    )
    discount = F.col("gross") - F.col("net_revenue")
    return per_category.select(
        "category",
        F.col("net_revenue").cast(MONEY_SUM).alias("net_revenue"),
        F.col("gross").cast(WIDE_MONEY).alias("gross_revenue_before_discount"),
        discount.cast(WIDE_MONEY).alias("discount_amount"),
        round_ratio(discount, F.col("gross"), 1, factor=100).alias("discount_pct_of_gross"),
    )


def coupon_impact(m: StarModel) -> DataFrame:
    """Kept orders with and without a coupon: count, revenue and mean value.
    An empty coupon code counts as used."""
    flag = F.when(
        F.col("coupon_code").isNull() | (F.col("coupon_code") == F.lit(NO_COUPON)), F.lit("No Coupon")
    ).otherwise(F.lit("Coupon Used"))
    per_flag = (
        m.fact_orders.where(report_kept())
        .groupBy(flag.alias("coupon_flag"))
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("order_total").alias("revenue"))
    )
    return per_flag.select(
        "coupon_flag",
        F.col("order_count").cast("long").alias("order_count"),
        F.col("revenue").cast(MONEY_SUM).alias("revenue"),
        mean(F.col("revenue"), F.col("order_count")).alias("avg_order_value"),
    )


# ------------------------------------------------------------- customer experience

def _tickets_per_order(m: StarModel) -> DataFrame:
    return m.fact_support_tickets.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.sum("satisfaction_score").alias("score_sum"),
        F.count("satisfaction_score").alias("score_n"),
    )


def delivery_bucket_support(m: StarModel) -> DataFrame:
    """Delivered orders per delivery-time bucket (unknown days fall in the
    last bucket): tickets per order in percent and mean satisfaction."""
    delivered = m.fact_orders.where(F.col("order_status") == F.lit(DELIVERED)).select(
        "order_id",
        delivery_bucket("delivery_days", NULL_LAST).alias("delivery_bucket"),
    )
    joined = delivered.join(_tickets_per_order(m), "order_id", "left")
    per_bucket = joined.groupBy("delivery_bucket").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("tickets"), F.lit(0)).alias("tickets"),
        F.sum("score_sum").alias("score_sum"),
        F.coalesce(F.sum("score_n"), F.lit(0)).alias("score_n"),
    )
    return per_bucket.select(
        "delivery_bucket",
        F.col("orders").cast("long").alias("orders_in_bucket"),
        F.col("tickets").cast("long").alias("tickets_in_bucket"),
        round_ratio(F.col("tickets"), F.col("orders"), 1, factor=100, scale=0).alias("ticket_rate_pct"),
        round_ratio(F.col("score_sum"), F.col("score_n"), 2, scale=1).alias("avg_satisfaction"),
    )


def tickets_by_issue_type(m: StarModel) -> DataFrame:
    """Per issue type: tickets, mean satisfaction and mean whole days to
    resolution (sum over resolved tickets divided by their number, truncated
    toward zero)."""
    days = F.datediff("resolved_date", "opened_date")
    per_type = m.fact_support_tickets.groupBy("issue_type").agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.sum("satisfaction_score").alias("score_sum"),
        F.count("satisfaction_score").alias("score_n"),
        F.sum(days).alias("days_sum"),
        F.count(days).alias("days_n"),
    )
    return per_type.select(
        "issue_type",
        F.col("ticket_count").cast("long").alias("ticket_count"),
        mean(F.col("score_sum"), F.col("score_n")).alias("avg_satisfaction"),
        truncated_quotient(F.col("days_sum"), F.col("days_n")).alias("avg_resolution_days"),
    )


def monthly_cancel_return(m: StarModel) -> DataFrame:
    """Orders per month with cancellation and return counts and rates."""
    status = F.col("order_status")
    per_month = m.fact_orders.groupBy(month_label("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count(F.when(status == F.lit(CANCELLED), 1)).alias("cancelled_orders"),
        F.count(F.when(status == F.lit(RETURNED), 1)).alias("returned_orders"),
    )
    return per_month.select(
        "order_month",
        F.col("total_orders").cast("long").alias("total_orders"),
        F.col("cancelled_orders").cast("long").alias("cancelled_orders"),
        F.col("returned_orders").cast("long").alias("returned_orders"),
        round_ratio(F.col("cancelled_orders"), F.col("total_orders"), 2, factor=100, scale=0).alias(
            "cancellation_rate_pct"
        ),
        round_ratio(F.col("returned_orders"), F.col("total_orders"), 2, factor=100, scale=0).alias("return_rate_pct"),
    )


def overall_cancel_return(m: StarModel) -> DataFrame:
    """Share of all orders that were cancelled or returned."""
    hit = F.col("order_status").isin(CANCELLED, RETURNED)
    totals = m.fact_orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count(F.when(hit, 1)).alias("cancelled_or_returned"),
    )
    return totals.select(
        F.col("total_orders").cast("long").alias("total_orders"),
        F.col("cancelled_or_returned").cast("long").alias("cancelled_or_returned"),
        round_ratio(F.col("cancelled_or_returned"), F.col("total_orders"), 2, factor=100, scale=0).alias(
            "overall_rate_pct"
        ),
    )


# ------------------------------------------------------------- shares

def revenue_share_by_country(m: StarModel) -> DataFrame:
    """Live revenue (NULL status passes) per customer country, its share of
    the total and its rank. Orders of customers missing from the dimension
    fall under country NULL. Countries are few, so a plain window ranks them
    after aggregation."""
    from storelens.functions.status import measure_live

    per_customer = (
        m.fact_orders.where(measure_live()).groupBy("customer_id").agg(F.sum("order_total").alias("revenue"))
    )
    cust = m.dim_customers.where(F.col("customer_id").isNotNull()).select("customer_id", "country")
    per_country = per_customer.join(cust, "customer_id", "left").groupBy("country").agg(
        F.sum("revenue").alias("revenue")
    )
    return _share_and_rank(per_country, "country")


def revenue_share_by_category(m: StarModel) -> DataFrame:
    """Merchandise revenue per product category (lines whose order is not
    Cancelled or Returned; lines without an order count), share of the total
    and rank. Categories are few, so a plain window ranks them."""
    from storelens.plans.measures import merch_lines_per_product

    per_product = merch_lines_per_product(m)
    prod = m.dim_products.select("product_id", "category")
    per_category = per_product.join(prod, "product_id", "left").groupBy("category").agg(
        F.sum("revenue").alias("revenue")
    )
    return _share_and_rank(per_category, "category")


def _share_and_rank(df: DataFrame, key: str) -> DataFrame:
    everything = Window.partitionBy(F.lit(1))
    return df.select(
        key,
        F.col("revenue").cast(MONEY_SUM).alias("revenue"),
        ratio(F.col("revenue"), F.sum("revenue").over(everything)).alias("revenue_share"),
        F.rank().over(Window.orderBy(F.col("revenue").desc_nulls_last())).cast("int").alias("revenue_rank"),
    )
