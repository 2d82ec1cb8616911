"""Dashboard measures evaluated at fixed grains.

Measure semantics differ from the reports on purpose:

* a NULL order status passes the status filters (only the named statuses are
  excluded);
* facts reach dimensions through left joins, so rows without a matching
  parent fall under a NULL member instead of being dropped;
* a sum or difference treats a NULL side as zero unless both sides are NULL;
  a count of no rows is NULL; ratios are unrounded fractions, NULL on a NULL
  or zero divisor;
* prior-year values come from the same aggregate joined to itself with its
  period moved one year forward (see :mod:`storelens.operators.periods`), and
  rows are kept for calendar periods of the date dimension where either year
  has data.

As in the reports, facts are aggregated to the dimension key before the
dimension join, so hot keys collapse map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.buckets import NULL_FIRST, delivery_bucket, delivery_bucket_sort
from storelens.functions.calendar import month_label, month_start
from storelens.functions.numeric import blank_add, blank_sub, growth, null_if_zero, ratio
from storelens.functions.status import CANCELLED, RETURNED, measure_live
from storelens.operators.periods import MONTH, YEAR, with_prior_year
from storelens.operators.ranking import rank_by
from storelens.plans.model import NO_COUPON, StarModel

MONEY_SUM = "decimal(28,2)"
WIDE_MONEY = "decimal(38,2)"
PLACEHOLDER_CUSTOMER = "UNKNOWN"


# ------------------------------------------------------------- shared pieces

def live_orders(m: StarModel) -> DataFrame:
    return m.fact_orders.where(measure_live())


def live_per_customer(m: StarModel, *period: F.Column) -> DataFrame:
    """Live (measure) revenue and order count per customer_id and optional
    period columns."""
    return live_orders(m).groupBy("customer_id", *period).agg(
        F.sum("order_total").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )


def customer_attributes(m: StarModel, *columns: str) -> DataFrame:
    """Dimension attributes keyed by non-NULL customer_id (a NULL id never
    matches an order)."""
    return m.dim_customers.where(F.col("customer_id").isNotNull()).select("customer_id", *columns)


def merch_lines(m: StarModel) -> DataFrame:
    """Order lines whose order is neither Cancelled nor Returned; lines of a
    NULL-status order and lines with no order pass. An anti join against the
    excluded orders keeps the lines narrow."""
    excluded = m.fact_orders.where(F.col("order_status").isin(CANCELLED, RETURNED)).select("order_id")
    return m.fact_order_items.join(excluded, "order_id", "left_anti")


def merch_lines_per_product(m: StarModel) -> DataFrame:
    """Merchandising sums per product_id: revenue and units (NULL quantities
    skipped)."""
    return merch_lines(m).groupBy("product_id").agg(
        F.sum("line_total").alias("revenue"), F.sum("quantity").alias("units")
    )


def _product_money(per_product: DataFrame, m: StarModel, how: str = "left") -> DataFrame:
    """Attach category and cost / list-price revenue to per-product sums.
    ``cost_price * units`` is exactly the sum of ``quantity * cost_price``
    over the lines where both are present."""
    prod = m.dim_products.select("product_id", "category", "cost_price", "list_price")
    return per_product.join(prod, "product_id", how).select(
        *[c for c in per_product.columns],
        "category",
        (F.col("cost_price") * F.col("units")).alias("cost"),
        (F.col("list_price") * F.col("units")).alias("gross"),
    )


def _keep_any(df: DataFrame, columns: list[str]) -> DataFrame:
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNotNull()
    return df.where(cond)


def _in_months(df: DataFrame, m: StarModel) -> DataFrame:
    return df.join(m.months, "month_start", "left_semi")


def _in_years(df: DataFrame, m: StarModel, column: str = "year") -> DataFrame:
    return df.join(m.years.withColumnRenamed("year", column), column, "left_semi")


# ------------------------------------------------------------- executive

def aov_by_segment(m: StarModel) -> DataFrame:
    """Average order value of live orders per customer segment; orders of
    customers missing from the dimension fall under segment NULL."""
    per_segment = (
        live_per_customer(m)
        .join(customer_attributes(m, "customer_segment"), "customer_id", "left")
        .groupBy("customer_segment")
        .agg(F.sum("revenue").alias("total_revenue"), F.sum("orders").alias("total_orders"))
    )
    return per_segment.select(
        "customer_segment",
        F.col("total_revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.col("total_orders").cast("long").alias("total_orders"),
        ratio(F.col("total_revenue"), F.col("total_orders")).alias("aov"),
    )


def monthly_live(m: StarModel) -> DataFrame:
    return live_orders(m).groupBy(month_start("order_date").alias("month_start")).agg(
        F.sum("order_total").alias("total_revenue"), F.count(F.lit(1)).alias("total_orders")
    )


def revenue_measures_by_month(m: StarModel) -> DataFrame:
    """Revenue, orders, order value and the prior-year revenue per month."""
    both = with_prior_year(monthly_live(m), "month_start", MONTH, ["total_revenue"])
    both = _keep_any(_in_months(both, m), ["total_revenue", "total_revenue_py"])
    return both.select(
        "month_start",
        F.col("total_revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.col("total_orders").cast("long").alias("total_orders"),
        ratio(F.col("total_revenue"), F.col("total_orders")).alias("aov"),
        F.col("total_revenue_py").cast(MONEY_SUM).alias("revenue_py"),
        growth(F.col("total_revenue"), F.col("total_revenue_py")).alias("revenue_yoy_pct"),
    )


def revenue_3m_avg(m: StarModel) -> DataFrame:
    """Mean daily live revenue over each month and the two before it; days
    without live orders are skipped, not counted as zero."""
    from pyspark.sql import Window

    daily = live_orders(m).groupBy("order_date").agg(F.sum("order_total").alias("rev"))
    per_month = daily.groupBy(month_start("order_date").alias("month_start")).agg(
        F.sum("rev").alias("rev"), F.count(F.lit(1)).alias("days")
    )
    spine = m.months.join(per_month, "month_start", "left").withColumn(
        "_idx", F.year("month_start") * 12 + F.month("month_start")
    )
    # The spine has one row per calendar month, so this window is small.
    w = Window.orderBy("_idx").rangeBetween(-2, 0)
    out = spine.select(
        "month_start",
        F.sum("rev").over(w).alias("revenue_3m"),
        F.sum("days").over(w).alias("active_days"),
    )
    return out.select(
        "month_start",
        F.col("revenue_3m").cast(MONEY_SUM).alias("revenue_3m"),
        F.col("active_days").cast("long").alias("active_days"),
        ratio(F.col("revenue_3m"), F.col("active_days")).alias("revenue_3m_avg"),
    )


def unattributed_revenue_by_year(m: StarModel, placeholder: str = PLACEHOLDER_CUSTOMER) -> DataFrame:
    """Live revenue booked to the placeholder customer (when it is a member
    of the customer dimension) and its share of all live revenue, per year."""
    placeholder_member = m.dim_customers.where(F.col("customer_id") == F.lit(placeholder)).select("customer_id")
    yearly = live_orders(m).groupBy(F.year("order_date").alias("order_year")).agg(
        F.sum("order_total").alias("total_revenue")
    )
    unattributed = (
        live_orders(m)
        .where(F.col("customer_id") == F.lit(placeholder))
        .groupBy("customer_id", F.year("order_date").alias("order_year"))
        .agg(F.sum("order_total").alias("unattributed_revenue"))
        .join(placeholder_member, "customer_id", "left_semi")
    )
    out = yearly.join(unattributed, "order_year", "left")
    return out.select(
        F.col("order_year").cast("int").alias("order_year"),
        F.col("total_revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.col("unattributed_revenue").cast(MONEY_SUM).alias("unattributed_revenue"),
        ratio(F.col("unattributed_revenue"), F.col("total_revenue")).alias("unattributed_revenue_pct"),
    )


def customer_revenue_rank(m: StarModel) -> DataFrame:
    """Every customer of the dimension ranked by live revenue (no revenue
    ranks as zero); uses the distributed ranking operator."""
    per_customer = live_per_customer(m).select("customer_id", "revenue")
    base = m.dim_customers.select("customer_id").join(per_customer, "customer_id", "left").withColumn(
        "_value", F.coalesce(F.col("revenue"), F.lit(0))
    )
    ranked = rank_by(base, "_value", "revenue_rank")
    return ranked.select(
        "customer_id",
        F.col("revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.col("revenue_rank").cast("int").alias("revenue_rank"),
    )


def customer_growth_by_year(m: StarModel) -> DataFrame:
    """Per customer and year: live revenue, prior-year revenue and growth.
    Orders of ids missing from the dimension count under customer_id NULL."""
    per_cy = live_per_customer(m, F.year("order_date").alias("year")).select("customer_id", "year", "revenue")
    known = customer_attributes(m).withColumn("_known", F.lit(True))
    mapped = (
        per_cy.join(known, "customer_id", "left")
        .withColumn("customer_id", F.when(F.col("_known"), F.col("customer_id")))
        .groupBy("customer_id", "year")
        .agg(F.sum("revenue").alias("revenue"))
    )
    both = with_prior_year(mapped, "year", YEAR, ["revenue"], keys=["customer_id"])
    both = _keep_any(_in_years(both, m), ["revenue", "revenue_py"])
    return both.select(
        "customer_id",
        F.col("year").cast("int").alias("year"),
        F.col("revenue").cast(MONEY_SUM).alias("revenue"),
        F.col("revenue_py").cast(MONEY_SUM).alias("revenue_py"),
        growth(F.col("revenue"), F.col("revenue_py")).alias("growth_pct"),
    )


def orders_aov_yoy_by_year(m: StarModel) -> DataFrame:
    """Order count and order value per year with prior-year values and
    growth; periods are matched by calendar year."""
    yearly = live_orders(m).groupBy(F.year("order_date").alias("year")).agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum("order_total").alias("revenue")
    )
    yearly = yearly.withColumn("aov", ratio(F.col("revenue"), F.col("total_orders")))
    both = with_prior_year(yearly, "year", YEAR, ["total_orders", "aov"])
    both = _keep_any(_in_years(both, m), ["total_orders", "total_orders_py"])
    return both.select(
        F.col("year").cast("int").alias("year"),
        F.col("total_orders").cast("long").alias("total_orders"),
        F.col("total_orders_py").cast("long").alias("orders_py"),
        growth(F.col("total_orders"), F.col("total_orders_py")).alias("orders_growth"),
        "aov",
        F.col("aov_py").alias("aov_py"),
        growth(F.col("aov"), F.col("aov_py")).alias("aov_growth"),
    )


def latest_month_kpis(m: StarModel, start: str | None = None, end: str | None = None) -> DataFrame:
    """Revenue, orders and order value of the latest month with a live order
    inside ``[start, end]`` (dates, inclusive; default the whole span)."""
    orders = live_orders(m)
    if start is not None:
        orders = orders.where(F.col("order_date") >= F.to_date(F.lit(start)))
    if end is not None:
        orders = orders.where(F.col("order_date") <= F.to_date(F.lit(end)))
    monthly = orders.groupBy(month_start("order_date").alias("month_start")).agg(
        F.sum("order_total").alias("total_revenue"), F.count(F.lit(1)).alias("total_orders")
    )
    latest = monthly.orderBy(F.col("month_start").desc()).limit(1)
    return latest.select(
        "month_start",
        F.col("total_revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.col("total_orders").cast("long").alias("total_orders"),
        ratio(F.col("total_revenue"), F.col("total_orders")).alias("aov"),
    )


# ------------------------------------------------------------- marketing

def _customers_per_channel_key(m: StarModel) -> DataFrame:
    """Distinct customers per acquisition channel key; a NULL customer id
    counts as one customer."""
    return m.dim_customers.groupBy(F.col("acquisition_channel_key").alias("channel_key")).agg(
        (F.countDistinct("customer_id") + F.max(F.col("customer_id").isNull().cast("int"))).alias("customers")
    )


def _live_per_channel_key(m: StarModel, *period: F.Column) -> DataFrame:
    """Live revenue and orders per acquisition channel key of the ordering
    customer; orders of customers missing from the dimension get key NULL."""
    per_customer = live_per_customer(m, *period)
    cust = customer_attributes(m, F.col("acquisition_channel_key").alias("channel_key"))
    keys = ["channel_key"] + [c for c in per_customer.columns if c not in ("customer_id", "revenue", "orders")]
    return per_customer.join(cust, "customer_id", "left").groupBy(*keys).agg(
        F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders")
    )


def _spend_per_channel_key(m: StarModel, *period: F.Column) -> DataFrame:
    return m.fact_marketing_campaigns.groupBy("channel_key", *period).agg(F.sum("budget_usd").alias("spend"))


def _sessions_per_channel_key(m: StarModel) -> DataFrame:
    return m.fact_website_traffic.groupBy("channel_key").agg(F.sum("sessions").alias("sessions"))


def marketing_measures_by_channel(m: StarModel) -> DataFrame:
    """Spend, customers acquired, live revenue and orders, sessions, blended
    CAC and ROAS and conversion rate per channel of the lookup."""
    names = m.dim_channel.select("channel_key", "channel")
    out = (
        names.join(_spend_per_channel_key(m), "channel_key", "left")
        .join(_customers_per_channel_key(m), "channel_key", "left")
        .join(_live_per_channel_key(m), "channel_key", "left")
        .join(_sessions_per_channel_key(m), "channel_key", "left")
        .select(
            "channel",
            F.col("spend").cast(MONEY_SUM).alias("total_spend"),
            null_if_zero(F.col("customers")).cast("long").alias("customers_acquired"),
            F.col("revenue").cast(MONEY_SUM).alias("live_revenue"),
            null_if_zero(F.col("orders")).cast("long").alias("live_orders"),
            F.col("sessions").cast("long").alias("total_sessions"),
        )
    )
    out = out.select(
        "*",
        ratio(F.col("total_spend"), F.col("customers_acquired")).alias("blended_cac"),
        ratio(F.col("live_revenue"), F.col("total_spend")).alias("blended_roas"),
        ratio(F.col("live_orders"), F.col("total_sessions")).alias("conversion_rate"),
    )
    return _keep_any(out, ["total_spend", "customers_acquired", "live_revenue", "live_orders", "total_sessions"])


def channel_measures_with_totals(m: StarModel) -> DataFrame:
    """Spend, customers, live revenue, CAC and ROAS per channel, plus a row
    for customers without a known channel (channel NULL) and one total row
    whose ratios are recomputed from the summed parts."""
    names = m.dim_channel.select("channel_key", "channel")

    def by_name(df: DataFrame, values: list[str]) -> DataFrame:
        # Keys missing from the lookup (and NULL keys) fall under channel NULL.
        return df.join(names, "channel_key", "left").groupBy("channel").agg(
            *[F.sum(v).alias(v) for v in values]
        )

    spend = by_name(_spend_per_channel_key(m), ["spend"]).alias("s")
    customers = by_name(_customers_per_channel_key(m), ["customers"]).alias("c")
    revenue = by_name(_live_per_channel_key(m), ["revenue"]).alias("r")
    rows = (
        spend.join(customers, F.col("s.channel").eqNullSafe(F.col("c.channel")), "full_outer")
        .select(F.coalesce(F.col("s.channel"), F.col("c.channel")).alias("channel"), "spend", "customers")
        .alias("sc")
    )
    rows = rows.join(revenue, F.col("sc.channel").eqNullSafe(F.col("r.channel")), "full_outer").select(
        F.coalesce(F.col("sc.channel"), F.col("r.channel")).alias("channel"), "spend", "customers", "revenue"
    )
    rows = rows.withColumn("is_total", F.lit(False))
    total = rows.agg(
        F.sum("spend").alias("spend"), F.sum("customers").alias("customers"), F.sum("revenue").alias("revenue")
    ).select(F.lit(None).cast("string").alias("channel"), "spend", "customers", "revenue", F.lit(True).alias("is_total"))
    both = rows.unionByName(total)
    out = both.select(
        "channel",
        "is_total",
        F.col("spend").cast(MONEY_SUM).alias("total_spend"),
        null_if_zero(F.col("customers")).cast("long").alias("customers_acquired"),
        F.col("revenue").cast(MONEY_SUM).alias("revenue"),
    )
    out = out.select(
        "*",
        ratio(F.col("total_spend"), F.col("customers_acquired")).alias("cac"),
        ratio(F.col("revenue"), F.col("total_spend")).alias("roas"),
    )
    return _keep_any(out, ["total_spend", "customers_acquired", "revenue"])


def traffic_by_device(m: StarModel) -> DataFrame:
    """Rows, sessions and the plain (unweighted) mean bounce rate per device."""
    per_device = m.fact_website_traffic.groupBy("device").agg(
        F.count(F.lit(1)).alias("traffic_rows"),
        F.sum("sessions").alias("total_sessions"),
        F.sum("bounce_rate").alias("_b"),
        F.count("bounce_rate").alias("_n"),
    )
    return per_device.select(
        "device",
        F.col("traffic_rows").cast("long").alias("traffic_rows"),
        F.col("total_sessions").cast("long").alias("total_sessions"),
        ratio(F.col("_b"), F.col("_n")).alias("avg_bounce_rate"),
    )


def channel_cac_roas_yoy(m: StarModel) -> DataFrame:
    """Blended CAC and ROAS per channel and year with prior-year values.
    Spend is dated by campaign start, revenue by order date; customers carry
    no date, so only spend and revenue shift."""
    spend = _spend_per_channel_key(m, F.year("start_date").alias("year"))
    revenue = _live_per_channel_key(m, F.year("order_date").alias("year")).select("channel_key", "year", "revenue")
    cond = [spend["channel_key"].eqNullSafe(revenue["channel_key"]), spend["year"] == revenue["year"]]
    base = spend.join(revenue, cond, "full_outer").select(
        F.coalesce(spend["channel_key"], revenue["channel_key"]).alias("channel_key"),
        F.coalesce(spend["year"], revenue["year"]).alias("year"),
        "spend",
        "revenue",
    )
    both = with_prior_year(base, "year", YEAR, ["spend", "revenue"], keys=["channel_key"])
    both = _in_years(both, m)
    names = m.dim_channel.select("channel_key", "channel")
    out = both.join(names, "channel_key", "inner").join(_customers_per_channel_key(m), "channel_key", "left")
    customers = null_if_zero(F.col("customers"))
    out = out.select(
        "channel",
        F.col("year").cast("int").alias("year"),
        ratio(F.col("spend"), customers).alias("cac"),
        ratio(F.col("spend_py"), customers).alias("cac_py"),
        ratio(F.col("revenue"), F.col("spend")).alias("roas"),
        ratio(F.col("revenue_py"), F.col("spend_py")).alias("roas_py"),
    )
    return _keep_any(out, ["cac", "cac_py", "roas", "roas_py"])


def sessions_conversion_yoy_by_month(m: StarModel) -> DataFrame:
    """Sessions and conversion rate (live orders per session) per month with
    prior-year values."""
    sessions = m.fact_website_traffic.groupBy(month_start("traffic_date").alias("month_start")).agg(
        F.sum("sessions").alias("sessions")
    )
    orders = monthly_live(m).select("month_start", F.col("total_orders").alias("orders"))
    base = sessions.join(orders, "month_start", "full_outer")
    both = with_prior_year(base, "month_start", MONTH, ["sessions", "orders"])
    out = _in_months(both, m).select(
        "month_start",
        F.col("sessions").cast("long").alias("total_sessions"),
        F.col("sessions_py").cast("long").alias("total_sessions_py"),
        ratio(F.col("orders"), F.col("sessions")).alias("conversion_rate"),
        ratio(F.col("orders_py"), F.col("sessions_py")).alias("conversion_rate_py"),
    )
    return _keep_any(out, ["total_sessions", "total_sessions_py", "conversion_rate", "conversion_rate_py"])


# ------------------------------------------------------------- merchandising

def _merch_values(df: DataFrame) -> DataFrame:
    """Derived merchandising values from summed revenue, cost and gross."""
    gross_profit = blank_sub(F.col("merch_revenue"), F.col("merch_cost"))
    discount = blank_sub(F.col("gross_revenue"), F.col("merch_revenue"))
    return df.select(
        "*",
        gross_profit.cast(WIDE_MONEY).alias("gross_profit"),
        discount.cast(WIDE_MONEY).alias("discount_amount"),
    ).select(
        "*",
        ratio(F.col("gross_profit"), F.col("merch_revenue")).alias("margin_pct"),
        ratio(F.col("discount_amount"), F.col("gross_revenue")).alias("discount_pct"),
    )


def merch_measures_by_category(m: StarModel) -> DataFrame:
    """Merchandising revenue, cost, gross profit, margin and discount erosion
    per product category (lines of missing products under category NULL)."""
    per_category = _product_money(merch_lines_per_product(m), m).groupBy("category").agg(
        F.sum("revenue").alias("merch_revenue"),
        F.sum("cost").alias("merch_cost"),
        F.sum("gross").alias("gross_revenue"),
    )
    out = _merch_values(per_category)
    return out.select(
        "category",
        F.col("merch_revenue").cast(MONEY_SUM).alias("merch_revenue"),
        F.col("merch_cost").cast(WIDE_MONEY).alias("merch_cost"),
        "gross_profit",
        "margin_pct",
        F.col("gross_revenue").cast(WIDE_MONEY).alias("gross_revenue"),
        "discount_amount",
        "discount_pct",
    )


def coupon_aov_by_year(m: StarModel) -> DataFrame:
    """Average order value of live orders with and without a coupon per
    year. An empty coupon code counts in neither group."""
    code = F.col("coupon_code")
    used = code.isNotNull() & (code != F.lit("")) & (code != F.lit(NO_COUPON))
    none = code == F.lit(NO_COUPON)
    yearly = live_orders(m).groupBy(F.year("order_date").alias("order_year")).agg(
        F.sum(F.when(used, F.col("order_total"))).alias("used_rev"),
        F.count(F.when(used, 1)).alias("used_n"),
        F.sum(F.when(none, F.col("order_total"))).alias("none_rev"),
        F.count(F.when(none, 1)).alias("none_n"),
    )
    return yearly.select(
        F.col("order_year").cast("int").alias("order_year"),
        ratio(F.col("used_rev"), F.col("used_n")).alias("aov_coupon_used"),
        ratio(F.col("none_rev"), F.col("none_n")).alias("aov_no_coupon"),
    )


def product_revenue_profit_rank(m: StarModel) -> DataFrame:
    """Every product ranked by merchandising revenue and by gross profit
    (no sales rank as zero), with the gap between the ranks."""
    per_product = merch_lines_per_product(m)
    prod = m.dim_products.select("product_id", "cost_price")
    base = prod.join(per_product, "product_id", "left").select(
        "product_id",
        F.col("revenue").alias("merch_revenue"),
        blank_sub(F.col("revenue"), F.col("cost_price") * F.col("units")).cast(WIDE_MONEY).alias("gross_profit"),
    )
    base = base.withColumn("_rev", F.coalesce(F.col("merch_revenue"), F.lit(0))).withColumn(
        "_gp", F.coalesce(F.col("gross_profit"), F.lit(0))
    )
    ranked = rank_by(rank_by(base, "_rev", "revenue_rank"), "_gp", "profit_rank")
    return ranked.select(
        "product_id",
        F.col("merch_revenue").cast(MONEY_SUM).alias("merch_revenue"),
        "gross_profit",
        F.col("revenue_rank").cast("int").alias("revenue_rank"),
        F.col("profit_rank").cast("int").alias("profit_rank"),
        (F.col("revenue_rank") - F.col("profit_rank")).cast("int").alias("rank_gap"),
    )


def merch_category_yoy(m: StarModel) -> DataFrame:
    """Merchandising revenue, gross profit, margin and discount share per
    category and year with prior-year values; lines are dated by their
    order, so lines without an order are left out."""
    lines = merch_lines(m).join(m.fact_orders.select("order_id", "order_date"), "order_id", "inner")
    per_product_year = lines.groupBy("product_id", F.year("order_date").alias("year")).agg(
        F.sum("line_total").alias("revenue"), F.sum("quantity").alias("units")
    )
    per_cy = _product_money(per_product_year, m).groupBy("category", "year").agg(
        F.sum("revenue").alias("merch_revenue"),
        F.sum("cost").alias("merch_cost"),
        F.sum("gross").alias("gross_revenue"),
    )
    values = _merch_values(per_cy).select("category", "year", "merch_revenue", "gross_profit", "margin_pct", "discount_pct")
    both = with_prior_year(
        values, "year", YEAR, ["merch_revenue", "gross_profit", "margin_pct", "discount_pct"], keys=["category"]
    )
    both = _keep_any(_in_years(both, m), ["merch_revenue", "merch_revenue_py"])
    return both.select(
        "category",
        F.col("year").cast("int").alias("year"),
        F.col("merch_revenue").cast(MONEY_SUM).alias("merch_revenue"),
        F.col("merch_revenue_py").cast(MONEY_SUM).alias("revenue_py"),
        F.col("gross_profit").cast(WIDE_MONEY).alias("gross_profit"),
        F.col("gross_profit_py").cast(WIDE_MONEY).alias("gross_profit_py"),
        "margin_pct",
        "margin_pct_py",
        "discount_pct",
        "discount_pct_py",
    )


# ------------------------------------------------------------- customer experience

def cx_rates_by_month(m: StarModel) -> DataFrame:
    """Cancellation, return and combined rates over all orders per month,
    with the prior-year combined rate."""
    status = F.col("order_status")
    monthly = m.fact_orders.groupBy(month_start("order_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count(F.when(status == F.lit(CANCELLED), 1)).alias("cancelled"),
        F.count(F.when(status == F.lit(RETURNED), 1)).alias("returned"),
    )
    rates = monthly.select(
        "month_start",
        "total_orders",
        ratio(null_if_zero(F.col("cancelled")), F.col("total_orders")).alias("cancellation_rate"),
        ratio(null_if_zero(F.col("returned")), F.col("total_orders")).alias("return_rate"),
    ).withColumn("cancel_return_rate", blank_add(F.col("cancellation_rate"), F.col("return_rate")))
    both = with_prior_year(rates, "month_start", MONTH, ["cancel_return_rate"])
    out = _in_months(both, m).select(
        "month_start",
        F.col("total_orders").cast("long").alias("total_orders"),
        "cancellation_rate",
        "return_rate",
        "cancel_return_rate",
        "cancel_return_rate_py",
    )
    return _keep_any(out, ["total_orders", "cancellation_rate", "return_rate", "cancel_return_rate", "cancel_return_rate_py"])


def _ticket_sums(df: DataFrame, *keys) -> DataFrame:
    days = F.datediff("resolved_date", "opened_date")
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_tickets"),
        F.sum("satisfaction_score").alias("_score_sum"),
        F.count("satisfaction_score").alias("_score_n"),
        F.sum(days).alias("_days_sum"),
        F.count(days).alias("_days_n"),
    )


def ticket_measures_by_issue_type(m: StarModel) -> DataFrame:
    """Tickets, mean satisfaction and mean fractional resolution days per
    issue type."""
    per_type = _ticket_sums(m.fact_support_tickets, "issue_type")
    return per_type.select(
        "issue_type",
        F.col("total_tickets").cast("long").alias("total_tickets"),
        ratio(F.col("_score_sum"), F.col("_score_n")).alias("avg_satisfaction"),
        ratio(F.col("_days_sum"), F.col("_days_n")).alias("avg_resolution_days"),
    )


def ticket_measures_by_month(m: StarModel) -> DataFrame:
    """Ticket measures per month of opening with prior-year values, and
    tickets per order of the month (order attributes never filter tickets)."""
    tickets = _ticket_sums(m.fact_support_tickets, month_start("opened_date").alias("month_start")).select(
        "month_start",
        "total_tickets",
        ratio(F.col("_score_sum"), F.col("_score_n")).alias("avg_satisfaction"),
        ratio(F.col("_days_sum"), F.col("_days_n")).alias("avg_resolution_days"),
    )
    orders = m.fact_orders.groupBy(month_start("order_date").alias("month_start")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    base = tickets.join(orders, "month_start", "full_outer")
    both = with_prior_year(base, "month_start", MONTH, ["total_tickets", "avg_satisfaction", "avg_resolution_days"])
    out = _in_months(both, m).select(
        "month_start",
        F.col("total_tickets").cast("long").alias("total_tickets"),
        F.col("total_tickets_py").cast("long").alias("total_tickets_py"),
        "avg_satisfaction",
        "avg_satisfaction_py",
        "avg_resolution_days",
        "avg_resolution_days_py",
        ratio(F.col("total_tickets"), F.col("orders")).alias("ticket_rate"),
    )
    return _keep_any(out, [c for c in out.columns if c != "month_start"])


def cx_delivery_measures(m: StarModel) -> DataFrame:
    """Tickets, satisfaction and ticket rate sliced by the delivery bucket of
    each ticket's order (unknown days in the first bucket); tickets without a
    matching order form bucket NULL."""
    order_bucket = m.fact_orders.select(
        "order_id",
        delivery_bucket("delivery_days", NULL_FIRST).alias("delivery_bucket"),
        delivery_bucket_sort("delivery_days", NULL_FIRST).alias("bucket_sort"),
    )
    orders = order_bucket.groupBy("delivery_bucket", "bucket_sort").agg(F.count(F.lit(1)).alias("orders")).alias("o")
    per_order = m.fact_support_tickets.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("satisfaction_score").alias("s"),
        F.count("satisfaction_score").alias("k"),
    )
    tickets = (
        per_order.join(order_bucket, "order_id", "left")
        .groupBy("delivery_bucket", "bucket_sort")
        .agg(F.sum("n").alias("tickets"), F.sum("s").alias("score_sum"), F.sum("k").alias("score_n"))
        .alias("t")
    )
    cond = [F.col("t.delivery_bucket").eqNullSafe(F.col("o.delivery_bucket"))]
    both = tickets.join(orders, cond, "full_outer").select(
        F.coalesce(F.col("t.delivery_bucket"), F.col("o.delivery_bucket")).alias("delivery_bucket"),
        F.coalesce(F.col("t.bucket_sort"), F.col("o.bucket_sort")).alias("bucket_sort"),
        "tickets",
        "score_sum",
        "score_n",
        "orders",
    )
    return both.select(
        "delivery_bucket",
        F.col("bucket_sort").cast("int").alias("bucket_sort"),
        null_if_zero(F.col("tickets")).cast("long").alias("total_tickets"),
        ratio(F.col("score_sum"), F.col("score_n")).alias("avg_satisfaction"),
        null_if_zero(F.col("orders")).cast("long").alias("orders_in_bucket"),
        ratio(null_if_zero(F.col("tickets")), F.col("orders")).alias("ticket_rate"),
    )


def tickets_by_resolved_month(m: StarModel) -> DataFrame:
    """Ticket measures dated by the month of resolution; open tickets appear
    nowhere."""
    resolved = m.fact_support_tickets.where(F.col("resolved_date").isNotNull())
    per_month = _ticket_sums(resolved, month_label("resolved_date").alias("resolved_month"))
    return per_month.select(
        "resolved_month",
        F.col("total_tickets").cast("long").alias("total_tickets"),
        ratio(F.col("_score_sum"), F.col("_score_n")).alias("avg_satisfaction"),
        ratio(F.col("_days_sum"), F.col("_days_n")).alias("avg_resolution_days"),
    )


def order_delivery_buckets(m: StarModel) -> DataFrame:
    """Every order with its delivery bucket label and sort number (unknown
    days fall in the first bucket)."""
    return m.fact_orders.select(
        "order_id",
        "delivery_days",
        delivery_bucket("delivery_days", NULL_FIRST).alias("delivery_bucket"),
        delivery_bucket_sort("delivery_days", NULL_FIRST).alias("bucket_sort"),
    )


def approx_active_customers_by_month(m: StarModel, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct buying customers per month (HyperLogLog++ with a
    1% standard error by default; the sketch merges map-side, so the cost
    does not grow with the number of customers) and the exact order count."""
    from storelens.functions.status import report_live

    monthly = m.fact_orders.where(report_live()).groupBy(month_label("order_date").alias("order_month")).agg(
        F.approx_count_distinct("customer_id", relative_sd).alias("active_customers"),
        F.count(F.lit(1)).alias("orders"),
    )
    return monthly.select(
        "order_month",
        F.col("active_customers").cast("long").alias("active_customers"),
        F.col("orders").cast("long").alias("orders"),
    )
