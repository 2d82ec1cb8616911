"""Dashboard measures at a caller-chosen grain.

``measures(model, names, by, where)`` evaluates any list of the dashboard
measures grouped by any attributes of the star schema, keeping only fact rows
whose attributes pass ``where`` (attribute -> allowed values; ``None`` among
the values matches NULL). It follows the dashboard's rules:

* a filter or grouping reaches a fact only along the model's relationships:
  dates reach each fact through its own date column (orders by order date,
  campaigns by start date, traffic by traffic date, tickets by opening date;
  customers carry no date), customer attributes reach orders, order lines and
  tickets, a channel reaches campaigns, traffic, tickets and customers, and
  orders and their lines through the ordering customer's acquisition channel;
* a measure that sets its own condition on a column (the status filter of
  revenue, the coupon split of the coupon AOVs) ignores the caller's filter
  and grouping on that column;
* where a grouping attribute cannot reach a measure's fact, or the measure
  overrides it, the measure's value repeats across that attribute's members;
* prior-year values are the same measure over the row's period twelve months
  earlier (a single day looks back at a single day); the caller's date filters
  move with it, and periods after the calendar's last day are not formed;
* subtotals recompute every measure for their own group instead of adding up
  the rows above them;
* a rank compares a member with all others under the row's other attributes,
  and members without a value there count as zero;
* rows where every requested measure is NULL are not returned.

Plan shape: one aggregation per fact and grouping, which also gives the
prior-year values of whole months, quarters and years. Facts are aggregated
below the dimension joins (order lines per order and product, orders per
customer), so hot keys collapse map-side before any shuffle. The partial
results are unioned and regrouped once on the caller's attributes instead of
being chained through outer joins. Subtotals come from grouping sets over those
partial results, so each fact is still read once. Repeating a value across an unreachable
attribute joins a broadcast list of that attribute's members, whose size is
counted first.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.buckets import NULL_FIRST, delivery_bucket
from storelens.functions.numeric import blank_add, blank_sub, growth, null_if_zero, ratio
from storelens.functions.status import CANCELLED, RETURNED, measure_kept, measure_live
from storelens.operators.ranking import rank_by
from storelens.plans.model import NO_COUPON, StarModel
from storelens.sources.sinks import ensure_checkpoint_dir

MONEY_SUM = "decimal(28,2)"
WIDE_MONEY = "decimal(38,2)"
PLACEHOLDER_CUSTOMER = "UNKNOWN"

#: Column that numbers the groupings of a call with subtotals.
LEVEL = "level"

#: Largest member list that is broadcast to repeat a value across attributes.
BROADCAST_MEMBERS = 100_000

# ------------------------------------------------------------- attributes

DATE_ATTRS = ("date", "year", "quarter_start", "month_start", "month_number")
CUSTOMER_ATTRS = ("customer", "country", "customer_segment", "gender")
PRODUCT_ATTRS = ("product", "product_name", "category", "sub_category", "brand")
ORDER_ATTRS = ("order_status", "payment_method", "coupon_code", "delivery_bucket")
CHANNEL = "channel"
DEVICE = "device"
ISSUE_TYPE = "issue_type"

ATTRIBUTES = (*DATE_ATTRS, *CUSTOMER_ATTRS, *PRODUCT_ATTRS, *ORDER_ATTRS, CHANNEL, DEVICE, ISSUE_TYPE)


#: Attributes that are the key of their dimension.
KEY_ATTRS = {"customer": "customer_id", "product": "product_id"}


def _dimension_columns(attrs: Iterable[str]) -> list[Column]:
    return [F.col(KEY_ATTRS.get(a, a)).alias(a) for a in attrs]


def _date_attr(name: str, date: Column) -> Column:
    if name == "date":
        return date
    if name == "year":
        return F.year(date)
    if name == "quarter_start":
        return F.trunc(date, "quarter")
    if name == "month_start":
        return F.trunc(date, "month")
    if name == "month_number":
        return F.month(date)
    raise ValueError(name)


#: Attributes each fact can reach.
REACH = {
    "orders": {*DATE_ATTRS, *CUSTOMER_ATTRS, *ORDER_ATTRS, CHANNEL},
    "lines": {*DATE_ATTRS, *CUSTOMER_ATTRS, *ORDER_ATTRS, *PRODUCT_ATTRS, CHANNEL},
    "campaigns": {*DATE_ATTRS, CHANNEL},
    "traffic": {*DATE_ATTRS, CHANNEL, DEVICE},
    "customers": {*CUSTOMER_ATTRS, CHANNEL},
    "tickets": {*DATE_ATTRS, *CUSTOMER_ATTRS, CHANNEL, ISSUE_TYPE},
    # Tickets sliced through their order: date, customer and order
    # attributes come from the ticket's order, channel and issue type from
    # the ticket itself.
    "ticket_orders": {*DATE_ATTRS, *CUSTOMER_ATTRS, *ORDER_ATTRS, CHANNEL, ISSUE_TYPE},
}


# ------------------------------------------------------------- base values

@dataclass(frozen=True)
class Base:
    """A summable value of one fact (its expression lives in the fact's
    view), ignoring the caller's filter and grouping on ``overrides``."""

    fact: str
    overrides: frozenset = field(default_factory=frozenset)


_STATUS = frozenset({"order_status"})
_STATUS_COUPON = frozenset({"order_status", "coupon_code"})

BASES: dict[str, Base] = {
    "live_revenue": Base("orders", _STATUS),
    "live_orders": Base("orders", _STATUS),
    "placeholder_revenue": Base("orders", _STATUS),
    "coupon_revenue": Base("orders", _STATUS_COUPON),
    "coupon_orders": Base("orders", _STATUS_COUPON),
    "no_coupon_revenue": Base("orders", _STATUS_COUPON),
    "no_coupon_orders": Base("orders", _STATUS_COUPON),
    "order_rows": Base("orders"),
    "cancelled_rows": Base("orders", _STATUS),
    "returned_rows": Base("orders", _STATUS),
    "merch_revenue": Base("lines", _STATUS),
    "merch_cost": Base("lines", _STATUS),
    "gross_revenue": Base("lines", _STATUS),
    "spend": Base("campaigns"),
    "sessions": Base("traffic"),
    "bounce_sum": Base("traffic"),
    "bounce_n": Base("traffic"),
    "customers": Base("customers"),
    "tickets": Base("tickets"),
    "score_sum": Base("tickets"),
    "score_n": Base("tickets"),
    "days_sum": Base("tickets"),
    "days_n": Base("tickets"),
    "order_tickets": Base("ticket_orders"),
    "order_score_sum": Base("ticket_orders"),
    "order_score_n": Base("ticket_orders"),
}


def _c(name: str) -> Column:
    return F.col(name)


def _py(name: str) -> Column:
    return F.col(f"{name}_py")


def _count(name: str) -> Column:
    return null_if_zero(_c(name))


def _merch_profit(suffix: str = "") -> Column:
    return blank_sub(F.col(f"merch_revenue{suffix}"), F.col(f"merch_cost{suffix}"))


def _merch_discount(suffix: str = "") -> Column:
    return blank_sub(F.col(f"gross_revenue{suffix}"), F.col(f"merch_revenue{suffix}"))


def _cancel_return(suffix: str = "") -> Column:
    rows = F.col(f"order_rows{suffix}")
    return blank_add(
        ratio(null_if_zero(F.col(f"cancelled_rows{suffix}")), rows),
        ratio(null_if_zero(F.col(f"returned_rows{suffix}")), rows),
    )


# name -> (expression over base columns, bases read, bases read a year earlier)
MEASURES: dict[str, tuple] = {
    # executive
    "total_revenue": (lambda: _c("live_revenue").cast(MONEY_SUM), ["live_revenue"], []),
    "total_orders": (lambda: _count("live_orders").cast("long"), ["live_orders"], []),
    "aov": (lambda: ratio(_c("live_revenue"), _count("live_orders")), ["live_revenue", "live_orders"], []),
    "revenue_py": (lambda: _py("live_revenue").cast(MONEY_SUM), [], ["live_revenue"]),
    "revenue_yoy_pct": (lambda: growth(_c("live_revenue"), _py("live_revenue")), ["live_revenue"], ["live_revenue"]),
    "unattributed_revenue": (lambda: _c("placeholder_revenue").cast(MONEY_SUM), ["placeholder_revenue"], []),
    "unattributed_revenue_pct": (
        lambda: ratio(_c("placeholder_revenue"), _c("live_revenue")),
        ["placeholder_revenue", "live_revenue"],
        [],
    ),
    "customer_growth_pct": (
        lambda: growth(_c("live_revenue"), _py("live_revenue")),
        ["live_revenue"],
        ["live_revenue"],
    ),
    # marketing
    "total_spend": (lambda: _c("spend").cast(MONEY_SUM), ["spend"], []),
    "customers_acquired": (lambda: _count("customers").cast("long"), ["customers"], []),
    "blended_cac": (lambda: ratio(_c("spend"), _count("customers")), ["spend", "customers"], []),
    "blended_roas": (lambda: ratio(_c("live_revenue"), _c("spend")), ["live_revenue", "spend"], []),
    "total_sessions": (lambda: _c("sessions").cast("long"), ["sessions"], []),
    "conversion_rate": (lambda: ratio(_count("live_orders"), _c("sessions")), ["live_orders", "sessions"], []),
    "avg_bounce_rate": (lambda: ratio(_c("bounce_sum"), _c("bounce_n")), ["bounce_sum", "bounce_n"], []),
    # Customers carry no date, so only spend moves a year back.
    "cac_py": (lambda: ratio(_py("spend"), _count("customers")), ["customers"], ["spend"]),
    "roas_py": (lambda: ratio(_py("live_revenue"), _py("spend")), [], ["live_revenue", "spend"]),
    "total_sessions_py": (lambda: _py("sessions").cast("long"), [], ["sessions"]),
    "conversion_rate_py": (
        lambda: ratio(null_if_zero(_py("live_orders")), _py("sessions")),
        [],
        ["live_orders", "sessions"],
    ),
    # merchandising
    "merch_revenue": (lambda: _c("merch_revenue").cast(MONEY_SUM), ["merch_revenue"], []),
    "merch_cost": (lambda: _c("merch_cost").cast(WIDE_MONEY), ["merch_cost"], []),
    "merch_gross_profit": (lambda: _merch_profit().cast(WIDE_MONEY), ["merch_revenue", "merch_cost"], []),
    "merch_margin_pct": (
        lambda: ratio(_merch_profit(), _c("merch_revenue")),
        ["merch_revenue", "merch_cost"],
        [],
    ),
    "merch_gross_revenue": (lambda: _c("gross_revenue").cast(WIDE_MONEY), ["gross_revenue"], []),
    "merch_discount_amount": (
        lambda: _merch_discount().cast(WIDE_MONEY),
        ["gross_revenue", "merch_revenue"],
        [],
    ),
    "merch_discount_pct": (
        lambda: ratio(_merch_discount(), _c("gross_revenue")),
        ["gross_revenue", "merch_revenue"],
        [],
    ),
    "merch_aov_coupon_used": (
        lambda: ratio(_c("coupon_revenue"), _count("coupon_orders")),
        ["coupon_revenue", "coupon_orders"],
        [],
    ),
    "merch_aov_no_coupon": (
        lambda: ratio(_c("no_coupon_revenue"), _count("no_coupon_orders")),
        ["no_coupon_revenue", "no_coupon_orders"],
        [],
    ),
    "merch_revenue_py": (lambda: _py("merch_revenue").cast(MONEY_SUM), [], ["merch_revenue"]),
    "merch_gross_profit_py": (
        lambda: _merch_profit("_py").cast(WIDE_MONEY),
        [],
        ["merch_revenue", "merch_cost"],
    ),
    "merch_margin_pct_py": (
        lambda: ratio(_merch_profit("_py"), _py("merch_revenue")),
        [],
        ["merch_revenue", "merch_cost"],
    ),
    "merch_discount_pct_py": (
        lambda: ratio(_merch_discount("_py"), _py("gross_revenue")),
        [],
        ["gross_revenue", "merch_revenue"],
    ),
    # customer experience
    "cx_cancellation_rate": (
        lambda: ratio(_count("cancelled_rows"), _c("order_rows")),
        ["cancelled_rows", "order_rows"],
        [],
    ),
    "cx_return_rate": (
        lambda: ratio(_count("returned_rows"), _c("order_rows")),
        ["returned_rows", "order_rows"],
        [],
    ),
    "cx_cancel_return_rate": (
        lambda: _cancel_return(),
        ["cancelled_rows", "returned_rows", "order_rows"],
        [],
    ),
    "cx_total_tickets": (lambda: _count("tickets").cast("long"), ["tickets"], []),
    "cx_avg_satisfaction": (lambda: ratio(_c("score_sum"), _c("score_n")), ["score_sum", "score_n"], []),
    "cx_avg_resolution_days": (lambda: ratio(_c("days_sum"), _c("days_n")), ["days_sum", "days_n"], []),
    "cx_ticket_rate": (lambda: ratio(_count("tickets"), _c("order_rows")), ["tickets", "order_rows"], []),
    "cx_tickets_by_delivery": (lambda: _count("order_tickets").cast("long"), ["order_tickets"], []),
    "cx_satisfaction_by_delivery": (
        lambda: ratio(_c("order_score_sum"), _c("order_score_n")),
        ["order_score_sum", "order_score_n"],
        [],
    ),
    "cx_ticket_rate_by_delivery": (
        lambda: ratio(_count("order_tickets"), _c("order_rows")),
        ["order_tickets", "order_rows"],
        [],
    ),
    "cx_cancel_return_rate_py": (
        lambda: _cancel_return("_py"),
        [],
        ["cancelled_rows", "returned_rows", "order_rows"],
    ),
    "cx_total_tickets_py": (lambda: null_if_zero(_py("tickets")).cast("long"), [], ["tickets"]),
    "cx_avg_satisfaction_py": (lambda: ratio(_py("score_sum"), _py("score_n")), [], ["score_sum", "score_n"]),
    "cx_avg_resolution_days_py": (lambda: ratio(_py("days_sum"), _py("days_n")), [], ["days_sum", "days_n"]),
}

#: Mean daily revenue of the three calendar months up to the last one of a period.
REVENUE_3M_AVG = "revenue_3m_avg"

#: Ranks: the attribute whose members they compare, and the measure they compare by.
RANKS = {
    "customer_revenue_rank": ("customer", "total_revenue"),
    "merch_revenue_rank": ("product", "merch_revenue"),
    "merch_profit_rank": ("product", "merch_gross_profit"),
}
RANK_GAP = "merch_rank_gap"

MEASURE_NAMES = (*MEASURES, REVENUE_3M_AVG, *RANKS, RANK_GAP)


# ------------------------------------------------------------- fact views

class _Views:
    """Fact rows with the attributes a call needs, pre-aggregated below the
    dimension joins."""

    def __init__(self, m: StarModel, calendar_end, shift_months: int = 0, summed_days: Sequence | None = None):
        """``summed_days``: the caller's dates, where rows are filtered by
        date without being grouped by it."""
        self.m = m
        self.shift = shift_months
        self.calendar_end = calendar_end
        self.summed_days = summed_days

    # -- helpers -----------------------------------------------------------
    def _dated(self, df: DataFrame, col: str, need: Iterable[str]) -> DataFrame:
        """Add ``_day``, the day a row counts for. In a prior-year pass that
        is its date moved forward; rows without a date, or moved past the
        calendar's end, form no prior-year value.

        Whole periods map to whole periods. A single day looks back at one
        day, so 29 February counts for no day of the next year, and
        28 February for both the 28th and the 29th of a leap year."""
        date = F.col(col)
        if not self.shift:
            return df.withColumn("_day", date)
        day = F.add_months(date, self.shift)
        if "date" in need:
            days = F.filter(F.array(day, F.date_add(day, 1)), lambda x: F.add_months(x, -self.shift) == date)
            if self.summed_days is not None:
                chosen = [x for x in self.summed_days if x is not None]
                days = F.slice(F.filter(days, lambda x: x.isin(chosen)), 1, 1)
            day = F.explode(days)
        return df.withColumn("_day", day).where(F.col("_day") <= F.lit(self.calendar_end))

    def _date_columns(self, attrs: Iterable[str]) -> list[Column]:
        return [_date_attr(a, F.col("_day")).alias(a) for a in attrs if a in DATE_ATTRS]

    def _channel_names(self) -> DataFrame:
        return self.m.dim_channel.select("channel_key", CHANNEL)

    def _by_channel_key(self, df: DataFrame, key: str, keys: list[str], values: list[str]) -> DataFrame:
        """Aggregate per channel key first, then name the channel; keys
        missing from the lookup fall under channel NULL."""
        rest = [k for k in keys if k != CHANNEL]
        per_key = df.groupBy(F.col(key).alias("channel_key"), *rest).agg(*[F.sum(v).alias(v) for v in values])
        return per_key.join(self._channel_names(), "channel_key", "left").drop("channel_key")

    def _through_customer(self, df: DataFrame, need: list[str], values: list[str]) -> DataFrame:
        """Attach customer attributes (and the acquisition channel) to rows
        keyed by ``customer_id``; rows without a matching customer fall under
        NULL members. ``df`` is summed per customer first."""
        cust_attrs = [a for a in need if a in CUSTOMER_ATTRS]
        want_channel = CHANNEL in need
        if not cust_attrs and not want_channel:
            return df
        other = [c for c in df.columns if c not in values and c != "customer_id"]
        per_customer = df.groupBy("customer_id", *other).agg(*[F.sum(v).alias(v) for v in values])
        dim_cols = _dimension_columns(cust_attrs) + (["acquisition_channel_key"] if want_channel else [])
        dim = self.m.dim_customers.where(F.col("customer_id").isNotNull()).select("customer_id", *dim_cols)
        out = per_customer.join(dim, "customer_id", "left").drop("customer_id")
        if want_channel:
            out = out.join(
                self._channel_names().withColumnRenamed("channel_key", "acquisition_channel_key"),
                "acquisition_channel_key",
                "left",
            ).drop("acquisition_channel_key")
        return out

    # -- facts -------------------------------------------------------------
    def orders(self, need: list[str], bases: list[str]) -> DataFrame:
        o = self._dated(self.m.fact_orders, "order_date", need)
        live = measure_live()
        status = F.col("order_status")
        code = F.col("coupon_code")
        used = code.isNotNull() & (code != F.lit("")) & (code != F.lit(NO_COUPON))
        none = code.isNull() | (code == F.lit(NO_COUPON))
        total = F.col("order_total")
        one = F.lit(1)
        exprs = {
            "live_revenue": F.when(live, total),
            "live_orders": F.when(live, one),
            "placeholder_revenue": F.when(live & (F.col("customer_id") == F.lit(PLACEHOLDER_CUSTOMER)), total),
            "coupon_revenue": F.when(live & used, total),
            "coupon_orders": F.when(live & used, one),
            "no_coupon_revenue": F.when(live & none, total),
            "no_coupon_orders": F.when(live & none, one),
            "order_rows": one,
            "cancelled_rows": F.when(status == F.lit(CANCELLED), one),
            "returned_rows": F.when(status == F.lit(RETURNED), one),
        }
        row = o.select(
            "customer_id",
            *self._date_columns(need),
            *self._order_attrs(need),
            *[exprs[b].alias(b) for b in bases],
        )
        if "placeholder_revenue" in bases:
            # The placeholder counts only while it is a member of the
            # customer dimension.
            member = self.m.dim_customers.where(F.col("customer_id") == F.lit(PLACEHOLDER_CUSTOMER)).select(
                F.col("customer_id").alias("_member")
            ).distinct()
            row = row.join(F.broadcast(member), row["customer_id"] == member["_member"], "left").withColumn(
                "placeholder_revenue", F.when(F.col("_member").isNotNull(), F.col("placeholder_revenue"))
            ).drop("_member")
        return self._through_customer(row, need, bases)

    def _order_attrs(self, need: list[str]) -> list[Column]:
        cols = []
        for a in need:
            if a == "delivery_bucket":
                cols.append(delivery_bucket("delivery_days", NULL_FIRST).alias(a))
            elif a in ORDER_ATTRS:
                cols.append(F.col(a))
        return cols

    def lines(self, need: list[str], bases: list[str]) -> DataFrame:
        prod_attrs = [a for a in need if a in PRODUCT_ATTRS]
        order_need = [a for a in need if a not in PRODUCT_ATTRS]
        by_customer = CHANNEL in need or any(a in CUSTOMER_ATTRS for a in need)
        # Lines are summed per order and product, take their order's status,
        # date and attributes (order ids are unique), and are then summed per
        # product and order-side keys, so a best-selling product reaches the
        # product join as a few partial sums, not as all of its lines.
        per_op = self.m.fact_order_items.groupBy("order_id", "product_id").agg(
            F.sum("line_total").alias("rev"), F.sum("quantity").alias("units")
        )
        # In a prior-year pass, lines of missing or undated orders have no
        # value.
        o = self._dated(self.m.fact_orders, "order_date", need)
        orders = o.select(
            "order_id",
            *(["customer_id"] if by_customer else []),
            F.col("order_status").alias("_status"),
            *self._date_columns(order_need),
            *self._order_attrs(order_need),
        )
        how = "inner" if self.shift else "left"
        joined = per_op.join(orders, "order_id", how)
        kept = measure_kept("_status")
        order_keys = [c for c in joined.columns if c in order_need]
        per_product = joined.groupBy("product_id", *(["customer_id"] if by_customer else []), *order_keys).agg(
            F.sum(F.when(kept, F.col("rev"))).alias("rev"), F.sum(F.when(kept, F.col("units"))).alias("units")
        )
        # cost_price * units equals the sum of quantity * cost_price over the
        # kept lines where both are present.
        prod = self.m.dim_products.select("product_id", *_dimension_columns(prod_attrs), "cost_price", "list_price")
        priced = per_product.join(prod, "product_id", "left")
        exprs = {
            "merch_revenue": F.col("rev"),
            "merch_cost": F.col("units") * F.col("cost_price"),
            "gross_revenue": F.col("units") * F.col("list_price"),
        }
        keys = [c for c in priced.columns if c in need]
        row = priced.select(*(["customer_id"] if by_customer else []), *keys, *[exprs[b].alias(b) for b in bases])
        return self._through_customer(row, need, bases)

    def campaigns(self, need: list[str], bases: list[str]) -> DataFrame:
        c = self._dated(self.m.fact_marketing_campaigns, "start_date", need)
        row = c.select("channel_key", *self._date_columns(need), F.col("budget_usd").alias("spend"))
        return self._finish_channel(row, "channel_key", need, ["spend"])

    def traffic(self, need: list[str], bases: list[str]) -> DataFrame:
        t = self._dated(self.m.fact_website_traffic, "traffic_date", need)
        row = t.select(
            "channel_key",
            *self._date_columns(need),
            *([F.col(DEVICE)] if DEVICE in need else []),
            F.col("sessions"),
            F.col("bounce_rate").alias("bounce_sum"),
            F.when(F.col("bounce_rate").isNotNull(), 1).alias("bounce_n"),
        )
        return self._finish_channel(row, "channel_key", need, ["sessions", "bounce_sum", "bounce_n"])

    def _finish_channel(self, row: DataFrame, key: str, need: list[str], values: list[str]) -> DataFrame:
        keys = [c for c in row.columns if c in need]
        if CHANNEL in need:
            return self._by_channel_key(row, key, keys + [CHANNEL], values)
        return row.drop(key)

    def customers(self, need: list[str], bases: list[str]) -> DataFrame:
        attrs = [a for a in need if a in CUSTOMER_ATTRS]
        dim = self.m.dim_customers.select("customer_id", "acquisition_channel_key", *_dimension_columns(attrs))
        # A NULL customer id counts as one customer (distinct count with
        # blank as a value).
        per_key = dim.groupBy("acquisition_channel_key", *attrs).agg(
            (F.countDistinct("customer_id") + F.max(F.col("customer_id").isNull().cast("int"))).alias("customers")
        )
        if CHANNEL in need:
            names = self._channel_names().withColumnRenamed("channel_key", "acquisition_channel_key")
            return per_key.join(names, "acquisition_channel_key", "left").drop("acquisition_channel_key")
        return per_key.drop("acquisition_channel_key")

    def _ticket_values(self) -> dict[str, Column]:
        days = F.datediff("resolved_date", "opened_date")
        score = F.col("satisfaction_score")
        return {
            "tickets": F.lit(1),
            "score_sum": score,
            "score_n": F.when(score.isNotNull(), 1),
            "days_sum": days,
            "days_n": F.when(days.isNotNull(), 1),
        }

    def tickets(self, need: list[str], bases: list[str]) -> DataFrame:
        t = self._dated(self.m.fact_support_tickets, "opened_date", need)
        values = self._ticket_values()
        row = t.select(
            "customer_id",
            "channel_key",
            *self._date_columns(need),
            *([F.col(ISSUE_TYPE)] if ISSUE_TYPE in need else []),
            *[values[b].alias(b) for b in bases],
        )
        if CHANNEL in need:
            keys = [c for c in row.columns if c in need or c == "customer_id"]
            row = self._by_channel_key(row, "channel_key", keys + [CHANNEL], bases)
        else:
            row = row.drop("channel_key")
        cust_need = [a for a in need if a in CUSTOMER_ATTRS]
        return self._through_customer(row, cust_need, bases)

    def ticket_orders(self, need: list[str], bases: list[str]) -> DataFrame:
        values = self._ticket_values()
        alias = {"order_tickets": "tickets", "order_score_sum": "score_sum", "order_score_n": "score_n"}
        t = self.m.fact_support_tickets
        row = t.select(
            "order_id",
            "channel_key",
            *([F.col(ISSUE_TYPE)] if ISSUE_TYPE in need else []),
            *[values[alias[b]].alias(b) for b in bases],
        )
        if CHANNEL in need:
            keys = [c for c in row.columns if c in need or c == "order_id"]
            row = self._by_channel_key(row, "channel_key", keys + [CHANNEL], bases)
        else:
            row = row.drop("channel_key")
        order_need = [a for a in need if a in DATE_ATTRS or a in ORDER_ATTRS or a in CUSTOMER_ATTRS]
        if not order_need:
            return row.drop("order_id")
        # Sum tickets per order before the join: an order with many tickets
        # is one row on the shuffle.
        other = [c for c in row.columns if c not in bases and c != "order_id"]
        per_order = row.groupBy("order_id", *other).agg(*[F.sum(b).alias(b) for b in bases])
        o = self._dated(self.m.fact_orders, "order_date", order_need)
        orders = o.select(
            "order_id",
            "customer_id",
            *self._date_columns(order_need),
            *self._order_attrs(order_need),
        )
        how = "inner" if self.shift else "left"
        joined = per_order.join(orders, "order_id", how).drop("order_id")
        cust_need = [a for a in need if a in CUSTOMER_ATTRS]
        if not cust_need:
            return joined.drop("customer_id")
        return self._through_customer(joined, cust_need, bases)


# ------------------------------------------------------------- evaluation

def _check(names: Sequence[str], by: Sequence[str], where: Mapping[str, Sequence], levels: Sequence[Sequence[str]]) -> None:
    for n in names:
        if n not in MEASURE_NAMES:
            raise ValueError(f"unknown measure {n!r}")
        member = "product" if n == RANK_GAP else RANKS.get(n, [None])[0]
        if member and member not in by:
            raise ValueError(f"{n} needs {member} among the grouping attributes")
    for a in (*by, *where):
        if a not in ATTRIBUTES:
            raise ValueError(f"unknown attribute {a!r}")
    if len(set(by)) != len(by):
        raise ValueError("repeated grouping attribute")
    if any(set(level) - set(by) for level in levels):
        raise ValueError("a subtotal takes its attributes from the grouping")
    if REVENUE_3M_AVG in names:
        for a in by:
            if a == "date" or a not in REACH["orders"] - {"order_status"}:
                raise ValueError(f"revenue_3m_avg cannot be grouped by {a}")


def _filter(df: DataFrame, where: Mapping[str, Sequence], attrs: Iterable[str]) -> DataFrame:
    for a in attrs:
        values = list(where[a])
        keep = [v for v in values if v is not None]
        cond = F.col(a).isin(keep) if keep else F.lit(False)
        if len(keep) != len(values):
            cond = cond | F.col(a).isNull()
        df = df.where(cond)
    return df


def _members(m: StarModel, attr: str, calendar) -> DataFrame:
    """Distinct members of an attribute, from its dimension. Date members
    are generated from the calendar's first and last day."""
    if attr in DATE_ATTRS:
        first, last = calendar
        if first is None:
            return m.spark.range(0).select(F.lit(None).cast("date").alias(attr))
        days = m.spark.range(1).select(
            F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 day"))).alias("date")
        )
        return days.select(_date_attr(attr, F.col("date")).alias(attr)).distinct()
    if attr in CUSTOMER_ATTRS:
        return m.dim_customers.select(*_dimension_columns([attr])).distinct()
    if attr in PRODUCT_ATTRS:
        return m.dim_products.select(*_dimension_columns([attr])).distinct()
    if attr == "delivery_bucket":
        return m.fact_orders.select(delivery_bucket("delivery_days", NULL_FIRST).alias(attr)).distinct()
    if attr in ORDER_ATTRS:
        return m.fact_orders.select(attr).distinct()
    if attr == CHANNEL:
        return m.dim_channel.select(CHANNEL).distinct()
    if attr == DEVICE:
        return m.fact_website_traffic.select(DEVICE).distinct()
    return m.fact_support_tickets.select(ISSUE_TYPE).distinct()


def _joint_members(m: StarModel, attrs: list[str], calendar) -> DataFrame:
    """The combinations of ``attrs``, all of one dimension, that exist."""
    if len(attrs) == 1:
        return _members(m, attrs[0], calendar)
    if attrs[0] in DATE_ATTRS:
        days = _members(m, "date", calendar)
        return days.select(*[_date_attr(a, F.col("date")).alias(a) for a in attrs]).distinct()
    if attrs[0] in CUSTOMER_ATTRS:
        return m.dim_customers.select(*_dimension_columns(attrs)).distinct()
    if attrs[0] in PRODUCT_ATTRS:
        return m.dim_products.select(*_dimension_columns(attrs)).distinct()
    buckets = delivery_bucket("delivery_days", NULL_FIRST).alias("delivery_bucket")
    return m.fact_orders.select(*[buckets if a == "delivery_bucket" else a for a in attrs]).distinct()


def _repeat(df: DataFrame, m: StarModel, missing: list[str], where: Mapping[str, Sequence], calendar) -> DataFrame:
    """Repeat each row across the members of ``missing`` attributes (those
    passing ``where``). Attributes of one dimension are taken together, so
    that no row pairs values that never occur together."""
    groups: dict[tuple, list[str]] = {}
    for attr in missing:
        whole = next((g for g in (DATE_ATTRS, CUSTOMER_ATTRS, PRODUCT_ATTRS, ORDER_ATTRS) if attr in g), (attr,))
        groups.setdefault(whole, []).append(attr)
    for attrs in groups.values():
        members = _filter(_joint_members(m, attrs, calendar), where, [a for a in attrs if a in where])
        few = members.limit(BROADCAST_MEMBERS + 1).count() <= BROADCAST_MEMBERS
        df = df.crossJoin(F.broadcast(members) if few else members)
    return df


def _base_frames(
    m: StarModel,
    current: set[str],
    prior: set[str],
    by: Sequence[str],
    where: Mapping[str, Sequence],
    calendar,
    levels: Sequence[Sequence[str]],
) -> list[DataFrame]:
    """Sums of the ``current`` bases and, named ``*_py``, of the ``prior`` ones a year earlier."""
    # Bases of one fact that group and filter on the same attributes share
    # one aggregation (one scan of the fact).
    groups: dict[tuple, list[str]] = {}
    for b in sorted(current | prior):
        spec = BASES[b]
        reach = REACH[spec.fact] - spec.overrides
        keys = tuple(a for a in by if a in reach)
        filters = tuple(a for a in where if a in reach)
        groups.setdefault((spec.fact, keys, filters), []).append(b)
    frames = []
    for (fact, keys, filters), names in groups.items():
        keys, filters = list(keys), list(filters)
        need = list(dict.fromkeys([*keys, *filters]))

        def sums(shift: int, bases: list[str], suffix: str) -> DataFrame:
            views = _Views(m, calendar[1], shift, None if "date" in by else where.get("date"))
            rows = _filter(getattr(views, fact)(need, bases), where, filters)
            return rows.groupBy(*keys).agg(*[F.sum(b).alias(f"{b}{suffix}") for b in bases])

        now, earlier = [b for b in names if b in current], [b for b in names if b in prior]
        dates = {a for a in keys if a in DATE_ATTRS}
        if now and earlier and dates and dates <= PERIODS.keys() and not set(filters) & set(DATE_ATTRS):
            aggs = [_with_prior_year(sums(0, names, ""), keys, now, earlier, calendar[1])]
        else:
            aggs = [sums(shift, bases, suffix) for shift, bases, suffix in ((0, now, ""), (12, earlier, "_py")) if bases]
        for agg in aggs:
            for number, (level, summed) in enumerate(zip(levels, _at_levels(agg, keys, levels))):
                missing = [a for a in level if a not in keys]
                frames.append(_repeat(summed, m, missing, where, calendar).withColumn(LEVEL, F.lit(number)))
    return frames


#: Periods that a year moves as a whole: the same period a year later.
PERIODS = {
    "year": lambda year: year + 1,
    "quarter_start": lambda start: F.add_months(start, 12),
    "month_start": lambda start: F.add_months(start, 12),
}


def _with_prior_year(agg: DataFrame, keys: list[str], now: list[str], earlier: list[str], calendar_end) -> DataFrame:
    """Each row of ``agg`` as it is and, for the prior-year values, under its period a
    year later, so that the fact is summed once for both. Rows without a date, or
    moved past the calendar's end, form no prior-year value."""
    both = agg.withColumn("_moved", F.explode(F.array(F.lit(False), F.lit(True))))
    moved = F.col("_moved")
    period = next(k for k in keys if k in PERIODS)
    last = F.year(F.lit(calendar_end)) if period == "year" else F.lit(calendar_end)
    return both.where(~moved | (PERIODS[period](F.col(period)) <= last)).select(
        *[F.when(moved, PERIODS[k](F.col(k))).otherwise(F.col(k)).alias(k) if k in PERIODS else F.col(k) for k in keys],
        *[F.when(~moved, F.col(b)).alias(b) for b in now],
        *[F.when(moved, F.col(b)).alias(f"{b}_py") for b in earlier],
    )


def _at_levels(agg: DataFrame, keys: list[str], levels: Sequence[Sequence[str]]) -> list[DataFrame]:
    """``agg``, one row per ``keys``, summed up to those of them that each level has."""
    kept = [[k for k in keys if k in level] for level in levels]
    if all(k == keys for k in kept):
        return [agg] * len(levels)
    values = [c for c in agg.columns if c not in keys]
    sets = [list(k) for k in dict.fromkeys(map(tuple, kept))]
    summed = agg.groupingSets(sets, *keys).agg(F.grouping_id().alias("_set"), *[F.sum(v).alias(v) for v in values])
    # Each level reads the sums, so they are computed and stored once.
    ensure_checkpoint_dir(agg.sparkSession)
    summed = summed.checkpoint()
    # grouping_id has a bit for each key, the first one highest, that is set where the key is summed over.
    ids = [sum(1 << i for i, key in enumerate(reversed(keys)) if key not in k) for k in kept]
    return [summed.where(F.col("_set") == id_).select(*k, *values) for id_, k in zip(ids, kept)]


def _revenue_3m(m: StarModel, where: Mapping[str, Sequence], calendar, levels: Sequence[Sequence[str]]) -> list[DataFrame]:
    """Mean daily live revenue over the last calendar month of each row's period
    and the two before it, per the other grouping attributes. Each month's
    revenue and active days are sent to that month and the two after it, then
    summed, so months without orders still get a value and no window spans a
    whole partition."""
    # Date filters other than month_start are applied on the day; the month
    # filter selects periods, so earlier months still feed the window.
    filters = [a for a in where if a in REACH["orders"] - {"order_status"} and a != "month_start"]
    others = [a for a in levels[0] if a not in DATE_ATTRS]
    rows = _Views(m, calendar[1]).orders(list(dict.fromkeys([*others, *filters, "date"])), ["live_revenue"])
    daily = _filter(rows, where, filters).groupBy(*others, "date").agg(F.sum("live_revenue").alias("rev"))
    daily = daily.where(F.col("rev").isNotNull())
    if len(levels) > 1:
        ensure_checkpoint_dir(daily.sparkSession)
        daily = daily.checkpoint()
    days = _members(m, "date", calendar)
    days = days.select("date", *[_date_attr(a, F.col("date")).alias(a) for a in DATE_ATTRS if a != "date"])
    days = _filter(days, where, [a for a in where if a in DATE_ATTRS])
    frames = []
    for number, level in enumerate(levels):
        kept = [a for a in level if a in others]
        # A day counts once however many of the summed-over members had orders on it.
        per_day = daily.groupBy(*kept, "date").agg(F.sum("rev").alias("rev"))
        monthly = per_day.groupBy(*kept, F.trunc("date", "month").alias("m")).agg(
            F.sum("rev").alias("rev"), F.count(F.lit(1)).alias("days")
        )
        windows = F.explode(F.array(*[F.add_months("m", k) for k in range(3)])).alias("_last")
        rolling = monthly.select(*kept, "rev", "days", windows).groupBy(*kept, "_last").agg(
            ratio(F.sum("rev"), F.sum("days")).alias(REVENUE_3M_AVG)
        )
        # One row for each period of the calendar.
        ends = days.groupBy(*[a for a in level if a in DATE_ATTRS]).agg(F.trunc(F.max("date"), "month").alias("_last"))
        frames.append(rolling.join(F.broadcast(ends), "_last").drop("_last").withColumn(LEVEL, F.lit(number)))
    return frames


def _ranked(out: DataFrame, m: StarModel, names: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Add the rank measures ``names`` to rows that hold the measures they
    compare. The NULL member, which gathers what has no parent, has no rank."""
    for name in names:
        member, value = RANKS[name]
        groups = [LEVEL, *[a for a in by if a != member], "_known"]
        rows = out.withColumn("_known", F.col(member).isNotNull()).withColumn("_value", F.coalesce(F.col(value), F.lit(0)))
        ranked = rank_by(rows, "_value", name, groups=groups)
        # Members without a row in the group count as zero, ahead of losses.
        dimension, key = (m.dim_customers if member == "customer" else m.dim_products), KEY_ATTRS[member]
        sizes = rows.groupBy(*groups).agg(F.count(F.lit(1)).alias("_present"))
        joined = ranked.join(sizes, [ranked[g].eqNullSafe(sizes[g]) for g in groups])
        absent = F.greatest(F.lit(dimension.where(F.col(key).isNotNull()).count()) - F.col("_present"), F.lit(0))
        rank = F.col(name) + F.when(F.col("_value") < 0, absent).otherwise(0)
        out = joined.select(*[ranked[c] for c in out.columns], F.when(ranked["_known"], rank).cast("int").alias(name))
    return out


def measures(
    m: StarModel,
    names: Sequence[str],
    by: Sequence[str] = (),
    where: Mapping[str, Sequence] | None = None,
    subtotals: Sequence[Sequence[str]] = (),
) -> DataFrame:
    """Evaluate measures ``names`` grouped by attributes ``by`` over fact rows
    passing ``where``. Returns one row per group with a non-NULL value of
    some measure: the ``by`` columns, then one column per measure.

    Each of ``subtotals`` is a part of ``by`` (or ``()`` for a grand total) that
    gets rows of its own, with NULL in the other ``by`` columns. A first column
    ``level`` then tells them apart: 0 for the rows by all of ``by``, 1 for the
    first subtotal, and so on."""
    names, by, where = list(names), list(by), dict(where or {})
    levels = [by, *map(list, subtotals)]
    _check(names, by, where, levels)

    ranks = [n for n in RANKS if n in names or (RANK_GAP in names and RANKS[n][0] == "product")]
    plain = [n for n in MEASURES if n in names or n in [RANKS[r][1] for r in ranks]]
    current = {b for n in plain for b in MEASURES[n][1]}
    prior = {b for n in plain for b in MEASURES[n][2]}
    # The calendar's first and last day bound prior-year and rolling periods
    # and the date members; they are one row of minima and maxima over the
    # fact dates, read once.
    bounds = m.date_bounds.first()
    calendar = (bounds["first_day"], bounds["last_day"])
    frames = _base_frames(m, current, prior if calendar[1] is not None else set(), by, where, calendar, levels)
    value_cols = [*sorted(current), *[f"{b}_py" for b in sorted(prior)]]
    if REVENUE_3M_AVG in names:
        frames += _revenue_3m(m, where, calendar, levels)
        value_cols.append(REVENUE_3M_AVG)

    union = None
    for f in frames:
        f = f.select(LEVEL, *[F.col(c) if c in f.columns else F.lit(None).alias(c) for c in [*by, *value_cols]])
        union = f if union is None else union.unionByName(f)
    # Each value stands in one row per group, so max picks it.
    base = union.groupBy(LEVEL, *by).agg(*[F.max(c).alias(c) for c in value_cols])
    # One projection (not a withColumn per column, which re-analyses the
    # whole plan each time).
    base = base.select(
        LEVEL,
        *by,
        *[F.col(c) if _value_type(c) is None else F.col(c).cast(_value_type(c)).alias(c) for c in value_cols],
    )
    rolling = [REVENUE_3M_AVG] if REVENUE_3M_AVG in names else []
    out = base.select(LEVEL, *by, *[MEASURES[n][0]().alias(n) for n in plain], *rolling)
    if ranks:
        out = _ranked(out, m, ranks, by)
        if RANK_GAP in names:
            out = out.withColumn(RANK_GAP, F.col("merch_revenue_rank") - F.col("merch_profit_rank"))
    any_value = F.lit(False)
    for n in names:
        any_value = any_value | F.col(n).isNotNull()
    return out.where(any_value).select(*([LEVEL] if subtotals else []), *by, *names)


_MONEY_BASES = {
    "live_revenue", "placeholder_revenue", "coupon_revenue", "no_coupon_revenue", "spend", "merch_revenue",
}
_WIDE_BASES = {"merch_cost", "gross_revenue"}


_SCORE_BASES = {"bounce_sum", "score_sum", "order_score_sum", "days_sum", REVENUE_3M_AVG}


def _value_type(col: str) -> str | None:
    """Summed bases keep exact types: money as decimals, counts as longs;
    sums of scores and rates keep the type Spark gives them."""
    b = col[:-3] if col.endswith("_py") else col
    if b in _MONEY_BASES:
        return MONEY_SUM
    if b in _WIDE_BASES:
        return WIDE_MONEY
    if b in _SCORE_BASES:
        return None
    return "long"


def measures_by_any_grain(m: StarModel) -> DataFrame:
    """Every measure that is defined at any grain, by year and channel:
    the dashboard's marketing page with each page's measures alongside."""
    return measures(m, [n for n in MEASURES], by=("year", CHANNEL))
