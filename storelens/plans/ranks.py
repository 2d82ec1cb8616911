"""The rank measures inside many groups at once: per year, country, category
and so on.

Members without sales in a group count as zero there and are ranked too, as
the dashboard does. Facts are summed per member and group before the members
join them, and the ranking operator spreads each group over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.numeric import blank_sub
from storelens.operators.ranking import rank_by
from storelens.plans.measures import MONEY_SUM, WIDE_MONEY, live_orders, merch_lines
from storelens.plans.model import StarModel

CUSTOMER_GROUPINGS = ("country", "customer_segment", "acquisition_channel_key")
PRODUCT_GROUPINGS = ("category", "sub_category", "brand")
#: Stands for all time where years are keys.
ALL_TIME = 0


def customer_values(m: StarModel, periods: bool = False) -> DataFrame:
    """``revenue`` of live orders per customer of the dimension; with
    ``periods``, per customer and year with orders, and over all time."""
    orders = live_orders(m).where(F.col("customer_id").isNotNull())
    orders = orders.select("customer_id", F.col("order_total").alias("revenue"), F.year("order_date").alias("order_year"))
    return _per_member(m, m.dim_customers, "customer_id", orders, ["revenue"], periods)


def product_values(m: StarModel, periods: bool = False) -> DataFrame:
    """Merchandising ``revenue`` and ``gross_profit`` per product of the
    dimension; with ``periods``, per product and year with orders, and over all
    time. Lines without an order count over all time only."""
    lines = merch_lines(m).select("order_id", "product_id", F.col("line_total").alias("revenue"), F.col("quantity").alias("units"))
    if periods:
        years = m.fact_orders.select("order_id", F.year("order_date").alias("order_year"))
        lines = lines.join(years, "order_id", "left")
    per_product = _per_member(m, m.dim_products, "product_id", lines, ["revenue", "units"], periods)
    profit = blank_sub(F.col("revenue"), F.col("cost_price") * F.col("units")).cast(WIDE_MONEY)
    return per_product.withColumn("gross_profit", profit).drop("units")


def _per_member(
    m: StarModel, members: DataFrame, key: str, rows: DataFrame, values: Sequence[str], periods: bool
) -> DataFrame:
    """``members`` with the sums of ``values`` in ``rows``, in all or for each period."""
    sums = [F.sum(v).alias(v) for v in values]
    if not periods:
        return members.join(rows.groupBy(key).agg(*sums), key, "left")
    yearly = rows.groupBy(key, "order_year").agg(*sums)
    period = F.when(F.grouping("order_year") == 1, ALL_TIME).otherwise(F.col("order_year")).alias("period")
    summed = yearly.groupingSets([[key, "order_year"], [key]], key, "order_year").agg(period, *sums).drop("order_year")
    # The years of the calendar that have orders: a short list.
    years = [r[0] for r in m.fact_orders.select(F.year("order_date")).distinct().collect() if r[0] is not None]
    each = members.withColumn("period", F.explode(F.array(*[F.lit(y) for y in (ALL_TIME, *years)])))
    return each.join(summed, [key, "period"], "left")


def ranked(values: DataFrame, groups: Sequence[str], columns: Sequence[tuple[str, str]]) -> DataFrame:
    """``values`` with a descending rank within ``groups`` for each (value, rank
    name) of ``columns``; NULL counts as zero."""
    for value, name in columns:
        values = rank_by(values.withColumn("_value", F.coalesce(F.col(value), F.lit(0))), "_value", name, groups=groups)
    return values.drop("_value")


def _finished(rows: DataFrame, keys: Sequence[Column], products: bool) -> DataFrame:
    """The columns that customers and products share, after ``keys``."""
    none = F.lit(None)
    profit_rank = F.col("profit_rank") if products else none
    return rows.select(
        *keys,
        F.col("revenue").cast(MONEY_SUM).alias("revenue"),
        (F.col("gross_profit") if products else none).cast(WIDE_MONEY).alias("gross_profit"),
        "revenue_rank",
        profit_rank.cast("int").alias("profit_rank"),
        (F.col("revenue_rank") - profit_rank if products else none).cast("int").alias("rank_gap"),
    )


BOTH_RANKS = (("revenue", "revenue_rank"), ("gross_profit", "profit_rank"))


def rank_measures_by_year(m: StarModel) -> DataFrame:
    """Every customer ranked by live revenue, and every product by
    merchandising revenue and gross profit, within each year and over all time
    (``order_year`` NULL)."""
    customers = ranked(customer_values(m, periods=True), ["period"], BOTH_RANKS[:1])
    products = ranked(product_values(m, periods=True), ["period"], BOTH_RANKS)
    frames = []
    for rows, kind, key in ((customers, "customer", "customer_id"), (products, "product", "product_id")):
        year = F.when(F.col("period") != ALL_TIME, F.col("period")).cast("int").alias("order_year")
        keys = [F.lit(kind).alias("member_type"), F.col(key).cast("string").alias("member_id"), year]
        frames.append(_finished(rows, keys, products=kind == "product"))
    return frames[0].unionByName(frames[1])


def rank_measures_by_group(m: StarModel) -> DataFrame:
    """Every customer ranked within its country, segment and channel, and every
    product within its category, sub-category and brand."""
    customers = _by_grouping(customer_values(m), CUSTOMER_GROUPINGS)
    products = _by_grouping(product_values(m), PRODUCT_GROUPINGS)
    groups = ["grouping", "group_value"]
    frames = []
    for rows, key, columns in ((customers, "customer_id", BOTH_RANKS[:1]), (products, "product_id", BOTH_RANKS)):
        keys = [F.col("grouping"), F.col("group_value"), F.col(key).cast("string").alias("member_id")]
        frames.append(_finished(ranked(rows, groups, columns), keys, products=key == "product_id"))
    return frames[0].unionByName(frames[1])


def _by_grouping(members: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each member once for each of ``columns``, with its name and value."""
    pairs = [F.struct(F.lit(c).alias("grouping"), F.col(c).cast("string").alias("group_value")) for c in columns]
    return members.withColumn("_g", F.explode(F.array(*pairs))).select("*", "_g.*").drop("_g")
