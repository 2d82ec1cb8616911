"""Why two revenue figures differ, in parts that add up to the difference."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.status import RETURNED, measure_kept, measure_live
from storelens.plans.measures import MONEY_SUM, merch_lines
from storelens.plans.model import StarModel


def _money(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0)).cast(MONEY_SUM)


def revenue_bridge_by_year(m: StarModel) -> DataFrame:
    """The steps from executive revenue (order totals) to merchandising revenue (order lines), per order year.

    ``total_revenue - returned - without_lines - header_gap + orphan_lines`` is
    ``merch_revenue`` on every row. Lines without an order have no year and stand
    in a row of their own. Lines are summed per order first, so each order counts once.
    """
    per_order = m.fact_order_items.groupBy("order_id").agg(F.sum("line_total").alias("lines"), F.lit(True).alias("has_lines"))
    orders = m.fact_orders.select("order_id", F.year("order_date").alias("order_year"), "order_status", "order_total", F.lit(True).alias("known"))
    both = orders.join(per_order, "order_id", "full")
    known, lines = F.col("known").isNotNull(), F.col("has_lines").isNotNull()
    live, kept, total = known & measure_live(), known & measure_kept(), F.col("order_total")
    return both.groupBy("order_year").agg(
        _money(F.when(live, total)).alias("total_revenue"),
        _money(F.when(live & (F.col("order_status") == RETURNED), total)).alias("returned"),
        _money(F.when(kept & ~lines, total)).alias("without_lines"),
        _money(F.when(kept & lines, total - F.col("lines"))).alias("header_gap"),
        _money(F.when(~known, F.col("lines"))).alias("orphan_lines"),
        _money(F.when(kept | ~known, F.col("lines"))).alias("merch_revenue"),
    )


def revenue_growth_drivers(m: StarModel) -> DataFrame:
    """Each category's change in merchandising revenue from one year to the next, by cause.

    Products sold in one of the two years only are new or dropped. For the rest,
    ``price_effect`` is what this year's units gained in price, ``volume_effect``
    what last year's revenue would have gained had all products grown like their
    sum of units, and ``mix_effect`` the remaining shift between dearer and
    cheaper products. A product without units in a year has no price there, so
    its whole change counts as price. The five parts add up to the change.
    """
    dated = merch_lines(m).join(m.fact_orders.select("order_id", F.year("order_date").alias("year")), "order_id")
    yearly = dated.where(F.col("year").isNotNull()).groupBy("product_id", "year").agg(
        F.sum("line_total").alias("revenue"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("units")
    )
    span = yearly.agg(F.min("year").alias("first"), F.max("year").alias("last"))
    shown = F.inline(F.array(
        F.struct("year", F.col("revenue").alias("r1"), F.col("units").alias("u1"), F.lit(None).cast("decimal(28,2)").alias("r0"), F.lit(None).cast("long").alias("u0")),
        F.struct((F.col("year") + 1).alias("year"), F.lit(None).alias("r1"), F.lit(None).alias("u1"), F.col("revenue").alias("r0"), F.col("units").alias("u0")),
    ))
    pairs = yearly.select("product_id", shown).groupBy("product_id", "year").agg(*[F.sum(n).alias(n) for n in ("r1", "u1", "r0", "u0")])
    pairs = pairs.join(F.broadcast(span)).where("year > first and year <= last")
    pairs = pairs.join(m.dim_products.select("product_id", "category"), "product_id", "left")

    r1, u1, r0, u0 = (F.col(n) for n in ("r1", "u1", "r0", "u0"))
    joint = r1.isNotNull() & r0.isNotNull()
    priced = joint & (u1 != 0) & (u0 != 0)
    price = F.when(priced, r1.cast("double") - u1 * r0.cast("double") / u0).when(joint, (r1 - r0).cast("double"))
    zero = F.lit(0.0)
    sums = pairs.groupBy("category", "year").agg(
        _money(r1).alias("revenue"), _money(r0).alias("revenue_py"),
        _money(F.when(r0.isNull(), r1)).alias("new_products"), _money(F.when(r1.isNull(), -r0)).alias("dropped_products"),
        F.coalesce(F.sum(price), zero).alias("price"), _money(F.when(joint, r1 - r0)).cast("double").alias("change"),
        F.sum(F.when(priced, r0)).cast("double").alias("base"), F.sum(F.when(priced, u1)).alias("units"), F.sum(F.when(priced, u0)).alias("units_py"),
    )
    volume = F.coalesce(F.col("base") * (F.col("units") / F.col("units_py") - 1), zero)
    return sums.withColumn("volume", volume).select(
        "category", F.col("year").cast("int").alias("year"), "revenue", "revenue_py",
        F.round("volume", 4).alias("volume_effect"), F.round("price", 4).alias("price_effect"),
        F.round(F.col("change") - F.col("price") - F.col("volume"), 4).alias("mix_effect"), "new_products", "dropped_products",
    )
