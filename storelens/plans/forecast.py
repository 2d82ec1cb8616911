"""Units forecast per product category (or product) for the coming months.

Demand is the quantity on order lines of orders that were not cancelled
(returns still count: the units were ordered). Units are summed per group and
calendar month, gaps between a group's first month and the latest month of
the order history are filled with zero, and a straight line is fitted by
least squares to each group's last ``history`` months. The forecast for each
of the ``horizon`` months after the latest month is the line's value there,
floored at zero.

The fit needs only five sums per group (n, sum t, sum y, sum t*y, sum t*t),
so it is one grouped aggregation: no group's history is collected into a
task or the driver, and a group holding a third of all lines costs the same
as any other after the monthly reduction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.status import measure_live, report_kept
from storelens.plans.model import StarModel

CATEGORY = "category"
PRODUCT = "product_id"


def _month_index(col: str) -> F.Column:
    return F.year(col) * 12 + F.month(col) - 1


def _live_orders(m: StarModel) -> DataFrame:
    return m.fact_orders.where(measure_live() & F.col("order_date").isNotNull()).select(
        "order_id", F.trunc("order_date", "month").alias("month_start")
    )


def latest_month(m: StarModel) -> dt.date | None:
    """The latest month with a live order; None without any."""
    return _live_orders(m).agg(F.max("month_start")).first()[0]


def monthly_units(m: StarModel, last_month: dt.date | None, level: str = CATEGORY) -> DataFrame:
    """(level, month_start, units): live units per group and month, dense
    from each group's first month to ``last_month``."""
    lines = m.fact_order_items.select("order_id", "product_id", F.col("quantity").alias("units"))
    per_product = lines.join(_live_orders(m), "order_id", "inner").groupBy("product_id", "month_start").agg(
        F.sum("units").alias("units")
    )
    if level == CATEGORY:
        prod = m.dim_products.select("product_id", CATEGORY)
        per_group = per_product.join(prod, "product_id", "left").groupBy(CATEGORY, "month_start").agg(
            F.sum("units").alias("units")
        )
    elif level == PRODUCT:
        per_group = per_product
    else:
        raise ValueError(f"unknown level {level!r}")
    firsts = per_group.groupBy(level).agg(F.min("month_start").alias("first_month"))
    spine = firsts.select(
        level, F.explode(F.sequence("first_month", F.lit(last_month).cast("date"), F.expr("interval 1 month"))).alias("month_start")
    )
    sold = per_group.select(F.col(level).alias("_g"), F.col("month_start").alias("_m"), "units")
    cond = [F.col(level).eqNullSafe(F.col("_g")), F.col("month_start") == F.col("_m")]
    joined = spine.join(sold, cond, "left")
    return joined.select(level, "month_start", F.coalesce(F.col("units"), F.lit(0)).cast("double").alias("units"))


def demand_forecast(m: StarModel, level: str = CATEGORY, horizon: int = 3, history: int = 12) -> DataFrame:
    """(level, month_start, forecast_units, history_months, slope_per_month):
    a linear-trend forecast for each of ``horizon`` months after the latest
    order month, fitted to each group's last ``history`` months."""
    last_month = latest_month(m)
    units = monthly_units(m, last_month, level).withColumn("t", _month_index("month_start"))
    t_last = last_month.year * 12 + last_month.month - 1 if last_month else 0
    recent = units.where(F.col("t") > F.lit(t_last - history)).withColumn("t_last", F.lit(t_last))
    sums = recent.groupBy(level, "t_last").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum("t").cast("double").alias("st"),
        F.sum("units").alias("sy"),
        F.sum(F.col("t") * F.col("units")).alias("sty"),
        F.sum(F.col("t") * F.col("t")).cast("double").alias("stt"),
    )
    den = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(den != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / den).otherwise(F.lit(0.0))
    fit = sums.select(level, "t_last", "n", slope.alias("b"), "sy", "st").select(
        level, "t_last", "n", "b", ((F.col("sy") - F.col("b") * F.col("st")) / F.col("n")).alias("a")
    )
    ahead = fit.select(level, "t_last", "n", "a", "b", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"))
    t = F.col("t_last") + F.col("k")
    return ahead.select(
        level,
        F.make_date((t / 12).cast("int"), (t % 12 + 1).cast("int"), F.lit(1)).alias("month_start"),
        F.greatest(F.col("a") + F.col("b") * t, F.lit(0.0)).alias("forecast_units"),
        F.col("n").cast("int").alias("history_months"),
        F.col("b").alias("slope_per_month"),
    )


def _kept_units(m: StarModel, since: F.Column, before: F.Column) -> DataFrame:
    """(product_id, month_start, units) of kept lines ordered from ``since`` up to ``before``."""
    dated = report_kept() & (F.col("order_date") >= since) & (F.col("order_date") < before)
    orders = m.fact_orders.where(dated).select("order_id", F.trunc("order_date", "month").alias("month_start"))
    units = m.fact_order_items.join(orders, "order_id").groupBy("product_id", "month_start").agg(F.sum("quantity").alias("units"))
    return units.join(m.dim_products.select("product_id"), "product_id", "left_semi")


def seasonal_forecast(m: StarModel, first_month: F.Column, months: int = 3) -> DataFrame:
    """(product_id, month_start, forecast_units) of every product for ``months`` months from ``first_month``.

    A product is expected to sell as much as in the twelve months before
    ``first_month``, spread over the calendar like the sales of all products
    together, which are steadier than its own. Nothing ordered later is read.
    """
    known = _kept_units(m, F.add_months(first_month, -12), first_month)
    yearly = known.groupBy("product_id").agg(F.sum("units").alias("yearly"))
    season = known.groupBy(F.month("month_start").alias("month")).agg(F.sum("units").alias("all_units"))
    total = season.agg(F.sum("all_units").alias("total"))
    share = season.join(F.broadcast(total)).select("month", (F.col("all_units") / F.col("total")).alias("share"))
    ahead = F.sequence(first_month, F.add_months(first_month, months - 1), F.expr("interval 1 month"))
    grid = m.dim_products.select("product_id", F.explode(ahead).alias("month_start")).withColumn("month", F.month("month_start"))
    expected = F.coalesce(F.col("yearly") * F.col("share"), F.lit(0.0))
    return grid.join(F.broadcast(share), "month", "left").join(yearly, "product_id", "left").select(
        "product_id", "month_start", expected.alias("forecast_units")
    )


def demand_backtest(m: StarModel, months: int = 3) -> DataFrame:
    """The seasonal forecast of the last ``months`` months of the order history, made as if
    before them, beside the units that each product then sold."""
    latest = F.lit(m.fact_orders.agg(F.max("order_date")).first()[0]).cast("date")
    first = F.add_months(F.trunc(latest, "month"), 1 - months)
    sold = _kept_units(m, first, F.date_add(latest, 1))
    return seasonal_forecast(m, first, months).join(sold, ["product_id", "month_start"], "left").select(
        "product_id", "month_start", F.coalesce("units", F.lit(0)).cast("long").alias("units"), "forecast_units"
    )
