"""Revenue attributed to channel spend, and each channel's marginal return.

For every channel of the lookup, a monthly panel pairs spend (campaign
budgets by the month their campaign starts, as the spend measures date them)
with live revenue of the customers the channel acquired (by order month, as
the revenue-by-channel measures attribute orders) and with the channel's web
sessions. Months between the first and last month with spend or revenue count
as zero where a channel has nothing.

Each channel's revenue is fitted by least squares:
``revenue = baseline + marginal_return * spend + session_value * sessions``.
Sessions stand for demand that comes without spend, so that a busy month isn't
credited to the campaigns that happened to run in it. Attributed revenue is the
marginal return times the channel's spend. Spend with a negative return earns
nothing to share, so shares are taken over the positive amounts alone.

The fit needs variances and covariances per channel, so it is one grouped
aggregation over a panel of channels x months; facts are reduced to channel and
month before the panel is formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.status import measure_live
from storelens.plans.model import StarModel
from storelens.sources.sinks import ensure_checkpoint_dir

#: Spend and sessions are told apart while their squared correlation is this far from 1.
LEAST_APART = 1e-9


def _monthly(fact: DataFrame, key: str, date: str, amount: str, value: str) -> DataFrame:
    month = F.trunc(date, "month").alias("month_start")
    return fact.where(F.col(date).isNotNull()).groupBy(key, month).agg(F.sum(amount).cast("double").alias(value))


def monthly_panel(m: StarModel) -> DataFrame:
    """(channel, month_start, spend, revenue, sessions), dense over the panel's
    months for every channel with spend or revenue."""
    spend = _monthly(m.fact_marketing_campaigns, "channel_key", "start_date", "budget_usd", "spend")
    sessions = _monthly(m.fact_website_traffic, "channel_key", "traffic_date", "sessions", "sessions")
    per_customer = _monthly(m.fact_orders.where(measure_live()), "customer_id", "order_date", "order_total", "revenue")
    acquired = m.dim_customers.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.col("acquisition_channel_key").alias("channel_key")
    )
    revenue = per_customer.join(acquired, "customer_id").groupBy("channel_key", "month_start").agg(F.sum("revenue").alias("revenue"))
    values = ("spend", "revenue", "sessions")
    ensure_checkpoint_dir(m.spark)
    months = (
        spend.unionByName(revenue, allowMissingColumns=True)
        .unionByName(sessions, allowMissingColumns=True)
        .join(m.dim_channel.select("channel_key", "channel"), "channel_key")
        .groupBy("channel", "month_start")
        .agg(*[F.sum(v).alias(v) for v in values])
        .checkpoint()
    )
    earning = months.where(F.col("spend").isNotNull() | F.col("revenue").isNotNull())
    first, last = earning.agg(F.min("month_start"), F.max("month_start")).first()
    every_month = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))
    spine = earning.select("channel").distinct().select("channel", F.explode(every_month).alias("month_start"))
    return spine.join(months, ["channel", "month_start"], "left").fillna(0.0, list(values))


def marketing_mix_model(m: StarModel) -> DataFrame:
    """Per channel: months, spend, revenue, baseline monthly revenue,
    marginal return per unit of spend, attributed revenue and its share,
    the fit's R squared and the revenue that goes with a session. A channel
    whose spend varies only together with its sessions gets its return without
    regard to them; one whose spend never varies gets none."""
    sums = monthly_panel(m).groupBy("channel").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("spend").alias("total_spend"),
        F.sum("revenue").alias("total_revenue"),
        F.sum("sessions").alias("total_sessions"),
        F.var_pop("spend").alias("xx"),
        F.var_pop("sessions").alias("zz"),
        F.var_pop("revenue").alias("yy"),
        F.covar_pop("spend", "sessions").alias("xz"),
        F.covar_pop("spend", "revenue").alias("xy"),
        F.covar_pop("sessions", "revenue").alias("zy"),
    )
    xx, zz, yy, xz, xy, zy = (F.col(c) for c in ("xx", "zz", "yy", "xz", "xy", "zy"))
    apart = xx * zz - xz * xz
    both = apart > LEAST_APART * xx * zz
    fit = sums.select(
        "*",
        F.when(both, (xy * zz - zy * xz) / apart).when(xx > 0, xy / xx).alias("b"),
        F.when(both, (zy * xx - xy * xz) / apart).when((xx == 0) & (zz > 0), zy / zz).otherwise(0.0).alias("c"),
    )
    b, c = F.coalesce("b", F.lit(0.0)), F.col("c")
    attributed = F.col("b") * F.col("total_spend")
    earned = F.greatest(attributed, F.lit(0.0))
    # One row per channel of the lookup, so this window spans a lookup-sized table.
    total = F.sum(earned).over(Window.partitionBy())
    return fit.select(
        "channel",
        F.col("n").cast("int").alias("months"),
        "total_spend",
        "total_revenue",
        ((F.col("total_revenue") - b * F.col("total_spend") - c * F.col("total_sessions")) / F.col("n")).alias(
            "baseline_monthly_revenue"
        ),
        F.col("b").alias("marginal_return"),
        attributed.alias("attributed_revenue"),
        F.when(total > 0, F.when(F.col("b").isNotNull(), earned / total)).alias("attributed_share"),
        F.when((yy > 0) & F.col("b").isNotNull(), (b * xy + c * zy) / yy).alias("r_squared"),
        c.alias("session_value"),
    )
