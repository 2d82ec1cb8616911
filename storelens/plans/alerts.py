"""Alerts for days and months whose revenue, cancellations or tickets depart
sharply from their usual level.

Three series are watched: live revenue (every status except Cancelled, a
NULL status included, as in the measures), cancelled orders and opened
tickets. Each is summed per day and per calendar month over a dense spine
from the first to the last period with any data, so a day without orders
is a real zero rather than a gap. A period's usual level is the mean and
sample standard deviation of the ``lookback`` periods before it; the period
is an alert when it lies at least ``threshold`` standard deviations away.
Periods with fewer than ``lookback`` earlier periods get no score. After a
flat history (standard deviation zero), a hundredth of its level, or 1 if that
is more, stands for the deviation. Months that the data covers only in part, at
its beginning or end, are left out, as they don't compare with whole ones.

Scale: facts are reduced to one row per series and day before any window
runs, so the windows see a few thousand rows per series (the calendar's
length), not the fact rows; each window partition is one series at one
grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.status import CANCELLED, measure_live
from storelens.plans.model import StarModel

REVENUE = "live_revenue"
CANCELLATIONS = "cancelled_orders"
TICKETS = "opened_tickets"

DAY = "day"
MONTH = "month"


def daily_series(m: StarModel) -> DataFrame:
    """(metric, date, value) for the three series, one row per day with data."""
    orders = m.fact_orders.where(F.col("order_date").isNotNull()).groupBy(F.col("order_date").alias("date")).agg(
        F.sum(F.when(measure_live(), F.col("order_total"))).cast("double").alias(REVENUE),
        F.count(F.when(F.col("order_status") == F.lit(CANCELLED), 1)).cast("double").alias(CANCELLATIONS),
    )
    tickets = m.fact_support_tickets.where(F.col("opened_date").isNotNull()).groupBy(
        F.col("opened_date").alias("date")
    ).agg(F.count(F.lit(1)).cast("double").alias(TICKETS))
    order_rows = orders.select(
        "date",
        F.explode(
            F.array(
                F.struct(F.lit(REVENUE).alias("metric"), F.coalesce(F.col(REVENUE), F.lit(0.0)).alias("value")),
                F.struct(F.lit(CANCELLATIONS).alias("metric"), F.col(CANCELLATIONS).alias("value")),
            )
        ).alias("s"),
    ).select("s.metric", "date", "s.value")
    ticket_rows = tickets.select(F.lit(TICKETS).alias("metric"), "date", F.col(TICKETS).alias("value"))
    return order_rows.unionByName(ticket_rows)


def _dense(per_period: DataFrame, step: str) -> DataFrame:
    """Fill every period between each series' first and last period with
    zero. The spine comes from each series' own bounds, one row per series
    before the explode."""
    bounds = per_period.groupBy("metric").agg(F.min("period").alias("lo"), F.max("period").alias("hi"))
    spine = bounds.select("metric", F.explode(F.sequence("lo", "hi", F.expr(f"interval 1 {step}"))).alias("period"))
    return spine.join(per_period, ["metric", "period"], "left").select(
        "metric", "period", F.coalesce(F.col("value"), F.lit(0.0)).alias("value")
    )


def _whole_months(daily: DataFrame) -> DataFrame:
    """Sums of the months that lie between the first and the last day of all series."""
    months = daily.groupBy("metric", F.trunc("date", "month").alias("period")).agg(
        F.sum("value").alias("value"), F.min("date").alias("first"), F.max("date").alias("last")
    )
    # One row per series and month, so this window is small.
    everything = Window.partitionBy()
    return (
        months.withColumn("first", F.min("first").over(everything))
        .withColumn("last", F.max("last").over(everything))
        .where((F.col("period") >= F.col("first")) & (F.last_day("period") <= F.col("last")))
        .select("metric", "period", "value")
    )


def _score(series: DataFrame, grain: str, lookback: int, threshold: float) -> DataFrame:
    w = Window.partitionBy("metric").orderBy("period").rowsBetween(-lookback, -1)
    scored = series.select(
        "metric",
        "period",
        "value",
        F.count("value").over(w).alias("_n"),
        F.avg("value").over(w).alias("baseline_mean"),
        F.stddev_samp("value").over(w).alias("baseline_std"),
    )
    # a history without any variation still has to score a jump
    flat = F.greatest(0.01 * F.abs("baseline_mean"), F.lit(1.0))
    spread = F.when(F.col("baseline_std") > 0, F.col("baseline_std")).otherwise(flat)
    z = F.when(F.col("_n") == F.lit(lookback), (F.col("value") - F.col("baseline_mean")) / spread)
    return scored.select(
        "metric",
        F.lit(grain).alias("grain"),
        F.col("period").alias("period_start"),
        "value",
        F.when(F.col("_n") == F.lit(lookback), F.col("baseline_mean")).alias("baseline_mean"),
        F.when(F.col("_n") == F.lit(lookback), F.col("baseline_std")).alias("baseline_std"),
        z.alias("z_score"),
    ).select(
        "*",
        F.coalesce(F.abs(F.col("z_score")) >= F.lit(threshold), F.lit(False)).alias("is_alert"),
        F.when(F.col("z_score") >= F.lit(threshold), F.lit("high"))
        .when(F.col("z_score") <= F.lit(-threshold), F.lit("low"))
        .alias("direction"),
    )


def revenue_anomaly_alerts(
    m: StarModel,
    day_lookback: int = 28,
    month_lookback: int = 6,
    threshold: float = 3.0,
) -> DataFrame:
    """Every day and whole month of each series with its baseline, z-score and
    whether it is an alert (``is_alert``, ``direction`` high or low)."""
    daily = daily_series(m)
    days = _dense(daily.withColumnRenamed("date", "period"), "day")
    months = _dense(_whole_months(daily), "month")
    return _score(days, DAY, day_lookback, threshold).unionByName(_score(months, MONTH, month_lookback, threshold))
