"""Dashboard pages with total rows.

Every period, from single months to all of the data, has each measure computed
for itself: sums add up from one level to the next, ratios and averages don't.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.plans.grain import LEVEL, measures
from storelens.plans.model import StarModel

EXECUTIVE = (
    "total_revenue", "total_orders", "aov", "revenue_py", "revenue_yoy_pct", "revenue_3m_avg",
    "unattributed_revenue", "unattributed_revenue_pct",
)
#: The base measures of all pages, with the names the dashboard shows where they differ.
DASHBOARD = {
    **{n: n for n in ("total_revenue", "total_orders", "aov", "revenue_3m_avg", "unattributed_revenue", "unattributed_revenue_pct")},
    **{n: n for n in ("total_spend", "customers_acquired", "blended_cac", "blended_roas", "total_sessions", "conversion_rate")},
    "avg_bounce_rate": "avg_bounce_rate",
    "merch_revenue": "merch_revenue",
    "merch_cost": "merch_cost",
    "merch_gross_profit": "gross_profit",
    "merch_margin_pct": "margin_pct",
    "merch_gross_revenue": "gross_revenue",
    "merch_discount_amount": "discount_amount",
    "merch_discount_pct": "discount_pct",
    "merch_aov_coupon_used": "aov_coupon_used",
    "merch_aov_no_coupon": "aov_no_coupon",
    "cx_cancellation_rate": "cancellation_rate",
    "cx_return_rate": "return_rate",
    "cx_cancel_return_rate": "cancel_return_rate",
    "cx_total_tickets": "total_tickets",
    "cx_avg_satisfaction": "avg_satisfaction",
    "cx_avg_resolution_days": "avg_resolution_days",
    "cx_ticket_rate": "ticket_rate",
}


def by_period(m: StarModel, names: Sequence[str], finest: str) -> DataFrame:
    """Measures ``names`` per ``finest`` (``month`` or ``quarter``), per year and
    in total. ``grain`` names the level, ``period_start`` is the period's first
    day (NULL for the total); rows without a date count in the total only."""
    start = f"{finest}_start"
    rows = measures(m, names, by=["year", start], subtotals=[["year"], []])
    grain = F.element_at(F.array(F.lit(finest), F.lit("year"), F.lit("total")), F.col(LEVEL) + 1)
    period = F.when(F.col(LEVEL) == 1, F.make_date("year", F.lit(1), F.lit(1))).otherwise(F.col(start))
    dated = rows.where((F.col(LEVEL) == 2) | F.col("year").isNotNull())
    return dated.select(grain.alias("grain"), period.alias("period_start"), *names)


def executive_measures_with_totals(m: StarModel) -> DataFrame:
    """Revenue, orders and what is derived from them per month, year and in total."""
    return by_period(m, EXECUTIVE, "month")


def dashboard_measures_with_totals(m: StarModel) -> DataFrame:
    """The base measures of all pages per quarter, year and in total, one row
    per value that is not NULL."""
    wide = by_period(m, list(DASHBOARD), "quarter")
    values = [F.col(n).cast("double").alias(shown) for n, shown in DASHBOARD.items()]
    keys = ["grain", "period_start"]
    long = wide.select(*keys, *values).unpivot(keys, list(DASHBOARD.values()), "measure", "value")
    return long.where(F.col("value").isNotNull())
