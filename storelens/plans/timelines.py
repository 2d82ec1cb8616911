"""What happens day by day and month by month, quiet periods included.

Facts are reduced to one row per key and period first. Running totals and looks
ahead are then windows over a key's periods, never longer than the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.calendar import month_label, month_start
from storelens.functions.numeric import ratio
from storelens.functions.status import report_live
from storelens.plans.measures import MONEY_SUM, PLACEHOLDER_CUSTOMER, customer_attributes, live_per_customer
from storelens.plans.model import StarModel

#: A campaign's spend per day, with enough digits for the days to add up.
DAILY_RATE = "decimal(38,16)"


def _months(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(first, last, F.expr("interval 1 month")))


def _up_to_now(key: str, period: str) -> Window:
    return Window.partitionBy(key).orderBy(period).rowsBetween(Window.unboundedPreceding, 0)


def ticket_backlog_by_month(m: StarModel) -> DataFrame:
    """Tickets opened, resolved and still open at each month's end per issue type.

    A ticket is an event in the month it opens, in the month it is resolved and
    in the month it leaves the backlog, which is the later of the two."""
    opened, resolved = month_start("opened_date"), month_start("resolved_date")
    none = F.lit(None)

    def event(month: Column, **values: Column) -> Column:
        names = ("opened", "resolved", "left", "days", "score")
        return F.struct(month.alias("month_start"), *[values.get(n, none).cast("double").alias(n) for n in names])

    one, days = F.lit(1), F.datediff("resolved_date", "opened_date")
    events = F.array(
        event(opened, opened=one),
        event(resolved, resolved=one, days=days, score=F.col("satisfaction_score")),
        event(F.when(opened.isNotNull() & resolved.isNotNull(), F.greatest(opened, resolved)), left=one),
    )
    per_month = m.fact_support_tickets.select("issue_type", F.inline(events)).groupBy("issue_type", "month_start").agg(
        *[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in ("opened", "resolved", "left")],
        F.avg("days").alias("avg_resolution_days"),
        F.avg("score").alias("avg_satisfaction"),
    )
    span = per_month.agg(F.min("month_start").alias("first"), F.max("month_start").alias("last"))
    grid = per_month.select("issue_type").distinct().join(F.broadcast(span)).select("issue_type", _months("first", "last").alias("month_start"))
    same = per_month["issue_type"].eqNullSafe(grid["issue_type"]) & (per_month["month_start"] == grid["month_start"])
    filled = grid.join(per_month, same, "left").select(
        grid["issue_type"], grid["month_start"],
        *[F.coalesce(n, F.lit(0)).alias(n) for n in ("opened", "resolved", "left")], "avg_resolution_days", "avg_satisfaction",
    )
    still_open = F.sum(F.col("opened") - F.col("left")).over(_up_to_now("issue_type", "month_start"))
    return filled.select(
        "issue_type", "month_start", "opened", "resolved", still_open.alias("open_at_end"), "avg_resolution_days", "avg_satisfaction"
    )


def channel_daily_panel(m: StarModel) -> DataFrame:
    """Spend, sessions, signups, live orders and live revenue of every channel on
    every day.

    A campaign's budget is spread evenly over its days: its daily rate is added
    on the first day and taken off after the last, and the running sum of a
    channel's rates is what it spends on a day."""
    names = {"rate": DAILY_RATE, "sessions": "long", "signups": "long", "live_orders": "long", "live_revenue": MONEY_SUM}

    def by_day(rows: DataFrame, key: str, date: str, **values: Column) -> DataFrame:
        columns = [values.get(n, F.lit(None)).cast(t).alias(n) for n, t in names.items()]
        return rows.select(F.col(key).alias("channel_key"), F.col(date).alias("date"), *columns)

    latest = m.fact_website_traffic.agg(F.max("traffic_date").alias("latest"))
    spread = m.fact_marketing_campaigns.join(F.broadcast(latest)).withColumn(
        "last", F.greatest("start_date", F.coalesce("end_date", "latest"))
    )
    per_day = F.col("budget_usd").cast(DAILY_RATE) / (F.datediff("last", "start_date") + 1)
    steps = spread.withColumn("rate", per_day.cast(DAILY_RATE)).select("channel_key", F.inline(F.array(
        F.struct(F.col("start_date").alias("date"), "rate"),
        F.struct(F.date_add("last", 1).alias("date"), (-F.col("rate")).cast(DAILY_RATE).alias("rate")),
    )))
    signups = m.dim_customers.groupBy("acquisition_channel_key", "signup_date").agg(F.count(F.lit(1)).alias("n"))
    customers = customer_attributes(m, "acquisition_channel_key")
    orders = live_per_customer(m, "order_date").join(customers, "customer_id")
    frames = [
        by_day(steps, "channel_key", "date", rate=F.col("rate")),
        by_day(m.fact_website_traffic, "channel_key", "traffic_date", sessions=F.col("sessions")),
        by_day(signups, "acquisition_channel_key", "signup_date", signups=F.col("n")),
        by_day(orders, "acquisition_channel_key", "order_date", live_orders=F.col("orders"), live_revenue=F.col("revenue")),
    ]
    events = frames[0]
    for frame in frames[1:]:
        events = events.unionByName(frame)
    events = events.groupBy("channel_key", "date").agg(*[F.sum(n).cast(t).alias(n) for n, t in names.items()])
    grid = m.dim_channel.join(F.broadcast(m.date_bounds)).select(
        "channel_key", "channel", F.explode(F.sequence("first_day", "last_day", F.expr("interval 1 day"))).alias("date")
    )
    days = grid.join(events, ["channel_key", "date"], "left")
    spend = F.coalesce(F.sum("rate").over(_up_to_now("channel_key", "date")), F.lit(0))
    filled = [F.coalesce(n, F.lit(0)).cast(t).alias(n) for n, t in names.items() if n != "rate"]
    return days.select("channel_key", "channel", "date", spend.cast("double").alias("spend"), *filled)


def customer_monthly_snapshot(m: StarModel, churn_days: int = 90) -> DataFrame:
    """What was known about every customer at each month's end since the first
    live order, and whether it then placed none for ``churn_days`` (NULL where
    the orders end before that). Later rows change nothing but ``churned``."""
    known = customer_attributes(m).where(F.col("customer_id") != PLACEHOLDER_CUSTOMER)
    orders = m.fact_orders.where(report_live()).groupBy("customer_id", month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("revenue"),
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"),
    )
    scored = F.when(F.col("satisfaction_score").isNotNull(), month_start(F.greatest("opened_date", "resolved_date")))
    scored = F.when(F.col("opened_date").isNotNull() & F.col("resolved_date").isNotNull(), scored)
    score = F.col("satisfaction_score")
    events = F.array(
        F.struct(month_start("opened_date").alias("month"), F.lit(1).alias("tickets"), F.lit(None).cast("decimal(3,1)").alias("score")),
        F.struct(scored.alias("month"), F.lit(0).alias("tickets"), score.alias("score")),
    )
    tickets = m.fact_support_tickets.select("customer_id", F.inline(events)).where(F.col("month").isNotNull())
    tickets = tickets.groupBy("customer_id", "month").agg(
        F.sum("tickets").alias("tickets"), F.sum("score").alias("scores"), F.count("score").alias("n_scores")
    )
    latest = m.fact_orders.agg(F.max("order_date").alias("latest"))
    firsts = orders.groupBy("customer_id").agg(F.min("month").alias("first")).join(F.broadcast(latest))
    grid = firsts.select("customer_id", _months(F.col("first"), month_start("latest")).alias("month"), F.lit(True).alias("shown"))
    events = orders.unionByName(tickets, allowMissingColumns=True).unionByName(grid, allowMissingColumns=True)
    sums = ("orders", "revenue", "tickets", "scores", "n_scores")
    monthly = events.join(known, "customer_id", "left_semi").groupBy("customer_id", "month").agg(
        *[F.sum(n).alias(n) for n in sums], F.min("first_order").alias("first_order"), F.max("last_order").alias("last_order"),
        F.max("shown").alias("shown"),
    )
    so_far = _up_to_now("customer_id", "month")
    later = Window.partitionBy("customer_id").orderBy("month").rowsBetween(1, Window.unboundedFollowing)
    seen = monthly.select(
        "customer_id", "shown", F.last_day("month").alias("month_end"), *[F.sum(n).over(so_far).alias(n) for n in sums],
        F.max("last_order").over(so_far).alias("last_order"), F.min("first_order").over(later).alias("next_order"),
    ).where("shown").join(F.broadcast(latest))
    until = F.date_add("month_end", churn_days)
    return seen.select(
        "customer_id", "month_end",
        F.datediff("month_end", "last_order").alias("recency_days"),
        F.col("orders").cast("long").alias("orders"),
        F.col("revenue").cast(MONEY_SUM).alias("revenue"),
        F.coalesce("tickets", F.lit(0)).cast("long").alias("tickets"),
        ratio(F.col("scores"), F.col("n_scores")).alias("avg_satisfaction"),
        F.when(until <= F.col("latest"), F.coalesce(F.col("next_order") > until, F.lit(True))).alias("churned"),
    )


def cohort_retention_value(m: StarModel) -> DataFrame:
    """Per month of first purchase and months since: how many of the cohort buy,
    what they spend, and the value per customer so far."""
    buyers = F.col("customer_id").isNotNull() & (F.col("customer_id") != PLACEHOLDER_CUSTOMER)
    monthly = m.fact_orders.where(report_live() & buyers).groupBy("customer_id", month_start("order_date").alias("month")).agg(
        F.sum("order_total").alias("revenue")
    )
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    active = monthly.withColumn("cohort", cohort).groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("active"), F.sum("revenue").alias("revenue")
    )
    latest = active.agg(F.max("month").alias("latest"))
    sizes = active.where(F.col("cohort") == F.col("month")).select("cohort", F.col("active").alias("customers"))
    grid = sizes.join(F.broadcast(latest)).select("cohort", "customers", _months(F.col("cohort"), F.col("latest")).alias("month"))
    full = grid.join(active, ["cohort", "month"], "left")
    since = F.months_between("month", "cohort").cast("int")
    so_far = F.sum("revenue").over(_up_to_now("cohort", "month"))
    return full.select(
        month_label("cohort").alias("cohort_month"),
        since.alias("months_since"),
        "customers",
        F.coalesce("active", F.lit(0)).alias("active_customers"),
        ratio(F.coalesce("active", F.lit(0)), F.col("customers")).alias("retention_rate"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        ratio(F.coalesce(so_far, F.lit(0)), F.col("customers")).alias("value_per_customer"),
    )
