"""What customers do after a ticket, around their first coupon and during a campaign.

Orders are reduced to customers and days before any window, so a customer's
history is never longer than the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.numeric import ratio
from storelens.functions.status import report_kept, report_live
from storelens.plans.measures import MONEY_SUM, PLACEHOLDER_CUSTOMER, live_per_customer
from storelens.plans.model import NO_COUPON, StarModel


def repurchase_after_ticket(m: StarModel, days: int = 90) -> DataFrame:
    """Per payment method and reported problem: how many orders are followed by another
    live one within ``days`` days, how soon, and the revenue that follows.

    An order counts once under each kind of problem reported for it, or under NULL.
    Orders too recent to have been followed for ``days`` days are left out."""
    orders = m.fact_orders.where(F.col("customer_id") != PLACEHOLDER_CUSTOMER)
    by_day = orders.groupBy("customer_id", "order_date").agg(
        F.max(F.when(report_live(), F.col("order_date"))).alias("live_day"), F.sum(F.when(report_live(), F.col("order_total"))).alias("revenue")
    )
    ahead = Window.partitionBy("customer_id").orderBy(F.unix_date("order_date")).rangeBetween(1, days)
    followed = by_day.select(
        "customer_id", "order_date", F.datediff(F.min("live_day").over(ahead), "order_date").alias("days_to_next"),
        F.coalesce(F.sum("revenue").over(ahead), F.lit(0)).alias("revenue_after"),
    )
    problems = m.fact_support_tickets.where(F.col("order_id").isNotNull()).select("order_id", "issue_type").distinct()
    latest = m.fact_orders.agg(F.max("order_date").alias("latest"))
    counted = orders.join(F.broadcast(latest)).where(F.date_add("order_date", days) <= F.col("latest")).join(problems, "order_id", "left")
    counted = counted.groupBy("customer_id", "order_date", "payment_method", "issue_type").agg(F.count(F.lit(1)).alias("n"))
    sums = counted.join(followed, ["customer_id", "order_date"]).groupBy("payment_method", "issue_type").agg(
        F.sum("n").alias("orders"), F.coalesce(F.sum(F.when(F.col("days_to_next").isNotNull(), F.col("n"))), F.lit(0)).alias("bought_again"),
        F.sum(F.col("n") * F.col("days_to_next")).alias("days"), F.sum(F.col("n") * F.col("revenue_after")).alias("revenue"),
    )
    return sums.select(
        "payment_method", "issue_type", "orders", "bought_again", ratio(F.col("bought_again"), F.col("orders")).alias("repurchase_rate"),
        ratio(F.col("days"), F.col("bought_again")).alias("avg_days_to_next"), ratio(F.col("revenue"), F.col("orders")).alias("revenue_after"),
    )


def coupon_customer_behaviour(m: StarModel) -> DataFrame:
    """Kept orders before, with and after a customer's first coupon: their number, value and rhythm.

    Customers are grouped by whether their first coupon came with the first
    order, later or never. A customer's orders follow date, then order id."""
    used = F.coalesce(F.col("coupon_code") != NO_COUPON, F.lit(False))
    place = F.struct("order_date", "order_id")
    orders = m.fact_orders.where(report_kept() & (F.col("customer_id") != PLACEHOLDER_CUSTOMER)).select(
        "customer_id", "order_id", "order_date", "order_total", used.alias("used"), place.alias("place")
    )
    firsts = orders.groupBy("customer_id").agg(F.min("place").alias("first"), F.min(F.when(F.col("used"), F.col("place"))).alias("coupon"))
    days = orders.groupBy("customer_id", "order_date").agg(F.min("order_id").alias("order_id"))
    before = F.lag("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    # Only the first order of a day has waited; later ones follow on the same day.
    waits = days.select("order_id", F.datediff("order_date", before).alias("wait"), F.lit(True).alias("opens_day"))
    gap = F.when(F.col("opens_day"), F.col("wait")).otherwise(F.lit(0))
    group = F.when(F.col("coupon").isNull(), "never").when(F.col("coupon") == F.col("first"), "first order").otherwise("later")
    stage = F.when(F.col("used"), "coupon").when(F.col("place") > F.col("coupon"), "after").otherwise("before")
    staged = orders.join(waits, "order_id", "left").join(firsts, "customer_id")
    per_customer = staged.groupBy("customer_id", group.alias("customer_group"), stage.alias("stage")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_total").alias("revenue"), F.sum(gap).alias("gaps"), F.count(gap).alias("n_gaps")
    )
    sums = per_customer.groupBy("customer_group", "stage").agg(
        F.count(F.lit(1)).alias("customers"), *[F.sum(n).alias(n) for n in ("orders", "revenue", "gaps", "n_gaps")]
    )
    return sums.select(
        "customer_group", "stage", "customers", "orders", F.col("revenue").cast(MONEY_SUM).alias("revenue"),
        ratio(F.col("revenue"), F.col("orders")).alias("avg_order_value"), ratio(F.col("gaps"), F.col("n_gaps")).alias("avg_gap_days"),
    )


def campaign_cac_roas(m: StarModel) -> DataFrame:
    """Spend of every campaign beside the customers it is credited with and their live revenue.

    The signups of a channel and day are shared among the campaigns then running
    there, in proportion to their clicks per day. Those that no campaign with
    clicks reached stand in a row without campaign for each channel."""
    revenue = live_per_customer(m).select("customer_id", F.col("revenue").cast(MONEY_SUM).alias("revenue"))
    signups = m.dim_customers.join(revenue, "customer_id", "left").groupBy(
        F.col("acquisition_channel_key").alias("channel_key"), F.col("signup_date").alias("date")
    ).agg(F.count(F.lit(1)).alias("customers"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"))
    latest = m.dim_customers.agg(F.max("signup_date").alias("latest"))
    last = F.greatest("start_date", F.coalesce("end_date", "latest"))
    per_day = F.greatest(F.coalesce("clicks", F.lit(0)), F.lit(0)) / (F.datediff(last, "start_date") + 1)
    running = m.fact_marketing_campaigns.join(F.broadcast(latest)).withColumn("weight", per_day).where("weight > 0 and start_date <= latest")
    running = running.select(
        "campaign_id", "channel_key", "weight", F.explode(F.sequence("start_date", F.least(last, F.col("latest")), F.expr("interval 1 day"))).alias("date")
    )
    weights = running.groupBy("channel_key", "date").agg(F.sum("weight").alias("all_weights"))
    reached = signups.join(weights, ["channel_key", "date"])
    share = F.col("weight") / F.col("all_weights")
    credited = running.join(reached, ["channel_key", "date"]).groupBy("campaign_id").agg(
        *[F.sum(share * F.col(n)).alias(n) for n in ("customers", "revenue")]
    )
    rest = signups.join(weights, ["channel_key", "date"], "left_anti").groupBy("channel_key").agg(
        *[F.sum(n).cast("double").alias(n) for n in ("customers", "revenue")]
    )
    rows = m.fact_marketing_campaigns.select("campaign_id", "channel_key", F.col("budget_usd").cast(MONEY_SUM).alias("spend"))
    rows = rows.join(credited, "campaign_id", "left").unionByName(rest, allowMissingColumns=True)
    customers, revenue = (F.coalesce(n, F.lit(0.0)) for n in ("customers", "revenue"))
    return rows.select(
        "campaign_id", "channel_key", "spend", customers.alias("customers"), revenue.alias("revenue"),
        ratio(F.col("spend"), customers).alias("cac"), ratio(revenue, F.col("spend")).alias("roas"),
    )
