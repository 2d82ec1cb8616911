"""Churn scores per customer from order and support history.

A customer has churned at a date when they place no live order (any status
but Cancelled) in the ``horizon_days`` after it. Features describe a
customer as of a date, from orders and tickets on or before it:

* days since the last live order (days since signup when there is none),
  live orders, live revenue and whether the customer has ordered at all;
* cancelled and returned orders;
* tickets opened and their mean satisfaction (0 when no ticket was scored);
* days since signup.

Training takes the features as of a cutoff ``horizon_days`` before the latest
order date, labelled by what happened in the following window, and fits a
logistic regression (Spark ML, distributed over the customers). Scoring takes
the features as of the latest order date. Every step is a grouped aggregation
per customer or a Spark ML pass over customer rows; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.status import CANCELLED, RETURNED, measure_live, report_live
from storelens.plans.model import StarModel

FEATURES = [
    "recency_days",
    "live_orders",
    "live_revenue",
    "has_ordered",
    "cancelled_orders",
    "returned_orders",
    "tickets",
    "avg_satisfaction",
    "tenure_days",
]


#: The customer id that stands for unknown buyers; not a person.
PLACEHOLDER_CUSTOMER = "UNKNOWN"


def latest_order_date(m: StarModel) -> dt.date | None:
    """The latest order date: one scalar."""
    return m.fact_orders.agg(F.max("order_date")).first()[0]


def features_as_of(m: StarModel, as_of: dt.date) -> DataFrame:
    """One row per customer of the dimension with the features as of
    ``as_of`` (orders and tickets dated on or before it; a ticket's score is
    known once it is resolved)."""
    day = F.lit(as_of)
    orders = m.fact_orders.where(F.col("order_date") <= day).groupBy("customer_id").agg(
        F.max(F.when(measure_live(), F.col("order_date"))).alias("last_live"),
        F.count(F.when(measure_live(), 1)).alias("live_orders"),
        F.sum(F.when(measure_live(), F.col("order_total"))).cast("double").alias("live_revenue"),
        F.count(F.when(F.col("order_status") == F.lit(CANCELLED), 1)).alias("cancelled_orders"),
        F.count(F.when(F.col("order_status") == F.lit(RETURNED), 1)).alias("returned_orders"),
    )
    tickets = m.fact_support_tickets.where(F.col("opened_date") <= day).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.avg(F.when(F.col("resolved_date") <= day, F.col("satisfaction_score"))).cast("double").alias("avg_satisfaction"),
    )
    customers = m.dim_customers.where(F.col("customer_id") != F.lit(PLACEHOLDER_CUSTOMER)).select("customer_id", "signup_date")
    joined = customers.join(orders, "customer_id", "left").join(tickets, "customer_id", "left")
    since_signup = F.greatest(F.datediff(day, F.col("signup_date")), F.lit(0))
    return joined.select(
        "customer_id",
        F.coalesce(F.datediff(day, F.col("last_live")), since_signup, F.lit(0)).cast("double").alias("recency_days"),
        F.coalesce(F.col("live_orders"), F.lit(0)).cast("double").alias("live_orders"),
        F.coalesce(F.col("live_revenue"), F.lit(0.0)).alias("live_revenue"),
        F.col("last_live").isNotNull().cast("double").alias("has_ordered"),
        F.coalesce(F.col("cancelled_orders"), F.lit(0)).cast("double").alias("cancelled_orders"),
        F.coalesce(F.col("returned_orders"), F.lit(0)).cast("double").alias("returned_orders"),
        F.coalesce(F.col("tickets"), F.lit(0)).cast("double").alias("tickets"),
        F.coalesce(F.col("avg_satisfaction"), F.lit(0.0)).alias("avg_satisfaction"),
        F.coalesce(since_signup, F.lit(0)).cast("double").alias("tenure_days"),
    )


def training_set(m: StarModel, cutoff: dt.date, horizon_days: int) -> DataFrame:
    """Features as of ``cutoff`` with ``churned`` = 1.0 when the customer
    places no live order in the ``horizon_days`` after it. Only customers who
    had signed up by then are in it."""
    end = cutoff + dt.timedelta(days=horizon_days)
    after = (
        m.fact_orders.where(measure_live() & (F.col("order_date") > F.lit(cutoff)) & (F.col("order_date") <= F.lit(end)))
        .select("customer_id")
        .distinct()
        .withColumn("_active", F.lit(1))
    )
    known = m.dim_customers.where(F.coalesce(F.col("signup_date") <= F.lit(cutoff), F.lit(True))).select("customer_id")
    features = features_as_of(m, cutoff).join(known, "customer_id", "left_semi")
    return features.join(after, "customer_id", "left").select(
        "*", F.when(F.col("_active").isNull(), 1.0).otherwise(0.0).alias("churned")
    ).drop("_active")


def fit(training: DataFrame, max_iter: int = 50, reg: float = 0.01) -> PipelineModel:
    """Standardised features into a logistic regression on ``churned``."""
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="churned", maxIter=max_iter, regParam=reg),
    ]
    return Pipeline(stages=stages).fit(training)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Features with ``churn_probability`` (probability of churned = 1)."""
    scored = model.transform(features)
    return scored.select(
        "customer_id", *FEATURES, vector_to_array("probability")[1].alias("churn_probability")
    )


def churn_prediction(m: StarModel, horizon_days: int = 90) -> DataFrame:
    """Every customer's churn probability for the ``horizon_days`` after the
    latest order date, from a model trained on the window ending there."""
    latest = latest_order_date(m)
    if latest is None:
        empty = features_as_of(m, dt.date(1970, 1, 1)).where(F.lit(False))
        return empty.select("customer_id", *FEATURES, F.lit(None).cast("double").alias("churn_probability"))
    if isinstance(latest, dt.datetime):
        latest = latest.date()
    cutoff = latest - dt.timedelta(days=horizon_days)
    model = fit(training_set(m, cutoff, horizon_days))
    return score(model, features_as_of(m, latest))


def churn_backtest(m: StarModel, horizon_days: int = 90) -> DataFrame:
    """Churn scores as of ``horizon_days`` before the latest order date, beside
    what happened since, for every customer who had ordered by then.

    The model is trained on the window that ends at that day, so nothing later
    reaches a score. Without customers to train from, every score is 0.5."""
    latest = latest_order_date(m)
    cutoff = (latest or dt.date(1970, 1, 1)) - dt.timedelta(days=horizon_days)
    live = m.fact_orders.where(report_live())
    after = live.where(F.col("order_date") > F.lit(cutoff)).select("customer_id").distinct().withColumn("_back", F.lit(True))
    ordered = live.where(F.col("order_date") <= F.lit(cutoff)).select("customer_id")
    customers = features_as_of(m, cutoff).join(ordered, "customer_id", "left_semi")
    training = training_set(m, cutoff - dt.timedelta(days=horizon_days), horizon_days).where("has_ordered = 1")
    if training.isEmpty():
        scored = customers.withColumn("churn_probability", F.lit(0.5))
    else:
        scored = score(fit(training), customers)
    return scored.join(after, "customer_id", "left").select("customer_id", F.isnull("_back").alias("churned"), "churn_probability")
