"""Churn scores: labels by brute force on built rows, and held-out ranking
quality of the fitted model."""

import datetime as dt

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from builders import customer, model, order, ticket
from storelens.plans import churn


def built_history(spark):
    """Made-up customers for the test: even ids keep ordering every month
    through 2024; odd ids stop after a few months and raise tickets."""
    customers, orders, tickets, oid, tid = [], [], [], 0, 0
    for c in range(120):
        cid = f"C{c:03d}"
        customers.append(customer(cid, signup="2023-01-01"))
        months = 24 if c % 2 == 0 else 3 + c % 5
        for k in range(months):
            oid += 1
            day = dt.date(2023 + k // 12, k % 12 + 1, 1 + c % 20)
            status = "Cancelled" if (c % 2 == 1 and k == months - 1) else "Delivered"
            orders.append(order(oid, cid, f"{day} 10:00:00", status=status, total=20 + c % 7))
        if c % 2 == 1:
            tid += 1
            tickets.append(ticket(tid, oid, cid=cid, opened="2023-03-15", score=1))
    return model(spark, raw_customers=customers, raw_orders=orders, raw_tickets=tickets)


def test_labels_match_brute_force(spark):
    m = built_history(spark)
    cutoff = dt.date(2024, 6, 30)
    got = {r["customer_id"]: r["churned"] for r in churn.training_set(m, cutoff, 90).collect()}
    end = cutoff + dt.timedelta(days=90)
    active = {
        r["customer_id"] for r in m.fact_orders.collect()
        if r["order_status"] != "Cancelled" and cutoff < r["order_date"] <= end
    }
    assert got == {f"C{c:03d}": 0.0 if f"C{c:03d}" in active else 1.0 for c in range(120)}
    assert set(got.values()) == {0.0, 1.0}


def test_held_out_customers_are_ranked_by_churn(spark):
    m = built_history(spark)
    data = churn.training_set(m, dt.date(2024, 3, 31), 90).withColumn("_half", F.abs(F.xxhash64("customer_id")) % 2)
    model_ = churn.fit(data.where("_half = 0"))
    held_out = model_.transform(data.where("_half = 1"))
    auc = BinaryClassificationEvaluator(labelCol="churned", rawPredictionCol="rawPrediction").evaluate(held_out)
    assert auc > 0.9


def test_every_customer_gets_a_probability(spark):
    m = built_history(spark)
    out = churn.churn_prediction(m, horizon_days=90)
    rows = out.collect()
    assert len(rows) == 120
    assert all(0.0 <= r["churn_probability"] <= 1.0 for r in rows)
    # Customers who stopped ordering early score above those still ordering.
    stopped = [r["churn_probability"] for r in rows if int(r["customer_id"][1:]) % 2 == 1]
    ordering = [r["churn_probability"] for r in rows if int(r["customer_id"][1:]) % 2 == 0]
    assert min(stopped) > max(ordering)


def test_backtest_sees_nothing_after_its_cutoff(spark):
    m = built_history(spark)
    rows = {r["customer_id"]: r for r in churn.churn_backtest(m).collect()}
    orders = m.fact_orders.collect()
    cutoff = max(r["order_date"] for r in orders) - dt.timedelta(days=90)
    live = [(r["customer_id"], r["order_date"] > cutoff) for r in orders if r["order_status"] != "Cancelled"]
    assert {c: r["churned"] for c, r in rows.items()} == {c: (c, True) not in live for c, late in live if not late}
    stopped, ordering = ([r["churn_probability"] for r in rows.values() if r["churned"] == c] for c in (True, False))
    assert min(stopped) > max(ordering)
    # Later orders that turn out cancelled change the outcomes, not the scores.
    late = F.col("order_date") > F.lit(cutoff)
    m.fact_orders = m.fact_orders.withColumn("order_status", F.when(late, "Cancelled").otherwise(F.col("order_status")))
    again = {r["customer_id"]: r for r in churn.churn_backtest(m).collect()}
    assert all(r["churned"] for r in again.values())
    assert {c: r["churn_probability"] for c, r in again.items()} == {c: r["churn_probability"] for c, r in rows.items()}
