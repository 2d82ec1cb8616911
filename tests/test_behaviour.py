"""What customers do after a ticket, around a coupon and during campaigns."""

import pytest
from pyspark.sql import functions as F

from builders import campaign, customer, model, order, ticket
from compare import compare_rows
from storelens.plans.behaviour import campaign_cac_roas, coupon_customer_behaviour, repurchase_after_ticket
from storelens.plans.measures import marketing_measures_by_channel
from storelens.plans.model import model_from_exports
from storelens.plans.reports import coupon_impact


def test_repurchase_counts_an_order_once_per_problem(spark):
    tables = {
        "raw_orders": [order(1, "A", "2024-01-01"), order(2, "A", "2024-01-01"), order(3, "A", "2024-01-31", total=7), order(4, "A", "2024-02-02", status="Cancelled"),
                       order(5, "B", "2024-01-01"), order(6, "UNKNOWN", "2024-01-01"), order(7, "B", "2024-05-01")],
        "raw_tickets": [ticket(1, 1, issue="Late"), ticket(2, 1, issue="Damaged"), ticket(3, None)],
    }
    expected = {("Card", "Late", 1, 1, 1.0, 30.0, 7.0), ("Card", "Damaged", 1, 1, 1.0, 30.0, 7.0), ("Card", None, 3 + 1, 1, 0.25, 30.0, 1.75)}
    assert {tuple(row) for row in repurchase_after_ticket(model(spark, **tables), days=60).collect()} == expected
    tables["raw_tickets"].append(ticket(4, 1, issue="Late"))
    assert {tuple(row) for row in repurchase_after_ticket(model(spark, **tables), days=60).collect()} == expected


def test_stages_around_the_first_coupon(spark):
    m = model(spark, raw_orders=[
        order(1, "A", "2024-01-01"), order(2, "A", "2024-01-05", coupon="X"), order(3, "A", "2024-01-05"), order(4, "A", "2024-01-09", coupon=""),
        order(5, "B", "2024-01-01", coupon="X"), order(6, "C", "2024-01-01"), order(7, "C", "2024-01-03", status="Returned"), order(8, "UNKNOWN", "2024-01-01"),
    ])
    assert {tuple(row)[:4] + (row.avg_gap_days,) for row in coupon_customer_behaviour(m).collect()} == {
        ("later", "before", 1, 1, None), ("later", "coupon", 1, 2, 4.0), ("later", "after", 1, 1, 0.0), ("first order", "coupon", 1, 1, None), ("never", "before", 1, 1, None),
    }


def test_orders_add_up_to_the_coupon_report(spark, data_dir):
    m = model_from_exports(spark, f"{data_dir}/sf0.001")
    m.fact_orders = m.fact_orders.where("customer_id <> 'UNKNOWN'")
    flag = F.when(F.col("stage") == "coupon", "Coupon Used").otherwise("No Coupon")
    found = coupon_customer_behaviour(m).groupBy(flag).agg(F.sum("orders"), F.sum("revenue"))
    assert not compare_rows([tuple(r) for r in found.collect()], [tuple(r)[:3] for r in coupon_impact(m).collect()])


def test_signups_are_shared_by_clicks_per_day(spark):
    m = model(
        spark,
        raw_customers=[customer("A", signup="2024-01-01"), customer("B", signup="2024-01-03"), customer("C", signup="2024-01-09"), customer("D", channel=None)],
        raw_orders=[order(1, "A", "2024-02-01", total=40), order(2, "C", "2024-02-01", total=9)],
        raw_campaigns=[campaign(1, 1, 30, start="2024-01-01", end="2024-01-02", clicks=20), campaign(2, 1, 10, start="2024-01-01", end="2024-01-03", clicks=90),
                       campaign(3, 1, 5, start="2024-01-09", clicks=-4), campaign(4, 2, 5, start="2025-01-01")],
    )
    rows = {(row.campaign_id, row.channel_key): tuple(row)[3:] for row in campaign_cac_roas(m).collect()}
    assert rows == {
        (1, 1): (0.25, 10.0, 120.0, pytest.approx(1 / 3)), (2, 1): (1.75, 30.0, pytest.approx(10 / 1.75), 3.0), (3, 1): (0.0, 0.0, None, 0.0),
        (4, 2): (0.0, 0.0, None, 0.0), (None, 1): (1.0, 9.0, None, None), (None, None): (1.0, 0.0, None, None),
    }


def test_campaigns_add_up_to_their_channel(spark, data_dir):
    m = model_from_exports(spark, f"{data_dir}/sf0.001")
    names = ("spend", "customers", "revenue")
    found = campaign_cac_roas(m).join(m.dim_channel, "channel_key").groupBy("channel").agg(*[F.round(F.coalesce(F.sum(n), F.lit(0)).cast("double"), 4) for n in names])
    totals = marketing_measures_by_channel(m).select("channel", *[F.coalesce(n, F.lit(0)).cast("double") for n in ("total_spend", "customers_acquired", "live_revenue")])
    assert not compare_rows([tuple(r) for r in found.collect()], [tuple(r) for r in totals.collect()])
