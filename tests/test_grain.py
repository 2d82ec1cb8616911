"""Measures at a caller-chosen grain: agreement with the fixed-grain jobs on
the sample exports, hand-worked slicing rules, and a brute-force check of a
grouping that crosses three tables."""

import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import campaign, customer, d, item, model, order, product, ticket
from storelens.plans import grain
from storelens.plans import measures as fixed
from storelens.plans.model import model_from_exports


def as_dict(df, keys, cols):
    return {tuple(r[k] for k in keys): tuple(r[c] for c in cols) for r in df.collect()}


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(float(a) - float(b)) <= 1e-9 * max(1.0, abs(float(b)))


def assert_same(got, want, keys, cols):
    g, w = as_dict(got, keys, cols), as_dict(want, keys, cols)
    assert g.keys() == w.keys()
    for k in w:
        assert all(close(x, y) for x, y in zip(g[k], w[k])), (k, g[k], w[k])


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    return model_from_exports(spark, os.path.join(data_dir, "sf0.01"))


def test_matches_fixed_grain_merchandising(sample):
    cols = ["merch_revenue", "merch_cost", "merch_gross_profit", "merch_margin_pct", "merch_discount_pct"]
    got = grain.measures(sample, cols, by=["category"])
    want = fixed.merch_measures_by_category(sample).select(
        "category", "merch_revenue", "merch_cost", F.col("gross_profit").alias("merch_gross_profit"),
        F.col("margin_pct").alias("merch_margin_pct"), F.col("discount_pct").alias("merch_discount_pct"),
    )
    assert_same(got, want, ["category"], cols)


def test_matches_fixed_grain_revenue_and_rates_by_month(sample):
    cols = ["total_revenue", "total_orders", "aov", "revenue_py", "revenue_yoy_pct"]
    assert_same(grain.measures(sample, cols, by=["month_start"]), fixed.revenue_measures_by_month(sample),
                ["month_start"], cols)
    got = grain.measures(sample, ["cx_cancel_return_rate", "cx_cancel_return_rate_py"], by=["month_start"])
    want = fixed.cx_rates_by_month(sample).select(
        "month_start", F.col("cancel_return_rate").alias("cx_cancel_return_rate"),
        F.col("cancel_return_rate_py").alias("cx_cancel_return_rate_py"),
    ).where("cx_cancel_return_rate is not null or cx_cancel_return_rate_py is not null")
    assert_same(got, want, ["month_start"], ["cx_cancel_return_rate", "cx_cancel_return_rate_py"])
    got = grain.measures(sample, ["revenue_3m_avg"], by=["month_start"])
    want = fixed.revenue_3m_avg(sample).where("revenue_3m_avg is not null")
    assert_same(got, want, ["month_start"], ["revenue_3m_avg"])


def test_matches_fixed_grain_channel_year_and_delivery(sample):
    cols = ["blended_cac", "cac_py", "blended_roas", "roas_py"]
    got = grain.measures(sample, cols, by=["channel", "year"]).where("channel is not null")
    want = fixed.channel_cac_roas_yoy(sample).toDF("channel", "year", *cols)
    assert_same(got, want, ["channel", "year"], cols)
    cols = ["cx_tickets_by_delivery", "cx_satisfaction_by_delivery", "cx_ticket_rate_by_delivery"]
    got = grain.measures(sample, cols, by=["delivery_bucket"])
    want = fixed.cx_delivery_measures(sample).select(
        "delivery_bucket", F.col("total_tickets").alias(cols[0]), F.col("avg_satisfaction").alias(cols[1]),
        F.col("ticket_rate").alias(cols[2]),
    ).where(" or ".join(f"{c} is not null" for c in cols))
    assert_same(got, want, ["delivery_bucket"], cols)


def test_status_override_repeats_revenue_across_statuses(spark):
    m = model(spark, raw_orders=[order(1, "C1", "2024-01-01 10:00:00", total=10),
                                 order(2, "C1", "2024-01-02 10:00:00", status="Cancelled", total=5),
                                 order(3, "C1", "2024-01-03 10:00:00", status="Returned", total=7)])
    out = as_dict(grain.measures(m, ["total_revenue", "cx_cancellation_rate"], by=["order_status"]),
                  ["order_status"], ["total_revenue", "cx_cancellation_rate"])
    # Revenue sets its own status filter, so every status shows the live total;
    # the cancellation count does too, while its divisor follows the row.
    assert out == {("Delivered",): (Decimal("17.00"), 1.0), ("Cancelled",): (Decimal("17.00"), 1.0),
                   ("Returned",): (Decimal("17.00"), 1.0)}


def test_unreachable_attribute_repeats_and_filters_do_not_cross(spark):
    m = model(spark, raw_customers=[customer("C1", channel=1)],
              raw_products=[product(1, category="Toys"), product(2, category="Garden")],
              raw_orders=[order(1, "C1", "2024-01-01 10:00:00", total=30)],
              raw_order_items=[item(1, 1, qty=1, price=10), item(1, 2, qty=2, price=10)],
              raw_campaigns=[campaign(1, 1, 50)])
    out = as_dict(grain.measures(m, ["total_spend", "merch_revenue"], by=["category"]),
                  ["category"], ["total_spend", "merch_revenue"])
    assert out == {("Toys",): (Decimal("50.00"), Decimal("10.00")), ("Garden",): (Decimal("50.00"), Decimal("20.00"))}
    # A category filter does not reach campaigns.
    one = grain.measures(m, ["total_spend", "merch_revenue"], where={"category": ["Garden"]}).collect()
    assert [(r["total_spend"], r["merch_revenue"]) for r in one] == [(Decimal("50.00"), Decimal("20.00"))]


def test_prior_year_moves_the_date_filter(spark):
    m = model(spark, raw_orders=[order(1, "C1", "2024-03-05 10:00:00", total=8),
                                 order(2, "C1", "2025-03-07 10:00:00", total=10)])
    row = grain.measures(m, ["total_revenue", "revenue_py", "revenue_yoy_pct"], where={"year": [2025]}).collect()
    assert [(r["total_revenue"], r["revenue_py"], r["revenue_yoy_pct"]) for r in row] == [
        (Decimal("10.00"), Decimal("8.00"), 0.25)
    ]
    # No period after the calendar's last year is formed.
    years = as_dict(grain.measures(m, ["revenue_py"], by=["year"]), ["year"], ["revenue_py"])
    assert years == {(2025,): (Decimal("8.00"),)}


def test_a_day_looks_back_at_one_day(spark):
    days = {"2023-02-28": 3, "2024-02-28": 10, "2024-02-29": 7, "2025-02-28": 1, "2025-03-01": 1}
    m = model(
        spark,
        raw_customers=[customer("C1")],
        raw_orders=[order(i, "C1", f"{day} 00:00:00", total=t) for i, (day, t) in enumerate(days.items())],
        raw_campaigns=[], raw_web_traffic=[], raw_tickets=[], raw_order_items=[], raw_products=[],
    )
    by_day = as_dict(grain.measures(m, ["revenue_py"], by=["date"]), ["date"], ["revenue_py"])
    assert by_day == {(d("2024-02-28"),): (3,), (d("2024-02-29"),): (3,), (d("2025-02-28"),): (10,)}
    by_month = as_dict(grain.measures(m, ["revenue_py"], by=["month_start"]), ["month_start"], ["revenue_py"])
    assert by_month == {(d("2024-02-01"),): (3,), (d("2025-02-01"),): (17,)}
    both = grain.measures(m, ["revenue_py"], where={"date": [d("2024-02-28"), d("2024-02-29")]})
    assert [r["revenue_py"] for r in both.collect()] == [3]


def test_null_member_and_unknown_measures(spark):
    m = model(spark, raw_customers=[customer("C1", country="Peru")],
              raw_orders=[order(1, "C1", "2024-01-01 10:00:00", total=4), order(2, "C9", "2024-01-01 11:00:00", total=6)])
    out = as_dict(grain.measures(m, ["total_revenue"], by=["country"]), ["country"], ["total_revenue"])
    # The order of a customer missing from the dimension falls under NULL.
    assert out == {("Peru",): (Decimal("4.00"),), (None,): (Decimal("6.00"),)}
    with pytest.raises(ValueError):
        grain.measures(m, ["customer_revenue_rank"])
    with pytest.raises(ValueError):
        grain.measures(m, ["total_revenue"], by=["no_such_attribute"])


def test_brute_force_merch_revenue_by_country_month_category(spark):
    # Odd rows: NULL status (passes), Returned (excluded), orphan line (NULL
    # members), a product missing from the dimension, a NULL quantity.
    customers = [customer("C1", country="Peru"), customer("C2", country="Chile"), customer("C3", country=None)]
    products = [product(1, category="Toys", cost=3), product(2, category="Garden", cost=None)]
    orders = [order(1, "C1", "2024-01-03 10:00:00"), order(2, "C2", "2024-01-20 10:00:00", status=None),
              order(3, "C2", "2024-02-02 10:00:00", status="Returned"), order(4, "C3", "2024-02-09 10:00:00"),
              order(5, "C9", "2024-03-01 10:00:00")]
    items = [item(1, 1, qty=2, price=10), item(1, 2, qty=1, price=7), item(2, 1, qty=3, price=9),
             item(3, 1, qty=1, price=10), item(4, 2, qty=None, price=5, total=5), item(4, 9, qty=1, price=4),
             item(5, 1, qty=1, price=10), item(77, 1, qty=1, price=10)]
    m = model(spark, raw_customers=customers, raw_products=products, raw_orders=orders, raw_order_items=items)
    got = as_dict(grain.measures(m, ["merch_revenue", "merch_cost"], by=["country", "month_start", "category"]),
                  ["country", "month_start", "category"], ["merch_revenue", "merch_cost"])

    country = {c[0]: c[4] for c in customers}
    category = {p[0]: p[2] for p in products}
    cost = {p[0]: p[5] for p in products}
    by_order = {o[0]: o for o in orders}
    rev, cst = defaultdict(lambda: None), defaultdict(lambda: None)
    for oid, pid, qty, _price, _disc, line in items:
        o = by_order.get(oid)
        if o is not None and o[3] in ("Cancelled", "Returned"):
            continue
        key = (country.get(o[1]) if o else None, d(o[2].strftime("%Y-%m-01")) if o else None, category.get(pid))
        rev[key] = (rev[key] or 0) + line
        if qty is not None and cost.get(pid) is not None:
            cst[key] = (cst[key] or 0) + qty * cost[pid]
    want = {k: (rev[k], cst[k]) for k in rev}
    assert got == want


def test_grand_total_adds_up_and_dates_do_not_reach_customers(spark):
    m = model(spark, raw_customers=[customer("C1", channel=1), customer("C2", channel=2), customer("C3", channel=2)],
              raw_orders=[order(1, "C1", "2023-05-01 10:00:00", total=3), order(2, "C2", "2024-05-01 10:00:00", total=4),
                          order(3, "C3", "2024-06-01 10:00:00", status="Cancelled", total=50)])
    total = grain.measures(m, ["total_revenue", "total_orders", "customers_acquired"]).collect()
    assert [(r["total_revenue"], r["total_orders"], r["customers_acquired"]) for r in total] == [
        (Decimal("7.00"), 2, 3)
    ]
    by_year = as_dict(grain.measures(m, ["total_revenue", "customers_acquired"], by=["year"]),
                      ["year"], ["total_revenue", "customers_acquired"])
    # Customers carry no date: the count repeats on every calendar year.
    assert by_year == {(2023,): (Decimal("3.00"), 3), (2024,): (Decimal("4.00"), 3)}
    filtered = grain.measures(m, ["total_revenue", "customers_acquired"], where={"year": [2024]}).collect()
    assert [(r["total_revenue"], r["customers_acquired"]) for r in filtered] == [(Decimal("4.00"), 3)]


def test_single_customers_and_products(spark):
    m = model(
        spark,
        raw_customers=[customer("A"), customer("B", country="Spain")],
        raw_orders=[order(1, "A", "2023-05-01 10:00:00", total=10), order(2, "A", "2024-05-01 10:00:00", total=15),
                    order(3, "B", "2024-05-02 10:00:00", total=7), order(4, "Gone", "2024-05-02 10:00:00", total=1)],
        raw_order_items=[item(1, 1), item(2, 1), item(2, 2, qty=2), item(3, 2)],
        raw_products=[product(1, name="Kite"), product(2, name="Kite")],
    )
    growth = grain.measures(m, ["total_revenue", "customer_growth_pct"], by=["customer", "country"], where={"year": [2024]})
    assert as_dict(growth, ["customer", "country"], ["total_revenue", "customer_growth_pct"]) == {
        ("A", "Canada"): (15, 0.5), ("B", "Spain"): (7, None), (None, None): (1, None),
    }
    sold = grain.measures(m, ["merch_revenue"], by=["product", "product_name"])
    assert as_dict(sold, ["product", "product_name"], ["merch_revenue"]) == {(1, "Kite"): (20,), (2, "Kite"): (30,)}
    assert as_dict(grain.measures(m, ["customers_acquired"], by=["customer"]), ["customer"], ["customers_acquired"]) == {
        ("A",): (1,), ("B",): (1,),
    }


def test_subtotals_recompute_ratios_and_repeat_what_they_cannot_reach(spark):
    m = model(
        spark,
        raw_customers=[customer("A", country="Peru"), customer("B", country="Chile")],
        raw_orders=[order(1, "A", "2023-12-31 10:00:00", total=10), order(2, "B", "2024-05-01 10:00:00", total=20),
                    order(3, "A", "2024-05-01 10:00:00", total=60), order(4, "A", "2024-06-01 10:00:00", status="Cancelled", total=1)],
        raw_campaigns=[campaign(1, 1, 45, start="2024-02-01")],
    )
    names = ["total_revenue", "aov", "revenue_py", "revenue_3m_avg", "total_spend"]
    rows = grain.measures(m, names, by=["year", "country"], subtotals=[["year"], ["country"], []])
    assert as_dict(rows, ["level", "year", "country"], names) == {
        (0, 2023, "Peru"): (10, 10.0, None, 10.0, None), (0, 2024, "Peru"): (60, 60.0, 10, None, 45),
        (0, 2024, "Chile"): (20, 20.0, None, None, 45),
        (1, 2023, None): (10, 10.0, None, 10.0, None), (1, 2024, None): (80, 40.0, 10, None, 45),
        (2, None, "Peru"): (70, 35.0, 10, None, 45), (2, None, "Chile"): (20, 20.0, None, None, 45),
        (3, None, None): (90, 30.0, 10, None, 45),
    }


def test_ranks_within_other_attributes(spark, sample):
    cols = ["customer_revenue_rank", "total_revenue"]
    want = fixed.customer_revenue_rank(sample).where("total_revenue is not null and customer_id is not null")
    got = grain.measures(sample, cols, by=["customer"]).where("customer is not null and total_revenue is not null")
    assert_same(got, want.toDF("customer", "total_revenue", "customer_revenue_rank"), ["customer"], cols)
    m = model(
        spark,
        raw_products=[product(1, cost=1), product(2, cost=30), product(3, cost=2), product(4), product(5)],
        raw_orders=[order(1, "A", "2023-05-01 10:00:00"), order(2, "A", "2024-05-01 10:00:00")],
        raw_order_items=[item(1, 1), item(1, 2, qty=2), item(2, 1, qty=2), item(2, 3, qty=3)],
    )
    names = ["merch_revenue_rank", "merch_profit_rank", "merch_rank_gap"]
    # In 2023 product 2 makes a loss, so the three products without sales come before it.
    assert as_dict(grain.measures(m, names, by=["product", "year"]), ["year", "product"], names) == {
        (2023, 1): (2, 1, 1), (2023, 2): (1, 5, -4), (2024, 1): (2, 2, 0), (2024, 3): (1, 1, 0),
    }


def test_prior_year_of_whole_periods_comes_from_the_same_pass_over_the_lines(spark, monkeypatch):
    m = model(
        spark,
        raw_orders=[order(1, "C1", "2023-02-28 10:00:00"), order(2, "C1", "2024-02-29 10:00:00"), order(3, "C1", "2024-12-31 10:00:00")],
        raw_order_items=[item(1, 1, total=10), item(2, 1, total=20), item(3, 1, total=40), item(9, 1, total=80)],
        raw_products=[product(1)],
    )
    passes, lines = [], grain._Views.lines
    monkeypatch.setattr(grain._Views, "lines", lambda self, *args: passes.append(self.shift) or lines(self, *args))
    cols = ["merch_revenue", "merch_revenue_py"]
    got = as_dict(grain.measures(m, cols, by=["year"]), ["year"], cols)
    assert passes == [0]
    assert got[(2023,)] == (10, None) and got[(2024,)] == (60, 10) and (2025,) not in got
    by_month = as_dict(grain.measures(m, cols, by=["year", "month_start"]), ["year", "month_start"], cols)
    assert by_month[(2024, d("2024-02-01"))] == (20, 10) and by_month[(2024, d("2024-12-01"))] == (40, None)
