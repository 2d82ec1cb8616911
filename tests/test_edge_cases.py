"""Hand-worked cases for cleaning, reports and measures."""

from decimal import Decimal

from builders import campaign, customer, d, item, model, order, product, ticket
from storelens.plans import measures, quality, reports


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_canonical_spelling_merges_case_and_spaces(spark):
    m = model(spark, raw_products=[
        product(1, category="Toys"), product(2, category=" Toys"), product(3, category="toys"),
        product(4, category="Toys "), product(5, category="Garden"),
    ])
    assert rows(m.dim_products, "product_id", "category") == [
        (1, "Toys"), (2, "Toys"), (3, "Toys"), (4, "Toys"), (5, "Garden")
    ]
    spellings = rows(quality.category_spelling_map(m).where("column_name = 'category'"), "raw_value", "rows", "canonical")
    assert spellings == [(" Toys", 1, "Toys"), ("Garden", 1, "Garden"), ("Toys", 1, "Toys"),
                         ("Toys ", 1, "Toys"), ("toys", 1, "Toys")]


def test_same_day_duplicate_keeps_later_time_and_null_keys_form_one_group(spark):
    m = model(
        spark,
        raw_orders=[order(1, "C1", "2024-03-01 09:00:00", total=5), order(1, "C1", "2024-03-01 17:00:00", total=7),
                    order(1, "C1", "2024-03-01 17:00:00", total=7)],
        raw_customers=[customer(None, first="A"), customer(None, first="B"), customer("C1", signup="2020-01-01"),
                       customer("C1", signup="2021-01-01", first="Z")],
    )
    assert rows(m.fact_orders, "order_id", "order_total", "order_date") == [(1, Decimal("7.00"), d("2024-03-01"))]
    assert rows(m.dim_customers.where("customer_id is null"), "first_name") == [("A",)]
    assert rows(m.dim_customers.where("customer_id = 'C1'"), "first_name") == [("Z",)]


def test_null_rule_results_neither_quarantine_nor_delete(spark):
    m = model(spark, raw_order_items=[item(1, 1, qty=None, price=5), item(1, 2, qty=None, price=0), item(1, 3, qty=0, price=5)],
              raw_products=[product(1, cost=0, price=5), product(2, cost=-1, price=5), product(3, cost=1, price=0),
                            product(4, cost=None, price=5)])
    assert rows(m.fact_order_items, "product_id") == [(1,)]
    assert rows(m.quarantine_order_items, "product_id") == [(2,), (3,)]
    assert rows(m.quarantine_products, "product_id") == [(2,), (3,)]
    assert m.dim_products.count() == 4


def test_null_foreign_key_is_orphan_for_lines_only(spark):
    m = model(spark, raw_order_items=[item(None, 1)], raw_tickets=[ticket(1, None)],
              raw_orders=[order(5, "C1", "2024-01-01 10:00:00")])
    assert m.orphan_order_items.count() == 1
    assert m.orphan_tickets.count() == 0


def test_month_gap_uses_latest_earlier_month(spark):
    m = model(spark, raw_customers=[customer("C1")], raw_orders=[
        order(1, "C1", "2024-01-10 10:00:00", total=100), order(2, "C1", "2024-03-10 10:00:00", total=150)])
    out = rows(reports.revenue_trend_mom(m), "order_month", "prev_month_revenue", "mom_growth_pct")
    assert out == [("2024-01", None, None), ("2024-03", Decimal("100.00"), 50.0)]


def test_uneven_deciles_return_first_tile(spark):
    customers = [customer(f"C{i:02d}") for i in range(23)]
    orders = [order(i, f"C{i:02d}", "2024-01-01 10:00:00", total=100 + (i % 5)) for i in range(23)]
    m = model(spark, raw_customers=customers, raw_orders=orders)
    top = reports.top_decile_customers(m)
    # 23 customers: tiles of 3, 3, 3, then 2; the first tile is the top 3 by revenue, ties by id.
    assert rows(top, "customer_id", "total_revenue", "revenue_rank") == [
        ("C04", Decimal("104.00"), 1), ("C09", Decimal("104.00"), 1), ("C14", Decimal("104.00"), 1)
    ]


def test_pareto_ties_move_together(spark):
    orders = [order(1, "A", "2024-01-01 10:00:00", total=50), order(2, "B", "2024-01-01 10:00:00", total=20),
              order(3, "C", "2024-01-01 10:00:00", total=20), order(4, "D", "2024-01-01 10:00:00", total=10)]
    m = model(spark, raw_orders=orders)
    assert reports.pareto_concentration(m).collect()[0][0] == 25.0


def test_rank_gap_sign(spark):
    prods = [product(1, name="A", cost=95, price=100), product(2, name="B", cost=20, price=50)]
    lines = [item(1, 1, qty=1, price=100), item(1, 2, qty=1, price=50)]
    m = model(spark, raw_products=prods, raw_order_items=lines, raw_orders=[order(1, "C1", "2024-01-01 10:00:00")])
    out = [(r["product_name"], r["rank_gap"]) for r in reports.product_rank_gap(m).collect()]
    assert out == [("B", 1), ("A", -1)]


def test_channel_without_spend_has_null_ratios(spark):
    m = model(spark, raw_customers=[customer("C1", channel=6), customer("C2", channel=2)],
              raw_orders=[order(1, "C1", "2024-01-01 10:00:00", total=30), order(2, "C2", "2024-01-01 10:00:00", total=40)],
              raw_campaigns=[campaign(1, 2, 20)])
    out = {r["channel"]: (r["total_spend"], r["cac"], r["roas"]) for r in reports.channel_cac_roas(m).collect()}
    assert out["Referral"] == (None, None, None)
    assert out["Paid Search"] == (Decimal("20.00"), Decimal("20.00"), Decimal("2.00"))


def test_total_row_recomputes_ratio(spark):
    m = model(spark, raw_customers=[customer("C1", channel=1), customer("C2", channel=2)],
              raw_orders=[order(1, "C1", "2024-01-01 10:00:00", total=100), order(2, "C2", "2024-01-01 10:00:00", total=100)],
              raw_campaigns=[campaign(1, 1, 10), campaign(2, 2, 90)])
    out = {(r["channel"], r["is_total"]): r["roas"] for r in measures.channel_measures_with_totals(m).collect()}
    assert out[(None, True)] == 2.0
    assert out[("Organic Search", False)] == 10.0


def test_null_status_passes_measures_but_not_reports(spark):
    m = model(spark, raw_orders=[order(1, "C1", "2024-01-01 10:00:00", total=10),
                                 order(2, "C1", "2024-01-02 10:00:00", status=None, total=5)])
    assert reports.revenue_by_year(m).collect()[0]["total_revenue"] == Decimal("10.00")
    assert measures.revenue_measures_by_month(m).where("total_revenue is not null").collect()[0]["total_revenue"] == Decimal("15.00")


def test_coupon_aov_differs_between_report_and_measure(spark):
    m = model(spark, raw_orders=[order(1, "C1", "2024-01-01 10:00:00", total=100, coupon="SAVE"),
                                 order(2, "C1", "2024-01-02 10:00:00", status="Returned", total=50, coupon="SAVE")])
    report = {r["coupon_flag"]: r["avg_order_value"] for r in reports.coupon_impact(m).collect()}
    measure = measures.coupon_aov_by_year(m).collect()[0]
    assert report == {"Coupon Used": 100.0}
    assert measure["aov_coupon_used"] == 75.0 and measure["aov_no_coupon"] is None


def test_resolution_days_truncate_in_report_and_not_in_measure(spark):
    t = [ticket(1, 1, opened="2024-01-01", resolved="2024-01-02"), ticket(2, 1, opened="2024-01-01", resolved="2024-01-03"),
         ticket(3, 1, opened="2024-01-01")]
    m = model(spark, raw_tickets=t, raw_orders=[order(1, "C1", "2024-01-01 10:00:00")])
    assert reports.tickets_by_issue_type(m).collect()[0]["avg_resolution_days"] == 1
    assert measures.ticket_measures_by_issue_type(m).collect()[0]["avg_resolution_days"] == 1.5


def test_blank_addition_of_rates(spark):
    orders = [order(i, "C1", "2024-01-05 10:00:00", status="Cancelled" if i == 0 else "Delivered") for i in range(10)]
    m = model(spark, raw_orders=orders)
    row = measures.cx_rates_by_month(m).where("total_orders is not null").collect()[0]
    assert row["return_rate"] is None and row["cancellation_rate"] == 0.1 and row["cancel_return_rate"] == 0.1


def test_leap_day_revenue_is_prior_year_of_february(spark):
    m = model(spark, raw_orders=[order(1, "C1", "2024-02-29 10:00:00", total=7), order(2, "C1", "2025-03-01 10:00:00", total=1)])
    out = {r["month_start"]: r["revenue_py"] for r in measures.revenue_measures_by_month(m).collect()}
    assert out[d("2025-02-01")] == Decimal("7.00")


def test_trailing_average_uses_whole_months_and_active_days(spark):
    m = model(spark, raw_orders=[order(1, "C1", "2024-01-31 10:00:00", total=900), order(2, "C1", "2024-02-01 10:00:00", total=10),
                                 order(3, "C1", "2024-04-30 10:00:00", total=20)])
    out = {r["month_start"]: (r["revenue_3m"], r["active_days"], r["revenue_3m_avg"]) for r in measures.revenue_3m_avg(m).collect()}
    assert out[d("2024-04-01")] == (Decimal("30.00"), 2, 15.0)


def test_rank_with_blanks_counts_no_sales_as_zero(spark):
    prods = [product(1, cost=0, price=10), product(2), product(3, cost=15, price=10)]
    lines = [item(1, 1, qty=1, price=10), item(1, 3, qty=1, price=10)]
    m = model(spark, raw_products=prods, raw_order_items=lines, raw_orders=[order(1, "C1", "2024-01-01 10:00:00")])
    out = rows(measures.product_revenue_profit_rank(m), "product_id", "gross_profit", "profit_rank")
    assert out == [(1, Decimal("10.00"), 1), (2, None, 2), (3, Decimal("-5.00"), 3)]


def test_empty_exports_give_empty_or_zero_results(spark):
    m = model(spark)
    assert reports.revenue_by_year(m).count() == 0
    assert reports.overall_cancel_return(m).collect()[0]["total_orders"] == 0
    assert measures.revenue_measures_by_month(m).count() == 0
    assert quality.data_quality_summary(m).count() == 10
